"""The stages of the corpus pipeline, on documents made up for the test."""

import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_decision_takes_effect(spark, tmp_path):
    pick = random.Random(12)
    prose = lambda n: " ".join("".join(pick.choices("etaoinshrdlu", k=pick.randrange(2, 9))) for _ in range(n))
    docs = {i: prose(120) for i in range(60)}
    passage = prose(60)
    docs |= {100: docs[3], 101: docs[3] + " end", 102: f"{prose(60)} {passage}", 103: f"{prose(60)} {passage}",
             104: "too short", 105: None}
    frame = spark.createDataFrame([(i, t, "en", f"s{i % 3}", len(t or "")) for i, t in docs.items()], SCHEMA)
    frame.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(60)], "doc_id long, quality int, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet")
    now = frame
    for _, stage in corpus_pipeline.STAGES[:-1]:
        now = stage(spark, now, str(tmp_path))
        assert now.columns == frame.columns
    left = {r.doc_id: r for r in now.collect()}
    assert not {100, 101, 104, 105} & left.keys()
    assert passage in left[102].text and passage not in left[103].text
    assert all(r.n_chars == len(r.text) for r in left.values())
    assert len(left) >= 58
    assert {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} == left.keys()


def test_rows_that_share_an_id_keep_their_own_texts(spark, tmp_path):
    passage = " ".join(f"p{i}" for i in range(20))
    rows = [(1, passage, 5, 0, 0), (2, f"{passage} tail", 6, 0, 0), (2, "another text", 7, 0, 0), (None, passage, 8, 0, 0)]
    docs = spark.createDataFrame([(i, t, "s", len(t), *x) for i, t, *x in rows],
                                 "doc_id long, text string, source string, n_chars long, left int, slot int, place int")
    cut = corpus_pipeline.cut_passages(spark, docs, str(tmp_path))
    assert cut.columns == docs.columns
    want = {5: passage, 6: "tail", 7: "another text", 8: passage}
    assert {r.left: r.text for r in cut.collect()} == want
    assert {r.left: r.text for r in corpus_pipeline.mix(spark, cut, str(tmp_path)).collect()} == want
    assert corpus_pipeline.mix(spark, corpus_pipeline.cut_passages(spark, docs.limit(0), ""), "").count() == 0


def test_token_ids_keep_the_order_of_several_files(spark, tmp_path):
    # Later files are larger, and Spark reads large ones first.
    rows = [(997 * i % 1000, "word " * (1 + i * i // 50), "en", "s", 0) for i in range(200)]
    frame = spark.createDataFrame(spark.sparkContext.parallelize(rows, 5), SCHEMA)
    frame.write.parquet(f"{tmp_path}/mixed")
    assert len(list((tmp_path / "mixed").glob("*.parquet"))) == 5
    got = corpus_pipeline.encode(spark, spark.read.parquet(f"{tmp_path}/mixed"), str(tmp_path))
    got.write.parquet(f"{tmp_path}/ids")
    again = spark.read.parquet(f"{tmp_path}/ids").orderBy("position").collect()
    assert [r.doc_id for r in got.collect()] == [r.doc_id for r in again] == [r[0] for r in rows]


def test_no_task_both_encodes_and_decodes(spark, tmp_path):
    spark.createDataFrame([(1, "some words", "en", "s", 10)], SCHEMA).write.parquet(f"{tmp_path}/mixed")
    coded = corpus_pipeline.encode(spark, spark.read.parquet(f"{tmp_path}/mixed"), str(tmp_path))
    plan = coded._jdf.queryExecution().executedPlan().toString()
    steps = [s for line in plan.splitlines() for s in ("MapInArrow", "Exchange") if f" {s} " in line]
    assert steps == ["MapInArrow", "Exchange", "MapInArrow"]
