"""Embedding links against all pairs."""

import numpy as np
import plain_versions

from shelfline.llm.embedding_links import embedding_links

SCHEMA = "vec_id long, embedding array<double>, list int, copies string"  # the last two clash with names used inside


def test_equals_all_pairs(spark):
    random = np.random.default_rng(3)
    centres = random.normal(size=(40, 30))
    rows = [(c + random.normal(scale=s, size=30)).tolist() for c in centres for s in (0, 0, 0.2, 0.3, 0.45, 0.5)]
    rows += random.normal(size=(300, 30)).tolist()
    rows += [None, [], [0.0] * 30, [float("nan")] * 30, [float("inf"), 1.0], [None, 1.0], [1e300] * 30, [1e-300] * 30]
    vectors = {3 * i: r for i, r in enumerate(rows)}
    frame = spark.createDataFrame([(i, v, 1, "c") for i, v in vectors.items()], SCHEMA).repartition(3)
    got = {r.vec_id: (r.n_links, r.component_id) for r in embedding_links(frame).collect()}
    big, small = 3 * (len(rows) - 2), 3 * (len(rows) - 1)  # their squares overflow a plain length
    assert got.pop(big) == got.pop(small) == (1, big)
    assert got == plain_versions.vector_links({k: v for k, v in vectors.items() if k < big}, 0.9)


def test_repeated_ids_and_no_rows(spark):
    frame = spark.createDataFrame([(4, [1.0, 0.0], 1, ""), (4, [1.0, 0.0], 1, ""), (2, [2.0, 0.1], 1, "")], SCHEMA)
    got = embedding_links(frame).select("vec_id", "component_id", "kept").collect()
    assert sorted(map(tuple, got)) == [(2, 2, True), (4, 2, False), (4, 2, False)]
    assert embedding_links(frame.limit(0)).count() == 0


def test_links_across_many_lists(spark):
    rows = np.random.default_rng(6).normal(size=(12_000, 8))  # 30 lists without clusters
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.9).sum(axis=1) - 1
    frame = spark.createDataFrame([(i, r, 1, "") for i, r in enumerate(rows.tolist())], SCHEMA)
    got = {r.vec_id: r.n_links for r in embedding_links(frame).collect()}
    found = np.array([got[i] for i in range(len(rows))])
    assert (found <= links).all()
    assert found.sum() >= 0.9999 * links.sum()
