"""Quality counts against plain ones; both models on texts and labels made up for the tests."""

import random

import plain_versions

from shelfline.llm.quality_rules import COUNTS, MORE, fit_forest, quality_rules
from shelfline.llm.toxicity import toxicity

DOCS = "doc_id long, text string, good string, score string"  # the last two clash with names used inside
ODD = [None, "", " \n", "# $ % & | < >", "a a a a a a a a a a a a", "line one\nline one\n\nline one", "x" * 50_000,
       "one two three four five six seven eight nine ten eleven", "é ü\u00a0ö ñ " * 20]


def prose(pick: random.Random, words: int) -> str:
    return " ".join("".join(pick.choices("etaoinshrdlu", k=pick.randrange(2, 9))) for _ in range(words))


def test_counts_and_verdicts(spark):
    pick = random.Random(5)
    good = [prose(pick, pick.randrange(60, 300)) for _ in range(300)]
    junk = [" ".join("#$%|<"[i % 5] * 2 + prose(pick, 1) for i in range(80)) for _ in range(40)]
    texts = dict(enumerate([*ODD, *good, *junk]))
    docs = spark.createDataFrame([(i, t, "", "") for i, t in texts.items()], DOCS)
    n = len(ODD)
    labels = spark.createDataFrame([(i, int(i < n + 300), None) for i in range(n, len(texts), 2)] + [(0, None, 1)],
                                   "doc_id long, quality int, toxic int")
    got = {r.doc_id: r for r in quality_rules(docs, labels).collect()}
    for i, text in texts.items():
        r = got[i]
        counts = r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words
        assert counts == plain_versions.quality_counts(text)
        assert r.base_failed == (r.n_words < 10 or 100 * r.n_repeat_words > 20 * r.n_words)
        assert not (r.base_failed and r.kept)
    unseen = range(n + 1, len(texts), 2)
    assert sum(got[i].kept for i in unseen if i < n + 300) >= 145
    assert not any(got[i].kept for i in unseen if i >= n + 300)
    unlabelled = quality_rules(docs, labels.limit(0)).collect()
    assert all(r.kept != r.base_failed for r in unlabelled)
    assert quality_rules(docs.limit(0), labels).count() == 0


def test_the_forest_learns_from_every_labelled_text(spark):
    rows = spark.range(30_000).selectExpr(*[f"100 + id % {7 + i} as {c}" for i, c in enumerate([*COUNTS, *MORE])],
                                          "int(id % 10 != 0) as good")
    forest = fit_forest(rows.repartition(3))
    assert forest.usual == 27_000
    assert (forest.value == fit_forest(rows.repartition(5)).value).all()


def test_unseen_misspellings_are_toxic(spark):
    pick = random.Random(8)
    insults = ["grumbleface", "snotwaffle", "dunderhead", "blockbrain"]  # made up for the test

    def text(insult: str | None) -> str:
        words = prose(pick, 60).split()
        if insult:
            for _ in range(3):
                words.insert(pick.randrange(30), insult)
        return " ".join(words)
    labelled = spark.createDataFrame([(text(pick.choice(insults)), 1) for _ in range(300)]
                                     + [(text(None), 0) for _ in range(600)] + [(None, 1), ("x", None)],
                                     "text string, toxic int")
    spelt = [text(w) for w in ("grumblefaces", "snotwafle", "dunderheads", "blockbrains") for _ in range(10)]
    docs = [*spelt, *(text(None) for _ in range(100)), None, "", " \n", "word"]
    frame = spark.createDataFrame([(i, t, "", "") for i, t in enumerate(docs)], DOCS)
    got = {r.doc_id: r for r in toxicity(frame, labelled).collect()}
    assert sum(got[i].predicted for i in range(40)) >= 36
    assert sum(got[i].predicted for i in range(40, len(docs))) <= 5
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in got.values())
    assert not any(got[i].predicted for i in range(140, 144))
    assert toxicity(frame, labelled.where("toxic = 0")).where("predicted = 1").count() == 0
    assert toxicity(frame.limit(0), labelled).count() == 0


def test_long_texts_train_the_model(spark):
    pick = random.Random(9)
    insult = "grumbleface"  # made up for the test

    def text(toxic: bool) -> str:
        words = prose(pick, 700).split()
        for _ in range(6 * toxic):
            words.insert(pick.randrange(30), insult)
        return " ".join(words)
    labelled = spark.createDataFrame([(text(i % 3 == 0), int(i % 3 == 0)) for i in range(300)], "text string, toxic int")
    assert labelled.where("length(text) <= 2500").count() == 0
    docs = spark.createDataFrame([(i, text(i < 20), "", "") for i in range(60)], DOCS)
    got = {r.doc_id: r.predicted for r in toxicity(docs, labelled).collect()}
    assert sum(got[i] for i in range(20)) >= 18
    assert sum(got[i] for i in range(20, 60)) <= 2
