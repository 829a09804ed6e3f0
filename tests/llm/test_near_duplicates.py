"""Near-duplicate groups against all pairs compared in full."""

import random

import plain_versions
import pytest

from shelfline.llm.near_duplicates import near_duplicates

SCHEMA = "doc_id long, text string, sketch string, node int"  # the last two clash with names used inside


def written(seed: int, words: int) -> list[str]:
    pick = random.Random(seed)
    return [f"w{pick.randrange(5000)}" for _ in range(words)]


def documents() -> dict[int, str | None]:
    pick, docs = random.Random(1), {}
    for group in range(12):
        base = written(group, 120)
        for copy in range(4):
            text = list(base)
            for _ in range(copy * 2):  # up to six changed words: on both sides of the threshold
                text[pick.randrange(len(text))] = f"x{pick.randrange(10**6)}"
            docs[100 + len(docs)] = " ".join(text)
    many = written(99, 80)
    for copy in range(150):  # more near copies than a node compares
        text = list(many)
        text[copy % 80] = f"y{copy}"
        docs[1000 + copy] = " ".join(text)
    odd = [None, "", " \n\t", "one", "ONE", "one two", "One  two", "é ü", "É ü", "a\u00a0b c d e f", " ".join(written(5, 30_000))]
    return docs | dict(enumerate(odd)) | {900: docs[100], 901: docs[100].upper()}


@pytest.mark.parametrize(("words", "percent"), [(5, 80), (3, 85)])
def test_equals_all_pairs(spark, words, percent):
    docs = documents()
    frame = spark.createDataFrame([(d, t, "s", 1) for d, t in docs.items()], SCHEMA).repartition(4)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(frame, words, percent).collect()}
    assert got == plain_versions.near_duplicates(docs, words, percent)


def test_repeated_and_missing_ids(spark):
    text = " ".join(written(3, 40))
    frame = spark.createDataFrame([(7, text, "", 0), (7, text, "", 0), (None, text, "", 0), (9, text, "", 0)], SCHEMA)
    got = sorted(near_duplicates(frame).select("doc_id", "component_id", "kept").collect(), key=str)
    assert [tuple(r) for r in got] == [(7, 7, True), (7, 7, True), (9, 7, False), (None, None, True)]


def test_no_rows(spark):
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
