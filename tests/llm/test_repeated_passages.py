"""Cut passages against a look at every window."""

import hashlib
import random

import plain_versions

from shelfline.llm.repeated_passages import cut_repeated_passages

SCHEMA = "doc_id long, text string, run string, first int"  # the last two clash with names used inside


def documents() -> dict[int, str | None]:
    pick = random.Random(2)
    word = lambda: f"w{pick.randrange(3000)}"
    shared = [[word() for _ in range(n)] for n in (12, 13, 14, 60)]
    docs: dict[int, str | None] = {}
    for d in range(60):
        text = [word() for _ in range(pick.randrange(5, 80))]
        for passage in pick.sample(shared, 2):
            at = pick.randrange(len(text))
            text[at:at] = passage
        docs[d * 3] = pick.choice([" ", "\n", " \t "]).join(text)
    docs |= {200: docs[0], 201: docs[0], 202: None, 203: "", 204: " \n", 205: "a b", 206: "a b", 207: "x " * 40}
    return docs | {208: "x " * 9_000 + "end", 209: " ".join(word() for _ in range(20_000)) + " " + docs[3]}


def test_equals_every_window(spark):
    docs = documents()
    frame = spark.createDataFrame([(d, t, "r", 1) for d, t in docs.items()], SCHEMA).repartition(5)
    got = {r.doc_id: (r.n_words, r.n_removed, hashlib.sha256(" ".join(plain_versions.words(r.text)).encode()).hexdigest())
           for r in cut_repeated_passages(frame).collect()}
    assert got == plain_versions.cut_passages(docs, 13)


def test_what_is_left_keeps_its_blanks(spark):
    passage = " ".join(f"p{i}" for i in range(13))
    frame = spark.createDataFrame([(1, passage, "", 0), (2, f"before\n\n{passage}\nafter  all", "", 0)], SCHEMA)
    assert {r.doc_id: r.text for r in cut_repeated_passages(frame).collect()} == {1: passage, 2: "before\n\nafter  all"}


def test_repeats_inside_one_document_stay(spark):
    text = " ".join(f"p{i}" for i in range(20))
    rows = [(1, f"{text} {text}", "", 0), (5, text + " z", "", 0), (5, text + " z", "", 0), (None, text, "", 0)]
    got = cut_repeated_passages(spark.createDataFrame(rows, SCHEMA)).select("doc_id", "n_removed").collect()
    assert sorted(map(tuple, got), key=str) == [(1, 0), (5, 20), (5, 20), (None, 0)]


def test_no_rows(spark):
    assert cut_repeated_passages(spark.createDataFrame([], SCHEMA)).count() == 0
