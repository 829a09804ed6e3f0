"""Language-model scores: the counted part exactly, the neural part on texts it has not seen."""

import itertools
import random

import plain_versions
import pytest

from shelfline.llm import language_model
from shelfline.llm.language_model import score_texts

SCHEMA = "doc_id long, text string, n long, code string"  # the last two clash with names used inside


def test_counted_scores_and_word_order(spark):
    pick = random.Random(9)
    after = {w: [f"v{(7 * w + k) % 60}" for k in range(3)] for w in range(60)}  # three words can follow each

    def text(n: int) -> str:
        words = ["v0"]
        for _ in range(n):
            words.append(pick.choice(after[int(words[-1][1:])]))
        return " ".join(words)
    seen = {i: text(40) for i in range(400)}
    new = {1000 + i: text(40) for i in range(50)}
    odd = {2000: None, 2001: "", 2002: "V1 v1 unseen", 2003: " \n"}
    frame = lambda docs: spark.createDataFrame([(i, t, 1, "") for i, t in docs.items()], SCHEMA)
    got = {r.doc_id: r for r in score_texts(frame(new | odd), frame(seen)).collect()}
    for i, want in plain_versions.unigram_scores(new | odd, list(seen.values())).items():
        r = got[i]
        assert (r.n_tokens, r.n_known, r.train_tokens, r.base_score) == (*want[:3], pytest.approx(want[3]))
    assert sum(got[i].score for i in new) > 0.75 * sum(got[i].base_score for i in new)
    assert score_texts(frame(odd), frame(odd).limit(0)).where("n_known > 0").count() == 0
    assert score_texts(frame(odd).limit(0), frame(seen)).count() == 0


def test_probabilities_of_all_texts_add_up_to_one(spark):
    seen = ["a", "b a", "", "a b", "a", "", "b", "a a"] * 20 + ["once"]
    every = [" ".join(t) for n in range(6) for t in itertools.product(["a", "b", "once", "unseen"], repeat=n)]
    frame = lambda texts: spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    total = sum(10 ** r.score for r in score_texts(frame(every), frame(seen)).collect())
    assert 0.97 < total < 1.0001  # the rest are longer texts


def test_joined_words_score_like_held_ones(spark, monkeypatch):
    pick = random.Random(4)
    texts = [" ".join(f"w{int(1400 * pick.random() ** 1.2)}" for _ in range(300)) for _ in range(250)]
    # Ids may be repeated or missing: each row has the score of its own text.
    docs = spark.createDataFrame([(7, texts[0]), (7, texts[1]), (None, texts[2]), (None, "w1399 w1398 unseen")],
                                 "doc_id long, text string")
    training = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")

    def scores() -> list[float]:
        rows = score_texts(docs, training).collect()
        return [x for r in sorted(rows, key=lambda r: r.base_score) for x in (r.n_tokens, r.n_known, r.base_score, r.score)]
    held = scores()
    monkeypatch.setattr(language_model, "HELD_WORDS", 1050)
    assert scores() == pytest.approx(held, rel=1e-4)
