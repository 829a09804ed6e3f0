"""Exact top-k search against comparing each query with every vector."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from shelfline.llm import top_products as T

SCHEMA = "vec_id long, embedding array<double>, score string"


def plain(rows, queries, k):
    whole = {i: [math.floor(256 * x) for x in v] for i, v, _ in rows
             if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for q in sorted(set(queries) & set(whole)):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)[:k]
        out += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores, 1)]
    return out


def search(spark, rows, queries, k=5):
    vectors = spark.createDataFrame(rows, SCHEMA)
    found = T.top_products(vectors, vectors.where(vectors.vec_id.isin(queries)), k)
    return sorted(tuple(r) for r in found.collect())


def test_odd_vectors_and_ties(spark):
    nan, inf = float("nan"), float("inf")
    vectors = [[1.0, 0.5], [1.0, 0.5], [0.0, 0.0], [-1.0, 0.3], None, [nan, 1.0], [1.0, None], [inf, 0.0], [], [0.001], [-0.001, 2.0, 1.0]]
    rows = [(i, v, "x") for i, v in enumerate(vectors)] + [(None, [1.0, 1.0], "x")]
    assert search(spark, rows, list(range(11)), 3) == plain(rows, list(range(11)), 3)
    assert search(spark, rows[:1], [0]) == []
    assert search(spark, [], [0]) == []


@pytest.mark.parametrize("scale", [1.0, 1e6])
def test_many_shards(spark, monkeypatch, scale):
    monkeypatch.setattr(T, "SHARD", 150)
    monkeypatch.setattr(T, "QUERIES", 20)
    monkeypatch.setattr(T, "SAMPLE", 100)
    random.seed(3)
    centres = [[random.gauss(0, scale) for _ in range(24)] for _ in range(12)]
    rows = [(i, [x + random.gauss(0, 0.3 * scale) for x in random.choice(centres)], "x") for i in range(900)]
    asked = list(range(0, 900, 15))
    assert search(spark, rows, asked) == plain(rows, asked, 5)


def test_non_essential_dimensions_are_not_read(monkeypatch):
    random = np.random.default_rng(2)
    vectors = random.integers(-3, 4, (40, 5_000))
    vectors[:2, 7] = 100
    shard = T.Shard(np.arange(5_000), vectors)
    ids, scores = shard.best(-1, vectors[:, 7], 1, int(vectors[:, 7] @ vectors[:, 7]))
    assert ids.tolist() == [7]
    shard.real[2:, :7] = np.nan  # of vectors that cannot win, only the essential dimension is read
    assert shard.best(-1, vectors[:, 7], 1, int(vectors[:, 7] @ vectors[:, 7]))[0].tolist() == [7]
