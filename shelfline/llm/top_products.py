"""Exact nearest vectors by inner product of whole numbers, with MaxScore.

Vectors are cut into shards that keep, for each dimension, a column of all
components and their extremes. For a query each dimension then has a bound on what
it can add to a score. The dimensions with the least bounds, as long as they could
not lift a vector over the score to beat, are non-essential: only the columns of
the others are read through, and the rest is looked up for the vectors that are
still competitive. The best of each shard are merged.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

Batches = Iterator[pa.RecordBatch]

#: Vectors of a shard, queries that visit it together, and vectors that give each query a first score to beat.
SHARD, QUERIES, SAMPLE = 16_384, 4_096, 4_096
#: Dimensions that are looked up between two checks of which vectors are still competitive.
LOOKUP = 8
#: Whole numbers up to here are exact in double precision.
EXACT = 2.0 ** 53


def _matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as columns, a row for each dimension; shorter vectors end in zeros."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    size = np.diff(column.offsets.to_numpy())
    out = np.zeros((width, len(column)), np.int64)
    place = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
    out[place, np.repeat(np.arange(len(size)), size)] = column.flatten().to_numpy()
    return out


class Shard:
    """Vectors by dimension, with the least and greatest component of each."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[:, order]
        self.low, self.high = self.vectors.min(axis=1, initial=0), self.vectors.max(axis=1, initial=0)
        self.reach = float(np.abs(self.vectors).max(initial=0)) * len(vectors)
        self.real = self.vectors.astype(np.float64)

    def best(self, own: int, query: np.ndarray, k: int, beat: int | None) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of up to k vectors other than the query's own, those with a score below `beat` left out."""
        exact = self.reach * float(np.abs(query).max(initial=0)) < EXACT
        vectors, query = (self.real, query.astype(np.float64)) if exact else (self.vectors, query)
        bound = np.maximum(query * self.low, query * self.high)
        order = np.argsort(-bound, kind="stable")
        rest = np.append(np.cumsum(bound[order][::-1])[::-1], 0)  # what the dimensions from here on can add
        beat = -math.inf if beat is None else beat
        if rest[0] < beat:
            return self.ids[:0], self.ids[:0]
        essential = int(np.argmax(rest < beat)) if (rest < beat).any() else len(order)
        score = query[order[:essential]] @ vectors[order[:essential]]
        alive = np.flatnonzero((score + rest[essential] >= beat) & (self.ids != own))
        score = score[alive]
        for first in range(essential, len(order), LOOKUP):
            some = order[first:first + LOOKUP]
            score = score + query[some] @ vectors[np.ix_(some, alive)]
            left = score + rest[min(first + LOOKUP, len(order))] >= beat
            alive, score = alive[left], score[left]
        if len(score) > k:
            least = np.partition(score, len(score) - k)[len(score) - k]
            alive, score = alive[score >= least], score[score >= least]
        first = np.argsort(-score, kind="stable")[:k]
        return self.ids[alive[first]], score[first].astype(np.int64)


def _first_scores(ids: np.ndarray, vectors: np.ndarray, k: int) -> Callable[[Batches], Batches]:
    """Adds to each query the k-th best score among the sample, which the true result reaches at least."""
    def run(batches: Batches) -> Batches:
        shard = Shard(ids, vectors)
        for batch in batches:
            queries = _matrix(batch.column(1), len(vectors))
            beat = []
            for own, query in zip(batch.column(0).to_pylist(), queries.T):
                _, scores = shard.best(own, query, k, None)
                beat.append(int(scores[-1]) if len(scores) == k else None)
            yield pa.record_batch([*batch.columns, pa.array(beat, pa.int64())], ["vec", "parts", "beat"])
    return run


def _visit(width: int, k: int) -> Callable[[pa.Table], pa.Table]:
    """The best of one shard for each of the queries that visit it."""
    def run(table: pa.Table) -> pa.Table:
        asks = table["asks"].to_numpy()
        ids, vectors, beat = table["vec"].to_numpy(), _matrix(table["parts"], width), table["beat"].to_pylist()
        shard = Shard(ids[~asks], vectors[:, ~asks])
        found = [(ids[q], *shard.best(ids[q], vectors[:, q], k, beat[q])) for q in np.flatnonzero(asks)]
        sizes = [len(f[1]) for f in found]
        joined = [np.concatenate([f[c] for f in found] or [ids[:0]]) for c in (1, 2)]
        return pa.table({"query_id": np.repeat(np.array([f[0] for f in found], np.int64), sizes), "vec_id": joined[0], "score": joined[1]})
    return run


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 5, scale: int = 256, vec_id: str = "vec_id",
                 embedding: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): the k vectors with the greatest inner product for each query.

    Components x count as floor(scale * x), so scores are whole numbers and exact.
    Equal scores go to the smaller id. A query does not find rows with its own id;
    with fewer than k others it finds all. Vectors that are null or hold a null or
    non-finite component take no part, nor do rows without an id; shorter vectors
    count as ending in zeros. Repeated rows are found once each. Other columns are
    ignored.
    """
    def whole(rows: DataFrame) -> DataFrame:
        parts = F.col(embedding).cast("array<double>")
        sound = F.forall(parts, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
        return rows.where(sound & F.col(vec_id).isNotNull()).select(
            F.col(vec_id).cast("long").alias("vec"), F.transform(parts, lambda x: F.floor(x * scale)).alias("parts"))

    rows, asking = whole(vectors), whole(queries)
    n, width = rows.agg(F.count("*"), F.max(F.size("parts"))).first()
    m, longest = asking.agg(F.count("*"), F.max(F.size("parts"))).first()
    if not n or not m:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    width = max(width, longest)
    sample = rows.orderBy(F.xxhash64("vec"), "vec").limit(SAMPLE).toArrow()
    first = _first_scores(sample["vec"].to_numpy(), _matrix(sample["parts"], width), k)
    asking = asking.mapInArrow(first, "vec long, parts array<long>, beat long")

    # Each shard meets each group of queries in a task of its own.
    shards, groups = math.ceil(n / SHARD), math.ceil(m / QUERIES)
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    members = rows.select("vec", "parts", F.lit(None).cast("long").alias("beat"), F.lit(False).alias("asks"),
                          F.pmod(F.xxhash64("vec"), F.lit(shards)).cast("int").alias("shard"), every(groups).alias("group"))
    asking = asking.select("vec", "parts", "beat", F.lit(True).alias("asks"), every(shards).alias("shard"),
                           F.pmod(F.xxhash64("vec"), F.lit(groups)).cast("int").alias("group"))
    best = members.unionByName(asking).groupBy("shard", "group").applyInArrow(
        _visit(width, k), "query_id long, vec_id long, score long")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def vector_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five best vectors for every fiftieth vector, among all."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return top_products(vectors, vectors.where("vec_id % 50 = 0"))
