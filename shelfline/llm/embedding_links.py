"""Near-duplicate embeddings by product quantisation.

A bounded sample fits coarse centres and, for what is left after taking a centre
off, small codebooks for groups of dimensions. Every vector is then put in its
centre's list with its codes. Each vector searches the lists nearest to it, as
many as a sample of vectors needs to find all its links in the whole table:
table lookups on the codes give close similarities, and the few pairs that can
reach the limit are compared exactly.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.llm.components import connected_components

Batches = Iterator[pa.RecordBatch]

#: Vectors, at most, that fit the index, and centres at most.
SAMPLE, CENTRES = 20_000, 2_048
#: Vectors that a list has on average, lists that each vector searches at least, and rows of a task's block.
LIST_SIZE, PROBES, BLOCK = 400, 8, 2_048
#: Vectors compared with all others to see how many lists a search needs.
QUERIES = 1_000
#: Dimensions that share a code, and codewords for them.
GROUP, WORDS = 4, 256

Index = tuple[np.ndarray, np.ndarray]


def _k_means(rows: np.ndarray, k: int, random: np.random.Generator, turns: int = 8) -> np.ndarray:
    centres = rows[random.choice(len(rows), min(k, len(rows)), replace=False)].copy()
    for _ in range(turns):
        near = _nearest(rows, centres)
        size = np.bincount(near, minlength=len(centres))
        for d in range(rows.shape[1]):
            total = np.bincount(near, rows[:, d], len(centres))
            centres[:, d] = np.where(size > 0, total / np.maximum(size, 1), centres[:, d])
    return centres


def _nearest(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    half = (centres ** 2).sum(axis=1) / 2
    return np.concatenate([np.argmax(rows[k:k + 4096] @ centres.T - half, axis=1)
                           for k in range(0, len(rows), 4096)] or [np.zeros(0, np.int64)])


def fit(rows: np.ndarray, lists: int) -> Index:
    """Centres, and codebooks (group, codeword, dimension) of the residuals, for rows of length one."""
    random = np.random.default_rng(1)
    centres = _k_means(rows, lists, random)
    rest = rows - centres[_nearest(rows, centres)]
    books = [_k_means(rest[:, k:k + GROUP], WORDS, random, 5) for k in range(0, rows.shape[1], GROUP)]
    return centres, np.stack([np.pad(b, ((0, WORDS - len(b)), (0, 0)), mode="edge") for b in books])


def _encode(rest: np.ndarray, books: np.ndarray) -> np.ndarray:
    return np.stack([_nearest(rest[:, GROUP * k:GROUP * (k + 1)], b) for k, b in enumerate(books)], axis=1)


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows of length one; shorter ones end in zeros."""
    size = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), width))
    place = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
    out[np.repeat(np.arange(len(size)), size), place] = column.flatten().to_numpy()
    out /= np.abs(out).max(axis=1, keepdims=True)
    return out / np.sqrt((out ** 2).sum(axis=1, keepdims=True))


def _depths(index: Index, width: int, queries: np.ndarray, least: float) -> Callable[[Batches], Batches]:
    """The most lists that a query must search to find all its links among these vectors."""
    def run(batches: Batches) -> Batches:
        centres, _ = index
        half = (centres ** 2).sum(axis=1) / 2
        rank = np.argsort(np.argsort(half - queries @ centres.T, axis=1, kind="stable"), axis=1)
        depth = 0
        for batch in batches:
            for first in range(0, len(batch), 2048):
                rows = _matrix(batch.column(0).slice(first, 2048), width)
                query, row = np.nonzero(queries @ rows.T >= least)
                depth = max(depth, rank[query, _nearest(rows, centres)[row]].max(initial=-1) + 1)
        yield pa.record_batch([pa.array([depth], pa.int64())], ["depth"])
    return run


def _route(index: Index, width: int, probes: int) -> Callable[[Batches], Batches]:
    """A row for each list that a vector searches; `home` marks the one that it is in."""
    def run(batches: Batches) -> Batches:
        centres, _ = index
        half = (centres ** 2).sum(axis=1) / 2
        for batch in batches:
            for first in range(0, len(batch), 2048):
                part = batch.slice(first, 2048)
                near = np.argsort(half - _matrix(part.column(2), width) @ centres.T, axis=1, kind="stable")[:, :probes]
                row = pa.array(np.repeat(np.arange(len(part)), probes))
                home = np.tile(np.arange(probes) == 0, len(part))
                yield pa.record_batch([*(c.take(row) for c in part.columns), pa.array(near.ravel()), pa.array(home)],
                                      ["vec", "copies", "embedding", "list", "home"])
    return run


def _block_components(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Component numbers of the rows and columns of a block of links."""
    n = len(linked)
    row, column = np.arange(n), np.full(linked.shape[1], n)
    while True:
        column_now = np.minimum(column, np.where(linked, row[:, None], n).min(axis=0, initial=n))
        row_now = np.minimum(row, np.where(linked, column_now, n).min(axis=1, initial=n))
        if np.array_equal(row, row_now) and np.array_equal(column, column_now):
            return row, column
        row, column = row_now, column_now


def _search(index: Index, width: int, least: float) -> Callable[[pa.Table], pa.Table]:
    """Per searching vector its links in a block of a list; rows (vec, root) join what is linked."""
    def run(table: pa.Table) -> pa.Table:
        member = table["member"].to_numpy()
        vectors = _matrix(table["embedding"].combine_chunks(), width)
        ids, copies = table["vec"].to_numpy(), table["copies"].to_numpy()
        x, q = vectors[member], vectors[~member]
        if not len(x) or not len(q):
            return pa.table({"vec": ids[:0], "root": ids[:0], "links": ids[:0]})
        centres, books = index
        centre = centres[table["list"][0].as_py()]
        codes = _encode(x - centre, books)
        quantised = centre + np.concatenate([b[c] for b, c in zip(books, codes.T)], axis=1)
        error = x - quantised
        # For a link |x - q| <= reach, so q.error <= x.error + reach |error|.
        reach = math.sqrt(2 - 2 * least)
        slack = (x * error).sum(axis=1) + reach * np.sqrt((error ** 2).sum(axis=1))
        close = np.repeat((q @ centre)[:, None], len(x), axis=1)
        for k, book in enumerate(books):
            close += (q[:, GROUP * k:GROUP * (k + 1)] @ book.T)[:, codes[:, k]]
        i, j = np.nonzero(close + slack >= least - 1e-9)
        linked = np.zeros(close.shape, dtype=bool)
        for k in range(0, len(i), 100_000):
            a, b = i[k:k + 100_000], j[k:k + 100_000]
            linked[a, b] = np.einsum("nd,nd->n", q[a], x[b]) >= least
        row, column = _block_components(linked)
        root = ids[~member]
        joined = column < len(root)
        return pa.table({"vec": np.concatenate([root, ids[member][joined]]),
                         "root": np.concatenate([root[row], root[column[joined]]]),
                         "links": np.concatenate([linked @ copies[member], np.zeros(joined.sum(), np.int64)])})
    return run


def embedding_links(vectors: DataFrame, least: float = 0.9, vec_id: str = "vec_id",
                    embedding: str = "embedding") -> DataFrame:
    """Link vectors whose cosine, in double precision, is at least `least`.

    Returns vec_id, n_links (other rows linked directly), component_id (the
    smallest id reachable, itself included) and kept (whether that is the row's
    own id), one row for each row of `vectors`. Equal vectors are searched once.
    A vector that is null, empty, all zero or holds a null or non-finite number
    links with nothing, as does a row without an id. Shorter vectors count as
    ending in zeros. Other columns are ignored.
    """
    rows = vectors.select(F.col(vec_id).cast("long").alias("vec"),
                          F.col(embedding).cast("array<double>").alias("embedding"))
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    usable = F.coalesce(F.col("vec").isNotNull() & sound & F.exists("embedding", lambda x: x != 0), F.lit(False))
    rows = rows.withColumn("embedding", F.when(usable, F.col("embedding")))
    distinct = (rows.where(F.col("embedding").isNotNull()).groupBy("embedding")
                .agg(F.min("vec").alias("vec"), F.count("*").alias("copies"))
                .select("vec", "copies", "embedding").checkpoint())
    n, width = distinct.agg(F.count("*"), F.max(F.size("embedding"))).first()
    out = rows.select(F.col("vec").alias(vec_id), F.lit(0).cast("long").alias("n_links"),
                      F.col("vec").alias("component_id"), F.lit(True).alias("kept"))
    if not n:
        return out
    width = GROUP * math.ceil(width / GROUP)
    sample = distinct.orderBy(F.xxhash64("vec"), "vec").limit(SAMPLE).toArrow().combine_chunks()
    sample = _matrix(sample["embedding"].chunk(0), width)
    index = fit(sample, min(math.ceil(n / LIST_SIZE), CENTRES))
    probes = lists = len(index[0])
    if lists > PROBES:
        depths = distinct.select("embedding").mapInArrow(_depths(index, width, sample[:QUERIES], least), "depth long")
        probes = max(PROBES, depths.agg(F.max("depth")).first()[0])

    routed = distinct.mapInArrow(_route(index, width, probes), "vec long, copies long, embedding array<double>, list long, "
                                                       "home boolean")
    sizes = routed.groupBy("list").agg(F.ceil(F.sum(F.col("home").cast("int")) / BLOCK).alias("own"),
                                       F.ceil(F.count("*") / BLOCK).alias("others"))
    # Every block of a list's members meets every block of the vectors that search it.
    routed = routed.join(F.broadcast(sizes), "list")
    spread = lambda n: F.sequence(F.lit(0).cast("long"), F.greatest(n - 1, F.lit(0)))
    members = (routed.where("home").withColumn("own", F.pmod(F.xxhash64("vec"), F.greatest("own", F.lit(1))))
               .withColumn("others", F.explode(spread(F.col("others")))).withColumn("member", F.lit(True)))
    searching = (routed.withColumn("others", F.pmod(F.xxhash64("vec"), F.greatest("others", F.lit(1))))
                 .withColumn("own", F.explode(spread(F.col("own")))).withColumn("member", F.lit(False)))
    found = (members.unionByName(searching).groupBy("list", "own", "others")
             .applyInArrow(_search(index, width, least), "vec long, root long, links long").checkpoint())
    links = found.groupBy("vec").agg((F.sum("links") - 1).alias("links"))
    joined = connected_components(found, "vec", "root").withColumnRenamed("node", "vec")
    classes = (distinct.select("vec", "embedding").join(links, "vec").join(joined, "vec", "left")
               .select("embedding", "links", F.coalesce("component", "vec").alias("component")))
    component = F.coalesce("component", "vec")
    return (rows.join(classes, "embedding", "left")
            .select(F.col("vec").alias(vec_id), F.coalesce("links", F.lit(0)).alias("n_links"),
                    component.alias("component_id"), F.coalesce(component == F.col("vec"), F.lit(True)).alias("kept")))


def vector_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Links of all embeddings with a cosine of at least 0.9."""
    return embedding_links(spark.read.parquet(f"{folder}/embeddings.parquet"))
