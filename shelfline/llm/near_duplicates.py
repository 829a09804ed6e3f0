"""Near-duplicate documents by a chosen-path set similarity join.

A document is the set of its distinct word shingles. Documents with equal sets
form a class, of which only the smallest id goes on. Several independent trees
branch those ids: a node picks one or two places of the documents' MinHash
sketches and deals its documents out by the values there, so similar documents
go the same way more often than not. A node of few documents is compared
exhaustively by sketch. In a larger node all are compared with one of them, the
lead; those like it stay with it, and the others branch again. What the trees
bring together is then confirmed on the full shingle sets of the whole texts.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.llm.components import connected_components, local_components
from shelfline.llm.words import mix, window_codes, word_slices

#: Values in a MinHash sketch.
PLACES = 64
#: Independent trees. Two documents just at the threshold share a node of the
#: second level in one tree with a chance of 0.77, so eight trees miss 1 in 100,000.
TREES = 8
#: Levels that are branched before node sizes are looked at.
FIRST_LEVEL = 2
#: Documents in a node that is compared rather than branched.
NODE_SIZE = 40
#: Shingles, and documents, that one task confirms at a time.
BLOCK_SHINGLES, BLOCK_DOCS = 600_000, 1_000

_RNG = np.random.default_rng(7)
_FACTOR = _RNG.integers(1, 2**32, PLACES, dtype=np.uint32) | np.uint32(1)
_SHIFT = _RNG.integers(1, 2**32, PLACES, dtype=np.uint32)


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """Each text's distinct shingles as sorted hashes. A text with fewer words is one shingle."""
    for s in word_slices(texts, lower=True):
        codes = window_codes(s.code, words)
        for a, b in zip(s.bounds[:-1].tolist(), s.bounds[1:].tolist()):
            if b - a >= words:
                yield np.unique(codes[a:b - words + 1])
            else:
                yield window_codes(s.code[a:b], b - a, seed=b - a) if b > a else np.zeros(0, np.uint64)


def sketch(shingles: np.ndarray) -> np.ndarray:
    low = np.full(PLACES, 2**32 - 1, dtype=np.uint32)
    for k in range(0, len(shingles), 1 << 15):
        part = (shingles[k:k + (1 << 15)] >> np.uint64(32)).astype(np.uint32)
        np.minimum(low, (_FACTOR[:, None] * part + _SHIFT[:, None]).min(axis=1), out=low)
    return low


def _describe(words: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, a, b, sketches = [], [], [], []
            for s in shingle_sets(batch.column(1), words):
                size.append(len(s))
                a.append(int(s.sum(dtype=np.uint64).view(np.int64)))
                b.append(int(mix(s).sum(dtype=np.uint64).view(np.int64)))
                sketches.append(sketch(s).tobytes() if len(s) else None)
            yield pa.record_batch([batch.column(0), pa.array(size, pa.int64()), pa.array(a, pa.int64()),
                                   pa.array(b, pa.int64()), pa.array(sketches, pa.binary())],
                                  ["doc", "n_shingles", "print_a", "print_b", "sketch"])
    return run


def _sketches(column: pa.Array) -> np.ndarray:
    joined = b"".join(column.to_pylist())
    return np.frombuffer(joined, dtype=np.uint32).reshape(-1, PLACES)


#: Columns of a row that hold four bits of each place of its document's sketch, 16 places each.
BITS = [f"bits{k}" for k in range(PLACES // 16)]


def sketch_bits(sketches: np.ndarray) -> list[np.ndarray]:
    """The columns BITS. Of places that differ, 15 in 16 have unlike bits."""
    four = (sketches >> np.uint32(2) & np.uint32(15)).astype(np.uint64).reshape(len(sketches), len(BITS), 16)
    return list(np.bitwise_or.reduce(four << np.arange(0, 64, 4, dtype=np.uint64), axis=2).view(np.int64).T)


def unlike_places() -> Column:
    """In how many places a row's bits differ from its lead's."""
    def count(name: str) -> Column:
        x = F.col(name).bitwiseXOR(F.col(f"lead_{name}"))
        some = reduce(Column.bitwiseOR, [F.shiftrightunsigned(x, k) for k in range(4)])
        return F.bit_count(some.bitwiseAND(F.lit(0x1111111111111111)))
    return reduce(Column.__add__, map(count, BITS))


def branch(node: np.ndarray, sketches: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Child nodes: (row, child). A node picks 1 / similarity places on average, at least one."""
    draw = mix(node)
    place = draw % np.uint64(PLACES)
    again = mix(draw + np.uint64(1))
    more = np.flatnonzero(again < np.uint64(min(1 / similarity - 1, 1) * (2**64 - 2**12)))
    other = (place[more] + np.uint64(1) + mix(again[more]) % np.uint64(PLACES - 1)) % np.uint64(PLACES)
    row = np.concatenate([np.arange(len(node)), more])
    place = np.concatenate([place, other])
    value = sketches[row, place.astype(np.int64)].astype(np.uint64)
    return row, mix(draw[row] ^ mix((place << np.uint64(32)) | value))


def _branches(similarity: float, levels: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Rows (doc, sketch) start at the trees' roots; rows (doc, sketch, node) at their node."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc, sketches = batch.column(0).to_numpy(), _sketches(batch.column(1))
            bits = sketch_bits(sketches)
            if batch.num_columns > 2:
                row, node = np.arange(len(doc)), batch.column(2).to_numpy().view(np.uint64)
            else:
                row = np.tile(np.arange(len(doc)), TREES)
                node = np.repeat(np.arange(1, TREES + 1, dtype=np.uint64), len(doc))
            for _ in range(levels):
                came, node = branch(node, sketches[row], similarity)
                row = row[came]
            yield pa.record_batch([pa.array(doc[row]), pa.array(node.view(np.int64)), *(pa.array(b[row]) for b in bits)],
                                  ["doc", "node", *BITS])
    return run


def _compare_nodes(least: float) -> Callable[[pa.Table], pa.Table]:
    """Links (a, b) that join the documents of each node whose sketches agree in `least` of all places."""
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("node").combine_chunks()
        node, doc = table["node"].to_numpy(), table["doc"].to_numpy()
        sketches = _sketches(table["sketch"])
        left, right = [], []
        for step in range(1, NODE_SIZE):
            i = np.flatnonzero(node[step:] == node[:-step])
            if not len(i):
                break
            alike = (sketches[i] == sketches[i + step]).sum(axis=1) >= least * PLACES
            left.append(i[alike])
            right.append(i[alike] + step)
        if not left:
            return pa.table({"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64())})
        label = local_components(len(doc), np.concatenate(left), np.concatenate(right))
        linked = np.flatnonzero(label != np.arange(len(doc)))
        return pa.table({"a": doc[linked], "b": doc[label[linked]]})
    return run


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of all intersections of the sets."""
    member = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    shingles = np.concatenate(sets)
    order = np.argsort(shingles, kind="stable")
    shingles, member = shingles[order], member[order]
    new = np.concatenate([[True], shingles[1:] != shingles[:-1]])
    column = np.cumsum(new) - 1
    shared = np.bincount(column) > 1
    keep = shared[column]
    column, member = (np.cumsum(shared) - 1)[column[keep]], member[keep]
    out = np.zeros((len(sets), len(sets)), np.float64)
    width = max(256, 4_000_000 // len(sets))
    for first in range(0, int(shared.sum()), width):
        a, b = np.searchsorted(column, [first, first + width])
        part = np.zeros((len(sets), width), np.float32)
        part[member[a:b], column[a:b] - first] = 1
        out += part @ part.T
    out[np.diag_indices(len(sets))] = [len(s) for s in sets]
    return out


def _confirm(words: int, percent: int) -> Callable[[pa.Table], pa.Table]:
    """Links (a, b) that join the documents of each group whose full sets are similar enough."""
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("family", "ascending"), ("doc", "ascending")]).combine_chunks()
        family, doc = table["family"].to_numpy(), table["doc"].to_numpy()
        text = table["text"].chunk(0) if table["text"].num_chunks else pa.array([], pa.string())
        starts = np.flatnonzero(np.concatenate([[True], family[1:] != family[:-1]])) if len(doc) else []
        a, b = [], []
        for first, last in zip(starts, [*starts[1:], len(doc)]):
            sets = list(shingle_sets(text.slice(first, last - first), words))
            both = overlaps(sets)
            size = np.array([len(s) for s in sets])
            i, j = [], []
            for k in range(0, len(sets), 256):  # some rows at a time, as the comparison makes several copies of them
                part = both[k:k + 256]
                row, column = np.nonzero(np.triu(100 * part >= percent * (size[k:k + 256, None] + size - part), k + 1))
                i.append(row + k)
                j.append(column)
            label = local_components(len(sets), np.concatenate(i), np.concatenate(j))
            linked = np.flatnonzero(label != np.arange(len(sets)))
            a.append(doc[first + linked])
            b.append(doc[first + label[linked]])
        none = np.zeros(0, np.int64)
        return pa.table({"a": np.concatenate([*a, none]), "b": np.concatenate([*b, none])})
    return run


def _candidate_links(classes: DataFrame, similarity: float) -> DataFrame:
    """Links (a, b) between documents that share a node of a tree and have similar sketches."""
    sketches = classes.select("doc", "sketch")
    # Deep enough for documents that share a fifth of their shingles to have gone apart.
    last_level = FIRST_LEVEL + math.ceil(math.log(max(sketches.count() / NODE_SIZE, 1), 5))
    # Unlike places to expect of two documents just at the threshold, and at most (two deviations above the mean)
    # of two that are both that close to a third. So whoever is near a document that stays with the lead is linked too.
    near = PLACES * (1 - similarity) * 15 / 16
    related = 2 * near + 2 * math.sqrt(2 * near * (1 - 2 * near / PLACES))
    level, compared, links = FIRST_LEVEL, [], []
    branched = ", ".join(f"{c} long" for c in ["doc", "node", *BITS])
    frontier = sketches.mapInArrow(_branches(similarity, FIRST_LEVEL), branched)
    while True:
        draw = F.xxhash64("doc", "node")
        sizes = frontier.groupBy("node").agg(F.count("*").alias("n"), F.min_by("doc", draw).alias("lead"),
                                             *[F.min_by(b, draw).alias(f"lead_{b}") for b in BITS]).where("n > 1")
        shared = (frontier.join(sizes, "node")
                  .select("node", "doc", "n", "lead", unlike_places().alias("unlike")).checkpoint())
        compared.append(shared.where(F.col("n") <= NODE_SIZE).select("node", "doc"))
        large = shared.where(F.col("n") > NODE_SIZE)
        if large.isEmpty():
            break
        to_lead = large.where("doc != lead").select(F.col("doc").alias("a"), F.col("lead").alias("b"), "unlike")
        if level == last_level:
            # Documents that agree this deep are nearly all copies: join them through one, and let the full sets decide.
            links.append(to_lead.drop("unlike"))
            break
        links.append(to_lead.where(F.col("unlike") <= related).drop("unlike"))
        frontier = (large.where(F.col("unlike") > near).select("doc", "node").join(sketches, "doc")
                    .select("doc", "sketch", "node").mapInArrow(_branches(similarity, 1), branched))
        level += 1
    rows = reduce(DataFrame.unionByName, compared)
    buckets = math.ceil(rows.count() / 50_000) or 1
    least = similarity - 5 * math.sqrt(similarity * (1 - similarity) / PLACES)
    links.append(rows.join(sketches, "doc")
                 .groupBy(F.pmod(F.xxhash64("node"), F.lit(buckets)).alias("bucket"))
                 .applyInArrow(_compare_nodes(least), "a long, b long"))
    return reduce(DataFrame.unionByName, links)


def _confirmed_links(docs: DataFrame, classes: DataFrame, families: DataFrame, words: int, percent: int) -> DataFrame:
    """Of each family of possible near duplicates, links that join those similar on their full sets.

    A large family is cut into blocks, and each pair of blocks is a group of its own.
    """
    members = families.select(F.col("node").alias("doc"), F.col("component").alias("family"))
    members = members.join(classes.select("doc", "n_shingles"), "doc")
    sizes = members.groupBy("family").agg(
        F.greatest(F.ceil(F.count("*") / BLOCK_DOCS), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES)).alias("blocks"))
    buckets = math.ceil((members.agg(F.sum("n_shingles")).first()[0] or 0) / BLOCK_SHINGLES) or 1
    own = F.pmod(F.xxhash64("doc"), F.col("blocks"))
    other = F.explode(F.transform(F.sequence(F.lit(0), F.greatest(F.col("blocks") - 2, F.lit(0))),
                                  lambda k: F.when(k >= F.col("own"), k + 1).otherwise(k)))
    placed = (members.join(sizes, "family").withColumn("own", own).withColumn("other", other)
              .withColumn("group", F.when(F.col("blocks") == 1, F.struct(
                  F.pmod(F.xxhash64("family"), F.lit(buckets)).alias("x"), F.lit(-1).cast("long").alias("y"),
                  F.lit(-1).cast("long").alias("z")))
                  .otherwise(F.struct(F.col("family").alias("x"), F.least("own", "other").cast("long").alias("y"),
                                      F.greatest("own", "other").cast("long").alias("z")))))
    return (placed.select("doc", "family", "group")
            .join(docs, "doc")
            .groupBy("group").applyInArrow(
                lambda t: _confirm(words, percent)(t.select(["doc", "family", "text"])), "a long, b long"))


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80,
                    doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Group documents whose sets of `words`-word shingles overlap by at least `percent` of their union.

    Returns doc_id, n_shingles (size of the set), component_id (the smallest id
    reachable over links, itself included) and kept (whether that is the row's
    own id), one row for each row of `docs`. A-Z count as a-z. A text with
    fewer words is one shingle. A null, empty or blank text has an empty set
    and links with nothing, and so does a row without an id, which is kept.
    Rows that repeat an id share its component. Other columns are ignored.
    """
    docs = docs.select(F.col(doc_id).cast("long").alias("doc"), F.col(text).cast("string").alias("text"))
    described = docs.mapInArrow(_describe(words), "doc long, n_shingles long, print_a long, print_b long, "
                                                  "sketch binary").checkpoint()
    prints = ["n_shingles", "print_a", "print_b"]
    usable = described.where("n_shingles > 0 and doc is not null")
    classes = (usable.groupBy(*prints).agg(F.min("doc").alias("doc"))
               .join(usable.select("doc", "sketch").dropDuplicates(["doc"]), "doc").checkpoint())
    families = connected_components(_candidate_links(classes, percent / 100))
    links = _confirmed_links(docs, classes, families, words, percent)
    joined = connected_components(links).select(F.col("node").alias("doc"), "component")
    classes = (classes.join(joined, "doc", "left")
               .select(*prints, F.coalesce("component", "doc").alias("component")))
    out = described.drop("sketch").join(classes, prints, "left")
    component = F.when(F.col("doc").isNotNull(), F.coalesce("component", "doc"))
    return out.select(F.col("doc").alias(doc_id), "n_shingles", component.alias("component_id"),
                      F.coalesce(F.col("doc") == component, F.lit(True)).alias("kept"))


def document_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near duplicates among all documents: three-word shingles that overlap by 85 percent."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"), words=3, percent=85)
