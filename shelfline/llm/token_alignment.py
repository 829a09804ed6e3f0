"""How the tokens of two tokenizers lie over each other, with counts over the whole corpus.

Both tokenizers cut the same bytes, so the ends of their tokens are two rising
lists of byte offsets. Merging these lists pairs every token with those it overlaps.
The merge of a batch of texts is cut into pieces of equal length: a binary search
along each piece's diagonal finds how many ends of either list come before it. All
pieces are then merged side by side, whatever the length of a text. Where both
lists end at the same offset, a group of tokens closes; groups that began in an
earlier piece are joined to it when the pieces are put together.

Counts of linked pairs are summed over all documents. The most frequent pairs are
kept in a table of fixed size for the look-up; the others are joined by shuffle.
"""

from __future__ import annotations

import functools
import hashlib
import io
import json
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfline.llm.shared_file import share

Batches = Iterator[pa.RecordBatch]

#: Ends that a piece of the merge holds, bytes of text that are tokenised in one go, and pairs held for the look-up.
PIECE, SLICE_BYTES, HELD = 256, 1 << 20, 2_000_000
#: Bits of a token id; a pair of ids and the number of a text in its batch share 64.
ID_BITS = 20
#: Splits a text for the byte-level tokenizer.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@functools.cache
def byte_letters() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary: printable bytes stand for themselves."""
    printable = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


class Tokenizers:
    """The two tokenizers and the bytes of each of their tokens."""

    def __init__(self, byte_level: str, pieces: bytes):
        import sentencepiece
        import tiktoken

        model, letters = json.loads(byte_level), byte_letters()
        special = {t["content"] for t in model["added_tokens"]}
        ranks = {bytes(letters[c] for c in token): k for token, k in model["model"]["vocab"].items() if token not in special}
        self.first = tiktoken.Encoding("byte level", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.second = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        self.second_bytes = [self._piece(k) for k in range(self.second.get_piece_size())]
        self.sizes = np.zeros(max(ranks.values()) + 1, np.int64), np.array([len(b) for b in self.second_bytes])
        self.sizes[0][list(ranks.values())] = [len(token) for token in ranks]

    def _piece(self, k: int) -> bytes:
        piece = self.second.id_to_piece(k)
        return bytes([int(piece[3:5], 16)]) if self.second.is_byte(k) else piece.replace("▁", " ").encode()

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of a blank and the text; none if the pieces do not spell that, as byte-level tokens always do."""
        if text:
            pieces = self.second.encode(text)
            if b"".join(map(self.second_bytes.__getitem__, pieces)) == b" " + text.encode():
                return np.array(self.first.encode_ordinary(" " + text), np.uint32), np.array(pieces, np.uint32)
        return np.zeros(0, np.uint32), np.zeros(0, np.uint32)


def split_points(a: np.ndarray, b: np.ndarray, diagonals: np.ndarray) -> np.ndarray:
    """How many ends of `a` are among the first d of the merged lists, for each d; equal ends of `a` come first."""
    low, high = np.maximum(diagonals - len(b), 0), np.minimum(diagonals, len(a))
    while (open := low < high).any():
        middle = (low + high) // 2
        other = diagonals - middle - 1
        taken = np.zeros(len(low), dtype=bool)
        taken[open] = a[middle[open]] <= b[other[open]]
        low, high = np.where(open & taken, middle + 1, low), np.where(open & ~taken, middle, high)
    return low


Positions = tuple[np.ndarray, np.ndarray]


def overlaps(a: np.ndarray, b: np.ndarray) -> tuple[Positions, Positions]:
    """Positions (i, j) of all tokens that share bytes, and of the last tokens of each group.

    Taken from the rising ends of both tokenizers' tokens. All pieces of the merge
    advance together by one end a turn.
    """
    total = len(a) + len(b)
    start = np.arange(0, total, PIECE)
    i = split_points(a, b, start)
    # Beyond its last end either list goes on without end, and before the first end of a there is none.
    far = np.full(PIECE + 1, np.iinfo(np.int64).max)
    a, b = np.concatenate([[-1], a, far]), np.append(b, far)
    left, linked = np.empty((PIECE, len(start)), np.int64), np.empty((PIECE, len(start)), bool)
    for turn in range(PIECE):
        end = b[start + turn - i]
        from_a = a[i + 1] <= end
        # An end of b right after the same end of a closes a group, whose last tokens are paired already.
        left[turn], linked[turn] = i, from_a | (a[i] != end)
        i += from_a
    left, linked = left.T.ravel()[:total], linked.T.ravel()[:total]
    right = np.arange(total) - left
    return (left[linked], right[linked]), (left[~linked] - 1, right[~linked])


@dataclass
class Aligned:
    """The tokens of some texts, where each text begins, which are linked, and the last ones of each group."""

    ids: Positions
    bounds: Positions
    links: Positions
    closing: Positions
    text: np.ndarray

    def pairs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each linked pair of ids once for each text, with the text and how often it holds the pair."""
        pair = self.ids[0][self.links[0]] << ID_BITS | self.ids[1][self.links[1]]
        key = np.sort(self.text << 2 * ID_BITS | pair)
        first = np.flatnonzero(np.append(True, key[1:] != key[:-1])[:len(key)])
        key = key[first]
        return key & (1 << 2 * ID_BITS) - 1, key >> 2 * ID_BITS, np.diff(np.append(first, len(pair)))


def align(first: pa.Array, second: pa.Array, sizes: tuple[np.ndarray, np.ndarray]) -> Aligned:
    """Align the token lists of a batch of texts, all at once."""
    ids = tuple(c.flatten().to_numpy().astype(np.int64) for c in (first, second))
    bounds = tuple(c.offsets.to_numpy() - c.offsets[0].as_py() for c in (first, second))
    ends = [np.cumsum(size[i]) for size, i in zip(sizes, ids)]
    links, closing = overlaps(*ends)
    return Aligned(ids, bounds, links, closing, np.searchsorted(bounds[0], links[0], side="right") - 1)


def group_texts(aligned: Aligned) -> Iterator[tuple[int, bytes]]:
    """Number of groups of each text, and its groups as `a1,a2|b1;a3|b2,b3`."""
    (a, b), (last_a, last_b) = aligned.ids, aligned.closing
    numbers = _numbers(int(max(a.max(initial=0), b.max(initial=0))).bit_length())
    part = np.empty(len(a) + len(b), numbers.dtype)
    # Within each group the first side stands before the second.
    at_a = np.arange(len(a)) + np.repeat(np.append(0, last_b + 1)[:-1], np.diff(last_a, prepend=-1))
    at_b = np.arange(len(b)) + np.repeat(last_a + 1, np.diff(last_b, prepend=-1))
    part[at_a], part[at_b] = numbers[0, a], numbers[0, b]
    part[at_a[last_a]], part[at_b[last_b]] = numbers[1, a[last_a]], numbers[2, b[last_b]]
    bounds = aligned.bounds[0] + aligned.bounds[1]
    groups = np.diff(np.searchsorted(last_a, aligned.bounds[0]))
    for k, n in enumerate(groups.tolist()):
        yield n, part[bounds[k]:bounds[k + 1]].tobytes().translate(None, b"\0")[:-1]


@functools.cache
def _numbers(bits: int) -> np.ndarray:
    """Every id with the sign that follows it inside, between and after the two sides of a group; zero bytes fill the room."""
    return np.array([[b"%d%s" % (k, sign) for k in range(1 << bits)] for sign in (b",", b"|", b";")])


def _slices(batches: Batches, column: int, most: int) -> Batches:
    """Rows of each batch in runs whose texts or lists in `column` hold at most `most` bytes or tokens; a longer row stands alone."""
    for batch in batches:
        values = batch.column(column)
        wide = pa.types.is_large_string(values.type) or pa.types.is_large_list(values.type)
        offsets = np.frombuffer(values.buffers()[1], np.int64 if wide else np.int32)[values.offset:][:len(values) + 1]
        first = 0
        while first < len(batch):
            last = int(np.searchsorted(offsets, int(offsets[first]) + most, side="right")) - 1
            last = min(max(last, first + 1), len(batch))
            yield batch.slice(first, last - first)
            first = last


@functools.cache
def _open_tokenizers(byte_level: str, pieces: str) -> Tokenizers:
    """One pair of tokenizers per Python process."""
    with open(SparkFiles.get(byte_level), encoding="utf-8") as a, open(SparkFiles.get(pieces), "rb") as b:
        return Tokenizers(a.read(), b.read())


def _encode(files: tuple[str, str]) -> Callable[[Batches], Batches]:
    """Token ids of each text by both tokenizers."""
    def run(batches: Batches) -> Batches:
        tokenizers = _open_tokenizers(*files)
        for part in _slices(batches, 1, SLICE_BYTES):
            ids = [tokenizers.encode(text) for text in part.column(1).to_pylist()]
            lists = [pa.ListArray.from_arrays(np.cumsum([0, *map(len, side)], dtype=np.int32), np.concatenate(side).astype(np.int32))
                     for side in zip(*ids)]
            yield pa.record_batch([part.column(0), *lists], ["doc", "a", "b"])
    return run


def _count_pairs(sizes: tuple[np.ndarray, np.ndarray]) -> Callable[[Batches], Batches]:
    """Linked pairs and how many of these texts hold them."""
    def run(batches: Batches) -> Batches:
        held, size = [], 0
        for part in _slices(batches, 0, SLICE_BYTES):
            held.append(align(part.column(0), part.column(1), sizes).pairs()[0])
            size += len(held[-1])
            if size > 1 << 22:
                yield _counted(held)
                held, size = [], 0
        yield _counted(held)
    return run


def _counted(pairs: list[np.ndarray]) -> pa.RecordBatch:
    pair, n = np.unique(np.concatenate([*pairs, np.zeros(0, np.int64)]), return_counts=True)
    return pa.record_batch([pa.array(pair), pa.array(n)], ["pair", "docs"])


@functools.cache
def _frequent(name: str) -> np.ndarray:
    """Frequent pairs in order, with twice their count, plus one for the greatest count of their first id."""
    return np.load(SparkFiles.get(name), mmap_mode="r")


def _look_up(sizes: tuple[np.ndarray, np.ndarray], frequent: str) -> Callable[[Batches], Batches]:
    """A row for each text with what the frequent pairs give, and one for each of its other pairs."""
    def run(batches: Batches) -> Batches:
        pairs, values = _frequent(frequent)
        for part in _slices(batches, 2, SLICE_BYTES):
            aligned = align(part.column(2), part.column(3), sizes)
            n, (pair, text, times) = len(part), aligned.pairs()
            at = np.minimum(np.searchsorted(pairs, pair), len(pairs) - 1)
            found = pairs[at] == pair
            value = np.where(found, values[at], 0)
            total = lambda what: np.bincount(text, what * times, n).astype(np.int64)
            groups, spelled = zip(*group_texts(aligned))
            yield _result(row=part.column(0), doc=part.column(1), n_a=np.diff(aligned.bounds[0]), n_b=np.diff(aligned.bounds[1]),
                          n_groups=groups, n_links=np.bincount(text, times, n).astype(np.int64), n_best=total(value & 1), count_sum=total(value >> 1),
                          groups_sha256=[hashlib.sha256(s).hexdigest() if s else "" for s in spelled])
            yield _result(row=part.column(0).take(pa.array(text[~found])), pair=pair[~found], times=times[~found])
    return run


_RESULT = pa.schema([(c, pa.int64()) for c in ("row", "doc", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")]
                    + [("groups_sha256", pa.string()), ("pair", pa.int64()), ("times", pa.int64())])


def _result(row: pa.Array, **columns) -> pa.RecordBatch:
    """A batch with these columns; the others are null."""
    columns["row"] = row
    return pa.record_batch([pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(len(row), f.type) for f in _RESULT],
                           schema=_RESULT)


def _held_pairs(counts: DataFrame) -> bytes:
    """The most frequent pairs, at most HELD, in order: a numpy file of pairs and values."""
    n = counts.count()
    if n > HELD:
        least = counts.agg(F.percentile_approx("value", F.lit(1 - HELD / n), F.lit(10_000))).first()[0]
        counts = counts.where(F.col("value") >= least).limit(HELD)
    rows = np.stack([c.to_numpy() for c in counts.select("pair", "value").toArrow().columns])
    # A pair that no text holds stands at the end, so that every look-up meets one.
    rows = np.concatenate([rows[:, np.argsort(rows[0])], [[np.iinfo(np.int64).max], [0]]], axis=1)
    out = io.BytesIO()
    np.save(out, rows)
    return out.getvalue()


def align_tokens(docs: DataFrame, byte_level: str, pieces: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Align the tokens of a byte-level BPE (A, a tokenizers JSON file) and a SentencePiece model (B) on each text.

    Returns for each row of `docs` doc_id; n_a, n_b: its tokens; n_groups: runs of
    tokens between common ends; n_links: pairs of tokens that share bytes; n_best:
    links whose pair of ids is linked in as many documents as any pair of the same A
    id; count_sum: the documents that hold each link's pair, summed over the links;
    groups_sha256: digest of the groups. A text that is null or empty, or that a
    tokenizer does not give back, has no tokens: zeros and an empty digest.
    Repeated rows count as documents of their own; other columns are ignored.
    """
    spark = docs.sparkSession
    with open(byte_level, "rb") as a, open(pieces, "rb") as b:
        contents = a.read(), b.read()
    files = share(spark, "byte-level", contents[0]), share(spark, "pieces", contents[1])
    sizes = Tokenizers(contents[0].decode(), contents[1]).sizes
    encoded = (docs.select(F.col(doc_id).cast("long").alias("doc"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
               .mapInArrow(_encode(files), "doc long, a array<int>, b array<int>")
               .select(F.monotonically_increasing_id().alias("row"), "doc", "a", "b").checkpoint())

    counts = (encoded.select("a", "b").mapInArrow(_count_pairs(sizes), "pair long, docs long")
              .groupBy("pair").agg(F.sum("docs").alias("docs")))
    # The last bit of a pair's value tells whether its count is the highest of its first id.
    highest = F.max("docs").over(Window.partitionBy(F.shiftright("pair", ID_BITS)))
    counts = counts.select("pair", (F.col("docs") * 2 + (F.col("docs") == highest).cast("long")).alias("value")).checkpoint()
    frequent = share(spark, "pairs", _held_pairs(counts))

    schema = ", ".join(f"{f.name} {'string' if f.type == pa.string() else 'long'}" for f in _RESULT)
    found = encoded.mapInArrow(_look_up(sizes, frequent), schema).checkpoint()
    rare = (found.where("pair is not null").select("row", "pair", "times").join(counts, "pair").groupBy("row")
            .agg(F.sum(F.col("times") * F.col("value").bitwiseAND(1)).alias("best"),
                 F.sum(F.col("times") * F.shiftright("value", 1)).alias("sum")))
    return (found.where("pair is null").join(rare, "row", "left")
            .select(F.col("doc").alias(doc_id), "n_a", "n_b", "n_groups", "n_links",
                    (F.col("n_best") + F.coalesce("best", F.lit(0))).alias("n_best"),
                    (F.col("count_sum") + F.coalesce("sum", F.lit(0))).alias("count_sum"), "groups_sha256"))


def document_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """Both tokenizers' tokens on all documents."""
    tokenizers = os.environ["TOKENIZER_DIR"]
    return align_tokens(spark.read.parquet(f"{folder}/documents.parquet"), os.path.join(tokenizers, "byte_bpe_50k.json"),
                        os.path.join(tokenizers, "piece_bpe_32k.model"))
