"""Encoding texts to the ids of a byte-pair vocabulary with word ends, and back.

The corpus's frequent words are encoded once and compiled into a lexicon, which
the workers memory-map. Other words are merged pair by pair, exactly, many at a
time in numpy. Ids equal those of the tokenizers library for the same file.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from itertools import chain, compress

import numpy as np
import pyarrow as pa
import pyarrow.compute
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.llm.lexicon import Lexicon, compile_lexicon
from shelfline.llm.shared_file import share
from shelfline.llm.words import give_back_memory

Batches = Iterator[pa.RecordBatch]

#: Words in the lexicon, the most frequent ones of all texts.
LEXICON_WORDS = 100_000
#: Words that a task remembers at a time.
REMEMBERED = 200_000

_NEVER = np.iinfo(np.int64).max


def _byte_letters() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b) if b in plain else chr(next(spare)) for b in range(256)]


class PairMerges:
    """The vocabulary and merge rules of a tokenizer file."""

    def __init__(self, content: str):
        file = json.loads(content)
        model = file["model"]
        vocab, end = model["vocab"], model["end_of_word_suffix"]
        self.tokens = [""] * (1 + max([*vocab.values(), *(t["id"] for t in file["added_tokens"])]))
        for token, i in vocab.items():
            self.tokens[i] = token
        for t in file["added_tokens"]:
            self.tokens[t["id"]] = t["content"]
        self.special = {t["content"]: t["id"] for t in file["added_tokens"]}
        letters = _byte_letters()
        self.inner = np.array([vocab[c] for c in letters])
        self.last = np.array([vocab[c + end] for c in letters])
        pattern = next(p["pattern"]["Regex"] for p in file["pre_tokenizer"]["pretokenizers"] if "pattern" in p)
        self.pattern = pattern + r"|\n"
        pairs = [p.split(" ") if isinstance(p, str) else p for p in model["merges"]]
        key = np.array([vocab[a] << 20 | vocab[b] for a, b in pairs])
        order = np.argsort(key)
        self.pair, self.rank = key[order], order
        self.merged = np.array([vocab[a + b] for a, b in pairs])

    def merge(self, pieces: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces, and the bounds of each: the lowest-ranked pair of a piece merges until none is left."""
        size = np.fromiter(map(len, pieces), np.int64, len(pieces))
        data = np.frombuffer(b"".join(pieces), np.uint8)
        ids = self.inner[data]
        stop = np.cumsum(size)
        ids[stop - 1] = self.last[data[stop - 1]]
        piece = np.repeat(np.arange(len(pieces)), size)
        done_ids, done_piece = [], []
        while len(ids):
            key = ids[:-1] << 20 | ids[1:]
            at = np.minimum(np.searchsorted(self.pair, key), len(self.pair) - 1)
            rank = np.full(len(ids), _NEVER)
            rank[:-1] = np.where((self.pair[at] == key) & (piece[1:] == piece[:-1]), self.rank[at], _NEVER)
            first = np.flatnonzero(np.concatenate([[True], piece[1:] != piece[:-1]]))
            least = np.repeat(np.minimum.reduceat(rank, first), np.diff(np.append(first, len(ids))))
            over = least == _NEVER
            done_ids.append(ids[over])
            done_piece.append(piece[over])
            ids, piece, hit = ids[~over], piece[~over], (rank == least)[~over]
            least = least[~over]
            # Of overlapping hits, as in "aaa", the first, third, ... merge.
            place = np.arange(len(ids))
            run = place - np.maximum.accumulate(np.where(hit & ~np.append(False, hit)[:-1], place, 0))
            hit &= run % 2 == 0
            ids[hit] = self.merged[least[hit]]
            stays = ~np.append(False, hit)[:-1]
            ids, piece = ids[stays], piece[stays]
        ids, piece = np.concatenate([*done_ids, ids]), np.concatenate([*done_piece, piece])
        order = np.argsort(piece, kind="stable")
        return ids[order], np.searchsorted(piece[order], np.arange(len(pieces) + 1))

    def encode_words(self, words: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the words in a row, and how many each has. Words have no ASCII blanks inside."""
        if not words:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        marked = [i for i, w in enumerate(words) if b"<|" in w and any(s.encode() in w for s in self.special)]
        if marked:
            return self._encode_marked(words, marked)
        text = unicodedata.normalize("NFC", b"\n".join(words).decode()).replace("Σ", "σ").lower()
        found = regex.findall(self.pattern, text)
        pieces = list({*found} - {"\n"})
        number = dict(zip(pieces, range(len(pieces)))) | {"\n": -1}
        ids, bounds = self.merge([p.encode() for p in pieces])
        piece = np.fromiter(map(number.__getitem__, found), np.int64, len(found))
        word = np.cumsum(piece < 0)[piece >= 0]
        piece = piece[piece >= 0]
        size = np.diff(bounds)[piece]
        return take_runs(ids, bounds[piece], size), np.bincount(word, size, len(words)).astype(np.int64)

    def _encode_marked(self, words: Sequence[bytes], marked: list[int]) -> tuple[np.ndarray, np.ndarray]:
        """As encode_words; the marked words hold special tokens, which have ids of their own."""
        special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        parts = {i: [p for p in special.split(words[i].decode()) if p] for i in marked}
        split = [parts.get(i, [w.decode()]) for i, w in enumerate(words)]
        flat = [p for own in split for p in own]
        fixed = np.array([self.special.get(p, -1) for p in flat])
        ids, size = self.encode_words([b"" if p in self.special else p.encode() for p in flat])
        ids = np.insert(ids, (np.cumsum(size) - size)[fixed >= 0], fixed[fixed >= 0])
        size[fixed >= 0] = 1
        owner = np.repeat(np.arange(len(words)), [len(own) for own in split])
        return ids, np.bincount(owner, size, len(words)).astype(np.int64)


def take_runs(values: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The runs values[start:start + size], one after the other."""
    until = np.cumsum(size)
    return values[np.repeat(start - (until - size), size) + np.arange(until[-1] if len(until) else 0)]


def _count_words(batches: Batches) -> Batches:
    """Words with their counts; a task sends what it has whenever that grows large."""
    def rows(count: Counter) -> pa.RecordBatch:
        return pa.record_batch([pa.array(list(count), pa.binary()), pa.array(list(count.values()), pa.int64())],
                               ["word", "n"])
    count: Counter = Counter()
    for batch in batches:
        for text in batch.column(0).cast(pa.binary()):
            count.update((text.as_py() or b"").split())
            if len(count) > REMEMBERED:
                yield rows(count)
                count = Counter()
    yield rows(count)


def build_lexicon(docs: DataFrame, merges: PairMerges, text: str = "text", words: int = LEXICON_WORDS) -> str:
    """Compile the most frequent words of all texts; returns the shared file's name."""
    frequent = (docs.select(F.col(text).cast("string")).mapInArrow(_count_words, "word binary, n long")
                .groupBy("word").agg(F.sum("n").alias("n"))
                .orderBy(F.desc("n"), "word").limit(words).toArrow()["word"].to_pylist())
    ids, size = merges.encode_words(frequent)
    return share(docs.sparkSession, "lexicon",
                 compile_lexicon(dict(zip(frequent, np.split(ids, np.cumsum(size)[:-1])))))


def _encode(merges: PairMerges, lexicon_file: str) -> Callable[[Batches], Batches]:
    def run(batches: Batches) -> Batches:
        lexicon = Lexicon(SparkFiles.get(lexicon_file))
        number: dict[bytes, int] = {}  # of the words met so far, whose ids are flat[start:start + size]
        flat = start = size = np.zeros(0, np.int64)
        for batch in batches:
            give_back_memory()
            texts = batch.column(1).cast(pa.large_binary())
            for first in range(0, len(texts), 256):
                split = [(t or b"").split() for t in texts.slice(first, 256).to_pylist()]
                if len(number) > REMEMBERED:
                    number, flat, start, size = {}, flat[:0], start[:0], size[:0]
                new = list(set().union(*split) - number.keys())
                if new:
                    at = lexicon.find(new)
                    known = at >= 0
                    new = [*compress(new, known), *compress(new, ~known)]
                    ids, grown = merges.encode_words(new[int(known.sum()):])
                    held = lexicon.bounds[at[known]], np.diff(lexicon.bounds)[at[known]]
                    number.update(zip(new, range(len(number), len(number) + len(new))))
                    size = np.concatenate([size, held[1], grown])
                    start = np.cumsum(size) - size
                    flat = np.concatenate([flat, take_runs(lexicon.ids, *held), ids])
                words = np.fromiter(map(number.__getitem__, chain.from_iterable(split)), np.int64)
                length = size[words]
                until = np.cumsum(length)
                ids = take_runs(flat, start[words], length)
                bounds = np.concatenate([[0], until])[np.cumsum([0, *map(len, split)])]
                yield pa.record_batch([batch.column(0).slice(first, 256),
                                       pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids, pa.int32()))],
                                      ["doc", "ids"])
    return run


def _decode(tokens: list[str]) -> Callable[[Batches], Batches]:
    def run(batches: Batches) -> Batches:
        names = pa.array(tokens, pa.string())
        for batch in batches:
            give_back_memory()
            lists = batch.column(1)
            bounds = lists.offsets.to_numpy()
            first = 0
            while first < len(lists):  # a million ids at a time, or one longer text
                last = max(int(np.searchsorted(bounds, bounds[first] + 1_000_000, side="right")) - 1, first + 1)
                part = lists.slice(first, last - first)
                words = pa.ListArray.from_arrays(pa.array(bounds[first:last + 1] - bounds[first], pa.int32()),
                                                 names.take(part.flatten()))
                yield pa.record_batch([batch.column(0).slice(first, last - first), part,
                                       pa.compute.binary_join(words, " ")], ["doc", "ids", "decoded"])
                first = last
    return run


def encode(docs: DataFrame, tokenizer: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, ids) for each row of `docs`, whole texts, no special tokens added.

    tokenizer: path of the tokenizer's JSON file on the driver. A null or blank
    text has no ids. Other columns are ignored; repeated rows come back each.
    """
    with open(tokenizer, encoding="utf-8") as file:
        merges = PairMerges(file.read())
    lexicon = build_lexicon(docs, merges, text)
    return (docs.select(F.col(doc_id).alias("doc"), F.col(text).cast("string").alias("text"))
            .mapInArrow(_encode(merges, lexicon), f"doc {docs.schema[doc_id].dataType.simpleString()}, ids array<int>")
            .withColumnRenamed("doc", doc_id))


def decode(encoded: DataFrame, tokenizer: str, doc_id: str = "doc_id", ids: str = "ids") -> DataFrame:
    """(doc_id, ids, decoded): the vocabulary's strings of the ids, joined by blanks, special tokens included."""
    with open(tokenizer, encoding="utf-8") as file:
        tokens = PairMerges(file.read()).tokens
    return (encoded.select(F.col(doc_id).alias("doc"), F.coalesce(ids, F.array().cast("array<int>")).alias("ids"))
            .mapInArrow(_decode(tokens), f"doc {encoded.schema[doc_id].dataType.simpleString()}, "
                                         "ids array<int>, decoded string")
            .withColumnRenamed("doc", doc_id))


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def document_ids(spark: SparkSession, folder: str) -> DataFrame:
    """All documents encoded and decoded again, as counts and digests."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    coded = decode(encode(docs, tokenizer_file()), tokenizer_file())
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))
