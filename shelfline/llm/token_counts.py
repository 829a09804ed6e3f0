"""Word-piece counts in linear time.

The vocabulary is a trie. Where a word leaves it, a failure link leads to the
state of what is left once the longest pieces before are taken off, and says how
many those are. So each character is read once, and no piece is ever built.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.llm.words import word_slices

Batches = Iterator[pa.RecordBatch]


class PieceCounter:
    """Greedy longest-match piece counts; a word begins with a blank, which pieces at a word's start have too.

    Every single byte counts as a piece, so every word has pieces.
    """

    def __init__(self, pieces: Iterable[bytes]):
        child: list[dict[int, int]] = [{}]
        whole = [False]
        for piece in [*pieces, *(bytes([b]) for b in range(256))]:
            state = 0
            for byte in piece:
                if byte not in child[state]:
                    child[state][byte] = len(child)
                    child.append({})
                    whole.append(False)
                state = child[state][byte]
            whole[state] = True
        link, popped = [0] * len(child), [0] * len(child)
        queue = [0]
        for state in queue:  # shorter strings first
            for byte, below in child[state].items():
                queue.append(below)
                if whole[below]:
                    popped[below] = 1
                else:
                    back, n = link[state], popped[state]
                    while byte not in child[back]:
                        n, back = n + popped[back], link[back]
                    link[below], popped[below] = child[back][byte], n
        keys = [(state << 8 | byte, below) for state, out in enumerate(child) for byte, below in out.items()]
        keys.sort()
        self.key, self.below = (np.array(c, np.int64) for c in zip(*keys))
        self.link, self.popped = np.array(link), np.array(popped)

    def count(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Pieces of each word data[start:end], all words a character at a time."""
        state = np.full(len(start), self.below[np.searchsorted(self.key, 32)])
        total = np.zeros(len(start), np.int64)
        live, k = np.arange(len(start)), 0
        while True:
            live = live[start[live] + k < end[live]]
            if not len(live):
                break
            todo = live
            while len(todo):
                key = state[todo] << 8 | data[start[todo] + k]
                at = np.minimum(np.searchsorted(self.key, key), len(self.key) - 1)
                found = self.key[at] == key
                state[todo[found]] = self.below[at[found]]
                todo = todo[~found]
                total[todo] += self.popped[state[todo]]
                state[todo] = self.link[state[todo]]
            k += 1
        todo = np.arange(len(start))
        while len(todo := todo[state[todo] != 0]):
            total[todo] += self.popped[state[todo]]
            state[todo] = self.link[state[todo]]
        return total


def _count(counter: PieceCounter) -> Callable[[Batches], Batches]:
    def run(batches: Batches) -> Batches:
        for batch in batches:
            for s in word_slices(batch.column(1)):
                _, first, place = np.unique(s.code, return_index=True, return_inverse=True)
                pieces = counter.count(s.data, s.start[first], s.end[first])[place]
                total = np.diff(np.concatenate([[0], np.cumsum(pieces)])[s.bounds])
                yield pa.record_batch([batch.column(0).slice(s.first, s.texts), pa.array(np.diff(s.bounds)),
                                       pa.array(total)], ["doc", "n_words", "n_tokens"])
    return run


def count_tokens(docs: DataFrame, pieces: Iterable[bytes], doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, n_words, n_tokens) for each row of `docs`: word pieces by greedy longest match.

    A null or blank text has none. Repeated rows each come back; other columns are ignored.
    """
    return (docs.select(F.col(doc_id).cast("long").alias("doc"), F.col(text).cast("string").alias("text"))
            .mapInArrow(_count(PieceCounter(pieces)), "doc long, n_words long, n_tokens long")
            .withColumnRenamed("doc", doc_id))


def read_pieces(path: str) -> list[bytes]:
    """The byte strings of a rank file: base64 and a rank on each line."""
    with open(path, "rb") as file:
        return [base64.b64decode(line.split()[0]) for line in file if line.strip()]


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Word-piece counts of all documents."""
    pieces = read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return count_tokens(spark.read.parquet(f"{folder}/documents.parquet"), pieces)
