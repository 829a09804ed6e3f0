"""Cutting passages that an earlier document already has, by level-wise doubling.

A run of words can only repeat if its halves repeat. The first level therefore
looks at runs of half the length alone, and at few of them: in every window of
the full length it takes the run with the smallest hash, which is the same one
wherever that window stands. Only where such a run is in two documents is it
extended to twice its length, the full window, and looked up again. No repeated
window is missed, and most of the text drops out at the first level.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfline.llm.words import WordSlice, inside_text, window_codes, word_slices

Batches = Iterator[pa.RecordBatch]

#: Runs that a task gathers before it sends them on.
GATHERED = 400_000


def _windows(s: WordSlice, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the slice's windows begin, and each one's least run of half its length."""
    half = (window + 1) // 2
    codes = window_codes(s.code, half)
    n = max(len(s.code) - window + 1, 0)
    at = np.flatnonzero(inside_text(s.bounds, window, n))
    least = codes[:n].copy()
    for k in range(1, window - half + 1):
        np.minimum(least, codes[k:k + n], out=least)
    return at, least[at]


def _text_of(s: WordSlice, words: np.ndarray) -> np.ndarray:
    return np.searchsorted(s.bounds, words, side="right") - 1


def _rows(doc: np.ndarray, run: np.ndarray, later_only: bool) -> pa.RecordBatch:
    """(run, doc, spread) of a batch's texts, so that a run that very many documents have doesn't meet in one place.

    Only the smallest document of a run goes on to meet other batches, with
    spread 0. The others have an earlier one already; their spread sends each
    elsewhere. Unless later_only, the smallest gets such a row too.
    """
    order = np.lexsort([doc, run])
    doc, run = doc[order], run[order]
    new_run = np.ones(len(run), dtype=bool)
    new_run[1:] = run[1:] != run[:-1]
    new_doc = new_run.copy()
    new_doc[1:] |= doc[1:] != doc[:-1]
    first, later = np.flatnonzero(new_run), np.flatnonzero(new_doc & ~new_run)
    if not later_only:
        later = np.union1d(later, first[(np.cumsum(new_run) - 1)[later]])
    row = np.concatenate([first, later])
    spread = doc[row] % (2**31 - 1) + 1
    spread[:len(first)] = 0
    return pa.record_batch([pa.array(run[row].view(np.int64)), pa.array(doc[row]), pa.array(spread.astype(np.int32))],
                           ["run", "doc", "spread"])


def _half_runs(window: int) -> Callable[[Batches], Batches]:
    def run(batches: Batches) -> Batches:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            docs, runs = [ids[:0]], [np.zeros(0, np.uint64)]
            for s in word_slices(batch.column(1)):
                at, least = _windows(s, window)
                text = _text_of(s, at)
                new = np.ones(len(at), dtype=bool)
                new[1:] = (least[1:] != least[:-1]) | (text[1:] != text[:-1])
                docs.append(ids[s.first + text[new]])
                runs.append(least[new])
                if sum(map(len, runs)) > GATHERED:
                    yield _rows(np.concatenate(docs), np.concatenate(runs), later_only=False)
                    docs, runs = [ids[:0]], [runs[0][:0]]
            yield _rows(np.concatenate(docs), np.concatenate(runs), later_only=False)
    return run


def _found(s: WordSlice, at: np.ndarray, codes: np.ndarray, lists: pa.ListArray) -> np.ndarray:
    """Which windows have their code in the list that came with their text."""
    out = np.zeros(len(at), dtype=bool)
    edges = np.searchsorted(at, s.bounds)
    for i in range(s.texts):
        wanted = lists[s.first + i]
        if wanted.is_valid and edges[i] < edges[i + 1]:
            part = slice(edges[i], edges[i + 1])
            out[part] = np.isin(codes[part], wanted.values.to_numpy().view(np.uint64))
    return out


def _full_windows(window: int) -> Callable[[Batches], Batches]:
    """Extends the runs listed in the third column; the list is null where a text has none."""
    def run(batches: Batches) -> Batches:
        for batch in batches:
            keep = batch.column(2).is_valid()
            batch = pa.Table.from_batches([batch]).filter(keep).combine_chunks()
            if not len(batch):
                continue
            ids, lists = batch["doc"].to_numpy(), batch["runs"].chunk(0)
            docs, runs = [ids[:0]], [np.zeros(0, np.uint64)]
            for s in word_slices(batch["text"].chunk(0)):
                at, least = _windows(s, window)
                at = at[_found(s, at, least, lists)]
                docs.append(ids[s.first + _text_of(s, at)])
                runs.append(window_codes(s.code, window)[at] if len(at) else runs[0])
            yield _rows(np.concatenate(docs), np.concatenate(runs), later_only=True)
    return run


def _cut(window: int) -> Callable[[Batches], Batches]:
    def run(batches: Batches) -> Batches:
        for batch in batches:
            for s in word_slices(batch.column(1)):
                at = np.flatnonzero(inside_text(s.bounds, window, max(len(s.code) - window + 1, 0)))
                at = at[_found(s, at, window_codes(s.code, window)[at] if len(at) else s.code[:0], batch.column(2))]
                edge = np.zeros(len(s.code) + 1, np.int64)
                np.add.at(edge, at, 1)
                np.add.at(edge, at + window, -1)
                gone = np.cumsum(edge[:-1]) > 0
                # A word goes with the blanks up to the next word or the end of its text.
                until = np.append(s.start[1:], len(s.data))
                last = s.bounds[1:][np.diff(s.bounds) > 0] - 1
                until[last] = s.text_bounds[1:][np.diff(s.bounds) > 0]
                edge = np.zeros(len(s.data) + 1, np.int64)
                np.add.at(edge, s.start[gone], 1)
                np.add.at(edge, until[gone], -1)
                stays = np.cumsum(edge[:-1]) == 0
                left = np.concatenate([[0], np.cumsum(stays)])[s.text_bounds]
                text = pa.LargeStringArray.from_buffers(s.texts, pa.py_buffer(left.astype(np.int64)),
                                                        pa.py_buffer(s.data[stays]))
                removed = np.concatenate([[0], np.cumsum(gone)])[s.bounds]
                yield pa.record_batch([batch.column(0).slice(s.first, s.texts), pa.array(np.diff(s.bounds)),
                                       pa.array(np.diff(removed)), text.cast(pa.string()),
                                       batch.column(3).slice(s.first, s.texts)],
                                      ["doc", "n_words", "n_removed", "text", "text_hash"])
    return run


def _in_others(rows: DataFrame, later_only: bool) -> DataFrame:
    """For each document, its runs that another document has too, or has with a smaller id."""
    met = Window.partitionBy("run", "spread")
    rows = rows.withColumn("first", F.min("doc").over(met)).withColumn("last", F.max("doc").over(met))
    found = F.col("doc") > F.col("first") if later_only else F.col("last") > F.col("first")
    return rows.where(found | (F.col("spread") != 0)).groupBy("doc").agg(F.collect_set("run").alias("runs"))


def cut_repeated_passages(docs: DataFrame, window: int = 13, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Remove each word covered by a window of words that also stands in a document with a smaller id.

    Returns doc_id, n_words, n_removed, text (what is left, with its own blanks)
    and text_hash (`xxhash64` of the text as it came, which tells rows that share
    an id apart), one row for each row of `docs`. Windows are judged on the texts as
    they came. A null or blank text has no words and comes back empty or blank;
    a text shorter than a window stays whole, and so does a row without an id.
    Repeats inside one document, and between rows that share an id, stay. Other
    columns are ignored. Windows are told apart by 64-bit hashes.
    """
    docs = docs.select(F.col(doc_id).cast("long").alias("doc"), F.col(text).cast("string").alias("text"))
    row = "run long, doc long, spread int"
    halves = _in_others(docs.where(F.col("doc").isNotNull()).mapInArrow(_half_runs(window), row), later_only=False)
    full = docs.join(halves, "doc", "left").select("doc", "text", "runs")
    full = _in_others(full.mapInArrow(_full_windows(window), row), later_only=True)
    return (docs.join(full, "doc", "left").select("doc", "text", "runs", F.xxhash64("text"))
            .mapInArrow(_cut(window), "doc long, n_words long, n_removed long, text string, text_hash long")
            .withColumnRenamed("doc", doc_id))


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the 13-word passages of earlier ones, as a digest of the words left."""
    cut = cut_repeated_passages(spark.read.parquet(f"{folder}/documents.parquet"))
    blanks = r"[\x20\x09-\x0D]+"
    words = F.btrim(F.regexp_replace("text", blanks, " "))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))
