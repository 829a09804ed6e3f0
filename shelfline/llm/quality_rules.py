"""Quality rules: statistics of each text, fixed limits, and an isolation forest for what no limit states.

The forest learns from all texts labelled good what statistics are usual. All
labelled texts also set the score above which a text is rejected.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.llm.isolation_forest import HEIGHT, IsolationForest
from shelfline.llm.words import BLANK, WordSlice, inside_text, window_codes, word_slices

Batches = Iterator[pa.RecordBatch]

#: Share of the good labelled texts that the limit may reject.
GOOD_LOST = 0.002
REPEAT_WINDOW = 5

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
MORE = ["n_lines", "n_upper", "n_marks"]
FEATURES = 6


def _chosen(characters: bytes) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[list(characters)] = True
    return table


_SYMBOLS = _chosen(b"#*$%&|<>")
_UPPER = _chosen(bytes(range(ord("A"), ord("Z") + 1)))
_MARKS = _chosen(b"!?;:=(){}[]\"")


def _repeats(text: np.ndarray, code: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row, how many rows of its text have its code, and whether it is the first of them."""
    order = np.lexsort([code, text])
    new = np.ones(len(order), dtype=bool)
    new[1:] = (code[order][1:] != code[order][:-1]) | (text[order][1:] != text[order][:-1])
    group = np.cumsum(new) - 1
    many, first = np.zeros(len(order), np.int64), np.zeros(len(order), dtype=bool)
    many[order] = np.bincount(group)[group] if len(order) else 0
    first[order] = new
    return many, first


def text_counts(s: WordSlice) -> list[np.ndarray]:
    """COUNTS and MORE of a slice's texts."""
    text_of_word = np.repeat(np.arange(s.texts), np.diff(s.bounds))
    letters = (s.data & 0xC0) != 0x80
    # Lines that hold a word.
    breaks = np.flatnonzero(s.data == 10)
    start = np.union1d(s.text_bounds[:-1], breaks + 1)
    end = np.append(start[1:], len(s.data))
    end -= (end > start) & np.isin(end - 1, breaks)
    filled = np.searchsorted(s.start, end) > np.searchsorted(s.start, start)
    start, end = start[filled], end[filled]
    line_text = np.searchsorted(s.text_bounds, start, side="right") - 1
    _, first_line = _repeats(line_text, s.span_codes(start, end))
    # Words in runs that the text has twice.
    n = max(len(s.code) - REPEAT_WINDOW + 1, 0)
    at = np.flatnonzero(inside_text(s.bounds, REPEAT_WINDOW, n))
    many, _ = _repeats(text_of_word[at], window_codes(s.code, REPEAT_WINDOW)[at])
    edge = np.zeros(len(s.code) + 1, np.int64)
    edge[at[many > 1]] += 1
    edge[at[many > 1] + REPEAT_WINDOW] -= 1
    repeated = np.cumsum(edge[:-1]) > 0
    count = lambda rows: np.bincount(rows, minlength=s.texts)
    return [np.diff(s.bounds), s.per_text(letters & ~BLANK[s.data]), s.per_text(_SYMBOLS[s.data]),
            count(line_text[~first_line]), count(text_of_word[repeated]), count(line_text),
            s.per_text(_UPPER[s.data]), s.per_text(_MARKS[s.data])]


def _describe(batches: Batches) -> Batches:
    for batch in batches:
        for s in word_slices(batch.column(1)):
            yield pa.record_batch([batch.column(0).slice(s.first, s.texts),
                                   *(pa.array(c.astype(np.int64)) for c in text_counts(s))], ["doc", *COUNTS, *MORE])


def rule_statistics(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc, and the counts in COUNTS and MORE) for each row of `docs`; all zero for a null text."""
    return (docs.select(F.col(doc_id).cast("long").alias("doc"), F.col(text).cast("string").alias("text"))
            .mapInArrow(_describe, ", ".join(["doc long", *(f"{c} long" for c in [*COUNTS, *MORE])])))


def base_failed() -> F.Column:
    """Too short, or more than a fifth of it in repeated runs."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def _features(counts: list[np.ndarray]) -> np.ndarray:
    words, chars, symbols, dup_lines, repeated, lines, upper, marks = (
        np.asarray(c, float) for c in counts)
    # A short text's ratios are drawn towards usual ones, as one odd word weighs much in it.
    return np.stack([(chars + 250) / (words + 50), symbols / (words + 20), dup_lines / (lines + 5),
                     repeated / (words + 20), (upper + 5) / (chars + 250), marks / (words + 50)], axis=1)


def _labelled(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    return (_features([batch.column(c).to_numpy() for c in [*COUNTS, *MORE]]),
            batch.column("good").to_numpy() == 1)


def fit_forest(labelled: DataFrame) -> IsolationForest:
    """A forest of all rows of `labelled` (COUNTS, MORE, good), which must hold good ones.

    Each level takes one pass in which tasks send the ranges of the nodes they
    met; their number depends on the forest alone.
    """
    forest = IsolationForest()
    low, high = ([f"{side}_{i}" for i in range(FEATURES)] for side in ("low", "high"))

    def ranges(batches: Batches) -> Batches:
        node, usual, least, most = forest.ranges(map(_labelled, batches), FEATURES)
        yield pa.record_batch([pa.array(c) for c in (node, usual, *least.T, *most.T)], ["node", "usual", *low, *high])

    for _ in range(HEIGHT + 1):
        nodes = labelled.mapInArrow(ranges, ", ".join(["node long", "usual long", *(f"{c} double" for c in [*low, *high])]))
        found = nodes.groupBy("node").agg(F.sum("usual").alias("usual"), *[F.min(c).alias(c) for c in low],
                                          *[F.max(c).alias(c) for c in high]).toArrow().sort_by("node")
        side = lambda columns: np.stack([found[c].to_numpy() for c in columns], axis=1)
        forest.grow(found["node"].to_numpy(), found["usual"].to_numpy(), side(low), side(high))
    return forest


def _limit(labelled: DataFrame, forest: IsolationForest) -> float:
    """The score above which a text is rejected, from the scores of all labelled texts."""
    def scores(batches: Batches) -> Batches:
        for rows, good in map(_labelled, batches):
            yield pa.record_batch([pa.array(good), pa.array(forest.score(rows))], ["good", "score"])

    scored = labelled.mapInArrow(scores, "good boolean, score double")
    quantile = lambda rows, share: rows.agg(F.percentile_approx("score", share, 1_000_000)).first()[0]
    limit = quantile(scored.where("good"), 1 - GOOD_LOST)
    odder = quantile(scored.where(~F.col("good") & (F.col("score") > limit)), 0.05)
    return limit if odder is None else (limit + odder) / 2  # halfway into the gap, if there is one


def _judge(forest: IsolationForest | None, limit: float) -> Callable[[Batches], Batches]:
    def run(batches: Batches) -> Batches:
        for batch in batches:
            columns = batch.columns[1:]
            if forest is None:
                score = np.zeros(len(batch))
            else:
                score = forest.score(_features([c.to_numpy() for c in columns]))
            yield pa.record_batch([batch.column(0), *columns[:len(COUNTS)], pa.array(score), pa.array(score <= limit)],
                                  ["doc", *COUNTS, "oddness", "usual"])
    return run


def quality_rules(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Counts and a verdict for each row of `docs`.

    Returns doc_id, n_words, word_chars (characters in words), n_symbols,
    n_dup_lines, n_repeat_words, base_failed, oddness (0 to 1) and kept. labels:
    doc_id and quality (1 good, 0 bad, null ignored); without good labels only
    the fixed limits reject. A null or blank text has no words and fails.
    Repeated rows each come back; other columns are ignored.
    """
    counts = rule_statistics(docs, doc_id, text).withColumn("base_failed", base_failed()).checkpoint()
    known = labels.where("quality in (0, 1)").groupBy(F.col("doc_id").alias("doc")).agg(F.max("quality").alias("good"))
    # Trees take far longer than reading these few numbers a text, so every core gets a share.
    labelled = (counts.where("not base_failed").join(known, "doc").select(*COUNTS, *MORE, "good")
                .repartition(docs.sparkSession.sparkContext.defaultParallelism).checkpoint())
    forest, limit = None, 1.0
    if not labelled.where("good = 1").isEmpty():
        forest = fit_forest(labelled)
        limit = _limit(labelled, forest)
    judged = counts.drop("base_failed").mapInArrow(_judge(forest, limit), ", ".join(
        ["doc long", *(f"{c} long" for c in COUNTS), "oddness double", "usual boolean"]))
    return judged.select(F.col("doc").alias(doc_id), *COUNTS, base_failed().alias("base_failed"), "oddness",
                         (~base_failed() & F.col("usual")).alias("kept"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts and verdicts of all documents."""
    return quality_rules(spark.read.parquet(f"{folder}/documents.parquet"),
                         spark.read.parquet(f"{folder}/labels.parquet"))
