"""Toxicity by subword embeddings averaged into a linear softmax.

A passage of a few words is the bag of its words' character n-grams. Each n-gram
has an embedding; their mean goes through a linear softmax, and both are trained
jointly. Misspelt or inflected insults share n-grams with known ones. A text is
as toxic as its worst passage, however long the rest is.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.llm.words import BLANK, WordSlice, mix, word_slices

Batches = Iterator[pa.RecordBatch]

#: Labelled texts, at most, of each label that train the model, and their bytes together. Texts of any length are drawn.
TRAIN_TEXTS, TRAIN_BYTES = 2_000, 3_000_000
#: Different words that must come before an n-gram's word for it to count; copies of a text add none.
LEAST_CONTEXTS = 5
#: Words in a passage, bytes in an n-gram, rows of the embedding table and their width.
PASSAGE, GRAMS, BUCKETS, WIDTH = 16, (3, 4, 5), 1 << 18, 8


def grams(s: WordSlice) -> tuple[np.ndarray, np.ndarray]:
    """(byte, bucket): n-grams by where they begin. A word's n-grams take in one blank at either end."""
    n = len(s.data)
    blank = BLANK[s.data]
    code = np.where(blank, 32, s.data).astype(np.uint64) + np.uint64(1)
    blanks = np.concatenate([[0], np.cumsum(blank)])
    rolled = code.copy()
    places, buckets = [], []
    for k in range(1, max(GRAMS)):
        rolled = rolled[:-1] * np.uint64(0x100000001B3) + code[k:] if len(rolled) > 1 else rolled[:0]
        if k + 1 in GRAMS and len(rolled):
            # No blank but at the ends.
            inner = blanks[k:n][:len(rolled)] - blanks[1:len(rolled) + 1]
            at = np.flatnonzero(inner == 0)
            places.append(at)
            buckets.append((mix(rolled[at] + np.uint64(k)) >> np.uint64(46)).astype(np.int64))
    if not places:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate(places), np.concatenate(buckets)


def passages(s: WordSlice, step: int) -> tuple[np.ndarray, ...]:
    """(text of each, row, bucket, word before): every `step` words of a text and their n-grams.

    A word right after itself adds nothing, or one word said many times would drown the rest.
    """
    text = np.repeat(np.arange(s.texts), np.diff(s.bounds))
    fresh = np.ones(len(text), dtype=bool)
    fresh[1:] = (s.code[1:] != s.code[:-1]) | (text[1:] != text[:-1])
    before = np.cumsum(fresh) - fresh
    begins = fresh & ((before - before[np.minimum(s.bounds[:-1], len(text) - 1)][text]) % step == 0)
    part = np.cumsum(begins) - 1
    word_of = np.zeros(len(s.data) + 1, np.int32)
    word_of[s.start] = 1
    word_of = np.cumsum(word_of, dtype=np.int32) - 1
    place, bucket = grams(s)
    word = word_of[place + 1]
    used = fresh[word]
    return text[begins], part[word[used]], bucket[used], s.code[word[used] - 1]


def _bags(text: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(passage, bucket) rows of a few texts, sorted by passage; each passage's text; the common buckets.

    Passages do not overlap here. Buckets are renumbered to places in the last array.
    """
    bag, bucket, context, owner, n = [], [], np.zeros(0, np.int64), [], 0
    for s in word_slices(text, lower=True):
        if not len(s.code):
            continue
        of, rows, found, before = passages(s, PASSAGE)
        order = np.argsort(rows, kind="stable")
        bag.append((n + rows[order]).astype(np.int32))
        bucket.append(found[order].astype(np.int32))
        context = np.union1d(context, (before >> np.uint64(44)).astype(np.int64) * BUCKETS + found)
        owner.append(of + s.first)
        n += len(of)
    if not n:
        return (np.zeros(0, np.int64),) * 4
    seen = np.bincount(context % BUCKETS, minlength=BUCKETS)
    del context
    common = np.flatnonzero(seen >= min(LEAST_CONTEXTS, len(text) // 20 + 1))
    number = np.full(BUCKETS, -1, np.int32)
    number[common] = np.arange(len(common))
    for i, found in enumerate(bucket):
        found = number[found]
        bag[i], bucket[i] = bag[i][found >= 0], found[found >= 0]
    bag = np.concatenate(bag)
    return bag, np.concatenate(bucket), np.concatenate(owner), common


def _mean_odds(bag: np.ndarray, bucket: np.ndarray, weights: np.ndarray, n: int) -> np.ndarray:
    """Damped mean weight of each passage's n-grams, a piece at a time as bincount widens its input."""
    total, size = np.zeros(n), np.full(n, DAMPING)
    for k in range(0, len(bag), 1 << 20):
        part = bag[k:k + (1 << 20)]
        total += np.bincount(part, weights[bucket[k:k + (1 << 20)]], n)
        size += np.bincount(part, minlength=n)
    return total / size


#: Neutral n-grams that every passage has besides its own, so that a few words alone weigh less.
DAMPING = 40


class SubwordSoftmax:
    """Joint training of embeddings and output weights, by steps that adapt to how often an n-gram comes up."""

    def __init__(self, size: int, seed: int = 5):
        random = np.random.default_rng(seed)
        self.random = random
        self.embedding = random.normal(0, 0.1, (size, WIDTH)).astype(np.float32)
        self.output = random.normal(0, 0.5, (WIDTH, 2)).astype(np.float32)
        self.bias = np.zeros(2, np.float32)
        self.seen = np.full(size, 1e-6, np.float32)

    def fit(self, bag: np.ndarray, bucket: np.ndarray, label: np.ndarray, use: np.ndarray, epochs: int) -> None:
        edges = np.searchsorted(bag, np.arange(len(label) + 1, dtype=bag.dtype))
        use = use[edges[use + 1] > edges[use]]
        number = np.zeros(len(self.seen), np.int64)
        for _ in range(epochs):
            for chosen in np.array_split(self.random.permutation(use), max(len(use) // 128, 1)):
                size = edges[chosen + 1] - edges[chosen]
                stop = np.cumsum(size)
                if not len(stop):
                    continue
                rows = bucket[np.repeat(edges[chosen] - (stop - size), size) + np.arange(stop[-1])]
                mean = np.add.reduceat(self.embedding[rows], stop - size) / (size + DAMPING)[:, None]
                logit = mean @ self.output + self.bias
                share = np.exp(logit - logit.max(axis=1, keepdims=True))
                share /= share.sum(axis=1, keepdims=True)
                share[np.arange(len(chosen)), label[chosen]] -= 1
                down = np.repeat(share @ self.output.T / (size + DAMPING)[:, None] / len(chosen), size, axis=0)
                met = np.flatnonzero(np.bincount(rows, minlength=len(self.seen)))
                number[met] = np.arange(len(met))
                place = number[rows]
                change = np.stack([np.bincount(place, down[:, k], len(met)) for k in range(WIDTH)], axis=1)
                self.seen[met] += (change ** 2).mean(axis=1)
                self.embedding[met] -= 0.3 * change / np.sqrt(self.seen[met])[:, None]
                self.output -= 0.1 * mean.T @ share / len(chosen)
                self.bias -= 0.1 * share.mean(axis=0)

    def weights(self) -> tuple[np.ndarray, float]:
        """Each n-gram's part in the log odds, and what is added: the model is linear once trained."""
        return self.embedding @ (self.output[:, 1] - self.output[:, 0]), float(self.bias[1] - self.bias[0])


def worst_passage(text: pa.Array, weights: np.ndarray, bias: float) -> np.ndarray:
    """The greatest log odds of each text's passages; without words, the bias alone."""
    out = np.full(len(text), -np.inf)
    for s in word_slices(text, lower=True):
        if not len(s.code):
            continue
        of, half, bucket, _ = passages(s, PASSAGE // 2)  # a passage is two halves in a row
        total = np.bincount(half, weights[bucket], len(of))
        count = np.bincount(half, weights[bucket] != 0, len(of))
        same = of[1:] == of[:-1]
        after, alone = np.append(same, False), ~np.append(False, same)
        total, count = total + after * np.roll(total, -1), count + after * np.roll(count, -1)
        whole = after | alone
        np.maximum.at(out, of[whole] + s.first, (total / (count + DAMPING))[whole] + bias)
    return np.where(np.isfinite(out), out, min(bias, -4.0))


def train(text: pa.Array, label: np.ndarray) -> tuple[np.ndarray, float]:
    """Weights for worst_passage.

    First every passage has its text's label. Then passages of toxic texts that
    still look clean are left out, as most of a toxic text is harmless, and
    training goes on. At last the bias moves between clean and toxic texts.
    """
    bag, bucket, owner, common = _bags(text)
    model, of_bag = SubwordSoftmax(len(common)), label[owner]
    use = np.arange(len(owner))
    model.fit(bag, bucket, of_bag, use, 3)
    for _ in range(2):
        weights, bias = model.weights()
        odds = _mean_odds(bag, bucket, weights, len(owner))
        middle = np.quantile(odds[of_bag == 0], 0.99) if (of_bag == 0).any() else -np.inf
        best = np.full(len(label), -np.inf)
        np.maximum.at(best, owner, odds)
        use = np.flatnonzero((of_bag == 0) | (odds > middle) | (odds == best[owner]))
        model.fit(bag, bucket, of_bag, use, 3)
    weights, (known, bias) = np.zeros(BUCKETS, np.float32), model.weights()
    weights[common] = known
    del bag, bucket
    odds = worst_passage(text, weights, bias)
    clean, toxic = np.sort(odds[label == 0]), np.sort(odds[label == 1])
    if len(clean) and len(toxic):
        limits = np.unique(np.concatenate([clean, toxic]))
        wrong = (1 - np.searchsorted(clean, limits, side="right") / len(clean)
                 + np.searchsorted(toxic, limits, side="right") / len(toxic))
        best = np.flatnonzero(wrong <= wrong.min() + 1e-12)[0]
        bias -= (limits[best] + limits[min(best + 1, len(limits) - 1)]) / 2
    return weights, bias


def _score(weights: np.ndarray, bias: float) -> Callable[[Batches], Batches]:
    def run(batches: Batches) -> Batches:
        for batch in batches:
            odds = worst_passage(batch.column(1), weights, bias)
            yield pa.record_batch([batch.column(0), pa.array(1 / (1 + np.exp(-np.clip(odds, -50, 50))))],
                                  ["doc", "score"])
    return run


#: What a sample is drawn by. Taken before a join, these columns spare the texts its shuffle.
DRAW = ("if(text is null, null, xxhash64(text)) as draw", "octet_length(text) as size")


def toxicity(docs: DataFrame, labelled: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, score, predicted) for each row of `docs`, whole texts; score from 0 to 1, predicted 1 from 0.5 on.

    labelled: text and toxic (1 or 0; null is ignored). A sample of each label,
    drawn whatever the length of a text, trains the model and sets its limit.
    A null or blank text scores low. Without both labels every score is low.
    """
    return _scored(docs, labelled.selectExpr("text", "toxic", *DRAW), doc_id, text)


def _sample(labelled: DataFrame, label: int) -> DataFrame:
    """Whole texts of a label in the order of `draw`: TRAIN_TEXTS, or as many as TRAIN_BYTES hold, but at least one."""
    usable = labelled.where((F.col("toxic") == label) & F.col("draw").isNotNull())
    first = usable.orderBy("draw", "size").limit(TRAIN_TEXTS).select("draw", "size").toArrow()
    n = max(1, int((np.cumsum(first["size"].to_numpy()) <= TRAIN_BYTES).sum()))
    last = first["draw"][n - 1].as_py() if len(first) else 0
    return (usable.where(F.col("draw") <= last).orderBy("draw", "size").limit(n)
            .select("text", F.col("toxic").cast("int")))


def _train(batches: Batches) -> Batches:
    """The model of a sample, as bytes and a bias; without both labels it scores all texts low."""
    sample = pa.Table.from_batches(batches, pa.schema([("text", pa.string()), ("toxic", pa.int32())]))
    label = sample["toxic"].to_numpy().astype(np.int64)
    weights, bias = np.zeros(BUCKETS, np.float32), -4.0
    if len(np.unique(label)) == 2:
        weights, bias = train(sample["text"].combine_chunks(), label)
    yield pa.record_batch([pa.array([weights.astype(np.float32).tobytes()]), pa.array([float(bias)])], ["weights", "bias"])


def _scored(docs: DataFrame, labelled: DataFrame, doc_id: str, text: str) -> DataFrame:
    # The sample's size is bounded, so that one task can train on it.
    sample = _sample(labelled, 0).unionByName(_sample(labelled, 1)).coalesce(1)
    model = sample.mapInArrow(_train, "weights binary, bias double").first()
    weights = np.frombuffer(model["weights"], np.float32)
    return (docs.select(F.col(doc_id).cast("long").alias("doc"), F.col(text).cast("string").alias("text"))
            .mapInArrow(_score(weights, model["bias"]), "doc long, score double")
            .select(F.col("doc").alias(doc_id), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all documents, learnt from the labels of four fifths of them."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out).select("doc_id", "toxic")
    scored = _scored(docs, docs.selectExpr("doc_id", "text", *DRAW).join(labels, "doc_id"), "doc_id", "text")
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")
