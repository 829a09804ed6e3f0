"""Language-model scores of texts: a log-bilinear neural model beside a smoothed unigram one.

Spark counts every token and every pair of neighbours over all training texts.
The score of a word after a context is the product of their two vectors. The
contexts are the most frequent words, whose vectors are trained first. With these
fixed, noise-contrastive estimation treats every word by itself, so Spark deals
the words out over its tasks, and the vocabulary grows with the texts. The sums
over all words that make the scores probabilities are added up in Spark as well.
Words seen too rarely to learn a vector share one output and divide its
probability by their counts.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.llm.words import word_slices

Batches = Iterator[pa.RecordBatch]

#: Contexts: frequent words, the end of a text, and all other words together. Numbers in a vector.
CONTEXTS, WIDTH = 1024, 32
#: Times that training must have a word for it to get a vector of its own.
LEAST_SEEN = 20
#: Words whose counts and vectors every task holds; those of others are joined.
HELD_WORDS = 250_000
#: Noise words for each real one, steps of the training of contexts and of words.
NOISE, CONTEXT_STEPS, WORD_STEPS = 10, 300, 40
#: Weight that draws a word's vector to zero, in tokens.
PRIOR = 4.0
#: Pairs of context and word that one task learns from, and words that it trains together.
TASK_PAIRS, TRAINED_WORDS = 1_000_000, 512

#: Codes of the end token and of all words without a vector, and the contexts of the end and of other words.
END_CODE, RARE_CODE, END, OTHER = 0x5EED0FE0D, 0x5EED0AA0E, 0, 1


def _tokens(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first text, codes, text of each): lower-cased words, and an end after each text."""
    for s in word_slices(texts, lower=True):
        text = np.repeat(np.arange(s.texts), np.diff(s.bounds))
        codes = np.full(len(text) + s.texts, END_CODE, np.uint64)
        codes[np.arange(len(text)) + text] = s.code
        yield s.first, codes.view(np.int64), np.repeat(np.arange(s.texts), np.diff(s.bounds) + 1)


def _count_tokens(batches: Batches) -> Batches:
    for batch in batches:
        codes, counts = zip(*(np.unique(c, return_counts=True) for _, c, _ in _tokens(batch.column(0)))) \
            if len(batch) else ((), ())
        if not codes:
            continue
        codes, place = np.unique(np.concatenate(codes), return_inverse=True)
        counts = np.bincount(place, np.concatenate(counts)).astype(np.int64)
        yield pa.record_batch([pa.array(codes), pa.array(counts)], ["code", "n"])


def _places(codes: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each code stands in the sorted `known`, and whether it does."""
    at = np.minimum(np.searchsorted(known, codes), len(known) - 1)
    return at, known[at] == codes


def _before(context: np.ndarray) -> np.ndarray:
    """Each token's context, from the tokens as contexts; a text begins after an end."""
    return np.append(END, context[:-1])


def _count_contexts(known: np.ndarray, context: np.ndarray) -> Callable[[Batches], Batches]:
    """Counts of (context, token as context) over a task's texts."""
    def run(batches: Batches) -> Batches:
        total = np.zeros(CONTEXTS * CONTEXTS, np.int64)
        for batch in batches:
            for _, codes, _ in _tokens(batch.column(0)):
                at, held = _places(codes, known)
                own = np.where(held, context[at], OTHER)
                total += np.bincount(_before(own) * CONTEXTS + own, minlength=len(total))
        pair = np.flatnonzero(total)
        yield pa.record_batch([pa.array(pair), pa.array(total[pair])], ["pair", "n"])
    return run


def _count_words(known: np.ndarray, context: np.ndarray, rare: np.ndarray,
                 others_rare: bool) -> Callable[[Batches], Batches]:
    """Counts of (word, context) of each slice of texts; words known to be rare count as one."""
    def run(batches: Batches) -> Batches:
        for batch in batches:
            for _, codes, _ in _tokens(batch.column(0)):
                at, held = _places(codes, known)
                before = _before(np.where(held, context[at], OTHER))
                codes = np.where(np.where(held, rare[at], others_rare), RARE_CODE, codes)
                words, word = np.unique(codes, return_inverse=True)
                pair, n = np.unique(word * CONTEXTS + before, return_counts=True)
                yield pa.record_batch([pa.array(words[pair // CONTEXTS]), pa.array((pair % CONTEXTS).astype(np.int32)),
                                       pa.array(n)], ["code", "context", "n"])
    return run


def _adam(known: list[np.ndarray], slope: Callable[[], tuple[np.ndarray, ...]], steps: int, rate: float) -> None:
    """Move the arrays `known` down their slopes, in place."""
    first, second = [np.zeros_like(p) for p in known], [np.zeros_like(p) for p in known]
    for step in range(1, steps + 1):
        for k, change in enumerate(slope()):
            first[k] += 0.1 * (change - first[k])
            second[k] += 0.01 * (change ** 2 - second[k])
            known[k] -= (rate * (1 - step / steps) / (1 - 0.9 ** step)) * first[k] \
                / (np.sqrt(second[k] / (1 - 0.99 ** step)) + 1e-9)


def train_contexts(pairs: np.ndarray, seed: int = 3) -> np.ndarray:
    """Vectors of the contexts from a matrix of pair counts (context, token as context).

    Over all tokens they have mean 0, variance 1 and no correlation. A context that never occurs has zeros.
    """
    random = np.random.default_rng(seed)
    rows = pairs.sum(axis=1)
    next_share = (pairs.sum(axis=0) + 0.5) / (pairs.sum() + 0.5 * len(pairs))
    scale = max(pairs.sum(), 1)
    real, noise = (pairs / scale).astype(np.float32), (NOISE * rows[:, None] * next_share / scale).astype(np.float32)
    context, word = (random.normal(0, 0.05, (len(pairs), WIDTH)).astype(np.float32) for _ in range(2))
    bias, shift = np.log(next_share).astype(np.float32), np.log(NOISE * next_share).astype(np.float32)

    def slope() -> tuple[np.ndarray, ...]:
        chance = 1 / (1 + np.exp(-np.clip(context @ word.T + bias - shift, -30, 30)))
        down = (real + noise) * chance - real
        return down @ word, down.T @ context, down.sum(axis=0)
    _adam([context, word, bias], slope, CONTEXT_STEPS, 0.02)
    share = rows / scale
    centred = context - share @ context
    spread = (centred * share[:, None]).T @ centred
    size, axes = np.linalg.eigh(spread)
    even = centred @ (axes / np.sqrt(size + 1e-3 * size.max() + 1e-9))
    return np.where(rows[:, None] > 0, even, 0).astype(np.float32)


def train_words(seen: np.ndarray, contexts: np.ndarray, share: np.ndarray, tokens: int) -> np.ndarray:
    """A vector and a bias for each word, a row of `seen`: how often it follows each context.

    share: each context's part of all tokens. The noise is drawn by the words'
    counts, and its expected loss is exact, as there are few contexts.
    """
    n = seen.sum(axis=1, keepdims=True)
    real, noise = (seen / n).astype(np.float32), (NOISE * share).astype(np.float32)
    vector, bias = np.zeros((len(seen), WIDTH), np.float32), np.zeros((len(seen), 1), np.float32)
    prior = (PRIOR / n).astype(np.float32)
    both, shift = real + noise, np.float32(math.log(NOISE))

    def slope() -> tuple[np.ndarray, ...]:
        down = vector @ contexts.T
        down += bias - shift
        np.clip(down, -30, 30, out=down)
        np.exp(-down, out=down)
        down += 1
        np.divide(both, down, out=down)
        down -= real
        return down @ contexts + prior * vector, down.sum(axis=1, keepdims=True)
    _adam([vector, bias], slope, WORD_STEPS, 0.15)
    return np.hstack([vector, bias + np.log(n / tokens).astype(np.float32)])


def _learn(contexts: np.ndarray, share: np.ndarray, tokens: int) -> Callable[[pa.Table], pa.Table]:
    """Vectors of a group's words, and a row without a code: how often its rare words follow each context."""
    def run(table: pa.Table) -> pa.Table:
        words, word = np.unique(table["code"].to_numpy(), return_inverse=True)
        context, times = table["context"].to_numpy(), table["n"].to_numpy()
        n = np.bincount(word, times, len(words))
        rare = (n < LEAST_SEEN) | (words == RARE_CODE)
        left = rare[word]
        rare_counts = np.bincount(context[left], times[left], CONTEXTS)
        order = np.flatnonzero(~left)
        order = order[np.argsort(word[order], kind="stable")]
        place = (np.cumsum(~rare) - 1)[word[order]]
        words, n = words[~rare], n[~rare]
        trained = [np.zeros((0, WIDTH + 1), np.float32)]
        for first in range(0, len(words), TRAINED_WORDS):
            size = min(TRAINED_WORDS, len(words) - first)
            a, b = np.searchsorted(place, [first, first + size])
            seen = np.bincount((place[a:b] - first) * CONTEXTS + context[order[a:b]], times[order[a:b]], size * CONTEXTS)
            trained.append(train_words(seen.reshape(size, CONTEXTS), contexts, share, tokens))
        vectors = np.append(np.concatenate(trained).ravel(), rare_counts.astype(np.float32))
        bounds = np.append(np.arange(len(words) + 1) * (WIDTH + 1), len(vectors))
        return pa.table({"code": pa.array([*words.tolist(), None], pa.int64()),
                         "n": pa.array(np.append(n, rare_counts.sum()).astype(np.int64)),
                         "vector": pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(vectors))})
    return run


def _vectors(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, WIDTH + 1)


def _add_up(contexts: np.ndarray) -> Callable[[Batches], Batches]:
    """For each context, the sum over a task's words of what their scores stand for."""
    def run(batches: Batches) -> Batches:
        total = np.zeros(CONTEXTS)
        for batch in batches:
            vectors = _vectors(batch.column(0))
            for first in range(0, len(vectors), 4096):
                part = vectors[first:first + 4096]
                total += np.exp(part[:, :-1] @ contexts.T + part[:, -1:]).sum(axis=0, dtype=np.float64)
        yield pa.record_batch([pa.array(np.arange(CONTEXTS)), pa.array(total)], ["context", "total"])
    return run


def _log_chance(contexts: np.ndarray, log_total: np.ndarray, context: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """log10 probabilities of words by their vectors, each after its context."""
    score = np.einsum("ij,ij->i", contexts[context], vectors[:, :-1]) + vectors[:, -1]
    return (score - log_total[context]) / math.log(10)


def _score(model: Broadcast) -> Callable[[Batches], Batches]:
    """Per text: sums over the tokens whose counts are held, and the other tokens' codes and contexts."""
    def run(batches: Batches) -> Batches:
        known, count, context, vector_of, vectors, contexts, log_total, rare_chance = model.value
        log_count = np.log10(count + 1.0)
        for batch in batches:
            for first, codes, text in _tokens(batch.column(1)):
                n = int(text[-1]) + 1 if len(text) else 0
                at, held = _places(codes, known)
                before = _before(np.where(held, context[at], OTHER))
                log = np.where(held, log_count[at], 0)
                row = np.where(held, vector_of[at], -1)
                rare = row < 0
                neural = rare_chance[before]
                for own in np.array_split(np.flatnonzero(~rare), len(codes) // 50_000 + 1):
                    neural[own] = _log_chance(contexts, log_total, before[own], vectors[row[own]])
                sums = [np.bincount(text, w, n) for w in (held, log, neural, rare, np.where(rare, log, 0))]
                other = np.flatnonzero(~held)
                bounds = pa.array(np.searchsorted(text[other], np.arange(n + 1)), pa.int32())
                others = pa.StructArray.from_arrays([pa.array(codes[other]), pa.array(before[other].astype(np.int32))],
                                                    ["code", "context"])
                yield pa.record_batch(
                    [batch.column(0).slice(first, n), pa.array(np.bincount(text, minlength=n)),
                     pa.array(sums[0].astype(np.int64)), pa.array(sums[1]), pa.array(sums[2]),
                     pa.array(sums[3].astype(np.int64)), pa.array(sums[4]), pa.ListArray.from_arrays(bounds, others)],
                    ["doc", "n_tokens", "held", "log_counts", "neural", "rare", "rare_logs", "others"])
    return run


def _score_joined(model: Broadcast) -> Callable[[Batches], Batches]:
    """For tokens with a joined vector, what their own output adds to the score of a rare word."""
    def run(batches: Batches) -> Batches:
        contexts, log_total, rare_chance = model.value[-3:]
        for batch in batches:
            context = batch.column(1).to_numpy()
            gain = _log_chance(contexts, log_total, context, _vectors(batch.column(2))) - rare_chance[context]
            yield pa.record_batch([batch.column(0), pa.array(gain)], ["row", "gain"])
    return run


def score_texts(docs: DataFrame, training: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Scores each row of `docs` by a model of the texts in `training`.

    Returns doc_id, n_tokens (words and one end), n_known (tokens that training
    has), train_tokens, base_score (log10 probability with each token's share of
    training, one added to every count) and score (that of the neural model). A
    null or blank text is an end alone. Without training texts every token is
    unknown. Every row is scored by its own text, whether its doc_id is null,
    repeated or neither. Other columns are ignored.
    """
    spark = docs.sparkSession
    training = training.select(F.col(text).cast("string"))
    counts = (training.mapInArrow(_count_tokens, "code long, n long")
              .groupBy("code").agg(F.sum("n").alias("n")).checkpoint())
    tokens, distinct, most_pairs = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*"), F.coalesce(
        F.sum(F.least("n", F.lit(CONTEXTS))), F.lit(0))).first()
    held = counts.orderBy(F.desc("n"), "code").limit(HELD_WORDS).toArrow()
    known, count = held["code"].to_numpy(), held["n"].to_numpy()
    if not len(known):
        known, count = np.array([END_CODE]), np.array([0])
    others_rare = len(known) < HELD_WORDS or count[-1] < LEAST_SEEN
    context = np.full(len(known), OTHER)
    frequent = np.flatnonzero(known != END_CODE)[:CONTEXTS - 2]
    context[frequent] = np.arange(len(frequent)) + 2
    context[known == END_CODE] = END
    order = np.argsort(known)
    known, count, context = known[order], count[order], context[order]

    pairs = np.zeros(CONTEXTS * CONTEXTS)
    found = (training.mapInArrow(_count_contexts(known, context), "pair long, n long")
             .groupBy("pair").agg(F.sum("n").alias("n")).toArrow())
    pairs[found["pair"].to_numpy()] = found["n"].to_numpy()
    pairs = pairs.reshape(CONTEXTS, CONTEXTS)
    contexts, share = train_contexts(pairs), pairs.sum(axis=1) / max(tokens, 1)

    task = F.pmod(F.xxhash64("code"), F.lit(math.ceil(most_pairs / TASK_PAIRS) or 1))
    learnt = (training.mapInArrow(_count_words(known, context, count < LEAST_SEEN, others_rare),
                                  "code long, context int, n long")
              .groupBy("code", "context").agg(F.sum("n").alias("n"))
              .groupBy(task.alias("task")).applyInArrow(_learn(contexts, share, tokens),
                                                        "code long, n long, vector array<float>").checkpoint())
    words = learnt.where("code is not null")
    rare_counts = np.zeros(CONTEXTS)
    for place, n in (learnt.where("code is null").select(F.posexplode("vector")).groupBy("pos")
                     .agg(F.sum("col")).collect()):
        rare_counts[place] = n
    own_words, own_tokens = words.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    rare_tokens, rare_words = tokens - own_tokens, distinct - own_words
    # One more than was seen, so that a word that training lacks has a chance too.
    rare_counts += share if tokens else 1 / CONTEXTS
    rare = train_words(rare_counts[None], contexts, share, max(tokens, 1))
    total = np.exp(rare[:, :-1] @ contexts.T + rare[:, -1:])[0].astype(np.float64)
    for place, n in (words.select("vector").mapInArrow(_add_up(contexts), "context long, total double")
                     .groupBy("context").agg(F.sum("total")).collect()):
        total[place] += n
    log_total = np.log(total)
    rare_chance = _log_chance(contexts, log_total, np.arange(CONTEXTS), np.repeat(rare, CONTEXTS, axis=0))

    near = words.orderBy(F.desc("n"), "code").limit(HELD_WORDS).select("code", "vector").toArrow()
    at, is_held = _places(near["code"].to_numpy(), known)
    vector_of = np.full(len(known), -1)
    vector_of[at[is_held]] = np.flatnonzero(is_held)
    vectors = _vectors(near["vector"].combine_chunks()) if len(near) else np.zeros((0, WIDTH + 1), np.float32)
    shared = spark.sparkContext.broadcast((known, count, context, vector_of, vectors, contexts, log_total, rare_chance))

    texts = docs.select(F.col(doc_id).cast("long").alias("doc"), F.col(text).cast("string").alias("text"))
    sums = (texts.mapInArrow(_score(shared), "doc long, n_tokens long, held long, log_counts double, neural double, "
                                             "rare long, rare_logs double, others array<struct<code:long,context:int>>")
            .withColumn("row", F.monotonically_increasing_id()).checkpoint())
    others = sums.select("row", F.inline("others"))
    log = F.log10(F.col("n") + 1)
    counted = (others.join(counts, "code").groupBy("row")
               .agg(F.count("*").alias("found"), F.sum(log).alias("other_logs"),
                    F.sum(F.when(F.col("n") < LEAST_SEEN, log)).alias("other_rare_logs")))
    gained = (others.join(words.select("code", "vector"), "code").select("row", "context", "vector")
              .mapInArrow(_score_joined(shared), "row long, gain double")
              .groupBy("row").agg(F.count("*").alias("own"), F.sum("gain").alias("gain")))
    some = lambda name: F.coalesce(name, F.lit(0))
    return (sums.drop("others").join(counted, "row", "left").join(gained, "row", "left")
            .select(F.col("doc").alias(doc_id), "n_tokens",
                    (F.when(F.lit(tokens > 0), F.col("held")).otherwise(0) + some("found")).alias("n_known"),
                    F.lit(tokens).cast("long").alias("train_tokens"),
                    (F.col("log_counts") + some("other_logs")
                     - F.col("n_tokens") * F.log10(F.lit(float(tokens + distinct + 1)))).alias("base_score"),
                    (F.col("neural") + some("gain") + F.col("rare_logs") + some("other_rare_logs")
                     - (F.col("rare") - some("own")) * F.log10(F.lit(float(rare_tokens + rare_words + 1))))
                    .alias("score")))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model scores of all documents, learnt from six sevenths of them."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    scores = score_texts(docs, docs.where(~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")
