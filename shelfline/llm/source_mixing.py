"""Interleaving sources by target weights with Pfair scheduling.

Each source's texts, in random order, are cut into blocks of equal size. Of a
source with weight w, block j may start at slot j / w and is due by slot
(j + 1) / w. Giving each slot to the released block that is due first keeps every
source within one block of its target after any number of slots. The schedule
repeats after a fixed number of slots, so one cycle is worked out and every block
finds its own slot from it.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Bytes of text in a block, slots in a cycle at least, and texts that one task orders at a time.
BLOCK_BYTES, CYCLE, BUCKET_ROWS = 50_000, 1_000, 20_000
#: Without given weights a source's weight is its size to this power: small sources come up more often than their size.
TEMPER = 0.7


def whole_weights(weights: Mapping[str, float], cycle: int) -> dict[str, int]:
    """Slots of each source in a cycle: at least one, and as close to its weight as whole slots allow."""
    total = sum(weights.values())
    exact = {s: w / total * (cycle - len(weights)) for s, w in weights.items()}
    slots = {s: 1 + math.floor(e) for s, e in exact.items()}
    by_rest = sorted(exact, key=lambda s: (math.floor(exact[s]) - exact[s], s))
    for s in by_rest[:cycle - sum(slots.values())]:
        slots[s] += 1
    return slots


def schedule(slots: Mapping[str, int]) -> list[tuple[str, int, int]]:
    """(source, block, slot) of one cycle, by earliest deadline among released blocks."""
    cycle = sum(slots.values())
    waiting = [(0, -(-cycle // n), s, 0) for s, n in slots.items()]
    heapq.heapify(waiting)
    released: list[tuple[int, str, int]] = []
    out = []
    for slot in range(cycle):
        while waiting and waiting[0][0] <= slot:
            _, due, s, j = heapq.heappop(waiting)
            heapq.heappush(released, (due, s, j))
        _, s, j = heapq.heappop(released)
        out.append((s, j, slot))
        if j + 1 < slots[s]:
            heapq.heappush(waiting, ((j + 1) * cycle // slots[s], -(-(j + 2) * cycle // slots[s]), s, j + 1))
    return out


def mix_sources(docs: DataFrame, weights: Mapping[str, float] | None = None, doc_id: str = "doc_id",
                text: str = "text", source: str = "source") -> DataFrame:
    """Place each row of `docs` in an interleaving of its sources.

    Returns doc_id, source, block (of its source), slot (when that block comes)
    and place (order in the block); sort by the last two for the mix. No row is
    left out or repeated: once a source is used up its slots stay empty and the
    others go on. weights: relative target shares of text bytes by source;
    sources without one weigh as the least given. A null source counts as "".
    A null text has no size and goes with what comes before it.
    """
    spark = docs.sparkSession
    order = F.xxhash64(F.col(doc_id))
    rows = docs.select(F.col(doc_id).alias("doc"), F.coalesce(F.col(source).cast("string"), F.lit("")).alias("source"),
                       F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("size"), order.alias("order"))
    rows = rows.checkpoint()
    sizes = {r["source"]: (r["size"], r["n"]) for r in
             rows.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()}
    buckets = math.ceil(sum(n for _, n in sizes.values()) / BUCKET_ROWS) or 1
    if weights is None:
        weights = {s: max(size, 1) ** TEMPER for s, (size, _) in sizes.items()}
    least = min(weights.values(), default=1.0)
    slots = whole_weights({s: weights.get(s, least) for s in sizes}, max(CYCLE, 20 * len(sizes))) if sizes else {}
    plan = spark.createDataFrame([(s, j, slot, slots[s], sum(slots.values())) for s, j, slot in schedule(slots)]
                                 if slots else [], "source string, turn long, at long, per_cycle long, cycle long")

    # Bytes before each row in its source: of the buckets before, then of the rows before in its own bucket.
    bucket = F.floor((F.shiftrightunsigned("order", 11) / F.lit(float(2 ** 53))) * buckets)
    rows = rows.withColumn("bucket", bucket)
    before = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.groupBy("source", "bucket").agg(F.sum("size").alias("size"))
              .select("source", "bucket", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("start")))
    in_bucket = (Window.partitionBy("source", "bucket").orderBy(F.shiftrightunsigned("order", 11), "order", "doc")
                 .rowsBetween(Window.unboundedPreceding, -1))
    placed = (rows.withColumn("before", F.coalesce(F.sum("size").over(in_bucket), F.lit(0)))
              .join(starts, ["source", "bucket"])
              .withColumn("place", F.col("start") + F.col("before"))
              .withColumn("block", F.floor(F.col("place") / BLOCK_BYTES)))
    per_source = spark.createDataFrame(list(slots.items()), "source string, per_cycle long")
    return (placed.join(F.broadcast(per_source), "source")
            .withColumn("turn", F.col("block") % F.col("per_cycle"))
            .join(plan.drop("per_cycle"), ["source", "turn"])
            .select(F.col("doc").alias(doc_id), F.col("source").alias(source), "block",
                    (F.floor(F.col("block") / F.col("per_cycle")) * F.col("cycle") + F.col("at")).alias("slot"),
                    (F.col("place") % BLOCK_BYTES).alias("place")))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """All documents placed in a mix that favours small sources."""
    return mix_sources(spark.read.parquet(f"{folder}/documents.parquet"))
