"""Inbound offer batches consumed as they land.

Each batch (batch_date, seq) arrives as its own file in a landing folder,
in any order.  Every micro-batch

1. reads its files with the declared offers schema,
2. checks each batch it holds: a batch whose rows miss a required value
   (ids, dates, offer type, batch number) fails, the rest are accepted;
   both are recorded in the batch status table with their file and row
   count,
3. folds the accepted batches that were not accepted before into the
   offer state: per offer key, the first and the last batch version
   (`promotions.offer_ends`).

The fold keeps min and max of (batch_date, seq, row) structs, so the order
in which batches land does not matter and a batch folded twice changes
nothing; the status check skips batches already accepted, and each table
changes once per micro-batch (`sink.apply_once`).  After every batch up to a
day has landed, `offer_history_of` gives exactly the batch offer load of
that day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructType

from shelfline.operators.merge import KeyedTable, upsert
from shelfline.plans import promotions as P
from shelfline.schemas import TABLES, _struct, D, I, L, S as STR
from shelfline.streaming.sink import apply_once, run_available

REQUIRED = ["batch_date", "seq", "offer_id", "event_id", "sub_event_id", "activity_id",
            "offer_type_id", "offer_start_date", "offer_end_date"]

STATUS_SCHEMA = _struct(("batch_date", D), ("seq", I), ("file", STR), ("row_count", L),
                        ("status", STR))
STATUS_KEY = ["batch_date", "seq"]
WAITING_SCHEMA = _struct(*[(f.name, f.dataType) for f in TABLES["offers"]], ("file", STR))
#: Table versions from one micro-batch to the next; those between are for batches released before an ingest.
VERSIONS = 1000


def _ends_schema(spark: SparkSession) -> StructType:
    o = spark.createDataFrame([], TABLES["offers"]).select(
        *P.OFFER_KEY, "batch_date", "seq", *P.OFFER_PAYLOAD)
    return P.offer_ends(o, P.OFFER_KEY).schema


def state_table(spark: SparkSession, root: str) -> KeyedTable:
    return KeyedTable(spark, root, "offer_ends", _ends_schema(spark), P.OFFER_KEY)


def status_table(spark: SparkSession, root: str) -> KeyedTable:
    return KeyedTable(spark, root, "offer_batch_status", STATUS_SCHEMA, STATUS_KEY)


def check_batches(rows: DataFrame) -> DataFrame:
    """Status of every batch in `rows` (which carry their `file`)."""
    bad = F.lit(False)
    for c in REQUIRED:
        miss = F.col(c).isNull()
        if isinstance(rows.schema[c].dataType, StringType):
            miss = miss | (F.trim(F.col(c)) == "")
        bad = bad | miss
    per = rows.groupBy("batch_date", "seq").agg(
        F.max("file").alias("file"), F.count(F.lit(1)).alias("row_count"),
        F.sum(F.when(bad, 1).otherwise(0)).alias("bad_rows"),
    )
    status = F.when(F.col("batch_date").isNull() | F.col("seq").isNull() | (F.col("bad_rows") > 0),
                    F.lit("failed")).otherwise(F.lit("accepted"))
    return per.select("batch_date", "seq", "file", F.col("row_count").cast("long"),
                      status.alias("status"))


def fold_ends(current: DataFrame, new: DataFrame) -> DataFrame:
    """Combine two offer-ends tables: the earlier first and the later last per key."""
    j = current.alias("c").join(new.alias("n"), P.OFFER_KEY, "full_outer")
    return j.select(*P.OFFER_KEY,
                    F.least(F.col("c.first"), F.col("n.first")).alias("first"),
                    F.greatest(F.col("c.last"), F.col("n.last")).alias("last"))


def _ends(rows: DataFrame, accepted: DataFrame) -> DataFrame:
    """What the accepted batches among `rows` say of each offer."""
    o = rows.join(F.broadcast(accepted), STATUS_KEY, "left_semi").select(
        *[F.trim(F.col(c)).alias(c) for c in P.OFFER_KEY], "batch_date", "seq", *P.OFFER_PAYLOAD)
    return P.offer_ends(o, P.OFFER_KEY)


def waiting_table(spark: SparkSession, root: str) -> KeyedTable:
    """Landed rows dated after the last day of the ingest that read them."""
    return KeyedTable(spark, root, "waiting_offers", WAITING_SCHEMA)


def _apply(spark: SparkSession, root: str, rows: DataFrame, change) -> None:
    """Check, fold and record the batches in `rows`; `change(table, update)` writes a table.

    Folding a batch twice changes nothing, and its status is written last, so
    this can be repeated after a failure at any point.
    """
    status = status_table(spark, root)
    checks = check_batches(rows)
    new_ok = checks.filter(F.col("status") == "accepted").join(
        status.read().filter(F.col("status") == "accepted"), STATUS_KEY, "left_anti").select(*STATUS_KEY)
    ends = _ends(rows, new_ok)
    change(state_table(spark, root), lambda current: fold_ends(current, ends))
    change(status, lambda current: upsert(current, checks, STATUS_KEY))


def apply_offer_batch(spark: SparkSession, root: str, batch: DataFrame, batch_id: int,
                      last_day: dt.date | None = None) -> None:
    """Check, record and fold one micro-batch of landed offer rows; those after `last_day` wait."""
    def change(table: KeyedTable, update) -> None:
        apply_once(table, batch_id, update, VERSIONS)

    rows = batch.persist()
    try:
        late = F.lit(False) if last_day is None else F.coalesce(F.col("batch_date") > F.lit(last_day), F.lit(False))
        waiting = rows.filter(late).select(WAITING_SCHEMA.fieldNames())
        if last_day is not None and not waiting.isEmpty():
            change(waiting_table(spark, root), lambda current: current.unionByName(waiting))
        _apply(spark, root, rows.filter(~late), change)
    finally:
        batch.unpersist()


def release_waiting(spark: SparkSession, root: str, last_day: dt.date | None = None) -> None:
    """Apply and record the waiting batches up to `last_day`, all of them without one."""
    table = waiting_table(spark, root)
    due = F.lit(True) if last_day is None else F.col("batch_date") <= F.lit(last_day)
    waiting = table.read()
    rows = waiting.filter(due)
    if not rows.isEmpty():
        _apply(spark, root, rows, lambda changed, update: changed.write(update(changed.read())))
        table.write(waiting.filter(~due))


def offer_history_of(spark: SparkSession, root: str) -> DataFrame:
    """The offer history of every batch applied so far."""
    return P.project_offer_ends(state_table(spark, root).read())


def start_offer_ingest(spark: SparkSession, landing: str, root: str, checkpoint: str,
                       last_day: dt.date | None = None,
                       files_per_trigger: int | None = None) -> StreamingQuery:
    """Consume every offer file that has landed, and stop; calling again with
    the same `checkpoint` resumes after the last processed file.  Batches
    dated after `last_day` are kept aside, and the first ingest with a later
    `last_day` or none applies them."""
    release_waiting(spark, root, last_day)
    reader = spark.readStream.schema(TABLES["offers"])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    rows = reader.parquet(landing).withColumn("file", F.input_file_name())
    writer = rows.writeStream.foreachBatch(
        lambda batch, batch_id: apply_offer_batch(spark, root, batch, batch_id, last_day))
    return run_available(writer, checkpoint)
