"""Publishing feeds as numbered daily batches, with control totals.

A feed is published under `<root>/feeds/<feed>/<day column>=<day>/batch_seq=<n>`:
one Parquet partition per day and batch, written in one distributed write.
A day's next batch number is one more than the batches the audit table
records for that feed and day, so re-sending a day adds a batch and leaves
the earlier ones untouched.  The write overwrites only the partitions it
produces (dynamic partition overwrite), so a write retried after a
failure replaces its own half-written batch instead of doubling it.

The audit table keeps one row per (feed, day): the last batch's row count
and value total, and how many times the day was sent.  It is computed
from the batch as written, read back with only the columns it needs.

Every written row carries the envelope the receiving system expects:
origin '01', status 'A', the publishing user, and create/update stamps.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from shelfline.operators.merge import KeyedTable, upsert
from shelfline.plans import facts
from shelfline.plans import sql_rules as S
from shelfline.schemas import _struct, D, I, L, MONEY, S as STR, T

AUDIT_SCHEMA = _struct(("feed", STR), ("sale_date", D), ("row_count", L), ("value_total", MONEY),
                       ("send_count", I))
AUDIT_KEY = ["feed", "sale_date"]
ENVELOPE = _struct(("env_origin", STR), ("env_status", STR), ("env_user", STR),
                   ("env_created_at", T), ("env_updated_at", T))
PUBLISH_USER = "shelfline"


def audit_table(spark: SparkSession, root: str) -> KeyedTable:
    return KeyedTable(spark, root, "feed_audit", AUDIT_SCHEMA, AUDIT_KEY)


def conform(rows: DataFrame, contract: StructType) -> DataFrame:
    """The feed's columns in contract order and types; a missing column raises."""
    missing = [f.name for f in contract.fields if f.name not in rows.columns]
    if missing:
        raise ValueError(f"feed lacks contract columns {missing}")
    return rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in contract.fields])


def with_envelope(rows: DataFrame, stamp: dt.datetime) -> DataFrame:
    return rows.withColumns({
        "env_origin": F.lit("01"), "env_status": F.lit("A"), "env_user": F.lit(PUBLISH_USER),
        "env_created_at": F.lit(stamp).cast("timestamp_ntz"),
        "env_updated_at": F.lit(stamp).cast("timestamp_ntz"),
    })


def write_batch(spark: SparkSession, root: str, feed: str, rows: DataFrame, days: Sequence[dt.date],
                day_col: str | None = None, value_col: str | None = None,
                stamp: dt.datetime | None = None) -> tuple[DataFrame, DataFrame]:
    """Write `rows` as the next batch of each of `days`; return the published
    rows (with `batch_seq`) and the audit rows to record for them.

    `day_col` names the column holding each row's day; without it every row
    belongs to the single day in `days`.  `value_col` is summed into the
    audit's value total (0 without it).  The envelope stays in the files.
    """
    days = sorted(set(days))
    if day_col is None:
        if len(days) != 1:
            raise ValueError("a feed without a day column is published for exactly one day")
        rows = rows.withColumn("feed_day", F.lit(days[0]))
        part = "feed_day"
    else:
        part = day_col
    contract = rows.schema
    prior = {r["sale_date"]: r["send_count"] for r in
             audit_table(spark, root).read().filter(F.col("feed") == feed)
             .select("sale_date", "send_count").collect()}
    seqs = {d: (prior.get(d) or 0) + 1 for d in days}
    seq_frame = spark.createDataFrame([(d, n) for d, n in seqs.items()],
                                      _struct(("_day", D), ("batch_seq", I)))
    stamp = stamp or dt.datetime.now().replace(microsecond=0)
    out = rows.join(F.broadcast(seq_frame), F.col(part) == F.col("_day")).drop("_day")
    folder = f"{root.rstrip('/')}/feeds/{feed}"
    with_envelope(out, stamp).write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
        .partitionBy(part, "batch_seq").parquet(folder)

    written_schema = StructType(
        [f for f in contract.fields if f.name != part] + list(ENVELOPE.fields)
        + [StructField(part, contract[part].dataType), StructField("batch_seq", I)])
    this_run = None
    for d, n in seqs.items():
        c = (F.col(part) == F.lit(d)) & (F.col("batch_seq") == n)
        this_run = c if this_run is None else this_run | c
    written = spark.read.schema(written_schema).option("basePath", folder).parquet(folder) \
        .filter(this_run)

    value = F.sum(value_col) if value_col else F.lit(0)
    totals = written.groupBy(F.col(part).alias("sale_date")).agg(
        F.count(F.lit(1)).alias("row_count"), value.alias("value_total"))
    sent = seq_frame.select(F.col("_day").alias("sale_date"), F.col("batch_seq").alias("send_count"))
    audit_rows = sent.join(totals, "sale_date", "left").select(
        F.lit(feed).alias("feed"), "sale_date",
        F.coalesce(F.col("row_count"), F.lit(0)).cast("long").alias("row_count"),
        F.coalesce(F.col("value_total"), F.lit(0)).cast(MONEY).alias("value_total"),
        F.col("send_count").cast("int"))
    cols = [c for c in contract.names if c != "feed_day"] + ["batch_seq"]
    return written.select(*cols), audit_rows


def record_audit(spark: SparkSession, root: str, audit_rows: Sequence[DataFrame]) -> DataFrame:
    """Merge the audit rows of one or more published batches into the audit table."""
    rows = None
    for r in audit_rows:
        rows = r if rows is None else rows.unionByName(r)
    audit = audit_table(spark, root)
    return audit.write(upsert(audit.read(), rows, AUDIT_KEY))


def publish(spark: SparkSession, root: str, feed: str, rows: DataFrame, days: Sequence[dt.date],
            day_col: str | None = None, value_col: str | None = None,
            stamp: dt.datetime | None = None) -> DataFrame:
    """Write `rows` as the next batch of each of `days` and update the audit;
    returns the published rows with their `batch_seq`."""
    written, audit_rows = write_batch(spark, root, feed, rows, days, day_col, value_col, stamp)
    record_audit(spark, root, [audit_rows])
    return written


def feed_audit_sql(days_sql: str, first: dt.date, last: dt.date) -> str:
    """Audit rows of one publication of the sales rows `days_sql` over `first`..`last`."""
    return f"""
WITH d AS (SELECT CAST(generate_series AS DATE) AS sale_date
           FROM generate_series({S.lit_date(first)}, {S.lit_date(last)}, INTERVAL 1 DAY)),
t AS (SELECT sale_date, count(*) AS n, sum(sales_value) AS v FROM ({days_sql}) GROUP BY sale_date)
SELECT 'sales' AS feed, d.sale_date, CAST(coalesce(t.n, 0) AS BIGINT) AS row_count,
       CAST(coalesce(t.v, 0) AS DECIMAL(18,4)) AS value_total, CAST(1 AS INTEGER) AS send_count
FROM d LEFT JOIN t USING (sale_date)
"""


_SALES_SQL = f"SELECT * FROM ({facts.SALES_DAILY_SQL}) UNION ALL SELECT * FROM ({facts.SALES_POS_SQL})"

SALES_FEED_EXPORT_SQL = f"SELECT *, CAST(1 AS INTEGER) AS batch_seq FROM ({_SALES_SQL})"

STOCK_FEED_EXPORT_SQL = f"SELECT *, CAST(1 AS INTEGER) AS batch_seq FROM ({facts.STOCK_CURRENT_SQL})"

FEED_AUDIT_SQL = feed_audit_sql(_SALES_SQL, S.D - dt.timedelta(days=31), S.D - dt.timedelta(days=1))
