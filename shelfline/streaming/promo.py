"""Promotional sales and the supplier sell-out accrual kept up to date as
discount-log files land.

The discount log arrives as Parquet files in a landing folder, in load
order.  The stream

1. reads them with the declared discount-log schema (no inference),
2. drops rows loaded on or after sale day + 8 at 00:00 (the seven-day
   look-back; the rule depends only on the row, so it holds whatever the
   micro-batch boundaries are),
3. drops rows repeated in every column with Spark's streaming
   de-duplication, whose state is bounded by a watermark on `loaded_at`
   one day wider than the look-back: a copy shares its original's
   `loaded_at`, so it meets the state of the original until that state is
   no longer needed,
4. adds each micro-batch's day totals into the promo-sales table, one
   complete table version per micro-batch (see `sink`), or none where
   every row came too late or was a repeat.

Totals add: a key's units are the sum over the micro-batches that touched
it, null only while all its values are null.  The accrual recomputes the
rebate of every (store, day, item) the micro-batch touched against the
offer price calendar and upserts it, so earlier days within the look-back
are corrected as late rows arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfline.config import DEFAULT_CONFIG, Config
from shelfline.functions.codes import full_id
from shelfline.operators.merge import KeyedTable, upsert
from shelfline.plans import promotions as P
from shelfline.schemas import TABLES
from shelfline.streaming.sink import apply_once, partitions_by_cores, run_available

VALUES = ["units", "price_total", "discount"]


def on_time_rows(log: DataFrame, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Rows loaded before 00:00 of sale day + look-back + 1."""
    horizon = F.date_add(F.to_date("data_log"), cfg.settlement_days + 1).cast("timestamp_ntz")
    return log.filter(F.col("loaded_at") < horizon)


def day_totals(rows: DataFrame) -> DataFrame:
    """Per (store, sale day, item) totals of already de-duplicated rows."""
    agg = rows.groupBy(
        F.col("loja_log").alias("store"), F.to_date("data_log").alias("sale_date"),
        F.col("cod_item").alias("item"),
    ).agg(
        F.max(F.trim("nom_prd")).alias("name"),
        *[F.sum(src).alias(dst) for src, dst in
          (("qtd_log", "units"), ("preco_log", "price_total"), ("vlr_desc", "discount"))],
    )
    return agg.select(*[F.col(f.name).cast(f.dataType) for f in P.PROMO_SALES_SCHEMA.fields])


def add_totals(table: DataFrame, totals: DataFrame) -> DataFrame:
    """`table` with `totals` added per key: sums add (a null side counts as
    absent), the name is the greater one; new keys are inserted."""
    t = table.alias("t")
    n = totals.alias("n")
    j = t.join(n, P.PROMO_SALES_KEY, "full_outer")

    def plus(c):
        a, b = F.col(f"t.{c}"), F.col(f"n.{c}")
        return F.when(a.isNull(), b).when(b.isNull(), a).otherwise(a + b)

    return j.select(
        *P.PROMO_SALES_KEY,
        F.greatest(F.col("t.name"), F.col("n.name")).alias("name"),
        *[plus(c).cast(P.PROMO_SALES_SCHEMA[c].dataType).alias(c) for c in VALUES],
    )


def promo_rows_stream(spark: SparkSession, landing: str, cfg: Config = DEFAULT_CONFIG,
                      files_per_trigger: int | None = None) -> DataFrame:
    """The de-duplicated, on-time discount-log rows of the files in `landing`."""
    reader = spark.readStream.schema(TABLES["discount_log"])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    rows = on_time_rows(reader.parquet(landing), cfg).withColumn(
        "load_time", F.col("loaded_at").cast("timestamp"))
    return rows.withWatermark("load_time", f"{cfg.settlement_days + 1} days") \
        .dropDuplicatesWithinWatermark().drop("load_time")


def promo_sales_table(spark: SparkSession, root: str) -> KeyedTable:
    return KeyedTable(spark, root, "promo_sales", P.PROMO_SALES_SCHEMA, P.PROMO_SALES_KEY)


def accrual_table(spark: SparkSession, root: str) -> KeyedTable:
    return KeyedTable(spark, root, "sellout_accrual", P.SETTLEMENT_SCHEMA, P.SETTLEMENT_KEY)


def apply_promo_batch(spark: SparkSession, root: str, rows: DataFrame, batch_id: int) -> DataFrame | None:
    """Add one micro-batch of rows into the promo-sales table (once) and
    return the day totals it touched, as they stand after the batch.

    Without rows there is nothing to add: the table is not copied into a new
    version, and None is returned."""
    table = promo_sales_table(spark, root)
    totals = day_totals(rows).persist()
    try:
        if totals.isEmpty():
            return None
        apply_once(table, batch_id, lambda current: add_totals(current, totals))
        touched = totals.select(*P.PROMO_SALES_KEY)
        return table.read().join(touched.hint("merge"), P.PROMO_SALES_KEY, "left_semi")
    finally:
        totals.unpersist()


def accrue(spark: SparkSession, root: str, touched_sales: DataFrame, days: DataFrame, batch_id: int) -> None:
    """Recompute the sell-out rebate of the touched sales on the rebate `days` and upsert it."""
    s = touched_sales.select(
        full_id(F.col("store")).alias("store_id"), F.col("item").alias("item_id"), "sale_date",
        "units",
    )
    rows = P.settle_on(days, s)
    apply_once(accrual_table(spark, root), batch_id,
               lambda current: upsert(current, rows, P.SETTLEMENT_KEY))


def start_promo_sales(spark: SparkSession, landing: str, root: str, checkpoint: str,
                      cfg: Config = DEFAULT_CONFIG, files_per_trigger: int | None = None,
                      accrual: dict | None = None) -> StreamingQuery:
    """Run the promo-sales stream over every file that has landed, and stop.

    With `accrual` (keys `calendar`, `rebates`, `item_supplier`, see
    `promotions.settlement_inputs`) every micro-batch also accrues the
    sell-out rebate of the sales it changed; the three are joined once, before
    the first micro-batch.  Calling again with the same `checkpoint` resumes
    after the last processed file.
    """
    days = None if accrual is None else P.rebate_days(**accrual).checkpoint()

    def each(batch: DataFrame, batch_id: int) -> None:
        touched = apply_promo_batch(spark, root, batch, batch_id)
        if days is not None and touched is not None:
            accrue(spark, root, touched, days, batch_id)

    writer = promo_rows_stream(spark, landing, cfg, files_per_trigger).writeStream.foreachBatch(each)
    return run_available(writer, checkpoint, settings=partitions_by_cores(spark))
