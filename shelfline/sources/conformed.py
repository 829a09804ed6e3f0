"""The raw daily sales aggregate read into its declared typed schema.

Rows are read with the declared column types (`Tables`), repeated rows are
collapsed, and each row is checked in a fixed order: its d7 day must decode
to a real date, its item must be in the item master and its store in the
party master.  Rows that pass are returned with a decoded `sale_date`;
every other row goes to the quarantine with the first reason it failed.
Both masters are joined by key with a marker column, so a check is one
hash join, never a driver-side lookup.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.functions.dates import d7_to_date
from shelfline.plans import sql_rules as S
from shelfline.schemas import _struct, D, L, MONEY, S as STR, TABLES

MEASURES = ["vda_vlr", "vda_qtd", "vda_dev_vlr", "vda_dev_qtd"]
CONFORMED_SCHEMA = _struct(("sale_date", D), ("store", L), ("item", L),
                           *[(m, MONEY) for m in MEASURES])
QUARANTINE_SCHEMA = _struct(*[(f.name, f.dataType) for f in TABLES["daily_sales"].fields],
                            ("reason", STR))


def checked_daily_sales(daily_sales: DataFrame, products: DataFrame, parties: DataFrame) -> DataFrame:
    """Distinct daily-sales rows with `sale_date` and `reason` (null when the row conforms)."""
    items = products.select(F.col("prod").alias("produto")).distinct().withColumn("_item", F.lit(True))
    stores = parties.select(F.col("codigo").alias("filial")).distinct().withColumn("_store", F.lit(True))
    rows = daily_sales.distinct().withColumn("sale_date", d7_to_date(F.col("dia")))
    rows = rows.join(items, "produto", "left").join(F.broadcast(stores), "filial", "left")
    reason = (F.when(F.col("sale_date").isNull(), F.lit("bad_date"))
              .when(F.col("_item").isNull(), F.lit("unknown_item"))
              .when(F.col("_store").isNull(), F.lit("unknown_store")))
    return rows.withColumn("reason", reason).drop("_item", "_store")


def conformed(checked: DataFrame) -> DataFrame:
    return checked.filter(F.col("reason").isNull()).select(
        "sale_date", F.col("filial").alias("store"), F.col("produto").alias("item"), *MEASURES)


def quarantined(checked: DataFrame) -> DataFrame:
    return checked.filter(F.col("reason").isNotNull()).select(*QUARANTINE_SCHEMA.fieldNames())


_CHECKED_SQL = f"""
SELECT r.*, {S.d7_date('r.dia')} AS sale_date,
       CASE WHEN {S.d7_date('r.dia')} IS NULL THEN 'bad_date'
            WHEN r.produto NOT IN (SELECT prod FROM products) THEN 'unknown_item'
            WHEN r.filial NOT IN (SELECT codigo FROM parties) THEN 'unknown_store' END AS reason
FROM (SELECT DISTINCT * FROM daily_sales) r
"""

READ_CONFORMED_SQL = f"""
SELECT sale_date, filial AS store, produto AS item, vda_vlr, vda_qtd, vda_dev_vlr, vda_dev_qtd
FROM ({_CHECKED_SQL}) WHERE reason IS NULL
"""

QUARANTINE_SQL = f"""
SELECT dia, filial, produto, vda_vlr, vda_qtd, vda_dev_vlr, vda_dev_qtd, reason
FROM ({_CHECKED_SQL}) WHERE reason IS NOT NULL
"""
