"""ERP offers created from the optimiser's simple offers.

Every simple offer loaded on or after the run day that has no ERP number
yet gets the next numbers of the offer counter, in offer-id order.  Its
stores and items come from the approved prices that carry the offer id.
Offers are numbered in ranges of their id, and approved prices and positions
are joined by key, so no step gathers all rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfline.config import DEFAULT_CONFIG, Config
from shelfline.functions.codes import full_id, idiv, parse_id
from shelfline.plans import sql_rules as S

from shelfline.schemas import _struct, D, I, L, S as STR, MONEY, UNIT_COST

OFFER_MAP_SCHEMA = _struct(("offer_id", STR), ("erp_offer", L), ("created_on", D))
ERP_OFFER_SCHEMA = _struct(
    ("erp_offer", L), ("offer_id", STR), ("description", STR), ("start_date", D), ("end_date", D),
    ("offer_type", STR), ("buyer", I), ("released", STR),
)
OFFER_ITEM_SCHEMA = _struct(("erp_offer", L), ("store", L), ("item", L), ("offer_price", MONEY),
                            ("cost", UNIT_COST))
OFFER_STORE_SCHEMA = _struct(("erp_offer", L), ("store", L))


def new_simple_offers(offers: DataFrame, day: dt.date, excluded: Sequence[str] = (),
                      created: DataFrame | None = None, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Offer rows of simple offers loaded on or after `day` that are neither
    excluded nor already created (`created` holds an `offer_id` column)."""
    rows = offers.filter((F.col("batch_date") >= F.lit(day))
                         & (F.col("offer_type_id") == cfg.simple_offer_type))
    if excluded:
        rows = rows.filter(~F.col("offer_id").isin(list(excluded)))
    if created is not None:
        rows = rows.join(created.select("offer_id"), "offer_id", "left_anti")
    return rows


def create_offers(offers: DataFrame, day: dt.date, last_number: int = 0,
                  excluded: Sequence[str] = (), created: DataFrame | None = None,
                  cfg: Config = DEFAULT_CONFIG) -> tuple[DataFrame, int, DataFrame]:
    """The ERP offers to create on `day`, the advanced counter and the new map rows.

    Numbers run from `last_number` + 1 in ascending offer-id text order and
    never start over, as an offer's number stays its key.  Each
    offer's latest (batch_date, seq) row, then the one that ends last, gives its
    description (first 40 characters, trimmed), start and end.
    """
    rows = new_simple_offers(offers, day, excluded, created, cfg)
    latest = rows.groupBy("offer_id").agg(
        F.max(F.struct("batch_date", "seq", "offer_attr_02_date", "offer_desc", "offer_start_date", "offer_end_date"))
        .alias("r"))
    numbered, count = numbered_in_order(latest, "offer_id", "erp_offer", last_number)
    out = numbered.select(
        F.col("erp_offer").cast("long"), "offer_id",
        F.trim(F.substring(F.col("r.offer_desc"), 1, cfg.offer_description_length)).alias("description"),
        F.col("r.offer_start_date").alias("start_date"), F.col("r.offer_end_date").alias("end_date"),
        F.lit(cfg.created_offer_type).alias("offer_type"),
        F.lit(cfg.document_buyer).cast("int").alias("buyer"), F.lit("N").alias("released"),
    )
    new_map = numbered.select("offer_id", "erp_offer", F.lit(day).alias("created_on"))
    return out, last_number + count, new_map


def numbered_in_order(rows: DataFrame, key: str, column: str, after: int = 0) -> tuple[DataFrame, int]:
    """Number rows of distinct keys in ascending order of `key` from `after` + 1; returns them and their count.

    Rows are dealt into ranges of the key, each range is numbered on its own, and
    only the sizes of the ranges meet in one place.
    """
    ranged = rows.repartitionByRange(key).withColumn("_range", F.spark_partition_id()).checkpoint()
    sizes = ranged.groupBy("_range").count()
    before = F.sum("count").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))
    starts = sizes.select("_range", F.coalesce(before, F.lit(0)).alias("_start"))
    place = F.row_number().over(Window.partitionBy("_range").orderBy(key))
    numbered = ranged.join(F.broadcast(starts), "_range").withColumn(column, F.col("_start") + place + F.lit(after))
    return numbered.drop("_range", "_start"), sum(r["count"] for r in sizes.collect())


def offer_items(created: DataFrame, approved_prices: DataFrame, positions: DataFrame) -> DataFrame:
    """One row per approved price, from any load day, of a created offer, with the store's cost.

    Stores are the location id's base code (a virtual store stays as it is);
    the cost is the position's average cost at that store, 0 when unknown.
    Position copies are collapsed first so a copy never doubles a row.
    """
    ap = approved_prices.select(
        F.trim("offer_id").alias("offer_id"), idiv(parse_id("loc_id"), 10).alias("store"),
        idiv(parse_id("product_id"), 10).alias("item"), F.col("approved_price").alias("offer_price"))
    cost = positions.select(F.col("prod").alias("_item"), F.col("filial").alias("_filial"),
                            "cm").dropDuplicates(["_item", "_filial"])
    rows = ap.join(created.select("offer_id", "erp_offer"), "offer_id")
    rows = rows.join(cost, (F.col("item") == F.col("_item")) & (full_id(F.col("store")) == F.col("_filial")),
                     "left")
    return rows.select(
        F.col("erp_offer").cast("long"), F.col("store").cast("long"), F.col("item").cast("long"),
        F.col("offer_price").cast(MONEY), F.coalesce(F.col("cm"), F.lit(0)).cast(UNIT_COST).alias("cost"),
    )


def offer_item_list(items: DataFrame) -> DataFrame:
    """The distinct (erp_offer, item) pairs of the offer items."""
    return items.select("erp_offer", "item").distinct()


def offer_stores(items: DataFrame) -> DataFrame:
    """The distinct base stores of each created offer."""
    return items.select("erp_offer", "store").distinct()


_LATEST = "(batch_date, seq, coalesce(offer_attr_02_date, TIMESTAMP '0001-01-01'), offer_desc, offer_start_date, offer_end_date)"


def create_offers_sql(day: dt.date = S.D, last_number: int = 0) -> str:
    return f"""
WITH c AS (SELECT * FROM offers WHERE batch_date >= {S.lit_date(day)} AND offer_type_id = 'SIMPLE'),
latest AS (
  SELECT offer_id, max_by(offer_desc, {_LATEST}) AS d,
         max_by(offer_start_date, {_LATEST}) AS s,
         max_by(offer_end_date, {_LATEST}) AS e
  FROM c GROUP BY offer_id)
SELECT CAST({last_number} + row_number() OVER (ORDER BY offer_id) AS BIGINT) AS erp_offer, offer_id,
       trim(substr(d, 1, 40)) AS description, s AS start_date, e AS end_date, '05' AS offer_type,
       CAST(999 AS INTEGER) AS buyer, 'N' AS released
FROM latest
"""


CREATE_OFFERS_SQL = create_offers_sql()

OFFER_ITEMS_SQL = f"""
WITH o AS ({CREATE_OFFERS_SQL}),
ap AS (SELECT trim(offer_id) AS offer_id, {S.int_id('loc_id')} // 10 AS store,
              {S.int_id('product_id')} // 10 AS item, approved_price FROM approved_prices),
pos AS (SELECT DISTINCT prod, filial, cm FROM positions)
SELECT CAST(o.erp_offer AS BIGINT) AS erp_offer, CAST(ap.store AS BIGINT) AS store, CAST(ap.item AS BIGINT) AS item,
       CAST(ap.approved_price AS DECIMAL(18,4)) AS offer_price, CAST(coalesce(pos.cm, 0) AS DECIMAL(18,6)) AS cost
FROM ap JOIN o ON o.offer_id = ap.offer_id
LEFT JOIN pos ON pos.prod = ap.item AND pos.filial = {S.full('ap.store')}
"""
