"""Promotions: inbound offer and price batches, the offer price calendar,
promotional till sales and the supplier sell-out rebate.

The loads apply numbered batches in (batch_date, seq) order.  Applying
batches one after the other to a keyed table is, per key, "the first batch
decides X, the last batch decides Y"; each load is therefore written as one
or two keyed aggregations over all batches in range instead of a loop over
batches, which lets Spark apply years of batches in a single job.

Sizes: offer headers and rebates are small compared with the facts; the
approved prices and the discount log grow with the data and are only ever
joined on fine-grained keys or against the (offer x run-day) side.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfline.config import DEFAULT_CONFIG, Config
from shelfline.functions.codes import full_id, idiv, parse_id
from shelfline.operators.asof import price_in_force_per_probe
from shelfline.plans import sql_rules as S
from shelfline.schemas import _struct, D, L, MONEY, S as STR, UNIT_COST, I

OFFER_KEY = ["offer_id", "event_id", "sub_event_id", "activity_id"]

OFFER_HISTORY_SCHEMA: StructType = _struct(
    ("offer_id", STR), ("event_id", STR), ("sub_event_id", STR), ("activity_id", STR),
    ("offer_desc", STR), ("origin_id", STR), ("offer_type_id", STR), ("offer_start_date", D),
    ("offer_end_date", D), ("end_day", D), ("first_batch_date", D),
)

REBATE_SCHEMA: StructType = _struct(
    ("offer_id", STR), ("item_id", L), ("loc_id", L), ("promo_price", MONEY), ("rebate", MONEY),
    ("first_batch_date", D),
)

APPROVED_HISTORY_SCHEMA: StructType = _struct(
    ("batch_date", D), ("seq", I), ("load_date", D), ("product_id", L), ("loc_id", L),
    ("approved_price", MONEY), ("effective_date", D), ("due_date", D), ("offer_id", STR),
    ("price_type", STR),
)

CALENDAR_SCHEMA: StructType = _struct(
    ("offer_id", STR), ("store_id", L), ("item_id", L), ("calendar_date", D),
    ("approved_price", MONEY), ("cost", UNIT_COST), ("start_date", D), ("end_date", D),
    ("regular_price", MONEY), ("export_price", MONEY), ("description", STR), ("ean", L),
)
CALENDAR_KEY = ["offer_id", "store_id", "item_id", "calendar_date"]
CALENDAR_UPDATES = ["approved_price", "regular_price", "start_date", "end_date"]

PROMO_SALES_SCHEMA: StructType = _struct(
    ("store", L), ("sale_date", D), ("item", L), ("name", STR), ("units", MONEY),
    ("price_total", MONEY), ("discount", MONEY),
)
PROMO_SALES_KEY = ["store", "sale_date", "item"]

SETTLEMENT_SCHEMA: StructType = _struct(
    ("offer_id", STR), ("sale_date", D), ("store_id", L), ("item_id", L), ("description", STR),
    ("units", MONEY), ("rebate", MONEY), ("amount", MONEY), ("supplier_id", L),
    ("supplier_name", STR),
)
SETTLEMENT_KEY = ["offer_id", "sale_date", "store_id", "item_id"]


def _conform(df: DataFrame, schema: StructType) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def run_days(spark_df: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """One row per day from `first` to `last` (column `run_day`).

    Its size is the length of the range, a parameter, never the data.
    """
    return spark_df.sparkSession.range(1).select(
        F.explode(F.sequence(F.lit(first), F.lit(last))).alias("run_day")
    )


# Inbound batch loads.

def read_batches(approved_prices: DataFrame, day: dt.date, mode: str = "all",
                 last_seq: int = 0) -> DataFrame:
    """The approved-price batches of `day`: all of them, or only batch `last_seq + 1`."""
    rows = approved_prices.filter(F.col("batch_date") == F.lit(day))
    if mode == "next":
        rows = rows.filter(F.col("seq") == last_seq + 1)
    elif mode != "all":
        raise ValueError(f"mode must be 'all' or 'next', not {mode!r}")
    return rows.select("batch_date", "seq", "product_id", "loc_id", "approved_price",
                       "effective_date", "price_type", "offer_id")


def approved_price_history(approved_prices: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Approved-price rows of the batches loaded from `first` to `last`, ids as integers."""
    rows = approved_prices.filter(F.col("batch_date").between(F.lit(first), F.lit(last)))
    return _conform(rows.select(
        "batch_date", "seq", F.col("batch_date").alias("load_date"),
        parse_id("product_id").alias("product_id"), parse_id("loc_id").alias("loc_id"),
        "approved_price", "effective_date", "due_date", "offer_id", "price_type",
    ), APPROVED_HISTORY_SCHEMA)


def batch_status(approved_prices: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """One status row per batch in range: row count and whether it can be accepted.

    A batch is accepted when every row has its ids and price; otherwise it
    is failed and later batches of that day are not applied.
    """
    rows = approved_prices.filter(F.col("batch_date").between(F.lit(first), F.lit(last)))
    bad = (parse_id("product_id").isNull() | parse_id("loc_id").isNull()
           | F.col("approved_price").isNull())
    per = rows.groupBy("batch_date", "seq").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.sum(bad.cast("int")).alias("bad_rows"),
    )
    return per.select(
        "batch_date", "seq", "row_count",
        F.when(F.col("bad_rows") > 0, F.lit("failed")).otherwise(F.lit("accepted")).alias("status"),
    )


def offer_history(offers: DataFrame, last_day: dt.date,
                  as_of: DataFrame | None = None) -> DataFrame:
    """Offer history after applying every batch up to `last_day` in order.

    One row per (offer_id, event_id, sub_event_id, activity_id), trimmed:
    origin and offer type from the last batch holding the key, every other
    column from the first; within a batch the row with the latest effective
    end (offer_attr_02_date) stands for the key.

    With `as_of` (a frame of `run_day` dates) the history is built once per
    run day from the batches up to that day, and carries `run_day`.
    """
    o = offers.filter(F.col("batch_date") <= F.lit(last_day)).select(
        *[F.trim(F.col(c)).alias(c) for c in OFFER_KEY],
        "batch_date", "seq", "offer_desc", "origin_id", "offer_type_id",
        "offer_start_date", "offer_end_date", "offer_attr_02_date",
    )
    key = list(OFFER_KEY)
    if as_of is not None:
        o = o.join(F.broadcast(as_of), F.col("batch_date") <= F.col("run_day"))
        key = ["run_day"] + key
    return project_offer_ends(offer_ends(o, key), key, as_of is not None)


OFFER_PAYLOAD = ["offer_desc", "origin_id", "offer_type_id", "offer_start_date", "offer_end_date",
                 "offer_attr_02_date"]


def offer_ends(o: DataFrame, key: list[str]) -> DataFrame:
    """Per offer key, the first and the last batch version of the offer.

    Each is a struct (batch_date, seq, r) where r is the batch's row for the
    key (the one with the latest effective end).  Taking min and max of
    these structs is associative, commutative and idempotent, so batches
    can be folded in any order and a batch folded twice changes nothing.
    """
    per_batch = o.groupBy(*key, "batch_date", "seq").agg(
        F.max(F.struct("offer_attr_02_date", *[c for c in OFFER_PAYLOAD if c != "offer_attr_02_date"]))
        .alias("r")
    )
    row = F.struct("batch_date", "seq", "r")
    return per_batch.groupBy(*key).agg(F.min(row).alias("first"), F.max(row).alias("last"))


def project_offer_ends(per_key: DataFrame, key: list[str] = OFFER_KEY,
                       with_run_day: bool = False) -> DataFrame:
    """The offer history rows of `offer_ends`: origin and type from the last
    batch, everything else from the first."""
    out = per_key.select(
        *key,
        F.col("first.r.offer_desc").alias("offer_desc"),
        F.col("last.r.origin_id").alias("origin_id"),
        F.col("last.r.offer_type_id").alias("offer_type_id"),
        F.col("first.r.offer_start_date").alias("offer_start_date"),
        F.col("first.r.offer_end_date").alias("offer_end_date"),
        F.to_date(F.col("first.r.offer_attr_02_date")).alias("end_day"),
        F.col("first.batch_date").alias("first_batch_date"),
    )
    cols = ([F.col("run_day")] if with_run_day else []) + [
        F.col(f.name).cast(f.dataType).alias(f.name) for f in OFFER_HISTORY_SCHEMA.fields]
    return out.select(*cols)


EVENT_SCHEMA: StructType = _struct(
    ("event_id", STR), ("sub_event_id", STR), ("start_date", D), ("end_date", D),
    ("offer_count", L), ("batch_date", D), ("seq", I),
)
EVENT_KEY = ["event_id"]


def campaign_events(offers: DataFrame, last_day: dt.date) -> DataFrame:
    """Campaign events and their sub-events after applying every offer batch up to `last_day`.

    A batch replaces all sub-event rows of each event it carries, so an
    event's rows come from the latest (batch_date, seq) holding it: its
    sub-events with their earliest start, latest end and number of offers.
    One aggregation per event finds that batch; no batch loop is needed.
    """
    o = offers.filter(F.col("batch_date") <= F.lit(last_day)).select(
        F.trim("event_id").alias("event_id"), F.trim("sub_event_id").alias("sub_event_id"),
        "batch_date", "seq", F.trim("offer_id").alias("offer_id"), "offer_start_date",
        "offer_end_date")
    latest = o.groupBy("event_id").agg(F.max(F.struct("batch_date", "seq")).alias("b"))
    rows = o.join(latest, "event_id").filter(
        (F.col("batch_date") == F.col("b.batch_date")) & (F.col("seq") == F.col("b.seq")))
    out = rows.groupBy("event_id", "sub_event_id", "batch_date", "seq").agg(
        F.min("offer_start_date").alias("start_date"), F.max("offer_end_date").alias("end_date"),
        F.countDistinct("offer_id").alias("offer_count"))
    return _conform(out, EVENT_SCHEMA)


def offer_rebates(offer_products: DataFrame, last_day: dt.date) -> DataFrame:
    """Supplier rebates per (offer, item, location) after every batch up to `last_day`.

    The last batch of a key sets promo price and rebate (within a batch the
    highest rebate, then the highest promo price); the first batch's date
    stays.  One aggregation: `max(struct(batch, seq, rebate, price))`.
    """
    rows = offer_products.filter(
        (F.col("batch_date") <= F.lit(last_day)) & F.col("offer_product_attr_01_no").isNotNull()
    ).select(
        F.trim("offer_id").alias("offer_id"),
        parse_id("sku_id").alias("item_id"), parse_id("loc_id").alias("loc_id"),
        "batch_date", "seq", "promo_price", F.col("offer_product_attr_01_no").alias("rebate"),
    )
    agg = rows.groupBy("offer_id", "item_id", "loc_id").agg(
        F.max(F.struct("batch_date", "seq", "rebate", "promo_price")).alias("w"),
        F.min("batch_date").alias("first_batch_date"),
    )
    return _conform(agg.select(
        "offer_id", "item_id", "loc_id", F.col("w.promo_price").alias("promo_price"),
        F.col("w.rebate").alias("rebate"), "first_batch_date",
    ), REBATE_SCHEMA)


# Offer price calendar.

def offer_price_calendar(approved_prices: DataFrame, offers: DataFrame, products: DataFrame,
                         positions: DataFrame, prices: DataFrame, first_run: dt.date,
                         last_run: dt.date | None = None,
                         cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Approved offer prices in force on the day after each run day R.

    For every run day R in [first_run, last_run]: approved prices of an
    offer (batches up to R) whose offer, as the offer history stood on R,
    runs from start to end with start - 1 <= R <= end (end is the latest
    effective end of the offer's rows).  Rows are dated R + 1 at the
    physical store, with the position's cost, the regular price on R and
    the price to export: the approved price when the offer starts on R + 1,
    the regular price when it ends on R, else null.

    Runs of different days never share a key, so a range of run days is
    the union of the single-day calendars, computed in one plan over an
    exploded day range.
    """
    last_run = last_run or first_run
    days = run_days(approved_prices, first_run, last_run)
    hist = offer_history(offers, last_run, as_of=days)
    per_offer = hist.groupBy("run_day", "offer_id").agg(
        F.max(F.struct("end_day", "offer_start_date")).alias("w")
    ).select(
        "run_day", "offer_id",
        F.col("w.offer_start_date").alias("start_date"), F.col("w.end_day").alias("end_date"),
    ).filter(
        (F.date_sub(F.col("start_date"), 1) <= F.col("run_day"))
        & (F.col("run_day") <= F.col("end_date"))
    )
    ap = approved_prices.filter(
        F.col("offer_id").isNotNull() & (F.col("batch_date") <= F.lit(last_run))
    ).select(
        F.trim("offer_id").alias("offer_id"), "batch_date", "seq", "approved_price",
        parse_id("product_id").alias("item_id"), parse_id("loc_id").alias("n"),
    )
    cand = ap.join(per_offer, "offer_id").filter(F.col("batch_date") <= F.col("run_day"))
    n = F.col("n")
    virtual = n.between(cfg.virtual_low, cfg.virtual_high)
    cand = cand.withColumn(
        "store_id",
        F.when(virtual, full_id(idiv(n, 10) - cfg.virtual_offset)).otherwise(n).cast("long"),
    ).withColumn("calendar_date", F.date_add(F.col("run_day"), 1))
    best = cand.groupBy("offer_id", "store_id", "item_id", "calendar_date").agg(
        F.max(F.struct("batch_date", "seq", "approved_price", "n", "run_day", "start_date",
                       "end_date")).alias("w")
    ).select(
        "offer_id", "store_id", "item_id", "calendar_date",
        *[F.col(f"w.{c}").alias(c) for c in
          ("approved_price", "n", "run_day", "start_date", "end_date")],
    ).withColumn("prod", idiv(F.col("item_id"), 10)).withColumn(
        "store_base", idiv(F.col("store_id"), 10))
    items = products.select("prod", F.trim(F.substr("dprod", F.lit(10))).alias("description"),
                            "ean")
    cost = positions.select(F.col("prod").alias("_cp"), F.col("filial").alias("_cf"), "cm")
    regular = price_in_force_per_probe(best, prices, "run_day", "store_base", "prod")
    out = (
        best.join(items, "prod")
        .join(cost, (F.col("_cp") == F.col("prod")) & (F.col("_cf") == F.col("n")), "left")
        .join(regular, ["run_day", "store_base", "prod"], "left")
    )
    export = (
        F.when(F.col("start_date") == F.col("calendar_date"), F.col("approved_price"))
        .when(F.col("end_date") == F.col("run_day"), F.col("price"))
    )
    return _conform(out.select(
        "offer_id", "store_id", "item_id", "calendar_date", "approved_price",
        F.coalesce(F.col("cm"), F.lit(0)).alias("cost"), "start_date", "end_date",
        F.col("price").alias("regular_price"), export.alias("export_price"), "description", "ean",
    ), CALENDAR_SCHEMA)


# Promotional sales and the sell-out rebate.

def promo_sales(discount_log: DataFrame, day: dt.date, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Discount-log totals per store, sale day and item from `day` - look-back on.

    Rows repeated in every column count once.  The repeat check shuffles
    on all columns and the totals on the key; both aggregate map-side, so a
    store holding a third of the log still spreads over many tasks.
    """
    since = day - dt.timedelta(days=cfg.settlement_days)
    rows = discount_log.filter(F.col("data_log") >= F.lit(dt.datetime.combine(since, dt.time())))
    rows = rows.filter(F.to_date("data_log") >= F.lit(since)).distinct()
    agg = rows.groupBy(
        F.col("loja_log").alias("store"), F.to_date("data_log").alias("sale_date"),
        F.col("cod_item").alias("item"),
    ).agg(
        F.max(F.trim("nom_prd")).alias("name"),
        F.sum("qtd_log").alias("units"),
        F.sum("preco_log").alias("price_total"),
        F.sum("vlr_desc").alias("discount"),
    )
    return _conform(agg, PROMO_SALES_SCHEMA)


def promo_sales_replay(discount_log: DataFrame, first: dt.date, last: dt.date,
                       cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """The promotional-sales table after merging promo_sales for every run day
    from `first` to `last`, each run seeing only rows loaded before its 00:00.

    A key's values come from the last run that produced it.  A run R
    produces key (store, s, item) when it sees one of its rows and s >= R - 7,
    so the last such run is min(s + 7, last) whenever that is at least
    `first` and a row was loaded before it; the key then holds the totals of
    the rows loaded before that run.  This gives the whole replay in one
    aggregation instead of one merge per day, and shows which late rows the
    look-back never picked up (they are simply absent).
    """
    rows = discount_log.distinct()
    last_run = F.least(F.date_add(F.to_date("data_log"), cfg.settlement_days), F.lit(last))
    rows = rows.filter((last_run >= F.lit(first))
                       & (F.col("loaded_at") < last_run.cast("timestamp_ntz")))
    agg = rows.groupBy(
        F.col("loja_log").alias("store"), F.to_date("data_log").alias("sale_date"),
        F.col("cod_item").alias("item"),
    ).agg(
        F.max(F.trim("nom_prd")).alias("name"),
        F.sum("qtd_log").alias("units"),
        F.sum("preco_log").alias("price_total"),
        F.sum("vlr_desc").alias("discount"),
    )
    return _conform(agg, PROMO_SALES_SCHEMA)


def item_rebates(offer_products: DataFrame, day: dt.date) -> DataFrame:
    """Greatest rebate per unit per (offer, item) over all locations, batches up to `day`."""
    return offer_products.filter(
        (F.col("batch_date") <= F.lit(day)) & F.col("offer_product_attr_01_no").isNotNull()
    ).groupBy(
        F.trim("offer_id").alias("offer_id"), parse_id("sku_id").alias("item_id")
    ).agg(F.max("offer_product_attr_01_no").alias("rebate"))


def settlement_calendar(calendar: DataFrame, since: dt.date | None = None) -> DataFrame:
    """Calendar days inside their offer's window (from `since` on), as sale days."""
    cond = (F.col("start_date") <= F.col("calendar_date")) & (F.col("calendar_date") <= F.col("end_date"))
    if since is not None:
        cond = cond & (F.col("calendar_date") >= F.lit(since))
    return calendar.filter(cond).select("offer_id", "store_id", "item_id",
                                        F.col("calendar_date").alias("sale_date"), "description")


def settlement_inputs(calendar: DataFrame, offer_products: DataFrame, products: DataFrame,
                      parties: DataFrame, day: dt.date, since: dt.date | None = None) -> dict:
    """What settling sales needs besides the sales: the offer days, the rebate
    per (offer, item) and each item's supplier.  The parties table has a
    fixed size and is broadcast; the rebates are one row per (offer, item)."""
    suppliers = parties.select(
        F.col("codigo").alias("forn"),
        (F.col("codigo") * 10 + F.col("digito")).cast("long").alias("supplier_id"),
        F.trim("nome_fantasia").alias("supplier_name"),
    )
    return {
        "calendar": settlement_calendar(calendar, since),
        "rebates": item_rebates(offer_products, day),
        "item_supplier": products.select(F.col("prod"), "forn").join(F.broadcast(suppliers), "forn"),
    }


def settle(calendar: DataFrame, sales: DataFrame, rebates: DataFrame,
           item_supplier: DataFrame) -> DataFrame:
    """Rebate rows of `sales` (store_id, item_id, sale_date, units) on the
    offer days of `calendar`; rows without a rebate or supplier drop."""
    return _claims(rebate_days(calendar.join(sales, ["store_id", "item_id", "sale_date"]), rebates, item_supplier))


def rebate_days(calendar: DataFrame, rebates: DataFrame, item_supplier: DataFrame) -> DataFrame:
    """The offer days of `calendar` that have a rebate and a supplier, with both."""
    return calendar.join(rebates, ["offer_id", "item_id"]).withColumn("prod", idiv(F.col("item_id"), 10)).join(
        item_supplier, "prod")


def settle_on(days: DataFrame, sales: DataFrame) -> DataFrame:
    """As `settle`, on offer days that `rebate_days` has prepared for many lots of sales; nothing is broadcast."""
    return _claims(days.join(sales.hint("merge"), ["store_id", "item_id", "sale_date"]))


def _claims(sold: DataFrame) -> DataFrame:
    return _conform(sold.select(
        "offer_id", "sale_date", "store_id", "item_id", "description", "units", "rebate",
        F.round(F.col("units") * F.col("rebate"), 4).alias("amount"), "supplier_id",
        "supplier_name",
    ), SETTLEMENT_SCHEMA)


def sellout_settlement(calendar: DataFrame, sales: DataFrame, offer_products: DataFrame,
                       products: DataFrame, parties: DataFrame, day: dt.date,
                       cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Rebate owed per (offer, sale day, store, item): promotional units sold
    inside the offer's window times the offer's rebate per unit, over the
    look-back of `day`.  Overlapping offers each claim the same units."""
    since = day - dt.timedelta(days=cfg.settlement_days)
    inputs = settlement_inputs(calendar, offer_products, products, parties, day, since)
    s = sales.filter(F.col("sale_date") >= F.lit(since)).select(
        full_id(F.col("store")).alias("store_id"), F.col("item").alias("item_id"), "sale_date",
        "units",
    )
    return settle(inputs["calendar"], s, inputs["rebates"], inputs["item_supplier"])


def supplier_rebate_statement(settlement: DataFrame) -> DataFrame:
    """Settled rebate per supplier and offer, for billing suppliers."""
    agg = settlement.groupBy("supplier_id", "offer_id").agg(
        F.max("supplier_name").alias("supplier_name"),
        F.countDistinct("store_id").alias("store_count"),
        F.sum("units").alias("units"),
        F.sum("amount").alias("amount"),
        F.min("sale_date").alias("first_day"),
        F.max("sale_date").alias("last_day"),
    )
    return agg.select(
        "supplier_id", "offer_id", "supplier_name", F.col("store_count").cast("long"),
        F.col("units").cast(MONEY), F.col("amount").cast(MONEY), "first_day", "last_day",
    )


# What the promotion jobs return, stated in SQL over the raw tables.

def offer_history_sql(last_day: dt.date) -> str:
    trimmed = ", ".join(f"trim({c}) AS {c}" for c in OFFER_KEY)
    part = ", ".join(OFFER_KEY)
    return f"""
SELECT f.offer_id, f.event_id, f.sub_event_id, f.activity_id, f.offer_desc, l.origin_id, l.offer_type_id,
       f.offer_start_date, f.offer_end_date, CAST(f.offer_attr_02_date AS DATE) AS end_day,
       f.batch_date AS first_batch_date
FROM (
  SELECT *, row_number() OVER (PARTITION BY {part} ORDER BY batch_date, seq) AS fr,
            row_number() OVER (PARTITION BY {part} ORDER BY batch_date DESC, seq DESC) AS lr
  FROM (
    SELECT *, row_number() OVER (PARTITION BY {part}, batch_date, seq ORDER BY
           offer_attr_02_date DESC NULLS LAST, offer_desc DESC NULLS LAST, origin_id DESC NULLS LAST,
           offer_type_id DESC NULLS LAST, offer_start_date DESC NULLS LAST,
           offer_end_date DESC NULLS LAST) AS br
    FROM (SELECT * EXCLUDE ({part}), {trimmed} FROM offers
          WHERE batch_date <= {S.lit_date(last_day)})
  ) WHERE br = 1
) f
JOIN (
  SELECT {part}, origin_id, offer_type_id, row_number() OVER (PARTITION BY {part}
         ORDER BY batch_date DESC, seq DESC) AS lr
  FROM (
    SELECT *, row_number() OVER (PARTITION BY {part}, batch_date, seq ORDER BY
           offer_attr_02_date DESC NULLS LAST, offer_desc DESC NULLS LAST, origin_id DESC NULLS LAST,
           offer_type_id DESC NULLS LAST, offer_start_date DESC NULLS LAST,
           offer_end_date DESC NULLS LAST) AS br
    FROM (SELECT * EXCLUDE ({part}), {trimmed} FROM offers
          WHERE batch_date <= {S.lit_date(last_day)})
  ) WHERE br = 1
) l USING ({part})
WHERE f.fr = 1 AND l.lr = 1
"""


def calendar_sql(run_day: dt.date) -> str:
    r = S.lit_date(run_day)
    nxt = S.lit_date(run_day + dt.timedelta(days=1))
    return f"""
SELECT w.offer_id, w.store_id, w.item_id, {nxt} AS calendar_date, w.approved_price,
       coalesce(p.cm, 0) AS cost, w.start_date, w.end_date, CAST(r.value AS DECIMAL(18,4)) AS regular_price,
       CAST(CASE WHEN w.start_date = {nxt} THEN w.approved_price WHEN w.end_date = {r} THEN r.value END
            AS DECIMAL(18,4)) AS export_price,
       trim(substr(i.dprod, 10)) AS description, i.ean
FROM (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY offer_id, store_id, item_id
                                 ORDER BY batch_date DESC, seq DESC, approved_price DESC, n DESC) AS rn
    FROM (
      SELECT ap.*, po.start_date, po.end_date,
             CASE WHEN n BETWEEN 6000 AND 6999 THEN {S.full('(n // 10) - 600')} ELSE n END AS store_id
      FROM (SELECT trim(offer_id) AS offer_id, batch_date, seq, approved_price,
                   {S.int_id('product_id')} AS item_id, {S.int_id('loc_id')} AS n
            FROM approved_prices WHERE offer_id IS NOT NULL AND batch_date <= {r}) ap
      JOIN (
        SELECT offer_id, offer_start_date AS start_date, end_day AS end_date FROM (
          SELECT *, row_number() OVER (PARTITION BY offer_id ORDER BY end_day DESC NULLS LAST,
                                       offer_start_date DESC NULLS LAST) AS rn
          FROM ({offer_history_sql(run_day)}))
        WHERE rn = 1 AND start_date - 1 <= {r} AND {r} <= end_date
      ) po USING (offer_id)
    )
  ) WHERE rn = 1
) w
JOIN products i ON i.prod = w.item_id // 10
LEFT JOIN positions p ON p.prod = w.item_id // 10 AND p.filial = w.n
LEFT JOIN ({S.price_winner('N', run_day)}) r ON r.pre_loja = w.store_id // 10 AND r.pre_cod_item = w.item_id // 10
"""


def calendar_range_sql(first: dt.date, last: dt.date) -> str:
    days = [first + dt.timedelta(days=k) for k in range((last - first).days + 1)]
    return "\nUNION ALL\n".join(f"SELECT * FROM ({calendar_sql(d)})" for d in days)


def promo_sales_sql(day: dt.date) -> str:
    since = S.lit_date(day - dt.timedelta(days=DEFAULT_CONFIG.settlement_days))
    return f"""
SELECT loja_log AS store, CAST(data_log AS DATE) AS sale_date, cod_item AS item, max(trim(nom_prd)) AS name,
       CAST(sum(qtd_log) AS DECIMAL(18,4)) AS units, CAST(sum(preco_log) AS DECIMAL(18,4)) AS price_total,
       CAST(sum(vlr_desc) AS DECIMAL(18,4)) AS discount
FROM (SELECT DISTINCT * FROM discount_log WHERE CAST(data_log AS DATE) >= {since})
GROUP BY 1, 2, 3
"""


def promo_sales_replay_sql(first: dt.date, last: dt.date) -> str:
    last_run = f"least(CAST(data_log AS DATE) + {DEFAULT_CONFIG.settlement_days}, {S.lit_date(last)})"
    return f"""
SELECT loja_log AS store, CAST(data_log AS DATE) AS sale_date, cod_item AS item, max(trim(nom_prd)) AS name,
       CAST(sum(qtd_log) AS DECIMAL(18,4)) AS units, CAST(sum(preco_log) AS DECIMAL(18,4)) AS price_total,
       CAST(sum(vlr_desc) AS DECIMAL(18,4)) AS discount
FROM (SELECT DISTINCT * FROM discount_log)
WHERE {last_run} >= {S.lit_date(first)} AND loaded_at < CAST({last_run} AS TIMESTAMP)
GROUP BY 1, 2, 3
"""


def settlement_sql(day: dt.date) -> str:
    since = S.lit_date(day - dt.timedelta(days=DEFAULT_CONFIG.settlement_days))
    cal = calendar_range_sql(day - dt.timedelta(days=8), day - dt.timedelta(days=1))
    return f"""
SELECT c.offer_id, s.sale_date, c.store_id, c.item_id, c.description, s.units, rb.rebate,
       CAST(round(s.units * rb.rebate, 4) AS DECIMAL(18,4)) AS amount,
       CAST(pa.codigo * 10 + pa.digito AS BIGINT) AS supplier_id, trim(pa.nome_fantasia) AS supplier_name
FROM ({cal}) c
JOIN ({promo_sales_sql(day)}) s
  ON c.store_id = {S.full('s.store')} AND c.item_id = s.item AND c.calendar_date = s.sale_date
JOIN (SELECT trim(offer_id) AS offer_id, {S.int_id('sku_id')} AS item_id,
             max(offer_product_attr_01_no) AS rebate
      FROM offer_products WHERE batch_date <= {S.lit_date(day)} AND offer_product_attr_01_no IS NOT NULL
      GROUP BY 1, 2) rb ON rb.offer_id = c.offer_id AND rb.item_id = c.item_id
JOIN products i ON i.prod = c.item_id // 10
JOIN parties pa ON pa.codigo = i.forn
WHERE c.start_date <= s.sale_date AND s.sale_date <= c.end_date AND s.sale_date >= {since}
"""


LOAD_OFFERS_SQL = offer_history_sql(S.D)

LOAD_OFFER_REBATES_SQL = f"""
SELECT offer_id, item_id, loc_id, w.promo_price AS promo_price, w.rebate AS rebate, first_batch_date FROM (
  SELECT trim(offer_id) AS offer_id, {S.int_id('sku_id')} AS item_id, {S.int_id('loc_id')} AS loc_id,
         max({{'b': batch_date, 's': seq, 'rebate': offer_product_attr_01_no, 'promo_price': promo_price}}) AS w,
         min(batch_date) AS first_batch_date
  FROM offer_products WHERE batch_date <= {S.lit_date(S.D)} AND offer_product_attr_01_no IS NOT NULL
  GROUP BY 1, 2, 3)
"""

LOAD_APPROVED_PRICES_SQL = f"""
SELECT batch_date, seq, batch_date AS load_date, {S.int_id('product_id')} AS product_id,
       {S.int_id('loc_id')} AS loc_id, approved_price, effective_date, due_date, offer_id, price_type
FROM approved_prices WHERE batch_date BETWEEN DATE '2024-06-24' AND {S.lit_date(S.D)}
"""

READ_BATCHES_SQL = f"""
SELECT batch_date, seq, product_id, loc_id, approved_price, effective_date, price_type, offer_id
FROM approved_prices WHERE batch_date = {S.lit_date(S.D)}
"""

OFFER_PRICE_CALENDAR_SQL = calendar_sql(S.D - dt.timedelta(days=1))

OFFER_PRICE_CALENDAR_BACKFILL_SQL = calendar_range_sql(dt.date(2024, 6, 23), dt.date(2024, 6, 30))

PROMO_SALES_SQL = promo_sales_sql(S.D)

PROMO_SALES_REPLAY_SQL = promo_sales_replay_sql(dt.date(2024, 6, 2), S.D)

SELLOUT_SETTLEMENT_SQL = settlement_sql(S.D)

SUPPLIER_REBATE_STATEMENT_SQL = f"""
SELECT supplier_id, offer_id, max(supplier_name) AS supplier_name, count(DISTINCT store_id) AS store_count,
       CAST(sum(units) AS DECIMAL(18,4)) AS units, CAST(sum(amount) AS DECIMAL(18,4)) AS amount,
       min(sale_date) AS first_day, max(sale_date) AS last_day
FROM ({SELLOUT_SETTLEMENT_SQL}) GROUP BY 1, 2
"""

LOAD_OFFER_REFERENCE_BATCHES_SQL = f"""
WITH o AS (SELECT trim(event_id) AS event_id, trim(sub_event_id) AS sub_event_id, batch_date, seq,
                  trim(offer_id) AS offer_id, offer_start_date, offer_end_date
           FROM offers WHERE batch_date <= {S.lit_date(S.D)}),
r AS (SELECT *, dense_rank() OVER (PARTITION BY event_id ORDER BY batch_date DESC, seq DESC) AS k FROM o)
SELECT event_id, sub_event_id, min(offer_start_date) AS start_date, max(offer_end_date) AS end_date,
       CAST(count(DISTINCT offer_id) AS BIGINT) AS offer_count, batch_date, seq
FROM r WHERE k = 1 GROUP BY event_id, sub_event_id, batch_date, seq
"""
