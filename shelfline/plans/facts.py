"""Stock and sales feeds for the optimiser.

Sales come from two sources: the daily sales aggregate for past days, and
the till receipts for the day before the run.  Both are published per
(sale day, location, item) for positions that pass the store assortment test
on today's position, with pharmacy items moved to the store's virtual
pharmacy id, and marked promotional when an ERP offer was in force.

Scale notes: every input is filtered on its integer day column first, so the
filter reaches the Parquet scan.  The sales rows, the eligible positions and
the offer-price rows are all joined on (store, item); Spark reuses that hash
partitioning for the offer reduction, so the whole feed costs one shuffle of
each input.  Till lines are pre-aggregated per (day, store, item) before any
join, so a hot item such as a staple sold on every tenth line is reduced
map-side.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.config import DEFAULT_CONFIG, Config
from shelfline.functions.codes import full_id, idiv
from shelfline.functions.dates import d7_to_date
from shelfline.operators.asof import date_to_d7_value, with_offer_in_force
from shelfline.operators.assortment import assortment_store
from shelfline.operators.stores import at_known_location, virtual_location
from shelfline.plans import sql_rules as S

MONEY = "decimal(18,4)"
# Offer id under which sales of items reduced before their expiry are published.
EXPIRY_OFFER = "VENCIMENTO"


def eligible_positions(products: DataFrame, positions: DataFrame, day: dt.date,
                       cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Positions passing the store assortment test, keyed by (item, store base).

    Only positions whose location id carries the right check digit of its
    base can match a sales row keyed by base store, so the rest drop here.
    """
    pos = assortment_store(products, positions, day, cfg, item_columns=("dep", "cod_saz"))
    return pos.filter(F.col("filial") == full_id(idiv(F.col("filial"), 10))).select(
        F.col("prod").alias("_item"),
        idiv(F.col("filial"), 10).alias("_store"),
        "dep", "cod_saz",
    )


def publish_sales(measures: DataFrame, products: DataFrame, positions: DataFrame,
                  prices: DataFrame, day: dt.date, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Shape per-(sale_date, store, item) measures into the sales feed.

    `measures` has `sale_date` (date), `store` and `item` (base codes) and the
    four decimal measures, one row per key; copies of a row are published once.
    """
    pos = eligible_positions(products, positions, day, cfg)
    rows = measures.join(
        pos, (F.col("store") == F.col("_store")) & (F.col("item") == F.col("_item")), "inner"
    ).drop("_store", "_item")
    rows = with_offer_in_force(rows, prices, "sale_date", "store", "item")
    rows = rows.withColumn("_location", full_id("store"))
    promo = F.coalesce(F.col("offer_number"), F.lit(0)) > 0
    return rows.select(
        F.col("sale_date"),
        virtual_location("_location", F.col("dep"), "v84", cfg=cfg)
        .cast("string").alias("location_id"),
        full_id(F.col("item")).cast("string").alias("item_id"),
        F.round(F.coalesce(F.col("sales_value"), F.lit(0)), 4).cast(MONEY).alias("sales_value"),
        F.round(F.coalesce(F.col("sales_qty"), F.lit(0)), 4).cast(MONEY).alias("sales_qty"),
        F.round(F.coalesce(F.col("return_value"), F.lit(0)), 4).cast(MONEY).alias("return_value"),
        F.round(F.coalesce(F.col("return_qty"), F.lit(0)), 4).cast(MONEY).alias("return_qty"),
        F.col("cod_saz").cast("string").alias("season"),
        F.when(promo, F.lit("P")).otherwise(F.lit("R")).alias("price_type"),
        F.when(promo, F.col("offer_number").cast("string")).alias("offer_id"),
    )


def daily_sales_in_range(daily_sales: DataFrame, first: dt.date, last: dt.date,
                         keep_copies: bool = False) -> DataFrame:
    """Aggregate sales rows in [first, last] with a sale or a return.

    Identical rows count once.  With `keep_copies` they all stay, for callers that
    reduce the rows per key anyway: finding copies takes a shuffle of its own.
    """
    lo, hi = date_to_d7_value(first), date_to_d7_value(last)
    rows = daily_sales.filter(F.col("dia").between(lo, hi))
    if not keep_copies:
        rows = rows.distinct()
    rows = rows.filter(
        (F.coalesce(F.col("vda_vlr"), F.lit(0)) > 0) | (F.coalesce(F.col("vda_dev_vlr"), F.lit(0)) > 0)
    )
    return rows.select(
        d7_to_date(F.col("dia")).alias("sale_date"),
        F.col("filial").alias("store"),
        F.col("produto").alias("item"),
        F.col("vda_vlr").alias("sales_value"),
        F.col("vda_qtd").alias("sales_qty"),
        F.col("vda_dev_vlr").alias("return_value"),
        F.col("vda_dev_qtd").alias("return_qty"),
    )


def sales_daily(daily_sales: DataFrame, products: DataFrame, positions: DataFrame,
                prices: DataFrame, day: dt.date | None = None, first: dt.date | None = None,
                last: dt.date | None = None, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Sales feed from the daily aggregate for the days `first`..`last` (default D-31..D-2)."""
    day = day or cfg.business_day
    first = first or day - dt.timedelta(days=cfg.sales_days_back)
    last = last or day - dt.timedelta(days=2)
    measures = daily_sales_in_range(daily_sales, first, last, keep_copies=True)
    return publish_sales(measures, products, positions, prices, day, cfg)


def valid_till_lines(receipts: DataFrame, receipt_lines: DataFrame, first_d7: int, last_d7: int,
                     cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Till lines of sale receipts in the day range whose header is not cancelled."""
    heads = receipts.filter(
        F.col("cap_data").between(first_d7, last_d7)
        & (F.col("cap_cancelado") != "S")
        & F.col("cap_tipo_transacao").isin(list(cfg.till_transaction_types))
    ).select(
        F.col("cap_filial").alias("det_filial"), F.col("cap_data").alias("det_data"),
        F.col("cap_nr_pdv").alias("det_nr_pdv"), F.col("cap_nr_cupom").alias("det_nr_cupom"),
    )
    lines = receipt_lines.filter(F.col("det_data").between(first_d7, last_d7))
    return lines.join(heads, ["det_filial", "det_data", "det_nr_pdv", "det_nr_cupom"], "left_semi")


def till_sales_measures(receipts: DataFrame, receipt_lines: DataFrame, sale_day: dt.date,
                        cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Per (sale_date, store, item): summed till value and quantity; returns 0."""
    d7 = date_to_d7_value(sale_day)
    lines = valid_till_lines(receipts, receipt_lines, d7, d7, cfg)
    zero = F.lit(0).cast(MONEY)
    return lines.groupBy("det_data", "det_filial", "det_cod_item").agg(
        F.sum(F.coalesce(F.col("det_total"), zero)).alias("sales_value"),
        F.sum(F.coalesce(F.col("det_qtde"), zero)).alias("sales_qty"),
    ).select(
        d7_to_date(F.col("det_data")).alias("sale_date"),
        F.col("det_filial").alias("store"),
        F.col("det_cod_item").alias("item"),
        "sales_value", "sales_qty",
        zero.alias("return_value"), zero.alias("return_qty"),
    )


def sales_pos(receipts: DataFrame, receipt_lines: DataFrame, products: DataFrame,
              positions: DataFrame, prices: DataFrame, day: dt.date | None = None,
              sale_day: dt.date | None = None, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Sales feed for one day (default D-1) from till receipts."""
    day = day or cfg.business_day
    sale_day = sale_day or day - dt.timedelta(days=1)
    measures = till_sales_measures(receipts, receipt_lines, sale_day, cfg)
    return publish_sales(measures, products, positions, prices, day, cfg)


def stock_current(positions: DataFrame, products: DataFrame, parties: DataFrame,
                  day: dt.date | None = None, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Yesterday's stock quantity and value per published location and item."""
    day = day or cfg.business_day
    pos = assortment_store(products, positions, day, cfg, item_columns=("dep",))
    pos = pos.filter(~F.col("filial").between(cfg.virtual_low, cfg.virtual_high))
    pos = at_known_location(pos, parties, "filial", cfg)
    return pos.select(
        F.lit(day - dt.timedelta(days=1)).alias("stock_date"),
        virtual_location(F.col("filial"), F.col("dep"), "v84", cfg=cfg).cast("string")
        .alias("location_id"),
        full_id(F.col("prod")).cast("string").alias("item_id"),
        F.col("estqqtd").cast(MONEY).alias("quantity"),
        F.round(F.col("estqqtd") * F.col("cm"), 4).cast(MONEY).alias("stock_value"),
    )


def stock_history(store_records: DataFrame, positions: DataFrame, products: DataFrame, parties: DataFrame,
                  first: dt.date, last: dt.date, day: dt.date | None = None,
                  cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Stock at the end of each day from `first` to `last`, shaped like `stock_current`.

    Quantity and cost are the day's own; whether an item is published at a
    location is judged by its position on the run day.
    """
    day = day or cfg.business_day
    stock = store_records.filter(
        (F.col("registro") == "stock_daily") & F.col("dia").between(date_to_d7_value(first), date_to_d7_value(last)))
    pos = at_known_location(eligible_positions(products, positions, day, cfg).withColumn(
        "filial", full_id("_store")), parties, "filial", cfg).filter(
        ~F.col("filial").between(cfg.virtual_low, cfg.virtual_high)).withColumnRenamed("filial", "_location")
    rows = stock.join(pos, (F.col("filial") == F.col("_store")) & (F.col("produto") == F.col("_item")))
    return rows.select(
        d7_to_date(F.col("dia")).alias("stock_date"),
        virtual_location("_location", "dep", "v84", cfg=cfg).cast("string").alias("location_id"),
        full_id("produto").cast("string").alias("item_id"), F.col("estq_qtd").alias("quantity"),
        F.round(F.col("estq_qtd") * F.col("estq_cm"), 4).cast(MONEY).alias("stock_value"))


def sales_markdown_components(measures: DataFrame, products: DataFrame, positions: DataFrame,
                              item_records: DataFrame, day: dt.date | None = None,
                              cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Sales of markdown items, given in full to each component of their recipe.

    `measures` is as in `publish_sales`.  An item sold at a reduced price before
    it expires has its own code; the optimiser needs its sales under the item it
    was reduced from, as promotion.  The recipe's ratio is not applied.  Sales
    are summed per item first, so only one row per day, store and item is spread.
    """
    day = day or cfg.business_day
    pos = assortment_store(products, positions, day, cfg, ("type", "line", "active"),
                           ("dep", "cod_saz", "tp", "marcaprop"))
    pos = pos.filter((F.col("tp") == cfg.markdown_type) & (F.col("marcaprop") == cfg.markdown_marker)
                     & ~F.col("filial").between(cfg.virtual_low, cfg.virtual_high))
    edges = item_records.filter(F.col("registro") == "recipes").select(F.col("rece_produto"), F.col("rece_componente"))
    parts = pos.select("prod", "filial", "dep", "cod_saz").distinct().join(
        edges, full_id("prod") == F.col("rece_produto"))
    sold = measures.withColumns({"_location": full_id("store")})
    rows = sold.join(parts, (F.col("_location") == F.col("filial")) & (F.col("item") == F.col("prod")))
    total = [F.round(F.sum(F.coalesce(c, F.lit(0))), 4).cast(MONEY).alias(c)
             for c in ("sales_value", "sales_qty", "return_value", "return_qty")]
    return rows.groupBy("sale_date", "filial", "rece_componente").agg(
        *total, F.max(F.col("cod_saz").cast("string")).alias("season"), F.max("dep").alias("dep")
    ).select(
        "sale_date", virtual_location("filial", "dep", "v84", cfg=cfg).cast("string").alias("location_id"),
        F.col("rece_componente").cast("string").alias("item_id"), "sales_value", "sales_qty", "return_value",
        "return_qty", "season", F.lit("P").alias("price_type"), F.lit(EXPIRY_OFFER).alias("offer_id"))


def sales_by_offer(sales_feed: DataFrame) -> DataFrame:
    """Promotional sales per ERP offer and sale day, from the published sales rows.

    Only rows the feed marks promotional carry an offer id.  The grouping key
    is (offer, day), so a campaign that covers a third of all rows is reduced
    map-side by the partial aggregate before the shuffle; the distinct
    location count goes through Spark's expand-and-aggregate, which also
    pre-aggregates per (offer, day, location).
    """
    return sales_feed.filter(F.col("offer_id").isNotNull()).groupBy("offer_id", "sale_date").agg(
        F.count_distinct("location_id").alias("locations"),
        F.count(F.lit(1)).alias("positions"),
        F.sum("sales_qty").alias("sales_qty"),
        F.sum("sales_value").alias("sales_value"),
        F.sum("return_qty").alias("return_qty"),
        F.sum("return_value").alias("return_value"),
    )


def stock_cover_days(positions: DataFrame, daily_sales: DataFrame, parties: DataFrame,
                     day: dt.date | None = None, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Days of stock per position: quantity over the average net units sold per day.

    The average is taken over the 31 days of the daily aggregate before `day`
    (sales minus returns, missing measures as zero, repeated rows once), so a
    day without sales counts as zero.  Cover is null when the average is not
    positive.  The sales are reduced to one row per (store, item) before the
    join, and the positions at known locations keep their full location id,
    so a position with a wrong check digit simply finds no sales.
    """
    day = day or cfg.business_day
    first, last = day - dt.timedelta(days=31), day - dt.timedelta(days=1)
    sold = daily_sales.filter(
        F.col("dia").between(date_to_d7_value(first), date_to_d7_value(last))
    ).distinct().groupBy("filial", "produto").agg(
        F.sum(F.coalesce(F.col("vda_qtd"), F.lit(0)) - F.coalesce(F.col("vda_dev_qtd"), F.lit(0)))
        .alias("_net")
    ).select(full_id(F.col("filial")).alias("location_id"), F.col("produto").alias("item"), "_net")
    pos = at_known_location(positions.distinct(), parties, "filial", cfg).select(
        idiv(F.col("filial"), 10).alias("store"), F.col("filial").alias("location_id"),
        F.col("prod").alias("item"), F.col("estqqtd").cast(MONEY).alias("quantity"))
    avg = F.coalesce(F.col("_net"), F.lit(0)).cast("double") / 31.0
    return pos.join(sold, ["location_id", "item"], "left").select(
        "store", "location_id", "item", "quantity", avg.alias("avg_daily_units"),
        F.when(avg > 0, F.col("quantity").cast("double") / avg).alias("cover_days"),
    )


def till_sales_reconciliation(receipts: DataFrame, receipt_lines: DataFrame,
                              daily_sales: DataFrame, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Per (store, day) over the till days: till total vs. aggregate total, and orphan lines.

    Till days are the days present in the receipt headers; that day set is
    bounded by the calendar, so it is broadcast into semi-joins.  Each side is
    aggregated to (store, day) before the outer joins, which therefore move
    one row per store and day.
    """
    till_days = receipts.select(F.col("cap_data").alias("_day")).distinct()
    heads = receipts.filter(
        (F.col("cap_cancelado") != "S") & F.col("cap_tipo_transacao").isin(list(cfg.till_transaction_types))
    ).select(
        F.col("cap_filial").alias("det_filial"), F.col("cap_data").alias("det_data"),
        F.col("cap_nr_pdv").alias("det_nr_pdv"), F.col("cap_nr_cupom").alias("det_nr_cupom"),
    )
    all_heads = receipts.select(
        F.col("cap_filial").alias("det_filial"), F.col("cap_data").alias("det_data"),
        F.col("cap_nr_pdv").alias("det_nr_pdv"), F.col("cap_nr_cupom").alias("det_nr_cupom"),
    ).distinct()
    keys4 = ["det_filial", "det_data", "det_nr_pdv", "det_nr_cupom"]
    lines = receipt_lines.join(F.broadcast(till_days), F.col("det_data") == F.col("_day"),
                               "left_semi")
    till = lines.join(heads, keys4, "left_semi").groupBy("det_filial", "det_data").agg(
        F.sum(F.coalesce(F.col("det_total"), F.lit(0))).alias("till_value")
    )
    orphans = lines.join(all_heads, keys4, "left_anti").groupBy("det_filial", "det_data").agg(
        F.count(F.lit(1)).alias("orphan_lines")
    )
    agg = (
        daily_sales.join(F.broadcast(till_days), F.col("dia") == F.col("_day"), "left_semi")
        .distinct()
        .groupBy(F.col("filial").alias("det_filial"), F.col("dia").alias("det_data"))
        .agg(F.sum(F.coalesce(F.col("vda_vlr"), F.lit(0))).alias("aggregate_value"))
    )
    present = (
        receipts.select(F.col("cap_filial").alias("det_filial"), F.col("cap_data").alias("det_data"))
        .unionByName(lines.select("det_filial", "det_data"))
        .unionByName(agg.select("det_filial", "det_data"))
        .distinct()
    )
    out = (
        present.join(till, ["det_filial", "det_data"], "left")
        .join(agg, ["det_filial", "det_data"], "left")
        .join(orphans, ["det_filial", "det_data"], "left")
    )
    till_v = F.coalesce(F.col("till_value"), F.lit(0)).cast(MONEY)
    agg_v = F.coalesce(F.col("aggregate_value"), F.lit(0)).cast(MONEY)
    return out.select(
        F.col("det_filial").alias("store"),
        d7_to_date(F.col("det_data")).alias("sale_date"),
        till_v.alias("till_value"),
        agg_v.alias("aggregate_value"),
        (till_v - agg_v).cast(MONEY).alias("difference"),
        F.coalesce(F.col("orphan_lines"), F.lit(0)).cast("long").alias("orphan_lines"),
    )


# What the stock and sales feeds return, stated in SQL over the raw tables.

SALES_DAILY_SQL = S.publish_sales(
    S.daily_measures(S.D - dt.timedelta(days=31), S.D - dt.timedelta(days=2)))

SALES_POS_SQL = S.publish_sales(S.till_measures(S.D - dt.timedelta(days=1)))

STOCK_CURRENT_SQL = f"""
SELECT {S.lit_date(S.D - dt.timedelta(days=1))} AS stock_date,
       CAST({S.v84('a.filial', 'a.dep')} AS VARCHAR) AS location_id, CAST({S.full('a.prod')} AS VARCHAR) AS item_id,
       CAST(a.estqqtd AS DECIMAL(18,4)) AS quantity, CAST(round(a.estqqtd * a.cm, 4) AS DECIMAL(18,4)) AS stock_value
FROM ({S.assorted_positions()}) a JOIN parties n ON n.codigo = a.filial // 10 AND n.tipofilial IN ('L', 'D')
WHERE a.filial NOT BETWEEN 6000 AND 6999
"""

STOCK_HISTORY_SQL = f"""
SELECT {S.d7_date('h.dia')} AS stock_date, CAST({S.v84('a.filial', 'a.dep')} AS VARCHAR) AS location_id,
       CAST({S.full('a.prod')} AS VARCHAR) AS item_id, h.estq_qtd AS quantity, round(h.estq_qtd * h.estq_cm, 4) AS stock_value
FROM store_records h JOIN ({S.assorted_positions()}) a ON a.prod = h.produto AND a.filial = {S.full('h.filial')}
JOIN parties n ON n.codigo = h.filial AND n.tipofilial IN ('L', 'D')
WHERE h.registro = 'stock_daily' AND h.dia BETWEEN {S.d7(S.D - dt.timedelta(days=7))} AND {S.d7(S.D - dt.timedelta(days=2))}
  AND a.filial NOT BETWEEN 6000 AND 6999
"""

SALES_MARKDOWN_COMPONENTS_SQL = f"""
WITH m AS ({S.daily_measures(S.D - dt.timedelta(days=31), S.D - dt.timedelta(days=2))}
           UNION ALL {S.till_measures(S.D - dt.timedelta(days=1))}),
p AS (SELECT DISTINCT p.prod, p.filial, i.dep, i.cod_saz FROM positions p JOIN products i ON i.prod = p.prod
      WHERE i.tp = 3 AND i.marcaprop = '5' AND coalesce(i.linha NOT IN ('82', '94'), false)
        AND {S.active_test('p.estqqtd', 'p.dt_ult_fat', S.D)} AND p.filial NOT BETWEEN 6000 AND 6999)
SELECT {S.d7_date('m.dia')} AS sale_date, CAST({S.v84('p.filial', 'max(p.dep)')} AS VARCHAR) AS location_id,
       CAST(r.rece_componente AS VARCHAR) AS item_id, round(sum(coalesce(m.v, 0)), 4) AS sales_value, round(sum(coalesce(m.q, 0)), 4) AS sales_qty,
       round(sum(coalesce(m.rv, 0)), 4) AS return_value, round(sum(coalesce(m.rq, 0)), 4) AS return_qty,
       max(CAST(p.cod_saz AS VARCHAR)) AS season, 'P' AS price_type, 'VENCIMENTO' AS offer_id
FROM m JOIN p ON p.prod = m.produto AND p.filial = {S.full('m.filial')}
JOIN item_records r ON r.registro = 'recipes' AND r.rece_produto = {S.full('p.prod')}
GROUP BY m.dia, p.filial, r.rece_componente
"""


def sales_by_offer_sql(feed_sql: str) -> str:
    return f"""
SELECT offer_id, sale_date, count(DISTINCT location_id) AS locations, count(*) AS positions,
       sum(sales_qty) AS sales_qty, sum(sales_value) AS sales_value,
       sum(return_qty) AS return_qty, sum(return_value) AS return_value
FROM ({feed_sql}) WHERE offer_id IS NOT NULL GROUP BY offer_id, sale_date
"""


STOCK_COVER_DAYS_SQL = f"""
WITH s AS (SELECT {S.full('filial')} AS location_id, produto AS item,
                  sum(coalesce(vda_qtd, 0) - coalesce(vda_dev_qtd, 0)) AS net
           FROM (SELECT DISTINCT * FROM daily_sales)
           WHERE dia BETWEEN {S.d7(S.D - dt.timedelta(days=31))} AND {S.d7(S.D - dt.timedelta(days=1))}
           GROUP BY 1, 2),
p AS (SELECT DISTINCT * FROM positions
      WHERE filial // 10 IN (SELECT codigo FROM parties WHERE tipofilial IN ('L', 'D')))
SELECT p.filial // 10 AS store, p.filial AS location_id, p.prod AS item,
       CAST(p.estqqtd AS DECIMAL(18,4)) AS quantity,
       CAST(coalesce(s.net, 0) AS DOUBLE) / 31.0 AS avg_daily_units,
       CASE WHEN CAST(coalesce(s.net, 0) AS DOUBLE) / 31.0 > 0
            THEN CAST(CAST(p.estqqtd AS DECIMAL(18,4)) AS DOUBLE) / (CAST(coalesce(s.net, 0) AS DOUBLE) / 31.0) END AS cover_days
FROM p LEFT JOIN s ON s.location_id = p.filial AND s.item = p.prod
"""

TILL_SALES_RECONCILIATION_SQL = """
WITH days AS (SELECT DISTINCT cap_data AS d FROM receipts),
t AS (SELECT l.det_filial AS s, l.det_data AS d, sum(coalesce(l.det_total, 0)) AS v
      FROM receipt_lines l JOIN receipts h ON h.cap_filial = l.det_filial AND h.cap_data = l.det_data
       AND h.cap_nr_pdv = l.det_nr_pdv AND h.cap_nr_cupom = l.det_nr_cupom
      WHERE h.cap_cancelado <> 'S' AND h.cap_tipo_transacao IN ('1', '5') GROUP BY 1, 2),
a AS (SELECT filial AS s, dia AS d, sum(coalesce(vda_vlr, 0)) AS v FROM (SELECT DISTINCT * FROM daily_sales)
      WHERE dia IN (SELECT d FROM days) GROUP BY 1, 2),
o AS (SELECT det_filial AS s, det_data AS d, count(*) AS n FROM receipt_lines l
      WHERE det_data IN (SELECT d FROM days) AND NOT EXISTS (SELECT 1 FROM receipts h WHERE h.cap_filial = l.det_filial
       AND h.cap_data = l.det_data AND h.cap_nr_pdv = l.det_nr_pdv AND h.cap_nr_cupom = l.det_nr_cupom) GROUP BY 1, 2),
k AS (SELECT cap_filial AS s, cap_data AS d FROM receipts UNION SELECT s, d FROM a
      UNION SELECT det_filial, det_data FROM receipt_lines WHERE det_data IN (SELECT d FROM days))
SELECT k.s AS store, CAST(strptime(CAST(k.d + 19000000 AS VARCHAR), '%Y%m%d') AS DATE) AS sale_date,
       CAST(coalesce(t.v, 0) AS DECIMAL(18,4)) AS till_value, CAST(coalesce(a.v, 0) AS DECIMAL(18,4)) AS aggregate_value,
       CAST(coalesce(t.v, 0) - coalesce(a.v, 0) AS DECIMAL(18,4)) AS difference, CAST(coalesce(o.n, 0) AS BIGINT) AS orphan_lines
FROM k LEFT JOIN t ON t.s = k.s AND t.d = k.d LEFT JOIN a ON a.s = k.s AND a.d = k.d LEFT JOIN o ON o.s = k.s AND o.d = k.d
"""

SALES_BY_OFFER_SQL = sales_by_offer_sql(
    f"SELECT * FROM ({SALES_DAILY_SQL}) UNION ALL SELECT * FROM ({SALES_POS_SQL})")
