"""Price feeds: the fixed-price snapshot, its daily diff, the sent-price state,
and the retail price feed of upcoming regular and offer prices.

Every fixed-price job starts from the positions of fixed-price items, each
joined once with the regular prices of its store and item.  The price in
force on a day is looked up in those few intervals, so days are neither
shuffled nor joined, however long the range is.

The sent-price state after replaying daily diffs has a closed form over the
spans of days on which a key has one price.  Adjoining spans form runs (a
missing or null day deletes the key).  Inside a run a span with a non-zero
price begins with an addition when it is the first or follows a price of
zero, and any other span after a non-zero price begins with an update; the
key is held at the end exactly when the run reaching the last day contains
an addition.  Windows per key (one group per key, a row per price change)
compute it in one shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfline.config import DEFAULT_CONFIG, Config
from shelfline.functions.codes import full_id, idiv
from shelfline.functions.dates import d7_to_date
from shelfline.operators.asof import date_to_d7_value
from shelfline.operators.assortment import _item_tests, active_test
from shelfline.operators.stores import virtual_location
from shelfline.plans import sql_rules as S

MONEY = "decimal(18,4)"
KEY = ["location_id", "item_id"]


def regular_prices(prices: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Per (store, item), the regular prices in force on some day of [first, last], as `_prices`.

    Each interval is clipped to the range.  `price_on` picks a day's winner.
    """
    lo, hi = date_to_d7_value(first), date_to_d7_value(last)
    rows = prices.filter(
        (F.col("pre_tipo") == "N") & (F.col("pre_nivel") == 1) & (F.col("pre_dat_inicio") <= hi)
        & ((F.col("pre_dat_fim") == 0) | (F.col("pre_dat_fim") >= lo))
    )
    start = F.greatest(d7_to_date(F.col("pre_dat_inicio")), F.lit(first))
    end = F.when(F.col("pre_dat_fim") == 0, F.lit(last)).otherwise(
        F.least(d7_to_date(F.col("pre_dat_fim")), F.lit(last)))
    interval = F.struct("pre_dat_inicio", "pre_prioridade", "pre_preco", start.alias("from"), end.alias("to"))
    return rows.groupBy(F.col("pre_loja").alias("_ps"), F.col("pre_cod_item").alias("_pi")).agg(
        F.collect_set(interval).alias("_prices"))


def price_on(day: Column) -> Column:
    """The price of `_prices` in force on `day`: the latest start, then the highest priority, then the highest price."""
    in_force = F.filter("_prices", lambda p: (p["from"] <= day) & (day <= p["to"]))
    return F.array_max(in_force)["pre_preco"].cast(MONEY)


def fixed_price_positions(products: DataFrame, positions: DataFrame, prices: DataFrame,
                          first: dt.date, last: dt.date, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Positions of items with price policy 'T' outside virtual stores, with the `_prices` of their base store.

    The prices are never broadcast: their files are far smaller than their rows in memory.
    """
    tests = _item_tests(cfg)
    items = products.filter(tests["type"] & tests["line"] & tests["markdown"] & (F.col("pp") == "T"))
    items = items.select("prod", "dep", "sailin", "cod_saz")
    pos = positions.filter(~F.col("filial").between(cfg.virtual_low, cfg.virtual_high))
    pos = pos.select("prod", "filial", "estqqtd", "dt_ult_fat").join(items, "prod", "inner")
    priced = pos.join(regular_prices(prices, first, last).hint("merge"),
                      (idiv(F.col("filial"), 10) == F.col("_ps")) & (F.col("prod") == F.col("_pi")), "left")
    return priced.select(
        virtual_location(F.col("filial"), F.col("dep"), "v84", cfg=cfg).cast("string").alias("location_id"),
        full_id(F.col("prod")).cast("string").alias("item_id"),
        "estqqtd", "dt_ult_fat", "sailin", "cod_saz", "_prices",
    )


def fixed_price_grid(products: DataFrame, positions: DataFrame, prices: DataFrame,
                     first: dt.date, last: dt.date, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Fixed-price snapshot rows for every day of [first, last]: (location_id, item_id, day, price).

    A position enters a day's snapshot when it passes the store assortment
    test for that day.  The price is the regular price in force that day at
    the position's base store (null when none).
    """
    pos = fixed_price_positions(products, positions, prices, first, last, cfg)
    pos = pos.withColumn("day", F.explode(F.sequence(F.lit(first), F.lit(last))))
    pos = pos.filter(active_test(F.col("estqqtd"), F.col("dt_ult_fat"), F.col("day"), cfg))
    return pos.select(*KEY, "day", price_on(F.col("day")).alias("price"))


def fixed_price_spans(products: DataFrame, positions: DataFrame, prices: DataFrame,
                      first: dt.date, last: dt.date, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """The snapshots' non-null prices as spans of days without a change: (location_id, item_id, from, to, price)."""
    pos = fixed_price_positions(products, positions, prices, first, last, cfg).filter(F.col("_prices").isNotNull())
    on_day = lambda day: F.struct(day.alias("day"), F.when(
        active_test(F.col("estqqtd"), F.col("dt_ult_fat"), day, cfg), price_on(day)).alias("price"))
    pos = pos.select(*KEY, F.transform(F.sequence(F.lit(first), F.lit(last)), on_day).alias("_days"))
    changed = lambda x, i: ~x["price"].eqNullSafe(F.get("_days", i - 1)["price"])
    pos = pos.select(*KEY, F.filter("_days", changed).alias("_starts"))
    span = lambda x, i: F.struct(
        x["day"].alias("from"), F.coalesce(F.date_sub(F.get("_starts", i + 1)["day"], 1), F.lit(last)).alias("to"),
        x["price"].alias("price"))
    return pos.select(*KEY, F.inline(F.transform("_starts", span))).filter(F.col("price").isNotNull())


def fixed_prices_snapshot(products: DataFrame, positions: DataFrame, prices: DataFrame,
                          day: dt.date | None = None, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Regular price in force on `day` for every fixed-price item at every published store."""
    day = day or cfg.business_day
    grid = fixed_price_grid(products, positions, prices, day, day, cfg)
    return grid.select(*KEY, "price", F.col("day").alias("effective_date"))


def price_diff(old: DataFrame, new: DataFrame) -> DataFrame:
    """Additions, updates and deletions turning `old` into `new`, both (location_id, item_id, price).

    Missing or null old prices count as 0; a new null price deletes; equal
    prices and new keys priced 0 or null emit nothing.
    """
    o = old.select(*KEY, F.col("price").alias("_old"), F.lit(True).alias("_has_old"))
    n = new.select(*KEY, F.col("price").alias("_new"), F.lit(True).alias("_has_new"))
    j = o.join(n, KEY, "full_outer")
    old0 = F.coalesce(F.col("_old"), F.lit(0))
    changed = F.col("_new").isNotNull() & (F.col("_new") != old0)
    deleted = F.col("_has_old").isNotNull() & F.col("_new").isNull()
    status = (
        F.when(changed & (old0 == 0), F.lit("A"))
        .when(changed, F.lit("U"))
        .when(deleted, F.lit("D"))
    )
    price = F.when(changed, F.col("_new")).otherwise(F.col("_old"))
    return j.select(*KEY, price.cast(MONEY).alias("price"), status.alias("status")).filter(
        F.col("status").isNotNull())


def fixed_price_changes(products: DataFrame, positions: DataFrame, prices: DataFrame,
                        day: dt.date | None = None, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Diff of the fixed-price snapshot of `day` against that of the day before.

    Both snapshots come from one two-day grid, so the inputs are scanned
    and joined once.
    """
    day = day or cfg.business_day
    grid = fixed_price_grid(products, positions, prices, day - dt.timedelta(days=1), day, cfg)
    old = grid.filter(F.col("day") == F.lit(day - dt.timedelta(days=1)))
    new = grid.filter(F.col("day") == F.lit(day))
    return price_diff(old, new)


def _span_events(spans: DataFrame) -> DataFrame:
    """Per span: run id, and whether the diff of its first day adds or updates."""
    w = Window.partitionBy(*KEY).orderBy("from")
    rows = spans.withColumn("_prev_price", F.lag("price").over(w)).withColumn("_prev_to", F.lag("to").over(w))
    rows = rows.withColumn("_run_start", F.col("_prev_to").isNull() | (F.date_add("_prev_to", 1) != F.col("from")))
    adds = (F.col("price") != 0) & (F.col("_run_start") | (F.col("_prev_price") == 0))
    updates = (~F.col("_run_start")) & (F.col("_prev_price") != 0) & (F.col("price") != F.col("_prev_price"))
    rows = rows.withColumn("_add", adds).withColumn("_upd", updates)
    return rows.withColumn("_run", F.sum(F.col("_run_start").cast("int")).over(
        w.rowsBetween(Window.unboundedPreceding, 0)))


def fixed_price_state(products: DataFrame, positions: DataFrame, prices: DataFrame,
                      first: dt.date | None = None, last: dt.date | None = None,
                      cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Sent-price state after replaying the daily fixed-price diffs from `first` to `last`.

    Starts from an empty state.  Each key held at the end carries its price,
    the day of its last addition (`first_sent`) and the last day an addition
    or update touched it (`last_changed`).
    """
    first = first or dt.date(2024, 6, 1)
    last = last or cfg.business_day
    ev = _span_events(fixed_price_spans(products, positions, prices, first, last, cfg))
    per_run = ev.groupBy(*KEY, "_run").agg(
        F.max("to").alias("_end"),
        F.max_by("price", "to").alias("price"),
        F.max(F.when(F.col("_add"), F.col("from"))).alias("first_sent"),
        F.max(F.when(F.col("_add") | F.col("_upd"), F.col("from"))).alias("last_changed"),
    )
    held = per_run.filter((F.col("_end") == F.lit(last)) & F.col("first_sent").isNotNull())
    return held.select(*KEY, F.col("price").cast(MONEY).alias("price"), "first_sent", "last_changed")


def fixed_price_diffs(products: DataFrame, positions: DataFrame, prices: DataFrame,
                      first: dt.date, last: dt.date, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Every daily diff of the replay from `first` to `last`: (day, location_id, item_id, price, status).

    Additions and updates come from the events; a deletion is published the
    day after a run ends while the key is held, when that day is in range.
    """
    ev = _span_events(fixed_price_spans(products, positions, prices, first, last, cfg))
    au = ev.filter(F.col("_add") | F.col("_upd")).select(
        F.col("from").alias("day"), *KEY, F.col("price").cast(MONEY).alias("price"),
        F.when(F.col("_add"), F.lit("A")).otherwise(F.lit("U")).alias("status"))
    runs = ev.groupBy(*KEY, "_run").agg(
        F.max("to").alias("_end"), F.max_by("price", "to").alias("price"),
        F.max(F.col("_add").cast("int")).alias("_held"))
    dels = runs.filter((F.col("_held") == 1) & (F.col("_end") < F.lit(last))).select(
        F.date_add(F.col("_end"), 1).alias("day"), *KEY, F.col("price").cast(MONEY).alias("price"),
        F.lit("D").alias("status"))
    return au.unionByName(dels)


def retail_prices_feed(prices: DataFrame, positions: DataFrame, products: DataFrame,
                       day: dt.date | None = None, first: dt.date | None = None,
                       last: dt.date | None = None, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Regular and offer prices starting in [first, last] (default D+1) at published positions.

    The start-range filter is on the raw d7 integer, so it reaches the scan.
    """
    from shelfline.operators.assortment import assortment_store

    day = day or cfg.business_day
    first = first or day + dt.timedelta(days=1)
    last = last or first
    rows = prices.filter(
        F.col("pre_tipo").isin("N", "O")
        & F.col("pre_dat_inicio").between(date_to_d7_value(first), date_to_d7_value(last))
        & (F.col("pre_preco") > 0)
    ).withColumn("_store", full_id(F.col("pre_loja")))
    rows = rows.filter(~F.col("_store").isin(list(cfg.retail_price_dropped_stores))
                       & ~F.col("_store").between(cfg.virtual_low, cfg.virtual_high))
    pos = assortment_store(products, positions, day, cfg, item_columns=("dep",)).select(
        F.col("prod").alias("_item"), F.col("filial").alias("_filial"), "dep")
    rows = rows.join(pos, (F.col("pre_cod_item") == F.col("_item")) & (F.col("_store") == F.col("_filial")))
    return rows.select(
        virtual_location(F.col("_store"), F.col("dep"), "v84", cfg=cfg).cast("string").alias("location_id"),
        full_id(F.col("pre_cod_item")).cast("string").alias("item_id"),
        F.when(F.col("pre_tipo") == "O", F.lit("P")).otherwise(F.lit("R")).alias("price_type"),
        d7_to_date(F.col("pre_dat_inicio")).alias("start_date"),
        F.round(F.col("pre_preco"), 4).cast(MONEY).alias("price"),
        F.when(F.col("pre_cod_oferta") > 0, F.col("pre_cod_oferta").cast("string")).alias("offer_id"),
    )


# What the price feeds return, stated in SQL over the raw tables.

def _snapshot_sql(day: dt.date) -> str:
    return f"""
SELECT CAST({S.v84('a.filial', 'a.dep')} AS VARCHAR) AS location_id, CAST({S.full('a.prod')} AS VARCHAR) AS item_id,
       CAST(r.value AS DECIMAL(18,4)) AS price, {S.lit_date(day)} AS effective_date
FROM ({S.assorted_positions(day)}) a
LEFT JOIN ({S.price_winner('N', day)}) r ON r.pre_loja = a.filial // 10 AND r.pre_cod_item = a.prod
WHERE a.pp = 'T' AND a.filial NOT BETWEEN 6000 AND 6999
"""


FIXED_PRICES_SNAPSHOT_SQL = _snapshot_sql(S.D)

FIXED_PRICE_CHANGES_SQL = f"""
WITH o AS ({_snapshot_sql(S.D - dt.timedelta(days=1))}), n AS ({_snapshot_sql(S.D)}),
j AS (SELECT coalesce(n.location_id, o.location_id) AS location_id, coalesce(n.item_id, o.item_id) AS item_id,
             o.price AS op, n.price AS np, o.location_id IS NOT NULL AS has_old
      FROM o FULL OUTER JOIN n ON o.location_id = n.location_id AND o.item_id = n.item_id)
SELECT location_id, item_id,
       CASE WHEN np IS NOT NULL AND np <> coalesce(op, 0) THEN np ELSE op END AS price,
       CASE WHEN np IS NOT NULL AND np <> coalesce(op, 0) AND coalesce(op, 0) = 0 THEN 'A'
            WHEN np IS NOT NULL AND np <> coalesce(op, 0) THEN 'U' ELSE 'D' END AS status
FROM j WHERE (np IS NOT NULL AND np <> coalesce(op, 0)) OR (has_old AND np IS NULL)
"""

RETAIL_PRICES_FEED_SQL = f"""
SELECT CAST({S.v84(S.full('p.pre_loja'), 'a.dep')} AS VARCHAR) AS location_id,
       CAST({S.full('p.pre_cod_item')} AS VARCHAR) AS item_id,
       CASE WHEN p.pre_tipo = 'O' THEN 'P' ELSE 'R' END AS price_type,
       {S.d7_date('p.pre_dat_inicio')} AS start_date, CAST(round(p.pre_preco, 4) AS DECIMAL(18,4)) AS price,
       CASE WHEN p.pre_cod_oferta > 0 THEN CAST(p.pre_cod_oferta AS VARCHAR) END AS offer_id
FROM prices p JOIN ({S.assorted_positions()}) a ON a.prod = p.pre_cod_item AND a.filial = {S.full('p.pre_loja')}
WHERE p.pre_tipo IN ('N', 'O') AND p.pre_dat_inicio = {S.d7(S.D + dt.timedelta(days=1))} AND p.pre_preco > 0
  AND {S.full('p.pre_loja')} NOT IN (5525, 5533) AND {S.full('p.pre_loja')} NOT BETWEEN 6000 AND 6999
"""
