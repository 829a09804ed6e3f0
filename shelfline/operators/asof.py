"""As-of lookups in validity-interval tables (the ERP price table).

A price row is in force on day s when `start <= s` and (`end = 0` or
`end >= s`), with both bounds as d7 integers (0 = open end).  Among the rows
in force the winner is the latest start, then the highest priority, then the
highest value.  The d7 encoding is monotone, so comparisons stay on the raw
integers and reach the Parquet scan as pushed filters.

Two shapes:

* `price_in_force_on(prices, day, ...)`: one fixed day.  The winner per
  (store, item) is chosen by a partial/final hash aggregate of the valid
  rows alone, then joined to the probes: aggregate before join.
* `offer_in_force(probes, prices, ...)`: a day per probe.  Probes are first
  reduced to distinct (day, store, item), equi-joined on (store, item) with
  the interval as a residual, and reduced with `max(struct)`.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.functions.dates import d7_to_date, date_to_d7


def in_force(day_d7: Column, field: Callable[[str], Column] = F.col) -> Column:
    """field: gives a price row's column by its name."""
    return (field("pre_dat_inicio") <= day_d7) & (
        (field("pre_dat_fim") == 0) | (field("pre_dat_fim") >= day_d7)
    )


def price_in_force_on(
    prices: DataFrame, day: dt.date, kind: str, level: int = 1,
    store: int | None = None, value_col: str = "pre_preco",
) -> DataFrame:
    """Winning price per (pre_loja, pre_cod_item) of `kind` in force on `day`.

    Returns (`pre_loja`, `pre_cod_item`, `value`, `start` date).  With `store`
    set only that store's rows are considered (the chain ceiling lives at
    store 1).
    """
    d7 = F.lit(int(date_to_d7_value(day)))
    rows = prices.filter((F.col("pre_tipo") == kind) & (F.col("pre_nivel") == level) & in_force(d7))
    if store is not None:
        rows = rows.filter(F.col("pre_loja") == store)
    best = rows.groupBy("pre_loja", "pre_cod_item").agg(
        F.max(F.struct("pre_dat_inicio", "pre_prioridade", F.col(value_col).alias("v"))).alias("w")
    )
    return best.select(
        "pre_loja", "pre_cod_item",
        F.col("w.v").alias("value"),
        d7_to_date(F.col("w.pre_dat_inicio")).alias("start"),
    )


def date_to_d7_value(day: dt.date) -> int:
    return (day.year - 1900) * 10000 + day.month * 100 + day.day


def offer_in_force(
    probes: DataFrame, prices: DataFrame, day_col: str, store_col: str, item_col: str,
    kind: str = "O",
) -> DataFrame:
    """ERP offer number in force per distinct (day, store, item) of `probes`, 0 if none.

    `day_col` is a date, `store_col` a base store and `item_col` a base item.
    Among offer-kind price rows of that store and item in force on the day
    and with an offer number above 0, the latest start, then highest
    priority, then highest offer number wins.
    """
    keys = probes.select(
        F.col(day_col).alias("_day"), F.col(store_col).alias("_store"), F.col(item_col).alias("_item")
    ).distinct()
    offers = prices.filter((F.col("pre_tipo") == kind) & (F.col("pre_cod_oferta") > 0)).select(
        "pre_loja", "pre_cod_item", "pre_dat_inicio", "pre_dat_fim", "pre_prioridade", "pre_cod_oferta"
    )
    day_d7 = date_to_d7(F.col("_day"))
    joined = keys.join(
        offers,
        (F.col("_store") == F.col("pre_loja")) & (F.col("_item") == F.col("pre_cod_item"))
        & in_force(day_d7),
        "left",
    )
    best = joined.groupBy("_day", "_store", "_item").agg(
        F.max(
            F.when(
                F.col("pre_cod_oferta").isNotNull(),
                F.struct("pre_dat_inicio", "pre_prioridade", "pre_cod_oferta"),
            )
        ).alias("w")
    )
    return best.select(
        F.col("_day").alias(day_col), F.col("_store").alias(store_col), F.col("_item").alias(item_col),
        F.coalesce(F.col("w.pre_cod_oferta"), F.lit(0)).cast("long").alias("offer_number"),
    )


def with_offer_in_force(
    rows: DataFrame, prices: DataFrame, day_col: str, store_col: str, item_col: str,
    kind: str = "O",
) -> DataFrame:
    """`rows` (one per (day, store, item)) with the ERP `offer_number` in force, 0 if none.

    Same winner as `offer_in_force`, but the offers of a store and item come
    to its rows as one list: the rows are computed once and stay as many as
    they were.  What is left to reduce are fixed-width values per key, which
    the join's (store, item) partitioning already clusters, so that adds
    neither a shuffle nor a sort.
    """
    offers = prices.filter((F.col("pre_tipo") == kind) & (F.col("pre_cod_oferta") > 0)).groupBy(
        "pre_loja", "pre_cod_item"
    ).agg(F.collect_set(F.struct(
        "pre_dat_inicio", "pre_prioridade", "pre_cod_oferta", "pre_dat_fim")).alias("_offers"))
    key = [day_col, store_col, item_col]
    rest = [c for c in rows.columns if c not in key]
    joined = rows.withColumn("_d7", date_to_d7(F.col(day_col))).join(
        offers, (F.col(store_col) == F.col("pre_loja")) & (F.col(item_col) == F.col("pre_cod_item")), "left")
    running = F.filter("_offers", lambda o: in_force(F.col("_d7"), o.getField))
    best = joined.select(*rows.columns, F.array_max(running)["pre_cod_oferta"].cast("long").alias("_offer"))
    return best.groupBy(*key).agg(*[F.first(c).alias(c) for c in rest], F.max("_offer").alias("_offer")).select(
        *rows.columns, F.coalesce(F.col("_offer"), F.lit(0)).cast("long").alias("offer_number"))


def price_in_force_per_probe(
    probes: DataFrame, prices: DataFrame, day_col: str, store_col: str, item_col: str,
    kind: str = "N", level: int = 1, value_col: str = "pre_preco",
) -> DataFrame:
    """Winning `kind` price per distinct (day, store, item) of `probes`, null if none.

    The day-varying form of `price_in_force_on`: probes are reduced to
    distinct keys, equi-joined on (store, item) with the validity interval as
    a residual, and the winner (latest start, highest priority, highest
    value) kept with one `max(struct)` aggregate.  Returns the probe columns
    and `price`.
    """
    keys = probes.select(
        F.col(day_col).alias("_day"), F.col(store_col).alias("_store"), F.col(item_col).alias("_item")
    ).distinct()
    rows = prices.filter((F.col("pre_tipo") == kind) & (F.col("pre_nivel") == level)).select(
        "pre_loja", "pre_cod_item", "pre_dat_inicio", "pre_dat_fim", "pre_prioridade",
        F.col(value_col).alias("_v"),
    )
    joined = keys.join(
        rows,
        (F.col("_store") == F.col("pre_loja")) & (F.col("_item") == F.col("pre_cod_item"))
        & in_force(date_to_d7(F.col("_day"))),
        "left",
    )
    best = joined.groupBy("_day", "_store", "_item").agg(
        F.max(F.when(F.col("pre_loja").isNotNull(),
                     F.struct("pre_dat_inicio", "pre_prioridade", "_v"))).alias("w")
    )
    return best.select(
        F.col("_day").alias(day_col), F.col("_store").alias(store_col), F.col("_item").alias(item_col),
        F.col("w._v").alias("price"),
    )
