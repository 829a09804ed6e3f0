"""The assortment test: which items, and which item-store positions, are live.

An item passes when all of these hold:

* *type*: `tp` is one of the assorted types;
* *line*: `linha` is not an excluded line (a null line fails);
* *not markdown*: not (`tp` = markdown type and `marcaprop` = markdown marker);
  a null `marcaprop` passes;
* *active*: listed (`sailin = 0`), or in a season (`cod_saz > 0`), or stock
  of at least 1, or a last sale fewer than `activity_days` days before D
  (never sold fails).

The chain-wide variant judges stock and last sale over all positions of the
item with non-negative quantity; the store variant on each position's own.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.config import DEFAULT_CONFIG, Config

ALL_TESTS = ("type", "line", "markdown", "active")


def _item_tests(cfg: Config) -> dict[str, Column]:
    return {
        "type": F.col("tp").isin(list(cfg.assorted_types)),
        "line": F.coalesce(~F.col("linha").isin(list(cfg.excluded_lines)), F.lit(False)),
        "markdown": ~F.coalesce(
            (F.col("tp") == cfg.markdown_type) & (F.col("marcaprop") == cfg.markdown_marker),
            F.lit(False),
        ),
    }


def active_test(stock: Column, last_sale: Column, day, cfg: Config) -> Column:
    """Activity: listed, in a season, stock >= 1, or sold within the horizon.

    `day` is a date or a date column (one run day per row).
    """
    day = day if isinstance(day, Column) else F.lit(day)
    return (
        (F.col("sailin") == 0)
        | (F.coalesce(F.col("cod_saz"), F.lit(0)) > 0)
        | F.coalesce(stock >= 1, F.lit(False))
        | F.coalesce(F.datediff(day, last_sale) < cfg.activity_days, F.lit(False))
    )


def assortment_predicate(
    stock: Column, last_sale: Column, day: dt.date, cfg: Config = DEFAULT_CONFIG,
    tests: tuple[str, ...] = ALL_TESTS,
) -> Column:
    """AND of the chosen tests over item columns plus a stock and last-sale column."""
    parts = dict(_item_tests(cfg))
    parts["active"] = active_test(stock, last_sale, day, cfg)
    pred = F.lit(True)
    for name in tests:
        pred = pred & parts[name]
    return pred


def item_rollup(positions: DataFrame) -> DataFrame:
    """Per item: stock = sum and last sale = max over positions with quantity >= 0."""
    return (
        positions.filter(F.col("estqqtd") >= 0)
        .groupBy("prod")
        .agg(
            F.sum("estqqtd").cast("decimal(18,4)").alias("stock"),
            F.max("dt_ult_fat").alias("last_sale"),
        )
    )


def assortment_chain(
    products: DataFrame, positions: DataFrame, day: dt.date, cfg: Config = DEFAULT_CONFIG,
    keep_item_columns: bool = False,
) -> DataFrame:
    """Items passing the chain-wide test, with their rolled-up stock and last sale.

    The position roll-up is a partial-then-final hash aggregate on `prod`, so a
    hot item never lands whole in one task before its partial sums.
    """
    rolled = item_rollup(positions)
    joined = products.join(rolled, "prod", "left").withColumn(
        "stock", F.coalesce(F.col("stock"), F.lit(0).cast("decimal(18,4)"))
    )
    kept = joined.filter(assortment_predicate(F.col("stock"), F.col("last_sale"), day, cfg))
    if keep_item_columns:
        return kept
    return kept.select("prod", "stock", "last_sale")


def assortment_store(
    products: DataFrame, positions: DataFrame, day: dt.date, cfg: Config = DEFAULT_CONFIG,
    tests: tuple[str, ...] = ALL_TESTS, item_columns: tuple[str, ...] = (),
) -> DataFrame:
    """Positions whose item exists and passes the tests on the position's own stock.

    `item_columns` are carried from the item master for later steps.
    """
    needed = {"prod", "tp", "linha", "marcaprop", "sailin", "cod_saz", *item_columns}
    items = products.select(*sorted(needed))
    joined = positions.join(items, "prod", "inner")
    kept = joined.filter(
        assortment_predicate(F.col("estqqtd"), F.col("dt_ult_fat"), day, cfg, tests)
    )
    return kept.select(*positions.columns, *[c for c in item_columns if c not in positions.columns])


def substitute_override(
    items: DataFrame, substitutes: DataFrame, day: dt.date, mode: str,
    positions: DataFrame | None = None, cfg: Config = DEFAULT_CONFIG,
) -> DataFrame:
    """Mark items forced into feeds because they substitute for another item.

    `items` carries the item columns and `assorted` (the normal test result);
    `substitutes` has (`abs_tipo`, `abs_codsim`); rows with type 'S' name
    substituting items by base code.  Adds `forced`, and `selected` =
    assorted OR forced, where forced depends on `mode`:

    * `any`: every substitute is forced in, bypassing all tests;
    * `line`: only substitutes outside the excluded lines are;
    * `active`: substitutes bypass only the activity test, so they still need
      type, line and not-markdown.
    """
    subs = (
        substitutes.filter(F.col("abs_tipo") == "S")
        .select(F.col("abs_codsim").cast("long").alias("prod"))
        .distinct()
        .withColumn("_is_sub", F.lit(True))
    )
    marked = items.join(subs, "prod", "left").withColumn(
        "_is_sub", F.coalesce(F.col("_is_sub"), F.lit(False))
    )
    tests = _item_tests(cfg)
    if mode == "any":
        forced = F.col("_is_sub")
    elif mode == "line":
        forced = F.col("_is_sub") & tests["line"]
    elif mode == "active":
        forced = F.col("_is_sub") & tests["type"] & tests["line"] & tests["markdown"]
    else:
        raise ValueError(f"unknown substitute mode {mode!r}")
    return (
        marked.withColumn("forced", forced)
        .withColumn("selected", F.col("assorted") | F.col("forced"))
        .drop("_is_sub")
    )
