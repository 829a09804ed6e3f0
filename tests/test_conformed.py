"""Conformed and quarantined daily-sales rows together hold every distinct
input row exactly once, each quarantined row with its first failing check."""

from __future__ import annotations

from collections import Counter

from shelfline.sources import conformed
from shelfline.sources.tables import Tables

from table_checks import assert_same, duck, folder, norm


def test_round_trip_and_reasons(spark):
    for where in ("sf0.001", "odd"):
        t = Tables(spark, folder(where))
        checked = conformed.checked_daily_sales(t.daily_sales, t.products, t.parties)
        good = conformed.conformed(checked)
        bad = conformed.quarantined(checked)
        assert_same(bad, duck(folder(where)), conformed.QUARANTINE_SQL)
        back = Counter()
        for r in good.collect():
            d = r["sale_date"]
            dia = (d.year - 1900) * 10000 + d.month * 100 + d.day
            back[tuple(norm(v) for v in (dia, r["store"], r["item"], *[r[m] for m in conformed.MEASURES]))] += 1
        for r in bad.drop("reason").collect():
            back[tuple(norm(v) for v in r)] += 1
        want = Counter(tuple(norm(v) for v in r) for r in t.daily_sales.distinct().collect())
        assert back == want, where


def test_each_check_on_built_rows(spark):
    from decimal import Decimal

    from shelfline.schemas import TABLES

    # Made-up rows: one good row, one per failing check, a row failing two
    # checks (the first one wins) and an exact repeat of the good row.
    m = Decimal("1.0000")
    sales = spark.createDataFrame([
        (1240630, 1, 10, m, m, None, None),
        (1240630, 1, 10, m, m, None, None),
        (1241345, 1, 10, m, m, None, None),
        (0, 1, 10, None, None, m, m),
        (1240630, 1, 99, m, m, None, None),
        (1240630, 7, 10, m, m, None, None),
        (1240629, 7, 99, m, None, None, None),
    ], TABLES["daily_sales"])
    items = spark.createDataFrame([(10,)], "prod long")
    stores = spark.createDataFrame([(1,)], "codigo long")
    checked = conformed.checked_daily_sales(sales, items, stores)
    got = Counter((r["dia"], r["filial"], r["produto"], r["reason"])
                  for r in conformed.quarantined(checked).collect())
    assert got == Counter({(1241345, 1, 10, "bad_date"): 1, (0, 1, 10, "bad_date"): 1,
                           (1240630, 1, 99, "unknown_item"): 1, (1240630, 7, 10, "unknown_store"): 1,
                           (1240629, 7, 99, "unknown_item"): 1})
    good = conformed.conformed(checked).collect()
    assert [(r["sale_date"].isoformat(), r["store"], r["item"]) for r in good] == [("2024-06-30", 1, 10)]
