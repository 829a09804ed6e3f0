"""Check digits, and the offer that each sales row is published with."""

import datetime as dt

from shelfline.functions.codes import check_digit
from shelfline.operators.asof import with_offer_in_force

PRICES = ("pre_tipo string, pre_loja long, pre_cod_item long, pre_dat_inicio long, pre_dat_fim long, "
          "pre_prioridade long, pre_cod_oferta long")


def test_offer_in_force_without_sorting_the_sales_rows(spark):
    prices = spark.createDataFrame([
        ("O", 1, 7, 1240601, 1240610, 1, 50), ("O", 1, 7, 1240605, 0, 1, 51), ("O", 1, 7, 1240605, 1240607, 2, 40),
        ("O", 1, 7, 1240608, 1240620, 9, 0), ("N", 1, 7, 1240608, 0, 9, 99), ("O", 2, 7, 1240601, None, 1, 60)], PRICES)
    day = lambda d: dt.date(2024, 6, d)
    want = {(day(1), 1, 7): 50, (day(6), 1, 7): 40, (day(9), 1, 7): 51, (dt.date(2024, 5, 1), 1, 7): 0,
            (day(9), 2, 7): 0, (day(9), None, 7): 0}
    rows = spark.createDataFrame([(*k, 3) for k in [*want, (day(6), 1, 7)]], "day date, store long, item long, sold long")
    got = with_offer_in_force(rows, prices, "day", "store", "item")
    assert "SortAggregate" not in got._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(repr, got.collect())) == sorted(
        f"Row(day={d!r}, store={s}, item={i}, sold=3, offer_number={n})" for (d, s, i), n in want.items())


def test_check_digit_of_codes_of_any_length(spark):
    def plain(code):
        rest = sum(int(d) * w for w, d in enumerate(reversed(str(code)), 2)) % 11
        return 0 if rest < 2 else 11 - rest

    codes = [0, 1, 6, 10, 19, 84, 10010, 249998, 7890824146336, 10**18, 2**63 - 1, *range(100, 400)]
    want = {code: plain(code) for code in codes} | {None: None, -5: 0}
    rows = spark.createDataFrame([(c,) for c in want], "code long")
    assert {r.code: r.digit for r in rows.select("code", check_digit("code").alias("digit")).collect()} == want
