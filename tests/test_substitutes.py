"""Substitute override modes on a small item list built here."""

from __future__ import annotations

import datetime as dt

from shelfline.operators.assortment import substitute_override


def test_modes(spark):
    # Made-up items: a substitute of type 2 in line 10, a substitute of type 1
    # in excluded line 82, and a normal item that is neither.
    items = spark.createDataFrame(
        [(1, 2, "10", "N", 0, 0, False), (2, 1, "82", "N", 0, 0, False), (3, 1, "10", "N", 0, 0, True)],
        "prod long, tp int, linha string, marcaprop string, sailin int, cod_saz int, assorted boolean")
    subs = spark.createDataFrame([("S", 1), ("S", 2), ("X", 3)], "abs_tipo string, abs_codsim long")
    day = dt.date(2024, 7, 1)

    def selected(mode):
        out = substitute_override(items, subs, day, mode)
        return sorted(r["prod"] for r in out.filter("selected").collect())

    assert selected("any") == [1, 2, 3]
    assert selected("line") == [1, 3]
    assert selected("active") == [3]
