"""The one-pass replay of the daily promotional-sales merge against the
literal loop: one promo_sales run per day, each merged into the table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from shelfline.operators.merge import upsert
from shelfline.plans import promotions as P
from shelfline.sources.tables import Tables

from table_checks import folder, rows_of_spark


def looped(log, first, last):
    spark = log.sparkSession
    table = spark.createDataFrame([], P.PROMO_SALES_SCHEMA)
    day = first
    while day <= last:
        seen = log.filter(F.col("loaded_at") < F.lit(dt.datetime.combine(day, dt.time())))
        table = upsert(table, P.promo_sales(seen, day), P.PROMO_SALES_KEY)
        table = spark.createDataFrame(table.collect(), P.PROMO_SALES_SCHEMA)
        day += dt.timedelta(days=1)
    return table


def test_replay_matches_daily_loop(spark):
    for where in ("sf0.001", "odd"):
        log = Tables(spark, folder(where)).discount_log
        first, last = dt.date(2024, 6, 20), dt.date(2024, 7, 1)
        want = rows_of_spark(looped(log, first, last))
        got = rows_of_spark(P.promo_sales_replay(log, first, last))
        assert got == want, where
