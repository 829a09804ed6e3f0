"""Campaign events in one aggregation against the literal batch loop: each
batch, in order, replaces the rows of the events it carries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from shelfline.operators.merge import replace_keys
from shelfline.plans import promotions as P
from shelfline.sources.tables import Tables

from table_checks import folder, rows_of_spark


def test_events_match_batch_loop(spark):
    for where in ("sf0.001", "odd"):
        offers = Tables(spark, folder(where)).offers
        last = dt.date(2024, 7, 1)
        table = spark.createDataFrame([], P.EVENT_SCHEMA)
        batches = sorted((r[0], r[1]) for r in offers.filter(F.col("batch_date") <= F.lit(last))
                         .select("batch_date", "seq").distinct().collect())
        for d, s in batches:
            one = offers.filter((F.col("batch_date") == F.lit(d)) & (F.col("seq") == s))
            table = replace_keys(table, P.campaign_events(one, last), P.EVENT_KEY)
            table = spark.createDataFrame(table.collect(), P.EVENT_SCHEMA)
        assert rows_of_spark(P.campaign_events(offers, last)) == rows_of_spark(table), where
