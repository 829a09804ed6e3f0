"""Re-sending a feed adds a batch per day, leaves earlier batches as they
were and counts the sends in the audit."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from shelfline import jobs
from shelfline.config import DEFAULT_CONFIG as CFG
from shelfline.plans import publish
from shelfline.sources.tables import Tables

from table_checks import folder, rows_of_spark


def test_resend_numbers_batches_and_counts_sends(spark):
    root = tempfile.mkdtemp(prefix="publish-", dir="/tmp")
    t = Tables(spark, folder("sf0.001"))
    first = jobs.publish_sales_feed(spark, root, t, CFG.business_day)
    first_rows = rows_of_spark(first)
    second = jobs.publish_sales_feed(spark, root, t, CFG.business_day)
    assert {r["batch_seq"] for r in second.select("batch_seq").distinct().collect()} == {2}
    assert rows_of_spark(first) == first_rows
    assert rows_of_spark(second.drop("batch_seq")) == rows_of_spark(first.drop("batch_seq"))
    audit = publish.audit_table(spark, root).read()
    assert audit.count() == 31
    assert {r[0] for r in audit.select("send_count").distinct().collect()} == {2}
    files = spark.read.parquet(f"{root}/feeds/sales")
    assert files.filter(F.col("env_origin") != "01").count() == 0
    assert files.count() == 2 * len(first_rows and list(first_rows.elements()))


def test_publish_checks_the_contract(spark):
    rows = spark.createDataFrame([(1, "a")], "k long, v string")
    contract = spark.createDataFrame([], "k long, v string, w int").schema
    try:
        publish.conform(rows, contract)
    except ValueError as e:
        assert "w" in str(e)
    else:
        raise AssertionError("a missing contract column must raise")
    day = dt.date(2024, 7, 1)
    root = tempfile.mkdtemp(prefix="publish-", dir="/tmp")
    out = publish.publish(spark, root, "t", rows, [day])
    assert [tuple(r) for r in out.collect()] == [(1, "a", 1)]


def test_dispatch_publishes_every_feed_once_per_run(spark):
    root = tempfile.mkdtemp(prefix="dispatch-", dir="/tmp")
    path = folder("odd")
    audit = jobs.dispatch(spark, root, path)
    feeds = {r["feed"] for r in audit.select("feed").distinct().collect()}
    assert feeds == {name for name, _ in jobs.DISPATCH} and len(feeds) == 22
    assert audit.count() == 21 + 31
    items = audit.filter(F.col("feed") == "items").first()
    assert items["row_count"] == jobs.item_feed(spark, path).count()
    again = jobs.dispatch(spark, root, path)
    assert {r[0] for r in again.select("send_count").distinct().collect()} == {2}
    assert again.filter("feed = 'fixed_prices'").first()["row_count"] == 0, "nothing changed since the first run"
