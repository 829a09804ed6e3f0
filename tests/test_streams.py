"""Streams over small landed files built here: results equal the batch
computation over the same rows, a restart resumes without loss or repeats,
and a replayed micro-batch changes nothing."""

from __future__ import annotations

import datetime as dt
import decimal
import tempfile

from pyspark.sql import functions as F

from shelfline.plans import promotions as P
from shelfline.schemas import TABLES
from shelfline.streaming import offers as O
from shelfline.streaming import promo as R

from table_checks import rows_of_spark


def ts(d, h=10):
    return dt.datetime(2024, 6, d, h)


def money(x):
    return None if x is None else decimal.Decimal(str(x))


# Made-up discount-log rows: store, sale time, item, name, units, price, discount, loaded at.
FIRST = [
    (1, ts(10), 100, " Soap ", 2, 5.0, 1.0, ts(11)),
    (1, ts(10), 100, " Soap ", 2, 5.0, 1.0, ts(11)),      # repeated in every column
    (1, ts(10, 15), 100, "Soap", 1, 2.5, None, ts(12)),
    (2, ts(10), 200, None, None, None, None, ts(12)),     # all values null
    (2, ts(1), 200, "Late", 9, 9.0, 9.0, ts(12)),         # loaded after the look-back
]
SECOND = [
    (1, ts(10), 100, "Soap", 3, 7.5, 0.5, ts(17, 23)),    # last moment before day 10 + 8
    (1, ts(10), 100, "Soap", 1, 1.0, 0.1, ts(18, 0)),     # too late
    (2, ts(10), 200, "Brush", 1, 3.0, None, ts(17)),
    (3, ts(16), 300, "Comb", 4, 4.0, 0.4, ts(17)),
]


def log_frame(spark, rows):
    typed = [(a, b, c, d, money(e), money(f), money(g), h) for a, b, c, d, e, f, g, h in rows]
    return spark.createDataFrame(typed, TABLES["discount_log"])


def batch_promo(log):
    return R.day_totals(R.on_time_rows(log).distinct())


def test_promo_stream_resumes_and_matches_batch(spark):
    root = tempfile.mkdtemp(prefix="promo-stream-", dir="/tmp")
    landing, tables, ck = f"{root}/landing", f"{root}/tables", f"{root}/ck"
    log_frame(spark, FIRST).write.mode("append").parquet(landing)
    R.start_promo_sales(spark, landing, tables, ck, files_per_trigger=1)
    got = rows_of_spark(R.promo_sales_table(spark, tables).read())
    assert got == rows_of_spark(batch_promo(log_frame(spark, FIRST)))

    log_frame(spark, SECOND).write.mode("append").parquet(landing)
    R.start_promo_sales(spark, landing, tables, ck, files_per_trigger=1)
    table = R.promo_sales_table(spark, tables)
    got = rows_of_spark(table.read())
    assert got == rows_of_spark(batch_promo(log_frame(spark, FIRST + SECOND)))
    soap = [r for r in table.read().collect() if r["item"] == 100][0]
    assert soap["units"] == 6 and soap["name"] == "Soap"

    # A micro-batch replayed after its write committed changes nothing.
    version = table.version()
    R.apply_promo_batch(spark, tables, log_frame(spark, SECOND), version - 1)
    assert table.version() == version
    assert rows_of_spark(table.read()) == got


def test_a_micro_batch_of_late_rows_does_not_copy_the_table(spark, tmp_path):
    landing, tables, ck = (f"{tmp_path}/{name}" for name in ("landing", "tables", "ck"))
    late = [(1, ts(2), 100, "Soap", 1, 1.0, 0.1, ts(19)), (2, ts(3), 200, "Brush", 1, 1.0, None, ts(19))]
    versions = []
    for rows in (late, FIRST, late, SECOND):
        log_frame(spark, rows).coalesce(1).write.mode("append").parquet(landing)
        R.start_promo_sales(spark, landing, tables, ck)
        versions.append(R.promo_sales_table(spark, tables).version())
    assert versions[0] == 0 < versions[1] == versions[2] < versions[3]
    assert rows_of_spark(R.promo_sales_table(spark, tables).read()) == rows_of_spark(batch_promo(log_frame(spark, FIRST + SECOND)))


def test_promo_stream_state_does_not_follow_the_session(spark, tmp_path):
    """A session set up for large tables has many partitions; the state has two a core."""
    setting, cores = "spark.sql.shuffle.partitions", spark.sparkContext.defaultParallelism
    before = spark.conf.get(setting)
    spark.conf.set(setting, 2 * cores + 9)
    try:
        log_frame(spark, FIRST).write.parquet(f"{tmp_path}/landing")
        R.start_promo_sales(spark, f"{tmp_path}/landing", f"{tmp_path}/tables", f"{tmp_path}/ck")
        assert spark.conf.get(setting) == str(2 * cores + 9)
    finally:
        spark.conf.set(setting, before)
    assert len([d for d in (tmp_path / "ck/state/0").iterdir() if d.name.isdigit()]) == 2 * cores
    assert rows_of_spark(R.promo_sales_table(spark, str(tmp_path / "tables")).read()) == rows_of_spark(
        batch_promo(log_frame(spark, FIRST)))


def offer_rows(spark, rows):
    cols = TABLES["offers"].fieldNames()
    full = []
    for r in rows:
        d = dict.fromkeys(cols)
        d.update(r)
        full.append(tuple(d[c] for c in cols))
    return spark.createDataFrame(full, TABLES["offers"])


def offer(day, seq, oid, origin, desc, start=5, end=20, **kw):
    r = dict(batch_date=dt.date(2024, 6, day), seq=seq, offer_id=oid, event_id="E", sub_event_id="S",
             activity_id="A", offer_desc=desc, origin_id=origin, offer_type_id="SIMPLE",
             offer_start_date=dt.date(2024, 6, start), offer_end_date=dt.date(2024, 6, end),
             offer_attr_02_date=dt.datetime(2024, 6, end))
    r.update(kw)
    return r


def land(spark, landing, rows):
    offer_rows(spark, rows).repartition("batch_date", "seq").write.mode("append") \
        .partitionBy("batch_date", "seq").parquet(landing)


def test_offer_ingest_any_order_once_with_restart(spark):
    root = tempfile.mkdtemp(prefix="offer-stream-", dir="/tmp")
    landing, tables, ck = f"{root}/landing", f"{root}/tables", f"{root}/ck"
    later = [offer(3, 1, " 7 ", "B", "second"), offer(3, 1, "8", "X", "eight")]
    bad = [offer(3, 2, "9", "Z", "broken", offer_type_id=None)]       # fails: no offer type
    earlier = [offer(2, 1, "7", "A", "first", end=25), offer(2, 1, "7", "A", "first-short", end=10)]
    land(spark, landing, later + bad)
    O.start_offer_ingest(spark, landing, tables, ck, files_per_trigger=1)
    land(spark, landing, earlier)
    O.start_offer_ingest(spark, landing, tables, ck, files_per_trigger=1)

    good = offer_rows(spark, earlier + later)
    want = rows_of_spark(P.offer_history(good, dt.date(2024, 6, 30)))
    got = rows_of_spark(O.offer_history_of(spark, tables))
    assert got == want
    seven = O.offer_history_of(spark, tables).filter(F.col("offer_id") == "7").first()
    assert (seven["origin_id"], seven["offer_desc"], seven["first_batch_date"]) == (
        "B", "first", dt.date(2024, 6, 2))
    status = {(r["batch_date"].day, r["seq"]): r["status"]
              for r in O.status_table(spark, tables).read().collect()}
    assert status == {(3, 1): "accepted", (3, 2): "failed", (2, 1): "accepted"}

    # Landing an already accepted batch again leaves the history as it is.
    land(spark, landing, later)
    O.start_offer_ingest(spark, landing, tables, ck, files_per_trigger=1)
    assert rows_of_spark(O.offer_history_of(spark, tables)) == want


def test_batches_set_aside_are_applied_by_a_later_ingest(spark):
    root = tempfile.mkdtemp(prefix="offer-stream-", dir="/tmp")
    landing, tables, ck = f"{root}/landing", f"{root}/tables", f"{root}/ck"
    rows = [offer(2, 1, "7", "A", "first"), offer(9, 1, "8", "B", "second"), offer(10, 1, "9", "C", "third", offer_type_id=None),
            offer(12, 1, "10", "D", "fourth")]
    land(spark, landing, rows)

    def ingest(day):
        O.start_offer_ingest(spark, landing, tables, ck, day and dt.date(2024, 6, day))
        status = {(r["batch_date"].day, r["status"]) for r in O.status_table(spark, tables).read().collect()}
        return {r["offer_id"] for r in O.offer_history_of(spark, tables).collect()}, status

    first, second = {(2, "accepted")}, {(9, "accepted"), (10, "failed")}
    assert ingest(5) == ({"7"}, first)
    assert ingest(10) == ({"7", "8"}, first | second)
    assert ingest(None) == ({"7", "8", "10"}, first | second | {(12, "accepted")})
    assert O.waiting_table(spark, tables).read().isEmpty()
    land(spark, landing, [offer(13, 1, "11", "E", "fifth")])
    assert ingest(None)[0] == {"7", "8", "10", "11"}


def test_settling_prepared_days_broadcasts_nothing(spark, tmp_path):
    """Every micro-batch settles anew, so what it sends to all tasks would add up."""
    day = dt.date(2024, 6, 10)
    frames = {
        "calendar": ([("7", 100, 19, day, "Soap week")], "offer_id string, item_id long, store_id long, sale_date date, description string"),
        "rebates": ([("7", 100, money(0.5))], "offer_id string, item_id long, rebate decimal(18,4)"),
        "item_supplier": ([(10, 55, 551, "Maker")], "prod long, forn long, supplier_id long, supplier_name string"),
        "sales": ([(19, 100, day, money(4)), (19, 200, day, money(1))], "store_id long, item_id long, sale_date date, units decimal(18,4)")}
    for name, (rows, columns) in frames.items():
        spark.createDataFrame(rows, columns).write.parquet(f"{tmp_path}/{name}")
    calendar, rebates, item_supplier, sales = (spark.read.parquet(f"{tmp_path}/{name}") for name in frames)
    got = P.settle_on(P.rebate_days(calendar, rebates, item_supplier).localCheckpoint(), sales)
    assert rows_of_spark(got) == rows_of_spark(P.settle(calendar, sales, rebates, item_supplier))
    assert [r.amount for r in got.collect()] == [2]
    assert "Broadcast" not in got._jdf.queryExecution().sparkPlan().toString()
