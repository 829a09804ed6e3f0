"""The closed-form sent-price state against a day-by-day replay of the diffs.

The replay computes each day's snapshot in SQL and applies the diff rules
in plain Python, one day at a time, as a daily job would.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from shelfline import jobs
from shelfline.plans import prices

from table_checks import build, duck, folder, norm, rows_of_spark

FIRST, LAST = dt.date(2024, 6, 1), dt.date(2024, 7, 1)


def replay(con, first, last):
    state = {}
    day = first
    while day <= last:
        snap = {(r[0], r[1]): r[2] for r in con.execute(prices._snapshot_sql(day)).fetchall()}
        for key in set(state) | set(snap):
            old = state.get(key)
            new = snap.get(key)
            old_price = None if old is None else old[0]
            old0 = 0 if old_price is None else old_price
            if new is not None and new != old0:
                if old is None or old0 == 0:
                    state[key] = (new, day, day)
                else:
                    state[key] = (new, old[1], day)
            elif old is not None and new is None:
                del state[key]
        day += dt.timedelta(days=1)
    return {(k[0], k[1], norm(v[0]), norm(v[1]), norm(v[2])) for k, v in state.items()}


@pytest.mark.parametrize("where", ["sf0.001", "odd"])
def test_state_matches_replay(spark, where):
    path = folder(where)
    got = rows_of_spark(jobs.fixed_price_state(spark, path))
    assert max(got.values(), default=1) == 1
    assert set(got) == replay(duck(path), FIRST, LAST)


def test_diffs_rebuild_state(spark):
    path = folder("sf0.001")
    from shelfline.sources.tables import Tables
    t = Tables(spark, path)
    diffs = prices.fixed_price_diffs(t.products, t.positions, t.prices, FIRST, LAST).collect()
    state = {}
    for r in sorted(diffs, key=lambda r: r["day"]):
        key = (r["location_id"], r["item_id"])
        if r["status"] == "D":
            del state[key]
        elif r["status"] == "A":
            state[key] = (r["price"], r["day"], r["day"])
        else:
            state[key] = (r["price"], state[key][1], r["day"])
    want = {(k[0], k[1], norm(v[0]), norm(v[1]), norm(v[2])) for k, v in state.items()}
    assert set(rows_of_spark(jobs.fixed_price_state(spark, path))) == want


def test_daily_publication_keeps_the_sent_prices(spark, tmp_path):
    from shelfline.plans import state
    from shelfline.sources.tables import Tables

    path, first = folder("odd"), LAST - dt.timedelta(days=4)
    for day in range(5):
        sent = state.publish_fixed_prices(spark, str(tmp_path), Tables(spark, path), first + dt.timedelta(days=day))
    assert set(rows_of_spark(sent)) == replay(duck(path), first, LAST)


def changing_price(spark, path):
    """One fixed-price position whose price changes and lapses, as Parquet files."""
    row = dict(pre_loja=1, pre_cod_item=10010, pre_tipo="N", pre_nivel=1, pre_prioridade=1)
    rows = {
        "products": [dict(prod=10010, tp=1, linha="10", dep=1, pp="T", sailin=0)],
        "positions": [dict(prod=10010, filial=19, estqqtd=Decimal(5))],
        "prices": [{**row, "pre_dat_inicio": 1240501, "pre_dat_fim": 1240610, "pre_preco": Decimal(5)},
                   {**row, "pre_dat_inicio": 1240605, "pre_dat_fim": 1240607, "pre_preco": Decimal(4)},
                   {**row, "pre_dat_inicio": 1240612, "pre_dat_fim": 0, "pre_preco": Decimal(6)}]}
    for name, some in rows.items():
        build(spark, name, some).write.parquet(f"{path}/{name}.parquet")
    return str(path)


def assert_prices_are_not_broadcast(frame):
    """Small files may hold prices that, in memory, are too large for the driver."""
    plan = frame._jdf.queryExecution().sparkPlan().toString()
    joins = [line for line in plan.splitlines() if "Join" in line and "_ps" in line]
    assert joins and all("SortMergeJoin" in line for line in joins)


def test_diffs_of_a_changing_price(spark, tmp_path):
    diffs = jobs.fixed_price_diffs(spark, changing_price(spark, tmp_path))
    assert sorted((r.day.day, r.status, int(r.price)) for r in diffs.collect()) == [
        (1, "A", 5), (5, "U", 4), (8, "U", 5), (11, "D", 5), (12, "A", 6)]
    assert_prices_are_not_broadcast(diffs)


def test_state_of_a_changing_price(spark, tmp_path):
    held = jobs.fixed_price_state(spark, changing_price(spark, tmp_path))
    assert [(int(r.price), r.first_sent.day, r.last_changed.day) for r in held.collect()] == [(6, 12, 12)]
    assert_prices_are_not_broadcast(held)
