"""Reports on small tables worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as N

import pytest

from shelfline.plans import reviews, state

from table_checks import build

D = dt.date(2024, 7, 1)


def test_budget_week_holds_the_day_after():
    assert reviews.week_of(dt.date(2024, 6, 30)) == reviews.week_of(D) == D
    assert reviews.week_of(dt.date(2024, 6, 29)) == dt.date(2024, 6, 24)


def test_budget_grid_has_groups_without_targets(spark):
    items = [{"prod": 11, "tp": 1, "linha": "1", "sailin": 0, "dep": 3, "sec": 31, "grp": g} | {"prod": 10 + g} for g in (1, 2)]
    parties = [{"codigo": 5, "tipofilial": "L"}, {"codigo": 605, "tipofilial": "L"}, {"codigo": 4000, "tipofilial": "F"}]
    target = {"registro": "sales_targets", "secao": 31, "grupo": 1, "filial": 5, "mta_vda": N(10), "mta_mrg": N(2)}
    rows = reviews.weekly_budget(
        build(spark, "products", items), build(spark, "positions", []), build(spark, "parties", parties),
        build(spark, "store_records", [target | {"dia": d} for d in (1240630, 1240701, 1240707, 1240708)]), D).collect()
    assert sorted((r.merch_id, r.location_id, r.sales_budget, r.profit_budget) for r in rows) == [
        ("1.003.031.001", "6050", N(20), N(4)), ("1.003.031.002", "6050", N(0), N(0))]


def test_offer_uplift_compares_with_days_without_an_offer(spark):
    offer = {"pre_loja": 1, "pre_cod_item": 9, "pre_tipo": "O", "pre_dat_inicio": 1240601, "pre_dat_fim": 1240606}
    prices = [offer | {"pre_cod_oferta": 7}, offer | {"pre_cod_oferta": 7, "pre_dat_inicio": 1240605, "pre_dat_fim": 1240610}]
    sales = [{"dia": 1240600 + d, "filial": 1, "produto": 9, "vda_qtd": N(5 if d <= 10 else 2)} for d in range(1, 31)]
    sales.append({"dia": 1240531, "filial": 1, "produto": 9, "vda_qtd": N(2)})
    (r,) = reviews.offer_uplift(build(spark, "prices", prices), build(spark, "daily_sales", sales + sales[:3]),
                                dt.date(2024, 5, 31), dt.date(2024, 6, 30)).collect()
    assert (r.offer_id, r.store_items, r.units, r.expected_units, r.uplift) == (7, 1, N(50), 20.0, 2.5)
    with pytest.raises(ValueError):
        reviews.offer_uplift(build(spark, "prices", []), build(spark, "daily_sales", []), dt.date(2024, 1, 1), D)


def test_elasticity_uses_price_changes_within_stores(spark):
    day = {"dia": 1240601, "produto": 9}
    rows = [day | {"filial": 1, "vda_vlr": N(80), "vda_qtd": N(8)}, day | {"filial": 1, "vda_vlr": N(80), "vda_qtd": N(16)},
            day | {"filial": 2, "vda_vlr": N(900), "vda_qtd": N(90)}, day | {"filial": 1, "produto": 8, "vda_vlr": N(3), "vda_qtd": N(1)}]
    got = reviews.price_elasticity(build(spark, "daily_sales", rows), dt.date(2024, 6, 1), dt.date(2024, 6, 1)).collect()
    assert [tuple(r) for r in got] == [(9, -1.0, 3, 2)]


def test_stock_difference_after_sales_and_a_delivery(spark):
    stock = {"registro": "stock_daily", "filial": 1, "produto": 9, "estq_cm": N(2)}
    trade = [{"registro": "operations", "tbc_agenda": 1, "tbc_sentido": "E"},
             {"registro": "invoices", "nro_nota": 4, "oper": 1, "loj_org": 300, "loj_dst": 1, "dta_agenda": 1240630, "situacao": "1"},
             {"registro": "invoice_lines", "nro_nota": 4, "item": 9, "quanti_un": N(12)}]
    sale = {"dia": 1240630, "filial": 1, "produto": 9, "vda_qtd": N(5)}
    (r,) = reviews.stock_reconciliation(
        build(spark, "store_records", [stock | {"dia": 1240629, "estq_qtd": N(20)}, stock | {"dia": 1240630, "estq_qtd": N(26)}]),
        build(spark, "daily_sales", [sale, sale]), build(spark, "trade_records", trade)).collect()
    assert (r.opening, r.sold, r.received, r.closing, r.difference, r.difference_value) == (N(20), N(5), N(12), N(26), N(-1), N(-2))


def test_label_changes_when_an_offer_ends(spark):
    price = {"pre_loja": 1, "pre_nivel": 1, "pre_cod_item": 9, "pre_dat_inicio": 1240601, "pre_prioridade": 0, "pre_cod_oferta": 0}
    prices = [price | {"pre_tipo": "N", "pre_preco": N(10), "pre_dat_fim": 0},
              price | {"pre_tipo": "O", "pre_preco": N(8), "pre_dat_fim": 1240701, "pre_cod_oferta": 7}]
    rows = reviews.shelf_label_changes(build(spark, "prices", prices), build(spark, "positions", [{"prod": 9, "filial": 19}] * 2), D)
    assert [tuple(r) for r in rows.collect()] == [(1, 9, N(8), N(10), "R", None)]


def test_offer_stores_keep_their_first_batch_over_several_loads(spark, tmp_path):
    def load(*rows):
        named = build(spark, "offer_products", [dict(zip(("offer_id", "loc_id", "batch_date"), r)) for r in rows])
        return sorted(tuple(r) for r in state.load_offer_stores(spark, str(tmp_path), named, D).collect())

    first, later = dt.date(2024, 6, 1), dt.date(2024, 6, 5)
    assert load(("A ", " 0051", later), ("A", "51", later)) == [("A", 51, later)]
    assert load(("A", "51", first), ("B", "6050", later)) == [("A", 51, first), ("B", 6050, later)]
    assert load(("B", "6050", later)) == [("A", 51, first), ("B", 6050, later)]


def test_stock_rows_are_sorted_not_aggregated(spark):
    """An aggregate would hold the sums of nearly every stock row in memory at once."""
    stock = [dict(registro="stock_daily", dia=day, filial=19, produto=10010, estq_qtd=N(left), estq_cm=N(2))
             for day, left in ((1240630, 20), (1240701, 14), (1240703, 9))]
    sales = [dict(dia=1240701, filial=19, produto=10010, vda_qtd=N(5))] * 2
    got = reviews.stock_reconciliation(build(spark, "store_records", stock), build(spark, "daily_sales", sales),
                                       build(spark, "trade_records", []))
    assert [(r.stock_date.day, r.opening, r.sold, r.closing, r.difference, r.difference_value) for r in got.collect()] == [
        (1, 20, 5, 14, -1, -2)]
    assert "keys=[stock_date" not in got._jdf.queryExecution().sparkPlan().toString()


def test_stock_movements_are_shuffled_once(spark):
    """A delivery between two stores counts at both, and copies of a sale once."""
    stock = [dict(registro="stock_daily", dia=day, filial=store, produto=9, estq_qtd=N(left), estq_cm=N(2))
             for store, day, left in ((1, 1240629, 20), (1, 1240630, 10), (2, 1240629, 5), (2, 1240630, 13))]
    sale = dict(dia=1240630, filial=1, produto=9, vda_qtd=N(3), vda_dev_qtd=N(1))
    trade = [dict(registro="operations", tbc_agenda=1, tbc_sentido="E"),
             dict(registro="invoices", nro_nota=4, oper=1, loj_org=1, loj_dst=2, dta_agenda=1240630, situacao="1"),
             *[dict(registro="invoice_lines", nro_nota=4, item=9, quanti_un=N(4))] * 2]
    got = reviews.stock_reconciliation(build(spark, "store_records", stock), build(spark, "daily_sales", [sale, sale, sale | {"vda_vlr": N(1)}]),
                                       build(spark, "trade_records", trade))
    assert sorted((r.location, r.sold, r.returned, r.received, r.shipped, r.difference) for r in got.collect()) == [
        (1, 6, 2, 0, 8, 2), (2, 0, 0, 8, 0, 0)]
    assert "hashpartitioning(location" not in got._jdf.queryExecution().executedPlan().toString()
