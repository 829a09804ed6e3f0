"""Suppliers, purchase dates, taxes, recipe components and competitor prices on
small tables worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as N

from shelfline.plans import facts, market, sourcing

from table_checks import build

D = dt.date(2024, 7, 1)
# Full ids: items 116 and 132 (base 11 and 13), store 51, warehouse 3000, suppliers 40002 to 40053.
ITEM = {"tp": 1, "linha": "10", "sailin": 0, "dep": 1, "forn": 4000, "sa": 1, "emb": N(12), "embtrf": N(4), "deposito": 300}
PARTIES = [{"codigo": 5, "tipofilial": "L", "natureza": "LJ", "uf": "SP", "emprpriadm": 5},
           {"codigo": 300, "tipofilial": "D", "natureza": "CD", "uf": "SP", "emprpriadm": 300},
           {"codigo": 4000, "tipofilial": "F", "emprpriadm": 4001}, {"codigo": 4001, "tipofilial": "F", "emprpriadm": 4002},
           {"codigo": 4002, "tipofilial": "F", "emprpriadm": 4002}, {"codigo": 4003, "tipofilial": "F", "emprpriadm": 4003}]
AT_STORE, AT_WAREHOUSE = {"prod": 11, "filial": 51, "ep": N(3)}, {"prod": 11, "filial": 3000, "bloqueio": 2}


def test_each_supplier_once_with_the_main_supplier_two_steps_up(spark):
    supplies = [{"registro": "item_suppliers", "prod": 11, "forn": f} for f in (4000, 4003, 4003, 300)]
    terms = {"registro": "item_terms", "prod": 11, "condpgto": 1, "fv": 7, "pe": 5}
    rows = sourcing.sourcing_feed(
        build(spark, "products", [ITEM | {"prod": 11}]), build(spark, "positions", [AT_STORE, AT_WAREHOUSE]),
        build(spark, "parties", PARTIES), build(spark, "item_records", [terms, *supplies]),
        build(spark, "trade_records", [{"registro": "payment_terms", "pgt_codigo": 1, "pgt_prz_medio": N("45.9")}]), D).collect()
    # A hub orders in supplier packs and is not its own source; the warehouse among the suppliers is left out.
    assert sorted((r.location_id, r.supplier_id, r.primary_supplier, r.main_supplier_id, r.stock_category, r.pack_quantity,
                   r.source_warehouse_id, r.blocked) for r in rows) == [
        ("3000", "40002", "Y", "40029", "D", N(12), None, "Y"), ("3000", "40037", "N", "40029", "D", N(12), None, "Y"),
        ("51", "40002", "Y", "40029", "W", N(4), "3000", "N"), ("51", "40037", "N", "40029", "W", N(4), "3000", "N")]
    assert {(r.payment_days, r.receiving_cycle, r.supplier_lead_time) for r in rows} == {(45, "FREQ=DAILY; INTERVAL=7;", 5)}


def test_inactive_substitute_is_still_sourced(spark):
    products = build(spark, "products", [ITEM | {"prod": p, "sailin": 10124} for p in (11, 13)])
    rows = sourcing.sourcing_feed(
        products, build(spark, "positions", [AT_STORE, AT_STORE | {"prod": 13}]), build(spark, "parties", PARTIES),
        build(spark, "item_records", [{"registro": "substitutes", "abs_codigo": 99, "abs_codsim": 13, "abs_tipo": "S"}]),
        build(spark, "trade_records", []), D).collect()
    assert [(r.item_id, r.payment_days) for r in rows] == [("132", 30)]


def test_purchase_dates_follow_weekday_and_frequency(spark):
    dates = [{"registro": "order_calendar", "dia_pedido": w, "freq_pedidos": 7, "data_compra": D + dt.timedelta(days=k)}
             for w, k in ((2, 0), (2, 1), (2, 1), (2, 8), (3, 2))]
    products = build(spark, "products", [ITEM | {"prod": 11, "sa": 10}, ITEM | {"prod": 13}])
    rows = sourcing.review_calendar(
        products, build(spark, "positions", [AT_STORE, AT_STORE | {"prod": 13}]), build(spark, "parties", PARTIES),
        build(spark, "item_records", [{"registro": "item_terms", "prod": p, "dv": 2, "fv": 7} for p in (11, 13)]),
        build(spark, "market_records", dates), D, products.select("prod", "dep")).collect()
    # Item 13 is supplied by a warehouse, so its store has no purchase dates.
    assert sorted(tuple(r) for r in rows) == [("116", "51", dt.date(2024, 7, 2)), ("116", "51", dt.date(2024, 7, 9))]


def test_tax_is_the_federal_rate_plus_the_reduced_state_rate(spark):
    rule = {"registro": "tax_rules", "tfi_figura": 8, "tfi_origem": "SP", "tfi_destino": "SP", "tfi_regime": "N", "tfi_tabela": "T",
            "tfi_cfop": 5102, "tfi_inicio": 0, "tfi_aliq": N(18), "tfi_reducao": N(50)}
    others = [rule | {"tfi_destino": "RJ"}, rule | {"tfi_regime": "S"}, rule | {"tfi_inicio": 1240101}, rule | {"tfi_cfop": 5101}]
    term = {"registro": "item_terms", "figura": 8, "pis_alq": N("1.5"), "cof_alq": N("7")}
    rows = sourcing.item_store_tax_feed(
        build(spark, "products", [ITEM | {"prod": 11}, ITEM | {"prod": 13}]),
        build(spark, "positions", [AT_STORE, AT_STORE | {"prod": 13}]), build(spark, "parties", PARTIES),
        build(spark, "item_records", [rule, *others, term | {"prod": 11, "categoria": 0}, term | {"prod": 13, "categoria": 5}]),
        build(spark, "store_records", [{"registro": "store_regimes", "loj_codigo": 5, "loj_regime": "N"}]), D).collect()
    assert sorted((r.item_id, r.location_id, r.tax_rate) for r in rows) == [("116", "51", N("18.25")), ("132", "51", N("17.5"))]


def test_markdown_sales_go_in_full_to_every_component(spark):
    reduced = ITEM | {"prod": 13, "tp": 3, "marcaprop": "5"}
    recipes = [{"registro": "recipes", "rece_produto": 132, "rece_componente": c, "rece_fator": N("0.5")} for c in (116, 205)]
    measures = spark.createDataFrame(
        [(D, 5, 13, N(10), N(2), N(0), N(0)), (D, 5, 11, N(99), N(9), N(0), N(0))],
        "sale_date date, store long, item long, sales_value decimal(18,4), sales_qty decimal(18,4), "
        "return_value decimal(18,4), return_qty decimal(18,4)")
    rows = facts.sales_markdown_components(
        measures, build(spark, "products", [ITEM | {"prod": 11}, reduced]),
        build(spark, "positions", [AT_STORE, AT_STORE | {"prod": 13}]), build(spark, "item_records", recipes), D).collect()
    assert sorted((r.location_id, r.item_id, r.sales_value, r.sales_qty, r.price_type) for r in rows) == [
        ("51", "116", N(10), N(2), "P"), ("51", "205", N(10), N(2), "P")]


def test_only_recent_competitor_prices_are_sent_again(spark, tmp_path):
    survey = {"registro": "competitor_surveys", "codigo_produto": 11, "origem": 3, "tran_type": "R", "codigo_bandeira": 7,
              "codigo_concorrente": 701, "preco_concorrente": N(5), "promocao": "sim"}
    # Ages 121 and 120 days on the first run, and a survey dated by mistake.
    surveys = build(spark, "market_records", [survey | {"dia": d} for d in (1240302, 1240303, 1990101)])
    items = spark.createDataFrame([(11, 1)], "prod long, dep long")

    def run(day):
        rows = market.send_competitor_prices(spark, str(tmp_path), market.competitor_prices_feed(surveys, items, day), day)
        return sorted((r.survey_date.isoformat(), r.shopper_id, r.competitor_id, r.promotional) for r in rows.collect())

    old, recent = ("2024-03-02", "03", "07", "Y"), ("2024-03-03", "03", "07", "Y")
    assert run(D) == [old, recent]
    assert run(D) == [old, recent], "a repeated run sends the same"
    assert run(D + dt.timedelta(days=1)) == [recent]
    assert run(D + dt.timedelta(days=2)) == []
