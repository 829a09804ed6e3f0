"""Purchase and transfer documents on small tables worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as N

import pytest
from pyspark.sql import functions as F

from shelfline import jobs
from shelfline.functions.codes import full_id
from shelfline.plans import orders, publish
from shelfline.sources.tables import Tables

from table_checks import build, folder

D = dt.date(2024, 7, 1)
TODAY = 1240701
# Full ids: store 51 (base 5), its virtual pharmacy 6050, warehouse 3000, supplier 40002; items 116 and 132.
ITEM = {"tp": 1, "linha": "10", "sailin": 0, "emb": N(6), "cus_med": N(2)}
PRODUCTS = [ITEM | {"prod": 11, "dep": 1}, ITEM | {"prod": 13, "dep": 3}]
PARTIES = [{"codigo": 5, "tipofilial": "L", "natureza": "LJ"}, {"codigo": 300, "tipofilial": "D", "natureza": "CD"},
           {"codigo": 4000, "tipofilial": "F", "nome_fantasia": " Mill "}]
OPEN = {"foto": TODAY, "destino": 51, "origem": 3000, "qtd_ent": N(0), "emb": N(6), "prc_unit": N(12),
        "dtaemi": 1240620, "dia_ini": 1240625, "cond_pagto": 1}
TERMS = {"registro": "payment_terms", "pgt_codigo": 1, "pgt_prz_medio": N("28.5")}


@pytest.fixture(scope="module")
def run(spark):
    items = orders.order_items(build(spark, "products", PRODUCTS), build(spark, "positions", []), D)
    parties = build(spark, "parties", PARTIES)

    def call(feed, rows, *more):
        return feed(build(spark, "trade_records", [TERMS, *rows]), items, parties, D, *more).collect()

    return call


def test_ids_used_here(spark):
    ids = [full_id(F.lit(n)) for n in (5, 605, 300, 4000, 11, 13)]
    assert spark.range(1).select(*ids).first() == (51, 6050, 3000, 40002, 116, 132)


def test_transfer_line_in_both_sources_comes_from_the_order_book(run):
    book = OPEN | {"registro": "order_book", "pedido": 7}
    picked = OPEN | {"registro": "logistics_orders", "pedido": 7}
    rows = run(orders.transfer_open_documents, [
        book | {"cod_prod": 116, "qtd_ped": N(10), "qtd_ent": N(4)},
        picked | {"cod_prod": 116, "qtd_ped": N(99)}, picked | {"cod_prod": 132, "qtd_ped": N(3)}])
    # Item 132 is a pharmacy item: the order splits in two.
    assert {(r.order_id, r.item_id, r.to_store_id, r.quantity, r.unit_cost) for r in rows} == {
        ("7_51_3000", "116", "51", N(36), N(2)), ("7_6050_3000", "132", "6050", N(18), N(2))}


def test_transfer_without_listed_terms_keeps_its_document(run):
    rows = run(orders.transfer_open_documents, [
        OPEN | {"registro": "order_book", "pedido": 7, "cod_prod": 116, "qtd_ped": N(1), "cond_pagto": 9}])
    assert [(r.order_id, r.delivery, r.quantity, r.unit_cost) for r in rows] == [
        ("7_51_3000", dt.date(2024, 6, 25), None, None)]


def test_shipments_prefer_opposite_sources(run):
    new = OPEN | {"pedido": 7, "dtaemi": TODAY, "cod_prod": 116}
    both = [new | {"registro": "order_book", "qtd_ped": N(5)}, new | {"registro": "logistics_orders", "qtd_ped": N(2)}]
    assert [r.quantity for r in run(orders.transfer_shipments, both)] == [N(12)]
    bought = [r | {"origem": 40002} for r in both]
    assert run(orders.po_shipments, bought) == []
    assert [(r.quantity, r.value, r.unit_cost) for r in run(orders.po_shipments, bought[:1])] == [(N(30), N(60), N(2))]


CLOSED = [{"registro": "closed_orders", "pedido": 8, "loja": 5, "forn": 4000, "dtaped": 100624, "dtaini": 90624, "cond_pagto": 1},
          {"registro": "closed_order_lines", "pedido": 8, "item": 11, "qtdped": N(2), "emb": N(6), "custo": N(0), "ipi": N(1)},
          {"registro": "closed_order_lines", "pedido": 8, "item": 11, "qtdped": N(1), "emb": N(6), "custo": N(9), "ipi": N(0)}]
BUY = {"registro": "operations", "tbc_agenda": 1, "tbc_sentido": "E", "tbc_compra": "S"}
INVOICE = {"registro": "invoices", "nro_nota": 70, "oper": 1, "loj_org": 4000, "loj_dst": 5, "dta_agenda": 1240612,
           "situacao": "1", "nro_pedido": 8}
GOODS = {"registro": "invoice_lines", "nro_nota": 70, "item": 11, "quanti_un": N(12), "base_emb": N(6), "prc_emb": N(9),
         "prc_un": N("1.5"), "nro_pedido": 8}


def test_closed_order_is_valued_at_item_cost_where_the_line_has_none(run):
    (r,) = run(orders.po_closed_documents, CLOSED)
    # Two packs at 6 * 2 each, one at 9; a delivery day before the issue gives a lead time of 0.
    assert (r.order_id, r.quantity, r.value, r.unit_cost, r.lead_time, r.payment_days) == (
        "8_51_40002", N(18), N(33), N(5), 0, 28)


def test_receipts_take_the_order_id_from_the_book_else_the_invoice(run):
    today = [INVOICE | {"dta_agenda": TODAY}, GOODS]
    book = OPEN | {"registro": "order_book", "pedido": 8, "cod_prod": 116, "qtd_ped": N(1)}
    assert [(r.scope, r.order_id, r.value) for r in run(orders.po_receipts, [BUY, *today])] == [("day", "8_51_40002", N(18))]
    rows = run(orders.po_receipts, [BUY, *today, book | {"origem": 50001}, book | {"origem": 49992}])
    assert [(r.order_id, r.supplier_id) for r in rows] == [("8_51_49992", "40002")]


def test_closed_receipts_belong_to_orders_that_were_sent(run, spark):
    rows = [BUY, INVOICE, GOODS]
    assert run(orders.po_receipts, rows) == []
    assert [(r.scope, r.quantity) for r in run(orders.po_receipts, [*rows, *CLOSED])] == [("closed", N(12))]
    nothing_sent = spark.createDataFrame([], "order_number long, destination_id long, origin_id long")
    assert run(orders.po_receipts, [*rows, *CLOSED], nothing_sent) == []


def test_repeated_export_counts_sends_and_a_failure_keeps_earlier_feeds(spark, tmp_path, monkeypatch):
    root, tables = str(tmp_path / "export"), Tables(spark, folder("sf0.001"))
    jobs.export_order_documents(spark, root, tables, D)

    def po_receipts(*_):
        raise RuntimeError("source is down")

    monkeypatch.setattr(orders, "po_receipts", po_receipts)
    with pytest.raises(RuntimeError):
        jobs.export_order_documents(spark, root, tables, D)
    sent = {r.feed: r.send_count for r in publish.audit_table(spark, root).read().collect()}
    assert sent["po_shipments"] == 2 and sent["po_receipts"] == 1 and sent["transfer_receipts"] == 1
