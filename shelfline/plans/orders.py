"""Purchase and transfer documents for the optimiser: open and closed orders,
shipments and goods receipts.

A document is named `order_destination_origin`.  Pharmacy items of a store are
published at its virtual pharmacy, so an order that mixes both becomes two
documents.  Every feed holds published items only.

Open orders come from two daily snapshots: the order book, and the lines that
logistics has picked up.  Lines are matched on (destination, order, origin,
item); where both hold a line, one of the two wins, which differs by feed.
Closed orders carry the (order, destination, origin) keys that receipts of the
closed window are filtered on, so a receipt never precedes its order.

Scale notes: parties, payment terms and invoice operations keep their size and
are broadcast; order lines, invoices and items grow and are joined by shuffle.
Each snapshot is filtered on its day before any join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.config import DEFAULT_CONFIG, Config
from shelfline.functions.codes import full_id, idiv
from shelfline.functions.dates import d6_to_date, d7_to_date
from shelfline.operators.asof import date_to_d7_value
from shelfline.operators.assortment import assortment_chain
from shelfline.operators.stores import virtual_location
from shelfline.plans import sql_rules as S

MONEY = "decimal(18,4)"
UNIT_COST = "decimal(18,6)"
LINE_KEY = ["destino", "pedido", "origem", "cod_prod", "foto"]
ORDER_KEY = ["order_number", "destination_id", "origin_id"]


def order_items(products: DataFrame, positions: DataFrame, day: dt.date,
                cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Published items with what documents need of them, keyed by full id `sku`."""
    return assortment_chain(products, positions, day, cfg, keep_item_columns=True).select(
        full_id(F.col("prod")).alias("sku"), "dep", F.col("linha").alias("item_line"),
        F.col("emb").alias("item_pack"), F.col("cus_med").alias("item_cost"))


def _kind(trade: DataFrame, kind: str) -> DataFrame:
    return trade.filter(F.col("registro") == kind)


def _with_terms(rows: DataFrame, trade: DataFrame, how: str = "inner") -> DataFrame:
    """Average payment days of the order's terms; terms that are not listed have none."""
    terms = _kind(trade, "payment_terms").select(
        F.col("pgt_codigo").alias("cond_pagto"), F.floor("pgt_prz_medio").alias("payment_days"))
    return rows.join(F.broadcast(terms), "cond_pagto", how)


def _between_parties(rows: DataFrame, parties: DataFrame, transfer: bool, cfg: Config) -> DataFrame:
    """Rows from `origin_id` to a known location `destination_id` (full ids).

    A transfer starts at a location that is not excluded, a purchase at any
    other party that is not a blocked supplier.  Adds the published `store_id`
    and the `order_id` from `order_number` and the item's department.
    """
    locations = F.col("tipofilial").isin(list(cfg.location_types))
    to = parties.filter(locations).select(F.col("codigo").alias("_to"), F.col("natureza").alias("_nature"))
    origin = parties.filter(locations if transfer else ~locations).select(F.col("codigo").alias("_from"))
    rows = rows.join(F.broadcast(to), idiv(F.col("destination_id"), 10) == F.col("_to")).join(
        F.broadcast(origin), idiv(F.col("origin_id"), 10) == F.col("_from"), "left_semi")
    if cfg.excluded_stores:
        rows = rows.filter(~F.col("_to").isin(list(cfg.excluded_stores)))
        if transfer:
            rows = rows.filter(~idiv(F.col("origin_id"), 10).isin(list(cfg.excluded_stores)))
    if not transfer:
        rows = rows.filter(~F.col("origin_id").isin(list(cfg.blocked_suppliers)))
    store = virtual_location("destination_id", "dep", "vlv", F.col("_nature"), cfg=cfg).cast("string")
    return rows.withColumn("store_id", store).withColumn(
        "order_id", order_id(F.col("store_id"), F.col("origin_id"))).drop("_to", "_nature")


def order_id(store: Column, origin: Column) -> Column:
    return F.concat_ws("_", F.col("order_number").cast("string"), store, origin.cast("string"))


def priority_union(first: DataFrame, second: DataFrame, keys: list[str], known: str) -> DataFrame:
    """All rows of `first`, and those of `second` whose keys `first` does not
    hold with a value in column `known`."""
    held = first.filter(F.col(known).isNotNull()).select(*keys)
    return first.unionByName(second.join(held, keys, "left_anti"))


def _snapshot(trade: DataFrame, kind: str, day: dt.date) -> DataFrame:
    """One source's open lines as of the day's snapshot."""
    return _kind(trade, kind).filter(F.col("foto") == date_to_d7_value(day)).select(*LINE_KEY, "qtd_ped", "qtd_ent", "emb", "prc_unit", "dtaemi", "dia_ini", "cond_pagto")


def _issued_since(day: dt.date) -> Column:
    return F.col("dtaemi") >= date_to_d7_value(day)


def _open_lines(lines: DataFrame, items: DataFrame, parties: DataFrame, transfer: bool,
                cfg: Config) -> DataFrame:
    """Open lines of published items with their document and dates."""
    rows = lines.join(items, F.col("cod_prod") == F.col("sku")).withColumnsRenamed(
        {"pedido": "order_number", "destino": "destination_id", "origem": "origin_id"})
    return _between_parties(rows, parties, transfer, cfg).withColumns({
        "issued": d7_to_date(F.col("dtaemi")), "due": d7_to_date(F.col("dia_ini")),
        "item_id": F.col("sku").cast("string"), "supplier_id": F.col("origin_id").cast("string")})


def _unit_cost(price: str, pack: str) -> Column:
    """Average price per pack over the average pack size; null for packs of nothing."""
    return F.round(F.try_divide(F.sum(price).cast("double"), F.sum(pack).cast("double")), 6).cast(UNIT_COST)


def _open_purchases(trade: DataFrame, items: DataFrame, parties: DataFrame, day: dt.date,
                    cfg: Config) -> DataFrame:
    book = _snapshot(trade, "order_book", day).filter(
        _issued_since(day - dt.timedelta(days=cfg.open_order_days)))
    suppliers = parties.filter(F.col("tipofilial") == "F").select(F.col("codigo").alias("_supplier"))
    book = book.join(F.broadcast(suppliers), idiv(F.col("origem"), 10) == F.col("_supplier"), "left_semi")
    return _with_terms(_open_lines(book, items, parties, False, cfg), trade)


def po_open_headers(trade: DataFrame, items: DataFrame, parties: DataFrame, day: dt.date,
                    cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Open purchase orders of suppliers, one row per document, dates and terms.

    The lead time is delivery minus issue and is negative where an order is
    due before its issue date.
    """
    return _open_purchases(trade, items, parties, day, cfg).select(
        "order_id", "store_id", "supplier_id", "issued", F.col("due").alias("scheduled"),
        F.datediff("due", "issued").alias("lead_time"), "payment_days", F.lit("A").alias("status"),
    ).distinct()


def po_open_lines(trade: DataFrame, items: DataFrame, parties: DataFrame, day: dt.date,
                  cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Per open purchase order and item: units still to come, ordered value and unit cost.

    Items delivered in full or in excess stay, with zero or negative units.
    """
    return _open_purchases(trade, items, parties, day, cfg).groupBy(
        "order_id", "store_id", "supplier_id", "item_id"
    ).agg(
        F.sum((F.col("qtd_ped") - F.col("qtd_ent")) * F.col("emb")).cast(MONEY).alias("quantity"),
        F.sum(F.col("qtd_ped") * F.col("prc_unit")).cast(MONEY).alias("value"),
        _unit_cost("prc_unit", "emb").alias("unit_cost"),
    )


def _new(day: dt.date) -> Column:
    """Lines issued on the day that hold units."""
    return (F.col("dtaemi") == date_to_d7_value(day)) & (F.col("qtd_ped") > 0) & (F.col("emb") > 0)


def _shipments(lines: DataFrame) -> DataFrame:
    """Units and value shipped per document and item, from lines issued on the run day."""
    units, value = F.sum(F.col("qtd_ped") * F.col("emb")), F.sum(F.col("qtd_ped") * F.col("prc_unit"))
    return lines.groupBy("order_id", "store_id", "supplier_id", "item_id").agg(
        F.min("issued").alias("shipped"), units.cast(MONEY).alias("quantity"), value.cast(MONEY).alias("value"),
        F.round(value.cast("double") / units.cast("double"), 2).cast(MONEY).alias("unit_cost"))


def po_shipments(trade: DataFrame, items: DataFrame, parties: DataFrame, day: dt.date,
                 cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Purchase order lines issued on the run day that logistics has not picked up."""
    picked = _snapshot(trade, "logistics_orders", day).filter(F.col("qtd_ped").isNotNull())
    book = _snapshot(trade, "order_book", day).filter(_new(day)).join(picked, LINE_KEY, "left_anti")
    return _shipments(_with_terms(_open_lines(book, items, parties, False, cfg), trade))


def transfer_shipments(trade: DataFrame, items: DataFrame, parties: DataFrame, day: dt.date,
                       cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Transfer lines issued on the run day: those of logistics, the order book filling gaps."""
    lines = priority_union(_snapshot(trade, "logistics_orders", day), _snapshot(trade, "order_book", day),
                           LINE_KEY, "qtd_ped").filter(_new(day))
    return _shipments(_with_terms(_open_lines(lines, items, parties, True, cfg), trade))


def transfer_open_documents(trade: DataFrame, items: DataFrame, parties: DataFrame, day: dt.date,
                            cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Open transfers, one row per document and item, with the document's own columns.

    The order book wins: logistics adds the lines whose delivered quantity the
    book does not hold.  The dates are the latest of the item's lines, so one
    document can show several.  `quantity` is what is still to come by the
    book, or what was ordered by logistics; like `unit_cost` it is null where
    the payment terms are not listed.
    """
    picked = _snapshot(trade, "logistics_orders", day).withColumn("qtd_ent", F.lit(0).cast(MONEY))
    lines = priority_union(_snapshot(trade, "order_book", day), picked, LINE_KEY, "qtd_ent").filter(
        _issued_since(day - dt.timedelta(days=cfg.open_order_days)))
    rows = _with_terms(_open_lines(lines, items, parties, True, cfg), trade, "left")
    listed = F.col("payment_days").isNotNull()
    rows = rows.withColumns({
        "_units": F.when(listed, (F.col("qtd_ped") - F.col("qtd_ent")) * F.col("emb")),
        "_price": F.when(listed, F.col("prc_unit")), "_pack": F.when(listed, F.col("emb"))})
    return rows.groupBy("order_id", "item_id").agg(
        F.first("supplier_id").alias("from_store_id"), F.first("store_id").alias("to_store_id"),
        F.max("issued").alias("available"), F.max("due").alias("delivery"),
        F.lit("IC").alias("transfer_type"), F.lit("A").alias("status"), F.first("item_line").alias("item_line"),
        F.sum("_units").cast(MONEY).alias("quantity"), _unit_cost("_price", "_pack").alias("unit_cost"))


def _closed_lines(trade: DataFrame, items: DataFrame, parties: DataFrame, day: dt.date,
                  transfer: bool, cfg: Config) -> DataFrame:
    """Lines with a quantity of closed orders issued in the closed window."""
    orders = _kind(trade, "closed_orders").select(
        "pedido", full_id(F.col("loja")).alias("destination_id"), full_id(F.col("forn")).alias("origin_id"),
        d6_to_date(F.col("dtaped")).alias("issued"), d6_to_date(F.col("dtaini")).alias("due"), "cond_pagto"
    ).filter(F.col("issued").between(F.lit(day - dt.timedelta(days=cfg.closed_order_days)), F.lit(day)))
    lines = _kind(trade, "closed_order_lines").filter(F.col("qtdped") > 0).select(
        "pedido", full_id(F.col("item")).alias("sku"), "qtdped", "emb", "custo", "ipi")
    rows = orders.join(lines, "pedido").join(items, "sku").withColumnRenamed("pedido", "order_number")
    return _between_parties(rows, parties, transfer, cfg).withColumn("item_id", F.col("sku").cast("string"))


def po_closed_documents(trade: DataFrame, items: DataFrame, parties: DataFrame, day: dt.date,
                        cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Closed purchase orders of the closed window, one row per document and item.

    `order_number`, `destination_id` and `origin_id` are the keys on which
    receipts of the window are filtered.  The scheduled day is the issue day and
    the lead time at least 0.  A line without a cost is valued at the item's
    average cost per unit; the unit cost is per pack and includes the excise.
    """
    rows = _with_terms(_closed_lines(trade, items, parties, day, False, cfg), trade)
    paid = F.when(F.col("custo") == 0, (F.col("item_pack") * F.col("item_cost")).cast(MONEY)).otherwise(F.col("custo"))
    return rows.withColumn("supplier_id", F.col("origin_id").cast("string")).groupBy(
        "order_id", *ORDER_KEY, "store_id", "supplier_id", "issued", "due", "payment_days", "item_id"
    ).agg(
        F.sum(F.col("emb") * F.col("qtdped")).cast(MONEY).alias("quantity"),
        F.coalesce(F.sum(F.col("qtdped") * paid), F.lit(0)).cast(MONEY).alias("value"),
        F.round(F.avg((F.col("custo") + F.col("ipi")).cast("double")), 6).cast(UNIT_COST).alias("unit_cost"),
    ).select(
        "order_id", *ORDER_KEY, "store_id", "supplier_id", "issued", F.col("issued").alias("scheduled"),
        F.greatest(F.datediff("due", "issued"), F.when(F.col("due").isNotNull(), F.lit(0))).alias("lead_time"),
        "payment_days", F.lit("C").alias("status"), "item_id", "quantity", "value", "unit_cost")


def transfer_closed_documents(trade: DataFrame, items: DataFrame, parties: DataFrame, day: dt.date,
                              cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Closed transfers of the closed window, one row per document and item.

    The delivery is not before the issue.  As receivers of the feed expect, the
    store it is sent from is given as the destination before the pharmacy move,
    and the status is that of an active order.
    """
    rows = _closed_lines(trade, items, parties, day, True, cfg)
    return rows.groupBy("order_id", *ORDER_KEY, "store_id", "issued", "due", "item_id", "item_line").agg(
        F.sum(F.col("emb") * F.col("qtdped")).cast(MONEY).alias("quantity"),
        F.round(F.avg((F.col("custo") + F.col("ipi")).cast("double")), 6).cast(UNIT_COST).alias("unit_cost"),
    ).select(
        "order_id", *ORDER_KEY, F.col("destination_id").cast("string").alias("from_store_id"),
        F.col("store_id").alias("to_store_id"), F.col("issued").alias("available"),
        F.when(F.col("due") < F.col("issued"), F.col("issued")).otherwise(F.col("due")).alias("delivery"),
        F.lit("IC").alias("transfer_type"), F.lit("A").alias("status"), "item_id", "item_line", "quantity",
        "unit_cost")


def _receipts(trade: DataFrame, items: DataFrame, parties: DataFrame, day: dt.date, transfer: bool,
              closed: DataFrame, cfg: Config) -> DataFrame:
    """Invoice lines that name an order: `scope` 'day' for goods received on the
    run day, 'closed' for those of the closed window whose order is in `closed`."""
    barred = cfg.receipt_excluded_operations + (cfg.transfer_excluded_operations if transfer else ())
    buying = _kind(trade, "operations").filter(
        (F.col("tbc_sentido") == "E") & (F.col("tbc_compra") == "S") & ~F.col("tbc_agenda").isin(list(barred))
    ).select(F.col("tbc_agenda").alias("oper"))
    first, last = date_to_d7_value(day - dt.timedelta(days=cfg.closed_order_days)), date_to_d7_value(day)
    heads = _kind(trade, "invoices").filter(
        F.col("dta_agenda").between(first, last) & (F.col("nro_pedido") > 0)
        & ~F.col("situacao").isin(list(cfg.void_invoice_states))
        & (F.lit(transfer) | (F.col("loj_org") != cfg.returns_party))
    ).join(F.broadcast(buying), "oper", "left_semi").select(
        "nro_nota", "dta_agenda", full_id(F.col("loj_org")).alias("origin_id"),
        full_id(F.col("loj_dst")).alias("destination_id"))
    lines = _kind(trade, "invoice_lines").filter(F.col("nro_pedido") > 0).select(
        "nro_nota", full_id(F.col("item")).alias("sku"), F.col("nro_pedido").alias("order_number"),
        "quanti_un", "base_emb", "prc_emb", "prc_un")
    unblocked = cfg.replace(blocked_suppliers=())
    rows = _between_parties(heads.join(lines, "nro_nota").join(items, "sku"), parties, transfer, unblocked)
    keys = closed.select(*ORDER_KEY).distinct().withColumn("_closed", F.lit(True))
    rows = rows.join(keys, ORDER_KEY, "left")
    scopes = F.array_compact(F.array(
        F.when(F.col("dta_agenda") == last, F.lit("day")),
        F.when(F.col("_closed") & (F.col("quanti_un") > 0), F.lit("closed"))))
    # Narrow enough for the quotient to keep its decimals, so that halves round up.
    value = F.try_divide((F.col("prc_emb") * F.col("quanti_un")).cast("decimal(26,8)"), F.col("base_emb").cast("decimal(10,4)"))
    return rows.withColumn("scope", F.explode(scopes)).select(
        "scope", "order_id", *ORDER_KEY, "store_id", F.col("nro_nota").cast("string").alias("receipt_id"),
        F.col("sku").cast("string").alias("item_id"), d7_to_date(F.col("dta_agenda")).alias("received"),
        F.col("quanti_un").alias("quantity"),
        F.round(value, 4).cast(MONEY).alias("value"),
        F.round("prc_un", 2).cast(MONEY).alias("unit_cost"))


def po_receipts(trade: DataFrame, items: DataFrame, parties: DataFrame, day: dt.date,
                closed: DataFrame | None = None, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Goods received on purchase orders, one row per invoice line and scope.

    The document takes its origin from the order book where that holds the
    order for this destination (the least one, if several), else from the
    invoice; the supplier is always the invoice's.  `closed` holds the closed
    orders already sent and is derived from the tables by default.
    """
    if closed is None:
        closed = po_closed_documents(trade, items, parties, day, cfg)
    book = _kind(trade, "order_book").groupBy(
        F.col("pedido").alias("order_number"), F.col("destino").alias("destination_id")
    ).agg(F.min("origem").alias("_booked"))
    rows = _receipts(trade, items, parties, day, False, closed, cfg).join(
        book, ["order_number", "destination_id"], "left")
    return rows.select(
        "scope", order_id(F.col("store_id"), F.coalesce("_booked", "origin_id")).alias("order_id"), "store_id",
        "receipt_id", "item_id", F.col("origin_id").cast("string").alias("supplier_id"), "received", "quantity",
        "value", "unit_cost")


def transfer_receipts(trade: DataFrame, items: DataFrame, parties: DataFrame, day: dt.date,
                      closed: DataFrame | None = None, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Goods received on transfers, one row per invoice line and scope; `closed` as in `po_receipts`."""
    if closed is None:
        closed = transfer_closed_documents(trade, items, parties, day, cfg)
    return _receipts(trade, items, parties, day, True, closed, cfg).select(
        "scope", "order_id", "store_id", "receipt_id", "item_id",
        F.col("origin_id").cast("string").alias("from_store_id"), "received", "quantity", "value", "unit_cost")


def supplier_delivery_performance(closed: DataFrame, receipts: DataFrame, parties: DataFrame) -> DataFrame:
    """Units received against units ordered, late and missing orders, per supplier.

    `closed` are the closed purchase orders and `receipts` their receipts (scope
    'closed').  Both are reduced to one row per order before they meet, so an
    order's units are never multiplied.  An order is late when its first receipt
    is after its issue day plus the lead time; without a receipt it is missing,
    not late.
    """
    orders = closed.groupBy("supplier_id", "order_id").agg(
        F.sum("quantity").alias("_ordered"), F.min(F.date_add("issued", F.col("lead_time"))).alias("_due"))
    got = receipts.filter(F.col("scope") == "closed").groupBy("order_id").agg(
        F.sum("quantity").alias("_received"), F.min("received").alias("_first"))
    names = parties.select(full_id(F.col("codigo")).cast("string").alias("supplier_id"),
                           F.nullif(F.trim("nome_fantasia"), F.lit("")).alias("supplier_name"))
    per_supplier = orders.join(got, "order_id", "left").groupBy("supplier_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("_ordered").cast(MONEY).alias("ordered_units"),
        F.coalesce(F.sum("_received"), F.lit(0)).cast(MONEY).alias("received_units"),
        F.count_if(F.col("_first") > F.col("_due")).alias("late_orders"),
        F.count_if(F.col("_first").isNull()).alias("unreceived_orders"))
    return per_supplier.join(F.broadcast(names), "supplier_id", "left").select(
        "supplier_id", "supplier_name", "orders", "ordered_units", "received_units",
        F.try_divide(F.col("received_units").cast("double"), F.col("ordered_units").cast("double")).alias("fill_rate"),
        "late_orders", "unreceived_orders")


def invoice_order_match(trade: DataFrame, parties: DataFrame, day: dt.date,
                        cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Invoiced against ordered units and prices, per purchase order and item.

    The order's lines are those of the closed order, or for orders without any
    those of the day's order book.  Invoiced items that the order does not
    hold have no ordered units and no order price.
    """
    buying = _kind(trade, "operations").filter(
        (F.col("tbc_sentido") == "E") & (F.col("tbc_compra") == "S")
        & ~F.col("tbc_agenda").isin(list(cfg.receipt_excluded_operations))).select(F.col("tbc_agenda").alias("oper"))
    suppliers = parties.filter(
        ~F.col("tipofilial").isin(list(cfg.location_types)) & (F.col("codigo") != cfg.returns_party)
    ).select(F.col("codigo").alias("loj_org"))
    heads = _kind(trade, "invoices").filter(~F.col("situacao").isin(list(cfg.void_invoice_states))).join(
        F.broadcast(buying), "oper", "left_semi").join(F.broadcast(suppliers), "loj_org", "left_semi"
    ).select("nro_nota", "loj_org")
    invoiced = _kind(trade, "invoice_lines").filter(F.col("nro_pedido") > 0).select(
        "nro_nota", "item", F.col("nro_pedido").alias("order_number"), "quanti_un", "prc_un"
    ).join(heads, "nro_nota").groupBy("order_number", "item").agg(
        F.min("loj_org").alias("supplier"), F.sum("quanti_un").cast(MONEY).alias("invoiced_units"),
        F.round(F.sum(F.col("quanti_un") * F.col("prc_un")), 4).cast(MONEY).alias("invoiced_value"))
    closed = _kind(trade, "closed_order_lines").select(
        F.col("pedido").alias("order_number"), "item", F.col("qtdped").alias("_packs"), "emb", F.col("custo").alias("_cost"))
    book = _kind(trade, "order_book").filter(F.col("foto") == date_to_d7_value(day)).select(
        F.col("pedido").alias("order_number"), idiv(F.col("cod_prod"), 10).alias("item"),
        F.col("qtd_ped").alias("_packs"), "emb", F.col("prc_unit").alias("_cost"))
    lines = closed.unionByName(book.join(closed.select("order_number"), "order_number", "left_anti"))
    priced = F.col("_cost") > 0
    ordered = lines.groupBy("order_number", "item").agg(
        F.sum(F.col("_packs") * F.col("emb")).alias("_units"),
        F.round(F.try_divide(F.sum(F.when(priced, F.col("_packs") * F.col("_cost"))),
                             F.sum(F.when(priced, F.col("_packs") * F.col("emb")))), 6).cast(UNIT_COST)
        .alias("order_price"))
    over = F.col("invoiced_value") - F.col("invoiced_units") * F.col("order_price")
    return invoiced.join(ordered, ["order_number", "item"], "left").select(
        "order_number", "item", "supplier", F.coalesce("_units", F.lit(0)).cast(MONEY).alias("ordered_units"),
        "invoiced_units", "order_price", "invoiced_value", F.round(over, 2).cast("decimal(18,2)").alias("overcharge"))


# What the order documents return, stated in SQL over the raw tables.

_BLOCKED = "(37923, 37931, 37958, 37966, 506958, 518018, 601942, 630306, 672980)"
_ITEMS = (f"SELECT {S.full('prod')} AS sku, dep, linha AS item_line, emb AS item_pack, cus_med AS item_cost "
          f"FROM ({S.assorted_items()})")


def _kind_sql(kind: str) -> str:
    return f"(SELECT * FROM trade_records WHERE registro = '{kind}')"


def _ends_sql(rows: str, transfer: bool, blocked: bool = True) -> str:
    """`rows` (order_number, dst, org, dep, ...) between the right parties, with store_id and order_id."""
    party = "IN ('L', 'D')" if transfer else "NOT IN ('L', 'D')"
    bar = f" AND r.org NOT IN {_BLOCKED}" if blocked and not transfer else ""
    store = f"CAST({S.vlv('r.dst', 'r.dep', 'd.natureza')} AS VARCHAR)"
    return (f"SELECT r.*, {store} AS store_id, r.order_number || '_' || {store} || '_' || r.org AS order_id "
            f"FROM ({rows}) r JOIN parties d ON d.codigo = r.dst // 10 AND d.tipofilial IN ('L', 'D') "
            f"JOIN parties o ON o.codigo = r.org // 10 AND o.tipofilial {party}{bar}")


def _open_sql(lines: str, transfer: bool) -> str:
    return _ends_sql(f"SELECT l.*, l.pedido AS order_number, l.destino AS dst, l.origem AS org, i.dep, i.item_line, "
                     f"{S.d7_date('l.dtaemi')} AS issued, {S.d7_date('l.dia_ini')} AS due "
                     f"FROM ({lines}) l JOIN ({_ITEMS}) i ON i.sku = l.cod_prod", transfer)


def _snapshot_sql(kind: str, where: str = "true") -> str:
    return f"SELECT * FROM {_kind_sql(kind)} WHERE foto = {S.d7(S.D)} AND {where}"


def _missing_in(kind: str, column: str) -> str:
    """Condition: the other source does not hold the line with a value in `column`."""
    return (f"NOT EXISTS (SELECT 1 FROM {_kind_sql(kind)} x WHERE x.{column} IS NOT NULL AND "
            + " AND ".join(f"x.{k} = t.{k}" for k in LINE_KEY) + ")")


_TERMS = f"JOIN {_kind_sql('payment_terms')} c ON c.pgt_codigo = b.cond_pagto"
_OPEN_PURCHASES = (f"SELECT b.*, CAST(floor(c.pgt_prz_medio) AS BIGINT) AS payment_days FROM ("
                   + _open_sql(_snapshot_sql("order_book", f"dtaemi >= {S.d7(S.D - dt.timedelta(days=30))}"), False)
                   + f") b JOIN parties f ON f.codigo = b.org // 10 AND f.tipofilial = 'F' {_TERMS}")

PO_OPEN_HEADERS_SQL = f"""
SELECT DISTINCT order_id, store_id, CAST(org AS VARCHAR) AS supplier_id, issued, due AS scheduled,
       CAST(due - issued AS INTEGER) AS lead_time, payment_days, 'A' AS status
FROM ({_OPEN_PURCHASES})
"""

PO_OPEN_LINES_SQL = f"""
SELECT order_id, store_id, CAST(org AS VARCHAR) AS supplier_id, CAST(cod_prod AS VARCHAR) AS item_id,
       sum((qtd_ped - qtd_ent) * emb) AS quantity, sum(qtd_ped * prc_unit) AS value,
       round(avg(prc_unit) / nullif(avg(emb), 0), 6) AS unit_cost
FROM ({_OPEN_PURCHASES}) GROUP BY ALL
"""


def _shipments_sql(lines: str, transfer: bool) -> str:
    return f"""
SELECT b.order_id, b.store_id, CAST(b.org AS VARCHAR) AS supplier_id, CAST(b.cod_prod AS VARCHAR) AS item_id,
       min(b.issued) AS shipped, sum(b.qtd_ped * b.emb) AS quantity, sum(b.qtd_ped * b.prc_unit) AS value,
       round(CAST(sum(b.qtd_ped * b.prc_unit) AS DOUBLE) / CAST(sum(b.qtd_ped * b.emb) AS DOUBLE), 2) AS unit_cost
FROM ({_open_sql(lines, transfer)}) b {_TERMS} GROUP BY 1, 2, 3, 4
"""


_NEW = f"dtaemi = {S.d7(S.D)} AND qtd_ped > 0 AND emb > 0"

PO_SHIPMENTS_SQL = _shipments_sql(
    f"SELECT * FROM ({_snapshot_sql('order_book', _NEW)}) t WHERE {_missing_in('logistics_orders', 'qtd_ped')}", False)

TRANSFER_SHIPMENTS_SQL = _shipments_sql(
    f"{_snapshot_sql('logistics_orders', _NEW)} UNION ALL SELECT * FROM ({_snapshot_sql('order_book', _NEW)}) t "
    f"WHERE {_missing_in('logistics_orders', 'qtd_ped')}", True)

_SINCE = f"dtaemi >= {S.d7(S.D - dt.timedelta(days=30))}"

TRANSFER_OPEN_DOCUMENTS_SQL = f"""
WITH b AS ({_open_sql(
    f"SELECT *, qtd_ent AS came FROM ({_snapshot_sql('order_book', _SINCE)}) UNION ALL SELECT *, 0 AS came FROM "
    f"({_snapshot_sql('logistics_orders', _SINCE)}) t WHERE {_missing_in('order_book', 'qtd_ent')}", True)}),
t AS (SELECT b.*, c.pgt_codigo IS NOT NULL AS listed FROM b LEFT {_TERMS})
SELECT order_id, CAST(cod_prod AS VARCHAR) AS item_id, CAST(org AS VARCHAR) AS from_store_id, store_id AS to_store_id,
       max(issued) AS available, max(due) AS delivery, 'IC' AS transfer_type, 'A' AS status, item_line,
       sum((qtd_ped - came) * emb) FILTER (listed) AS quantity,
       round(avg(prc_unit) FILTER (listed) / nullif(avg(emb) FILTER (listed), 0), 6) AS unit_cost
FROM t GROUP BY order_id, cod_prod, org, store_id, item_line
"""


def _closed_sql(transfer: bool) -> str:
    rows = (f"SELECT o.pedido AS order_number, {S.full('o.loja')} AS dst, {S.full('o.forn')} AS org, o.cond_pagto, "
            f"{S.d6_date('o.dtaped')} AS issued, {S.d6_date('o.dtaini')} AS due, l.qtdped, l.emb, l.custo, l.ipi, i.* "
            f"FROM {_kind_sql('closed_orders')} o JOIN {_kind_sql('closed_order_lines')} l ON l.pedido = o.pedido "
            f"AND l.qtdped > 0 JOIN ({_ITEMS}) i ON i.sku = {S.full('l.item')}")
    return _ends_sql(f"SELECT * FROM ({rows}) WHERE issued BETWEEN {S.lit_date(S.D - dt.timedelta(days=38))} "
                     f"AND {S.lit_date(S.D)}", transfer)


PO_CLOSED_DOCUMENTS_SQL = f"""
SELECT order_id, order_number, dst AS destination_id, org AS origin_id, store_id, CAST(org AS VARCHAR) AS supplier_id,
       issued, issued AS scheduled, CASE WHEN due < issued THEN 0 ELSE due - issued END AS lead_time,
       CAST(floor(c.pgt_prz_medio) AS BIGINT) AS payment_days, 'C' AS status, CAST(sku AS VARCHAR) AS item_id,
       sum(b.emb * b.qtdped) AS quantity,
       coalesce(sum(b.qtdped * CASE WHEN b.custo = 0 THEN CAST(item_pack * item_cost AS DECIMAL(18,4)) ELSE b.custo END), 0) AS value,
       round(avg(b.custo + b.ipi), 6) AS unit_cost
FROM ({_closed_sql(False)}) b {_TERMS} GROUP BY ALL
"""

TRANSFER_CLOSED_DOCUMENTS_SQL = f"""
SELECT order_id, order_number, dst AS destination_id, org AS origin_id, CAST(dst AS VARCHAR) AS from_store_id,
       store_id AS to_store_id, issued AS available, CASE WHEN due < issued THEN issued ELSE due END AS delivery,
       'IC' AS transfer_type, 'A' AS status, CAST(sku AS VARCHAR) AS item_id, item_line,
       sum(emb * qtdped) AS quantity, round(avg(custo + ipi), 6) AS unit_cost
FROM ({_closed_sql(True)}) GROUP BY ALL
"""


def _receipts_sql(transfer: bool) -> str:
    """Invoice lines of the window with their order, and whether a closed order was sent for them."""
    barred = "192, 193, 141, 521, 573, 574" if transfer else "192, 193"
    closed = TRANSFER_CLOSED_DOCUMENTS_SQL if transfer else PO_CLOSED_DOCUMENTS_SQL
    own = "" if transfer else "AND h.loj_org <> 20000"
    rows = (f"SELECT l.nro_pedido AS order_number, {S.full('h.loj_dst')} AS dst, {S.full('h.loj_org')} AS org, i.dep, i.sku, "
            f"h.nro_nota, h.dta_agenda, l.quanti_un, l.base_emb, l.prc_emb, l.prc_un FROM {_kind_sql('invoices')} h "
            f"JOIN {_kind_sql('invoice_lines')} l ON l.nro_nota = h.nro_nota AND l.nro_pedido > 0 "
            f"JOIN ({_ITEMS}) i ON i.sku = {S.full('l.item')} WHERE h.nro_pedido > 0 AND h.situacao NOT IN ('8', '9', 'E') {own} "
            f"AND h.oper IN (SELECT tbc_agenda FROM {_kind_sql('operations')} WHERE tbc_sentido = 'E' AND tbc_compra = 'S' "
            f"AND tbc_agenda NOT IN ({barred}))")
    return f"""
WITH b AS ({_ends_sql(rows, transfer, blocked=False)}), k AS ({closed}),
r AS (SELECT 'day' AS scope, b.* FROM b WHERE dta_agenda = {S.d7(S.D)}
      UNION ALL SELECT 'closed', b.* FROM b WHERE dta_agenda BETWEEN {S.d7(S.D - dt.timedelta(days=38))} AND {S.d7(S.D)}
      AND quanti_un > 0 AND (order_number, dst, org) IN (SELECT (order_number, destination_id, origin_id) FROM k))"""


_RECEIPT_COLUMNS = (f"{S.d7_date('dta_agenda')} AS received, quanti_un AS quantity, "
                    f"round(CAST(prc_emb * quanti_un AS DOUBLE) / nullif(CAST(base_emb AS DOUBLE), 0) + 1e-9, 4) AS value, "
                    f"round(prc_un, 2) AS unit_cost")

PO_RECEIPTS_SQL = f"""{_receipts_sql(False)}
SELECT scope, order_number || '_' || store_id || '_' || coalesce((SELECT min(x.origem) FROM {_kind_sql('order_book')} x
         WHERE x.pedido = r.order_number AND x.destino = r.dst), org) AS order_id, store_id,
       CAST(nro_nota AS VARCHAR) AS receipt_id, CAST(sku AS VARCHAR) AS item_id, CAST(org AS VARCHAR) AS supplier_id,
       {_RECEIPT_COLUMNS} FROM r
"""

TRANSFER_RECEIPTS_SQL = f"""{_receipts_sql(True)}
SELECT scope, order_id, store_id, CAST(nro_nota AS VARCHAR) AS receipt_id, CAST(sku AS VARCHAR) AS item_id,
       CAST(org AS VARCHAR) AS from_store_id, {_RECEIPT_COLUMNS} FROM r
"""

SUPPLIER_DELIVERY_PERFORMANCE_SQL = f"""
WITH o AS (SELECT supplier_id, order_id, sum(quantity) AS q, min(issued + CAST(lead_time AS INTEGER)) AS due
           FROM ({PO_CLOSED_DOCUMENTS_SQL}) GROUP BY 1, 2),
r AS (SELECT order_id, sum(quantity) AS q, min(received) AS first_day FROM ({PO_RECEIPTS_SQL}) WHERE scope = 'closed' GROUP BY 1)
SELECT o.supplier_id, nullif(trim(any_value(p.nome_fantasia)), '') AS supplier_name, count(*) AS orders,
       sum(o.q) AS ordered_units, coalesce(sum(r.q), 0) AS received_units,
       CAST(coalesce(sum(r.q), 0) AS DOUBLE) / nullif(CAST(sum(o.q) AS DOUBLE), 0) AS fill_rate,
       count(*) FILTER (r.first_day > o.due) AS late_orders, count(*) FILTER (r.order_id IS NULL) AS unreceived_orders
FROM o LEFT JOIN r ON r.order_id = o.order_id LEFT JOIN parties p ON {S.full('p.codigo')} = CAST(o.supplier_id AS BIGINT)
GROUP BY o.supplier_id
"""

INVOICE_ORDER_MATCH_SQL = f"""
WITH v AS (SELECT l.nro_pedido AS order_number, l.item, min(h.loj_org) AS supplier, sum(l.quanti_un) AS units,
                  round(sum(l.quanti_un * l.prc_un), 4) AS value
           FROM {_kind_sql('invoices')} h JOIN {_kind_sql('invoice_lines')} l ON l.nro_nota = h.nro_nota AND l.nro_pedido > 0
           JOIN parties p ON p.codigo = h.loj_org AND p.tipofilial NOT IN ('L', 'D') AND p.codigo <> 20000
           JOIN {_kind_sql('operations')} t ON t.tbc_agenda = h.oper AND t.tbc_sentido = 'E' AND t.tbc_compra = 'S'
            AND t.tbc_agenda NOT IN (192, 193)
           WHERE h.situacao NOT IN ('8', '9', 'E') GROUP BY 1, 2),
c AS (SELECT pedido, item, qtdped AS packs, emb, custo AS cost FROM {_kind_sql('closed_order_lines')}),
a AS (SELECT * FROM c UNION ALL SELECT pedido, cod_prod // 10, qtd_ped, emb, prc_unit FROM {_kind_sql('order_book')}
      WHERE foto = {S.d7(S.D)} AND pedido NOT IN (SELECT pedido FROM c)),
o AS (SELECT pedido, item, sum(packs * emb) AS units,
             CAST(round(CAST(sum(packs * cost) FILTER (cost > 0) AS DOUBLE)
                        / nullif(CAST(sum(packs * emb) FILTER (cost > 0) AS DOUBLE), 0), 6) AS DECIMAL(18,6)) AS price
      FROM a GROUP BY 1, 2)
SELECT v.order_number, v.item, v.supplier, coalesce(o.units, 0) AS ordered_units, v.units AS invoiced_units,
       o.price AS order_price, v.value AS invoiced_value, round(v.value - v.units * o.price, 2) AS overcharge
FROM v LEFT JOIN o ON o.pedido = v.order_number AND o.item = v.item
"""
