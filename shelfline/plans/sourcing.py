"""Where a store gets each item from: suppliers, purchase dates, components and taxes.

The record tables hold one row per item (terms, suppliers, substitutes, recipes)
or rules of a fixed size (taxes, store regimes, the order calendar, payment
terms).  Rules are joined with each other first and then broadcast; item records
are joined to positions by shuffle on the item.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.config import DEFAULT_CONFIG, Config
from shelfline.functions.codes import full_id, idiv
from shelfline.operators.assortment import (
    assortment_predicate, assortment_store, item_rollup, substitute_override,
)
from shelfline.operators.stores import at_known_location, store_exclusion, virtual_location, with_store_nature
from shelfline.plans import sql_rules as S

MONEY = "decimal(18,4)"


def _kind(records: DataFrame, kind: str) -> DataFrame:
    return records.filter(F.col("registro") == kind)


def _text_id(base: str | Column) -> Column:
    return full_id(base).cast("string")


def item_substitutes(products: DataFrame, positions: DataFrame, item_records: DataFrame, day: dt.date,
                     cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Items selected for feeds under each substitute mode, and whether the
    assortment test or the substitute rule selects them.

    `any` lets substitutes in without a test, `line` if their line is not
    excluded, `active` if only their activity is lacking.
    """
    items = products.join(item_rollup(positions), "prod", "left").withColumn("assorted", assortment_predicate(
        F.coalesce("stock", F.lit(0)), F.col("last_sale"), day, cfg))
    substitutes = _kind(item_records, "substitutes")
    out = None
    for mode in ("any", "line", "active"):
        rows = substitute_override(items, substitutes, day, mode, cfg=cfg).filter("selected").select(
            F.lit(mode).alias("mode"), "prod", "assorted", "forced")
        out = rows if out is None else out.unionByName(rows)
    return out


def item_suppliers(products: DataFrame, item_records: DataFrame, parties: DataFrame,
                   cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Suppliers of each item: its own as primary, and every other one once.

    The main supplier belongs to the item, not to the row's supplier: it is the
    parent of the parent of the item's own supplier.  Stores and warehouses
    among the alternates are left out.
    """
    parent = parties.select("codigo", "emprpriadm")
    main = parent.alias("a").join(parent.alias("b"), F.col("a.emprpriadm") == F.col("b.codigo")).select(
        F.col("a.codigo").alias("forn"), F.col("b.emprpriadm").alias("main_supplier"))
    own = products.select("prod", "forn").join(F.broadcast(main), "forn")
    outside = parties.filter(~F.col("tipofilial").isin(list(cfg.location_types))).select(F.col("codigo").alias("supplier"))
    others = _kind(item_records, "item_suppliers").select("prod", F.col("forn").alias("supplier")).distinct().join(
        F.broadcast(outside), "supplier", "left_semi")
    alternates = own.join(others, "prod").filter(F.col("supplier") != F.col("forn"))
    return own.select("prod", F.col("forn").alias("supplier"), "main_supplier", F.lit("Y").alias("primary")).unionByName(
        alternates.select("prod", "supplier", "main_supplier", F.lit("N").alias("primary")))


def sourcing_feed(products: DataFrame, positions: DataFrame, parties: DataFrame, item_records: DataFrame,
                  trade: DataFrame, day: dt.date, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """One row per published item, store and supplier, with packs, lead times and terms.

    Items that substitute for another stay though they are inactive.  Hubs order
    in supplier packs, stores in transfer packs; a location never has itself as
    source warehouse.  Of several substitutes the least is named.
    """
    substitutes = _kind(item_records, "substitutes")
    rows = positions.distinct().join(
        products.select("prod", "tp", "linha", "marcaprop", "sailin", "cod_saz", "dep", "sa", "emb", "embtrf", "deposito"),
        "prod")
    rows = store_exclusion(rows, "filial", cfg.excluded_stores, True, True, cfg).withColumn(
        "assorted", assortment_predicate(F.col("estqqtd"), F.col("dt_ult_fat"), day, cfg))
    rows = substitute_override(rows, substitutes, day, "active", cfg=cfg).filter(
        F.col("selected") & ~F.col("filial").isin(list(cfg.unsourced_stores)))
    rows = with_store_nature(at_known_location(rows, parties, "filial", cfg), parties, "filial")

    terms = _kind(trade, "payment_terms").select(F.col("pgt_codigo").alias("condpgto"), "pgt_prz_medio")
    item_terms = _kind(item_records, "item_terms").select("prod", "condpgto", "fv", "pe").join(
        F.broadcast(terms), "condpgto", "left")
    stand_in = substitutes.filter(F.col("abs_tipo") == "S").groupBy(F.col("abs_codigo").alias("prod")).agg(
        F.min("abs_codsim").alias("stand_in"))
    items = item_suppliers(products, item_records, parties, cfg).join(item_terms, "prod", "left").join(
        stand_in, "prod", "left")
    rows = rows.join(items, "prod").filter(
        (F.col("primary") == "Y") | ~F.col("filial").isin(list(cfg.pickup_stores)))

    hub = (F.col("sa") == 1) & F.col("filial").isin(list(cfg.hub_locations))
    pack = F.when(hub, F.col("emb")).otherwise(F.col("embtrf")).cast(MONEY)
    warehouse = F.when(F.col("deposito") > 0, full_id("deposito"))
    return rows.select(
        _text_id("prod").alias("item_id"),
        virtual_location("filial", "dep", "vlv", F.col("_natureza"), cfg=cfg).cast("string").alias("location_id"),
        _text_id("supplier").alias("supplier_id"), F.col("primary").alias("primary_supplier"),
        _text_id("main_supplier").alias("main_supplier_id"),
        F.when(hub, "D").when(F.col("sa") == 1, "W").when(F.col("sa") == 11, "L").otherwise("D").alias("stock_category"),
        F.when(F.col("sa").isin(list(cfg.direct_supply_modes)), "Y").otherwise("N").alias("direct_delivery"),
        pack.alias("pack_quantity"),
        F.when(warehouse != F.col("filial"), warehouse).cast("string").alias("source_warehouse_id"),
        F.lit(cfg.warehouse_lead_time).alias("warehouse_lead_time"), F.col("pe").alias("supplier_lead_time"),
        F.concat(F.lit("FREQ=DAILY; INTERVAL="), F.col("fv").cast("string"), F.lit(";")).alias("receiving_cycle"),
        F.floor(F.coalesce("pgt_prz_medio", F.lit(cfg.default_payment_days))).alias("payment_days"),
        F.when(F.col("bloqueio") > 0, "Y").otherwise("N").alias("blocked"),
        F.col("ep").alias("standard_stock"), _text_id("stand_in").alias("substitute_id"),
    ).distinct()


def review_calendar(products: DataFrame, positions: DataFrame, parties: DataFrame, item_records: DataFrame,
                    calendar: DataFrame, day: dt.date, published: DataFrame, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Purchase dates after `day` per published item and location.

    An item's order weekday and frequency select its dates in the calendar.
    Cross-dock and direct items have them everywhere, warehouse items at the
    warehouses only.  Items and locations are made distinct before the dates are
    joined, so the expansion is the last step.
    """
    rows = assortment_store(products, positions, day, cfg, ("type", "line", "active"), ("dep", "sa"))
    warehouse = F.col("filial").between(cfg.reviewed_warehouse_low, cfg.reviewed_warehouse_high)
    rows = rows.filter(F.col("sa").isin(list(cfg.reviewed_supply_modes))
                       | ((F.col("sa") == cfg.warehouse_supply_mode) & warehouse))
    rows = store_exclusion(rows, "filial", cfg.excluded_stores, True, True, cfg)
    rows = with_store_nature(at_known_location(rows, parties, "filial", cfg), parties, "filial")
    rows = rows.join(published.select("prod"), "prod", "left_semi").select(
        "prod", virtual_location("filial", "dep", "vlv", F.col("_natureza"), cfg=cfg).alias("location")).distinct()
    dates = _kind(calendar, "order_calendar").filter(F.col("data_compra") > F.lit(day)).select(
        F.col("dia_pedido").alias("dv"), F.col("freq_pedidos").alias("fv"), F.col("data_compra").alias("order_date")
    ).distinct()
    rhythm = _kind(item_records, "item_terms").select("prod", "dv", "fv")
    return rows.join(rhythm, "prod").join(F.broadcast(dates), ["dv", "fv"]).select(
        _text_id("prod").alias("item_id"), F.col("location").cast("string").alias("location_id"), "order_date")


def item_components_feed(item_records: DataFrame, published: DataFrame) -> DataFrame:
    """Recipe edges whose item and component are both published, with their ratio."""
    ids = published.select(full_id("prod").alias("_id"))
    edges = _kind(item_records, "recipes").select("rece_produto", "rece_componente", "rece_fator")
    return edges.join(ids, F.col("rece_produto") == F.col("_id"), "left_semi").join(
        ids, F.col("rece_componente") == F.col("_id"), "left_semi"
    ).select(F.col("rece_produto").cast("string").alias("item_id"), F.col("rece_componente").cast("string").alias("component_id"),
             F.round("rece_fator", 6).cast("decimal(18,6)").alias("ratio"))


def item_store_tax_feed(products: DataFrame, positions: DataFrame, parties: DataFrame, item_records: DataFrame,
                        store_records: DataFrame, day: dt.date, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Combined tax rate in percent per assorted item and store, valid from `day`.

    The federal part depends on the item's category; the state part is the
    current rule for sales within the store's state, its regime and the item's
    fiscal class, less the rule's reduction.  Stores, regimes and rules have a
    fixed size, so they are matched with each other first and then broadcast.
    """
    rules = _kind(item_records, "tax_rules").filter(
        (F.col("tfi_origem") == F.col("tfi_destino")) & (F.col("tfi_inicio") == 0)
        & (F.col("tfi_tabela") == cfg.tax_table) & (F.col("tfi_cfop") == cfg.tax_operation)
    ).select(F.col("tfi_origem").alias("uf"), F.col("tfi_regime").alias("loj_regime"), F.col("tfi_figura").alias("figura"),
             (F.col("tfi_aliq") - F.col("tfi_aliq") * F.col("tfi_reducao") / 100).alias("_state"))
    regimes = _kind(store_records, "store_regimes").select(F.col("loj_codigo").alias("codigo"), "loj_regime")
    stores = parties.select("codigo", "uf").join(F.broadcast(regimes), "codigo").join(
        F.broadcast(rules), ["uf", "loj_regime"]).select(F.col("codigo").alias("_store"), "figura", "_state").distinct()
    terms = _kind(item_records, "item_terms").select("prod", "categoria", "figura", "pis_alq", "cof_alq")
    rows = assortment_store(products, positions, day, cfg, item_columns=("dep",))
    rows = store_exclusion(rows, "filial", cfg.excluded_stores, True, False, cfg)
    rows = rows.join(terms, "prod").withColumn("_base", idiv(F.col("filial"), 10)).join(
        F.broadcast(stores.withColumnRenamed("figura", "_class")),
        (F.col("_base") == F.col("_store")) & (F.col("figura") == F.col("_class")))
    federal = F.when(F.col("categoria") == 0, F.lit(cfg.base_federal_rate).cast(MONEY)).when(
        F.col("categoria").isin(list(cfg.itemised_tax_categories)), F.col("pis_alq") + F.col("cof_alq")).otherwise(F.lit(0))
    return rows.select(
        _text_id("prod").alias("item_id"),
        virtual_location("filial", "dep", "v84", cfg=cfg).cast("string").alias("location_id"),
        F.lit(day).alias("effective_date"), F.round(federal + F.col("_state"), 4).cast(MONEY).alias("tax_rate"),
    ).distinct()


# What the sourcing jobs return, stated in SQL over the raw tables.

def _sql(kind: str, table: str = "item_records") -> str:
    return f"(SELECT * FROM {table} WHERE registro = '{kind}')"


_SUBSTITUTES = f"(SELECT abs_codsim FROM {_sql('substitutes')} WHERE abs_tipo = 'S')"
_LINE = "coalesce(i.linha NOT IN ('82', '94'), false)"

SUBSTITUTE_OVERRIDE_SQL = f"""
WITH a AS (SELECT i.*, i.prod IN (SELECT prod FROM ({S.assorted_items()})) AS assorted,
                  i.prod IN {_SUBSTITUTES} AS sub FROM products i),
m AS (SELECT 'any' AS mode, prod, assorted, sub AS forced FROM a i
      UNION ALL SELECT 'line', prod, assorted, sub AND {_LINE} FROM a i
      UNION ALL SELECT 'active', prod, assorted, sub AND {S.item_tests('i')} FROM a i)
SELECT * FROM m WHERE assorted OR forced
"""

SOURCING_FEED_SQL = f"""
WITH e AS (SELECT DISTINCT p.*, i.dep, i.sa, i.emb, i.embtrf, i.deposito, i.forn, n.natureza
  FROM positions p JOIN products i ON i.prod = p.prod JOIN parties n ON n.codigo = p.filial // 10 AND n.tipofilial IN ('L', 'D')
  WHERE {S.item_tests('i')} AND ({S.active_test('p.estqqtd', 'p.dt_ult_fat', S.D)} OR i.prod IN {_SUBSTITUTES})
    AND p.filial NOT BETWEEN 4000 AND 4999 AND p.filial NOT BETWEEN 6000 AND 6999 AND p.filial <> 868),
s AS (SELECT prod, forn AS supplier, 'Y' AS prim FROM products
      UNION SELECT a.prod, a.forn, 'N' FROM {_sql('item_suppliers')} a JOIN products i ON i.prod = a.prod AND i.forn <> a.forn
      JOIN parties q ON q.codigo = a.forn AND q.tipofilial NOT IN ('L', 'D'))
SELECT DISTINCT CAST({S.full('e.prod')} AS VARCHAR) AS item_id, CAST({S.vlv('e.filial', 'e.dep', 'e.natureza')} AS VARCHAR) AS location_id,
       CAST({S.full('s.supplier')} AS VARCHAR) AS supplier_id, s.prim AS primary_supplier,
       CAST({S.full('fp.emprpriadm')} AS VARCHAR) AS main_supplier_id,
       CASE WHEN e.sa = 1 AND e.filial NOT IN (3000, 9016, 9067, 9164, 9229, 9237, 9539) THEN 'W' WHEN e.sa = 11 THEN 'L' ELSE 'D' END AS stock_category,
       CASE WHEN e.sa IN (10, 20) THEN 'Y' ELSE 'N' END AS direct_delivery,
       CASE WHEN e.sa = 1 AND e.filial IN (3000, 9016, 9067, 9164, 9229, 9237, 9539) THEN e.emb ELSE e.embtrf END AS pack_quantity,
       CASE WHEN e.deposito > 0 AND {S.full('e.deposito')} <> e.filial THEN CAST({S.full('e.deposito')} AS VARCHAR) END AS source_warehouse_id,
       8 AS warehouse_lead_time, t.pe AS supplier_lead_time, 'FREQ=DAILY; INTERVAL=' || t.fv || ';' AS receiving_cycle,
       CAST(floor(coalesce(c.pgt_prz_medio, 30)) AS BIGINT) AS payment_days, CASE WHEN e.bloqueio > 0 THEN 'Y' ELSE 'N' END AS blocked,
       e.ep AS standard_stock, (SELECT CASE WHEN min(b.abs_codsim) IS NOT NULL THEN CAST({S.full('min(b.abs_codsim)')} AS VARCHAR) END
         FROM {_sql('substitutes')} b WHERE b.abs_codigo = e.prod AND b.abs_tipo = 'S') AS substitute_id
FROM e JOIN s ON s.prod = e.prod AND (s.prim = 'Y' OR e.filial NOT IN (868, 876, 884, 892, 906, 914, 922))
JOIN parties fo ON fo.codigo = e.forn JOIN parties fp ON fp.codigo = fo.emprpriadm
LEFT JOIN {_sql('item_terms')} t ON t.prod = e.prod LEFT JOIN {_sql('payment_terms', 'trade_records')} c ON c.pgt_codigo = t.condpgto
"""

REVIEW_CALENDAR_SQL = f"""
SELECT DISTINCT CAST({S.full('p.prod')} AS VARCHAR) AS item_id, CAST({S.vlv('p.filial', 'i.dep', 'n.natureza')} AS VARCHAR) AS location_id,
       c.data_compra AS order_date
FROM positions p JOIN products i ON i.prod = p.prod JOIN parties n ON n.codigo = p.filial // 10 AND n.tipofilial IN ('L', 'D')
JOIN {_sql('item_terms')} t ON t.prod = p.prod
JOIN {_sql('order_calendar', 'market_records')} c ON c.dia_pedido = t.dv AND c.freq_pedidos = t.fv AND c.data_compra > {S.lit_date(S.D)}
WHERE i.tp IN (1, 3, 6) AND {_LINE} AND {S.active_test('p.estqqtd', 'p.dt_ult_fat', S.D)}
  AND (i.sa IN (10, 11) OR i.sa = 1 AND p.filial BETWEEN 9000 AND 9999)
  AND p.filial NOT BETWEEN 4000 AND 4999 AND p.filial NOT BETWEEN 6000 AND 6999
  AND p.prod IN (SELECT prod FROM ({S.assorted_items()}))
"""

ITEM_COMPONENTS_FEED_SQL = f"""
WITH k AS (SELECT {S.full('prod')} AS id FROM ({S.assorted_items()}))
SELECT CAST(rece_produto AS VARCHAR) AS item_id, CAST(rece_componente AS VARCHAR) AS component_id, round(rece_fator, 6) AS ratio
FROM {_sql('recipes')} WHERE rece_produto IN (SELECT id FROM k) AND rece_componente IN (SELECT id FROM k)
"""

ITEM_STORE_TAX_FEED_SQL = f"""
SELECT DISTINCT CAST({S.full('a.prod')} AS VARCHAR) AS item_id, CAST({S.v84('a.filial', 'a.dep')} AS VARCHAR) AS location_id,
       {S.lit_date(S.D)} AS effective_date,
       round(CASE WHEN t.categoria = 0 THEN 9.25 WHEN t.categoria IN (5, 7, 8) THEN t.pis_alq + t.cof_alq ELSE 0 END
             + r.tfi_aliq * (1 - r.tfi_reducao / 100), 4) AS tax_rate
FROM ({S.assorted_positions()}) a JOIN {_sql('item_terms')} t ON t.prod = a.prod JOIN parties n ON n.codigo = a.filial // 10
JOIN {_sql('store_regimes', 'store_records')} g ON g.loj_codigo = n.codigo
JOIN {_sql('tax_rules')} r ON r.tfi_origem = n.uf AND r.tfi_destino = n.uf AND r.tfi_regime = g.loj_regime AND r.tfi_figura = t.figura
  AND r.tfi_inicio = 0 AND r.tfi_tabela = 'T' AND r.tfi_cfop = 5102
WHERE a.filial NOT BETWEEN 6000 AND 6999
"""
