"""Master-data feeds: locations, suppliers, regions, brands, items, barcodes,
item-store listings, the merchandise tree and item costs.

The party table (stores, warehouses, suppliers) has a fixed size for a
retailer, so joins against it are broadcast; the item master and positions
grow with the business and are left to the planner (sort-merge at scale,
with AQE free to switch to broadcast when a filtered side turns out small).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.config import DEFAULT_CONFIG, Config
from shelfline.functions.codes import full_id, idiv
from shelfline.functions.dates import d6_to_date
from shelfline.functions.text import trim_blank
from shelfline.operators.asof import price_in_force_on
from shelfline.operators.assortment import ALL_TESTS, assortment_chain, assortment_store
from shelfline.plans import sql_rules as S
from shelfline.operators.stores import (
    at_known_location, store_exclusion, virtual_location, with_store_nature,
)

MONEY = "decimal(18,4)"


def locations_feed(parties: DataFrame, excluded: tuple[int, ...] | None = None,
                   cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Every store and warehouse: id with its stored digit, name, opening, type, top region."""
    excluded = cfg.excluded_stores if excluded is None else excluded
    rows = parties.filter(F.col("tipofilial").isin(list(cfg.location_types)))
    if excluded:
        rows = rows.filter(~F.col("codigo").isin(list(excluded)))
    return rows.select(
        (F.col("codigo") * 10 + F.col("digito")).cast("string").alias("location_id"),
        trim_blank(F.col("nome_fantasia"), 60).alias("name"),
        F.col("dtinivenda").alias("opened"),
        F.when(F.col("tipofilial") == "L", F.lit("S")).otherwise(F.lit("W")).alias("location_type"),
        F.when(F.col("regiao").between(cfg.top_region_low, cfg.top_region_high),
               F.col("regiao").cast("string")).alias("region_id"),
    )


def suppliers_feed(parties: DataFrame, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Every party that is neither a store nor a warehouse, with its trimmed name."""
    rows = parties.filter(~F.col("tipofilial").isin(list(cfg.location_types)))
    return rows.select(
        (F.col("codigo") * 10 + F.col("digito")).cast("string").alias("supplier_id"),
        trim_blank(F.col("nome_fantasia")).alias("name"),
    )


def regions_feed(parties: DataFrame, regions: DataFrame | None = None,
                 excluded: tuple[int, ...] | None = None, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Top-level regions holding at least one surviving store, with a description.

    `regions` (`reg_regiao`, `reg_descricao`) supplies descriptions when the
    ERP region table is available; without it the description is null.
    """
    stores = locations_feed(parties, excluded, cfg).filter(F.col("region_id").isNotNull())
    ids = stores.select(F.col("region_id").cast("long").alias("region")).distinct()
    if regions is not None:
        desc = regions.select(F.col("reg_regiao").alias("region"),
                              trim_blank(F.col("reg_descricao"), 64).alias("description"))
        ids = ids.join(desc, "region", "left")
    else:
        ids = ids.withColumn("description", F.lit(None).cast("string"))
    return ids.select(F.col("region").cast("string").alias("region_id"), "description")


def brands_feed(products: DataFrame, positions: DataFrame, day: dt.date | None = None,
                cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Brands of assorted items; own label when the greatest own-brand marker is 'M'."""
    day = day or cfg.business_day
    items = assortment_chain(products, positions, day, cfg, keep_item_columns=True)
    brand = F.trim(F.col("marca"))
    rows = items.filter(brand != "").select(brand.alias("brand"), "marcaprop")
    return rows.groupBy("brand").agg(
        F.when(F.max("marcaprop") == "M", F.lit("Y")).otherwise(F.lit("N")).alias("own_label")
    )


def hierarchy_path(levels: list[Column]) -> Column:
    """'1.' then each level as three digits joined by dots, cut after the last non-zero level."""
    parts = [F.format_string("%03d", lv) for lv in levels]
    expr = F.lit("1")
    for k in range(len(levels), 0, -1):
        nonzero_at_k = levels[k - 1] != 0
        deeper_zero = F.lit(True)
        for j in range(k, len(levels)):
            deeper_zero = deeper_zero & (levels[j] == 0)
        expr = F.when(nonzero_at_k & deeper_zero, F.concat_ws(".", F.lit("1"), *parts[:k])).otherwise(expr)
    return expr


def item_feed(products: DataFrame, positions: DataFrame, day: dt.date | None = None,
              cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Item master of assorted items; its ids are the published items."""
    day = day or cfg.business_day
    items = assortment_chain(products, positions, day, cfg, keep_item_columns=True)
    return items.select(
        full_id(F.col("prod")).cast("string").alias("item_id"),
        hierarchy_path([F.col("dep"), F.col("sec"), F.col("grp"), F.col("sgrp")]).alias("path"),
        F.substring(F.trim(F.substr("dprod", F.lit(10))), 1, 120).alias("description"),
        trim_blank(F.col("marca")).alias("brand"),
        F.col("forn").cast("string").alias("supplier_id"),
        F.col("cod_saz").cast("string").alias("season"),
        F.when(F.col("perec") == "S", F.lit("Y")).otherwise(F.lit("N")).alias("perishable"),
        F.col("compr").cast("long").alias("buyer"),
        d6_to_date(F.col("sailin")).alias("delisted"),
    )


def published_items(products: DataFrame, positions: DataFrame, day: dt.date,
                    cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Base code and department of the published items (the item feed's key set)."""
    return assortment_chain(products, positions, day, cfg, keep_item_columns=True).select("prod", "dep")


def item_barcodes_feed(products: DataFrame, positions: DataFrame, day: dt.date | None = None,
                       cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Barcode of every assorted item that has one."""
    day = day or cfg.business_day
    items = assortment_chain(products, positions, day, cfg, keep_item_columns=True)
    return items.filter(F.col("ean").isNotNull()).select(
        F.col("ean").cast("string").alias("barcode"),
        full_id(F.col("prod")).cast("string").alias("item_id"),
    )


def item_store_feed(positions: DataFrame, products: DataFrame, parties: DataFrame,
                    prices: DataFrame, day: dt.date | None = None,
                    cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Item-store listings with open-to-buy, ceiling price and listing flags."""
    day = day or cfg.business_day
    pos = assortment_store(products, positions, day, cfg, item_columns=("dep", "tp", "sailin"))
    pos = store_exclusion(pos, "filial", cfg.excluded_stores, True, True, cfg)
    pos = at_known_location(pos, parties, "filial", cfg)
    pos = with_store_nature(pos, parties, "filial")
    ceiling = price_in_force_on(prices, day, "M", store=1).select(
        F.col("pre_cod_item").alias("_ci"), F.col("value").alias("_ceiling")
    )
    pos = pos.join(ceiling, F.col("prod") == F.col("_ci"), "left")
    rows = pos.select(
        virtual_location("filial", "dep", "vlv", F.col("_natureza"), cfg=cfg).cast("string")
        .alias("location_id"),
        full_id(F.col("prod")).cast("string").alias("item_id"),
        F.when(F.col("bloqueio").isin(3, 4), F.lit("N")).otherwise(F.lit("Y")).alias("open_to_buy"),
        F.coalesce(F.col("_ceiling"), F.lit(0)).cast(MONEY).alias("ceiling_price"),
        F.when(F.col("sailin") != 0, F.lit("Y")).otherwise(F.lit("N")).alias("delisted"),
        F.when(F.col("tp") == 3, F.lit("Y")).otherwise(F.lit("N")).alias("markdown"),
    )
    # Two positions can publish at one location (a store's moved pharmacy
    # items and the virtual store itself); the key keeps one row, blocked
    # ('N') winning over open.
    return rows.groupBy("location_id", "item_id").agg(
        F.min("open_to_buy").alias("open_to_buy"), F.max("ceiling_price").alias("ceiling_price"),
        F.max("delisted").alias("delisted"), F.max("markdown").alias("markdown"),
    )


def merch_hierarchy_feed(products: DataFrame, positions: DataFrame, day: dt.date | None = None,
                         tree: DataFrame | None = None, with_level_6: bool = False,
                         cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Merchandise tree nodes, levels 1-5 (6 opt-in), under sections holding assorted items.

    Nodes come from the level codes of the assorted items, so only live
    sections appear.  `tree` (`departamento`, `secao`, `grupo`, `subgrupo`,
    and their description columns) supplies names when available; a level's
    name is the greatest description of its rows from the fifth character.
    """
    day = day or cfg.business_day
    items = assortment_chain(products, positions, day, cfg, keep_item_columns=True).select(
        "dep", "sec", "grp", "sgrp"
    ).distinct()

    def fmt(c: str) -> Column:
        return F.format_string("%03d", F.col(c))

    specs = [
        (2, ["dep"], ["dep"]),
        (3, ["dep", "sec"], ["dep", "sec"]),
        (4, ["dep", "sec", "grp"], ["dep", "sec", "grp"]),
        (5, ["dep", "sec", "grp", "sgrp"], ["dep", "sec", "grp", "sgrp"]),
    ]
    spark = products.sparkSession
    root = spark.range(1).select(
        F.lit(1).alias("level"), F.lit("1").alias("node_id"),
        F.lit(None).cast("string").alias("parent_id"), F.lit(None).cast("string").alias("name"),
    )
    names = {}
    if tree is not None:
        names = {
            2: ("ddepartamento", ["departamento"]), 3: ("dsecao", ["departamento", "secao"]),
            4: ("dgrupo", ["departamento", "secao", "grupo"]),
            5: ("dsubgrupo", ["departamento", "secao", "grupo", "subgrupo"]),
        }
    out = root
    for level, cols, _ in specs:
        nodes = items.filter(F.col(cols[-1]) > 0).select(*cols).distinct()
        node_id = F.concat_ws(".", F.lit("1"), *[fmt(c) for c in cols])
        parent = F.concat_ws(".", F.lit("1"), *[fmt(c) for c in cols[:-1]])
        nodes = nodes.select(
            F.lit(level).alias("level"), node_id.alias("node_id"), parent.alias("parent_id"), *cols
        )
        if level in names:
            desc_col, tree_cols = names[level]
            named = tree.groupBy(*[F.col(t).alias(c) for t, c in zip(tree_cols, cols)]).agg(
                trim_blank(F.substring(F.max(desc_col), 5, 120)).alias("name")
            )
            nodes = nodes.join(named, cols, "left")
        else:
            nodes = nodes.withColumn("name", F.lit(None).cast("string"))
        out = out.unionByName(nodes.select("level", "node_id", "parent_id", "name"))
    if with_level_6:
        leaves = out.filter((F.col("level") == 5)).select(
            F.lit(6).alias("level"), F.concat(F.col("node_id"), F.lit(".000")).alias("node_id"),
            F.col("node_id").alias("parent_id"), F.lit(" ").alias("name"),
        )
        out = out.unionByName(leaves)
    return out


def cost_prices(positions: DataFrame, products: DataFrame, parties: DataFrame,
                day: dt.date | None = None, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Average cost per published store and item, as unit, net and average cost.

    Positions at known stores passing the store assortment test, without
    virtual or partner stores; pharmacy items move under both guards.  The
    position's average cost is rounded to 4 places.  (A delta run keeps only
    costs dated on the run day and needs the ERP cost table's cost date.)
    """
    day = day or cfg.business_day
    pos = assortment_store(products, positions, day, cfg, item_columns=("dep", "forn"))
    pos = store_exclusion(pos, "filial", cfg.excluded_stores, True, True, cfg)
    pos = at_known_location(pos, parties, "filial", cfg)
    pos = with_store_nature(pos, parties, "filial")
    cost = F.round(F.col("cm"), 4).cast(MONEY)
    return pos.filter(F.col("cm").isNotNull()).select(
        virtual_location("filial", "dep", "both", F.col("_natureza"), cfg=cfg).cast("string")
        .alias("location_id"),
        full_id(F.col("prod")).cast("string").alias("item_id"),
        F.col("forn").cast("string").alias("supplier_id"),
        cost.alias("unit_cost"), cost.alias("net_cost"), cost.alias("average_cost"),
    )


def price_relations_feed(positions: DataFrame, products: DataFrame, parties: DataFrame,
                         day: dt.date | None = None, links: DataFrame | None = None,
                         cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Parent-child price links per known store.

    Pharmacy items tied to a price-family parent other than themselves give
    a link of type 'A' with factor 100, at each store where the child passes
    the type and activity tests.  Configured links (`links`: child and parent
    full ids, factor, price-point flag) are added where both ends pass type,
    line and activity at that store; type 'B' for pharmacy, else 'A'.
    """
    day = day or cfg.business_day
    tests_child = ("type", "active")
    child = assortment_store(products, positions, day, cfg, tests=tests_child,
                             item_columns=("dep", "pai"))
    child = store_exclusion(child, "filial", cfg.excluded_stores, True, False, cfg)
    child = at_known_location(child, parties, "filial", cfg)
    family = child.filter(
        (F.col("dep") == cfg.pharmacy_department) & F.col("pai").isNotNull()
        & (F.col("pai") != full_id(F.col("prod")))
    ).select(
        virtual_location("filial", "dep", "v84", cfg=cfg).cast("string").alias("location_id"),
        full_id(F.col("prod")).cast("string").alias("item_id"),
        F.col("pai").cast("string").alias("parent_item_id"),
        F.lit("A").alias("relation_type"),
        F.lit(100).cast(MONEY).alias("factor"),
        F.lit("Y").alias("price_point"),
    )
    if links is None:
        return family
    both = assortment_store(products, positions, day, cfg, tests=("type", "line", "active"),
                            item_columns=("dep",))
    both = store_exclusion(both, "filial", cfg.excluded_stores, True, False, cfg)
    both = at_known_location(both, parties, "filial", cfg)
    kids = both.select(F.col("prod").alias("_c"), F.col("filial").alias("_f"), F.col("dep").alias("_d"))
    pars = both.select(F.col("prod").alias("_p"), F.col("filial").alias("_f"))
    cfg_links = links.select(
        idiv(F.col("cod_prod_rms"), 10).alias("_c"), idiv(F.col("cod_propor"), 10).alias("_p"),
        F.col("perc_propor").alias("_factor"), F.col("use_price_point_sku").alias("_pp"),
    )
    linked = cfg_links.join(kids, "_c").join(pars, ["_p", "_f"])
    configured = linked.select(
        virtual_location(F.col("_f"), F.col("_d"), "v84", cfg=cfg).cast("string").alias("location_id"),
        full_id(F.col("_c")).cast("string").alias("item_id"),
        full_id(F.col("_p")).cast("string").alias("parent_item_id"),
        F.when(F.col("_d") == cfg.pharmacy_department, F.lit("B")).otherwise(F.lit("A"))
        .alias("relation_type"),
        F.col("_factor").cast(MONEY).alias("factor"),
        F.coalesce(F.col("_pp"), F.lit("Y")).alias("price_point"),
    )
    return configured.unionByName(family)


def seasons_feed(market: DataFrame) -> DataFrame:
    """One row per season code: the independent maxima of description, start and end."""
    return market.filter(F.col("registro") == "seasons").groupBy("cod_saz").agg(
        F.max(trim_blank("descr_saz", 120)).alias("description"),
        F.max("dt_ini_saz").alias("start_date"),
        F.max("dt_fim_saz").alias("end_date"),
    ).select(F.col("cod_saz").cast("string").alias("season_id"), "description", "start_date", "end_date")


# What the master-data feeds return, stated in SQL over the raw tables.

LOCATIONS_FEED_SQL = """
SELECT CAST(codigo * 10 + digito AS VARCHAR) AS location_id,
       nullif(substr(trim(nome_fantasia), 1, 60), '') AS name, dtinivenda AS opened,
       CASE WHEN tipofilial = 'L' THEN 'S' ELSE 'W' END AS location_type,
       CASE WHEN regiao BETWEEN 1 AND 8 THEN CAST(regiao AS VARCHAR) END AS region_id
FROM parties WHERE tipofilial IN ('L', 'D')
"""

SUPPLIERS_FEED_SQL = """
SELECT CAST(codigo * 10 + digito AS VARCHAR) AS supplier_id, nullif(trim(nome_fantasia), '') AS name
FROM parties WHERE tipofilial NOT IN ('L', 'D')
"""

SEASONS_FEED_SQL = """
SELECT CAST(cod_saz AS VARCHAR) AS season_id, max(nullif(substr(trim(descr_saz), 1, 120), '')) AS description,
       max(dt_ini_saz) AS start_date, max(dt_fim_saz) AS end_date
FROM market_records WHERE registro = 'seasons' GROUP BY cod_saz
"""

BRANDS_FEED_SQL = f"""
SELECT trim(marca) AS brand, CASE WHEN max(marcaprop) = 'M' THEN 'Y' ELSE 'N' END AS own_label
FROM ({S.assorted_items()}) WHERE trim(marca) <> '' GROUP BY trim(marca)
"""

ITEM_FEED_SQL = f"""
SELECT CAST({S.full('prod')} AS VARCHAR) AS item_id,
       CASE WHEN sgrp <> 0 THEN '1.' || lpad(CAST(dep AS VARCHAR), 3, '0') || '.' || lpad(CAST(sec AS VARCHAR), 3, '0')
                 || '.' || lpad(CAST(grp AS VARCHAR), 3, '0') || '.' || lpad(CAST(sgrp AS VARCHAR), 3, '0')
            WHEN grp <> 0 THEN '1.' || lpad(CAST(dep AS VARCHAR), 3, '0') || '.' || lpad(CAST(sec AS VARCHAR), 3, '0')
                 || '.' || lpad(CAST(grp AS VARCHAR), 3, '0')
            WHEN sec <> 0 THEN '1.' || lpad(CAST(dep AS VARCHAR), 3, '0') || '.' || lpad(CAST(sec AS VARCHAR), 3, '0')
            WHEN dep <> 0 THEN '1.' || lpad(CAST(dep AS VARCHAR), 3, '0')
            ELSE '1' END AS path,
       substr(trim(substr(dprod, 10)), 1, 120) AS description,
       nullif(trim(marca), '') AS brand, CAST(forn AS VARCHAR) AS supplier_id,
       CAST(cod_saz AS VARCHAR) AS season, CASE WHEN perec = 'S' THEN 'Y' ELSE 'N' END AS perishable,
       CAST(compr AS BIGINT) AS buyer, {S.d6_date('sailin')} AS delisted
FROM ({S.assorted_items()})
"""

ITEM_BARCODES_FEED_SQL = f"""
SELECT CAST(ean AS VARCHAR) AS barcode, CAST({S.full('prod')} AS VARCHAR) AS item_id
FROM ({S.assorted_items()}) WHERE ean IS NOT NULL
"""

ITEM_STORE_FEED_SQL = f"""
WITH c AS ({S.price_winner('M', S.D, store_filter='pre_loja = 1')}),
rows AS (
  SELECT CAST({S.vlv('a.filial', 'a.dep', 'n.natureza')} AS VARCHAR) AS location_id,
         CAST({S.full('a.prod')} AS VARCHAR) AS item_id,
         CASE WHEN a.bloqueio IN (3, 4) THEN 'N' ELSE 'Y' END AS open_to_buy,
         CAST(coalesce(c.value, 0) AS DECIMAL(18,4)) AS ceiling_price,
         CASE WHEN a.sailin <> 0 THEN 'Y' ELSE 'N' END AS delisted,
         CASE WHEN a.tp = 3 THEN 'Y' ELSE 'N' END AS markdown
  FROM ({S.assorted_positions()}) a
  JOIN parties n ON n.codigo = a.filial // 10 AND n.tipofilial IN ('L', 'D')
  LEFT JOIN c ON c.pre_cod_item = a.prod
  WHERE a.filial NOT BETWEEN 4000 AND 4999 AND a.filial NOT BETWEEN 6000 AND 6999)
SELECT location_id, item_id, min(open_to_buy) AS open_to_buy, max(ceiling_price) AS ceiling_price,
       max(delisted) AS delisted, max(markdown) AS markdown
FROM rows GROUP BY location_id, item_id
"""
