"""Table jobs exposing the shared rules on the retailer's own tables.

These are the building blocks other feeds use, each runnable on its own so
a data team can inspect what a rule keeps, moves or flags.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.config import DEFAULT_CONFIG, Config
from shelfline.functions.codes import check_digit, full_id, idiv, parse_id
from shelfline.functions.dates import d6_is_bad, d6_to_date, d7_to_date
from shelfline.operators.asof import offer_in_force, price_in_force_on
from shelfline.operators.assortment import assortment_chain, assortment_store
from shelfline.operators.stores import physical_store, store_exclusion, virtual_location
from shelfline.plans import sql_rules as S

MONEY = "decimal(18,4)"


def normalize_keys(parties: DataFrame, products: DataFrame,
                   cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Base code, recomputed check digit, full id and digit check of every party and item row."""
    def keyed(df: DataFrame, source: str, base: str) -> DataFrame:
        cd = check_digit(F.col(base), cfg.check_digit_first_weight, cfg.check_digit_max_digits)
        return df.select(
            F.lit(source).alias("source"),
            F.col(base).cast("long").alias("base"),
            F.col("digito").cast("int").alias("stored_digit"),
            cd.alias("check_digit"),
            (F.col(base).cast("long") * 10 + cd).cast("long").alias("full_id"),
            F.coalesce(F.col("digito") == cd, F.lit(False)).alias("digit_ok"),
        )
    return keyed(parties, "parties", "codigo").unionByName(keyed(products, "products", "prod"))


def wrong_digits(keys: DataFrame) -> DataFrame:
    """The quarantine side table: rows whose stored digit is wrong."""
    return keys.filter(~F.col("digit_ok"))


def normalize_dates(products: DataFrame) -> DataFrame:
    """Item master DDMMYY dates decoded, 0 as null, impossible dates flagged."""
    return products.select(
        "prod",
        d6_to_date("sailin").alias("sailin_date"),
        d6_is_bad("sailin").alias("sailin_bad"),
        d6_to_date("ultent").alias("ultent_date"),
        d6_is_bad("ultent").alias("ultent_bad"),
    )


def store_exclusion_view(positions: DataFrame, excluded: tuple[int, ...] = (),
                         no_virtual: bool = True, no_partner: bool = True,
                         cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Positions kept after dropping virtual, partner-pharmacy and excluded stores."""
    return store_exclusion(positions, "filial", excluded, no_virtual, no_partner, cfg)


def virtual_store_remap(positions: DataFrame, products: DataFrame, parties: DataFrame,
                        cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Where each position is published under the V84 and VLV guards.

    The party table has a fixed size, so its nature codes are broadcast.
    """
    nat = parties.select(F.col("codigo").alias("_nb"), F.col("natureza"))
    rows = positions.select("prod", "filial").join(products.select("prod", "dep"), "prod", "inner")
    rows = rows.join(F.broadcast(nat), idiv(F.col("filial"), 10) == F.col("_nb"), "left")
    return rows.select(
        "prod", "filial", "dep",
        virtual_location("filial", "dep", "v84", cfg=cfg).alias("location_v84"),
        virtual_location("filial", "dep", "vlv", F.col("natureza"), cfg=cfg).alias("location_vlv"),
    )


def physical_store_remap(approved_prices: DataFrame, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Physical store base behind each distinct inbound location id, under both upper bounds."""
    ids = approved_prices.select("loc_id").distinct()
    n = parse_id(F.col("loc_id"))
    return ids.select(
        "loc_id",
        physical_store(n, cfg.physical_upper_prices, cfg).cast("long").alias("physical_6999"),
        physical_store(n, cfg.physical_upper_orders, cfg).cast("long").alias("physical_6900"),
    )


def price_asof(positions: DataFrame, prices: DataFrame, day: dt.date | None = None,
               cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Regular price in force on `day` at each position's store, and the chain ceiling.

    Both lookups reduce the valid price rows to one winner per key before
    joining the positions, so the positions side is never multiplied.
    """
    day = day or cfg.business_day
    regular = price_in_force_on(prices, day, "N").select(
        F.col("pre_loja").alias("_rs"), F.col("pre_cod_item").alias("_ri"),
        F.col("value").alias("regular_price"), F.col("start").alias("regular_start"),
    )
    ceiling = price_in_force_on(prices, day, "M", store=1).select(
        F.col("pre_cod_item").alias("_ci"), F.col("value").alias("ceiling_price"),
    )
    pos = positions.select("prod", "filial").withColumn("_base", idiv(F.col("filial"), 10))
    out = pos.join(
        regular, (F.col("_base") == F.col("_rs")) & (F.col("prod") == F.col("_ri")), "left"
    ).join(ceiling, F.col("prod") == F.col("_ci"), "left")
    return out.select(
        "prod", "filial",
        F.col("regular_price").cast(MONEY).alias("regular_price"),
        "regular_start",
        F.col("ceiling_price").cast(MONEY).alias("ceiling_price"),
    )


def active_offer_asof(daily_sales: DataFrame, prices: DataFrame) -> DataFrame:
    """ERP offer number in force for every distinct (day, store, item) with sales, else 0."""
    probes = daily_sales.select(
        d7_to_date(F.col("dia")).alias("sale_date"),
        F.col("filial").alias("store"),
        F.col("produto").alias("item"),
    )
    found = offer_in_force(probes, prices, "sale_date", "store", "item")
    return found.select("sale_date", "store", "item", F.col("offer_number").alias("offer_id"))


def assortment_chain_view(products: DataFrame, positions: DataFrame, day: dt.date | None = None,
                          cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Items passing the chain-wide assortment test, with rolled-up stock and last sale."""
    return assortment_chain(products, positions, day or cfg.business_day, cfg)


def assortment_store_view(products: DataFrame, positions: DataFrame, day: dt.date | None = None,
                          cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Positions passing the assortment test on their own stock and last sale."""
    kept = assortment_store(products, positions, day or cfg.business_day, cfg)
    return kept.select("prod", "filial", "estqqtd", "dt_ult_fat")


# What the rule jobs return, stated in SQL over the raw tables.

NORMALIZE_KEYS_SQL = f"""
SELECT 'parties' AS source, CAST(codigo AS BIGINT) AS base, digito AS stored_digit,
       {S.check_digit('codigo')} AS check_digit, {S.full('codigo')} AS full_id,
       coalesce(digito = {S.check_digit('codigo')}, false) AS digit_ok
FROM parties
UNION ALL
SELECT 'products', CAST(prod AS BIGINT), digito, {S.check_digit('prod')}, {S.full('prod')},
       coalesce(digito = {S.check_digit('prod')}, false)
FROM products
"""

NORMALIZE_DATES_SQL = f"""
SELECT prod, {S.d6_date('sailin')} AS sailin_date, {S.d6_bad('sailin')} AS sailin_bad,
       {S.d6_date('ultent')} AS ultent_date, {S.d6_bad('ultent')} AS ultent_bad
FROM products
"""

ASSORTMENT_CHAIN_SQL = f"""
SELECT prod, CAST(stock AS DECIMAL(18,4)) AS stock, last_sale FROM ({S.assorted_items()})
"""

ASSORTMENT_STORE_SQL = f"""
SELECT prod, filial, estqqtd, dt_ult_fat FROM ({S.assorted_positions()})
"""

STORE_EXCLUSION_SQL = """
SELECT * FROM positions
WHERE filial NOT BETWEEN 6000 AND 6999 AND filial NOT BETWEEN 4000 AND 4999
"""

VIRTUAL_STORE_REMAP_SQL = f"""
SELECT p.prod, p.filial, i.dep, {S.v84('p.filial', 'i.dep')} AS location_v84,
       {S.vlv('p.filial', 'i.dep', 'n.natureza')} AS location_vlv
FROM positions p JOIN products i ON p.prod = i.prod
LEFT JOIN parties n ON n.codigo = p.filial // 10
"""

PHYSICAL_STORE_REMAP_SQL = f"""
SELECT loc_id,
       CASE WHEN n BETWEEN 6000 AND 6999 THEN n // 10 - 600 ELSE n // 10 END AS physical_6999,
       CASE WHEN n BETWEEN 6000 AND 6900 THEN n // 10 - 600 ELSE n // 10 END AS physical_6900
FROM (SELECT DISTINCT loc_id, {S.int_id('loc_id')} AS n FROM approved_prices)
"""

PRICE_ASOF_SQL = f"""
SELECT p.prod, p.filial, CAST(r.value AS DECIMAL(18,4)) AS regular_price,
       {S.d7_date('r.pre_dat_inicio')} AS regular_start, CAST(c.value AS DECIMAL(18,4)) AS ceiling_price
FROM positions p
LEFT JOIN ({S.price_winner('N', S.D)}) r ON r.pre_loja = p.filial // 10 AND r.pre_cod_item = p.prod
LEFT JOIN ({S.price_winner('M', S.D, store_filter='pre_loja = 1')}) c ON c.pre_cod_item = p.prod
"""

ACTIVE_OFFER_ASOF_SQL = f"""
WITH k AS (SELECT DISTINCT dia, filial, produto FROM daily_sales),
m AS (
  SELECT k.dia, k.filial, k.produto, o.pre_cod_oferta,
         row_number() OVER (PARTITION BY k.dia, k.filial, k.produto
                            ORDER BY o.pre_dat_inicio DESC, o.pre_prioridade DESC, o.pre_cod_oferta DESC) AS rn
  FROM k JOIN prices o ON o.pre_loja = k.filial AND o.pre_cod_item = k.produto AND o.pre_tipo = 'O'
   AND o.pre_cod_oferta > 0 AND o.pre_dat_inicio <= k.dia AND (o.pre_dat_fim = 0 OR o.pre_dat_fim >= k.dia))
SELECT {S.d7_date('k.dia')} AS sale_date, k.filial AS store, k.produto AS item,
       CAST(coalesce(m.pre_cod_oferta, 0) AS BIGINT) AS offer_id
FROM k LEFT JOIN m ON m.dia = k.dia AND m.filial = k.filial AND m.produto = k.produto AND m.rn = 1
"""
