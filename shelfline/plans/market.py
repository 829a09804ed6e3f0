"""What the market and the ERP's own promotions look like: competitor price
surveys and the offers that are already in the ERP."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.config import DEFAULT_CONFIG, Config
from shelfline.functions.codes import full_id
from shelfline.functions.dates import d7_to_date
from shelfline.operators.asof import date_to_d7_value
from shelfline.operators.merge import path_exists
from shelfline.operators.stores import virtual_location
from shelfline.plans import sql_rules as S
from shelfline.schemas import D, S as TEXT, _struct

MONEY = "decimal(18,4)"
SURVEY_KEY = ["survey_date", "shopper_id", "transaction_type", "item_id", "competitor_id", "competitor_store_id"]
LEDGER_SCHEMA = _struct(*[(c, D if c == "survey_date" else TEXT) for c in SURVEY_KEY], ("run_date", D))


def competitor_prices_feed(market: DataFrame, published: DataFrame, day: dt.date,
                           cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Competitor prices seen up to `day` for published items; surveys sent twice count once.

    Surveys without a transaction type or a price, or dated after `day` by
    mistake, are left out.
    """
    rows = market.filter(
        (F.col("registro") == "competitor_surveys") & F.col("tran_type").isNotNull() & (F.col("preco_concorrente") > 0)
        & F.col("dia").between(date_to_d7_value(cfg.first_survey_day), date_to_d7_value(day)))
    rows = rows.join(published.select("prod"), F.col("codigo_produto") == F.col("prod"), "left_semi")
    promotional = F.upper("promocao") == "SIM"
    chain = F.col("codigo_bandeira").cast("string")
    return rows.select(
        d7_to_date(F.col("dia")).alias("survey_date"), F.format_string("%02d", "origem").alias("shopper_id"),
        F.col("tran_type").alias("transaction_type"), full_id("codigo_produto").cast("string").alias("item_id"),
        F.when(F.col("codigo_bandeira") < 10, F.lpad(chain, 2, "0")).otherwise(chain).alias("competitor_id"),
        F.col("codigo_concorrente").cast("string").alias("competitor_store_id"),
        F.when(promotional, "Y").otherwise("N").alias("promotional"),
        F.when(promotional, "P").otherwise("R").alias("price_type"), F.col("preco_concorrente").alias("price"),
        F.col("foto").alias("photo_link"),
    ).distinct()


def sent_surveys(spark: SparkSession, root: str, before: dt.date) -> DataFrame:
    """Surveys that runs before the given day have sent for good."""
    folder = f"{root}/sent_surveys"
    if not path_exists(spark, folder):
        return spark.createDataFrame([], LEDGER_SCHEMA)
    return spark.read.schema(LEDGER_SCHEMA).parquet(folder).filter(F.col("run_date") < F.lit(before))


def send_competitor_prices(spark: SparkSession, root: str, surveys: DataFrame, day: dt.date,
                           cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Surveys that are not in the ledger of sent ones; the run adds its old ones to it.

    Surveys may be corrected for some time, so only those older than the re-send
    horizon enter the ledger and the rest is sent again on each run.  A run
    writes the ledger partition of its own day alone: the work does not grow with
    the ledger, and repeating a day sends the same rows again.
    """
    delta = surveys.join(sent_surveys(spark, root, day), SURVEY_KEY, "left_anti")
    old = delta.filter(F.col("survey_date") < F.lit(day - dt.timedelta(days=cfg.survey_resend_days)))
    old.select(*SURVEY_KEY, F.lit(day).alias("run_date")).distinct().write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic").partitionBy("run_date").parquet(f"{root}/sent_surveys")
    return delta


def competitor_price_position(surveys: DataFrame, own_prices: DataFrame, day: dt.date,
                              cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """The chain's average regular price against each competitor's latest lowest price.

    `own_prices` has (`prod`, `regular_price`) per position; missing and zero
    prices do not count.
    """
    recent = surveys.filter(F.col("survey_date") >= F.lit(day - dt.timedelta(days=cfg.survey_resend_days)))
    seen = recent.groupBy("item_id", "competitor_id", "survey_date").agg(F.min("price").alias("_low")).groupBy(
        "item_id", "competitor_id").agg(F.max("survey_date").alias("survey_date"),
                                        F.max_by("_low", "survey_date").alias("competitor_price"))
    own = own_prices.filter(F.col("regular_price") > 0).groupBy(full_id("prod").cast("string").alias("item_id")).agg(
        F.round(F.avg("regular_price"), 4).cast(MONEY).alias("own_price"))
    index = F.col("own_price").cast("double") / F.col("competitor_price").cast("double")
    return seen.join(own, "item_id").select("item_id", "competitor_id", "survey_date", "competitor_price", "own_price",
                                            index.alias("price_index"))


def _released_offers(trade: DataFrame, day: dt.date, cfg: Config) -> DataFrame:
    """Released ERP offers that began in the sales window or later, but for those made from inbound offers."""
    return trade.filter(
        (F.col("registro") == "erp_offers") & (F.col("ofta_liberada") == "S") & (F.col("ofta_tipo") != cfg.created_offer_type)
        & (F.col("ofta_ini_vig") >= date_to_d7_value(day - dt.timedelta(days=cfg.sales_days_back)))
        & (F.col("ofta_fim_vig") >= F.col("ofta_ini_vig")))


def offer_headers_feed(trade: DataFrame, market: DataFrame, published: DataFrame, day: dt.date,
                       cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Released ERP offers with a published item; status 5 while running, else 3."""
    held = market.filter(F.col("registro") == "erp_offer_items").join(
        published.select("prod"), F.col("pof_cod_item") == F.col("prod"), "left_semi").select("pof_cod_oferta")
    running = F.lit(date_to_d7_value(day)).between(F.col("ofta_ini_vig"), F.col("ofta_fim_vig"))
    return _released_offers(trade, day, cfg).join(
        held, F.col("ofta_cod_oferta") == F.col("pof_cod_oferta"), "left_semi"
    ).select(F.col("ofta_cod_oferta").alias("offer_id"), F.col("ofta_tipo").alias("offer_type"),
             F.col("ofta_descricao").alias("description"), F.when(running, 5).otherwise(3).alias("offer_status"),
             d7_to_date(F.col("ofta_ini_vig")).alias("start_date"), d7_to_date(F.col("ofta_fim_vig")).alias("end_date"),
             F.lit("U").alias("record_status")).distinct()


def offer_items_feed(trade: DataFrame, market: DataFrame, published: DataFrame, parties: DataFrame, day: dt.date,
                     cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Distinct offer, item, store and price of released ERP offers, at published stores."""
    stores = parties.filter(F.col("tipofilial").isin(list(cfg.location_types))
                            & ~F.col("codigo").isin(list(cfg.excluded_stores))).select("codigo", "natureza")
    rows = market.filter((F.col("registro") == "erp_offer_items") & (F.col("pof_preco_ofta") > 0)).join(
        published.select(F.col("prod").alias("pof_cod_item"), "dep"), "pof_cod_item").join(
        F.broadcast(stores), F.col("pof_loja") == F.col("codigo")).join(
        _released_offers(trade, day, cfg).select(F.col("ofta_cod_oferta").alias("pof_cod_oferta")), "pof_cod_oferta", "left_semi")
    store = virtual_location(full_id("pof_loja"), "dep", "vlv", F.col("natureza"), cfg=cfg)
    return rows.select(F.col("pof_cod_oferta").alias("offer_id"), full_id("pof_cod_item").cast("string").alias("item_id"),
                       store.cast("string").alias("location_id"), F.col("pof_preco_ofta").alias("offer_price")).distinct()


# What the market feeds return, stated in SQL over the raw tables.

_PUBLISHED = f"(SELECT prod FROM ({S.assorted_items()}))"

COMPETITOR_PRICES_FEED_SQL = f"""
SELECT DISTINCT {S.d7_date('dia')} AS survey_date, lpad(CAST(origem AS VARCHAR), 2, '0') AS shopper_id, tran_type AS transaction_type,
       CAST({S.full('codigo_produto')} AS VARCHAR) AS item_id,
       CASE WHEN codigo_bandeira < 10 THEN '0' || codigo_bandeira ELSE CAST(codigo_bandeira AS VARCHAR) END AS competitor_id,
       CAST(codigo_concorrente AS VARCHAR) AS competitor_store_id,
       CASE WHEN upper(promocao) = 'SIM' THEN 'Y' ELSE 'N' END AS promotional,
       CASE WHEN upper(promocao) = 'SIM' THEN 'P' ELSE 'R' END AS price_type, preco_concorrente AS price, foto AS photo_link
FROM market_records WHERE registro = 'competitor_surveys' AND tran_type IS NOT NULL AND preco_concorrente > 0
  AND dia BETWEEN 1111112 AND {S.d7(S.D)} AND codigo_produto IN {_PUBLISHED}
"""

# The day after a first run: that run has sent what was older than 120 days for good.
COMPETITOR_PRICE_DELTA_SQL = f"""
SELECT * FROM ({COMPETITOR_PRICES_FEED_SQL}) WHERE survey_date >= {S.lit_date(S.D - dt.timedelta(days=121))}
"""

COMPETITOR_PRICE_POSITION_SQL = f"""
WITH s AS (SELECT * FROM ({COMPETITOR_PRICES_FEED_SQL}) WHERE survey_date >= {S.lit_date(S.D - dt.timedelta(days=120))}),
l AS (SELECT item_id, competitor_id, max(survey_date) AS survey_date FROM s GROUP BY 1, 2),
c AS (SELECT l.*, (SELECT min(s.price) FROM s WHERE s.item_id = l.item_id AND s.competitor_id = l.competitor_id
                   AND s.survey_date = l.survey_date) AS competitor_price FROM l),
o AS (SELECT CAST({S.full('p.prod')} AS VARCHAR) AS item_id, CAST(round(avg(w.value) + 1e-9, 4) AS DECIMAL(18,4)) AS own_price
      FROM positions p JOIN ({S.price_winner('N', S.D)}) w ON w.pre_loja = p.filial // 10 AND w.pre_cod_item = p.prod
      WHERE w.value > 0 GROUP BY 1)
SELECT c.item_id, c.competitor_id, c.survey_date, c.competitor_price, o.own_price,
       CAST(o.own_price AS DOUBLE) / CAST(c.competitor_price AS DOUBLE) AS price_index
FROM c JOIN o ON o.item_id = c.item_id
"""

_OFFERS = f"""(SELECT * FROM trade_records WHERE registro = 'erp_offers' AND ofta_liberada = 'S' AND ofta_tipo <> '05'
  AND ofta_ini_vig >= {S.d7(S.D - dt.timedelta(days=31))} AND ofta_fim_vig >= ofta_ini_vig)"""
_OFFER_ITEMS = f"(SELECT * FROM market_records WHERE registro = 'erp_offer_items' AND pof_cod_item IN {_PUBLISHED})"

OFFER_HEADERS_FEED_SQL = f"""
SELECT DISTINCT ofta_cod_oferta AS offer_id, ofta_tipo AS offer_type, ofta_descricao AS description,
       CASE WHEN {S.d7(S.D)} BETWEEN ofta_ini_vig AND ofta_fim_vig THEN 5 ELSE 3 END AS offer_status,
       {S.d7_date('ofta_ini_vig')} AS start_date, {S.d7_date('ofta_fim_vig')} AS end_date, 'U' AS record_status
FROM {_OFFERS} WHERE ofta_cod_oferta IN (SELECT pof_cod_oferta FROM {_OFFER_ITEMS})
"""

OFFER_ITEMS_FEED_SQL = f"""
SELECT DISTINCT m.pof_cod_oferta AS offer_id, CAST({S.full('m.pof_cod_item')} AS VARCHAR) AS item_id,
       CAST({S.vlv(S.full('m.pof_loja'), 'i.dep', 'n.natureza')} AS VARCHAR) AS location_id, m.pof_preco_ofta AS offer_price
FROM {_OFFER_ITEMS} m JOIN products i ON i.prod = m.pof_cod_item JOIN parties n ON n.codigo = m.pof_loja AND n.tipofilial IN ('L', 'D')
WHERE m.pof_preco_ofta > 0 AND m.pof_cod_oferta IN (SELECT ofta_cod_oferta FROM {_OFFERS})
"""
