"""Reports for buyers, store operations and finance: budgets, stock differences,
label changes, what offers and prices did to sales, and doubly claimed rebates.

Reports that bring several sources together (`budget_attainment`,
`stock_reconciliation`) stack them as rows of one shape and sum once per key, so
each source is reduced before the only shuffle and a hot store or item is spread
over all tasks until then.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfline.config import DEFAULT_CONFIG, Config
from shelfline.functions.codes import full_id, idiv, parse_id
from shelfline.functions.dates import d7_to_date
from shelfline.operators.asof import date_to_d7_value, in_force
from shelfline.operators.assortment import assortment_chain
from shelfline.operators.stores import virtual_location
from shelfline.plans import sql_rules as S
from shelfline.plans.promotions import SELLOUT_SETTLEMENT_SQL

MONEY = "decimal(18,4)"


def _or_zero(column: str) -> Column:
    return F.coalesce(column, F.lit(0).cast(MONEY))


def week_of(day: dt.date) -> dt.date:
    """Monday of the week that holds the day after `day`."""
    following = day + dt.timedelta(days=1)
    return following - dt.timedelta(days=following.weekday())


def weekly_budget(products: DataFrame, positions: DataFrame, parties: DataFrame, store_records: DataFrame,
                  day: dt.date, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Sales and margin targets per merchandise group and location for one week.

    Every group with an assorted item has a row at every location, 0 without
    targets.  The grid grows with the merchandise tree only: locations have a
    fixed size and are broadcast.
    """
    monday = week_of(day)
    groups = assortment_chain(products, positions, day, cfg, keep_item_columns=True).groupBy("sec", "grp").agg(
        F.max("dep").alias("dep"))
    virtual = F.col("codigo").between(idiv(F.lit(cfg.virtual_low), 10), idiv(F.lit(cfg.virtual_high), 10))
    stores = parties.filter(F.col("tipofilial").isin(list(cfg.location_types)) & ~virtual
                            & ~F.col("codigo").isin(list(cfg.excluded_stores))).select("codigo")
    targets = store_records.filter(
        (F.col("registro") == "sales_targets")
        & F.col("dia").between(date_to_d7_value(monday), date_to_d7_value(monday + dt.timedelta(days=6)))
    ).groupBy(F.col("secao").alias("sec"), F.col("grupo").alias("grp"), F.col("filial").alias("codigo")).agg(
        F.sum("mta_vda").alias("sales_budget"), F.sum("mta_mrg").alias("profit_budget"))
    grid = groups.crossJoin(F.broadcast(stores)).join(targets, ["sec", "grp", "codigo"], "left")
    return grid.select(
        F.lit(monday).alias("budget_date"), F.format_string("1.%03d.%03d.%03d", "dep", "sec", "grp").alias("merch_id"),
        virtual_location(full_id("codigo"), "dep", "v84", cfg=cfg).cast("string").alias("location_id"),
        _or_zero("sales_budget").cast(MONEY).alias("sales_budget"), _or_zero("profit_budget").cast(MONEY).alias("profit_budget"))


def budget_attainment(store_records: DataFrame, daily_sales: DataFrame, products: DataFrame, day: dt.date) -> DataFrame:
    """Net sales of the seven days before `day` against their targets, per store and group."""
    week = F.col("dia").between(date_to_d7_value(day - dt.timedelta(days=7)), date_to_d7_value(day - dt.timedelta(days=1)))
    key = ["store", "section", "merch_group"]
    targets = store_records.filter((F.col("registro") == "sales_targets") & week).select(
        F.col("filial").alias("store"), F.col("secao").alias("section"), F.col("grupo").alias("merch_group"),
        _or_zero("mta_vda").alias("target"), F.lit(0).cast(MONEY).alias("net_sales"))
    sales = daily_sales.filter(week).distinct().groupBy("filial", "produto").agg(
        F.sum(_or_zero("vda_vlr") - _or_zero("vda_dev_vlr")).cast(MONEY).alias("net_sales"))
    sales = sales.join(products.select("prod", "sec", "grp"), F.col("produto") == F.col("prod")).select(
        F.col("filial").alias("store"), F.col("sec").alias("section"), F.col("grp").alias("merch_group"),
        F.lit(0).cast(MONEY).alias("target"), "net_sales")
    return targets.unionByName(sales).groupBy(*key).agg(
        F.sum("target").cast(MONEY).alias("target"), F.sum("net_sales").cast(MONEY).alias("net_sales")
    ).withColumn("attainment", F.try_divide(F.col("net_sales").cast("double"), F.col("target").cast("double")))


def stock_reconciliation(store_records: DataFrame, daily_sales: DataFrame, trade: DataFrame,
                         cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Recorded stock against yesterday's stock rolled forward by the day's movements.

    Stock rows, sales, deliveries and shipments are sorted by day within their
    location and item; a day's opening is the closing of the day before.  Rows
    stay where both are known.  Sorting needs little memory for each row, where
    an aggregate would hold all sums of nearly every row at once.

    Each source is dealt out by location and item once, in its own few columns.
    Their union keeps that partitioning, so the wider rows are not shuffled again.
    Sales come first: copies among them are found before other rows fill the sort.
    """
    names = ("sold", "returned", "received", "shipped", "closing", "cost")

    def moves(rows: DataFrame, location: str, **values: Column) -> DataFrame:
        return rows.select(d7_to_date(F.col("dia")).alias("stock_date"), F.col(location).alias("location"), F.col("produto").alias("item"),
                           *[values.get(n, F.lit(None)).cast("decimal(18,6)" if n == "cost" else MONEY).alias(n) for n in names])

    stock = store_records.filter(F.col("registro") == "stock_daily").select("dia", "filial", "produto", "estq_qtd", "estq_cm")
    incoming = trade.filter((F.col("registro") == "operations") & (F.col("tbc_sentido") == "E")).select(F.col("tbc_agenda").alias("oper"))
    invoices = trade.filter((F.col("registro") == "invoices") & ~F.col("situacao").isin(list(cfg.void_invoice_states))).join(
        F.broadcast(incoming), "oper", "left_semi").select("nro_nota", F.col("dta_agenda").alias("dia"), "loj_org", "loj_dst")
    goods = trade.filter(F.col("registro") == "invoice_lines").select("nro_nota", F.col("item").alias("produto"), "quanti_un").join(
        invoices, "nro_nota")
    goods = goods.unpivot(["dia", "produto", "quanti_un"], ["loj_dst", "loj_org"], "side", "place")
    quantity, arrives = F.col("quanti_un"), F.col("side") == "loj_dst"
    parts = [
        moves(daily_sales.repartition("filial", "produto").distinct(), "filial", sold=F.col("vda_qtd"), returned=F.col("vda_dev_qtd")),
        moves(stock.repartition("filial", "produto"), "filial", closing=F.col("estq_qtd"), cost=F.col("estq_cm")),
        moves(goods.repartition("place", "produto"), "place", received=F.when(arrives, quantity), shipped=F.when(~arrives, quantity)),
    ]
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    days = Window.partitionBy("location", "item").orderBy(F.unix_date("stock_date"))
    today, yesterday = days.rangeBetween(0, 0), days.rangeBetween(-1, -1)
    total = rows.select(
        "stock_date", "location", "item", F.sum("closing").over(yesterday).alias("opening"),
        *[F.sum(n).over(today).alias(n) for n in names],
        (F.row_number().over(days) == F.rank().over(days)).alias("first_of_day"),
    ).filter(F.col("first_of_day") & F.col("opening").isNotNull() & F.col("closing").isNotNull())
    flow = [_or_zero(n).cast(MONEY).alias(n) for n in ("sold", "returned", "received", "shipped")]
    total = total.select("stock_date", "location", "item", F.col("opening").cast(MONEY), *flow, F.col("closing").cast(MONEY),
                         F.col("cost").cast("decimal(18,6)"))
    gap = F.col("closing") - (F.col("opening") - F.col("sold") + F.col("returned") + F.col("received") - F.col("shipped"))
    return total.withColumn("difference", gap.cast(MONEY)).withColumn(
        "difference_value", F.round(F.col("difference") * F.col("cost"), 4).cast(MONEY)).drop("cost")


def shelf_label_changes(prices: DataFrame, positions: DataFrame, day: dt.date) -> DataFrame:
    """Stores and items whose shelf price on the day after `day` differs from that on `day`.

    An offer price comes before a regular one, then the latest start and the
    highest priority count.  Both days are settled in one pass over the prices in
    force on either of them.
    """
    today, tomorrow = (F.lit(date_to_d7_value(day + dt.timedelta(days=k))) for k in (0, 1))
    rows = prices.filter((F.col("pre_nivel") == 1) & F.col("pre_tipo").isin("O", "N") & (F.col("pre_preco") > 0)
                         & (in_force(today) | in_force(tomorrow)))
    rank = F.struct("pre_tipo", "pre_dat_inicio", "pre_prioridade", "pre_preco", "pre_cod_oferta")
    best = rows.groupBy(F.col("pre_loja").alias("store"), F.col("pre_cod_item").alias("item")).agg(
        F.max(F.when(in_force(today), rank)).alias("old"), F.max(F.when(in_force(tomorrow), rank)).alias("new"))
    stocked = positions.select(idiv(F.col("filial"), 10).alias("store"), F.col("prod").alias("item"))
    offer = (F.col("new.pre_tipo") == "O") & (F.col("new.pre_cod_oferta") != 0)
    return best.filter(~F.col("old.pre_preco").eqNullSafe(F.col("new.pre_preco"))).join(
        stocked, ["store", "item"], "left_semi"
    ).select("store", "item", F.col("old.pre_preco").alias("old_price"), F.col("new.pre_preco").alias("new_price"),
             F.when(F.col("new.pre_tipo") == "O", "P").when(F.col("new.pre_tipo") == "N", "R").alias("price_type"),
             F.when(offer, F.col("new.pre_cod_oferta")).alias("offer_id"))


def offer_uplift(prices: DataFrame, daily_sales: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Units sold while each ERP offer ran, against its items' usual units in those stores.

    The days of an offer at a store and item are kept as one bit each (at most
    62 days), so overlapping rows merge by a bitwise or and no day is expanded.
    """
    days = (last - first).days + 1
    if not 1 <= days <= 62:
        raise ValueError("the period must hold 1 to 62 days")
    start = F.greatest(F.datediff(d7_to_date(F.col("pre_dat_inicio")), F.lit(first)), F.lit(0))
    end = F.when(F.col("pre_dat_fim") == 0, days - 1).otherwise(
        F.least(F.datediff(d7_to_date(F.col("pre_dat_fim")), F.lit(first)), F.lit(days - 1)))
    offers = prices.filter((F.col("pre_tipo") == "O") & (F.col("pre_cod_oferta") > 0)).select(
        F.col("pre_loja").alias("store"), F.col("pre_cod_item").alias("item"), F.col("pre_cod_oferta").alias("offer_id"),
        start.alias("_from"), end.alias("_to")).filter(F.col("_from") <= F.col("_to"))
    bits = F.expr("shiftleft(shiftleft(1L, _to - _from + 1) - 1L, _from)")
    runs = offers.groupBy("store", "item", "offer_id").agg(F.bit_or(bits).alias("_days"))
    pairs = runs.groupBy("store", "item").agg(
        F.bit_or("_days").alias("_any"), F.collect_list(F.struct("offer_id", "_days")).alias("_runs"))

    sold = daily_sales.filter(F.col("dia").between(date_to_d7_value(first), date_to_d7_value(last))).distinct().select(
        F.col("filial").alias("store"), F.col("produto").alias("item"), _or_zero("vda_qtd").alias("_units"),
        F.datediff(d7_to_date(F.col("dia")), F.lit(first)).alias("_day"))
    # One row per store and item: its units by day, at most one entry a day.
    sold = sold.groupBy("store", "item", "_day").agg(F.sum("_units").cast(MONEY).alias("_units")).groupBy("store", "item").agg(
        F.collect_list(F.struct("_day", "_units")).alias("_sales"))

    def units(mask: str) -> Column:
        """Units of the days whose bit is set in `mask`."""
        return F.expr(f"aggregate(coalesce(_sales, array()), cast(0 as decimal(28,4)), (t, s) -> "
                      f"cast(t + if(getbit({mask}, s._day) = 1, s._units, 0) as decimal(28,4)))")

    base = pairs.join(sold, ["store", "item"], "left").withColumn(
        "_free", F.bitwise_not("_any").bitwiseAND(F.lit((1 << days) - 1))).filter(F.col("_free") != 0)
    base = base.withColumns({"_usual": units("_free").cast("double") / F.bit_count("_free"), "_run": F.explode("_runs")})
    return base.groupBy(F.col("_run.offer_id").alias("offer_id")).agg(
        F.count(F.lit(1)).alias("store_items"), F.sum(units("_run._days")).cast(MONEY).alias("units"),
        F.sum(F.bit_count("_run._days") * F.col("_usual")).alias("expected_units"),
    ).withColumn("uplift", F.try_divide(F.col("units").cast("double"), F.col("expected_units")))


def price_elasticity(daily_sales: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """How strongly each item's daily units react to its price, from price changes within stores.

    The slope of log units over log price, each taken less its mean in the
    store, so stores of different size or price level do not distort it.
    """
    rows = daily_sales.filter(F.col("dia").between(date_to_d7_value(first), date_to_d7_value(last))
                              & (F.col("vda_vlr") > 0) & (F.col("vda_qtd") > 0)).distinct().withColumn(
        "_price", F.round(F.col("vda_vlr") / F.col("vda_qtd"), 2)).filter(F.col("_price") > 0)
    here = Window.partitionBy("filial", "produto")
    x, y = F.ln(F.col("_price").cast("double")), F.ln(F.col("vda_qtd").cast("double"))
    changes = F.min("_price").over(here) != F.max("_price").over(here)
    rows = rows.select("filial", "produto", changes.alias("_changes"),
                       F.when(changes, x - F.avg(x).over(here)).otherwise(0.0).alias("_x"), (y - F.avg(y).over(here)).alias("_y"))
    # Summed per store first: that uses the partitioning at hand and makes the count of stores a plain count.
    stores = rows.groupBy("filial", "produto").agg(
        F.sum(F.col("_x") * F.col("_y")).alias("_xy"), F.sum(F.col("_x") * F.col("_x")).alias("_xx"),
        F.count(F.lit(1)).alias("_n"), F.bool_or("_changes").alias("_changes"))
    return stores.groupBy(F.col("produto").alias("item")).agg(
        F.sum("_xy").alias("_xy"), F.sum("_xx").alias("_xx"), F.sum("_n").alias("observations"),
        F.count(F.lit(1)).alias("stores"), F.bool_or("_changes").alias("_changes")
    ).filter("_changes").select("item", F.round(F.col("_xy") / F.col("_xx"), 4).alias("elasticity"), "observations", "stores")


def double_claimed_rebates(settlement: DataFrame) -> DataFrame:
    """Units whose rebate several offers claim, and what exceeds the best single claim."""
    return settlement.groupBy("sale_date", "store_id", "item_id").agg(
        F.max("supplier_id").alias("supplier_id"), F.array_join(F.sort_array(F.collect_list("offer_id")), ",").alias("offer_ids"),
        F.max("units").alias("units"), F.sum("amount").cast(MONEY).alias("claimed"), F.max("amount").alias("_best"),
        F.count(F.lit(1)).alias("_claims"),
    ).filter(F.col("_claims") > 1).select(
        "sale_date", "store_id", "item_id", "supplier_id", "offer_ids", "units", "claimed",
        (F.col("claimed") - F.col("_best")).cast(MONEY).alias("excess"))


def offer_stores_named(offer_products: DataFrame, last_day: dt.date) -> DataFrame:
    """Each offer's stores in the batches up to `last_day`, with the first batch that names them."""
    return offer_products.filter(F.col("batch_date") <= F.lit(last_day)).groupBy(
        F.trim("offer_id").alias("offer_id"), parse_id("loc_id").alias("store_id")
    ).agg(F.min("batch_date").alias("first_batch_date"))


# What the reports return, stated in SQL over the raw tables.

_MONDAY = week_of(S.D)
_WEEK = f"dia BETWEEN {S.d7(S.D - dt.timedelta(days=7))} AND {S.d7(S.D - dt.timedelta(days=1))}"

WEEKLY_BUDGET_SQL = f"""
WITH g AS (SELECT sec, grp, max(dep) AS dep FROM ({S.assorted_items()}) GROUP BY 1, 2),
n AS (SELECT codigo FROM parties WHERE tipofilial IN ('L', 'D') AND codigo NOT BETWEEN 600 AND 699)
SELECT {S.lit_date(_MONDAY)} AS budget_date,
       '1.' || lpad(CAST(g.dep AS VARCHAR), 3, '0') || '.' || lpad(CAST(g.sec AS VARCHAR), 3, '0') || '.' || lpad(CAST(g.grp AS VARCHAR), 3, '0') AS merch_id,
       CAST({S.v84(S.full('n.codigo'), 'g.dep')} AS VARCHAR) AS location_id,
       coalesce(sum(m.mta_vda), 0) AS sales_budget, coalesce(sum(m.mta_mrg), 0) AS profit_budget
FROM g CROSS JOIN n LEFT JOIN store_records m ON m.registro = 'sales_targets' AND m.secao = g.sec AND m.grupo = g.grp AND m.filial = n.codigo
 AND m.dia BETWEEN {S.d7(_MONDAY)} AND {S.d7(_MONDAY + dt.timedelta(days=6))}
GROUP BY g.sec, g.grp, g.dep, n.codigo
"""

BUDGET_ATTAINMENT_SQL = f"""
WITH r AS (SELECT filial AS store, secao AS section, grupo AS merch_group, coalesce(mta_vda, 0) AS t, 0 AS v
           FROM store_records WHERE registro = 'sales_targets' AND {_WEEK}
           UNION ALL SELECT s.filial, i.sec, i.grp, 0, coalesce(s.vda_vlr, 0) - coalesce(s.vda_dev_vlr, 0)
           FROM (SELECT DISTINCT * FROM daily_sales WHERE {_WEEK}) s JOIN products i ON i.prod = s.produto)
SELECT store, section, merch_group, sum(t) AS target, sum(v) AS net_sales,
       CAST(sum(v) AS DOUBLE) / nullif(CAST(sum(t) AS DOUBLE), 0) AS attainment
FROM r GROUP BY 1, 2, 3
"""

STOCK_RECONCILIATION_SQL = f"""
WITH h AS (SELECT *, {S.d7_date('dia')} AS d FROM store_records WHERE registro = 'stock_daily'),
s AS (SELECT {S.d7_date('dia')} AS d, filial, produto, sum(coalesce(vda_qtd, 0)) AS sold, sum(coalesce(vda_dev_qtd, 0)) AS back
      FROM (SELECT DISTINCT * FROM daily_sales) GROUP BY ALL),
g AS (SELECT {S.d7_date('i.dta_agenda')} AS d, i.loj_org, i.loj_dst, l.item, l.quanti_un AS q
      FROM trade_records i JOIN trade_records l ON l.registro = 'invoice_lines' AND l.nro_nota = i.nro_nota
      WHERE i.registro = 'invoices' AND i.situacao NOT IN ('8', '9', 'E')
        AND i.oper IN (SELECT tbc_agenda FROM trade_records WHERE registro = 'operations' AND tbc_sentido = 'E')),
gi AS (SELECT d, loj_dst AS l, item, sum(q) AS q FROM g GROUP BY ALL), go AS (SELECT d, loj_org AS l, item, sum(q) AS q FROM g GROUP BY ALL),
r AS (SELECT c.d AS stock_date, c.filial AS location, c.produto AS item, o.estq_qtd AS opening, coalesce(s.sold, 0) AS sold,
             coalesce(s.back, 0) AS returned, coalesce(gi.q, 0) AS received, coalesce(go.q, 0) AS shipped, c.estq_qtd AS closing, c.estq_cm
      FROM h c JOIN h o ON o.d = c.d - 1 AND o.filial = c.filial AND o.produto = c.produto
      LEFT JOIN s ON s.d = c.d AND s.filial = c.filial AND s.produto = c.produto
      LEFT JOIN gi ON gi.d = c.d AND gi.l = c.filial AND gi.item = c.produto LEFT JOIN go ON go.d = c.d AND go.l = c.filial AND go.item = c.produto)
SELECT * EXCLUDE (estq_cm), CAST(closing - (opening - sold + returned + received - shipped) AS DECIMAL(18,4)) AS difference,
       round(difference * estq_cm, 4) AS difference_value
FROM r
"""


def _shelf_price_sql(day: dt.date) -> str:
    n = S.d7(day)
    return f"""SELECT * FROM (SELECT pre_loja, pre_cod_item, pre_tipo, pre_preco, pre_cod_oferta, row_number() OVER (PARTITION BY pre_loja, pre_cod_item
      ORDER BY pre_tipo DESC, pre_dat_inicio DESC, pre_prioridade DESC) AS rn FROM prices
      WHERE pre_nivel = 1 AND pre_tipo IN ('O', 'N') AND pre_preco > 0 AND pre_dat_inicio <= {n} AND (pre_dat_fim = 0 OR pre_dat_fim >= {n})) WHERE rn = 1"""


SHELF_LABEL_CHANGES_SQL = f"""
SELECT p.store, p.item, a.pre_preco AS old_price, b.pre_preco AS new_price,
       CASE b.pre_tipo WHEN 'O' THEN 'P' WHEN 'N' THEN 'R' END AS price_type,
       CASE WHEN b.pre_tipo = 'O' AND b.pre_cod_oferta <> 0 THEN b.pre_cod_oferta END AS offer_id
FROM (SELECT DISTINCT filial // 10 AS store, prod AS item FROM positions) p
LEFT JOIN ({_shelf_price_sql(S.D)}) a ON a.pre_loja = p.store AND a.pre_cod_item = p.item
LEFT JOIN ({_shelf_price_sql(S.D + dt.timedelta(days=1))}) b ON b.pre_loja = p.store AND b.pre_cod_item = p.item
WHERE a.pre_preco IS DISTINCT FROM b.pre_preco
"""

OFFER_UPLIFT_SQL = f"""
WITH d AS (SELECT CAST(generate_series AS DATE) AS d FROM generate_series({S.lit_date(S.D - dt.timedelta(days=31))}, {S.lit_date(S.D - dt.timedelta(days=1))}, INTERVAL 1 DAY)),
o AS (SELECT DISTINCT p.pre_cod_oferta AS offer_id, p.pre_loja AS s, p.pre_cod_item AS i, d.d FROM prices p JOIN d
      ON {S.d7_date('p.pre_dat_inicio')} <= d.d AND (p.pre_dat_fim = 0 OR {S.d7_date('p.pre_dat_fim')} >= d.d)
      WHERE p.pre_tipo = 'O' AND p.pre_cod_oferta > 0),
k AS (SELECT DISTINCT s, i FROM o), busy AS (SELECT DISTINCT s, i, d FROM o),
v AS (SELECT filial AS s, produto AS i, {S.d7_date('dia')} AS d, sum(coalesce(vda_qtd, 0)) AS q FROM (SELECT DISTINCT * FROM daily_sales) GROUP BY ALL),
b AS (SELECT k.s, k.i, count(*) AS days, sum(coalesce(v.q, 0)) AS q FROM k CROSS JOIN d ANTI JOIN busy ON busy.s = k.s AND busy.i = k.i AND busy.d = d.d
      LEFT JOIN v ON v.s = k.s AND v.i = k.i AND v.d = d.d GROUP BY 1, 2),
u AS (SELECT o.offer_id, o.s, o.i, count(*) AS days, sum(coalesce(v.q, 0)) AS q FROM o LEFT JOIN v ON v.s = o.s AND v.i = o.i AND v.d = o.d GROUP BY 1, 2, 3)
SELECT u.offer_id, count(*) AS store_items, sum(u.q) AS units, sum(u.days * (CAST(b.q AS DOUBLE) / b.days)) AS expected_units,
       CAST(sum(u.q) AS DOUBLE) / nullif(sum(u.days * (CAST(b.q AS DOUBLE) / b.days)), 0) AS uplift
FROM u JOIN b ON b.s = u.s AND b.i = u.i GROUP BY u.offer_id
"""

PRICE_ELASTICITY_SQL = f"""
WITH o AS (SELECT filial, produto, ln(p) - avg(ln(p)) OVER w AS x, ln(vda_qtd) - avg(ln(vda_qtd)) OVER w AS y, min(p) OVER w <> max(p) OVER w AS changes
           FROM (SELECT *, CAST(round(CAST(vda_vlr AS DECIMAL(38,10)) / vda_qtd + 1e-10, 2) AS DOUBLE) AS p FROM (SELECT DISTINCT * FROM daily_sales)
                 WHERE vda_vlr > 0 AND vda_qtd > 0 AND dia BETWEEN {S.d7(dt.date(2024, 5, 31))} AND {S.d7(dt.date(2024, 6, 30))})
           WHERE p > 0 WINDOW w AS (PARTITION BY filial, produto))
SELECT produto AS item, round(sum(x * y) FILTER (changes) / sum(x * x) FILTER (changes), 4) AS elasticity,
       count(*) AS observations, count(DISTINCT filial) AS stores
FROM o GROUP BY produto HAVING bool_or(changes)
"""


def double_claimed_rebates_sql(settlement_sql: str) -> str:
    return f"""
SELECT sale_date, store_id, item_id, min(supplier_id) AS supplier_id, string_agg(offer_id, ',' ORDER BY offer_id) AS offer_ids,
       min(units) AS units, sum(amount) AS claimed, sum(amount) - max(amount) AS excess
FROM ({settlement_sql}) GROUP BY 1, 2, 3 HAVING count(*) > 1
"""


DOUBLE_CLAIMED_REBATES_SQL = double_claimed_rebates_sql(SELLOUT_SETTLEMENT_SQL)

LOAD_OFFER_STORES_SQL = f"""
SELECT trim(offer_id) AS offer_id, {S.int_id('loc_id')} AS store_id, min(batch_date) AS first_batch_date
FROM offer_products WHERE batch_date <= {S.lit_date(S.D)} GROUP BY 1, 2
"""
