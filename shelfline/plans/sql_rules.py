"""The shared rules written as plain SQL text (DuckDB dialect).

Each job module states what its job returns as a SQL constant built from
these fragments, so a job can be checked against an independent statement
of its contract over the same tables.
"""

from __future__ import annotations

import datetime as dt

D = dt.date(2024, 7, 1)


def lit_date(day: dt.date) -> str:
    return f"DATE '{day.isoformat()}'"


def d7(day: dt.date) -> int:
    return (day.year - 1900) * 10000 + day.month * 100 + day.day


def check_digit(x: str, digits: int = 15) -> str:
    """Modulo-11 check digit of the integer expression `x` (weights 2, 3, ... from the right)."""
    terms = " + ".join(f"((CAST({x} AS BIGINT) // {10 ** i}) % 10) * {i + 2}" for i in range(digits))
    return f"(CASE WHEN (({terms}) % 11) < 2 THEN 0 ELSE 11 - (({terms}) % 11) END)"


def full(x: str) -> str:
    return f"(CAST({x} AS BIGINT) * 10 + {check_digit(x)})"


def d7_date(x: str) -> str:
    return (f"(CASE WHEN {x} IS NULL OR {x} = 0 THEN NULL ELSE CAST(try_strptime("
            f"lpad(CAST({x} + 19000000 AS VARCHAR), 8, '0'), '%Y%m%d') AS DATE) END)")


def d6_text(x: str) -> str:
    yy = f"({x} % 100)"
    year = f"(CASE WHEN {yy} < 50 THEN {yy} + 2000 ELSE {yy} + 1900 END)"
    return f"lpad(CAST({year} * 10000 + (({x} // 100) % 100) * 100 + ({x} // 10000) AS VARCHAR), 8, '0')"


def d6_date(x: str) -> str:
    return (f"(CASE WHEN {x} IS NULL OR {x} = 0 THEN NULL ELSE "
            f"CAST(try_strptime({d6_text(x)}, '%Y%m%d') AS DATE) END)")


def d6_bad(x: str) -> str:
    return (f"(CASE WHEN {x} IS NULL OR {x} = 0 THEN false ELSE "
            f"try_strptime({d6_text(x)}, '%Y%m%d') IS NULL END)")


def int_id(x: str) -> str:
    """Integer value of an id sent as text with blanks and leading zeros."""
    return f"TRY_CAST(trim({x}) AS BIGINT)"


def item_tests(i: str = "i") -> str:
    """Type, line and not-markdown tests on item alias `i`."""
    return (f"{i}.tp IN (1, 3, 6) AND coalesce({i}.linha NOT IN ('82', '94'), false) "
            f"AND NOT coalesce({i}.tp = 3 AND {i}.marcaprop = '5', false)")


def active_test(stock: str, last_sale: str, day: dt.date, i: str = "i") -> str:
    return (f"({i}.sailin = 0 OR coalesce({i}.cod_saz, 0) > 0 OR coalesce({stock} >= 1, false) "
            f"OR coalesce(date_diff('day', {last_sale}, {lit_date(day)}) < 365, false))")


def assorted_positions(day: dt.date = D) -> str:
    """Positions joined to their item that pass the store assortment test."""
    return (f"SELECT p.prod, p.filial, p.estqqtd, p.cm, p.dt_ult_fat, p.bloqueio, p.ep, i.dep, i.tp, "
            f"i.sailin, i.cod_saz, i.pp, i.forn, i.deposito, i.embtrf, i.sa, i.sec "
            f"FROM positions p JOIN products i ON p.prod = i.prod "
            f"WHERE {item_tests('i')} AND {active_test('p.estqqtd', 'p.dt_ult_fat', day, 'i')}")


def assorted_items(day: dt.date = D) -> str:
    """Items passing the chain-wide test, with stock and last sale."""
    return (f"SELECT i.*, coalesce(r.stock, 0) AS stock, r.last_sale FROM products i LEFT JOIN "
            f"(SELECT prod, sum(estqqtd) AS stock, max(dt_ult_fat) AS last_sale FROM positions "
            f"WHERE estqqtd >= 0 GROUP BY prod) r ON i.prod = r.prod "
            f"WHERE {item_tests('i')} AND {active_test('coalesce(r.stock, 0)', 'r.last_sale', day, 'i')}")


def v84(filial: str, dep: str) -> str:
    base = f"({filial} // 10)"
    return (f"(CASE WHEN {dep} = 3 AND {base} BETWEEN 1 AND 100 AND {base} <> 84 "
            f"THEN {full(f'{base} + 600')} ELSE {filial} END)")


def vlv(filial: str, dep: str, nature: str) -> str:
    base = f"({filial} // 10)"
    return (f"(CASE WHEN {dep} = 3 AND {base} BETWEEN 1 AND 100 AND coalesce({nature} <> 'LV', false) "
            f"THEN {full(f'{base} + 600')} ELSE {filial} END)")


def price_winner(kind: str, day: dt.date, value: str = "pre_preco", store_filter: str = "") -> str:
    """One winning row per (pre_loja, pre_cod_item) of `kind` in force on `day`."""
    n = d7(day)
    extra = f" AND {store_filter}" if store_filter else ""
    return (f"SELECT pre_loja, pre_cod_item, {value} AS value, pre_dat_inicio FROM ("
            f"SELECT *, row_number() OVER (PARTITION BY pre_loja, pre_cod_item ORDER BY pre_dat_inicio DESC, "
            f"pre_prioridade DESC, {value} DESC NULLS LAST) AS rn FROM prices WHERE pre_tipo = '{kind}' "
            f"AND pre_nivel = 1 AND pre_dat_inicio <= {n} AND (pre_dat_fim = 0 OR pre_dat_fim >= {n}){extra}"
            f") WHERE rn = 1")


def offer_winner(keys: str) -> str:
    """ERP offer number in force per row of `keys` (dia, filial, produto), 0 when none."""
    return (f"SELECT k.dia, k.filial, k.produto, coalesce(m.pre_cod_oferta, 0) AS off FROM ({keys}) k "
            f"LEFT JOIN (SELECT k2.dia, k2.filial, k2.produto, o.pre_cod_oferta, row_number() OVER ("
            f"PARTITION BY k2.dia, k2.filial, k2.produto ORDER BY o.pre_dat_inicio DESC, o.pre_prioridade DESC, "
            f"o.pre_cod_oferta DESC) AS rn FROM ({keys}) k2 JOIN prices o ON o.pre_loja = k2.filial "
            f"AND o.pre_cod_item = k2.produto AND o.pre_tipo = 'O' AND o.pre_cod_oferta > 0 "
            f"AND o.pre_dat_inicio <= k2.dia AND (o.pre_dat_fim = 0 OR o.pre_dat_fim >= k2.dia)) m "
            f"ON m.dia = k.dia AND m.filial = k.filial AND m.produto = k.produto AND m.rn = 1")


def publish_sales(measures: str, day: dt.date = D) -> str:
    """Sales feed rows from `measures` (dia, filial, produto, v, q, rv, rq)."""
    return f"""
WITH m AS ({measures}),
a AS ({assorted_positions(day)}),
j AS (SELECT m.*, a.dep, a.cod_saz FROM m JOIN a ON a.prod = m.produto AND a.filial = {full('m.filial')}),
o AS ({offer_winner('SELECT DISTINCT dia, filial, produto FROM j')})
SELECT {d7_date('j.dia')} AS sale_date, CAST({v84(full('j.filial'), 'j.dep')} AS VARCHAR) AS location_id,
       CAST({full('j.produto')} AS VARCHAR) AS item_id,
       CAST(round(coalesce(j.v, 0), 4) AS DECIMAL(18,4)) AS sales_value,
       CAST(round(coalesce(j.q, 0), 4) AS DECIMAL(18,4)) AS sales_qty,
       CAST(round(coalesce(j.rv, 0), 4) AS DECIMAL(18,4)) AS return_value,
       CAST(round(coalesce(j.rq, 0), 4) AS DECIMAL(18,4)) AS return_qty,
       CAST(j.cod_saz AS VARCHAR) AS season,
       CASE WHEN o.off > 0 THEN 'P' ELSE 'R' END AS price_type,
       CASE WHEN o.off > 0 THEN CAST(o.off AS VARCHAR) END AS offer_id
FROM j JOIN o ON o.dia = j.dia AND o.filial = j.filial AND o.produto = j.produto
"""


def daily_measures(first: dt.date, last: dt.date) -> str:
    return (f"SELECT dia, filial, produto, vda_vlr AS v, vda_qtd AS q, vda_dev_vlr AS rv, vda_dev_qtd AS rq "
            f"FROM (SELECT DISTINCT * FROM daily_sales WHERE dia BETWEEN {d7(first)} AND {d7(last)}) "
            f"WHERE coalesce(vda_vlr, 0) > 0 OR coalesce(vda_dev_vlr, 0) > 0")


def till_measures(day: dt.date) -> str:
    return (f"SELECT l.det_data AS dia, l.det_filial AS filial, l.det_cod_item AS produto, "
            f"sum(coalesce(l.det_total, 0)) AS v, sum(coalesce(l.det_qtde, 0)) AS q, 0 AS rv, 0 AS rq "
            f"FROM receipt_lines l JOIN receipts h ON h.cap_filial = l.det_filial AND h.cap_data = l.det_data "
            f"AND h.cap_nr_pdv = l.det_nr_pdv AND h.cap_nr_cupom = l.det_nr_cupom "
            f"WHERE h.cap_data = {d7(day)} AND h.cap_cancelado <> 'S' AND h.cap_tipo_transacao IN ('1', '5') "
            f"GROUP BY 1, 2, 3")
