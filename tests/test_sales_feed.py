"""The sales feed from the daily aggregate on small tables worked out by hand."""

from __future__ import annotations

import datetime as dt
import re
from decimal import Decimal as N

from shelfline.plans import facts

from table_checks import build


def test_copies_of_a_sales_row_are_published_once_without_a_shuffle_of_their_own(spark):
    sale = {"dia": 1240610, "filial": 1, "produto": 7, "vda_vlr": N(6), "vda_qtd": N(2)}
    back = {"dia": 1240611, "filial": 1, "produto": 7, "vda_dev_vlr": N(3), "vda_dev_qtd": N(1)}
    sales = [sale, sale, back, back, sale | {"dia": 1240612, "vda_vlr": N(0)}, sale | {"filial": None}, sale | {"produto": 8}]
    items = [{"prod": 7, "tp": 1, "linha": "1", "sailin": 0, "dep": 1}]
    offer = {"pre_tipo": "O", "pre_loja": 1, "pre_cod_item": 7, "pre_dat_inicio": 1240611, "pre_dat_fim": 0, "pre_prioridade": 1, "pre_cod_oferta": 5}
    got = facts.sales_daily(build(spark, "daily_sales", sales), build(spark, "products", items),
                            build(spark, "positions", [{"prod": 7, "filial": 19, "estqqtd": N(1)}]),
                            build(spark, "prices", [offer]), dt.date(2024, 7, 1))
    assert sorted((r.sale_date.day, r.sales_value, r.sales_qty, r.return_value, r.return_qty, r.offer_id) for r in got.collect()) == [
        (10, 6, 2, 0, 0, None), (11, 0, 0, 3, 1, "5")]
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert not [keys for keys in re.findall(r"hashpartitioning\((.*)", plan) if "vda_" in keys]
