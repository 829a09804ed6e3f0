"""Parent-child price links on small tables built here."""

from __future__ import annotations

from decimal import Decimal

from shelfline.plans.master import price_relations_feed
from shelfline.schemas import TABLES


def table(spark, name, rows):
    return spark.createDataFrame([tuple(r.get(c) for c in TABLES[name].fieldNames()) for r in rows], TABLES[name])


def test_configured_links_and_pharmacy_families(spark):
    item = {"tp": 1, "linha": "10", "marcaprop": "N", "sailin": 0, "cod_saz": 0}
    products = table(spark, "products", [item | {"prod": 11, "dep": 1}, item | {"prod": 12, "dep": 1},
                                         item | {"prod": 13, "dep": 3, "pai": 116}])
    positions = table(spark, "positions", [
        {"prod": 11, "filial": 51}, {"prod": 12, "filial": 51}, {"prod": 11, "filial": 78}, {"prod": 13, "filial": 78}])
    parties = table(spark, "parties", [{"codigo": 5, "digito": 1, "tipofilial": "L"},
                                       {"codigo": 7, "digito": 8, "tipofilial": "L"}])
    links = spark.createDataFrame([(116, 124, Decimal(50), None)],
                                  "cod_prod_rms long, cod_propor long, perc_propor decimal(9,2), use_price_point_sku string")
    got = price_relations_feed(positions, products, parties, links=links).collect()
    # Only store 5 has both linked items; the pharmacy item moves to its virtual store.
    assert sorted(tuple(r) for r in got) == [("51", "116", "124", "A", Decimal(50), "Y"),
                                             ("6076", "132", "116", "A", Decimal(100), "Y")]
