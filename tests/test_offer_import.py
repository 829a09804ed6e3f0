"""A second offer import of the same day numbers nothing twice and leaves
every table as it was."""

from __future__ import annotations

import tempfile

from shelfline.config import DEFAULT_CONFIG as CFG
from shelfline.operators.merge import KeyedTable
from shelfline.plans import erp_offers as E
from shelfline.plans import state
from shelfline.sources.tables import Tables

from table_checks import folder, rows_of_spark


def test_offer_import_twice(spark):
    root = tempfile.mkdtemp(prefix="offer-import-", dir="/tmp")
    t = Tables(spark, folder("odd"))
    first = rows_of_spark(state.offer_import(spark, root, t, CFG.business_day))
    offers = KeyedTable(spark, root, "erp_offers", E.ERP_OFFER_SCHEMA, ["erp_offer"])
    items = KeyedTable(spark, root, "offer_items", E.OFFER_ITEM_SCHEMA)
    created, item_rows = rows_of_spark(offers.read()), rows_of_spark(items.read())
    assert created and item_rows
    second = rows_of_spark(state.offer_import(spark, root, t, CFG.business_day))
    assert second == first
    assert rows_of_spark(offers.read()) == created
    assert rows_of_spark(items.read()) == item_rows
