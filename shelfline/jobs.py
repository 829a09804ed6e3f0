"""Runnable jobs: each takes a SparkSession and the folder holding the raw
tables (`<folder>/<name>.parquet`) and returns the job's DataFrame with the
default parameters of a daily run (business day D from the config).

These are the entry points a scheduler calls; the plan functions they wrap
take DataFrames and explicit parameters and can be composed freely.
Stateful jobs (batch publication, merges, streams) keep their tables in a
fresh folder under the session's `spark.checkpoint.dir`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfline.config import DEFAULT_CONFIG as CFG
from shelfline.operators.merge import KeyedTable
from shelfline.plans import (erp_offers, facts, market, master, orders, price_import, prices,
                             promotions, publish, replenishment, reviews, rules, sourcing, state)
from shelfline.sources.tables import Tables


def _t(spark: SparkSession, folder: str) -> Tables:
    return Tables(spark, folder)


# Shared rules as table jobs.

def normalize_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Checked keys of all parties and items; those with a wrong digit are set aside in a table too."""
    t = _t(spark, folder)
    keys = rules.normalize_keys(t.parties, t.products)
    KeyedTable(spark, state.fresh_root(spark, "keys"), "wrong_digits", keys.schema).replace_all(rules.wrong_digits(keys))
    return keys


def normalize_dates(spark: SparkSession, folder: str) -> DataFrame:
    return rules.normalize_dates(_t(spark, folder).products)


def assortment_chain(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return rules.assortment_chain_view(t.products, t.positions, CFG.business_day)


def assortment_store(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return rules.assortment_store_view(t.products, t.positions, CFG.business_day)


def store_exclusion(spark: SparkSession, folder: str) -> DataFrame:
    return rules.store_exclusion_view(_t(spark, folder).positions)


def virtual_store_remap(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return rules.virtual_store_remap(t.positions, t.products, t.parties)


def physical_store_remap(spark: SparkSession, folder: str) -> DataFrame:
    return rules.physical_store_remap(_t(spark, folder).approved_prices)


def price_asof(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return rules.price_asof(t.positions, t.prices, CFG.business_day)


def active_offer_asof(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return rules.active_offer_asof(t.daily_sales, t.prices)


# Master-data feeds.

def locations_feed(spark: SparkSession, folder: str) -> DataFrame:
    return master.locations_feed(_t(spark, folder).parties)


def suppliers_feed(spark: SparkSession, folder: str) -> DataFrame:
    return master.suppliers_feed(_t(spark, folder).parties)


def regions_feed(spark: SparkSession, folder: str) -> DataFrame:
    return master.regions_feed(_t(spark, folder).parties)


def brands_feed(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return master.brands_feed(t.products, t.positions, CFG.business_day)


def item_feed(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return master.item_feed(t.products, t.positions, CFG.business_day)


def item_barcodes_feed(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return master.item_barcodes_feed(t.products, t.positions, CFG.business_day)


def item_store_feed(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return master.item_store_feed(t.positions, t.products, t.parties, t.prices, CFG.business_day)


def merch_hierarchy_feed(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return master.merch_hierarchy_feed(t.products, t.positions, CFG.business_day)


def cost_prices(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return master.cost_prices(t.positions, t.products, t.parties, CFG.business_day)


def price_relations_feed(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return master.price_relations_feed(t.positions, t.products, t.parties, CFG.business_day)


def seasons_feed(spark: SparkSession, folder: str) -> DataFrame:
    return master.seasons_feed(_t(spark, folder).market_records)


def _published(t: Tables) -> DataFrame:
    return master.published_items(t.products, t.positions, CFG.business_day)


def substitute_override(spark: SparkSession, folder: str) -> DataFrame:
    """Items selected for feeds under each of the three substitute modes."""
    t = _t(spark, folder)
    return sourcing.item_substitutes(t.products, t.positions, t.item_records, CFG.business_day)


def sourcing_feed(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return sourcing.sourcing_feed(t.products, t.positions, t.parties, t.item_records, t.trade_records,
                                  CFG.business_day)


def review_calendar(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return sourcing.review_calendar(t.products, t.positions, t.parties, t.item_records, t.market_records,
                                    CFG.business_day, _published(t))


def item_components_feed(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return sourcing.item_components_feed(t.item_records, _published(t))


def item_store_tax_feed(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return sourcing.item_store_tax_feed(t.products, t.positions, t.parties, t.item_records, t.store_records,
                                        CFG.business_day)


# Competitors and the ERP's own offers.

def competitor_prices_feed(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return market.competitor_prices_feed(t.market_records, _published(t), CFG.business_day)


def competitor_price_delta(spark: SparkSession, folder: str) -> DataFrame:
    """What D sends after a first run on D-1: that run's old surveys are not sent again."""
    t, root = _t(spark, folder), state.fresh_root(spark, "competitor-prices")
    for day in (CFG.business_day - dt.timedelta(days=1), CFG.business_day):
        surveys = market.competitor_prices_feed(t.market_records, _published(t), day)
        delta = market.send_competitor_prices(spark, root, surveys, day)
    return delta


def competitor_price_position(spark: SparkSession, folder: str) -> DataFrame:
    return market.competitor_price_position(competitor_prices_feed(spark, folder), price_asof(spark, folder),
                                            CFG.business_day)


def offer_headers_feed(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return market.offer_headers_feed(t.trade_records, t.market_records, _published(t), CFG.business_day)


def offer_items_feed(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return market.offer_items_feed(t.trade_records, t.market_records, _published(t), t.parties, CFG.business_day)


# Stock and sales feeds.

def sales_daily(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return facts.sales_daily(t.daily_sales, t.products, t.positions, t.prices, CFG.business_day)


def sales_pos(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return facts.sales_pos(t.receipts, t.receipt_lines, t.products, t.positions, t.prices,
                           CFG.business_day)


def stock_current(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return facts.stock_current(t.positions, t.products, t.parties, CFG.business_day)


def stock_cover_days(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return facts.stock_cover_days(t.positions, t.daily_sales, t.parties, CFG.business_day)


def till_sales_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return facts.till_sales_reconciliation(t.receipts, t.receipt_lines, t.daily_sales)


def stock_history(spark: SparkSession, folder: str) -> DataFrame:
    """Stock of the days before yesterday that the daily stock table holds."""
    t, day = _t(spark, folder), CFG.business_day
    return facts.stock_history(t.store_records, t.positions, t.products, t.parties,
                               day - dt.timedelta(days=7), day - dt.timedelta(days=2), day)


def sales_markdown_components(spark: SparkSession, folder: str) -> DataFrame:
    """Markdown sales of D-31 to D-1 by recipe component: D-1 from tills, earlier days from the aggregate."""
    t, day = _t(spark, folder), CFG.business_day
    past = facts.daily_sales_in_range(t.daily_sales, day - dt.timedelta(days=CFG.sales_days_back),
                                      day - dt.timedelta(days=2))
    tills = facts.till_sales_measures(t.receipts, t.receipt_lines, day - dt.timedelta(days=1))
    return facts.sales_markdown_components(past.unionByName(tills), t.products, t.positions, t.item_records, day)


# Reports.

def weekly_budget(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return reviews.weekly_budget(t.products, t.positions, t.parties, t.store_records, CFG.business_day)


def budget_attainment(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return reviews.budget_attainment(t.store_records, t.daily_sales, t.products, CFG.business_day)


def stock_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return reviews.stock_reconciliation(t.store_records, t.daily_sales, t.trade_records)


def shelf_label_changes(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return reviews.shelf_label_changes(t.prices, t.positions, CFG.business_day)


def offer_uplift(spark: SparkSession, folder: str) -> DataFrame:
    t, day = _t(spark, folder), CFG.business_day
    return reviews.offer_uplift(t.prices, t.daily_sales, day - dt.timedelta(days=31), day - dt.timedelta(days=1))


def price_elasticity(spark: SparkSession, folder: str) -> DataFrame:
    return reviews.price_elasticity(_t(spark, folder).daily_sales, dt.date(2024, 5, 31), dt.date(2024, 6, 30))


def double_claimed_rebates(spark: SparkSession, folder: str) -> DataFrame:
    return reviews.double_claimed_rebates(sellout_settlement(spark, folder))


# Price feeds.

def fixed_prices_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return prices.fixed_prices_snapshot(t.products, t.positions, t.prices, CFG.business_day)


def fixed_price_changes(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return prices.fixed_price_changes(t.products, t.positions, t.prices, CFG.business_day)


def fixed_price_state(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return prices.fixed_price_state(t.products, t.positions, t.prices,
                                    dt.date(2024, 6, 1), CFG.business_day)


def fixed_price_diffs(spark: SparkSession, folder: str) -> DataFrame:
    """The daily add/update/delete diffs of the fixed-price snapshot over the month to D."""
    t = _t(spark, folder)
    return prices.fixed_price_diffs(t.products, t.positions, t.prices, dt.date(2024, 6, 1),
                                    CFG.business_day)


def retail_prices_feed(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return prices.retail_prices_feed(t.prices, t.positions, t.products, CFG.business_day)


# Inbound batches and promotions.

def read_batches(spark: SparkSession, folder: str) -> DataFrame:
    return promotions.read_batches(_t(spark, folder).approved_prices, CFG.business_day, "all")


def batch_status(spark: SparkSession, folder: str) -> DataFrame:
    """Row count and accepted/failed status of each approved-price batch of the week to D."""
    return promotions.batch_status(_t(spark, folder).approved_prices, dt.date(2024, 6, 24),
                                   CFG.business_day)


def load_approved_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Load a week of approved-price batches into a fresh history table."""
    t = _t(spark, folder)
    return state.load_approved_prices(spark, state.fresh_root(spark, "approved-prices"),
                                      t.approved_prices, dt.date(2024, 6, 24), CFG.business_day)


def load_offers(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return state.load_offers(spark, state.fresh_root(spark, "offers"), t.offers, CFG.business_day)


def load_offer_stores(spark: SparkSession, folder: str) -> DataFrame:
    """The offer-store history after the offer-product batches up to D."""
    return state.load_offer_stores(spark, state.fresh_root(spark, "offer-stores"),
                                   _t(spark, folder).offer_products, CFG.business_day)


def load_offer_reference_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Campaign events and sub-events after the offer batches up to D."""
    return state.load_offer_reference_batches(spark, state.fresh_root(spark, "events"),
                                              _t(spark, folder).offers, CFG.business_day)


def load_offer_rebates(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return state.load_offer_rebates(spark, state.fresh_root(spark, "offer-rebates"),
                                    t.offer_products, CFG.business_day)


def offer_price_calendar(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    day = CFG.business_day - dt.timedelta(days=1)
    return promotions.offer_price_calendar(t.approved_prices, t.offers, t.products, t.positions,
                                           t.prices, day)


def offer_price_calendar_backfill(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return promotions.offer_price_calendar(t.approved_prices, t.offers, t.products, t.positions,
                                           t.prices, dt.date(2024, 6, 23), dt.date(2024, 6, 30))


def promo_sales(spark: SparkSession, folder: str) -> DataFrame:
    """D's promotional sales, merged into a fresh table."""
    return state.merge_promo_sales(spark, state.fresh_root(spark, "promo-sales"), _t(spark, folder).discount_log,
                                   CFG.business_day)


def promo_sales_replay(spark: SparkSession, folder: str) -> DataFrame:
    """The promotional-sales table as daily runs from D-29 to D would have left it."""
    return promotions.promo_sales_replay(_t(spark, folder).discount_log,
                                         CFG.business_day - dt.timedelta(days=29), CFG.business_day)


def sellout_settlement(spark: SparkSession, folder: str) -> DataFrame:
    """The rebates owed as of D, merged into a fresh settlement table."""
    t = _t(spark, folder)
    day = CFG.business_day
    cal = promotions.offer_price_calendar(t.approved_prices, t.offers, t.products, t.positions,
                                          t.prices, day - dt.timedelta(days=8),
                                          day - dt.timedelta(days=1))
    return state.settle_sellout(spark, state.fresh_root(spark, "settlement"), cal,
                                promotions.promo_sales(t.discount_log, day), t, day)


def promo_settlement(spark: SparkSession, folder: str) -> DataFrame:
    """The settlement chain for D, writing its three tables under a fresh folder."""
    return state.promo_settlement(spark, state.fresh_root(spark, "settlement"), _t(spark, folder),
                                  CFG.business_day)


def supplier_rebate_statement(spark: SparkSession, folder: str) -> DataFrame:
    return promotions.supplier_rebate_statement(sellout_settlement(spark, folder))


# Replenishment documents from the next order-quantity batch.

def _intake(t: Tables, cfg=CFG) -> DataFrame:
    return replenishment.load_order_quantities(t.order_quantities, t.products, cfg.business_day,
                                               0, cfg)


def _transfer_lines(t: Tables) -> DataFrame:
    intake = _intake(t)
    numbers, _ = replenishment.allocate_numbers(
        replenishment.transfer_groups(intake, t.products), ["warehouse", "store"], 1)
    return replenishment.transfer_order_lines(intake, t.products, t.parties, t.positions, numbers)


def load_order_quantities(spark: SparkSession, folder: str) -> DataFrame:
    """Take in the next order-quantity batch of D into a fresh intake table."""
    t = _t(spark, folder)
    return state.take_next_order_batch(spark, state.fresh_root(spark, "intake"), t.order_quantities,
                                       t.products, CFG.business_day)


def allocate_numbers(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    numbers, _ = replenishment.allocate_numbers(
        replenishment.transfer_groups(_intake(t), t.products), ["warehouse", "store"], 1)
    return numbers


def transfer_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Transfer order lines of the next batch, written with their headers under a fresh folder."""
    return state.write_transfer_orders(spark, state.fresh_root(spark, "transfers"), _transfer_lines(_t(spark, folder)),
                                       CFG.business_day, 1)[0]


def transfer_order_headers(spark: SparkSession, folder: str) -> DataFrame:
    return state.write_transfer_orders(spark, state.fresh_root(spark, "transfers"), _transfer_lines(_t(spark, folder)),
                                       CFG.business_day, 1)[1]


def transfer_picking(spark: SparkSession, folder: str) -> DataFrame:
    return replenishment.transfer_picking(_transfer_lines(_t(spark, folder)), CFG.business_day)


def mark_processed(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return replenishment.mark_processed(_intake(t), t.products, CFG.business_day)


def crossdock_proposals(spark: SparkSession, folder: str) -> DataFrame:
    """Cross-dock proposal lines of the next batch, taking in the cross-dock supply mode."""
    t = _t(spark, folder)
    cfg = CFG.replace(admitted_supply_modes=CFG.crossdock_supply_modes)
    return replenishment.proposal_lines(_intake(t, cfg), t.products, "warehouse", cfg)


def direct_purchase_proposals(spark: SparkSession, folder: str) -> DataFrame:
    """Direct-delivery proposal lines of the next batch, taking in the direct supply modes."""
    t = _t(spark, folder)
    cfg = CFG.replace(admitted_supply_modes=CFG.direct_supply_modes)
    return replenishment.proposal_lines(_intake(t, cfg), t.products, "store", cfg)


def replenishment_orders(spark: SparkSession, folder: str) -> DataFrame:
    """The whole replenishment run for D into a fresh folder; one row per document."""
    return state.replenishment_orders(spark, state.fresh_root(spark, "replenishment"),
                                      _t(spark, folder), CFG.business_day)


# Purchase and transfer documents.

def _documents(feed, spark: SparkSession, folder: str) -> DataFrame:
    """One order feed for D over the raw tables."""
    t, day = _t(spark, folder), CFG.business_day
    return feed(t.trade_records, orders.order_items(t.products, t.positions, day), t.parties, day)


def po_open_headers(spark: SparkSession, folder: str) -> DataFrame:
    return _documents(orders.po_open_headers, spark, folder)


def po_open_lines(spark: SparkSession, folder: str) -> DataFrame:
    return _documents(orders.po_open_lines, spark, folder)


def po_shipments(spark: SparkSession, folder: str) -> DataFrame:
    return _documents(orders.po_shipments, spark, folder)


def po_closed_documents(spark: SparkSession, folder: str) -> DataFrame:
    return _documents(orders.po_closed_documents, spark, folder)


def po_receipts(spark: SparkSession, folder: str) -> DataFrame:
    return _documents(orders.po_receipts, spark, folder)


def transfer_open_documents(spark: SparkSession, folder: str) -> DataFrame:
    return _documents(orders.transfer_open_documents, spark, folder)


def transfer_shipments(spark: SparkSession, folder: str) -> DataFrame:
    return _documents(orders.transfer_shipments, spark, folder)


def transfer_closed_documents(spark: SparkSession, folder: str) -> DataFrame:
    return _documents(orders.transfer_closed_documents, spark, folder)


def transfer_receipts(spark: SparkSession, folder: str) -> DataFrame:
    return _documents(orders.transfer_receipts, spark, folder)


def supplier_delivery_performance(spark: SparkSession, folder: str) -> DataFrame:
    return orders.supplier_delivery_performance(
        po_closed_documents(spark, folder), po_receipts(spark, folder), _t(spark, folder).parties)


def invoice_order_match(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return orders.invoice_order_match(t.trade_records, t.parties, CFG.business_day)


def order_documents_export(spark: SparkSession, folder: str) -> DataFrame:
    """Publish D's order documents on an empty audit; the audit rows of the run."""
    return export_order_documents(spark, state.fresh_root(spark, "order-documents"), _t(spark, folder),
                                  CFG.business_day)


def export_order_documents(spark: SparkSession, root: str, t: Tables, day: dt.date) -> DataFrame:
    """Publish the order documents of `day`, closed orders before the receipts
    that are filtered on them, and return the audit rows of these feeds.

    Each feed is written and audited before the next begins, so a failure
    keeps the record of what was sent and none of the feed that failed.  The
    published items are worked out once and written for all nine feeds.
    """
    from pyspark.sql import functions as F

    items = orders.order_items(t.products, t.positions, day)
    items = KeyedTable(spark, root, "order_items", items.schema).replace_all(items)
    trade, parties = t.trade_records, t.parties

    def send(feed, *more):
        return publish.publish(spark, root, feed.__name__, feed(trade, items, parties, day, *more), [day])

    purchases = send(orders.po_closed_documents)
    for feed in (orders.po_open_headers, orders.po_open_lines, orders.po_shipments):
        send(feed)
    send(orders.po_receipts, purchases)
    transfers = send(orders.transfer_closed_documents)
    for feed in (orders.transfer_open_documents, orders.transfer_shipments):
        send(feed)
    send(orders.transfer_receipts, transfers)
    return publish.audit_table(spark, root).read().filter(
        F.col("feed").isin([f.__name__ for f in ORDER_FEEDS])
    ).select("feed", F.col("sale_date").alias("run_date"), "row_count", "send_count")


ORDER_FEEDS = (orders.po_closed_documents, orders.po_open_headers, orders.po_open_lines, orders.po_shipments,
               orders.po_receipts, orders.transfer_closed_documents, orders.transfer_open_documents,
               orders.transfer_shipments, orders.transfer_receipts)


# ERP offers created from the optimiser's simple offers.

def create_offers(spark: SparkSession, folder: str) -> DataFrame:
    """ERP offers created on D under a fresh folder, with their items, item list and stores."""
    return state.create_erp_offers(spark, state.fresh_root(spark, "erp-offers"), _t(spark, folder), CFG.business_day)


def _written_with_offers(spark: SparkSession, folder: str, name: str, columns: StructType) -> DataFrame:
    """A table that creating D's ERP offers writes beside them."""
    root = state.fresh_root(spark, "erp-offers")
    state.create_erp_offers(spark, root, _t(spark, folder), CFG.business_day)
    return KeyedTable(spark, root, name, columns).read()


def offer_items(spark: SparkSession, folder: str) -> DataFrame:
    return _written_with_offers(spark, folder, "offer_items", erp_offers.OFFER_ITEM_SCHEMA)


def offer_stores(spark: SparkSession, folder: str) -> DataFrame:
    return _written_with_offers(spark, folder, "offer_stores", erp_offers.OFFER_STORE_SCHEMA)


def offer_import(spark: SparkSession, folder: str) -> DataFrame:
    """The day's offer load into a fresh folder: history, rebates, ERP offers."""
    return state.offer_import(spark, state.fresh_root(spark, "offer-import"), _t(spark, folder),
                              CFG.business_day)


# Approved regular prices written back into the store price table.

def approved_price_import(spark: SparkSession, folder: str) -> DataFrame:
    """The store price table after writing back D's approved regular prices."""
    return state.approved_price_import(spark, state.fresh_root(spark, "price-import"),
                                       _t(spark, folder), CFG.business_day)


def price_change_journal(spark: SparkSession, folder: str) -> DataFrame:
    """The price change journal after D's write-back on an empty journal."""
    root = state.fresh_root(spark, "price-import")
    state.approved_price_import(spark, root, _t(spark, folder), CFG.business_day)
    return state.price_change_journal(spark, root)


def keyed_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """D's winning approved regular prices upserted into the price table under
    each merge variant, tagged by `variant`: the write-back itself (price
    only), insert-only, update-only, and tombstones (a price of zero or less
    withdraws the key)."""
    from pyspark.sql import functions as F
    from shelfline.operators.merge import upsert

    t = _t(spark, folder)
    winners = price_import.approved_regular_prices(t.approved_prices, t.positions, CFG.business_day)
    source = price_import.price_rows(winners)
    target = t.prices
    key = price_import.PRICE_KEY
    variants = {
        "update_price": upsert(target, source, key, update_cols=["pre_preco"]),
        "insert_only": upsert(target, source, key, update=False),
        "update_only": upsert(target, source, key, update_cols=["pre_preco"], insert=False),
        "tombstone": upsert(target, source.withColumn("withdrawn", F.col("pre_preco") <= 0), key,
                            update_cols=["pre_preco"], delete_col="withdrawn"),
    }
    out = None
    for name, df in variants.items():
        df = df.withColumn("variant", F.lit(name))
        out = df if out is None else out.unionByName(df)
    return out


def replace_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """The approved-price history after loading the week to D and then D's
    batches again: reloaded batches replace their own rows, so the history
    equals a single load."""
    t = _t(spark, folder)
    root = state.fresh_root(spark, "approved-prices")
    day = CFG.business_day
    state.load_approved_prices(spark, root, t.approved_prices, day - dt.timedelta(days=7), day)
    return state.load_approved_prices(spark, root, t.approved_prices, day, day)


# Publishing feeds as numbered batches with control totals.

def sales_days(day: dt.date = CFG.business_day) -> list[dt.date]:
    """The sale days a dispatch re-sends: D-31 to D-1."""
    return [day - dt.timedelta(days=k) for k in range(CFG.sales_days_back, 0, -1)]


def sales_feed_rows(t: Tables, day: dt.date) -> DataFrame:
    """The sales feed of D-31..D-1: aggregate rows for the earlier days, till rows for D-1."""
    return facts.sales_daily(t.daily_sales, t.products, t.positions, t.prices, day).unionByName(
        facts.sales_pos(t.receipts, t.receipt_lines, t.products, t.positions, t.prices, day))


def sales_by_offer(spark: SparkSession, folder: str) -> DataFrame:
    """Promotional units and value per offer and day over the whole sales feed."""
    return facts.sales_by_offer(sales_feed_rows(_t(spark, folder), CFG.business_day))


def publish_sales_feed(spark: SparkSession, root: str, t: Tables, day: dt.date) -> DataFrame:
    """Publish the sales feed, one batch per sale day, audited per day."""
    return publish.publish(spark, root, "sales", sales_feed_rows(t, day), sales_days(day),
                           "sale_date", "sales_value")


def publish_stock_feed(spark: SparkSession, root: str, t: Tables, day: dt.date) -> DataFrame:
    """Publish yesterday's stock as one batch, audited with value 0."""
    rows = facts.stock_current(t.positions, t.products, t.parties, day)
    return publish.publish(spark, root, "stock", rows, [day - dt.timedelta(days=1)], "stock_date")


def sales_feed_export(spark: SparkSession, folder: str) -> DataFrame:
    return publish_sales_feed(spark, state.fresh_root(spark, "dispatch"), _t(spark, folder),
                              CFG.business_day)


def stock_feed_export(spark: SparkSession, folder: str) -> DataFrame:
    return publish_stock_feed(spark, state.fresh_root(spark, "dispatch"), _t(spark, folder),
                              CFG.business_day)


def feed_audit(spark: SparkSession, folder: str) -> DataFrame:
    """The audit table after one sales publication for D on an empty audit."""
    root = state.fresh_root(spark, "dispatch")
    publish_sales_feed(spark, root, _t(spark, folder), CFG.business_day)
    return publish.audit_table(spark, root).read()


def publish_batch(spark: SparkSession, folder: str) -> DataFrame:
    """The item master published twice for D: the second send is batch 2."""
    root = state.fresh_root(spark, "dispatch")
    for _ in range(2):
        out = publish.publish(spark, root, "items", item_feed(spark, folder), [CFG.business_day])
    return out


# The daily outbound dispatch.  Each entry: feed name and its rows for a run day, in the order in which
# the receiving system needs them.  Price changes, sales and stock have steps of their own.
DISPATCH = [
    ("seasons", lambda t, day: master.seasons_feed(t.market_records)),
    ("brands", lambda t, day: master.brands_feed(t.products, t.positions, day)),
    ("locations", lambda t, day: master.locations_feed(t.parties)),
    ("suppliers", lambda t, day: master.suppliers_feed(t.parties)),
    *[(f"merch_level_{level}", lambda t, day, level=level: master.merch_hierarchy_feed(t.products, t.positions, day).filter(
        f"level = {level}")) for level in range(1, 6)],
    ("item_store_taxes", lambda t, day: sourcing.item_store_tax_feed(
        t.products, t.positions, t.parties, t.item_records, t.store_records, day)),
    ("regions", lambda t, day: master.regions_feed(t.parties)),
    ("item_stores", lambda t, day: master.item_store_feed(t.positions, t.products, t.parties, t.prices, day)),
    ("items", lambda t, day: master.item_feed(t.products, t.positions, day)),
    ("item_barcodes", lambda t, day: master.item_barcodes_feed(t.products, t.positions, day)),
    ("cost_prices", lambda t, day: master.cost_prices(t.positions, t.products, t.parties, day)),
    ("fixed_prices", None),
    ("retail_prices", lambda t, day: prices.retail_prices_feed(t.prices, t.positions, t.products, day)),
    ("competitor_prices", None),
    ("price_relations", lambda t, day: master.price_relations_feed(t.positions, t.products, t.parties, day)),
    ("stock", None),
    ("sales", None),
    ("weekly_budget", lambda t, day: reviews.weekly_budget(t.products, t.positions, t.parties, t.store_records, day)),
]


def dispatch(spark: SparkSession, root: str, folder: str, day: dt.date = CFG.business_day) -> DataFrame:
    """Publish every scheduled feed of `day` in order, each with its audit rows, and return the audit.

    A feed begins once the one before it is published and audited, so a failure
    keeps what was sent and none of what follows.  Fixed and competitor prices
    are sent as changes against what `root` says was sent before.
    """
    t = _t(spark, folder)
    special = {
        "fixed_prices": lambda: state.publish_fixed_prices(spark, root, t, day),
        "competitor_prices": lambda: publish.publish(spark, root, "competitor_prices", market.send_competitor_prices(
            spark, root, market.competitor_prices_feed(
                t.market_records, master.published_items(t.products, t.positions, day), day), day), [day]),
        "stock": lambda: publish_stock_feed(spark, root, t, day),
        "sales": lambda: publish_sales_feed(spark, root, t, day),
    }
    for name, rows in DISPATCH:
        if name in special:
            special[name]()
        else:
            value = "profit_budget" if name == "weekly_budget" else None
            publish.publish(spark, root, name, rows(t, day), [day], value_col=value)
    return publish.audit_table(spark, root).read()


def full_dispatch(spark: SparkSession, folder: str) -> DataFrame:
    return dispatch(spark, state.fresh_root(spark, "dispatch"), folder)


# Conformed reads with a quarantine.

def read_conformed(spark: SparkSession, folder: str) -> DataFrame:
    """The daily sales aggregate conformed; failing rows go to a quarantine table."""
    from shelfline.sources import conformed

    t = _t(spark, folder)
    checked = conformed.checked_daily_sales(t.daily_sales, t.products, t.parties)
    root = state.fresh_root(spark, "conformed")
    KeyedTable(spark, root, "quarantine_daily_sales", conformed.QUARANTINE_SCHEMA).replace_all(
        conformed.quarantined(checked))
    return conformed.conformed(checked)


def quarantine_daily_sales(spark: SparkSession, folder: str) -> DataFrame:
    """The daily-sales rows the conformed read sets aside, each with its first failing check."""
    from shelfline.sources import conformed

    t = _t(spark, folder)
    return conformed.quarantined(conformed.checked_daily_sales(t.daily_sales, t.products, t.parties))
