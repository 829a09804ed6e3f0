"""Stateful loads: inbound batches merged into keyed tables that persist
between runs, and the promotion settlement chain that writes its tables.

Every table is a `KeyedTable` under a root folder in the cluster's shared
checkpoint folder, so a load survives lost executors (each step reads the
previous step's written Parquet, not a long lineage) and a re-run applies
the same merge again with the same result.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfline.config import DEFAULT_CONFIG, Config
from shelfline.operators.merge import BatchTable, KeyedTable, upsert
from shelfline.plans import prices as PR
from shelfline.plans import promotions as P
from shelfline.plans import replenishment as R
from shelfline.plans.publish import publish
from shelfline.plans.reviews import offer_stores_named
from shelfline.schemas import _struct, D, I, L, MONEY, S as STR
from shelfline.session import checkpoint_dir

BATCH_STATUS_SCHEMA = _struct(
    ("batch_date", D), ("seq", I), ("row_count", L), ("status", STR),
)

OFFER_STAGE_SCHEMA = _struct(
    ("batch_date", D), ("seq", I), ("offer_id", STR), ("event_id", STR), ("sub_event_id", STR),
    ("activity_id", STR), ("offer_desc", STR), ("origin_id", STR), ("offer_type_id", STR),
    ("offer_start_date", D), ("offer_end_date", D),
)


def fresh_root(spark: SparkSession, name: str) -> str:
    """A new, unused folder for one run's tables under `spark.checkpoint.dir`."""
    return f"{checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def load_approved_prices(spark: SparkSession, root: str, approved_prices: DataFrame,
                         first: dt.date, last: dt.date) -> DataFrame:
    """Load every approved-price batch from `first` to `last` into the history.

    Batches are checked first: a batch is accepted when all of its rows
    carry ids and a price, and a failed batch stops the rest of its day.
    The accepted batches replace their own rows in the history (key
    (batch_date, seq)), so loading a batch twice leaves it once.  The
    status table records every batch seen.
    """
    status = P.batch_status(approved_prices, first, last)
    w = Window.partitionBy("batch_date")
    status = status.withColumn(
        "first_failed",
        F.min(F.when(F.col("status") == "failed", F.col("seq"))).over(w),
    ).withColumn(
        "status",
        F.when(F.col("first_failed").isNotNull() & (F.col("seq") > F.col("first_failed")),
               F.lit("skipped")).otherwise(F.col("status")),
    ).drop("first_failed")
    status_table = KeyedTable(spark, root, "batch_status", BATCH_STATUS_SCHEMA,
                              ["batch_date", "seq"])
    written = status_table.merge(status)
    accepted = written.filter(F.col("status") == "accepted").select("batch_date", "seq")
    rows = P.approved_price_history(approved_prices, first, last).join(
        F.broadcast(accepted), ["batch_date", "seq"], "left_semi")
    history = KeyedTable(spark, root, "approved_price_history", P.APPROVED_HISTORY_SCHEMA,
                         ["batch_date", "seq"])
    return history.replace_keys(rows)


def offer_stage(offers: DataFrame, day: dt.date) -> DataFrame:
    """The day's offer stage: for each offer, the rows of its latest batch of `day`."""
    rows = offers.filter(F.col("batch_date") == F.lit(day)).select(
        "batch_date", "seq", *[F.trim(F.col(c)).alias(c) for c in P.OFFER_KEY],
        "offer_desc", "origin_id", "offer_type_id", "offer_start_date", "offer_end_date",
    )
    last = rows.groupBy("offer_id").agg(F.max("seq").alias("seq"))
    return rows.join(last, ["offer_id", "seq"], "left_semi").select(
        *OFFER_STAGE_SCHEMA.fieldNames())


def load_offers(spark: SparkSession, root: str, offers: DataFrame, last_day: dt.date) -> DataFrame:
    """Merge offer batches up to `last_day` into the offer history.

    The stage table holds the day's batches (a later batch of an offer
    replaces all its rows).  The history is merged on the offer key:
    matched keys take origin and offer type from the incoming rows and keep
    everything else, so first-arrival dates stay.
    """
    KeyedTable(spark, root, "offer_stage", OFFER_STAGE_SCHEMA, ["offer_id"]).replace_all(
        offer_stage(offers, last_day))
    history = KeyedTable(spark, root, "offer_history", P.OFFER_HISTORY_SCHEMA, P.OFFER_KEY)
    return history.merge(P.offer_history(offers, last_day),
                         update_cols=["origin_id", "offer_type_id"])


def load_offer_rebates(spark: SparkSession, root: str, offer_products: DataFrame,
                       last_day: dt.date) -> DataFrame:
    """Merge offer products carrying a supplier rebate into the rebate table."""
    table = KeyedTable(spark, root, "offer_rebates", P.REBATE_SCHEMA,
                       ["offer_id", "item_id", "loc_id"])
    return table.merge(P.offer_rebates(offer_products, last_day),
                       update_cols=["promo_price", "rebate"])


OFFER_STORE_SCHEMA = _struct(("offer_id", STR), ("store_id", L), ("first_batch_date", D))


def load_offer_stores(spark: SparkSession, root: str, offer_products: DataFrame, last_day: dt.date) -> DataFrame:
    """Add the stores that offer batches up to `last_day` name to the offer-store history.

    A pair keeps the first batch that named it, and stays when later batches do
    not name it any more.
    """
    table = KeyedTable(spark, root, "offer_store_history", OFFER_STORE_SCHEMA, ["offer_id", "store_id"])
    both = table.read().unionByName(offer_stores_named(offer_products, last_day))
    return table.write(both.groupBy(*table.keys).agg(F.min("first_batch_date").alias("first_batch_date")))


def promo_settlement(spark: SparkSession, root: str, t, day: dt.date,
                     cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """The settlement chain for `day`, each step merged into its own table.

    Calendar for run days D-8 .. D-1, promotional sales for D, then the
    sell-out settlement for D computed from the two written tables.  Each
    step reads its input from the written table of the step before, so a
    failure re-runs from there and lineage never spans the chain.  Running
    it twice for the same day gives the same rows (merges on the keys).
    """
    calendar = KeyedTable(spark, root, "offer_price_calendar", P.CALENDAR_SCHEMA, P.CALENDAR_KEY)
    cal = calendar.merge(P.offer_price_calendar(
        t.approved_prices, t.offers, t.products, t.positions, t.prices,
        day - dt.timedelta(days=cfg.settlement_days + 1), day - dt.timedelta(days=1), cfg),
        update_cols=P.CALENDAR_UPDATES)
    return settle_sellout(spark, root, cal, merge_promo_sales(spark, root, t.discount_log, day, cfg), t, day, cfg)


def merge_promo_sales(spark: SparkSession, root: str, discount_log: DataFrame, day: dt.date,
                      cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Merge the look-back's promotional sales into their table; totals of known keys are replaced."""
    table = KeyedTable(spark, root, "promo_sales", P.PROMO_SALES_SCHEMA, P.PROMO_SALES_KEY)
    return table.merge(P.promo_sales(discount_log, day, cfg))


STAMPED_SETTLEMENT_SCHEMA = _struct(*[(f.name, f.dataType) for f in P.SETTLEMENT_SCHEMA], ("settled_on", D))


def settle_sellout(spark: SparkSession, root: str, calendar: DataFrame, sales: DataFrame, t, day: dt.date,
                   cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Merge the rebates owed into the settlement table and return it without its stamps.

    A claim that is settled again takes the new units, rebate and amount, and
    the run day as its stamp; the rest stays as first settled.
    """
    claims = P.sellout_settlement(calendar, sales, t.offer_products, t.products, t.parties, day, cfg)
    table = KeyedTable(spark, root, "sellout_settlement", STAMPED_SETTLEMENT_SCHEMA, P.SETTLEMENT_KEY)
    return table.merge(claims.withColumn("settled_on", F.lit(day)),
                       update_cols=["units", "rebate", "amount", "settled_on"]).drop("settled_on")


SENT_PRICE_SCHEMA = _struct(("location_id", STR), ("item_id", STR), ("price", MONEY), ("first_sent", D), ("last_changed", D))


def publish_fixed_prices(spark: SparkSession, root: str, t, day: dt.date, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Publish how `day`'s fixed prices differ from those sent so far, then advance the sent prices.

    The sent prices change only once the differences are published, from the
    published rows; so after a failure the same differences are sent again.
    """
    sent = KeyedTable(spark, root, "sent_prices", SENT_PRICE_SCHEMA, PR.KEY)
    snapshot = PR.fixed_prices_snapshot(t.products, t.positions, t.prices, day, cfg)
    published = publish(spark, root, "fixed_prices", PR.price_diff(sent.read(), snapshot), [day])
    changes = published.select(*PR.KEY, "price", F.lit(day).alias("first_sent"), F.lit(day).alias("last_changed"), "status")
    added = changes.filter("status = 'A'").drop("status")
    rest = changes.filter("status != 'A'").withColumn("gone", F.col("status") == "D")
    known = upsert(sent.read(), rest, PR.KEY, update_cols=["price", "last_changed"], insert=False, delete_col="gone")
    return sent.write(upsert(known, added, PR.KEY))


# Replenishment run.

COUNTER_SCHEMA = _struct(("counter", STR), ("value", L))
INTAKE_STATUS_SCHEMA = _struct(("batch_date", D), ("seq", I), ("row_count", L), ("status", STR))


def last_accepted_seq(spark: SparkSession, root: str, day: dt.date) -> int:
    """Sequence number of the last accepted order-quantity batch of `day` (0 when none)."""
    table = KeyedTable(spark, root, "intake_status", INTAKE_STATUS_SCHEMA, ["batch_date", "seq"])
    row = table.read().filter((F.col("batch_date") == F.lit(day)) & (F.col("status") == "accepted")
                              ).agg(F.max("seq").alias("seq")).first()
    return int(row["seq"] or 0)


def next_order_batch(spark: SparkSession, root: str, order_quantities: DataFrame, products: DataFrame,
                     day: dt.date, cfg: Config = DEFAULT_CONFIG) -> tuple[int, DataFrame | None]:
    """The number and the intake rows of the batch after the last accepted one; no rows if it has not arrived."""
    seq = last_accepted_seq(spark, root, day) + 1
    if order_quantities.filter((F.col("batch_date") == F.lit(day)) & (F.col("seq") == seq)).isEmpty():
        return seq, None
    intake = R.load_order_quantities(order_quantities, products, day, seq - 1, cfg)
    return seq, BatchTable(spark, root, "intake", R.INTAKE_SCHEMA).write(intake, day, seq)


def accept_order_batch(spark: SparkSession, root: str, day: dt.date, seq: int, intake: DataFrame) -> None:
    """Record a batch as accepted, so that the next run takes the one after it."""
    status = spark.createDataFrame([(day, seq, intake.count(), "accepted")], INTAKE_STATUS_SCHEMA)
    KeyedTable(spark, root, "intake_status", INTAKE_STATUS_SCHEMA, ["batch_date", "seq"]).merge(status)


def take_next_order_batch(spark: SparkSession, root: str, order_quantities: DataFrame,
                          products: DataFrame, day: dt.date, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Take in the next batch and accept it; returns its rows, none if it has not arrived."""
    seq, intake = next_order_batch(spark, root, order_quantities, products, day, cfg)
    if intake is None:
        return spark.createDataFrame([], R.INTAKE_SCHEMA)
    accept_order_batch(spark, root, day, seq, intake)
    return intake


def write_transfer_orders(spark: SparkSession, root: str, lines: DataFrame, day: dt.date, seq: int,
                          cfg: Config = DEFAULT_CONFIG) -> tuple[DataFrame, DataFrame]:
    """Write a batch's transfer order lines and one header per order; both as read back."""
    lines = BatchTable(spark, root, "transfer_lines", R.TRANSFER_LINE_SCHEMA).write(lines, day, seq)
    headers = R.transfer_order_headers(lines, day, cfg)
    return lines, BatchTable(spark, root, "transfer_headers", R.TRANSFER_HEADER_SCHEMA).write(headers, day, seq)


DOCUMENT_SCHEMA = _struct(("document", STR), ("number", L), ("origin", L), ("destination", L), ("value", R.DecimalType(18, 2)))


def replenishment_orders(spark: SparkSession, root: str, t, day: dt.date, next_number: int = 1,
                         cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Process the next order-quantity batch end to end and return one row per document.

    Writes, under `root`: the intake, transfer order lines, headers and
    picking rows, cross-dock and direct proposal lines and headers, the
    cross-dock store grid and the intake with its processed flags.  The
    intake admits warehouse, cross-dock and direct supply modes; each
    document takes the rows of its own mode.  Numbers go on from earlier
    batches; a buyer's proposals of both kinds share one run of numbers.

    Every table has a partition per batch, and the batch is accepted only
    when all are written: a run that fails is repeated by the next one, which
    replaces what it left.
    """
    modes = tuple(sorted(set(cfg.admitted_supply_modes) | set(cfg.crossdock_supply_modes)
                         | set(cfg.direct_supply_modes)))
    seq, intake = next_order_batch(spark, root, t.order_quantities, t.products, day,
                                   cfg.replace(admitted_supply_modes=modes))
    if intake is None:
        return spark.createDataFrame([], DOCUMENT_SCHEMA)
    items = t.products.select("prod", "sa")
    by_mode = intake.join(items, R.idiv(F.col("item"), 10) == F.col("prod"))

    def mode(*m):
        return by_mode.filter(F.col("sa").isin(list(m))).select(*intake.columns)

    def table(name: str, schema) -> BatchTable:
        return BatchTable(spark, root, name, schema)

    warehouse_rows = mode(*cfg.admitted_supply_modes)
    crossdock_rows = mode(*cfg.crossdock_supply_modes)
    direct_rows = mode(*cfg.direct_supply_modes)
    counters = KeyedTable(spark, root, "counters", COUNTER_SCHEMA, ["counter"])
    stored = counters.read().filter(F.col("counter") == "transfer_order").first()
    header_table = table("transfer_headers", R.TRANSFER_HEADER_SCHEMA)
    numbers, advanced = R.allocate_numbers(R.transfer_groups(warehouse_rows, t.products), ["warehouse", "store"],
                                           int(stored["value"]) if stored else next_number, cfg.counter_low,
                                           cfg.counter_high, header_table.others(day, seq).select("order_number"))
    lines, headers = write_transfer_orders(
        spark, root, R.transfer_order_lines(warehouse_rows, t.products, t.parties, t.positions, numbers), day, seq, cfg)
    table("transfer_picking", R.PICKING_SCHEMA).write(R.transfer_picking(lines, day, cfg), day, seq)

    proposals = {name: table(name, R.PROPOSAL_LINE_SCHEMA) for name in ("crossdock_lines", "direct_lines")}
    given = None
    for proposal in proposals.values():
        rows = proposal.others(day, seq).select("buyer", "control_number")
        given = rows if given is None else given.unionByName(rows)

    def propose(name: str, rows: DataFrame, destination: str, given: DataFrame) -> DataFrame:
        last = given.groupBy("buyer").agg(F.max("control_number").alias("last"))
        return proposals[name].write(R.proposal_lines(rows, t.products, destination, cfg, last), day, seq)

    crossdock = propose("crossdock_lines", crossdock_rows, "warehouse", given)
    direct = propose("direct_lines", direct_rows, "store", given.unionByName(crossdock.select("buyer", "control_number")))
    table("crossdock_grid", R.GRID_SCHEMA).write(R.crossdock_grid(crossdock_rows, t.products), day, seq)
    documents = headers.select(F.lit("transfer_order").alias("document"), F.col("order_number").alias("number"),
                               F.col("warehouse").alias("origin"), F.col("store").alias("destination"), F.col("gross").alias("value"))
    for kind, rows in (("crossdock_proposal", crossdock), ("direct_proposal", direct)):
        heads = table(f"{kind}_headers", R.PROPOSAL_HEADER_SCHEMA).write(R.proposal_headers(rows, day), day, seq)
        documents = documents.unionByName(heads.select(F.lit(kind).alias("document"), F.col("control_number").alias("number"),
                                                       F.col("supplier").alias("origin"), "destination", "value"))
    table("processed", R.PROCESSED_SCHEMA).write(
        R.mark_processed(intake, t.products, day, cfg, cfg.crossdock_supply_modes + cfg.direct_supply_modes), day, seq)
    counters.merge(spark.createDataFrame([("transfer_order", advanced)], COUNTER_SCHEMA))
    accept_order_batch(spark, root, day, seq, intake)
    return documents


# Offer import: history, rebates and ERP offer creation.


def create_erp_offers(spark: SparkSession, root: str, t, day: dt.date, excluded=(),
                      cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Create ERP offers for new simple offers and return those created now.

    Writes the offers, their items, item list and stores, and advances the offer
    map and the counter under `root`, so a second run for the same day finds
    every offer numbered and creates nothing.
    """
    from shelfline.plans import erp_offers as E

    offer_map = KeyedTable(spark, root, "offer_map", E.OFFER_MAP_SCHEMA, ["offer_id"])
    counter_table = KeyedTable(spark, root, "counters", COUNTER_SCHEMA, ["counter"])
    row = counter_table.read().filter(F.col("counter") == "offer").first()
    last = int(row["value"]) if row else 0
    created, counter, new_map = E.create_offers(t.offers, day, last, excluded, offer_map.read(), cfg)
    offers = KeyedTable(spark, root, "erp_offers", E.ERP_OFFER_SCHEMA, ["erp_offer"]).merge(created)
    created = offers.filter(F.col("erp_offer") > last)
    items = E.offer_items(created, t.approved_prices, t.positions)
    items = KeyedTable(spark, root, "offer_items", E.OFFER_ITEM_SCHEMA).replace_keys(items, ["erp_offer"])
    item_list = E.offer_item_list(items)
    KeyedTable(spark, root, "offer_item_list", item_list.schema, ["erp_offer", "item"]).merge(item_list)
    stores = E.offer_stores(items)
    KeyedTable(spark, root, "offer_stores", stores.schema, ["erp_offer", "store"]).merge(stores)
    offer_map.merge(new_map)
    counter_table.merge(spark.createDataFrame([("offer", counter)], COUNTER_SCHEMA))
    return created


def offer_import(spark: SparkSession, root: str, t, day: dt.date, excluded=(),
                 cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """The day's offer load: offer history and rebates merged from the batches,
    then ERP offers created for new simple offers.  Returns the offer history."""
    history = load_offers(spark, root, t.offers, day)
    load_offer_rebates(spark, root, t.offer_products, day)
    create_erp_offers(spark, root, t, day, excluded, cfg)
    return history


# Approved regular prices written back into the store price table.

def approved_price_import(spark: SparkSession, root: str, t, day: dt.date,
                          cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Load the day's approved-price batches, write the winning regular
    prices into the store price table and journal them.

    The price table starts as the given one; each run writes a complete new
    version that becomes current only once written.  The journals take only
    keys they do not hold yet, so a second run for the day changes nothing.
    Returns the price table as written.
    """
    from shelfline.plans import price_import as PI
    from shelfline.schemas import TABLES

    load_approved_prices(spark, root, t.approved_prices, day, day)
    accepted = KeyedTable(spark, root, "batch_status", BATCH_STATUS_SCHEMA, ["batch_date", "seq"]) \
        .read().filter((F.col("batch_date") == F.lit(day)) & (F.col("status") == "accepted"))
    winners = PI.approved_regular_prices(t.approved_prices, t.positions, day, accepted)
    prices = KeyedTable(spark, root, "store_prices", TABLES["prices"], PI.PRICE_KEY)
    if prices.version() == 0:
        prices.write(t.prices)
    written = prices.write(PI.write_back(prices.read(), winners))
    journal = KeyedTable(spark, root, "price_journal", PI.JOURNAL_SCHEMA, PI.JOURNAL_KEY)
    rows = journal.write(PI.add_to_journal(journal.read(), PI.journal_rows(winners, cfg),
                                           PI.JOURNAL_KEY))
    items = KeyedTable(spark, root, "item_price_journal", PI.ITEM_JOURNAL_SCHEMA, PI.ITEM_JOURNAL_KEY)
    items.write(PI.add_to_journal(items.read(), PI.item_journal_rows(rows), PI.ITEM_JOURNAL_KEY))
    return written


def price_change_journal(spark: SparkSession, root: str) -> DataFrame:
    from shelfline.plans import price_import as PI

    return KeyedTable(spark, root, "price_journal", PI.JOURNAL_SCHEMA, PI.JOURNAL_KEY).read()


def load_offer_reference_batches(spark: SparkSession, root: str, offers: DataFrame,
                                 last_day: dt.date) -> DataFrame:
    """Replace the campaign event table from the offer batches up to `last_day`:
    every event the batches carry is replaced by its latest batch's rows."""
    table = KeyedTable(spark, root, "campaign_events", P.EVENT_SCHEMA, P.EVENT_KEY)
    return table.replace_keys(P.campaign_events(offers, last_day))
