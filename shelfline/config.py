"""One frozen configuration holding every business literal the jobs use.

The values are the retailer's operating rules: which item types and lines are
assorted, which store id ranges are virtual or partner pharmacies, the
activity horizon, look-back windows and counter bounds.  Jobs take a Config
argument so a deployment can change a rule without touching code.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field


@dataclass(frozen=True)
class Config:
    # Business day D of a run; jobs never read the clock.
    business_day: dt.date = dt.date(2024, 7, 1)

    # Assortment test: admitted item types, excluded lines, markdown marker.
    assorted_types: tuple[int, ...] = (1, 3, 6)
    excluded_lines: tuple[str, ...] = ("82", "94")
    markdown_type: int = 3
    markdown_marker: str = "5"
    activity_days: int = 365

    # Check digit: modulo 11 with weights 2, 3, 4, ... from the rightmost digit.
    check_digit_first_weight: int = 2
    check_digit_max_digits: int = 19

    # Store id ranges, as full ids (base * 10 + digit), bounds inclusive.
    virtual_low: int = 6000
    virtual_high: int = 6999
    partner_low: int = 4000
    partner_high: int = 4999
    # Pharmacy department, the base stores it moves out of, and the offset
    # to the store's virtual pharmacy base.
    pharmacy_department: int = 3
    pharmacy_store_low: int = 1
    pharmacy_store_high: int = 100
    virtual_offset: int = 600
    # Store exempt from the pharmacy move under the V84 guard, and the nature
    # code exempt under the VLV guard.
    v84_exempt_base: int = 84
    vlv_exempt_nature: str = "LV"
    # Upper bounds of the inverse (physical store) mapping: prices, orders.
    physical_upper_prices: int = 6999
    physical_upper_orders: int = 6900

    # Excluded store bases (the store group list); empty by default.
    excluded_stores: tuple[int, ...] = ()

    # Party types that are locations (store, warehouse).
    location_types: tuple[str, ...] = ("L", "D")
    top_region_low: int = 1
    top_region_high: int = 8

    # Retail price feed: full store ids dropped from the price table.
    retail_price_dropped_stores: tuple[int, ...] = (5525, 5533)

    # Competitor surveys: first day that counts, and the age from which a
    # survey that was sent is not sent again.
    first_survey_day: dt.date = dt.date(2011, 11, 12)
    survey_resend_days: int = 120

    # Sales feed window: D-31 .. D-2 from the aggregate, D-1 from tills.
    sales_days_back: int = 31
    till_transaction_types: tuple[str, ...] = ("1", "5")

    # Replenishment intake.
    admitted_supply_modes: tuple[int, ...] = (1,)
    # Supply modes of the purchase proposals: cross-dock through a warehouse,
    # and the remaining non-warehouse modes delivered straight to the store.
    crossdock_supply_modes: tuple[int, ...] = (11,)
    direct_supply_modes: tuple[int, ...] = (10, 20)
    intake_store_limit: int = 8999
    blocked_sections: tuple[int, ...] = ()
    blocked_stores: tuple[int, ...] = ()
    no_picking_warehouse: int = 300
    picking_operation: int = 141
    document_buyer: int = 999
    delivery_days: int = 3

    # Offers created in the ERP.
    created_offer_type: str = "05"
    simple_offer_type: str = "SIMPLE"
    offer_description_length: int = 40

    # Price write-back journals.
    journal_transaction: int = 19
    journal_record_type: int = 2

    # Promotion settlement look-back, in days.
    settlement_days: int = 7

    # Sourcing: locations (full ids) that supply stores themselves, pickup
    # stores left out for alternate suppliers, and those left out for all.
    hub_locations: tuple[int, ...] = (3000, 9016, 9067, 9164, 9229, 9237, 9539)
    pickup_stores: tuple[int, ...] = (868, 876, 884, 892, 906, 914, 922)
    unsourced_stores: tuple[int, ...] = (868,)
    warehouse_lead_time: int = 8
    default_payment_days: int = 30
    # Supply modes with purchase dates at every location, and the mode that
    # has them at warehouses (full ids in the range) only.
    reviewed_supply_modes: tuple[int, ...] = (10, 11)
    warehouse_supply_mode: int = 1
    reviewed_warehouse_low: int = 9000
    reviewed_warehouse_high: int = 9999

    # Taxes: rule table and operation of a sale, the federal rate of category 0,
    # and the categories whose items carry their own federal rates.
    tax_table: str = "T"
    tax_operation: int = 5102
    base_federal_rate: float = 9.25
    itemised_tax_categories: tuple[int, ...] = (5, 7, 8)

    # Order documents: look-back of open orders, days before the run day from
    # which closed orders are sent, and suppliers (full ids) that are left out.
    open_order_days: int = 30
    closed_order_days: int = 38
    blocked_suppliers: tuple[int, ...] = (
        37923, 37931, 37958, 37966, 506958, 518018, 601942, 630306, 672980)
    # Goods receipts: invoice operations that are no purchase, further ones
    # that are no transfer, void states, and the member-returns party.
    receipt_excluded_operations: tuple[int, ...] = (192, 193)
    transfer_excluded_operations: tuple[int, ...] = (141, 521, 573, 574)
    void_invoice_states: tuple[str, ...] = ("8", "9", "E")
    returns_party: int = 20000

    # Number counters: next, low, high.
    counter_low: int = 1
    counter_high: int = 9999999

    extra: dict = field(default_factory=dict, compare=False, hash=False)

    def replace(self, **changes) -> "Config":
        values = {k: getattr(self, k) for k in self.__dataclass_fields__}
        values.update(changes)
        return Config(**values)


DEFAULT_CONFIG = Config()
