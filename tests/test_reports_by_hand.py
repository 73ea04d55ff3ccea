"""Check each report against hand-computed results on small datasets. All test data is synthetic."""

import json
from datetime import date
from decimal import Decimal

from stallkeeper.queries import (
    accounting,
    catalogue,
    fulfillment,
    orders,
    shipping,
    support,
)
from tests.shop import call, hours_ago, message, order, postal_label, values


def add_ledger_entries(shop, *entries, **fields):
    columns = ("order_id", "entry_type", "amount", "balance")
    shop.add(
        "ledger_entries",
        *(dict(zip(columns, entry, strict=False)) | fields for entry in entries)
    )


def add_shop_order(shop, order_id, *lines, **fields):
    order_lines = [
        dict(zip(("offer_sku", "quantity", "price", "price_unit"), line, strict=False))
        for line in lines
    ]
    payload = order(order_id, order_lines=order_lines, **fields)
    shop.add(
        "shop_orders", {"order_id": order_id, "raw_order_data": json.dumps(payload)}
    )


def add_status_history(shop, order_id, *events):
    rows = (
        {"order_id": order_id, "status": status, "changed_at": age and hours_ago(age)}
        for status, age in events
    )
    shop.add("order_status_history", *rows)


def add_offer_commands(shop, *offers):
    shop.add("catalogue_products", {"variants": [{"sku": "S"}]})
    rows = (
        {"price": Decimal(price), "stock": stock, "issued_at": hours_ago(age)}
        for price, stock, age in offers
    )
    shop.add(
        "catalogue_commands", *({"command": "offer", "sku": "S", **row} for row in rows)
    )


def test_reconciles_orders_with_ledger_entries(spark, shop):
    for order_id in ("exact", "twice", "short", "unbooked"):
        add_shop_order(shop, order_id, ("S", 1, 30), ("S", 1, 20))
    amounts = [
        ("exact", "$50"),
        ("twice", "$50"),
        ("twice", "$50"),
        ("short", "?"),
        ("stray", "$1"),
    ]
    add_ledger_entries(
        shop,
        *((order_id, "Order amount", amount) for order_id, amount in amounts),
        ("unbooked", "Commission", "$5")
    )
    assert values(accounting.order_ledger_reconciliation(spark, shop.warehouse)) == [
        ("exact", 50, 50, 1, 0, "match"),
        ("short", 50, 0, 1, -50, "under"),
        ("stray", None, 1, 1, None, "unknown_order"),
        ("twice", 50, 100, 2, 50, "over"),
        ("unbooked", 50, None, 0, None, "not_booked"),
    ]


def test_reconciles_payouts_per_billing_cycle(spark, shop):
    cycle_entries = [
        ("A", "Order amount", "$100"),
        ("-", "Manual invoice", "-$30"),
        ("-", "Payment", "-$70"),
    ]
    add_ledger_entries(shop, *cycle_entries, billing_cycle_date="Mar 12, 2025")
    add_ledger_entries(
        shop,
        ("B", "Order amount", "$40"),
        ("B", "Commission", None),
        billing_cycle_date="-",
    )
    assert values(accounting.payout_reconciliation(spark, shop.warehouse)) == [
        ("Mar 12, 2025", 3, 0, 100, -30, 70, 0, True),
        ("unbilled", 2, 1, 40, 0, 0, 40, False),
    ]


def test_reports_balance_breaks_only_on_running_balance_mismatch(spark, shop):
    entries = [
        ("$5", "$100"),
        ("$10", "?"),
        ("?", "$110"),
        ("$1", None),
        ("$2", "$120"),
        ("-$20", "$100"),
    ]
    add_ledger_entries(
        shop, *(("A", "Other", amount, balance) for amount, balance in entries)
    )
    assert values(accounting.ledger_balance_breaks(spark, shop.warehouse)) == [
        (5, 3, 113, 120, 7)
    ]


def test_allocates_revenue_to_order_lines_without_rounding_loss(spark, shop):
    shop.add("shop_listings", {"shop_sku": "S", "internal_sku": "laptop"})
    add_shop_order(shop, "A", ("S", 1, 0), ("odd", 1, 10), ("S", 1, 10), ("S", 1, 10))
    add_ledger_entries(
        shop, ("A", "Order amount", "$100"), ("gone", "Commission", "$3")
    )
    expected = [
        ("laptop", 1, Decimal("66.66")),
        ("unallocated", 1, -3),
        ("unknown", 1, Decimal("33.34")),
    ]
    assert values(accounting.sku_profitability(spark, shop.warehouse)) == expected


def test_reports_daily_call_counts_outages_and_hourly_failure_rates(spark, shop):
    responses = [("A", 503, 1), ("B", None, 1), ("A", 404, 0.75), ("A", 200, 0.5)]
    calls = (
        call(order_id, "AcceptOrder", code=code, called_at=hours_ago(age))
        for order_id, code, age in responses
    )
    shop.add(
        "api_calls", *calls, call(None, "AcceptOrder", code=None, network_error=True)
    )
    assert values(orders.call_audit_summary(spark, shop.warehouse)) == [
        ("2025-06-30", "marketplace", "AcceptOrder", 4, 1, 3, 0, 2, 2),
        ("unknown", "marketplace", "AcceptOrder", 1, 0, 1, 1, 1, 0),
    ]
    episode = (1, "marketplace", hours_ago(1), hours_ago(0.75), 3, 2, hours_ago(0.5))
    assert values(orders.api_outage_episodes(spark, shop.warehouse)) == [episode]
    rates = values(
        orders.stream_api_failure_rates(spark, str(shop.source)),
        "window_start",
        "calls",
        "failed",
        "alert",
    )
    counts = [
        (2, 2, False),
        (3, 3, True),
        (4, 3, True),
        (4, 3, True),
        (2, 1, False),
        (1, 0, False),
    ]
    assert rates == [
        (hours_ago(1.75 - index / 4), *window) for index, window in enumerate(counts)
    ]


def test_failure_review_queue_shows_latest_failed_call_of_failed_step(spark, shop):
    add_status_history(shop, "A", ("tracking_failed", 2), ("label_created", 3))
    add_status_history(shop, "mended", ("shipping_failed", 2), ("accepted", 1))
    responses = [("UpdateTracking", None), ("MarkAsShipped", 204), ("AcceptOrder", 400)]
    shop.add(
        "api_calls",
        *(call("A", endpoint, endpoint.lower(), code) for endpoint, code in responses)
    )
    expected = (
        "A",
        "tracking_failed",
        None,
        hours_ago(2),
        2,
        1,
        "UpdateTracking",
        500,
        "updatetracking",
    )
    assert values(orders.failure_review_queue(spark, shop.warehouse)) == [expected]


def test_reports_status_transitions_and_end_of_day_backlog(spark, shop):
    add_status_history(
        shop, "A", ("label_created", 24), ("accepted", 72), ("cancelled", None)
    )
    add_status_history(shop, "B", ("accepted", 3), ("label_created", 2))
    assert values(orders.status_transition_audit(spark, shop.warehouse)) == [
        ("accepted", "label_created", True, 2, 2, 49 * 3600, 48 * 3600),
        ("label_created", "cancelled", False, 1, 1, None, None),
    ]
    assert values(orders.daily_status_backlog(spark, shop.warehouse)) == [
        (date(2025, 6, 28), "accepted", 1, 1),
        (date(2025, 6, 29), "accepted", 1, 0),
        (date(2025, 6, 30), "label_created", 2, 2),
    ]


def test_shipping_deadline_compliance_covers_all_verdicts(spark, shop):
    deadline_ages = {"on_time": 5, "late": 6, "cancelled": 5, "overdue": 2, "open": 0}
    for order_id, age in deadline_ages.items():
        add_shop_order(shop, order_id, shipping_deadline=hours_ago(age).isoformat())
    add_shop_order(shop, "no_deadline", shipping_deadline="soon")
    for order_id, status in (
        ("on_time", "shipped"),
        ("late", "shipped"),
        ("cancelled", "cancelled"),
    ):
        add_status_history(shop, order_id, (status, 5), (status, 1))
    actual = values(
        orders.shipping_deadline_compliance(spark, shop.warehouse),
        "order_id",
        "verdict",
        "late_seconds",
    )
    late_seconds = {"late": 3600, "overdue": 7200}
    assert actual == [
        (verdict, verdict, late_seconds.get(verdict))
        for verdict in sorted([*deadline_ages, "no_deadline"])
    ]


def test_validates_label_content_and_finds_unused_labels(spark, shop):
    shop.add_orders("accepted", "A")
    shop.add("shipments", {"order_id": "A", "tracking_pin": "012"})
    shop.add(
        "api_calls",
        postal_label("A", "012", name="Ms Ana Weiss", label_pages=["PIN 0", "12"]),
        postal_label("A", "12", code="B2B2B2"),
        postal_label("A", "12", name="Weiss, Ana", label_pages=[]),
        postal_label("unprocessed", "9"),
    )
    assert values(shipping.label_content_validation(spark, shop.warehouse)) == [
        (1, "A", True, True, True, True),
        (2, "A", False, True, True, False),
        (3, "A", True, False, False, False),
        (4, "unprocessed", False, False, True, False),
    ]
    unused_label = ("12", "A", None, "https://postal.example/12/label", 2, True)
    assert values(shipping.unused_postal_labels(spark, shop.warehouse)) == [
        unused_label
    ]


def test_inbox_sorts_by_last_processed_message_but_shows_latest_sent(spark, shop):
    shop.add(
        "support_messages",
        message("t1", "customer", 1, "😀" * 101, order_id="A", firstname="Ana"),
        message("t1", "technician", 9, "Processed late"),
        message("t2", "customer", 5, order_id="A"),
        message("t3", "customer", None, order_id="shipped"),
    )
    rows = [
        ("A", "Awaiting shipment"),
        ("A", "Awaiting shipment"),
        ("shipped", "Shipped"),
    ]
    shop.add(
        "order_export",
        *(
            {"order_number": order_number, "status": status}
            for order_number, status in rows
        )
    )
    inbox_df = support.conversation_inbox(spark, shop.warehouse)
    assert values(inbox_df, "position", "thread_id", "customer_name", "snippet") == [
        (1, "t3", "", "Hello?"),
        (2, "t2", "", "Hello?"),
        (3, "t1", "Ana", "😀" * 100),
    ]
    assert values(support.latest_message(spark, shop.warehouse), "message_id") == [
        1,
        3,
        4,
    ]
    assert values(
        support.order_conversations(spark, shop.warehouse), "position", "thread_id"
    ) == [(1, "t2"), (2, "t1")]


def test_response_times_count_only_technician_replies(spark, shop):
    turns = [
        ("customer", 10),
        ("robot", 9),
        ("customer", 8),
        ("technician", 6),
        ("customer", 3),
        ("operator", 2),
    ]
    shop.add("support_messages", *(message("t", *turn) for turn in turns))
    assert values(support.support_response_times(spark, shop.warehouse)) == [
        (1, "t", hours_ago(10), 2, hours_ago(6), "technician", 14400, True),
        (5, "t", hours_ago(3), 1, None, None, 10800, False),
    ]


def test_reports_offer_history_price_checks_and_stock_position(spark, shop):
    add_offer_commands(shop, (10, 5, 9), (10, 5, 8), (11, 2, 6), (12, 2, 6))
    for order_id, age, quantity in (
        ("before", 10, 1),
        ("at", 6, 1),
        ("after", 1, 3),
        ("cancelled", 1, 9),
    ):
        add_shop_order(
            shop,
            order_id,
            ("S", quantity, None, 12 if order_id == "at" else 10),
            created_date=hours_ago(age).isoformat(),
        )
    add_status_history(shop, "cancelled", ("cancelled", 1))
    assert values(catalogue.offer_history(spark, shop.warehouse)) == [
        ("S", 1, 10, 5, hours_ago(9), hours_ago(6)),
        ("S", 2, 12, 2, hours_ago(6), None),
    ]
    verdicts = dict(
        values(
            catalogue.order_price_check(spark, shop.warehouse), "order_id", "verdict"
        )
    )
    assert verdicts == {
        "before": "no_offer",
        "at": "match",
        "after": "paid_less",
        "cancelled": "paid_less",
    }
    assert values(catalogue.stock_position(spark, shop.warehouse)) == [
        ("S", 2, hours_ago(6), 3, -1, True)
    ]


def test_reports_sku_resolution_listing_prices_and_component_demand(spark, shop):
    components = [
        {"component_id": 7, "name": "RAM", "quantity": 2},
        {"component_id": 7},
        {"component_id": 3, "name": "RAM"},
    ]
    variant = {"variant_id": 1, "internal_sku": "laptop"}
    shop.add("shop_listings", {**variant, "shop_sku": "S", "components": components})
    shop.add(
        "shop_listings",
        {**variant, "shop_sku": "OLD", "is_active": False},
        {"variant_id": 2, "shop_sku": "ONE"},
    )
    add_shop_order(shop, "A", ("S", 2, 30), ("S", 1, 15), ("OLD", 1, 50), ("s", 1, 1))
    shop.add(
        "catalogue_commands",
        *(
            {"command": "component", "component_name": name}
            for name in ("RAM", "RAM", "ram")
        )
    )

    assert values(
        catalogue.shop_sku_resolution(spark, shop.warehouse),
        "line_no",
        "resolution",
        "internal_sku",
    ) == [
        (1, "active", "laptop"),
        (2, "active", "laptop"),
        (3, "inactive", "laptop"),
        (4, "unknown", None),
    ]
    assert values(catalogue.listing_price_comparison(spark, shop.warehouse)) == [
        ("OLD", 1, 1, 1, 50, 50, 0.25, 1),
        ("S", 1, 1, 3, 45, 15, 0.75, 2),
    ]
    assert values(catalogue.component_demand(spark, shop.warehouse)) == [
        ("A", 3, 3, 2),
        ("A", 7, 9, 2),
    ]
    lookups = values(catalogue.component_lookup(spark, shop.warehouse))
    assert lookups == [("RAM", 2, 2, 3, None), ("ram", 1, 0, None, None)]


def test_order_is_ready_when_all_barcodes_are_scanned_after_start(spark, shop):
    barcodes = [
        {"component": component, "barcode": component.upper()}
        for component in ("ssd", "ram", "fan")
    ]
    shop.add(
        "catalogue_products", {"variants": [{"sku": "LAPTOP", "barcodes": barcodes}]}
    )
    shop.add_orders("accepted", "partly", "ready", "unstarted")
    steps_by_order = {
        "partly": "SSD start RAM RAM OTHER",
        "ready": "open FAN RAM SSD",
        "unstarted": "RAM",
    }
    events = (
        {
            "order_id": order_id,
            "event_type": "scan" if step.isupper() else step,
            "barcode": step,
        }
        for order_id, steps in steps_by_order.items()
        for step in steps.split()
    )
    shop.add("scan_events", *events)
    expected = [("partly", 3, 1, False, "FAN,SSD"), ("ready", 3, 3, True, "")]
    assert values(fulfillment.fulfillment_readiness(spark, shop.warehouse)) == expected
