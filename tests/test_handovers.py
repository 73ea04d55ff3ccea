"""Integration tests for jobs that consume other jobs' output. All orders, responses and conversations are synthetic."""

import json
import re
from collections import Counter
from datetime import timedelta

from stallkeeper.plans import fulfillment, requests, shipping, support
from stallkeeper.queries.catalogue import component_demand
from stallkeeper.queries.fulfillment import (
    component_usage_posting,
    fulfillment_session_replay,
)
from stallkeeper.streaming.runner import Pace
from stallkeeper.streaming.support import stream_auto_replies
from tests.shop import (
    LATER,
    NOW,
    call,
    courier_label,
    hours_ago,
    message,
    order,
    postal_label,
    values,
)
from tests.test_orders import get_latest_statuses


def make_run_times(count):
    return [NOW + timedelta(minutes=15 * i) for i in range(count)]


def answer_new_requests(shop, sent_requests, *tables):
    """Simulate the request sender by logging one API response for each unsent request in `tables`."""
    queued_requests = {
        request
        for table in tables
        for request in shop.table(table, "order_id", "endpoint", "attempt")
    }
    for order_id, endpoint, _ in queued_requests - sent_requests:
        responses_by_endpoint = {
            "GetOrderStatus": call(order_id, endpoint, {"order_state": "SHIPPING"}),
            "CreateShipment": postal_label(order_id, "0012"),
            "ProcessShipment": courier_label(order_id, "K1"),
        }
        shop.add(
            "api_calls", responses_by_endpoint.get(endpoint, call(order_id, endpoint))
        )
    sent_requests |= queued_requests


def test_failed_courier_update_is_logged_once_and_successful_retry_ships_order(shop):
    shop.add_orders("label_created", "A", "postal")
    shop.add(
        "shipments",
        {"order_id": "A", "tracking_pin": "K1"},
        {"order_id": "postal", "label_url": "url"},
    )
    update_call = call("A", "ShipWithTracking")
    shop.add(
        "api_calls",
        update_call,
        courier_label("A", "K1"),
        call("A", "ShipWithTracking", code=None),
    )
    first_run, second_run, third_run = make_run_times(3)
    for run_time in (first_run, second_run):
        outcomes_df = shipping.follow_up_courier_updates(shop.warehouse, run_time)
        assert values(outcomes_df, "outcome", "call_id", "status_code") == [
            ("update_failed", 3, 500)
        ]
    assert shop.table("courier_followup_requests", "path", "attempt") == [
        ("/orders/A/ship", 3)
    ]

    shop.add("api_calls", update_call, update_call)
    assert values(
        shipping.follow_up_courier_updates(shop.warehouse, third_run),
        "outcome",
        "call_id",
    ) == [("shipped", 4)]
    assert get_latest_statuses(shop.warehouse) == {
        "A": "shipped",
        "postal": "label_created",
    }
    assert (
        shop.table("process_failures", "call_id"),
        shop.table("call_audit", "call_id"),
    ) == ([3], [3, 4])


def test_each_status_poll_is_requested_once_until_acceptance_resolves(shop):
    shop.add_orders("pending_acceptance", "A", "unsent")
    shop.add("api_calls", call("A", "AcceptOrder", called_at=NOW))
    for state in ("WAITING_ACCEPTANCE", None, "SHIPPING", None):
        followups_df = requests.request_followups(shop.warehouse, NOW)
        if state:
            shop.add("api_calls", call("A", "GetOrderStatus", {"order_state": state}))
    assert followups_df.isEmpty()
    assert shop.table(
        "acceptance_requests", "method", "path", "attempt", "not_before"
    ) == [
        ("GET", "/orders/A", 1, NOW + timedelta(seconds=60)),
        ("GET", "/orders/A", 2, None),
    ]


def test_streamed_replies_are_dispatched_one_per_run_without_duplicates(shop):
    turns = [
        ("twice", "customer", 9),
        ("twice", "customer", 8),
        ("late", "customer", 9),
        ("late", "technician", 1),
    ]
    shop.add("support_messages", *(message(*turn) for turn in turns))
    stream_auto_replies(shop.warehouse, Pace(as_of=NOW)).awaitTermination()
    for run_time, expected_outcomes in [(NOW, ["sent", "deferred"])] * 2 + [
        (LATER, ["already_sent", "sent"])
    ]:
        results = values(
            support.dispatch_reply_decisions(shop.warehouse, run_time),
            "thread_id",
            "template",
            "outcome",
        )
        assert [outcome for *_, outcome in results] == ["answered", *expected_outcomes]
    assert support.send_auto_replies(shop.warehouse, LATER).isEmpty()
    assert shop.table("outbound_messages", "thread_id") == ["twice", "twice"]
    assert ("unread", LATER, 4) in shop.table(
        "support_conversations", "status", "last_message_at", "messages"
    )


def test_component_usage_is_posted_once_per_order_in_packing_sequence(shop):
    lines = [
        {"offer_sku": "LAPTOP", "quantity": 3},
        {"offer_sku": "LAPTOP"},
        {"offer_sku": "BAG"},
        {"offer_sku": "?"},
    ]
    shop.add_orders("accepted", "early", "unpacked")
    shop.add(
        "shop_orders",
        {
            "order_id": "late",
            "raw_order_data": json.dumps(order("late", order_lines=lines)),
        },
    )
    shop.add("catalogue_products", {"variants": [{"sku": "LAPTOP"}]})
    shop.add(
        "shop_listings",
        {"shop_sku": "LAPTOP", "components": [{"component_id": 7, "quantity": 2}]},
    )
    shop.add("shop_listings", {"shop_sku": "BAG"})

    def add_scan_events(order_id, first_event_id, *event_types):
        events = enumerate(event_types, first_event_id)
        base_row = {
            "order_id": order_id,
            "label_ok": True,
            "happened_at": hours_ago(first_event_id),
        }
        shop.add(
            "scan_events",
            *(
                {**base_row, "event_id": event_id, "event_type": event_type}
                for event_id, event_type in events
            )
        )

    add_scan_events("late", 10, "start", "finalize", "start", "finalize")
    add_scan_events("unpacked", 20, "finalize", "start")
    assert values(fulfillment.post_component_usage(shop.warehouse, NOW)) == [
        ("late", 7, 11, hours_ago(10), 6, 6)
    ]
    add_scan_events("early", 1, "start", "finalize")
    fulfillment.post_component_usage(shop.warehouse, LATER)
    assert shop.table("component_withdrawals", "order_id", "units", "used_to_date") == [
        ("early", 2, 2),
        ("late", 6, 8),
    ]
    assert shop.table("component_usage") == [(7, 8)]
    reasons = dict(shop.table("unbooked_lines", "line_no", "reason"))
    assert reasons == {2: "no_quantity", 3: "no_components", 4: "no_listing"}

    add_scan_events("unpacked", 30, "finalize")
    add_scan_events("imported_later", 40, "start", "finalize")
    appended_df = fulfillment.post_component_usage(shop.warehouse, LATER)
    assert values(appended_df, "order_id", "used_to_date") == [("unpacked", 10)]
    shop.add_orders("accepted", "imported_later")
    add_scan_events("late", 5, "start", "finalize")
    rewritten_df = fulfillment.post_component_usage(shop.warehouse, LATER)
    assert values(rewritten_df, "event_id") == [6, 30, 41]
    assert shop.table("component_withdrawals", "event_id", "used_to_date") == [
        (2, 2),
        (6, 8),
        (30, 10),
        (41, 12),
    ]


def test_sample_withdrawals_reconcile_with_sessions_and_component_demand(
    spark, data_dir
):
    sample_dir = str(data_dir / "sf0.01")
    finalize_event_ids = {}
    cumulative_units = Counter()
    expected = []
    finalized_df = fulfillment_session_replay(spark, sample_dir).filter(
        "result = 'finalized'"
    )
    for event_id, order_id in values(finalized_df, "event_id", "order_id"):
        finalize_event_ids.setdefault(order_id, event_id)
    demand = [
        row
        for row in values(component_demand(spark, sample_dir))
        if row[0] in finalize_event_ids
    ]
    for order_id, component_id, units, _ in sorted(
        demand, key=lambda row: finalize_event_ids[row[0]]
    ):
        cumulative_units[component_id] += units
        expected.append(
            (
                order_id,
                component_id,
                finalize_event_ids[order_id],
                units,
                cumulative_units[component_id],
            )
        )
    assert (
        values(component_usage_posting(spark, sample_dir).drop("booked_at"))
        == sorted(expected)
        != []
    )
