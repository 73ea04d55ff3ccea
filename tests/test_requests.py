"""Tests for retries, the outbox, external status events and incremental reads of the API call log.

All orders and API responses are synthetic.
"""

import random
from datetime import timedelta
from unittest import mock

import pytest

from stallkeeper.plans import answers, orders, requests, shipping
from stallkeeper.queries.orders import order_work_queues
from stallkeeper.session import materialize
from stallkeeper.sources.warehouse import Warehouse
from stallkeeper.streaming.orders import stream_order_queues
from tests.shop import (
    LATER,
    NOW,
    Shop,
    call,
    courier_label,
    hours_ago,
    postal_label,
    values,
)
from tests.test_handovers import make_run_times
from tests.test_orders import build_status_poll_calls, get_latest_statuses
from tests.tuning import count_scanned_rows, session_setting


def simulate_carrier_outage(shop, sent_requests, table):
    """Simulate sending each request in the table once while the carrier responds with HTTP 503."""
    queued_requests = set(shop.table(table, "order_id", "endpoint", "attempt"))
    shop.add(
        "api_calls",
        *(
            call(order_id, endpoint, code=503, called_at=NOW)
            for order_id, endpoint, _ in queued_requests - sent_requests
        ),
    )
    sent_requests |= queued_requests


def test_postal_order_fails_after_three_attempts_each_sent_once(shop):
    shop.add_orders("accepted", "A")
    sent_requests, outcomes = set(), []
    for run_time in make_run_times(4):
        outcomes += values(
            shipping.create_postal_labels(shop.warehouse, run_time), "outcome"
        )
        assert len(set(shop.table("postal_requests", "body"))) == 1
        simulate_carrier_outage(shop, sent_requests, "postal_requests")
    assert outcomes == ["pending"] * 3 + ["shipping_failed"]
    assert sent_requests == {("A", "CreateShipment", attempt) for attempt in (1, 2, 3)}
    assert shop.table("open_requests") == []


def test_courier_order_keeps_retrying_without_duplicate_requests(shop):
    shop.add_orders("accepted", "A")
    shop.add("api_calls", *[call("A", "ProcessShipment", code=503)] * 5)
    sent_requests = {("A", "ProcessShipment", 1)}
    for run_time in make_run_times(2):
        shipping.create_courier_labels(shop.warehouse, run_time)
        simulate_carrier_outage(shop, sent_requests, "courier_requests")
    for _ in range(2):
        retries_df = requests.request_label_retries(
            shop.warehouse, NOW, courier_pause_seconds=5
        )
        assert values(retries_df, "attempt", "after_call_id", "not_before") == [
            (8, 7, NOW + timedelta(seconds=5))
        ]
    assert shop.table("courier_requests", "attempt") == [1, 7, 8]


def test_courier_jobs_queue_each_attempt_once_until_order_is_shipped(shop):
    shop.add_orders("accepted", "A")
    responses = [courier_label("A", None, error="Closed"), courier_label("A", "K1")]
    responses += [call("A", "ShipWithTracking", code=code) for code in (500, 200)]
    sent_requests = []
    for run_time, response in zip(
        make_run_times(5), [*responses, call(None, "Ping")], strict=True
    ):
        shipping.follow_up_courier_updates(shop.warehouse, run_time)
        shipping.create_courier_labels(shop.warehouse, run_time)
        sent_requests += shop.table("open_requests", "endpoint", "attempt")
        shop.add("api_calls", response)
    assert sent_requests == [
        (endpoint, attempt)
        for endpoint in ("ProcessShipment", "ShipWithTracking")
        for attempt in (1, 2)
    ]
    assert get_latest_statuses(shop.warehouse) == {"A": "shipped"}


def generate_random_response(rng, order_id):
    code = rng.choice([200, 200, 200, 500])
    simple_calls = [
        call(order_id, endpoint, code=code)
        for endpoint in ("AcceptOrder", "UpdateTracking", "MarkAsShipped")
    ]
    poll = call(
        order_id,
        "GetOrderStatus",
        {"order_state": rng.choice(["SHIPPING", "WAITING", "WAITING"])},
    )
    labels = [
        postal_label(order_id, order_id),
        courier_label(order_id, rng.choice([order_id, "taken"])),
    ]
    failed_calls = [
        call(order_id, endpoint, code=500)
        for endpoint in ("CreateShipment", "ProcessShipment", "ShipWithTracking")
    ]
    return rng.choice(
        [
            *simple_calls,
            poll,
            poll,
            *labels,
            *failed_calls,
            call(order_id, "ShipWithTracking"),
        ]
    )


@pytest.mark.parametrize(
    ("job", "status", "table"),
    [
        (orders.accept_orders, "pending_acceptance", "acceptance_requests"),
        (shipping.create_postal_labels, "accepted", "postal_requests"),
        (shipping.update_tracking, "label_created", "tracking_requests"),
        (shipping.create_courier_labels, "accepted", "courier_requests"),
        (
            shipping.follow_up_courier_updates,
            "label_created",
            "courier_followup_requests",
        ),
    ],
    ids=lambda value: getattr(value, "name", ""),
)
def test_incremental_runs_match_full_recompute(shop, job, status, table):
    rng = random.Random(status)
    order_ids = [f"O{index}" for index in range(60)]
    ids_with_shipment = (
        [*order_ids, "taken"] if status == "label_created" else ["taken"]
    )
    shop.add(
        "shipments",
        *(
            {"order_id": order_id, "tracking_pin": order_id}
            for order_id in ids_with_shipment
        ),
    )
    for run_time, new_order_ids in zip(
        make_run_times(3),
        (order_ids[:30], order_ids[30:45], order_ids[45:]),
        strict=True,
    ):
        shop.add_orders(status, *new_order_ids)
        shop.add(
            "api_calls",
            *(generate_random_response(rng, rng.choice(order_ids)) for _ in range(300)),
        )
        outcomes_df = job(shop.warehouse, run_time)

    fresh_warehouse = Warehouse(shop.warehouse.source, shop.folder / "afresh")
    queued_ids = set(values(outcomes_df, "order_id"))
    assert set(order_ids[45:]) < queued_ids and queued_ids & set(order_ids[:30])
    assert values(outcomes_df) == [
        row
        for row in values(job(fresh_warehouse, run_time))
        if queued_ids & set(row[:2])
    ]
    assert shop.table(table) == [
        row for row in values(fresh_warehouse.read(table)) if row[0] in queued_ids
    ]


def test_scanned_call_count_does_not_grow_with_log_size(spark, tmp_path):
    def count_scanned_calls(log_size):
        shop = Shop(spark, tmp_path / str(log_size))
        columns = (
            "id AS call_id",
            "'AcceptOrder' AS endpoint",
            "concat(400000000 + id, '-A') AS related_id",
        )
        history_df = spark.range(0, log_size, 1, log_size // 5000).selectExpr(
            *columns, "true AS is_success"
        )
        history_df.write.parquet(str(shop.source / "api_calls.parquet"), mode="append")
        shop.add_orders("pending_acceptance", "400000007-A")
        orders.accept_orders(shop.warehouse, NOW)

        new_order_id = f"{400000000 + log_size - 1}-A"
        shop.add_orders("pending_acceptance", new_order_id)
        shop.add(
            "api_calls",
            build_status_poll_calls("400000007-A", "SHIPPING")[1]
            | {"call_id": log_size},
        )
        scanned_counts = []

        def count_and_materialize(df):
            scanned_counts.append(count_scanned_rows(df, "api_calls"))
            return materialize(df)

        low_broadcast_threshold = session_setting(
            spark, "spark.sql.autoBroadcastJoinThreshold", "50000"
        )
        with low_broadcast_threshold, mock.patch.object(
            answers, "materialize", count_and_materialize
        ):
            outcomes_df = orders.accept_orders(shop.warehouse, LATER)
        assert values(outcomes_df, "outcome", "call_ids") == [
            ("accepted", [7, log_size]),
            ("pending", [log_size - 1]),
        ]
        return sum(scanned_counts)

    assert 0 < count_scanned_calls(20_000) == count_scanned_calls(200_000) <= 5001


def event(order_id, status, age_hours):
    return {
        "order_id": order_id,
        "status": status,
        "changed_at": None if age_hours is None else hours_ago(age_hours),
    }
