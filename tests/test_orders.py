"""Tests for order import, acceptance, migration and processing cycles. All orders and API responses are synthetic."""

import json
import math
from collections import defaultdict
from datetime import timedelta
from decimal import Decimal

from stallkeeper.operators.orders.status import get_latest_status
from stallkeeper.plans import orders as jobs
from stallkeeper.queries import orders
from tests.duck import run_sql
from tests.shop import LATER, NOW, call, order, records, values


def get_latest_statuses(warehouse):
    return dict(
        values(
            get_latest_status(warehouse.read("order_status_history")),
            "order_id",
            "status",
        )
    )


def build_status_poll_calls(order_id, *states):
    return [
        call(order_id, "AcceptOrder"),
        *(call(order_id, "GetOrderStatus", {"order_state": state}) for state in states),
    ]


def test_import_preserves_raw_documents_and_never_updates_existing_orders(shop):
    shop.add_orders("shipped", "stored")
    new_order = order("new", undeclared={"kept": [1, None]})
    page = {
        "orders": [
            order("stored", total_price=1),
            new_order,
            order("new", total_price=2),
            order("unpaid", order_state="X"),
            order(""),
        ]
    }
    shop.land("orders_page", page, '{"orders": [')
    jobs.import_orders(shop.warehouse, NOW)
    assert shop.table("quarantine", "file_id", "record_no", "reason") == [
        (1, 5, "no_id"),
        (2, None, "corrupt"),
    ]

    assert jobs.import_orders(
        shop.warehouse, LATER, pages_path=shop.file("again.json", page)
    ).isEmpty()
    assert [
        json.loads(text)
        for _, text in shop.table("shop_orders", "order_id", "raw_order_data")
    ] == [new_order, order("stored")]
    assert shop.table("order_status_history", "history_id", "order_id", "status") == [
        (1, "stored", "shipped"),
        (2, "new", "accepted"),
    ]


def test_import_preserves_numeric_precision(spark, shop):
    document = (
        '{"order_id":"A","order_state":"SHIPPING","note":"\\":1.50,","total_price":1234567890123456.78,'
        '"order_lines":[{"order_line_id":"1","price":10.50,"rates":[-0.10,1E2,3]}]}'
    )
    shop.land("orders_page", f'{{"orders": [{document}]}}')
    assert values(jobs.import_orders(shop.warehouse, NOW), "total_price") == [
        Decimal("1234567890123456.78")
    ]
    assert shop.table("shop_orders", "raw_order_data") == [document]
    jobs.build_order_lines(shop.warehouse, NOW)
    assert shop.table("order_lines", "raw_line_data") == [
        document[document.rindex("{") : -2]
    ]


def test_acceptance_records_outcomes_and_resumes_pending_orders_on_next_run(shop):
    shop.add_orders(
        "pending_acceptance",
        "quick",
        "retried",
        "exhausted",
        "refused",
        "withdrawn",
        "waiting",
    )
    shop.add(
        "api_calls",
        *build_status_poll_calls("quick", "WAITING_DEBIT_PAYMENT", "CANCELLED"),
        *build_status_poll_calls("retried", "WAITING_ACCEPTANCE", "SHIPPING"),
        *build_status_poll_calls(
            "exhausted", "PENDING", "PENDING", "PENDING", "SHIPPING"
        ),
        call("refused", "AcceptOrder", code=None),
        *build_status_poll_calls("withdrawn", "CANCELLED"),
        *build_status_poll_calls("waiting", "PENDING"),
    )
    assert values(
        jobs.accept_orders(shop.warehouse, NOW), "order_id", "outcome", "polls_used"
    ) == [
        ("exhausted", "acceptance_failed", 3),
        ("quick", "accepted", 1),
        ("refused", "acceptance_failed", 0),
        ("retried", "accepted", 2),
        ("waiting", "pending", 1),
        ("withdrawn", "cancelled", 1),
    ]
    request = '{"order_lines":[{"accepted":true,"id":"refused-1"}]}'
    assert shop.table("process_failures", "related_id", "process_name", "payload")[
        1:
    ] == [("refused", "OrderAcceptance", request)]
    assert ("refused", request, 500) in shop.table(
        "call_audit", "related_id", "request_payload", "status_code"
    )
    assert get_latest_statuses(shop.warehouse)["waiting"] == "pending_acceptance"

    shop.add(
        "api_calls", call("waiting", "GetOrderStatus", {"order_state": "SHIPPING"})
    )
    jobs.accept_orders(shop.warehouse, LATER)
    assert get_latest_statuses(shop.warehouse)["waiting"] == "accepted"
    assert shop.table("acceptance_requests", "path") == ["/orders/waiting/accept"]
    assert shop.table("call_audit", "call_id") == [
        call_id for call_id in range(1, 18) if call_id not in (3, 11)
    ]
    assert shop.table("run_summaries", "found", "succeeded", "failed") == [
        (1, 1, 0),
        (6, 3, 2),
    ]


def test_only_tracking_queue_has_shipment_id_and_orders_are_unique(spark, shop):
    shop.add_orders("pending_acceptance", "put_back")
    shop.add_orders("accepted", "reserved", "shippable")
    shop.add_orders("label_created", "labelled")
    shop.add(
        "shipments",
        *(
            {"order_id": order_id}
            for order_id in ("put_back", "reserved", "labelled", "labelled")
        ),
    )
    assert values(
        orders.order_work_queues(spark, shop.warehouse),
        "order_id",
        "queue",
        "shipment_id",
    ) == [
        ("labelled", "track", 4),
        ("put_back", "accept", None),
        ("shippable", "label", None),
    ]
    assert orders.order_overview(spark, shop.warehouse).count() == 4


def test_file_migration_writes_tables_consistent_with_report(shop):
    shop.add_orders("cancelled", "listed", "untouched")
    shop.add("order_status_history", {"order_id": "listed", "status": "without a time"})
    shared_line = [{"order_line_id": "shared", "note": "kept"}]
    pending_orders = [
        order("new", order_lines=shared_line),
        order("listed", order_lines=shared_line),
        order("new", total_price=7),
    ]
    paths = {
        "pending_path": shop.file("pending.json", pending_orders),
        "accepted_log_path": shop.file(
            "accepted.json",
            [{"order_id": order_id} for order_id in ("new", "untouched", "unknown")],
        ),
        "label_log_path": str(shop.folder / "missing.json"),
    }
    report_df = jobs.migrate_legacy_orders(shop.warehouse, NOW, **paths)
    expected = {
        "listed": "pending_acceptance",
        "new": "accepted",
        "untouched": "cancelled",
    }
    assert (
        dict(values(report_df, "order_id", "status"))
        == get_latest_statuses(shop.warehouse)
        == expected
    )
    assert (
        json.loads(
            dict(shop.table("shop_orders", "order_id", "raw_order_data"))["new"]
        )["total_price"]
        == 7
    )
    _, (line_id, line_order_id, raw_line) = shop.table(
        "order_lines", "order_line_id", "order_id", "raw_line_data"
    )
    assert (line_id, line_order_id, [json.loads(raw_line)]) == (
        "shared",
        "new",
        shared_line,
    )
    assert shop.table("quarantine", "kind", "reason") == [("label_log", "empty")]


def test_pending_list_is_rewritten_only_when_an_order_is_removed(shop):
    shop.land("pending_orders", [order("A"), order("B"), order("C")])
    shop.land(
        "label_log",
        [{"order_id": "A", "tracking_pin": "1"}, {"order_id": "B", "tracking_pin": ""}],
        "[{",
    )
    jobs.clear_shipped_orders(shop.warehouse, NOW)
    export_path = shop.warehouse.export_location("pending_orders")
    assert values(jobs.clear_shipped_orders(shop.warehouse, LATER), "order_id") == [
        "B",
        "C",
    ]
    assert shop.warehouse.export_location("pending_orders") == export_path

    shop.land("label_log", [{"order_id": "C", "tracking_pin": "2"}])
    jobs.clear_shipped_orders(shop.warehouse, LATER + timedelta(minutes=15))
    assert shop.json_export("pending_orders") == [order("B")]
    assert shop.table("quarantine", "kind", "reason") == [("label_log", "corrupt")]


def test_clearing_shipped_orders_is_idempotent_on_rewritten_pending_list(shop):
    shop.land("label_log", [{"order_id": "A", "tracking_pin": "1"}])
    pending_path = shop.file("pending.json", [None, order("A"), order("B"), order("C")])
    jobs.clear_shipped_orders(shop.warehouse, NOW, pending_path=pending_path)
    rewritten_path = shop.warehouse.export_location("pending_orders")
    remaining_df = jobs.clear_shipped_orders(
        shop.warehouse, LATER, pending_path=rewritten_path
    )
    assert values(remaining_df, "order_id") == [None, "B", "C"]
    assert (
        shop.warehouse.export_location("pending_orders") == rewritten_path
        and shop.table("quarantine") == []
    )


def test_import_summary_counts_received_inserted_and_rejected_documents(shop):
    shop.add_orders("shipped", "stored")
    shop.land("orders_page", {"orders": [order("new"), order("stored"), order(None)]})
    jobs.import_orders(shop.warehouse, NOW)
    shop.land("orders_page", "<html>", {"orders": []})
    jobs.import_orders(shop.warehouse, LATER)
    assert shop.table("run_summaries") == [
        ("import_orders", NOW, 3, 1, 1),
        ("import_orders", LATER, 1, 0, 1),
    ]


def test_approx_distinct_buyers_is_within_tolerance_of_exact_counts(
    spark, data_dir, odd_shop
):
    exact_counts_sql = """
        SELECT coalesce(month, '(all)') AS month, coalesce(province, '(all)') AS province, count(*) AS orders,
            count(DISTINCT buyer) AS buyers
        FROM (
            SELECT coalesce(strftime(created_at, '%Y-%m'), 'unknown') AS month,
                TRY_CAST(raw_order_data AS JSON) -> 'customer' AS customer, customer ->> 'customer_id' AS buyer,
                coalesce(customer ->> '$.shipping_address.state', 'unknown') AS province
            FROM shop_orders
        )
        WHERE buyer <> ''
        GROUP BY CUBE (month, province)"""
    for source_dir in (data_dir / "sf0.1", odd_shop.source):
        expected = sorted(
            tuple(row.values())
            for row in run_sql(source_dir, exact_counts_sql).to_pylist()
        )
        actual = values(orders.approx_distinct_buyers(spark, str(source_dir)))
        assert [row[:3] for row in actual] == [row[:3] for row in expected]
        assert all(
            abs(row[3] - exact_row[3]) <= max(2, 0.05 * exact_row[3])
            for row, exact_row in zip(actual, expected)
        )


def test_time_to_ship_percentiles_match_exact_percentiles(spark, odd_shop):
    status_timestamps = defaultdict(list)
    for order_id, status, ts in odd_shop.table(
        "order_status_history", "order_id", "status", "changed_at"
    ):
        status_timestamps[order_id, status] += [ts] if ts else []
    carriers = {
        order_id: "postal" if url else "courier"
        for order_id, url in odd_shop.table("shipments", "order_id", "label_url")
    }
    durations_by_group = defaultdict(list)
    for (order_id, status), timestamps in status_timestamps.items():
        ship_times = [
            ts
            for ts in status_timestamps.get((order_id, "shipped"), [])
            if timestamps and ts >= timestamps[0]
        ]
        if status == "accepted" and ship_times:
            week = timestamps[0].date() - timedelta(days=timestamps[0].weekday())
            durations_by_group[week, carriers.get(order_id, "none")].append(
                (ship_times[0] - timestamps[0]) // timedelta(seconds=1)
            )

    actual = records(orders.approx_time_to_ship(spark, odd_shop.warehouse))
    assert (
        {(row["week"], row["carrier"]) for row in actual}
        == set(durations_by_group)
        != set()
    )
    for row in actual:
        durations = sorted(durations_by_group[row["week"], row["carrier"]])
        assert (row["orders"], row["max_seconds"]) == (len(durations), durations[-1])
        for percentile in (50, 90, 99):
            assert (
                row[f"p{percentile}_seconds"]
                == durations[math.ceil(percentile / 100 * len(durations)) - 1]
            )
