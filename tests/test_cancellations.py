"""Shipment cancellation across runs: request sequencing and incremental call log reads. All responses are synthetic."""

import random
from datetime import timedelta
from unittest import mock

from stallkeeper.plans import answers
from stallkeeper.plans.cancellations import cancel_shipments
from stallkeeper.session import materialize
from stallkeeper.sources.warehouse import Warehouse
from tests.shop import LATER, NOW, call, make_postal_error, values
from tests.test_handovers import make_run_times
from tests.tuning import count_scanned_rows

VOID = "VoidShipment"
REFUND = "RequestShipmentRefund"
TICKET_XML = "<r><service-ticket-id>T1</service-ticket-id></r>"


def land_cancellation_list(shop, *order_ids):
    shop.add(
        "shipments",
        *(
            {"order_id": order_id, "label_url": f"u/{order_id}/label/0"}
            for order_id in order_ids
        ),
    )
    shop.land("cancel_by_order_id", "\n".join(["identifier", *order_ids]))


def test_stateless_sender_voids_then_requests_refund_and_stops_after_max_attempts(shop):
    responses = {
        "down": [(VOID, None, 503)] * 3,
        "handed_over": [
            (VOID, make_postal_error("8064"), 400),
            (REFUND, None, None),
            (REFUND, TICKET_XML, 200),
        ],
        "refused": [(VOID, make_postal_error("1234"), 400)],
    }
    land_cancellation_list(shop, *responses)
    sent_requests = []
    for run_time in make_run_times(4):
        cancel_shipments(shop.warehouse, run_time, pause_seconds=5)
        open_requests = shop.table(
            "open_cancellation_requests",
            "order_id",
            "method",
            "path",
            "attempt",
            "not_before",
        )
        shop.add(
            "api_calls",
            *(
                call(order_id, *responses[order_id].pop(0), called_at=NOW)
                for order_id, *_ in open_requests
            ),
        )
        sent_requests += [request[1:] for request in open_requests]

    retry_at = NOW + timedelta(seconds=5)
    assert sent_requests == [
        *(("DELETE", f"u/{order_id}", 1, None) for order_id in responses),
        *(("DELETE", "u/down", 2, retry_at), ("POST", "u/handed_over/refund", 1, None)),
        *(
            ("DELETE", "u/down", 3, retry_at),
            ("POST", "u/handed_over/refund", 2, retry_at),
        ),
    ]
    expected = dict.fromkeys(responses, "cancellation_failed") | {
        "handed_over": "refund_requested"
    }
    assert dict(shop.table("shipments", "order_id", "status")) == expected
    assert shop.table("call_audit", "call_id") == list(range(1, 8))


def test_incremental_runs_match_full_recompute(shop):
    rng = random.Random(0)
    order_ids = [f"O{number}" for number in range(90)]
    voids = [
        (VOID, None, 204),
        (VOID, None, 503),
        (VOID, "<html>", 400),
        *[(VOID, make_postal_error("8064"), 400)] * 3,
    ]
    refunds = [
        (REFUND, TICKET_XML, 200),
        (REFUND, "<r/>", 200),
        (REFUND, None, 404),
        (REFUND, None, None),
    ]
    for run_time, batch in zip(
        make_run_times(3),
        (order_ids[:50], order_ids[50:70], order_ids[70:]),
        strict=True,
    ):
        land_cancellation_list(shop, *batch)
        shop.add(
            "api_calls",
            *(
                call(rng.choice(order_ids), *rng.choice(voids + refunds))
                for _ in range(80)
            ),
        )
        outcomes_df = cancel_shipments(shop.warehouse, run_time)

    fresh_warehouse = Warehouse(shop.warehouse.source, shop.folder / "afresh")
    # `new_status` may have been stored by an earlier run, so the fresh warehouse cannot reproduce it.
    processed_df = outcomes_df.filter("outcome <> 'skipped'").drop("new_status")
    recomputed_rows = values(
        cancel_shipments(fresh_warehouse, run_time).drop("new_status")
    )
    processed_ids = set(values(processed_df, "order_id"))
    assert values(processed_df) == [
        row for row in recomputed_rows if row[1] in processed_ids
    ]
    expected_requests = [
        row
        for row in values(fresh_warehouse.read("open_cancellation_requests"))
        if row[0] in processed_ids
    ]
    assert shop.table("open_cancellation_requests") == expected_requests
    assert set(shop.table("open_cancellation_requests", "attempt")) == {1, 2, 3}


def test_incremental_run_scans_only_new_calls(spark, shop):
    columns = (
        "id AS call_id",
        f"'{VOID}' AS endpoint",
        "concat('O', id) AS related_id",
        "503 AS status_code",
    )
    spark.range(50_000).selectExpr(*columns).write.parquet(
        str(shop.source / "api_calls.parquet"), mode="append"
    )
    land_cancellation_list(shop, "O7", "O49000")
    cancel_shipments(shop.warehouse, NOW)
    shop.add("api_calls", call("O7", VOID, code=204, call_id=50_000))
    scanned_row_counts = []

    def count_and_materialize(df):
        scanned_row_counts.append(count_scanned_rows(df, "api_calls"))
        return materialize(df)

    with mock.patch.object(answers, "materialize", count_and_materialize):
        outcomes_df = cancel_shipments(shop.warehouse, LATER)
    assert values(outcomes_df, "outcome", "call_ids") == [
        ("cancellation_failed", [49_000]),
        ("cancelled", [50_000]),
    ]
    assert sum(scanned_row_counts) == 1
