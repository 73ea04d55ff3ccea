"""Tests for labels, tracking and cancellation. All addresses, tracking PINs and carrier responses are synthetic."""

import hashlib
import json
from unittest import mock
from xml.etree import ElementTree

import pytest

from stallkeeper.operators.core import joins
from stallkeeper.plans import shipping as jobs
from stallkeeper.plans.cancellations import cancel_shipments, request_cancellations
from stallkeeper.queries import shipping
from stallkeeper.settings import SenderConfig
from tests.shop import (
    LATER,
    NOW,
    call,
    courier_label,
    order,
    make_postal_error,
    postal_label,
    values,
)
from tests.tuning import get_executed_plan


def add_accepted_orders(shop, payloads):
    shop.add(
        "shop_orders",
        *(
            {"order_id": order_id, "raw_order_data": json.dumps(body)}
            for order_id, body in payloads.items()
        ),
    )
    shop.add(
        "order_status_history",
        *({"order_id": order_id, "status": "accepted"} for order_id in payloads),
    )


def get_status_events_after(shop, after):
    return [
        row[1:]
        for row in shop.table(
            "order_status_history", "history_id", "order_id", "status"
        )
        if row[0] > after
    ]


def test_postal_requests_round_trip_addresses_with_special_characters(spark, shop):
    address = {
        "firstname": "A & <B>",
        "street_1": " 1\r\nRoad ",
        "city": "Ville 😀",
        "zip_code": "a1a 1a1",
    }
    lines = [
        {"quantity": 2, "offer_sku": "FIRST"},
        {"quantity": 1, "offer_sku": "SECOND"},
    ]
    payloads = {
        "odd": order("odd", customer={"shipping_address": address}, order_lines=lines),
        "empty": order("empty", order_lines=[], customer=None),
        "homeless": order("homeless", customer={"shipping_address": "none"}),
    }
    add_accepted_orders(shop, payloads)
    no_lines_row, no_address_row, special_chars_row = values(
        shipping.postal_shipment_requests(
            spark, shop.warehouse, SenderConfig(postal_contract_id="42")
        )
    )
    assert (no_lines_row, no_address_row) == (
        ("empty", "no_lines", *[None] * 7),
        ("homeless", "no_address", *[None] * 7),
    )
    assert special_chars_row[2:8] == (
        "A & <B>",
        "2x FIRST",
        " 1\r\nRoad ",
        "Ville 😀",
        "",
        "a1a 1a1",
    )

    root = ElementTree.fromstring(special_chars_row[8])
    assert (
        tuple(
            leaf.text or ""
            for leaf in root.find("delivery-spec/destination").iter()
            if len(leaf) == 0
        )
        == special_chars_row[2:8]
    )
    static_fields = {
        "service-code": "DOM.EP",
        "option-code": "DC",
        "weight": "1.8",
        "length": "35",
        "width": "25",
        "height": "5",
    }
    expected = {**static_fields, "customer-ref-1": "odd", "contract-id": "42"}
    assert (root.tag, {tag: root.findtext(f".//{tag}") for tag in expected}) == (
        "shipment",
        expected,
    )


def test_extracts_postal_response_fields_at_any_depth_and_namespace(spark, shop):
    nested_xml = """<?xml version="1.0" encoding="ISO-8859-1"?><p:r xmlns:p="urn:test">
        <!-- <tracking-pin>no</tracking-pin> -->
        <sender><name>Shop</name><postal-zip-code>S</postal-zip-code></sender>
        <a><b><p:tracking-pin> 007 </p:tracking-pin><destination><name><![CDATA[Zoé & Co]]></name></destination></b></a>
        <link href="price" rel="price"/><link href='x?a=1&amp;b=2' rel='label'/><tracking-pin>second</tracking-pin>
        <message><code>1</code></message><message><code>2</code><description>second</description></message></p:r>"""
    malformed_bodies = [
        None,
        "",
        "Server Error",
        nested_xml[:-1],
        nested_xml + "<more/>",
        "<a>&nbsp;</a>",
    ]
    shop.add(
        "api_calls",
        *(
            call("A", "CreateShipment", body)
            for body in [nested_xml, *malformed_bodies]
        ),
    )
    valid_row, *malformed_rows = (
        row[2:]
        for row in values(shipping.postal_response_fields(spark, shop.warehouse))
    )
    assert valid_row == (True, "007", "x?a=1&b=2", "Zoé & Co", None, "1", None, None)
    assert malformed_rows == [(False, *[None] * 7)] * len(malformed_bodies)


def test_creates_one_postal_shipment_per_order_with_final_outcome(shop):
    shop.add_orders("accepted", "good", "reused", "unlucky", "wrong", "waiting")
    add_accepted_orders(shop, {"empty": order("empty", order_lines=[])})
    failed_call = call("unlucky", "CreateShipment", "Server Error", 500)
    shop.add(
        "api_calls",
        postal_label("good", "not fetched", label_pages=None),
        postal_label("good", "0012", label_pages=["PIN 00", None, "12"]),
        postal_label("reused", "0012"),
        *[failed_call] * 3,
        postal_label("unlucky", "too late"),
        postal_label("wrong", "0034", code="B2B2B2"),
        postal_label("wrong", "never retried"),
        {**failed_call, "related_id": "waiting"},
    )
    assert values(
        jobs.create_postal_labels(shop.warehouse, NOW),
        "order_id",
        "outcome",
        "attempts",
    ) == [
        ("empty", "pending", 0),
        ("good", "label_created", 2),
        ("reused", "label_created", 1),
        ("unlucky", "shipping_failed", 3),
        ("waiting", "pending", 1),
        ("wrong", "shipping_failed", 1),
    ]
    assert shop.table("postal_requests", "attempt") == [1] * 5 + [2]
    jobs.create_postal_labels(shop.warehouse, LATER)
    assert shop.table(
        "shipments", "shipment_id", "order_id", "tracking_pin", "label_pdf_path"
    ) == [
        (1, "good", "0012", "labels/postal/good_20250701000000.pdf"),
        (2, "reused", None, None),
        (3, "unlucky", None, None),
        (4, "wrong", None, None),
    ]
    assert len(get_status_events_after(shop, after=6)) == 4
    failures = shop.table("process_failures", "process_name", "payload")
    assert [
        (process_name, json.loads(payload)) for process_name, payload in failures
    ] == [
        ("ShippingLabelCreation", order("unlucky")),
        ("ShippingLabelValidation", order("wrong")),
        ("TrackingPinAssignment", order("reused")),
    ]
    assert shop.table("quarantine", "record_key", "reason") == [
        ("empty", "no_lines"),
        ("reused", "pin_in_use"),
    ]


def test_tracking_update_records_failed_step(shop):
    order_ids = ("good", "no_update", "no_mark", "early_mark")
    shop.add_orders("label_created", *order_ids)
    shop.add(
        "shipments",
        *(
            {"order_id": order_id, "tracking_pin": order_id, "label_url": "url"}
            for order_id in order_ids
        ),
    )
    shop.add(
        "api_calls",
        call("early_mark", "MarkAsShipped"),
        *(
            call(
                order_id,
                "UpdateTracking",
                code=None if order_id == "no_update" else 204,
            )
            for order_id in order_ids
        ),
        *(
            call(order_id, "MarkAsShipped", code=400 if order_id == "no_mark" else 204)
            for order_id in order_ids[:3]
        ),
    )
    for run_time in (NOW, LATER):
        jobs.update_tracking(shop.warehouse, run_time)
    assert get_status_events_after(shop, after=4) == [
        ("good", "shipped"),
        ("no_mark", "tracking_failed"),
        ("no_update", "tracking_failed"),
    ]
    assert shop.table("process_failures", "process_name", "details") == [
        ("TrackingUpdate", "MarkAsShipped failed with status 400."),
        ("TrackingUpdate", "UpdateTracking failed with status 500."),
    ]
    assert shop.table("tracking_requests", "path", "body") == [
        ("/orders/early_mark/ship", None),
        (
            "/orders/early_mark/tracking",
            '{"carrier_code":"CPCL","tracking_number":"early_mark"}',
        ),
    ]
    assert shop.table("call_audit", "call_id") == [2, 3, 4, 5, 6, 8]


def test_retries_failed_courier_label_on_next_run(shop):
    shop.add_orders("accepted", "good", "refused", "taken")
    shop.add(
        "api_calls",
        courier_label("good", "K1", "\n JVBERg==\t"),
        call("good", "ShipWithTracking"),
        courier_label("refused", "K2", error="No service"),
        courier_label("taken", "K1"),
    )
    jobs.create_courier_labels(
        shop.warehouse, NOW, sender=SenderConfig(city="Pickupton")
    )
    request = json.loads(shop.table("courier_requests", "order_id", "body")[0][1])
    assert request["packages"] == [
        {
            "reported_weight": 2,
            "length": 14,
            "width": 10,
            "height": 2,
            "declared_value": 500,
        }
    ]
    assert (
        request["pickup_address"]["city"],
        request["delivery_address"]["attention"],
    ) == ("Pickupton", "1x LAPTOP")

    shop.add(
        "api_calls",
        courier_label("refused", "K3"),
        call("refused", "ShipWithTracking", code=503),
    )
    jobs.create_courier_labels(shop.warehouse, LATER)
    assert get_status_events_after(shop, after=3) == [
        ("good", "label_created"),
        ("good", "shipped"),
        ("refused", "label_created"),
    ]
    assert shop.table("shipments", "shipment_id", "tracking_pin") == [
        (1, "K1"),
        (2, "K3"),
    ]
    assert shop.table("shipping_labels", "file_name", "content") == [
        ("good_K1.pdf", b"%PDF"),
        ("refused_K3.pdf", b"%PDF"),
    ]
    assert shop.table("process_failures", "call_id", "related_id") == [
        (3, "refused"),
        (4, "taken"),
        (6, "refused"),
    ]
    assert shop.table(
        "run_summaries", "recorded_at", "found", "succeeded", "failed"
    ) == [
        (NOW, 3, 1, 2),
        (LATER, 2, 0, 2),
    ]


def test_archives_each_successful_courier_response_once(shop):
    packages = [
        {"barcode": "K1", "label": "JVBERg=="},
        {"barcode": "K<2>", "label": None},
    ]
    response = {
        "return": {
            "error": "",
            "shipment": {"id": 7, "packages": packages, "undeclared": "kept"},
        }
    }
    other_calls = [
        courier_label(None, "K3"),
        courier_label("B", "K4", "not base64"),
        courier_label("C", "K5", error="No"),
    ]
    shop.add("api_calls", call("A", "ProcessShipment", response), *other_calls)
    archived_rows = values(
        jobs.archive_courier_labels(shop.warehouse, NOW).drop("content")
    )
    digest = hashlib.sha256(b"%PDF").hexdigest()
    assert [row[:-1] for row in archived_rows] == [
        (1, "A", "K1", "A_K1.pdf", 4, digest),
        (2, None, "K3", None, 4, digest),
        (3, "B", "K4", None, None, None),
    ]
    shipment = ElementTree.fromstring(archived_rows[0][-1]).find("return/shipment")
    assert [item.findtext("barcode") for item in shipment.iter("item")] == [
        "K1",
        "K<2>",
    ]
    assert (shipment.findtext("id"), shipment.findtext("undeclared")) == ("7", "kept")

    assert jobs.archive_courier_labels(shop.warehouse, LATER).isEmpty()
    assert (
        shop.table("shipping_labels", "call_id"),
        shop.table("courier_responses", "call_id"),
    ) == ([1, 2], [1, 2, 3])
    assert shop.table("quarantine", "record_key", "reason") == [
        ("3", "label_does_not_decode")
    ]


def test_cancellation_voids_or_requests_refund_and_rerun_skips_completed(shop):
    order_ids = ("voided", "handed_over", "refused", "unlisted")
    shop.add(
        "shipments",
        *(
            {
                "order_id": order_id,
                "tracking_pin": f"0{order_id}",
                "label_url": f"u/{order_id}/label/0",
            }
            for order_id in order_ids
        ),
    )
    shop.add(
        "api_calls",
        call("voided", "VoidShipment", code=204),
        call("handed_over", "VoidShipment", make_postal_error("8064"), 400),
        call(
            "handed_over",
            "RequestShipmentRefund",
            "<r><service-ticket-id>T1</service-ticket-id></r>",
        ),
        call("refused", "VoidShipment", make_postal_error("1234"), 400),
    )
    path = shop.file(
        "list.csv",
        "why,pin no.\nx,0voided\nx,0voided\nx,0handed_over\nx,0refused\nx,\nx,unknown\n",
    )
    options = {
        "list_path": path,
        "id_type": "tracking_pin",
        "column": "pin no.",
        "sender": SenderConfig(email="a&b@shop.example"),
    }
    cancel_shipments(shop.warehouse, NOW, **options)
    rerun_df = cancel_shipments(shop.warehouse, LATER, **options)

    assert values(rerun_df, "shipment_id", "outcome") == [
        (1, "skipped"),
        (2, "skipped"),
        (3, "cancellation_failed"),
    ]
    assert shop.table("shipments", "shipment_id", "status", "notes") == [
        (1, "cancelled", "The label was voided."),
        (2, "refund_requested", "A refund was requested under ticket T1."),
        (
            3,
            "cancellation_failed",
            "VoidShipment failed with status 400. Code 1234. Refused.",
        ),
        (4, None, None),
    ]
    assert get_status_events_after(shop, after=0) == [
        ("voided", "shipment_cancelled"),
        ("handed_over", "refund_requested"),
    ]
    assert shop.table("call_audit", "call_id") == [1, 2, 3, 4]
    assert shop.table("quarantine", "record_key", "reason") == [
        ("unknown", "no_such_shipment")
    ]
    ((url, body),) = shop.table("cancellation_requests", "refund_url", "refund_body")
    assert (url, ElementTree.fromstring(body).findtext("email")) == (
        "u/refused/refund",
        "a&b@shop.example",
    )


def test_rejects_cancellation_list_missing_identifier_column(shop):
    shop.land("cancel_by_order_id", "id\nA\n")
    request_cancellations(shop.warehouse, NOW)
    assert shop.table("quarantine", "file_id", "reason") == [
        (1, "no column 'identifier'")
    ]
    with pytest.raises(ValueError, match="no column 'identifier'"):
        cancel_shipments(
            shop.warehouse, NOW, list_path=shop.file("list.csv", "id\n1\n")
        )


@pytest.mark.parametrize(
    "query",
    [
        shipping.label_content_validation,
        shipping.unused_postal_labels,
        shipping.postal_label_run,
    ],
)
def test_hot_key_sampling_does_not_parse_xml(spark, odd_shop, large_data_plans, query):
    with mock.patch.object(
        joins, "_tasks_per_hot_key", wraps=joins._tasks_per_hot_key
    ) as sampling_spy:
        query(spark, str(odd_shop.source))
    sampled_plans = [
        get_executed_plan(spy_call.args[0]) for spy_call in sampling_spy.call_args_list
    ]
    assert sampled_plans and not any(
        "ArrowEvalPython" in plan for plan in sampled_plans
    )
