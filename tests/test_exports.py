"""Tests for the order export jobs. All rows are synthetic."""

import json

import pytest

from stallkeeper.plans import exports as jobs
from stallkeeper.settings import SenderConfig
from stallkeeper.sources.schemas import EXPORT_HEADERS
from tests.shop import LATER, NOW, courier_label, values

SPECIAL_CHARS_TEXT = 'Ring "twice", then\nC:\\door'


def test_manifest_round_trips_and_warns_on_duplicate_export(shop):
    row = {
        "order_number": "007",
        "quantity": " 2",
        "offer_sku": "LISTED",
        "ship_info": SPECIAL_CHARS_TEXT,
        "ship_first_name": "Ana\t",
    }
    shop.add("order_export", row)
    shop.land(
        "sku_mapping", "Offer SKU,universal-offer-SKU\nLISTED,OLD\nLISTED,UNIVERSAL\n"
    )
    jobs.export_courier_manifest(
        shop.warehouse, NOW, sender=SenderConfig(city="Pickupton")
    )
    assert shop.csv_export("already_exported") == []
    (manifest_row,) = shop.csv_export("courier_manifest")
    expected = {
        "Delivery Address ID": "007",
        "Delivery Address Attention": "2x UNIVERSAL",
        "Delivery Address Name": "Ana",
        "Delivery Address Line 3": SPECIAL_CHARS_TEXT,
        "Shipping Date": "20250702",
        "Pickup Address City": "Pickupton",
        "Signature": "SR",
        "Box Id": "",
    }
    assert len(manifest_row) == 64 and expected.items() <= manifest_row.items()
    assert [warning["fields"] for warning in shop.csv_export("address_mismatches")] == [
        "First Name"
    ]

    jobs.export_courier_manifest(
        shop.warehouse, LATER, mapping_path=str(shop.folder / "missing.csv")
    )
    assert [
        record["Delivery Address Attention"]
        for record in shop.csv_export("courier_manifest")
    ] == ["2x LISTED"]
    assert [
        warning["last_imported"] for warning in shop.csv_export("already_exported")
    ] == ["2025-07-01 00:00:00"]
    (_, first_row_json), _ = shop.table(
        "manifest_history", "import_timestamp", "manifest_row"
    )
    assert json.loads(first_row_json) == manifest_row


def test_missing_export_file_raises(shop):
    with pytest.raises(FileNotFoundError):
        jobs.export_courier_manifest(
            shop.warehouse, NOW, export_path=str(shop.folder / "missing.csv")
        )


def test_label_order_export_preserves_all_columns(shop):
    tsv_text = (
        "\ufeffUnit no. (x)\tOrder number\tStatus\tTracking number\r\n"
        '"a\t""b"""\tgood\tAwaiting shipment\t\r\n'
        " c \tbad\tAwaiting shipment\t\r\n"
        "d\tdone\tShipped\t0012\r\n"
    )
    shop.add(
        "api_calls",
        courier_label("good", "0034"),
        courier_label("bad", "0056", "?"),
        courier_label("done", "0078"),
    )
    jobs.label_order_export(
        shop.warehouse, NOW, export_path=shop.file("orders.tsv", tsv_text)
    )
    assert [
        tuple(row.values())[:4] for row in shop.csv_export("order_export", "\t")
    ] == [
        ('a\t"b"', "good", "Shipped", "0034"),
        (" c ", "bad", "Failed", ""),
        ("d", "done", "Shipped", "0012"),
    ]
    assert shop.table("shipping_labels", "file_name", "content") == [
        ("good.pdf", b"%PDF")
    ]
    assert shop.table("courier_responses", "order_id") == ["good"]
    assert shop.table("export_courier_requests", "order_id") == ["bad", "good"]
    assert shop.table("run_summaries", "found", "succeeded", "failed") == [(2, 1, 1)]


def test_export_is_unchanged_when_all_labels_fail(shop):
    shop.add("order_export", {"order_number": "bad", "status": "Awaiting shipment"})
    shop.add(
        "api_calls",
        courier_label("bad", "K1", error="Down"),
        courier_label("not in the export", "K2"),
    )
    assert values(jobs.label_order_export(shop.warehouse, NOW), "status") == [
        "Awaiting shipment"
    ]
    assert shop.warehouse.export_location("order_export") is None


def test_ingest_unions_landed_exports_by_header_name(shop):
    shop.land("export_tsv", "Status\tOrder number\nShipped\t001\n", "Order no.\n002\n")
    shop.land(
        "export_csv",
        "\ufeffOrder number,Other,Billing address street 1\r\n003,x, 1 Road \r\n",
    )
    for as_of in (NOW, LATER):
        jobs.ingest_order_exports(shop.warehouse, as_of)
    assert shop.warehouse.read("order_export").columns == list(EXPORT_HEADERS)
    assert shop.table("order_export", "order_number", "status", "bill_street_1") == [
        ("001", "Shipped", None),
        ("003", None, " 1 Road "),
    ]
    assert shop.table("quarantine", "file_id", "reason") == [
        (2, "no column 'Order number'")
    ]


def test_ingest_retains_rows_from_earlier_files(shop):
    shop.add("order_export", {"order_number": "superseded"})
    for as_of, order_number in ((NOW, "001"), (LATER, "002")):
        shop.land(
            "export_csv", f"Order number,Status\n{order_number},Awaiting shipment\n"
        )
        jobs.ingest_order_exports(shop.warehouse, as_of)
    assert shop.table("order_export", "order_number") == ["001", "002"]
