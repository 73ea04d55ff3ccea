"""Tests for file ingestion and data quality checks. The malformed files are synthetic."""

from stallkeeper.plans import orders, upkeep
from tests.shop import LATER, NOW, order


def test_files_are_ingested_once_and_available_to_downstream_jobs(shop):
    drop_dir = str(shop.folder / "drop")
    shop.land("reply_batch", [])
    shop.file("drop/a.json", {"orders": [order("A")]})
    upkeep.land_files(shop.warehouse, NOW, kind="orders_page", path=drop_dir)
    shop.file("drop/b.json", {"orders": [order("B")]})
    upkeep.land_files(shop.warehouse, NOW, kind="orders_page", path=drop_dir)
    assert shop.table("landed_files", "file_id", "kind") == [
        (1, "reply_batch"),
        (2, "orders_page"),
        (3, "orders_page"),
    ]
    orders.import_orders(shop.warehouse, NOW)
    assert shop.table("shop_orders", "order_id") == ["A", "B"]


def test_source_table_accepts_appends_after_compaction(shop):
    shop.land("reply_batch", "first")
    upkeep.compact_table(shop.warehouse, NOW, table="landed_files")
    shop.land("reply_batch", "second")
    assert shop.table("landed_files", "body") == ["first", "second"]


def test_invalid_json_files_are_quarantined_once_with_raw_content(shop):
    shop.land("orders_page", {"orders": []}, '{"orders": [{', [], " \n")
    upkeep.audit_landed_json(shop.warehouse, NOW)
    upkeep.audit_landed_json(shop.warehouse, LATER)
    assert shop.table("quarantine", "file_id", "reason", "content") == [
        (2, "corrupt", '{"orders": [{'),
        (3, "wrong_shape", "[]"),
        (4, "empty", " \n"),
    ]


def test_constraint_report_includes_rules_with_zero_violations(shop):
    shop.add_orders("accepted", "A")
    shop.add(
        "shipments",
        {"order_id": "A", "tracking_pin": "1"},
        {"order_id": "gone", "tracking_pin": "1"},
    )
    upkeep.check_constraints(shop.warehouse, NOW)
    assert shop.table("constraint_violations") == [
        ("pin_unique", "1"),
        ("pin_unique", "2"),
        ("shipment_order_fk", "2"),
    ]
    counts = {
        row["rule"]: row["violations"]
        for row in shop.json_export("violations_per_rule")
    }
    assert (len(counts), counts["pin_unique"], counts["document_json"]) == (10, 2, 0)
