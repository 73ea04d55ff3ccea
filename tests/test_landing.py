"""Tests for ingesting large, compressed and truncated files into `landed_files`. All files are synthetic."""

import csv
import gzip
import io
import json
import os

import pytest
from stallkeeper.plans.upkeep import land_files
from stallkeeper.sources.split_json import read_json_pages
from stallkeeper.streaming.orders import stream_order_import
from stallkeeper.streaming.runner import Pace
from tests.shop import NOW, order, values
from tests.test_malformed_files import override_split_size
from tests.tuning import session_setting


def land(shop, kind, page_bytes):
    """Ingest the drop directory, with Spark set to fail if a file over `page_bytes` is read as a single value."""
    with session_setting(
        shop.spark, "spark.sql.sources.binaryFile.maxLength", str(page_bytes)
    ):
        return land_files(
            shop.warehouse,
            NOW,
            kind=kind,
            path=str(shop.folder / "drop"),
            page_bytes=page_bytes,
        )


def drop(shop, name, content):
    """Write a file to the drop directory with a later modification time than the files already there."""
    path = shop.folder / "drop" / name
    path.parent.mkdir(exist_ok=True)
    path.write_bytes(
        gzip.compress(content.encode()) if name.endswith(".gz") else content.encode()
    )
    os.utime(path, (NOW.timestamp() + len(list(path.parent.iterdir())),) * 2)


def to_tsv(rows):
    buffer = io.StringIO()
    csv.writer(buffer, delimiter="\t").writerows(rows)
    return buffer.getvalue()


def test_delimited_files_are_split_into_pages_with_headers(
    spark, shop, large_data_plans
):
    wide_rows = [
        ["Order number", "Details", "Status"],
        *([f"{i}", f'17.3"\nbag\t{i}', "Shipped"] for i in range(300)),
    ]
    narrow_rows = [
        ["Status", "Order number"],
        *(["é", f"n{i}"] for i in range(200)),
        ["short"],
    ]
    small_tsv = "\ufeffOrder number\n\n1"
    drop(shop, "z wide.tsv", "\ufeff" + to_tsv(wide_rows))
    drop(shop, "narrow.tsv.gz", to_tsv(narrow_rows))
    drop(shop, "bare.tsv.gz", "Quantity")
    drop(shop, "empty.tsv.gz", "")
    drop(shop, "small.tsv", small_tsv)
    with override_split_size(spark, 2000):
        land(shop, "export_tsv", 500)

    file_ids, (*pages, empty_page, last_page) = zip(
        *shop.table("landed_files", "file_id", "body"), strict=True
    )
    assert list(file_ids) == list(range(1, len(file_ids) + 1)) and (
        empty_page,
        last_page,
    ) == ("", small_tsv)
    assert max(len(page.encode()) for page in pages) < 600
    rows_by_header = {}
    for header, *rows in (
        csv.reader(io.StringIO(page, newline=""), delimiter="\t") for page in pages
    ):
        rows_by_header.setdefault(tuple(header), [header]).extend(rows)
    assert list(rows_by_header.values()) == [wide_rows, narrow_rows, [["Quantity"]]]
    assert shop.table("quarantine") == []


def test_stream_imports_backfill_exceeding_single_value_limit(shop):
    order_ids = [f"{i:03d}" for i in range(40)]
    backfill_json = json.dumps(
        {"total_count": len(order_ids), "orders": list(map(order, order_ids))}
    )
    drop(shop, "backfill.json", backfill_json)
    drop(
        shop,
        "cut.json.gz",
        backfill_json.replace('"order_id": "', '"order_id": "lost')[:-30],
    )
    drop(shop, "usual.json", json.dumps({"orders": [order("new")]}))
    assert land(shop, "orders_page", 3000).count() > 5

    stream_order_import(shop.warehouse, Pace(as_of=NOW)).awaitTermination()
    assert shop.table("shop_orders", "order_id") == [*order_ids, "new"]
    assert shop.table("quarantine", "reason") == ["corrupt"]


def test_large_json_array_ingestion_is_idempotent_and_preserves_order(shop):
    log_records = [{"order_id": str(i)} for i in range(200)]
    drop(shop, "log.json", json.dumps(log_records))
    land(shop, "accepted_log", 400)
    assert land(shop, "accepted_log", 400).isEmpty()
    pages = [
        json.loads(body) for _, body in shop.table("landed_files", "file_id", "body")
    ]
    assert (
        len(pages) > 5 and [record for page in pages for record in page] == log_records
    )


def test_small_json_arrays_are_read_verbatim_as_single_pages(spark, shop):
    texts = ['[{"a": 1.50}, {}]', "[]", '[{"cut": 1}, ']
    for i, text in enumerate(texts):
        drop(shop, f"{i}.json", "\ufeff" + text)
    pages_df = read_json_pages(spark, str(shop.folder / "drop"))
    assert values(pages_df, "file_id", "records_before", "body") == [
        (i, 0, text) for i, text in enumerate(texts, 1)
    ]


def test_rejects_zero_page_bytes(shop):
    with pytest.raises(ValueError, match="page_bytes"):
        land_files(
            shop.warehouse, NOW, kind="ledger_csv", path=str(shop.folder), page_bytes=0
        )
