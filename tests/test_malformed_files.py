"""Tests for reading large and malformed files regardless of input split boundaries. All corruption is synthetic."""

import csv
import io
import json
import random

import pytest

from stallkeeper.plans import cancellations, exports, orders
from stallkeeper.sources.split_json import read_json_pages
from tests.shop import NOW, order, values
from tests.tuning import session_setting


def override_split_size(spark, split_bytes):
    return session_setting(spark, "spark.sql.files.maxPartitionBytes", str(split_bytes))


def parse_cells(lines):
    """Parse `lines` as one CSV record and return its cells, or None if a quote is unclosed."""
    rows = list(csv.reader(io.StringIO("\n".join([*lines, "end"]), newline="")))
    return rows[0] if rows[-1] == ["end"] else None


def has_invalid_closing_quote(line):
    _, quote, suffix = line.replace('""', "").partition('"')
    return bool(quote) and suffix[:1] not in ("", ",")


def reference_read_records(lines, column_count, max_lines):
    """Yield each record's starting line number with its cells, or with an error reason if it is malformed."""
    start = 0
    while start < len(lines):
        line_count, cells = 1, parse_cells(lines[start : start + 1])
        while (
            cells is None
            and line_count < min(max_lines, len(lines) - start)
            and not has_invalid_closing_quote(lines[start + line_count])
        ):
            line_count, cells = line_count + 1, parse_cells(
                lines[start : start + line_count + 1]
            )
        continuation_rows = (
            next(csv.reader([line]), [])
            for line in lines[start + 1 : start + line_count]
        )
        if cells is None or (
            len(cells) != column_count
            and any(len(row) == column_count for row in continuation_rows)
        ):
            line_count, cells = 1, None
        if cells != []:
            reason = (
                "unclosed_quote"
                if cells is None
                else "bad_width" if len(cells) != column_count else None
            )
            yield start + 1, reason or [cell or None for cell in cells]
        start += line_count


def test_malformed_export_mapping_and_identifier_records_are_quarantined(shop):
    export_path = shop.file(
        "export.csv", 'Order number,Offer SKU,Quantity\nA,old,1\nB,"torn,1\nC,other,2\n'
    )
    mapping_path = shop.file(
        "mapping.csv", "Offer SKU,universal-offer-SKU\nold,first\nshort\nold,new\n"
    )
    manifest_df = exports.export_courier_manifest(
        shop.warehouse, NOW, export_path=export_path, mapping_path=mapping_path
    )
    assert values(manifest_df, "reference", "attention") == [
        ("A", "1x new"),
        ("C", "2x other"),
    ]
    list_path = shop.file("list.csv", 'identifier,reason\n1,lost\n2,"damaged\n3,late\n')
    targets_df = cancellations.request_cancellations(
        shop.warehouse, NOW, list_path=list_path
    )
    assert values(targets_df, "identifier") == ["1", "3"]
    assert [
        row for row in shop.table("quarantine", "kind", "record_no", "reason") if row[1]
    ] == [
        ("cancel_by_shipment_id", 3, "unclosed_quote"),
        ("order_export", 3, "unclosed_quote"),
        ("sku_mapping", 3, "bad_width"),
    ]


def pages_by_file(spark, shop, texts, **options):
    for i, text in enumerate(texts):
        shop.file(f"lists/{i:02d}.json", text)
    with override_split_size(spark, 900):
        pages_df = read_json_pages(spark, str(shop.folder / "lists"), **options)
    pages = values(pages_df, "file_id", "records_before", "body")
    return [
        [page[1:] for page in pages if page[0] == file_id]
        for file_id in range(1, len(texts) + 1)
    ]


def make_edge_case_records(count):
    rng = random.Random(count)
    strings = ["{", "}]", '",{', "\\", '\\"{', "é\n{[", "x" * 90]
    records = [
        {"id": i, "parts": [{"text": rng.choice(strings)}] * rng.randrange(4)}
        for i in range(count)
    ]
    return [*records, None, [1, [2]], {"parts": [{"long": "{"}] * 150}, "last"]


def test_json_arrays_and_json_lines_are_split_into_bounded_pages(
    spark, shop, large_data_plans
):
    records = make_edge_case_records(60)
    json_lines = "\r\n \n".join(map(json.dumps, records))
    json_arrays = [
        json.dumps(records, separators=(",", ":")),
        "\ufeff\n" + json.dumps(records, indent=1),
    ]
    layouts = [*json_arrays, json_lines, json_lines + "\n"]
    *files, empty, blank, single = pages_by_file(
        spark, shop, [*layouts, "[ ]", " \n", "[{}]"], page_bytes=200
    )
    assert (empty, blank, single) == ([(0, "[ ]")], [(0, None)], [(0, "[{}]")])
    for pages in files:
        indexed_records = [
            (offset + i, record)
            for offset, body in pages
            for i, record in enumerate(json.loads(body))
        ]
        assert indexed_records == list(enumerate(records))
        assert all(len(body) < 400 or len(json.loads(body)) == 1 for _, body in pages)


def test_corrupt_json_file_yields_one_invalid_page_without_affecting_other_files(
    spark, shop
):
    valid_json = json.dumps([{"id": i} for i in range(200)])
    corrupt_texts = [
        *(
            valid_json[:-1],
            valid_json[:-4],
            valid_json[:-1] + ",]",
            valid_json + valid_json,
            valid_json + ",1",
        ),
        *("[,1]", "<html>", '{"a":1}\n1,2\n3\n'),
        *(
            valid_json.replace('{"id": 50}', bad_record)
            for bad_record in ("", '{"id: 50}', '{"id": 50', '{"id": 50}]', "{id: 50}")
        ),
    ]
    valid_pages, *corrupt_files = pages_by_file(
        spark, shop, [valid_json, *corrupt_texts], page_bytes=100, max_record_bytes=500
    )
    assert sum(len(json.loads(body)) for _, body in valid_pages) == 200
    for ((_, body),) in corrupt_files:
        assert len(body) <= 502
        with pytest.raises(json.JSONDecodeError):
            json.loads(body)


def test_clearing_oversized_pending_list_preserves_record_numbers(spark, shop):
    pending_path = shop.file(
        "pending.json", json.dumps([order(str(number)) for number in range(1, 101)])
    )
    log_path = shop.file(
        "labels.json",
        "\n".join(f'{{"order_id":"{n}","tracking_pin":"1"}}' for n in range(1, 101, 2)),
    )
    with override_split_size(spark, 5000), session_setting(
        spark, "spark.sql.sources.binaryFile.maxLength", "1000"
    ):
        remaining_df = orders.clear_shipped_orders(
            shop.warehouse, NOW, pending_path=pending_path, label_log_path=log_path
        )
    assert values(remaining_df, "record_no", "order_id") == [
        (number, str(number)) for number in range(2, 101, 2)
    ]
