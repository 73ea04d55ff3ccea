"""Tests that chunked reads of feed pages match whole-file reads. All malformed input is synthetic."""

import gzip
import json

from stallkeeper.plans import orders
from stallkeeper.sources import landed
from stallkeeper.sources.feed_pages import read_feed_pages
from tests.shop import NOW, order, values
from tests.test_malformed_files import override_split_size, make_edge_case_records
from tests.tuning import session_setting

KIND = "transactions_page"


def read_texts_as_pages(spark, shop, texts, **options):
    for index, text in enumerate(texts):
        shop.file(f"pages/page {index:02d}.json", text)
    with override_split_size(spark, 2000):
        pages_df = read_feed_pages(spark, str(shop.folder / "pages"), "data", **options)
    return pages_df.selectExpr("*", f"'{KIND}' AS kind")


def collect_verdicts(pages_df):
    return values(
        landed.parse_json_files(pages_df, [KIND], str)
        .select("file_id", "verdict")
        .distinct()
    )


def test_extracts_records_regardless_of_field_position(spark, shop, large_data_plans):
    records = make_edge_case_records(40)
    decoys = {
        "note": '"data":[{1},{',
        "meta": {"data": [{"id": "no"}] * 20},
        "other": [{"id": "no"}] * 20,
    }
    texts = [
        json.dumps({"data": records}, separators=(",", ":")),
        "\ufeff\n"
        + json.dumps(
            {**decoys, "data": records, "next": "{é}" * 80},
            indent=1,
            ensure_ascii=False,
        ),
        json.dumps({"data": records, **decoys}).replace('"data"', '"d\\u0061ta"', 1),
        '\ufeff{"data": ["small"]}',
        json.dumps({"data": [], **decoys}),
    ]
    pages = values(
        read_texts_as_pages(spark, shop, texts, whole_bytes=100, page_bytes=150),
        "file_id",
        "records_before",
        "body",
    )
    chunks = [
        (file_id, offset, json.loads(body)["data"], len(body))
        for file_id, offset, body in pages
    ]
    actual = [
        (file_id, offset + i, item)
        for file_id, offset, items, _ in chunks
        for i, item in enumerate(items)
    ]
    assert actual == [
        *((file_id, *entry) for file_id in (1, 2, 3) for entry in enumerate(records)),
        (4, 0, "small"),
    ]
    assert pages[-1] == (5, 0, '{"data":[]}')
    assert all(size < 400 or len(items) == 1 for *_, items, size in chunks)


def test_malformed_page_has_same_verdict_for_chunked_and_whole_file_reads(spark, shop):
    valid = json.dumps(
        {
            "meta": {"a": 1},
            "data": [{"id": record_id} for record_id in range(60)],
            "next": None,
        }
    )
    replacements = [
        *(
            ('{"id": 50}', malformed)
            for malformed in ("", '{"id: 50}', '{"id": 50', '{"id": 50}]', "{id: 50}")
        ),
        *(
            ('{"a": 1}', "{a}"),
            ("null", "nothing"),
            ("}],", "}},"),
            ('"data"', '"items"'),
        ),
    ]
    invalid_texts = [
        valid[:-1],
        valid[:400],
        valid + valid,
        f"[{valid}]",
        '{"data": {"id": 1}}',
        "<html>",
        " \n",
    ]
    texts = [
        valid,
        *(valid.replace(*replacement) for replacement in replacements),
        *invalid_texts,
    ]
    expected = collect_verdicts(read_texts_as_pages(spark, shop, texts))
    assert [verdict for _, verdict in expected].count("ok") == 1
    assert (
        collect_verdicts(
            read_texts_as_pages(spark, shop, texts, whole_bytes=0, page_bytes=100)
        )
        == expected
    )


def test_imports_orders_from_oversized_and_compressed_pages(spark, shop):
    large_orders = [order(f"{index:03d}", note="x" * 20_000) for index in range(250)]
    shop.file(
        "feed/1.json", {"orders": [*large_orders, order(None)], "total_count": 251}
    )
    shop.file("feed/2.json", {"orders": [order("small")]})
    (shop.folder / "feed" / "3.json.gz").write_bytes(
        gzip.compress(json.dumps({"orders": [order("zipped")]}).encode())
    )
    with session_setting(spark, "spark.sql.sources.binaryFile.maxLength", "100000"):
        orders.import_orders(shop.warehouse, NOW, pages_path=str(shop.folder / "feed"))
    assert shop.table("shop_orders", "order_id") == [
        *(record["order_id"] for record in large_orders),
        "small",
        "zipped",
    ]
    assert shop.table("quarantine", "file_id", "record_no", "reason") == [
        (1, 251, "no_id")
    ]
