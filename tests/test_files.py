"""Round-trip tests for the file readers and writers. All malformed files are synthetic."""

import csv
import io
import json
import random

import pytest

from stallkeeper.plans.inputs import read_dataset_records
from stallkeeper.sources import files
from stallkeeper.sources.schemas import EXPORT_HEADERS
from tests.shop import values
from tests.tuning import session_setting

CELLS = [
    "007",
    " padded ",
    "#hash",
    '"',
    '""',
    'a,"b"\tc',
    "end\\",
    '\\"',
    "two\nlines",
    "cr\r\nlf",
    "cr\ronly",
    "é😀",
    None,
]


@pytest.mark.parametrize("separator", [",", "\t"])
def test_delimited_values_round_trip(spark, tmp_path, separator):
    df = spark.createDataFrame(
        [(cell, cell) for cell in CELLS], "order_number string, details string"
    ).coalesce(1)
    files.write_delimited(df, str(tmp_path / "out"), separator, EXPORT_HEADERS)

    (part_file,) = (tmp_path / "out").glob("part-*")
    with part_file.open(encoding="utf-8", newline="") as csv_file:
        assert list(csv.reader(csv_file, delimiter=separator))[1:] == [
            [cell or ""] * 2 for cell in CELLS
        ]
    assert values(
        files.read_order_export(spark, str(tmp_path / "out"), separator), *df.columns
    ) == values(df)


def read_back(spark, path):
    rows = values(
        read_dataset_records(spark, "offers", str(path)),
        "file_id",
        "record_no",
        "record",
    )
    return [json.loads(text) for *_, text in rows]


def test_json_documents_round_trip_with_and_without_null_fields(spark, tmp_path):
    df = spark.sql(
        "SELECT 'two\nlines' AS sku, CAST(NULL AS decimal(18,2)) AS price, array('a', NULL) AS images"
    )
    for keep_nulls, nulls in ((True, {"price": None}), (False, {})):
        files.write_json_documents(df, str(tmp_path / str(keep_nulls)), keep_nulls)
        assert read_back(spark, tmp_path / str(keep_nulls)) == [
            {"sku": "two\nlines", "images": ["a", None], **nulls}
        ]


def test_reads_oversized_json_lines_in_splits_alongside_json_array(spark, shop):
    records = [f'{{"sku":"S{index}","price":10.50}}' for index in range(500)]
    shop.file("offers/a 100%.json", '\n [{"sku": "first"},\n{"sku": "second"}]')
    shop.file(
        "offers/b.json", "\ufeff" + "\r\n".join([*records[:9], " ", *records[9:]])
    )
    with (
        session_setting(spark, "spark.sql.sources.binaryFile.maxLength", "2000"),
        session_setting(spark, "spark.sql.files.maxPartitionBytes", "2000"),
    ):
        actual = values(
            read_dataset_records(spark, "offers", str(shop.folder / "offers")),
            "file_id",
            "record_no",
            "record",
        )
    assert actual[:2] == [(1, 1, '{"sku":"first"}'), (1, 2, '{"sku":"second"}')]
    assert actual[2:] == [
        (2, record_no, text) for record_no, text in enumerate(records, 1)
    ]


def test_each_part_file_is_valid_json_array(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(files, "_RECORDS_PER_FILE", 2)
    fragments_expr = "posexplode(array('{\"id\":', id || '}')) AS (piece_no, text)"
    fragments_df = spark.range(23, 0, -1).selectExpr("id AS position", fragments_expr)
    fragments_df = fragments_df.selectExpr(
        "*", "piece_no = 0 AS opens", "NOT opens AS closes"
    )
    files.write_json_arrays(fragments_df, str(tmp_path / "out"))
    expected = [{"id": record_id} for record_id in range(1, 24)]
    assert [
        record
        for path in sorted(tmp_path.rglob("part-*"))
        for record in json.loads(path.read_text())
    ] == expected
    assert read_back(spark, tmp_path / "out") == expected


@pytest.mark.parametrize("content", [None, "", " \n", "[]"])
def test_missing_or_empty_json_file_returns_no_records(spark, shop, content):
    assert (
        read_back(
            spark,
            (
                shop.folder / "missing.json"
                if content is None
                else shop.file("a.json", content)
            ),
        )
        == []
    )


@pytest.mark.parametrize(
    "content", ["<html>", '[{"sku": "a"}, {"sku": "b', '{"sku": "a"}\n{"sku": "b']
)
def test_truncated_or_invalid_json_file_raises(spark, shop, content):
    with pytest.raises(ValueError, match="neither a JSON array nor JSON Lines"):
        read_back(spark, shop.file("offers.json", content))
