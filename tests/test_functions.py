"""Tests for the column functions, using synthetic and deliberately malformed input."""

import csv
import io
import json
import random
from datetime import UTC, datetime
from decimal import Decimal
from xml.etree import ElementTree

import pytest
from pyspark.sql.functions import col

from stallkeeper.functions import markup, money, text, times
from stallkeeper.functions.documents import texts, with_parsed_json
from tests.shop import records
from tests.tuning import session_setting


@pytest.fixture
def apply(spark):
    def evaluate(column_fn, inputs, input_type="string"):
        df = spark.createDataFrame(
            [(value,) for value in inputs], f"value {input_type}"
        ).coalesce(1)
        return [
            row["result"]
            for row in records(df.select(column_fn(col("value")).alias("result")))
        ]

    with session_setting(spark, "spark.sql.session.timeZone", "America/St_Johns"):
        yield evaluate


def test_parse_amount_rounds_half_away_from_zero(apply):
    cases = {
        "-$1,204.60": "-1204.60",
        " $0.005 ": "0.01",
        "-0.005": "-0.01",
        "$-3": "-3",
        "0.004" + "9" * 50: "0",
    }
    assert apply(money.parse_amount, cases) == [
        Decimal(amount) for amount in cases.values()
    ]


def test_parse_amount_returns_null_for_invalid_input(apply):
    inputs = [
        None,
        "",
        "-",
        "nan",
        "1e3",
        "12.",
        ".5",
        "($12.40)",
        "12.40 CAD",
        "−$8.15",
        "5\n",
        "\t5",
        "٣",
        "1" * 13,
    ]
    assert set(apply(money.parse_amount, inputs)) == {None}


def test_formatted_amounts_round_trip(apply):
    amounts = [Decimal("-1204.60"), Decimal("0"), Decimal("0.01"), None]
    assert (
        apply(
            lambda amount: money.parse_amount(money.format_amount(amount)),
            amounts,
            money.MONEY_TYPE,
        )
        == amounts
    )


def test_parses_and_formats_ledger_timestamps(apply):
    cases = {
        "Mar 4, 2025, 8:05 p.m.": datetime(2025, 3, 4, 20, 5, tzinfo=UTC),
        "Mar 9, 2025, 2:30 a.m.": datetime(2025, 3, 9, 2, 30, tzinfo=UTC),
        "Jan 31, 2025, 12:00 a.m.": datetime(2025, 1, 31, tzinfo=UTC),
        "Jan 31, 2025, 12:59 p.m.": datetime(2025, 1, 31, 12, 59, tzinfo=UTC),
    }
    assert apply(times.parse_ledger_time, cases) == list(cases.values())
    assert apply(times.format_ledger_time, cases.values(), "timestamp") == list(cases)
    invalid = [
        "Feb 30, 2025, 1:00 p.m.",
        "Mar 4, 2025, 13:05 p.m.",
        "March 4, 2025, 8:05 p.m.",
        "2025-03-04",
        None,
    ]
    assert set(apply(times.parse_ledger_time, invalid)) == {None}


def test_parse_iso_defaults_to_utc_without_offset(apply):
    inputs = [
        "2025-03-04T00:00:00Z",
        "2025-03-04T01:30:00.000+01:30",
        "2025-03-04 00:00:00",
        "2025-03-04T00:00",
        "2025-03-04",
    ]
    assert set(apply(times.parse_iso, inputs)) == {datetime(2025, 3, 4, tzinfo=UTC)}
    assert set(
        apply(
            times.parse_iso, ["2025", "12:00", "now", "2025-02-30T00:00:00Z", "", None]
        )
    ) == {None}


def test_format_iso_uses_microsecond_precision(apply):
    timestamps = [
        datetime(2025, 3, 9, 2, 30, 9, 120000, tzinfo=UTC),
        datetime(1969, 12, 31, 23, 59, 59, tzinfo=UTC),
    ]
    expected = [
        timestamp.isoformat(timespec="microseconds") for timestamp in timestamps
    ]
    assert apply(times.format_iso, [*timestamps, None], "timestamp") == [
        *expected,
        None,
    ]


def test_strip_removes_leading_and_trailing_whitespace(apply):
    long_text = "a" + " " * 200_000 + "b"
    assert apply(text.strip, [" \t\u00a0a b\n\u2003", " ", long_text]) == [
        "a b",
        "",
        long_text,
    ]


def test_decode_base64_accepts_only_padded_standard_encoding(apply):
    assert apply(text.decode_base64, ["YQ==", "YWI=", "YWJj"]) == [b"a", b"ab", b"abc"]
    assert set(
        apply(
            text.decode_base64,
            ["", "YQ", "YQ=", "Y===", "YW Jj", "YW-_", "YQ==YQ==", None],
        )
    ) == {None}


def read_json(spark, inputs):
    df = spark.createDataFrame([(body,) for body in inputs], "body string").coalesce(1)
    return records(
        with_parsed_json(df, "body", {"id": str, "lines": [texts("sku")]}).select(
            "is_json", "document"
        )
    )


def test_invalid_json_parses_to_null_document(spark):
    valid = '{"id":"1","lines":[{"sku":"a"}]}'
    inputs = [valid[:end] for end in range(len(valid))] + [
        valid + tail for tail in (" x", "}", "]", "]}", ",1", valid)
    ]
    inputs += [
        None,
        "{'id':'1'}",
        '{"x":NaN,"id":"1"}',
        '{"x":tru,"id":"1"}',
        '{"x":"a\tb","id":"1"}',
        '{"id":01}',
    ]
    inputs += [
        valid + tail for tail in ('],"x":[1', ',{"id":"1"}],"x":[1', ',{"id":"1"}]} [')
    ]
    inputs += ['{1234567890123456.5:"1"}', '{"id":01234567890123456.5}']
    assert read_json(spark, inputs) == [{"is_json": False, "document": None}] * len(
        inputs
    )


def test_schema_mismatch_in_valid_json_nulls_only_mismatched_value(spark):
    inputs = [
        '{"lines":7,"id":1}',
        '{"lines":["a",{"sku":"b"},null],"id":"1"}',
        "[]",
        "null",
    ]
    assert [(row["is_json"], row["document"]) for row in read_json(spark, inputs)] == [
        (True, {"id": "1", "lines": None}),
        (True, {"id": "1", "lines": [None, {"sku": "b"}, None]}),
        (True, None),
        (True, None),
    ]


def test_render_xml_document_escapes_special_characters(apply):
    inputs = [" A & B <c> ]]> \"'", "line\r\nbreak\t😀", "&amp;", ""]
    documents = apply(
        lambda value: markup.render_xml_document("a", {"b": {"c": value}, "d": "<&>"}),
        [*inputs, "bell\a", None],
    )
    roots = [ElementTree.fromstring(document) for document in documents]
    assert [root.findtext("b/c") for root in roots] == [*inputs, "bell\ufffd", ""]
    assert roots[0].findtext("d") == "<&>"


def test_json_to_xml_handles_arbitrary_structure(apply):
    body = json.dumps(
        {"1 odd key": "<", "list": [{"a": 1.5}, [True], "x"], "none": None}
    )
    assert apply(lambda value: markup.json_to_xml("r", value), [body]) == [
        "<r><_1_odd_key>&lt;</_1_odd_key><list><item><a>1.5</a></item><item><item>true</item></item>"
        "<item>x</item></list><none></none></r>"
    ]


def test_json_to_xml_handles_deep_nesting(apply):
    body = '{"a":[' * 200 + "10.50" + "]}" * 200
    expected = "<r>" + "<a><item>" * 200 + "10.50" + "</item></a>" * 200 + "</r>"
    assert apply(
        lambda value: markup.json_to_xml("r", value), [body, body[:-1], None]
    ) == [expected, None, None]
