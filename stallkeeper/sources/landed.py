"""Parse records from landed files, whose `body` column holds an entire feed page or file.

A JSON file read by path may span several rows, each with its record offset in `records_before`.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_position,
    col,
    floor,
    get,
    inline,
    lit,
    posexplode,
    size,
    transform,
    when,
)

from stallkeeper.functions import delimited
from stallkeeper.functions.columns import (
    with_column_evaluated_once,
    explode_with_position,
    is_true,
    coalesce_zero,
)
from stallkeeper.functions.documents import (
    JsonShape,
    protect_numbers,
    record,
    restore_numbers,
    texts,
    with_parsed_json,
)
from stallkeeper.functions.text import is_non_empty

# The field that holds the records for each kind of JSON file, or None if the file is a top-level array.
RECORDS_FIELD = {
    "orders_page": "orders",
    "transactions_page": "data",
    "threads_page": "data",
    "pending_orders": None,
    "accepted_log": None,
    "label_log": None,
    "manifest_history": None,
    "reply_batch": None,
    "catalogue": None,
    "offers": None,
}
# The kinds ingested through `landed_files`. The others are only read by path.
JSON_KINDS = tuple(
    kind for kind in RECORDS_FIELD if kind not in ("catalogue", "offers")
)

# The field separator for each kind of delimited file.
SEPARATOR = {
    "ledger_csv": ",",
    "export_csv": ",",
    "export_tsv": "\t",
    "sku_mapping": ",",
    "cancel_by_shipment_id": ",",
    "cancel_by_order_id": ",",
    "cancel_by_tracking_pin": ",",
}

_RECORDS_PER_BATCH = 1000


def filter_by_kind(files: DataFrame, *kinds: str) -> DataFrame:
    return files.filter(col("kind").isin(*kinds))


def parse_json_files(
    files: DataFrame, kinds: Sequence[str], shape: JsonShape
) -> DataFrame:
    """Parse JSON files of the given kinds into a `records` array, using `shape` as the record schema.

    The `verdict` column holds each file's parse status: ok, empty, corrupt or wrong_shape.
    """
    parse_status = (
        when(col("records").isNotNull(), "ok")
        .when(col("is_json"), "wrong_shape")
        .when(col("body").rlike(r"[^ \t\r\n]"), "corrupt")
        .otherwise("empty")
    )
    parsed_dfs = []
    for field in dict.fromkeys(RECORDS_FIELD[kind] for kind in kinds):
        matching_files = filter_by_kind(
            files, *(kind for kind in kinds if RECORDS_FIELD[kind] == field)
        )
        parsed = with_parsed_json(
            matching_files, "body", {field: [shape]} if field else [shape], "records"
        )
        parsed_dfs.append(
            parsed.withColumn("records", col("records")[field]) if field else parsed
        )
    return (
        reduce(DataFrame.unionByName, parsed_dfs)
        .withColumn("verdict", parse_status)
        .drop("is_json")
    )


def unnest_feed_pages(files: DataFrame, kind: str, shape: JsonShape = str) -> DataFrame:
    """Explode JSON files of one kind into one row per `record`, returned as a JSON string by default.

    `file_id` and `record_no` define the delivery order. A truncated file yields no partial records.
    """
    parsed = (
        _with_record_texts(files, kind)
        if shape is str
        else parse_json_files(files, [kind], shape)
    )
    records = explode_with_position(parsed, "records", "record_no", "record")
    return records.select(
        "file_id", "kind", "landed_at", _file_record_no(files), "record"
    )


def find_invalid_json(
    files: DataFrame, kind: str, id_field: str | None = None
) -> DataFrame:
    """Return files of one kind that have no parsable record array, plus records missing `id_field` if given.

    Each row includes the `reason` and the rejected `content`. Only the few files with invalid records are
    parsed a second time, to extract the record text.
    """
    parsed = parse_json_files(files, [kind], texts(id_field or "id"))
    missing_id_indexes = lit([]).cast("array<int>")
    if id_field:
        missing_id_indexes = array_compact(
            transform(
                "records", lambda x, index: when(~is_non_empty(x[id_field]), index)
            )
        )
    is_unparsable = col("verdict") != "ok"
    invalid_files = with_column_evaluated_once(
        parsed, "nameless", missing_id_indexes
    ).filter(is_unparsable | (size("nameless") > 0))

    file_rejects = array(
        record(record_no=None, reason=col("verdict"), content=col("body"))
    )
    record_rejects = transform(
        "nameless",
        lambda index: record(
            record_no=index + 1, reason="no_id", content=get("records", index)
        ),
    )
    rejects = inline(when(is_unparsable, file_rejects).otherwise(record_rejects))
    exploded = _with_record_texts(invalid_files, kind).select("*", rejects)
    return exploded.select(
        "file_id", "kind", _file_record_no(files), "reason", "content"
    )


def parse_records_by_header(
    files: DataFrame, headers: Mapping[str, str], separator: str = ","
) -> DataFrame:
    """Parse the data records of delimited files into one column per entry in `headers`.

    Column order may vary between files. Columns missing from a file are null.
    """
    files = with_column_evaluated_once(
        files, "header", delimited.header_names("body", separator)
    )
    header_positions = array(
        *(
            array_position("header", header).cast("int") - 1
            for header in headers.values()
        )
    )
    indexes = {column: col("places")[i] for i, column in enumerate(headers)}
    return _parse_delimited_records(
        with_column_evaluated_once(files, "places", header_positions),
        indexes,
        separator,
    )


def parse_records_by_position(
    files: DataFrame, columns: list[str], separator: str = ","
) -> DataFrame:
    """Parse the data records of delimited files into `columns` by position, ignoring the header names."""
    return _parse_delimited_records(
        files, {column: lit(index) for index, column in enumerate(columns)}, separator
    )


def has_header(header: str, separator: str = ",") -> Column:
    """Return whether a delimited file has a column with exactly this name."""
    return is_true(array_contains(delimited.header_names("body", separator), header))


def find_files_missing_header(
    files: DataFrame, header: str, separator: str = ","
) -> DataFrame:
    """Return the delimited files missing a required column, with the `reason` and their `content`."""
    reason = lit(f"no column '{header}'")
    invalid_files = files.filter(~has_header(header, separator))
    return invalid_files.select(
        "file_id", "kind", reason.alias("reason"), col("body").alias("content")
    )


def _file_record_no(files: DataFrame) -> Column:
    offset = coalesce_zero("records_before") if "records_before" in files.columns else 0
    return (col("record_no") + offset).cast("int").alias("record_no")


def _with_record_texts(files: DataFrame, kind: str) -> DataFrame:
    """Like `parse_json_files`, but return each record as compact JSON with its original number formatting."""
    protected = files.withColumns(
        {"original": col("body"), "body": protect_numbers("body")}
    )
    parsed = (
        parse_json_files(protected, [kind], str)
        .withColumn("body", col("original"))
        .drop("original")
    )
    return with_column_evaluated_once(
        parsed, "records", transform("records", restore_numbers)
    )


def _parse_delimited_records(
    files: DataFrame, indexes: Mapping[str, Column], separator: str
) -> DataFrame:
    records = files.select(
        "*",
        posexplode(delimited.split_records("body", separator)).alias(
            "record_no", "record"
        ),
    )
    # A single task splits each file into records. Repartition to parallelize the costlier cell splitting and casting.
    record_no = col("record_no")
    repartitioned = records.filter(record_no > 0).repartition(
        "file_id", floor(record_no / _RECORDS_PER_BATCH)
    )
    records = with_column_evaluated_once(
        repartitioned, "cells", delimited.split_cells("record", separator)
    )
    values = (
        delimited.cell_value(get("cells", index)).alias(column)
        for column, index in indexes.items()
    )
    return records.select(
        "file_id", "kind", "record_no", "record", size("cells").alias("width"), *values
    )
