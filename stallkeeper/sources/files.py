"""CSV, TSV and JSON I/O on any file system, with explicit columns on read and lossless writes."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    floor,
    format_string,
    lit,
    regexp_replace,
    when,
)

from stallkeeper.functions.columns import ColumnOrName
from stallkeeper.functions.text import is_non_empty
from stallkeeper.sources import filesystem
from stallkeeper.sources.schemas import EXPORT_HEADERS, LEDGER_HEADERS, column_types
from stallkeeper.sources.split_csv import (
    OnMalformed,
    read_header,
    read_split_csv,
    refuse,
)

# Quotes are escaped by doubling, backslashes are literal, and values are not trimmed.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Keep files small because external tools load each JSON file in full.
_RECORDS_PER_FILE = 50_000


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    return spark.sql(f"SELECT {', '.join(null_column_exprs(schema))} WHERE false")


def null_column_exprs(schema: str) -> list[str]:
    """Return a typed NULL SQL expression for each column in `schema`."""
    return [
        f"CAST(NULL AS {data_type}) AS {name}"
        for name, data_type in column_types(schema).items()
    ]


def read_whole_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each file under `path` as one row with `path`, `modified_at` and binary `content`.

    Spark skips zero-length files.
    """
    files_df = spark.read.format("binaryFile").load(path, recursiveFileLookup=True)
    return files_df.select(
        "path", col("modificationTime").alias("modified_at"), "content"
    )


def has_content(spark: SparkSession, path: str) -> bool:
    """Return whether `path` contains a non-empty file, without opening any files."""
    return (
        filesystem.exists(spark, path)
        and not read_whole_files(spark, path).select("path").isEmpty()
    )


def read_ledger_csv(
    spark: SparkSession, path: str, on_malformed: OnMalformed = refuse
) -> DataFrame:
    """Read ledger CSV files of any size as 11 string columns. Sorting by `line_no` restores the input order."""
    return read_split_csv(spark, path, list(LEDGER_HEADERS), on_malformed=on_malformed)


def read_order_export(
    spark: SparkSession,
    path: str,
    separator: str = "\t",
    on_malformed: OnMalformed = refuse,
) -> DataFrame:
    """Read an order export as strings. Known headers are renamed to table columns and the rest keep their names.

    All files under `path` must have the same header. Known columns missing from it are filled with nulls.
    """
    df, columns_by_header = _read_delimited(
        spark, path, separator, [EXPORT_HEADERS["order_number"]], on_malformed
    )
    header_to_name = {header: column for column, header in EXPORT_HEADERS.items()}
    df = df.select(
        *(
            column.alias(header_to_name.get(header, header))
            for header, column in columns_by_header.items()
        )
    )
    missing_columns = [column for column in EXPORT_HEADERS if column not in df.columns]
    return df.withColumns(dict.fromkeys(missing_columns, lit(None).cast("string")))


def read_named_columns(
    spark: SparkSession,
    path: str,
    headers: Mapping[str, str],
    on_malformed: OnMalformed = refuse,
) -> DataFrame:
    """Read CSV records as `line_no` plus one column per entry in `headers`. Raises if a header is missing."""
    df, columns_by_header = _read_delimited(
        spark, path, ",", list(headers.values()), on_malformed
    )
    return df.select(
        "line_no",
        *(
            columns_by_header[header].alias(column)
            for column, header in headers.items()
        ),
    )


def read_identifiers(
    spark: SparkSession, path: str, column: str, on_malformed: OnMalformed = refuse
) -> DataFrame:
    """Read the distinct non-empty values of a CSV column as `identifier`. Raises if the column is missing."""
    df = read_named_columns(spark, path, {"identifier": column}, on_malformed)
    return df.select("identifier").filter(is_non_empty("identifier")).distinct()


def write_json_documents(rows: DataFrame, path: str, keep_nulls: bool = True) -> None:
    """Write rows as JSON Lines to a new folder."""
    rows.write.options(timeZone="UTC", maxRecordsPerFile=_RECORDS_PER_FILE).json(
        path, ignoreNullFields=not keep_nulls
    )


def write_json_texts(rows: DataFrame, column: ColumnOrName, path: str) -> None:
    """Write a column of JSON strings as JSON Lines to a new folder.

    Unescaped line breaks are only whitespace in JSON, so they can safely be replaced with spaces.
    """
    lines = rows.select(coalesce(regexp_replace(column, r"[\r\n]", " "), lit("null")))
    lines.write.options(maxRecordsPerFile=_RECORDS_PER_FILE).text(path)


def write_json_arrays(pieces: DataFrame, path: str) -> None:
    """Write JSON documents to a new folder, with one JSON array per file.

    `position` numbers the documents from 1, and the file paths sort in that order. Each document is the `text` of
    its pieces in `piece_no` order, with `opens` marking the first and `closes` the last. Each piece is one line.
    """
    index = col("position") - 1
    opens = col("opens")
    closes = col("closes")
    is_first = index % _RECORDS_PER_FILE == 0
    is_last = ((index + 1) % _RECORDS_PER_FILE == 0) | (
        index == pieces.filter(opens).count() - 1
    )
    line = concat_ws(
        "",
        when(opens & is_first, "["),
        "text",
        when(closes & is_last, "]").when(closes, ","),
    )
    partitioned_df = pieces.withColumn(
        "part", format_string("%09d", floor(index / _RECORDS_PER_FILE))
    ).repartition("part")
    partitioned_df.sortWithinPartitions("part", "position", "piece_no").select(
        "part", line
    ).write.partitionBy("part").text(path)


def write_delimited(
    rows: DataFrame,
    path: str,
    separator: str = ",",
    headers: Mapping[str, str] | None = None,
) -> None:
    """Write CSV or TSV to a new folder. `headers` maps column names to output headers."""
    renamed_df = rows.withColumnsRenamed(dict(headers or {}))
    renamed_df.write.options(**_CSV_OPTIONS, sep=separator, emptyValue="").csv(path)


def _read_delimited(
    spark: SparkSession,
    path: str,
    separator: str,
    required: list[str],
    on_malformed: OnMalformed,
) -> tuple[DataFrame, dict[str, Column]]:
    """Read delimited files, and return the records with a mapping from each header to its column."""
    if not filesystem.exists(spark, path):
        raise FileNotFoundError(path)
    headers = read_header(spark, path, separator)
    if missing := [header for header in required if header not in headers]:
        raise ValueError(f"{path} has no column {missing[0]!r}; it has {headers}")
    column_names = [f"cell_{index}" for index in range(len(headers))]
    df = read_split_csv(
        spark,
        path,
        column_names,
        separator,
        same_header=True,
        on_malformed=on_malformed,
    )
    return df, dict(zip(headers, map(col, column_names), strict=True))
