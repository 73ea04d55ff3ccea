"""Range partitioning by table key, so that an update rewrites only the affected files.

IDs increase over time and batches mostly contain recent ones, so each batch touches few ranges. With hash
partitioning, it would touch every bucket.
"""

import json
import math
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, from_json, get, lit, unix_micros, when

from stallkeeper.sources.schemas import KEYS, TABLES, column_types

_RANGE_COLUMN = "key_range"


class KeyRange(NamedTuple):
    """A Parquet `file` holding all table rows with keys from `low` up to the next range's lower bound."""

    low: int | str | None
    rows: int
    file: str


def rows_per_range(df: DataFrame, table: str, ranges: list[KeyRange]) -> dict[int, int]:
    """Count the rows of `df` by range index, omitting empty ranges. A table with no ranges is treated as one range."""
    indexed_df = _with_range_index(df.select(KEYS[table][0]), table, ranges)
    return dict(indexed_df.groupBy(_RANGE_COLUMN).count().collect())


def write_ranges(
    df: DataFrame,
    table: str,
    ranges: list[KeyRange],
    row_counts: dict[int, int],
    max_rows: int,
    root: str,
    folder: str,
) -> list[KeyRange]:
    """Write `df` to a new `folder`, replacing the ranges with expected `row_counts`, and return all ranges.

    A range stays in one file until it exceeds `max_rows`. It is then split into files of about half that size.
    """
    df = _with_range_index(df, table, ranges)
    oversized = {
        index: row_count
        for index, row_count in row_counts.items()
        if row_count > max_rows
    }
    is_oversized = col(_RANGE_COLUMN).isin(*oversized)
    partitioned_dfs = []
    if len(oversized) < len(row_counts):
        partitioned_dfs.append(
            df.filter(~is_oversized).repartition(
                len(row_counts) - len(oversized), _RANGE_COLUMN
            )
        )
    if oversized:
        num_partitions = math.ceil(2 * sum(oversized.values()) / max_rows)
        partitioned_dfs.append(
            df.filter(is_oversized).repartitionByRange(
                num_partitions, _range_key(table)
            )
        )
    sorted_df = reduce(DataFrame.union, partitioned_dfs).sortWithinPartitions(
        _RANGE_COLUMN, *KEYS[table]
    )
    sorted_df.write.option("maxRecordsPerFile", 0).parquet(
        f"{root}/{folder}", partitionBy=_RANGE_COLUMN
    )

    written_df = df.sparkSession.read.schema(df.schema).parquet(f"{root}/{folder}")
    file_stats = (
        written_df.groupBy(_RANGE_COLUMN, "_metadata.file_name")
        .agg(F.min(_range_key(table)), F.count("*"))
        .collect()
    )
    new_ranges = [
        KeyRange(low, count, f"{folder}/{_RANGE_COLUMN}={index}/{name}")
        for index, name, low, count in file_stats
    ]
    unchanged_ranges = [
        key_range for index, key_range in enumerate(ranges) if index not in row_counts
    ]
    return sorted(
        unchanged_ranges + new_ranges,
        key=lambda key_range: (key_range.low is not None, key_range.low),
    )


def _with_range_index(df: DataFrame, table: str, ranges: list[KeyRange]) -> DataFrame:
    """Add each row's range index using a binary search. Keys below the first range are assigned to it."""
    bound_type = "string" if _key_type(table) == "string" else "bigint"
    lower_bounds = from_json(
        lit(json.dumps([key_range.low for key_range in ranges])), f"array<{bound_type}>"
    )
    df = df.withColumn(_RANGE_COLUMN, lit(0))
    for level in reversed(range(max(len(ranges) - 1, 0).bit_length())):
        is_in_upper_half = get(
            lower_bounds, col(_RANGE_COLUMN) + 2**level
        ) <= _range_key(table)
        df = df.withColumn(
            _RANGE_COLUMN,
            col(_RANGE_COLUMN) + when(is_in_upper_half, 2**level).otherwise(0),
        )
    return df


def _range_key(table: str) -> Column:
    """Return the table's first key column as a string or number, converting timestamps to epoch microseconds."""
    return (
        unix_micros(KEYS[table][0])
        if _key_type(table) == "timestamp"
        else col(KEYS[table][0])
    )


def _key_type(table: str) -> str:
    return column_types(TABLES[table])[KEYS[table][0]]
