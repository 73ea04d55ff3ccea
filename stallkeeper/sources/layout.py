"""Parquet partitioning and sort order, chosen so that filters on IDs, keys or timestamps skip most files."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64

from stallkeeper.functions.times import to_utc, timestamp_literal, utc_date
from stallkeeper.sources.files import empty_dataframe
from stallkeeper.sources.schemas import KEYS, TABLES, column_types

# Log tables partitioned by UTC day, mapped to the timestamp column that determines the partition.
_PARTITION_TIME_COLUMN = {
    "order_status_history": "changed_at",
    "call_audit": "recorded_at",
    "process_failures": "recorded_at",
}

# The columns that later runs use to look up each table's rows.
_SORT_COLUMNS = {
    **KEYS,
    "order_status_history": ["history_id"],
    "call_audit": ["call_id"],
    "process_failures": ["call_id"],
    "landed_files": ["file_id"],
}


def write_table(rows: DataFrame, table: str, path: str) -> None:
    """Write `rows` to a new folder without a shuffle, sorting each file by key and partitioning logs by `day`."""
    partition_columns = _partition_columns(table)
    sort_columns = [*partition_columns, *_SORT_COLUMNS.get(table, [])]
    rows = (
        rows.withColumns(partition_columns).sortWithinPartitions(sort_columns)
        if sort_columns
        else rows
    )
    rows.write.parquet(path, partitionBy=list(partition_columns))


def read_table(
    spark: SparkSession,
    table: str,
    base_path: str,
    paths: list[str],
    since: datetime | None = None,
    until: datetime | None = None,
) -> DataFrame:
    """Read `paths` under a table's `base_path` in one scan. For log tables, prune partitions outside the period."""
    if not paths:
        return empty_dataframe(spark, TABLES[table])
    if table not in _PARTITION_TIME_COLUMN:
        return spark.read.schema(TABLES[table]).parquet(
            *paths, recursiveFileLookup=True
        )
    rows = (
        spark.read.schema(f"{TABLES[table]}, day date")
        .option("basePath", base_path)
        .parquet(*paths)
    )
    day = col("day")
    rows = rows.filter(day.isNull() | (day >= to_utc(since).date())) if since else rows
    rows = rows.filter(day <= to_utc(until).date()) if until else rows
    return rows.select(*column_types(TABLES[table]))


def filter_by_period(
    rows: DataFrame, table: str, since: datetime | None, until: datetime | None
) -> DataFrame:
    """The rows of a log from `since` up to `until`. As everywhere, a row without a time counts as the newest."""
    if (since or until) and table not in _PARTITION_TIME_COLUMN:
        raise ValueError(
            f"Only these tables can be read by time: {', '.join(_PARTITION_TIME_COLUMN)}"
        )
    if since:
        rows = rows.filter(
            col(_PARTITION_TIME_COLUMN[table]).isNull()
            | (col(_PARTITION_TIME_COLUMN[table]) >= timestamp_literal(since))
        )
    return (
        rows.filter(col(_PARTITION_TIME_COLUMN[table]) < timestamp_literal(until))
        if until
        else rows
    )


def cluster_for_write(rows: DataFrame, table: str) -> DataFrame:
    """Repartition `rows` evenly so that each output file covers a narrow range of the table's days and keys."""
    cluster_columns = [
        *_partition_columns(table).values(),
        *_SORT_COLUMNS.get(table, []),
    ]
    # Salt with the full-row hash to spread skewed keys, such as null, across partitions.
    return (
        rows.repartitionByRange(*cluster_columns, xxhash64(*rows.columns))
        if cluster_columns
        else rows.hint("rebalance")
    )


def _partition_columns(table: str) -> dict[str, Column]:
    return (
        {"day": utc_date(_PARTITION_TIME_COLUMN[table])}
        if table in _PARTITION_TIME_COLUMN
        else {}
    )
