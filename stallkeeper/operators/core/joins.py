"""Skew-aware joins for logs in which one order, thread or SKU may account for a third of the rows."""

import math
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    asc_nulls_first,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    lit,
    lpad,
    map_from_arrays,
    sequence,
    spark_partition_id,
    substring,
    try_element_at,
    xxhash64,
)
from pyspark.sql.types import StringType

from stallkeeper.functions.columns import unique_column_name
from stallkeeper.operators.core.keyed import Key, key_columns
from stallkeeper.session import shuffle_partitions

_SAMPLE_SHARE = 0.002
_FEWEST_SAMPLED_ROWS_OF_A_HOT_KEY = 8
_MOST_RANGES, _LONGEST_PREFIX = 32, 20
_PREFIX_COUNT_RSD = 0.1


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether Spark's size estimate for `rows` is within `spark.sql.autoBroadcastJoinThreshold`.

    The estimate starts from file sizes and takes no credit for filters. It does not see an
    `explode` that copies columns, so materialize such rows first.
    """
    size_bytes = int(
        str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    return size_bytes <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()


def lookup_join(
    rows: DataFrame, lookup_df: DataFrame, key: Key, how: str = "inner"
) -> DataFrame:
    """Join `rows`, which may be skewed, to a lookup table with few rows per key.

    Broadcasts the lookup table if it is small enough, and otherwise falls back to `salted_join`.
    """
    if fits_broadcast(lookup_df):
        return rows.join(broadcast(lookup_df), key, _validate_join_type(how))
    return salted_join(rows, lookup_df, key, how)


def salted_join(
    rows: DataFrame, lookup_df: DataFrame, key: Key, how: str = "inner"
) -> DataFrame:
    """Join with salting, distributing each hot key across tasks in proportion to its share of `rows`.

    Only the lookup rows of hot keys are replicated. Adaptive query execution (AQE) is not a reliable
    substitute: it does not split a skewed join whose other side comes directly from an aggregation.
    """
    key, how = key_columns(key), _validate_join_type(how)
    key_hash = xxhash64(*(col(column).cast("string") for column in key))
    hot_key_tasks = _tasks_per_hot_key(rows, key_hash)
    if not hot_key_tasks:
        return rows.join(lookup_df, key, how)
    tasks_by_hash = map_from_arrays(
        lit(list(hot_key_tasks)).cast("array<bigint>"),
        lit(list(hot_key_tasks.values())),
    )
    num_salts = coalesce(try_element_at(tasks_by_hash, key_hash), lit(1))
    # Salting by input partition ID also distributes identical rows and, unlike a random salt, is stable on retry.
    salt_col = unique_column_name(rows, "_salt")
    salted_df = rows.withColumn(salt_col, spark_partition_id() % num_salts)
    replicated_df = lookup_df.withColumn(
        salt_col, explode(sequence(lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_df, [*key, salt_col], how).drop(salt_col)


def semi_join(rows: DataFrame, keys_df: DataFrame, key: Key) -> DataFrame:
    """Return the rows whose join key exists in `keys_df`. Either side may be skewed.

    When looking up a small key set in a large table, range predicates covering the keys are pushed
    down to the scan. IDs increase over time, so a run on recent keys plus a few old ones skips the
    Parquet row groups before and between them.
    """
    key_cols = key_columns(key)
    distinct_keys_df = keys_df.select(key_cols).distinct()
    if fits_broadcast(distinct_keys_df) and not fits_broadcast(rows):
        predicates = (
            col(key_cols[0]).between(low, high)
            for low, high in _compute_key_ranges(keys_df, key_cols[0])
        )
        rows = rows.filter(reduce(or_, predicates, lit(False)))
    return lookup_join(rows, distinct_keys_df, key_cols, "left_semi")


def prefilter_by_keys(
    existing_df: DataFrame, incoming_df: DataFrame, key: Key
) -> DataFrame:
    """Prefilter the large right side of a left or anti join, where the small left side cannot be broadcast.

    If the incoming keys can be broadcast, `existing_df` is filtered by them so that the join shuffles
    only matching rows. Otherwise it is returned unchanged.
    """
    if fits_broadcast(existing_df) or not fits_broadcast(
        incoming_df.select(key_columns(key))
    ):
        return existing_df
    return semi_join(existing_df, incoming_df, key)


def filter_new_keys(
    incoming_df: DataFrame, existing_df: DataFrame, key: Key
) -> DataFrame:
    """Return the incoming rows whose key is not in `existing_df`. Assumes few incoming rows per key."""
    return incoming_df.join(
        prefilter_by_keys(
            existing_df.select(key_columns(key)), incoming_df, key
        ).distinct(),
        key,
        "left_anti",
    )


def _compute_key_ranges(keys_df: DataFrame, column: str) -> list[tuple]:
    """Return one (min, max) range per key prefix, at the longest prefix length giving up to about `_MOST_RANGES`.

    Only the prefix count is approximate; the bounds are exact. Duplicate keys are allowed. Partial aggregation
    reduces each task's input to a few rows, so shuffle size does not grow with the number of keys.
    """
    is_string = isinstance(keys_df.schema[column].dataType, StringType)
    key_string = (
        col(column)
        if is_string
        else lpad(col(column).cast("string"), _LONGEST_PREFIX, "0")
    )
    keys_df = keys_df.dropna(subset=column).select(
        col(column).alias("key"), key_string.alias("text")
    )
    prefixes = [substring("text", 1, length) for length in range(_LONGEST_PREFIX + 1)]
    prefix_counts = keys_df.agg(
        *(approx_count_distinct(prefix, _PREFIX_COUNT_RSD) for prefix in prefixes)
    ).first()
    prefix_length = max(
        length for length, count in enumerate(prefix_counts) if count <= _MOST_RANGES
    )
    ranges = (
        keys_df.groupBy(prefixes[prefix_length])
        .agg(F.min("key").alias("low"), F.max("key").alias("high"))
        .toArrow()
    )
    return list(zip(ranges["low"].to_pylist(), ranges["high"].to_pylist(), strict=True))


def _validate_join_type(how: str) -> str:
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A {how} join would repeat the copied lookup rows")
    return how


def _tasks_per_hot_key(rows: DataFrame, key_hash: Column) -> dict[int, int]:
    """Estimate the number of tasks needed for each hot key, keyed by its hash.

    A hot key has more rows than an average shuffle partition, so hot keys cannot outnumber partitions.
    """
    num_partitions = shuffle_partitions(rows.sparkSession)
    sample_df = rows.select(key_hash.alias("key_hash")).sample(
        fraction=_SAMPLE_SHARE, seed=0
    )
    counts_df = sample_df.rollup("key_hash").agg(F.count("*").alias("sampled"))
    top_counts = counts_df.orderBy(desc("sampled"), asc_nulls_first("key_hash")).take(
        num_partitions + 1
    )
    if not top_counts:
        return {}
    total_row, *key_counts = top_counts
    threshold = max(
        total_row.sampled / num_partitions, _FEWEST_SAMPLED_ROWS_OF_A_HOT_KEY
    )
    return {
        row.key_hash: math.ceil(2 * row.sampled / threshold)
        for row in key_counts
        if row.sampled > threshold
    }
