"""Helpers for identifying documents and adding result columns to DataFrames with arbitrary schemas."""

import string
from collections.abc import Callable
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    lit,
    make_valid_utf8,
    struct,
    translate,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from stallkeeper.functions.columns import (
    ColumnOrName,
    with_column_evaluated_once,
    unique_column_name,
)
from stallkeeper.operators.core.joins import lookup_join

# Python objects use far more memory than Arrow data, so a task converts its results to Arrow in batches of this size.
ROWS_PER_BATCH = 64
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def document_key() -> Column:
    """Return `doc`, a compact join key for a document. It is a struct, so it matches even when the ID is null."""
    return struct("doc_id", xxhash64("text").alias("text_hash")).alias("doc")


def sanitize_text(column: ColumnOrName = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 sequences with U+FFFD."""
    return coalesce(make_valid_utf8(column), lit(""))


def ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def with_struct_fields(df: DataFrame, struct_column: Column) -> DataFrame:
    """Add the fields of `struct_column` as top-level columns, evaluating it once per row."""
    temp_column = unique_column_name(df, "result")
    df = with_column_evaluated_once(df, temp_column, struct_column)
    return (
        df.drop(*df.schema[temp_column].dataType.names)
        .select("*", f"{temp_column}.*")
        .drop(temp_column)
    )


def skew_safe_join(
    df: DataFrame, key: Column, lookup_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Join `key` to the first column of `lookup_df`, which must be unique. Hot keys are spread across partitions."""
    lookup_key, *value_columns = lookup_df.columns
    join_key = unique_column_name(df, "join_key")
    keyed_df = df.withColumn(join_key, key).drop(*value_columns)
    return lookup_join(
        keyed_df, lookup_df.withColumnRenamed(lookup_key, join_key), join_key, how
    ).drop(join_key)


def materialize_compressed(df: DataFrame, path: str) -> DataFrame:
    """Write a corpus-sized DataFrame to a new directory as zstd-compressed Parquet and read it back."""
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def limit_arrow_batches(spark: SparkSession) -> None:
    """Cap the Arrow batches sent to Python at a few megabytes, unless the session already sets a limit.

    With long texts, Spark's default batches use hundreds of megabytes of executor off-heap memory.
    Called by the entry points; it does not affect results.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, "4m")


def make_rowwise_udf(func: Callable, result_type: pa.DataType) -> Callable[..., Column]:
    """Create an Arrow UDF that calls `func` once per row, passing the column values as Python objects."""

    def apply(*columns: pa.Array) -> pa.Array:
        results = (
            func(*(value.as_py() for value in row))
            for row in zip(*columns, strict=True)
        )
        batch_offsets = range(0, len(columns[0]) or 1, ROWS_PER_BATCH)
        return pa.concat_arrays(
            [
                pa.array(list(islice(results, ROWS_PER_BATCH)), result_type)
                for _ in batch_offsets
            ]
        )

    return arrow_udf(apply, from_arrow_type(result_type))
