"""Top-N and first-row selection per key."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, row_number

from stallkeeper.functions.columns import ColumnOrName, unique_column_name

Key = str | list[str]


def key_columns(key: Key) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def top_n_per_key(
    df: DataFrame, key: Key, order: list[ColumnOrName], n: int, row_number_col: str
) -> DataFrame:
    """Return the first `n` rows per key, with a 1-based row number in `row_number_col`.

    Spark applies this window group limit in every map task before the shuffle, so a hot key
    shuffles at most `n` rows per task.
    """
    window = Window.partitionBy(*key_columns(key)).orderBy(*order)
    return df.withColumn(row_number_col, row_number().over(window)).filter(
        col(row_number_col) <= n
    )


def first_per_key(df: DataFrame, key: Key, *order: ColumnOrName) -> DataFrame:
    """Deduplicate by key, keeping the first row according to `order`."""
    row_number_col = unique_column_name(df, "_number")
    return top_n_per_key(df, key, list(order), 1, row_number_col).drop(row_number_col)
