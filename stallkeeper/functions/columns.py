"""Helpers for building column expressions."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    posexplode,
    transform,
)

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    return col(column) if isinstance(column, str) else column


def exact_column(name: str) -> Column:
    """Reference a column by its backtick-quoted name, since names from file headers may contain dots."""
    return col("`" + name.replace("`", "``") + "`")


def is_true(condition: ColumnOrName) -> Column:
    """Evaluate `condition`, treating null as false."""
    return coalesce(condition, lit(False))


def coalesce_zero(number: ColumnOrName) -> Column:
    return coalesce(number, lit(0))


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Return a temporary column name based on `candidate` that does not collide with any column of `df`."""
    existing_names = {name.lower() for name in df.columns}
    while candidate in existing_names:
        candidate += "_"
    return candidate


def with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column that is evaluated once per row.

    The optimizer inlines a projected expression into every filter that references it, which would
    parse the same text repeatedly. Wrapping the expression in a generator prevents this.
    """
    return df.withColumn(name, explode(array(expr)))


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once even if `func` uses it inside a higher-order function."""
    return transform(array(value), func)[0]


def explode_with_position(
    df: DataFrame, array_col: ColumnOrName, position_name: str, name: str
) -> DataFrame:
    """Explode `array_col`, with each element in column `name` and its 1-based position in `position_name`."""
    return df.select("*", posexplode(array_col).alias(position_name, name)).withColumn(
        position_name, col(position_name) + 1
    )
