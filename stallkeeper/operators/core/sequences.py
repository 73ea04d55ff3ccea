"""Skew-resistant window functions: row numbers, running aggregates and lag/lead values.

`scan` matches the standard window functions without sending an entire group to a single task.
Each measure is computed within a slice, then merged with a carry-in value from the group's other slices.
"""

from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    least,
    max_by,
    min_by,
    monotonically_increasing_id,
    row_number,
    when,
)

from stallkeeper.functions.columns import ColumnOrName, coalesce_zero
from stallkeeper.operators.core.joins import fits_broadcast
from stallkeeper.operators.core.slices import GROUP, PLACE, SLICE, slice_groups


class WindowMeasure(ABC):
    @abstractmethod
    def within_slice(self, row_window: WindowSpec) -> Column:
        """Compute the measure within a single slice, ignoring the rest of the group."""

    @abstractmethod
    def summary(self) -> Column:
        """Return the per-slice aggregate from which other slices derive their carry-in values."""

    @abstractmethod
    def carried(self, summary_col: str, slice_window: WindowSpec) -> Column:
        """Compute this slice's carry-in value from the other slices' summaries."""

    @abstractmethod
    def merge(self, local_value: Column, carry_in: Column) -> Column:
        """Combine both values into the group-level result. `carry_in` is null if no other slice contributes."""


class _AdditiveMeasure(WindowMeasure):
    def carried(self, summary_col: str, slice_window: WindowSpec) -> Column:
        return F.sum(summary_col).over(
            slice_window.rowsBetween(Window.unboundedPreceding, -1)
        )

    def merge(self, local_value: Column, carry_in: Column) -> Column:
        return coalesce_zero(local_value) + coalesce_zero(carry_in)


@dataclass(frozen=True)
class RowNumber(_AdditiveMeasure):
    """The 1-based row number within the group."""

    def within_slice(self, row_window: WindowSpec) -> Column:
        return row_number().over(row_window)

    def summary(self) -> Column:
        return count("*")


@dataclass(frozen=True)
class RunningSum(_AdditiveMeasure):
    """The cumulative sum of a column, including the current row."""

    column: str

    def within_slice(self, row_window: WindowSpec) -> Column:
        return F.sum(self.column).over(
            row_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )

    def summary(self) -> Column:
        return F.sum(self.column)


@dataclass(frozen=True)
class RunningMin(WindowMeasure):
    """The cumulative minimum of a column, including the current row and ignoring nulls."""

    column: str

    def within_slice(self, row_window: WindowSpec) -> Column:
        return F.min(self.column).over(
            row_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )

    def summary(self) -> Column:
        return F.min(self.column)

    def carried(self, summary_col: str, slice_window: WindowSpec) -> Column:
        return F.min(summary_col).over(
            slice_window.rowsBetween(Window.unboundedPreceding, -1)
        )

    def merge(self, local_value: Column, carry_in: Column) -> Column:
        return least(local_value, carry_in)


@dataclass(frozen=True)
class _NeighbourMeasure(WindowMeasure):
    column: str

    def within_slice(self, row_window: WindowSpec) -> Column:
        return self.carried(self.column, row_window)

    def merge(self, local_value: Column, carry_in: Column) -> Column:
        return coalesce(local_value, carry_in)

    def _place_if_filled(self) -> Column:
        return when(col(self.column).isNotNull(), col(PLACE))


class PreviousNonNull(_NeighbourMeasure):
    """The nearest non-null value of a column before the current row."""

    def summary(self) -> Column:
        return max_by(self.column, self._place_if_filled())

    def carried(self, summary_col: str, slice_window: WindowSpec) -> Column:
        return expr(f"lag(`{summary_col}`) IGNORE NULLS").over(slice_window)


class NextNonNull(_NeighbourMeasure):
    """The nearest non-null value of a column after the current row."""

    def summary(self) -> Column:
        return min_by(self.column, self._place_if_filled())

    def carried(self, summary_col: str, slice_window: WindowSpec) -> Column:
        return expr(f"lead(`{summary_col}`) IGNORE NULLS").over(slice_window)


def scan(
    df: DataFrame,
    group_cols: list[str],
    order: list[ColumnOrName],
    **measures: WindowMeasure,
) -> DataFrame:
    """Add one column per measure, partitioned by `group_cols` and sorted by `order` (ascending, nulls first).

    The input is shuffled once but read several times (see `slice_groups`), so materialize it if it
    is expensive to compute. `order` must uniquely identify each row within a group.
    """
    sliced = slice_groups(df, group_cols, order)
    carry_cols = {name: f"_carried_{name}" for name in measures}

    summaries_df = (
        sliced.rows_of_cut_groups()
        .groupBy(SLICE, *group_cols)
        .agg(
            F.max(GROUP).alias(GROUP),
            *(
                measure.summary().alias(carry_cols[name])
                for name, measure in measures.items()
            ),
        )
    )
    slice_window = Window.partitionBy(GROUP).orderBy(SLICE)
    carry_df = summaries_df.withColumns(
        {
            carry_cols[name]: measure.carried(carry_cols[name], slice_window)
            for name, measure in measures.items()
        }
    )

    row_window = Window.partitionBy(SLICE, *group_cols).orderBy(*order)
    merged_cols = {
        name: measure.merge(measure.within_slice(row_window), col(carry_cols[name]))
        for name, measure in measures.items()
    }
    return (
        sliced.with_carried(carry_df)
        .withColumns(merged_cols)
        .drop(GROUP, PLACE, SLICE, *carry_cols.values())
    )


def with_row_number(
    df: DataFrame, output_col: str, order: list[ColumnOrName]
) -> DataFrame:
    """Add a global 1-based row number, sorted by `order`."""
    if fits_broadcast(df):
        # A typical run is small enough that a single-partition sort is cheaper than slicing.
        return (
            df.repartition(1)
            .sortWithinPartitions(*order)
            .withColumn(output_col, monotonically_increasing_id() + 1)
        )
    return scan(df, [], order, **{output_col: RowNumber()})


def with_serial_ids(
    df: DataFrame, id_col: str, order: list[ColumnOrName], existing_df: DataFrame
) -> DataFrame:
    """Assign sequential IDs sorted by `order`, continuing from the maximum `id_col` in `existing_df`."""
    return with_row_number(df, id_col, order).withColumn(
        id_col, col(id_col) + existing_df.agg(coalesce_zero(F.max(id_col))).scalar()
    )
