"""Range partitioning of ordered groups into evenly sized slices.

A window function sends each group to a single task, regardless of its size. This module instead
splits rows at sampled (group, order) boundaries. A small group typically fits in one slice, while
a skewed group is split in proportion to its size. Slices are processed in parallel, and only the
few groups that were split need their partial results merged.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    array_compact,
    broadcast,
    col,
    collect_list,
    explode,
    expr,
    from_json,
    get,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from stallkeeper.functions.columns import ColumnOrName, as_column
from stallkeeper.session import shuffle_partitions

GROUP, PLACE, SLICE = "_group", "_place", "_slice"

_SLICES_PER_TASK = 2
_MAX_SLICES = 2**15
_SAMPLED_ROWS_PER_SLICE = 20
_LOSSLESS_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


@dataclass(frozen=True)
class SlicedFrame:
    """A DataFrame with added `GROUP` (group key struct), `PLACE` (sort key struct) and `SLICE` (slice ID) columns."""

    rows: DataFrame
    by: list[str]
    in_cut_group: Column

    def rows_of_cut_groups(self) -> DataFrame:
        return self.rows.filter(self.in_cut_group)

    def with_carried(self, carry_df: DataFrame) -> DataFrame:
        """Left join `carry_df`, which has one row per slice of each split group, on the group key and `SLICE`.

        Every split group contains a boundary, so `carry_df` has at most 2 * `_MAX_SLICES` rows
        regardless of input size and is safe to broadcast.
        """
        keyed_df = carry_df.withColumn(GROUP, _group(self.by)).drop(*self.by)
        return self.rows.join(broadcast(keyed_df), [GROUP, SLICE], "left")


def slice_groups(
    df: DataFrame, group_cols: list[str], order: list[ColumnOrName]
) -> SlicedFrame:
    """Assign each row to a slice, by `group_cols` and then `order` (ascending, nulls first).

    If `group_cols` is empty, the whole table is one group. This eagerly counts and samples `df`, so
    materialize it if it is expensive to compute. The sample affects only load balancing, not results.
    """
    keyed_df = df.withColumns(
        {GROUP: _group(group_cols), PLACE: _positional_struct(order)}
    )
    range_key = struct(GROUP, PLACE)
    target_slices = min(
        _SLICES_PER_TASK * shuffle_partitions(df.sparkSession), _MAX_SLICES
    )
    depth = (target_slices - 1).bit_length()
    boundaries = _sample_boundaries(keyed_df.select(range_key.alias("rank")), 2**depth)
    sliced_df = keyed_df.withColumn(SLICE, lit(0))
    if not boundaries:
        return SlicedFrame(sliced_df, group_cols, lit(False))

    # Binary search over the boundaries: each level of the search tree appends one bit to the slice ID.
    pivots_schema = ArrayType(keyed_df.select(GROUP, PLACE).schema)
    for level in range(depth):
        stride = 2 ** (depth - level)
        pivots_json = ",".join(
            boundary.json for boundary in boundaries[stride // 2 - 1 :: stride]
        )
        pivots = from_json(
            lit(f"[{pivots_json}]"), pivots_schema, _LOSSLESS_JSON_OPTIONS
        )
        sliced_df = sliced_df.withColumn(
            SLICE, 2 * col(SLICE) + (pivots[col(SLICE)] <= range_key).cast("int")
        )
    group_hashes = ", ".join(
        sorted({f"{boundary.group_hash}L" for boundary in boundaries})
    )
    return SlicedFrame(
        sliced_df, group_cols, expr(f"xxhash64({GROUP}) IN ({group_hashes})")
    )


def _group(group_cols: list[str]) -> Column:
    """Pack the grouping columns into a struct, which makes equality comparisons null-safe."""
    return _positional_struct(group_cols or [lit(0)])


def _positional_struct(columns: list[ColumnOrName]) -> Column:
    return struct(
        *(as_column(column).alias(f"_{index}") for index, column in enumerate(columns))
    )


def _sample_boundaries(keys_df: DataFrame, num_slices: int) -> list[Row]:
    """Return `num_slices - 1` evenly spaced keys from a sample of fixed expected size, or none if it is empty."""
    fraction = min(1.0, num_slices * _SAMPLED_ROWS_PER_SLICE / max(keys_df.count(), 1))
    sample_df = keys_df.sample(fraction=fraction, seed=0).agg(
        sort_array(collect_list("rank")).alias("ranks")
    )
    quantiles = transform(
        sequence(lit(1), lit(num_slices - 1)),
        lambda index: get("ranks", (index / num_slices * size("ranks")).cast("int")),
    )
    boundaries_df = sample_df.select(explode(array_compact(quantiles)).alias("rank"))
    return boundaries_df.select(
        to_json("rank", _LOSSLESS_JSON_OPTIONS).alias("json"),
        xxhash64(f"rank.{GROUP}").alias("group_hash"),
    ).collect()
