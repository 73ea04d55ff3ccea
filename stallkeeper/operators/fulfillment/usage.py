"""Component inventory consumed by packed orders."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exists, when

from stallkeeper.functions.columns import is_true, coalesce_zero
from stallkeeper.operators.core.joins import lookup_join
from stallkeeper.operators.core.sequences import RunningSum, scan


def get_packed_orders(results_df: DataFrame, events_df: DataFrame) -> DataFrame:
    """Return the `event_id` and timestamp (`booked_at`) of each order's first successful finalize request."""
    first_finalized_df = (
        results_df.filter(col("result") == "finalized")
        .groupBy("order_id")
        .agg(F.min("event_id").alias("event_id"))
    )
    finalize_events_df = events_df.filter(col("event_type") == "finalize")
    return first_finalized_df.join(
        finalize_events_df.groupBy("event_id").agg(
            F.min("happened_at").alias("booked_at")
        ),
        "event_id",
    )


def with_running_totals(usage_df: DataFrame, prior_totals_df: DataFrame) -> DataFrame:
    """Add `used_to_date`: the component's prior total plus its cumulative `units`, including the current order."""
    running_df = scan(
        usage_df, ["component_id"], ["event_id"], used=RunningSum("units")
    )
    joined_df = lookup_join(
        running_df,
        prior_totals_df.withColumnRenamed("units", "before"),
        "component_id",
        "left",
    )
    used_to_date = (col("used") + coalesce_zero("before")).alias("used_to_date")
    return joined_df.select(
        "order_id", "component_id", "event_id", "booked_at", "units", used_to_date
    )


def sum_component_units(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Sum `units` per component across two DataFrames."""
    combined_df = left_df.select("component_id", "units").union(
        right_df.select("component_id", "units")
    )
    return combined_df.groupBy("component_id").agg(F.sum("units").alias("units"))


def unbooked_lines(lines_df: DataFrame, listings_df: DataFrame) -> DataFrame:
    """Return the order lines that deduct no inventory, with the `reason`."""
    has_components = is_true(
        exists("components", lambda component: component["component_id"].isNotNull())
    )
    bom_status_df = listings_df.select(
        col("shop_sku").alias("sku"), has_components.alias("has_components")
    )
    reason = (
        when(col("has_components").isNull(), "no_listing")
        .when(~col("has_components"), "no_components")
        .when(col("quantity").isNull(), "no_quantity")
    )
    classified_df = lookup_join(lines_df, bom_status_df, "sku", "left").select(
        "order_id", "line_no", "sku", reason.alias("reason")
    )
    return classified_df.filter(col("reason").isNotNull())
