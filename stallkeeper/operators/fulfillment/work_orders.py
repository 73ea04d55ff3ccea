"""Work orders listing the barcodes a packing bench must scan. Only the first line of each order is covered."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    coalesce,
    col,
    collect_list,
    count,
    explode_outer,
    get,
    inline_outer,
    reverse,
    size,
    sort_array,
    when,
)

from stallkeeper.operators.catalogue.products import get_first_variant_per_sku
from stallkeeper.operators.core.joins import lookup_join
from stallkeeper.operators.orders.documents import line_count, lines, parse_orders


def build_order_requirements(orders_df: DataFrame, products_df: DataFrame) -> DataFrame:
    """Return one row per order, with its barcodes and components in `requires` (null if no variant matches).

    Components that share a barcode are deduplicated, keeping the last one listed.
    """
    reversed_entries = reverse(
        F.filter("variant.barcodes", lambda entry: entry["barcode"].isNotNull())
    )
    unique_entries = F.filter(
        reversed_entries,
        lambda entry, index: array_position(
            reversed_entries["barcode"], entry["barcode"]
        )
        == index + 1,
    )
    variants_df = get_first_variant_per_sku(products_df).select(
        "sku", coalesce(reverse(unique_entries), array()).alias("requires")
    )
    first_lines_df = parse_orders(orders_df, "order_lines").select(
        "order_id",
        get(lines(), 0)["offer_sku"].alias("sku"),
        (line_count() > 0).alias("has_lines"),
    )
    return lookup_join(first_lines_df, variants_df, "sku", "left")


def build_work_orders(requirements_df: DataFrame) -> DataFrame:
    """Return one row per required barcode. An order with none gets a single row with the reason in `state`."""
    state = (
        when(col("barcode").isNotNull(), "required")
        .when(~col("has_lines"), "no_lines")
        .when(col("requires").isNull(), "unknown_sku")
        .otherwise("nothing_required")
    )
    exploded_df = requirements_df.select("*", inline_outer("requires"))
    return exploded_df.select(
        "order_id", "sku", state.alias("state"), "barcode", "component"
    )


def check_fulfillment_readiness(
    requirements_df: DataFrame, events_df: DataFrame
) -> DataFrame:
    """For each started order, check whether every required barcode was scanned after its first start or open event."""
    event_type = col("event_type")
    started_df = (
        events_df.filter(event_type.isin("start", "open"))
        .groupBy("order_id")
        .agg(F.min("event_id").alias("first_start"))
    )
    scans_df = (
        events_df.filter(event_type == "scan")
        .groupBy("order_id", "barcode")
        .agg(F.max("event_id").alias("last_scan"))
    )
    required_barcodes_df = (
        requirements_df.filter(col("requires").isNotNull())
        .join(started_df, "order_id")
        .select(
            "order_id",
            "first_start",
            explode_outer("requires.barcode").alias("barcode"),
        )
    )
    missing_barcode = when(col("last_scan") > col("first_start"), None).otherwise(
        col("barcode")
    )
    progress_df = (
        required_barcodes_df.join(scans_df, ["order_id", "barcode"], "left")
        .groupBy("order_id")
        .agg(
            count("barcode").cast("int").alias("required"),
            sort_array(collect_list(missing_barcode)).alias("missing"),
        )
    )
    return progress_df.select(
        "order_id",
        "required",
        (col("required") - size("missing")).alias("scanned"),
        (size("missing") == 0).alias("ready"),
        array_join("missing", ",").alias("missing_barcodes"),
    )
