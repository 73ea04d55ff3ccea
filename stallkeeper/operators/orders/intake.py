"""Ingest new orders from the marketplace feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    least,
    lit,
    struct,
    when,
)

from stallkeeper.functions.columns import coalesce_zero
from stallkeeper.functions.documents import texts
from stallkeeper.functions.text import is_non_empty
from stallkeeper.operators.core.joins import prefilter_by_keys, filter_new_keys
from stallkeeper.operators.orders import documents, status
from stallkeeper.sources import landed

# Marketplace order state for orders that are paid and awaiting shipment.
AWAITING_SHIPMENT = "SHIPPING"


def parse_order_records(files: DataFrame, kind: str) -> DataFrame:
    """Return one row per order document in files of the given `kind`, with its main fields and raw JSON."""
    records = landed.unnest_feed_pages(files, kind).withColumnRenamed(
        "record", "raw_order_data"
    )
    return documents.parse_orders(
        records, "order_id", "order_state", "customer", "total_price"
    ).select(
        "file_id",
        "record_no",
        "landed_at",
        "document.order_id",
        "document.order_state",
        documents.customer_id(),
        documents.total_price().alias("total_price"),
        "raw_order_data",
    )


def get_feed_orders_awaiting_shipment(files: DataFrame) -> DataFrame:
    """One row per order that the feed showed as awaiting shipment: its first such document.

    `deliveries` counts how often the feed showed it so.
    """
    feed_orders = parse_order_records(files, "orders_page")
    awaiting_shipment = feed_orders.filter(
        (col("order_state") == AWAITING_SHIPMENT) & is_non_empty("order_id")
    )
    delivery = struct(
        "file_id",
        "record_no",
        "landed_at",
        "customer_id",
        "total_price",
        "raw_order_data",
    )
    return (
        awaiting_shipment.groupBy("order_id")
        .agg(F.min(delivery).alias("first"), count("*").alias("deliveries"))
        .select("order_id", "first.*", "deliveries")
        .withColumnRenamed("file_id", "source_file_id")
    )


def import_new_orders(orders: DataFrame, files: DataFrame) -> DataFrame:
    """The orders awaiting shipment that are not stored yet. Stored orders never change."""
    return filter_new_keys(get_feed_orders_awaiting_shipment(files), orders, "order_id")


def count_import_results(pages: DataFrame, imported: DataFrame) -> DataFrame:
    """Return a single row with the `found`, `failed` and `succeeded` document counts for an import.

    A document without an order ID counts as failed, and an unparseable page counts as one failed document.
    Documents that neither succeeded nor failed were already stored or are not awaiting shipment.
    """
    parsed = landed.parse_json_files(pages, ["orders_page"], texts("order_id"))
    records_without_id = F.filter(
        "records", lambda document: ~is_non_empty(document["order_id"])
    )
    found_count, failed_count = (
        coalesce_zero(F.sum(coalesce(array_size(array_col), lit(1))))
        for array_col in ("records", records_without_id)
    )
    counts = parsed.agg(found_count.alias("found"), failed_count.alias("failed"))
    return counts.withColumn("succeeded", imported.agg(count("*")).scalar())


def merge_deliveries(
    existing: DataFrame, batch: DataFrame, orders: DataFrame
) -> DataFrame:
    """Merge a `batch` from `get_feed_orders_awaiting_shipment` with the `existing` state from earlier batches.

    Pages may arrive out of order, so the earliest delivery by file ID and record number is kept.
    `raw_order_data` is set only if that delivery is in this batch, and `is_new` is true if no earlier
    batch contained the order. Orders stored from other sources are excluded.
    """
    position_cols = ("source_file_id", "record_no")
    detail_cols = ("accepted_at", "customer_id", "total_price")
    previous_deliveries = prefilter_by_keys(existing, batch, "order_id").select(
        "order_id",
        struct(*position_cols, *detail_cols).alias("known"),
        col("deliveries").alias("known_deliveries"),
    )
    stored_ids = prefilter_by_keys(
        orders.select("order_id"), batch, "order_id"
    ).withColumn("is_stored", lit(True))
    joined = (
        batch.withColumnRenamed("landed_at", "accepted_at")
        .join(previous_deliveries, "order_id", "left")
        .join(stored_ids, "order_id", "left")
    )

    incoming = struct(*position_cols, *detail_cols)
    is_new = col("known").isNull()
    merged = joined.filter(~is_new | col("is_stored").isNull()).select(
        "order_id",
        least(incoming, "known").alias("first"),
        (col("deliveries") + coalesce_zero("known_deliveries")).alias("deliveries"),
        when(is_new | (incoming < col("known")), col("raw_order_data")).alias(
            "raw_order_data"
        ),
        is_new.alias("is_new"),
    )
    return merged.select("*", "first.*").drop("first")


def build_import_report(orders: DataFrame, imported: DataFrame) -> DataFrame:
    """Summarize the orders table after an import, flagging new orders and recording their source file."""
    is_new = col("source_file_id").isNotNull()
    order_totals = documents.parse_orders(orders, "total_price", "order_lines").select(
        "order_id",
        documents.total_price().alias("total_price"),
        documents.line_count().alias("line_count"),
    )
    return order_totals.join(
        imported.select("order_id", "source_file_id"), "order_id", "left"
    ).select(
        "order_id",
        is_new.alias("is_new"),
        "source_file_id",
        when(is_new, status.ACCEPTED).alias("new_status"),
        "total_price",
        "line_count",
    )
