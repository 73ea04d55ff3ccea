"""Migrate orders from the legacy JSON files that predate the shop's tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, desc, lit, when

from stallkeeper.functions.columns import coalesce_zero
from stallkeeper.functions.documents import record, texts
from stallkeeper.functions.text import is_non_empty
from stallkeeper.operators.core.joins import lookup_join
from stallkeeper.operators.core.keyed import first_per_key
from stallkeeper.operators.orders import documents, status
from stallkeeper.operators.orders.intake import parse_order_records
from stallkeeper.sources import landed

_LOG_RECORD_SCHEMA = {
    **texts("order_id", "tracking_pin"),
    "order_details": texts("order_id"),
}


def parse_pending_documents(files: DataFrame) -> DataFrame:
    """Parse all documents in the legacy pending-order files, including duplicates."""
    records = parse_order_records(files, "pending_orders")
    return records.select(
        "file_id", "record_no", "order_id", "total_price", "raw_order_data"
    )


def get_latest_pending_documents(pending: DataFrame) -> DataFrame:
    """Return the latest document for each order, by file ID and record number."""
    return first_per_key(
        pending.filter(is_non_empty("order_id")),
        "order_id",
        desc("file_id"),
        desc("record_no"),
    )


def extract_pending_order_lines(pending: DataFrame) -> DataFrame:
    """Extract the pending order lines. Unlike documents, lines are deduplicated to the first occurrence of each ID."""
    return documents.build_order_line_table(
        pending.filter(is_non_empty("order_id")), precedence=("file_id", "record_no")
    )


def exclude_shipped_orders(pending: DataFrame, label_logs: DataFrame) -> DataFrame:
    """Drop pending documents whose order has a label with a tracking PIN in the label logs."""
    labels = landed.unnest_feed_pages(label_logs, "label_log", _LOG_RECORD_SCHEMA)
    shipped_ids = (
        labels.filter(is_non_empty("record.tracking_pin"))
        .select("record.order_id")
        .distinct()
    )
    return lookup_join(pending, shipped_ids, "order_id", "left_anti").select(
        pending.columns
    )


def backfill_orders(
    orders: DataFrame,
    history: DataFrame,
    migrated: DataFrame,
    migrated_lines: DataFrame,
    logs: DataFrame,
) -> DataFrame:
    """Return each order's status and document change after applying the legacy files.

    A `migrated` document resets its order to pending. The accepted log then moves only pending orders
    to accepted, and the label log marks any stored or migrated order as shipped. Logs never create orders.
    """
    parsed = documents.parse_orders(orders, "total_price")
    stored_prices = parsed.select(
        "order_id", record(price=documents.total_price()).alias("stored")
    )
    migrated_prices = migrated.select(
        "order_id", record(price=col("total_price")).alias("listed")
    )
    previous_statuses = status.get_latest_status(history).select(
        "order_id", col("status").alias("status_before")
    )
    joined = (
        stored_prices.join(migrated_prices, "order_id", "full")
        .join(previous_statuses, "order_id", "left")
        .join(
            _get_logged_order_ids(logs, "accepted_log", "order_id"), "order_id", "left"
        )
        .join(
            _get_logged_order_ids(logs, "label_log", "order_details.order_id"),
            "order_id",
            "left",
        )
        .join(
            migrated_lines.groupBy("order_id").agg(count("*").alias("lines_loaded")),
            "order_id",
            "left",
        )
    )
    is_migrated = col("listed").isNotNull()
    base_status = when(is_migrated, status.PENDING_ACCEPTANCE).otherwise(
        col("status_before")
    )
    final_status = (
        when(col("in_label_log"), status.SHIPPED)
        .when(
            col("in_accepted_log") & (base_status == status.PENDING_ACCEPTANCE),
            status.ACCEPTED,
        )
        .otherwise(base_status)
    )
    change_type = (
        when(~is_migrated, "kept")
        .when(col("stored").isNull(), "inserted")
        .otherwise("replaced")
    )
    return joined.select(
        "order_id",
        "status_before",
        final_status.alias("status"),
        change_type.alias("document_change"),
        coalesce("listed", "stored")["price"].alias("total_price"),
        coalesce_zero("lines_loaded").alias("lines_loaded"),
    )


def _get_logged_order_ids(logs: DataFrame, kind: str, id_path: str) -> DataFrame:
    order_ids = landed.unnest_feed_pages(logs, kind, _LOG_RECORD_SCHEMA).select(
        col(f"record.{id_path}").alias("order_id")
    )
    return (
        order_ids.filter(is_non_empty("order_id"))
        .distinct()
        .withColumn(f"in_{kind}", lit(True))
    )
