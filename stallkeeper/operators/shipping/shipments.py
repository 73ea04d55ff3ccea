"""The shipments table: at most one shipment per order, with unique tracking PINs."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, desc, lit, when

from stallkeeper.functions.text import is_non_empty
from stallkeeper.functions.times import timestamp_literal
from stallkeeper.operators.core.joins import filter_new_keys
from stallkeeper.operators.core.keyed import first_per_key
from stallkeeper.operators.orders import calls as log


def carrier() -> Column:
    """Infer a shipment's carrier. Only the postal carrier provides a label URL."""
    return when(is_non_empty("label_url"), log.POSTAL).otherwise(log.COURIER)


def get_latest_shipment_per_order(shipments: DataFrame) -> DataFrame:
    """Return the latest shipment for each order, since file storage does not enforce uniqueness."""
    return first_per_key(shipments, "order_id", desc("shipment_id"))


def mark_pin_conflicts(labels: DataFrame, shipments: DataFrame) -> DataFrame:
    """Add `pin_conflict` to new labels (one per order): whether a shipment or an earlier call already uses the PIN."""
    candidate_pins = labels.filter(col("tracking_pin").isNotNull()).select(
        "order_id", "tracking_pin", "call_id"
    )
    new_pins = filter_new_keys(
        first_per_key(candidate_pins, "tracking_pin", "call_id"),
        shipments,
        "tracking_pin",
    )
    flagged_labels = labels.join(
        new_pins.select("order_id", lit(False).alias("pin_conflict")),
        "order_id",
        "left",
    )
    return flagged_labels.withColumn(
        "pin_conflict", coalesce("pin_conflict", col("tracking_pin").isNotNull())
    )


def build_new_shipments(labels: DataFrame, as_of: datetime) -> DataFrame:
    """Build shipment rows, without IDs, from the `labels` of orders that have no shipment yet.

    A label with a PIN conflict produces a placeholder row with null label columns. This prevents
    the order from getting a second label while it awaits manual review.
    """
    label_columns = ("tracking_pin", "label_pdf_path", "label_url")
    return labels.select(
        "order_id",
        *(when(~col("pin_conflict"), col(name)).alias(name) for name in label_columns),
        lit(None).cast("string").alias("status"),
        lit(None).cast("string").alias("notes"),
        timestamp_literal(as_of).alias("created_at"),
    )


def patch_shipments(shipments: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the shipments that match `updates` on `shipment_id`, with the updated columns overwritten."""
    updated_columns = [column for column in updates.columns if column != "shipment_id"]
    return (
        shipments.drop(*updated_columns)
        .join(updates, "shipment_id")
        .select(shipments.columns)
    )
