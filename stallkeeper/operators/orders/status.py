"""Derive each order's current status and the work queues based on it."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, lit, max_by, struct, when

from stallkeeper.functions.times import nulls_last_sort_key
from stallkeeper.operators.core.joins import semi_join
from stallkeeper.operators.shipping.shipments import get_latest_shipment_per_order
from stallkeeper.session import materialize

PENDING_ACCEPTANCE = "pending_acceptance"
ACCEPTED = "accepted"
CANCELLED = "cancelled"
ACCEPTANCE_FAILED = "acceptance_failed"
LABEL_CREATED = "label_created"
SHIPPING_FAILED = "shipping_failed"
SHIPPED = "shipped"
TRACKING_FAILED = "tracking_failed"
SHIPMENT_CANCELLED = "shipment_cancelled"
REFUND_REQUESTED = "refund_requested"

# Outcome of a step that is still awaiting API responses. Never persisted as a status.
PENDING = "pending"


def event_sort_order() -> list[Column]:
    """Sorts an order's events from oldest to newest. An event without a time counts as newest."""
    return [nulls_last_sort_key("changed_at"), col("history_id")]


def of_latest_event(column: str) -> Column:
    """Return an aggregate expression for the value of `column` in the latest event."""
    return max_by(column, struct(*event_sort_order())).alias(column)


def get_latest_status(
    history: DataFrame, columns: tuple[str, ...] = ("status",)
) -> DataFrame:
    """Return `columns` from each order's latest event, plus an `events` count. `history` may be a streaming DataFrame."""
    return history.groupBy("order_id").agg(
        *map(of_latest_event, columns), count("*").alias("events")
    )


def get_orders_with_status(history: DataFrame, status: str) -> DataFrame:
    """Return the IDs of orders whose latest status is `status`. Earlier statuses are ignored."""
    return get_latest_status(history).filter(col("status") == status).select("order_id")


def get_orders_pending_acceptance(orders: DataFrame, history: DataFrame) -> DataFrame:
    return _filter_by_order_ids(
        orders, get_orders_with_status(history, PENDING_ACCEPTANCE)
    )


def get_shippable_orders(
    orders: DataFrame, history: DataFrame, shipments: DataFrame
) -> DataFrame:
    """Return accepted orders with no shipment. A reservation without a tracking PIN still counts as a shipment."""
    return _filter_by_order_ids(
        orders,
        get_orders_with_status(history, ACCEPTED).join(
            shipments, "order_id", "left_anti"
        ),
    )


def get_shipments_awaiting_tracking(
    shipments: DataFrame, history: DataFrame
) -> DataFrame:
    return _filter_by_order_ids(
        shipments, get_orders_with_status(history, LABEL_CREATED)
    )


def assign_queues(
    latest_statuses: DataFrame, orders: DataFrame, shipments: DataFrame
) -> DataFrame:
    """Add each order's `queue` (accept, label, track or null) and latest shipment to `latest_statuses`."""
    status = col("status")
    is_stored = col("is_stored")
    has_shipment = col("shipment_id").isNotNull()
    queue = (
        when(is_stored & (status == PENDING_ACCEPTANCE), "accept")
        .when(is_stored & (status == ACCEPTED) & ~has_shipment, "label")
        .when(has_shipment & (status == LABEL_CREATED), "track")
    )
    return (
        latest_statuses.join(
            orders.select("order_id", lit(True).alias("is_stored")), "order_id", "left"
        )
        .join(
            get_latest_shipment_per_order(shipments).select(
                "order_id", "shipment_id", "tracking_pin"
            ),
            "order_id",
            "left",
        )
        .withColumn("queue", queue)
        .drop("is_stored")
    )


def order_work_queues(
    orders: DataFrame, history: DataFrame, shipments: DataFrame
) -> DataFrame:
    """Return orders awaiting acceptance, a label or a tracking update, with the time of their last status change."""
    latest_statuses = get_latest_status(history, ("status", "changed_at"))
    open_orders = latest_statuses.filter(
        col("status").isin(PENDING_ACCEPTANCE, ACCEPTED, LABEL_CREATED)
    )
    queued = assign_queues(open_orders, orders, shipments).filter(
        col("queue").isNotNull()
    )
    tracking_cols = (
        when(col("queue") == "track", col(name)).alias(name)
        for name in ("shipment_id", "tracking_pin")
    )
    return queued.select(
        "order_id", "queue", col("changed_at").alias("since"), *tracking_cols
    )


def _filter_by_order_ids(df: DataFrame, order_ids: DataFrame) -> DataFrame:
    """Semi-join `df` to `order_ids`.

    The ID set is usually small. Materializing it gives Spark its size, so it can avoid shuffling the wide table.
    """
    return semi_join(df, materialize(order_ids), "order_id")
