"""Send shipment tracking numbers to the marketplace."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, coalesce, col, lit, struct, when

from stallkeeper.functions.documents import json_text, record
from stallkeeper.functions.text import fill
from stallkeeper.operators.orders import calls as log
from stallkeeper.operators.orders import status
from stallkeeper.operators.shipping.shipments import carrier
from stallkeeper.session import materialize

# The marketplace's code for each carrier.
POSTAL_CODE, COURIER_CODE = "CPCL", "CPAR"


def tracking_requests(
    shipments: DataFrame, endpoint: str = log.UPDATE_TRACKING
) -> DataFrame:
    """Add each shipment's `carrier` and tracking request, using that carrier's code and request format."""
    is_postal = carrier() == log.POSTAL
    carrier_code = when(is_postal, POSTAL_CODE).otherwise(COURIER_CODE)
    payload = record(carrier_code=carrier_code, tracking_number=col("tracking_pin"))
    body = when(is_postal, json_text(payload)).otherwise(
        json_text(record(shipments=array(payload)))
    )
    path = fill(
        "/orders/{}/{}", "order_id", when(is_postal, "tracking").otherwise("ship")
    )
    request = log.request_columns(log.MARKETPLACE, endpoint, path, body)
    return shipments.withColumns({"carrier": carrier(), **request})


def resolve_tracking_outcomes(queue: DataFrame, calls: DataFrame) -> DataFrame:
    """Resolve each queued shipment's outcome: shipped once the tracking update and then the ship call succeed."""
    status_code = log.effective_status_code().alias("status_code")
    response = struct("call_id", "endpoint", "is_success", "called_at", status_code)
    update_calls = materialize(
        log.get_first_calls(calls, log.UPDATE_TRACKING, queue).select(
            "order_id", "call_id", response.alias("update")
        )
    )
    ship_calls = log.get_calls_after(
        calls, log.MARK_AS_SHIPPED, update_calls.filter("update.is_success")
    )
    shipments_with_responses = (
        queue.select("shipment_id", "order_id", "tracking_pin")
        .join(update_calls.drop("call_id"), "order_id", "left")
        .join(ship_calls.select("order_id", response.alias("mark")), "order_id", "left")
    )
    last_step = coalesce("mark", "update")
    failure = when(~last_step["is_success"], last_step)
    outcome = (
        when(failure.isNotNull(), status.TRACKING_FAILED)
        .when(col("mark").isNotNull(), status.SHIPPED)
        .otherwise(status.PENDING)
    )
    details = coalesce(
        fill("{} failed with status {}.", failure["endpoint"], failure["status_code"]),
        when(col("mark").isNotNull(), "The marketplace has the tracking number."),
    )
    return shipments_with_responses.select(
        "shipment_id",
        "order_id",
        "tracking_pin",
        outcome.alias("outcome"),
        failure["endpoint"].alias("failed_step"),
        failure["status_code"].alias("status_code"),
        details.alias("details"),
        array_compact(array("update.call_id", "mark.call_id")).alias("call_ids"),
        last_step["called_at"].alias("last_called_at"),
    )


def build_ship_requests(outcomes: DataFrame) -> DataFrame:
    """Build a mark-as-shipped request for each `resolve_tracking_outcomes` row that only needs that call."""
    pending = outcomes.filter(col("outcome") == status.PENDING)
    path = fill("/orders/{}/ship", "order_id")
    return log.build_followup_requests(
        pending, log.MARK_AS_SHIPPED, path, lit(1), timedelta(0)
    )
