"""Operators for the log of marketplace and carrier API calls.

Jobs never call the APIs directly. They write requests for a sender outside Spark and derive outcomes
from the responses it logs. A single stuck order can heavily skew the log, so no step collects all of
an order's calls into one task.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    collect_list,
    count_if,
    lit,
    max_by,
    min_by,
    size,
    sort_array,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from stallkeeper.functions.columns import ColumnOrName, is_true, coalesce_zero
from stallkeeper.operators.core.joins import semi_join, lookup_join
from stallkeeper.operators.core.keyed import top_n_per_key

# Service and endpoint names as recorded in the call log.
MARKETPLACE = "marketplace"
POSTAL = "postal"
COURIER = "courier"
ACCEPT_ORDER = "AcceptOrder"
GET_ORDER_STATUS = "GetOrderStatus"
UPDATE_TRACKING = "UpdateTracking"
MARK_AS_SHIPPED = "MarkAsShipped"
SHIP_WITH_TRACKING = "ShipWithTracking"
CREATE_SHIPMENT = "CreateShipment"
VOID_SHIPMENT = "VoidShipment"
REQUEST_REFUND = "RequestShipmentRefund"
PROCESS_SHIPMENT = "ProcessShipment"

SERVER_ERROR = 500

# HTTP method by endpoint. Unlisted endpoints default to PUT.
_HTTP_METHODS = {
    GET_ORDER_STATUS: "GET",
    CREATE_SHIPMENT: "POST",
    VOID_SHIPMENT: "DELETE",
    REQUEST_REFUND: "POST",
    PROCESS_SHIPMENT: "POST",
}


def effective_status_code(status_code: ColumnOrName = "status_code") -> Column:
    """Return the HTTP status code, treating a call with no response as a server error."""
    return coalesce(status_code, lit(SERVER_ERROR))


def filter_calls_by_endpoint(calls_df: DataFrame, *endpoints: str) -> DataFrame:
    """Return the calls to the given endpoints, with `related_id` renamed to `order_id`."""
    return calls_df.filter(col("endpoint").isin(*endpoints)).withColumnRenamed(
        "related_id", "order_id"
    )


def filter_calls_for_orders(
    calls_df: DataFrame, orders_df: DataFrame, *endpoints: str
) -> DataFrame:
    """Return the calls to the given endpoints for the orders in `orders_df`."""
    return semi_join(
        filter_calls_by_endpoint(calls_df, *endpoints), orders_df, "order_id"
    )


def get_first_calls(
    calls_df: DataFrame, endpoint: str, orders_df: DataFrame, max_calls: int = 1
) -> DataFrame:
    """Return the first `max_calls` calls to an endpoint for each order in `orders_df`, numbered in `attempt`."""
    return top_n_per_key(
        filter_calls_for_orders(calls_df, orders_df, endpoint),
        "order_id",
        ["call_id"],
        max_calls,
        "attempt",
    )


def get_calls_after(
    calls_df: DataFrame, endpoint: str, prior_calls_df: DataFrame, max_calls: int = 1
) -> DataFrame:
    """Return the first `max_calls` calls to an endpoint after each order's prior call, numbered in `attempt`."""
    lower_bounds_df = prior_calls_df.select(
        "order_id", col("call_id").alias("after_call_id")
    )
    later_calls_df = lookup_join(
        filter_calls_by_endpoint(calls_df, endpoint), lower_bounds_df, "order_id"
    ).filter(col("call_id") > col("after_call_id"))
    return top_n_per_key(
        later_calls_df.drop("after_call_id"),
        "order_id",
        ["call_id"],
        max_calls,
        "attempt",
    )


def get_deciding_attempt(
    attempts_df: DataFrame, is_terminal: Column, *columns: str
) -> DataFrame:
    """Return each order's first attempt that satisfies `is_terminal`, or its latest attempt if none does.

    The result has that attempt's `columns`, `attempt` and `call_id`, a `decided` flag (whether it was terminal),
    and the `call_ids` of all attempts up to and including it. Assumes few attempts per order.
    """
    flagged_df = attempts_df.withColumn("decided", is_true(is_terminal))
    attempt_struct = struct("attempt", "call_id", "decided", *columns)
    selected_attempt = coalesce(
        min_by(attempt_struct, when(col("decided"), col("attempt"))),
        max_by(attempt_struct, "attempt"),
    )
    per_order_df = flagged_df.groupBy("order_id").agg(
        selected_attempt.alias("last"), collect_list("call_id").alias("call_ids")
    )
    processed_call_ids = sort_array(
        F.filter("call_ids", lambda call_id: call_id <= col("last.call_id"))
    )
    return per_order_df.select(
        "order_id", "last.*", processed_call_ids.alias("call_ids")
    )


def request_columns(
    service: str, endpoint: str, path: str | Column, body: Column
) -> dict[str, Column]:
    """Return the columns common to all request tables, excluding `order_id`."""
    return {
        "service": lit(service),
        "endpoint": lit(endpoint),
        "method": lit(_HTTP_METHODS.get(endpoint, "PUT")),
        "path": lit(path),
        "body": body,
        "attempt": lit(1),
        "not_before": lit(None).cast("timestamp"),
    }


def build_followup_requests(
    pending_df: DataFrame,
    endpoint: str,
    path: Column,
    attempt: Column,
    delay: timedelta,
) -> DataFrame:
    """Build a marketplace request with no body for each order, scheduled `delay` after the last of its `call_ids`."""
    request_cols = request_columns(
        MARKETPLACE, endpoint, path, lit(None).cast("string")
    ) | {
        "attempt": attempt,
        "not_before": next_request_time(delay),
        "after_call_id": array_max("call_ids"),
    }
    return (
        pending_df.filter(size("call_ids") > 0)
        .withColumns(request_cols)
        .select("order_id", *request_cols)
        .distinct()
    )


def count_attempts(calls_df: DataFrame) -> DataFrame:
    """Count `tries` per order and endpoint, identifying the latest call by `after_call_id` and `last_called_at`.

    Calls carried over from a previous run hold a cumulative `tries`. Calls from the log have null and count once.
    """
    return calls_df.groupBy("order_id", "endpoint").agg(
        (coalesce_zero(F.max("tries")) + count_if(col("tries").isNull())).alias(
            "tries"
        ),
        F.max("call_id").alias("after_call_id"),
        max_by("called_at", "call_id").alias("last_called_at"),
    )


def build_retry_requests(
    requests_df: DataFrame, failed_df: DataFrame, calls_df: DataFrame, delay: timedelta
) -> DataFrame:
    """Build retries of the failed orders' previously sent requests, with the next attempt number and a `delay`."""
    attempt_counts_df = count_attempts(
        calls_df.withColumnRenamed("related_id", "order_id")
    )
    retries_df = requests_df.join(failed_df, "order_id", "left_semi").join(
        attempt_counts_df, ["order_id", "endpoint"]
    )
    scheduled_df = retries_df.withColumns(
        {"attempt": col("tries") + 1, "not_before": next_request_time(delay)}
    )
    return scheduled_df.select(*requests_df.columns, "after_call_id")


def next_request_time(delay: timedelta) -> Column:
    """Return the earliest time to send the next request: `last_called_at` plus `delay`."""
    return timestamp_micros(
        unix_micros("last_called_at") + delay // timedelta(microseconds=1)
    )
