"""Monitor marketplace and carrier API health, and find orders that need manual review."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    max_by,
    struct,
    when,
    window,
)

from stallkeeper.functions.columns import coalesce_zero
from stallkeeper.functions.documents import record
from stallkeeper.functions.times import utc_date
from stallkeeper.operators.core.sequences import NextNonNull, scan
from stallkeeper.operators.orders import calls as log
from stallkeeper.operators.orders import status

# Maps each failure status to the endpoints called by the step that failed.
STEP_ENDPOINTS = {
    status.ACCEPTANCE_FAILED: (log.ACCEPT_ORDER, log.GET_ORDER_STATUS),
    status.SHIPPING_FAILED: (log.CREATE_SHIPMENT,),
    status.TRACKING_FAILED: (log.UPDATE_TRACKING, log.MARK_AS_SHIPPED),
}


def summarize_calls(calls: DataFrame) -> DataFrame:
    """Count API calls, failures and distinct orders by day, service and endpoint."""
    day = coalesce(utc_date("called_at").cast("string"), lit("unknown"))
    return calls.groupBy(day.alias("day"), "service", "endpoint").agg(
        count("*").alias("calls"),
        count_if("is_success").alias("succeeded"),
        count_if(~col("is_success")).alias("failed"),
        count_if("network_error").alias("network_errors"),
        count_if(log.effective_status_code() >= log.SERVER_ERROR).alias(
            "server_errors"
        ),
        count_distinct("related_id").alias("orders"),
    )


def failure_rates(
    calls: DataFrame,
    window_duration: str = "1 hour",
    slide_duration: str = "15 minutes",
    min_failed: int = 3,
) -> DataFrame:
    """Compute each service's failure rate over sliding windows. `calls` may be a streaming DataFrame.

    `alert` is true when a window has at least `min_failed` failures and a failure rate above 50%.
    """
    failed_count = col("failed")
    call_count = col("calls")
    return (
        calls.groupBy(window("called_at", window_duration, slide_duration), "service")
        .agg(count("*").alias("calls"), count_if(~col("is_success")).alias("failed"))
        .select(
            col("window.start").alias("window_start"),
            "service",
            call_count,
            failed_count,
            (failed_count / call_count).alias("failure_rate"),
            ((failed_count >= min_failed) & (2 * failed_count > call_count)).alias(
                "alert"
            ),
        )
    )


def detect_outages(calls: DataFrame, min_calls: int = 3) -> DataFrame:
    """Find runs of at least `min_calls` consecutive failed calls to the same service.

    Consecutive failures share the same next successful call, so that call serves as the grouping key.
    """
    sort_key = struct("called_at", "call_id")
    timestamped_calls = calls.filter(col("called_at").isNotNull()).select(
        "service",
        "called_at",
        "call_id",
        "related_id",
        when(col("is_success"), sort_key).alias("success"),
    )
    failure_runs = (
        scan(
            timestamped_calls,
            ["service"],
            ["called_at", "call_id"],
            recovery=NextNonNull("success"),
        )
        .filter(col("success").isNull())
        .groupBy("service", "recovery")
        .agg(
            F.min(sort_key).alias("first"),
            F.max("called_at").alias("ended_at"),
            count("*").alias("failed_calls"),
            count_distinct("related_id").alias("orders"),
        )
    )
    return failure_runs.filter(col("failed_calls") >= min_calls).select(
        col("first.call_id").alias("first_call_id"),
        "service",
        col("first.called_at").alias("started_at"),
        "ended_at",
        "failed_calls",
        "orders",
        col("recovery.called_at").alias("recovered_at"),
    )


def build_failure_review_queue(history: DataFrame, calls: DataFrame) -> DataFrame:
    """Return orders currently in a failure status, with the failed step's call counts and latest failed call."""
    latest_statuses = status.get_latest_status(
        history, ("status", "notes", "changed_at")
    )
    failed_orders = latest_statuses.filter(col("status").isin(*STEP_ENDPOINTS))

    step_failure_status = coalesce(
        *(
            when(col("endpoint").isin(*endpoints), failure_status)
            for failure_status, endpoints in STEP_ENDPOINTS.items()
        )
    )
    is_failed = ~col("is_success")
    response = record(
        last_endpoint=col("endpoint"),
        last_status_code=log.effective_status_code(),
        last_response=col("response_body"),
    )
    step_stats = (
        log.filter_calls_by_endpoint(
            calls,
            *(
                endpoint
                for endpoints in STEP_ENDPOINTS.values()
                for endpoint in endpoints
            )
        )
        .groupBy("order_id", step_failure_status.alias("status"))
        .agg(
            count("*").alias("calls"),
            count_if(is_failed).alias("failed_calls"),
            max_by(response, when(is_failed, col("call_id"))).alias("last_failure"),
        )
    )
    return failed_orders.join(step_stats, ["order_id", "status"], "left").select(
        "order_id",
        "status",
        col("notes").alias("details"),
        col("changed_at").alias("failed_at"),
        coalesce_zero("calls").alias("calls"),
        coalesce_zero("failed_calls").alias("failed_calls"),
        "last_failure.*",
    )
