"""Analyze order status history: transitions, daily backlog, shipping deadlines and time to ship."""

from datetime import date, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    date_sub,
    explode,
    greatest,
    inline,
    lag,
    lead,
    lit,
    percentile_approx,
    sequence,
    struct,
    when,
)

from stallkeeper.functions.documents import record
from stallkeeper.functions.times import (
    timestamp_literal,
    seconds_between,
    utc_date,
    utc_week_start,
)
from stallkeeper.operators.core.joins import lookup_join
from stallkeeper.operators.core.sequences import PreviousNonNull, scan
from stallkeeper.operators.orders import status
from stallkeeper.operators.orders.documents import parse_orders, shipping_deadline
from stallkeeper.operators.shipping.shipments import (
    carrier,
    get_latest_shipment_per_order,
)

_REVERSAL_STATUSES = (status.SHIPMENT_CANCELLED, status.REFUND_REQUESTED)

# Status transitions made by the jobs. Any other transition is a manual change or an error.
EXPECTED_TRANSITIONS = {
    status.PENDING_ACCEPTANCE: (
        status.ACCEPTED,
        status.CANCELLED,
        status.ACCEPTANCE_FAILED,
    ),
    status.ACCEPTED: (status.LABEL_CREATED, status.SHIPPING_FAILED),
    status.LABEL_CREATED: (status.SHIPPED, status.TRACKING_FAILED, *_REVERSAL_STATUSES),
    status.SHIPPED: _REVERSAL_STATUSES,
    status.TRACKING_FAILED: _REVERSAL_STATUSES,
}


def audit_status_transitions(history: DataFrame) -> DataFrame:
    """Aggregate counts and durations for each status transition, and flag whether it is expected."""
    events = history.withColumn("event", struct("status", "changed_at"))
    transitions = scan(
        events, ["order_id"], status.event_sort_order(), before=PreviousNonNull("event")
    ).dropna(subset=["before"])
    duration_seconds = seconds_between("before.changed_at", "changed_at")
    transition_stats = transitions.groupBy(
        col("before.status").alias("from_status"), col("status").alias("to_status")
    ).agg(
        count("*").alias("moves"),
        count_distinct("order_id").alias("orders"),
        F.sum(duration_seconds).alias("total_seconds"),
        F.max(duration_seconds).alias("max_seconds"),
    )
    checks = (
        when(col("from_status") == from_status, col("to_status").isin(*to_statuses))
        for from_status, to_statuses in EXPECTED_TRANSITIONS.items()
    )
    is_expected = coalesce(*checks, lit(False)).alias("foreseen")
    return transition_stats.select(
        "from_status",
        "to_status",
        is_expected,
        "moves",
        "orders",
        "total_seconds",
        "max_seconds",
    )


def compute_daily_status_backlog(
    history: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Count the orders in each status at the end of each day, and how many of them entered it that day.

    To avoid exploding orders by day, each change in end-of-day status emits +1 for the new status and -1
    for the previous one. The backlog is the running sum of these deltas. Both windows have at most one row
    per day in each partition.
    """
    events = history.withColumn("day", utc_date("changed_at")).filter(
        col("day") <= lit(last_day)
    )
    baseline_day = date_sub(lit(first_day), 1)
    end_of_day_statuses = events.groupBy(
        "order_id", greatest("day", baseline_day).alias("day")
    ).agg(status.of_latest_event("status"))
    with_previous_status = end_of_day_statuses.withColumn(
        "before", lag("status").over(Window.partitionBy("order_id").orderBy("day"))
    )
    entry_delta = record(status=col("status"), change=1, entered=1)
    exit_delta = record(status=col("before"), change=-1, entered=0)
    daily_deltas = (
        with_previous_status.filter(~col("status").eqNullSafe(col("before")))
        .select("day", inline(array(entry_delta, exit_delta)))
        .filter(col("status").isNotNull())
        .groupBy("status", "day")
        .agg(F.sum("change").alias("change"), F.sum("entered").alias("entered"))
    )
    status_window = Window.partitionBy("status").orderBy("day")
    backlog_intervals = daily_deltas.select(
        "status",
        "entered",
        F.sum("change").over(status_window).alias("orders"),
        col("day").alias("since"),
        coalesce(date_sub(lead("day").over(status_window), 1), lit(last_day)).alias(
            "until"
        ),
    )
    daily_backlog = backlog_intervals.filter(col("orders") > 0).withColumn(
        "day", explode(sequence("since", "until"))
    )
    entered_count = when(col("day") == col("since"), col("entered")).otherwise(0)
    return daily_backlog.filter(col("day") > baseline_day).select(
        "day", "status", "orders", entered_count.alias("entered")
    )


def check_shipping_deadlines(
    orders: DataFrame, history: DataFrame, as_of: datetime
) -> DataFrame:
    """Check every order against the marketplace's shipping deadline."""
    deadlines = parse_orders(orders, "shipping_deadline").select(
        "order_id", shipping_deadline().alias("deadline")
    )
    shipping_progress = history.groupBy("order_id").agg(
        F.min(when(col("status") == status.SHIPPED, col("changed_at"))).alias(
            "shipped_at"
        ),
        status.of_latest_event("status"),
    )
    deadline = col("deadline")
    shipped_at = col("shipped_at")
    sla_status = (
        when(deadline.isNull(), "no_deadline")
        .when(shipped_at <= deadline, "on_time")
        .when(shipped_at > deadline, "late")
        .when(col("status") == status.CANCELLED, "cancelled")
        .when(deadline < timestamp_literal(as_of), "overdue")
        .otherwise("open")
    )
    late_seconds = when(
        sla_status.isin("late", "overdue"),
        seconds_between(deadline, coalesce(shipped_at, timestamp_literal(as_of))),
    )
    return deadlines.join(shipping_progress, "order_id", "left").select(
        "order_id",
        deadline,
        shipped_at,
        sla_status.alias("verdict"),
        late_seconds.alias("late_seconds"),
    )


def compute_time_to_ship(
    history: DataFrame, shipments: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Compute percentiles of the time from acceptance to shipping, by acceptance week and carrier.

    Percentiles are approximated with mergeable sketches. The relative rank error per group is at most 1 / `accuracy`.
    """
    timestamped_events = history.filter(col("changed_at").isNotNull())
    accepted = (
        timestamped_events.filter(col("status") == status.ACCEPTED)
        .groupBy("order_id")
        .agg(F.min("changed_at").alias("accepted_at"))
    )
    shipped = timestamped_events.filter(col("status") == status.SHIPPED).select(
        "order_id", "changed_at"
    )
    durations = (
        lookup_join(shipped, accepted, "order_id")
        .filter(col("changed_at") >= col("accepted_at"))
        .groupBy("order_id")
        .agg(
            F.min(utc_week_start("accepted_at")).alias("week"),
            F.min(seconds_between("accepted_at", "changed_at")).alias("seconds"),
        )
    )
    percentiles = (50, 90, 99)
    weekly_stats = (
        durations.join(
            get_latest_shipment_per_order(shipments).select(
                "order_id", carrier().alias("carrier")
            ),
            "order_id",
            "left",
        )
        .groupBy("week", coalesce("carrier", lit("none")).alias("carrier"))
        .agg(
            count("*").alias("orders"),
            F.max("seconds").alias("max_seconds"),
            percentile_approx(
                "seconds", [percentile / 100 for percentile in percentiles], accuracy
            ).alias("percentiles"),
        )
    )
    percentile_cols = {
        f"p{percentile}_seconds": col("percentiles")[index]
        for index, percentile in enumerate(percentiles)
    }
    return weekly_stats.withColumns(percentile_cols).drop("percentiles")
