"""Queries about orders, their statuses and the related API calls."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from stallkeeper.functions.times import to_utc
from stallkeeper.operators.orders import (
    acceptance,
    buyers,
    intake,
    monitoring,
    overview,
    status,
    timeline,
)
from stallkeeper.plans import orders as jobs
from stallkeeper.queries import (
    DEFAULT_AS_OF,
    DataSource,
    run_stream_to_completion,
    read_tables,
    create_temp_warehouse,
)
from stallkeeper.streaming import orders as streams


def order_import(
    spark: SparkSession, data: DataSource, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Import the orders awaiting shipment from the feed, and return the merged orders table."""
    warehouse = create_temp_warehouse(spark, data)
    imported_orders = jobs.import_orders(warehouse, as_of)
    return intake.build_import_report(warehouse.read("shop_orders"), imported_orders)


def order_acceptance_run(
    spark: SparkSession, data: DataSource, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Accept the pending orders, and return each order's outcome."""
    return jobs.accept_orders(create_temp_warehouse(spark, data), as_of).select(
        "order_id", "outcome", "polls_used", "last_state"
    )


def legacy_order_migration(
    spark: SparkSession, data: DataSource, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Migrate the legacy JSON order files, and return every order's resulting status and document."""
    return jobs.migrate_legacy_orders(create_temp_warehouse(spark, data), as_of).drop(
        "status_before"
    )


def clear_shipped_orders(
    spark: SparkSession, data: DataSource, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Remove labelled orders from the pending list, and return the remaining documents."""
    return jobs.clear_shipped_orders(create_temp_warehouse(spark, data), as_of).drop(
        "raw_order_data"
    )


def order_line_table(
    spark: SparkSession, data: DataSource, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Build the order lines table from the order documents."""
    warehouse = create_temp_warehouse(spark, data)
    jobs.build_order_lines(warehouse, as_of)
    return warehouse.read("order_lines").drop("raw_line_data")


def acceptance_requests(spark: SparkSession, data: DataSource) -> DataFrame:
    """Build the acceptance request for each pending order."""
    pending_orders = status.get_orders_pending_acceptance(
        *read_tables(spark, data, "shop_orders", "order_status_history")
    )
    return acceptance.acceptance_requests(pending_orders).select(
        "order_id", "path", "body", "line_count"
    )


def current_order_status(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return the latest status event for each order."""
    (history,) = read_tables(spark, data, "order_status_history")
    return status.get_latest_status(
        history, ("status", "notes", "changed_at", "history_id")
    )


def order_work_queues(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return the orders awaiting acceptance, a label or a tracking update."""
    return status.order_work_queues(
        *read_tables(spark, data, "shop_orders", "order_status_history", "shipments")
    )


def order_overview(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return one summary row per order for customer support."""
    table_names = (
        "shop_orders",
        "order_status_history",
        "shipments",
        "ledger_entries",
        "support_messages",
        "api_calls",
    )
    return overview.build_order_overview(*read_tables(spark, data, *table_names))


def call_audit_summary(spark: SparkSession, data: DataSource) -> DataFrame:
    """Count API calls and failures per day, service and endpoint."""
    return monitoring.summarize_calls(*read_tables(spark, data, "api_calls"))


def failure_review_queue(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return the orders that need manual review after a failed step."""
    return monitoring.build_failure_review_queue(
        *read_tables(spark, data, "order_status_history", "api_calls")
    )


def api_outage_episodes(spark: SparkSession, data: DataSource) -> DataFrame:
    """Detect marketplace and carrier outages as sequences of consecutive failed calls."""
    return monitoring.detect_outages(*read_tables(spark, data, "api_calls"))


def status_transition_audit(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return status transitions with their durations, flagging transitions that no job produces."""
    return timeline.audit_status_transitions(
        *read_tables(spark, data, "order_status_history")
    )


def daily_status_backlog(
    spark: SparkSession, data: DataSource, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Count the orders in each status at the end of each day, year to date."""
    yesterday = to_utc(as_of).date() - timedelta(days=1)
    (history,) = read_tables(spark, data, "order_status_history")
    return timeline.compute_daily_status_backlog(
        history, yesterday.replace(month=1, day=1), yesterday
    )


def shipping_deadline_compliance(
    spark: SparkSession, data: DataSource, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Check every order against its shipping deadline."""
    return timeline.check_shipping_deadlines(
        *read_tables(spark, data, "shop_orders", "order_status_history"), as_of
    )


def approx_time_to_ship(spark: SparkSession, data: DataSource) -> DataFrame:
    """Estimate the median and upper percentiles of the time from acceptance to shipping, by week and carrier."""
    return timeline.compute_time_to_ship(
        *read_tables(spark, data, "order_status_history", "shipments")
    )


def approx_distinct_buyers(spark: SparkSession, data: DataSource) -> DataFrame:
    """Estimate the number of distinct buyers by month and province, with subtotals."""
    return buyers.estimate_distinct_buyers(*read_tables(spark, data, "shop_orders"))


def customer_identity_groups(spark: SparkSession, data: DataSource) -> DataFrame:
    """Group buyer accounts into households by shared phone numbers and email addresses."""
    return buyers.resolve_customer_identities(*read_tables(spark, data, "shop_orders"))


def stream_order_import(
    spark: SparkSession, data: DataSource, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Stream the order feed, and return the inserted orders."""
    return (
        run_stream_to_completion(streams.stream_order_import, spark, data, as_of)
        .read("order_deliveries")
        .drop("record_no")
    )


def stream_order_queues(
    spark: SparkSession, data: DataSource, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Stream the status log, and return each order's status and queue."""
    return run_stream_to_completion(
        streams.stream_order_queues, spark, data, as_of
    ).read("order_queues")


def stream_api_failure_rates(
    spark: SparkSession, data: DataSource, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Stream the API call log, and return each service's sliding-window failure rate."""
    return run_stream_to_completion(
        streams.stream_failure_rates, spark, data, as_of
    ).read("failure_rates")
