"""Streaming jobs for order import, order status, revenue and API failure rates."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from stallkeeper.functions.times import timestamp_literal
from stallkeeper.operators.accounting.ledger import parse_ledger
from stallkeeper.operators.accounting.settlement import order_revenue
from stallkeeper.operators.core.joins import prefilter_by_keys
from stallkeeper.operators.orders import intake, monitoring, status
from stallkeeper.plans import journal
from stallkeeper.plans.orders import mark_imported
from stallkeeper.session import materialize
from stallkeeper.sources import landed
from stallkeeper.sources.warehouse import Run, Warehouse
from stallkeeper.streaming.runner import Pace, start_table_stream, start_upsert_stream


def stream_order_import(warehouse: Warehouse, pace: Pace = Pace()) -> StreamingQuery:
    """Import orders awaiting shipment as feed pages land, with one row and one accepted event per order."""

    def filter_order_pages(files: DataFrame) -> DataFrame:
        return landed.filter_by_kind(files, "orders_page")

    def write_batch(run: Run, pages: DataFrame) -> None:
        journal.quarantine_json(run, pages, "orders_page", "order_id")
        feed_orders = materialize(intake.get_feed_orders_awaiting_shipment(pages))
        existing_deliveries = run.read("order_deliveries")
        orders = run.read_if_present("shop_orders")
        merged_df = materialize(
            intake.merge_deliveries(existing_deliveries, feed_orders, orders)
        )
        run.upsert("order_deliveries", merged_df)
        timestamp_cols = {
            "created_at": col("accepted_at"),
            "updated_at": timestamp_literal(run.as_of),
        }
        run.upsert(
            "shop_orders",
            merged_df.filter(col("raw_order_data").isNotNull()).withColumns(
                timestamp_cols
            ),
        )
        mark_imported(run, merged_df.filter("is_new"))

    return start_table_stream(
        warehouse,
        "stream_order_import",
        "landed_files",
        filter_order_pages,
        write_batch,
        pace,
    )


def stream_order_queues(warehouse: Warehouse, pace: Pace = Pace()) -> StreamingQuery:
    """Upsert each order's current status and work queue into `order_queues` as status events arrive."""

    def get_latest_events(events: DataFrame) -> DataFrame:
        return status.get_latest_status(
            events, ("status", "changed_at", "history_id")
        ).drop("events")

    def write_batch(run: Run, batch_df: DataFrame) -> None:
        existing_df = run.look_up("order_queues", batch_df).drop("queue")
        orders, shipments = (
            prefilter_by_keys(run.read_if_present(table), batch_df, "order_id")
            for table in ("shop_orders", "shipments")
        )
        run.upsert(
            "order_queues",
            status.assign_queues(
                get_latest_events(existing_df.unionByName(batch_df)), orders, shipments
            ),
        )

    return start_table_stream(
        warehouse,
        "stream_order_queues",
        "order_status_history",
        get_latest_events,
        write_batch,
        pace,
    )


def stream_order_revenue(warehouse: Warehouse, pace: Pace = Pace()) -> StreamingQuery:
    """Upsert each order's net revenue into `order_revenue` as ledger rows arrive, including arbitrarily late refunds."""
    revenue = order_revenue(
        parse_ledger(
            warehouse.source.read_stream("ledger_entries", pace.files_per_batch)
        )
    )
    return start_upsert_stream(
        warehouse, "stream_order_revenue", revenue, "order_revenue", pace
    )


def stream_failure_rates(warehouse: Warehouse, pace: Pace = Pace()) -> StreamingQuery:
    """Upsert each service's failure rate into `failure_rates`, over one-hour windows sliding every 15 minutes."""
    rates = monitoring.failure_rates(
        warehouse.source.read_stream("api_calls", pace.files_per_batch)
    )
    return start_upsert_stream(
        warehouse, "stream_failure_rates", rates, "failure_rates", pace
    )
