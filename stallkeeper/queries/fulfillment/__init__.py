"""Fulfillment queries: work orders, packing sessions and component usage."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from stallkeeper.operators.fulfillment import work_orders as benches
from stallkeeper.plans.fulfillment import post_component_usage, replay_packing_sessions
from stallkeeper.queries import (
    DEFAULT_AS_OF,
    DataSource,
    run_stream_to_completion,
    read_tables,
    create_temp_warehouse,
)
from stallkeeper.streaming.fulfillment import stream_packing_sessions


def work_orders(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return the barcodes that a packing bench must scan for each order."""
    return benches.build_work_orders(_read_order_requirements(spark, data))


def fulfillment_readiness(spark: SparkSession, data: DataSource) -> DataFrame:
    """Report whether each started order has had every component scanned, and which components are missing."""
    return benches.check_fulfillment_readiness(
        _read_order_requirements(spark, data), *read_tables(spark, data, "scan_events")
    )


def fulfillment_session_replay(
    spark: SparkSession, data: DataSource, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Replay the packing sessions, and return the response to every start, scan and finalize request."""
    return replay_packing_sessions(create_temp_warehouse(spark, data), as_of).drop(
        "slot"
    )


def component_usage_posting(
    spark: SparkSession, data: DataSource, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Post component usage for every packed order, and return the withdrawals with each component's running total."""
    return post_component_usage(create_temp_warehouse(spark, data), as_of)


def stream_fulfillment_sessions(
    spark: SparkSession, data: DataSource, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Stream the packing bench requests, and return each order's packing sessions."""
    return run_stream_to_completion(stream_packing_sessions, spark, data, as_of).read(
        "packing_sessions"
    )


def _read_order_requirements(spark: SparkSession, data: DataSource) -> DataFrame:
    return benches.build_order_requirements(
        *read_tables(spark, data, "shop_orders", "catalogue_products")
    )
