"""Accounting queries: ledger normalization, reconciliation and profitability."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from stallkeeper.operators.accounting import profitability, reconciliation, transactions
from stallkeeper.operators.accounting.ledger import parse_ledger
from stallkeeper.queries import (
    DEFAULT_AS_OF,
    DataSource,
    run_stream_to_completion,
    read_tables,
    create_temp_warehouse,
)
from stallkeeper.streaming.orders import stream_order_revenue


def normalize_api_ledger(spark: SparkSession, data: DataSource) -> DataFrame:
    """Normalize the transaction feed to the schema and labels of a ledger download."""
    latest_transactions = transactions.get_latest_transactions(
        *read_tables(spark, data, "landed_files")
    )
    return transactions.to_raw_ledger(
        transactions.normalize_api_ledger(latest_transactions)
    )


def order_ledger_reconciliation(spark: SparkSession, data: DataSource) -> DataFrame:
    """Reconcile each order's value with the amount that the marketplace booked for it."""
    return reconciliation.reconcile_orders_with_ledger(
        *read_tables(spark, data, "shop_orders", "ledger_entries")
    )


def payout_reconciliation(spark: SparkSession, data: DataSource) -> DataFrame:
    """Reconcile each billing cycle's payout with its ledger activity."""
    return reconciliation.reconcile_payouts(*read_tables(spark, data, "ledger_entries"))


def ledger_balance_breaks(spark: SparkSession, data: DataSource) -> DataFrame:
    """Find reported balances that do not match the amounts, which indicates missing, duplicated or altered rows."""
    return reconciliation.find_ledger_balance_breaks(
        *read_tables(spark, data, "ledger_entries")
    )


def sku_profitability(spark: SparkSession, data: DataSource) -> DataFrame:
    """Compute net revenue per product variant."""
    raw_ledger, orders, listings = read_tables(
        spark, data, "ledger_entries", "shop_orders", "shop_listings"
    )
    return profitability.compute_sku_profitability(
        parse_ledger(raw_ledger), orders, listings
    )


def stream_order_financials(
    spark: SparkSession, data: DataSource, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Stream the ledger, and return each order's net revenue."""
    return run_stream_to_completion(stream_order_revenue, spark, data, as_of).read(
        "order_revenue"
    )
