"""Parse the marketplace's transaction feed and convert it to the ledger schema."""

from collections.abc import Mapping
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    desc,
    desc_nulls_last,
    lit,
    map_from_arrays,
    try_element_at,
)

from stallkeeper.functions.documents import texts, with_parsed_json
from stallkeeper.functions.money import as_money, format_amount
from stallkeeper.functions.text import empty_to_null, fill, is_non_empty, null_to_empty
from stallkeeper.functions.times import format_ledger_time, timestamp_literal, parse_iso
from stallkeeper.operators.accounting.ledger import NULL_PLACEHOLDER, has_value
from stallkeeper.operators.accounting.settlement import revenue_totals
from stallkeeper.operators.core.keyed import first_per_key
from stallkeeper.sources import landed

LOOKBACK_PERIOD = timedelta(days=30)

# Maps the feed's type codes that affect net revenue to ledger entry types.
ENTRY_TYPES = {
    "ORDER_AMOUNT": "Order amount",
    "ORDER_AMOUNT_TAX": "Order amount tax",
    "COMMISSION_FEE": "Commission",
    "COMMISSION_VAT": "Commission tax",
    "REFUND_ORDER_AMOUNT": "Order amount refund",
    "REFUND_ORDER_AMOUNT_TAX": "Order amount tax refund",
    "REFUND_COMMISSION_FEE": "Commission refund",
    "REFUND_COMMISSION_VAT": "Commission tax refund",
}

_TRANSACTION_SCHEMA = {
    **texts(
        "id",
        "type",
        "amount",
        "balance",
        "payment_state",
        "date_created",
        "last_updated",
    ),
    "entities": {
        "order": texts("id"),
        "order_line": texts("id"),
        "order_tax": texts("code"),
    },
}


def get_latest_transactions(files: DataFrame) -> DataFrame:
    """Parse landed feed pages and deduplicate by transaction ID, keeping the most recently updated version."""
    records = with_parsed_json(
        landed.unnest_feed_pages(files, "transactions_page"),
        "record",
        _TRANSACTION_SCHEMA,
    )
    transactions = records.select(
        "file_id",
        "record_no",
        col("document.id").alias("transaction_id"),
        col("document.type").alias("transaction_type"),
        as_money("document.amount").alias("amount"),
        as_money("document.balance").alias("balance"),
        "document.payment_state",
        parse_iso("document.date_created").alias("created_at"),
        parse_iso("document.last_updated").alias("updated_at"),
        col("document.entities.order.id").alias("order_id"),
        col("document.entities.order_line.id").alias("order_line_id"),
        col("document.entities.order_tax.code").alias("tax_code"),
        col("record").alias("raw_transaction"),
    )
    newest_first = (desc_nulls_last("updated_at"), desc("file_id"), desc("record_no"))
    return first_per_key(
        transactions.filter(is_non_empty("transaction_id")),
        "transaction_id",
        *newest_first,
    )


def filter_transactions_since(transactions: DataFrame, since: datetime) -> DataFrame:
    """Return transactions created at or after `since`."""
    return transactions.filter(col("created_at") >= timestamp_literal(since))


def normalize_api_ledger(
    transactions: DataFrame, entry_types: Mapping[str, str] = ENTRY_TYPES
) -> DataFrame:
    """Add the ledger `entry_type`, which is null for type codes missing from `entry_types`."""
    codes, names = (
        lit(list(values)).cast("array<string>")
        for values in (entry_types, entry_types.values())
    )
    return transactions.withColumn(
        "entry_type", try_element_at(map_from_arrays(codes, names), "transaction_type")
    )


def aggregate_feed_financials(normalized: DataFrame) -> DataFrame:
    """Aggregate revenue totals per order, with counts of all transactions and of those with an unmapped type."""
    return (
        normalized.filter(has_value("order_id"))
        .groupBy("order_id")
        .agg(
            count("*").alias("transactions"),
            count_if(col("entry_type").isNull()).alias("unmapped"),
            *revenue_totals(),
        )
    )


def count_unmapped_types(normalized: DataFrame) -> DataFrame:
    """Count transactions per unmapped type code."""
    unmapped = normalized.filter(col("entry_type").isNull())
    return unmapped.groupBy("transaction_type").agg(count("*").alias("transactions"))


def to_raw_ledger(normalized: DataFrame) -> DataFrame:
    """Convert transactions to the 11 string columns of a raw ledger file.

    Unmapped type codes are prefixed with "Unmapped: " so they cannot collide with a ledger entry type.
    """
    entry_type = coalesce(
        "entry_type", fill("Unmapped: {}", null_to_empty("transaction_type"))
    )
    return normalized.select(
        format_ledger_time("created_at").alias("creation_date"),
        lit(NULL_PLACEHOLDER).alias("billing_cycle_date"),
        coalesce(empty_to_null("order_id"), lit(NULL_PLACEHOLDER)).alias("order_id"),
        col("order_line_id").alias("order_ref"),
        col("transaction_id").alias("document_id"),
        lit(NULL_PLACEHOLDER).alias("quantity"),
        concat_ws(" ", entry_type, fill("({})", "tax_code")).alias("description"),
        entry_type.alias("entry_type"),
        format_amount("amount").alias("amount"),
        col("payment_state").alias("payment_status"),
        format_amount("balance").alias("balance"),
    )
