"""Build a denormalized overview with one row per order."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct

from stallkeeper.functions.columns import coalesce_zero
from stallkeeper.functions.money import total
from stallkeeper.operators.accounting.ledger import with_parsed_amounts
from stallkeeper.operators.orders.documents import customer_id, parse_orders
from stallkeeper.operators.orders.status import get_latest_status
from stallkeeper.operators.shipping.shipments import get_latest_shipment_per_order


def build_order_overview(
    orders: DataFrame,
    history: DataFrame,
    shipments: DataFrame,
    ledger: DataFrame,
    messages: DataFrame,
    calls: DataFrame,
) -> DataFrame:
    """Return each order's customer, status, latest shipment, ledger totals, message counts and failed call count.

    Each source is aggregated to one row per order before joining. This prevents join fan-out from
    inflating the metrics and avoids skew from hot order IDs.
    """
    order_summaries = [
        get_latest_status(history).select("order_id", "status"),
        get_latest_shipment_per_order(shipments).select(
            "order_id", "tracking_pin", col("status").alias("shipment_status")
        ),
        with_parsed_amounts(ledger)
        .groupBy("order_id")
        .agg(count("*").alias("ledger_rows"), total("amount").alias("ledger_total")),
        messages.groupBy("order_id").agg(
            count_distinct("thread_id").alias("threads"), count("*").alias("messages")
        ),
        calls.filter(~col("is_success"))
        .groupBy(col("related_id").alias("order_id"))
        .agg(count("*").alias("failed_calls")),
    ]
    overview = parse_orders(orders, "customer").select("order_id", customer_id())
    for summary in order_summaries:
        overview = overview.join(summary, "order_id", "left")
    metric_cols = ("ledger_rows", "ledger_total", "threads", "messages", "failed_calls")
    return overview.withColumns({name: coalesce_zero(name) for name in metric_cols})
