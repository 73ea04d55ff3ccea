"""Net revenue per product."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count_distinct,
    get,
    lit,
    posexplode_outer,
    transform,
    when,
)

from stallkeeper.functions.columns import with_column_evaluated_once
from stallkeeper.functions.documents import record
from stallkeeper.functions.money import MONEY_TYPE, as_money, total, sum_amounts
from stallkeeper.operators.accounting.settlement import order_revenue
from stallkeeper.operators.core.joins import lookup_join
from stallkeeper.operators.orders.documents import lines, parse_orders


def allocate_revenue_to_lines(ledger: DataFrame, orders: DataFrame) -> DataFrame:
    """Allocate each order's net revenue across its priced lines, pro rata by price.

    Shares are truncated to cents and the remainder goes to the first line, so they sum to the order's net
    revenue. An order without priced lines produces a single row with `allocated` set to false.
    """
    line_items = transform(
        lines(),
        lambda line: record(sku=line["offer_sku"], price=as_money(line["price"])),
    )
    priced_orders = parse_orders(orders, "order_lines").select(
        "order_id", F.filter(line_items, lambda line: line["price"] > 0).alias("lines")
    )
    settled = (
        order_revenue(ledger)
        .select("order_id", "net_revenue")
        .join(priced_orders, "order_id", "left")
    )

    net_revenue = col("net_revenue")
    settled = with_column_evaluated_once(settled, "worth", sum_amounts("lines.price"))
    settled = with_column_evaluated_once(
        settled,
        "shares",
        transform(
            "lines.price", lambda p: _prorate_amount(net_revenue, p, col("worth"))
        ),
    )
    settled = with_column_evaluated_once(
        settled, "remainder", net_revenue - sum_amounts("shares")
    )

    exploded = settled.select("*", posexplode_outer("shares").alias("index", "share"))
    line_revenue = coalesce(
        col("share") + when(col("index") == 0, col("remainder")).otherwise(0),
        net_revenue,
    )
    return exploded.select(
        "order_id",
        get("lines", "index")["sku"].alias("sku"),
        col("index").isNotNull().alias("allocated"),
        line_revenue.cast(MONEY_TYPE).alias("net_revenue"),
    )


def compute_sku_profitability(
    ledger: DataFrame, orders: DataFrame, listings: DataFrame
) -> DataFrame:
    """Aggregate order count and net revenue per canonical variant, plus `unknown` and `unallocated` rows."""
    variants = listings.select(col("shop_sku").alias("sku"), "internal_sku")
    product = when(
        col("allocated"), coalesce("internal_sku", lit("unknown"))
    ).otherwise("unallocated")
    return (
        lookup_join(allocate_revenue_to_lines(ledger, orders), variants, "sku", "left")
        .groupBy(product.alias("product"))
        .agg(
            count_distinct("order_id").alias("orders"),
            total("net_revenue").alias("net_revenue"),
        )
    )


def _prorate_amount(amount: Column, weight: Column, total_weight: Column) -> Column:
    """Return `amount * weight / total_weight` truncated toward zero to cents. Decimal division would round first."""
    amount, weight, total_weight = (
        (value * 100).cast("decimal(18,0)") for value in (amount, weight, total_weight)
    )
    return (
        call_function("div", amount * weight, total_weight).cast("decimal(18,0)") / 100
    ).cast(MONEY_TYPE)
