"""Check the marketplace ledger for internal consistency and reconcile it against orders."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct, transform, when

from stallkeeper.functions.columns import is_true, coalesce_zero
from stallkeeper.functions.money import (
    MONEY_TYPE,
    as_money,
    parse_amount,
    total,
    sum_amounts,
)
from stallkeeper.operators.accounting.ledger import (
    has_value,
    parse_ledger,
    with_parsed_amounts,
)
from stallkeeper.operators.accounting.settlement import SALE
from stallkeeper.operators.core.sequences import PreviousNonNull, scan
from stallkeeper.operators.orders.documents import lines, parse_orders


def reconcile_orders_with_ledger(orders: DataFrame, raw_ledger: DataFrame) -> DataFrame:
    """Compare each order's line total with its booked sales, including orders found in only one source."""
    order_total = sum_amounts(transform(lines()["price"], as_money))
    order_totals = parse_orders(orders, "order_lines").select(
        "order_id", order_total.alias("ordered")
    )
    booked_totals = (
        parse_ledger(raw_ledger.filter(col("entry_type") == SALE))
        .groupBy("order_id")
        .agg(total("amount").alias("booked"), count("*").alias("bookings"))
    )
    difference = col("booked") - col("ordered")
    status = (
        when(col("ordered").isNull(), "unknown_order")
        .when(col("booked").isNull(), "not_booked")
        .when(difference > 0, "over")
        .when(difference < 0, "under")
        .otherwise("match")
    )
    return order_totals.join(booked_totals, "order_id", "full").select(
        "order_id",
        "ordered",
        "booked",
        coalesce_zero("bookings").alias("bookings"),
        difference.cast(MONEY_TYPE).alias("difference"),
        status.alias("verdict"),
    )


def reconcile_payouts(raw_ledger: DataFrame) -> DataFrame:
    """Reconcile each billing cycle's payout against its order activity and other charges."""
    amount = col("amount")
    is_payout = is_true(col("entry_type") == "Payment")
    cycle = when(has_value("billing_cycle_date"), col("billing_cycle_date")).otherwise(
        "unbilled"
    )
    return (
        with_parsed_amounts(raw_ledger)
        .groupBy(cycle.alias("cycle"))
        .agg(
            count("*").alias("entries"),
            count_if(amount.isNull()).alias("bad_amounts"),
            total(when(~is_payout & has_value("order_id"), amount)).alias(
                "order_activity"
            ),
            total(when(~is_payout & ~has_value("order_id"), amount)).alias(
                "other_charges"
            ),
            total(when(is_payout, -amount)).alias("paid_out"),
            total(amount).alias("held_back"),
        )
        .withColumn("settled", col("held_back") == 0)
    )


def find_ledger_balance_breaks(raw_ledger: DataFrame) -> DataFrame:
    """Return rows whose reported balance differs from the previous balance plus the intervening amounts.

    The ledger is treated as a single sequence. Each row's opening balance is the last parseable balance
    before it. Rows sharing an opening balance form a segment that ends at the next parseable balance.
    """
    entries = with_parsed_amounts(raw_ledger).select(
        "line_no", "amount", parse_amount("balance").alias("balance")
    )
    has_balance = col("balance").isNotNull()
    marked = entries.withColumn("mark", when(has_balance, struct("line_no", "balance")))
    # Almost every segment is a single row that reconciles. Filter those out to avoid shuffling them again.
    follows_opening = col("line_before") == col("opening.line_no")
    is_reconciled = is_true(
        follows_opening
        & (col("opening.balance") + coalesce_zero("amount") == col("balance"))
    )
    segments = (
        scan(
            marked,
            [],
            ["line_no"],
            opening=PreviousNonNull("mark"),
            line_before=PreviousNonNull("line_no"),
        )
        .filter(~is_reconciled)
        .groupBy(col("opening.line_no").alias("previous_line_no"))
        .agg(
            F.max(when(has_balance, col("line_no"))).alias("line_no"),
            (F.max("opening.balance") + total("amount"))
            .cast(MONEY_TYPE)
            .alias("expected"),
            F.max("balance").alias("printed"),
        )
    )
    difference = (col("printed") - col("expected")).cast(MONEY_TYPE)
    breaks = segments.filter(difference != 0)
    return breaks.select(
        "line_no",
        "previous_line_no",
        "expected",
        "printed",
        difference.alias("difference"),
    )
