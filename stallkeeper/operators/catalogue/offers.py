"""Price and stock per SKU: current state, change history, and reconciliation against orders."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, max_by, struct, when

from stallkeeper.functions.columns import is_true, coalesce_zero
from stallkeeper.functions.members import drop_members
from stallkeeper.operators.catalogue.products import (
    filter_commands,
    with_known_sku_flag,
)
from stallkeeper.operators.core.joins import lookup_join
from stallkeeper.operators.core.keyed import first_per_key
from stallkeeper.operators.core.sequences import (
    NextNonNull,
    RowNumber,
    PreviousNonNull,
    scan,
)
from stallkeeper.operators.orders import status
from stallkeeper.operators.orders.documents import explode_order_lines
from stallkeeper.session import materialize


def offer_rejection_reason(is_known_sku: Column) -> Column:
    """Return an offer command's rejection reason, or null if it is valid. Price and stock are not range-checked."""
    is_incomplete = col("price").isNull() | col("stock").isNull()
    return when(is_incomplete, "needs_price_and_stock").when(
        ~is_known_sku, "unknown_sku"
    )


def validate_offer_commands(commands: DataFrame, products: DataFrame) -> DataFrame:
    """Return the offer commands with a rejection `reason`, which is null for valid commands."""
    flagged = with_known_sku_flag(filter_commands(commands, "offer"), products)
    return flagged.withColumn("reason", offer_rejection_reason(col("is_known_sku")))


def upsert_offers(offers: DataFrame, validated_commands: DataFrame) -> DataFrame:
    """Upsert the `validated_commands` that have no rejection `reason` into `offers`, which has one row per SKU.

    The latest command per SKU wins, and already applied commands are skipped. A command sets price and stock
    and preserves the offer's other fields.
    """
    applied_ids = offers.select("sku", col("command_id").alias("applied_id"))
    accepted = lookup_join(
        validated_commands.filter(col("reason").isNull()), applied_ids, "sku", "left"
    )
    update_cols = ("command_id", "price", "stock")
    changes = (
        accepted.filter(~is_true(col("command_id") <= col("applied_id")))
        .groupBy("sku")
        .agg(F.max(struct(*update_cols)).alias("last"), count("*").alias("new_updates"))
    )
    has_update = col("last").isNotNull()
    columns = {
        **{
            name: when(has_update, col("last")[name]).otherwise(col(name))
            for name in update_cols
        },
        "updates": coalesce_zero("updates") + coalesce_zero("new_updates"),
        "extras": drop_members(
            col("extras"), **dict.fromkeys((*update_cols, "updates"), has_update)
        ),
    }
    return (
        offers.join(changes, "sku", "full").withColumns(columns).select(offers.columns)
    )


def build_offer_history(commands: DataFrame, products: DataFrame) -> DataFrame:
    """Build a gapless SCD Type 2 history of price and stock per SKU. Commands that change neither add no version."""
    timestamped = _filter_valid_commands(commands, products).filter(
        col("issued_at").isNotNull()
    )
    latest_per_timestamp = materialize(
        timestamped.groupBy("sku", "issued_at").agg(
            max_by(struct("price", "stock"), "command_id").alias("terms")
        )
    )
    with_previous = scan(
        latest_per_timestamp, ["sku"], ["issued_at"], before=PreviousNonNull("terms")
    )
    changes = materialize(
        with_previous.filter(~col("terms").eqNullSafe(col("before"))).drop("before")
    )
    periods = scan(
        changes,
        ["sku"],
        ["issued_at"],
        version=RowNumber(),
        valid_to=NextNonNull("issued_at"),
    )
    return periods.select(
        "sku", "version", "terms.*", col("issued_at").alias("valid_from"), "valid_to"
    )


def check_order_prices(orders: DataFrame, commands: DataFrame) -> DataFrame:
    """Compare each order line's unit price with the offer in effect when the order was placed.

    The as-of join is implemented as a union and forward fill: a SKU's offers and lines are sorted into
    one timeline, and each line takes the latest preceding offer.
    """
    offers = filter_commands(commands, "offer").dropna(
        subset=["sku", "price", "issued_at"]
    )
    offers = offers.select(
        "sku",
        col("issued_at").alias("at"),
        struct("command_id", "price").alias("offer"),
    )
    lines = explode_order_lines(orders).select(
        "sku",
        col("ordered_at").alias("at"),
        "order_id",
        "line_no",
        col("price_unit").alias("paid"),
    )
    timeline = offers.unionByName(materialize(lines), allowMissingColumns=True)
    # Offers have a null order id, so they sort before order lines with the same timestamp.
    forward_filled = scan(
        timeline,
        ["sku"],
        ["at", "order_id", "line_no", "offer.command_id"],
        in_force=PreviousNonNull("offer"),
    )
    return forward_filled.filter(col("offer").isNull()).select(
        "order_id",
        "line_no",
        "sku",
        "paid",
        "in_force.command_id",
        col("in_force.price").alias("offered"),
        _classify_price(col("paid"), col("in_force.price")).alias("verdict"),
    )


def compute_stock_position(
    commands: DataFrame, orders: DataFrame, status_history: DataFrame
) -> DataFrame:
    """Compute each SKU's latest reported stock minus the units ordered since, excluding cancelled orders."""
    stock_updates = filter_commands(commands, "offer").dropna(
        subset=["sku", "stock", "issued_at"]
    )
    latest_stock = first_per_key(stock_updates, "sku", desc("command_id"))
    latest_stock = latest_stock.select(
        "sku", col("stock").alias("stock_set"), col("issued_at").alias("set_at")
    )

    cancelled = status.get_latest_status(status_history).filter(
        col("status") == status.CANCELLED
    )
    lines = (
        explode_order_lines(orders)
        .filter(col("quantity") > 0)
        .select("order_id", "sku", "quantity", "ordered_at")
    )
    ordered_units = (
        lookup_join(lines, latest_stock, "sku")
        .filter(col("ordered_at") > col("set_at"))
        .join(cancelled, "order_id", "left_anti")
        .groupBy("sku")
        .agg(F.sum("quantity").alias("units_ordered"))
    )
    remaining = col("stock_set") - coalesce_zero("units_ordered")
    metrics = {
        "units_ordered": coalesce_zero("units_ordered"),
        "stock_left": remaining,
        "oversold": remaining < 0,
    }
    return latest_stock.join(ordered_units, "sku", "left").withColumns(metrics)


def _filter_valid_commands(commands: DataFrame, products: DataFrame) -> DataFrame:
    return validate_offer_commands(commands, products).filter(col("reason").isNull())


def _classify_price(paid: Column, offered: Column) -> Column:
    return (
        when(offered.isNull(), "no_offer")
        .when(paid.isNull(), "no_price")
        .when(paid > offered, "paid_more")
        .when(paid < offered, "paid_less")
        .otherwise("match")
    )
