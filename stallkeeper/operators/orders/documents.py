"""Parse order documents and extract their fields and order lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_size, col, count, min_by, struct

from stallkeeper.functions.columns import explode_with_position, coalesce_zero
from stallkeeper.functions.documents import (
    protect_numbers,
    restore_numbers,
    texts,
    with_parsed_json,
)
from stallkeeper.functions.money import as_money
from stallkeeper.functions.text import is_non_empty, format_quantity_label
from stallkeeper.functions.times import parse_iso

_ADDRESS_SCHEMA = texts(
    "firstname", "lastname", "street_1", "city", "state", "zip_code", "phone"
)
_LINE_SCHEMA = texts("order_line_id", "offer_sku", "quantity", "price_unit", "price")
_ORDER_SCHEMA = {
    **texts(
        "order_id", "order_state", "created_date", "shipping_deadline", "total_price"
    ),
    "customer": {**texts("customer_id", "email"), "shipping_address": _ADDRESS_SCHEMA},
    "order_lines": [_LINE_SCHEMA],
}


def parse_orders(orders: DataFrame, *fields: str) -> DataFrame:
    """Parse the given top-level `fields` of `raw_order_data` into a `document` column (null for invalid JSON).

    Parsing dominates the cost of reading an order, so request only the fields you need; the parser skips the rest.
    """
    return with_parsed_json(
        orders, "raw_order_data", {name: _ORDER_SCHEMA[name] for name in fields}
    )


def lines() -> Column:
    return col("document.order_lines")


def line_count() -> Column:
    return coalesce_zero(array_size(lines()))


def line_contents(line: Column) -> Column:
    """Format an order line's quantity and SKU for printing on a shipping label."""
    return format_quantity_label(line["quantity"].try_cast("int"), line["offer_sku"])


def customer_id() -> Column:
    return col("document.customer.customer_id")


def customer_email() -> Column:
    return col("document.customer.email")


def shipping_address() -> Column:
    return col("document.customer.shipping_address")


def shipping_deadline() -> Column:
    return parse_iso("document.shipping_deadline")


def total_price() -> Column:
    return as_money("document.total_price")


def explode_order_lines(orders: DataFrame) -> DataFrame:
    """Return one row per order line, with the input columns, `ordered_at`, `line_no` and the line's fields."""
    parsed = parse_orders(orders, "created_date", "order_lines")
    with_order_time = parsed.withColumn(
        "ordered_at", parse_iso("document.created_date")
    )
    exploded = explode_with_position(with_order_time, lines(), "line_no", "line")
    return exploded.select(*orders.columns, "ordered_at", "line_no", *line_fields())


def line_fields() -> list[Column]:
    """Return the fields of the `line` struct as typed columns."""
    return [
        col("line.order_line_id"),
        col("line.offer_sku").alias("sku"),
        col("line.quantity").try_cast("int").alias("quantity"),
        as_money("line.price_unit").alias("price_unit"),
        as_money("line.price").alias("price"),
    ]


def build_order_line_table(
    orders: DataFrame, precedence: tuple[str, ...] = ("order_id",)
) -> DataFrame:
    """Return one row per `order_line_id`, including the line's raw JSON.

    Deduplicates by keeping the first row, ordered by the `precedence` columns and then `line_no`.
    """
    protected = orders.withColumn("raw_order_data", protect_numbers("raw_order_data"))
    with_raw_lines = with_parsed_json(
        protected, "raw_order_data", {"order_lines": [str]}
    )
    exploded = explode_with_position(with_raw_lines, lines(), "line_no", "entry")
    parsed = with_parsed_json(
        exploded.withColumn("raw_line_data", restore_numbers("entry")),
        "raw_line_data",
        _LINE_SCHEMA,
        "line",
    )
    line_struct = struct(
        "order_id", "line_no", "sku", "quantity", "price", "raw_line_data"
    )
    return (
        parsed.select("*", *line_fields())
        .filter(is_non_empty("order_line_id"))
        .groupBy("order_line_id")
        .agg(
            min_by(line_struct, struct(*precedence, "line_no")).alias("first"),
            count("*").alias("occurrences"),
        )
        .select("order_line_id", "first.*", "occurrences")
    )
