"""Marketplace listings: SKU-to-variant resolution and sales comparison across a variant's listings."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    rank,
    try_divide,
    when,
)

from stallkeeper.functions.columns import coalesce_zero
from stallkeeper.functions.money import total
from stallkeeper.operators.core.joins import lookup_join


def resolve_shop_skus(lines: DataFrame, listings: DataFrame) -> DataFrame:
    """Resolve each order line to its canonical variant and base product, flagging inactive and unknown listings."""
    resolution = (
        when(col("variant_id").isNull(), "unknown")
        .when(~col("is_active"), "inactive")
        .otherwise("active")
    )
    variant_cols = [
        "variant_id",
        "internal_sku",
        "base_product_id",
        "model_name",
        "brand",
    ]
    variants = listings.select(col("shop_sku").alias("sku"), "is_active", *variant_cols)
    return lookup_join(lines, variants, "sku", "left").select(
        "order_id",
        "line_no",
        col("sku").alias("offer_sku"),
        "quantity",
        resolution.alias("resolution"),
        *variant_cols
    )


def compare_listing_prices(lines: DataFrame, listings: DataFrame) -> DataFrame:
    """Compute sales metrics per listing for variants with more than one listing."""
    sales = (
        lines.filter((col("quantity") > 0) & col("price").isNotNull())
        .groupBy(col("sku").alias("shop_sku"))
        .agg(
            count_distinct("order_id").alias("orders"),
            F.sum("quantity").alias("units"),
            total("price").alias("revenue"),
        )
    )
    listing_sales = listings.select("shop_sku", "variant_id").join(
        sales, "shop_sku", "left"
    )
    listing_sales = listing_sales.withColumns(
        {name: coalesce_zero(name) for name in ("orders", "units", "revenue")}
    )

    variant_window = Window.partitionBy("variant_id")
    listing_metrics = listing_sales.withColumns(
        {
            "average_price": try_divide(col("revenue").cast("double"), "units"),
            "unit_share": try_divide("units", F.sum("units").over(variant_window)),
            "revenue_rank": rank().over(variant_window.orderBy(desc("revenue"))),
            "siblings": count("*").over(variant_window),
        }
    )
    return listing_metrics.filter(col("siblings") > 1).drop("siblings")
