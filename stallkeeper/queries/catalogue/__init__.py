"""Queries about products, offers, listings and components."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from stallkeeper.operators.catalogue import (
    documents,
    inventory,
    listings,
    offers,
    products,
)
from stallkeeper.operators.orders.documents import explode_order_lines
from stallkeeper.plans import catalogue as jobs
from stallkeeper.queries import (
    DEFAULT_AS_OF,
    DataSource,
    read_tables,
    create_temp_warehouse,
)


def catalogue_add_variants(
    spark: SparkSession, data: DataSource, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Apply the add commands to the catalogue, and return each command's outcome."""
    return jobs.add_variants(create_temp_warehouse(spark, data), as_of).drop(
        "product_no"
    )


def catalogue_update_attributes(
    spark: SparkSession, data: DataSource, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Apply the update commands to the catalogue, and return every variant's resulting attributes."""
    variants = jobs.update_attributes(create_temp_warehouse(spark, data), as_of)
    return variants.select(
        "product_no", "variant_no", "variant.sku", "variant.attributes.*", "commands"
    )


def catalogue_command_run(
    spark: SparkSession, data: DataSource, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Apply the add, update and offer commands in the order given, and return every variant with its offer."""
    return jobs.apply_catalogue_commands(create_temp_warehouse(spark, data), as_of)


def catalogue_variant_list(spark: SparkSession, data: DataSource) -> DataFrame:
    """Flatten the catalogue to one row per variant, listing any missing required fields."""
    return products.list_variants(*read_tables(spark, data, "catalogue_products"))


def catalogue_round_trip(
    spark: SparkSession, data: DataSource, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Export the catalogue for external tools, re-import the files, and return each product's resulting document."""
    warehouse = create_temp_warehouse(spark, data)
    if not jobs.export_catalogue(warehouse, as_of).isEmpty():
        jobs.import_catalogue(
            warehouse, as_of, path=warehouse.export_location("catalogue_files")
        )
    return documents.assemble_product_documents(jobs.export_catalogue(warehouse, as_of))


def offer_upsert(
    spark: SparkSession, data: DataSource, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Apply the offer commands, and return each SKU's price and stock."""
    return jobs.apply_offers(create_temp_warehouse(spark, data), as_of)


def offer_history(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return each SKU's price and stock history as validity intervals (SCD Type 2)."""
    return offers.build_offer_history(
        *read_tables(spark, data, "catalogue_commands", "catalogue_products")
    )


def order_price_check(spark: SparkSession, data: DataSource) -> DataFrame:
    """Compare each order line's price with the offer in effect at order time."""
    return offers.check_order_prices(
        *read_tables(spark, data, "shop_orders", "catalogue_commands")
    )


def stock_position(spark: SparkSession, data: DataSource) -> DataFrame:
    """Compute each SKU's stock minus the quantity ordered since it was set, to find oversold SKUs."""
    return offers.compute_stock_position(
        *read_tables(
            spark, data, "catalogue_commands", "shop_orders", "order_status_history"
        )
    )


def inventory_master_load(
    spark: SparkSession, data: DataSource, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Load the new components and base products, and return each command's outcome and id."""
    return jobs.load_inventory_masters(create_temp_warehouse(spark, data), as_of).drop(
        "reason"
    )


def component_lookup(spark: SparkSession, data: DataSource) -> DataFrame:
    """Match proposed component names against existing components, to detect duplicates before they are added."""
    commands, shop_listings = read_tables(
        spark, data, "catalogue_commands", "shop_listings"
    )
    return inventory.lookup_components(
        commands, inventory.explode_listing_components(shop_listings)
    )


def component_master_directory(
    spark: SparkSession, data: DataSource, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Load the new components, and return the component that each name then resolves to."""
    warehouse = create_temp_warehouse(spark, data)
    jobs.load_inventory_masters(warehouse, as_of)
    return jobs.look_up_components(warehouse, as_of)


def shop_sku_resolution(spark: SparkSession, data: DataSource) -> DataFrame:
    """Resolve each order line to its canonical variant and base product."""
    return listings.resolve_shop_skus(*_read_lines_and_listings(spark, data))


def listing_price_comparison(spark: SparkSession, data: DataSource) -> DataFrame:
    """Compare prices and sales across the listings of each variant."""
    return listings.compare_listing_prices(*_read_lines_and_listings(spark, data))


def component_demand(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return the components that each order requires."""
    return inventory.compute_component_demand(*_read_lines_and_listings(spark, data))


def component_demand_forecast(
    spark: SparkSession, data: DataSource, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Forecast each component's demand for the next four weeks, with a backtest on the last four."""
    return jobs.forecast_component_demand(
        create_temp_warehouse(spark, data), as_of
    ).drop("mean_units")


def _read_lines_and_listings(
    spark: SparkSession, data: DataSource
) -> tuple[DataFrame, DataFrame]:
    orders, shop_listings = read_tables(spark, data, "shop_orders", "shop_listings")
    return explode_order_lines(orders), shop_listings
