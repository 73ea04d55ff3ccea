"""Component and base product master data, and component demand derived from orders."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    inline,
    length,
    lit,
    posexplode,
    struct,
    when,
)

from stallkeeper.functions.columns import coalesce_zero
from stallkeeper.operators.catalogue.products import filter_commands
from stallkeeper.operators.core.joins import lookup_join
from stallkeeper.operators.core.sequences import RowNumber, scan

COMPONENT = "component"
BASE_PRODUCT = "base_product"

# Maximum lengths of the master tables' text columns, in characters.
NAME_WIDTH = 255
COMPONENT_TYPE_WIDTH = 50
BRAND_WIDTH = 100


def explode_listing_components(listings: DataFrame) -> DataFrame:
    """Return one row per bill of materials entry that has a `component_id`, with its listing's `sku`."""
    entries = listings.select(col("shop_sku").alias("sku"), inline("components"))
    return entries.filter(col("component_id").isNotNull())


def build_bill_of_materials(listings: DataFrame) -> DataFrame:
    """Return the quantity of each component required per unit of a SKU. A null quantity defaults to one."""
    per_unit = F.sum(coalesce("quantity", lit(1)))
    return (
        explode_listing_components(listings)
        .groupBy("sku", "component_id")
        .agg(per_unit.alias("per_unit"))
    )


def compute_component_demand(lines: DataFrame, listings: DataFrame) -> DataFrame:
    """Aggregate the required units and the number of order lines per order and component."""
    return (
        lookup_join(
            lines.filter(col("quantity").isNotNull()),
            build_bill_of_materials(listings),
            "sku",
        )
        .groupBy("order_id", "component_id")
        .agg(
            F.sum(col("quantity") * col("per_unit")).alias("units"),
            count("*").alias("lines"),
        )
    )


def lookup_components(commands: DataFrame, components: DataFrame) -> DataFrame:
    """For each requested component name, return the number of existing matches and the match with the lowest id."""
    component_commands = filter_commands(commands, COMPONENT).dropna(
        subset=["component_name"]
    )
    request_counts = component_commands.groupBy("component_name").agg(
        count("*").alias("requests")
    )
    candidates = (
        components.groupBy(col("name").alias("component_name"), "component_id")
        .agg(F.min("component_type").alias("component_type"))
        .groupBy("component_name")
        .agg(
            count("*").alias("candidates"),
            F.min(struct("component_id", "component_type")).alias("first"),
        )
    )
    joined = request_counts.join(candidates, "component_name", "left")
    return joined.select(
        "component_name",
        "requests",
        coalesce_zero("candidates").alias("candidates"),
        "first.*",
    )


def build_component_lookup(
    listings: DataFrame, loaded_components: DataFrame
) -> DataFrame:
    """Resolve each name to one component, from either the listings or `loaded_components`.

    Listed components take precedence over loaded ones, and older over newer, so loading more
    components never changes what an existing name resolves to.
    """
    entries = listings.select(
        "shop_sku", posexplode("components").alias("place", "entry")
    ).select("*", "entry.*")
    first_entry = F.min(
        struct("component_id", "shop_sku", "place", "component_type", "specs")
    )
    first_loaded = F.min(
        struct("command_id", "component_id", "component_type", "specs")
    )
    stored_by_name = entries.dropna(subset=["component_id", "name"]).groupBy("name")
    candidates = stored_by_name.agg(
        count_distinct("component_id").alias("stored_count"),
        first_entry.alias("stored"),
    ).join(
        loaded_components.groupBy("name").agg(
            count("*").alias("loaded_count"), first_loaded.alias("loaded")
        ),
        "name",
        "full",
    )
    is_stored = col("stored").isNotNull()
    return candidates.withColumn("loaded", when(~is_stored, col("loaded"))).select(
        "name",
        coalesce_zero("stored_count").alias("stored_count"),
        coalesce_zero("loaded_count").alias("loaded_count"),
        col("stored.component_id").alias("stored_id"),
        "loaded.command_id",
        col("loaded.component_id").alias("new_id"),
        *(
            coalesce(f"stored.{name}", f"loaded.{name}").alias(name)
            for name in ("component_type", "specs")
        ),
    )


def validate_master_data_commands(
    commands: DataFrame, last_component_id: int, last_base_product_id: int
) -> DataFrame:
    """Validate component and base product commands, giving each a `new_id` or a rejection `reason`.

    Duplicate names are allowed. Ids are assigned in command order, continuing from the last id of each kind.
    """
    is_component = col("command") == COMPONENT
    reason = when(
        is_component,
        coalesce(
            _field_violation("component_name", NAME_WIDTH),
            _field_violation("component_type", COMPONENT_TYPE_WIDTH),
        ),
    ).otherwise(
        coalesce(
            _field_violation("model", NAME_WIDTH),
            _field_violation("brand", BRAND_WIDTH, required=False),
        )
    )
    validated = filter_commands(commands, COMPONENT, BASE_PRODUCT).select(
        "command_id",
        col("command").alias("kind"),
        reason.isNull().alias("accepted"),
        when(is_component, col("component_name")).otherwise(col("model")).alias("name"),
        when(is_component, col("component_type"))
        .otherwise(col("brand"))
        .alias("detail"),
        when(is_component & ~col("specs").isin("", "{}"), col("specs")).alias("specs"),
        reason.alias("reason"),
    )
    last_id = when(col("kind") == COMPONENT, last_component_id).otherwise(
        last_base_product_id
    )
    numbered = scan(validated, ["kind", "accepted"], ["command_id"], new_id=RowNumber())
    return numbered.withColumn("new_id", when(col("accepted"), last_id + col("new_id")))


def _field_violation(column: str, max_length: int, required: bool = True) -> Column:
    length_violation = when(length(column) > max_length, f"{column}_too_long")
    return (
        length_violation.when(col(column).isNull(), f"no_{column}")
        if required
        else length_violation
    )
