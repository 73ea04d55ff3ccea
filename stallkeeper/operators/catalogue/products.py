"""The nested product catalogue, and the staff commands that add and update variants.

A record holds a product's fields and a slice of its variants, starting at offset `variants_before`. A
source table may store each product in a single record. Jobs write one record per variant, so that record
size stays bounded for products with many variants.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    coalesce,
    col,
    concat_ws,
    count,
    lit,
    max_by,
    min_by,
    size,
    struct,
    when,
)

from stallkeeper.functions.columns import explode_with_position, is_true, coalesce_zero
from stallkeeper.functions.documents import record
from stallkeeper.functions.members import drop_members
from stallkeeper.functions.text import is_non_empty
from stallkeeper.operators.core.joins import lookup_join, filter_new_keys
from stallkeeper.operators.core.keyed import first_per_key
from stallkeeper.operators.core.sequences import RowNumber, scan, with_serial_ids
from stallkeeper.session import materialize
from stallkeeper.sources.schemas import ATTRIBUTES, VARIANT_SCHEMA

# The outcomes of add commands that change the catalogue.
PRODUCT_CREATED = "product_created"
VARIANT_ADDED = "variant_added"

_COMMAND_FIELDS = ("product_id", "brand", "model", "series", "description")
PRODUCT_FIELDS = (*_COMMAND_FIELDS, "base_image_url")

# Composite key that identifies a variant and defines the catalogue's sort order.
VARIANT_KEY = ["product_no", "variant_no"]


def filter_commands(commands: DataFrame, *command_types: str) -> DataFrame:
    return commands.filter(col("command").isin(*command_types))


def get_first_product_records(products: DataFrame) -> DataFrame:
    """Return the first record of each product."""
    return products.filter(coalesce_zero("variants_before") == 0).drop(
        "variants_before"
    )


def flatten_catalogue(products: DataFrame) -> DataFrame:
    """Return one row per `variant` with its `product_no`, its position `variant_no` and its `sku`."""
    position = col("variant_no") + coalesce_zero("variants_before")
    variants = explode_with_position(products, "variants", "variant_no", "variant")
    return variants.select(
        "product_no", position.alias("variant_no"), "variant.sku", "variant"
    )


def get_first_variant_per_sku(products: DataFrame) -> DataFrame:
    """Return the first variant of each SKU in catalogue order, which is the one that lookups resolve to."""
    return first_per_key(
        flatten_catalogue(products).filter(col("sku").isNotNull()), "sku", *VARIANT_KEY
    )


def list_variants(products: DataFrame) -> DataFrame:
    """List all variants, flagging the first of each SKU and reporting missing required fields.

    A product without variants is listed too, with `variant_no` 0.
    """
    headers = get_first_product_records(products).withColumn(
        "variants", array_size("variants")
    )
    without_variants = headers.filter(coalesce_zero("variants") == 0).withColumn(
        "variant_no", lit(0)
    )
    variant_rows = lookup_join(
        flatten_catalogue(products), headers, "product_no"
    ).unionByName(without_variants, allowMissingColumns=True)
    missing_fields = [
        when(col(name).isNull(), name)
        for name in ("product_id", "brand", "model", "variants")
    ]
    missing_fields += [
        when((col("variant_no") > 0) & col("variant")[name].isNull(), name)
        for name in ("sku", "attributes")
    ]
    first_variants = get_first_variant_per_sku(products).select(
        *VARIANT_KEY, lit(True).alias("is_first")
    )
    return variant_rows.join(first_variants, VARIANT_KEY, "left").select(
        *VARIANT_KEY,
        "product_id",
        "brand",
        "model",
        "variant.sku",
        "variant.upc",
        "variant.attributes.*",
        is_true("is_first").alias("is_first"),
        concat_ws(",", *missing_fields).alias("missing_fields"),
    )


def validate_add_commands(products: DataFrame, commands: DataFrame) -> DataFrame:
    """Determine the `outcome` of every add command, as if the commands were applied sequentially.

    Two min aggregations replace a sequential loop. A product exists from the first command that can create it,
    and from that command onward, the first command for each SKU adds the variant.
    """
    add_commands = filter_commands(commands, "add")
    is_valid = col("product_id").isNotNull() & col("sku").isNotNull()
    product_lookup = materialize(
        _get_stored_and_new_products(products, add_commands.filter(is_valid))
    )
    enriched = lookup_join(add_commands, product_lookup, "product_id", "left")

    product_exists = is_true(
        col("product_no").isNotNull() | (col("command_id") >= col("created_by"))
    )
    first_per_sku = (
        enriched.filter(is_valid & product_exists)
        .groupBy("product_id", "sku")
        .agg(F.min("command_id").alias("command_id"))
    )
    stored_skus = lookup_join(flatten_catalogue(products), product_lookup, "product_no")
    new_skus = materialize(
        filter_new_keys(first_per_sku, stored_skus, ["product_id", "sku"])
    )
    ranks = scan(new_skus, ["product_id"], ["command_id"], rank=RowNumber()).select(
        "command_id", "rank"
    )

    is_added = col("rank").isNotNull()
    outcome = (
        when(~is_valid, "invalid")
        .when(~product_exists, "needs_brand_model")
        .when(~is_added, "duplicate_sku")
        .when(col("command_id") == col("created_by"), PRODUCT_CREATED)
        .otherwise(VARIANT_ADDED)
    )
    return enriched.join(ranks, "command_id", "left").select(
        "command_id",
        "product_id",
        "sku",
        outcome.alias("outcome"),
        (col("stored_variants") + col("rank")).alias("variant_no"),
        when(is_added, col("product_brand")).alias("brand"),
        when(is_added, size(array_compact(array(*ATTRIBUTES)))).alias(
            "attribute_count"
        ),
        "product_no",
    )


def add_catalogue_variants(
    products: DataFrame, commands: DataFrame, outcomes: DataFrame
) -> DataFrame:
    """Apply the commands accepted by `validate_add_commands` to the catalogue. New products are appended."""
    return join_products_with_variants(
        *apply_add_commands(products, commands, outcomes)
    )


def apply_add_commands(
    products: DataFrame, commands: DataFrame, outcomes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return all products and all flattened variants, with `added_by` set to the command id for new variants."""
    accepted = outcomes.filter(col("variant_no").isNotNull()).select(
        "command_id", "outcome", *VARIANT_KEY
    )
    additions = commands.join(accepted, "command_id")
    create_commands = additions.filter(col("outcome") == PRODUCT_CREATED).select(
        "command_id", *_COMMAND_FIELDS
    )
    new_products = with_serial_ids(
        materialize(create_commands), "product_no", ["command_id"], products
    ).drop("command_id")

    null_fields = dict.fromkeys(("images", "barcodes", "extras", "attribute_extras"))
    variant = record(
        sku=col("sku"), attributes=struct(*ATTRIBUTES), upc=col("upc"), **null_fields
    )
    new_product_numbers = new_products.select(
        "product_id", col("product_no").alias("new_product_no")
    )
    new_variants = lookup_join(
        additions, new_product_numbers, "product_id", "left"
    ).select(
        coalesce("product_no", "new_product_no").alias("product_no"),
        "variant_no",
        "sku",
        variant.cast(VARIANT_SCHEMA).alias("variant"),
        col("command_id").alias("added_by"),
    )
    all_products = products.unionByName(new_products, allowMissingColumns=True)
    return all_products, flatten_catalogue(products).unionByName(
        new_variants, allowMissingColumns=True
    )


def patch_variant_attributes(products: DataFrame, commands: DataFrame) -> DataFrame:
    """Apply the update commands to the first variant of each SKU, and return all flattened variants."""
    patches = merge_updates(filter_commands(commands, "update"), ["sku"])
    matched_patches = (
        get_first_variant_per_sku(products)
        .select("sku", *VARIANT_KEY)
        .join(patches, "sku")
        .drop("sku")
    )
    return apply_patches(flatten_catalogue(products), matched_patches)


def merge_updates(updates: DataFrame, key_cols: list[str]) -> DataFrame:
    """Merge updates into one patch per key, with each attribute's last non-null value and a `commands` count."""
    last_values = (
        max_by(name, when(col(name).isNotNull(), col("command_id"))).alias(name)
        for name in ATTRIBUTES
    )
    return updates.groupBy(key_cols).agg(*last_values, count("*").alias("commands"))


def apply_patches(variants: DataFrame, patches: DataFrame) -> DataFrame:
    """Apply `patches` to the flattened `variants`, joining on `VARIANT_KEY`, and add each patch's `commands` count.

    A patch only overwrites attributes that the variant already has. All other fields are preserved.
    """
    original = col("variant.attributes")
    patched = record(
        **{
            name: when(original[name].isNotNull(), coalesce(name, original[name]))
            for name in ATTRIBUTES
        }
    )
    is_in_patch = {name: col(name).isNotNull() for name in ATTRIBUTES}
    extras = drop_members(col("variant.attribute_extras"), **is_in_patch)
    variant = col("variant").withField(
        "attributes", when(original.isNotNull(), patched)
    )
    columns = {
        "variant": variant.withField("attribute_extras", extras),
        "commands": coalesce_zero("commands"),
    }
    return (
        variants.join(patches, VARIANT_KEY, "left")
        .withColumns(columns)
        .drop(*ATTRIBUTES)
    )


def join_products_with_variants(products: DataFrame, variants: DataFrame) -> DataFrame:
    """Build one record per flattened variant, with its product's fields. Products without variants are kept as is."""
    headers = materialize(get_first_product_records(products))
    variant_records = variants.select(
        "product_no",
        array("variant").alias("variants"),
        (col("variant_no") - 1).alias("variants_before"),
    )
    without_variants = filter_new_keys(headers, variants, "product_no").withColumn(
        "variants_before", lit(0)
    )
    return without_variants.unionByName(
        lookup_join(variant_records, headers.drop("variants"), "product_no")
    )


def with_known_sku_flag(commands: DataFrame, products: DataFrame) -> DataFrame:
    """Add `is_known_sku`, which is true if the command's SKU exactly matches a catalogue variant."""
    skus = (
        flatten_catalogue(products)
        .select("sku")
        .distinct()
        .withColumn("is_known_sku", lit(True))
    )
    return lookup_join(commands, skus, "sku", "left").withColumn(
        "is_known_sku", is_true("is_known_sku")
    )


def _get_stored_and_new_products(
    products: DataFrame, add_commands: DataFrame
) -> DataFrame:
    """Return the first stored product per id, plus the products to be created, with their command id in `created_by`."""
    stored = first_per_key(
        products.filter(col("product_id").isNotNull()), "product_id", "product_no"
    )
    variant_counts = products.groupBy("product_no").agg(
        F.sum(array_size("variants")).alias("stored_variants")
    )
    existing = stored.select(
        "product_id", "product_no", col("brand").alias("product_brand")
    ).join(variant_counts, "product_no")

    complete_commands = add_commands.filter(
        is_non_empty("brand") & is_non_empty("model")
    )
    create_commands = complete_commands.groupBy("product_id").agg(
        F.min("command_id").alias("created_by"),
        min_by("brand", "command_id").alias("product_brand"),
    )
    all_products = existing.unionByName(
        filter_new_keys(create_commands, products, "product_id"),
        allowMissingColumns=True,
    )
    return all_products.withColumn("stored_variants", coalesce_zero("stored_variants"))
