"""Resolve interleaved add, update and offer commands from staff as if they were applied sequentially.

No iteration is needed. Adds never depend on updates or offers, so the final variants are computed first,
each tagged with the command that added it. Each update or offer then targets the first variant of its SKU
that existed at the time of the command.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, when

from stallkeeper.operators.catalogue.offers import offer_rejection_reason
from stallkeeper.operators.catalogue.products import (
    VARIANT_KEY,
    filter_commands,
    get_first_product_records,
)
from stallkeeper.operators.core.joins import lookup_join
from stallkeeper.operators.core.sequences import RowNumber, RunningMin, scan
from stallkeeper.session import materialize
from stallkeeper.sources.schemas import ATTRIBUTES


def resolve_command_targets(variants: DataFrame, commands: DataFrame) -> DataFrame:
    """Return update and offer commands with their target variant's key or a rejection `reason`.

    `variants.added_by` is the command that added the variant, or null if it was already stored. Variants and
    commands are unioned into one timeline per SKU, avoiding a many-to-many join for SKUs with many of both.
    """
    variant_events = variants.filter(col("sku").isNotNull()).select(
        "sku", col("added_by").alias("command_id"), struct(*VARIANT_KEY).alias("place")
    )
    argument_cols = ("sku", "price", "stock", *ATTRIBUTES)
    command_events = filter_commands(commands, "update", "offer").select(
        "command_id", "command", *argument_cols
    )
    timeline = command_events.unionByName(variant_events, allowMissingColumns=True)
    resolved = scan(
        timeline, ["sku"], ["command_id", "place"], target=RunningMin("place")
    ).filter(col("place").isNull())

    is_known_sku = col("target").isNotNull()
    reason = when(col("command") == "offer", offer_rejection_reason(is_known_sku)).when(
        ~is_known_sku, "unknown_sku"
    )
    return resolved.select(*command_events.columns, "target.*", reason.alias("reason"))


def build_catalogue_overview(
    products: DataFrame, variants: DataFrame, offers: DataFrame
) -> DataFrame:
    """Return each variant with its product's catalogue `position`, its attributes and its SKU's offer."""
    product_keys = materialize(
        get_first_product_records(products).select("product_no", "product_id")
    )
    positioned_variants = lookup_join(
        variants,
        materialize(scan(product_keys, [], ["product_no"], position=RowNumber())),
        "product_no",
    )
    return lookup_join(
        positioned_variants, offers.select("sku", "price", "stock"), "sku", "left"
    ).select(
        "position",
        col("variant_no").cast("bigint"),
        "product_id",
        "sku",
        "variant.attributes.*",
        "added_by",
        col("commands").alias("updates"),
        "price",
        "stock",
    )
