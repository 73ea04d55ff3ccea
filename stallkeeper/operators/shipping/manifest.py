"""Build the courier's bulk import manifest from the order export."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, lit, struct

from stallkeeper.functions.documents import json_text, texts
from stallkeeper.functions.text import (
    empty_to_null,
    full_name,
    is_non_empty,
    null_to_empty,
    format_quantity_label,
    strip,
)
from stallkeeper.functions.times import to_utc
from stallkeeper.operators.core.joins import lookup_join
from stallkeeper.operators.core.keyed import first_per_key
from stallkeeper.operators.core.sequences import RowNumber, scan
from stallkeeper.operators.shipping import courier
from stallkeeper.session import materialize
from stallkeeper.settings import SenderConfig
from stallkeeper.sources import landed
from stallkeeper.sources.schemas import SKU_MAPPING_HEADERS

# Manifest fields copied from an export column with surrounding whitespace trimmed.
_CLEANED_FIELDS = {
    "line_1": "ship_street_1",
    "line_2": "ship_street_2",
    "line_3": "ship_info",
    "city": "ship_city",
    "province": "ship_state",
    "postal_code": "ship_zip",
    "phone": "ship_phone",
    "email": "ship_email",
    "pieces": "quantity",
}


def sku_mapping(files: DataFrame) -> DataFrame:
    """Parse the landed SKU mapping files and return the latest mapping for each offer SKU."""
    mappings = landed.parse_records_by_header(
        landed.filter_by_kind(files, "sku_mapping"), SKU_MAPPING_HEADERS
    )
    return get_latest_sku_mappings(mappings, "file_id", "record_no")


def get_latest_sku_mappings(mappings: DataFrame, *order_by: str) -> DataFrame:
    """Return the latest `universal_sku` for each offer SKU. An empty value clears the mapping."""
    latest = first_per_key(
        mappings.filter(col("offer_sku").isNotNull()), "offer_sku", *map(desc, order_by)
    )
    return latest.select(*SKU_MAPPING_HEADERS)


def remap_skus(export: DataFrame, mapping: DataFrame) -> DataFrame:
    """Replace each offer SKU with its universal SKU where a mapping exists."""
    mapped = lookup_join(export, mapping, "offer_sku", "left")
    return mapped.withColumn("offer_sku", coalesce("universal_sku", "offer_sku")).drop(
        "universal_sku"
    )


def build_manifest_rows(export: DataFrame, as_of: datetime) -> DataFrame:
    """Build the per-row manifest fields. Parcels are picked up on the day after `as_of`."""
    return export.select(
        col("order_number").alias("reference"),
        format_quantity_label(strip("quantity"), strip("offer_sku")).alias("attention"),
        full_name(
            empty_to_null(strip("ship_first_name")),
            empty_to_null(strip("ship_last_name")),
        ).alias("delivery_name"),
        *(
            null_to_empty(strip(column)).alias(name)
            for name, column in _CLEANED_FIELDS.items()
        ),
        col("total_amount").alias("declared_value"),
        lit(f"{to_utc(as_of) + timedelta(days=1):%Y%m%d}").alias("shipping_date"),
    )


def build_carrier_manifest(manifest_rows: DataFrame, sender: SenderConfig) -> DataFrame:
    """Convert the output of `build_manifest_rows` to the courier's import layout."""
    # The courier's 64 headers in file order, each mapped to a column or a constant.
    layout = {
        "Delivery Address ID": col("reference"),
        "Delivery Address Attention": col("attention"),
        "Delivery Address Name": col("delivery_name"),
        "Delivery Address Line 1": col("line_1"),
        "Delivery Address Line 2": col("line_2"),
        "Delivery Address Line 3": col("line_3"),
        "Delivery Address City": col("city"),
        "Delivery Address Province": col("province"),
        "Delivery Address Postal Code": col("postal_code"),
        "Delivery Address Country": courier.COUNTRY,
        "Delivery Address Phone": col("phone"),
        "Delivery Address Phone Extension": "",
        "Delivery Address Residential": "",
        "Delivery Address Email": col("email"),
        "Send Email To Delivery Address": 1,
        "No Signature Required": 0,
        "Signature": "SR",
        "Service Type": courier.SERVICE_TYPE,
        "Total Number Of Pieces": col("pieces"),
        "Total Weight": courier.WEIGHT,
        "Shipper Num": sender.courier_shipper_number,
        "Collect Shipper Num": "",
        "Shipping Date": col("shipping_date"),
        "Pickup Address ID": "",
        "Pickup Address Name": sender.company,
        "Pickup Address Line 1": sender.street,
        "Pickup Address Line 2": "",
        "Pickup Address Line 3": "",
        "Pickup Address City": sender.city,
        "Pickup Address Province": sender.province,
        "Pickup Address Postal Code": sender.postal_code,
        "Pickup Address Country": courier.COUNTRY,
        "Pickup Address Attention": "",
        "Pickup Address Phone": sender.phone,
        "Pickup Address Phone Extension": "",
        "Pickup Address Residential": 0,
        "Pickup Address Email": sender.email,
        "Send Email To Pickup Address": 0,
        "Premium": "N",
        "Chain Of Signature": 0,
        "Dangerous Goods": 0,
        "Instruction": "",
        "Description": "",
        "Handling": 0,
        "Handling Type": "",
        "Weight Unit": "L",
        "Dimension Unit": "l",
        "Package Length": courier.LENGTH,
        "Package Width": courier.WIDTH,
        "Package Height": courier.HEIGHT,
        "Extra Care": 0,
        "Total Declared Value": col("declared_value"),
        "Reference": col("reference"),
        "Alternative Reference": "",
        "Cost Centre": "",
        "Store Num": "",
        "COD Type": "N",
        "COD Amount 1": 0,
        "Post Dated Cheque 1": "",
        "COD Amount 2": 0,
        "Post Dated Cheque 2": "",
        "COD Amount 3": 0,
        "Post Dated Cheque 3": "",
        "Box Id": "",
    }
    return manifest_rows.select(
        *(null_to_empty(lit(value)).alias(header) for header, value in layout.items())
    )


def build_export_history_rows(manifest: DataFrame, as_of: datetime) -> DataFrame:
    """Serialize each `build_carrier_manifest` row to JSON, with its reference and the export timestamp."""
    return manifest.select(
        col("Reference").alias("reference"),
        lit(f"{to_utc(as_of):%Y-%m-%d %H:%M:%S}").alias("import_timestamp"),
        json_text(struct("*")).alias("manifest_row"),
    )


def parse_export_history(files: DataFrame) -> DataFrame:
    """Parse `reference` and `import_timestamp` from each row of the landed history files."""
    records = landed.unnest_feed_pages(
        files, "manifest_history", texts("Reference", "Import_Timestamp")
    )
    return records.select("record.*").toDF("reference", "import_timestamp")


def already_exported(export: DataFrame, export_history: DataFrame) -> DataFrame:
    """Return the export's orders that appeared in an earlier manifest, with row numbers sorted by order number.

    These orders risk getting a duplicate label.
    """
    export_counts = (
        export.filter(is_non_empty("order_number"))
        .groupBy("order_number")
        .agg(count("*").alias("export_rows"))
    )
    history_summary = export_history.groupBy(
        col("reference").alias("order_number")
    ).agg(
        count("*").alias("history_rows"),
        F.max("import_timestamp").alias("last_imported"),
    )
    return scan(
        materialize(export_counts.join(history_summary, "order_number")),
        [],
        ["order_number"],
        position=RowNumber(),
    )
