"""The marketplace order export: one row per order line, all string columns, no primary key."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, when

from stallkeeper.functions.text import null_to_empty
from stallkeeper.sources import landed
from stallkeeper.sources.schemas import EXPORT_HEADERS

# Export row statuses that the label job reads and writes.
AWAITING_SHIPMENT = "Awaiting shipment"
SHIPPED = "Shipped"
FAILED = "Failed"

SEPARATORS = {kind: landed.SEPARATOR[kind] for kind in ("export_tsv", "export_csv")}

# Pairs of shipping and billing columns that should match, keyed by the label used in warnings.
COMPARED_FIELDS = {
    "First Name": ("ship_first_name", "bill_first_name"),
    "Last Name": ("ship_last_name", "bill_last_name"),
    "Street 1": ("ship_street_1", "bill_street_1"),
}

_KEY_HEADER = EXPORT_HEADERS["order_number"]


def is_awaiting_shipment() -> Column:
    return col("status").eqNullSafe(AWAITING_SHIPMENT)


def get_order_ids_awaiting_shipment(export: DataFrame) -> DataFrame:
    """Return the distinct IDs of orders with a row awaiting shipment."""
    return (
        export.filter(is_awaiting_shipment())
        .select(col("order_number").alias("order_id"))
        .dropna()
        .distinct()
    )


def parse_export_files(files: DataFrame) -> DataFrame:
    """Parse the landed export files into string columns, matched by header name."""
    tsv_records, csv_records = (
        landed.parse_records_by_header(
            landed.filter_by_kind(files, kind).filter(
                landed.has_header(_KEY_HEADER, separator)
            ),
            EXPORT_HEADERS,
            separator,
        )
        for kind, separator in SEPARATORS.items()
    )
    return tsv_records.unionByName(csv_records).select(
        "file_id", "record_no", *EXPORT_HEADERS
    )


def find_invalid_export_files(files: DataFrame) -> DataFrame:
    """Return the landed export files that are missing the order number column."""
    invalid_tsv_files, invalid_csv_files = (
        landed.find_files_missing_header(
            landed.filter_by_kind(files, kind), _KEY_HEADER, separator
        )
        for kind, separator in SEPARATORS.items()
    )
    return invalid_tsv_files.unionByName(invalid_csv_files)


def address_mismatches(export: DataFrame) -> DataFrame:
    """Return rows whose shipping and billing name or street differ, listing the mismatches in `fields`."""
    mismatch_labels = (
        when(null_to_empty(ship_col) != null_to_empty(bill_col), label)
        for label, (ship_col, bill_col) in COMPARED_FIELDS.items()
    )
    compared = export.select(
        "order_number",
        "order_line_no",
        concat_ws(", ", *mismatch_labels).alias("fields"),
    )
    return compared.filter(col("fields") != "")
