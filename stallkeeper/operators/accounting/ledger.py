"""Parse the raw text settlement ledger into typed columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, nullif, sha2, try_to_date, when

from stallkeeper.functions.money import parse_amount
from stallkeeper.functions.text import is_non_empty
from stallkeeper.functions.times import parse_ledger_time
from stallkeeper.operators.core.joins import lookup_join, prefilter_by_keys
from stallkeeper.session import materialize
from stallkeeper.sources import landed
from stallkeeper.sources.schemas import LEDGER_HEADERS

# The ledger's placeholder for a missing order ID or billing cycle.
NULL_PLACEHOLDER = "-"


def has_value(column: str) -> Column:
    """Return true when a ledger field is non-empty and not the null placeholder."""
    return is_non_empty(column) & (col(column) != NULL_PLACEHOLDER)


def with_parsed_amounts(raw_ledger: DataFrame) -> DataFrame:
    """Parse `amount` as money, keeping all rows. Unparseable amounts become null."""
    return raw_ledger.withColumn("amount", parse_amount("amount"))


def parse_ledger(raw_ledger: DataFrame) -> DataFrame:
    """Return order-related rows with `amount` parsed as money. Payouts and invoices are excluded."""
    return with_parsed_amounts(raw_ledger.filter(has_value("order_id")))


def read_ledger_records(files: DataFrame) -> DataFrame:
    """Read landed ledger files as string columns. `fits` flags records with the expected 11 fields."""
    records = landed.parse_records_by_position(
        landed.filter_by_kind(files, "ledger_csv"), list(LEDGER_HEADERS)
    )
    return records.withColumn("fits", col("width") == len(LEDGER_HEADERS)).drop("width")


def find_duplicate_files(files: DataFrame, loaded_files: DataFrame) -> DataFrame:
    """Return each file's `digest` and, for duplicates, the earliest match in `files` or `loaded_files` as `copy_of`."""
    digests = materialize(files.select("file_id", sha2("body", 256).alias("digest")))
    first_ids = (
        digests.unionByName(prefilter_by_keys(loaded_files, digests, "digest"))
        .groupBy("digest")
        .min("file_id")
    )
    joined = lookup_join(
        digests, first_ids.toDF("digest", "first_id"), "digest", "left"
    )
    return joined.select(
        "file_id", "digest", nullif("first_id", "file_id").alias("copy_of")
    )


def parse_ledger_files(files: DataFrame) -> DataFrame:
    """Parse landed ledger files into 11 typed columns, with each record's first validation error in `problem`.

    A record with the wrong field count cannot be mapped to columns, so it keeps only its raw `record`.
    """
    records = read_ledger_records(files)
    has_valid_width = col("fits")
    masked = records.withColumns(
        {column: when(has_valid_width, col(column)) for column in LEDGER_HEADERS}
    )
    typed = masked.withColumns(
        {
            "created_at": parse_ledger_time("creation_date"),
            "billing_cycle_date": try_to_date("billing_cycle_date", "MMM d, yyyy"),
            "order_id": nullif("order_id", lit(NULL_PLACEHOLDER)),
            "quantity": col("quantity").try_cast("int"),
            "amount": parse_amount("amount"),
            "balance": parse_amount("balance"),
        }
    )
    validation_error = (
        when(~has_valid_width, "bad_width")
        .when(col("amount").isNull(), "bad_amount")
        .when(col("created_at").isNull(), "bad_time")
    )
    return typed.withColumn("problem", validation_error).drop("creation_date", "fits")
