"""Summarize collected sales tax for tax returns."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from stallkeeper.functions.money import total
from stallkeeper.functions.times import parse_ledger_time, utc_month
from stallkeeper.operators.accounting.ledger import with_parsed_amounts

# Tax codes found at the end of a tax row's description, in summary column order.
TAX_CODES = ("GST", "HST", "QST", "EHF", "PST")
# Ledger entry type for each tax category.
TAX_TYPES = {"product": "Order amount tax", "shipping": "Shipping tax"}


def summarize_taxes(raw_ledger: DataFrame) -> DataFrame:
    """Sum product and shipping tax by code and month, plus a grand total row `all`. Refunds are not deducted."""
    tax_entries = with_parsed_amounts(
        raw_ledger.filter(col("entry_type").isin(*TAX_TYPES.values()))
    )
    conditions = {
        f"{code.lower()}_{category}": (col("entry_type") == entry_type)
        & col("description").endswith(f"({code})")
        for code in TAX_CODES
        for category, entry_type in TAX_TYPES.items()
    }
    conditions |= {
        f"total_{category}": col("entry_type") == entry_type
        for category, entry_type in TAX_TYPES.items()
    }
    aggregations = [
        total(when(condition, col("amount"))).alias(name)
        for name, condition in conditions.items()
    ]
    monthly = tax_entries.groupBy(
        utc_month(parse_ledger_time("creation_date")).alias("period")
    ).agg(*aggregations)
    # A rollup would omit the grand total when the ledger has no tax rows.
    grand_total = monthly.agg(
        lit("all").alias("period"), *(total(name).alias(name) for name in conditions)
    )
    return monthly.unionByName(grand_total)
