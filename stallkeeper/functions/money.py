"""Helpers for monetary amounts, which are always exact decimals with two places, never floats."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, coalesce, concat, lit, replace, trim, when

from stallkeeper.functions.columns import ColumnOrName, as_column, coalesce_zero

MONEY_TYPE = "decimal(18,2)"

_PLAIN_DECIMAL_PATTERN = r"\A[+-]?[0-9]{1,12}(\.[0-9]+)?\z"


def as_money(number: ColumnOrName) -> Column:
    """Cast the text of a JSON number to `MONEY_TYPE`."""
    return as_column(number).try_cast(MONEY_TYPE)


def parse_decimal(text: ColumnOrName) -> Column:
    """Parse a plain signed decimal, rounding half away from zero to cents."""
    text = as_column(text)
    return when(text.rlike(_PLAIN_DECIMAL_PATTERN), text.try_cast(MONEY_TYPE))


def parse_amount(text: ColumnOrName) -> Column:
    """Parse a formatted amount such as `-$1,204.60`."""
    return parse_decimal(trim(replace(replace(text, lit("$")), lit(","))))


def format_amount(amount: ColumnOrName) -> Column:
    """Format an amount as a currency string that round-trips through `parse_amount`."""
    amount = as_column(amount)
    return concat(when(amount < 0, "-$").otherwise("$"), F.abs(amount).cast("string"))


def total(amount: ColumnOrName) -> Column:
    """Sum amounts across rows, returning 0 for empty or all-null input."""
    return coalesce_zero(F.sum(amount)).cast(MONEY_TYPE)


def sum_amounts(amounts: ColumnOrName) -> Column:
    """Sum the amounts in an array. Null elements and null arrays count as 0."""
    zero = lit(0).cast(MONEY_TYPE)
    return coalesce(
        aggregate(
            amounts, zero, lambda acc, x: (acc + coalesce_zero(x)).cast(MONEY_TYPE)
        ),
        zero,
    )
