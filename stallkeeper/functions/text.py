"""String cleaning and concatenation helpers."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat,
    concat_ws,
    length,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    unbase64,
    when,
)

from stallkeeper.functions.columns import ColumnOrName, as_column

_WHITESPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))
_BASE64_PATTERN = r"\A[A-Za-z0-9+/]++={0,2}\z"


def is_non_empty(text: ColumnOrName) -> Column:
    """Return true if `text` is neither null nor empty. The result is never null."""
    return as_column(text).isNotNull() & (as_column(text) != "")


def null_to_empty(text: ColumnOrName) -> Column:
    return coalesce(as_column(text).cast("string"), lit(""))


def empty_to_null(text: ColumnOrName) -> Column:
    return nullif(text, lit(""))


def strip(text: ColumnOrName) -> Column:
    """Remove leading and trailing Unicode whitespace. By default, `trim` leaves tabs and non-breaking spaces."""
    return btrim(text, lit(_WHITESPACE))


def words(text: ColumnOrName) -> Column:
    """Lowercase the full text and tokenize it into sequences of Unicode letters."""
    return regexp_extract_all(lower(text), lit(r"\p{L}+"), 0)


def full_name(first_name: ColumnOrName, last_name: ColumnOrName) -> Column:
    """Concatenate the first and last name with a space, skipping nulls."""
    return concat_ws(" ", first_name, last_name)


def format_quantity_label(quantity: ColumnOrName, sku: ColumnOrName) -> Column:
    """Format a quantity and SKU for a shipping label, e.g. `2x SKU-1`."""
    return concat(null_to_empty(quantity), lit("x "), null_to_empty(sku))


def fill(template: str, *values: ColumnOrName) -> Column:
    """Substitute `values` into the `{}` placeholders of `template`. Return null if any value is null."""
    prefix, *literals = template.split("{}")
    fragments = [lit(prefix)]
    for value, literal in zip(values, literals, strict=True):
        fragments += [as_column(value).cast("string"), lit(literal)]
    return concat(*fragments)


def decode_base64(text: ColumnOrName) -> Column:
    """Decode non-empty, padded, standard-alphabet base64 to bytes. Any other input yields null."""
    text = as_column(text)
    return when(text.rlike(_BASE64_PATTERN) & (length(text) % 4 == 0), unbase64(text))
