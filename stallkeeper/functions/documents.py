"""Strict JSON parsing and compact JSON serialization."""

import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    col,
    concat,
    from_json,
    get,
    lit,
    regexp_replace,
    replace,
    struct,
    to_json,
    try_parse_json,
    try_variant_get,
    when,
)

from stallkeeper.functions.columns import (
    ColumnOrName,
    as_column,
    with_column_evaluated_once,
    is_true,
)

# Schema of the fields to parse: a dict for an object, a single-element list for an array, and `str`
# for a leaf. Leaves are read as strings; an object or array found at a leaf is read as its JSON text.
JsonShape = dict | list | type[str]

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "faulty",
}

# The marker is random so that input documents cannot forge the envelope or a marked number.
_NUMBER_MARKER = f"m{secrets.token_hex(8)}"
# Group 2 is the next numeric value outside a string that has a fraction or exponent; group 1 is the text before it.
_NEXT_FRACTION_PATTERN = (
    r'\G((?:(?>[^"0-9-]+)|"(?:(?>[^"\\]+)|\\.)*+"|-?[0-9]++(?![.eE]))*+)'
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+)(?=\s*+[,\]}])"
)
_EXCEEDS_DOUBLE_PRECISION_PATTERN = r"\.(?<=[0-9]{12}\.)"


def with_parsed_json(
    df: DataFrame, text: ColumnOrName, schema: JsonShape, name: str = "document"
) -> DataFrame:
    """Parse `text` with `schema` into column `name`, and add `is_json`, true if it is one complete JSON value.

    Invalid JSON yields a null document, whereas a schema mismatch nulls only the affected field.
    `from_json` is fast but conflates the two cases and rounds long decimals, e.g. to 1.2345678901234568E15.
    The few records it flags as corrupt or rounds are reparsed as variants. Both parsers ignore
    trailing content after the first value, so the text is wrapped as the first element of an array
    whose second element must parse as our sentinel.
    """
    elements = col(name)[_NUMBER_MARKER]
    sentinel_json, parsed_marker = _marked(schema, get(elements, 1))
    wrapped_json = concat(
        lit(f'{{"{_NUMBER_MARKER}":['), text, lit(f",{sentinel_json}]}}")
    )
    envelope_schema = {_NUMBER_MARKER: [schema]}
    parsed = col(name)
    is_rounded = parsed.cast("string").contains("E1") & as_column(text).rlike(
        _EXCEEDS_DOUBLE_PRECISION_PATTERN
    )
    is_fast_parse_valid = parsed["faulty"].isNull() & ~is_rounded
    fast_parse = from_json(
        wrapped_json,
        _shape_to_ddl(envelope_schema | {"faulty": str}),
        _STRICT_JSON_OPTIONS,
    )
    variant_parse = try_variant_get(
        try_parse_json(wrapped_json), "$", _shape_to_ddl(envelope_schema)
    )
    df = with_column_evaluated_once(df, name, fast_parse)
    df = with_column_evaluated_once(
        df,
        name,
        when(is_fast_parse_valid, parsed.dropFields("faulty")).otherwise(variant_parse),
    )
    is_json = is_true((parsed_marker == _NUMBER_MARKER) & (array_size(elements) == 2))
    return df.withColumns({name: when(is_json, get(elements, 0)), "is_json": is_json})


def protect_numbers(text: ColumnOrName) -> Column:
    """Encode decimals as marked strings so nested JSON text is not round-tripped through doubles (10.50 to 10.5)."""
    return regexp_replace(
        text, _NEXT_FRACTION_PATTERN, f'$1"{_NUMBER_MARKER}$2{_NUMBER_MARKER}"'
    )


def restore_numbers(text: ColumnOrName) -> Column:
    """Undo `protect_numbers` in a fragment of the document."""
    return replace(
        replace(replace(text, lit(f'"{_NUMBER_MARKER}')), lit(f'{_NUMBER_MARKER}"')),
        lit(_NUMBER_MARKER),
    )


def texts(*names: str) -> dict:
    """Return the `JsonShape` of an object with the given string fields."""
    return dict.fromkeys(names, str)


def record(**fields: object) -> Column:
    """Build a struct with the given field names. Non-column values become literals."""
    return struct(*(lit(value).alias(name) for name, value in fields.items()))


def json_text(value: Column) -> Column:
    """Serialize to compact JSON, keeping null fields."""
    return to_json(value, {"ignoreNullFields": "false", "timeZone": "UTC"})


def _marked(schema: JsonShape, parsed: Column) -> tuple[str, Column]:
    """Return sentinel JSON matching `schema` whose only leaf is the marker, and that leaf's column in `parsed`."""
    if isinstance(schema, dict):
        name, field_schema = next(iter(schema.items()))
        text, leaf = _marked(field_schema, parsed[name])
        return f'{{"{name}":{text}}}', leaf
    if isinstance(schema, list):
        text, leaf = _marked(schema[0], get(parsed, 0))
        return f"[{text}]", leaf
    return f'"{_NUMBER_MARKER}"', parsed


def _shape_to_ddl(schema: JsonShape) -> str:
    if isinstance(schema, dict):
        return (
            "struct<"
            + ", ".join(
                f"`{name}`: {_shape_to_ddl(field_schema)}"
                for name, field_schema in schema.items()
            )
            + ">"
        )
    return (
        f"array<{_shape_to_ddl(schema[0])}>" if isinstance(schema, list) else "string"
    )
