"""Represent schemaless JSON objects as maps from each key to the raw JSON text of its value.

This lets a job update known members and round-trip the rest, preserving their types, numeric
precision and key order.
"""

import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_position,
    coalesce,
    concat,
    concat_ws,
    element_at,
    from_json,
    lit,
    map_entries,
    map_filter,
    map_from_entries,
    regexp_extract,
    regexp_replace,
    replace,
    reverse,
    size,
    struct,
    to_json,
    transform,
    when,
)

from stallkeeper.functions.columns import ColumnOrName, as_column, bind_once
from stallkeeper.functions.documents import protect_numbers, restore_numbers

JSON_MEMBERS_TYPE = "map<string, string>"

# Spark parses the string "7" and the number 7 to the same text. This marker distinguishes them and is random so input cannot forge it.
_STRING_MARKER = f"s{secrets.token_hex(8)}"
_JSON_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+)"'


def parse_json_object(text: ColumnOrName) -> Column:
    """Parse valid JSON into a map of members, or null if it is not an object. Duplicate keys keep the last value."""

    def unmark_entry(entry: Column) -> Column:
        return struct(
            replace(entry["key"], lit(_STRING_MARKER)), _strip_markers(entry["value"])
        )

    return map_from_entries(
        transform(
            deduplicate_keep_last(
                map_entries(_parse_with_markers(text, "{", JSON_MEMBERS_TYPE)), "key"
            ),
            unmark_entry,
        )
    )


def parse_json_array(text: ColumnOrName) -> Column:
    """Parse valid JSON into an array of each element's JSON text, or null if it is not an array."""
    return transform(_parse_with_markers(text, "[", "array<string>"), _strip_markers)


def deduplicate_keep_last(entries: Column, key_field: str) -> Column:
    """Deduplicate an array of structs, keeping the last entry for each non-null `key_field` and preserving order."""

    def keep_first_per_key(reversed_entries: Column) -> Column:
        keys = reversed_entries[key_field]
        positions = transform(
            array_compact(array_distinct(keys)), lambda key: array_position(keys, key)
        )
        return transform(
            positions,
            lambda position: element_at(reversed_entries, position.cast("int")),
        )

    return reverse(bind_once(reverse(entries), keep_first_per_key))


def to_json_value(value: ColumnOrName) -> Column:
    """Serialize a value of any type to JSON, omitting null struct fields. Null stays null."""
    text = regexp_extract(to_json(array(value)), r"(?s)\A\[(.*)\]\z", 1)
    return when(as_column(value).isNotNull(), text)


def coalesce_json_null(text: Column) -> Column:
    """Replace SQL null with the JSON literal `null`, so the member is serialized even without a value."""
    return coalesce(text, lit("null"))


def build_json_object(
    extras: ColumnOrName | None = None, /, **known_members: Column
) -> Column:
    """Build a JSON object from the non-null `known_members`, then `extras`. On key conflicts, `extras` takes precedence."""
    return concat(lit("{"), serialize_members(extras, **known_members), lit("}"))


def serialize_members(
    extras: ColumnOrName | None = None, /, **known_members: Column
) -> Column:
    """Serialize members like `build_json_object`, without the enclosing braces."""
    extras = lit(None).cast(JSON_MEMBERS_TYPE) if extras is None else as_column(extras)
    serialized_known = (
        concat(lit(f'"{key}":'), coalesce(extras[key], text))
        for key, text in known_members.items()
    )
    unknown_entries = F.filter(
        map_entries(extras), lambda entry: ~entry["key"].isin(*known_members)
    )
    serialized_unknown = transform(
        unknown_entries,
        lambda entry: concat(to_json_value(entry["key"]), lit(":"), entry["value"]),
    )
    return concat_ws(",", *serialized_known, serialized_unknown)


def extract_extra_members(
    members: Column, /, *excluded_keys: str, **read: Column
) -> Column:
    """Return the `members` that would be lost by writing back only the `read` JSON values, or null if there are none.

    These are unknown members, plus known members whose original JSON differs from their serialized form,
    such as a number in place of a string. Known members that are null or failed to parse are excluded.
    """

    def is_extra(key: Column, value: Column) -> Column:
        mismatch_checks = (
            when(key == name, coalesce(value != serialized, lit(False)))
            for name, serialized in read.items()
        )
        return coalesce(*mismatch_checks, ~key.isin(*excluded_keys))

    return _null_if_empty(map_filter(members, is_extra))


def drop_members(members: Column, **drop_conditions: Column) -> Column:
    """Drop the `members` whose condition is true. Return null if none remain."""
    keys_to_drop = array_compact(
        array(*(when(condition, key) for key, condition in drop_conditions.items()))
    )
    return _null_if_empty(
        map_filter(members, lambda key, _: ~array_contains(keys_to_drop, key))
    )


def _parse_with_markers(
    text: ColumnOrName, opening_bracket: str, schema: str
) -> Column:
    marked_json = protect_numbers(
        regexp_replace(text, _JSON_STRING_PATTERN, f'"{_STRING_MARKER}$1"')
    )
    return when(
        as_column(text).rlike(rf"\A\s*+\{opening_bracket}"),
        from_json(marked_json, schema),
    )


def _strip_markers(value: Column) -> Column:
    serialized = coalesce(
        when(value.startswith(_STRING_MARKER), to_json_value(value)), value, lit("null")
    )
    return replace(restore_numbers(serialized), lit(_STRING_MARKER))


def _null_if_empty(members: Column) -> Column:
    return bind_once(members, lambda member_map: when(size(member_map) > 0, member_map))
