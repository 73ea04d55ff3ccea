"""Timestamp and date helpers that use UTC regardless of the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat,
    date_format,
    date_from_unix_date,
    floor,
    format_string,
    lit,
    pmod,
    regexp_replace,
    replace,
    trunc,
    try_to_timestamp,
    unix_micros,
    when,
)

from stallkeeper.functions.columns import ColumnOrName, as_column

_MICROS_PER_SECOND = 1_000_000
_MICROS_PER_DAY = 86_400 * _MICROS_PER_SECOND
_MAX_TIME_SORT_KEY = 2**63 - 1

_ISO_DATE_PATTERN = r"\A\d{4}-\d{2}-\d{2}"
_ISO_TIME_PATTERN = r"[T ]\d{2}:\d{2}:\d{2}(\.\d+)?"
_ISO_ZONE_PATTERN = r"(Z|[+-]\d{2}(:?\d{2})?)"
_LEDGER_TIME_PATTERN = (
    r"\A[A-Z][a-z]{2} \d{1,2}, \d{4}, (0?[1-9]|1[0-2]):\d{2} [ap]\.m\.\z"
)


def to_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def timestamp_literal(dt: datetime) -> Column:
    return lit(to_utc(dt))


def parse_iso(text: ColumnOrName) -> Column:
    """Parse an ISO 8601 date or timestamp, assuming UTC if it has no offset."""
    text = as_column(text)
    with_time = regexp_replace(text, rf"{_ISO_DATE_PATTERN}\z", "$0T00:00")
    with_seconds = regexp_replace(
        with_time, rf"{_ISO_DATE_PATTERN}[T ]\d\d:\d\d(?!:)", "$0:00"
    )
    with_zone = regexp_replace(
        with_seconds, rf"{_ISO_DATE_PATTERN}{_ISO_TIME_PATTERN}\z", "$0Z"
    )
    full_iso_pattern = rf"{_ISO_DATE_PATTERN}{_ISO_TIME_PATTERN}{_ISO_ZONE_PATTERN}\z"
    return (
        when(text.rlike(full_iso_pattern), text)
        .when(with_zone.rlike(full_iso_pattern), with_zone)
        .try_cast("timestamp")
    )


def parse_ledger_time(text: ColumnOrName) -> Column:
    """Read a time as the ledger prints it: `Mar 4, 2025, 8:05 p.m.`."""
    text = as_column(text)
    with_zone = concat(replace(text, lit(".")), lit(" Z"))
    return when(
        text.rlike(_LEDGER_TIME_PATTERN),
        try_to_timestamp(with_zone, lit("MMM d, yyyy, h:mm a X")),
    )


def format_ledger_time(time: ColumnOrName) -> Column:
    """Format a timestamp at minute precision so that it round-trips through `parse_ledger_time`."""
    hour, minute, _, _ = _split_time_of_day(time)
    am_pm = when(hour < 12, "a.m.").otherwise("p.m.")
    time_suffix = format_string(", %d:%02d %s", (hour + 11) % 12 + 1, minute, am_pm)
    return concat(date_format(utc_date(time), "MMM d, yyyy"), time_suffix)


def format_iso(time: ColumnOrName) -> Column:
    """Format a timestamp as ISO 8601, e.g. `2025-03-04T20:05:09.120000+00:00`."""
    time_suffix = format_string("T%02d:%02d:%02d.%06d+00:00", *_split_time_of_day(time))
    return concat(utc_date(time).cast("string"), time_suffix)


def utc_date(time: ColumnOrName) -> Column:
    return date_from_unix_date(
        _floor_divide(unix_micros(time), _MICROS_PER_DAY).cast("int")
    )


def utc_week_start(time: ColumnOrName) -> Column:
    """Return the Monday of the timestamp's week."""
    return trunc(utc_date(time), "week")


def utc_month(time: ColumnOrName) -> Column:
    """Return the month as `yyyy-MM`, or `unknown` for a null timestamp."""
    return coalesce(date_format(utc_date(time), "yyyy-MM"), lit("unknown"))


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed time from `start` to `end`, computed in microseconds and floored to whole seconds."""
    return _floor_divide(unix_micros(end) - unix_micros(start), _MICROS_PER_SECOND)


def nulls_last_sort_key(time: ColumnOrName) -> Column:
    """Return a numeric sort key that orders timestamps chronologically, with nulls last."""
    return coalesce(unix_micros(time), lit(_MAX_TIME_SORT_KEY))


def _split_time_of_day(time: ColumnOrName) -> tuple[Column, Column, Column, Column]:
    micros = pmod(unix_micros(time), lit(_MICROS_PER_DAY))
    seconds = _floor_divide(micros, _MICROS_PER_SECOND)
    return (
        floor(seconds / 3600),
        floor(seconds / 60) % 60,
        seconds % 60,
        micros % _MICROS_PER_SECOND,
    )


def _floor_divide(dividend: Column, divisor: int) -> Column:
    return call_function("div", dividend - pmod(dividend, lit(divisor)), lit(divisor))
