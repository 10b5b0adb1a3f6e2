"""Strict date and timestamp parsing, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    date_from_unix_date,
    floor,
    format_string,
    lit,
    nullif,
    regexp_extract,
    unix_seconds,
    when,
)

_DATE_PATTERN = r"(?!0000)\d{4}-\d{2}-\d{2}"
_UTC_TIMESTAMP_PATTERN = rf"\A{_DATE_PATTERN}T\d{{2}}:\d{{2}}:\d{{2}}(?:\.\d+)?Z\z"
_ISO_TIMESTAMP_PATTERN = (
    r"\A(?!0000)(\d{4})-?(\d{2})-?(\d{2})"
    r"T(\d{2})(?::?(\d{2})(?::?(\d{2})(?:[.,](\d+))?)?)?"
    r"(Z|[+-]\d{2}(?::?\d{2})?)?\z"
)
# Default for each capture group of _ISO_TIMESTAMP_PATTERN when it is omitted.
_TIMESTAMP_PART_DEFAULTS = "", "", "", "", "00", "00", "0", "Z"
_SECONDS_PER_DAY = 86_400


def parse_strict_date(text: Column) -> Column:
    """Parse a date in exact yyyy-MM-dd format, returning null if it is invalid."""
    return when(text.rlike(rf"\A{_DATE_PATTERN}\z"), text.try_cast("date"))


def iso_time(text: Column) -> Column:
    """Parse an ISO 8601 calendar date and time as a timestamp, returning null if it is invalid.

    Separators, seconds and minutes are optional, and a decimal comma is allowed. The time zone defaults to UTC.
    """
    parts = (
        coalesce(
            nullif(regexp_extract(text, _ISO_TIMESTAMP_PATTERN, group), lit("")),
            lit(default),
        )
        for group, default in enumerate(_TIMESTAMP_PART_DEFAULTS, start=1)
    )
    normalized = format_string("%s-%s-%sT%s:%s:%s.%s%s", *parts)
    return (
        when(text.rlike(_UTC_TIMESTAMP_PATTERN), text)
        .when(text.rlike(_ISO_TIMESTAMP_PATTERN), normalized)
        .try_cast("timestamp")
    )


def utc_day(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )
