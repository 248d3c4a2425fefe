"""Arithmetic on UTC timestamps stored as TIMESTAMP_NTZ.

``date_trunc``, ``date_format`` and ``timestampdiff`` convert TIMESTAMP_NTZ values through the session
time zone, which shifts them by an hour around DST transitions. These helpers avoid that conversion.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    current_timestamp,
    expr,
    floor,
    least,
    lit,
    replace,
    rpad,
    timestamp_add,
    timestamp_micros,
    trunc,
    unix_micros,
    when,
)

from triagekit.functions.columns import ColumnOrName, as_column

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MICROS_PER_SECOND = 1_000_000

# Midnight on a Monday before any data, so bucket indexes are non-negative and buckets align with days and weeks.
_ORIGIN = datetime(1, 1, 1)
_EPOCH = datetime(1970, 1, 1)

_ISO_LOCAL = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{1,6})?"
_ISO_ZONE = r"(?:Z|[+-]\d\d:\d\d)"


def time_literal(moment: datetime) -> Column:
    """Create a TIMESTAMP_NTZ literal."""
    return expr(f"TIMESTAMP_NTZ '{moment.isoformat()}'")


def add_seconds(timestamp: ColumnOrName, seconds: Column | int) -> Column:
    """Add a whole number of seconds to ``timestamp``."""
    return timestamp_add("SECOND", lit(seconds), timestamp)


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return ``end - start`` in microseconds."""
    return (
        (as_column(end) - as_column(start)).cast("decimal(18,6)") * MICROS_PER_SECOND
    ).cast("long")


def time_bucket_index(timestamp: ColumnOrName, bucket_seconds: int) -> Column:
    """Return the index of the time bucket containing ``timestamp``. Adjacent buckets have consecutive indexes."""
    return floor(
        (as_column(timestamp) - time_literal(_ORIGIN)).cast("long") / bucket_seconds
    )


def time_bucket_start(bucket_index: ColumnOrName, bucket_seconds: int) -> Column:
    """Return the start timestamp for a bucket index from :func:`time_bucket_index`."""
    return add_seconds(time_literal(_ORIGIN), as_column(bucket_index) * bucket_seconds)


def floor_time(timestamp: ColumnOrName, bucket_seconds: int) -> Column:
    """Round ``timestamp`` down to the start of its time bucket."""
    return time_bucket_start(
        time_bucket_index(timestamp, bucket_seconds), bucket_seconds
    )


def to_calendar_date(timestamp: ColumnOrName) -> Column:
    """Cast ``timestamp`` to a date."""
    return as_column(timestamp).cast("date")


def format_date(timestamp: ColumnOrName, separator: str = "") -> Column:
    """Format the date as zero-padded year, month and day, joined by ``separator``."""
    return replace(to_calendar_date(timestamp).cast("string"), lit("-"), lit(separator))


def week_start(timestamp: ColumnOrName) -> Column:
    """Return the Monday of the week containing ``timestamp``."""
    return trunc(to_calendar_date(timestamp), "week")


def to_instant(timestamp: ColumnOrName) -> Column:
    """Convert a UTC TIMESTAMP_NTZ to TIMESTAMP_LTZ, which watermarks require."""
    return timestamp_micros(micros_between(time_literal(_EPOCH), timestamp))


def from_instant(instant: ColumnOrName) -> Column:
    """Convert a TIMESTAMP_LTZ to a UTC TIMESTAMP_NTZ."""
    return timestamp_add("MICROSECOND", unix_micros(instant), time_literal(_EPOCH))


def utc_now() -> Column:
    """Return the query's current timestamp as a UTC TIMESTAMP_NTZ."""
    return from_instant(current_timestamp())


def format_iso_timestamp(timestamp: ColumnOrName) -> Column:
    """Format as ``YYYY-MM-DDTHH:MM:SS.ffffff``, omitting the fractional seconds when they are zero."""
    text = replace(as_column(timestamp).cast("string"), lit(" "), lit("T"))
    return when(
        text.contains("."), rpad(text, len("YYYY-MM-DDTHH:MM:SS.ffffff"), "0")
    ).otherwise(text)


def parse_iso(text: ColumnOrName) -> Column:
    """Parse an ISO 8601 datetime to UTC, assuming UTC if it has no offset. Return null for other input."""
    text = as_column(text)
    text_with_offset = when(
        text.rlike(_ISO_LOCAL + r"\z"), concat(text, lit("Z"))
    ).when(text.rlike(_ISO_LOCAL + _ISO_ZONE + r"\z"), text)
    return from_instant(text_with_offset.try_cast("timestamp_ltz"))


def add_business_days(timestamp: ColumnOrName, days: Column | int) -> Column:
    """Add business days (Monday to Friday), preserving the time of day. Weekend starts roll forward to Monday."""
    weekday = F.weekday(to_calendar_date(timestamp))
    days_since_monday = least(weekday, lit(5)) + days
    return timestamp_add(
        "DAY", days_since_monday + 2 * floor(days_since_monday / 5) - weekday, timestamp
    )
