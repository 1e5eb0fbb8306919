"""Epoch-based UTC time arithmetic, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_from_unix_date,
    floor,
    lit,
    pmod,
    regexp_replace,
    replace,
    timestamp_add,
    timestamp_micros,
    timestamp_millis,
    unix_micros,
    unix_seconds,
    when,
)

from tickbars.functions import as_column

SECOND, MINUTE, HOUR, DAY = 1, 60, 3_600, 86_400

# The first and last millisecond of the years 1 to 9999.
_EARLIEST_MS = -62_135_596_800_000
_LATEST_MS = 253_402_300_799_999

_ISO_TIMESTAMP_PATTERN = (
    r"^\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)\z"
)
_MISSING_SECONDS_PATTERN = r"^(.{16})(?!:)"


def is_epoch_ms(millis: Column | str) -> Column:
    """Check whether epoch milliseconds fall within the years 1 to 9999."""
    return as_column(millis).between(_EARLIEST_MS, _LATEST_MS)


def from_epoch_ms(millis: Column | str) -> Column:
    """Convert epoch milliseconds to a timestamp, returning null if out of range."""
    return when(is_epoch_ms(millis), timestamp_millis(millis))


def floor_epoch_ms(millis: Column | str, seconds: int) -> Column:
    """Floor epoch milliseconds like ``floor_time``. The input must satisfy ``is_epoch_ms``."""
    return timestamp_millis(as_column(millis) - pmod(millis, lit(seconds * 1000)))


def floor_time(timestamp: Column | str, seconds: Column | int) -> Column:
    """Floor a timestamp to the start of its epoch-aligned window of length ``seconds``."""
    micros = unix_micros(timestamp)
    return timestamp_micros(
        micros - pmod(micros, lit(seconds).cast("long") * 1_000_000)
    )


def add_seconds(timestamp: Column | str, seconds: Column | int) -> Column:
    """Add the given number of seconds to a timestamp."""
    return timestamp_micros(
        unix_micros(timestamp) + lit(seconds).cast("long") * 1_000_000
    )


def epoch_period_index(timestamp: Column | str, seconds: int) -> Column:
    """Return the number of whole periods of length ``seconds`` from the epoch to the timestamp."""
    return floor(unix_seconds(timestamp) / seconds)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(epoch_period_index(timestamp, DAY).cast("int"))


def format_iso(timestamp: Column | str) -> Column:
    """Format a timestamp as a sortable, second-precision string like ``2025-01-31T09:05:00Z``."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    utc_text = timestamp_add("SECOND", unix_seconds(timestamp), epoch).cast("string")
    return concat(replace(utc_text, lit(" "), lit("T")), lit("Z"))


def parse_iso(text: Column | str) -> Column:
    """Parse an ISO-8601 timestamp with ``Z`` or an offset, returning null for anything else.

    A plain cast would also accept date-only strings and treat times without a zone as local time.
    """
    text = as_column(text)
    candidates = text, regexp_replace(text, _MISSING_SECONDS_PATTERN, "$1:00")
    timestamp = coalesce(
        *[candidate.try_cast("timestamp_ltz") for candidate in candidates]
    )
    return when(text.rlike(_ISO_TIMESTAMP_PATTERN), timestamp)
