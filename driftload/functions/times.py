"""Date and time helpers. Timestamps are ``timestamp_ntz`` in UTC, in any session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import length, lit, substring, timestamp_add, when

# The components of an ISO 8601 timestamp.
_DATE_PATTERN = r"(?!0000)\d{4}-\d{2}-\d{2}"
_TIME_PATTERN = r"T([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?"
_OFFSET_PATTERN = r"(Z|[+-]([01]\d|2[0-3]):[0-5]\d)"
_LENIENT_OFFSET_PATTERN = r"(Z|[+-]([01]\d|2[0-3]):?[0-5]\d)"

_EPOCH = datetime(1970, 1, 1)


def current_second() -> datetime:
    """Return the current UTC time, truncated to the second."""
    return datetime.now(UTC).replace(microsecond=0)


def timestamp_literal(timestamp: datetime) -> Column:
    """Build a timestamp literal. A naive datetime is assumed to be in UTC."""
    if timestamp.tzinfo is not None:
        timestamp = timestamp.astimezone(UTC).replace(tzinfo=None)
    return lit(timestamp.isoformat(sep=" ")).cast("timestamp_ntz")


def micros_between(start: Column, end: Column) -> Column:
    """Return ``end`` minus ``start`` in microseconds."""
    return ((end - start).cast("decimal(24,6)") * 1_000_000).cast("bigint")


def epoch_micros(timestamp: Column) -> Column:
    """Return the microseconds since the Unix epoch."""
    return micros_between(timestamp_literal(_EPOCH), timestamp)


def parse_local_timestamp(text: Column) -> Column:
    """Parse ISO 8601 as local time, ignoring fractional seconds and offset; null if invalid."""
    is_valid_format = text.rlike(
        rf"\A{_DATE_PATTERN}{_TIME_PATTERN}{_LENIENT_OFFSET_PATTERN}\z"
    )
    return when(is_valid_format, substring(text, 1, 19).try_cast("timestamp_ntz"))


def utc_time(text: Column) -> Column:
    """Parse an ISO 8601 date or offset timestamp to UTC at second precision; null if invalid."""
    is_valid_format = text.rlike(
        rf"\A{_DATE_PATTERN}({_TIME_PATTERN}{_OFFSET_PATTERN})?\z"
    )
    has_offset = (length(text) > 10) & ~text.endswith("Z")
    offset_minutes = substring(text, -5, 2).cast("int") * 60 + substring(
        text, -2, 2
    ).cast("int")
    utc_shift = when(~has_offset, 0).when(
        substring(text, -6, 1) == "+", -offset_minutes
    )
    local_time = substring(text, 1, 19).try_cast("timestamp_ntz")
    return when(
        is_valid_format,
        timestamp_add("MINUTE", utc_shift.otherwise(offset_minutes), local_time),
    )
