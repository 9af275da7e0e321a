"""Parse timestamps and bucket them in UTC.

All functions operate on epoch milliseconds or on strings with an explicit UTC offset, so results are
independent of the session time zone. Unparseable input yields null instead of raising an error.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND_MS = 1_000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS
WEEK_MS = 7 * DAY_MS
MINUTES_PER_DAY = DAY_MS // MINUTE_MS
_FIRST_MONDAY_MS = 4 * DAY_MS

# Components of an ISO 8601 timestamp. Spark's cast is far more permissive, so validate the format first.
_DATE_TIME = r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d"
_FRACTION = r"(?:\.\d{1,9})?"
_ZONE = r"(?:Z|[+-](?:(?:0\d|1[0-7]):[0-5]\d|18:00))"


def _full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")


def _parse_timestamp(text_with_offset: Column) -> Column:
    return F.timestamp_millis(F.unix_millis(text_with_offset.try_cast("timestamp")))


def iso_time(text: Column) -> Column:
    """Parse an ISO 8601 event time, truncated to milliseconds. Fraction and offset are optional (default UTC)."""
    is_offset_format = _full_match(text, _DATE_TIME + _FRACTION + _ZONE)
    is_naive_format = _full_match(text, _DATE_TIME + _FRACTION)
    return _parse_timestamp(
        F.when(is_offset_format, text).when(is_naive_format, F.concat(text, F.lit("Z")))
    )


def cut_time(text: Column) -> Column:
    """Parse a UTC timestamp to whole seconds by dropping its last eight characters, such as `.ffffffZ`."""
    truncated = F.left(text, F.length(text) - 8)
    return F.when(
        _full_match(truncated, _DATE_TIME), F.concat(truncated, F.lit("Z"))
    ).try_cast("timestamp")


def attribute_time(attributes: Column) -> Column:
    """Parse a message's `timestamp` attribute as epoch milliseconds or ISO 8601 with an explicit offset."""
    text = attributes["timestamp"]
    from_millis = F.when(
        _full_match(text, r"-?\d{1,13}"), F.timestamp_millis(text.try_cast("bigint"))
    )
    return from_millis.when(
        _full_match(text, _DATE_TIME + _FRACTION + _ZONE), _parse_timestamp(text)
    )


def period_number(timestamp: Column | str, width_ms: int) -> Column:
    """Return the index of the epoch-aligned period of `width_ms` containing `timestamp` (negative before 1970)."""
    return F.floor(F.unix_millis(timestamp) / width_ms)


def period_start(timestamp: Column | str, width_ms: int) -> Column:
    """Truncate `timestamp` to the start of its epoch-aligned period, such as its UTC minute, hour or day."""
    return F.timestamp_millis(period_number(timestamp, width_ms) * width_ms)


def add_milliseconds(timestamp: Column | str, offset_ms: int) -> Column:
    """Add a fixed number of milliseconds to `timestamp`."""
    return F.timestamp_millis(F.unix_millis(timestamp) + offset_ms)


def week_start(timestamp: Column | str) -> Column:
    """Return Monday 00:00 UTC of the week containing `timestamp`."""
    return add_milliseconds(
        period_start(add_milliseconds(timestamp, -_FIRST_MONDAY_MS), WEEK_MS),
        _FIRST_MONDAY_MS,
    )


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC calendar date of `timestamp`."""
    return F.date_from_unix_date(period_number(timestamp, DAY_MS).cast("int"))


def format_utc(timestamp: Column | str) -> Column:
    """Format `timestamp` in UTC as `yyyy-MM-ddTHH:mm:ss`."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return F.translate(
        F.timestamp_add("SECOND", F.unix_seconds(timestamp), epoch).cast("string"),
        " ",
        "T",
    )
