"""Timestamp column expressions. All are epoch-based and independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND_MS = 1_000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

# The message time format yyyy-MM-dd'T'HH:mm:ssX: whole seconds, then Z or an offset like +01 or -0330.
EVENT_TIME_PATTERN = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:Z|[+-]\d\d(?:\d\d)?)\z"


def parse_event_time(text: Column) -> Column:
    """Parse an event time string to a timestamp, returning null for other formats or invalid dates.

    A regex check followed by a cast is faster than parsing with a datetime pattern, and doesn't depend on the
    session's time parser policy.
    """
    return F.when(text.rlike(EVENT_TIME_PATTERN), text.try_cast("timestamp"))


def to_micros(milliseconds: int | Column) -> Column:
    """Convert milliseconds to microseconds, the unit of ``unix_micros``."""
    return F.lit(milliseconds).cast("long") * 1_000


def shift_time(timestamp: Column | str, offset_ms: int | Column) -> Column:
    """The instant ``by_ms`` milliseconds later."""
    return F.timestamp_micros(F.unix_micros(timestamp) + to_micros(offset_ms))


def floor_time(timestamp: Column | str, width_ms: int | Column) -> Column:
    """Round a timestamp down to a multiple of ``width_ms``. The width may vary per row."""
    micros = F.unix_micros(timestamp)
    return F.timestamp_micros(micros - F.pmod(micros, to_micros(width_ms)))


def ceil_time(timestamp: Column | str, width_ms: int) -> Column:
    """Round a timestamp up to a multiple of ``width_ms``."""
    micros = F.unix_micros(timestamp)
    return F.timestamp_micros(micros + F.pmod(-micros, to_micros(width_ms)))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the signed difference ``end - start`` in microseconds."""
    return F.unix_micros(end) - F.unix_micros(start)
