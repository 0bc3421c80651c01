"""Inactivity alerts. A group that stops sending produces no vectors, so it would otherwise go unnoticed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metric_windows.columns import EVENT_TIME, GROUP
from metric_windows.functions.times import DAY_MS, MINUTE_MS, shift_time, to_micros
from metric_windows.operators.windows import CLOCK_OFFSET_MS, DEFAULT_DELAY_MS

# The time span from 1970 that still fits in a timestamp when scaled by 1000.
_SCALED_CLOCK_RANGE_MS = 280 * 365 * DAY_MS


def detect_inactivity(
    messages: DataFrame, silence_ms: int = MINUTE_MS, delay_ms: int = DEFAULT_DELAY_MS
) -> DataFrame:
    """Return one row per group and session, where a session ends after more than ``silence_ms`` without messages.

    A stream emits the row once the maximum event time across all groups is ``delay_ms`` past ``alert_at``.
    """
    valid_df = messages.filter(F.isnotnull(EVENT_TIME))
    watermarked_df = valid_df.withColumn(
        "due", F.timestamp_micros(_stream_clock_micros(-delay_ms))
    ).withWatermark("due", "0 seconds")
    scaled_time = F.timestamp_micros(_stream_clock_micros(0)).alias(
        "clock", metadata=watermarked_df.schema["due"].metadata
    )
    gap = F.make_interval(
        secs=(_stream_clock_micros(silence_ms) - _stream_clock_micros(0)).cast(
            "decimal(18)"
        )
        / 1_000_000
    )
    sessions = watermarked_df.select(GROUP, EVENT_TIME, scaled_time).groupBy(
        GROUP, F.session_window("clock", gap)
    )
    return sessions.agg(
        F.min(EVENT_TIME).alias("active_since"),
        F.max(EVENT_TIME).alias("last_seen"),
        shift_time(F.max(EVENT_TIME), silence_ms).alias("alert_at"),
        F.count("*").alias("n_readings"),
    ).drop("session_window")


def _stream_clock_micros(offset_ms: int) -> Column:
    """Convert the event time plus ``offset_ms`` to microseconds on the stream's scaled clock.

    Spark truncates watermarks to milliseconds, which would delay an alert due within the same millisecond. To keep
    full precision, this clock scales each microsecond to a millisecond for times from 1970 to 2249.
    """
    micros = F.unix_micros(EVENT_TIME) + to_micros(offset_ms)
    clamped_micros = F.greatest(
        F.lit(0), F.least(micros, to_micros(_SCALED_CLOCK_RANGE_MS))
    )
    return micros + to_micros(CLOCK_OFFSET_MS) + 999 * clamped_micros
