"""Event-time windows and their per-series aggregates (cells). Windows are epoch-aligned and end-exclusive."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metric_windows.columns import (
    AVG,
    CELL_COLUMNS,
    CLOSES_AT,
    COUNT,
    END,
    EVENT_TIME,
    GROUP,
    METRIC,
    SERIES_KEY,
    START,
    SUM,
    VALUE,
)
from metric_windows.functions.times import DAY_MS, SECOND_MS, floor_time, shift_time
from metric_windows.functions.values import finite_or_null, is_finite
from metric_windows.operators.timeline import (
    BLOCK,
    in_own_block,
    assign_overlapping_blocks,
)

DEFAULT_WIDTH_MS = 5 * SECOND_MS
DEFAULT_DELAY_MS = 30 * SECOND_MS

# Watermarks start at the epoch. Shifting by exactly 2,000 years keeps pre-1970 events from being treated as late.
CLOCK_OFFSET_MS = 5 * 146_097 * DAY_MS


def assign_windows(
    messages: DataFrame,
    width_ms: int | Column = DEFAULT_WIDTH_MS,
    slide_ms: int | None = None,
) -> DataFrame:
    """Assign messages to event-time windows, dropping those with a null group or event time.

    Unlike ``functions.window``, the width can be a column, which allows per-group widths. Windows wider than
    ``slide_ms`` are sliding windows that start every ``slide_ms``, producing one row per message and window.
    """
    if any(
        isinstance(duration, int) and duration <= 0 for duration in (width_ms, slide_ms)
    ):
        raise ValueError("a window's width and slide must be positive")
    valid_messages = messages.filter(F.isnotnull(GROUP) & F.isnotnull(EVENT_TIME))
    if slide_ms is None:
        start = floor_time(EVENT_TIME, width_ms)
        return valid_messages.withColumns(
            {START: start, END: shift_time(start, width_ms)}
        )
    step_ms = F.least(F.lit(slide_ms), F.lit(width_ms))
    expired_start, latest_start = (
        F.unix_millis(floor_time(shift_time(EVENT_TIME, -offset), step_ms))
        for offset in (width_ms, 0)
    )
    exploded = valid_messages.withColumn(
        START, F.explode(F.sequence(expired_start + step_ms, latest_start, step_ms))
    )
    start = F.timestamp_millis(START)
    return exploded.withColumns({START: start, END: shift_time(start, width_ms)})


def with_watermark(windowed: DataFrame, delay_ms: int = DEFAULT_DELAY_MS) -> DataFrame:
    """Add a watermark that closes each window once the maximum event time is ``delay_ms`` past its end.

    Spark emits and evicts state based on the grouping column with the watermark metadata. Copying that metadata
    to ``closes_at`` lets a single aggregation close windows of different widths on time. Both the watermark and
    ``closes_at`` are shifted forward by ``CLOCK_OFFSET_MS``, as are the event times in streaming progress reports.

    Spark pushes downstream filters on message fields below the watermark operator. To exclude rows from the
    output while still letting them advance the watermark, filter on an aggregate.
    """
    shifted_time, closes_at = (
        shift_time(column, CLOCK_OFFSET_MS) for column in (EVENT_TIME, END)
    )
    watermarked = windowed.withColumn("clock", shifted_time).withWatermark(
        "clock", f"{delay_ms} milliseconds"
    )
    return watermarked.select(
        *windowed.columns,
        closes_at.alias(CLOSES_AT, metadata=watermarked.schema["clock"].metadata),
    )


def window_key(df: DataFrame) -> list[str]:
    """Return the columns that identify a window in a batch or streaming DataFrame."""
    return [name for name in (START, END, CLOSES_AT) if name in df.columns]


def filter_measurements(messages: DataFrame) -> DataFrame:
    """Keep messages with a non-null metric and a finite value."""
    return messages.filter(F.isnotnull(METRIC) & is_finite(VALUE))


def drop_resent(windowed: DataFrame, raw_value_col: str = VALUE) -> DataFrame:
    """Deduplicate messages by group, metric, event time and value.

    ``raw_value_col`` names the original value column, since range rules can map different values to the same one.

    Unlike ``dropDuplicates``, a streaming aggregation merges duplicates before the shuffle, so a retry storm
    can't overload a task. A message's deduplication state is evicted when its window closes.
    """
    normalized = {name: finite_or_null(name) + 0.0 for name in (VALUE, raw_value_col)}
    grouped = windowed.withColumns(normalized).groupBy(
        *window_key(windowed), *SERIES_KEY, EVENT_TIME, *normalized
    )
    return grouped.count().drop("count")


def aggregate_cells(windowed: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute the count, sum and mean of finite values per series and window, plus any ``extra_aggs``.

    Messages with a null metric get their own cell, since they still show that the group was active.
    """
    value = finite_or_null(VALUE)
    grouped = windowed.groupBy(*window_key(windowed), *SERIES_KEY)
    # Order the aggregates as the mean uses them, so plan branches with and without the mean reuse one shuffle.
    return with_mean(
        grouped.agg(F.sum(value).alias(SUM), F.count(value).alias(COUNT), *extra_aggs)
    )


def aggregate_metrics(windowed: DataFrame) -> DataFrame:
    """Aggregate cells for non-null metrics. In a stream, messages with a null metric still advance the watermark."""
    if not windowed.isStreaming:
        return aggregate_cells(windowed.filter(F.isnotnull(METRIC)))
    return (
        aggregate_cells(windowed, F.count(METRIC).alias("n_named"))
        .filter("n_named > 0")
        .drop("n_named")
    )


def aggregate_measurements(
    messages: DataFrame, width_ms: int = DEFAULT_WIDTH_MS
) -> DataFrame:
    """Aggregate a batch into cells, using only messages with a non-null metric and a finite value."""
    return aggregate_cells(assign_windows(filter_measurements(messages), width_ms))


def with_mean(cells: DataFrame) -> DataFrame:
    """Derive the mean from count and sum, so it doesn't need to be shuffled or stored in state."""
    return cells.withColumn(AVG, F.try_divide(SUM, COUNT))


def aggregate_sliding_windows(
    cells: DataFrame, width_ms: int, slide_ms: int = DEFAULT_WIDTH_MS
) -> DataFrame:
    """Aggregate cells of width ``slide_ms`` into sliding windows of width ``width_ms``.

    Cells are exploded into their windows after the shuffle, so window overlap doesn't increase shuffle size.
    """
    if width_ms % slide_ms:
        raise ValueError(
            f"the width of {width_ms} ms is no multiple of the slide of {slide_ms} ms"
        )
    blocks = assign_overlapping_blocks(
        cells.select(*CELL_COLUMNS), after_ms=width_ms - slide_ms
    ).repartition(*SERIES_KEY, BLOCK)
    offset = F.col("earlier_ms")
    exploded = blocks.withColumn(
        "earlier_ms", F.explode(F.lit(list(range(0, width_ms, slide_ms))))
    )
    rewindowed = exploded.withColumns(
        {START: shift_time(START, -offset), END: shift_time(START, width_ms - offset)}
    )
    return _merge_cells(rewindowed.filter(in_own_block()), [BLOCK]).select(
        *CELL_COLUMNS
    )


def roll_up(cells: DataFrame, widths_seconds: Sequence[int]) -> DataFrame:
    """Roll up cells into windows of several widths, each a multiple of the input cell width.

    ``n_base_windows`` is the number of input cells in a window and ``peak_avg`` is their maximum mean.
    """

    def downsample(df: DataFrame) -> DataFrame:
        rewindowed = assign_windows(df.withColumn(EVENT_TIME, F.col(START)), width_ms)
        aggregates = F.sum("n_base_windows").alias("n_base_windows"), F.max(
            "peak_avg"
        ).alias("peak_avg")
        return _merge_cells(rewindowed, ["width_seconds"], *aggregates)

    width_ms = F.col("width_seconds").cast("long") * SECOND_MS
    base_cols = {
        "width_seconds": F.lit(math.gcd(*widths_seconds)),
        "n_base_windows": F.lit(1),
        "peak_avg": F.col(AVG),
    }
    preaggregated = downsample(cells.withColumns(base_cols))
    rollups = downsample(
        preaggregated.withColumn(
            "width_seconds", F.explode(F.lit(sorted(set(widths_seconds))))
        )
    )
    return rollups.select("width_seconds", *CELL_COLUMNS, "n_base_windows", "peak_avg")


def _merge_cells(
    cells: DataFrame, extra_keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    totals = F.sum(COUNT).alias(COUNT), F.sum(SUM).alias(SUM)
    return with_mean(
        cells.groupBy(START, END, *SERIES_KEY, *extra_keys).agg(*totals, *extra_aggs)
    )
