"""Traffic timing and volume statistics for tuning window width, watermark delay and cluster size."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metric_windows.columns import (
    CONFIGURED_INTERVAL_MS,
    END,
    EVENT_TIME,
    GROUP,
    INTERVAL_MS,
    LIST_LENGTH,
    METRIC,
    METRICS,
    RECEIVED_AT,
    SERIES_KEY,
    START,
)
from metric_windows.files.scratch import reliable_checkpoint
from metric_windows.functions.times import (
    MINUTE_MS,
    SECOND_MS,
    floor_time,
    micros_between,
    to_micros,
)
from metric_windows.functions.values import approx_frequent_items
from metric_windows.operators.joins import Lookup
from metric_windows.operators.registry import Registry
from metric_windows.operators.timeline import as_of_join, hash_partitioned_window
from metric_windows.operators.windows import (
    DEFAULT_DELAY_MS,
    DEFAULT_WIDTH_MS,
    assign_windows,
    filter_measurements,
)

_MICROS_PER_SECOND = 1_000_000


def compute_watermark_losses(
    readings: DataFrame,
    registry: Registry,
    delays_seconds: Sequence[int],
    width_ms: int = DEFAULT_WIDTH_MS,
) -> DataFrame:
    """Count the readings from registered groups that each watermark delay would drop, using actual arrival order.

    A reading is dropped if a strictly earlier arrival already closed its window. To avoid a global sort by
    arrival time, this computes each window's close time per delay and compares the readings against it.
    """
    delays = sorted(set(delays_seconds))
    windowed = assign_windows(readings, width_ms)
    close_times = Lookup.measured(
        reliable_checkpoint(
            _compute_window_close_times(windowed, registry, delays, width_ms)
        ),
        END,
    )
    arrival = F.unix_micros(RECEIVED_AT)
    window_counts = (
        close_times.join(windowed)
        .groupBy(END, GROUP)
        .agg(
            F.count("*").alias("n"),
            *(
                F.count_if(arrival > F.col(f"closed_{d}")).alias(f"lost_{d}")
                for d in delays
            ),
        )
    )
    delay_stats = [
        F.struct(
            F.lit(delay).alias("delay_seconds"),
            F.coalesce(F.sum("n"), F.lit(0)).alias("n_readings"),
            F.coalesce(F.sum(f"lost_{delay}"), F.lit(0)).alias("n_lost"),
            F.count_if(F.col(f"lost_{delay}") > 0).alias("n_windows_hit"),
        )
        for delay in delays
    ]
    report = (
        registry.keep_registered(window_counts)
        .agg(F.array(*delay_stats).alias("lines"))
        .select(F.inline("lines"))
    )
    return report.withColumn("lost_share", F.try_divide("n_lost", "n_readings"))


def _compute_window_close_times(
    windowed: DataFrame, registry: Registry, delays: Sequence[int], width_ms: int
) -> DataFrame:
    """For each window end and delay, find the earliest arrival with an event time at or after ``end + delay``."""
    bucket_ms = math.gcd(width_ms, *(delay * SECOND_MS for delay in delays))
    by_group = windowed.groupBy(
        END, floor_time(EVENT_TIME, bucket_ms).alias("tick"), GROUP
    )
    buckets = registry.keep_registered(
        by_group.agg(F.min(F.unix_micros(RECEIVED_AT)).alias("arrival"))
    )
    first_arrivals = reliable_checkpoint(
        buckets.groupBy(END, "tick").agg(F.min("arrival").alias("arrival"))
    )
    deadlines = first_arrivals.select(
        END, F.explode(F.lit(list(delays))).alias("delay")
    )
    deadline = F.unix_micros(END) + F.col("delay").cast("long") * _MICROS_PER_SECOND
    # Negate all timestamps so the as-of join's backward-looking max gives a forward-looking min.
    joined = as_of_join(
        deadlines,
        -deadline,
        first_arrivals,
        -F.unix_micros("tick"),
        -F.col("arrival"),
        "negated",
    )
    return joined.groupBy(END).agg(
        *(
            F.max(F.when(F.col("delay") == delay, -F.col("negated"))).alias(
                f"closed_{delay}"
            )
            for delay in delays
        )
    )


def compute_cadence(readings: DataFrame, registry: Registry) -> DataFrame:
    """Compute the exact median and maximum gap between distinct event times for each listed series.

    ``too_slow`` flags a median above the group's window width, in which case most windows get a placeholder.
    """
    return registry.keep_listed(_summarize_gaps(readings)).select(
        *SERIES_KEY,
        "n_times",
        (F.col("median") / _MICROS_PER_SECOND).alias("median_gap_seconds"),
        (F.col("max") / _MICROS_PER_SECOND).alias("max_gap_seconds"),
        (F.col("median") > to_micros(F.col(INTERVAL_MS))).alias("too_slow"),
    )


def draft_entries(
    readings: DataFrame,
    min_timestamps: int = 10,
    step_ms: int = DEFAULT_WIDTH_MS,
    max_width_ms: int = MINUTE_MS,
) -> DataFrame:
    """Draft a registry entry per group from metrics with values at ``min_timestamps`` or more distinct event times.

    The window width is their largest median gap, rounded up to a multiple of ``step_ms``, capped at ``max_width_ms``.
    """
    eligible_series = _summarize_gaps(readings.filter(F.isnotnull(GROUP))).filter(
        F.col("n_times") >= min_timestamps
    )
    width_ms = F.least(
        F.ceil(F.max("median") / to_micros(step_ms)) * step_ms, F.lit(max_width_ms)
    )
    return eligible_series.groupBy(GROUP).agg(
        F.sort_array(F.collect_list(METRIC)).alias(METRICS),
        width_ms.cast("int").alias(CONFIGURED_INTERVAL_MS),
    )


def _summarize_gaps(readings: DataFrame) -> DataFrame:
    """Compute ``n_times`` and the ``median`` and ``max`` event-time gap in microseconds for each series with values."""
    timestamps = (
        filter_measurements(readings)
        .filter(F.isnotnull(EVENT_TIME))
        .select(*SERIES_KEY, EVENT_TIME)
    )
    # Distinct gaps sum to at most the series' time span, so the histogram stays small even for a hot series.
    histogram = (
        _compute_gaps(timestamps)
        .groupBy(*SERIES_KEY, "gap")
        .agg(F.count("*").alias("n"))
    )
    gap = F.col("gap")
    gap_window = Window.partitionBy(*SERIES_KEY).orderBy("gap")
    n_gaps = F.sum(F.when(gap.isNotNull(), F.col("n")))
    cumulative = histogram.withColumns(
        {
            "up_to_here": n_gaps.over(
                gap_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
            "in_all": n_gaps.over(
                gap_window.rowsBetween(
                    Window.unboundedPreceding, Window.unboundedFollowing
                )
            ),
        }
    )
    midpoint_offset = 2 * F.col("up_to_here") - F.col("in_all")
    median = (
        F.min(F.when(midpoint_offset >= 0, gap))
        + F.min(F.when(midpoint_offset > 0, gap))
    ) / 2
    return cumulative.groupBy(*SERIES_KEY).agg(
        F.sum("n").alias("n_times"), median.alias("median"), F.max(gap).alias("max")
    )


def _compute_gaps(timestamps: DataFrame) -> DataFrame:
    """Return the microseconds since the previous timestamp for each distinct timestamp in a series (null for the first).

    Timestamps are sorted within one-minute buckets. Gaps across buckets use each bucket's first and last timestamp.
    """
    by_minute = _deduplicate_times(timestamps)
    micros = F.col("micros")
    previous = F.lag(micros).over(
        hash_partitioned_window("minute", *SERIES_KEY).orderBy(micros)
    )
    intra_minute_gaps = by_minute.select(*SERIES_KEY, (micros - previous).alias("gap"))
    bounds = by_minute.groupBy("minute", *SERIES_KEY).agg(
        F.min(micros).alias("first"), F.max(micros).alias("last")
    )
    previous_last = F.lag("last").over(
        Window.partitionBy(*SERIES_KEY).orderBy("minute")
    )
    cross_minute_gaps = bounds.select(
        *SERIES_KEY, (F.col("first") - previous_last).alias("gap")
    )
    return intra_minute_gaps.filter(F.isnotnull("gap")).unionByName(cross_minute_gaps)


def _deduplicate_times(timestamps: DataFrame) -> DataFrame:
    """Return each series' distinct timestamps as ``micros``, partitioned by series and ``minute``.

    Timestamps in the same minute that are whole seconds apart (the common case) share a bitmap to reduce shuffle size.
    """
    minute = floor_time(EVENT_TIME, MINUTE_MS)
    second = (micros_between(minute, EVENT_TIME) / _MICROS_PER_SECOND).cast("int")
    phase = F.unix_micros(EVENT_TIME) - second * _MICROS_PER_SECOND
    bitmap = F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), second))
    packed = timestamps.groupBy(
        minute.alias("minute"), *SERIES_KEY, phase.alias("phase")
    ).agg(bitmap.alias("bits"))

    seconds = packed.repartition("minute", *SERIES_KEY).withColumn(
        "second", F.explode(F.sequence(F.lit(0), F.lit(59)))
    )
    micros = F.col("phase") + F.col("second") * _MICROS_PER_SECOND
    return seconds.filter(F.bit_get("bits", "second") == 1).select(
        "minute", *SERIES_KEY, micros.alias("micros")
    )


def estimate_arrival_lag(
    readings: DataFrame, delay_ms: int = DEFAULT_DELAY_MS, rank_error: float = 0.0005
) -> DataFrame:
    """Estimate lag percentiles in seconds and count readings whose lag exceeds the delay, per arrival minute."""
    lag = micros_between(EVENT_TIME, RECEIVED_AT) / _MICROS_PER_SECOND
    percentiles = (50, 95, 99)
    lag_stats = (
        readings.filter(F.isnotnull(EVENT_TIME))
        .groupBy(_arrival_minute())
        .agg(
            F.count("*").alias("n_readings"),
            F.count_if(lag > delay_ms / SECOND_MS).alias("n_over_delay"),
            F.percentile_approx(
                lag, [p / 100 for p in percentiles], int(1 / rank_error)
            ).alias("lags"),
        )
    )
    return lag_stats.withColumns(
        {f"lag_p{p}": F.col("lags")[i] for i, p in enumerate(percentiles)}
    ).drop("lags")


def estimate_active_series(windowed: DataFrame, sketch_bits: int = 14) -> DataFrame:
    """Estimate the number of active groups, series and cells per arrival minute, for sizing streaming state.

    Only the HyperLogLog sketches are shuffled. Their standard error is 0.8% at the default precision.
    """

    def approx_distinct(*columns: str) -> Column:
        return F.hll_sketch_estimate(
            F.hll_sketch_agg(F.xxhash64(*columns), sketch_bits)
        )

    return (
        windowed.filter(F.isnotnull(METRIC))
        .groupBy(_arrival_minute())
        .agg(
            F.count("*").alias("n_readings"),
            approx_distinct(GROUP).alias("approx_groups"),
            approx_distinct(*SERIES_KEY).alias("approx_series"),
            approx_distinct(*SERIES_KEY, START).alias("approx_aggregates"),
        )
    )


def find_heavy_hitter_groups(readings: DataFrame, min_share: float = 0.02) -> DataFrame:
    """Find all groups that account for at least ``min_share`` of the readings in each arrival minute.

    Groups just below the threshold may be included. Only sketches are shuffled, regardless of group cardinality.
    """
    frequent_groups = approx_frequent_items(GROUP, min_share)
    by_minute = readings.filter(F.isnotnull(GROUP)).groupBy(_arrival_minute())
    candidates = by_minute.agg(
        F.count("*").alias("n_readings"), frequent_groups.alias("top")
    ).select("minute_start", F.inline("top").alias(GROUP, "approx_count"), "n_readings")
    return candidates.filter(F.col("approx_count") / F.col("n_readings") >= min_share)


def detect_clock_skew(
    readings: DataFrame, registry: Registry, min_lead_ms: int = SECOND_MS
) -> DataFrame:
    """Find registered groups with event times at least ``min_lead_ms`` ahead of their arrival times.

    All groups share one watermark, so one group's clock skew reduces the allowed lateness for every group.
    """
    lead_micros = micros_between(RECEIVED_AT, EVENT_TIME)
    is_ahead = lead_micros >= to_micros(min_lead_ms)
    group_stats = readings.groupBy(GROUP).agg(
        F.count(EVENT_TIME).alias("n_readings"),
        F.count_if(is_ahead).alias("n_ahead"),
        (F.max(lead_micros) / _MICROS_PER_SECOND).alias("max_lead_seconds"),
        F.min(F.when(is_ahead, F.col(RECEIVED_AT))).alias("ahead_since"),
    )
    return registry.keep_registered(group_stats.filter(F.col("n_ahead") > 0))


def summarize_partition_health(records: DataFrame, registry: Registry) -> DataFrame:
    """Summarize unusable decoded records, key mismatches and group skew for each topic partition.

    Records are pre-aggregated by partition and group to avoid joining individual records to the registry.
    """
    n = F.col("n")
    is_registered = F.isnotnull(LIST_LENGTH)
    group_stats = records.groupBy("partition_no", GROUP).agg(
        F.count("*").alias("n"),
        F.count(EVENT_TIME).alias("n_timed"),
        F.count_if(F.col("record_key") != F.col(GROUP)).alias("n_wrong_key"),
        F.max(EVENT_TIME).alias("newest"),
    )
    by_partition = registry.join(group_stats, "left").groupBy("partition_no")
    return by_partition.agg(
        F.sum(n).alias("n_records"),
        F.sum(F.when(is_registered, n - F.col("n_timed")).otherwise(n)).alias(
            "n_unusable"
        ),
        F.sum("n_wrong_key").alias("n_wrong_key"),
        F.count(GROUP).alias("n_groups"),
        (F.max(F.when(F.isnotnull(GROUP), n)) / F.sum(n)).alias("top_group_share"),
        F.max(F.when(is_registered, F.col("newest"))).alias("newest_event_time"),
    )


def _arrival_minute() -> Column:
    return floor_time(RECEIVED_AT, MINUTE_MS).alias("minute_start")
