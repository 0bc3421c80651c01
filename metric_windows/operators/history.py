"""Transforms that use each series' history: z-scores, anomaly ranking, forward fill and sequences."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metric_windows.columns import (
    AVG,
    AVG_VECTOR,
    CELL_KEY,
    END,
    GROUP,
    LAYOUT,
    METRIC,
    SERIES_KEY,
    SLOTS,
    START,
    SUM,
    SUM_VECTOR,
    VECTOR_KEY,
)
from metric_windows.functions.times import MINUTE_MS, shift_time
from metric_windows.functions.values import z_score
from metric_windows.operators.registry import Registry
from metric_windows.operators.scaling import Scaler
from metric_windows.operators.timeline import (
    in_own_block,
    time_ordered_window,
    assign_overlapping_blocks,
)
from metric_windows.operators.vectors import (
    N_PRESENT,
    PLACEHOLDER,
    fill_slots,
    collect_slots,
)
from metric_windows.operators.windows import DEFAULT_WIDTH_MS

DEFAULT_BASELINE_MS = 5 * MINUTE_MS


def standardize_by_series(cells: DataFrame, **features: str) -> DataFrame:
    """For each ``name=column``, add the column's z-score over all windows of its series, or 0 if it is constant.

    The statistics are aggregated and joined back, so no task has to hold an entire series.
    """
    series_stats = cells.groupBy(*SERIES_KEY).agg(
        *(F.avg(column).alias(f"{name}_mean") for name, column in features.items()),
        *(
            F.stddev_samp(column).alias(f"{name}_std")
            for name, column in features.items()
        ),
    )
    scores = (
        F.coalesce(
            z_score(F.col(column), F.col(f"{name}_mean"), F.col(f"{name}_std")),
            F.lit(0.0),
        ).alias(name)
        for name, column in features.items()
    )
    return cells.join(series_stats, list(SERIES_KEY)).select(*cells.columns, *scores)


def build_series_scaled_vectors(
    cells: DataFrame, registry: Registry, placeholder: float = PLACEHOLDER
) -> DataFrame:
    """Build vectors with each series standardized by its own history, so that different units are comparable."""
    scored = standardize_by_series(cells, sum_z=SUM, avg_z=AVG)
    return collect_non_empty_windows(scored, registry, "sum_z", "avg_z").select(
        *VECTOR_KEY,
        LAYOUT,
        fill_slots(lambda slot: slot["sum_z"], placeholder).alias(SUM_VECTOR),
        fill_slots(lambda slot: slot["avg_z"], placeholder).alias(AVG_VECTOR),
    )


def collect_non_empty_windows(
    cells: DataFrame, registry: Registry, *fields: str
) -> DataFrame:
    """Collect the slots of each window in which at least one registered metric has a value."""
    return collect_slots(cells, registry, fields).filter(F.col(N_PRESENT) > 0)


def find_top_anomalous_windows(
    cells: DataFrame, registry: Registry, per_group: int = 3
) -> DataFrame:
    """Return each group's top windows by the highest absolute z-score of any registered metric, with that metric.

    Scores are compared at six decimal places so that summation order can't break a tie. Ties go to the
    first metric and the earlier window.
    """
    scored = registry.keep_listed(standardize_by_series(cells, z=AVG)).withColumn(
        "score", F.abs("z")
    )
    score_desc = F.floor(F.col("score") * 1e6 + 0.5).desc()
    rank_in_window = F.row_number().over(
        Window.partitionBy(START, GROUP).orderBy(score_desc, METRIC)
    )
    rank_in_group = F.row_number().over(
        Window.partitionBy(GROUP).orderBy(score_desc, START)
    )
    # Spark also applies both rank limits before the shuffle, so only a few rows per key are shuffled.
    top_per_window = scored.withColumn("place", rank_in_window).filter(
        F.col("place") == 1
    )
    ranked = top_per_window.select(
        GROUP, rank_in_group.alias("score_rank"), START, METRIC, "score"
    )
    return ranked.filter(F.col("score_rank") <= per_group)


def forward_fill(
    cells: DataFrame,
    registry: Registry,
    max_age: int = 12,
    width_ms: int = DEFAULT_WIDTH_MS,
    placeholder: float = PLACEHOLDER,
) -> DataFrame:
    """Build evenly spaced mean vectors, forward-filling each value for up to ``max_age`` windows, including empty ones.

    ``ages`` holds each value's age in windows, or -1 for placeholders.
    """
    max_age_ms = max_age * width_ms
    windows = collect_non_empty_windows(
        cells.withColumn("seen_ms", F.unix_millis(START)), registry, "seen_ms", AVG
    )
    window_spec = time_ordered_window(GROUP)
    start_ms = F.unix_millis(START)
    with_history = assign_overlapping_blocks(windows, before_ms=max_age_ms).withColumns(
        {
            "recent": F.collect_list(SLOTS).over(
                window_spec.rangeBetween(-max_age_ms, 0)
            ),
            "last_ms": F.least(
                start_ms + max_age_ms, F.lead(start_ms).over(window_spec) - width_ms
            ),
        }
    )

    def coalesce_slots(older: Column, newer: Column) -> Column:
        return F.zip_with(newer, older, lambda new, old: F.coalesce(new, old))

    # Explode each non-empty window into a row for itself and one per empty window before the next non-empty one.
    filled = with_history.withColumn(
        SLOTS, F.aggregate("recent", F.col(SLOTS), coalesce_slots)
    )
    exploded = filled.withColumn(
        "at_ms", F.explode(F.sequence(start_ms, "last_ms", F.lit(width_ms)))
    )
    resampled = exploded.withColumn(START, F.timestamp_millis("at_ms")).filter(
        in_own_block()
    )

    def get_age(slot: Column) -> Column:
        return ((F.col("at_ms") - slot["seen_ms"]) / width_ms).cast("int")

    return resampled.select(
        GROUP,
        START,
        shift_time(START, width_ms).alias(END),
        LAYOUT,
        F.transform(
            SLOTS,
            lambda s: F.when(get_age(s) <= max_age, s[AVG]).otherwise(placeholder),
        ).alias("avg_values"),
        F.transform(
            SLOTS, lambda s: F.when(get_age(s) <= max_age, get_age(s)).otherwise(-1)
        ).alias("ages"),
    )


def build_sequences(
    cells: DataFrame,
    registry: Registry,
    scaler: Scaler,
    length: int = 6,
    width_ms: int = DEFAULT_WIDTH_MS,
    placeholder: float = PLACEHOLDER,
) -> DataFrame:
    """Collect the scaled mean vectors, oldest first, of every ``length`` consecutive non-empty windows of a group."""
    lookback_ms = (length - 1) * width_ms
    scaled_vector = fill_slots(lambda slot: scaler.scale_avg(slot[AVG]), placeholder)
    vectors = collect_non_empty_windows(cells, registry, AVG).withColumn(
        AVG_VECTOR, scaled_vector
    )
    sequence = F.collect_list(AVG_VECTOR).over(
        time_ordered_window(GROUP).rangeBetween(-lookback_ms, 0)
    )
    sequences = assign_overlapping_blocks(vectors, before_ms=lookback_ms).withColumn(
        "avg_scaled_sequence", sequence
    )
    return sequences.filter(
        in_own_block() & (F.size("avg_scaled_sequence") == length)
    ).select(
        GROUP,
        shift_time(START, -lookback_ms).alias("sequence_start"),
        F.col(END).alias("sequence_end"),
        LAYOUT,
        "avg_scaled_sequence",
    )


def compute_trailing_scores(
    cells: DataFrame, baseline_ms: int = DEFAULT_BASELINE_MS, min_baseline: int = 5
) -> DataFrame:
    """Compute the rolling z-score of each cell's mean against its series' means over the preceding ``baseline_ms``.

    The score is null if the baseline is constant or has fewer than ``min_baseline`` windows.
    """
    baseline_window = time_ordered_window(*SERIES_KEY).rangeBetween(-baseline_ms, -1)
    with_baseline = assign_overlapping_blocks(
        cells.select(*CELL_KEY, AVG), before_ms=baseline_ms
    ).withColumns(
        {
            "n_baseline": F.count(AVG).over(baseline_window).cast("int"),
            "mean": F.avg(AVG).over(baseline_window),
            "std": F.stddev_samp(AVG).over(baseline_window),
        }
    )
    score = F.when(
        F.col("n_baseline") >= min_baseline,
        z_score(F.col(AVG), F.col("mean"), F.col("std")),
    )
    return with_baseline.filter(in_own_block()).select(
        *CELL_KEY, AVG, "n_baseline", score.alias("score")
    )
