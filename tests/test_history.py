"""Tests comparing time-series operators with pure Python references, on series spanning multiple time buckets."""

import itertools
import random
import statistics

import pytest
from pyspark.sql import functions as F
from pytest import approx

from metric_windows import PLACEHOLDER
from metric_windows.columns import AVG_VECTOR, METRIC, START
from metric_windows.operators.correlation import correlate_metrics
from metric_windows.operators.history import (
    forward_fill,
    find_top_anomalous_windows,
    build_series_scaled_vectors,
    build_sequences,
    compute_trailing_scores,
)
from metric_windows.operators.timeline import BLOCK_MICROS, as_of_join
from metric_windows.operators.traffic import compute_cadence, compute_watermark_losses
from tests.builders import (
    MESSAGE_SCHEMA,
    IDENTITY_SCALER,
    timestamp_at,
    make_cells,
    messages,
    registry,
    collect_sorted_rows,
    table,
)

METRICS = ["a", "b", "flat"]
_rng = random.Random(3)
MEANS = {
    (metric, start): 0.1 if metric == "flat" else _rng.gauss(1e6 + start / 1000, 3)
    for start in [*range(-200, 200, 5), *range(3400, 3700, 5), 20_000]
    for metric in METRICS
    if _rng.random() < 0.6
}
WINDOW_STARTS = sorted({start for _, start in MEANS})


@pytest.fixture(scope="module")
def means(spark):
    return make_cells(
        spark, [("g", metric, start, mean) for (metric, start), mean in MEANS.items()]
    )


@pytest.fixture(scope="module")
def groups(spark):
    return registry(spark, g=METRICS)


def compute_expected_z_scores() -> dict:
    history = {
        metric: [mean for (m, _), mean in MEANS.items() if m == metric]
        for metric in METRICS
    }
    return {
        (m, start): (
            0.0
            if m == "flat"
            else (mean - statistics.fmean(history[m])) / statistics.stdev(history[m])
        )
        for (m, start), mean in MEANS.items()
    }


def test_forward_fill_propagates_means_for_twelve_windows(means, groups):
    def get_latest_mean_and_age(metric, start):
        candidates = (
            (MEANS[metric, start - 5 * age], age)
            for age in range(13)
            if (metric, start - 5 * age) in MEANS
        )
        return next(candidates, (PLACEHOLDER, -1))

    filled_starts = sorted(
        {start + 5 * age for start in WINDOW_STARTS for age in range(13)}
    )
    expected = [
        (
            start,
            *map(
                list,
                zip(*(get_latest_mean_and_age(metric, start) for metric in METRICS)),
            ),
        )
        for start in filled_starts
    ]
    assert (
        collect_sorted_rows(forward_fill(means, groups), START, "avg_values", "ages")
        == expected
    )


def test_sequences_never_span_an_empty_window(means, groups):
    expected = [
        (
            sequence.start,
            sequence.stop,
            [
                [MEANS.get((metric, start), PLACEHOLDER) for metric in METRICS]
                for start in sequence
            ],
        )
        for sequence in (
            range(first_start, first_start + 30, 5) for first_start in WINDOW_STARTS
        )
        if set(sequence) <= set(WINDOW_STARTS)
    ]
    result_df = build_sequences(means, groups, IDENTITY_SCALER)
    assert (
        collect_sorted_rows(
            result_df, "sequence_start", "sequence_end", "avg_scaled_sequence"
        )
        == expected
    )


def test_trailing_scores_use_five_minute_lookback(means):
    def compute_score(metric, start):
        baseline = [
            MEANS[metric, s]
            for s in range(start - 300, start, 5)
            if (metric, s) in MEANS
        ]
        if len(baseline) < 5 or metric == "flat":
            return len(baseline), None
        return len(baseline), (
            MEANS[metric, start] - statistics.fmean(baseline)
        ) / statistics.stdev(baseline)

    expected = [
        approx((*cell_key, *compute_score(*cell_key)), abs=1e-8)
        for cell_key in sorted(MEANS)
    ]
    assert (
        collect_sorted_rows(
            compute_trailing_scores(means), METRIC, START, "n_baseline", "score"
        )
        == expected
    )


def test_each_series_is_standardized_independently(means, groups):
    z_scores = compute_expected_z_scores()
    expected = [
        (
            start,
            approx([z_scores.get((m, start), PLACEHOLDER) for m in METRICS], abs=1e-8),
        )
        for start in WINDOW_STARTS
    ]
    assert (
        collect_sorted_rows(
            build_series_scaled_vectors(means, groups), START, AVG_VECTOR
        )
        == expected
    )


def test_anomaly_ranking_breaks_ties_by_first_metric_and_earliest_window(spark, groups):
    values = [0.3, 0.1, 0.1, 0.3]
    cells_df = make_cells(
        spark,
        [
            ("g", metric, 5 * i, value)
            for metric in "ba"
            for i, value in enumerate(values)
        ],
    )
    result_df = find_top_anomalous_windows(cells_df, groups)
    assert collect_sorted_rows(result_df, "score_rank", START, METRIC) == [
        (1, 0, "a"),
        (2, 5, "a"),
        (3, 10, "a"),
    ]


def test_correlations_use_shared_windows_across_all_hours(means, groups):
    def compute_correlation(a, b):
        paired_means = [
            (MEANS[a, start], MEANS[b, start])
            for start in WINDOW_STARTS
            if {(a, start), (b, start)} <= MEANS.keys()
        ]
        return len(paired_means), (
            None if b == "flat" else statistics.correlation(*zip(*paired_means))
        )

    expected = [
        approx(("g", a, b, *compute_correlation(a, b)))
        for a, b in itertools.combinations(METRICS, 2)
    ]
    assert collect_sorted_rows(correlate_metrics(means, groups)) == expected


def test_cadence_is_the_exact_median_gap(spark, groups):
    rng = random.Random(4)
    event_times = {
        "a": [rng.randrange(-800, 800) / 4 for _ in range(90)],
        "b": [-70, 0, 0, 9000],
        "flat": [1, 1],
    }

    def summarize_gaps(seconds):
        gaps = [
            later - earlier
            for earlier, later in itertools.pairwise(sorted(set(seconds)))
        ]
        return (
            (statistics.median(gaps), max(gaps), statistics.median(gaps) > 5)
            if gaps
            else (None, None, None)
        )

    messages_df = messages(
        spark,
        [
            ("g", metric, second, 1.0)
            for metric, seconds in event_times.items()
            for second in seconds
        ],
    )
    expected = [
        ("g", metric, len(set(seconds)), *summarize_gaps(seconds))
        for metric, seconds in event_times.items()
    ]
    assert collect_sorted_rows(compute_cadence(messages_df, groups)) == expected


def test_watermark_losses_respect_arrival_order(spark):
    rng = random.Random(5)
    arrival_times = [rng.randrange(-4000, 4000, 40) for _ in range(300)]
    readings = [
        (rng.choice("gh"), received_at - rng.choice([0, 3, 70, 500]), received_at)
        for received_at in arrival_times
    ]

    def compute_losses(delay):
        dropped = [
            (group, event_time // 5)
            for group, event_time, received_at in readings
            if any(
                other_received_at < received_at
                and event_time // 5 * 5 + 5 + delay <= other_event_time
                for _, other_event_time, other_received_at in readings
            )
        ]
        return (
            delay,
            len(readings),
            len(dropped),
            len(set(dropped)),
            len(dropped) / len(readings),
        )

    rows = [
        (group, None, timestamp_at(event_time), None, timestamp_at(received_at))
        for group, event_time, received_at in readings
    ]
    unregistered_future_row = (
        "stranger",
        None,
        timestamp_at(99_999),
        None,
        timestamp_at(-9000),
    )
    readings_df = table(
        spark,
        [*rows, unregistered_future_row],
        f"{MESSAGE_SCHEMA}, received_at timestamp",
    )
    result_df = compute_watermark_losses(
        readings_df, registry(spark, g=METRICS, h=METRICS), [0, 27, 300, 900]
    )
    assert collect_sorted_rows(result_df) == [
        compute_losses(delay) for delay in (0, 27, 300, 900)
    ]


def test_as_of_join_matches_rows_from_any_earlier_time_bucket(spark):
    rng = random.Random(6)
    timestamps = [
        step * BLOCK_MICROS // 2 + offset
        for step in range(-20, 20)
        for offset in (-1, 0)
    ]
    right_rows = [
        (rng.choice("kl"), since, since + rng.randrange(10**10))
        for since in rng.sample(timestamps, 12)
    ]
    left_rows = [(key, timestamp) for key in "klm" for timestamp in timestamps]
    result_df = as_of_join(
        table(spark, left_rows, "key string, at long"),
        F.col("at"),
        table(spark, right_rows, "key string, since long, value long"),
        F.col("since"),
        F.col("value"),
        "found",
        keys=["key"],
    )
    assert collect_sorted_rows(result_df, "key", "at", "found") == [
        (
            key,
            timestamp,
            max(
                (
                    value
                    for k, since, value in right_rows
                    if k == key and since <= timestamp
                ),
                default=None,
            ),
        )
        for key, timestamp in left_rows
    ]
