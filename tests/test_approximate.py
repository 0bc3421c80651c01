"""Test that sketch-based jobs match the exact results within their stated error bounds."""

import math

import pytest

from metric_windows.plans import reports, scalers
from metric_windows.plans.common_sql import (
    ACTIVE_CELLS,
    READINGS,
    REGISTERED_CELLS,
    floor_to,
    build_query,
)
from tests.builders import EPOCH_OFFSET_SECONDS, collect_sorted_rows
from tests.comparison import run_sql

MINUTE_BUCKET_SQL = f"{floor_to('received', 60_000_000)} / 1e6 + {EPOCH_OFFSET_SECONDS}"


def query_exact_results(data_dir: str, *query_parts: str) -> dict:
    """Run a SQL query and return its rows keyed by the first column."""
    rows = (
        tuple(row.values())
        for row in run_sql(data_dir, build_query(*query_parts)).to_pylist()
    )
    return {row[0]: row[1:] for row in rows}


def assert_near_rank(
    estimate: float, sorted_values: list[float], quantile: float, error: float
) -> None:
    n = len(sorted_values)
    min_rank = max(math.floor((quantile - error) * n), 1)
    max_rank = min(math.ceil((quantile + error) * n) + 1, n)
    assert (
        sorted_values[min_rank - 1] - 1e-9
        <= estimate
        <= sorted_values[max_rank - 1] + 1e-9
    )


def test_window_mean_quartiles_are_within_rank_error(spark, any_archive):
    means_by_metric = query_exact_results(
        any_archive,
        ACTIVE_CELLS,
        "SELECT m, list(mean ORDER BY mean) FROM cells GROUP BY m",
    )
    actual = collect_sorted_rows(scalers.approx_robust_scaler(spark, any_archive))
    assert [row[0] for row in actual] == sorted(means_by_metric)
    for metric, n_samples, *quartiles, iqr in actual:
        [sorted_means] = means_by_metric[metric]
        assert (n_samples, iqr, quartiles) == (
            len(sorted_means),
            quartiles[2] - quartiles[0],
            sorted(quartiles),
        )
        for estimate, quantile in zip(quartiles, (0.25, 0.5, 0.75)):
            assert_near_rank(estimate, sorted_means, quantile, error=0.002)


def test_arrival_lag_percentiles_are_within_rank_error(spark, any_archive):
    query = f"SELECT {MINUTE_BUCKET_SQL}, list_sort(list((received - t) / 1e6)) FROM kept GROUP BY ALL"
    lags_by_minute = query_exact_results(any_archive, REGISTERED_CELLS, query)
    actual = collect_sorted_rows(reports.approx_arrival_lag(spark, any_archive))
    assert [row[0] for row in actual] == sorted(lags_by_minute)
    for minute, n_readings, n_over_delay, *percentiles in actual:
        [sorted_lags] = lags_by_minute[minute]
        assert (n_readings, n_over_delay) == (
            len(sorted_lags),
            sum(lag > 30 for lag in sorted_lags),
        )
        for estimate, quantile in zip(percentiles, (0.5, 0.95, 0.99), strict=True):
            assert_near_rank(estimate, sorted_lags, quantile, error=0.001)


def test_distinct_group_series_and_cell_counts_are_within_tolerance(spark, any_archive):
    count_exprs = (
        "count(*), count(DISTINCT g), count(DISTINCT (g, m)), count(DISTINCT (g, m, w))"
    )
    query = f"SELECT {MINUTE_BUCKET_SQL}, {count_exprs} FROM kept WHERE m IS NOT NULL GROUP BY ALL"
    counts_by_minute = query_exact_results(any_archive, REGISTERED_CELLS, query)
    assert collect_sorted_rows(reports.approx_active_series(spark, any_archive)) == [
        (
            minute,
            n_readings,
            *(pytest.approx(count, rel=0.05, abs=2) for count in distinct_counts),
        )
        for minute, (n_readings, *distinct_counts) in sorted(counts_by_minute.items())
    ]


def test_finds_all_heavy_hitters_and_excludes_infrequent_groups(spark, any_archive):
    query = f"SELECT {MINUTE_BUCKET_SQL}, histogram(g) FROM messages WHERE g IS NOT NULL GROUP BY ALL"
    histograms_by_minute = query_exact_results(any_archive, READINGS, query)
    heavy_hitters = {
        (minute, group): counts
        for minute, group, *counts in collect_sorted_rows(
            reports.approx_heavy_groups(spark, any_archive)
        )
    }
    assert heavy_hitters
    for minute, [histogram] in histograms_by_minute.items():
        total = sum(count for _, count in histogram)
        for group, count in histogram:
            if (minute, group) in heavy_hitters:
                assert count >= 0.01 * total
                assert heavy_hitters.pop((minute, group)) == [
                    pytest.approx(count, abs=0.005 * total),
                    total,
                ]
            else:
                assert count < 0.02 * total
    assert not heavy_hitters
