"""Scaling parameters per metric id, pooled over all groups that report it."""

from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metric_windows.columns import AVG, COUNT, METRIC, VALUE
from metric_windows.files.scratch import cached, reliable_checkpoint
from metric_windows.functions.values import MIN_STDDEV, stddev_or_zero
from metric_windows.operators.joins import Lookup


def compute_value_moments(
    measurements: DataFrame, *extra_aggregates: Column
) -> DataFrame:
    """Compute the count, mean and sample stddev of each metric's raw values, as running aggregates on a stream."""
    moments = (
        F.count(VALUE).alias(COUNT),
        F.avg(VALUE).alias("value_mean"),
        stddev_or_zero(VALUE).alias("value_std"),
    )
    return measurements.groupBy(METRIC).agg(*moments, *extra_aggregates)


def fit_robust(cells: DataFrame, relative_error: float = 0.001) -> DataFrame:
    """Compute approximate quartiles of each metric's window means. ``q2`` is the center, ``spread`` (IQR) the scale."""
    quartiles = F.percentile_approx(AVG, [0.25, 0.5, 0.75], int(1 / relative_error))
    stats = cells.groupBy(METRIC).agg(
        F.count(AVG).alias("n_samples"), quartiles.alias("q")
    )
    q1, q2, q3 = (F.col("q")[i] for i in range(3))
    return stats.select(
        METRIC,
        "n_samples",
        q1.alias("q1"),
        q2.alias("q2"),
        q3.alias("q3"),
        (q3 - q1).alias("spread"),
    )


def fit_sigma_clipped(
    cells: DataFrame, n_sigmas: float = 3.0, max_clips: int = 10
) -> DataFrame:
    """Compute each metric's mean and stddev after iteratively dropping window means beyond ``n_sigmas``.

    The retained values always lie in one interval, so the samples are never rewritten: each pass aggregates those
    within the current bounds. A metric converges when a pass removes nothing, and ``n_rounds`` counts
    the passes that removed outliers.
    """
    with cached(cells.select(METRIC, AVG)) as samples:
        fits = [
            reliable_checkpoint(_run_clipping_pass(samples, n_sigmas, F.count(AVG)))
        ]
        unconverged = Lookup.measured(fits[0].filter("has_outliers"), METRIC)
        while len(fits) <= max_clips and not unconverged.table.isEmpty():
            is_inlier = F.col(AVG).between(
                F.col("lowest"), F.col("highest")
            ) & ~_is_outlier(AVG, n_sigmas)
            fits.append(
                reliable_checkpoint(
                    _run_clipping_pass(
                        unconverged.join(samples).filter(is_inlier),
                        n_sigmas,
                        F.max("n_samples"),
                    )
                )
            )
            unconverged = replace(unconverged, table=fits[-1].filter("has_outliers"))
    final_fits = [
        fit.filter(~F.col("has_outliers") | F.lit(n_clips == max_clips)).withColumn(
            "n_rounds", F.lit(n_clips)
        )
        for n_clips, fit in enumerate(fits)
    ]
    return reduce(DataFrame.unionByName, final_fits).select(
        METRIC, "n_samples", "n_kept", "n_rounds", "avg_mean", "avg_std"
    )


def _run_clipping_pass(
    samples: DataFrame, n_sigmas: float, n_samples: Column
) -> DataFrame:
    stats = samples.groupBy(METRIC).agg(
        n_samples.alias("n_samples"),
        F.count(AVG).alias("n_kept"),
        F.avg(AVG).alias("avg_mean"),
        stddev_or_zero(AVG).alias("avg_std"),
        F.min(AVG).alias("lowest"),
        F.max(AVG).alias("highest"),
    )
    return stats.withColumn(
        "has_outliers",
        _is_outlier("lowest", n_sigmas) | _is_outlier("highest", n_sigmas),
    )


def _is_outlier(column: str, n_sigmas: float) -> Column:
    return (
        F.abs(F.col(column) - F.col("avg_mean"))
        > n_sigmas * F.col("avg_std") + MIN_STDDEV
    )
