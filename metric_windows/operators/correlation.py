"""Pairwise correlations between the metrics in each group's vector."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metric_windows.columns import AVG, GROUP, METRIC, START
from metric_windows.functions.values import MIN_STDDEV
from metric_windows.functions.workers import register_pickle_by_value
from metric_windows.operators.registry import Registry
from metric_windows.operators.timeline import BLOCK, block_start

register_pickle_by_value(__name__)

_PAIR_KEY = (GROUP, "metric_a", "metric_b")
_MOMENT_COLUMNS = ("n", "mean_a", "mean_b", "aa", "bb", "ab")
_SCHEMA = ", ".join(
    [
        *(f"{name} string" for name in _PAIR_KEY),
        *(f"{name} double" for name in _MOMENT_COLUMNS),
    ]
)
_VALUES_PER_CHUNK = 1_000_000


def correlate_metrics(
    cells: DataFrame, registry: Registry, min_windows: int = 10
) -> DataFrame:
    """Compute pairwise Pearson correlations of a group's registered metrics over windows where both have a mean.

    To avoid a self-join, each hour of a group is pivoted into a matrix whose size is bounded by the group's layout
    regardless of message volume. Each matrix is reduced to co-moments, which are then merged across hours.
    """
    start_micros = F.unix_micros(START)
    registered = registry.keep_listed(cells).select(
        GROUP,
        block_start(start_micros).alias(BLOCK),
        METRIC,
        start_micros.alias(START),
        AVG,
    )
    hourly_moments = registered.groupBy(GROUP, BLOCK).applyInArrow(
        _compute_block_moments, _SCHEMA
    )

    n = F.col("n")
    by_pair = Window.partitionBy(*_PAIR_KEY)
    mean_deltas = {
        f"shift_{side}": F.col(f"mean_{side}")
        - F.sum(n * F.col(f"mean_{side}")).over(by_pair) / F.sum(n).over(by_pair)
        for side in "ab"
    }
    pooled_moments = (
        F.sum(F.col(x + y) + n * F.col(f"shift_{x}") * F.col(f"shift_{y}")).alias(x + y)
        for x, y in ("aa", "bb", "ab")
    )
    merged = (
        hourly_moments.withColumns(mean_deltas)
        .groupBy(*_PAIR_KEY)
        .agg(F.sum(n).cast("long").alias("n_windows"), *pooled_moments)
    )
    has_variance = (
        F.sqrt(F.try_divide(F.least("aa", "bb"), F.col("n_windows") - 1)) >= MIN_STDDEV
    )
    correlation = F.when(has_variance, F.col("ab") / (F.sqrt("aa") * F.sqrt("bb")))
    return merged.filter(F.col("n_windows") >= min_windows).select(
        *_PAIR_KEY, "n_windows", correlation.alias("correlation")
    )


def _compute_block_moments(cells: pa.Table) -> pa.Table:
    metrics = pc.unique(cells[METRIC]).sort()
    windows, window_indices = np.unique(cells[START].to_numpy(), return_inverse=True)
    means = np.full((len(metrics), len(windows)), np.nan)
    means[pc.index_in(cells[METRIC], metrics).to_numpy(), window_indices] = cells[
        AVG
    ].to_numpy()

    is_present = ~np.isnan(means)
    rows_a, rows_b = np.nonzero(np.triu(is_present @ is_present.T, 1))
    chunks = np.array_split(
        np.arange(len(rows_a)), 1 + len(rows_a) * len(windows) // _VALUES_PER_CHUNK
    )
    moments = np.hstack(
        [
            _compute_pairwise_moments(means[rows_a[chunk]], means[rows_b[chunk]])
            for chunk in chunks
        ]
    )
    key_columns = [
        pa.repeat(cells[GROUP][0], len(rows_a)),
        metrics.take(rows_a),
        metrics.take(rows_b),
    ]
    return pa.table([*key_columns, *moments], names=[*_PAIR_KEY, *_MOMENT_COLUMNS])


def _compute_pairwise_moments(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Compute ``_MOMENT_COLUMNS`` row-wise for ``a`` and ``b``. Centering first gives constant rows zero variance."""
    both_present = ~(np.isnan(a) | np.isnan(b))
    n = both_present.sum(axis=1)
    mean_a, mean_b = (
        np.where(both_present, values, 0).sum(axis=1) / n for values in (a, b)
    )
    a, b = np.where(both_present, a - mean_a[:, None], 0), np.where(
        both_present, b - mean_b[:, None], 0
    )
    return np.array(
        [
            n,
            mean_a,
            mean_b,
            (a * a).sum(axis=1),
            (b * b).sum(axis=1),
            (a * b).sum(axis=1),
        ]
    )
