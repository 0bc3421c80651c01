"""Imputation of missing values from the group's other metrics and neighboring windows."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metric_windows.columns import AVG, END, GROUP, LAYOUT, METRIC, SERIES_KEY, START
from metric_windows.functions.arrays import align_to_layout
from metric_windows.functions.times import MINUTE_MS, shift_time
from metric_windows.functions.values import MIN_STDDEV
from metric_windows.functions.workers import register_pickle_by_value
from metric_windows.operators.registry import Registry, is_listed
from metric_windows.operators.timeline import (
    BLOCK,
    in_own_block,
    assign_overlapping_blocks,
)
from metric_windows.operators.vectors import PLACEHOLDER, fill_slots, collect_slots
from metric_windows.operators.windows import DEFAULT_WIDTH_MS

register_pickle_by_value(__name__)

_MARGIN_MS = 5 * MINUTE_MS
_NEIGHBOR_WINDOWS = 6
_DECAY_PER_WINDOW = 0.7
_MAX_Z = 4.0
_RIDGE_PENALTY = 3.0


def impute_missing_values(
    cells: DataFrame,
    registry: Registry,
    width_ms: int = DEFAULT_WIDTH_MS,
    placeholder: float = PLACEHOLDER,
) -> DataFrame:
    """Return vectors of raw means with missing values imputed. ``value_origins`` records each value's source.

    * ``measured``: the window's observed mean.
    * ``learned``: predicted by a ridge regression fitted per metric on the group's surrounding hour, which
      tracks slow drift and limits each task to that hour of data.
    * ``typical``: the series' overall median, used when it has no data for the whole hour.
    * ``placeholder``: the metric has never reported, so there is no data to impute from.
    """
    means = fill_slots(lambda slot: slot[AVG], None).alias("measured")
    vectors = assign_overlapping_blocks(
        collect_slots(cells, registry, [AVG]).select(GROUP, START, means),
        _MARGIN_MS,
        _MARGIN_MS,
    )
    blocks = vectors.withColumn(START, F.unix_millis(START))

    def add_estimates(block: pa.Table) -> pa.Table:
        block = block.sort_by(START)
        measured = block["measured"].combine_chunks()
        values = (
            measured.flatten()
            .to_numpy(zero_copy_only=False)
            .reshape(len(block), len(measured[0]))
        )
        estimates = _predict_entries(values, block[START].to_numpy() // width_ms)
        offsets = np.arange(len(block) + 1) * values.shape[1]
        learned = pa.ListArray.from_arrays(
            offsets, pa.array(estimates.ravel(), from_pandas=True)
        )
        return block.append_column("learned", learned)

    schema = f"{GROUP} string, {START} bigint, measured array<double>, {BLOCK} bigint, learned array<double>"
    estimated = blocks.groupBy(GROUP, BLOCK).applyInArrow(add_estimates, schema)
    deduplicated = estimated.withColumn(START, F.timestamp_millis(START)).where(
        in_own_block()
    )

    def resolve_origin(slot: Column) -> Column:
        origins = (
            F.when(slot[name].isNotNull(), name)
            for name in ("measured", "learned", "typical")
        )
        return F.coalesce(*origins, F.lit("placeholder"))

    def resolve_value(slot: Column) -> Column:
        return F.coalesce(
            slot["measured"], slot["learned"], slot["typical"], F.lit(placeholder)
        )

    candidates = F.arrays_zip("measured", "learned", "typical")
    return deduplicated.join(_compute_median_vectors(cells, registry), GROUP).select(
        GROUP,
        START,
        shift_time(START, width_ms).alias(END),
        LAYOUT,
        F.transform(candidates, resolve_value).alias("avg_values"),
        F.transform(candidates, resolve_origin).alias("value_origins"),
    )


def _compute_median_vectors(cells: DataFrame, registry: Registry) -> DataFrame:
    medians = cells.groupBy(*SERIES_KEY).agg(
        F.percentile_approx(AVG, 0.5, 1_000).alias("median")
    )
    entry = F.when(is_listed(), F.struct(METRIC, "median"))
    groups = registry.summarize(
        medians, [], {"entries": F.collect_list("entry")}, {"entry": entry}
    )
    entries = F.col("entries")
    return groups.select(
        GROUP,
        LAYOUT,
        align_to_layout(LAYOUT, entries[METRIC], entries["median"]).alias("typical"),
    )


def _predict_entries(values: np.ndarray, window_indices: np.ndarray) -> np.ndarray:
    """Predict each entry of a (windows, metrics) matrix from the other entries. NaN marks missing values."""
    estimates = np.full(values.shape, np.nan)
    has_data = ~np.isnan(values).all(axis=0)
    values = values[:, has_data]
    observed = ~np.isnan(values)
    if observed.all():
        return estimates

    # Standardize by quantiles and clip so that spikes and fault codes don't distort the fit.
    ranks = np.rint(np.outer([0.16, 0.5, 0.84], observed.sum(axis=0) - 1)).astype(int)
    low, median, high = np.take_along_axis(np.sort(values, axis=0), ranks, axis=0)
    scale = (high - low) / 2
    z = np.nan_to_num(
        (values - median) / np.where(scale < MIN_STDDEV, np.inf, scale)
    ).clip(-_MAX_Z, _MAX_Z)

    neighbor_avg = _neighbor_average(z, observed, window_indices)
    features = np.stack(
        [
            neighbor_avg,
            _peer_average(z, observed),
            _peer_average((z - neighbor_avg) * observed, observed),
        ],
        axis=-1,
    )
    gram = np.einsum(
        "wmi,wmj->mij", features * observed[..., None], features
    ) + _RIDGE_PENALTY * np.eye(3)
    weights = np.linalg.solve(gram, np.einsum("wmi,wm->mi", features, z)[..., None])[
        ..., 0
    ]
    estimates[:, has_data] = median + scale * (features * weights).sum(axis=-1).clip(
        z.min(axis=0), z.max(axis=0)
    )
    return estimates


def _neighbor_average(
    z: np.ndarray, observed: np.ndarray, window_indices: np.ndarray
) -> np.ndarray:
    """Compute each metric's exponentially weighted average over neighboring windows, excluding the current one."""
    weighted_sum = np.zeros(z.shape)
    total_weight = np.full(z.shape, 0.1)
    for lag in range(1, _NEIGHBOR_WINDOWS + 1):
        earlier = slice(None, -lag)
        later = slice(lag, None)
        decay = (
            _DECAY_PER_WINDOW
            ** (window_indices[later] - window_indices[earlier])[:, None]
        )
        for target, source in ((earlier, later), (later, earlier)):
            weighted_sum[target] += decay * z[source]
            total_weight[target] += decay * observed[source]
    return weighted_sum / total_weight


def _peer_average(z: np.ndarray, observed: np.ndarray) -> np.ndarray:
    """Compute, for each metric, the correlation-weighted average of the other metrics in the same window."""
    sum_squares = (z * z).T @ observed + 1.0
    correlation = z.T @ z / np.sqrt(sum_squares * sum_squares.T)
    np.fill_diagonal(correlation, 0.0)
    weights = correlation * np.abs(correlation)
    return z @ weights / (observed @ np.abs(weights) + 0.1)
