"""Principal component analysis (PCA) of metric vectors, per family of groups.

Groups with the same layout form a *family*. A window is *complete* if every metric in the layout has a value.
Its *z vector* holds the metric means, standardized per series.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metric_windows.columns import AVG, GROUP, LAYOUT, SLOTS, START
from metric_windows.files.scratch import reliable_checkpoint
from metric_windows.functions.arrays import difference, dot
from metric_windows.functions.workers import register_pickle_by_value
from metric_windows.operators.history import (
    collect_non_empty_windows,
    standardize_by_series,
)
from metric_windows.operators.joins import Lookup
from metric_windows.operators.registry import Registry
from metric_windows.operators.vectors import N_PRESENT

register_pickle_by_value(__name__)

FAMILY = "family"
Z = "z"
MIN_FAMILY_WINDOWS = 30


def family_id() -> Column:
    """Hash a row's layout into a short, deterministic family ID."""
    return F.md5(F.to_json(LAYOUT)).alias(FAMILY)


def build_complete_vectors(cells: DataFrame, registry: Registry) -> DataFrame:
    """Return the z vector and family ID of every complete window."""
    windows = collect_non_empty_windows(
        standardize_by_series(cells, z=AVG), registry, Z
    )
    complete_windows = windows.filter(F.col(N_PRESENT) == F.size(LAYOUT))
    return complete_windows.select(family_id(), GROUP, START, F.col(SLOTS)[Z].alias(Z))


def fit_principal_axes(
    vectors: DataFrame, min_windows: int = MIN_FAMILY_WINDOWS
) -> DataFrame:
    """Fit the first principal component of each family with at least ``min_windows`` windows.

    Returns the window count, the mean vector, the component (``axis``) and the standard deviation along it.
    Each task pre-aggregates its vectors into Gram matrices, and only those are shuffled. Each family reduces to
    one square matrix whose size depends only on its layout.
    """
    partial_grams = vectors.select(FAMILY, Z).mapInArrow(
        _compute_gram_matrices, f"{FAMILY} string, products array<double>"
    )
    entries = partial_grams.select(
        FAMILY, F.posexplode("products").alias("place", "product")
    )
    totals = entries.groupBy(FAMILY, "place").agg(F.sum("product").alias("product"))
    ordered_products = F.sort_array(F.collect_list(F.struct("place", "product")))[
        "product"
    ]
    families = (
        totals.groupBy(FAMILY)
        .agg(ordered_products.alias("products"))
        .filter(F.get("products", 0) >= min_windows)
    )
    pca_udf = F.arrow_udf(
        _compute_first_components,
        "n_family bigint, mean array<double>, axis array<double>, axis_std double",
    )
    return families.select(FAMILY, pca_udf("products").alias("fit")).select(
        FAMILY, "fit.*"
    )


def compute_reconstruction_errors(
    vectors: DataFrame, min_windows: int = MIN_FAMILY_WINDOWS
) -> DataFrame:
    """Compute each vector's PCA reconstruction error: its squared distance from its family's principal axis."""
    axes = Lookup.measured(
        reliable_checkpoint(fit_principal_axes(vectors, min_windows)), FAMILY
    )
    centered = axes.join(vectors).withColumn("centered", difference(Z, "mean"))
    squared_error = dot("centered", "centered") - F.pow(dot("centered", "axis"), 2)
    return centered.select(
        GROUP, START, "n_family", F.greatest(squared_error, F.lit(0.0)).alias("score")
    )


def _compute_gram_matrices(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield a Gram matrix per family and batch. Prepending 1 to each vector also captures the count and sums."""
    for batch in batches:
        families = batch[FAMILY].dictionary_encode()
        codes = families.indices.to_numpy()
        vectors = batch[Z].take(np.argsort(codes))
        counts = np.bincount(codes)
        products = []
        for offset, count in zip(np.cumsum(counts) - counts, counts):
            rows = vectors.slice(offset, count).flatten().to_numpy().reshape(count, -1)
            augmented = np.column_stack([np.ones(count), rows])
            products.append((augmented.T @ augmented).ravel())
        yield pa.record_batch(
            {
                FAMILY: families.dictionary,
                "products": pa.array(products, pa.list_(pa.float64())),
            }
        )


def _compute_first_components(matrices: pa.Array) -> pa.Array:
    fits = []
    for flat_gram in matrices.to_numpy(zero_copy_only=False):
        gram = flat_gram.reshape(math.isqrt(len(flat_gram)), -1)
        n = gram[0, 0]
        mean = gram[0, 1:] / n
        variances, axes = np.linalg.eigh(gram[1:, 1:] / n - np.outer(mean, mean))
        fits.append(
            {
                "n_family": int(n),
                "mean": mean,
                "axis": axes[:, -1],
                "axis_std": max(variances[-1], 0.0) ** 0.5,
            }
        )
    return pa.array(fits)
