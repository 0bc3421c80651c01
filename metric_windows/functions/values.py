"""Column expressions for metric values."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# A standard deviation below this is treated as floating-point noise on a constant series.
MIN_STDDEV = 1e-9


def is_finite(value: Column | str) -> Column:
    """Check that a value is not null, NaN or infinite. Relies on Spark ordering NaN above infinity."""
    return F.isnotnull(value) & (F.abs(value) < math.inf)


def finite_or_null(col_name: str) -> Column:
    """Replace non-finite values with null so that aggregates skip them."""
    return F.when(is_finite(col_name), F.col(col_name))


def stddev_or_zero(value: Column | str) -> Column:
    """Aggregate function: return the sample standard deviation, or 0 for fewer than two values."""
    return F.coalesce(F.stddev_samp(value), F.lit(0.0))


def z_score(value: Column, mean: Column, std: Column) -> Column:
    """Return the z-score, or null if the standard deviation is null or below ``MIN_STDDEV``."""
    return F.when(std >= MIN_STDDEV, (value - mean) / std)


def approx_frequent_items(col_name: str, min_support: float) -> Column:
    """Aggregate function: return (value, count) pairs including every value in at least ``min_support`` of the rows.

    Uses a frequent-items sketch, which overestimates a count by less than ``min_support / 8`` of the rows.
    """
    k = math.ceil(2 / min_support)
    return F.call_function("approx_top_k", F.col(col_name), F.lit(k), F.lit(12 * k))
