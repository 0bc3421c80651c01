"""Array expressions for layout alignment and basic linear algebra."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def align_to_layout(layout: Column | str, metrics: Column, values: Column) -> Column:
    """Align the ``values`` of distinct ``metrics`` to their layout positions, with null for missing metrics.

    Missing metrics are appended and the result is sorted, since a lookup per position would take quadratic time.
    """
    all_metrics = F.array_union(metrics, layout)
    pairs = F.sort_array(
        F.arrays_zip(all_metrics.alias("metric"), values.alias("value"))
    )
    layout_pairs = F.filter(
        pairs, lambda pair: F.array_contains(layout, pair["metric"])
    )
    return F.when(F.size(all_metrics) == F.size(layout), pairs).otherwise(layout_pairs)[
        "value"
    ]


def total(values: Column) -> Column:
    """Return the sum of an array of doubles."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def difference(left: Column | str, right: Column | str) -> Column:
    """Return the element-wise difference of two arrays of equal length."""
    return F.zip_with(left, right, lambda a, b: a - b)


def dot(left: Column | str, right: Column | str) -> Column:
    """Return the dot product of two arrays of equal length."""
    return total(F.zip_with(left, right, lambda a, b: a * b))


def squared_distance(left: Column | str, right: Column | str) -> Column:
    """Return the squared Euclidean distance between two arrays of equal length."""
    return total(F.zip_with(left, right, lambda a, b: (a - b) * (a - b)))


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` in a single-row generator to prevent repeated evaluation.

    Predicate pushdown inlines a projected expression into every pushed filter, so a parser would run
    several times per row. The optimizer does not inline generator output.
    """
    return F.explode_outer(F.array(value))
