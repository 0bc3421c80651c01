"""Enforce each metric's configured range on messages and use it for min-max normalization."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metric_windows.columns import AVG, COUNT, METRIC, VALUE
from metric_windows.functions.values import finite_or_null, is_finite
from metric_windows.operators.joins import Lookup

RULES_SCHEMA = (
    f"{METRIC} string, min_value double, max_value double, on_violation string"
)


def enforce_bounds(messages: DataFrame, rules: DataFrame) -> DataFrame:
    """Clamp, null out or drop values outside their metric's inclusive bounds, and record the result in ``outcome``.

    A null bound means unbounded, a rule whose minimum exceeds its maximum is ignored, and an unknown action
    leaves the value unchanged. Non-finite values become null.
    """
    value = F.col(VALUE)
    min_value = F.col("min_value")
    max_value = F.col("max_value")
    action = F.col("on_violation")
    valid_rules = rules.filter(~_has_inverted_bounds()).withColumn(
        "has_rule", F.lit(True)
    )
    violated_bound = F.when(value < min_value, min_value).when(
        value > max_value, max_value
    )
    outcome_expr = (
        F.when(~is_finite(VALUE), "missing")
        .when(F.isnull("has_rule"), "no_rule")
        .when(violated_bound.isNull(), "in_range")
        .when(action == "clamp", "clamped")
        .when(action == "blank", "blanked")
        .when(action == "drop", "dropped")
        .otherwise("tolerated")
    )
    checked = (
        Lookup.measured(valid_rules, METRIC)
        .join(messages, "left")
        .withColumn("outcome", outcome_expr)
    )
    outcome = F.col("outcome")
    cleaned_value = F.when(outcome == "clamped", violated_bound).when(
        outcome != "blanked", finite_or_null(VALUE)
    )
    return (
        checked.filter(outcome != "dropped")
        .withColumn(VALUE, cleaned_value)
        .select(*messages.columns, "outcome")
    )


def count_rule_violations(messages: DataFrame, rules: DataFrame) -> DataFrame:
    """Count the finite values below and above each rule's bounds, as a dry run before enforcing the rules."""
    value = F.col(VALUE)
    matched = Lookup.measured(rules, METRIC).join(messages.filter(is_finite(VALUE)))
    counts = matched.groupBy(METRIC).agg(
        F.count("*").alias(COUNT),
        F.count_if(~_has_inverted_bounds() & (value < F.col("min_value"))).alias(
            "n_below"
        ),
        F.count_if(~_has_inverted_bounds() & (value > F.col("max_value"))).alias(
            "n_above"
        ),
    )
    report = (
        rules.select(METRIC, "on_violation", _has_inverted_bounds().alias("is_void"))
        .join(counts, METRIC, "left")
        .fillna(0)
    )
    return report.withColumn(
        "violation_share", F.try_divide(F.col("n_below") + F.col("n_above"), COUNT)
    )


def normalize_by_range(cells: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``avg_normalized``: the mean scaled by its metric's range and clamped to [0, 1], or null without a range."""
    min_value = F.col("min_value")
    max_value = F.col("max_value")
    ranges = Lookup.measured(
        rules.filter(min_value < max_value).select(METRIC, min_value, max_value), METRIC
    )
    scaled = F.greatest(
        F.lit(0.0),
        F.least(F.lit(1.0), (F.col(AVG) - min_value) / (max_value - min_value)),
    )
    return ranges.join(cells, "left").select(
        *cells.columns, F.when(min_value.isNotNull(), scaled).alias("avg_normalized")
    )


def _has_inverted_bounds() -> Column:
    return (F.col("min_value") > F.col("max_value")).eqNullSafe(True)
