"""Incident classifier for metric windows, trained on operators' tickets."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metric_windows.columns import AVG, END, GROUP, SERIES_KEY, START
from metric_windows.functions.times import floor_time
from metric_windows.functions.values import z_score
from metric_windows.operators.registry import Registry
from metric_windows.operators.timeline import (
    MIN_TIME_MICROS,
    BLOCK,
    as_of_join,
    in_own_block,
    time_ordered_window,
    assign_overlapping_blocks,
)
from metric_windows.operators.windows import DEFAULT_WIDTH_MS

LABEL = "is_incident"

_BASE_FEATURES = ("mean_z", "mean_surprise", "max_surprise", "outlier_share")
FEATURES = (*_BASE_FEATURES, *(f"{name}_nearby" for name in _BASE_FEATURES))

# A normal distribution's interquartile range, in standard deviations.
_NORMAL_IQR = 1.349


def build_window_features(
    cells: DataFrame, registry: Registry, radius_ms: int = 3 * DEFAULT_WIDTH_MS
) -> DataFrame:
    """Compute how far registered metrics deviate from baseline per group and window, plus rolling averages.

    The features are unitless and independent of the layout, so one model serves all groups. They also use a
    robust z-score (median and IQR), because a single fault code inflates the standard deviation.
    """
    baselines = cells.groupBy(*SERIES_KEY).agg(
        F.avg(AVG).alias("mean"),
        F.stddev_samp(AVG).alias("std"),
        F.percentile_approx(AVG, [0.25, 0.5, 0.75], 1_000).alias("q"),
    )
    value, quartiles = F.col(AVG), F.col("q")
    z = F.abs(F.coalesce(z_score(value, F.col("mean"), F.col("std")), F.lit(0.0)))
    robust_z = F.abs(
        F.coalesce(
            z_score(value, quartiles[1], (quartiles[2] - quartiles[0]) / _NORMAL_IQR), z
        )
    )
    log_robust_z = F.log1p(F.least(robust_z, F.lit(50.0)))
    with_baselines = cells.join(
        registry.keep_listed(baselines).select(baselines.columns), list(SERIES_KEY)
    )
    windows = with_baselines.groupBy(START, END, GROUP).agg(
        F.avg(z).alias("mean_z"),
        F.avg(log_robust_z).alias("mean_surprise"),
        F.max(log_robust_z).alias("max_surprise"),
        F.avg((robust_z > 3).cast("double")).alias("outlier_share"),
    )
    rolling_window = time_ordered_window(GROUP).rangeBetween(-radius_ms, radius_ms)
    rolling_avgs = {
        f"{name}_nearby": F.avg(name).over(rolling_window) for name in _BASE_FEATURES
    }
    return (
        assign_overlapping_blocks(windows, radius_ms, radius_ms)
        .withColumns(rolling_avgs)
        .filter(in_own_block())
        .drop(BLOCK)
    )


def label_windows(
    windows: DataFrame, tickets: DataFrame, width_ms: int = DEFAULT_WIDTH_MS
) -> DataFrame:
    """Add ``is_incident``, true if a ticket for the group overlaps the window. Open tickets extend indefinitely.

    Among tickets that start before the window ends, one overlaps if the latest end time is after the window start.
    """
    first_window_start = F.unix_micros(floor_time("started_at", width_ms))
    ticket_end = F.coalesce(F.unix_micros("ended_at"), F.lit(-MIN_TIME_MICROS))
    window_start = F.unix_micros(START)
    joined = as_of_join(
        windows,
        window_start,
        tickets,
        first_window_start,
        ticket_end,
        "latest_end",
        keys=[GROUP],
    )
    return joined.select(
        *windows.columns,
        (F.col("latest_end") > window_start).eqNullSafe(True).alias(LABEL),
    )


def train_classifier(
    training_df: DataFrame, regularization: float = 0.01
) -> PipelineModel:
    """Fit a feature scaling and logistic regression pipeline on labeled ``build_window_features`` output."""
    labeled = training_df.select(*FEATURES, F.col(LABEL).cast("double").alias("label"))
    # Add one negative and one positive example as a prior, so training succeeds even without tickets.
    label = F.col("id").cast("double")
    prior = training_df.sparkSession.range(2, numPartitions=1).select(
        *(label.alias(name) for name in labeled.columns)
    )
    stages = [
        VectorAssembler(inputCols=list(FEATURES), outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True),
        LogisticRegression(family="binomial", regParam=regularization, tol=1e-4),
    ]
    return Pipeline(stages=stages).fit(labeled.unionByName(prior))


def score_windows(windows: DataFrame, model: PipelineModel) -> DataFrame:
    """Add ``score``, the predicted probability of an incident."""
    return model.transform(windows).select(
        *windows.columns, vector_to_array(F.col("probability"))[1].alias("score")
    )
