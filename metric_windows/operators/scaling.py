"""Standard scaling, with one mean and stddev for window sums and one for window means, shared by all series."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import StandardScaler, StandardScalerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metric_windows.columns import AVG, SUM
from metric_windows.functions.values import stddev_or_zero

# Feature columns by short name, in the order of the Spark ML feature vector.
FEATURES = {"sum": SUM, "avg": AVG}

_DRIFT_SCHEMA = "model_id bigint, feature string, n_samples bigint, scaled_mean double, scaled_std double, n_beyond_three bigint"


@dataclass(frozen=True)
class Scaler:
    """Scales a feature to ``(x - mean) / std``, or to 0 where ``std`` is 0, as Spark ML does.

    The parameters are literals in the query plan, so scaling is plain arithmetic that also works inside arrays.
    The means are ``None`` only if the scaler was fitted on no samples.
    """

    sum_mean: float | None
    sum_std: float
    avg_mean: float | None
    avg_std: float
    n_samples: int | None = None
    model_id: int | None = None

    @classmethod
    def from_ml_model(cls, model: StandardScalerModel) -> Scaler:
        """Build a scaler from a Spark ML model fitted on the features ``[sum, avg]``."""
        if len(model.std) != len(FEATURES):
            raise ValueError(
                f"the model scales {len(model.std)} features instead of sum and avg"
            )
        sum_mean, avg_mean = (
            model.mean.toArray().tolist() if model.getWithMean() else (0.0, 0.0)
        )
        sum_std, avg_std = (
            model.std.toArray().tolist() if model.getWithStd() else (1.0, 1.0)
        )
        return cls(sum_mean, sum_std, avg_mean, avg_std)

    def parameters(self, feature: str) -> tuple[float | None, float]:
        """Return the mean and stddev of the ``sum`` or ``avg`` feature."""
        return {
            "sum": (self.sum_mean, self.sum_std),
            "avg": (self.avg_mean, self.avg_std),
        }[feature]

    def scale_sum(self, value: Column) -> Column:
        return _scale(value, self.sum_mean, self.sum_std)

    def scale_avg(self, value: Column) -> Column:
        return _scale(value, self.avg_mean, self.avg_std)

    def unscale_sum(self, scaled: Column) -> Column:
        return _unscale(scaled, self.sum_mean, self.sum_std)

    def unscale_avg(self, scaled: Column) -> Column:
        return _unscale(scaled, self.avg_mean, self.avg_std)


def _scale(value: Column, mean: float | None, std: float) -> Column:
    return (value - mean) / std if std else F.when(value.isNotNull(), 0.0)


def _unscale(scaled: Column, mean: float | None, std: float) -> Column:
    return scaled * std + mean if std else F.lit(None).cast("double")


def fit_scaler(cells: DataFrame) -> Scaler:
    """Fit the mean and sample stddev of both features in one pass. All non-empty cells are weighted equally."""
    moments = cells.agg(
        F.avg(SUM), stddev_or_zero(SUM), F.avg(AVG), stddev_or_zero(AVG), F.count(SUM)
    )
    return Scaler(*moments.collect()[0])


def scale_cells(cells: DataFrame, scaler: Scaler) -> DataFrame:
    """Add ``sum_scaled`` and ``avg_scaled``, null for cells without values."""
    return cells.withColumns(
        {
            "sum_scaled": scaler.scale_sum(F.col(SUM)),
            "avg_scaled": scaler.scale_avg(F.col(AVG)),
        }
    )


def fit_ml_scaler(cells: DataFrame) -> StandardScalerModel:
    """Like ``fit_scaler``, but return a Spark ML model for ML pipelines. ``load_scaler`` can read the saved model."""
    estimator = StandardScaler(
        inputCol="features", outputCol="scaled_features", withMean=True, withStd=True
    )
    return estimator.fit(
        _assemble_features(cells, estimator.getInputCol(), on_null="skip")
    )


def scale_cells_with_ml(cells: DataFrame, model: StandardScalerModel) -> DataFrame:
    """Like ``scale_cells``, but use a Spark ML model's ``transform``."""
    transformed_df = model.transform(
        _assemble_features(cells, model.getInputCol(), on_null="keep")
    )
    scaled = vector_to_array(F.col(model.getOutputCol()))
    features = [
        F.when(F.isnotnull(SUM), scaled[i]).alias(f"{name}_scaled")
        for i, name in enumerate(FEATURES)
    ]
    return transformed_df.select(*cells.columns, *features)


def _assemble_features(cells: DataFrame, output_col: str, on_null: str) -> DataFrame:
    return VectorAssembler(
        inputCols=list(FEATURES.values()), outputCol=output_col, handleInvalid=on_null
    ).transform(cells)


def build_drift_report(cells: DataFrame, scalers: Sequence[Scaler]) -> DataFrame:
    """Report scaled statistics per scaler and feature. A good fit has mean 0, stddev 1 and few values beyond 3 sigma.

    Scaling is linear, so the scaled moments are derived from the raw ones in a single pass for all models.
    """

    def build_report_row(scaler: Scaler, feature: str) -> Column:
        value, (mean, std) = F.col(FEATURES[feature]), scaler.parameters(feature)
        scaled_mean = _scale(F.avg(value), mean, std)
        scaled_std = _scale(F.stddev_samp(value), 0.0, abs(std))
        n_outliers = F.count_if(F.abs(_scale(value, mean, std)) > 3)
        return F.struct(
            F.lit(scaler.model_id),
            F.lit(feature),
            F.count(value),
            scaled_mean,
            scaled_std,
            n_outliers,
        )

    report_rows = F.array(
        *(
            build_report_row(scaler, feature)
            for scaler in scalers
            for feature in FEATURES
        )
    )
    return cells.agg(
        report_rows.cast(f"array<struct<{_DRIFT_SCHEMA}>>").alias("lines")
    ).select(F.inline("lines"))
