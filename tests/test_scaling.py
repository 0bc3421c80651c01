"""Tests for fitting, saving, loading and validating scalers."""

import statistics

import pytest
from pyspark.ml.feature import StandardScaler
from pyspark.ml.linalg import Vectors
from pytest import approx

from metric_windows import Scaler, SumKind, VectorSpec
from metric_windows.columns import START
from metric_windows.operators.metric_scalers import fit_sigma_clipped
from metric_windows.operators.scaling import (
    build_drift_report,
    fit_ml_scaler,
    fit_scaler,
    scale_cells,
    scale_cells_with_ml,
)
from metric_windows.sources.scalers import load_scaler, save_scaler
from tests.builders import IDENTITY_SCALER, make_cells, messages, collect_sorted_rows

# Produces three cells with sums 4, 6, 8 and means 2, 6, 4, plus one empty cell.
INPUT_READINGS = [
    ("g", "m", t, v)
    for t, v in [(0, 1.0), (1, 3.0), (5, 6.0), (10, 4.0), (11, 4.0), (15, None)]
]


def test_fit_scaler_weights_non_empty_cells_equally(spark):
    assert fit_scaler(make_cells(spark, INPUT_READINGS)) == Scaler(
        6.0, approx(2.0), 4.0, approx(2.0), n_samples=3
    )


def test_stddev_is_zero_with_fewer_than_two_samples(spark):
    assert fit_scaler(make_cells(spark, INPUT_READINGS[:1])) == Scaler(
        1.0, 0.0, 1.0, 0.0, n_samples=1
    )
    assert fit_scaler(make_cells(spark, [])) == Scaler(
        None, 0.0, None, 0.0, n_samples=0
    )


@pytest.mark.parametrize(
    ("sum_kind", "factor"), [(SumKind.PER_ENTRY, 2), (SumKind.PLAIN, 1)]
)
def test_spec_fit_respects_registry_and_sum_kind(spark, sum_kind, factor):
    spec = VectorSpec(
        registry={"g": {"metrics": ["m", "n"]}},
        model=IDENTITY_SCALER,
        sum_kind=sum_kind,
    )
    scaler = spec.fit(messages(spark, [*INPUT_READINGS, ("g", "unlisted", 0, 99.0)]))
    assert scaler == Scaler(
        6.0 * factor, approx(2.0 * factor), 4.0, approx(2.0), n_samples=3
    )


def test_load_scaler_defaults_to_latest_version(spark, tmp_path):
    path = tmp_path / "models"
    first, second = (
        save_scaler(spark, Scaler(mean, 1.0, 2.0, 3.0), path) for mean in (0.5, 1.5)
    )
    assert (first.model_id, second.model_id) == (1, 2)
    assert (load_scaler(spark, path, model_id=1), load_scaler(spark, path)) == (
        first,
        second,
    )
    with pytest.raises(LookupError, match="no scaler 9"):
        load_scaler(spark, path, model_id=9)


def test_scaler_loaded_from_ml_model_matches_model_transform(spark, tmp_path):
    cells_df = make_cells(spark, INPUT_READINGS)
    model = fit_ml_scaler(cells_df)
    model.save(str(tmp_path / "model"))
    expected = [
        approx(row)
        for row in [(0, -1.0, -1.0), (5, 0.0, 1.0), (10, 1.0, 0.0), (15, None, None)]
    ]
    for scaled_df in (
        scale_cells_with_ml(cells_df, model),
        scale_cells(cells_df, load_scaler(spark, tmp_path / "model")),
    ):
        assert (
            collect_sorted_rows(scaled_df, START, "sum_scaled", "avg_scaled")
            == expected
        )


def test_save_scaler_rejects_path_containing_ml_model(spark, tmp_path):
    fit_ml_scaler(make_cells(spark, INPUT_READINGS)).save(str(tmp_path / "model"))
    with pytest.raises(ValueError, match="is a Spark ML model"):
        save_scaler(spark, IDENTITY_SCALER, tmp_path / "model")


def test_from_ml_model_uses_zero_mean_when_centering_is_disabled(spark):
    training_df = spark.createDataFrame(
        [(Vectors.dense(x, 2 * x),) for x in (1.0, 2.0, 3.0)], ["features"]
    )
    model = StandardScaler(inputCol="features", withMean=False).fit(
        training_df.coalesce(1)
    )
    assert Scaler.from_ml_model(model) == Scaler(0.0, approx(1.0), 0.0, approx(2.0))


def test_drift_report_distinguishes_well_fitted_and_stale_models(spark):
    models = [
        Scaler(6.0, 2.0, 4.0, 2.0, model_id=1),
        Scaler(0.0, 2.0, 9.0, 0.0, model_id=2),
    ]
    expected = [
        (1, "avg", 3, 0, 1, 0),
        (1, "sum", 3, 0, 1, 0),
        (2, "avg", 3, 0, 0, 0),
        (2, "sum", 3, 3, 1, 1),
    ]
    assert collect_sorted_rows(
        build_drift_report(make_cells(spark, INPUT_READINGS), models)
    ) == [approx(row) for row in expected]


def test_sigma_clipping_matches_iterative_outlier_removal(spark):
    inliers = [float(i % 7) for i in range(60)]
    samples = {
        "calm": inliers,
        "constant": [0.1] * 30,
        "endless": [*inliers, *(10.0**power for power in range(2, 8))],
        "masked": [*inliers, -999999.0, 80.0],
        "single": [4.0],
    }

    def compute_clipped_stats(values):
        for n_clips in range(4):
            mean, std = statistics.fmean(values), (
                statistics.stdev(values) if len(values) > 1 else 0.0
            )
            remaining = [
                value for value in values if abs(value - mean) <= 3 * std + 1e-9
            ]
            if remaining == values or n_clips == 3:
                return len(values), n_clips, mean, std
            values = remaining

    cells_df = make_cells(
        spark,
        [
            ("g", m, 5 * i, value)
            for m, values in samples.items()
            for i, value in enumerate(values)
        ],
    )
    expected = [
        approx((metric, len(values), *compute_clipped_stats(values)))
        for metric, values in samples.items()
    ]
    assert collect_sorted_rows(fit_sigma_clipped(cells_df, max_clips=3)) == expected
