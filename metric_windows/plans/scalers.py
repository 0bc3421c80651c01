"""Jobs that fit, apply and validate scalers."""

from datetime import datetime

from pyspark.ml.feature import StandardScalerModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metric_windows.columns import AVG, CELL_KEY, EVENT_TIME, SUM
from metric_windows.files.scratch import resolve_work_dir
from metric_windows.functions.times import ceil_time
from metric_windows.operators.metric_scalers import fit_robust, fit_sigma_clipped
from metric_windows.operators.scaling import (
    FEATURES,
    build_drift_report,
    fit_ml_scaler,
    fit_scaler,
    scale_cells,
    scale_cells_with_ml,
)
from metric_windows.operators.vectors import (
    SumKind,
    build_vectors,
    select_listed_features,
)
from metric_windows.operators.windows import (
    DEFAULT_WIDTH_MS,
    aggregate_metrics,
    assign_windows,
    filter_measurements,
    aggregate_measurements,
)
from metric_windows.plans.common import DEFAULT_CUTOFF, load_active_cells
from metric_windows.sources.archive import Archive
from metric_windows.sources.outputs import next_model_folder, publish_table
from metric_windows.sources.scalers import load_all_scalers, load_scaler, save_scaler


def fit_global_scaler(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Fit and save the global scaler used by the streaming job, then reload it and return its parameters."""
    archive = Archive(spark, data_dir)
    path = resolve_work_dir(spark, work_dir, "scaler")
    save_scaler(
        spark,
        fit_scaler(
            archive.registry.keep_registered(aggregate_measurements(archive.readings))
        ),
        path,
    )
    scaler = load_scaler(spark, path)
    rows = [
        F.struct(*map(F.lit, (feature, scaler.n_samples, *scaler.parameters(feature))))
        for feature in FEATURES
    ]
    row_type = "struct<feature string, n_samples bigint, feature_mean double, feature_std double>"
    return spark.tvf.inline(F.array(*(row.cast(row_type) for row in rows)))


def scaled_window_metrics(
    spark: SparkSession, data_dir: str, model: str | None = None
) -> DataFrame:
    """Return each cell's raw and scaled sum and mean, using a saved scaler (the archive's by default)."""
    archive = Archive(spark, data_dir)
    return scale_cells(
        _load_registered_cells(archive),
        load_scaler(spark, model or archive.path("scaler_models")),
    )


def ml_scaled_window_metrics(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Fit the scaler as a Spark ML model, save it, and scale each cell with the reloaded model.

    If there are no values to fit on, no model is saved and all scaled values are null.
    """
    archive = Archive(spark, data_dir)
    cells = _load_registered_cells(archive)
    if archive.registry.keep_registered(
        assign_windows(filter_measurements(archive.readings))
    ).isEmpty():
        return cells.withColumns(
            {f"{feature}_scaled": F.lit(None).cast("double") for feature in FEATURES}
        )
    path = str(next_model_folder(resolve_work_dir(spark, work_dir, "ml-scaler")))
    fit_ml_scaler(cells).save(path)
    return scale_cells_with_ml(cells, StandardScalerModel.load(path))


def fit_and_apply_vectors(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    cutoff: datetime = DEFAULT_CUTOFF,
) -> DataFrame:
    """Fit and save a scaler on the windows before ``cutoff``, then reload it to build vectors for the rest."""
    archive = Archive(spark, data_dir)
    # Filter on event time to allow predicate pushdown to the Parquet scan; a window filter would not be pushed down.
    is_training = F.col(EVENT_TIME) < ceil_time(F.lit(cutoff), DEFAULT_WIDTH_MS)
    training_cells = archive.registry.keep_registered(
        aggregate_measurements(archive.readings.filter(is_training))
    )
    path = resolve_work_dir(spark, work_dir, "scaler")
    save_scaler(spark, fit_scaler(training_cells), path)
    holdout_readings = assign_windows(archive.readings.filter(~is_training))
    return build_vectors(
        holdout_readings,
        archive.registry,
        load_scaler(spark, path),
        sum_kind=SumKind.PLAIN,
    )


def model_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report drift by checking whether each saved scaler still standardizes the main job's features."""
    archive = Archive(spark, data_dir)
    features = select_listed_features(
        aggregate_measurements(archive.readings), archive.registry
    )
    return build_drift_report(
        features, load_all_scalers(spark, archive.path("scaler_models"))
    )


def approx_robust_scaler(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Fit and save a robust scaler per metric, using approximate quartiles of its window means."""
    parameters = fit_robust(load_active_cells(Archive(spark, data_dir)))
    return publish_table(parameters, resolve_work_dir(spark, work_dir, "robust-scaler"))


def sigma_clipped_scaler(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Fit and save each metric's mean and standard deviation, sigma-clipped to exclude spikes and fault codes."""
    parameters = fit_sigma_clipped(load_active_cells(Archive(spark, data_dir)))
    return publish_table(
        parameters, resolve_work_dir(spark, work_dir, "clipped-scaler")
    )


def _load_registered_cells(archive: Archive) -> DataFrame:
    cells = aggregate_metrics(assign_windows(archive.readings))
    return archive.registry.keep_registered(cells).select(*CELL_KEY, SUM, AVG)
