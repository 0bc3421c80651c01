"""Jobs that train and apply machine learning models on the window vectors."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metric_windows.columns import GROUP, START
from metric_windows.files.scratch import (
    new_scratch_path,
    materialize_parquet,
    resolve_work_dir,
)
from metric_windows.learning.families import (
    build_complete_vectors,
    compute_reconstruction_errors,
)
from metric_windows.learning.imputation import impute_missing_values
from metric_windows.learning.incidents import (
    LABEL,
    label_windows,
    score_windows,
    train_classifier,
    build_window_features,
)
from metric_windows.learning.states import fit_states
from metric_windows.operators.windows import (
    aggregate_cells,
    assign_windows,
    aggregate_measurements,
)
from metric_windows.plans.common import DEFAULT_CUTOFF
from metric_windows.sources.archive import Archive
from metric_windows.sources.outputs import next_model_folder, publish_table


def operating_state_clusters(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Fit and save up to three operating-state clusters per family of similar groups, and assign each window to one."""
    archive = Archive(spark, data_dir)
    vectors = _materialize_z_vectors(archive)
    state_model = fit_states(vectors, n_states=3)
    publish_table(
        state_model.means(archive.registry),
        resolve_work_dir(spark, work_dir, "operating-states"),
    )
    return state_model.assign(vectors)


def reconstruction_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each complete window by reconstruction error, its deviation from its family's usual metric correlations."""
    return compute_reconstruction_errors(
        _materialize_z_vectors(Archive(spark, data_dir))
    )


def incident_classifier(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    cutoff: datetime = DEFAULT_CUTOFF,
) -> DataFrame:
    """Train and save a classifier on windows before ``cutoff``, labeled from incident tickets, and score the rest."""
    archive = Archive(spark, data_dir)
    scratch_dir = new_scratch_path(spark, "incident-examples")
    features = materialize_parquet(
        build_window_features(
            aggregate_measurements(archive.readings), archive.registry
        ),
        scratch_dir / "features",
    )
    examples = materialize_parquet(
        label_windows(features, archive.read("incident_labels")),
        scratch_dir / "examples",
    )
    model = train_classifier(examples.filter(F.col(START) < cutoff))
    model.save(
        str(next_model_folder(resolve_work_dir(spark, work_dir, "incident-model")))
    )
    return score_windows(examples.filter(F.col(START) >= cutoff), model).select(
        GROUP, START, LABEL, "score"
    )


def learned_placeholder_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each window's vector of unscaled means, with imputed values in place of the main job's placeholders."""
    archive = Archive(spark, data_dir)
    return impute_missing_values(
        aggregate_cells(assign_windows(archive.readings)), archive.registry
    )


def _materialize_z_vectors(archive: Archive) -> DataFrame:
    """Materialize the z-score vectors as Parquet so they are computed once for both fitting and scoring."""
    vectors = build_complete_vectors(
        aggregate_measurements(archive.readings), archive.registry
    )
    return materialize_parquet(vectors, new_scratch_path(archive.spark, "z-vectors"))
