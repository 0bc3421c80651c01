"""Scaler persistence: a Parquet table with one row per model, or a Spark ML ``StandardScalerModel`` folder."""

from dataclasses import asdict, replace

from pyspark.ml.feature import StandardScalerModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from metric_windows.files.paths import SharedPath
from metric_windows.operators.scaling import Scaler

_MODEL_SCHEMA = "model_id bigint, n_samples bigint, sum_mean double, sum_std double, avg_mean double, avg_std double"


def load_scaler(
    spark: SparkSession, path: SharedPath | str, model_id: int | None = None
) -> Scaler:
    """Load the scaler at ``path``. For a model table, ``model_id`` defaults to the highest (current) id."""
    if _is_ml_model(spark, path):
        return Scaler.from_ml_model(StandardScalerModel.load(str(path)))
    models = _read_model_table(spark, path)
    if model_id is not None:
        models = models.filter(F.col("model_id") == model_id)
    model = models.orderBy(F.desc("model_id")).first()
    if model is None:
        raise LookupError(
            f"no scaler at {path}"
            if model_id is None
            else f"no scaler {model_id} at {path}"
        )
    return Scaler(**model.asDict())


def load_all_scalers(spark: SparkSession, path: SharedPath | str) -> list[Scaler]:
    """Load all scalers in a model table, oldest first. Safe to collect, as the table has only one row per fit."""
    scalers = [
        Scaler(**model.asDict()) for model in _read_model_table(spark, path).collect()
    ]
    return sorted(scalers, key=lambda scaler: scaler.model_id)


def save_scaler(spark: SparkSession, scaler: Scaler, path: SharedPath | str) -> Scaler:
    """Append a scaler to a model table as the current model, and return it with its assigned id."""
    if _is_ml_model(spark, path):
        raise ValueError(f"{path} is a Spark ML model, not a model table")
    existing = load_all_scalers(spark, path) if SharedPath(spark, path).exists() else []
    saved = replace(scaler, model_id=existing[-1].model_id + 1 if existing else 1)
    values = asdict(saved)
    columns = [
        F.lit(values[f.name]).cast(f.dataType).alias(f.name)
        for f in StructType.fromDDL(_MODEL_SCHEMA)
    ]
    model_df = spark.range(1, numPartitions=1).select(
        *columns, F.current_timestamp().alias("fitted_at")
    )
    model_df.write.mode("append").parquet(str(path))
    return saved


def _is_ml_model(spark: SparkSession, path: SharedPath | str) -> bool:
    return (SharedPath(spark, path) / "metadata").exists()


def _read_model_table(spark: SparkSession, path: SharedPath | str) -> DataFrame:
    return spark.read.schema(_MODEL_SCHEMA).parquet(str(path))
