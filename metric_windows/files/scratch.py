"""Scratch space in the cluster's shared checkpoint directory, which survives executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from metric_windows.files.paths import SharedPath

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_cluster_parallelism(spark: SparkSession) -> int:
    """Return a task count that saturates the cluster. Shuffle partitions account for executors not yet started."""
    cores = spark.sparkContext.defaultParallelism
    return (
        cores
        if is_local(spark)
        else max(2 * cores, int(spark.conf.get("spark.sql.shuffle.partitions")))
    )


def get_scratch_root(spark: SparkSession) -> SharedPath:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave that unset."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_CONF, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return SharedPath(spark, checkpoint_dir)
    if not is_local(spark):
        raise ValueError(
            f"set {CHECKPOINT_DIR_CONF} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="metric-windows-"))
    return SharedPath(spark, sc.getCheckpointDir())


def new_scratch_path(spark: SparkSession, label: str) -> SharedPath:
    """Return a unique path, without creating it, for output that must outlive the call that writes it."""
    return get_scratch_root(spark) / f"{label}-{uuid.uuid4().hex}"


def resolve_work_dir(
    spark: SparkSession, work_dir: str | None, label: str
) -> SharedPath:
    """Return ``work_dir`` if provided, otherwise a new scratch path."""
    return (
        new_scratch_path(spark, label)
        if work_dir is None
        else SharedPath(spark, work_dir)
    )


@contextmanager
def temporary_folder(spark: SparkSession, label: str) -> Iterator[SharedPath]:
    """Create a temporary directory and delete it when the context exits."""
    temp_dir = new_scratch_path(spark, label).make_folder()
    try:
        yield temp_dir
    finally:
        temp_dir.file_system.delete(temp_dir.hadoop_path, True)


def reliable_checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly materialize a DataFrame and truncate its lineage with a reliable checkpoint."""
    sc = rows.sparkSession.sparkContext
    scratch_root = get_scratch_root(rows.sparkSession)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(str(scratch_root))
    return rows.checkpoint()


def materialize_parquet(rows: DataFrame, path: SharedPath | str) -> DataFrame:
    """Write a DataFrame as a new Parquet table and read it back."""
    rows.write.parquet(str(path))
    return rows.sparkSession.read.schema(rows.schema).parquet(str(path))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame until the context exits. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
