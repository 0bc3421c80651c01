"""Intermediate tables that survive executor loss, and join helpers for large tables and skewed keys."""

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metric_windows.files.paths import SharedPath
from metric_windows.files.scratch import new_scratch_path, temporary_folder
from metric_windows.operators.joins import fits_broadcast

Materializer = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(rows: DataFrame, path: SharedPath | str | None = None) -> DataFrame:
    """Write rows as a new table, by default under ``spark.checkpoint.dir``, and return that table.

    The shuffle files that led to it are freed at once, so that a job needs the disk of its largest step and not
    of all steps together.
    """
    spark = rows.sparkSession
    location = str(path or new_scratch_path(spark, "corpus-table"))
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        rows.write.parquet(location, compression="zstd")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(rows.schema).parquet(location)


@contextmanager
def workspace(spark: SparkSession, label: str) -> Iterator[Materializer]:
    """Yield a materializer like ``stored`` whose tables are deleted when the context exits."""
    with temporary_folder(spark, label) as temp_dir:
        yield lambda rows: stored(rows, temp_dir / uuid.uuid4().hex)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Hint the right side of a join: broadcast if a scan shows it is small enough, otherwise sort-merge."""
    return F.broadcast(df) if fits_broadcast(df) else df.hint("merge")


def aggregate_for_skew_join(
    rows: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate by ``keys`` so that the result can be safely joined back to skewed data.

    Grouping by a struct forces the join to reshuffle the aggregates, which adaptive query execution needs in order
    to split a hot key across tasks. A window, or a join that reuses the aggregate's partitioning, would send it
    to a single task.
    """
    return (
        rows.groupBy(F.struct(*keys).alias("group"))
        .agg(*aggregates)
        .select("group.*", "*")
        .drop("group")
    )


def literal_table(
    spark: SparkSession, column_names: Sequence[str], rows: Sequence[tuple]
) -> DataFrame:
    """Build a small config table from plan literals. Unlike ``createDataFrame``, this starts no Python worker."""
    structs = (
        F.struct(*(F.lit(value).alias(name) for name, value in zip(column_names, row)))
        for row in rows
    )
    return spark.range(1, numPartitions=1).select(F.inline(F.array(*structs)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
