"""Batch job outputs: published vectors and models, upsertable aggregates, and accepted and rejected rows."""

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metric_windows.columns import (
    CELL_COLUMNS,
    CELL_KEY,
    COUNT,
    END,
    GROUP,
    METRIC,
    START,
    SUM,
)
from metric_windows.files.paths import SharedPath
from metric_windows.files.publishing import replace_folder
from metric_windows.files.upserts import UpsertTable
from metric_windows.operators.records import (
    VECTOR_SCHEMA,
    Encoding,
    flatten_window,
    nest_window,
)
from metric_windows.operators.windows import with_mean


class PublishedVectors:
    """Vector files in the streaming job's output format, fully overwritten by each ``publish``.

    Readers switch to the new files only when all are written, so a failed rerun leaves the previous output intact.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: SharedPath | str,
        encoding: Encoding = Encoding.JSON,
    ):
        self._path = SharedPath(spark, path)
        self._encoding = encoding

    def publish(self, vectors: DataFrame) -> None:
        writer = (
            nest_window(vectors)
            .write.format(self._encoding.file_format)
            .options(**self._encoding.options)
        )
        replace_folder(writer, self._path)

    def read(self) -> DataFrame:
        return flatten_window(
            self._path.spark.read.load(
                str(self._path), self._encoding.file_format, VECTOR_SCHEMA
            )
        )


class CellTable:
    """A table of cells (aggregates per group, metric and window) that supports upserting late readings.

    A repair reads only the affected hours.
    """

    _SCHEMA = (
        f"{GROUP} string, {METRIC} string, {START} timestamp, {END} timestamp, "
        f"{COUNT} bigint, {SUM} double, n_late bigint"
    )

    def __init__(self, spark: SparkSession, path: SharedPath | str):
        self._table = UpsertTable(spark, path, self._SCHEMA, CELL_KEY)

    def initialize(self, cells: DataFrame) -> None:
        """Write the cells of the on-time readings. No-op if the table is already initialized."""
        zero_count = F.lit(0).cast("long")
        self._table.upsert(
            cells.select(*CELL_KEY, COUNT, SUM),
            0,
            lambda df, _: df.withColumn("n_late", zero_count),
        )

    def repair(self, late_cells: DataFrame, repair_no: int) -> None:
        """Merge in the cells of late readings. ``repair_no`` increases from 1 and makes retries idempotent."""

        def merge_totals(late_df: DataFrame, existing_df: DataFrame) -> DataFrame:
            totals = (F.sum(name).alias(name) for name in (COUNT, SUM, "n_late"))
            return existing_df.unionByName(late_df).groupBy(*CELL_KEY).agg(*totals)

        self._table.upsert(
            late_cells.select(*CELL_KEY, COUNT, SUM, F.col(COUNT).alias("n_late")),
            repair_no,
            merge_totals,
        )

    def read(self) -> DataFrame:
        """Return the cells with their late-value count and merge action (unchanged, inserted or updated)."""
        n_late = F.col("n_late")
        action = (
            F.when(n_late == 0, "unchanged")
            .when(n_late == F.col(COUNT), "inserted")
            .otherwise("updated")
        )
        return with_mean(self._table.read()).select(
            *CELL_COLUMNS, n_late, action.alias("merge_action")
        )


def publish_table(
    df: DataFrame, path: SharedPath | str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the Parquet table at ``path`` with ``df`` (e.g. fitted parameters) and return the written table."""
    replace_folder(
        df.write.format("parquet").partitionBy(*partition_by),
        SharedPath(df.sparkSession, path),
    )
    return df.sparkSession.read.schema(df.schema).parquet(str(path))


def next_model_folder(folder: SharedPath) -> SharedPath:
    """Return the first unused path from ``model-1`` onwards, so existing Spark ML models aren't overwritten."""
    return next(
        path
        for version in itertools.count(1)
        if not (path := folder / f"model-{version}").exists()
    )


def publish_by_verdict(
    df: DataFrame,
    path: SharedPath | str,
    is_accepted: Column,
    accepted: Sequence[str],
    rejected: Sequence[str],
) -> tuple[DataFrame, DataFrame]:
    """Write the ``verdict=accepted`` and ``verdict=rejected`` partitions in one pass, and return both.

    ``accepted`` and ``rejected`` list the columns to keep in each partition.
    """
    columns = [
        F.when(
            F.when(is_accepted, name in accepted).otherwise(name in rejected),
            F.col(name),
        ).alias(name)
        for name in dict.fromkeys([*accepted, *rejected])
    ]
    labeled_df = df.select(
        *columns, F.when(is_accepted, "accepted").otherwise("rejected").alias("verdict")
    )
    published_df = publish_table(labeled_df, path, partition_by=["verdict"])
    was_accepted = F.col("verdict") == "accepted"
    return published_df.filter(was_accepted).select(*accepted), published_df.filter(
        ~was_accepted
    ).select(*rejected)
