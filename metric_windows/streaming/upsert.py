"""Publish vectors immediately and upsert later updates, without waiting for their windows to close."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from metric_windows.columns import (
    AVG_VECTOR,
    COUNT,
    END,
    GROUP,
    LAYOUT,
    SLOTS,
    START,
    SUM,
    SUM_VECTOR,
    VECTOR_KEY,
)
from metric_windows.files.paths import SharedPath
from metric_windows.files.upserts import UpsertTable
from metric_windows.functions.arrays import align_to_layout
from metric_windows.operators.registry import Registry
from metric_windows.operators.scaling import Scaler
from metric_windows.operators.vectors import collect_slots, scaled_features
from metric_windows.operators.windows import aggregate_cells
from metric_windows.streaming.runner import create_idempotent_writer


class VectorTable:
    """A streaming upsert table of vectors, keyed by group and window.

    Each row stores its raw counts and sums, so the table is the stream's only state: late messages are never dropped
    and no state accumulates in memory. A micro-batch reads only the affected hours and writes only the affected rows.
    """

    _SCHEMA = (
        f"{GROUP} string, {START} timestamp, {END} timestamp, {LAYOUT} array<string>, "
        f"{SUM_VECTOR} array<double>, {AVG_VECTOR} array<double>, n_revisions int, last_file_no int, "
        f"{SLOTS} array<struct<{COUNT}: bigint, {SUM}: double>>"
    )

    def __init__(self, spark: SparkSession, path: SharedPath | str):
        self._table = UpsertTable(spark, path, self._SCHEMA, VECTOR_KEY)

    def writer(
        self,
        windowed_df: DataFrame,
        registry: Registry,
        scaler: Scaler,
        checkpoint: str,
    ) -> DataStreamWriter:
        """Return a writer that upserts a stream of windowed messages, each tagged with its source ``file_no``.

        Replaying a micro-batch is idempotent.
        """
        update_columns = {
            SLOTS: _merge_slots(),
            "n_revisions": F.coalesce("n_revisions", F.lit(0)) + 1,
        }
        features = scaled_features(scaler)

        def merge_vectors(new: DataFrame, existing: DataFrame) -> DataFrame:
            old = existing.select(
                *VECTOR_KEY, F.struct(LAYOUT, SLOTS).alias("old"), "n_revisions"
            )
            return (
                new.join(old, list(VECTOR_KEY), "left")
                .withColumns(update_columns)
                .withColumns(features)
            )

        def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
            cells = aggregate_cells(batch_df, F.max("file_no").alias("file_no"))
            self._table.upsert(
                collect_slots(
                    cells, registry, extra={"last_file_no": F.max("file_no")}
                ),
                batch_id,
                merge_vectors,
            )

        return create_idempotent_writer(
            windowed_df, self._table, upsert_batch, checkpoint
        )

    def read(self) -> DataFrame:
        """Return the current vectors, each with its revision count and the file that last updated it."""
        return self._table.read().drop(SLOTS)


def _merge_slots() -> Column:
    """Add a row's ``old`` slots to its new ones, aligning by metric because the layout may have changed."""
    old = F.col("old")
    old_slots = align_to_layout(LAYOUT, old[LAYOUT], old[SLOTS])
    return F.when(old.isNull(), F.col(SLOTS)).otherwise(
        F.zip_with(SLOTS, old_slots, _add_slots)
    )


def _add_slots(new: Column, old: Column) -> Column:
    merged = F.struct(
        (new[COUNT] + old[COUNT]).alias(COUNT), (new[SUM] + old[SUM]).alias(SUM)
    )
    return F.when(new.isNull(), old).when(old.isNull(), new).otherwise(merged)
