"""Score each closed window against a trailing baseline of its own series."""

import itertools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from metric_windows.columns import AVG, CELL_KEY, END, GROUP, METRIC, START
from metric_windows.files.paths import SharedPath
from metric_windows.files.revisions import VersionedTable
from metric_windows.files.scratch import cached
from metric_windows.operators.history import (
    DEFAULT_BASELINE_MS,
    compute_trailing_scores,
)
from metric_windows.streaming.runner import create_idempotent_writer


class ScoreTable:
    """An append-only table of ``compute_trailing_scores`` results for a stream of closed cells.

    Windows close in time order and every score row stores its cell's mean, so the most recent micro-batches
    provide the baseline for the next one. No per-series state is kept.
    """

    _SCHEMA = (
        f"{GROUP} string, {METRIC} string, {START} timestamp, {END} timestamp, "
        f"{AVG} double, n_baseline int, score double"
    )

    def __init__(
        self,
        spark: SparkSession,
        path: SharedPath | str,
        baseline_ms: int = DEFAULT_BASELINE_MS,
    ):
        self._revisions = VersionedTable(spark, path, self._SCHEMA)
        self._baseline_ms = baseline_ms

    def writer(self, cells: DataFrame, checkpoint: str) -> DataStreamWriter:
        return create_idempotent_writer(
            cells.select(*CELL_KEY, AVG), self._revisions, self._append, checkpoint
        )

    def read(self) -> DataFrame:
        return self._revisions.appended()

    def _append(self, batch_df: DataFrame, batch_id: int) -> None:
        start_ms = F.unix_millis(START)
        with cached(batch_df):
            first_ms, last_ms = batch_df.agg(
                F.min(start_ms), F.max(start_ms)
            ).collect()[0]
            if first_ms is None:
                return
            baseline_df = self._since(first_ms - self._baseline_ms).select(
                batch_df.columns
            )
            scores = compute_trailing_scores(
                batch_df.unionByName(baseline_df), self._baseline_ms
            ).filter(start_ms >= first_ms)
            self._revisions.commit(scores, batch_id, notes={"last_start_ms": last_ms})

    def _since(self, start_ms: int) -> DataFrame:
        def overlaps_range(version: int) -> bool:
            return self._revisions.notes(version)["last_start_ms"] >= start_ms

        versions = itertools.takewhile(
            overlaps_range, reversed(self._revisions.numbers)
        )
        return self._revisions.appended(versions).filter(
            F.col(START) >= F.timestamp_millis(F.lit(start_ms))
        )
