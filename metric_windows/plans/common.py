"""Shared helpers for archive jobs."""

from contextlib import AbstractContextManager, nullcontext
from datetime import UTC, datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from metric_windows.columns import CELL_COLUMNS, GROUP, INTERVAL_MS
from metric_windows.files.paths import SharedPath
from metric_windows.files.scratch import temporary_folder, resolve_work_dir
from metric_windows.operators.joins import find_hot_keys
from metric_windows.operators.registry import Registry
from metric_windows.operators.windows import aggregate_measurements
from metric_windows.sources.archive import Archive

# Default time-based split: jobs fit on data before the cutoff and apply the result to the remaining data.
DEFAULT_CUTOFF = datetime(2025, 4, 1, tzinfo=UTC)


def load_active_cells(archive: Archive) -> DataFrame:
    """Aggregate archived readings with a finite value and a listed metric into five-second cells."""
    return archive.registry.keep_listed(
        aggregate_measurements(archive.readings)
    ).select(*CELL_COLUMNS)


class StreamContext:
    """Working directories and registry for a streaming query over one archived feed."""

    def __init__(
        self, spark: SparkSession, data_dir: str, feed: str, work_dir: str | None = None
    ):
        self.archive = Archive(spark, data_dir)
        self.feed = feed
        self._folder = resolve_work_dir(spark, work_dir, "stream")
        self._can_resume = work_dir is not None
        self.checkpoint = str(self._folder / "checkpoint")
        self.output = str(self._folder / "output")

    @cached_property
    def rows(self) -> DataFrame:
        return self.archive.read(self.feed)

    @cached_property
    def registry(self) -> Registry:
        """Registry snapshot taken at startup, with skew handling for hot groups if the join requires a shuffle."""
        registry = Registry.frozen(self.archive.read("group_registry"))
        if registry.can_broadcast([INTERVAL_MS]):
            return registry
        return registry.spreading(self.hot_groups)

    @cached_property
    def hot_groups(self) -> list[str]:
        return find_hot_keys(self.archive.messages(self.feed), GROUP)

    def replay_folder(self) -> AbstractContextManager[SharedPath]:
        """Return a context manager for the feed's replay directory, which is retained only if the run is resumable."""
        if self._can_resume:
            return nullcontext(self._folder / "replay")
        return temporary_folder(self.archive.spark, "replay")
