"""A registry that is refreshed from its change log while a stream joins against it."""

import uuid
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metric_windows.columns import GROUP
from metric_windows.files.paths import SharedPath
from metric_windows.files.scratch import get_cluster_parallelism
from metric_windows.operators.joins import SALT
from metric_windows.operators.registry_changes import (
    RegistryHistory,
    extend_history,
    init_history,
)
from metric_windows.sources.feeds import stream_table
from metric_windows.sources.registry import UPDATES_SCHEMA
from metric_windows.streaming.runner import StreamSettings


class LiveRegistry:
    """The registry history, stored as a bucketed table in ``folder`` and updated from new change log files.

    The history is unbounded, so it is never broadcast, and the query plan works at any size. The stream reads a
    single-partition table whose location Spark resolves on every micro-batch. Pointing that partition at a new
    version swaps the registry atomically, and micro-batches never read the change log.
    """

    def __init__(
        self,
        entries: DataFrame,
        log_folder: str,
        folder: SharedPath,
        hot_groups: Sequence[str],
    ):
        self._spark = entries.sparkSession
        self._folder = folder
        self._log = stream_table(
            self._spark,
            str(SharedPath(self._spark, log_folder).make_folder()),
            UPDATES_SCHEMA,
        )
        self._name, self._n_buckets = (
            f"live_registry_{uuid.uuid4().hex}",
            get_cluster_parallelism(self._spark),
        )
        self._history = RegistryHistory(
            init_history(entries), GROUP, for_stream=True
        ).spreading(hot_groups)
        self._version, self._copies = self._store(self._history.table)
        self._superseded: list[tuple[int, SharedPath]] = []
        self._spark.sql(
            f"CREATE TABLE {self._name} ({self._copies.schema.toDDL()}, live int) USING parquet PARTITIONED BY (live) "
            f"CLUSTERED BY ({GROUP}, {SALT}) INTO {self._n_buckets} BUCKETS LOCATION {{place}}",
            place=str((folder / "table").make_folder()),
        )
        self._spark.sql(
            f"ALTER TABLE {self._name} ADD PARTITION (live = 1) LOCATION {{to}}",
            to=str(self._version),
        )
        self.registry = replace(self._history, bucketed=self._spark.table(self._name))

    def refresh(self, get_last_committed_batch_id: Callable[[], int]) -> None:
        """Merge new change log files, and delete superseded versions that no micro-batch can still be reading."""

        def merge_updates(updates: DataFrame, _: int) -> None:
            previous_version = self._version
            history = self._copies.filter(F.col(SALT) == 0).drop(SALT)
            self._version, self._copies = self._store(extend_history(history, updates))
            self._spark.sql(
                f"ALTER TABLE {self._name} PARTITION (live = 1) SET LOCATION {{to}}",
                to=str(self._version),
            )
            self._superseded.append((get_last_committed_batch_id(), previous_version))

        StreamSettings().run(
            self._spark,
            self._log.writeStream.foreachBatch(merge_updates),
            self._folder / "merged",
        )
        while (
            self._superseded and self._superseded[0][0] < get_last_committed_batch_id()
        ):
            _, version_path = self._superseded.pop(0)
            version_path.file_system.delete(version_path.hadoop_path, True)

    def close(self) -> None:
        self._spark.sql(f"DROP TABLE {self._name}")

    def _store(self, history: DataFrame) -> tuple[SharedPath, DataFrame]:
        version_path = self._folder / f"version-{uuid.uuid4().hex}"
        return version_path, replace(self._history, table=history).store_copies(
            version_path, self._n_buckets
        )
