"""Start streaming queries with their trigger, checkpoint and state store settings."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from metric_windows.files.paths import SharedPath
from metric_windows.files.publishing import bind_output_to_checkpoint
from metric_windows.files.revisions import VersionedTable
from metric_windows.files.scratch import get_cluster_parallelism
from metric_windows.files.upserts import UpsertTable

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_ROCKSDB_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state store's row count costs a read before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# On a mounted disk a plain rename is atomic, and Spark's default manager spawns processes for every file.
_MOUNTED_DISK_CONF = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    )
}
# Without this, every reading of a hot group would be shuffled to the one task that holds its sessions.
_LOCAL_SESSION_MERGE_CONF = {
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
}

_session_lock = threading.Lock()


@dataclass(frozen=True)
class StreamSettings:
    """Trigger and state settings for a query. Spark pins the state settings in the checkpoint on the first start.

    Without a ``trigger_interval`` such as ``"5 seconds"``, the query processes all available data and stops.
    ``state_partitions`` defaults to ``get_cluster_parallelism``. State is stored off-heap in RocksDB.
    """

    trigger_interval: str | None = None
    state_partitions: int | None = None

    def start(
        self,
        spark: SparkSession,
        writer: DataStreamWriter,
        checkpoint: SharedPath | str,
    ) -> StreamingQuery:
        """Start a query, applying this module's defaults to unset keys. The session config is restored afterwards."""
        defaults = _LOCAL_SESSION_MERGE_CONF | _ROCKSDB_CONF
        if SharedPath(spark, checkpoint).scheme == "file":
            defaults |= _MOUNTED_DISK_CONF
        conf = {
            key: value
            for key, value in defaults.items()
            if spark.conf.get(key, None) is None
        }
        conf[_SHUFFLE_PARTITIONS] = str(
            self.state_partitions or get_cluster_parallelism(spark)
        )
        trigger = (
            {"processingTime": self.trigger_interval}
            if self.trigger_interval
            else {"availableNow": True}
        )
        with _override_conf(spark, conf):
            return (
                writer.trigger(**trigger)
                .option("checkpointLocation", str(checkpoint))
                .start()
            )

    def run(
        self,
        spark: SparkSession,
        writer: DataStreamWriter,
        checkpoint: SharedPath | str,
    ) -> StreamingQuery:
        """Start a query and block until it terminates."""
        return await_termination(self.start(spark, writer, checkpoint))


def await_termination(query: StreamingQuery) -> StreamingQuery:
    """Block until a query terminates. An interrupt stops the query and leaves the session usable."""
    try:
        query.awaitTermination()
    finally:
        query.stop()
    return query


def create_idempotent_writer(
    df: DataFrame,
    output: VersionedTable | UpsertTable,
    commit: Callable[[DataFrame, int], None],
    checkpoint: SharedPath | str,
) -> DataStreamWriter:
    """Return a writer that calls ``commit`` with each micro-batch and its id, skipping ids already in ``output``."""
    bind_output_to_checkpoint(output.path, checkpoint)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id in output:
            # The batch was interrupted after committing its output. It must still be computed to save its state.
            batch_df.write.format("noop").mode("append").save()
        else:
            commit(batch_df, batch_id)

    return df.writeStream.foreachBatch(write_batch)


@contextmanager
def _override_conf(spark: SparkSession, conf: Mapping[str, str]) -> Iterator[None]:
    with _session_lock:
        original_conf = {key: spark.conf.get(key, None) for key in conf}
        try:
            for key, value in conf.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in original_conf.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)
