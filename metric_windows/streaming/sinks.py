"""Output sinks for the vector job. Every sink receives each closed window once, with the window as a nested struct."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import reduce
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from metric_windows.files.paths import SharedPath
from metric_windows.files.publishing import bind_output_to_checkpoint
from metric_windows.files.revisions import VersionedTable
from metric_windows.files.scratch import cached
from metric_windows.operators.records import (
    VECTOR_SCHEMA,
    Encoding,
    avro_schema,
    flatten_window,
    from_records,
    to_records,
)
from metric_windows.streaming.runner import create_idempotent_writer

AVRO_SCHEMA_FILE = "_schema.avsc"


class Sink(Protocol):
    def writer(self, df: DataFrame, checkpoint: str) -> DataStreamWriter:
        """Return an unstarted writer for the job that checkpoints to ``checkpoint``."""


@dataclass(frozen=True)
class FolderSink:
    """Writes JSON lines or Avro container files. Spark's file sink metadata log makes this exactly-once.

    ``options``, such as ``compression`` or ``retention``, are passed through to Spark's file sink.
    """

    path: str
    encoding: Encoding = Encoding.JSON
    options: Mapping[str, str] = field(default_factory=dict)

    def writer(self, df: DataFrame, checkpoint: str) -> DataStreamWriter:
        bind_output_to_checkpoint(SharedPath(df.sparkSession, self.path), checkpoint)
        options = {**self.encoding.options, **self.options, "path": self.path}
        return df.writeStream.format(self.encoding.file_format).options(**options)

    def read(self, spark: SparkSession, schema: str = VECTOR_SCHEMA) -> DataFrame:
        return flatten_window(
            spark.read.load(self.path, self.encoding.file_format, schema)
        )


@dataclass(frozen=True)
class KafkaSink:
    """Writes one record per row to a Kafka topic. See ``KafkaFeed`` for ``options`` and ``connector``.

    Delivery is at-least-once: a micro-batch may be resent after a failure. Deduplicate on group and window.
    """

    brokers: str
    topic: str
    encoding: Encoding = Encoding.JSON
    options: Mapping[str, str] = field(default_factory=dict)
    connector: str = "kafka"

    def writer(self, df: DataFrame, checkpoint: str) -> DataStreamWriter:
        _save_schema(df, self.encoding, checkpoint)
        options = {
            "kafka.bootstrap.servers": self.brokers,
            "topic": self.topic,
            **self.options,
        }
        return (
            to_records(df, self.encoding)
            .writeStream.format(self.connector)
            .options(**options)
        )


@dataclass(frozen=True)
class TopicFolderSink:
    """Writes the same records as ``KafkaSink`` to Parquet files, emulating a topic without a broker."""

    path: str
    encoding: Encoding = Encoding.JSON

    def writer(self, df: DataFrame, checkpoint: str) -> DataStreamWriter:
        bind_output_to_checkpoint(SharedPath(df.sparkSession, self.path), checkpoint)
        _save_schema(df, self.encoding, self.path)
        return (
            to_records(df, self.encoding)
            .writeStream.format("parquet")
            .option("path", self.path)
        )

    def read(self, spark: SparkSession, schema: str = VECTOR_SCHEMA) -> DataFrame:
        records = spark.read.schema("key binary, value binary").parquet(self.path)
        return flatten_window(from_records(records, self.encoding, schema))


@dataclass(frozen=True)
class ConsoleSink:
    """Prints the first rows of each micro-batch, untruncated. If ``copy_to`` is set, also writes all rows there."""

    rows_per_step: int = 20
    copy_to: str | None = None

    def writer(self, df: DataFrame, checkpoint: str) -> DataStreamWriter:
        if self.copy_to is None:
            return df.writeStream.format("console").options(
                truncate=False, numRows=self.rows_per_step
            )
        output_table = VersionedTable(df.sparkSession, self.copy_to, df.schema)

        def commit_and_print(batch_df: DataFrame, batch_id: int) -> None:
            output_table.commit(batch_df, batch_id)
            print(f"Step {batch_id}")
            output_table.appended([batch_id]).show(self.rows_per_step, truncate=False)

        return create_idempotent_writer(df, output_table, commit_and_print, checkpoint)

    def read(self, spark: SparkSession, schema: str = VECTOR_SCHEMA) -> DataFrame:
        return flatten_window(VersionedTable(spark, self.copy_to, schema).appended())


@dataclass(frozen=True)
class MemorySink:
    """Writes to an in-memory table that can be queried by ``name`` with SQL in the same session.

    The table is cached across the executors and backed by files under the checkpoint, so it scales beyond one machine
    and survives executor loss and restarts. ``distributed=False`` uses Spark's built-in memory sink instead, which
    collects all rows on the driver and can't resume, so it is best suited to experiments.
    """

    name: str = "anomalies"
    distributed: bool = True

    def writer(self, df: DataFrame, checkpoint: str) -> DataStreamWriter:
        if not self.distributed:
            return df.writeStream.format("memory").queryName(self.name)
        backing_table = VersionedTable(
            df.sparkSession, f"{checkpoint}/memory_table", df.schema
        )
        return create_idempotent_writer(
            df, backing_table, _CachedView(self.name, backing_table).append, checkpoint
        )

    def read(self, spark: SparkSession) -> DataFrame:
        return flatten_window(spark.table(self.name))


class _CachedView:
    """A temp view over cached segments, each covering a range of micro-batches.

    Each non-empty micro-batch becomes a new segment, and segments with similar batch counts are compacted. This keeps
    the segment count low, and a batch's rows are re-cached only when the number of batches doubles.
    """

    def __init__(self, name: str, backing_table: VersionedTable):
        self._name, self._backing = name, backing_table
        self._segments: list[tuple[list[int], DataFrame]] = []
        self._add(backing_table.numbers)

    def append(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            if batch_df.count():
                self._backing.commit(batch_df, batch_id)
                self._add([batch_id])

    def _add(self, batch_ids: list[int]) -> None:
        while self._segments and len(self._segments[-1][0]) <= len(batch_ids):
            previous_batch_ids, segment_df = self._segments.pop()
            segment_df.unpersist()
            batch_ids = previous_batch_ids + batch_ids
        self._segments.append((batch_ids, self._backing.appended(batch_ids).persist()))
        # Replacing a view uncaches its exact plan. Union with an empty DataFrame so it never matches a segment's plan.
        segments = (segment_df for _, segment_df in self._segments)
        reduce(
            DataFrame.union, segments, self._backing.appended([])
        ).createOrReplaceTempView(self._name)


def _save_schema(df: DataFrame, encoding: Encoding, folder: str) -> None:
    """Write the schema file for Avro output if it is missing. Headerless Avro records can't be read without it."""
    schema_file = SharedPath(df.sparkSession, folder) / AVRO_SCHEMA_FILE
    if encoding is Encoding.AVRO and not schema_file.exists():
        schema_file.create(avro_schema(df.schema))
