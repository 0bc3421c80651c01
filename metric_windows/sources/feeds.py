"""Message sources: a landing folder, a Kafka topic, or a folder that simulates a topic.

Every feed supports batch and streaming reads, and both return decoded messages. A path can be any
location that Spark can read, so ``s3a://`` and ``hdfs://`` work like local folders.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Literal, Protocol

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from metric_windows.columns import MESSAGE_COLUMNS
from metric_windows.files.paths import SharedPath
from metric_windows.functions.avro import AVRO_FILE_FORMAT
from metric_windows.operators.decode import AvroMessages, MessageFormat, with_event_time

StartingOffsets = Literal["earliest", "latest"]

# Topics are keyed by group, so a hot group causes partition skew. Offset ranges above this size are split across tasks.
KAFKA_RECORDS_PER_TASK = 500_000


class Feed(Protocol):
    def read(self, spark: SparkSession, message_format: MessageFormat) -> DataFrame:
        """Read all currently available messages as a batch."""

    def stream(
        self, spark: SparkSession, message_format: MessageFormat, checkpoint: str
    ) -> DataFrame:
        """Read messages as a stream; ``checkpoint`` is the consuming job's checkpoint location."""


@dataclass(frozen=True)
class FolderFeed:
    """A file source for JSON Lines or Avro container files, processed oldest first.

    ``files_per_step`` limits the number of files per micro-batch; ``None`` reads all available files.
    """

    path: str
    files_per_step: int | None = 1

    def read(self, spark: SparkSession, message_format: MessageFormat) -> DataFrame:
        return _read_file_messages(
            spark.read.option("recursiveFileLookup", True), self.path, message_format
        )

    def stream(
        self, spark: SparkSession, message_format: MessageFormat, checkpoint: str
    ) -> DataFrame:
        reader = _file_stream_reader(spark, self.files_per_step)
        return _read_file_messages(
            reader, _to_stream_path(spark, self.path), message_format
        )


@dataclass(frozen=True)
class KafkaFeed:
    """A source for a single Kafka topic. Requires Spark's Kafka connector and passes ``options`` through to it.

    ``start`` applies only to a job's first run; later runs resume from the checkpoint. Set ``connector`` to the
    full class name if a repackaged JAR no longer registers the short format name.
    """

    brokers: str
    topic: str
    start: StartingOffsets = "latest"
    options: Mapping[str, str] = field(default_factory=dict)
    connector: str = "kafka"

    def read(self, spark: SparkSession, message_format: MessageFormat) -> DataFrame:
        return self._messages(spark.read, message_format)

    def stream(
        self, spark: SparkSession, message_format: MessageFormat, checkpoint: str
    ) -> DataFrame:
        return self._messages(
            spark.readStream.option("startingOffsets", self.start), message_format
        )

    def _messages(
        self, reader: DataFrameReader | DataStreamReader, message_format: MessageFormat
    ) -> DataFrame:
        options = {
            "kafka.bootstrap.servers": self.brokers,
            "subscribe": self.topic,
            "maxRecordsPerPartition": KAFKA_RECORDS_PER_TASK,
            **self.options,
        }
        return message_format.decode(
            reader.load(format=self.connector, **options), "value"
        ).select(*MESSAGE_COLUMNS)


@dataclass(frozen=True)
class TopicFolderFeed:
    """A simulated topic backed by Parquet files of broker records, with the payload in ``value_column``.

    With ``start="latest"``, files that already exist when the job first starts are skipped.
    """

    path: str
    value_column: str = "value"
    start: StartingOffsets = "earliest"

    def read(self, spark: SparkSession, message_format: MessageFormat) -> DataFrame:
        return message_format.decode(self._records(spark), self.value_column).select(
            *MESSAGE_COLUMNS
        )

    def stream(
        self, spark: SparkSession, message_format: MessageFormat, checkpoint: str
    ) -> DataFrame:
        records_df = stream_table(spark, self.path, self._schema)
        if self.start == "latest":
            records_df = records_df.filter(
                _file_modified_ms() > self._newest_at_first_start(spark, checkpoint)
            )
        return message_format.decode(records_df, self.value_column).select(
            *MESSAGE_COLUMNS
        )

    @property
    def _schema(self) -> StructType:
        return StructType().add(self.value_column, "binary")

    def _records(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(self._schema).parquet(
            self.path, recursiveFileLookup=True
        )

    def _newest_at_first_start(self, spark: SparkSession, checkpoint: str) -> int:
        marker_file = SharedPath(spark, checkpoint) / "skipped_through_ms"
        if not marker_file.exists():
            marker_file.create(
                str(
                    self._records(spark).select(F.max(_file_modified_ms())).first()[0]
                    or 0
                )
            )
        return int(marker_file.read_text())


def stream_table(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    files_per_step: int | None = None,
) -> DataFrame:
    """Read an append-only Parquet table as a stream."""
    return (
        _file_stream_reader(spark, files_per_step)
        .schema(schema)
        .parquet(_to_stream_path(spark, path))
    )


def _file_stream_reader(
    spark: SparkSession, files_per_step: int | None
) -> DataStreamReader:
    reader = spark.readStream.option("recursiveFileLookup", True)
    return (
        reader.option("maxFilesPerTrigger", files_per_step)
        if files_per_step
        else reader
    )


def _to_stream_path(spark: SparkSession, location: str) -> str:
    """Convert a single-file path to an exact-match glob, since file streams require a folder or a glob."""
    path = SharedPath(spark, location)
    return str(path.parent / f"{{{path.name}}}") if path.is_file() else location


def _read_file_messages(
    reader: DataFrameReader | DataStreamReader, path: str, message_format: MessageFormat
) -> DataFrame:
    if isinstance(message_format, AvroMessages):
        messages_df = with_event_time(
            reader.load(path, AVRO_FILE_FORMAT, message_format.spark_schema)
        )
    else:
        # Split on line feeds only, because a carriage return is valid whitespace inside a JSON message.
        messages_df = message_format.decode(reader.text(path, lineSep="\n"), "value")
    return messages_df.select(*MESSAGE_COLUMNS)


def _file_modified_ms() -> Column:
    return F.unix_millis("_metadata.file_modification_time")
