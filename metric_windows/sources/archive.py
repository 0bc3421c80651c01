"""Readers for the Parquet archive of stored feeds and their configuration tables."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from metric_windows.columns import EVENT_TIME, GROUP, METRIC, RECEIVED_AT, VALUE
from metric_windows.files.paths import SharedPath
from metric_windows.operators.conform import RULES_SCHEMA
from metric_windows.operators.decode import AvroMessages, JsonMessages
from metric_windows.operators.registry import Registry
from metric_windows.operators.scaling import Scaler
from metric_windows.sources.feeds import stream_table
from metric_windows.sources.registry import REGISTRY_SCHEMA, UPDATES_SCHEMA
from metric_windows.sources.scalers import load_scaler

_BROKER_RECORD_SCHEMA = f"partition_no bigint, record_offset bigint, record_key string, payload binary, {RECEIVED_AT} timestamp"
SCHEMAS = {
    "metric_readings": (
        f"reading_id bigint, {GROUP} string, {METRIC} string, {EVENT_TIME} timestamp, {VALUE} double, "
        f"{RECEIVED_AT} timestamp"
    ),
    "file_lines": "line_id bigint, file_no int, line string",
    "topic_records": _BROKER_RECORD_SCHEMA,
    "avro_records": _BROKER_RECORD_SCHEMA,
    "group_registry": REGISTRY_SCHEMA,
    "registry_updates": UPDATES_SCHEMA,
    "value_rules": RULES_SCHEMA,
    "incident_labels": f"incident_id bigint, {GROUP} string, started_at timestamp, ended_at timestamp",
}
_FEED_PAYLOADS = {
    "file_lines": (JsonMessages(), "line"),
    "topic_records": (JsonMessages(), "payload"),
    "avro_records": (AvroMessages(), "payload"),
}


def decode_feed(feed: str, df: DataFrame) -> DataFrame:
    """Decode a batch or streaming feed's payloads into message fields; ``metric_readings`` is already decoded."""
    if feed == "metric_readings":
        return df
    message_format, payload_column = _FEED_PAYLOADS[feed]
    return message_format.decode(df, payload_column)


@dataclass(frozen=True)
class Archive:
    """Reads the ``<name>.parquet`` tables under ``folder``; each is a single file or a folder of files."""

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def size(self, table: str) -> int:
        return SharedPath(self.spark, self.path(table)).size()

    def read(self, table: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[table]).parquet(self.path(table))

    def stream(self, table: str) -> DataFrame:
        """Read a table as a stream, with all existing rows in the first micro-batch."""
        return stream_table(self.spark, self.path(table), SCHEMAS[table])

    def messages(self, feed: str) -> DataFrame:
        """Read one of the four feeds and decode its messages."""
        return decode_feed(feed, self.read(feed))

    @cached_property
    def readings(self) -> DataFrame:
        return self.read("metric_readings")

    @cached_property
    def registry(self) -> Registry:
        return Registry.of(self.read("group_registry"))

    @cached_property
    def scaler(self) -> Scaler:
        """The current saved scaler."""
        return load_scaler(self.spark, self.path("scaler_models"))
