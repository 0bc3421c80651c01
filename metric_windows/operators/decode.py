"""Decode raw JSON or Avro payloads into typed messages. Malformed payloads yield null fields and never fail the job."""

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from metric_windows.columns import (
    EVENT_TIME,
    GROUP,
    MESSAGE_COLUMNS,
    METRIC,
    SERIES_KEY,
    VALUE,
)
from metric_windows.functions.arrays import evaluate_once
from metric_windows.functions.avro import decode_avro, to_spark_type
from metric_windows.functions.times import parse_event_time
from metric_windows.schemas import MESSAGE_AVRO_SCHEMA, MESSAGE_EXAMPLE

TIME_TEXT = "event_time_text"

# By default Spark reads the strings "NaN" and "Infinity" as numbers.
_JSON_OPTIONS = {"allowNonNumericNumbers": "false"}


@dataclass(frozen=True)
class JsonMessages:
    """Message format with one JSON object per payload and a schema inferred from an example message."""

    example: str = MESSAGE_EXAMPLE

    def decode(self, records: DataFrame, payload_column: str) -> DataFrame:
        """Add the message fields parsed from the string or binary ``payload_column``."""
        schema = infer_schema_from_example(records.sparkSession, self.example)
        message = F.from_json(
            F.col(payload_column).cast("string"), schema, _JSON_OPTIONS
        )
        return _flatten_message(records.withColumn("message", evaluate_once(message)))


@dataclass(frozen=True)
class AvroMessages:
    """Message format with one headerless Avro record per payload, decoded with its writer schema."""

    schema: str = MESSAGE_AVRO_SCHEMA

    def __post_init__(self):
        _require_message_fields(self.spark_schema, "the Avro schema")

    @property
    def spark_schema(self) -> StructType:
        return to_spark_type(json.loads(self.schema))

    def decode(self, records: DataFrame, payload_column: str) -> DataFrame:
        """Add the message fields decoded from the binary ``payload_column``, plus an ``is_malformed`` flag."""
        decoded = records.withColumn(
            "message", evaluate_once(decode_avro(payload_column, self.schema))
        )
        messages = _flatten_message(
            decoded.withColumn("is_malformed", F.isnull("message"))
        )
        return messages.withColumns(
            {name: F.make_valid_utf8(name) for name in SERIES_KEY}
        )


MessageFormat = JsonMessages | AvroMessages


def infer_schema_from_example(spark: SparkSession, example: str) -> StructType:
    """Infer the schema of the message fields from an example message. Any other fields are left unparsed.

    Types are widened so that an example with the value ``45`` doesn't cause ``45.7`` to parse as null, and an
    example with a numeric id doesn't do the same to non-numeric ids.
    """
    parsed = F.from_json(F.lit(example), F.schema_of_json(example))
    inferred_schema = spark.range(1).select(parsed).schema[0].dataType
    _require_message_fields(inferred_schema, "the example message")
    field_names = [name for name in inferred_schema.names if name in MESSAGE_COLUMNS]
    return StructType(
        [
            StructField(name, DoubleType() if name == VALUE else StringType())
            for name in field_names
        ]
    )


def with_event_time(messages: DataFrame) -> DataFrame:
    """Parse the event time as a timestamp, or null if invalid. The raw string is kept in ``event_time_text``."""
    renamed = messages.withColumnRenamed(EVENT_TIME, TIME_TEXT)
    return renamed.withColumn(
        EVENT_TIME, evaluate_once(parse_event_time(F.col(TIME_TEXT)))
    )


def map_log_to_messages(
    event_log: DataFrame,
    group: Column | str,
    metric: Column | str,
    event_time: Column | str,
    value: Column | str,
) -> DataFrame:
    """Map the columns of a typed event log to the message schema. Timestamps without a time zone are treated as UTC."""
    mapped = event_log.select(group, metric, event_time, value).toDF(*MESSAGE_COLUMNS)
    timestamp = F.col(EVENT_TIME)
    if isinstance(mapped.schema[EVENT_TIME].dataType, TimestampNTZType):
        since_epoch = timestamp - F.lit("1970-01-01").cast("timestamp_ntz")
        timestamp = F.timestamp_seconds(since_epoch.cast("decimal(18, 6)"))
    types = {
        GROUP: "string",
        METRIC: "string",
        EVENT_TIME: "timestamp",
        VALUE: "double",
    }
    return mapped.withColumn(EVENT_TIME, timestamp).select(
        *(F.col(name).try_cast(dtype) for name, dtype in types.items())
    )


def _flatten_message(decoded: DataFrame) -> DataFrame:
    fields = {
        name: F.col("message")[name].cast("double" if name == VALUE else "string")
        for name in MESSAGE_COLUMNS
    }
    return with_event_time(decoded.withColumns(fields).drop("message"))


def _require_message_fields(schema, schema_source: str) -> None:
    field_names = schema.names if isinstance(schema, StructType) else []
    if missing := [name for name in MESSAGE_COLUMNS if name not in field_names]:
        raise ValueError(f"{schema_source} lacks the fields {', '.join(missing)}")
