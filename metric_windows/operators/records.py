"""Vectors and messages as they travel: with a nested window, encoded as JSON or Avro, keyed by group."""

import json
from enum import StrEnum

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from metric_windows.columns import (
    AVG_VECTOR,
    END,
    EVENT_TIME,
    GROUP,
    LAYOUT,
    METRIC,
    START,
    SUM_VECTOR,
    VALUE,
)
from metric_windows.functions.arrays import evaluate_once
from metric_windows.functions.avro import (
    AVRO_FILE_FORMAT,
    to_avro_type,
    decode_avro,
    encode_avro,
)
from metric_windows.operators.decode import TIME_TEXT
from metric_windows.schemas import MESSAGE_AVRO_SCHEMA

# The job's output rows, and those of its two debugging views.
_KEY_SCHEMA = f"{GROUP} string, window struct<start: timestamp, end: timestamp>"
_ALIGNED_FIELDS = (
    f"{LAYOUT} array<string>, {SUM_VECTOR} array<double>, {AVG_VECTOR} array<double>"
)
VECTOR_SCHEMA = f"{_KEY_SCHEMA}, {_ALIGNED_FIELDS}"
REPORTED_SCHEMA = (
    f"{_KEY_SCHEMA}, metric_ids array<string>, sum_metric_values array<double>, avg_metric_values array<double>, "
    "sum_scaled array<double>, avg_scaled array<double>"
)
ALIGNMENT_SCHEMA = f"{REPORTED_SCHEMA}, {_ALIGNED_FIELDS}"


class Encoding(StrEnum):
    """How output rows are written, to files or to a topic."""

    JSON = "json"
    AVRO = "avro"

    @property
    def file_format(self) -> str:
        return AVRO_FILE_FORMAT if self is Encoding.AVRO else "json"

    @property
    def options(self) -> dict[str, str]:
        """JSON times are written in UTC whatever the session's zone."""
        return {} if self is Encoding.AVRO else {"timeZone": "UTC"}


def nest_window(rows: DataFrame) -> DataFrame:
    """Replace the two window columns by the struct ``window`` of the output format."""
    window = F.struct(F.col(START).alias("start"), F.col(END).alias("end")).alias(
        "window"
    )
    return rows.select(
        *(window if name == START else name for name in rows.columns if name != END)
    )


def flatten_window(rows: DataFrame) -> DataFrame:
    """Undo ``nest_window``."""
    place = rows.columns.index("window")
    bounds = F.col("window.start").alias(START), F.col("window.end").alias(END)
    return rows.select(*rows.columns[:place], *bounds, *rows.columns[place + 1 :])


def avro_schema(schema: StructType) -> str:
    """The Avro schema that ``to_records`` writes such rows with."""
    return json.dumps(to_avro_type(schema, "FeatureVector"), indent=2)


def to_records(rows: DataFrame, encoding: Encoding = Encoding.JSON) -> DataFrame:
    """Broker records: the group as ``key``, so that its windows share a partition, and the row as ``value``."""
    row = F.struct(*rows.columns)
    if encoding is Encoding.AVRO:
        value = encode_avro(row, avro_schema(rows.schema))
    else:
        value = F.to_json(row, encoding.options)
    return rows.select(
        F.col(GROUP).cast("binary").alias("key"), value.cast("binary").alias("value")
    )


def from_records(
    records: DataFrame, encoding: Encoding = Encoding.JSON, schema: str = VECTOR_SCHEMA
) -> DataFrame:
    """Undo ``to_records``. The key comes first, as ``record_key``."""
    if encoding is Encoding.AVRO:
        row = decode_avro("value", avro_schema(StructType.fromDDL(schema)))
    else:
        row = F.from_json(F.col("value").cast("string"), schema)
    key = F.col("key").cast("string").alias("record_key")
    return records.select(key, evaluate_once(row).alias("row")).select(
        "record_key", "row.*"
    )


def with_avro_payload(messages: DataFrame) -> DataFrame:
    """Add each decoded message as an Avro ``payload``, null if it lacks a field. Its time text is kept as is."""
    complete = (
        F.isnotnull(GROUP)
        & F.isnotnull(METRIC)
        & F.isnotnull(EVENT_TIME)
        & F.isnotnull(VALUE)
    )
    record = F.when(
        complete, F.struct(GROUP, METRIC, F.col(TIME_TEXT).alias(EVENT_TIME), VALUE)
    )
    return messages.withColumn("payload", encode_avro(record, MESSAGE_AVRO_SCHEMA))
