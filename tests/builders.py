"""Build small test inputs and collect results as Python values. Times are seconds since ``BASE_TIME``."""

import json
import os
import struct
import time
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from metric_windows import Scaler
from metric_windows.operators.joins import BROADCAST_LIMIT, SALTS
from metric_windows.operators.registry import Registry
from metric_windows.operators.windows import aggregate_cells, assign_windows
from metric_windows.sources.registry import REGISTRY_SCHEMA

BASE_TIME = datetime(2025, 4, 1, tzinfo=UTC)
EPOCH_OFFSET_SECONDS = -BASE_TIME.timestamp()
IDENTITY_SCALER = Scaler(sum_mean=0.0, sum_std=1.0, avg_mean=0.0, avg_std=1.0)
MESSAGE_SCHEMA = "metric_group_uid string, metric_uid string, event_time timestamp, metric_value double"


def make_non_default_session(spark: SparkSession) -> SparkSession:
    """Create a session with a zero broadcast threshold and a time zone far from UTC."""
    session = spark.newSession()
    session.conf.set(BROADCAST_LIMIT, "0")
    session.conf.set(SALTS, "3")
    session.conf.set("spark.sql.session.timeZone", "Asia/Kathmandu")
    return session


def timestamp_at(seconds: float | None) -> datetime | None:
    return None if seconds is None else BASE_TIME + timedelta(seconds=seconds)


def time_text(seconds: float) -> str:
    return timestamp_at(seconds).strftime("%Y-%m-%dT%H:%M:%SZ")


def make_arrow_table(rows: Iterable[Sequence], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def table(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def messages(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a DataFrame of messages from (group, metric, seconds, value) tuples."""
    return table(
        spark,
        [
            (group, metric, timestamp_at(seconds), value)
            for group, metric, seconds, value in rows
        ],
        MESSAGE_SCHEMA,
    )


def make_cells(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Aggregate (group, metric, seconds, value) tuples into five-second cells."""
    return aggregate_cells(assign_windows(messages(spark, rows)))


def entries(
    spark: SparkSession, metrics_by_group: Mapping[str, list | None]
) -> DataFrame:
    return table(
        spark,
        [(group, metrics, None) for group, metrics in metrics_by_group.items()],
        REGISTRY_SCHEMA,
    )


def registry(spark: SparkSession, **metrics_by_group: list | None) -> Registry:
    return Registry.of(entries(spark, metrics_by_group))


def make_json_line(
    group: str | None, metric: str | None, seconds: float | None, value: object
) -> str:
    event_time = None if seconds is None else time_text(seconds)
    message = {
        "metric_group_uid": group,
        "metric_uid": metric,
        "event_time": event_time,
        "metric_value": value,
    }
    return json.dumps(message)


def encode_avro_long(number: int) -> bytes:
    zigzag = (number << 1) ^ (number >> 63)
    encoded = bytearray()
    while zigzag > 0x7F:
        encoded.append(zigzag & 0x7F | 0x80)
        zigzag >>= 7
    return bytes([*encoded, zigzag])


def avro_string(text: str) -> bytes:
    return encode_avro_long(len(text.encode())) + text.encode()


def encode_avro_message(
    group: str, metric: str, event_time: str, value: float
) -> bytes:
    return b"".join(map(avro_string, (group, metric, event_time))) + struct.pack(
        "<d", value
    )


def add_lines(directory: Path, rows: Iterable[Sequence]) -> None:
    """Write messages to a JSON Lines file with the latest modification time in the directory."""
    _add_file(directory, "".join(make_json_line(*row) + "\n" for row in rows).encode())


def add_rows(directory: Path, rows: Iterable[Sequence], schema: str) -> None:
    """Write rows to a Parquet file with the latest modification time in the directory."""
    buffer = pa.BufferOutputStream()
    pq.write_table(make_arrow_table(rows, schema), buffer)
    _add_file(directory, buffer.getvalue().to_pybytes())


def add_records(directory: Path, rows: Iterable[Sequence]) -> None:
    """Write a Parquet file of Kafka records with JSON payloads."""
    add_rows(
        directory, [(make_json_line(*row).encode(),) for row in rows], "value binary"
    )


def _add_file(directory: Path, content: bytes) -> None:
    directory.mkdir(parents=True, exist_ok=True)
    existing_files = list(directory.iterdir())
    mtime = max([time.time(), *(path.stat().st_mtime + 1 for path in existing_files)])
    temp_path = directory / ".incoming"
    temp_path.write_bytes(content)
    os.utime(temp_path, (mtime, mtime))
    temp_path.rename(directory / f"part-{len(existing_files)}")


def simulate_crash_before_commit(checkpoint: str) -> None:
    """Delete the latest commit log entry to simulate a crash between writing a micro-batch and committing it."""
    commits_dir = Path(checkpoint, "commits")
    last_commit = max(commits_dir.glob("[0-9]*"), key=lambda commit: int(commit.name))
    last_commit.unlink()
    (commits_dir / f".{last_commit.name}.crc").unlink(missing_ok=True)


def collect_sorted_rows(df: DataFrame, *columns: Column | str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with timestamps in seconds. Nulls sort first."""
    arrow_table = (df.select(*columns) if columns else df).toArrow()
    rows = zip(
        *(map(_to_offset_seconds, column.to_pylist()) for column in arrow_table.columns)
    )
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def _to_offset_seconds(value: object) -> object:
    return (value - BASE_TIME).total_seconds() if isinstance(value, datetime) else value
