"""A file-backed fake of Spark's Kafka connector that accepts the same options and needs no server.

``kafka.bootstrap.servers`` is the root directory, each topic is a subdirectory, and each key-value record is a file.
"""

import json
import time
from pathlib import Path

from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceStreamWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)

from metric_windows.functions.workers import register_pickle_by_value

register_pickle_by_value(__name__)


def produce(topic: Path, key: bytes, value: bytes) -> None:
    topic.mkdir(parents=True, exist_ok=True)
    (topic / str(time.time_ns())).write_text(json.dumps([key.hex(), value.hex()]))


def consume(topic: Path) -> list[tuple[bytes, bytes]]:
    return [
        tuple(map(bytes.fromhex, json.loads(record.read_text())))
        for record in sorted(topic.glob("*"))
    ]


class FakeBroker(DataSource):
    def schema(self):
        return "key binary, value binary"

    def reader(self, schema):
        return _Reader(self._topic("subscribe"))

    def simpleStreamReader(self, schema):
        return _StreamReader(self._topic("subscribe"), self.options["startingOffsets"])

    def streamWriter(self, schema, overwrite):
        return _StreamWriter(self._topic("topic"))

    def _topic(self, option: str) -> Path:
        return Path(self.options["kafka.bootstrap.servers"], self.options[option])


class _Reader(DataSourceReader):
    def __init__(self, topic: Path):
        self.topic = topic

    def read(self, partition):
        return iter(consume(self.topic))


class _StreamReader(SimpleDataSourceStreamReader):
    def __init__(self, topic: Path, starting_offsets: str):
        self.topic = topic
        self.first = {"earliest": 0, "latest": len(consume(topic))}[starting_offsets]

    def initialOffset(self):
        return {"offset": self.first}

    def read(self, start):
        records = consume(self.topic)
        return iter(records[start["offset"] :]), {"offset": len(records)}

    def readBetweenOffsets(self, start, end):
        return iter(consume(self.topic)[start["offset"] : end["offset"]])


class _StreamWriter(DataSourceStreamWriter):
    def __init__(self, topic: Path):
        self.topic = topic

    def write(self, iterator):
        for record in iterator:
            produce(self.topic, record["key"], record["value"])
        return WriterCommitMessage()
