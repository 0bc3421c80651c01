"""A versioned table with atomic, idempotent commits, so retried writes never duplicate rows."""

import json
import uuid
from collections.abc import Iterable, Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from metric_windows.files.paths import SharedPath

_REVISION = "revision"
_ATTEMPT = "attempt"
_METADATA_FILE = "_notes.json"


class VersionedTable:
    """A Parquet table whose ``revision=N/attempt=X`` partitions are visible once ``_committed/N-X`` exists.

    Each attempt writes to a new directory and nothing is overwritten, so an interrupted write affects neither
    readers nor retries. Use ``appended`` to read revisions as an append-only log, or ``current`` when each is a
    full snapshot. Concurrent writers are not supported. An instance caches the commit log on first access, so it
    only sees the revisions that existed then and its own commits.
    """

    def __init__(
        self, spark: SparkSession, path: SharedPath | str, schema: StructType | str
    ):
        self.path = SharedPath(spark, path)
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    @cached_property
    def _attempts(self) -> dict[int, str]:
        markers = (
            marker.name.split("-") for marker in (self.path / "_committed").children()
        )
        return {int(number): attempt_id for number, attempt_id in markers}

    def __contains__(self, number: int) -> bool:
        return number in self._attempts

    @property
    def numbers(self) -> list[int]:
        """The committed revision numbers, in ascending order."""
        return sorted(self._attempts)

    def commit(
        self, df: DataFrame, number: int | None = None, notes: Mapping | None = None
    ) -> None:
        """Commit revision ``number`` (default: the next one). This is a no-op if it is already committed."""
        if number is None:
            number = max(self._attempts, default=-1) + 1
        if number in self:
            return
        attempt_id = uuid.uuid4().hex
        attempt_dir = self._folder(number, attempt_id)
        df.select(self.schema.names).write.parquet(str(attempt_dir))
        if notes:
            (attempt_dir / _METADATA_FILE).create(json.dumps(notes))
        (self.path / "_committed" / f"{number}-{attempt_id}").create()
        self._attempts[number] = attempt_id

    def folder(self, number: int) -> SharedPath:
        """Return the data directory of a committed revision."""
        return self._folder(number, self._attempts[number])

    def notes(self, number: int) -> dict:
        """Return a revision's commit metadata, or an empty dict if the revision or its metadata is missing."""
        if (
            number in self
            and (metadata_path := self.folder(number) / _METADATA_FILE).exists()
        ):
            return json.loads(metadata_path.read_text())
        return {}

    def appended(self, numbers: Iterable[int] | None = None) -> DataFrame:
        """Read the union of the given revisions (default: all)."""
        schema = (
            StructType(list(self.schema)).add(_REVISION, "long").add(_ATTEMPT, "string")
        )
        revision_dirs = map(self.folder, self.numbers if numbers is None else numbers)
        return read_partitions(self.path, revision_dirs, schema).select(
            self.schema.names
        )

    def current(self) -> DataFrame:
        """Read the latest revision."""
        return self.appended(self.numbers[-1:])

    def _folder(self, number: int, attempt_id: str) -> SharedPath:
        return self.path / f"{_REVISION}={number}" / f"{_ATTEMPT}={attempt_id}"


def read_partitions(
    table_path: SharedPath, partition_dirs: Iterable[SharedPath], schema: StructType
) -> DataFrame:
    """Read the given partitions of a Parquet table, or return an empty DataFrame if none are given."""
    if locations := [str(partition_dir) for partition_dir in partition_dirs]:
        return (
            table_path.spark.read.schema(schema)
            .option("basePath", str(table_path))
            .parquet(*locations)
        )
    columns = (F.lit(None).cast(field.dataType).alias(field.name) for field in schema)
    return table_path.spark.range(0).select(*columns).limit(0)
