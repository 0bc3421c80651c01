"""A Parquet table of windowed rows whose upsert cost depends on the affected partitions, not on table size."""

import uuid
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from metric_windows.columns import START
from metric_windows.files.paths import SharedPath
from metric_windows.files.revisions import read_partitions
from metric_windows.files.scratch import cached
from metric_windows.functions.times import HOUR_MS

_WHOLE, _CHANGES = "whole", "changes"


class UpsertTable:
    """A merge-on-read table of ``hour=H/part=N_attempt_kind`` parts, visible once ``_committed/N`` names the attempt.

    Upsert ``N`` appends a delta part to each affected hourly partition. A partition that already has ``max_parts``
    is instead compacted into a snapshot that supersedes its earlier parts. Those are deleted if this instance wrote
    them; files from previous runs are only skipped. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: SharedPath | str,
        schema: str,
        key: Sequence[str],
        max_parts: int = 16,
    ):
        self.path = SharedPath(spark, path)
        self._schema = StructType.fromDDL(schema)
        self._key = list(key)
        self._max_parts = max_parts
        self._attempts: dict[int, str] = {}
        self._own_attempts: set[str] = set()

    def __contains__(self, number: int) -> bool:
        return self._attempt(number) is not None

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return self._merged(
            [self._parts(hour_dir) for hour_dir in self.path.children()]
        )

    def upsert(
        self,
        updates_df: DataFrame,
        number: int,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Write ``merge_fn(updates_df, existing_df)``, where ``existing_df`` holds the rows with matching keys.

        Upsert numbers must increase. Repeating a committed number is a no-op.
        """
        if number in self:
            return
        epoch_hour = F.floor(F.unix_millis(START) / HOUR_MS)
        attempt_id = uuid.uuid4().hex
        with cached(updates_df):
            hours = updates_df.agg(F.collect_set(epoch_hour)).collect()[0][0]
            parts_by_hour = {
                hour: self._parts(self.path / f"hour={hour}") for hour in hours
            }
            parts = [part for parts in parts_by_hour.values() for part in parts]
            if any(_parse_part_name(part)[0] > number for part in parts):
                raise ValueError(f"upsert {number} is older than the table")
            existing_df = self._newest(
                self._read(parts).join(
                    updates_df.select(self._key), self._key, "left_semi"
                )
            )
            merged_df = merge_fn(updates_df, existing_df).select(self._schema.names)
            hours_to_compact = {
                hour: parts
                for hour, parts in parts_by_hour.items()
                if len(parts) >= self._max_parts
            }
            if hours_to_compact:
                merged_df = merged_df.unionByName(
                    self._merged(hours_to_compact.values()).join(
                        updates_df, self._key, "left_anti"
                    )
                )
            kind = F.when(epoch_hour.isin(list(hours_to_compact)), _WHOLE).otherwise(
                _CHANGES
            )
            output_df = merged_df.withColumns(
                {
                    "hour": epoch_hour,
                    "part": F.concat(F.lit(f"{number}_{attempt_id}_"), kind),
                }
            )
            output_df.write.parquet(
                str(self.path), mode="append", partitionBy=["hour", "part"]
            )
        (self.path / "_committed" / str(number)).create(attempt_id)
        self._own_attempts.add(attempt_id)
        for part in (part for parts in hours_to_compact.values() for part in parts):
            if _parse_part_name(part)[1] in self._own_attempts:
                part.file_system.delete(part.hadoop_path, True)

    def _attempt(self, number: int) -> str | None:
        if (
            number not in self._attempts
            and (marker := self.path / "_committed" / str(number)).exists()
        ):
            self._attempts[number] = marker.read_text()
        return self._attempts.get(number)

    def _parts(self, hour_dir: SharedPath) -> list[SharedPath]:
        """List an hourly partition's committed parts from its latest snapshot onward, oldest first."""
        parts = []
        for part in sorted(hour_dir.children(), key=_parse_part_name, reverse=True):
            number, attempt_id, kind = _parse_part_name(part)
            if attempt_id == self._attempt(number):
                parts.insert(0, part)
                if kind == _WHOLE:
                    break
        return parts

    def _merged(self, hourly_parts: Iterable[list[SharedPath]]) -> DataFrame:
        """Apply each hour's deltas to its base part. The base usually holds most rows, so it is only anti-joined."""
        hourly_parts = list(hourly_parts)
        base_df = self._read(
            part for parts in hourly_parts for part in parts[:1]
        ).select(self._schema.names)
        deltas_df = self._read(part for parts in hourly_parts for part in parts[1:])
        return self._newest(deltas_df).unionByName(
            base_df.join(deltas_df.select(self._key), self._key, "left_anti")
        )

    def _read(self, parts: Iterable[SharedPath]) -> DataFrame:
        schema = (
            StructType(list(self._schema)).add("hour", "long").add("part", "string")
        )
        return read_partitions(self.path, parts, schema)

    def _newest(self, df: DataFrame) -> DataFrame:
        number = F.substring_index("part", "_", 1).cast("long")
        recency_rank = F.row_number().over(
            Window.partitionBy(self._key).orderBy(number.desc())
        )
        return (
            df.withColumn("age", recency_rank)
            .filter(F.col("age") == 1)
            .select(self._schema.names)
        )


def _parse_part_name(part: SharedPath) -> tuple[int, str, str]:
    number, attempt_id, kind = part.name.removeprefix("part=").split("_")
    return int(number), attempt_id, kind
