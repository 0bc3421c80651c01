"""Join a large, possibly skewed input with a lookup table that has one row per key."""

import uuid
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metric_windows.files.paths import SharedPath
from metric_windows.files.scratch import get_cluster_parallelism, new_scratch_path
from metric_windows.functions.values import approx_frequent_items

BROADCAST_LIMIT = "spark.metricWindows.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024
SALTS = "spark.metricWindows.joinSalts"
DEFAULT_SALTS = 16

# A key is hot if it has at least this share of the rows. Its salt count scales with cluster parallelism, up to a cap.
_HOT_KEY_MIN_SHARE = 0.002
_HOT_SALTS_PER_TASK = 8
_MAX_HOT_SALTS = 4_096

SALT = "join_salt"


@dataclass(frozen=True)
class Lookup:
    """A lookup table with a unique join ``key``, and its join strategy.

    A join broadcasts the required columns if their measured ``column_bytes`` fit the broadcast limit. Otherwise it
    uses a salted sort-merge join that distributes ``hot_keys`` across the cluster. In batch jobs, all other keys
    get a few salts, and adaptive query execution splits any partitions that remain skewed.

    A streaming query would pay for that replication in every micro-batch. With ``for_stream``, only hot keys are
    replicated, and the table is written once as a bucketed table so that micro-batches never shuffle it. Callers
    that manage their own bucketed table can pass it as ``bucketed``.
    """

    table: DataFrame
    key: str
    column_bytes: Mapping[str, int] | None = None
    hot_keys: tuple = ()
    n_hot_salts: int = 1
    for_stream: bool = False
    bucketed: DataFrame | None = None

    @classmethod
    def measured(cls, table: DataFrame, key: str, for_stream: bool = False) -> Self:
        """Build a lookup, measuring column sizes in one scan. Compressed file sizes would understate them."""
        sizes = table.agg(
            *(F.sum(F.octet_length(F.to_json(F.array(name)))) for name in table.columns)
        ).collect()[0]
        return cls(
            table,
            key,
            {name: size or 0 for name, size in zip(table.columns, sizes)},
            for_stream=for_stream,
        )

    def can_broadcast(self, columns: Sequence[str] | None = None) -> bool:
        """Return whether the key and ``columns`` (default: all) are known to fit the broadcast limit."""
        if self.column_bytes is None:
            return False
        names = self.column_bytes if columns is None else [self.key, *columns]
        return sum(self.column_bytes[name] for name in names) < _broadcast_limit(
            self.table.sparkSession
        )

    def spreading(self, hot_keys: Iterable) -> Self:
        """Return a lookup with additional hot keys. They affect partitioning only, never the result."""
        keys = tuple(dict.fromkeys([*self.hot_keys, *hot_keys]))
        n_salts = min(
            _HOT_SALTS_PER_TASK * get_cluster_parallelism(self.table.sparkSession),
            _MAX_HOT_SALTS,
        )
        return (
            self
            if keys == self.hot_keys
            else replace(self, hot_keys=keys, n_hot_salts=n_salts, bucketed=None)
        )

    def join(
        self, df: DataFrame, how: str = "inner", columns: Sequence[str] | None = None
    ) -> DataFrame:
        """Join ``df`` with the lookup's ``columns`` (default: all). ``how`` is ``inner`` or ``left``."""
        if self.can_broadcast(columns):
            return self._match(df, F.broadcast(self.table), [self.key], how, columns)
        # Salt by partition id: unlike a row hash, it also distributes identical rows, and unlike a random
        # number, it is stable across task retries.
        salted_df = df.withColumn(SALT, F.spark_partition_id() % self._salts)
        return self._join_salted(salted_df, how, columns).drop(SALT)

    def summarize(
        self,
        df: DataFrame,
        group_by: Sequence[str],
        aggregates: Mapping[str, Column],
        derived_columns: Mapping[str, Column] | None = None,
    ) -> DataFrame:
        """Aggregate ``df`` by the join key and ``group_by``, and inner join the result with the lookup table.

        ``derived_columns`` are added before aggregating and may reference lookup columns. The table is joined before
        and after the aggregation, so its wide columns are never sorted or stored as state. A batch job shuffles
        ``df`` once.
        """
        # Group by the salt under both join strategies so that a streaming checkpoint is compatible with either.
        group_keys = [*group_by, self.key, SALT]
        df = df.withColumn(
            SALT, F.pmod(F.xxhash64(*group_by, self.key), self._salts).cast("int")
        )
        df, join_fn = (
            (df.repartition(*group_keys), self.join)
            if self.can_broadcast()
            else (df, self._join_salted)
        )
        if derived_columns:
            df = join_fn(df).withColumns(dict(derived_columns))
        aggregated_df = df.groupBy(*group_keys).agg(
            *(aggregate.alias(name) for name, aggregate in aggregates.items())
        )
        return join_fn(aggregated_df).drop(SALT)

    def store_copies(self, path: SharedPath, n_buckets: int) -> DataFrame:
        """Write the salted lookup as a bucketed table. Bucketing requires a table name, so a temporary one is used."""
        name = f"lookup_{uuid.uuid4().hex}"
        replicated_df = self._copies.repartition(n_buckets, self.key, SALT)
        replicated_df.write.bucketBy(n_buckets, self.key, SALT).saveAsTable(
            name, "parquet", path=str(path)
        )
        try:
            return replicated_df.sparkSession.table(name)
        finally:
            replicated_df.sparkSession.sql(f"DROP TABLE {name}")

    def _match(
        self,
        df: DataFrame,
        lookup_df: DataFrame,
        join_keys: list[str],
        how: str,
        columns: Sequence[str] | None,
    ) -> DataFrame:
        value_columns = (
            [name for name in self.table.columns if name != self.key]
            if columns is None
            else columns
        )
        return df.join(lookup_df.select(*join_keys, *value_columns), join_keys, how)

    def _join_salted(
        self, df: DataFrame, how: str = "inner", columns: Sequence[str] | None = None
    ) -> DataFrame:
        replicated_df = (
            (self.bucketed or self._stored_copies) if self.for_stream else self._copies
        )
        # Spark's size estimate ignores the replication, so without the hint it might still broadcast the table.
        return self._match(
            df, replicated_df.hint("merge"), [self.key, SALT], how, columns
        )

    @property
    def _salts(self) -> Column:
        n_salts = F.lit(
            1
            if self.for_stream
            else int(self.table.sparkSession.conf.get(SALTS, str(DEFAULT_SALTS)))
        )
        is_hot = F.col(self.key).isin(*self.hot_keys)
        return (
            F.when(is_hot, self.n_hot_salts).otherwise(n_salts)
            if self.hot_keys
            else n_salts
        )

    @property
    def _copies(self) -> DataFrame:
        return self.table.withColumn(
            SALT, F.explode(F.sequence(F.lit(0), self._salts - 1))
        )

    @cached_property
    def _stored_copies(self) -> DataFrame:
        spark = self.table.sparkSession
        return self.store_copies(
            new_scratch_path(spark, "lookup"), get_cluster_parallelism(spark)
        )


def fits_broadcast(df: DataFrame) -> bool:
    """Scan ``df`` and return whether it fits the broadcast limit."""
    size_bytes = df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).collect()[0][0]
    return (size_bytes or 0) < _broadcast_limit(df.sparkSession)


def require_unique(df: DataFrame, key: str) -> DataFrame:
    """Validate that ``key`` is unique and return ``df``. Duplicate keys in a ``Lookup`` would double-count messages."""
    if duplicate := df.groupBy(key).count().filter(F.col("count") > 1).first():
        raise ValueError(
            f"{key} {duplicate[key]!r} is configured {duplicate['count']} times"
        )
    return df


def find_hot_keys(df: DataFrame, key: str) -> list:
    """Return up to 500 hot keys for a ``Lookup`` to salt, using a single-pass sketch that doesn't shuffle rows."""
    top_keys, n_rows = (
        df.filter(F.isnotnull(key))
        .agg(approx_frequent_items(key, _HOT_KEY_MIN_SHARE), F.count("*"))
        .collect()[0]
    )
    return [value for value, count in top_keys if count >= _HOT_KEY_MIN_SHARE * n_rows]


def _broadcast_limit(spark: SparkSession) -> int:
    if spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return 0
    return int(spark.conf.get(BROADCAST_LIMIT, str(DEFAULT_BROADCAST_LIMIT)))
