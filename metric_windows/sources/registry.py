"""Load the group registry and maintain a persisted copy of it."""

from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metric_windows.columns import CONFIGURED_INTERVAL_MS, GROUP, METRICS
from metric_windows.files.paths import SharedPath
from metric_windows.files.revisions import VersionedTable
from metric_windows.operators.registry_changes import apply_updates

_SETTINGS_SCHEMA = f"{METRICS} array<string>, {CONFIGURED_INTERVAL_MS} int"
REGISTRY_SCHEMA = f"{GROUP} string, {_SETTINGS_SCHEMA}"
UPDATES_SCHEMA = f"update_id bigint, {GROUP} string, changed_at timestamp, is_delete boolean, {_SETTINGS_SCHEMA}"

RegistrySource = DataFrame | Mapping[str, Mapping] | str


def load_registry(spark: SparkSession, source: RegistrySource) -> DataFrame:
    """Load the registry entries, one row per group.

    ``source`` is a DataFrame, a mapping from group to ``metrics`` and ``agg_interval_ms``, the path or glob
    of ``.json`` files containing such mappings, or the path of a ``RegistryStore`` or Parquet table.
    """
    if isinstance(source, DataFrame):
        return source
    if isinstance(source, Mapping):
        # Build from Arrow rather than a list so Spark can read the DataFrame without Python workers.
        columns = {
            GROUP: pa.array(list(source), pa.string()),
            METRICS: pa.array(
                [entry.get(METRICS) for entry in source.values()], pa.list_(pa.string())
            ),
            CONFIGURED_INTERVAL_MS: pa.array(
                [entry.get(CONFIGURED_INTERVAL_MS) for entry in source.values()],
                "int32",
            ),
        }
        return spark.createDataFrame(pa.table(columns))
    if source.endswith(".json"):
        groups = F.from_json(
            "value", f"map<string, struct<{_SETTINGS_SCHEMA}>>", {"mode": "FAILFAST"}
        )
        entries = spark.read.text(source, wholetext=True).select(
            F.explode(groups).alias(GROUP, "entry")
        )
        return entries.select(GROUP, "entry.*")
    store = RegistryStore(spark, source)
    return (
        store.entries()
        if store.exists()
        else spark.read.schema(REGISTRY_SCHEMA).parquet(source)
    )


class RegistryStore:
    """A persisted copy of the registry, updated from its change log.

    Each entry records its last update, and deleted groups are kept as tombstones. Merges are therefore
    idempotent and can be applied in any order.
    """

    def __init__(self, spark: SparkSession, path: SharedPath | str):
        self._revisions = VersionedTable(spark, path, UPDATES_SCHEMA)

    def exists(self) -> bool:
        return bool(self._revisions.numbers)

    def initialize(self, entries: DataFrame) -> None:
        """Write the initial snapshot. No-op if the store is already initialized."""
        self._revisions.commit(
            self._revisions.appended([]).unionByName(entries, allowMissingColumns=True),
            0,
        )

    def merge(self, updates: DataFrame) -> None:
        """Apply upserts and deletes from the change log."""
        self._revisions.commit(
            apply_updates(self._revisions.current(), updates, keep_tombstones=True)
        )

    def entries(self) -> DataFrame:
        """Return the non-deleted entries, each with the id of its last update."""
        active_df = self._revisions.current().filter(
            ~F.col("is_delete").eqNullSafe(True)
        )
        return active_df.select(
            GROUP,
            METRICS,
            CONFIGURED_INTERVAL_MS,
            F.col("update_id").alias("last_update_id"),
        )
