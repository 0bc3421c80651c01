"""Jobs that process the registry and its change log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metric_windows.columns import (
    CONFIGURED_INTERVAL_MS,
    GROUP,
    INTERVAL_MS,
    LIST_LENGTH,
    MESSAGE_COLUMNS,
    METRICS,
    POSITION,
)
from metric_windows.files.scratch import reliable_checkpoint, resolve_work_dir
from metric_windows.operators.registry import (
    compare_draft,
    describe_entries,
    explode_members,
)
from metric_windows.operators.registry_changes import (
    apply_updates,
    find_position_changes,
)
from metric_windows.operators.traffic import draft_entries
from metric_windows.sources.archive import Archive
from metric_windows.sources.outputs import publish_table
from metric_windows.sources.registry import RegistrySource, RegistryStore, load_registry


def registry_members(
    spark: SparkSession, data_dir: str, config: RegistrySource | None = None
) -> DataFrame:
    """Flatten the archive's registry, or the JSON ``config`` if given, into a table of groups and active metrics."""
    return explode_members(
        load_registry(
            spark,
            (
                Archive(spark, data_dir).path("group_registry")
                if config is None
                else config
            ),
        )
    )


def registry_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each group's vector layout, window duration and registry configuration issues."""
    return describe_entries(Archive(spark, data_dir).read("group_registry"))


def registered_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per reading of a registered group, enriched with its group settings and vector position."""
    archive = Archive(spark, data_dir)
    return archive.registry.enrich(archive.readings).select(
        "reading_id", *MESSAGE_COLUMNS, LIST_LENGTH, INTERVAL_MS, POSITION
    )


def registry_merge_updates(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Merge the change log into a stored copy of the registry, and return the merged entries."""
    archive = Archive(spark, data_dir)
    store = RegistryStore(spark, resolve_work_dir(spark, work_dir, "registry"))
    store.initialize(archive.read("group_registry"))
    store.merge(archive.read("registry_updates"))
    return store.entries()


def registry_from_traffic(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Infer a draft registry from regularly reported metrics, and return its diff against the current registry.

    The draft is saved in ``work_dir``, which the streaming job accepts as its registry.
    """
    archive = Archive(spark, data_dir)
    diff = reliable_checkpoint(
        compare_draft(draft_entries(archive.readings), archive.read("group_registry"))
    )
    draft = diff.filter(F.col("action") != "retire").select(
        GROUP, METRICS, CONFIGURED_INTERVAL_MS
    )
    publish_table(draft, resolve_work_dir(spark, work_dir, "registry-draft"))
    return diff


def layout_position_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vector positions that the change log will alter, to flag the impact on downstream models."""
    archive = Archive(spark, data_dir)
    entries = archive.read("group_registry")
    return find_position_changes(
        entries, apply_updates(entries, archive.read("registry_updates"))
    )
