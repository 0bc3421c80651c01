"""Registry change history. An update upserts or deletes a group's whole entry, effective from ``changed_at``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metric_windows.columns import (
    CONFIGURED_INTERVAL_MS,
    END,
    EVENT_TIME,
    GROUP,
    INTERVAL_MS,
    LAYOUT,
    LIST_LENGTH,
    METRICS,
    POSITION,
    SERIES_KEY,
    START,
)
from metric_windows.files.scratch import reliable_checkpoint
from metric_windows.functions.times import ceil_time
from metric_windows.operators.registry import Registry, explode_positions, with_settings
from metric_windows.operators.timeline import MIN_TIME_MICROS, as_of_join
from metric_windows.operators.vectors import listed_entry, with_slots
from metric_windows.operators.windows import DEFAULT_WIDTH_MS

# The latest update takes precedence; ties go to the one delivered last.
_VERSION_ORDER = ("changed_at", "update_id")
_SETTINGS = (LAYOUT, LIST_LENGTH, INTERVAL_MS)


class RegistryHistory(Registry):
    """A registry backed by the SCD Type 2 history table that ``extend_history`` produces.

    Each row is joined with the entry in effect at its window start, or at its event time if it has no window yet.
    """

    def _match(
        self,
        df: DataFrame,
        lookup_df: DataFrame,
        join_keys: list[str],
        how: str,
        columns: Sequence[str] | None,
    ) -> DataFrame:
        if how != "inner":
            raise ValueError("a registry's history only supports inner joins")
        as_of = F.unix_micros(START if START in df.columns else EVENT_TIME)
        entries = lookup_df.filter(F.col(LIST_LENGTH) > 0)
        entries = entries.select(
            *join_keys, *(_SETTINGS if columns is None else columns), "since", "until"
        )
        return (
            df.join(entries, join_keys)
            .filter((F.col("since") <= as_of) & (as_of < F.col("until")))
            .drop("since", "until")
        )


def init_history(entries: DataFrame) -> DataFrame:
    """Create an initial history in which ``entries`` are valid for all time."""
    validity_bounds = F.lit(MIN_TIME_MICROS).alias("since"), F.lit(
        -MIN_TIME_MICROS
    ).alias("until")
    return with_settings(entries).select(
        GROUP, *_SETTINGS, F.lit(None).cast("long").alias("update_id"), *validity_bounds
    )


def extend_history(history: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge updates into a history. The merge is idempotent and accepts out-of-order updates.

    Each row holds a group's settings for the interval ``[since, until)``, in microseconds. A deletion is
    stored as a row with an empty metric list.
    """
    changes = with_settings(_clear_deleted_metrics(updates)).withColumn(
        "since", F.unix_micros("changed_at")
    )
    versions = history.drop("until")
    valid_until = F.lead("since", default=-MIN_TIME_MICROS).over(
        Window.partitionBy(GROUP).orderBy("since", "update_id")
    )
    merged_df = versions.unionByName(changes.select(versions.columns)).withColumn(
        "until", valid_until
    )
    return merged_df.filter(F.col("since") < F.col("until"))


def apply_updates(
    entries: DataFrame, updates: DataFrame, keep_tombstones: bool = False
) -> DataFrame:
    """Return each group's latest version in the changelog schema. Drop deleted groups unless ``keep_tombstones``."""
    version = F.struct(*_VERSION_ORDER, "is_delete", METRICS, CONFIGURED_INTERVAL_MS)
    latest_df = (
        _union_versions(entries, updates)
        .groupBy(GROUP)
        .agg(F.max(version).alias("v"))
        .select(GROUP, "v.*")
    )
    return latest_df if keep_tombstones else latest_df.filter(~F.col("is_delete"))


def find_position_changes(old_entries: DataFrame, new_entries: DataFrame) -> DataFrame:
    """Return the metrics that were added to, removed from or moved within their group's vector."""
    old_df = explode_positions(old_entries).withColumnRenamed(POSITION, "old_position")
    new_df = explode_positions(new_entries).withColumnRenamed(POSITION, "new_position")
    kind = (
        F.when(F.isnull("old_position"), "added")
        .when(F.isnull("new_position"), "removed")
        .otherwise("moved")
    )
    has_changed = ~F.col("old_position").eqNullSafe(F.col("new_position"))
    return (
        old_df.join(new_df, list(SERIES_KEY), "full")
        .filter(has_changed)
        .withColumn("change_kind", kind)
    )


def collect_slots_as_of(
    cells: DataFrame,
    entries: DataFrame,
    updates: DataFrame,
    width_ms: int = DEFAULT_WIDTH_MS,
) -> DataFrame:
    """Like ``vectors.collect_slots``, but use the entry in effect at each window start, identified by ``update_id``.

    Entries are looked up once per window, not per cell. The cells are checkpointed because both the lookup and
    the vectors read them.
    """
    cells = reliable_checkpoint(cells)
    valid_from = F.coalesce(
        F.unix_micros(ceil_time("changed_at", width_ms)), F.lit(MIN_TIME_MICROS)
    )
    versions = with_settings(_union_versions(entries, updates))
    version = F.struct(*_VERSION_ORDER, LAYOUT, LIST_LENGTH)
    window_keys = [START, GROUP]
    joined_df = as_of_join(
        cells.select(window_keys).distinct(),
        F.unix_micros(START),
        versions,
        valid_from,
        version,
        "v",
        [GROUP],
    )
    active_entries = (
        joined_df.select(*window_keys, "v.*")
        .filter(F.col(LIST_LENGTH) > 0)
        .hint("merge")
    )
    enriched_df = cells.join(active_entries, window_keys).withColumn(
        "entry", listed_entry()
    )
    collected_df = enriched_df.groupBy(*window_keys, END).agg(
        F.collect_list("entry").alias("entries")
    )
    return with_slots(collected_df.join(active_entries, window_keys), "update_id")


def _union_versions(entries: DataFrame, updates: DataFrame) -> DataFrame:
    """Union entries and updates. Entries have a null ``changed_at``, so they sort before every update."""
    return _clear_deleted_metrics(
        entries.unionByName(updates, allowMissingColumns=True)
    )


def _clear_deleted_metrics(updates: DataFrame) -> DataFrame:
    is_delete = F.col("is_delete").eqNullSafe(True)
    return updates.withColumns(
        {"is_delete": is_delete, METRICS: F.when(~is_delete, F.col(METRICS))}
    )
