"""The registry of each group's active metrics and window width.

An *entry* is a group with its ``metrics`` list and ``agg_interval_ms`` as configured. A group is *registered*
if its list is non-empty, and a metric is *listed* if its group's list contains it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metric_windows.columns import (
    CONFIGURED_INTERVAL_MS,
    GROUP,
    INTERVAL_MS,
    LAYOUT,
    LIST_LENGTH,
    METRIC,
    METRICS,
    POSITION,
)
from metric_windows.files.scratch import reliable_checkpoint
from metric_windows.functions.times import SECOND_MS
from metric_windows.operators.joins import Lookup
from metric_windows.operators.windows import DEFAULT_WIDTH_MS


class Registry(Lookup):
    """Lookup table of settings, with one row per registered group.

    The group is a unique key, so joins never duplicate messages. The registry grows with the number of groups,
    so its size is measured before it is broadcast.
    """

    @classmethod
    def of(cls, entries: DataFrame) -> Registry:
        return cls.measured(get_group_settings(entries), GROUP)

    @classmethod
    def frozen(cls, entries: DataFrame) -> Registry:
        """Build an immutable snapshot for a stream-static join, which rereads its static side in every micro-batch."""
        return cls.measured(
            reliable_checkpoint(get_group_settings(entries)), GROUP, for_stream=True
        )

    def keep_registered(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` to registered groups."""
        return self.join(df, columns=[]).select(df.columns)

    def keep_listed(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` to listed metrics and add the group settings."""
        return self.join(df).filter(is_listed())

    def enrich(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` to registered groups and add the group settings and each metric's vector position."""
        position = F.nullif(F.array_position(LAYOUT, F.col(METRIC)), F.lit(0)) - 1
        return self.join(df).withColumn(POSITION, position.cast("int"))


def is_listed() -> Column:
    """Return a predicate that checks whether a row's metric is in its joined layout."""
    return F.array_contains(LAYOUT, F.col(METRIC)).eqNullSafe(True)


def with_settings(entries: DataFrame) -> DataFrame:
    """Add each entry's derived settings: layout, raw metric list length and effective window width."""
    metrics = F.coalesce(METRICS, F.array().cast("array<string>"))
    interval = F.col(CONFIGURED_INTERVAL_MS)
    return entries.withColumns(
        {
            LAYOUT: F.sort_array(F.array_distinct(F.array_compact(metrics))),
            LIST_LENGTH: F.size(metrics),
            INTERVAL_MS: F.when(interval > 0, interval).otherwise(DEFAULT_WIDTH_MS),
        }
    )


def get_group_settings(entries: DataFrame) -> DataFrame:
    """Return the settings of each registered group."""
    return (
        with_settings(entries)
        .filter(F.col(LIST_LENGTH) > 0)
        .select(GROUP, LAYOUT, LIST_LENGTH, INTERVAL_MS)
    )


def explode_members(entries: DataFrame) -> DataFrame:
    """Explode each metric list into one row per element, including duplicates and nulls."""
    return entries.select(GROUP, F.explode(METRICS).alias("active_metric_uid"))


def explode_positions(entries: DataFrame) -> DataFrame:
    """Return one row per listed metric, with its zero-based position in the group's vector."""
    return with_settings(entries).select(
        GROUP, F.posexplode(LAYOUT).alias(POSITION, METRIC)
    )


def compare_draft(draft: DataFrame, entries: DataFrame) -> DataFrame:
    """Diff a draft against the registry, returning the draft entry and added and removed metrics per group in either.

    The ``action`` is to ``add`` the group, ``retire`` it, ``change`` its layout or width, or ``keep`` it.
    """
    joined_df = draft.join(get_group_settings(entries), GROUP, "full")
    draft_metrics, current_metrics = (
        F.coalesce(name, F.array()) for name in (METRICS, LAYOUT)
    )
    has_changed = (draft_metrics != current_metrics) | (
        F.col(CONFIGURED_INTERVAL_MS) != F.col(INTERVAL_MS)
    )
    action = (
        F.when(F.isnull(LAYOUT), "add")
        .when(F.isnull(METRICS), "retire")
        .when(has_changed, "change")
        .otherwise("keep")
    )
    return joined_df.select(
        GROUP,
        draft_metrics.alias(METRICS),
        CONFIGURED_INTERVAL_MS,
        F.array_except(draft_metrics, current_metrics).alias("added_metrics"),
        F.array_except(current_metrics, draft_metrics).alias("removed_metrics"),
        action.alias("action"),
    )


def describe_entries(entries: DataFrame) -> DataFrame:
    """Report each entry's layout and window width, flagging duplicate or null metrics and missing or invalid widths."""
    return with_settings(entries).select(
        GROUP,
        LAYOUT,
        LIST_LENGTH,
        (F.col(LIST_LENGTH) - F.size(LAYOUT)).alias("surplus_entries"),
        (F.col(INTERVAL_MS) / SECOND_MS).alias("window_interval_seconds"),
        (~F.col(INTERVAL_MS).eqNullSafe(F.col(CONFIGURED_INTERVAL_MS))).alias(
            "default_interval"
        ),
    )
