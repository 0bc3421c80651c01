"""Batch jobs that return one row (cell) per series and window."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metric_windows.columns import (
    AVG,
    CELL_COLUMNS,
    CELL_KEY,
    END,
    INTERVAL_MS,
    LAYOUT,
    RECEIVED_AT,
    SUM,
)
from metric_windows.files.scratch import resolve_work_dir
from metric_windows.functions.times import SECOND_MS, shift_time
from metric_windows.operators.conform import normalize_by_range
from metric_windows.operators.vectors import SumKind
from metric_windows.operators.windows import (
    DEFAULT_DELAY_MS,
    aggregate_cells,
    aggregate_metrics,
    assign_windows,
    filter_measurements,
    roll_up,
    aggregate_sliding_windows,
)
from metric_windows.plans.common import load_active_cells
from metric_windows.sources.archive import Archive
from metric_windows.sources.outputs import CellTable


def window_metrics_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate cells with the main job's per-registry-entry fan-out, multiplying sums instead of duplicating rows."""
    archive = Archive(spark, data_dir)
    cells_df = archive.registry.join(
        aggregate_metrics(assign_windows(archive.readings))
    )
    per_entry_sum = F.col(SUM) * SumKind.PER_ENTRY.factor()
    return cells_df.select(
        *CELL_KEY, per_entry_sum.alias(SUM), AVG, F.col(LAYOUT).alias("indicators")
    )


def window_metrics_active(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute counts, sums and means of registered metrics per 5-second window, without fan-out."""
    return load_active_cells(Archive(spark, data_dir))


def window_metrics_by_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute counts, sums and means using each group's configured window width."""
    archive = Archive(spark, data_dir)
    windowed_df = assign_windows(
        archive.registry.join(archive.readings, columns=[INTERVAL_MS]),
        F.col(INTERVAL_MS),
    )
    return aggregate_metrics(windowed_df).select(*CELL_COLUMNS)


def sliding_window_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate registered metrics over 30-second windows with a 5-second slide."""
    return aggregate_sliding_windows(
        load_active_cells(Archive(spark, data_dir)), width_ms=30 * SECOND_MS
    )


def window_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up 5-second cells to 1-minute, 15-minute and daily windows for long-term storage."""
    return roll_up(
        load_active_cells(Archive(spark, data_dir)), widths_seconds=(60, 900, 86_400)
    )


def range_normalized_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max normalize window means to [0, 1] using each metric's configured bounds."""
    archive = Archive(spark, data_dir)
    return normalize_by_range(
        load_active_cells(archive).select(*CELL_KEY, AVG), archive.read("value_rules")
    )


def late_repair_upsert(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Store the cells for on-time readings, upsert late-arriving data, and return the repaired table.

    Rerunning with the same ``work_dir`` is idempotent: it retries the same repair without double counting.
    """
    archive = Archive(spark, data_dir)
    windowed_df = assign_windows(filter_measurements(archive.readings))
    is_late = F.col(RECEIVED_AT) >= shift_time(END, DEFAULT_DELAY_MS)
    table = CellTable(spark, resolve_work_dir(spark, work_dir, "cells"))
    table.initialize(
        archive.registry.keep_listed(aggregate_cells(windowed_df.filter(~is_late)))
    )
    table.repair(
        archive.registry.keep_listed(aggregate_cells(windowed_df.filter(is_late))),
        repair_no=1,
    )
    return table.read()
