"""Merge anomalous windows into alert episodes and match them against incident tickets."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metric_windows.columns import AVG, END, GROUP, METRIC, START
from metric_windows.files.scratch import reliable_checkpoint
from metric_windows.operators.history import standardize_by_series
from metric_windows.operators.registry import Registry
from metric_windows.operators.timeline import BLOCK, block_start
from metric_windows.operators.windows import DEFAULT_WIDTH_MS

_EPISODE_COLUMNS = (GROUP, "episode_start", "episode_end", "peak_score", "metric_ids")


def find_episodes(
    cells: DataFrame,
    registry: Registry,
    threshold: float = 3.0,
    width_ms: int = DEFAULT_WIDTH_MS,
) -> DataFrame:
    """Merge each group's consecutive windows in which a registered metric's absolute z-score exceeds ``threshold``.

    Scores are compared at six decimal places so that summation order can't affect the result. Windows are
    sessionized per hour and the sessions then merged, so the task for a whole group only reads aggregated sessions.
    """
    scored = standardize_by_series(cells, z=AVG).withColumn("score", F.abs("z"))
    anomalies = registry.keep_listed(scored.filter(F.round("score", 6) > threshold))
    sessions = anomalies.groupBy(
        GROUP,
        block_start(F.unix_micros(START)).alias(BLOCK),
        F.session_window(START, f"{width_ms} milliseconds"),
    ).agg(F.max("score").alias("score"), F.collect_set(METRIC).alias("metrics"))
    sessions = sessions.select(
        GROUP,
        "session_window.start",
        "session_window.end",
        "score",
        F.explode("metrics"),
    )
    sessions = sessions.toDF(GROUP, START, END, "score", METRIC)
    duration = F.make_interval(
        secs=(F.unix_millis(END) - F.unix_millis(START)).cast("decimal(15)") / 1_000
    )
    episodes = sessions.groupBy(GROUP, F.session_window(START, duration)).agg(
        F.max("score").alias("score"),
        F.sort_array(F.collect_set(METRIC)).alias("metrics"),
    )
    episodes = episodes.select(
        GROUP, "session_window.start", "session_window.end", "score", "metrics"
    )
    # Checkpoint eagerly: Spark leaves sessions unmerged if a downstream aggregate reads only their bounds.
    return reliable_checkpoint(episodes.toDF(*_EPISODE_COLUMNS))


def with_incident_ids(episodes: DataFrame, tickets: DataFrame) -> DataFrame:
    """Add ``incident_ids``: the ids of the group's tickets that overlap the episode. Open tickets extend indefinitely.

    Tickets are first binned by the hours they overlap, to avoid joining each episode to every ticket in its group.
    """
    binned = episodes.withColumn(BLOCK, block_start(F.unix_micros("episode_start")))
    hourly_bounds = binned.groupBy(GROUP, BLOCK).agg(
        F.min("episode_start").alias("first"), F.max("episode_end").alias("last")
    )
    candidates = hourly_bounds.join(tickets, GROUP).filter(_overlaps("first", "last"))
    matched_ids = F.collect_set(
        F.when(_overlaps("episode_start", "episode_end"), F.col("incident_id"))
    )
    return (
        binned.join(candidates, [GROUP, BLOCK], "left")
        .groupBy(*_EPISODE_COLUMNS)
        .agg(F.sort_array(matched_ids).alias("incident_ids"))
    )


def find_unmatched_tickets(episodes: DataFrame, tickets: DataFrame) -> DataFrame:
    """Return the tickets that match no episode. ``episodes`` is the output of ``with_incident_ids``."""
    return tickets.join(
        episodes.select(F.explode("incident_ids").alias("incident_id")),
        "incident_id",
        "left_anti",
    )


def _overlaps(start_column: str, end_column: str) -> Column:
    return (F.col("started_at") < F.col(end_column)) & F.coalesce(
        F.col("ended_at") > F.col(start_column), F.lit(True)
    )
