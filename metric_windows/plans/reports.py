"""Operational reports on vector contents, registry coverage and traffic patterns."""

from pyspark.sql import DataFrame, SparkSession

from metric_windows.files.scratch import resolve_work_dir
from metric_windows.operators.correlation import correlate_metrics
from metric_windows.operators.episodes import (
    find_episodes,
    find_unmatched_tickets,
    with_incident_ids,
)
from metric_windows.operators.history import find_top_anomalous_windows
from metric_windows.operators.quality import compute_coverage, find_unlisted_series
from metric_windows.operators.traffic import (
    estimate_active_series,
    estimate_arrival_lag,
    compute_cadence,
    compute_watermark_losses,
    detect_clock_skew,
    find_heavy_hitter_groups,
    summarize_partition_health,
)
from metric_windows.operators.windows import assign_windows, aggregate_measurements
from metric_windows.sources.archive import Archive
from metric_windows.sources.outputs import publish_table


def top_anomalous_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each group's three most anomalous windows, with the highest-scoring metric in each."""
    archive = Archive(spark, data_dir)
    return find_top_anomalous_windows(
        aggregate_measurements(archive.readings), archive.registry, per_group=3
    )


def anomaly_episode_backtest(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Backtest anomaly alerting by returning each anomaly episode with the incident tickets it overlaps.

    Episodes with no tickets are false positives. Tickets that match no episode are saved in ``work_dir``.
    """
    archive = Archive(spark, data_dir)
    tickets = archive.read("incident_labels")
    episodes = with_incident_ids(
        find_episodes(aggregate_measurements(archive.readings), archive.registry),
        tickets,
    )
    publish_table(
        find_unmatched_tickets(episodes, tickets),
        resolve_work_dir(spark, work_dir, "missed-tickets"),
    )
    return episodes


def metric_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the placeholder rate of each vector position, and identify active metrics that never report."""
    archive = Archive(spark, data_dir)
    return compute_coverage(assign_windows(archive.readings), archive.registry)


def metric_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise metric correlations within each group to identify redundant vector positions."""
    archive = Archive(spark, data_dir)
    return correlate_metrics(aggregate_measurements(archive.readings), archive.registry)


def unlisted_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the groups and metrics that send data but are missing from the registry."""
    archive = Archive(spark, data_dir)
    return find_unlisted_series(archive.readings, archive.registry)


def watermark_delay_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how much late data each of six candidate watermark delays would drop, to help tune the watermark."""
    archive = Archive(spark, data_dir)
    return compute_watermark_losses(
        archive.readings, archive.registry, delays_seconds=(0, 5, 30, 60, 300, 900)
    )


def reporting_cadence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each listed metric's reporting interval, and flag those that exceed their group's window duration."""
    archive = Archive(spark, data_dir)
    return compute_cadence(archive.readings, archive.registry)


def fast_clock_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return groups with forward clock skew, which advances the watermark and closes all groups' windows early."""
    archive = Archive(spark, data_dir)
    return detect_clock_skew(archive.readings, archive.registry)


def topic_partition_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the JSON topic's partitions to identify hot or stalled partitions and faulty producers."""
    archive = Archive(spark, data_dir)
    return summarize_partition_health(
        archive.messages("topic_records"), archive.registry
    )


def approx_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the per-minute arrival lag of messages from registered groups."""
    archive = Archive(spark, data_dir)
    return estimate_arrival_lag(archive.registry.keep_registered(archive.readings))


def approx_active_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of active groups, series and cells per minute, to size the streaming job."""
    archive = Archive(spark, data_dir)
    return estimate_active_series(
        assign_windows(archive.registry.keep_registered(archive.readings))
    )


def approx_heavy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return heavy-hitter groups that cause data skew by sending at least 2% of a minute's readings."""
    return find_heavy_hitter_groups(Archive(spark, data_dir).readings, min_share=0.02)
