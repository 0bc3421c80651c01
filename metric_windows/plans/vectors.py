"""Batch jobs that build or unpack fixed-width vectors."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from metric_windows.columns import MESSAGE_COLUMNS
from metric_windows.files.scratch import temporary_folder, resolve_work_dir
from metric_windows.operators.conform import enforce_bounds
from metric_windows.operators.decode import JsonMessages
from metric_windows.operators.history import (
    forward_fill,
    build_series_scaled_vectors,
    build_sequences,
)
from metric_windows.operators.registry import Registry
from metric_windows.operators.registry_changes import apply_updates, collect_slots_as_of
from metric_windows.operators.vectors import (
    build_vectors,
    collect_slots,
    build_pending_vectors,
    migrate_vectors,
    build_raw_vectors,
    scale_vectors,
    unpack_vectors,
)
from metric_windows.operators.windows import (
    aggregate_cells,
    assign_windows,
    aggregate_measurements,
)
from metric_windows.sources.archive import Archive
from metric_windows.sources.feeds import FolderFeed
from metric_windows.sources.outputs import PublishedVectors
from metric_windows.sources.scalers import load_all_scalers


def aligned_raw_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build unscaled count, sum and mean vectors in layout order, for consumers that apply their own scaling."""
    archive = Archive(spark, data_dir)
    return build_raw_vectors(
        collect_slots(
            aggregate_cells(assign_windows(archive.readings)), archive.registry
        )
    )


def folder_backfill_vectors(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Backfill all vectors from the message files in one batch, including late messages and trailing windows.

    The vectors are published as JSON Lines, replacing any previous output in ``work_dir``.
    """
    archive = Archive(spark, data_dir)
    store = PublishedVectors(spark, resolve_work_dir(spark, work_dir, "backfill"))
    with temporary_folder(spark, "replay") as folder:
        landing_feed = FolderFeed(str(folder / "landing"))
        archive.read("file_lines").select("line").write.text(landing_feed.path)
        windowed_df = assign_windows(landing_feed.read(spark, JsonMessages()))
        store.publish(build_vectors(windowed_df, archive.registry, archive.scaler))
    return store.read()


def all_feeds_conformed_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build scaled vectors from the union of the folder feed and both topics, enforcing the range rules."""
    archive = Archive(spark, data_dir)
    feeds = ("file_lines", "topic_records", "avro_records")
    messages_df = reduce(
        DataFrame.unionByName,
        (archive.messages(feed).select(*MESSAGE_COLUMNS) for feed in feeds),
    )
    windowed_df = assign_windows(
        enforce_bounds(messages_df, archive.read("value_rules"))
    )
    return build_vectors(windowed_df, archive.registry, archive.scaler)


def vectors_as_of_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build historical vectors using the point-in-time registry layout for each window."""
    archive = Archive(spark, data_dir)
    cells_df = aggregate_cells(assign_windows(archive.readings))
    slots_df = collect_slots_as_of(
        cells_df, archive.read("group_registry"), archive.read("registry_updates")
    )
    return scale_vectors(slots_df, archive.scaler)


def series_scaled_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build vectors that standardize each series against its own history instead of using a shared scaler."""
    archive = Archive(spark, data_dir)
    return build_series_scaled_vectors(
        aggregate_measurements(archive.readings), archive.registry
    )


def forward_filled_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build evenly spaced mean vectors, forward-filling each metric's last mean for up to one minute."""
    archive = Archive(spark, data_dir)
    return forward_fill(aggregate_measurements(archive.readings), archive.registry)


def vector_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build sliding sequences of six consecutive scaled vectors per group as input for a sequence model."""
    archive = Archive(spark, data_dir)
    return build_sequences(
        aggregate_measurements(archive.readings), archive.registry, archive.scaler
    )


def unpack_written_vectors(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write the readings' vectors as JSON, then unpack those files into one row per metric in original units."""
    archive = Archive(spark, data_dir)
    store = PublishedVectors(spark, resolve_work_dir(spark, work_dir, "vectors"))
    store.publish(
        build_vectors(
            assign_windows(archive.readings), archive.registry, archive.scaler
        )
    )
    return unpack_vectors(store.read(), archive.registry, archive.scaler)


def migrate_stored_vectors(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Migrate stored vectors to the current scaler and updated registry without reprocessing raw messages.

    The readings' vectors are first written to ``old`` using the previous scaler and the pre-update registry.
    They are then converted and written to ``migrated``, leaving the original files unchanged.
    """
    archive = Archive(spark, data_dir)
    folder = resolve_work_dir(spark, work_dir, "migration")
    old_store = PublishedVectors(spark, folder / "old")
    new_store = PublishedVectors(spark, folder / "migrated")
    new_scaler = archive.scaler
    old_scaler = load_all_scalers(spark, archive.path("scaler_models"))[-2:][0]
    old_store.publish(
        build_vectors(assign_windows(archive.readings), archive.registry, old_scaler)
    )
    new_registry = Registry.of(
        apply_updates(archive.read("group_registry"), archive.read("registry_updates"))
    )
    new_store.publish(
        migrate_vectors(
            old_store.read(), archive.registry, old_scaler, new_registry, new_scaler
        )
    )
    return new_store.read()


def unemitted_tail_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build vectors for the JSON topic's trailing open windows, which are missing from a streaming run's output."""
    archive = Archive(spark, data_dir)
    return build_pending_vectors(
        archive.messages("topic_records"), archive.registry, archive.scaler
    )
