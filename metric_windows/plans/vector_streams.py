"""Configurations of the streaming vector job, run against the archived feeds.

Each job stores its ``checkpoint`` and ``output`` in its working directory and returns the sink's contents.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import replace
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metric_windows.columns import RECEIVED_AT
from metric_windows.files.scratch import reliable_checkpoint
from metric_windows.operators.decode import AvroMessages
from metric_windows.operators.records import (
    ALIGNMENT_SCHEMA,
    REPORTED_SCHEMA,
    VECTOR_SCHEMA,
    Encoding,
)
from metric_windows.operators.vectors import (
    SumKind,
    View,
    build_vectors,
    find_corrections,
)
from metric_windows.operators.windows import assign_windows
from metric_windows.plans.common import DEFAULT_CUTOFF, StreamContext
from metric_windows.sources.archive import Archive
from metric_windows.sources.feeds import Feed, FolderFeed, TopicFolderFeed
from metric_windows.sources.scalers import load_all_scalers
from metric_windows.streaming.job import VectorJob
from metric_windows.streaming.replay import Replay
from metric_windows.streaming.service import VectorService, request_stop
from metric_windows.streaming.sinks import (
    ConsoleSink,
    FolderSink,
    MemorySink,
    Sink,
    TopicFolderSink,
)


def folder_to_json_vectors(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Run the main job: stream message files, one per micro-batch, and write scaled vectors as JSON."""
    run = StreamContext(spark, data_dir, "file_lines", work_dir)
    sink = FolderSink(run.output)
    with _create_folder_job(run, sink) as (job, replay):
        replay.deliver()
        job.run(spark)
    return sink.read(spark)


def folder_to_console_debug(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Debug the folder job by printing each window's reported metrics, raw and scaled, before alignment."""
    run = StreamContext(spark, data_dir, "file_lines", work_dir)
    sink = ConsoleSink(rows_per_step=5, copy_to=run.output)
    with _create_folder_job(run, sink, view=View.REPORTED) as (job, replay):
        replay.deliver()
        job.run(spark)
    return sink.read(spark, REPORTED_SCHEMA)


def folder_alignment_debug(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Debug the folder job by writing each window's reported metrics alongside its aligned vector."""
    run = StreamContext(spark, data_dir, "file_lines", work_dir)
    sink = FolderSink(run.output)
    with _create_folder_job(run, sink, view=View.ALIGNMENT) as (job, replay):
        replay.deliver()
        job.run(spark)
    return sink.read(spark, ALIGNMENT_SCHEMA)


def folder_restart_resume(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    last_file_of_first_run: int = 5,
) -> DataFrame:
    """Process the first files and stop, then deliver the rest and resume from the same checkpoint."""
    run = StreamContext(spark, data_dir, "file_lines", work_dir)
    sink = FolderSink(run.output)
    with _create_folder_job(run, sink) as (job, replay):
        replay.deliver(
            file_no for file_no in replay.numbers if file_no <= last_file_of_first_run
        )
        replace(job, labels={"run_no": 1}).run(spark)
        replay.deliver()
        replace(job, labels={"run_no": 2}).run(spark)
    return sink.read(spark, f"{VECTOR_SCHEMA}, run_no int")


def folder_vector_corrections(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Reconcile the folder job's output with a batch recomputation and return the missing or revised vectors."""
    streamed_df = folder_to_json_vectors(spark, data_dir, work_dir)
    archive = Archive(spark, data_dir)
    batch_df = build_vectors(
        assign_windows(archive.messages("file_lines")), archive.registry, archive.scaler
    )
    return find_corrections(streamed_df, batch_df)


def topic_to_topic_vectors(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Consume the JSON topic's backlog and publish each vector as a JSON record keyed by its group.

    Both topics are simulated with folders. With a broker, the same job takes a ``KafkaFeed`` and a ``KafkaSink``.
    """
    run = StreamContext(spark, data_dir, "topic_records", work_dir)
    sink = TopicFolderSink(run.output)
    _create_backlog_job(run, sink).run(spark)
    return sink.read(spark)


def topic_to_memory_vectors(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    placeholder: float = -9999.0,
    sum_kind: SumKind = SumKind.PLAIN,
) -> DataFrame:
    """Stream the JSON topic into the in-memory table ``anomalies``, with plain sums and a custom placeholder."""
    run = StreamContext(spark, data_dir, "topic_records", work_dir)
    sink = MemorySink("anomalies")
    _create_backlog_job(run, sink, placeholder=placeholder, sum_kind=sum_kind).run(
        spark
    )
    return sink.read(spark)


def avro_to_avro_vectors(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Consume the Avro topic's backlog, publish each vector as an Avro record, and save the output schema."""
    run = StreamContext(spark, data_dir, "avro_records", work_dir)
    sink = TopicFolderSink(run.output, Encoding.AVRO)
    _create_backlog_job(run, sink, message_format=AvroMessages()).run(spark)
    return sink.read(spark).drop("record_key")


def group_interval_stream_vectors(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stream the JSON topic using per-group window widths from the registry."""
    run = StreamContext(spark, data_dir, "topic_records", work_dir)
    sink = FolderSink(run.output)
    _create_backlog_job(run, sink, width_ms=None).run(spark)
    return sink.read(spark)


def topic_sliding_vectors(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stream the JSON topic in 15-second windows with a 5-second slide, which yields fewer placeholders."""
    run = StreamContext(spark, data_dir, "topic_records", work_dir)
    sink = FolderSink(run.output)
    _create_backlog_job(run, sink, width_ms=15_000, slide_ms=5_000).run(spark)
    return sink.read(spark)


def topic_conformed_vectors(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stream the JSON topic, deduplicating messages and enforcing the range rules."""
    run = StreamContext(spark, data_dir, "topic_records", work_dir)
    sink = FolderSink(run.output)
    _create_backlog_job(
        run, sink, drop_resent=True, value_rules=run.archive.path("value_rules")
    ).run(spark)
    return sink.read(spark)


def topic_drain_and_flush(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Decommission a feed: drain the JSON topic into Avro files, then read the open windows from checkpoint state."""
    run = StreamContext(spark, data_dir, "topic_records", work_dir)
    sink = FolderSink(run.output, Encoding.AVRO)
    job = _create_backlog_job(run, sink)
    job.run(spark)
    closed_df = sink.read(spark)
    open_df = reliable_checkpoint(job.open_windows(spark, job.checkpoint))
    return closed_df.withColumn("was_open", F.lit(False)).unionByName(
        open_df.withColumn("was_open", F.lit(True))
    )


def topic_restart_new_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Roll out a scaler: run up to ``cutoff`` with the oldest model, then resume with the newest."""
    run = StreamContext(spark, data_dir, "topic_records")
    sink = FolderSink(run.output)
    with run.replay_folder() as folder:
        replay = Replay.of_rows(
            run.rows, (F.col(RECEIVED_AT) >= cutoff).cast("int"), folder
        )
        job = _job(run, TopicFolderFeed(str(replay.inbox), "payload"), sink)
        for batch_no, model_index in ((0, 0), (1, -1)):
            replay.deliver([batch_no])
            scaler = load_all_scalers(spark, run.archive.path("scaler_models"))[
                model_index
            ]
            replace(job, model=scaler, labels={"model_id": scaler.model_id}).run(spark)
    return sink.read(spark, f"{VECTOR_SCHEMA}, model_id bigint")


def live_topic_service(
    spark: SparkSession, data_dir: str, n_periods: int = 3
) -> DataFrame:
    """Start the long-running service at the topic's latest offsets, replay the archive, and request shutdown."""
    run = StreamContext(spark, data_dir, "topic_records")
    sink = TopicFolderSink(run.output)
    with run.replay_folder() as folder:
        replay = Replay.of_rows(
            run.rows, _ArrivalPeriods(run.rows, n_periods).of(RECEIVED_AT), folder
        )
        job = _job(
            run, TopicFolderFeed(str(replay.inbox), "payload", start="latest"), sink
        )
        with VectorService(spark, job) as service:
            for period in replay.numbers:
                replay.deliver([period])
                service.query.processAllAvailable()
            request_stop(spark, job.checkpoint)
            service.serve()
    return sink.read(spark)


def stream_registry_refresh(
    spark: SparkSession, data_dir: str, n_periods: int = 3
) -> DataFrame:
    """Replay the topic and the registry changelog into a running service, one period at a time.

    Each window is filtered and aligned using the registry entry in effect at its start, considering only the
    updates delivered so far.
    """
    run = StreamContext(spark, data_dir, "topic_records")
    sink = FolderSink(run.output)
    periods = _ArrivalPeriods(run.rows, n_periods)
    with run.replay_folder() as folder:
        topic_replay = Replay.of_rows(
            run.rows, periods.of(RECEIVED_AT), folder / "topic"
        )
        updates_replay = Replay.of_rows(
            run.archive.read("registry_updates"),
            periods.of("changed_at"),
            folder / "log",
        )
        job = _job(run, TopicFolderFeed(str(topic_replay.inbox), "payload"), sink)
        job = replace(
            job, registry=run.archive.path("group_registry"), hot_groups=run.hot_groups
        )
        with VectorService(
            spark, job, registry_log=str(updates_replay.inbox)
        ) as service:
            for period in range(n_periods):
                updates_replay.deliver([period])
                service.poll()
                topic_replay.deliver([period])
                service.query.processAllAvailable()
    return sink.read(spark)


class _ArrivalPeriods:
    """Splits the records' arrival time range into equal-length periods, numbered from 0."""

    def __init__(self, records_df: DataFrame, n_periods: int):
        arrival_us = F.unix_micros(RECEIVED_AT)
        min_us, max_us = (
            micros or 0
            for micros in records_df.agg(
                F.min(arrival_us), F.max(arrival_us)
            ).collect()[0]
        )
        self._starts = [
            min_us + (max_us - min_us) * period // n_periods
            for period in range(1, n_periods)
        ]

    def of(self, time_column: str) -> Column:
        return sum(
            (
                (F.unix_micros(time_column) >= start).cast("int")
                for start in self._starts
            ),
            F.lit(0),
        )


def _job(run: StreamContext, source: Feed, destination: Sink, **choices) -> VectorJob:
    return VectorJob(
        source=source,
        destination=destination,
        checkpoint=run.checkpoint,
        registry=run.registry,
        model=run.archive.path("scaler_models"),
        hot_groups=run.registry.hot_keys,
        **choices,
    )


def _create_backlog_job(run: StreamContext, destination: Sink, **choices) -> VectorJob:
    """Create a job that consumes an entire archived topic as a single backlog."""
    return _job(
        run,
        TopicFolderFeed(run.archive.path(run.feed), "payload"),
        destination,
        **choices,
    )


@contextmanager
def _create_folder_job(
    run: StreamContext, destination: Sink, **choices
) -> Iterator[tuple[VectorJob, Replay]]:
    """Yield a job that reads a landing folder, and the replay that delivers the archived files to that folder."""
    with run.replay_folder() as folder:
        replay = Replay.of_text(run.rows, folder)
        landing_feed = FolderFeed(str(replay.inbox), replay.files_per_step)
        yield _job(run, landing_feed, destination, **choices), replay
