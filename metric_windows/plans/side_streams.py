"""Streaming jobs that complement or replace the vector job, run against the archived feeds.

Each job stores its ``checkpoint`` and ``output`` in its working directory, and returns the output after the run.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metric_windows.columns import (
    CELL_COLUMNS,
    COUNT,
    END,
    EVENT_TIME,
    MESSAGE_COLUMNS,
    METRIC,
)
from metric_windows.files.paths import SharedPath
from metric_windows.files.publishing import bind_output_to_checkpoint
from metric_windows.files.revisions import VersionedTable
from metric_windows.operators.metric_scalers import compute_value_moments
from metric_windows.operators.windows import (
    aggregate_cells,
    aggregate_metrics,
    assign_windows,
    drop_resent,
    filter_measurements,
    with_watermark,
)
from metric_windows.plans.common import StreamContext
from metric_windows.sources.archive import decode_feed
from metric_windows.sources.feeds import stream_table
from metric_windows.streaming.late import capture_late_messages
from metric_windows.streaming.replay import Replay
from metric_windows.streaming.runner import StreamSettings, create_idempotent_writer
from metric_windows.streaming.silence import detect_inactivity
from metric_windows.streaming.trailing import ScoreTable
from metric_windows.streaming.upsert import VectorTable


def stream_window_metrics(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compute each metric's raw sum and mean from the typed stream, emitting them once when the window closes."""
    run = StreamContext(spark, data_dir, "metric_readings", work_dir)
    windowed = with_watermark(
        assign_windows(run.registry.keep_registered(_stream_backlog(run)))
    )
    return _append(run, aggregate_metrics(windowed).select(*CELL_COLUMNS))


def stream_dedup_windows(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Deduplicate the JSON topic so that producer retries count once, and emit the cells of closed windows."""
    run = StreamContext(spark, data_dir, "topic_records", work_dir)
    windowed = with_watermark(
        assign_windows(run.registry.keep_registered(_stream_backlog(run)))
    )
    return _append(
        run,
        aggregate_metrics(drop_resent(windowed))
        .filter(F.col(COUNT) > 0)
        .select(*CELL_COLUMNS),
    )


def stream_silence_alerts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Emit an alert whenever a registered group has been inactive for over a minute."""
    run = StreamContext(spark, data_dir, "metric_readings", work_dir)
    return _append(
        run, detect_inactivity(run.registry.keep_registered(_stream_backlog(run)))
    )


def stream_trailing_scores(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Score each finalized cell against its series' trailing five minutes to find anomalies without a fitted model."""
    run = StreamContext(spark, data_dir, "metric_readings", work_dir)
    windowed = with_watermark(
        assign_windows(
            run.registry.keep_listed(filter_measurements(_stream_backlog(run)))
        )
    )
    scores = ScoreTable(spark, run.output)
    StreamSettings().run(
        spark, scores.writer(aggregate_cells(windowed), run.checkpoint), run.checkpoint
    )
    return scores.read()


def stream_update_upsert(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert each file's vectors into a table immediately, updating them as more messages arrive."""
    run = StreamContext(spark, data_dir, "file_lines", work_dir)
    table = VectorTable(spark, run.output)
    with _stream_file_by_file(run) as messages:
        writer = table.writer(
            assign_windows(messages), run.registry, run.archive.scaler, run.checkpoint
        )
        StreamSettings().run(spark, writer, run.checkpoint)
    return table.read()


def stream_late_lines(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return the lines that the file-source job drops as late, each with the watermark that caused the drop."""
    run = StreamContext(spark, data_dir, "file_lines", work_dir)
    with _stream_file_by_file(run) as messages:
        windowed = assign_windows(run.registry.keep_registered(messages)).select(
            *messages.columns, END
        )
        return capture_late_messages(windowed, run.output, run.checkpoint)


def stream_running_scaler(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Store each listed metric's running mean and standard deviation after every file that updates them."""
    run = StreamContext(spark, data_dir, "file_lines", work_dir)
    with _stream_file_by_file(run) as messages:
        measurements = run.registry.keep_listed(
            filter_measurements(messages).filter(F.isnotnull(EVENT_TIME))
        )
        moments = compute_value_moments(measurements, F.max("file_no").alias("file_no"))
        updates = moments.select("file_no", METRIC, COUNT, "value_mean", "value_std")
        history = VersionedTable(spark, run.output, updates.schema)
        writer = create_idempotent_writer(
            updates, history, history.commit, run.checkpoint
        )
        StreamSettings().run(spark, writer.outputMode("update"), run.checkpoint)
    return history.appended()


def _stream_backlog(run: StreamContext) -> DataFrame:
    """Stream all of the feed's messages in a single micro-batch."""
    return decode_feed(run.feed, run.archive.stream(run.feed))


def _append(run: StreamContext, results: DataFrame) -> DataFrame:
    """Append the streaming results to a Parquet table, and return the table."""
    spark = results.sparkSession
    bind_output_to_checkpoint(SharedPath(spark, run.output), run.checkpoint)
    StreamSettings().run(
        spark,
        results.writeStream.format("parquet").option("path", run.output),
        run.checkpoint,
    )
    return spark.read.schema(results.schema).parquet(run.output)


@contextmanager
def _stream_file_by_file(run: StreamContext) -> Iterator[DataFrame]:
    """Yield a stream of messages with ``line_id`` and ``file_no``, replaying one archived file per micro-batch."""
    with run.replay_folder() as replay_dir:
        replay = Replay.of_rows(run.rows, F.col("file_no"), replay_dir)
        replay.deliver()
        lines = stream_table(
            replay_dir.spark, str(replay.inbox), run.rows.schema, replay.files_per_step
        )
        yield decode_feed(run.feed, lines).select(
            "line_id", "file_no", *MESSAGE_COLUMNS
        )
