"""Capture the late messages that the vector job drops, so that they can be replayed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metric_windows.columns import END, EVENT_TIME
from metric_windows.files.paths import SharedPath
from metric_windows.files.revisions import VersionedTable
from metric_windows.files.scratch import cached
from metric_windows.operators.windows import DEFAULT_DELAY_MS
from metric_windows.streaming.runner import StreamSettings, create_idempotent_writer


def capture_late_messages(
    windowed: DataFrame,
    output: SharedPath | str,
    checkpoint: SharedPath | str,
    delay_ms: int = DEFAULT_DELAY_MS,
    settings: StreamSettings = StreamSettings(),
) -> DataFrame:
    """Consume a stream of registered, windowed messages, append the late ones to ``output`` and return that table.

    Spark counts the rows that it drops but doesn't expose them. This runs alongside the vector job, over the same
    micro-batches, and applies the same rule: a message is late if its window had closed two micro-batches earlier,
    or in a previous run. Each row gets the ``watermark`` it missed. The only state is one timestamp per micro-batch.
    """
    spark = windowed.sparkSession
    side_output = VersionedTable(
        spark,
        output,
        windowed.withColumn("watermark", F.lit(None).cast("timestamp")).schema,
    )
    run_end_markers = SharedPath(spark, checkpoint) / "run_ends"

    def get_max_event_time_ms(batch_id: int) -> int | None:
        return side_output.notes(batch_id).get("newest_ms")

    def append_late_messages(batch_df: DataFrame, batch_id: int) -> None:
        watermark_batch_id = (
            batch_id - 1
            if (run_end_markers / str(batch_id - 1)).exists()
            else batch_id - 2
        )
        watermark = F.timestamp_millis(
            F.lit(get_max_event_time_ms(watermark_batch_id)).cast("long") - delay_ms
        )
        with cached(batch_df):
            max_event_time_ms = F.greatest(
                F.unix_millis(F.max(EVENT_TIME)),
                F.lit(get_max_event_time_ms(batch_id - 1)),
            )
            metadata = {"newest_ms": batch_df.agg(max_event_time_ms).collect()[0][0]}
            late_df = batch_df.filter(F.col(END) <= watermark).withColumn(
                "watermark", watermark
            )
            side_output.commit(late_df, batch_id, notes=metadata)

    settings.run(
        spark,
        create_idempotent_writer(
            windowed, side_output, append_late_messages, checkpoint
        ),
        checkpoint,
    )
    if (
        side_output.numbers
        and not (marker := run_end_markers / str(side_output.numbers[-1])).exists()
    ):
        marker.create()
    return side_output.appended()
