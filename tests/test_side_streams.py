"""Tests for the vector job's auxiliary streams, covering multiple micro-batches and crash recovery."""

import statistics

import pytest
from pyspark.sql import functions as F
from pytest import approx

from metric_windows import PLACEHOLDER, FolderFeed, JsonMessages, StreamSettings
from metric_windows.columns import AVG_VECTOR, COUNT, EVENT_TIME, GROUP, LAYOUT, START
from metric_windows.files.paths import SharedPath
from metric_windows.files.revisions import VersionedTable
from metric_windows.operators.history import compute_trailing_scores
from metric_windows.operators.metric_scalers import compute_value_moments
from metric_windows.operators.windows import (
    aggregate_cells,
    assign_windows,
    drop_resent,
    with_watermark,
)
from metric_windows.sources.feeds import stream_table
from metric_windows.streaming.late import capture_late_messages
from metric_windows.streaming.replay import Replay
from metric_windows.streaming.runner import create_idempotent_writer
from metric_windows.streaming.silence import detect_inactivity
from metric_windows.streaming.trailing import ScoreTable
from metric_windows.streaming.upsert import VectorTable
from tests.builders import (
    EPOCH_OFFSET_SECONDS,
    MESSAGE_SCHEMA,
    IDENTITY_SCALER,
    add_rows,
    timestamp_at,
    simulate_crash_before_commit,
    make_cells,
    registry,
    collect_sorted_rows,
)

SETTINGS = StreamSettings(state_partitions=2)


class StreamHarness:
    """A fixed-schema file stream that tests feed one micro-batch at a time."""

    _SCHEMA = f"{MESSAGE_SCHEMA}, file_no int"

    def __init__(self, spark, folder):
        self._spark = spark
        self._folder = folder
        self._count = 0
        (folder / "in").mkdir()
        self.checkpoint = str(folder / "checkpoint")
        self.messages = stream_table(
            spark, str(folder / "in"), self._SCHEMA, files_per_step=1
        )

    def add(self, *readings):
        self._count += 1
        add_rows(
            self._folder / "in",
            [(g, m, timestamp_at(t), v, self._count) for g, m, t, v in readings],
            self._SCHEMA,
        )

    def run(self, writer):
        return SETTINGS.run(self._spark, writer, self.checkpoint)

    def drain(self, stream_df, output_mode="append"):
        output_table = VersionedTable(
            self._spark, self._folder / "out", stream_df.schema
        )
        self.run(
            create_idempotent_writer(
                stream_df, output_table, output_table.commit, self.checkpoint
            ).outputMode(output_mode)
        )
        return output_table.appended()


@pytest.fixture
def steps(spark, tmp_path):
    return StreamHarness(spark, tmp_path)


def test_deduplication_state_is_evicted_when_window_closes(steps):
    steps.add(*[("g", "m", second, 1.0) for second in range(5)])
    steps.add(("g", "m", 0, 1.0), ("g", "m", 35, 1.0))
    cells_df = aggregate_cells(
        drop_resent(with_watermark(assign_windows(steps.messages)))
    )
    steps.run(cells_df.writeStream.format("memory").queryName("counted"))
    assert collect_sorted_rows(
        cells_df.sparkSession.table("counted"), START, COUNT
    ) == [(0, 5)]
    state_reader = cells_df.sparkSession.read.format("statestore")
    assert (
        sum(
            state_reader.load(steps.checkpoint, operatorId=operator_id).count()
            for operator_id in (0, 1)
        )
        == 1
    )


def test_alert_fires_once_after_more_than_one_minute_of_inactivity(steps):
    steps.add(("g", None, 0, None), ("h", None, 0, None))
    steps.add(("g", None, 60, None), ("h", None, 60.001, None))
    steps.add(("g", None, 150, None))
    expected = [("g", 0, 60, 120, 2), ("h", 0, 0, 60, 1)]
    assert (
        collect_sorted_rows(steps.drain(detect_inactivity(steps.messages))) == expected
    )
    steps.add(("g", None, 151, None))
    assert collect_sorted_rows(steps.drain(detect_inactivity(steps.messages))) == [
        *expected,
        ("h", 60.001, 60.001, 120.001, 1),
    ]


@pytest.mark.parametrize("origin", [0, EPOCH_OFFSET_SECONDS + 100])
def test_inactivity_timeout_has_microsecond_precision(steps, origin):
    steps.add(("g", None, origin + 0.0005, None), ("h", None, origin + 0.000502, None))
    steps.add(("g", None, origin + 90.0005, None))
    assert collect_sorted_rows(
        steps.drain(detect_inactivity(steps.messages)), GROUP
    ) == [("g",)]


def test_running_moments_count_retried_batch_once(steps):
    steps.add(("g", "m", 0, 1.0), ("g", "n", 0, 5.0))
    steps.add(("h", "m", 0, 3.0))
    steps.drain(compute_value_moments(steps.messages), "update")
    simulate_crash_before_commit(steps.checkpoint)
    steps.add(("g", "m", 0, 8.0))
    assert collect_sorted_rows(
        steps.drain(compute_value_moments(steps.messages), "update")
    ) == [
        ("m", 1, 1.0, 0.0),
        ("m", 2, 2.0, approx(statistics.stdev([1, 3]))),
        ("m", 3, 4.0, approx(statistics.stdev([1, 3, 8]))),
        ("n", 1, 5.0, 0.0),
    ]


def test_new_checkpoint_with_existing_output_raises_instead_of_skipping_batches(steps):
    steps.add(("g", "m", 0, 1.0))
    steps.drain(steps.messages)
    steps.checkpoint += "-new"
    with pytest.raises(ValueError, match="belongs to another checkpoint"):
        steps.drain(steps.messages)


def test_streaming_scores_match_batch_scores(spark, steps, tmp_path):
    readings = [
        ("g", "m", second, float(second % 17)) for second in range(-400, 400, 10)
    ]
    closed_cells_df = aggregate_cells(with_watermark(assign_windows(steps.messages)))
    for offset in (0, 20, 40):
        steps.add(*readings[offset : offset + 20])
    steps.run(
        ScoreTable(spark, tmp_path / "scores").writer(closed_cells_df, steps.checkpoint)
    )
    simulate_crash_before_commit(steps.checkpoint)
    steps.add(*readings[60:], ("g", "m", 999, 0.0))
    steps.run(
        ScoreTable(spark, tmp_path / "scores").writer(closed_cells_df, steps.checkpoint)
    )
    expected = [
        approx(row)
        for row in collect_sorted_rows(
            compute_trailing_scores(make_cells(spark, readings))
        )
    ]
    assert (
        collect_sorted_rows(ScoreTable(spark, tmp_path / "scores").read()) == expected
    )


def test_upserts_update_old_windows_idempotently_and_apply_layout_changes(
    spark, steps, tmp_path
):
    def run_upsert(metrics):
        vector_table = VectorTable(spark, tmp_path / "table")
        steps.run(
            vector_table.writer(
                assign_windows(steps.messages),
                registry(spark, g=metrics),
                IDENTITY_SCALER,
                steps.checkpoint,
            )
        )
        return collect_sorted_rows(
            vector_table.read(),
            START,
            LAYOUT,
            AVG_VECTOR,
            "n_revisions",
            "last_file_no",
        )

    steps.add(("g", "m", 0, 1.0), ("g", "z", 0, 7.0), ("g", "m", 9000, 5.0))
    steps.add(("g", "m", 1, 3.0))
    unchanged_row = (9000, ["m", "z"], [5.0, PLACEHOLDER], 1, 1)
    assert run_upsert(["m", "z"]) == [(0, ["m", "z"], [2.0, 7.0], 2, 2), unchanged_row]
    simulate_crash_before_commit(steps.checkpoint)
    steps.add(("g", "a", 2, 4.0), ("g", "m", 2, 8.0))
    assert run_upsert(["a", "m"]) == [(0, ["a", "m"], [4.0, 4.0], 3, 3), unchanged_row]


def test_late_output_contains_exactly_the_messages_dropped_by_aggregation(
    spark, steps, tmp_path
):
    windowed_df = assign_windows(steps.messages)

    def run_queries():
        late_df = capture_late_messages(
            windowed_df,
            tmp_path / "late",
            tmp_path / "late-checkpoint",
            settings=SETTINGS,
        )
        cells_df = steps.drain(aggregate_cells(with_watermark(windowed_df)))
        return collect_sorted_rows(
            late_df, EVENT_TIME, "watermark"
        ), collect_sorted_rows(cells_df, START, COUNT)

    steps.add(("g", "m", 0, 1.0), ("g", "m", 37, 1.0))
    steps.add(("g", "m", 1, 1.0))
    steps.add(
        ("g", "m", 2, 1.0), ("g", "m", 2, 1.0), ("g", "m", 6, 1.0), ("g", "m", 40, 1.0)
    )
    assert run_queries() == ([(2, 7), (2, 7)], [(0, 2), (5, 1)])
    steps.add(("g", "m", 7, 1.0))
    assert run_queries() == ([(2, 7), (2, 7), (7, 10)], [(0, 2), (5, 1)])


def test_replay_emits_one_delivery_per_micro_batch_regardless_of_file_count(
    spark, tmp_path
):
    delivery_id = (
        F.when(F.col("id") < 2, 10).when(F.col("id") % 2 == 0, 2).otherwise(-1)
    )
    input_df = spark.range(40, numPartitions=4).select("id", delivery_id.alias(GROUP))
    replay = Replay.of_rows(
        input_df, F.col(GROUP), SharedPath(spark, tmp_path / "replay")
    )
    replay.deliver()
    batch_counts = []
    stream_df = stream_table(
        spark, str(replay.inbox), input_df.schema, replay.files_per_step
    )
    writer = stream_df.writeStream.foreachBatch(
        lambda batch_df, _: batch_counts.append(
            collect_sorted_rows(batch_df.groupBy(GROUP).count())
        )
    )
    SETTINGS.run(spark, writer, tmp_path / "checkpoint")
    assert batch_counts == [[(-1, 19)], [(2, 19)], [(10, 2)]]


def test_large_single_partition_delivery_is_read_as_multiple_partitions(
    spark, tmp_path
):
    session, partition_counts = spark.newSession(), []
    session.conf.set("spark.sql.files.maxPartitionBytes", "100k")
    lines_df = session.range(40_000, numPartitions=1).select(
        F.lit(0).alias("file_no"), F.lit("a line").alias("line")
    )
    replay = Replay.of_text(lines_df, SharedPath(session, tmp_path))
    replay.deliver()
    stream_df = FolderFeed(str(replay.inbox), replay.files_per_step).stream(
        session, JsonMessages(), ""
    )
    writer = stream_df.writeStream.foreachBatch(
        lambda batch_df, _: partition_counts.append(batch_df.rdd.getNumPartitions())
    )
    SETTINGS.run(session, writer, tmp_path / "checkpoint")
    assert partition_counts == [3]
