"""Tests for table consistency after retries and failed writes, and for scratch files in the shared directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from metric_windows import Encoding, VectorSpec
from metric_windows.columns import (
    AVG,
    AVG_VECTOR,
    COUNT,
    GROUP,
    LAYOUT,
    START,
    SUM_VECTOR,
)
from metric_windows.files.revisions import VersionedTable
from metric_windows.files.scratch import get_scratch_root, temporary_folder
from metric_windows.files.upserts import UpsertTable
from metric_windows.sources.outputs import (
    CellTable,
    PublishedVectors,
    publish_table,
    publish_by_verdict,
)
from tests.builders import (
    IDENTITY_SCALER,
    timestamp_at,
    make_cells,
    messages,
    collect_sorted_rows,
    table,
)

KEY_VALUE_SCHEMA = "key int, value int"
TIMESTAMPED_SCHEMA = f"{START} timestamp, value int"
SECONDS_PER_DAY = 86_400


def create_timestamped_df(spark, values):
    return table(
        spark,
        [(timestamp_at(seconds), value) for seconds, value in values.items()],
        TIMESTAMPED_SCHEMA,
    )


def replace_rows(new, _):
    return new


def test_recommitting_same_version_is_noop(spark, tmp_path):
    VersionedTable(spark, tmp_path, KEY_VALUE_SCHEMA).commit(
        table(spark, [(1, 1)], KEY_VALUE_SCHEMA), 0
    )
    reopened_table = VersionedTable(spark, tmp_path, KEY_VALUE_SCHEMA)
    reopened_table.commit(table(spark, [(2, 2)], KEY_VALUE_SCHEMA), 0)
    assert collect_sorted_rows(reopened_table.appended()) == [(1, 1)]


def test_failed_write_is_not_visible_and_can_be_retried(spark, tmp_path):
    versioned_table = VersionedTable(spark, tmp_path, KEY_VALUE_SCHEMA)
    failing_df = spark.range(4).select(
        F.lit(1).alias("key"), F.assert_true(F.col("id") < 3).cast("int").alias("value")
    )
    with pytest.raises(Exception, match="is not true"):
        versioned_table.commit(failing_df, 0)
    assert (
        collect_sorted_rows(
            VersionedTable(spark, tmp_path, KEY_VALUE_SCHEMA).appended()
        )
        == []
    )
    versioned_table.commit(table(spark, [(1, 1)], KEY_VALUE_SCHEMA), 0)
    assert collect_sorted_rows(
        VersionedTable(spark, tmp_path, KEY_VALUE_SCHEMA).appended()
    ) == [(1, 1)]


def test_upsert_compacts_hourly_partitions_to_stay_within_max_parts(spark, tmp_path):
    upsert_table = UpsertTable(
        spark, tmp_path, TIMESTAMPED_SCHEMA, [START], max_parts=2
    )
    expected = {}
    for version, changes in enumerate(
        [
            {1: 0, 2: 0, SECONDS_PER_DAY: 0},
            {2: 1, 3: 1},
            {3: 2},
            {1: 3},
            {},
            {4: 5, SECONDS_PER_DAY: 5},
        ]
    ):
        upsert_table.upsert(
            create_timestamped_df(spark, changes), version, replace_rows
        )
        expected |= changes
        assert collect_sorted_rows(
            UpsertTable(spark, tmp_path, TIMESTAMPED_SCHEMA, [START]).read()
        ) == sorted(expected.items())
        assert (
            max(
                len(list(hour_dir.glob("part=*")))
                for hour_dir in tmp_path.glob("hour=*")
            )
            <= 2
        )


def test_upsert_reads_and_writes_only_affected_partitions(spark, tmp_path):
    def open_table():
        return UpsertTable(spark, tmp_path, TIMESTAMPED_SCHEMA, [START], max_parts=1)

    open_table().upsert(
        create_timestamped_df(spark, {day * SECONDS_PER_DAY: day for day in range(4)}),
        0,
        replace_rows,
    )
    affected_dir, *unaffected_dirs = sorted(tmp_path.glob("hour=*"))
    original_contents = {
        file: file.read_bytes()
        for hour_dir in unaffected_dirs
        for file in hour_dir.rglob("*.parquet")
    }
    for file in original_contents:
        file.write_bytes(b"spoiled for this test")
    open_table().upsert(create_timestamped_df(spark, {0: 7, 5: 8}), 1, replace_rows)
    assert {
        file for hour_dir in unaffected_dirs for file in hour_dir.rglob("*.parquet")
    } == original_contents.keys()
    for file, content in original_contents.items():
        file.write_bytes(content)
    assert collect_sorted_rows(open_table().read()) == [
        (0, 7),
        (5, 8),
        (SECONDS_PER_DAY, 1),
        (2 * SECONDS_PER_DAY, 2),
        (3 * SECONDS_PER_DAY, 3),
    ]
    # The superseded part is retained because it was written by an earlier run.
    assert len(list(affected_dir.glob("part=*"))) == 2


def test_uncommitted_upsert_is_not_visible_and_can_be_retried(spark, tmp_path):
    UpsertTable(spark, tmp_path, TIMESTAMPED_SCHEMA, [START]).upsert(
        create_timestamped_df(spark, {0: 1, 5: 1}), 0, replace_rows
    )
    (tmp_path / "_committed" / "0").unlink()
    upsert_table = UpsertTable(spark, tmp_path, TIMESTAMPED_SCHEMA, [START])
    assert collect_sorted_rows(upsert_table.read()) == []
    upsert_table.upsert(create_timestamped_df(spark, {0: 2}), 0, replace_rows)
    assert collect_sorted_rows(upsert_table.read()) == [(0, 2)]


def test_repair_is_idempotent(spark, tmp_path):
    CellTable(spark, tmp_path).initialize(
        make_cells(spark, [("g", "m", 0, 1.0), ("g", "m", 5, 2.0)])
    )
    late_df = make_cells(spark, [("g", "m", 6, 4.0), ("g", "m", 10, 8.0)])
    for _ in range(2):
        CellTable(spark, tmp_path).repair(late_df, repair_no=2)
    assert collect_sorted_rows(
        CellTable(spark, tmp_path).read(), START, COUNT, AVG, "n_late", "merge_action"
    ) == [
        (0, 1, 1.0, 0, "unchanged"),
        (5, 2, 3.0, 1, "updated"),
        (10, 1, 8.0, 1, "inserted"),
    ]
    with pytest.raises(ValueError, match="older than the table"):
        CellTable(spark, tmp_path).repair(late_df, repair_no=1)


@pytest.mark.parametrize("encoding", Encoding)
def test_publish_overwrites_previous_vectors(spark, tmp_path, encoding):
    spec = VectorSpec(registry={"g": {"metrics": ["m"]}}, model=IDENTITY_SCALER)
    for seconds in (0, 5):
        PublishedVectors(spark, tmp_path, encoding).publish(
            spec.vectors(messages(spark, [("g", "m", seconds, 2.0)]))
        )
    assert collect_sorted_rows(PublishedVectors(spark, tmp_path, encoding).read()) == [
        ("g", 5, 10, ["m"], [2.0], [2.0])
    ]


def test_spark_reader_sees_only_last_successful_publish(spark, tmp_path):
    spec = VectorSpec(registry={"g": {"metrics": ["m"]}}, model=IDENTITY_SCALER)
    output_path = tmp_path / "out"
    for value in (1.0, 2.0):
        vectors_df = spec.vectors(messages(spark, [("g", "m", 0, value)]))
        PublishedVectors(spark, output_path).publish(vectors_df)
    with pytest.raises(Exception, match="is not true"):
        PublishedVectors(spark, output_path).publish(
            vectors_df.filter(F.assert_true(F.size(LAYOUT) > 1).isNull())
        )
    published_df = spark.read.json(str(output_path))
    assert set(published_df.columns) == {
        GROUP,
        "window",
        LAYOUT,
        SUM_VECTOR,
        AVG_VECTOR,
    }
    assert collect_sorted_rows(published_df, AVG_VECTOR) == [([2.0],)]


def test_publish_rejects_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    with pytest.raises(FileExistsError):
        publish_table(table(spark, [(1, 1)], KEY_VALUE_SCHEMA), tmp_path)
    assert (tmp_path / "notes.txt").read_text() == "mine"


def test_every_input_row_is_either_accepted_or_rejected(spark, tmp_path):
    input_df = table(spark, [(1, 5), (2, None), (3, -5)], KEY_VALUE_SCHEMA)
    for _ in range(2):
        accepted_df, rejected_df = publish_by_verdict(
            input_df, tmp_path / "out", F.col("value") > 0, ["key", "value"], ["key"]
        )
    assert spark.read.parquet(str(tmp_path / "out")).count() == 3
    assert (collect_sorted_rows(accepted_df), collect_sorted_rows(rejected_df)) == (
        [(1, 5)],
        [(2,), (3,)],
    )


def test_temporary_folder_is_created_in_shared_directory_and_cleaned_up(spark):
    shared_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    initial_entries = set(shared_dir.iterdir())
    with temporary_folder(spark, "work") as temp_dir:
        (temp_dir / "note").create("text")
        assert Path(str(temp_dir)).parent == shared_dir
    assert set(shared_dir.iterdir()) == initial_entries


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_scratch_root(cluster_session)
