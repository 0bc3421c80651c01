"""Tests for rerunning archive jobs in the same working directory."""

import shutil
from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from metric_windows.plans import (
    messages,
    registry,
    scalers,
    side_streams,
    vector_streams,
    vectors,
    windows,
)
from metric_windows.plans.vector_streams_sql import FOLDER_VECTORS_OF_TWO_RUNS
from tests.comparison import assert_matches_sql
from tests.exact_jobs import EXPECTED_SQL


@pytest.mark.parametrize(
    "job",
    [
        vector_streams.folder_to_json_vectors,
        vector_streams.topic_to_memory_vectors,
        side_streams.stream_running_scaler,
        messages.quarantine_bad_lines,
        registry.registry_merge_updates,
        windows.late_repair_upsert,
        scalers.ml_scaled_window_metrics,
        vectors.folder_backfill_vectors,
    ],
)
def test_rerun_on_same_archive_is_idempotent(spark, odd_archive, tmp_path, job):
    job(spark, odd_archive, work_dir=str(tmp_path))
    assert_matches_sql(
        job(spark, odd_archive, work_dir=str(tmp_path)), odd_archive, EXPECTED_SQL[job]
    )


def test_side_stream_rejects_output_from_another_checkpoint(
    spark, odd_archive, tmp_path
):
    side_streams.stream_window_metrics(
        spark, odd_archive, work_dir=str(tmp_path / "first")
    )
    shutil.copytree(tmp_path / "first" / "output", tmp_path / "second" / "output")
    with pytest.raises(ValueError, match="belongs to another checkpoint"):
        side_streams.stream_window_metrics(
            spark, odd_archive, work_dir=str(tmp_path / "second")
        )


def test_folder_job_processes_newly_archived_files_on_rerun(
    spark, odd_archive, tmp_path
):
    partial_archive = shutil.copytree(odd_archive, tmp_path / "earlier")
    lines = pq.read_table(Path(odd_archive, "file_lines.parquet"))
    pq.write_table(
        lines.filter(pc.field("file_no") <= 5), partial_archive / "file_lines.parquet"
    )
    for data_dir in (str(partial_archive), odd_archive):
        output_df = vector_streams.folder_to_json_vectors(
            spark, data_dir, work_dir=str(tmp_path / "work")
        )
    assert_matches_sql(
        output_df,
        odd_archive,
        f"SELECT * EXCLUDE (run_no) FROM ({FOLDER_VECTORS_OF_TWO_RUNS})",
    )


def test_fitted_scaler_is_loaded_from_saved_path_and_applied(
    spark, odd_archive, tmp_path
):
    scalers.fit_global_scaler(spark, odd_archive, work_dir=str(tmp_path))
    scaled_df = scalers.scaled_window_metrics(spark, odd_archive, model=str(tmp_path))
    assert_matches_sql(
        scaled_df, odd_archive, EXPECTED_SQL[scalers.ml_scaled_window_metrics]
    )
