"""Tests that every job with an exact expected result matches its reference SQL query."""

import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from metric_windows.plans import (
    messages,
    registry,
    reports,
    scalers,
    side_streams,
    vector_streams,
    vectors,
)
from tests.builders import make_non_default_session
from tests.comparison import assert_matches_sql
from tests.exact_jobs import EXPECTED_SQL

# Jobs that read back their own output or return rows even for empty input.
EMPTY_INPUT_JOBS = [
    vector_streams.folder_restart_resume,
    vector_streams.topic_to_memory_vectors,
    side_streams.stream_update_upsert,
    messages.quarantine_bad_lines,
    scalers.fit_global_scaler,
    scalers.ml_scaled_window_metrics,
    scalers.model_drift_report,
    registry.registry_from_traffic,
    vectors.migrate_stored_vectors,
    reports.anomaly_episode_backtest,
    vectors.unemitted_tail_vectors,
    reports.watermark_delay_loss,
]
CASES = [(archive, job) for archive in ("sample", "odd") for job in EXPECTED_SQL]
CASES += [("empty", job) for job in EMPTY_INPUT_JOBS]


@pytest.fixture(scope="module")
def comparisons(request, spark, odd_archive, empty_archive):
    """Yield a future per selected case. Cases run concurrently because query planning dominates small jobs."""
    samples_dir = os.environ.get("TEST_DATA_DIR")
    archive_dirs = {
        "sample": samples_dir and f"{samples_dir}/sf0.001",
        "odd": odd_archive,
        "empty": empty_archive,
    }

    def compare_with_sql(archive, job) -> int:
        if not archive_dirs[archive]:
            pytest.skip("TEST_DATA_DIR doesn't name the sample archives")
        session = (
            make_non_default_session(spark) if archive == "odd" else spark.newSession()
        )
        return assert_matches_sql(
            job(session, archive_dirs[archive]),
            archive_dirs[archive],
            EXPECTED_SQL[job],
        )

    selected_cases = (
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    )
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        (case["archive"], case["job"]): pool.submit(compare_with_sql, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("archive", "job"), CASES)
def test_job_matches_reference_sql(comparisons, archive, job):
    n_rows = comparisons[archive, job].result()
    assert n_rows > 0 or archive == "empty"
