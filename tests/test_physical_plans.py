"""Tests for the physical plan properties that the jobs need in order to scale."""

import re

import pytest
from pyspark.sql import functions as F

from metric_windows.operators.joins import BROADCAST_LIMIT, SALTS, Lookup, find_hot_keys
from metric_windows.plans import messages, registry, reports, scalers, vectors, windows
from tests.builders import add_rows


@pytest.fixture
def plan_of(spark, odd_archive, capsys):
    def explain(job, session=spark) -> str:
        result_df = job(session, odd_archive)
        capsys.readouterr()
        result_df.explain("formatted")
        return capsys.readouterr().out

    return explain


def extract_operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def extract_shuffle_inputs(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) Exchange\nInput .*", plan, re.MULTILINE)


@pytest.mark.parametrize(
    "job",
    [
        messages.decode_json_records,
        messages.conform_values,
        registry.registered_readings,
    ],
)
def test_row_level_jobs_avoid_shuffles_and_python_udfs(plan_of, job):
    assert not [
        name
        for name in extract_operators(plan_of(job))
        if name == "Exchange" or "Python" in name
    ]


def test_json_is_parsed_once_despite_downstream_filters(plan_of):
    assert plan_of(messages.resent_messages).count("from_json(") == 1


def test_vector_job_shuffles_twice_without_raw_values_or_layouts(plan_of):
    plan = plan_of(vectors.aligned_raw_vectors)
    assert len(extract_shuffle_inputs(plan)) == 2
    assert not re.search(
        r"\bmetric_value|sorted_metric_ids", "".join(extract_shuffle_inputs(plan))
    )
    assert not [name for name in extract_operators(plan) if "Python" in name]


def test_non_broadcast_registry_join_adds_no_cell_shuffle(plan_of, unusual_spark):
    plan = plan_of(vectors.aligned_raw_vectors, unusual_spark)
    assert "BroadcastExchange" not in extract_operators(plan)
    assert (
        sum("window_start" in columns for columns in extract_shuffle_inputs(plan)) == 2
    )


def test_scans_prune_columns_and_push_down_time_filters(plan_of):
    assert not re.search(
        "reading_id|received_at", plan_of(windows.window_metrics_active)
    )
    assert "GreaterThanOrEqual(event_time" in plan_of(scalers.fit_and_apply_vectors)


def test_readings_are_scanned_once(plan_of):
    assert plan_of(reports.metric_coverage).count("metric_readings.parquet") == 1
    # This job already ran its only scan when it checkpointed the cells.
    assert plan_of(vectors.vectors_as_of_registry).count("metric_readings.parquet") == 0


def test_broadcast_decision_uses_uncompressed_size_instead_of_file_size(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set(BROADCAST_LIMIT, 100_000)
    add_rows(
        tmp_path, [(key, "x" * 1_000) for key in range(200)], "key int, text string"
    )
    assert sum(file.stat().st_size for file in tmp_path.iterdir()) < 10_000
    lookup = Lookup.measured(session.read.parquet(str(tmp_path)), "key")
    assert lookup.can_broadcast([]) and not lookup.can_broadcast()


def test_hot_key_is_detected_and_salted_without_aqe(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set(SALTS, 1)
    join_key = F.when(F.col("id") % 3 == 0, 7).otherwise(F.col("id"))
    skewed_df = session.range(60_000, numPartitions=60).select(join_key.alias("id"))
    hot_keys = find_hot_keys(skewed_df, "id")
    joined_df = Lookup(session.range(60_000), "id").spreading(hot_keys).join(skewed_df)
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert hot_keys == [7]
    assert sum(partition_sizes) == 60_000 and max(partition_sizes) < 60_000 / 5
