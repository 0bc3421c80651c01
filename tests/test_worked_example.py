"""End-to-end tests that check nine messages from three groups against the known vectors consumers receive."""

import json

import pytest
from pyspark.sql import functions as F
from pytest import approx

from metric_windows import FolderFeed, FolderSink, JsonMessages, VectorJob
from metric_windows.columns import AVG_VECTOR, GROUP, MESSAGE_COLUMNS, START, SUM_VECTOR
from metric_windows.operators.scaling import fit_ml_scaler, scale_cells
from metric_windows.sources.scalers import load_scaler
from tests.builders import make_cells, collect_sorted_rows

REGISTRY = {
    "group_1": {"metrics": ["metric_101", "metric_102", "metric_103"]},
    "group_2": {"metrics": ["metric_201", "metric_202"]},
    "group_3": {"metrics": ["metric_301", "metric_302"]},
}
# Training data for the scaler, one value per window.
TRAINING_VALUES = [45.7, 98.3, 50.1, 105.6, 65.2]
# Input rows: (group, metric, event time, value).
MESSAGES = [
    ("group_1", "metric_101", "2024-12-24T06:15:30Z", 45.7),
    ("group_1", "metric_101", "2024-12-24T06:15:31Z", 5.1),
    ("group_1", "metric_102", "2024-12-24T06:15:31Z", 12.33),
    ("group_1", "metric_102", "2024-12-24T06:15:32Z", 44.55),
    ("group_1", "metric_103", "2024-12-24T06:15:31Z", 50.1),
    ("group_2", "metric_201", "2024-12-24T07:00:00Z", 98.3),
    ("group_2", "metric_202", "2024-12-24T07:05:00Z", 105.6),
    ("group_3", "metric_301", "2024-12-24T07:30:15Z", 65.2),
    ("group_3", "metric_301", "2024-12-24T06:12:44Z", 65.2),
]
# Expected rows: (group, UTC window start, scaled sums, scaled means). The watermark never closes the last window.
VECTORS = [
    (
        "group_1",
        "06:15:30",
        [2.8840042510598503, 3.546359294365461, 2.807746269100323],
        [-1.7277879912544407, -1.617395484036839, -0.8308488701114251],
    ),
    (
        "group_2",
        "07:00:00",
        [4.489053204684194, -999999.0],
        [0.9194533824834474, -999999.0],
    ),
    (
        "group_2",
        "07:05:00",
        [-999999.0, 5.0192277459266235],
        [-999999.0, 1.1845406531046625],
    ),
    (
        "group_3",
        "06:12:40",
        [2.085111106721942, -999999.0],
        [-0.2825176664976787, -999999.0],
    ),
    (
        "group_3",
        "07:30:15",
        [2.085111106721942, -999999.0],
        [-0.2825176664976787, -999999.0],
    ),
]


@pytest.fixture(scope="module")
def job(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("example")
    (base_dir / "in").mkdir()
    (base_dir / "in" / "messages.json").write_text(
        "\n".join(json.dumps(dict(zip(MESSAGE_COLUMNS, row))) for row in MESSAGES)
    )
    training_df = make_cells(
        spark, [("g", "m", 5 * i, value) for i, value in enumerate(TRAINING_VALUES)]
    )
    fit_ml_scaler(training_df).save(str(base_dir / "model"))
    job = VectorJob(
        source=FolderFeed(str(base_dir / "in")),
        destination=FolderSink(str(base_dir / "out")),
        checkpoint=str(base_dir / "checkpoint"),
        registry=REGISTRY,
        model=str(base_dir / "model"),
    )
    job.run(spark)
    return job


def assert_vectors(actual_df, expected):
    expected_approx = [
        (group, start, *(approx(array, abs=1e-11) for array in arrays))
        for group, start, *arrays in expected
    ]
    assert (
        collect_sorted_rows(
            actual_df, GROUP, F.date_format(START, "HH:mm:ss"), SUM_VECTOR, AVG_VECTOR
        )
        == expected_approx
    )


def test_stream_writes_closed_windows(spark, job):
    assert_vectors(job.destination.read(spark), VECTORS[:-1])


def test_checkpoint_contains_open_window(spark, job):
    assert_vectors(job.open_windows(spark, job.checkpoint), VECTORS[-1:])


def test_batch_mode_returns_all_windows(spark, job):
    assert_vectors(job.vectors(job.source.read(spark, JsonMessages())), VECTORS)


def test_single_value_cell_has_equal_scaled_sum_and_mean(spark, job):
    expected_by_value = {
        45.7: -0.9906274989790068,
        50.1: -0.8308488701114252,
        98.3: 0.9194533824834474,
        105.6: 1.1845406531046625,
    }
    cells_df = make_cells(
        spark, [("g", "m", 5 * i, value) for i, value in enumerate(expected_by_value)]
    )
    actual = collect_sorted_rows(
        scale_cells(cells_df, load_scaler(spark, job.model)), "sum_scaled", "avg_scaled"
    )
    assert actual == [
        approx((scaled_value, scaled_value), abs=1e-11)
        for scaled_value in expected_by_value.values()
    ]


def test_output_json_has_five_fields_with_nested_window(spark, job):
    record = json.loads(
        min(row.value for row in spark.read.text(job.destination.path).collect())
    )
    assert (
        list(record)
        == "metric_group_uid window sorted_metric_ids sum_scaled_prepared avg_scaled_prepared".split()
    )
    assert record["window"] == {
        "start": "2024-12-24T06:15:30.000Z",
        "end": "2024-12-24T06:15:35.000Z",
    }
    assert record["sorted_metric_ids"] == REGISTRY["group_1"]["metrics"]
