"""Tests for window assignment, cell aggregation and upstream range validation rules."""

import math

import pytest
from pyspark.sql import functions as F

from metric_windows.columns import AVG, COUNT, END, METRIC, START, SUM, VALUE
from metric_windows.operators.conform import (
    RULES_SCHEMA,
    enforce_bounds,
    normalize_by_range,
)
from metric_windows.operators.windows import (
    aggregate_cells,
    assign_windows,
    drop_resent,
    roll_up,
    aggregate_sliding_windows,
)
from tests.builders import (
    EPOCH_OFFSET_SECONDS,
    make_cells,
    messages,
    collect_sorted_rows,
    table,
)

RULES = [
    ("clamp", 0.0, 10.0, "clamp"),
    ("blank", None, 10.0, "blank"),
    ("drop", 0.0, None, "drop"),
    ("warn", 5.0, 5.0, "warn"),
    ("void", 10.0, 0.0, "drop"),
]


def test_windows_are_epoch_aligned_and_end_exclusive(unusual_spark):
    messages_df = messages(
        unusual_spark,
        [
            ("g", "m", seconds, 1.0)
            for seconds in (EPOCH_OFFSET_SECONDS - 0.001, 0, 4.999999, 5, None)
        ],
    )
    assert collect_sorted_rows(assign_windows(messages_df), START, END) == [
        (EPOCH_OFFSET_SECONDS - 5, EPOCH_OFFSET_SECONDS),
        (0, 5),
        (0, 5),
        (5, 10),
    ]


def test_window_width_must_be_positive_but_need_not_divide_a_minute(spark):
    messages_df = messages(spark, [("g", "m", EPOCH_OFFSET_SECONDS + 15, 1.0)])
    assert collect_sorted_rows(assign_windows(messages_df, 7_250), START, END) == [
        (EPOCH_OFFSET_SECONDS + 14.5, EPOCH_OFFSET_SECONDS + 21.75)
    ]
    with pytest.raises(ValueError, match="positive"):
        assign_windows(messages_df, 0)


@pytest.mark.parametrize("width_ms", [15_000, 7_500, 5_000])
def test_sliding_windows_match_spark_window_function(spark, width_ms):
    messages_df = messages(
        spark,
        [
            ("g", "m", seconds, 1.0)
            for seconds in (EPOCH_OFFSET_SECONDS - 1, 0, 2.499999, 2.5, 4.999999)
        ],
    )
    window = F.window("event_time", f"{width_ms} milliseconds", "5 seconds")
    expected = collect_sorted_rows(
        messages_df.select("event_time", window),
        "event_time",
        "window.start",
        "window.end",
    )
    assert (
        collect_sorted_rows(
            assign_windows(messages_df, F.lit(width_ms), slide_ms=5_000),
            "event_time",
            START,
            END,
        )
        == expected
    )


def test_cells_include_duplicates_and_ignore_non_finite_values(spark):
    values_by_metric = {
        "mixed": [2.0, 2.0, 5.0, None, math.nan, math.inf],
        "void": [None, -math.inf],
        "fault": [-999999.0],
    }
    result_df = make_cells(
        spark,
        [
            ("g", metric, 1, value)
            for metric, values in values_by_metric.items()
            for value in values
        ],
    )
    assert collect_sorted_rows(result_df, METRIC, COUNT, SUM, AVG) == [
        ("fault", 1, -999999.0, -999999.0),
        ("mixed", 3, 9.0, 3.0),
        ("void", 0, None, None),
    ]


def test_deduplicates_messages_with_same_event_time_and_value(spark):
    messages_df = messages(
        spark,
        [
            ("g", "m", t, v)
            for t, v in [(1, 2.0), (1, 2.0), (2, 2.0), (1, 0.0), (1, -0.0)]
        ],
    )
    assert collect_sorted_rows(
        aggregate_cells(drop_resent(assign_windows(messages_df))), COUNT, SUM
    ) == [(3, 4.0)]


def test_sliding_windows_span_hour_boundary(spark):
    result_df = aggregate_sliding_windows(
        make_cells(
            spark, [("g", "m", -1, 1.0), ("g", "m", 0, 2.0), ("g", "m", 1, 6.0)]
        ),
        width_ms=15_000,
    )
    expected = [(-15, 0, 1, 1.0), (-10, 5, 3, 3.0), (-5, 10, 3, 3.0), (0, 15, 2, 4.0)]
    assert collect_sorted_rows(result_df, START, END, COUNT, AVG) == expected


def test_roll_up_weights_means_by_value_count(spark):
    result_df = roll_up(
        make_cells(
            spark,
            [("g", "m", t, v) for t, v in [(0, 1.0), (1, 1.0), (5, 7.0), (60, 3.0)]],
        ),
        [60, 900],
    )
    assert collect_sorted_rows(
        result_df, "width_seconds", START, COUNT, AVG, "n_base_windows", "peak_avg"
    ) == [
        (60, 0, 3, 3.0, 2, 7.0),
        (60, 60, 1, 3.0, 1, 3.0),
        (900, 0, 4, 3.0, 3, 7.0),
    ]


def test_enforce_bounds_applies_rule_actions_and_is_idempotent(spark):
    cases = [
        ("clamp", -1.0, (0.0, "clamped")),
        ("clamp", 11.0, (10.0, "clamped")),
        ("clamp", 10.0, (10.0, "in_range")),
        ("clamp", math.inf, (None, "missing")),
        ("blank", 11.0, (None, "blanked")),
        ("blank", -1e300, (-1e300, "in_range")),
        ("drop", -1.0, None),
        ("drop", math.nan, (None, "missing")),
        ("warn", 6.0, (6.0, "tolerated")),
        ("void", 20.0, (20.0, "no_rule")),
        (None, 20.0, (20.0, "no_rule")),
    ]
    rules_df = table(spark, RULES, RULES_SCHEMA)
    result_df = enforce_bounds(
        messages(
            spark,
            [("g", metric, i, value) for i, (metric, value, _) in enumerate(cases)],
        ),
        rules_df,
    )
    assert collect_sorted_rows(result_df, "event_time", VALUE, "outcome") == [
        (i, *case[2]) for i, case in enumerate(cases) if case[2]
    ]
    assert collect_sorted_rows(
        enforce_bounds(result_df.drop("outcome"), rules_df).drop("outcome")
    ) == collect_sorted_rows(result_df.drop("outcome"))


def test_normalization_requires_bounded_range_with_positive_width(spark):
    readings = [
        ("clamp", -5.0),
        ("clamp", 2.5),
        ("clamp", 99.0),
        ("blank", 1.0),
        ("warn", 5.0),
        ("void", 5.0),
    ]
    cells_df = make_cells(
        spark,
        [("g", metric, 5 * i, value) for i, (metric, value) in enumerate(readings)],
    )
    normalized_rows = collect_sorted_rows(
        normalize_by_range(cells_df, table(spark, RULES, RULES_SCHEMA)),
        START,
        "avg_normalized",
    )
    assert [avg_normalized for _, avg_normalized in normalized_rows] == [
        0.0,
        0.25,
        1.0,
        None,
        None,
        None,
    ]
