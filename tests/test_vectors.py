"""Tests for fixed-width vectors: alignment, placeholders, scaling and unpacking."""

import math
import random

import pytest
from pyspark.sql import functions as F

from metric_windows import PLACEHOLDER, Scaler, SumKind, VectorSpec, View
from metric_windows.columns import (
    AVG,
    AVG_VECTOR,
    END,
    GROUP,
    LAYOUT,
    METRIC,
    START,
    SUM,
    SUM_VECTOR,
)
from metric_windows.functions.arrays import align_to_layout
from metric_windows.operators.vectors import (
    build_vectors,
    find_corrections,
    collect_slots,
    build_pending_vectors,
    build_raw_vectors,
    unpack_vectors,
)
from metric_windows.operators.windows import assign_windows
from tests.builders import (
    IDENTITY_SCALER,
    make_cells,
    entries,
    messages,
    registry,
    collect_sorted_rows,
)


def vectors(spark, readings, metrics, **spec_options):
    spec = VectorSpec(
        registry={"g": {"metrics": metrics}},
        **{"model": IDENTITY_SCALER, **spec_options},
    )
    return spec.vectors(messages(spark, readings))


@pytest.mark.parametrize(
    ("sum_kind", "total"), [(SumKind.PER_ENTRY, 16.0), (SumKind.PLAIN, 4.0)]
)
def test_sums_are_multiplied_by_metric_list_length_unless_plain(spark, sum_kind, total):
    result_df = vectors(
        spark,
        [("g", "b", 0, 1.0), ("g", "b", 1, 3.0)],
        ["b", "a", "b", None],
        sum_kind=sum_kind,
    )
    assert collect_sorted_rows(result_df) == [
        ("g", 0, 5, ["a", "b"], [PLACEHOLDER, total], [PLACEHOLDER, 2.0])
    ]


def test_window_without_valid_registered_values_contains_only_placeholders(spark):
    readings = [
        ("g", "unlisted", 0, 1.0),
        ("g", None, 5, 1.0),
        ("g", "m", 10, None),
        ("g", "m", 15, math.nan),
    ]
    result_df = vectors(
        spark, readings, ["m"], placeholder=-9.0, model=Scaler(5.0, 2.0, 5.0, 2.0)
    )
    assert collect_sorted_rows(result_df, START, SUM_VECTOR, AVG_VECTOR) == [
        (start, [-9.0], [-9.0]) for start in (0, 5, 10, 15)
    ]


def test_drops_messages_without_event_time_or_registered_group(spark):
    assert vectors(
        spark, [("g", "m", None, 1.0), (None, "m", 0, 1.0), ("G", "m", 0, 1.0)], ["m"]
    ).isEmpty()


def test_all_null_metric_list_produces_empty_vectors(spark):
    assert collect_sorted_rows(vectors(spark, [("g", None, 0, 1.0)], [None])) == [
        ("g", 0, 5, [], [], [])
    ]


def test_zero_stddev_scales_values_to_zero(spark):
    result_df = vectors(
        spark, [("g", "a", 0, 9.0)], ["a", "b"], model=Scaler(5.0, 0.0, 5.0, 2.0)
    )
    assert collect_sorted_rows(result_df, SUM_VECTOR, AVG_VECTOR) == [
        ([0.0, PLACEHOLDER], [2.0, PLACEHOLDER])
    ]


def test_window_width_is_configurable_per_group(spark):
    group_configs = {
        "fast": {"metrics": ["m"], "agg_interval_ms": 1500},
        "unset": {"metrics": ["m"], "agg_interval_ms": 0},
    }
    messages_df = messages(
        spark,
        [(group, "m", seconds, 1.0) for group in group_configs for seconds in (1, 2)],
    )
    result_df = VectorSpec(
        registry=group_configs, model=IDENTITY_SCALER, width_ms=None
    ).vectors(messages_df)
    assert collect_sorted_rows(result_df, GROUP, START, END) == [
        ("fast", 0, 1.5),
        ("fast", 1.5, 3),
        ("unset", 0, 5),
    ]


def test_reported_view_includes_unregistered_metrics(spark):
    readings = [
        ("g", "z", 0, 3.0),
        ("g", "b", 0, 1.0),
        ("g", "a", 0, None),
        ("g", None, 5, 1.0),
    ]
    assert collect_sorted_rows(
        vectors(
            spark,
            readings,
            ["a", "b"],
            view=View.REPORTED,
            model=Scaler(0.0, 2.0, 1.0, 1.0),
        )
    ) == [
        ("g", 0, 5, ["b", "z"], [2.0, 6.0], [1.0, 3.0], [1.0, 3.0], [0.0, 2.0]),
        ("g", 5, 10, [], [], [], [], []),
    ]


@pytest.mark.parametrize("session", ["spark", "unusual_spark"])
def test_wide_sparse_group_values_align_with_layout(request, session):
    spark = request.getfixturevalue(session)
    channel_ids = random.Random(1).sample(range(400), 250)
    cells_df = make_cells(
        spark,
        [("g", f"ch_{channel_id}", 0, float(channel_id)) for channel_id in channel_ids],
    )
    slots_df = collect_slots(
        cells_df, registry(spark, g=[f"ch_{channel_id}" for channel_id in range(300)])
    )
    [(layout, means)] = collect_sorted_rows(
        build_raw_vectors(slots_df), LAYOUT, "avg_values"
    )
    assert layout == sorted(f"ch_{channel_id}" for channel_id in range(300))
    assert means == [
        int(metric[3:]) if int(metric[3:]) in channel_ids else PLACEHOLDER
        for metric in layout
    ]


def test_metric_removed_from_layout_does_not_shift_positions(spark):
    aligned_col = align_to_layout(
        F.lit(["b", "c", "d"]), F.lit(["d", "a", "b"]), F.lit([4, 1, 2])
    )
    assert spark.range(1).select(aligned_col).first()[0] == [2, None, 4]


def test_counts_distinguish_real_values_from_placeholders(spark):
    slots_df = collect_slots(
        make_cells(spark, [("g", "a", 0, PLACEHOLDER)]), registry(spark, g=["a", "b"])
    )
    assert collect_sorted_rows(
        build_raw_vectors(slots_df), "value_counts", "sum_values"
    ) == [([1, 0], [PLACEHOLDER] * 2)]


def test_unpack_vectors_restores_unscaled_sums_and_means(spark):
    group_registry = registry(spark, g=["a", "b", "a"])
    scaler = Scaler(7.0, 4.0, 1.0, 0.5)
    vectors_df = build_vectors(
        assign_windows(messages(spark, [("g", "b", 0, 1.0), ("g", "b", 1, 4.0)])),
        group_registry,
        scaler,
    )
    assert collect_sorted_rows(
        unpack_vectors(vectors_df, group_registry, scaler),
        METRIC,
        "vector_position",
        "is_placeholder",
        SUM,
        AVG,
    ) == [
        ("a", 0, True, None, None),
        ("b", 1, False, 5.0, 2.5),
    ]


def test_pending_windows_end_after_watermark_of_registered_groups(spark):
    messages_df = messages(
        spark,
        [
            ("g", "m", 4, 1.0),
            ("g", "m", 5, 1.0),
            ("g", None, 35, None),
            ("stranger", "m", 999, 1.0),
        ],
    )
    pending_df = build_pending_vectors(
        messages_df, registry(spark, g=["m"]), IDENTITY_SCALER
    )
    assert collect_sorted_rows(pending_df, START, "watermark") == [(5, 5), (35, 5)]


def test_corrections_ignore_floating_point_error(spark):
    published_df = vectors(
        spark, [("g", "m", 0, 0.1 + 0.2), ("g", "m", 5, None)], ["m"]
    )
    recomputed_df = vectors(
        spark, [("g", "m", 0, 0.3), ("g", "m", 5, 1.0), ("g", "m", 10, 2.0)], ["m"]
    )
    assert collect_sorted_rows(
        find_corrections(published_df, recomputed_df), START, SUM_VECTOR, "correction"
    ) == [
        (5, [1.0], "revised"),
        (10, [2.0], "missing"),
    ]


def test_rejects_duplicate_group_in_registry(spark):
    entries_df = entries(spark, {"g": ["m"]})
    with pytest.raises(ValueError, match="'g' is configured 2 times"):
        VectorSpec(
            registry=entries_df.union(entries_df), model=IDENTITY_SCALER
        ).vectors(messages(spark, []))
