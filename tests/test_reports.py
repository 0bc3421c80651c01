"""Tests for reports and conversions, using small inputs and hand-computed expected results."""

from pytest import approx

from metric_windows import PLACEHOLDER, Scaler, VectorSpec, View
from metric_windows.columns import AVG_VECTOR, GROUP, LAYOUT, SUM_VECTOR
from metric_windows.operators.conform import RULES_SCHEMA, count_rule_violations
from metric_windows.operators.episodes import (
    find_episodes,
    find_unmatched_tickets,
    with_incident_ids,
)
from metric_windows.operators.quality import (
    compute_coverage,
    find_duplicate_messages,
    find_unlisted_series,
)
from metric_windows.operators.registry import compare_draft
from metric_windows.operators.traffic import (
    draft_entries,
    detect_clock_skew,
    summarize_partition_health,
)
from metric_windows.operators.vectors import build_vectors, migrate_vectors
from metric_windows.operators.windows import assign_windows
from metric_windows.plans.registry import registry_from_traffic
from metric_windows.sources.archive import SCHEMAS
from metric_windows.sources.registry import load_registry
from tests.builders import (
    MESSAGE_SCHEMA,
    timestamp_at,
    make_cells,
    entries,
    messages,
    registry,
    collect_sorted_rows,
    table,
)


def readings(spark, rows):
    """Build a readings DataFrame from (group, metric, event seconds, value, arrival seconds) tuples."""
    timestamped_rows = [
        (group, metric, timestamp_at(event_time), value, timestamp_at(received_at))
        for group, metric, event_time, value, received_at in rows
    ]
    return table(spark, timestamped_rows, f"{MESSAGE_SCHEMA}, received_at timestamp")


def test_coverage_counts_all_windows_with_group_activity(spark):
    rows = [
        ("g", "a", 0, 1.0),
        ("g", "a", 1, 1.0),
        ("g", "a", 7, 1.0),
        ("g", "a", 9, None),
        ("g", "b", 12, None),
    ]
    rows += [("g", "unlisted", 15, 1.0), ("stranger", "a", 0, 1.0)]
    assert collect_sorted_rows(
        compute_coverage(
            assign_windows(messages(spark, rows)),
            registry(spark, g=["b", "a"], silent=["a"]),
        )
    ) == [
        ("g", "a", 4, 2, 0.5, 7),
        ("g", "b", 4, 0, 1.0, None),
        ("silent", "a", 0, 0, None, None),
    ]


def test_unlisted_series_report_distinguishes_missing_group_from_missing_metric(spark):
    rows = [
        ("g", "m", 0, 1.0, 1),
        ("g", "M", 0, None, 5),
        ("g", "M", None, 1.0, 2),
        ("g", None, 0, 1.0, 3),
    ]
    rows += [("empty", "m", 0, 1.0, 4), (None, "m", 0, 1.0, 6)]
    assert collect_sorted_rows(
        find_unlisted_series(readings(spark, rows), registry(spark, g=["m"], empty=[]))
    ) == [
        ("empty", "m", "unregistered_group", 1, 4, 4),
        ("g", "M", "unlisted_metric", 2, 2, 5),
    ]


def test_only_complete_identical_messages_count_as_duplicates(spark):
    rows = [("g", "m", 0, 1.0, received_at) for received_at in (9, 1, 4)] + [
        ("g", "m", 0, 2.0, 2),
        ("g", "m", 1, 1.0, 3),
    ]
    rows += [
        ("g", "m", 0, None, 5),
        ("g", "m", None, 1.0, 5),
        (None, "m", 0, 1.0, 5),
    ] * 2
    assert collect_sorted_rows(find_duplicate_messages(readings(spark, rows))) == [
        ("g", "m", 0, 1.0, 3, 1, 9)
    ]


def test_detects_clock_skew_of_at_least_one_second_ahead(spark):
    rows = [
        ("g", "m", 11, 1.0, 10),
        ("g", "m", 27.5, 1.0, 20),
        ("g", "m", 0, 1.0, 5),
        ("g", "m", None, 1.0, 0),
    ]
    rows += [("near", "m", 10.999, 1.0, 10), ("stranger", "m", 99, 1.0, 0)]
    assert collect_sorted_rows(
        detect_clock_skew(readings(spark, rows), registry(spark, g=["m"], near=["m"]))
    ) == [("g", 3, 2, 7.5, 10)]


def test_partition_health_distinguishes_invalid_records_from_key_mismatches(spark):
    records = [
        (0, "g", "g", timestamp_at(1)),
        (0, "other", "g", timestamp_at(2)),
        (0, None, "g", None),
        (0, "x", "x", timestamp_at(50)),
    ]
    records += [(0, "g", None, None), (1, None, None, None)]
    records = table(
        spark,
        records,
        f"partition_no bigint, record_key string, {GROUP} string, event_time timestamp",
    )
    assert collect_sorted_rows(
        summarize_partition_health(records, registry(spark, g=["m"]))
    ) == [
        (0, 5, 3, 1, 2, 0.6, 2),
        (1, 1, 1, 0, 0, None, None),
    ]


def test_rule_violations_handle_inclusive_missing_and_inverted_bounds(spark):
    rules = [("m", 0.0, 10.0, "clamp"), ("open", None, 5.0, "drop")]
    rules += [("void", 9.0, 1.0, "drop"), ("idle", 0.0, 1.0, "x")]
    rows = [
        ("g", "m", 0, value)
        for value in (-1.0, 0.0, 10.0, 11.0, 12.0, None, float("inf"))
    ]
    rows += [("g", "open", 0, -99.0), ("g", "void", 0, 5.0), ("g", "unruled", 0, 1.0)]
    assert collect_sorted_rows(
        count_rule_violations(messages(spark, rows), table(spark, rules, RULES_SCHEMA))
    ) == [
        ("idle", "x", False, 0, 0, 0, None),
        ("m", "clamp", False, 5, 1, 2, 0.6),
        ("open", "drop", False, 1, 0, 0, 0.0),
        ("void", "drop", True, 1, 0, 0, 0.0),
    ]


def test_alignment_view_includes_reported_metrics_and_aligned_vectors(spark):
    spec = VectorSpec(
        registry={"g": {"metrics": ["m", "z"]}},
        model=Scaler(0.0, 2.0, 1.0, 1.0),
        view=View.ALIGNMENT,
    )
    messages_df = messages(
        spark,
        [
            ("g", "m", 0, 1.0),
            ("g", "m", 1, 5.0),
            ("g", "extra", 2, 4.0),
            ("g", "z", 2, None),
        ],
    )
    expected_reported = ["extra", "m"], [8.0, 12.0], [4.0, 3.0], [4.0, 6.0], [3.0, 2.0]
    assert collect_sorted_rows(spec.vectors(messages_df)) == [
        (
            "g",
            0,
            5,
            *expected_reported,
            ["m", "z"],
            [6.0, PLACEHOLDER],
            [2.0, PLACEHOLDER],
        )
    ]


def test_migration_preserves_only_values_recoverable_from_stored_vectors(spark):
    messages_df = messages(
        spark,
        [
            ("g", "b", 0, 2.0),
            ("g", "b", 1, 4.0),
            ("g", "a", 0, 9.0),
            ("gone", "b", 0, 1.0),
        ],
    )
    old_registry = registry(spark, g=["b", "c"], gone=["b"])
    new_registry = registry(spark, g=["a", "b", "c", "c"])
    zero_avg_std_scaler = Scaler(1.0, 5.0, 3.0, 0.0)
    new_scaler = Scaler(4.0, 2.0, 0.0, 1.0)
    stored_df = build_vectors(
        assign_windows(messages_df), old_registry, zero_avg_std_scaler
    )
    migrated_df = migrate_vectors(
        stored_df, old_registry, zero_avg_std_scaler, new_registry, new_scaler
    )
    assert collect_sorted_rows(migrated_df, GROUP, LAYOUT, SUM_VECTOR, AVG_VECTOR) == [
        (
            "g",
            ["a", "b", "c"],
            [PLACEHOLDER, approx((6 * 4 - 4) / 2), PLACEHOLDER],
            [PLACEHOLDER] * 3,
        )
    ]


def test_draft_registry_uses_recurring_metrics_and_slowest_cadence(spark):
    series = [
        ("same", "m", 5, 10),
        ("wider", "m", 5.5, 10),
        ("new", "m", 600, 10),
        ("rare", "m", 1, 9),
    ]
    series += [("other", "b", 1, 10), ("other", "Z", 2, 11)]
    rows = [
        (group, metric, gap * i, 1.0)
        for group, metric, gap, n_timestamps in series
        for i in range(n_timestamps)
    ] * 2
    current_df = entries(
        spark,
        {
            "same": ["m", "m"],
            "wider": ["m"],
            "rare": ["m"],
            "other": ["a", "b"],
            "new": [],
        },
    )
    assert collect_sorted_rows(
        compare_draft(draft_entries(messages(spark, rows)), current_df)
    ) == [
        ("new", ["m"], 60_000, ["m"], [], "add"),
        ("other", ["Z", "b"], 5_000, ["Z"], ["a"], "change"),
        ("rare", [], None, [], ["m"], "retire"),
        ("same", ["m"], 5_000, [], [], "keep"),
        ("wider", ["m"], 10_000, [], [], "change"),
    ]


def test_saved_draft_loads_as_registry_without_retired_groups(
    spark, odd_archive, tmp_path
):
    comparison_df = registry_from_traffic(spark, odd_archive, str(tmp_path))
    draft_df = load_registry(spark, str(tmp_path))
    assert (
        collect_sorted_rows(draft_df)
        == collect_sorted_rows(
            comparison_df.filter("action != 'retire'"), *draft_df.columns
        )
        != []
    )


def test_episodes_span_hour_boundaries_split_on_gaps_and_match_overlapping_tickets(
    spark,
):
    baseline_rows = [
        ("g", metric, 5 * i, 0.0) for metric in "mn" for i in range(2, 100)
    ]
    spike_rows = [
        ("g", "m", -5, 1.0),
        ("g", "n", 0, 1.0),
        ("g", "m", 600, -1.0),
        ("g", "n", 610, -1.0),
    ]
    tickets = [
        (1, "g", timestamp_at(-99), timestamp_at(-5)),
        (2, "g", timestamp_at(4), None),
        (3, "g", timestamp_at(605), timestamp_at(610)),
        (4, "h", timestamp_at(0), None),
    ]
    tickets = table(
        spark,
        [*tickets, (0, "g", timestamp_at(-99), timestamp_at(-4))],
        SCHEMAS["incident_labels"],
    )
    episodes_df = with_incident_ids(
        find_episodes(
            make_cells(spark, baseline_rows + spike_rows), registry(spark, g=["m", "n"])
        ),
        tickets,
    )
    peak_score = approx((99 / 2) ** 0.5)
    assert collect_sorted_rows(episodes_df) == [
        ("g", -5, 5, peak_score, ["m", "n"], [0, 2]),
        ("g", 600, 605, peak_score, ["m"], [2]),
        ("g", 610, 615, peak_score, ["n"], [2]),
    ]
    assert collect_sorted_rows(
        find_unmatched_tickets(episodes_df, tickets), "incident_id"
    ) == [(1,), (3,), (4,)]
