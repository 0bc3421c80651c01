"""Tests for registry source formats, joins and updates."""

import json

import pytest

from metric_windows.columns import (
    AVG,
    GROUP,
    LAYOUT,
    METRIC,
    POSITION,
    START,
    SUM,
    SUM_VECTOR,
)
from metric_windows.operators.registry import describe_entries, explode_members
from metric_windows.operators.registry_changes import (
    collect_slots_as_of,
    find_position_changes,
)
from metric_windows.operators.vectors import select_listed_features, scale_vectors
from metric_windows.operators.windows import aggregate_cells, assign_windows
from metric_windows.sources.registry import (
    REGISTRY_SCHEMA,
    UPDATES_SCHEMA,
    RegistryStore,
    load_registry,
)
from tests.builders import (
    IDENTITY_SCALER,
    add_rows,
    timestamp_at,
    make_cells,
    entries,
    messages,
    registry,
    collect_sorted_rows,
    table,
)


def create_updates_df(spark, *rows):
    """Build registry updates from (id, group, seconds, metrics) tuples; metrics=None marks a delete."""
    updates = [
        (update_id, group, timestamp_at(seconds), metrics is None, metrics, None)
        for update_id, group, seconds, metrics in rows
    ]
    return table(spark, updates, UPDATES_SCHEMA)


def test_all_registry_sources_load_the_same_entries(spark, tmp_path):
    expected = [
        ("a.b", ["y", None, "y"], 1500),
        ("bare", None, None),
        ("empty", [], None),
    ]
    config = {
        "a.b": {"metrics": ["y", None, "y"], "agg_interval_ms": 1500},
        "bare": {},
        "empty": {"metrics": []},
    }
    (tmp_path / "groups.json").write_text(json.dumps(config, indent=2))
    add_rows(tmp_path / "table", expected, REGISTRY_SCHEMA)
    RegistryStore(spark, tmp_path / "store").initialize(load_registry(spark, config))
    for source in (
        config,
        *(str(tmp_path / name) for name in ("groups.json", "table", "store")),
    ):
        assert (
            collect_sorted_rows(
                load_registry(spark, source), GROUP, "metrics", "agg_interval_ms"
            )
            == expected
        )


def test_malformed_config_raises_instead_of_loading_empty_registry(spark, tmp_path):
    (tmp_path / "groups.json").write_text('{"g": {"metrics": ["m"]')
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        load_registry(spark, str(tmp_path / "groups.json")).collect()


def test_explode_members_preserves_duplicates_and_nulls(spark):
    members_df = explode_members(
        entries(spark, {"g": ["b", None, "b"], "empty": [], "null": None})
    )
    assert collect_sorted_rows(members_df) == [("g", None), ("g", "b"), ("g", "b")]


def test_feature_aggregates_match_join_with_exploded_members(spark):
    metrics_by_group = {"g": ["b", None, "b", "a"], "h": ["a"], "empty": []}
    rows = [
        (group, metric, 0, value)
        for group in metrics_by_group
        for metric, value in [("a", 1.5), ("a", 2.0)]
    ]
    joined_df = messages(spark, rows).join(
        explode_members(entries(spark, metrics_by_group)), GROUP
    )
    expected = collect_sorted_rows(
        aggregate_cells(assign_windows(joined_df)), GROUP, SUM, AVG
    )
    assert (
        collect_sorted_rows(
            select_listed_features(
                make_cells(spark, rows), registry(spark, **metrics_by_group)
            ),
            GROUP,
            SUM,
            AVG,
        )
        == expected
    )


def test_layouts_are_deduplicated_and_sorted_by_code_point(spark):
    rows = [
        ("g", ["\U0001f321", "ch_2", None, "～", "Zone", "ch_10", "ch_2"], 1500),
        ("null", None, -1),
    ]
    assert collect_sorted_rows(
        describe_entries(table(spark, rows, REGISTRY_SCHEMA))
    ) == [
        ("g", ["Zone", "ch_10", "ch_2", "～", "\U0001f321"], 7, 2, 1.5, False),
        ("null", [], 0, 0, 5.0, True),
    ]


@pytest.mark.parametrize("session", ["spark", "unusual_spark"])
def test_enrich_does_not_fan_out_or_deduplicate_messages(request, session):
    spark = request.getfixturevalue(session)
    messages_df = messages(
        spark,
        [("g", "b", 0, 1.0)] * 2
        + [("g", None, 0, 1.0), ("g", "x", 0, 1.0), ("g ", "b", 0, 1.0)],
    )
    enriched_df = registry(spark, g=["b", "a", "b", None]).enrich(messages_df)
    assert collect_sorted_rows(enriched_df, METRIC, POSITION) == [
        (None, None),
        ("b", 1),
        ("b", 1),
        ("x", None),
    ]


def test_store_merge_ignores_stale_and_replayed_updates(spark, tmp_path):
    newer_df = create_updates_df(
        spark,
        (2, "replaced", 9, ["new"]),
        (3, "deleted", 9, None),
        (8, "tied", 5, ["wins"]),
    )
    older_df = create_updates_df(
        spark,
        (5, "replaced", 1, ["stale"]),
        (6, "deleted", 1, ["stale"]),
        (7, "tied", 5, None),
    )
    store = RegistryStore(spark, tmp_path)
    store.initialize(
        entries(spark, {"kept": ["m"], "replaced": ["m"], "deleted": ["m"]})
    )
    for updates_df in (newer_df, older_df, newer_df):
        store.merge(updates_df)
        assert collect_sorted_rows(
            store.entries(), GROUP, "metrics", "last_update_id"
        ) == [
            ("kept", ["m"], None),
            ("replaced", ["new"], 2),
            ("tied", ["wins"], 8),
        ]


def test_reports_only_changed_positions(spark):
    old_df = entries(spark, {"g": ["b", "c", "d"], "same": ["b", "a"]})
    new_df = entries(spark, {"g": ["a", "b", "d"], "same": ["a", "b", "a"]})
    assert collect_sorted_rows(find_position_changes(old_df, new_df)) == [
        ("g", "a", None, 0, "added"),
        ("g", "b", 0, 1, "moved"),
        ("g", "c", 1, None, "removed"),
    ]


def test_uses_registry_entry_as_of_window_start(spark):
    updates_df = create_updates_df(
        spark, (1, "g", 5, ["m", "n"]), (2, "g", 10.001, None), (3, "g", 20, ["m"] * 3)
    )
    cells_df = make_cells(
        spark, [("g", "m", seconds, 1.0) for seconds in (4, 5, 14, 15, 90_000)]
    )
    vectors_df = scale_vectors(
        collect_slots_as_of(cells_df, entries(spark, {"g": ["m"]}), updates_df),
        IDENTITY_SCALER,
        placeholder=-1.0,
    )
    assert collect_sorted_rows(vectors_df, START, LAYOUT, SUM_VECTOR, "update_id") == [
        (0, ["m"], [1.0], None),
        (5, ["m", "n"], [2.0, -1.0], 1),
        (10, ["m", "n"], [2.0, -1.0], 1),
        (90_000, ["m"], [3.0], 3),
    ]
