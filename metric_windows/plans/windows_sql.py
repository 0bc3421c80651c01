"""DuckDB reference queries that define the expected output of the jobs in ``windows``."""

from metric_windows.plans.common_sql import (
    ACTIVE_CELLS,
    CELL,
    CELL_KEY,
    CELLS,
    WINDOWED_BY_INTERVAL,
    READINGS,
    REGISTERED_CELLS,
    REGISTRY,
    floor_to,
    build_query,
)

_CELL_AGGREGATES = (
    "count(v) AS n_values, sum(v) AS sum_metric_value, avg(v) AS avg_metric_value"
)

CELLS_PER_REGISTRY_ENTRY = build_query(
    REGISTERED_CELLS,
    "members AS (SELECT metric_group_uid AS g, unnest(metrics) AS entry FROM group_registry)",
    f"""
SELECT {CELL_KEY}, fsum(v) AS sum_metric_value, favg(v) AS avg_metric_value, any_value(layout) AS indicators
FROM kept JOIN members USING (g) WHERE m IS NOT NULL GROUP BY g, m, w, e""",
)

ACTIVE_METRIC_CELLS = build_query(ACTIVE_CELLS, f"SELECT {CELL} FROM cells")

CELLS_BY_INTERVAL = build_query(
    READINGS,
    REGISTRY,
    WINDOWED_BY_INTERVAL,
    CELLS,
    f"SELECT {CELL} FROM cells WHERE m IS NOT NULL",
)

SLIDING_CELLS = build_query(
    ACTIVE_CELLS,
    """
copies AS (
    SELECT g, m, v, kept.w - back AS w, kept.w - back + 30000000 AS e
    FROM kept, range(0, 30000000, 5000000) AS steps(back)
)""",
    f"SELECT {CELL_KEY}, {_CELL_AGGREGATES} FROM copies GROUP BY ALL",
)

ROLLED_UP_CELLS = build_query(
    ACTIVE_CELLS,
    f"""
copies AS (
    SELECT width_seconds, g, m, v, mean, kept.w AS base, width_seconds::BIGINT * 1000000 AS width,
           {floor_to("t", "width")} AS w, {floor_to("t", "width")} + width AS e
    FROM kept JOIN cells USING (g, m, w), (VALUES (60), (900), (86400)) AS widths(width_seconds)
)""",
    f"""
SELECT width_seconds, {CELL_KEY}, {_CELL_AGGREGATES}, count(DISTINCT base) AS n_base_windows, max(mean) AS peak_avg
FROM copies GROUP BY ALL""",
)

RANGE_NORMALIZED_CELLS = build_query(
    ACTIVE_CELLS,
    f"""
SELECT {CELL_KEY}, mean AS avg_metric_value,
       if(min_value < max_value, least(1, greatest(0, (mean - min_value) / (max_value - min_value))), NULL)
       AS avg_normalized
FROM cells LEFT JOIN value_rules ON m = value_rules.metric_uid""",
)

REPAIRED_CELLS = build_query(
    ACTIVE_CELLS,
    f"""
SELECT {CELL_KEY}, {_CELL_AGGREGATES}, count(*) FILTER (received >= e + 30000000) AS n_late,
       CASE n_late WHEN 0 THEN 'unchanged' WHEN n_values THEN 'inserted' ELSE 'updated' END AS merge_action
FROM kept GROUP BY g, m, w, e""",
)
