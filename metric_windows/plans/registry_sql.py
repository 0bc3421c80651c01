"""DuckDB reference queries that define the expected results of the jobs in ``registry``."""

from metric_windows.plans.common_sql import (
    MESSAGE,
    READINGS,
    REGISTRY,
    layout_of,
    build_query,
)

MEMBERS = (
    "SELECT metric_group_uid, unnest(metrics) AS active_metric_uid FROM group_registry"
)

LAYOUTS = f"""
SELECT metric_group_uid, {layout_of("metrics")} AS sorted_metric_ids, coalesce(len(metrics), 0)::INT AS list_length,
       (list_length - len(sorted_metric_ids))::INT AS surplus_entries,
       if(agg_interval_ms > 0, agg_interval_ms, 5000) / 1000 AS window_interval_seconds,
       (agg_interval_ms > 0) IS NOT TRUE AS default_interval
FROM group_registry"""

REGISTERED_READINGS = build_query(
    READINGS,
    REGISTRY,
    f"""
SELECT reading_id, {MESSAGE}, k::INT AS list_length, interval_ms, list_position(layout, m) - 1 AS vector_position
FROM messages JOIN registry USING (g)""",
)

_MERGED = """
last_updates AS (
    FROM registry_updates
    QUALIFY row_number() OVER (PARTITION BY metric_group_uid ORDER BY changed_at DESC, update_id DESC) = 1
), merged AS (
    SELECT metric_group_uid, metrics, agg_interval_ms, update_id AS last_update_id FROM last_updates WHERE NOT is_delete
    UNION ALL
    SELECT metric_group_uid, metrics, agg_interval_ms, NULL
    FROM group_registry ANTI JOIN last_updates USING (metric_group_uid)
)"""

MERGED_REGISTRY = build_query(_MERGED, "SELECT * FROM merged")

REGISTRY_DRAFT = build_query(
    READINGS,
    REGISTRY,
    """
gaps AS (
    SELECT g, m, t - lag(t) OVER (PARTITION BY g, m ORDER BY t) AS gap
    FROM (SELECT DISTINCT g, m, t FROM messages WHERE COLUMNS(['g', 'm', 't', 'v']) IS NOT NULL)
), draft AS (
    SELECT g, list(m ORDER BY m) AS steady, least(ceil(max(cadence) / 5000000) * 5000, 60000)::INT AS width
    FROM (SELECT g, m, median(gap) AS cadence FROM gaps GROUP BY ALL HAVING count(*) >= 10) GROUP BY g
)""",
    """
SELECT g AS metric_group_uid, coalesce(steady, []) AS metrics, width AS agg_interval_ms,
       [m FOR m IN coalesce(steady, []) IF list_contains(layout, m) IS NOT TRUE] AS added_metrics,
       [m FOR m IN coalesce(layout, []) IF list_contains(steady, m) IS NOT TRUE] AS removed_metrics,
       CASE WHEN layout IS NULL THEN 'add' WHEN steady IS NULL THEN 'retire'
            WHEN steady <> layout OR width <> interval_ms THEN 'change' ELSE 'keep' END AS action
FROM draft FULL JOIN registry USING (g)""",
)


def _positions(table: str, alias: str) -> str:
    return f"""(
    SELECT metric_group_uid, unnest(layout) AS metric_uid, unnest(range(len(layout)))::INT AS {alias}
    FROM (SELECT metric_group_uid, {layout_of("metrics")} AS layout FROM {table}))"""


POSITION_CHANGES = build_query(
    _MERGED,
    f"""
SELECT metric_group_uid, metric_uid, old_position, new_position,
       CASE WHEN old_position IS NULL THEN 'added' WHEN new_position IS NULL THEN 'removed' ELSE 'moved' END
       AS change_kind
FROM {_positions("group_registry", "old_position")}
FULL JOIN {_positions("merged", "new_position")} USING (metric_group_uid, metric_uid)
WHERE old_position IS DISTINCT FROM new_position""",
)
