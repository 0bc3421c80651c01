"""DuckDB reference queries that define the expected results of the jobs in ``side_streams``."""

from metric_windows.plans.common_sql import (
    ACTIVE_CELLS,
    CELL,
    CELL_KEY,
    CELLS,
    IS_CLOSED,
    CURRENT_MODEL,
    WINDOWED,
    WINDOWED_ACTIVE,
    LINE_MESSAGES,
    MESSAGE,
    REGISTERED_CELLS,
    REGISTRY,
    TOPIC_MESSAGES,
    scaled_vectors,
    slots,
    build_query,
)

CLOSED_CELLS = build_query(
    REGISTERED_CELLS, f"SELECT {CELL} FROM cells WHERE m IS NOT NULL AND {IS_CLOSED}"
)

DEDUPLICATED_CLOSED_CELLS = build_query(
    TOPIC_MESSAGES,
    REGISTRY,
    WINDOWED,
    f"""
SELECT {CELL_KEY}, count(*) AS n_values, sum(v) AS sum_metric_value, avg(v) AS avg_metric_value
FROM (SELECT DISTINCT g, m, t, v, w, e FROM kept) WHERE m IS NOT NULL AND v IS NOT NULL AND {IS_CLOSED} GROUP BY ALL""",
)

INACTIVITY_ALERTS = build_query(
    REGISTERED_CELLS,
    """
spells AS (
    SELECT g, t, sum(if(gap > 60000000, 1, 0)) OVER (PARTITION BY g ORDER BY t) AS spell
    FROM (SELECT g, t, t - lag(t) OVER (PARTITION BY g ORDER BY t) AS gap FROM kept)
)""",
    """
SELECT g AS metric_group_uid, make_timestamp(min(t)) AS active_since, make_timestamp(max(t)) AS last_seen,
       make_timestamp(max(t) + 60000000) AS alert_at, count(*) AS n_readings
FROM spells GROUP BY g, spell HAVING max(t) + 90000000 <= (SELECT max(t) FROM kept)""",
)

TRAILING_SCORES = build_query(
    ACTIVE_CELLS,
    """
compared AS (
    SELECT cell.g, cell.m, cell.w, cell.e, cell.mean,
           count(past.mean)::INT AS n_baseline, avg(past.mean) AS usual, stddev_samp(past.mean) AS std
    FROM cells AS cell LEFT JOIN cells AS past
      ON past.g = cell.g AND past.m = cell.m AND cell.w - past.w BETWEEN 5000000 AND 300000000
    GROUP BY ALL
)""",
    f"""
SELECT {CELL_KEY}, mean AS avg_metric_value, n_baseline,
       if(n_baseline >= 5 AND std >= 1e-9, (mean - usual) / std, NULL) AS score
FROM compared WHERE {IS_CLOSED}""",
)

UPSERTED_VECTORS = build_query(
    LINE_MESSAGES,
    REGISTRY,
    WINDOWED,
    CELLS,
    "touches AS (SELECT g, w, count(DISTINCT file_no)::INT AS files, max(file_no) AS last_file FROM kept GROUP BY ALL)",
    f"slots AS (WITH {slots()} FROM slots JOIN touches USING (g, w))",
    CURRENT_MODEL,
    scaled_vectors(last=", files AS n_revisions, last_file AS last_file_no"),
)

LATE_LINES = build_query(
    LINE_MESSAGES,
    REGISTRY,
    WINDOWED,
    f"""
SELECT line_id, file_no, {MESSAGE}, make_timestamp(e) AS window_end,
       make_timestamp(reached) AS watermark
FROM (SELECT *, (SELECT max(t) - 30000000 FROM kept AS earlier WHERE earlier.step <= kept.step - 2) AS reached
      FROM kept)
WHERE e <= reached""",
)

RUNNING_SCALER = build_query(
    LINE_MESSAGES,
    REGISTRY,
    WINDOWED_ACTIVE,
    """
SELECT files.file_no, m AS metric_uid, count(*) AS n_values, avg(v) AS value_mean,
       coalesce(stddev_samp(v), 0) AS value_std
FROM (SELECT DISTINCT file_no, m FROM kept) AS files JOIN kept USING (m)
WHERE kept.file_no <= files.file_no GROUP BY ALL""",
)
