"""DuckDB reference queries that define the expected results of the non-approximate jobs in ``reports``."""

from metric_windows.plans.common_sql import (
    ACTIVE_CELLS,
    READINGS,
    REGISTERED_CELLS,
    REGISTRY,
    TOPIC_MESSAGES,
    build_query,
    z_score,
)

TOP_ANOMALOUS_WINDOWS = build_query(
    ACTIVE_CELLS,
    f"""
windows AS (
    FROM (SELECT g, m, w, abs({z_score("mean", "(PARTITION BY g, m)")}) AS score FROM cells)
    QUALIFY row_number() OVER (PARTITION BY g, w ORDER BY round(score, 6) DESC, m) = 1
)""",
    """
SELECT g AS metric_group_uid, (row_number() OVER (PARTITION BY g ORDER BY round(score, 6) DESC, w))::INT AS score_rank,
       make_timestamp(w) AS window_start, m AS metric_uid, score
FROM windows QUALIFY score_rank <= 3""",
)

ANOMALY_EPISODES = build_query(
    ACTIVE_CELLS,
    f"""
firing AS (
    SELECT *, w - 5000000 * dense_rank() OVER (PARTITION BY g ORDER BY w) AS run
    FROM (SELECT g, m, w, e, abs({z_score("mean", "(PARTITION BY g, m)")}) AS score FROM cells)
    WHERE round(score, 6) > 3
), episodes AS (
    SELECT g, min(w) AS w, max(e) AS e, max(score) AS peak_score, list_sort(list(DISTINCT m)) AS metric_ids
    FROM firing GROUP BY g, run
)""",
    """
SELECT g AS metric_group_uid, make_timestamp(w) AS episode_start, make_timestamp(e) AS episode_end,
       peak_score, metric_ids,
       (SELECT coalesce(list(incident_id ORDER BY incident_id), []) FROM incident_labels AS ticket
        WHERE ticket.metric_group_uid = g AND epoch_us(started_at) < e AND (epoch_us(ended_at) <= w) IS NOT TRUE)
       AS incident_ids
FROM episodes""",
)

METRIC_COVERAGE = build_query(
    REGISTERED_CELLS,
    """
alive AS (SELECT g, count(DISTINCT w) AS n FROM kept GROUP BY g),
present AS (SELECT g, m, count(DISTINCT w) AS n, max(t) AS newest FROM kept WHERE v IS NOT NULL GROUP BY g, m)""",
    """
SELECT g AS metric_group_uid, m AS metric_uid, coalesce(alive.n, 0) AS n_windows, coalesce(present.n, 0) AS n_present,
       (n_windows - n_present) / alive.n AS placeholder_share, make_timestamp(newest) AS last_seen
FROM (SELECT g, unnest(layout) AS m FROM registry) LEFT JOIN alive USING (g) LEFT JOIN present USING (g, m)""",
)

METRIC_CORRELATIONS = build_query(
    ACTIVE_CELLS,
    """
SELECT g AS metric_group_uid, a.m AS metric_a, b.m AS metric_b, count(*) AS n_windows,
       if(least(stddev_samp(a.mean), stddev_samp(b.mean)) >= 1e-9, corr(a.mean, b.mean), NULL) AS correlation
FROM cells AS a JOIN cells AS b USING (g, w) WHERE a.m < b.m GROUP BY ALL HAVING n_windows >= 10""",
)

UNLISTED_TRAFFIC = build_query(
    READINGS,
    REGISTRY,
    """
SELECT g AS metric_group_uid, m AS metric_uid, if(layout IS NULL, 'unregistered_group', 'unlisted_metric') AS reason,
       count(*) AS n_readings,
       make_timestamp(min(received)) AS first_received, make_timestamp(max(received)) AS last_received
FROM messages LEFT JOIN registry USING (g)
WHERE g IS NOT NULL AND m IS NOT NULL AND list_contains(layout, m) IS NOT TRUE GROUP BY ALL""",
)

WATERMARK_LOSSES = build_query(
    REGISTERED_CELLS,
    """
arrivals AS (
    FROM kept JOIN (
        SELECT received, max(max(t)) OVER (ORDER BY received ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest
        FROM kept GROUP BY received
    ) USING (received)
), judged AS (
    SELECT *, e + delay_seconds::BIGINT * 1000000 <= newest AS is_lost
    FROM (SELECT unnest([0, 5, 30, 60, 300, 900]) AS delay_seconds) LEFT JOIN arrivals ON true
)""",
    """
SELECT delay_seconds, count(g) AS n_readings, count(*) FILTER (is_lost) AS n_lost,
       count(DISTINCT (g, e)) FILTER (is_lost) AS n_windows_hit, n_lost / nullif(n_readings, 0) AS lost_share
FROM judged GROUP BY delay_seconds""",
)

REPORTING_CADENCE = build_query(
    ACTIVE_CELLS,
    """
gaps AS (
    SELECT *, (t - lag(t) OVER (PARTITION BY g, m ORDER BY t))::DOUBLE AS gap
    FROM (SELECT DISTINCT g, m, t, interval_ms FROM kept)
)""",
    """
SELECT g AS metric_group_uid, m AS metric_uid, count(*) AS n_times, median(gap) / 1e6 AS median_gap_seconds,
       max(gap) / 1e6 AS max_gap_seconds, median(gap) > interval_ms * 1e3 AS too_slow
FROM gaps GROUP BY g, m, interval_ms""",
)

CLOCK_SKEW = build_query(
    REGISTERED_CELLS,
    """
SELECT g AS metric_group_uid, count(*) AS n_readings, count(*) FILTER (t - received >= 1000000) AS n_ahead,
       max(t - received) / 1e6 AS max_lead_seconds,
       make_timestamp(min(received) FILTER (t - received >= 1000000)) AS ahead_since
FROM kept GROUP BY g HAVING n_ahead > 0""",
)

PARTITION_HEALTH = build_query(
    TOPIC_MESSAGES,
    REGISTRY,
    """
SELECT partition_no, count(*) AS n_records, count(*) FILTER (k IS NULL OR t IS NULL) AS n_unusable,
       count(*) FILTER (record_key <> g) AS n_wrong_key, count(DISTINCT g) AS n_groups,
       list_max(map_values(histogram(g))) / n_records AS top_group_share,
       make_timestamp(max(t) FILTER (k IS NOT NULL)) AS newest_event_time
FROM messages LEFT JOIN registry USING (g) GROUP BY partition_no""",
)
