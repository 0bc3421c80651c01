"""DuckDB reference queries that define the expected output of the jobs in ``vectors``."""

from metric_windows.plans.common_sql import (
    ACTIVE_CELLS,
    CELL_KEY,
    CELLS,
    IS_CLOSED,
    CURRENT_MODEL,
    WINDOWED,
    LINE_MESSAGES,
    READINGS,
    REGISTERED_CELLS,
    REGISTRY,
    TOPIC_MESSAGES,
    VECTOR_KEY,
    avro_messages,
    conformed,
    floor_to,
    json_messages,
    layout_of,
    scaled,
    scaled_vectors,
    slots,
    build_query,
    vector,
    z_score,
)
from metric_windows.plans.registry_sql import MERGED_REGISTRY

RAW_VECTORS = build_query(
    REGISTERED_CELLS,
    slots(),
    f"""
SELECT {VECTOR_KEY}, layout AS sorted_metric_ids, {vector("n", 0)} AS value_counts,
       {vector("total")} AS sum_values, {vector("mean")} AS avg_values
FROM slots GROUP BY ALL""",
)

BACKFILLED_VECTORS = build_query(
    LINE_MESSAGES, REGISTRY, WINDOWED, CELLS, slots(), CURRENT_MODEL, scaled_vectors()
)

CONFORMED_VECTORS_OF_ALL_FEEDS = build_query(
    json_messages("file_lines", "line", "from_folder"),
    json_messages("topic_records", "try(decode(payload))", "from_topic"),
    avro_messages("from_avro"),
    conformed(
        " UNION ALL ".join(
            f"SELECT g, m, t, v FROM from_{feed}"
            for feed in ("folder", "topic", "avro")
        )
    ),
    REGISTRY,
    WINDOWED,
    CELLS,
    slots(),
    CURRENT_MODEL,
    scaled_vectors(),
)

VECTORS_AS_OF_REGISTRY = build_query(
    READINGS,
    f"""
windowed AS (SELECT *, {floor_to("t", 5_000_000)} AS w, w + 5000000 AS e FROM messages WHERE t IS NOT NULL),
in_force AS (
    SELECT g, w, update_id,
           CASE WHEN update_id IS NULL THEN initial.metrics WHEN NOT is_delete THEN log.metrics END AS entries
    FROM (SELECT DISTINCT g, w FROM windowed)
    LEFT JOIN group_registry AS initial ON g = initial.metric_group_uid
    LEFT JOIN registry_updates AS log ON g = log.metric_group_uid AND epoch_us(changed_at) <= w
    QUALIFY row_number() OVER (PARTITION BY g, w ORDER BY changed_at DESC, update_id DESC) = 1
), kept AS (
    SELECT *, {layout_of("entries")} AS layout, len(entries) AS k FROM windowed JOIN in_force USING (g, w) WHERE k > 0
)""",
    CELLS,
    f"slots AS (WITH {slots()} FROM slots JOIN in_force USING (g, w))",
    CURRENT_MODEL,
    scaled_vectors(last=", update_id"),
)

SERIES_SCALED_VECTORS = build_query(
    ACTIVE_CELLS,
    f"""
scored AS (
    SELECT *, {z_score("total", "series")} AS sum_z, {z_score("mean", "series")} AS avg_z
    FROM cells WINDOW series AS (PARTITION BY g, m)
)""",
    slots("scored"),
    f"""
SELECT {VECTOR_KEY}, layout AS sorted_metric_ids,
       {vector("sum_z")} AS sum_scaled_prepared, {vector("avg_z")} AS avg_scaled_prepared
FROM slots GROUP BY ALL""",
)

FORWARD_FILLED_VECTORS = build_query(
    ACTIVE_CELLS,
    """
carried AS (
    FROM (SELECT * REPLACE (w + age * 5000000 AS w, e + age * 5000000 AS e) FROM cells, range(13) AS ages(age))
    QUALIFY age = min(age) OVER (PARTITION BY g, m, w)
)""",
    slots("carried"),
    f"""
SELECT {VECTOR_KEY}, layout AS sorted_metric_ids, {vector("mean")} AS avg_values, {vector("age::INT", -1)} AS ages
FROM slots GROUP BY ALL""",
)

VECTOR_SEQUENCES = build_query(
    ACTIVE_CELLS,
    slots(),
    CURRENT_MODEL,
    f"vectors AS (SELECT g, w, layout, {vector(scaled('mean', 'avg'))} AS means FROM slots, model GROUP BY ALL)",
    """
SELECT g AS metric_group_uid, make_timestamp(w - back) AS sequence_start,
       make_timestamp(w - back + 30000000) AS sequence_end, layout AS sorted_metric_ids,
       list(means ORDER BY w) AS avg_scaled_sequence
FROM vectors, range(0, 30000000, 5000000) AS steps(back) GROUP BY ALL HAVING count(*) = 6""",
)

UNPACKED_VECTORS = build_query(
    REGISTERED_CELLS,
    slots(),
    CURRENT_MODEL,
    f"""
SELECT {CELL_KEY}, list_position(layout, m) - 1 AS vector_position, n IS NULL AS is_placeholder,
       if(sum_std <> 0, total, NULL) AS sum_metric_value, if(avg_std <> 0, mean, NULL) AS avg_metric_value
FROM slots, model WHERE m IS NOT NULL""",
)

MIGRATED_VECTORS = build_query(
    REGISTERED_CELLS,
    f"""
updated AS (
    SELECT metric_group_uid AS g, {layout_of("metrics")} AS layout, len(metrics) AS k FROM ({MERGED_REGISTRY})
), moved AS (
    SELECT g, m, w, e, updated.layout, updated.k, if(list_contains(cells.layout, m), n, 0) AS n, total, mean
    FROM cells JOIN updated USING (g) WHERE updated.k > 0
), previous AS (
    SELECT sum_std <> 0 AS kept_sums, avg_std <> 0 AS kept_means
    FROM (FROM scaler_models ORDER BY model_id DESC LIMIT 2) ORDER BY model_id LIMIT 1
)""",
    slots("moved"),
    CURRENT_MODEL,
    f"""
SELECT {VECTOR_KEY}, layout AS sorted_metric_ids,
       {vector(f"if(kept_sums, {scaled('total * k', 'sum')}, -999999.0)")} AS sum_scaled_prepared,
       {vector(f"if(kept_means, {scaled('mean', 'avg')}, -999999.0)")} AS avg_scaled_prepared
FROM slots, model, previous GROUP BY ALL""",
)

PENDING_VECTORS = build_query(
    TOPIC_MESSAGES,
    REGISTRY,
    WINDOWED,
    CELLS,
    slots(),
    CURRENT_MODEL,
    f"tail AS ({scaled_vectors(f'NOT {IS_CLOSED}')})",
    "SELECT *, (SELECT make_timestamp(max(t) - 30000000) FROM kept) AS watermark FROM tail",
)
