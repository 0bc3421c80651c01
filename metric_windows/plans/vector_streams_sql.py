"""DuckDB reference queries that define the expected output of the jobs in ``vector_streams``."""

from metric_windows.plans.common_sql import (
    CELLS,
    IS_CLOSED,
    CURRENT_MODEL,
    CUTOFF,
    WINDOWED,
    WINDOWED_BY_INTERVAL,
    LINE_MESSAGES,
    REGISTRY,
    TOPIC_MESSAGES,
    VECTOR_KEY,
    avro_messages,
    conformed,
    floor_to,
    json_messages,
    kept,
    layout_of,
    scaled,
    scaled_vectors,
    slots,
    build_query,
)


def _filter_on_time(steps_back: int = 2, also: str = "true") -> str:
    """Build a CTE of the ``arrived`` messages whose window was still open ``steps_back`` micro-batches earlier."""
    return f"""
kept AS (
    FROM arrived
    WHERE (e <= (SELECT max(t) - 30000000 FROM arrived AS earlier WHERE earlier.step <= arrived.step - {steps_back}))
          IS NOT TRUE AND ({also})
)"""


def _first_run_watermark(condition: str) -> str:
    return f"first_run AS (SELECT max(t) - 30000000 AS watermark FROM arrived WHERE {condition})"


def _reported_array(value_expr: str) -> str:
    return (
        f"coalesce(list({value_expr} ORDER BY m) FILTER (m IS NOT NULL AND n > 0), [])"
    )


def _arrival_period(micros_expr: str) -> str:
    """Build an expression that buckets a timestamp into thirds (0-2) of the topic's arrival time range."""
    arrivals = "(SELECT epoch_us(received_at) AS r FROM topic_records)"
    period_starts = (
        f"(SELECT min(r) + (max(r) - min(r)) * {period} // 3 FROM {arrivals})"
        for period in (1, 2)
    )
    return " + ".join(f"({micros_expr} >= {start})::INT" for start in period_starts)


_ARRIVED = kept(name="arrived")
_SLOTS_AND_MODEL = ",".join([CELLS, slots(), CURRENT_MODEL])
_TOPIC_BACKLOG = ",".join([TOPIC_MESSAGES, REGISTRY, WINDOWED, _SLOTS_AND_MODEL])
_CLOSED_IN_FIRST_RUN = "coalesce(e <= (FROM first_run), false)"

FOLDER_VECTORS = build_query(
    LINE_MESSAGES,
    REGISTRY,
    _ARRIVED,
    _filter_on_time(),
    _SLOTS_AND_MODEL,
    scaled_vectors(IS_CLOSED),
)

FOLDER_REPORTED_METRICS = build_query(
    LINE_MESSAGES,
    REGISTRY,
    _ARRIVED,
    _filter_on_time(),
    CELLS,
    CURRENT_MODEL,
    f"""
SELECT {VECTOR_KEY}, {_reported_array("m")} AS metric_ids,
       {_reported_array("total * k")} AS sum_metric_values, {_reported_array("mean")} AS avg_metric_values,
       {_reported_array(scaled("total * k", "sum"))} AS sum_scaled, {_reported_array(scaled("mean", "avg"))} AS avg_scaled
FROM cells, model WHERE {IS_CLOSED} GROUP BY ALL""",
)

FOLDER_ALIGNMENTS = build_query(
    f"reported AS ({FOLDER_REPORTED_METRICS})",
    f"aligned AS ({FOLDER_VECTORS})",
    "FROM reported JOIN aligned USING (metric_group_uid, window_start, window_end)",
)

FOLDER_VECTORS_OF_TWO_RUNS = build_query(
    LINE_MESSAGES,
    REGISTRY,
    _ARRIVED,
    _first_run_watermark("file_no <= 5"),
    _filter_on_time(also=f"file_no <= 5 OR NOT {_CLOSED_IN_FIRST_RUN}"),
    CELLS,
    f"slots AS (WITH {slots()} SELECT *, if({_CLOSED_IN_FIRST_RUN}, 1, 2) AS run_no FROM slots)",
    CURRENT_MODEL,
    scaled_vectors(IS_CLOSED, last=", run_no"),
)

FOLDER_CORRECTIONS = build_query(
    f"written AS ({FOLDER_VECTORS})",
    f"complete AS ({build_query(LINE_MESSAGES, REGISTRY, WINDOWED, _SLOTS_AND_MODEL, scaled_vectors())})",
    """
SELECT complete.*, if(written.window_end IS NULL, 'missing', 'revised') AS correction
FROM complete LEFT JOIN written USING (metric_group_uid, window_start)
WHERE correction = 'missing' OR list_bool_or([
    abs(pair[1] - pair[2]) > 1e-9 * (1 + abs(pair[1]))
    FOR pair IN list_zip(complete.sum_scaled_prepared || complete.avg_scaled_prepared,
                         written.sum_scaled_prepared || written.avg_scaled_prepared)
])""",
)

SLIDING_TOPIC_VECTORS = build_query(
    TOPIC_MESSAGES,
    REGISTRY,
    _ARRIVED,
    """
kept AS (
    SELECT * REPLACE (w - back AS w, w - back + 15000000 AS e)
    FROM (SELECT *, unnest([0, 5000000, 10000000]) AS back FROM arrived)
)""",
    _SLOTS_AND_MODEL,
    scaled_vectors(IS_CLOSED),
)

CONFORMED_TOPIC_VECTORS = build_query(
    json_messages("topic_records", "try(decode(payload))", "sent"),
    conformed("SELECT DISTINCT g, m, t, v FROM sent"),
    REGISTRY,
    WINDOWED,
    _SLOTS_AND_MODEL,
    scaled_vectors(IS_CLOSED),
)

TOPIC_VECTOR_RECORDS = build_query(
    _TOPIC_BACKLOG, scaled_vectors(IS_CLOSED, first="g AS record_key,")
)

TOPIC_VECTORS_OF_PLAIN_SUMS = build_query(
    _TOPIC_BACKLOG, scaled_vectors(IS_CLOSED, total="total", placeholder=-9999.0)
)

TOPIC_VECTORS_CLOSED_AND_OPEN = build_query(
    _TOPIC_BACKLOG,
    scaled_vectors(IS_CLOSED, last=", false AS was_open")
    + " UNION ALL "
    + scaled_vectors(f"NOT {IS_CLOSED}", last=", true"),
)

AVRO_VECTORS = build_query(
    avro_messages(), REGISTRY, WINDOWED, _SLOTS_AND_MODEL, scaled_vectors(IS_CLOSED)
)

TOPIC_VECTORS_BY_INTERVAL = build_query(
    TOPIC_MESSAGES,
    REGISTRY,
    WINDOWED_BY_INTERVAL,
    _SLOTS_AND_MODEL,
    scaled_vectors(IS_CLOSED),
)

TOPIC_VECTORS_OF_TWO_MODELS = build_query(
    TOPIC_MESSAGES,
    REGISTRY,
    _ARRIVED,
    _first_run_watermark(f"received < {CUTOFF}"),
    f"kept AS (FROM arrived WHERE received < {CUTOFF} OR NOT {_CLOSED_IN_FIRST_RUN})",
    CELLS,
    slots(),
    "model AS (SELECT *, min(model_id) OVER () AS oldest, max(model_id) OVER () AS newest FROM scaler_models)",
    scaled_vectors(
        f"{IS_CLOSED} AND model_id = if({_CLOSED_IN_FIRST_RUN}, oldest, newest)",
        last=", model_id",
    ),
)

LIVE_VECTOR_RECORDS = build_query(
    TOPIC_MESSAGES,
    REGISTRY,
    f"arrived AS (WITH {WINDOWED} SELECT *, {_arrival_period('received')} AS step FROM kept)",
    _filter_on_time(steps_back=1),
    _SLOTS_AND_MODEL,
    scaled_vectors(IS_CLOSED, first="g AS record_key,"),
)

VECTORS_WITH_CHANGING_REGISTRY = build_query(
    TOPIC_MESSAGES,
    f"""
versions AS (
    SELECT metric_group_uid AS g, metrics, 0 AS since, NULL AS changed_at, NULL AS update_id FROM group_registry
    UNION ALL
    SELECT metric_group_uid, if(is_delete, NULL, metrics), {_arrival_period("epoch_us(changed_at)")}, changed_at, update_id
    FROM registry_updates
), timed AS (
    SELECT {_arrival_period("received")} AS step, g, m, t, v, {floor_to("t", 5_000_000)} AS w, w + 5000000 AS e
    FROM messages WHERE t IS NOT NULL
), registry AS (
    SELECT step, g, w, {layout_of("metrics")} AS layout, len(metrics) AS k
    FROM (SELECT DISTINCT g, w FROM timed) JOIN versions USING (g) JOIN range(3) AS steps(step) ON since <= step
    WHERE (epoch_us(changed_at) > w) IS NOT TRUE
    QUALIFY row_number() OVER (PARTITION BY step, g, w ORDER BY changed_at DESC NULLS LAST, update_id DESC) = 1
            AND k > 0
), arrived AS (
    SELECT timed.* FROM timed JOIN registry USING (step, g, w)
), watermarks AS (SELECT step, max(t) - 30000000 AS watermark FROM arrived GROUP BY step)""",
    _filter_on_time(steps_back=1),
    """
cells AS (
    SELECT g, m, w, e, layout, k, count(v) AS n, sum(v) AS total, avg(v) AS mean
    FROM (SELECT * REPLACE ((SELECT min(watermarks.step) FROM watermarks WHERE e <= watermark) AS step) FROM kept)
    JOIN registry USING (step, g, w) GROUP BY ALL
)""",
    slots(),
    CURRENT_MODEL,
    scaled_vectors(),
)
