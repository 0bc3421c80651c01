"""SQL fragments for the DuckDB reference queries that define each job's expected output independently of Spark.

The queries favor readability over speed; the tests compare job output against them. In the CTEs, ``g`` is
the group, ``m`` the metric, ``v`` the value if finite, ``t`` the event time, and ``w`` and ``e`` the window
start and end. Timestamps are microseconds since the epoch.
"""

WINDOW = "make_timestamp(w) AS window_start, make_timestamp(e) AS window_end"
VECTOR_KEY = f"g AS metric_group_uid, {WINDOW}"
CELL_KEY = f"g AS metric_group_uid, m AS metric_uid, {WINDOW}"
CELL = f"{CELL_KEY}, n AS n_values, total AS sum_metric_value, mean AS avg_metric_value"
MESSAGE = "g AS metric_group_uid, m AS metric_uid, make_timestamp(t) AS event_time, raw AS metric_value"
CUTOFF = "epoch_us(TIMESTAMP '2025-04-01')"


def build_query(*parts: str) -> str:
    """Build a ``WITH`` statement from CTEs followed by the final query."""
    return (
        "WITH "
        + ",\n".join(part.strip() for part in parts[:-1])
        + "\n"
        + parts[-1].strip()
    )


def floor_to(micros: str, width: str | int) -> str:
    return f"({micros} - (({micros} % {width}) + {width}) % {width})"


def layout_of(metrics: str) -> str:
    return f"list_sort(list_distinct(coalesce({metrics}, [])))"


REGISTRY = f"""
registry AS (
    SELECT metric_group_uid AS g, {layout_of("metrics")} AS layout, len(metrics) AS k,
           if(agg_interval_ms > 0, agg_interval_ms, 5000) AS interval_ms
    FROM group_registry WHERE len(metrics) > 0
)"""

CURRENT_MODEL = "model AS (FROM scaler_models ORDER BY model_id DESC LIMIT 1)"

READINGS = """
messages AS (
    SELECT reading_id, metric_group_uid AS g, metric_uid AS m, epoch_us(event_time) AS t, metric_value AS raw,
           if(isfinite(metric_value), metric_value, NULL) AS v, epoch_us(received_at) AS received
    FROM metric_readings
)"""

_INSTANT = r"""
    CASE WHEN regexp_full_match(time_text, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(Z|[+-]\d\d(\d\d)?)') THEN
        epoch_us(try_strptime(time_text[:19], '%Y-%m-%dT%H:%M:%S'))
        - if(time_text[20] = '-', -1, 1) * 60000000
          * (60 * coalesce(try_cast(time_text[21:22] AS BIGINT), 0) + coalesce(try_cast(time_text[23:] AS BIGINT), 0))
    END"""


def json_messages(table: str, json_expr: str, name: str = "messages") -> str:
    return f"""
{name} AS MATERIALIZED (
    SELECT *, body ->> '$.metric_group_uid' AS g, body ->> '$.metric_uid' AS m,
           body ->> '$.event_time' AS time_text, {_INSTANT} AS t,
           CASE WHEN json_type(body, '$.metric_value') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                THEN try_cast(body ->> '$.metric_value' AS DOUBLE) END AS raw,
           if(isfinite(raw), raw, NULL) AS v
    FROM (SELECT *, if(json_type(parsed) = 'OBJECT', parsed, NULL) AS body
          FROM (SELECT *, try_cast({json_expr} AS JSON) AS parsed FROM {table}))
)"""


def swap_byte_order(hex_expr: str) -> str:
    """Build an expression that reverses the byte order of a 16-digit hex string."""
    return " || ".join(f"{hex_expr}[{start}:{start + 1}]" for start in range(15, 0, -2))


def _read_avro_string(source: str, name: str) -> str:
    """Consume one Avro string from the hex-encoded ``rest`` column, setting ``rest`` to null if none can be read."""
    return f"""(
        SELECT * EXCLUDE (rest, head, zigzag), rest[len(head) + 1:len(head) + zigzag] AS {name},
               if(zigzag % 2 = 0 AND len(head) + zigzag <= len(rest), rest[len(head) + zigzag + 1:], NULL) AS rest
        FROM (SELECT *, regexp_extract(rest, '^(?:[89A-F].){{0,4}}[0-7].') AS head,
                     list_sum([(('0x' || head[2 * i + 1:2 * i + 2])::BIGINT & 127) << (7 * i)
                               FOR i IN range(len(head) // 2)])::BIGINT AS zigzag
              FROM {source}))"""


def avro_messages(name: str = "messages") -> str:
    subquery = "(SELECT *, hex(payload) AS rest FROM avro_records)"
    for field in ("group_digits", "metric_digits", "time_digits"):
        subquery = _read_avro_string(subquery, field)
    return f"""
{name} AS MATERIALIZED (
    SELECT partition_no, record_offset, coalesce(len(rest) < 16, true) AS is_malformed,
           if(is_malformed, NULL, try(decode(unhex(group_digits)))) AS g,
           if(is_malformed, NULL, try(decode(unhex(metric_digits)))) AS m,
           if(is_malformed, NULL, try(decode(unhex(time_digits)))) AS time_text, {_INSTANT} AS t,
           if(is_malformed, NULL, try(unhex({swap_byte_order("rest")})::BIT::DOUBLE)) AS raw,
           if(isfinite(raw), raw, NULL) AS v
    FROM {subquery}
)"""


LINE_MESSAGES = json_messages(
    "(SELECT *, dense_rank() OVER (ORDER BY file_no) AS step FROM file_lines)", "line"
)
TOPIC_MESSAGES = json_messages(
    "(SELECT *, epoch_us(received_at) AS received FROM topic_records)",
    "try(decode(payload))",
)


def conformed(source: str) -> str:
    """Build a ``messages`` CTE by applying the range rules to the ``source`` query."""
    return f"""
checked AS (
    SELECT *, if((min_value > max_value) IS NOT TRUE AND (v < min_value OR v > max_value), on_violation, '') AS action
    FROM ({source}) LEFT JOIN value_rules ON m = metric_uid
), messages AS (
    SELECT g, m, t, CASE action WHEN 'clamp' THEN least(greatest(v, min_value), max_value)
                                WHEN 'blank' THEN NULL ELSE v END AS v
    FROM checked WHERE action <> 'drop'
)"""


def kept(
    condition: str = "true", width: str | int = 5_000_000, name: str = "kept"
) -> str:
    """Build a CTE that assigns windows to timestamped messages from registered groups, filtered by ``condition``."""
    return f"""
{name} AS (
    SELECT *, {floor_to("t", width)} AS w, w + {width} AS e
    FROM messages JOIN registry USING (g) WHERE t IS NOT NULL AND {condition}
)"""


WINDOWED = kept()
WINDOWED_ACTIVE = kept("v IS NOT NULL AND list_contains(layout, m)")
WINDOWED_BY_INTERVAL = kept(width="(interval_ms::BIGINT * 1000)")
IS_CLOSED = "e <= (SELECT max(t) FROM kept) - 30000000"

CELLS = """
cells AS (SELECT g, m, w, e, layout, k, count(v) AS n, sum(v) AS total, avg(v) AS mean FROM kept GROUP BY ALL)"""

REGISTERED_CELLS = ",".join([READINGS, REGISTRY, WINDOWED, CELLS])
ACTIVE_CELLS = ",".join([READINGS, REGISTRY, WINDOWED_ACTIVE, CELLS])


def slots(cells: str = "cells") -> str:
    """Build a CTE with one row per window and layout position. An empty layout yields one row with a null metric."""
    return f"""
slots AS (
    FROM (SELECT *, unnest(if(layout = [], [NULL], layout)) AS m FROM (SELECT DISTINCT g, w, e, layout, k FROM {cells}))
    LEFT JOIN (SELECT * EXCLUDE (e, layout, k) FROM {cells} WHERE n > 0) USING (g, w, m)
)"""


def vector(value: str, placeholder: float = -999999.0) -> str:
    """Build an aggregate expression over ``slots`` that collects one value per layout position."""
    return f"coalesce(list(if(n IS NULL, {placeholder}, {value}) ORDER BY m) FILTER (m IS NOT NULL), [])"


def scaled(value: str, feature: str) -> str:
    return f"if({feature}_std <> 0, ({value} - {feature}_mean) / {feature}_std, 0)"


def z_score(value: str, window_spec: str, default: str = "0") -> str:
    stddev = f"stddev_samp({value}) OVER {window_spec}"
    return f"if({stddev} >= 1e-9, ({value} - avg({value}) OVER {window_spec}) / {stddev}, {default})"


def scaled_vectors(
    condition: str = "true",
    total: str = "total * k",
    placeholder: float = -999999.0,
    first: str = "",
    last: str = "",
) -> str:
    """Build a vector job's final query over ``slots`` and ``model``; ``first``/``last`` prepend/append columns."""
    return f"""
SELECT {first} {VECTOR_KEY}, layout AS sorted_metric_ids,
       {vector(scaled(total, "sum"), placeholder)} AS sum_scaled_prepared,
       {vector(scaled("mean", "avg"), placeholder)} AS avg_scaled_prepared {last}
FROM slots, model WHERE {condition} GROUP BY ALL"""
