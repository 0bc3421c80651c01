"""DuckDB reference queries that define the expected results of the jobs in ``messages``."""

from metric_windows.plans.common_sql import (
    LINE_MESSAGES,
    MESSAGE,
    READINGS,
    REGISTRY,
    TOPIC_MESSAGES,
    avro_messages,
    swap_byte_order,
    build_query,
)

DECODED_JSON_RECORDS = build_query(
    TOPIC_MESSAGES, f"SELECT partition_no, record_offset, {MESSAGE} FROM messages"
)

DECODED_AVRO_RECORDS = build_query(
    avro_messages(),
    f"SELECT partition_no, record_offset, {MESSAGE}, is_malformed FROM messages",
)


def _encode_avro_string(expr: str) -> str:
    remaining = f"((2 * strlen({expr})) >> shift)"
    varint = f"[printf('%02X', ({remaining} & 127) + if({remaining} > 127, 128, 0)) FOR shift IN range(0, 35, 7)"
    return (
        f"array_to_string({varint} IF shift = 0 OR {remaining} > 0], '') || hex({expr})"
    )


AVRO_PAYLOADS = build_query(
    LINE_MESSAGES,
    f"""
SELECT line_id, {_encode_avro_string("g")} || {_encode_avro_string("m")} || {_encode_avro_string("time_text")}
       || {swap_byte_order("hex(raw::BIT::BLOB)")} AS payload_hex
FROM messages WHERE g IS NOT NULL AND m IS NOT NULL AND t IS NOT NULL AND raw IS NOT NULL""",
)

SCHEMA_PROFILE = build_query(
    LINE_MESSAGES,
    """
fields AS (
    SELECT file_no, field.key AS field_name,
           CASE WHEN field.type = 'VARCHAR' THEN 'string'
                WHEN field.type IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN 'number'
                ELSE lower(field.type) END AS json_type
    FROM messages, json_each(body) AS field
    UNION ALL SELECT file_no, '', 'malformed' FROM messages WHERE body IS NULL
)""",
    """
SELECT field_name, json_type, count(*) AS n_lines, min(file_no) AS first_file_no,
       field_name IN ('metric_group_uid', 'metric_uid', 'event_time') AND json_type = 'string'
       OR field_name = 'metric_value' AND json_type = 'number' AS in_schema
FROM fields GROUP BY field_name, json_type""",
)

QUARANTINED_LINES = build_query(
    LINE_MESSAGES,
    REGISTRY,
    """
SELECT line_id, file_no, line,
       CASE WHEN body IS NULL THEN 'malformed'
            WHEN g IS NULL THEN 'no_group'
            WHEN layout IS NULL THEN 'unregistered_group'
            WHEN t IS NULL THEN 'bad_time'
            WHEN m IS NULL THEN 'no_metric'
            WHEN NOT list_contains(layout, m) THEN 'unlisted_metric'
            WHEN v IS NULL THEN 'no_value' END AS reason
FROM messages LEFT JOIN registry USING (g) WHERE reason IS NOT NULL""",
)

CONFORMED_VALUES = build_query(
    READINGS,
    """
checked AS (
    SELECT *, CASE WHEN v IS NULL THEN 'missing'
                   WHEN on_violation IS NULL THEN 'no_rule'
                   WHEN v BETWEEN coalesce(min_value, v) AND coalesce(max_value, v) THEN 'in_range'
                   WHEN on_violation = 'clamp' THEN 'clamped'
                   WHEN on_violation = 'blank' THEN 'blanked'
                   WHEN on_violation <> 'drop' THEN 'tolerated' END AS outcome
    FROM messages LEFT JOIN (FROM value_rules WHERE (min_value > max_value) IS NOT TRUE) ON m = metric_uid
)""",
    """
SELECT reading_id, g AS metric_group_uid, m AS metric_uid, make_timestamp(t) AS event_time,
       CASE outcome WHEN 'clamped' THEN least(greatest(v, min_value), max_value)
                    WHEN 'blanked' THEN NULL ELSE v END AS metric_value, outcome
FROM checked WHERE outcome IS NOT NULL""",
)

RULE_VIOLATIONS = build_query(
    READINGS,
    """
SELECT metric_uid, on_violation, is_void, count(v) AS n_values,
       count(*) FILTER (v < min_value AND NOT is_void) AS n_below,
       count(*) FILTER (v > max_value AND NOT is_void) AS n_above,
       (n_below + n_above) / nullif(n_values, 0) AS violation_share
FROM (SELECT *, (min_value > max_value) IS TRUE AS is_void FROM value_rules) LEFT JOIN messages ON m = metric_uid
GROUP BY metric_uid, on_violation, is_void""",
)

DUPLICATE_MESSAGES = build_query(
    TOPIC_MESSAGES,
    f"""
SELECT {MESSAGE}, count(*) AS n_copies,
       make_timestamp(min(received)) AS first_received, make_timestamp(max(received)) AS last_received
FROM messages WHERE g IS NOT NULL AND m IS NOT NULL AND t IS NOT NULL AND v IS NOT NULL
GROUP BY ALL HAVING n_copies > 1""",
)
