"""Tests that payloads decode to typed messages and malformed ones (synthetic here) never fail a job."""

import json
import math
from datetime import datetime

import pytest

from metric_windows import AvroMessages, JsonMessages
from metric_windows.columns import EVENT_TIME, MESSAGE_COLUMNS
from metric_windows.operators.decode import map_log_to_messages
from metric_windows.operators.quality import validate_lines, profile_schema
from metric_windows.operators.records import with_avro_payload
from tests.builders import (
    encode_avro_long,
    encode_avro_message,
    avro_string,
    make_json_line,
    registry,
    collect_sorted_rows,
    table,
    time_text,
)

NULL_ROW = (None, None, None, None)


def decode_messages(
    spark, bodies, message_format=JsonMessages(), columns=MESSAGE_COLUMNS
):
    payloads = [body.encode() if isinstance(body, str) else body for body in bodies]
    records_df = table(spark, enumerate(payloads), "i int, body binary")
    return [
        row[1:]
        for row in collect_sorted_rows(
            message_format.decode(records_df, "body"), "i", *columns
        )
    ]


def test_json_decoding_ignores_formatting_and_extra_fields(spark):
    body = ' {"metric_value": 4.5e1, "x": {"metric_uid": "no"},\r\n"metric_uid": "\\u00e9 ", "metric_group_uid": ""}'
    assert decode_messages(spark, [body, make_json_line("g", "m", 3, 45)]) == [
        ("", "é ", None, 45.0),
        ("g", "m", 3, 45.0),
    ]


def test_malformed_or_non_object_json_decodes_to_nulls(spark):
    line = make_json_line("g", "m", 3, 1.5)
    bodies = [
        None,
        "",
        " ",
        "null",
        "7",
        '"text"',
        f"[{line}]",
        line[:-1],
        line[:40],
        "WARN no disk",
        b"\xff\x00\x9c",
    ]
    assert decode_messages(spark, bodies) == [NULL_ROW] * len(bodies)


def test_non_numeric_value_preserves_other_fields(spark):
    values = ["12.5", "NaN", "Infinity", "", True, None, [1.0], {"v": 1.0}]
    value_first_bodies = [
        json.dumps({"metric_value": value, "metric_uid": "m"}) for value in values
    ]
    assert decode_messages(
        spark, [make_json_line("g", "m", 3, value) for value in values]
    ) == [("g", "m", 3, None)] * len(values)
    assert decode_messages(spark, value_first_bodies) == [
        (None, "m", None, None)
    ] * len(values)


def test_numeric_ids_decode_as_strings(spark):
    assert decode_messages(spark, [make_json_line(4711, 2.5, 0, 1)]) == [
        ("4711", "2.5", 0, 1.0)
    ]


def test_event_time_requires_valid_timestamp_with_whole_seconds_and_timezone(
    unusual_spark,
):
    expected = {
        "2025-04-01T00:00:07Z": 7,
        "2025-04-01T01:00:07+01": 7,
        "2025-03-31T20:30:07-0330": 7,
        "2025-04-01T01:00:07+01:00": None,
        "2025-04-01T00:00:07.5Z": None,
        "2025-04-01T00:00:07": None,
        "2025-04-01 00:00:07Z": None,
        "2025-04-01T00:00:07Z\n": None,
        "2025-02-30T00:00:07Z": None,
        "2025-04-01T24:00:00Z": None,
        "2025-04-01T00:00:07+99": None,
        "1743465607": None,
    }
    bodies = [json.dumps({EVENT_TIME: text}) for text in expected]
    assert decode_messages(unusual_spark, bodies, columns=[EVENT_TIME]) == [
        (seconds,) for seconds in expected.values()
    ]


def test_schema_inferred_from_integer_example_decodes_floats(spark):
    message_format = JsonMessages(make_json_line(1, 2, 0, 45))
    assert decode_messages(
        spark, [make_json_line("g", "m", 3, 45.7)], message_format
    ) == [("g", "m", 3, 45.7)]


def test_rejects_schema_missing_required_fields(spark):
    with pytest.raises(ValueError, match="lacks the fields event_time, metric_value"):
        decode_messages(
            spark, [], JsonMessages('{"metric_group_uid": "g", "metric_uid": "m"}')
        )
    with pytest.raises(ValueError, match="lacks the fields"):
        AvroMessages('{"type": "record", "name": "Other", "fields": []}')


def test_avro_bodies_are_decoded_or_flagged_as_malformed(spark):
    valid_body = encode_avro_message("g" * 300, "é", time_text(3), -math.inf)
    malformed_bodies = [
        None,
        b"",
        valid_body[:-1],
        valid_body[:1],
        make_json_line("g", "m", 3, 1.0),
        encode_avro_long(2**40),
        b"\xff" * 30,
    ]
    bodies = [
        valid_body,
        valid_body + b"later bytes",
        encode_avro_message("", "m", "noon", 1.5),
        *malformed_bodies,
    ]
    assert decode_messages(
        spark, bodies, AvroMessages(), [*MESSAGE_COLUMNS, "is_malformed"]
    ) == [
        *[("g" * 300, "é", 3, -math.inf, False)] * 2,
        ("", "m", None, 1.5, False),
        *[(*NULL_ROW, True)] * len(malformed_bodies),
    ]


def test_invalid_utf8_in_avro_id_is_replaced(spark):
    body = encode_avro_message("g?", "m", time_text(3), 2.0).replace(b"?", b"\xff")
    assert decode_messages(spark, [body], AvroMessages()) == [("g\ufffd", "m", 3, 2.0)]


def test_avro_decoding_uses_declared_schema(spark):
    field_types = {
        "metric_value": "long",
        "unit": ["null", "string"],
        "event_time": "string",
        "metric_uid": "string",
        "metric_group_uid": "string",
    }
    schema = {
        "type": "record",
        "name": "Other",
        "fields": [{"name": n, "type": t} for n, t in field_types.items()],
    }
    encoded_strings = b"".join(map(avro_string, (time_text(3), "m", "g")))
    bodies = [
        encode_avro_long(-70) + encode_avro_long(0) + encoded_strings,
        encode_avro_long(9) + encode_avro_long(1) + avro_string("kg") + encoded_strings,
    ]
    assert decode_messages(spark, bodies, AvroMessages(json.dumps(schema))) == [
        ("g", "m", 3, -70.0),
        ("g", "m", 3, 9.0),
    ]


def test_transcoding_preserves_timestamp_string_and_skips_incomplete_messages(spark):
    line_with_tz_offset = make_json_line("g", "é", 3603, 2).replace("Z", "+01")
    incomplete_lines = [
        make_json_line("g", None, 3, 2),
        make_json_line("g", "m", None, 2),
    ]
    lines_df = table(
        spark, enumerate([line_with_tz_offset, *incomplete_lines]), "i int, line string"
    )
    assert collect_sorted_rows(
        with_avro_payload(JsonMessages().decode(lines_df, "line")), "i", "payload"
    ) == [
        (0, encode_avro_message("g", "é", "2025-04-01T01:00:03+01", 2.0)),
        (1, None),
        (2, None),
    ]


def test_log_timestamps_without_timezone_are_treated_as_utc(unusual_spark):
    row = (7, "click", datetime(2025, 4, 1, 0, 0, 3, 250_000), 2)
    log_df = table(
        unusual_spark, [row], "user int, kind string, ts timestamp_ntz, n int"
    )
    assert collect_sorted_rows(
        map_log_to_messages(log_df, "user", "kind", "ts", "n")
    ) == [("7", "click", 3.25, 2.0)]


def test_validation_reports_first_matching_rejection_reason(spark):
    expected_reasons = {
        "[]": "malformed",
        "{}": "no_group",
        make_json_line("G", None, None, None): "unregistered_group",
        make_json_line("empty", "m", 0, 1): "unregistered_group",
        make_json_line("g", None, None, None): "bad_time",
        make_json_line("g", None, 0, None): "no_metric",
        make_json_line("g", "m ", 0, None): "unlisted_metric",
        make_json_line("g", "m", 0, "1"): "no_value",
        make_json_line("g", "m", 0, 1.5).replace("1.5", "1e999"): "no_value",
        make_json_line("g", "m", 0, -999999): None,
    }
    validated_df = validate_lines(
        table(spark, zip(expected_reasons), "line string"),
        registry(spark, g=["m"], empty=[]),
    )
    assert dict(collect_sorted_rows(validated_df, "line", "reason")) == expected_reasons


def test_schema_profile_counts_top_level_fields_by_type(spark):
    lines = [
        (2, '{"metric_value": 1, "tags": {"a": 1}}'),
        (1, '{"metric_value": "1"}'),
        (3, '{"metric_value": 2.5}'),
    ]
    profile_df = profile_schema(
        table(
            spark, [*lines, (4, "{}"), (5, "[1]"), (6, "")], "file_no int, line string"
        )
    )
    assert collect_sorted_rows(profile_df) == [
        ("", "malformed", 2, 5, False),
        ("metric_value", "number", 2, 2, True),
        ("metric_value", "string", 1, 1, False),
        ("tags", "object", 1, 2, False),
    ]
