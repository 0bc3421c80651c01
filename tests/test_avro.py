"""Test the batch Avro codec against a per-record reference encoder and the Avro library bundled with Spark."""

import json
import struct

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from metric_windows import Encoding
from metric_windows.functions.avro import decode_batch, encode_batch, to_spark_type
from metric_windows.operators.records import (
    VECTOR_SCHEMA,
    avro_schema,
    from_records,
    to_records,
)
from tests.builders import timestamp_at, encode_avro_long, avro_string, table

SCHEMA = {
    "type": "record",
    "name": "Sample",
    "fields": [
        {"name": "number", "type": "long"},
        {"name": "words", "type": {"type": "array", "items": "string"}},
        {"name": "value", "type": "double"},
    ],
}
RECORDS = st.fixed_dictionaries(
    {
        "number": st.integers(-(2**63), 2**63 - 1),
        "words": st.lists(st.text()),
        "value": st.floats(allow_nan=False),
    }
)
VECTORS = [
    (
        "é",
        {"start": timestamp_at(0), "end": timestamp_at(5)},
        ["a", "b"],
        [1.5, -999999.0],
        [0.25, 2.0],
    ),
    ("", {"start": timestamp_at(-5), "end": timestamp_at(0)}, [], [], []),
]
deterministic_settings = settings(deadline=None, derandomize=True, database=None)


def encode_one(record: dict | None) -> bytes | None:
    if record is None:
        return None
    words = record["words"]
    block = (
        encode_avro_long(len(words)) + b"".join(map(avro_string, words))
        if words
        else b""
    )
    return (
        encode_avro_long(record["number"])
        + block
        + b"\0"
        + struct.pack("<d", record["value"])
    )


@deterministic_settings
@given(st.lists(st.none() | RECORDS))
def test_batch_codec_matches_per_record_encoding(records):
    payloads = pa.array(map(encode_one, records), pa.binary())
    decoded = decode_batch(payloads, SCHEMA)
    assert decoded.to_pylist() == records
    assert encode_batch(decoded, SCHEMA).to_pylist() == payloads.to_pylist()


@deterministic_settings
@given(RECORDS)
def test_truncated_records_decode_to_null_without_affecting_valid_records(record):
    payload = encode_one(record)
    payloads = pa.array([payload[:size] for size in range(len(payload) + 1)])
    assert decode_batch(payloads, SCHEMA).to_pylist() == [None] * len(payload) + [
        record
    ]


@deterministic_settings
@given(st.lists(st.binary(max_size=40)), RECORDS)
def test_random_payloads_do_not_fail_batch_decoding(random_payloads, record):
    assert (
        decode_batch(pa.array([*random_payloads, encode_one(record)]), SCHEMA)[
            -1
        ].as_py()
        == record
    )


def test_decodes_multi_block_arrays_with_optional_block_sizes():
    blocks = (
        encode_avro_long(-1)
        + encode_avro_long(2)
        + avro_string("a")
        + encode_avro_long(1)
        + avro_string("b")
        + b"\0"
    )
    payload = encode_avro_long(1) + blocks + struct.pack("<d", 2.0)
    assert decode_batch(pa.array([payload]), SCHEMA).to_pylist() == [
        {"number": 1, "words": ["a", "b"], "value": 2.0}
    ]


def test_unsupported_types_are_rejected_before_job_starts():
    with pytest.raises(ValueError, match="unsupported Avro type"):
        to_spark_type({"type": "map", "values": "string"})


@pytest.mark.parametrize("encoding", Encoding)
def test_vector_records_round_trip(unusual_spark, encoding):
    vectors_df = table(unusual_spark, VECTORS, VECTOR_SCHEMA)
    decoded_rows = (
        from_records(to_records(vectors_df, encoding), encoding).toArrow().to_pylist()
    )
    assert [tuple(row.values()) for row in decoded_rows] == [
        (vector[0], *vector) for vector in VECTORS
    ]


def test_java_avro_library_decodes_vector_records(spark):
    vectors_df = table(spark, VECTORS[:1], VECTOR_SCHEMA)
    payload = to_records(vectors_df, Encoding.AVRO).first()["value"]
    avro = spark._jvm.org.apache.avro
    reader = avro.generic.GenericDatumReader(
        avro.Schema.Parser().parse(avro_schema(vectors_df.schema))
    )
    record = reader.read(
        None, avro.io.DecoderFactory.get().binaryDecoder(bytearray(payload), None)
    )
    assert json.loads(record.toString()) == {
        "metric_group_uid": "é",
        "window": {
            "start": timestamp_at(0).timestamp() * 1e6,
            "end": timestamp_at(5).timestamp() * 1e6,
        },
        "sorted_metric_ids": ["a", "b"],
        "sum_scaled_prepared": [1.5, -999999.0],
        "avg_scaled_prepared": [0.25, 2.0],
    }
