"""Convert between Spark structs and the headerless Avro records used in broker messages.

Spark's ``from_avro`` and ``to_avro`` require a module that PySpark doesn't bundle. These replacements need only
Arrow and NumPy. They are vectorized over each batch, field by field, with no per-record Python overhead.

Supported types: records, arrays, strings, bytes, ints, longs, floats, doubles and microsecond timestamps.
Decoding also supports unions of null with one of these types.
"""

import json

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from metric_windows.functions.workers import register_pickle_by_value

register_pickle_by_value(__name__)

# Spark's data source for Avro container files. The short name "avro" requires the unbundled module.
AVRO_FILE_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"

_TIMESTAMP = "timestamp-micros"
_SPARK_TYPES = {
    "string": StringType(),
    "bytes": BinaryType(),
    "int": IntegerType(),
    "long": LongType(),
    "float": FloatType(),
    "double": DoubleType(),
    _TIMESTAMP: TimestampType(),
}
_VARINT_TYPES = {
    "int": pa.int32(),
    "long": pa.int64(),
    _TIMESTAMP: pa.timestamp("us", "UTC"),
}
_FLOAT_TYPES = {"float": np.dtype("<f4"), "double": np.dtype("<f8")}
_MAX_VARINT_BYTES = 10


def decode_avro(payload: Column | str, schema: str) -> Column:
    """Decode an Avro payload into a struct. Return null if it is null, truncated or contains a negative length."""
    parsed_schema = json.loads(schema)

    @F.arrow_udf(to_spark_type(parsed_schema))
    def from_avro(payloads: pa.Array) -> pa.Array:
        return decode_batch(payloads, parsed_schema)

    return from_avro(payload)


def encode_avro(struct: Column, schema: str) -> Column:
    """Encode a struct as an Avro record; null structs stay null. Fields are matched by name and must not be null."""
    parsed_schema = json.loads(schema)

    @F.arrow_udf(BinaryType())
    def to_avro(structs: pa.Array) -> pa.Array:
        return encode_batch(structs, parsed_schema)

    return to_avro(struct)


def decode_batch(payloads: pa.Array, parsed_schema: dict) -> pa.Array:
    """Decode one Arrow batch using a parsed schema. See ``decode_avro``."""
    reader = _BatchReader(payloads)
    row_indices = np.arange(len(payloads))
    records = reader.read(parsed_schema, row_indices)
    return records.take(pa.array(row_indices, mask=reader.failed))


def encode_batch(structs: pa.Array, parsed_schema: dict) -> pa.Array:
    """Encode one Arrow batch using a parsed schema. See ``encode_avro``."""
    valid_mask = structs.is_valid().to_numpy(zero_copy_only=False)
    return _scatter(_write(parsed_schema, structs.filter(valid_mask)), valid_mask)


def to_spark_type(avro_type) -> DataType:
    """Convert a parsed Avro schema to a Spark type."""
    type_name = _get_type_name(avro_type)
    if type_name == "record":
        return StructType(
            [
                StructField(f["name"], to_spark_type(f["type"]))
                for f in avro_type["fields"]
            ]
        )
    if type_name == "array":
        return ArrayType(to_spark_type(avro_type["items"]))
    if type_name == "optional":
        return to_spark_type(avro_type[1 - avro_type.index("null")])
    if type_name not in _SPARK_TYPES:
        raise ValueError(f"unsupported Avro type: {avro_type}")
    return _SPARK_TYPES[type_name]


def to_avro_type(data_type: DataType, name: str):
    """Convert a Spark type to a parsed Avro schema with all fields required. ``name`` is a struct's record name."""
    if isinstance(data_type, StructType):
        fields = [
            {"name": f.name, "type": to_avro_type(f.dataType, f"{name}_{f.name}")}
            for f in data_type
        ]
        return {"type": "record", "name": name, "fields": fields}
    if isinstance(data_type, ArrayType):
        return {"type": "array", "items": to_avro_type(data_type.elementType, name)}
    for type_name, spark_type in _SPARK_TYPES.items():
        if data_type == spark_type:
            return (
                {"type": "long", "logicalType": type_name}
                if type_name == _TIMESTAMP
                else type_name
            )
    raise ValueError(f"no Avro type for {data_type.simpleString()}")


def _get_type_name(avro_type) -> str:
    if isinstance(avro_type, list):
        return "optional" if len(avro_type) == 2 and "null" in avro_type else "union"
    if isinstance(avro_type, dict):
        return (
            _TIMESTAMP
            if avro_type.get("logicalType") == _TIMESTAMP
            else avro_type["type"]
        )
    return avro_type


def _sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)


def _build_binary_array(data: np.ndarray, sizes: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(_sizes_to_offsets(sizes)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(sizes), buffers)


def _scatter(values: pa.Array, valid_mask: np.ndarray) -> pa.Array:
    """Scatter ``values`` to the positions where ``valid_mask`` is true, filling the rest with null."""
    return values.take(pa.array(np.cumsum(valid_mask) - 1, mask=~valid_mask))


class _BatchReader:
    """Vectorized decoder with one cursor per payload. Methods advance the given rows' cursors and flag failures."""

    def __init__(self, payloads: pa.Array):
        payloads = payloads.cast(pa.large_binary())
        _, offsets, data = payloads.buffers()
        bounds = np.frombuffer(offsets, np.int64)[payloads.offset :][
            : len(payloads) + 1
        ]
        # The padding lets failed cursors read one more value without a bounds check.
        self.data = np.append(
            np.frombuffer(data or b"", np.uint8), np.zeros(8, np.uint8)
        )
        self.cursor = bounds[:-1].copy()
        self.end = bounds[1:]
        self.failed = payloads.is_null().to_numpy(zero_copy_only=False, writable=True)

    def read(self, avro_type, row_indices: np.ndarray) -> pa.Array:
        type_name = _get_type_name(avro_type)
        if type_name == "record":
            fields = {
                f["name"]: self.read(f["type"], row_indices)
                for f in avro_type["fields"]
            }
            return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))
        if type_name == "array":
            return self._array(avro_type["items"], row_indices)
        if type_name == "optional":
            return self._optional(avro_type, row_indices)
        if type_name in _VARINT_TYPES:
            return pa.array(self._varint(row_indices)).cast(
                _VARINT_TYPES[type_name], safe=False
            )
        if type_name in _FLOAT_TYPES:
            dtype = _FLOAT_TYPES[type_name]
            starts, _ = self._advance(row_indices, dtype.itemsize)
            return pa.array(
                self.data[starts[:, None] + np.arange(dtype.itemsize)]
                .view(dtype)
                .ravel()
            )
        starts, sizes = self._advance(row_indices, self._varint(row_indices))
        content = self.data[
            np.repeat(starts - _sizes_to_offsets(sizes)[:-1], sizes)
            + np.arange(sizes.sum())
        ]
        return _build_binary_array(content, sizes).view(
            pa.string() if type_name == "string" else pa.binary()
        )

    def _advance(self, row_indices: np.ndarray, sizes) -> tuple[np.ndarray, np.ndarray]:
        starts = self.cursor[row_indices]
        self.failed[row_indices] |= (sizes < 0) | (
            sizes > self.end[row_indices] - starts
        )
        sizes = np.where(self.failed[row_indices], 0, sizes)
        self.cursor[row_indices] += sizes
        return starts, sizes

    def _varint(self, row_indices: np.ndarray) -> np.ndarray:
        zigzag = np.zeros(len(row_indices), np.uint64)
        pending = np.arange(len(row_indices))
        for byte_index in range(_MAX_VARINT_BYTES):
            byte = self.data[self._advance(row_indices[pending], 1)[0]]
            zigzag[pending] |= (byte & 0x7F).astype(np.uint64) << np.uint64(
                7 * byte_index
            )
            pending = pending[byte >= 0x80]
            if not len(pending):
                break
        self.failed[row_indices[pending]] = True
        return (zigzag >> np.uint64(1)).astype(np.int64) ^ -(
            zigzag & np.uint64(1)
        ).astype(np.int64)

    def _optional(self, branches: list, row_indices: np.ndarray) -> pa.Array:
        value_branch = 1 - branches.index("null")
        branch = self._varint(row_indices)
        self.failed[row_indices] |= (branch < 0) | (branch > 1)
        valid_mask = branch == value_branch
        return _scatter(
            self.read(branches[value_branch], row_indices[valid_mask]), valid_mask
        )

    def _array(self, item_type, row_indices: np.ndarray) -> pa.Array:
        """Decode all arrays one item position at a time. Avro stores items in count-prefixed blocks."""
        remaining_in_block = np.zeros(len(row_indices), np.int64)
        pending = np.arange(len(row_indices))
        parent_chunks, item_chunks = [], []
        while len(pending) or not item_chunks:
            at_block_start = pending[remaining_in_block[pending] == 0]
            counts = self._varint(row_indices[at_block_start])
            # A negative count is followed by the block's size in bytes, which isn't needed.
            self._varint(row_indices[at_block_start[counts < 0]])
            remaining_in_block[at_block_start] = np.abs(counts)
            pending = pending[
                (remaining_in_block[pending] != 0) & ~self.failed[row_indices[pending]]
            ]
            parent_chunks.append(pending)
            item_chunks.append(self.read(item_type, row_indices[pending]))
            remaining_in_block[pending] -= 1
        parent_indices = np.concatenate(parent_chunks)
        sorted_items = pa.concat_arrays(item_chunks).take(
            np.argsort(parent_indices, kind="stable")
        )
        return pa.ListArray.from_arrays(
            _sizes_to_offsets(np.bincount(parent_indices, minlength=len(row_indices))),
            sorted_items,
        )


def _write(avro_type, values: pa.Array) -> pa.Array:
    type_name = _get_type_name(avro_type)
    if values.null_count:
        raise ValueError(f"null where the Avro schema requires a {type_name}")
    if type_name == "record":
        return _concat(
            *(_write(f["type"], values.field(f["name"])) for f in avro_type["fields"])
        )
    if type_name == "array":
        sizes = pc.list_value_length(values).to_numpy()
        items = pa.ListArray.from_arrays(
            _sizes_to_offsets(sizes), _write(avro_type["items"], values.flatten())
        )
        terminator = pc.if_else(sizes > 0, b"\0", b"")
        return _concat(_write_varint(sizes), pc.binary_join(items, b""), terminator)
    if type_name in _VARINT_TYPES:
        return _write_varint(values.cast(pa.int64()).to_numpy())
    if type_name in _FLOAT_TYPES:
        floats = values.to_numpy().astype(_FLOAT_TYPES[type_name])
        return _build_binary_array(
            floats.view(np.uint8), np.full(len(floats), floats.itemsize)
        )
    if type_name in ("string", "bytes"):
        content = values.cast(pa.binary())
        return _concat(_write_varint(pc.binary_length(content).to_numpy()), content)
    raise ValueError(f"unsupported Avro type: {avro_type}")


def _write_varint(values: np.ndarray) -> pa.Array:
    values = values.astype(np.int64)
    zigzag = ((values << 1) ^ (values >> 63)).view(np.uint64)
    shifts = np.arange(
        0, max(int(zigzag.max(initial=0)).bit_length(), 1), 7, dtype=np.uint64
    )
    shifted = zigzag[:, None] >> shifts
    byte_mask = (shifted > 0) | (shifts == 0)
    encoded = np.where(shifted > 0x7F, shifted | 0x80, shifted).astype(np.uint8)
    return _build_binary_array(encoded[byte_mask], byte_mask.sum(axis=1))


def _concat(*parts: pa.Array) -> pa.Array:
    return pc.binary_join_element_wise(*parts, b"")
