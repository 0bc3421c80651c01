"""Encode documents as blocks of token ids for the n-gram model.

A token is a case-sensitive word or a run of punctuation. Its id is its 64-bit hash, so rare tokens stay distinct
and no vocabulary has to be built. Repetition is the only special case: once several consecutive tokens each repeat
one of the previous two, further repeats are encoded as the length of the run.
"""

import string
import struct

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metric_windows.functions.workers import register_pickle_by_value
from metric_windows.llm.batches import (
    Batches,
    split_bytes,
    map_batches,
    slices_by_size,
    flatten_text_bytes,
)
from metric_windows.llm.key_arrays import factorize

register_pickle_by_value(__name__)

BEGIN, END = 0, 1

# Tokens in a run of repeats use the run length as their id.
_SHORTEST_STREAK, _LONGEST_STREAK = 3, 15
_BLOCK_BYTES = 1 << 22
# Packed array header: byte width of the largest value, then payload size in bytes.
_HEADER_FORMAT = "<BI"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)
_HASH_BYTES = 8


def _build_byte_class_table(*char_classes: str) -> bytes:
    """Build a lookup table from each byte to its 1-based character class, or 0 if it has none."""
    table = np.zeros(256, np.uint8)
    for class_id, characters in enumerate(char_classes, start=1):
        table[list(characters.encode())] = class_id
    return table.tobytes()


_BYTE_CLASSES = _build_byte_class_table(string.whitespace, string.punctuation)
_WHITESPACE_CLASS = 1


def encode(texts: pa.Array) -> np.ndarray:
    """Encode texts as a flat array of token ids, appending ``END`` after each text."""
    data, byte_offsets = flatten_text_bytes(texts)
    tokens, starts = _split_tokens(data, byte_offsets)
    encoded = tokens.dictionary_encode()
    hashes = np.fromiter(
        map(
            xxhash.xxh3_64_intdigest, encoded.dictionary.to_numpy(zero_copy_only=False)
        ),
        np.uint64,
    )
    ids = hashes.clip(min=_LONGEST_STREAK + 1).take(encoded.indices.to_numpy())
    doc_offsets = np.searchsorted(starts, byte_offsets)
    run_lengths = _repeat_run_lengths(ids, doc_offsets)
    repeat_positions = np.flatnonzero(run_lengths >= _SHORTEST_STREAK)
    ids[repeat_positions] = run_lengths[repeat_positions].clip(max=_LONGEST_STREAK)
    return np.insert(ids, doc_offsets[1:], END)


def build_token_blocks(texts: DataFrame) -> DataFrame:
    """Encode rows of ``part``, ``doc`` and ``text`` into blocks of a few megabytes for the caller to persist.

    Each block has a unique ``block`` id, the integer ``part`` shared by its documents, and their ``doc`` values as
    ``docs``. Tokens are dictionary-encoded as two packed arrays: ``words`` holds the distinct ids and ``places``
    holds each token's index into ``words``.
    """
    schema = f"part long, docs array<{texts.schema['doc'].dataType.simpleString()}>, words binary, places binary"
    return map_batches(texts, _encode_blocks, schema).withColumn(
        "block", F.monotonically_increasing_id()
    )


def read_block(block: dict) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a block's token dictionary (``words``) and indices (``places``)."""
    return *unpack_arrays(block["words"], np.uint64), *unpack_arrays(
        block["places"], np.int32
    )


def pack_arrays(*arrays: np.ndarray) -> bytes:
    """Compress integer arrays one byte plane at a time, which works well for small values.

    High-order planes that are all zero are omitted. Hashes are incompressible and are stored raw.
    """
    compressor = zstandard.ZstdCompressor(level=1)
    parts = []
    for array in arrays:
        width = (
            int(array.view(f"u{array.itemsize}").max(initial=1)).bit_length() + 7
        ) // 8
        data = (
            array.tobytes()
            if width == _HASH_BYTES
            else _compress_array(array, width, compressor)
        )
        parts += [struct.pack(_HEADER_FORMAT, width, len(data)), data]
    return b"".join(parts)


def unpack_arrays(packed: bytes, *dtypes: type) -> list[np.ndarray]:
    decompressor = zstandard.ZstdDecompressor()
    remaining = memoryview(packed)
    arrays = []
    for dtype in dtypes:
        width, size = struct.unpack_from(_HEADER_FORMAT, remaining)
        data = remaining[_HEADER_BYTES : _HEADER_BYTES + size]
        remaining = remaining[_HEADER_BYTES + size :]
        is_uncompressed = width == _HASH_BYTES
        arrays.append(
            np.frombuffer(data, dtype).copy()
            if is_uncompressed
            else _decompress_array(data, width, dtype, decompressor)
        )
    return arrays


def _compress_array(
    array: np.ndarray, width: int, compressor: zstandard.ZstdCompressor
) -> bytes:
    stream = compressor.compressobj(width * len(array))
    parts = []
    for byte_idx in range(width):
        plane = (array >> 8 * byte_idx).astype(np.uint8)
        parts += [
            stream.compress(plane),
            stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK),
        ]
    return b"".join([*parts, stream.flush()])


def _decompress_array(
    data: memoryview, width: int, dtype: type, decompressor: zstandard.ZstdDecompressor
) -> np.ndarray:
    highest_plane, *lower_planes = np.frombuffer(
        decompressor.decompress(data), np.uint8
    ).reshape(width, -1)[::-1]
    array = highest_plane.astype(dtype)
    for plane in lower_planes:
        array <<= 8
        array |= plane
    return array


def _split_tokens(
    data: np.ndarray, byte_offsets: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Tokenize concatenated texts and return the tokens with their start offsets."""
    byte_classes = np.frombuffer(data.tobytes().translate(_BYTE_CLASSES), np.uint8)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = byte_classes[1:] != byte_classes[:-1]
    is_boundary[byte_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    is_token = byte_classes[boundaries[:-1]] != _WHITESPACE_CLASS
    return (
        split_bytes(data, boundaries[:-1]).filter(is_token),
        boundaries[:-1][is_token],
    )


def _repeat_run_lengths(tokens: np.ndarray, doc_offsets: np.ndarray) -> np.ndarray:
    """Count consecutive repeats ending at each token. A repeat equals one of the previous two tokens in its text."""
    positions = np.arange(len(tokens))
    positions_in_doc = positions - np.repeat(doc_offsets[:-1], np.diff(doc_offsets))
    is_repeat = np.zeros(len(tokens), bool)
    for lag in (1, 2):
        is_repeat[lag:] |= (tokens[lag:] == tokens[:-lag]) & (
            positions_in_doc[lag:] >= lag
        )
    return positions - np.maximum.accumulate(positions * ~is_repeat)


def _encode_blocks(batches: Batches) -> Batches:
    for batch in (
        input_batch[row_slice]
        for input_batch in batches
        for row_slice in slices_by_size(input_batch["text"], _BLOCK_BYTES)
    ):
        for part in batch["part"].unique().to_pylist():
            rows = batch.filter(pc.equal(batch["part"], part))
            docs = pa.ListArray.from_arrays([0, len(rows)], rows["doc"])
            unique_ids, indices = factorize(encode(rows["text"]))
            yield pa.record_batch(
                {
                    "part": [part],
                    "docs": docs,
                    "words": [pack_arrays(unique_ids)],
                    "places": [pack_arrays(indices)],
                }
            )
