"""Helpers for processing Arrow batches in bounded-size chunks within a task."""

import itertools
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from metric_windows.functions.workers import register_pickle_by_value

register_pickle_by_value(__name__)

Batches = Iterable[pa.RecordBatch]

_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at 8 MiB unless already configured. Processing uses many times the input size in memory."""
    if spark.conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_CONF, "8m")


def map_batches(
    df: DataFrame, func: Callable[..., Batches], schema: str, **kwargs
) -> DataFrame:
    """Apply ``func(batches, **kwargs)`` to every partition."""

    def process_partition(batches: Batches) -> Batches:
        yield from func(batches, **kwargs)
        # Release unused memory, since this worker may sit idle while other stages need it.
        pa.default_memory_pool().release_unused()

    limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(process_partition, schema)


def iter_rows(batches: Batches) -> Iterator[dict]:
    """Iterate over batch rows as dicts. Intended for tables with a small number of large rows."""
    return itertools.chain.from_iterable(batch.to_pylist() for batch in batches)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_first)


def iter_runs(values: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Yield ``(value, slice)`` for each run of equal integers."""
    for start, end in itertools.pairwise(
        [*find_run_starts(values).tolist(), len(values)]
    ):
        yield int(values[start]), slice(start, end)


def flatten_text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets. Nulls are treated as empty strings."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_bytes(data: np.ndarray, starts: np.ndarray) -> pa.LargeBinaryArray:
    """Split ``data`` at the given start offsets without copying it."""
    offsets = np.append(starts, len(data)).astype(np.int64)
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(starts),
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def slices_by_size(texts: pa.Array, target_bytes: int) -> Iterator[slice]:
    """Return consecutive slices of about ``target_bytes`` bytes each, without splitting any text."""
    _, offsets = flatten_text_bytes(texts)
    return (chunk for _, chunk in iter_runs(offsets[:-1] // target_bytes))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit integers, using the SplitMix64 multipliers."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    return values
