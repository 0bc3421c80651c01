"""Pack tokenized documents into training sequences using minimum bin slack (Gupta and Ho, 1999).

A document longer than a sequence is split into full sequences and a remainder. Every other sequence starts with the
longest remaining piece, and a subset-sum bitset over the other pieces' lengths selects those that fill it best.
Each partition is packed independently, one bounded pool at a time, so no shuffle is needed.
"""

import bisect
import itertools
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metric_windows.functions.workers import register_pickle_by_value
from metric_windows.llm.batches import Batches, map_batches
from metric_windows.llm.tokenization import (
    ID_TYPE,
    CachingEncoder,
    TokenizerFile,
    broadcast_encoder,
)

register_pickle_by_value(__name__)

_PIECE_FIELDS = ("doc_id", "start", "length", "doc_tokens", "offset")
_IDS_PER_BATCH = 1 << 18


class _Piece(NamedTuple):
    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple["_Piece", "_Piece"]:
        return self._replace(ids=self.ids[:length]), self._replace(
            start=self.start + length, ids=self.ids[length:]
        )


def pack_documents(
    docs: DataFrame,
    tokenizer: TokenizerFile,
    capacity: int = 4096,
    max_slack: float = 0.01,
    pad_id: int = 0,
    pool_tokens: int = 1 << 22,
) -> DataFrame:
    """Tokenize documents and pack them into fixed-length sequences.

    Returns one row per sequence, with a unique ``sequence_id``, ``n_tokens``, ``ids`` and ``pieces``. ``ids`` is a
    binary array of ``ID_TYPE``, padded to ``capacity``. Each piece has its ``doc_id``, ``start`` in the document,
    ``length``, the document's ``doc_tokens`` and its ``offset`` in the sequence. A document that fits is not split,
    unless no combination fills its sequence to within ``max_slack`` of the capacity; such pieces are concatenated
    and split at sequence boundaries. Only the last sequence of each partition can therefore have more padding than
    that, and ``max_slack=1`` never splits a document that fits.

    Every row is packed, including duplicates and rows with a null id. Null or empty text yields only the end token.
    Ties in piece length are broken deterministically. Other columns are ignored, and empty input yields no sequences.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    # Sort so that packing is deterministic across task retries, regardless of input row order.
    texts = docs.select(F.col("doc_id").cast("long"), "text").sortWithinPartitions(
        "doc_id", "text"
    )
    piece_schema = ", ".join(f"{name}: long" for name in _PIECE_FIELDS)
    sequences = map_batches(
        texts,
        _pack_partition,
        f"n_tokens long, ids binary, pieces array<struct<{piece_schema}>>",
        encoder=broadcast_encoder(docs.sparkSession, tokenizer),
        capacity=capacity,
        min_fill=capacity * (1 - max_slack),
        pad_id=pad_id,
        pool_tokens=pool_tokens,
    )
    return sequences.select(F.monotonically_increasing_id().alias("sequence_id"), "*")


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Return one row per piece, with its ``sequence_id`` and its slice of ``ids``."""
    byte_offset, n_bytes = (
        (F.col(name) * ID_TYPE.itemsize).cast("int") for name in ("offset", "length")
    )
    pieces = sequences.select("sequence_id", "ids", F.inline("pieces"))
    return pieces.withColumn("ids", F.substring("ids", byte_offset + 1, n_bytes))


def pack_minimum_slack(lengths: Iterable[int], capacity: int) -> Iterator[list[int]]:
    """Bin-pack lengths from 1 to ``capacity``: seed each bin with the longest remaining, then minimize its slack."""
    size_counts = Counter(lengths)
    sizes = sorted(size_counts)
    while sizes:
        longest = sizes[-1]
        size_counts[longest] -= 1
        best_fill = _find_best_fill(size_counts, sizes, capacity - longest)
        size_counts.subtract(best_fill)
        for size in {longest, *best_fill}:
            if not size_counts[size]:
                del sizes[bisect.bisect_left(sizes, size)]
        yield [longest, *best_fill]


def _find_best_fill(
    size_counts: Counter, sizes: list[int], free_space: int
) -> list[int]:
    """Return the lengths from ``size_counts`` with the largest sum that fits in ``free_space``.

    Longer items are preferred because they are harder to place. Bit s of ``reachable`` is set if some subset sums
    to s. Equal lengths are added in groups of 1, 2, 4 and so on (binary splitting), which can represent any count.
    """
    reachable = 1
    capacity_mask = (2 << free_space) - 1
    groups = []
    for idx in range(bisect.bisect_right(sizes, free_space) - 1, -1, -1):
        size, count = sizes[idx], 1
        remaining = min(size_counts[size], free_space // size)
        while remaining:
            groups.append((size, count, reachable))
            reachable |= (reachable << size * count) & capacity_mask
            remaining -= count
            count = min(2 * count, remaining)
        if reachable >> free_space:
            break
    total, selected = reachable.bit_length() - 1, []
    while total:
        size, count, prev_reachable = groups.pop()
        if not prev_reachable >> total & 1:
            selected += [size] * count
            total -= size * count
    return selected


def _pack_partition(
    batches: Batches,
    encoder: Callable[[], CachingEncoder],
    capacity: int,
    min_fill: float,
    pad_id: int,
    pool_tokens: int,
) -> Batches:
    sequences = _pack_sequences(
        _tokenize_documents(batches, encoder), capacity, min_fill, pool_tokens
    )
    while chunk := list(
        itertools.islice(sequences, max(1, _IDS_PER_BATCH // capacity))
    ):
        yield _to_record_batch(chunk, capacity, pad_id)


def _tokenize_documents(
    batches: Batches, encoder: Callable[[], CachingEncoder]
) -> Iterator[_Piece]:
    for batch in batches:
        ids, offsets = encoder().encode(batch["text"])
        for doc_id, (start, end) in zip(
            batch["doc_id"].to_pylist(), itertools.pairwise(offsets.tolist())
        ):
            yield _Piece(doc_id, end - start, 0, ids[start:end])


def _pack_sequences(
    documents: Iterable[_Piece], capacity: int, min_fill: float, pool_tokens: int
) -> Iterator[list[_Piece]]:
    pool, n_pooled = [], 0
    for remainder in documents:
        while len(remainder.ids) > capacity:
            full_piece, remainder = remainder.cut(capacity)
            yield [full_piece]
        # Copy the slice so that a short remainder doesn't keep its whole batch's ids in memory.
        pool.append(remainder._replace(ids=remainder.ids.copy()))
        n_pooled += len(remainder.ids)
        if n_pooled >= pool_tokens:
            completed, pool = _pack_pool(pool, capacity, min_fill)
            n_pooled = 0
            yield from completed
    completed, pending = _pack_pool(pool, capacity, min_fill)
    yield from completed
    if pending:
        yield pending


def _pack_pool(
    pool: list[_Piece], capacity: int, min_fill: float
) -> tuple[list[list[_Piece]], list[_Piece]]:
    """Pack a pool and return the completed sequences and the pieces of the trailing partial sequence."""
    by_length = defaultdict(list)
    for piece in reversed(pool):
        by_length[len(piece.ids)].append(piece)
    completed, pending, free_space = [], [], capacity
    for lengths in pack_minimum_slack((len(piece.ids) for piece in pool), capacity):
        pieces = [by_length[length].pop() for length in lengths]
        if sum(lengths) >= min_fill:
            completed.append(pieces)
            continue
        for piece in pieces:
            if len(piece.ids) >= free_space:
                head, piece = piece.cut(free_space)
                completed.append([*pending, head])
                pending, free_space = [], capacity
            if len(piece.ids):
                pending.append(piece)
                free_space -= len(piece.ids)
    return completed, pending


def _to_record_batch(
    sequences: list[list[_Piece]], capacity: int, pad_id: int
) -> pa.RecordBatch:
    padded = np.full((len(sequences), capacity), pad_id, ID_TYPE)
    token_counts = []
    layouts = []
    for row, pieces in zip(padded, sequences):
        offset, layout = 0, []
        for doc_id, doc_tokens, start, ids in pieces:
            row[offset : offset + len(ids)] = ids
            layout.append((doc_id, start, len(ids), doc_tokens, offset))
            offset += len(ids)
        token_counts.append(offset)
        layouts.append(layout)
    return pa.record_batch(
        {
            "n_tokens": pa.array(token_counts, pa.int64()),
            "ids": pa.array([row.tobytes() for row in padded], pa.binary()),
            "pieces": pa.array(
                layouts,
                pa.list_(pa.struct([(name, pa.int64()) for name in _PIECE_FIELDS])),
            ),
        }
    )
