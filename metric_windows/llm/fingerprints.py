"""Document fingerprinting based on locally consistent parsing.

A text's bytes are split into short phrases, each phrase is hashed, and the sequence of hashes is parsed recursively
until a single root hash remains. Phrase boundaries come from deterministic coin tossing (Cole and Vishkin, 1986),
which depends on only a few neighbours. Identical substrings therefore produce the same phrases at any offset in any
document, apart from a boundary margin at each level. All processing is per row and requires no shuffle.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metric_windows.functions.workers import register_pickle_by_value
from metric_windows.llm.batches import (
    Batches,
    limit_arrow_batch_size,
    lengths_to_offsets,
    map_batches,
    mix64,
    find_run_starts,
    slices_by_size,
    flatten_text_bytes,
)
from metric_windows.llm.expressions import to_padded_hex, let

register_pickle_by_value(__name__)

N_SIGNATURES = 128
MIN_PHRASE_BYTES = 6

_CHUNK_BYTES = 1 << 17
# One odd multiplier per position in a phrase. With six labels, consecutive local maxima are at most ten symbols
# apart, and a text's first and last phrases can each have one extra symbol.
_POSITION_MULTIPLIERS = mix64(np.arange(1, 17, dtype=np.uint64)) | 1


class PhraseLevel(NamedTuple):
    """One parse level for a batch of texts.

    ``start`` and ``end`` are byte offsets from the start of the first text. ``name`` is the phrase hash.
    """

    text_no: np.ndarray
    start: np.ndarray
    end: np.ndarray
    name: np.ndarray


def with_fingerprint(
    df: DataFrame,
    text: str = "text",
    output: str = "fingerprint",
    n_signatures: int = N_SIGNATURES,
    min_phrase_bytes: int = MIN_PHRASE_BYTES,
) -> DataFrame:
    """Add or replace the struct column ``output`` with the fingerprint of the ``text`` column.

    The ``name`` field is the hash of the whole text. ``signatures`` is a bottom-k sketch covering the whole text,
    regardless of length: the ``n_signatures`` smallest 31-bit hashes of phrases of at least ``min_phrase_bytes``.
    Null and empty texts get a ``name`` of 0 and no signatures. The result is independent of other columns and rows.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        chunks = (
            texts[chunk_slice] for chunk_slice in slices_by_size(texts, _CHUNK_BYTES)
        )
        return pa.concat_arrays(
            [
                _compute_fingerprints(chunk, n_signatures, min_phrase_bytes)
                for chunk in chunks
            ]
        )

    limit_arrow_batch_size(df.sparkSession)
    return df.withColumn(
        output,
        F.arrow_udf(fingerprint_batch, "struct<name: long, signatures: array<int>>")(
            text
        ),
    )


def estimate_similarity(
    left: Column, right: Column, n_signatures: int = N_SIGNATURES
) -> Column:
    """Estimate the Jaccard similarity of two texts' phrase sets from their fingerprints. Identical texts score 1."""
    sample = F.slice(
        F.sort_array(F.array_union(left["signatures"], right["signatures"])),
        1,
        n_signatures,
    )
    shared = F.array_intersect(left["signatures"], right["signatures"])
    jaccard = let(
        sample,
        lambda sigs: F.size(F.array_intersect(sigs, shared))
        / F.greatest(F.size(sigs), F.lit(1)),
    )
    return F.when(left["name"] == right["name"], 1.0).otherwise(jaccard)


def fingerprint_to_hex(fingerprint: Column) -> Column:
    """Encode a fingerprint as hex, with 16 digits for ``name`` and 8 for each signature."""
    signatures = F.transform(
        fingerprint["signatures"], lambda signature: F.lpad(F.hex(signature), 8, "0")
    )
    return F.concat(
        to_padded_hex(fingerprint["name"], 16), F.lower(F.array_join(signatures, ""))
    )


def extract_phrases(docs: DataFrame, min_phrase_bytes: int = 64) -> DataFrame:
    """Return one row per phrase of at least ``min_phrase_bytes``.

    The columns are ``doc_id``, ``level``, the byte offsets ``start`` and ``end``, and the phrase hash ``name``.
    Join on ``name`` to find substrings shared between documents. Null and empty texts produce no rows.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    schema = "doc_id long, level long, start long, end long, name long"
    return map_batches(texts, _emit_phrases, schema, min_bytes=min_phrase_bytes)


def parse(data: np.ndarray, offsets: np.ndarray) -> Iterator[PhraseLevel]:
    """Yield parse levels bottom-up. Once a text is reduced to one phrase, it is omitted from later levels."""
    text_idx = np.flatnonzero(np.diff(offsets))
    text_starts = offsets[text_idx]
    starts = np.arange(len(data))
    hashes = data
    while len(text_idx):
        is_text_start = np.zeros(len(hashes), bool)
        is_text_start[text_starts] = True

        # Coin tossing requires adjacent symbols to differ, so first collapse each run of equal symbols into one.
        is_run_start = is_text_start.copy()
        is_run_start[1:] |= hashes[1:] != hashes[:-1]
        runs = np.flatnonzero(is_run_start)
        symbols = mix64(
            hashes[runs]
            + np.diff(runs, append=len(hashes)).view(np.uint64)
            * _POSITION_MULTIPLIERS[0]
        )
        is_text_start = is_text_start[runs]

        boundaries = np.flatnonzero(_phrase_start_mask(symbols, is_text_start))
        positions = np.arange(len(symbols)) - np.repeat(
            boundaries, np.diff(boundaries, append=len(symbols))
        )
        hashes = mix64(
            np.add.reduceat(symbols * _POSITION_MULTIPLIERS[positions], boundaries)
        )
        starts = starts[runs[boundaries]]
        text_starts = np.flatnonzero(is_text_start[boundaries])
        counts = np.diff(text_starts, append=len(hashes))
        ends = np.roll(starts, -1)
        ends[text_starts + counts - 1] = offsets[text_idx + 1]
        yield PhraseLevel(np.repeat(text_idx, counts), starts, ends, hashes)

        is_active = np.repeat(counts > 1, counts)
        starts = starts[is_active]
        hashes = hashes[is_active]
        text_idx = text_idx[counts > 1]
        text_starts = lengths_to_offsets(counts[counts > 1])[:-1]


def _phrase_start_mask(symbols: np.ndarray, is_text_start: np.ndarray) -> np.ndarray:
    """Mark phrase starts: each text's first symbol and the local maxima of labels reduced to six values."""
    labels = symbols
    text_starts = np.flatnonzero(is_text_start)
    for _ in range(4):
        # The new label encodes the index and value of the lowest bit that differs from the left neighbour.
        diff_bits = labels ^ np.roll(labels, 1)
        diff_bits[text_starts] = 1
        lowest_bit = diff_bits & -diff_bits
        labels = 2 * np.bitwise_count(lowest_bit - 1) + ((labels & lowest_bit) != 0)
    is_peak = (labels > np.roll(labels, 1)) & (labels > np.roll(labels, -1))
    return is_text_start | (
        is_peak & ~np.roll(is_text_start, 1) & ~np.roll(is_text_start, -1)
    )


def _compute_fingerprints(
    texts: pa.Array, n_signatures: int, min_bytes: int
) -> pa.StructArray:
    data, text_offsets = flatten_text_bytes(texts)
    root_hashes = np.zeros(len(texts), np.uint64)
    keys = []
    for level in parse(data, text_offsets):
        root_hashes[level.text_no] = level.name
        eligible_idx = np.flatnonzero(level.end - level.start >= min_bytes)
        keys.append(
            level.text_no[eligible_idx] << 31
            | (level.name[eligible_idx] >> 33).view(np.int64)
        )
    nonempty_idx = np.flatnonzero(np.diff(text_offsets))
    keys = np.sort(
        np.concatenate(
            [
                *keys,
                nonempty_idx << 31 | (root_hashes[nonempty_idx] >> 33).view(np.int64),
            ]
        )
    )
    keys = keys[find_run_starts(keys)]
    counts = np.bincount(keys >> 31, minlength=len(texts))
    bottom_k = keys[
        np.arange(len(keys)) - np.repeat(lengths_to_offsets(counts)[:-1], counts)
        < n_signatures
    ]
    signature_offsets = lengths_to_offsets(np.minimum(counts, n_signatures)).astype(
        np.int32
    )
    signatures = pa.ListArray.from_arrays(
        signature_offsets, (bottom_k & 0x7FFF_FFFF).astype(np.int32)
    )
    return pa.StructArray.from_arrays(
        [pa.array(root_hashes.view(np.int64)), signatures], ["name", "signatures"]
    )


def _emit_phrases(batches: Batches, min_bytes: int) -> Batches:
    for batch in batches:
        for chunk_slice in slices_by_size(batch["text"], _CHUNK_BYTES):
            data, offsets = flatten_text_bytes(batch["text"][chunk_slice])
            for level_no, level in enumerate(parse(data, offsets), start=1):
                text_idx, start, end, hashes = (
                    field[level.end - level.start >= min_bytes] for field in level
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][chunk_slice].take(text_idx),
                        "level": np.full(len(hashes), level_no),
                        "start": start - offsets[text_idx],
                        "end": end - offsets[text_idx],
                        "name": hashes.view(np.int64),
                    }
                )
