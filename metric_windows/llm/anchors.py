"""Content-defined anchors (minimizers) for finding candidate duplicate windows.

A *window* is a fixed-length byte substring of one text. Its *anchor* is the minimum hash over its n-grams,
where n is half the window length. Identical windows have the same anchor, and adjacent windows usually share
one, so a text has about four anchors per window length.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from metric_windows.functions.workers import register_pickle_by_value
from metric_windows.llm.batches import (
    Batches,
    map_batches,
    mix64,
    find_run_starts,
    slices_by_size,
    flatten_text_bytes,
)
from metric_windows.llm.documents import HASH, DOC_KEY, RANK, doc_key_columns

register_pickle_by_value(__name__)

# Runs of windows are split at multiples of this offset within a text, which bounds their size for very long texts.
BLOCK_WINDOWS = 1 << 16

# Base of the polynomial hash modulo 2**64. It is odd, so it has a modular inverse.
_HASH_BASE = 0x9E3779B97F4A7C15
_CHUNK_BYTES = 1 << 16


def find_anchor_runs(docs: DataFrame, window: int) -> DataFrame:
    """Find each document's runs of windows that share an ``anchor``, with window offsets in ``[start, end)``.

    ``n_places`` counts the distinct anchor positions in the run, which exceeds one in periodic text.
    """
    schema = f"{RANK} long, {HASH} long, anchor long, start int, end int, n_places int"
    return map_batches(
        docs.select(*doc_key_columns(), "text"),
        _emit_anchor_runs,
        schema,
        window=window,
    )


def window_start_mask(offsets: np.ndarray, window: int) -> np.ndarray:
    """Return a mask over concatenated text bytes, true where a window starts that fits within the same text."""
    lengths = np.diff(offsets)
    n_windows = (lengths - window + 1).clip(min=0)
    return np.repeat(
        np.tile([True, False], len(lengths)),
        np.column_stack([n_windows, lengths - n_windows]).ravel(),
    )


class AnchorFinder:
    def __init__(self, window: int):
        self._window = window
        self._gram = (window + 1) // 2
        size = _CHUNK_BYTES + window
        self._powers = np.cumprod(np.full(size, _HASH_BASE, np.uint64))
        self._inverses = np.cumprod(
            np.full(size, pow(_HASH_BASE, -1, 1 << 64), np.uint64)
        )

    def find(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the anchor and anchor position of the window at each offset, or zeros where no full window fits."""
        anchors = np.zeros(len(data), np.int64)
        positions = np.zeros(len(data), np.int64)
        for start in range(0, len(data) - self._window + 1, _CHUNK_BYTES):
            hashes = self._gram_hashes(
                data[start : start + _CHUNK_BYTES + self._window - 1]
            )
            min_indices = self._lowest(hashes)
            anchors[start : start + len(min_indices)] = hashes.view(np.int64)[
                min_indices
            ]
            positions[start : start + len(min_indices)] = start + min_indices
        return anchors, positions

    def _gram_hashes(self, data: np.ndarray) -> np.ndarray:
        prefix_sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(data * self._powers[: len(data)], out=prefix_sums[1:])
        gram_sums = prefix_sums[self._gram :] - prefix_sums[: -self._gram]
        return mix64(gram_sums * self._inverses[: len(gram_sums)])

    def _lowest(self, hashes: np.ndarray) -> np.ndarray:
        """Return the index of each window's minimum n-gram hash, comparing the upper 32 bits. Ties go leftmost."""
        keys = (hashes.view(np.int64) & ~0xFFFF_FFFF) | np.arange(len(hashes))
        covered = 1
        n_grams = self._window - self._gram + 1
        while step := min(covered, n_grams - covered):
            keys = np.minimum(keys[:-step], keys[step:])
            covered += step
        return keys & 0xFFFF_FFFF


def _emit_anchor_runs(batches: Batches, window: int) -> Batches:
    finder = AnchorFinder(window)
    for batch in batches:
        for chunk in slices_by_size(batch["text"], 16 * _CHUNK_BYTES):
            data, offsets = flatten_text_bytes(batch["text"][chunk])
            anchors, positions = finder.find(data)
            is_window = window_start_mask(offsets, window)
            is_boundary = np.zeros(len(data), bool)
            is_boundary[find_run_starts(anchors)] = is_boundary[
                find_run_starts(is_window)
            ] = True
            for start, end in zip(offsets, offsets[1:]):
                is_boundary[start:end:BLOCK_WINDOWS] = True
            boundaries = np.flatnonzero(is_boundary)
            is_run = is_window[boundaries]
            starts = boundaries[is_run]
            ends = np.append(boundaries, len(data))[1:][is_run]
            position_changes = find_run_starts(positions)
            n_positions = (
                1
                + np.searchsorted(position_changes, ends)
                - np.searchsorted(position_changes, starts, side="right")
            )
            text_indices = np.searchsorted(offsets, starts, side="right") - 1
            yield pa.record_batch(
                {
                    **{name: batch[name][chunk].take(text_indices) for name in DOC_KEY},
                    "anchor": anchors[starts],
                    "start": (starts - offsets[text_indices]).astype(np.int32),
                    "end": (ends - offsets[text_indices]).astype(np.int32),
                    "n_places": n_positions.astype(np.int32),
                }
            )
