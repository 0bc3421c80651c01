"""NumPy routines for substring deduplication, applied to one bounded-size shard at a time."""

import numpy as np

from metric_windows.functions.workers import register_pickle_by_value

register_pickle_by_value(__name__)

_INITIAL_DEPTH = 7
_WORDS_PER_CHUNK = 1 << 18


def build_suffix_array(data: np.ndarray) -> np.ndarray:
    """Build the suffix array of a byte array by prefix doubling (Larsson and Sadakane, 2007).

    Suffixes with the same first ``depth`` bytes share a rank. Each pass breaks ties by the rank of the suffix
    ``depth`` bytes later, doubling the depth. Suffixes with a unique rank are final and skipped in later passes.
    """
    size = len(data)
    # The key is a seven-byte prefix plus its unpadded length, so a suffix sorts before those that extend it.
    keys = _sliding_uint64_words(data).byteswap() & ~np.uint64(0xFF) | np.arange(
        size, 0, -1
    ).clip(max=_INITIAL_DEPTH).astype(np.uint64)
    suffix_array = np.arange(size)
    ranks = np.zeros(size + 1, np.int64)
    unsorted = np.arange(size)
    suffixes = np.arange(size)
    depth = _INITIAL_DEPTH
    while len(unsorted):
        sort_order = np.argsort(keys)
        keys = keys[sort_order]
        suffixes = suffixes[sort_order]
        suffix_array[unsorted] = suffixes
        is_boundary = np.ones(len(keys) + 1, bool)
        is_boundary[1:-1] = keys[1:] != keys[:-1]
        ranks[suffixes] = np.maximum.accumulate((unsorted + 1) * is_boundary[:-1])
        tied = np.flatnonzero(~(is_boundary[:-1] & is_boundary[1:]))
        unsorted = unsorted[tied]
        suffixes = suffixes[tied]
        keys = ranks[suffixes] * (size + 1) + ranks[suffixes + depth]
        depth *= 2
    return suffix_array


def build_lcp_array(data: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each suffix and its predecessor (Kasai et al., 2001).

    In text order, the LCP drops by at most one per position. When the suffix array predecessors are also adjacent
    in the text, it drops by exactly one and is derived from the previous value. Only the rest are compared directly.
    """
    size = len(data)
    positions = np.arange(size)
    predecessors = np.full(size, size)
    predecessors[suffix_array[1:]] = suffix_array[:-1]
    is_reducible = np.zeros(size, bool)
    is_reducible[1:] = (predecessors[1:] == predecessors[:-1] + 1) & (
        data[:-1] == data[predecessors[1:] - 1]
    )
    irreducible = np.flatnonzero(~is_reducible)
    match_ends = np.zeros(size, np.int64)
    match_ends[irreducible] = irreducible + _match_lengths(
        data, irreducible, predecessors[irreducible]
    )
    return (np.maximum.accumulate(match_ends) - positions)[suffix_array]


def merge_runs(
    keys: np.ndarray, locations: np.ndarray, run_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge sorted runs of distinct, fixed-length byte strings. Runs must be concatenated in ascending id order.

    Runs are merged pairwise by binary search until one remains. Prefixing each key with its pair's id lets a
    single search cover all pairs, so many short runs cost no more than a few long ones.

    Returns the merged keys, their locations, and the locations of keys found in multiple runs. A duplicate key is
    kept once with the sentinel location -1, meaning there is no match left to report.
    """
    entries = np.empty(len(keys), [("run", ">u4"), ("key", keys.dtype)])
    entries["key"], locations, matched = keys, locations.copy(), [locations[:0]]
    prefixed_keys = entries.view(f"S{entries.itemsize}")
    while run_ids.any():
        left = np.flatnonzero(run_ids % 2 == 0)
        right = np.flatnonzero(run_ids % 2)
        prefixed_keys.view(entries.dtype)["run"] = run_ids = run_ids // 2
        insertion_points = np.searchsorted(prefixed_keys[left], prefixed_keys[right])
        left_candidates = left.take(insertion_points, mode="clip")
        is_duplicate = prefixed_keys[left_candidates] == prefixed_keys[right]
        matched += [
            locations[left_candidates[is_duplicate]],
            locations[right[is_duplicate]],
        ]
        locations[left_candidates[is_duplicate]] = -1
        order = np.insert(left, insertion_points[~is_duplicate], right[~is_duplicate])
        prefixed_keys = prefixed_keys[order]
        locations = locations[order]
        run_ids = run_ids[order]
    matched = np.concatenate(matched)
    return prefixed_keys.view(entries.dtype)["key"], locations, matched[matched >= 0]


def _sliding_uint64_words(data: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 at every byte offset, zero-padding past the end."""
    padded = np.append(data, np.zeros(8, np.uint8))
    return np.ndarray(len(data), "<u8", padded, strides=1).copy()


def _match_lengths(data: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the LCP length of each suffix pair, comparing more words per pass as fewer pairs remain active."""
    words = _sliding_uint64_words(data)
    max_lengths = len(data) - np.maximum(left, right)
    lengths, active_pairs = np.zeros(len(left), np.int64), np.flatnonzero(max_lengths)
    while len(active_pairs):
        word_offsets = 8 * np.arange(
            np.clip(_WORDS_PER_CHUNK // len(active_pairs), 1, 512)
        )
        read_offsets = lengths[active_pairs, None] + word_offsets
        left_words, right_words = (
            words.take(starts[active_pairs, None] + read_offsets, mode="clip")
            for starts in (left, right)
        )
        diffs = left_words ^ right_words
        mismatch_idx = (diffs != 0).argmax(axis=1)
        first_diff = diffs[np.arange(len(mismatch_idx)), mismatch_idx]
        equal_bytes = (
            8 * mismatch_idx + np.bitwise_count((first_diff & -first_diff) - 1) // 8
        )
        lengths[active_pairs] += np.where(
            first_diff == 0, 8 * len(word_offsets), equal_bytes
        )
        active_pairs = active_pairs[
            (first_diff == 0) & (lengths[active_pairs] < max_lengths[active_pairs])
        ]
    return np.minimum(lengths, max_lengths)
