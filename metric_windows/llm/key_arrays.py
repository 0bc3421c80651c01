"""Linear-time factorization and lookup for batches of 64-bit keys.

Keys are hashed to slots and always compared in full. Colliding keys are recursively rehashed into a separate table
until no collisions remain, so results are exact.
"""

import numpy as np

from metric_windows.functions.workers import register_pickle_by_value

register_pickle_by_value(__name__)

_ODD_FACTOR = 0x9E3779B97F4A7C15


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted first-occurrence indices of the distinct keys, and each key's index into that array."""
    return _assign_dense_ids(_find_first_occurrences(keys))


def factorize(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys in order of first occurrence, and the integer code of each input key.

    This ordering tends to give frequent keys small codes.
    """
    first_idx, codes = distinct(keys.ravel())
    return keys.take(first_idx), codes.reshape(keys.shape)


def factorize_bounded(values: np.ndarray, bound: int) -> tuple[np.ndarray, np.ndarray]:
    """Factorize values in ``[0, bound)`` using direct addressing instead of hashing."""
    first_idx, codes = _assign_dense_ids(
        _first_in_slot(values.ravel().astype(np.intp), bound)
    )
    return values.take(first_idx), codes.reshape(values.shape)


class ArrayLookup:
    """Vectorized hash table over unique keys. Missing keys map to ``default``."""

    def __init__(
        self, keys: np.ndarray, values: np.ndarray, default: float, attempt: int = 1
    ):
        self._n_bits = len(keys).bit_length() + 1
        self._attempt = attempt
        # Entry 0 is the sentinel for empty slots and missing keys.
        self._keys = np.insert(keys, 0, 0)
        self._values = np.insert(values, 0, default)
        slots = _hash_to_slots(keys, self._n_bits, attempt)
        entries = np.arange(1, len(keys) + 1, dtype=np.int32)
        self._entries = np.zeros(1 << self._n_bits, np.int32)
        self._entries[slots] = entries
        collided = np.flatnonzero(self._entries.take(slots) != entries)
        # A negative entry marks a collision: the slot's other keys are in the overflow table, ``_rest``.
        self._entries[slots[collided]] = -self._entries[slots[collided]]
        self._rest = (
            ArrayLookup(keys[collided], values[collided], default, attempt + 1)
            if len(collided)
            else None
        )

    def get(self, query_keys: np.ndarray) -> np.ndarray:
        signed_entries = self._entries.take(
            _hash_to_slots(query_keys, self._n_bits, self._attempt)
        )
        entries = np.abs(signed_entries).astype(np.intp)
        is_found = self._keys.take(entries) == query_keys
        result = self._values.take(entries * is_found)
        overflow_idx = np.flatnonzero((signed_entries < 0) & ~is_found)
        if len(overflow_idx):
            result[overflow_idx] = self._rest.get(query_keys[overflow_idx])
        return result


def _hash_to_slots(keys: np.ndarray, n_bits: int, attempt: int) -> np.ndarray:
    slots = keys * np.uint64(pow(_ODD_FACTOR, attempt, 1 << 64))
    slots >>= 64 - n_bits
    return slots.view(np.int64)


def _find_first_occurrences(keys: np.ndarray, attempt: int = 1) -> np.ndarray:
    """Return the index of each key's first occurrence."""
    n_bits = len(keys).bit_length()
    first_idx = _first_in_slot(_hash_to_slots(keys, n_bits, attempt), 1 << n_bits)
    collided = np.flatnonzero(keys.take(first_idx) != keys)
    if len(collided):
        first_idx[collided] = collided.take(
            _find_first_occurrences(keys[collided], attempt + 1)
        )
    return first_idx


def _first_in_slot(slots: np.ndarray, n_slots: int) -> np.ndarray:
    # Initialize only the occupied slots, so unused slots add no run time.
    first_idx = np.empty(n_slots, np.int32)
    first_idx[slots] = len(slots)
    np.minimum.at(first_idx, slots, np.arange(len(slots), dtype=np.int32))
    return first_idx.take(slots)


def _assign_dense_ids(first_occurrences: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    ids = np.arange(len(first_occurrences), dtype=np.int32)
    first_idx = np.flatnonzero(first_occurrences == ids)
    ids[first_idx] = np.arange(len(first_idx), dtype=np.int32)
    return first_idx, ids.take(first_occurrences)
