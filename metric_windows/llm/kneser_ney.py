"""Interpolated modified Kneser-Ney smoothing (Chen and Goodman, 1998) over arrays of counts.

N-grams are stored as the columns of a matrix of 64-bit word ids. From top to bottom, a column holds the context
words, most recent first, followed by the predicted word. Columns are compared by a 64-bit hash. The most recent
context word is the *pivot*. Apart from unigram counts, all counts needed for a prediction share the same pivot, so it
can serve as the model's shard key.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from metric_windows.functions.workers import register_pickle_by_value
from metric_windows.llm.batches import mix64
from metric_windows.llm.key_arrays import ArrayLookup, distinct, factorize
from metric_windows.llm.token_blocks import BEGIN

register_pickle_by_value(__name__)

# Distinct n-grams and their counts.
NgramCounts = tuple[np.ndarray, np.ndarray]


def build_ngrams(
    ids: np.ndarray, is_end: np.ndarray, order: int, begin: int = BEGIN
) -> np.ndarray:
    """Build the n-gram ending at each id in the concatenated documents, padding contexts with ``begin``."""
    is_doc_start, rows = np.roll(is_end, 1), [ids]
    for _ in range(order - 1):
        rows.append(np.roll(rows[-1], 1))
        rows[-1][is_doc_start] = begin
    return np.stack([*rows[1:], ids])


def add_up(parts: list[NgramCounts]) -> NgramCounts:
    """Sum partial counts by n-gram."""
    ngrams, counts = _concat_counts(parts)
    first_idx, codes = distinct(_keys(ngrams))
    totals = np.zeros(len(first_idx), np.int64)
    np.add.at(totals, codes, counts)
    return ngrams.take(first_idx, axis=1), totals


def compute_adjusted_counts(
    highest_order_counts: NgramCounts, order: int, lowest: int = 1
) -> list[NgramCounts]:
    """Derive adjusted counts for orders ``lowest`` through ``order`` from the highest-order counts.

    Lower orders use continuation counts: the number of distinct words preceding an n-gram. N-grams at the start of a
    document have no preceding word, so they keep their raw counts.
    """
    levels = [highest_order_counts]
    for size in range(order - 1, lowest - 1, -1):
        ngrams, counts = levels[0]
        suffixes = _truncate_ngrams(ngrams, size)
        is_doc_start = size > 1 and suffixes[-2] == BEGIN
        levels.insert(0, add_up([(suffixes, np.where(is_doc_start, counts, 1))]))
    return levels


def estimate_discounts(count_freqs: np.ndarray) -> np.ndarray:
    """Estimate the discounts for counts of 0, 1, 2 and 3+ from the number of n-grams with counts 1 to 4.

    If the data is too sparse for an estimate, or the estimate is out of range, fall back to half the count, capped
    at 1.5.
    """
    counts = np.arange(1, 4)
    if count_freqs.all():
        discounts = (
            counts
            - (counts + 1)
            * count_freqs[0]
            / (count_freqs[0] + 2 * count_freqs[1])
            * count_freqs[1:]
            / count_freqs[:-1]
        )
        if (discounts > 0).all():
            return np.append(0, discounts)
    return np.append(0, counts / 2)


@dataclass(frozen=True)
class WordLevel:
    """Unigram model that spreads the discounted probability mass uniformly over the vocabulary plus one unknown word.

    An out-of-vocabulary word gets only that uniform share, ``floor``, so it is less likely than any observed word.
    """

    discounts: np.ndarray
    total: int
    floor: float

    @classmethod
    def estimate(cls, count_freqs: np.ndarray, total: int) -> "WordLevel":
        """Fit from the number of words with adjusted counts of 1, 2, 3, 4 and 5+, and the total adjusted count."""
        discounts = estimate_discounts(count_freqs[:4])
        if not total:
            return cls(discounts, 1, 1.0)
        return cls(
            discounts,
            total,
            count_freqs @ discounts[[1, 2, 3, 3, 3]] / total / (count_freqs.sum() + 1),
        )

    def probabilities(self, counts: np.ndarray) -> np.ndarray:
        return (counts - self.discounts[counts.clip(max=3)]) / self.total + self.floor


class ModelShard:
    """Model shard for a subset of pivots, built from all n-gram counts for those pivots.

    ``parts`` must have disjoint pivots. ``discounts`` has one row per order, starting at 2.
    """

    def __init__(self, parts: list[NgramCounts], discounts: np.ndarray):
        levels = (
            compute_adjusted_counts(_concat_counts(parts), len(discounts) + 1, lowest=2)
            if parts
            else []
        )
        self._levels = [
            _NgramLevel(*level, level_discounts)
            for level, level_discounts in zip(levels, discounts)
        ]

    def probabilities(
        self, ngrams: np.ndarray, unigram_probs: np.ndarray
    ) -> np.ndarray:
        """Return each n-gram's interpolated probability, given the unigram probability of its predicted word."""
        result = unigram_probs
        for size, level in enumerate(self._levels, start=2):
            result = level.interpolate(_keys(ngrams[: size - 1]), ngrams[-1], result)
        return result


class _NgramLevel:
    """Discounted n-gram probabilities and per-context backoff weights for a single order."""

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray, discounts: np.ndarray):
        contexts = _keys(ngrams[:-1])
        unique_contexts, codes = factorize(contexts)
        buckets = counts.clip(max=3)
        totals = np.bincount(codes, counts)
        # Accumulate only whole numbers, so floating-point results do not depend on the input ordering.
        discounted_mass = sum(
            discounts[count] * np.bincount(codes, buckets == count)
            for count in (1, 2, 3)
        )
        self._shares = ArrayLookup(
            _keys([contexts, ngrams[-1]]),
            (counts - discounts[buckets]) / totals.take(codes),
            0.0,
        )
        self._left = ArrayLookup(unique_contexts, discounted_mass / totals, 1.0)

    def interpolate(
        self, contexts: np.ndarray, words: np.ndarray, lower_order_probs: np.ndarray
    ) -> np.ndarray:
        return (
            self._shares.get(_keys([contexts, words]))
            + self._left.get(contexts) * lower_order_probs
        )


def _concat_counts(parts: list[NgramCounts]) -> NgramCounts:
    return (
        parts[0]
        if len(parts) == 1
        else tuple(np.concatenate(column, axis=-1) for column in zip(*parts))
    )


def _truncate_ngrams(ngrams: np.ndarray, size: int) -> np.ndarray:
    """Truncate each n-gram to its ``size`` most recent words."""
    return ngrams[[*range(size - 1), -1]]


def _keys(ngrams: np.ndarray | Sequence[np.ndarray]) -> np.ndarray:
    keys = ngrams[0]
    for ids in ngrams[1:]:
        keys = mix64(~keys) + ids
    return keys
