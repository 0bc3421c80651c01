"""A hierarchical index for Hamming distance search over one task's 64-bit fingerprints.

Based on Tang et al., "Efficient Processing of Hamming-Distance-Based Similarity-Search Queries Over MapReduce"
(2015). Fingerprints that are adjacent in Gray code order share many bits. In a tree built over that order, each node
stores the bits common to its subtree, excluding those already stored by an ancestor. A search accumulates Hamming
distance as it descends and prunes a subtree once the distance exceeds the threshold.
"""

from collections.abc import Iterator

import numpy as np

from metric_windows.functions.workers import register_pickle_by_value

register_pickle_by_value(__name__)

_FAN_OUT = 4
_VISITS_PER_CHUNK = 1 << 14


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Return the rank of each unsigned 64-bit value in reflected Gray code order."""
    for shift in (1, 2, 4, 8, 16, 32):
        codes = codes ^ (codes >> shift)
    return codes


class GrayIndex:
    """Tree index for finding fingerprints within a given Hamming distance of each other.

    ``leaves`` holds the distinct fingerprints in Gray code order. ``levels`` holds each level's bit patterns and
    masks, from the leaves to the root.
    """

    def __init__(self, fingerprints: np.ndarray):
        _, order = np.unique(gray_rank(fingerprints), return_index=True)
        self.leaves = fingerprints[order]
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        patterns = self.leaves
        shared_masks = ~np.zeros_like(self.leaves)
        while len(patterns) > 1:
            group_starts = np.arange(0, len(patterns), _FAN_OUT)
            diff_bits = np.bitwise_or.reduceat(
                patterns, group_starts
            ) ^ np.bitwise_and.reduceat(patterns, group_starts)
            parent_masks = (
                np.bitwise_and.reduceat(shared_masks, group_starts) & ~diff_bits
            )
            self.levels.append(
                (
                    patterns,
                    shared_masks
                    & ~np.repeat(parent_masks, _FAN_OUT)[: len(shared_masks)],
                )
            )
            patterns = patterns[group_starts]
            shared_masks = parent_masks
        self.levels.append((patterns, shared_masks))

    def close_pairs(self, max_distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each pair of leaves within ``max_distance`` exactly once, in bounded-size arrays of leaf indices."""
        queries = np.arange(len(self.leaves))
        stack = [
            (
                len(self.levels) - 1,
                queries,
                np.zeros_like(queries),
                np.zeros(len(queries), np.uint8),
            )
        ]
        while stack:
            level, queries, nodes, distances = stack.pop()
            patterns, masks = self.levels[level]
            distances = distances + np.bitwise_count(
                (self.leaves[queries] ^ patterns[nodes]) & masks[nodes]
            )
            candidates = np.flatnonzero(distances <= max_distance)
            if level == 0:
                candidates = candidates[nodes[candidates] < queries[candidates]]
                yield queries[candidates], nodes[candidates]
                continue
            for start in range(0, len(candidates), _VISITS_PER_CHUNK):
                chunk = candidates[start : start + _VISITS_PER_CHUNK]
                children = nodes[chunk, None] * _FAN_OUT + np.arange(_FAN_OUT)
                # Search only earlier leaves; pairs with later leaves are found when those leaves are queried.
                is_before = children * _FAN_OUT ** (level - 1) < queries[chunk, None]
                parents = np.broadcast_to(chunk[:, None], children.shape)[is_before]
                stack.append(
                    (
                        level - 1,
                        queries[parents],
                        children[is_before],
                        distances[parents],
                    )
                )

    def classes(self, max_distance: int) -> np.ndarray:
        """Label each leaf with the smallest leaf index in its connected component, using ``close_pairs`` as edges."""
        roots = np.arange(len(self.leaves))
        for left, right in self.close_pairs(max_distance):
            while (needs_merge := roots[left] != roots[right]).any():
                left = roots[left[needs_merge]]
                right = roots[right[needs_merge]]
                np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
                while not np.array_equal(roots, grandparents := roots[roots]):
                    roots = grandparents
        return roots
