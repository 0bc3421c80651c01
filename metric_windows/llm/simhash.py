"""Near-duplicate clustering with SimHash fingerprints.

Fingerprints are deduplicated before the search. Two fingerprints within Hamming distance d match on at least one
of d + 1 disjoint bit sets, so partitioning by each set colocates every close pair in one task. Each task finds
its pairs with a ``GrayIndex`` and emits only a spanning forest for the connected components step.
"""

import itertools
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metric_windows.functions.workers import register_pickle_by_value
from metric_windows.llm.batches import (
    Batches,
    lengths_to_offsets,
    map_batches,
    find_run_starts,
)
from metric_windows.llm.components import connected_components
from metric_windows.llm.documents import (
    HASH,
    DOC_KEY,
    RANK,
    id_from_key,
    doc_key_columns,
    text_or_empty,
    exclude_documents,
)
from metric_windows.llm.expressions import lower_ascii, let
from metric_windows.llm.gray_index import GrayIndex
from metric_windows.llm.tables import (
    Materializer,
    aggregate_for_skew_join,
    get_shuffle_partitions,
    broadcast_if_small,
    stored,
    workspace,
)

register_pickle_by_value(__name__)

SHINGLE_WORDS = 3
MAX_DISTANCE = 2


def compute_simhashes(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Return each row's key and ``fingerprint``: the bits set in over half of its word shingles' XXH64 hashes.

    Text is split on ASCII whitespace, and only A to Z are lowercased. A text shorter than ``shingle_words`` is
    treated as a single shingle, and a text without words has fingerprint 0.
    """

    def hash_shingles(tokens: Column) -> Column:
        starts = F.slice(
            tokens, 1, F.greatest(F.size(tokens) - shingle_words + 1, F.lit(1))
        )
        return F.transform(
            starts,
            lambda _, i: F.xxhash64(
                F.concat_ws(" ", F.slice(tokens, i + 1, shingle_words))
            ),
        )

    tokens = F.regexp_extract_all(lower_ascii(text_or_empty()), F.lit(r"\S+"), 0)
    hashed = docs.select(*doc_key_columns(), let(tokens, hash_shingles).alias("hashes"))
    return map_batches(
        hashed, _simhash_batches, f"{RANK} long, {HASH} long, fingerprint long"
    )


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Assign every row of ``docs`` to a near-duplicate cluster.

    Returns the document key, ``doc_id``, ``fingerprint``, ``component_id`` and ``is_first``.

    Fingerprints within Hamming distance ``max_distance`` are linked. ``component_id`` is the smallest id in the
    connected component, or null if all its ids are null, and ``is_first`` marks each cluster's first document.
    Texts without words are clustered like any others. See ``documents`` for edge cases.
    """
    with workspace(docs.sparkSession, "simhash") as store:
        fingerprints = store(compute_simhashes(docs, shingle_words))
        roots = cluster_fingerprints(fingerprints, max_distance, store)
        members = fingerprints.join(roots, "fingerprint", "left").withColumn(
            "root", F.coalesce("root", "fingerprint")
        )
        members = store(members.withColumn("doc_id", id_from_key()))
        representatives = aggregate_for_skew_join(
            members,
            ["root"],
            F.min("doc_id").alias("component_id"),
            F.min(F.struct(*DOC_KEY)).alias("first"),
        )
        is_first = (F.struct(*DOC_KEY) == F.col("first")).alias("is_first")
        return stored(
            members.join(representatives, "root").select(
                *DOC_KEY, "doc_id", "fingerprint", "component_id", is_first
            )
        )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep only the rows of the first document in each near-duplicate cluster."""
    return exclude_documents(
        docs,
        cluster_near_duplicates(docs, shingle_words, max_distance).filter(
            ~F.col("is_first")
        ),
    )


def cluster_fingerprints(
    fingerprints: DataFrame,
    max_distance: int,
    store: Materializer,
    index_size: int = 50_000,
) -> DataFrame:
    """Map each ``fingerprint`` to ``root``, the smallest in its connected component. Roots themselves are omitted.

    Each index holds about ``index_size`` fingerprints, which bounds memory without affecting the result.
    """
    if not 0 <= max_distance < 16:
        raise ValueError("max_distance must be from 0 to 15")
    buckets = _bucket_fingerprints(
        store(fingerprints.select("fingerprint").distinct()),
        max_distance,
        index_size,
        store,
    )
    partitioned = buckets.repartition(
        get_shuffle_partitions(fingerprints.sparkSession), "bucket"
    ).sortWithinPartitions("bucket")
    edges = map_batches(
        partitioned,
        _link_near_duplicates,
        "node long, root long",
        max_distance=max_distance,
        index_size=index_size,
    )
    return connected_components(edges, store).withColumnRenamed("node", "fingerprint")


def _simhash_batches(batches: Batches) -> Batches:
    for batch in batches:
        yield batch.select(DOC_KEY).append_column(
            "fingerprint", _majority_bits(batch["hashes"])
        )


def _majority_bits(hash_lists: pa.Array) -> pa.Array:
    counts = hash_lists.value_lengths().to_numpy()
    hashes = hash_lists.flatten().to_numpy()
    non_empty = np.flatnonzero(counts)
    starts = lengths_to_offsets(counts)[non_empty]
    half_counts = counts[non_empty] // 2
    fingerprints = np.zeros(len(counts), np.int64)
    for bit in range(32):
        # Count two bit positions at once, one in each 32-bit half of the sum.
        sums = np.add.reduceat((hashes >> bit) & 0x1_0000_0001, starts)
        fingerprints[non_empty] |= (((sums & 0xFFFF_FFFF) > half_counts) << bit) | (
            ((sums >> 32) > half_counts) << (bit + 32)
        )
    return pa.array(fingerprints)


def _bucket_fingerprints(
    fingerprints: DataFrame,
    max_distance: int,
    max_bucket_size: int,
    store: Materializer,
) -> DataFrame:
    """Assign fingerprints to bounded-size buckets so that every pair within ``max_distance`` shares a bucket.

    Fingerprints in a bucket are equal under a bit mask. Oversized buckets are split recursively by the same rule
    on the bits outside their mask.
    """
    finalized, masks, pending = (
        [],
        [0],
        fingerprints.withColumn("mask", F.lit(0).cast("long")),
    )
    while True:
        extended_masks = {mask: _extend_mask(mask, max_distance + 1) for mask in masks}
        masks = sorted(
            {mask for extensions in extended_masks.values() for mask in extensions}
        )
        mask_lookup = F.map_from_arrays(
            _to_long_array_literal(list(extended_masks)),
            F.array(*map(_to_long_array_literal, extended_masks.values())),
        )
        rows = pending.select(
            "fingerprint", F.explode(mask_lookup[F.col("mask")]).alias("mask")
        )
        rows = rows.withColumn(
            "bucket", F.xxhash64("mask", F.col("fingerprint").bitwiseAND(F.col("mask")))
        )
        rows = store(rows.distinct()) if finalized else rows
        # A bucket with at most max_distance free bits cannot be split and has at most 2**max_distance fingerprints.
        oversized = store(
            rows.groupBy("bucket")
            .count()
            .filter(F.col("count") > max(max_bucket_size, 2**max_distance))
        )
        if oversized.isEmpty():
            return reduce(DataFrame.unionByName, finalized, rows).select(
                "bucket", "fingerprint"
            )
        oversized = broadcast_if_small(oversized)
        finalized.append(rows.join(oversized, "bucket", "left_anti"))
        pending = rows.join(oversized, "bucket", "left_semi")


def _extend_mask(mask: int, n_parts: int) -> list[int]:
    free_bits = [1 << bit for bit in range(64) if not mask >> bit & 1]
    return [mask | sum(free_bits[part::n_parts]) for part in range(n_parts)]


def _to_long_array_literal(masks: list[int]) -> Column:
    return F.lit(np.array(masks, np.uint64).view(np.int64))


def _link_near_duplicates(
    batches: Batches, max_distance: int, index_size: int
) -> Batches:
    for fingerprints in _iter_bucket_chunks(batches, index_size):
        index = GrayIndex(fingerprints.view(np.uint64))
        nodes = index.leaves.view(np.int64)
        roots = nodes[index.classes(max_distance)]
        nodes, roots = nodes[nodes != roots], roots[nodes != roots]
        yield pa.record_batch(
            {"node": np.maximum(nodes, roots), "root": np.minimum(nodes, roots)}
        )


def _iter_bucket_chunks(batches: Batches, chunk_size: int) -> Iterator[np.ndarray]:
    """Yield about ``chunk_size`` fingerprints at a time from rows sorted by bucket, never splitting a bucket."""
    buckets = fingerprints = np.empty(0, np.int64)
    for batch in batches:
        buckets = np.append(buckets, batch["bucket"].to_numpy())
        fingerprints = np.append(fingerprints, batch["fingerprint"].to_numpy())
        bucket_starts = find_run_starts(buckets)
        chunk_starts = bucket_starts[find_run_starts(bucket_starts // chunk_size)]
        yield from (
            fingerprints[start:end] for start, end in itertools.pairwise(chunk_starts)
        )
        buckets, fingerprints = (
            buckets[chunk_starts[-1] :],
            fingerprints[chunk_starts[-1] :],
        )
    if len(fingerprints):
        yield fingerprints
