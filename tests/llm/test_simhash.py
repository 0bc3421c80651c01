import random

import numpy as np
import pytest
import xxhash

from metric_windows.llm.components import connected_components
from metric_windows.llm.gray_index import GrayIndex, gray_rank
from metric_windows.llm.simhash import (
    drop_near_duplicates,
    cluster_fingerprints,
    cluster_near_duplicates,
)
from metric_windows.llm.tables import stored
from tests.llm.corpus import (
    make_documents,
    lowercase_ascii,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    table,
)


def reference_simhash(text):
    words = lowercase_ascii(text).encode().split()
    shingles = (
        [b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, seed=42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def brute_force_cluster_labels(fingerprints, max_distance):
    """Label each fingerprint with the smallest index in its connected component."""
    hashes = np.asarray(fingerprints, np.uint64)
    is_close = np.bitwise_count(hashes[:, None] ^ hashes) <= max_distance
    labels = np.arange(len(hashes))
    while not np.array_equal(
        labels, next_labels := np.where(is_close, labels, len(hashes)).min(axis=1)
    ):
        labels = next_labels
    return labels


def make_clustered_fingerprints(seed, n_centers, per_center, n_bits=64):
    rng = random.Random(seed)
    centers = [rng.getrandbits(64) for _ in range(n_centers)] * per_center
    fingerprints = [
        center ^ sum(1 << bit for bit in rng.sample(range(n_bits), rng.randint(0, 4)))
        for center in centers
    ]
    return np.array(fingerprints, np.uint64)


def test_gray_rank_inverts_gray_code():
    ranks = np.array([0, 1, 2, 3, 77, 2**63, 2**64 - 1], np.uint64)
    assert np.array_equal(gray_rank(ranks ^ (ranks >> 1)), ranks)


@pytest.mark.parametrize("max_distance", [0, 1, 2, 5])
@pytest.mark.parametrize("n_centers, per_center", [(1, 1), (1, 900), (60, 25)])
def test_index_finds_exactly_the_pairs_within_max_hamming_distance(
    max_distance, n_centers, per_center
):
    index = GrayIndex(make_clustered_fingerprints(max_distance, n_centers, per_center))
    actual = sorted(
        pair
        for left, right in index.close_pairs(max_distance)
        for pair in zip(left, right)
    )
    is_close = np.bitwise_count(index.leaves[:, None] ^ index.leaves) <= max_distance
    assert actual == list(zip(*np.nonzero(np.tril(is_close, -1))))
    assert np.array_equal(
        index.classes(max_distance),
        brute_force_cluster_labels(index.leaves, max_distance),
    )


def test_splitting_oversized_buckets_preserves_clusters(spark):
    fingerprints = np.unique(
        np.append(
            make_clustered_fingerprints(1, 1, 400, n_bits=30),
            make_clustered_fingerprints(2, 20, 10),
        ).view(np.int64)
    )
    roots = fingerprints[brute_force_cluster_labels(fingerprints.view(np.uint64), 2)]
    fingerprints_df = table(
        spark, [(value,) for value in fingerprints.tolist()], fingerprint="int64"
    )
    clusters_df = cluster_fingerprints(fingerprints_df, 2, stored, index_size=50)
    assert dict(clusters_df.collect()) == {
        node: root for node, root in zip(fingerprints, roots) if node != root
    }


def test_connected_components_of_long_paths(spark):
    nodes = random.Random(3).sample(range(-100, 100), 60)
    paths = [nodes[:40], nodes[40:]]
    edges = [(max(pair), min(pair)) for path in paths for pair in zip(path, path[1:])]
    roots_df = connected_components(
        table(spark, edges, node="int64", root="int64"), stored
    )
    assert sorted(roots_df.collect()) == sorted(
        (node, min(path)) for path in paths for node in path if node != min(path)
    )


def test_clusters_match_brute_force(spark):
    text = generate_text(1, 900)
    rows = [
        (doc_id, f"{text} {generate_text(doc_id, doc_id % 7)}") for doc_id in range(30)
    ]
    rows += [
        (40, "One"),
        (41, "one\x0b"),
        (42, "one two"),
        (43, "a b c d"),
        *make_edge_case_rows(text),
    ]
    fingerprints = [reference_simhash(text) for _, text in rows]
    labels = brute_force_cluster_labels(fingerprints, 2)

    def get_min_doc_id(label):
        doc_ids = [
            doc_id
            for (doc_id, _), doc_label in zip(rows, labels)
            if doc_label == label and doc_id is not None
        ]
        return min(doc_ids, default=None)

    cluster_rows = cluster_near_duplicates(make_documents(spark, rows)).collect()
    expected = [
        (row[0], fingerprint, get_min_doc_id(label))
        for row, fingerprint, label in zip(rows, fingerprints, labels)
    ]
    actual = [
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in cluster_rows
    ]
    assert (
        len(
            {
                fingerprint
                for fingerprint, label in zip(fingerprints, labels)
                if label == 0
            }
        )
        > 1
    )
    assert sort_rows(actual) == sort_rows(expected)


def test_deduplication_keeps_lowest_doc_id_per_cluster(spark):
    docs_df = make_documents(
        spark,
        [
            (None, "a b c"),
            (7, "A  b c"),
            (5, "a b c"),
            (2, None),
            (3, ""),
            (4, "other words"),
        ],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [2, 4, 5]
    assert drop_near_duplicates(docs_df.limit(0)).collect() == []
