import os
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from metric_windows.llm.substring_dedup import drop_repeated_substrings
from metric_windows.llm.suffix_arrays import (
    build_lcp_array,
    merge_runs,
    build_suffix_array,
)
from tests.llm.corpus import (
    make_documents,
    sort_rows,
    make_edge_case_rows,
    spans_to_tuples,
    generate_text,
    sample_rows,
    find_true_spans,
)


def brute_force(rows, window):
    encoded_texts = {row: (row[1] or "").encode() for row in rows}
    counts = Counter(
        data[offset : offset + window]
        for data in encoded_texts.values()
        for offset in range(len(data) - window + 1)
    )
    for row in rows:
        data, duplicate_mask = encoded_texts[row], np.zeros(
            len(encoded_texts[row]), bool
        )
        for offset in range(len(data) - window + 1):
            if counts[data[offset : offset + window]] > 1:
                duplicate_mask[offset : offset + window] = True
        yield row[0], find_true_spans(duplicate_mask), int(
            duplicate_mask.sum()
        ), np.frombuffer(data, np.uint8)[~duplicate_mask].tobytes()


def assert_equals_brute_force(spark, rows, window, **options):
    result = drop_repeated_substrings(
        make_documents(spark, rows), window, **options
    ).collect()
    actual = [
        (row.doc_id, spans_to_tuples(row.removed), row.n_removed, bytes(row.kept))
        for row in result
    ]
    assert sort_rows(actual) == sort_rows(brute_force(rows, window))


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.sampled_from(b"\x00\x00ab\xff"), min_size=1, max_size=120).map(bytes)
)
@example(b"\x00" * 70)
@example(b"abc" * 2500 + b"d" + b"abc" * 2000)
def test_suffix_and_lcp_arrays_match_brute_force(text):
    data = np.frombuffer(text, np.uint8)
    suffix_array = build_suffix_array(data)
    assert suffix_array.tolist() == sorted(
        range(len(text)), key=lambda offset: text[offset:]
    )
    sampled_ranks = range(1, len(text), 1 + len(text) // 200)
    lcp_lengths = [
        len(
            os.path.commonprefix(
                [text[suffix_array[rank - 1] :], text[suffix_array[rank] :]]
            )
        )
        for rank in sampled_ranks
    ]
    assert build_lcp_array(data, suffix_array)[[0, *sampled_ranks]].tolist() == [
        0,
        *lcp_lengths,
    ]


def test_merge_runs_reports_each_duplicate_key_owner_once():
    runs = [b"bfx", b"af", b"\x00", b"fxz", b"\x00c"]
    keys = np.frombuffer(b"".join(runs), "S1")
    run_ids = np.repeat(range(5), list(map(len, runs)))
    keys, owners, matched_owners = merge_runs(
        keys, np.array([10, 11, 12, 20, 21, 30, 40, -1, 42, 50, 51]), run_ids
    )
    assert (keys.tobytes(), owners.tolist()) == (
        b"\x00abcfxz",
        [-1, 20, 10, 51, -1, -1, 42],
    )
    assert sorted(matched_owners) == [11, 12, 21, 30, 40, 50]


@pytest.mark.parametrize("window, shard_bytes", [(13, 300), (16, 1 << 19)])
def test_random_texts_with_single_and_multiple_shards(
    unusual_spark, window, shard_bytes
):
    rng = random.Random(window)
    rows = [
        (doc_id, "".join(rng.choices("abé", [9, 9, 1], k=rng.randint(0, 300))))
        for doc_id in range(50)
    ]
    assert_equals_brute_force(unusual_spark, rows, window, shard_bytes=shard_bytes)


def test_edge_case_rows_window_boundaries_and_periodic_texts(spark):
    at_threshold = generate_text(1, 200).replace("é", "e").replace("ß", "s")[:400]
    below_threshold = generate_text(2, 200).encode().hex()[:399]
    rows = [
        (1, f"<{at_threshold}>"),
        (2, at_threshold),
        (3, f"x{below_threshold}x"),
        (4, f"y{below_threshold}y"),
        (5, "z" * 401),
        (6, "w" * 400),
        (7, f"start {'ha ho ' * 25_000}end"),
        (8, f"é{generate_text(3, 100)}ü"),
        (9, f"©{generate_text(3, 100)}ö"),
        (10, generate_text(9008, 20_000)[7:]),
        *make_edge_case_rows(generate_text(4, 150)),
    ]
    assert_equals_brute_force(spark, rows, 400, shard_bytes=30_000)


def test_sample_documents(spark, archives):
    assert_equals_brute_force(spark, sample_rows(archives), 400, shard_bytes=5_000)


def test_tables_without_repeated_substrings(spark):
    assert_equals_brute_force(spark, [], 400)
    assert_equals_brute_force(spark, [(1, generate_text(1, 200))], 400)
