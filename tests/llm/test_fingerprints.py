import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from metric_windows.llm.batches import flatten_text_bytes
from metric_windows.llm.fingerprints import (
    MIN_PHRASE_BYTES,
    fingerprint_to_hex,
    estimate_similarity,
    parse,
    extract_phrases,
    with_fingerprint,
)
from tests.llm.corpus import make_documents, make_edge_case_rows, generate_text, table


def get_phrases_by_level(texts, text_index=0):
    """Return the phrases of ``texts[text_index]`` at each parse level as (start, end, hash) tuples."""
    data, bounds = flatten_text_bytes(pa.array(texts, pa.string()))
    offset = bounds[text_index]
    levels = [
        [
            (start - offset, end - offset, phrase_hash)
            for i, start, end, phrase_hash in zip(*level)
            if i == text_index
        ]
        for level in parse(data, bounds)
    ]
    return [level for level in levels if level]


@settings(deadline=None, max_examples=80)
@given(st.lists(st.text("ab cé", max_size=150), min_size=3, max_size=3))
def test_each_level_covers_text_independently_of_adjacent_texts(texts):
    levels = get_phrases_by_level(texts, 1)
    data = texts[1].encode()
    bytes_by_hash = {}
    assert levels == get_phrases_by_level(texts[1:2])
    assert [len(level) for level in levels[-1:]] == ([1] if data else [])
    for level in levels:
        assert b"".join(data[start:end] for start, end, _ in level) == data
        assert all(
            bytes_by_hash.setdefault(phrase_hash, data[start:end]) == data[start:end]
            for start, end, phrase_hash in level
        )


@pytest.mark.parametrize("offset", [1, 2, 3, 17, 1000])
def test_interior_phrases_are_shift_invariant(offset):
    shared_text = generate_text(1, 1500)
    standalone = get_phrases_by_level([shared_text])
    embedded = get_phrases_by_level(
        [("xyz q" * 200)[:offset] + shared_text + generate_text(2, 50)]
    )
    for standalone_level, embedded_level in zip(standalone[:5], embedded):
        assert len(standalone_level) > 20
        assert {
            (start + offset, end + offset, phrase_hash)
            for start, end, phrase_hash in standalone_level[8:-8]
        } <= set(embedded_level)


def test_similarity_approximates_jaccard_index_of_phrases(spark):
    text = generate_text(1, 3000)
    variants = [
        text,
        f"shifted {text}",
        generate_text(1, 2000) + generate_text(2, 1000),
        generate_text(2, 2500) + text[-2500:],
        generate_text(3, 3000),
    ]

    def hash_phrases(doc_text):
        return {
            phrase_hash
            for level in get_phrases_by_level([doc_text])
            for start, end, phrase_hash in level
            if end - start >= MIN_PHRASE_BYTES
        }

    pairs_df = table(
        spark,
        [(text, variant) for variant in [*variants, None]],
        text="string",
        other="string",
    )
    pairs_df = with_fingerprint(with_fingerprint(pairs_df), "other", "other")
    estimates = [
        value
        for (value,) in pairs_df.select(
            estimate_similarity(F.col("fingerprint"), F.col("other"))
        ).collect()
    ]
    exact = [
        len(hash_phrases(text) & hash_phrases(variant))
        / len(hash_phrases(text) | hash_phrases(variant))
        for variant in variants
    ]
    assert (estimates[0], estimates[-1]) == (1, 0)
    assert estimates[:-1] == pytest.approx(exact, abs=0.13)
    assert exact == sorted(exact, reverse=True) and exact[1] > 0.98


def test_handles_edge_case_rows(spark):
    rows = make_edge_case_rows(generate_text(9005, 90))
    docs = make_documents(spark, rows)
    fingerprints = (
        with_fingerprint(docs)
        .select(F.coalesce("text", F.lit("")), fingerprint_to_hex(F.col("fingerprint")))
        .collect()
    )
    assert len(fingerprints) == len(rows)
    assert (
        len(set(fingerprints))
        == len(dict(fingerprints))
        == len(set(dict(fingerprints).values()))
    )
    assert dict(fingerprints)[""] == "0" * 16
    assert with_fingerprint(docs.limit(0)).collect() == []


def test_phrase_hashes_locate_shared_text(spark):
    texts = {
        1: generate_text(1, 100) + generate_text(2, 300),
        2: generate_text(2, 300) + generate_text(3, 100),
        3: None,
    }
    phrases_by_doc = {1: {}, 2: {}}
    for phrase in extract_phrases(make_documents(spark, list(texts.items()))).collect():
        phrases_by_doc[phrase.doc_id][phrase.name] = texts[phrase.doc_id].encode()[
            phrase.start : phrase.end
        ]
    shared_hashes = phrases_by_doc[1].keys() & phrases_by_doc[2].keys()
    assert len(shared_hashes) > 5
    assert all(
        phrases_by_doc[1][phrase_hash] == phrases_by_doc[2][phrase_hash]
        for phrase_hash in shared_hashes
    )
