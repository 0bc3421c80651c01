import random

import pytest

from metric_windows.llm.decontamination import (
    find_benchmark_matches,
    measure_contamination,
    drop_contaminated,
)
from metric_windows.llm.phrase_index import find_phrases, build_postings
from metric_windows.llm.tables import stored
from tests.llm.corpus import (
    make_documents,
    sort_rows,
    make_edge_case_rows,
    spans_to_tuples,
    generate_text,
    find_true_spans,
    table,
    split_into_words,
)

BENCHMARK_ITEMS = [
    (1, generate_text(1, 25)),
    (1, generate_text(1, 25)),
    (2, "Ka, LO!"),
    (10, "école İSTANBUL"),
    (11, "zuzuzu"),
    (12, "mi " * 12),
    (None, generate_text(2, 12)),
    (13, None),
    (14, "?!"),
    (15, "words that no document has"),
]
DOCUMENT_ROWS = [
    (
        1,
        f"{generate_text(3, 40)} {generate_text(1, 25).upper().replace('É', 'é').replace('SS', 'ß')} {generate_text(4, 9)}",
    ),
    (2, " ".join(split_into_words(generate_text(1, 25))[:9])),
    (3, generate_text(2, 12)),
    (4, "mi " * 200),
    *make_edge_case_rows(generate_text(1, 25)),
]


def make_benchmark(spark, items):
    return table(spark, items, item_id="int64", text="string")


def extract_ngrams(text, size):
    words = split_into_words(text)
    return (
        [tuple(words[i : i + size]) for i in range(max(len(words) - size, 0) + 1)]
        if words
        else []
    )


def brute_force_contamination(text):
    words, item_ids = split_into_words(text), set()
    hit_mask = [False] * len(words)
    for item_id, item_text in BENCHMARK_ITEMS:
        for ngram in extract_ngrams(item_text, 10):
            for start in (i for i, word in enumerate(words) if word == ngram[0]):
                if tuple(words[start : start + len(ngram)]) == ngram:
                    hit_mask[start : start + len(ngram)] = [True] * len(ngram)
                    item_ids.add(item_id)
    return (
        len(words),
        sum(hit_mask),
        find_true_spans(hit_mask),
        sorted(item_ids - {None}),
    )


@pytest.mark.parametrize("session", ["spark", "unusual_spark"])
def test_contamination_matches_brute_force_with_and_without_broadcast(session, request):
    spark = request.getfixturevalue(session)
    report = measure_contamination(
        make_documents(spark, DOCUMENT_ROWS), make_benchmark(spark, BENCHMARK_ITEMS)
    ).collect()
    actual = [
        (row.doc_id, row.n_words, row.n_hit, spans_to_tuples(row.spans), row.item_ids)
        for row in report
    ]
    assert sort_rows(actual) == sort_rows(
        (doc_id, *brute_force_contamination(text)) for doc_id, text in DOCUMENT_ROWS
    )


def test_proximity_search_matches_brute_force(spark):
    rng = random.Random(5)
    rows = [(doc_id, " ".join(rng.choices("abcdefg", k=150))) for doc_id in range(6)]
    items = [
        (item_id, " ".join(rng.choices("abcdefg", k=item_id)))
        for item_id in range(1, 7)
    ]
    expected = []
    for doc_id, text in rows:
        word_by_position = dict(enumerate(split_into_words(text)))
        for item_id, item_text in items:
            for item_start, ngram in enumerate(extract_ngrams(item_text, 4)):
                for start in range(-2, len(word_by_position)):
                    shifts = [
                        next(
                            (
                                shift
                                for shift in range(3)
                                if word_by_position.get(start + i + shift) == term
                            ),
                            None,
                        )
                        for i, term in enumerate(ngram)
                    ]
                    if None not in shifts and min(shifts) == 0:
                        expected.append(
                            (doc_id, item_id, item_start, start, max(shifts))
                        )
    matches = find_benchmark_matches(
        make_documents(spark, rows),
        make_benchmark(spark, items),
        window_words=4,
        slop=2,
    )
    assert {match[-1] for match in expected} == {0, 1, 2}
    assert sort_rows(matches.collect()) == sort_rows(expected)


def test_full_index_supports_ad_hoc_phrase_queries(spark):
    postings = stored(
        build_postings(
            make_documents(spark, [(1, "to be or not to be"), (2, "not to do")])
        )
    )
    phrases = spark.sql(
        "SELECT explode(array(array('to', 'be'), array('be', 'not'))) AS terms"
    )
    matches = find_phrases(postings, phrases, slop=0, store=stored).select(
        "doc_rank", "terms", "start"
    )
    assert sort_rows(matches.collect()) == [(1, ["to", "be"], 0), (1, ["to", "be"], 4)]


def test_drop_contaminated_preserves_clean_rows(spark):
    docs = make_documents(spark, DOCUMENT_ROWS)
    clean_rows = [
        row for row in docs.collect() if not brute_force_contamination(row.text)[1]
    ]
    assert sort_rows(
        drop_contaminated(docs, make_benchmark(spark, BENCHMARK_ITEMS)).collect()
    ) == sort_rows(clean_rows)


def test_detects_contamination_at_end_of_large_document(spark):
    docs = make_documents(spark, [(1, "ka filler " * 250_000 + generate_text(1, 25))])
    assert spans_to_tuples(
        measure_contamination(docs, make_benchmark(spark, BENCHMARK_ITEMS))
        .first()
        .spans
    ) == [(500_000, 500_025)]


def test_handles_empty_tables(spark):
    assert (
        measure_contamination(
            make_documents(spark, []), make_benchmark(spark, BENCHMARK_ITEMS)
        ).collect()
        == []
    )
    report = measure_contamination(
        make_documents(spark, [(1, "a b")]), make_benchmark(spark, [])
    )
    assert report.select("doc_id", "n_words", "n_hit").collect() == [(1, 2, 0)]
