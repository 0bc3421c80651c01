import random

import pytest

from metric_windows.llm.licenses import COMMON_TEMPLATES, scan_licenses
from tests.llm.corpus import (
    make_documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    table,
    split_into_words,
)

NOTICE = next(text for label, text in COMMON_TEMPLATES if label == "bsd")


def make_templates(spark, rows=COMMON_TEMPLATES):
    return table(spark, list(rows), label="string", text="string")


def test_exact_matches_equal_brute_force(unusual_spark):
    rng = random.Random(7)
    valid_templates = [
        ("x", "a b a"),
        ("y", "a a a a"),
        ("z", "A, b. c-a b"),
        ("mit", "under the MIT license"),
    ]
    ignored_templates = [
        ("x", "a b a"),
        (None, "a b c"),
        ("short", "a b"),
        ("none", None),
    ]
    rows = [
        (doc_id, " ".join(rng.choices("aabc", k=rng.randint(1, 120))))
        for doc_id in range(25)
    ]
    rows += make_edge_case_rows("Under the MIT-License")

    def find_exact_matches(text):
        words = split_into_words(text)
        return sorted(
            (start, start + len(phrase), label)
            for label, phrase in (
                (label, split_into_words(template))
                for label, template in valid_templates
            )
            for start in range(len(words))
            if words[start : start + len(phrase)] == phrase
        )

    results = scan_licenses(
        make_documents(unusual_spark, rows),
        make_templates(unusual_spark, valid_templates + ignored_templates),
    ).collect()
    actual = [
        (
            row.doc_id,
            row.n_words,
            [match[:3] for match in row.matches if match.score == 1],
        )
        for row in results
    ]
    assert sort_rows(actual) == sort_rows(
        (doc_id, len(split_into_words(text)), find_exact_matches(text))
        for doc_id, text in rows
    )


def test_merges_nearby_alignment_diagonals_into_one_match(spark):
    n_words = len(split_into_words(NOTICE))
    prefix = generate_text(1, 30)
    rows = [
        (
            1,
            f"{prefix} {NOTICE.replace('binary forms,', 'binary forms, of any kind,')}",
        ),
        (2, f"{prefix} {NOTICE.replace('modification', 'changes')}"),
        (3, f"{prefix} {NOTICE.replace('with or without', 'without')}"),
        (4, NOTICE.replace("with or", f"{prefix} with or")),
        (5, f"{prefix} under the MIT roof"),
        (6, "GNU Lesser General Public License"),
    ]
    results = {
        row.doc_id: row
        for row in scan_licenses(
            make_documents(spark, rows), make_templates(spark)
        ).collect()
    }
    assert [
        [match[:3] for match in results[doc_id].matches] for doc_id in (1, 2, 3)
    ] == [[(30, 30 + n_words + length_delta, "bsd")] for length_delta in (3, 0, -2)]
    expected_scores = [
        n_words / (n_words + 3),
        (n_words - 1) / n_words,
        (n_words - 2) / n_words,
        0,
        0,
        1,
    ]
    assert [results[doc_id].score for doc_id, _ in rows] == pytest.approx(
        expected_scores
    )
    assert [results[doc_id].labels for doc_id in (4, 5, 6)] == [[], [], ["lgpl"]]


def test_handles_empty_tables(spark):
    assert (
        scan_licenses(make_documents(spark, []), make_templates(spark)).collect() == []
    )
    assert scan_licenses(
        make_documents(spark, [(1, "cc by nc")]), make_templates(spark, [])
    ).collect() == [(1, 3, [], [], 0.0)]
