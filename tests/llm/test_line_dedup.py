import random

import pytest

from metric_windows.llm.line_dedup import drop_repeated_lines
from tests.llm.corpus import (
    make_documents,
    sort_rows,
    make_edge_case_rows,
    spans_to_tuples,
    generate_text,
    find_true_spans,
)


def brute_force_dedup(rows, min_lines, min_bytes):
    """Deduplicate by comparing every run of consecutive lines, of any length, with all earlier runs."""
    seen = set()
    for doc_id, text in rows:
        lines = text.split("\n")
        removed = [False] * len(lines)
        for start in range(len(lines)):
            for end in range(start + 1, len(lines) + 1):
                run = tuple(lines[start:end])
                if run in seen and (
                    len(run) >= min_lines or len("".join(run).encode()) >= min_bytes
                ):
                    removed[start:end] = [True] * len(run)
                seen.add(run)
        yield doc_id, "\n".join(
            line for line, is_removed in zip(lines, removed) if not is_removed
        ), find_true_spans(removed), sum(removed)


@pytest.mark.parametrize("min_lines, min_bytes", [(3, 20), (3, 200), (4, 9), (1, 200)])
def test_line_dedup_matches_brute_force(spark, min_lines, min_bytes):
    rng = random.Random(min_lines)
    lines = ["a", "b", "c", "dé", "four", "fiver", "a longer line"]
    rows = [
        (doc_id, "\n".join(rng.choices(lines, k=rng.randint(1, 25))))
        for doc_id in range(40)
    ]
    result = drop_repeated_lines(
        make_documents(spark, rows), min_lines, min_bytes
    ).collect()
    actual = [
        (row.doc_id, row.text, spans_to_tuples(row.removed_lines), row.n_lines_removed)
        for row in result
    ]
    assert sorted(actual) == list(brute_force_dedup(rows, min_lines, min_bytes))


def test_keeps_only_first_occurrence_of_boilerplate_line(spark):
    footer = "Subscribe to our newsletter for more."
    rows = [
        (
            doc_id,
            f"Thanks!\n{generate_text(doc_id, 20)}\n{footer}\n{generate_text(100 + doc_id, 20)}",
        )
        for doc_id in range(50)
    ]
    texts = dict(
        drop_repeated_lines(make_documents(spark, rows))
        .select("doc_id", "text")
        .collect()
    )
    assert texts == dict(rows) | {
        doc_id: text.replace(f"{footer}\n", "") for doc_id, text in rows[1:]
    }


def test_duplicate_detection_ignores_blank_lines_and_surrounding_whitespace(spark):
    rows = [
        (1, "a\nb\nc\n\n\n\n"),
        (2, "top\n\n a \r\n\nb\n \nc\n\nend\n"),
        (3, "x\n\n\n\n\ny"),
        (4, "a\nb\nz"),
    ]
    texts = dict(
        drop_repeated_lines(make_documents(spark, rows))
        .select("doc_id", "text")
        .collect()
    )
    assert texts == dict(rows) | {2: "top\n\nend\n"}


def test_handles_edge_case_rows(spark):
    passage = generate_text(1, 60)
    rows = make_edge_case_rows(passage)
    docs = make_documents(spark, rows)
    result = drop_repeated_lines(docs)
    assert result.columns == [*docs.columns, "removed_lines", "n_lines_removed"]
    # The passage is retained only in the document with the smallest id, where it appears mid-text.
    expected = [
        (doc_id, text and text.removesuffix(f"\n{passage}").removesuffix(passage))
        for doc_id, text in rows
    ]
    assert sort_rows(result.select("doc_id", "text").collect()) == sort_rows(expected)
    assert drop_repeated_lines(result.limit(0)).collect() == []


def test_deduplicates_document_with_many_lines(spark):
    unique_text = "\n".join(
        f"line number {number} of a very long text" for number in range(60_000)
    )
    assert (
        drop_repeated_lines(
            make_documents(spark, [(1, f"{unique_text}\n{unique_text}")])
        )
        .first()
        .text
        == unique_text
    )
