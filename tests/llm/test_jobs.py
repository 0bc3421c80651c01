"""Test the built-in report jobs against reference implementations on the sample corpus."""

import itertools
import zlib
from hashlib import sha256

import numpy as np
import pytest

from metric_windows.llm import jobs
from metric_windows.llm.__main__ import main
from metric_windows.llm.jobs_sql import URL_VERDICTS
from metric_windows.llm.tokenization import TokenizerFile
from tests.comparison import assert_matches_sql
from tests.llm.corpus import sample_rows, split_into_words
from tests.llm.test_decontamination import extract_ngrams
from tests.llm.test_line_dedup import brute_force_dedup as plain_line_dedup
from tests.llm.test_simhash import brute_force_cluster_labels, reference_simhash
from tests.llm.test_substring_dedup import brute_force as plain_substring_dedup
from tests.llm.test_tokens import BYTE_LEVEL, WORD_LEVEL, get_reference_token_ids


@pytest.fixture(scope="module")
def docs(archives):
    return sorted(sample_rows(archives))


@pytest.fixture
def report(spark, archives):
    return lambda job: sorted(job(spark, str(archives / "sf0.001")).collect())


def checksum(token_ids):
    return zlib.crc32(np.array(token_ids, "<u4").tobytes())


def test_benchmark_contamination(report, docs, archives):
    item_ids_by_ngram = {}
    for item_id, text in sample_rows(archives, "benchmark", ("item_id", "text")):
        for ngram in extract_ngrams(text, 10):
            item_ids_by_ngram.setdefault(ngram, set()).add(str(item_id))
    ngram_sizes = set(map(len, item_ids_by_ngram))

    def build_expected_row(doc_id, text):
        words = split_into_words(text)
        hit_positions = set()
        item_ids = set()
        for size in ngram_sizes:
            for start in range(len(words) - size + 1):
                if matched_ids := item_ids_by_ngram.get(
                    tuple(words[start : start + size])
                ):
                    hit_positions.update(range(start, start + size))
                    item_ids |= matched_ids
        return (
            doc_id,
            len(words),
            len(hit_positions),
            len(item_ids),
            sha256(",".join(sorted(item_ids)).encode()).hexdigest(),
            bool(hit_positions),
        )

    rows = report(jobs.benchmark_contamination)
    assert [row[:6] for row in rows] == list(
        itertools.starmap(build_expected_row, docs)
    )
    assert any(row.contaminated for row in rows)


def test_document_fingerprints(report, docs):
    rows = report(jobs.document_fingerprints)
    assert [row.doc_id for row in rows] == [doc_id for doc_id, _ in docs]
    texts = [text for _, text in docs]
    fingerprints = [row.fingerprint for row in rows]
    assert (
        len(set(zip(texts, fingerprints)))
        == len(set(texts))
        == len(set(fingerprints))
        < len(docs)
    )


def test_token_file_round_trip(report, docs):
    tokenizer_file = TokenizerFile.read(BYTE_LEVEL, end_id=0)
    tokens_by_doc = [get_reference_token_ids(tokenizer_file, text) for _, text in docs]
    starts = itertools.accumulate(map(len, tokens_by_doc), initial=0)
    expected = [
        (doc_id, start, len(token_ids), checksum(token_ids))
        for (doc_id, _), start, token_ids in zip(docs, starts, tokens_by_doc)
    ]
    assert report(jobs.token_file_round_trip) == expected


def test_deduplicated_lines(report, docs):
    expected = [
        (doc_id, n_removed, len(spans), text)
        for doc_id, text, spans, n_removed in plain_line_dedup(docs, 3, 20)
    ]
    assert report(jobs.deduplicated_lines) == expected


def test_deduplicated_substrings(report, docs):
    assert report(jobs.deduplicated_substrings) == [
        (
            doc_id,
            len(deduped_bytes) + n_removed,
            n_removed,
            len(spans),
            sha256(deduped_bytes).hexdigest(),
        )
        for doc_id, spans, n_removed, deduped_bytes in plain_substring_dedup(docs, 400)
    ]


def test_packed_pieces(report, docs):
    tokenizer_file = TokenizerFile.read(WORD_LEVEL, end_id=2)
    tokens_by_doc = {
        doc_id: get_reference_token_ids(tokenizer_file, text) for doc_id, text in docs
    }
    chunks = report(jobs.packed_pieces)
    packed_counts = dict.fromkeys(tokens_by_doc, 0)
    for doc_id, start, length, ids_crc32, doc_tokens, _, offset in chunks:
        assert (start, doc_tokens) == (
            packed_counts[doc_id],
            len(tokens_by_doc[doc_id]),
        ) and offset + length <= 4096
        assert ids_crc32 == checksum(tokens_by_doc[doc_id][start : start + length])
        packed_counts[doc_id] += length
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }
    assert len({chunk.sequence_id for chunk in chunks}) == -(
        -sum(packed_counts.values()) // 4096
    )


def test_license_report(report, docs):
    label_by_phrase = {
        "under the mit license": "mit",
        "apache license version 2": "apache-2",
        "cc by nc": "cc-by-nc",
    }

    def build_expected_row(doc_id, text):
        words = split_into_words(text)
        matches = [
            (start, label)
            for phrase, label in label_by_phrase.items()
            for start in range(len(words))
            if words[start : start + len(phrase.split())] == phrase.split()
        ]
        starts = [start for start, _ in matches]
        matched_labels = ",".join(sorted({label for _, label in matches}))
        return (
            doc_id,
            len(words),
            len(matches),
            min(starts, default=None),
            max(starts, default=None),
            matched_labels,
        )

    rows = report(jobs.license_report)
    assert [row[:6] for row in rows] == list(
        itertools.starmap(build_expected_row, docs)
    )
    base_match_rows = [row for row in rows if row.n_base]
    assert base_match_rows and all(
        set(row.base_labels.split(",")) <= set(row.labels.split(","))
        for row in base_match_rows
    )


def test_simhash_classes(report, docs):
    fingerprints = [reference_simhash(text) for _, text in docs]
    assert report(jobs.simhash_classes) == [
        (doc_id, f"{fingerprint:016x}", docs[representative_index][0])
        for (doc_id, _), fingerprint, representative_index in zip(
            docs, fingerprints, brute_force_cluster_labels(fingerprints, 2)
        )
    ]


def test_quality_ratings(report, docs):
    rows = report(jobs.quality_ratings)
    assert [row.doc_id for row in rows] == [doc_id for doc_id, _ in docs]
    assert 0.75 < np.mean([row.keep for row in rows]) < 0.95


def test_url_verdicts(spark, archives):
    data_dir = str(archives / "sf0.01")
    assert (
        assert_matches_sql(jobs.url_verdicts(spark, data_dir), data_dir, URL_VERDICTS)
        > 0
    )


def test_cli_runs_job_by_name(spark, archives, tmp_path):
    main(
        [
            "url_verdicts",
            f"--corpus={archives}/sf0.001",
            f"--output={tmp_path}/verdicts",
        ]
    )
    assert {
        row.verdict for row in spark.read.parquet(f"{tmp_path}/verdicts").collect()
    } == {"allow", "block"}
