import math
import random
import string
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from metric_windows.llm import language_model
from metric_windows.llm.jobs import read_table
from metric_windows.llm.kneser_ney import ModelShard, add_up, build_ngrams
from metric_windows.llm.language_model import NgramModel
from metric_windows.llm.quality import drop_low_quality, rate_quality, get_trusted_ids
from metric_windows.llm.tables import stored
from metric_windows.llm.token_blocks import (
    BEGIN,
    END,
    encode,
    pack_arrays,
    build_token_blocks,
    unpack_arrays,
)
from tests.llm.corpus import (
    make_documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    table,
)


class ReferenceKneserNey:
    """Dictionary-based reference implementation of modified Kneser-Ney smoothing."""

    def __init__(self, sentences, order, vocab_size):
        self.order = order
        self.n_ids = vocab_size
        self.following = defaultdict(dict)
        self.discounts = {}
        counts = Counter(
            ngram for token_ids in sentences for ngram in self.grams(token_ids)
        )
        for ngram_order in range(order, 0, -1):
            n = Counter(counts.values())
            ratio = n[1] / (n[1] + 2 * n[2])
            estimated_discounts = [
                k - (k + 1) * ratio * n[k + 1] / n[k] if n[k] and n[4] else 0
                for k in (1, 2, 3)
            ]
            self.discounts[ngram_order] = (
                [0, *estimated_discounts]
                if min(estimated_discounts) > 0
                else [0, 0.5, 1, 1.5]
            )
            lower_order_counts = Counter()
            for ngram, count in counts.items():
                self.following[ngram[:-1]][ngram[-1]] = count
                lower_order_counts[ngram[1:]] += count if ngram[1:2] == (BEGIN,) else 1
            counts = lower_order_counts

    def grams(self, token_ids):
        padded = [BEGIN] * (self.order - 1) + token_ids
        return [tuple(padded[i : i + self.order]) for i in range(len(token_ids))]

    def probability(self, ngram):
        if not ngram:
            return 1 / (self.n_ids - 1)
        next_token_counts = self.following.get(ngram[:-1])
        discounts = self.discounts[len(ngram)]
        lower_order_prob = self.probability(ngram[1:])
        if not next_token_counts:
            return lower_order_prob
        count = next_token_counts.get(ngram[-1], 0)
        backoff_mass = sum(
            discounts[min(token_count, 3)] for token_count in next_token_counts.values()
        )
        return (
            count - discounts[min(count, 3)] + backoff_mass * lower_order_prob
        ) / sum(next_token_counts.values())

    def perplexity(self, token_ids):
        return math.exp(
            -sum(math.log(self.probability(ngram)) for ngram in self.grams(token_ids))
            / len(token_ids)
        )


def encode_to_ids(text):
    return encode(pa.array([text], pa.string())).tolist()


@pytest.mark.parametrize("order", [2, 3, 4])
def test_sharded_perplexities_match_reference_model(spark, order):
    texts = [generate_text(seed, 10 + seed) for seed in range(90)] + [
        None,
        "UNSEEN!! words",
        generate_text(0, 10),
    ]
    rows = [(int(doc_id >= 75), doc_id, text) for doc_id, text in enumerate(texts)]
    rows = table(spark, rows, part="int64", doc="int64", text="string")
    blocks_df = stored(build_token_blocks(rows.repartition(5)))
    model = NgramModel.train(blocks_df.filter("part = 0"), order, stored)

    sentences = [encode_to_ids(text) for text in texts]
    vocabulary = {
        token_id for token_ids in sentences[:75] for token_id in token_ids
    } | {encode_to_ids("UNSEEN")[0]}
    reference = ReferenceKneserNey(sentences[:75], order, len(vocabulary | {BEGIN}))
    context = tuple(sentences[0][: order - 1])
    assert sum(
        reference.probability((*context, token_id)) for token_id in vocabulary
    ) == pytest.approx(1)
    scores = model.score(blocks_df, stored).orderBy("doc").collect()
    assert [row.n_tokens for row in scores] == [
        len(token_ids) for token_ids in sentences
    ]
    assert [row.perplexity for row in scores] == pytest.approx(
        [reference.perplexity(token_ids) for token_ids in sentences], rel=1e-4
    )


def test_scores_are_independent_of_slice_and_pass_counts(spark, monkeypatch):
    docs_df = table(
        spark,
        [(0, seed, generate_text(seed, 40)) for seed in range(60)],
        part="int64",
        doc="int64",
        text="string",
    )
    blocks_df = stored(build_token_blocks(docs_df.repartition(5)))
    model = NgramModel.train(blocks_df, 3, stored)
    expected = sort_rows(model.score(blocks_df, stored).collect())
    monkeypatch.setattr(language_model, "_TOKENS_PER_PASS", 500)
    monkeypatch.setattr(language_model, "_MIN_SLICES", 3)
    assert sort_rows(model.score(blocks_df, stored).collect()) == expected


def test_counting_and_scoring_do_not_sort_ngrams(monkeypatch):
    sentences = [encode_to_ids(generate_text(seed, 60)) for seed in range(40)]
    reference = ReferenceKneserNey(sentences[1:], 3, 10_000)
    train_ids = np.array(sum(sentences[1:], []), np.uint64)
    eval_ids = np.array(sentences[0], np.uint64)
    unigram_probs = np.array(
        [reference.probability((token_id,)) for token_id in sentences[0]]
    )
    with monkeypatch.context() as patch:
        for name in ("sort", "argsort", "lexsort", "unique", "searchsorted"):
            patch.setattr(
                np,
                name,
                lambda *_, **__: pytest.fail(
                    "the time per n-gram must not grow with the batch"
                ),
            )
        counts = add_up(
            [
                (
                    build_ngrams(train_ids, train_ids == END, 3),
                    np.ones(len(train_ids), np.int64),
                )
            ]
        )
        shard = ModelShard(
            [counts], np.array([reference.discounts[2], reference.discounts[3]])
        )
        actual = shard.probabilities(
            build_ngrams(eval_ids, eval_ids == END, 3), unigram_probs
        )
    assert actual.tolist() == pytest.approx(
        list(map(reference.probability, reference.grams(sentences[0]))), rel=1e-12
    )


def test_pack_arrays_drops_unused_bytes_and_leaves_hashes_uncompressed():
    assert pack_arrays(np.arange(1000, dtype=np.int64)) == pack_arrays(
        np.arange(1000, dtype=np.int16)
    )
    hashes = np.array(encode_to_ids(generate_text(0, 500)), np.uint64)
    assert hashes.tobytes() in pack_arrays(hashes)


def test_packed_arrays_round_trip_across_lengths_and_value_ranges():
    arrays = [np.array([2**bits - 1, 0, 2**bits // 2], np.uint64) for bits in range(65)]
    for dtype in (np.int32, np.int64):
        arrays += [
            np.empty(0, dtype),
            np.zeros(5, dtype),
            np.array([np.iinfo(dtype).min, -1, np.iinfo(dtype).max], dtype),
        ]
    unpacked = unpack_arrays(
        pack_arrays(*arrays), *(array.dtype.type for array in arrays)
    )
    assert [(array.dtype, array.tolist()) for array in unpacked] == [
        (array.dtype, array.tolist()) for array in arrays
    ]


def test_encode_preserves_token_ids_except_in_long_repeated_runs():
    the_id, cat_id, dog_id, uppercase_id, period_id, symbols_id, end_id = encode_to_ids(
        "the cat dog CAT. ###"
    )
    assert (
        end_id == END
        and len({the_id, cat_id, dog_id, uppercase_id, period_id, symbols_id}) == 6
    )
    encoded_batch = encode(pa.array(["the the the", None, "the the"]))
    assert encoded_batch.tolist() == [
        the_id,
        the_id,
        the_id,
        END,
        END,
        the_id,
        the_id,
        END,
    ]
    assert encode_to_ids("the " * 6).count(the_id) == 3


def test_large_vocabulary_is_not_truncated(spark):
    text = " ".join(f"w{i}" for i in range(70_000))
    blocks_df = stored(
        build_token_blocks(
            table(spark, [(0, 0, text)], part="int64", doc="int64", text="string")
        )
    )
    assert (
        NgramModel.train(blocks_df, 3, stored).words.count()
        == len(encode_to_ids(text))
        == 70_001
    )


def test_random_letters_are_rejected(spark):
    # Generate synthetic gibberish documents.
    rng = random.Random(0)
    words = [
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(4, 8)))
        for _ in range(450)
    ]
    gibberish_rows = [(100 + i, " ".join(words[i::5])) for i in range(5)]
    docs_df = make_documents(
        spark,
        [(doc_id, generate_text(doc_id, 90)) for doc_id in range(80)] + gibberish_rows,
    )
    ratings_df = rate_quality(
        docs_df, table(spark, [(doc_id,) for doc_id in range(60)], doc_id="int64")
    )
    assert {row.doc_id for row in ratings_df.collect() if not row.keep} == set(
        dict(gibberish_rows)
    )


def test_held_out_labels_are_predicted(spark, archives):
    data_dir = str(archives / "sf0.01")
    labels_df = read_table(spark, data_dir, "labels")
    is_held_out = F.col("doc_id") % 3 == 0
    ratings_df = rate_quality(
        read_table(spark, data_dir, "documents"),
        get_trusted_ids(labels_df.filter(~is_held_out)),
    )
    eval_df = ratings_df.join(
        labels_df.filter(is_held_out | (F.col("quality") == 0)), "doc_id"
    )
    retention_rates = dict(
        eval_df.groupBy("quality").agg(F.avg(F.col("keep").cast("int"))).collect()
    )
    assert retention_rates[1] >= 0.97 and retention_rates[0] <= 0.1


def test_drops_low_quality_and_blank_documents_but_keeps_valid_edge_cases(
    unusual_spark,
):
    # Synthetic text, deliberately corrupted for this test.
    low_quality_rows = [
        (100, generate_text(100, 90).upper().replace(" ", "!! ")),
        (101, generate_text(101, 90).replace(" ", " | ")),
    ]
    low_quality_rows.append((102, "ka " * 90))
    rows = [
        (doc_id, generate_text(doc_id, 90)) for doc_id in range(80)
    ] + make_edge_case_rows(generate_text(1, 90))
    docs_df = make_documents(unusual_spark, rows + low_quality_rows)
    trusted_ids_df = table(
        unusual_spark,
        [(doc_id,) for doc_id in [*range(60), 1, None, 777]],
        doc_id="int64",
    )
    filtered_df = drop_low_quality(docs_df, trusted_ids_df)
    assert filtered_df.columns == docs_df.columns
    expected = [row for row in rows if (row[1] or "").strip() and row[0] != 9010]
    assert sort_rows(
        filtered_df.select("doc_id", "text").filter("NOT doc_id <=> 9010").collect()
    ) == sort_rows(expected)


def test_empty_tables(spark):
    empty_ids_df = table(spark, [], doc_id="int64")
    assert rate_quality(make_documents(spark, []), empty_ids_df).collect() == []
    ratings_df = rate_quality(
        make_documents(spark, [(1, "a b"), (2, "### ###"), (3, None)]), empty_ids_df
    )
    assert dict(ratings_df.select("doc_id", "keep").collect()) == {
        1: True,
        2: True,
        3: False,
    }


def test_only_high_quality_non_toxic_documents_are_trusted(spark):
    labels = [(1, 1, 0), (2, 1, None), (3, 1, 1), (4, 0, 0), (5, None, 0)]
    assert get_trusted_ids(
        table(spark, labels, doc_id="int64", quality="int32", toxic="int32")
    ).collect() == [(1,), (2,)]
