"""Test tokenization, token files and sequence packing against the tokenizer library's full-text encoding."""

import itertools
import json
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from metric_windows.llm.packing import (
    pack_minimum_slack,
    pack_documents,
    explode_pieces,
)
from metric_windows.llm.token_files import (
    SequenceFile,
    SequenceFolder,
    to_arrow_uri,
    read_token_files,
    write_token_files,
)
from metric_windows.llm.tokenization import ID_TYPE, CachingEncoder, TokenizerFile
from tests.llm.corpus import (
    make_documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
)

BYTE_LEVEL = "byte_bpe_50k.json"
WORD_LEVEL = "word_bpe_49k.json"
ROWS = [
    (doc_id * 7 % 201, generate_text(doc_id, doc_id % 60)) for doc_id in range(200)
] + make_edge_case_rows("It's <|endoftext|> 1.5")
FRAGMENTS = [
    *" \n\t\r.,'!-<|/1aAZéΣ漢🙂\u0301\u00a0\u2028\x85\x1c",
    "  ",
    "'s",
    "'ll",
    "the",
    "<|endoftext|>",
]


@cache
def tokenizer_file(name):
    return TokenizerFile.read(name, end_id=2)


@cache
def library_tokenizer(file):
    return Tokenizer.from_str(file.definition)


cached_encoder = cache(CachingEncoder)


def get_reference_token_ids(file, text):
    return [
        *library_tokenizer(file).encode(text or "", add_special_tokens=False).ids,
        file.end_id,
    ]


def encode_texts(encoder, texts):
    token_ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [token_ids[start:end].tolist() for start, end in itertools.pairwise(offsets)]


def unpack_token_ids(buffer):
    return np.frombuffer(buffer, ID_TYPE).tolist()


@pytest.mark.parametrize("name", [BYTE_LEVEL, WORD_LEVEL])
@settings(deadline=None, max_examples=300)
@given(
    texts=st.lists(
        st.none() | st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join),
        max_size=6,
    )
)
def test_piecewise_encoding_matches_full_text_encoding(name, texts):
    file = tokenizer_file(name)
    assert cached_encoder(file).encodes_by_piece
    assert encode_texts(cached_encoder(file), texts) == [
        get_reference_token_ids(file, text) for text in texts
    ]


def test_unsupported_pre_tokenizer_falls_back_to_full_text_encoding():
    definition = json.loads(tokenizer_file(BYTE_LEVEL).definition)
    definition["pre_tokenizer"]["add_prefix_space"] = True
    file = TokenizerFile(json.dumps(definition), 0)
    texts = ["One, two.\nThree", None, "four"]
    assert encode_texts(CachingEncoder(file), texts) == [
        get_reference_token_ids(file, text) for text in texts
    ]


@pytest.mark.parametrize("sequence_length", [1, 64])
def test_token_files_round_trip(spark, tmp_path, sequence_length):
    session = spark.newSession()
    file = tokenizer_file(BYTE_LEVEL)
    output_dir = tmp_path / "token files"
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    manifest_df = write_token_files(
        make_documents(session, ROWS),
        file,
        str(output_dir),
        sequence_length,
        file_tokens=1000,
    )
    sorted_rows = sorted(
        ROWS,
        key=lambda row: (
            row[0] is None,
            row[0],
            row[1] is not None,
            (row[1] or "").encode(),
        ),
    )
    expected_ids = [get_reference_token_ids(file, text) for _, text in sorted_rows]

    actual_rows = read_token_files(session, str(output_dir)).orderBy("start").collect()
    assert [(row.doc_id, unpack_token_ids(row.ids)) for row in actual_rows] == [
        (row[0], token_ids) for row, token_ids in zip(sorted_rows, expected_ids)
    ]
    assert [row.start + row.n_tokens for row in actual_rows] == list(
        itertools.accumulate(map(len, expected_ids))
    )

    token_stream, n_sequences = [], 0
    for entry in manifest_df.orderBy("first_token").collect():
        sequences = SequenceFile(str(output_dir / entry.file))
        assert (entry.first_token, entry.first_sequence) == (
            len(token_stream),
            n_sequences,
        )
        for token_ids, mask in (sequences[index] for index in range(len(sequences))):
            assert (
                len(token_ids) == len(mask) == sequence_length
                and not token_ids.flags.owndata
            )
            token_stream += token_ids[mask.to_numpy(zero_copy_only=False)].tolist()
        n_sequences += len(sequences)
    assert manifest_df.count() > 8
    assert token_stream == list(itertools.chain.from_iterable(expected_ids))


def test_sequence_folder_supports_random_access(spark, tmp_path):
    file = tokenizer_file(BYTE_LEVEL)
    rows = ROWS[:200]
    assert (
        write_token_files(
            make_documents(spark, rows), file, str(tmp_path), sequence_length=32
        ).count()
        > 2
    )
    folder = SequenceFolder(str(tmp_path), max_open_files=2)
    sequences_by_index = {
        index: folder[index]
        for index in np.random.default_rng(0).permutation(len(folder)).tolist()
    }
    sequences = [sequences_by_index[index] for index in range(len(folder))]

    assert not any(token_ids.flags.owndata for token_ids, _ in sequences)
    token_stream = np.concatenate(
        [
            token_ids[mask.to_numpy(zero_copy_only=False)]
            for token_ids, mask in sequences
        ]
    )
    assert token_stream.tolist() == [
        token_id
        for _, text in sorted(rows)
        for token_id in get_reference_token_ids(file, text)
    ]
    for invalid_index in (-1, len(folder)):
        with pytest.raises(IndexError):
            folder[invalid_index]


@pytest.mark.parametrize(
    "hadoop_uri, expected",
    [
        ("s3a://bucket/a", "s3://bucket/a"),
        ("s3n://bucket/a", "s3://bucket/a"),
        ("hdfs://nn/s3a:", "hdfs://nn/s3a:"),
    ],
)
def test_converts_hadoop_uri_schemes_to_pyarrow(hadoop_uri, expected):
    assert to_arrow_uri(hadoop_uri) == expected


def test_ignores_orphan_files_and_rejects_overwrite(spark, tmp_path):
    (tmp_path / "tokens-of-a-lost-task.arrows").write_bytes(b"cut off")
    write_token_files(
        make_documents(spark, []), tokenizer_file(BYTE_LEVEL), str(tmp_path)
    )
    assert read_token_files(spark, str(tmp_path)).collect() == []
    assert list(SequenceFolder(str(tmp_path))) == []
    with pytest.raises(FileExistsError):
        write_token_files(
            make_documents(spark, ROWS), tokenizer_file(BYTE_LEVEL), str(tmp_path)
        )


@settings(deadline=None, max_examples=150)
@given(st.lists(st.integers(1, 20), max_size=11))
def test_each_bin_minimizes_slack_for_remaining_lengths(lengths):
    remaining_counts = Counter(lengths)
    for longest, *other_lengths in pack_minimum_slack(lengths, 20):
        assert longest == max(remaining_counts.elements())
        remaining_counts[longest] -= 1
        candidates = list(remaining_counts.elements())
        subset_sums = {
            sum(subset)
            for size in range(len(candidates) + 1)
            for subset in itertools.combinations(candidates, size)
        }
        assert sum(other_lengths) == max(
            total for total in subset_sums if total <= 20 - longest
        )
        remaining_counts.subtract(other_lengths)
    assert not any(remaining_counts.values())


def test_packs_each_token_exactly_once_with_little_padding(spark):
    file = tokenizer_file(WORD_LEVEL)
    packed_df = pack_documents(
        make_documents(spark, ROWS), file, capacity=256, pad_id=7, pool_tokens=2000
    )
    sequences = {row.sequence_id: row for row in packed_df.collect()}
    pieces = explode_pieces(packed_df).collect()

    tokens_by_sequence = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert (
            piece.offset == len(tokens_by_sequence[piece.sequence_id])
            and piece.length == len(unpack_token_ids(piece.ids)) > 0
        )
        tokens_by_sequence[piece.sequence_id] += unpack_token_ids(piece.ids)
    assert {
        sequence_id: token_ids + [7] * (256 - len(token_ids))
        for sequence_id, token_ids in tokens_by_sequence.items()
    } == {
        sequence_id: unpack_token_ids(row.ids) for sequence_id, row in sequences.items()
    }
    assert sum(row.n_tokens < 0.99 * 256 for row in sequences.values()) <= 3

    tokenized_docs = [
        (doc_id, get_reference_token_ids(file, text)) for doc_id, text in ROWS
    ]
    assert Counter(
        (piece.doc_id, piece.doc_tokens, *indexed_token)
        for piece in pieces
        for indexed_token in enumerate(unpack_token_ids(piece.ids), piece.start)
    ) == Counter(
        (doc_id, len(token_ids), *indexed_token)
        for doc_id, token_ids in tokenized_docs
        for indexed_token in enumerate(token_ids)
    )


def test_splits_documents_to_fill_sequences_unless_slack_is_allowed(spark):
    file = tokenizer_file(WORD_LEVEL)
    docs_df = make_documents(
        spark, [(doc_id, "a " * 5) for doc_id in range(10)]
    ).coalesce(1)
    assert [
        row.n_tokens for row in pack_documents(docs_df, file, capacity=10).collect()
    ] == [10] * 6
    assert [
        row.n_tokens
        for row in pack_documents(docs_df, file, capacity=10, max_slack=1).collect()
    ] == [6] * 10
    assert pack_documents(docs_df.limit(0), file).collect() == []


def test_packing_is_independent_of_row_order(spark):
    file = tokenizer_file(WORD_LEVEL)
    docs_df = make_documents(spark, ROWS[:80]).coalesce(1)
    packed_dfs = (
        pack_documents(df, file, capacity=128)
        for df in (docs_df, docs_df.orderBy("text").limit(80))
    )
    assert sort_rows(next(packed_dfs).collect()) == sort_rows(
        next(packed_dfs).collect()
    )
