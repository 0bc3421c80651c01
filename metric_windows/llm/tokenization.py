"""Encode text as token ids using a tokenizer file from the ``tokenizers`` library.

A few frequent words make up most of a corpus, so texts are pre-split at boundaries the tokenizer would use anyway.
Each distinct piece is encoded once per worker and the ids are concatenated. The result matches encoding the whole text.
"""

import itertools
import os
import string
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from metric_windows.functions.workers import register_pickle_by_value
from metric_windows.llm.batches import (
    lengths_to_offsets,
    split_bytes,
    slices_by_size,
    flatten_text_bytes,
)

register_pickle_by_value(__name__)

# Element type of the binary token id columns that the operators return.
ID_TYPE = np.dtype("<u4")

_CACHE_BYTES = 24 << 20
_SPLIT_CHUNK_BYTES = 2 << 20
_ENCODE_CHUNK_SIZE = 1 << 14


def _build_byte_mask(characters: str) -> np.ndarray:
    return np.isin(np.arange(256), list(characters.encode()))


_IS_ALPHANUMERIC = _build_byte_mask(string.ascii_letters + string.digits)
# Punctuation, excluding characters commonly used in special tokens.
_IS_PUNCTUATION = _build_byte_mask("!\"#$%&'()*+,-.:;=?@")


@dataclass(frozen=True)
class TokenizerFile:
    """A serialized tokenizer and its end-of-document token id."""

    definition: str
    end_id: int

    @classmethod
    def read(cls, name: str, end_id: int, folder: str | None = None) -> "TokenizerFile":
        """Read a local tokenizer file. ``folder`` defaults to the ``TOKENIZER_DIR`` environment variable."""
        return cls(
            Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(
                encoding="utf-8"
            ),
            end_id,
        )


class CachingEncoder:
    """A tokenizer with a size-limited cache of encoded pieces."""

    def __init__(self, file: TokenizerFile):
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(file.definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end_id = file.end_id
        self.largest_id = max(self._tokenizer.get_vocab_size() - 1, file.end_id)
        self.encodes_by_piece = _supports_presplitting(self._tokenizer)
        self._pieces = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.uint32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids and per-text offsets. Each text ends in ``end_id``; nulls count as empty."""
        chunks = [
            self._encode_some(texts[chunk])
            for chunk in slices_by_size(texts, _SPLIT_CHUNK_BYTES)
        ]
        ids, lengths = zip(*(chunks or [self._encode_some(texts)]))
        return np.concatenate(ids), lengths_to_offsets(np.concatenate(lengths))

    def _encode_some(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        pa.default_memory_pool().release_unused()
        data, offsets = flatten_text_bytes(texts)
        starts = (
            _find_piece_starts(data, offsets)
            if self.encodes_by_piece
            else np.unique(offsets)[:-1]
        )
        pieces = split_bytes(data, starts).dictionary_encode()
        encoded = self._look_up(pieces.dictionary.cast(pa.binary())).take(
            pieces.indices
        )
        token_offsets = lengths_to_offsets(encoded.value_lengths().to_numpy())[
            np.searchsorted(starts, offsets)
        ]
        ids = np.insert(encoded.flatten().to_numpy(), token_offsets[1:], self._end_id)
        return ids.astype(ID_TYPE, copy=False), np.diff(token_offsets) + 1

    def _look_up(self, unique_pieces: pa.Array) -> pa.Array:
        if self._pieces.nbytes + self._ids.nbytes > _CACHE_BYTES:
            # Frequent pieces tend to be cached early, so evict the newest entries.
            n_retained = len(self._pieces) * 3 // 4
            self._pieces, self._ids = self._pieces[:n_retained], self._ids[:n_retained]
        # index_in builds a hash table from its second argument, so pass the batch there rather than the cache.
        batch_indices = pc.index_in(self._pieces, unique_pieces)
        cache_indices = np.full(len(unique_pieces), -1)
        cache_indices[batch_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            batch_indices.is_valid()
        ).to_numpy()
        is_miss = cache_indices < 0
        misses = unique_pieces.filter(is_miss)
        cache_indices[is_miss] = len(self._pieces) + np.arange(len(misses))
        encoded = [
            self._encode_each(misses[chunk])
            for chunk in slices_by_size(misses, _ENCODE_CHUNK_SIZE)
        ]
        self._pieces, self._ids = pa.concat_arrays(
            [self._pieces, misses]
        ), pa.concat_arrays([self._ids, *encoded])
        return self._ids.take(cache_indices)

    def _encode_each(self, pieces: pa.Array) -> pa.Array:
        texts = [
            piece.decode(errors="replace")
            for piece in pieces.to_numpy(zero_copy_only=False)
        ]
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return pa.array([encoding.ids for encoding in encodings], self._ids.type)


def broadcast_encoder(
    spark: SparkSession, file: TokenizerFile
) -> Callable[[], CachingEncoder]:
    """Return a function that gets or creates the current Python worker's encoder.

    The encoder is cached in a broadcast value, which a worker reuses across the tasks of a job.
    """
    broadcast = spark.sparkContext.broadcast({"definition": file.definition})
    end_id = file.end_id

    def get_encoder() -> CachingEncoder:
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = CachingEncoder(
                TokenizerFile(broadcast.value["definition"], end_id)
            )
        return broadcast.value["encoder"]

    return get_encoder


def _find_piece_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Find splits at text starts, before whitespace, around single newlines, and between a word and punctuation."""
    # U+00C0 to U+07FF contains no whitespace. Never split next to any other non-ASCII character.
    is_lead_byte = (data >= 0xC3) & (data <= 0xDF)
    is_visible = (data > 0x20) & (data < 0x7F)
    is_newline = data == 0x0A
    ends_visible = is_visible | np.roll(is_lead_byte, 1)
    is_start = np.zeros(len(data) + 1, bool)
    is_start[1:-1] = ends_visible[:-1] & (is_newline[1:] | (data[1:] == 0x20))
    is_start[2:-1] |= (
        ends_visible[:-2] & is_newline[1:-1] & (is_visible[2:] | is_lead_byte[2:])
    )
    punctuation_indices = np.flatnonzero(_IS_PUNCTUATION[data])
    is_start[punctuation_indices[_IS_ALPHANUMERIC[data[punctuation_indices - 1]]]] = (
        True
    )
    is_start[offsets] = True
    return np.flatnonzero(is_start[:-1])


def _supports_presplitting(tokenizer: Tokenizer) -> bool:
    """Check that pre-splitting leaves pre-tokenization unchanged on a probe text covering every split rule."""

    def presplit(text: str) -> list[str]:
        data, offsets = flatten_text_bytes(pa.array([text]))
        return [
            piece.decode()
            for piece in split_bytes(
                data, _find_piece_starts(data, offsets)
            ).to_pylist()
        ]

    def pre_tokenize(text: str) -> list[str]:
        normalized = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        return [
            word for word, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        ]

    added_tokens = tokenizer.get_added_tokens_decoder().values()
    if not tokenizer.pre_tokenizer or any(
        token.lstrip or token.rstrip or presplit(token.content)[1:]
        for token in added_tokens
    ):
        return False
    probe = "".join(
        f"it{mark}s 1{mark}2 é{mark}\nA  b \n{mark} 3\n\né\n4 5 a\n{mark} "
        for mark in string.punctuation
    )
    return pre_tokenize(probe) == list(
        itertools.chain.from_iterable(map(pre_tokenize, presplit(probe)))
    )
