"""Write token ids to Arrow stream files of fixed-length sequences that a trainer can memory-map.

The token ids of all documents are packed into sequences in ascending ``doc_id`` order. Each row is one sequence:

* ``input_ids``: a fixed-size list of unsigned 16-bit token ids, or 32-bit ids for a larger vocabulary;
* ``attention_mask``: a fixed-size list of booleans, false for the padding at the end of a file's last sequence;
* ``doc_ids`` and ``doc_starts``: the documents that start in this sequence and their offsets within it.

No document spans two files. The Parquet table ``manifest`` lists the files in order. It is written last and is
the source of truth, so orphaned files from a lost executor are ignored.
"""

import bisect
import re
import uuid
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metric_windows.files.paths import SharedPath
from metric_windows.functions.workers import register_pickle_by_value
from metric_windows.llm.batches import Batches, map_batches, iter_rows
from metric_windows.llm.tables import get_shuffle_partitions, stored, workspace
from metric_windows.llm.tokenization import (
    ID_TYPE,
    CachingEncoder,
    TokenizerFile,
    broadcast_encoder,
)

register_pickle_by_value(__name__)

_MANIFEST = "manifest"


def write_token_files(
    docs: DataFrame,
    tokenizer: TokenizerFile,
    folder: str,
    sequence_length: int = 2048,
    file_tokens: int = 1 << 26,
) -> DataFrame:
    """Tokenize ``docs`` into a new folder accessible to both Spark and PyArrow, and return the manifest.

    The manifest has the columns ``file``, ``n_documents``, ``n_tokens``, ``n_sequences``, ``first_token`` and
    ``first_sequence``. Files roll over soon after reaching ``file_tokens`` tokens. Rows are not deduplicated, and
    null or empty text yields only the end-of-document token. Null ids sort last, and rows with the same id are
    ordered by text. Other columns are ignored, and empty input produces an empty manifest.
    """
    if sequence_length < 1:
        raise ValueError("sequence_length must be positive")
    spark = docs.sparkSession
    output_dir = SharedPath(spark, folder)
    if (output_dir / _MANIFEST).exists():
        raise FileExistsError(f"{folder} already holds token files")
    sort_order = F.asc_nulls_last("doc_id")
    sorted_docs = (
        docs.select(F.col("doc_id").cast("long"), "text")
        .repartitionByRange(get_shuffle_partitions(spark), sort_order)
        .sortWithinPartitions(sort_order, "text")
    )
    file_stats = map_batches(
        sorted_docs,
        _write_files,
        "file string, n_documents long, n_tokens long, n_sequences long",
        encoder=broadcast_encoder(spark, tokenizer),
        folder=_qualified_arrow_uri(output_dir.make_folder()),
        sequence_length=sequence_length,
        file_tokens=file_tokens,
    )
    # An unpartitioned window is safe here: there is only one small row per file.
    running_window = Window.orderBy("file_no").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    count_columns = {"first_token": "n_tokens", "first_sequence": "n_sequences"}
    offsets = {
        name: F.sum(count).over(running_window) - F.col(count)
        for name, count in count_columns.items()
    }
    with workspace(spark, "token-files") as materialize:
        file_stats = materialize(
            file_stats.withColumn("file_no", F.monotonically_increasing_id())
        )
        return stored(
            file_stats.withColumns(offsets).drop("file_no"), output_dir / _MANIFEST
        )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per document: ``doc_id``, global token offset ``start``, ``n_tokens`` and ``ids`` as ``ID_TYPE``."""
    input_dir = SharedPath(spark, folder)
    manifest = spark.read.parquet(str(input_dir / _MANIFEST)).repartition(
        get_shuffle_partitions(spark)
    )
    schema = "doc_id long, start long, n_tokens long, ids binary"
    return map_batches(
        manifest, _read_documents, schema, folder=_qualified_arrow_uri(input_dir)
    )


class SequenceFile:
    """Random access to the sequences of one local file. Token ids are zero-copy views of the memory-mapped file."""

    def __init__(self, path: str):
        self._table = pa.ipc.open_stream(pa.memory_map(path)).read_all()

    def __len__(self) -> int:
        return self._table.num_rows

    def __getitem__(self, number: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return a sequence's token ids and attention mask."""
        return (
            self._table["input_ids"][number].values.to_numpy(),
            self._table["attention_mask"][number].values,
        )


class SequenceFolder:
    """Random access to all sequences of a local or mounted folder, indexed from 0 in manifest order.

    Files are memory-mapped on first read and kept in an LRU cache of size ``max_open_files``.
    """

    def __init__(self, folder: str, max_open_files: int = 256):
        manifest = (
            pq.read_table(f"{folder}/{_MANIFEST}").sort_by("first_sequence").to_pydict()
        )
        self._paths = [f"{folder}/{name}" for name in manifest["file"]]
        self._firsts = manifest["first_sequence"]
        self._n_sequences = sum(manifest["n_sequences"])
        self._open = lru_cache(max_open_files)(SequenceFile)

    def __len__(self) -> int:
        return self._n_sequences

    def __getitem__(self, number: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return a sequence's token ids and attention mask."""
        if not 0 <= number < len(self):
            raise IndexError(f"there is no sequence {number} among {len(self)}")
        file_index = bisect.bisect_right(self._firsts, number) - 1
        return self._open(self._paths[file_index])[number - self._firsts[file_index]]


def to_arrow_uri(hadoop_uri: str) -> str:
    """Convert a Hadoop URI for PyArrow, which has a single S3 scheme where Hadoop has one per connector."""
    return re.sub(r"^s3[an]:", "s3:", hadoop_uri)


def _qualified_arrow_uri(path: SharedPath) -> str:
    return to_arrow_uri(
        path.file_system.makeQualified(path.hadoop_path).toUri().toASCIIString()
    )


class _SequenceWriter:
    """Writer for one token file. Tokens that don't fill a sequence are buffered until more documents arrive."""

    def __init__(self, folder: str, sequence_length: int, max_token_id: int):
        self.name = f"tokens-{uuid.uuid4().hex}.arrows"
        self.n_documents = self.n_tokens = self.n_sequences = 0
        self._length = sequence_length
        self._ids = np.empty(0, np.uint16 if max_token_id < 1 << 16 else np.uint32)
        self._doc_ids = pa.array([], pa.int64())
        self._starts = np.empty(0, np.int64)
        self._schema = pa.schema(
            {
                "input_ids": pa.list_(
                    pa.from_numpy_dtype(self._ids.dtype), sequence_length
                ),
                "attention_mask": pa.list_(pa.bool_(), sequence_length),
                "doc_ids": pa.list_(pa.int64()),
                "doc_starts": pa.list_(pa.int32()),
            }
        )
        file_system, path = fs.FileSystem.from_uri(f"{folder}/{self.name}")
        self._sink = file_system.open_output_stream(path)
        self._stream = pa.ipc.new_stream(self._sink, self._schema)

    def add(
        self, doc_ids: pa.Array, token_ids: np.ndarray, doc_offsets: np.ndarray
    ) -> None:
        self._doc_ids = pa.concat_arrays([self._doc_ids, doc_ids])
        self._starts = np.append(self._starts, len(self._ids) + doc_offsets[:-1])
        self._ids = np.append(self._ids, token_ids.astype(self._ids.dtype))
        self.n_documents += len(doc_ids)
        self.n_tokens += len(token_ids)
        self._write(len(self._ids) - len(self._ids) % self._length)

    def close(self) -> dict:
        """Pad and flush the last sequence, close the file, and return its name and counts."""
        self._write(len(self._ids))
        self._stream.close()
        self._sink.close()
        counts = {
            "n_documents": self.n_documents,
            "n_tokens": self.n_tokens,
            "n_sequences": self.n_sequences,
        }
        return {"file": self.name, **counts}

    def _write(self, n_tokens: int) -> None:
        if not n_tokens:
            return
        padding = (0, -n_tokens % self._length)
        ids = np.pad(self._ids[:n_tokens], padding)
        mask = np.pad(np.ones(n_tokens, bool), padding)
        list_offsets = np.searchsorted(
            self._starts, np.arange(0, len(ids) + 1, self._length)
        ).astype(np.int32)
        n_started_docs = int(list_offsets[-1])
        columns = [
            pa.FixedSizeListArray.from_arrays(pa.array(ids), self._length),
            pa.FixedSizeListArray.from_arrays(pa.array(mask), self._length),
            pa.ListArray.from_arrays(list_offsets, self._doc_ids[:n_started_docs]),
            pa.ListArray.from_arrays(
                list_offsets,
                (self._starts[:n_started_docs] % self._length).astype(np.int32),
            ),
        ]
        self._stream.write_batch(pa.record_batch(columns, schema=self._schema))
        self.n_sequences += len(ids) // self._length
        self._ids, self._doc_ids = self._ids[n_tokens:], self._doc_ids[n_started_docs:]
        self._starts = self._starts[n_started_docs:] - n_tokens


def _write_files(
    batches: Batches,
    encoder: Callable[[], CachingEncoder],
    folder: str,
    sequence_length: int,
    file_tokens: int,
) -> Batches:
    writer = None
    for batch in batches:
        writer = writer or _SequenceWriter(
            folder, sequence_length, encoder().largest_id
        )
        writer.add(batch["doc_id"], *encoder().encode(batch["text"]))
        if writer.n_tokens >= file_tokens:
            yield pa.RecordBatch.from_pylist([writer.close()])
            writer = None
    if writer:
        yield pa.RecordBatch.from_pylist([writer.close()])


def _read_documents(batches: Batches, folder: str) -> Batches:
    for entry in iter_rows(batches):
        file_system, path = fs.FileSystem.from_uri(f"{folder}/{entry['file']}")
        with file_system.open_input_stream(path) as source:
            yield from _split_documents(pa.ipc.open_stream(source), entry)


def _split_documents(sequences: Batches, entry: dict) -> Iterator[pa.RecordBatch]:
    """Split one file's token ids into documents. A document is emitted once the next starts or the file ends."""
    position = entry["first_token"]
    end = entry["first_token"] + entry["n_tokens"]
    ids, starts, doc_ids = (
        np.empty(0, ID_TYPE),
        np.empty(0, np.int64),
        pa.array([], pa.int64()),
    )
    for batch in sequences:
        row_indices = batch["doc_starts"].value_parent_indices().to_numpy()
        new_starts = (
            row_indices * batch["input_ids"].type.list_size
            + batch["doc_starts"].flatten().to_numpy()
        )
        starts = np.append(starts, len(ids) + new_starts)
        doc_ids = pa.concat_arrays([doc_ids, batch["doc_ids"].flatten()])
        ids = np.append(
            ids,
            batch["input_ids"]
            .flatten()
            .filter(batch["attention_mask"].flatten())
            .to_numpy(),
        )
        offsets = np.append(starts, len(ids)) if position + len(ids) == end else starts
        n_docs, n_ids = len(offsets) - 1, int(offsets[-1])
        yield pa.record_batch(
            {
                "doc_id": doc_ids[:n_docs],
                "start": position + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": pa.array(
                    [
                        ids[start:stop].tobytes()
                        for start, stop in zip(offsets, offsets[1:])
                    ],
                    pa.binary(),
                ),
            }
        )
        position, ids, starts, doc_ids = (
            position + n_ids,
            ids[n_ids:],
            starts[n_docs:] - n_ids,
            doc_ids[n_docs:],
        )
    if position != end:
        raise OSError(
            f"{entry['file']} doesn't hold the {entry['n_tokens']} ids that the manifest lists"
        )
