"""Small synthetic corpora for the tests."""

import random
import re
import string

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

_ASCII_LOWER_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = ("ka", "lo", "mi", "ne", "su", "ta", "ré", "vo", "zu", "ßa", "pi", "do")

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "doc_rank",
    "doc_hash",
    "position",
    "term",
    "fingerprint",
    "runs",
    "start",
    "part",
    "a.b",
)


def generate_text(seed: int, n_words: int) -> str:
    """Generate sentences of synthetic words, a few of them frequent and most of them rare."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.choice((1, 1, 2, 3, 4))))
        for _ in range(n_words)
    )
    return " ".join(word + "." * (rng.random() < 0.1) for word in words)


def lowercase_ascii(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWER_TABLE)


def split_into_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_ascii(text))


def table(spark: SparkSession, rows: list[tuple], **columns: str) -> DataFrame:
    arrays = {
        name: pa.array([row[i] for row in rows], dtype)
        for i, (name, dtype) in enumerate(columns.items())
    }
    return spark.createDataFrame(pa.table(arrays))


def make_documents(
    spark: SparkSession, rows: list[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a three-partition DataFrame from (doc_id, text) rows, with null metadata and conflicting extra columns."""
    extra_columns = dict.fromkeys(CONFLICTING_COLUMN_NAMES, "string")
    padded_rows = [(*row, None, None, None, *CONFLICTING_COLUMN_NAMES) for row in rows]
    docs = table(
        spark,
        padded_rows,
        doc_id="int64",
        text="string",
        lang="string",
        source="string",
        n_chars="int64",
        **extra_columns,
    )
    return docs.repartition(3)


def make_edge_case_rows(passage: str) -> list[tuple[int | None, str | None]]:
    """Return rows covering nulls, blank and very long texts, and duplicate rows and ids. Some contain ``passage``."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \n\t\n"),
        (None, None),
        (None, passage),
        (None, generate_text(9004, 90)),
        (9005, generate_text(9005, 90)),
        (9005, generate_text(9005, 90)),
        (9006, generate_text(9006, 80)),
        (9006, f"{generate_text(9007, 80)}\n{passage}"),
        (
            -9008,
            f"{generate_text(9008, 30_000)}\n{passage}\n{generate_text(9009, 3_000)}",
        ),
        (9010, "ÉCOLE İstanbul 🙂 a\u00a0b 漢字\x00z\r\n"),
    ]


def sample_rows(
    archives,
    table_name: str = "documents",
    columns: tuple[str, str] = ("doc_id", "text"),
) -> list[tuple]:
    sample = pq.read_table(archives / "sf0.001" / f"{table_name}.parquet")
    return list(zip(*(sample[column].to_pylist() for column in columns)))


def sort_rows(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


def find_true_spans(flags) -> list[tuple[int, int]]:
    """Return the half-open (start, end) span of each maximal run of true values."""
    return [
        match.span()
        for match in re.finditer("1+", "".join("01"[bool(flag)] for flag in flags))
    ]


def spans_to_tuples(spans) -> list[tuple[int, int]]:
    return [(span["start"], span["end"]) for span in spans]
