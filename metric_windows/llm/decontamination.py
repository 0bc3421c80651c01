"""Detection of benchmark contamination in training documents, using a positional inverted index.

A *window* is a word n-gram of a benchmark item; an item shorter than n words forms a single window. Items without
words match nothing. Duplicate items count once. Items with a null ``item_id`` count towards matched words but are
omitted from the ID lists. See ``documents`` for how document edge cases are handled.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metric_windows.llm.documents import (
    DOC_KEY,
    id_from_key,
    text_or_empty,
    exclude_documents,
)
from metric_windows.llm.expressions import (
    let,
    merge_spans,
    array_or_empty,
    span,
    total_length,
    words,
)
from metric_windows.llm.phrase_index import (
    get_document_lengths,
    find_phrases,
    build_postings,
)
from metric_windows.llm.tables import (
    Materializer,
    broadcast_if_small,
    stored,
    workspace,
)

WINDOW_WORDS = 10
SLOP = 2


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    slop: int = SLOP,
) -> DataFrame:
    """Return one row per matching document, window and position.

    The columns are ``doc_id``, ``item_id``, ``item_start``, ``start`` and ``distance``. Positions are zero-based
    word offsets. ``distance`` is 0 for an exact match, and otherwise the number of positions by which words are
    displaced, up to ``slop``.
    """
    with workspace(docs.sparkSession, "phrase-index") as materialize:
        _, matches = _search_benchmark(docs, benchmark, window_words, slop, materialize)
        return stored(
            matches.select(id_from_key(), "item_id", "item_start", "start", "distance")
        )


def measure_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    slop: int = SLOP,
) -> DataFrame:
    """Return the document key, ``doc_id``, ``n_words`` and benchmark overlap for every row of ``docs``.

    ``spans`` are the word ranges covered by exact matches, ``n_hit`` is their total length and ``item_ids`` are
    the matched items. ``near_item_ids`` are the items that match only with displaced words.
    """
    with workspace(docs.sparkSession, "phrase-index") as materialize:
        postings, matches = _search_benchmark(
            docs, benchmark, window_words, slop, materialize
        )
        is_exact = F.col("distance") == 0
        start = F.col("start")
        hits = matches.groupBy(DOC_KEY).agg(
            F.collect_set(F.when(is_exact, span(start, start + F.size("terms")))).alias(
                "spans"
            ),
            F.collect_set(F.when(is_exact, F.col("item_id"))).alias("item_ids"),
            F.collect_set("item_id").alias("all_item_ids"),
        )
        report = get_document_lengths(postings).join(hits, DOC_KEY, "left")
        report = report.select(
            *DOC_KEY,
            id_from_key(),
            "n_words",
            merge_spans(array_or_empty("spans")).alias("spans"),
            F.sort_array(array_or_empty("item_ids")).alias("item_ids"),
            F.sort_array(
                array_or_empty(F.array_except("all_item_ids", "item_ids"))
            ).alias("near_item_ids"),
        )
        return stored(report.withColumn("n_hit", total_length(F.col("spans"))))


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Drop the rows of ``docs`` that contain an exact match of any benchmark window."""
    return exclude_documents(
        docs,
        measure_contamination(docs, benchmark, window_words, slop=0).filter(
            F.col("n_hit") > 0
        ),
    )


def _search_benchmark(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int,
    slop: int,
    materialize: Materializer,
) -> tuple[DataFrame, DataFrame]:
    """Return the materialized postings for the benchmark's terms and the matches for its windows."""
    if window_words < 1 or slop < 0:
        raise ValueError("window_words must be positive, and slop can't be negative")
    windows = materialize(_build_benchmark_windows(benchmark, window_words))
    postings = materialize(
        build_postings(docs, windows.select(F.explode("terms").alias("term")))
    )
    return postings, find_phrases(postings, windows, slop, materialize).join(
        broadcast_if_small(windows), "terms"
    )


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    windows = let(
        words(text_or_empty()),
        lambda terms: F.transform(
            F.sequence(
                F.lit(1), F.greatest(F.size(terms) - window_words + 1, F.lit(1))
            ),
            lambda start: F.slice(terms, start, window_words),
        ),
    )
    exploded = benchmark.select(
        "item_id", F.posexplode(windows).alias("item_start", "terms")
    )
    return exploded.filter(F.size("terms") > 0).distinct()
