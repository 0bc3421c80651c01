"""Deduplicate runs of consecutive lines by winnowing, using only built-in DataFrame functions.

A *window* is the shortest run starting at a given line that meets the removal threshold. Winnowing selects the line
with the smallest hash in each window, so all copies of a run share a fingerprint regardless of position. Positions
with the same fingerprint are then extended in both directions and compared. They are grouped by content rather than
compared pairwise, so a run with a million copies costs a million rows and no duplicate is missed.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metric_windows.llm.documents import (
    DOC_KEY,
    ROW,
    annotate_documents,
    doc_key_columns,
    text_or_empty,
)
from metric_windows.llm.expressions import (
    complement_spans,
    let,
    merge_spans,
    array_or_empty,
    span,
    total_length,
)
from metric_windows.llm.tables import aggregate_for_skew_join, stored, workspace

# Matches a line break not followed by a blank line, so blank lines stay attached to the preceding line.
_LINE_BREAK = r"\n(?![ \t\r]*+(?:\n|\z))"
_WHITESPACE = " \t\r\n"


def drop_repeated_lines(
    docs: DataFrame, min_lines: int = 3, min_bytes: int = 20
) -> DataFrame:
    """Remove runs of lines that duplicate a run starting earlier in the same document or in a preceding one.

    A run qualifies if it has at least ``min_lines`` lines or ``min_bytes`` bytes, so a repeated sentence is removed
    but a lone "Thanks!" is kept. Lines are trimmed, then compared by length and 64-bit hash. Blank lines are not
    counted, and are kept or removed together with the preceding line.

    Adds ``removed_lines`` (spans of zero-based line numbers) and ``n_lines_removed``. Text with nothing to remove,
    including null, is unchanged, and a full duplicate becomes empty. See the ``documents`` module for other edge cases.
    """
    if min_lines < 1 or min_bytes < 1:
        raise ValueError("min_lines and min_bytes must be positive")
    winnowing = _Winnowing(min_lines, min_bytes)
    # Project the key first: in the same select as a generator, it would be recomputed for every line.
    keyed = docs.select(*doc_key_columns(), "text")
    with workspace(docs.sparkSession, "line-dedup") as store:
        fingerprints = store(
            keyed.select(
                *DOC_KEY,
                F.inline(let(_hash_lines(text_or_empty()), winnowing.fingerprints)),
            )
        )
        counts = aggregate_for_skew_join(
            fingerprints, ["fingerprint"], F.count("*").alias("n_positions")
        )
        matched = fingerprints.join(
            counts.filter(F.col("n_positions") > 1), "fingerprint", "left_semi"
        )
        candidates = store(
            matched.select(*DOC_KEY, "fingerprint", F.inline(winnowing.extensions()))
        )
        duplicate_runs = stored(_find_duplicate_runs(candidates))
    removed = array_or_empty("runs")
    output_columns = {
        "text": F.when(F.isnull("runs"), F.col(f"{ROW}.text")).otherwise(
            _remove_lines(F.col(f"{ROW}.text"), removed)
        ),
        "removed_lines": removed,
        "n_lines_removed": total_length(removed),
    }
    return annotate_documents(docs, duplicate_runs, output_columns)


@dataclass(frozen=True)
class _Winnowing:
    min_lines: int
    min_bytes: int

    def is_long(self, run: Column) -> Column:
        """Return whether a run of lines meets the ``min_lines`` or ``min_bytes`` threshold."""
        n_bytes = F.aggregate(run["size"], F.lit(0), lambda total, size: total + size)
        return (F.size(run) >= self.min_lines) | (n_bytes >= self.min_bytes)

    def window(self, lines: Column, start: Column) -> Column:
        """Return the window starting at index ``start``, or null if the remaining text is too short."""
        runs = (
            F.slice(lines, start + 1, count) for count in range(1, self.min_lines + 1)
        )
        return F.coalesce(*(F.when(self.is_long(run), run) for run in runs))

    def fingerprints(self, lines: Column) -> Column:
        """Return the selected fingerprints, each with its line number and enough context for any enclosing window."""

        def find_min_hash_index(start: Column) -> Column:
            hashes = self.window(lines, start)["hash"]
            return let(
                hashes,
                lambda values: (
                    start + F.array_position(values, F.array_min(values)) - 1
                ).cast("int"),
            )

        def with_context(line_no: Column) -> Column:
            context_start = F.greatest(line_no - self.min_lines + 1, F.lit(0))
            return F.struct(
                F.get(lines, line_no)["hash"].alias("fingerprint"),
                line_no.alias("line_no"),
                context_start.alias("context_start"),
                F.slice(
                    lines, context_start + 1, line_no - context_start + self.min_lines
                ).alias("context"),
            )

        min_indices = F.transform(lines, lambda _, start: find_min_hash_index(start))
        return F.transform(
            F.array_distinct(
                F.filter(min_indices, lambda line_no: line_no.isNotNull())
            ),
            with_context,
        )

    def extensions(self) -> Column:
        """Return all qualifying runs of up to ``min_lines`` lines that contain the fingerprinted line.

        Longer matches are covered by chains of these runs.
        """
        context = F.col("context")
        context_start = F.col("context_start")
        line_no = F.col("line_no")

        def build_candidate(start: Column, end: Column) -> Column:
            run = F.slice(context, start - context_start + 1, end - start)
            candidate = F.struct(
                F.xxhash64(run).alias("content"), span(start, end).alias("lines")
            )
            return F.when(self.is_long(run), candidate)

        def extend_forward(start: Column) -> Column:
            ends = F.sequence(
                line_no + 1,
                F.least(start + self.min_lines, context_start + F.size(context)),
            )
            return F.transform(ends, lambda end: build_candidate(start, end))

        return F.array_compact(
            F.flatten(F.transform(F.sequence(context_start, line_no), extend_forward))
        )


def _hash_lines(text: Column) -> Column:
    trimmed = F.transform(
        F.split(text, _LINE_BREAK), lambda line: F.btrim(line, F.lit(_WHITESPACE))
    )
    return F.transform(
        trimmed,
        lambda line: F.struct(
            F.xxhash64(line).alias("hash"), F.octet_length(line).alias("size")
        ),
    )


def _find_duplicate_runs(candidates: DataFrame) -> DataFrame:
    """Merge duplicate windows into maximal ``runs`` per document, excluding the first occurrence of each window."""
    join_keys = ["fingerprint", "content"]
    location = F.struct(*DOC_KEY, "lines")
    first_occurrences = aggregate_for_skew_join(
        candidates,
        join_keys,
        F.min(location).alias("first"),
        F.count("*").alias("n_copies"),
    )
    return (
        candidates.join(first_occurrences.filter(F.col("n_copies") > 1), join_keys)
        .filter(location != F.col("first"))
        .groupBy(DOC_KEY)
        .agg(F.collect_set("lines").alias("windows"))
        .select(*DOC_KEY, merge_spans(F.col("windows")).alias("runs"))
    )


def _remove_lines(text: Column, runs: Column) -> Column:
    def get_remaining_lines(lines: Column) -> Column:
        retained_spans = complement_spans(runs, F.size(lines))
        return F.flatten(
            F.transform(
                retained_spans,
                lambda gap: F.slice(lines, gap["start"] + 1, gap["end"] - gap["start"]),
            )
        )

    return F.array_join(let(F.split(text, _LINE_BREAK), get_remaining_lines), "\n")
