"""Column expressions for words and spans. A span is a struct of ``start`` (inclusive) and ``end`` (exclusive)."""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Digits, lowercase letters and all non-ASCII characters. Java matches this eight times faster than the negated class.
_WORD_PATTERN = r"[a-z0-9\x{80}-\x{10FFFF}]+"


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def words(text: Column) -> Column:
    """Lowercase ASCII letters and split the text into words on non-alphanumeric ASCII characters."""
    return F.regexp_extract_all(lower_ascii(text), F.lit(_WORD_PATTERN), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it per element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def span(start: Column, end: Column) -> Column:
    return F.struct(start.cast("int").alias("start"), end.cast("int").alias("end"))


def array_or_empty(array: Column | str) -> Column:
    return F.coalesce(array, F.array())


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans and return them in sorted order.

    Starts and ends are sorted separately. A new span begins wherever a start is greater than the previous end.
    """

    def merge_sorted(bounds: Column) -> Column:
        starts, ends = bounds["starts"], bounds["ends"]
        merged_starts = F.filter(
            starts, lambda start, i: F.coalesce(start > F.get(ends, i - 1), F.lit(True))
        )
        merged_ends = F.filter(
            ends, lambda end, i: F.coalesce(F.get(starts, i + 1) > end, F.lit(True))
        )
        return F.zip_with(merged_starts, merged_ends, span)

    return let(
        F.struct(
            F.sort_array(spans["start"]).alias("starts"),
            F.sort_array(spans["end"]).alias("ends"),
        ),
        merge_sorted,
    )


def complement_spans(spans: Column, length: Column) -> Column:
    """Return the gaps in ``[0, length)`` not covered by the already merged ``spans``. Gaps may be empty."""
    return F.zip_with(
        F.array_prepend(spans["end"], 0), F.array_append(spans["start"], length), span
    )


def total_length(spans: Column) -> Column:
    return F.aggregate(
        spans, F.lit(0).cast("long"), lambda acc, x: acc + x["end"] - x["start"]
    )


def to_padded_hex(number: Column, width: int) -> Column:
    return F.lower(F.lpad(F.hex(number), width, "0"))
