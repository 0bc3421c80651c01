"""Positional inverted index and phrase search, implemented with DataFrame functions only.

The index is a postings table of ``term``, document key and word ``position``. A search shifts each term's
postings by its offset in the phrase and intersects the posting lists, rarest first. Lists are joined on
document and position, never on the term alone, so frequent words do not cause join skew.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metric_windows.llm.documents import HASH, DOC_KEY, doc_key_columns, text_or_empty
from metric_windows.llm.expressions import words
from metric_windows.llm.tables import (
    Materializer,
    aggregate_for_skew_join,
    broadcast_if_small,
)

# Sentinel for the position after a document's last word. Words are never empty, so it cannot collide.
_END_TERM = ""
# Range joins bucket positions into blocks of 2**5 words, which keeps the join linear on repetitive text.
_BLOCK_BITS = 5


def build_postings(docs: DataFrame, terms: DataFrame | None = None) -> DataFrame:
    """Build the postings table for the caller to persist, restricted to ``terms.term`` if ``terms`` is given."""
    # Compute the key first: in the same select as a generator, it would be re-evaluated for every word.
    keyed_docs = docs.select(*doc_key_columns(), "text")
    postings = keyed_docs.select(
        *DOC_KEY,
        F.posexplode(F.array_append(words(text_or_empty()), _END_TERM)).alias(
            "position", "term"
        ),
    )
    if terms is None:
        return postings
    index_terms = (
        terms.select("term")
        .union(docs.sparkSession.range(1).select(F.lit(_END_TERM)))
        .distinct()
    )
    return postings.join(broadcast_if_small(index_terms), "term", "left_semi")


def get_document_lengths(postings: DataFrame) -> DataFrame:
    """Return the document key and ``n_words`` for every indexed row."""
    return postings.filter(F.col("term") == _END_TERM).select(
        *DOC_KEY, F.col("position").cast("long").alias("n_words")
    )


def find_phrases(
    postings: DataFrame, phrases: DataFrame, slop: int, store: Materializer
) -> DataFrame:
    """Find all matches of the non-empty word arrays in ``phrases.terms``.

    Returns the document key, ``terms``, ``start`` and ``distance``. A phrase matches at ``start`` if every word
    occurs at most ``slop`` positions after its expected position and at least one word is not shifted.
    ``distance`` is the largest shift, so 0 means an exact match.
    """
    plans = store(
        _plan_rarest_first(postings, phrases).withColumn(
            "phrase", F.monotonically_increasing_id()
        )
    )
    candidates = store(_find_candidates(postings, plans, slop))
    matches = _verify_candidates(postings, plans, candidates, slop)
    return matches.join(
        broadcast_if_small(plans.select("phrase", "terms")), "phrase"
    ).drop("phrase")


def _plan_rarest_first(postings: DataFrame, phrases: DataFrame) -> DataFrame:
    """Return the distinct phrases whose terms are all indexed, with ``steps``: terms and offsets, rarest first."""
    terms = (
        phrases.select("terms")
        .distinct()
        .select("terms", F.posexplode("terms").alias("offset", "term"))
    )
    term_counts = aggregate_for_skew_join(
        _filter_postings(postings, terms), ["term"], F.count("*").alias("n_postings")
    )
    return (
        terms.join(term_counts, "term")
        .groupBy("terms")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("n_postings", "term", "offset"))
            ).alias("steps")
        )
        .filter(F.size("steps") == F.size("terms"))
    )


def _find_candidates(postings: DataFrame, plans: DataFrame, slop: int) -> DataFrame:
    """Find candidate start positions using each phrase's two rarest terms."""
    rarest = F.get("steps", 0)
    second_rarest = F.coalesce(F.get("steps", 1), F.get("steps", 0))
    term_pairs = plans.select(
        "phrase",
        rarest["term"].alias("term"),
        rarest["offset"].alias("offset"),
        second_rarest["term"].alias("second_term"),
        second_rarest["offset"].alias("second_offset"),
    )
    start = F.col("position") - F.col("offset")
    probes = postings.join(broadcast_if_small(term_pairs), "term").select(
        *DOC_KEY,
        "phrase",
        start.alias("start"),
        F.col("second_term").alias("term"),
        (start + F.col("second_offset") - slop).alias("earliest"),
    )
    second_postings = _filter_postings(
        postings, term_pairs.select(F.col("second_term").alias("term"))
    )
    matched_probes = _join_postings(
        _explode_probe_blocks(probes, 2 * slop), second_postings, 2 * slop, "left_semi"
    )
    starts = F.explode(F.sequence(F.col("start") - slop, "start"))
    return matched_probes.select(*DOC_KEY, "phrase", starts.alias("start")).distinct()


def _verify_candidates(
    postings: DataFrame, plans: DataFrame, candidates: DataFrame, slop: int
) -> DataFrame:
    """Return the candidates that match every term, first pruning posting lists to the blocks around candidates."""
    phrase_terms = plans.select(
        "phrase",
        F.size("terms").alias("n_terms"),
        F.posexplode("terms").alias("offset", "term"),
    )
    probes = candidates.join(broadcast_if_small(phrase_terms), "phrase").withColumn(
        "earliest", F.col("start") + F.col("offset")
    )
    probes = _explode_probe_blocks(probes, slop)
    block_keys = probes.select(F.xxhash64(HASH, "block").alias("place")).distinct()
    in_probed_block = F.xxhash64(HASH, _block_id(F.col("position"))) == F.col("place")
    match_keys = [*DOC_KEY, "phrase", "start", "n_terms"]
    return (
        _join_postings(
            probes,
            postings.join(broadcast_if_small(block_keys), in_probed_block, "left_semi"),
            slop,
            "inner",
        )
        .groupBy(*match_keys, "offset")
        .agg(F.min(F.col("position") - F.col("earliest")).alias("shift"))
        .groupBy(*match_keys)
        .agg(
            F.count("*").alias("n_found"),
            F.min("shift").alias("least_shift"),
            F.max("shift").alias("distance"),
        )
        .filter((F.col("n_found") == F.col("n_terms")) & (F.col("least_shift") == 0))
        .select(*DOC_KEY, "phrase", "start", "distance")
    )


def _filter_postings(postings: DataFrame, terms: DataFrame) -> DataFrame:
    return postings.join(
        broadcast_if_small(terms.select("term").distinct()), "term", "left_semi"
    )


def _block_id(position: Column) -> Column:
    return F.shiftright(position, _BLOCK_BITS)


def _explode_probe_blocks(probes: DataFrame, max_shift: int) -> DataFrame:
    """Explode each probe into one row per block overlapping ``[earliest, earliest + max_shift]``."""
    earliest = F.col("earliest")
    return probes.withColumn(
        "block",
        F.explode(F.sequence(_block_id(earliest), _block_id(earliest + max_shift))),
    )


def _join_postings(
    probes: DataFrame, postings: DataFrame, max_shift: int, how: str
) -> DataFrame:
    """Join probes to postings on document, term and a position in ``[earliest, earliest + max_shift]``."""
    join_keys = [*DOC_KEY, "term"]
    aliased_postings = postings.select(
        "position", *(F.col(name).alias(f"posted_{name}") for name in join_keys)
    )
    conditions = [
        *(F.col(name) == F.col(f"posted_{name}") for name in join_keys),
        F.col("block") == _block_id(F.col("position")),
        (F.col("position") - F.col("earliest")).between(0, max_shift),
    ]
    return probes.join(aliased_postings.hint("merge"), conditions, how)
