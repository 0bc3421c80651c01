"""Detect license text in documents using diagonal voting.

Each word n-gram in a document is joined on its hash with its occurrences in the templates. Each hit votes for a
*diagonal*: its position in the document minus its position in the template. A verbatim copy puts all votes on one
diagonal, while an inserted or deleted word shifts the remaining votes to an adjacent one, so nearby diagonals are
merged into a band. The span of each band is then verified word by word.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metric_windows.llm.documents import (
    DOC_KEY,
    id_from_key,
    doc_key_columns,
    text_or_empty,
)
from metric_windows.llm.expressions import array_or_empty, words
from metric_windows.llm.tables import broadcast_if_small, stored, workspace

# (label, text) pairs for the names and standard notices of public licenses.
COMMON_TEMPLATES = (
    ("agpl", "GNU Affero General Public License"),
    ("all-rights-reserved", "All rights reserved"),
    ("apache-2", "Apache License, Version 2"),
    (
        "apache-2",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in "
        "compliance with the License.",
    ),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
    ),
    ("cc-by", "CC BY 4.0"),
    ("cc-by-nc", "CC BY-NC"),
    ("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    ("cc-by-nd", "CC BY-ND"),
    ("cc-by-sa", "CC BY-SA"),
    ("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    ("cc0", "CC0 1.0 Universal"),
    ("gpl", "GNU General Public License"),
    ("lgpl", "GNU Lesser General Public License"),
    ("mit", "under the MIT License"),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files (the Software), to deal in the Software without restriction",
    ),
    ("mpl", "Mozilla Public License"),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)


def scan_licenses(
    docs: DataFrame,
    templates: DataFrame,
    gram_words: int = 3,
    max_drift: int = 5,
    min_score: float = 0.8,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, license ``matches``, their ``labels`` and the best ``score`` per input row.

    ``templates`` has ``label`` and ``text`` columns. Each match has zero-based ``start`` and ``end`` word offsets,
    the ``label``, the template's words as ``phrase``, and a ``score``: the number of template words matched in
    order, divided by the greater of the template and span lengths. Only verbatim copies score 1, and all of them
    are reported, even if they overlap. Diagonals up to ``max_drift`` apart are merged.

    Templates are deduplicated, and those with a null label or fewer than ``gram_words`` words are ignored.
    A document without matches scores 0. See the ``documents`` module for how edge-case rows are handled.
    """
    if gram_words < 2:
        raise ValueError("gram_words must be at least 2")
    ngrams = _explode_ngrams(
        docs.select(*doc_key_columns(), words(text_or_empty()).alias("words")),
        gram_words,
    )
    # The last n-gram is incomplete and never matches. Keep it as a placeholder for its document to avoid a rescan.
    is_last = F.coalesce(F.col("position") == F.col("n_words") - 1, F.lit(True))
    is_hit = F.isnotnull("template")
    with workspace(docs.sparkSession, "license-scan") as store:
        templates = store(_assign_template_ids(templates))
        template_index = broadcast_if_small(
            _index_template_ngrams(templates, gram_words)
        )
        joined = store(
            ngrams.join(template_index, "gram_hash", "left").filter(is_last | is_hit)
        )
        spans = _verify_bands(
            _group_diagonal_bands(joined.filter(is_hit), gram_words, max_drift),
            gram_words,
        )
        template_labels = templates.select(
            "template", "label", F.array_join("words", " ").alias("phrase")
        )
        matches = (
            spans.filter(F.col("score") >= min_score)
            .join(broadcast_if_small(template_labels), "template")
            .groupBy(DOC_KEY)
            .agg(
                F.sort_array(
                    F.collect_list(F.struct("start", "end", "label", "phrase", "score"))
                ).alias("matches")
            )
        )
        report = (
            joined.filter(is_last)
            .select(*DOC_KEY, "n_words")
            .join(matches, DOC_KEY, "left")
        )
        return stored(
            report.select(
                id_from_key(),
                F.col("n_words").cast("long"),
                array_or_empty("matches").alias("matches"),
                F.sort_array(F.array_distinct(array_or_empty("matches.label"))).alias(
                    "labels"
                ),
                F.coalesce(F.array_max("matches.score"), F.lit(0.0)).alias("score"),
            )
        )


def _explode_ngrams(df: DataFrame, size: int) -> DataFrame:
    """Explode ``words`` into one n-gram per position. Only complete n-grams are hashed.

    An empty array produces a single row with a null ``position``.
    """
    n_words = F.size("words")
    shifted = (
        F.slice("words", shift + 1, n_words).alias(f"word_{shift}")
        for shift in range(size)
    )
    ngrams = df.select("*", n_words.alias("n_words")).select(
        "*", F.posexplode_outer(F.arrays_zip(*shifted)).alias("position", "gram")
    )
    is_complete = F.col("position") + size <= F.col("n_words")
    return ngrams.drop("words").withColumn(
        "gram_hash", F.when(is_complete, F.xxhash64("gram"))
    )


def _assign_template_ids(templates: DataFrame) -> DataFrame:
    valid_templates = (
        templates.filter(F.isnotnull("label"))
        .select("label", words(text_or_empty()).alias("words"))
        .distinct()
    )
    return valid_templates.withColumn("template", F.monotonically_increasing_id())


def _index_template_ngrams(templates: DataFrame, gram_words: int) -> DataFrame:
    ngrams = _explode_ngrams(templates.select("template", "words"), gram_words).filter(
        F.isnotnull("gram_hash")
    )
    return ngrams.withColumnsRenamed(
        {"position": "offset", "n_words": "template_words", "gram": "template_gram"}
    )


def _group_diagonal_bands(
    hits: DataFrame, gram_words: int, max_drift: int
) -> DataFrame:
    """Group nearby diagonals into bands and collect their ``votes``. A fully matched diagonal forms its own band."""
    group_keys = [*DOC_KEY, "template", "template_words"]
    vote = F.struct(
        "position",
        "offset",
        (F.col("gram") == F.col("template_gram")).alias("same_words"),
    )
    diagonals = (
        hits.repartition(*DOC_KEY)
        .groupBy(*group_keys, (F.col("position") - F.col("offset")).alias("diagonal"))
        .agg(F.collect_set(vote).alias("votes"))
        .withColumn(
            "is_full", F.size("votes") == F.col("template_words") - gram_words + 1
        )
    )
    window_spec = Window.partitionBy(*group_keys, "is_full").orderBy("diagonal")
    continues_band = ~F.col("is_full") & (
        F.col("diagonal") - F.lag("diagonal").over(window_spec) <= max_drift
    )
    return (
        diagonals.withColumn("opens_band", F.when(continues_band, 0).otherwise(1))
        .withColumn("band", F.sum("opens_band").over(window_spec))
        .groupBy(*group_keys, "is_full", "band")
        .agg(F.sort_array(F.flatten(F.collect_list("votes"))).alias("votes"))
    )


def _verify_bands(bands: DataFrame, gram_words: int) -> DataFrame:
    """Compute each band's span and score from the votes that match exactly and advance in both texts."""

    def make_chain(
        start: Column, position: Column, offset: Column, covered: Column
    ) -> Column:
        return F.struct(
            start.alias("start"),
            position.alias("position"),
            offset.alias("offset"),
            covered.alias("covered"),
        )

    def extend_chain(acc: Column, vote: Column) -> Column:
        position = vote["position"]
        offset = vote["offset"]
        n_new_words = F.least(
            position - acc["position"], offset - acc["offset"], F.lit(gram_words)
        )
        extended = make_chain(
            F.coalesce(acc["start"], position),
            position,
            offset,
            acc["covered"] + n_new_words,
        )
        return F.when(vote["same_words"] & (n_new_words > 0), extended).otherwise(acc)

    null_int = F.lit(None).cast("int")
    chains = bands.withColumn(
        "chain",
        F.aggregate(
            "votes", make_chain(null_int, null_int, null_int, F.lit(0)), extend_chain
        ),
    )
    start = F.col("chain.start")
    end = F.col("chain.position") + gram_words
    score = F.col("chain.covered") / F.greatest("template_words", end - start)
    return chains.select(
        *DOC_KEY,
        "template",
        start.alias("start"),
        end.alias("end"),
        score.alias("score"),
    )
