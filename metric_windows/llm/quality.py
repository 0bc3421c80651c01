"""Quality filtering by perplexity under an n-gram model trained on trusted text.

Symbol-heavy, all-caps and repetitive texts have much higher perplexity than typical text. A document is
rejected when its log perplexity exceeds an outlier threshold derived from its language's quartiles. Unlike a
percentile cutoff, this does not drop a fixed fraction of a clean corpus.
"""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metric_windows.llm.documents import (
    DOC_KEY,
    id_from_key,
    doc_key_columns,
    text_or_empty,
    exclude_documents,
)
from metric_windows.llm.language_model import NgramModel
from metric_windows.llm.tables import (
    Materializer,
    broadcast_if_small,
    stored,
    workspace,
)
from metric_windows.llm.token_blocks import build_token_blocks


@dataclass(frozen=True)
class QualitySettings:
    """Settings for the perplexity filter.

    The threshold is ``fence`` times the spread above the median log perplexity, and at least ``min_ratio`` times
    the median perplexity. The spread is the distance from the median to the nearer quartile, so a large share of
    low-quality text does not inflate it.
    """

    order: int = 3
    fence: float = 5.0
    min_ratio: float = 2.0


def get_trusted_ids(labels: DataFrame) -> DataFrame:
    """Return the ids labelled high quality and not flagged as toxic. Rows with a null quality are excluded."""
    return labels.filter(
        (F.col("quality") == 1) & ~F.col("toxic").eqNullSafe(1)
    ).select("doc_id")


def rate_quality(
    docs: DataFrame, trusted: DataFrame, settings: QualitySettings = QualitySettings()
) -> DataFrame:
    """Score every row of ``docs`` against its language's perplexity threshold.

    Returns the document key, ``doc_id``, ``lang``, ``n_tokens``, ``perplexity``, ``max_perplexity`` and ``keep``.

    Training uses all documents whose ``doc_id`` is in ``trusted``. To avoid data leakage, texts are hashed into
    two folds and each fold is scored by a model trained on the other. There is no vocabulary cutoff, and an
    unseen token has a lower probability than any seen token.

    Quartiles are computed over all documents of a language, counting duplicates once. Perplexity is noisier for
    documents shorter than the language's median, so their ``max_perplexity`` is raised accordingly.
    A null language forms its own group. Texts without tokens are rejected; if there is no trusted text, all
    others are kept. See ``documents`` for other edge cases.
    """
    with workspace(docs.sparkSession, "quality") as store:
        scores = _compute_perplexities(docs, trusted, settings, store)
        return stored(_apply_quality_thresholds(scores, settings, store))


def drop_low_quality(
    docs: DataFrame, trusted: DataFrame, settings: QualitySettings = QualitySettings()
) -> DataFrame:
    """Drop the rows of ``docs`` that ``rate_quality`` rejects."""
    return exclude_documents(
        docs, rate_quality(docs, trusted, settings).filter(~F.col("keep"))
    )


def _compute_perplexities(
    docs: DataFrame, trusted: DataFrame, settings: QualitySettings, store: Materializer
) -> DataFrame:
    trusted_ids = store(trusted.select(F.col("doc_id").alias("trusted_id")).distinct())
    texts = docs.select("doc_id", "lang", "text").join(
        broadcast_if_small(trusted_ids), F.col("doc_id") == F.col("trusted_id"), "left"
    )
    fold_col = F.pmod(F.xxhash64(text_or_empty()), F.lit(2))

    def build_fold_blocks(df: DataFrame, fold: int) -> DataFrame:
        doc = F.struct(*doc_key_columns(), "lang").alias("doc")
        return build_token_blocks(
            df.filter(fold_col == fold).select(F.lit(fold).alias("part"), doc, "text")
        )

    def score_fold(fold: int) -> DataFrame:
        with workspace(docs.sparkSession, "quality-model") as store_model:
            training_blocks = build_fold_blocks(
                texts.filter(F.isnotnull("trusted_id")), 1 - fold
            )
            return NgramModel.train(training_blocks, settings.order, store_model).score(
                build_fold_blocks(texts, fold), store
            )

    return score_fold(0).union(score_fold(1)).select("doc.*", "n_tokens", "perplexity")


def _apply_quality_thresholds(
    scores: DataFrame, settings: QualitySettings, store: Materializer
) -> DataFrame:
    has_tokens = F.col("n_tokens") > 1
    # Rounding the log values bounds their cardinality, so exact quantiles need little memory at any scale.
    quantiles = (
        scores.filter(has_tokens)
        .select(F.col("lang").alias("language"), "n_tokens", "perplexity")
        .distinct()
        .groupBy("language")
        .agg(
            F.percentile(F.round(F.log("perplexity"), 3), [0.25, 0.5, 0.75]).alias(
                "quartiles"
            ),
            F.exp(F.median(F.round(F.log("n_tokens"), 2))).alias("usual_tokens"),
        )
    )
    q1, median, q3 = (F.col("quartiles")[i] for i in range(3))
    noise_factor = F.sqrt(
        F.greatest(F.col("usual_tokens") / F.col("n_tokens"), F.lit(1.0))
    )
    spread = noise_factor * F.least(q3 - median, median - q1)
    max_perplexity = F.exp(
        median
        + F.greatest(settings.fence * spread, F.lit(math.log(settings.min_ratio)))
    )
    return scores.join(
        broadcast_if_small(store(quantiles)),
        F.col("lang").eqNullSafe(F.col("language")),
        "left",
    ).select(
        *DOC_KEY,
        id_from_key(),
        "lang",
        "n_tokens",
        "perplexity",
        max_perplexity.alias("max_perplexity"),
        (has_tokens & (F.col("perplexity") <= max_perplexity)).alias("keep"),
    )
