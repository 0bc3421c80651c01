"""Build packed training sequences from raw documents: filter, deduplicate, decontaminate and pack.

Each stage takes the session, the previous stage's output and the corpus directory. Its result is written as
Parquet under ``spark.checkpoint.dir`` and read back, so losing an executor only recomputes part of one stage.

All stages process full texts, treat null text as empty and accept empty input. Rows with the same id and text
count as one document and are kept or dropped together. Where order matters, rows are sorted by id, nulls last,
with a text hash as the tiebreaker. Extra columns, regardless of name, are preserved until the packing stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metric_windows.files.scratch import new_scratch_path
from metric_windows.llm.decontamination import drop_contaminated
from metric_windows.llm.documents import ROW, unwrap_rows
from metric_windows.llm.jobs import read_table, build_training_pieces
from metric_windows.llm.line_dedup import drop_repeated_lines
from metric_windows.llm.quality import drop_low_quality, get_trusted_ids
from metric_windows.llm.simhash import drop_near_duplicates
from metric_windows.llm.tables import stored


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have no tokens or whose perplexity is an outlier for their language."""
    return drop_low_quality(docs, get_trusted_ids(read_table(spark, sf_dir, "labels")))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate line sequences and drop documents that become blank as a result.

    ``n_chars`` is recomputed for shortened documents. All others, including null and empty ones, are unchanged.
    """
    deduped_df = drop_repeated_lines(
        docs.select("doc_id", "text", F.struct("*").dropFields("text").alias(ROW))
    )
    is_shortened = F.col("n_lines_removed") > 0
    n_chars = F.when(is_shortened, F.length("text")).otherwise(F.col(f"{ROW}.n_chars"))
    filtered_df = deduped_df.filter(~is_shortened | F.col("text").rlike(r"\S"))
    return unwrap_rows(
        filtered_df, docs.columns, {"text": F.col("text"), "n_chars": n_chars}
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each SimHash near-duplicate cluster. Texts without words form one cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item. Texts without words are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize all rows and pack them into sequences. Return one row per piece, with its ids."""
    return build_training_pieces(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("simhash_near_dedup", deduplicate_documents),
    ("benchmark_decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final stage's output."""
    work_dir = new_scratch_path(spark, "corpus-pipeline")
    df = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        df = stored(stage(spark, df, sf_dir), work_dir / name)
    return df
