"""Predefined corpus jobs. Each takes a SparkSession and a corpus directory and returns a report covering all rows.

The directory contains the Parquet tables ``documents`` (doc_id, text, lang), ``benchmark`` (item_id, text),
``labels`` (doc_id, quality, toxic) and ``pages`` (page_id, url). Reports replace long texts and id lists with digests
so that runs are cheap to store and compare. Call the underlying operators for the full outputs.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metric_windows.files.scratch import new_scratch_path
from metric_windows.llm.decontamination import measure_contamination
from metric_windows.llm.documents import DOC_KEY
from metric_windows.llm.expressions import to_padded_hex
from metric_windows.llm.fingerprints import fingerprint_to_hex, with_fingerprint
from metric_windows.llm.licenses import COMMON_TEMPLATES, scan_licenses
from metric_windows.llm.line_dedup import drop_repeated_lines
from metric_windows.llm.packing import pack_documents, explode_pieces
from metric_windows.llm.quality import rate_quality, get_trusted_ids
from metric_windows.llm.simhash import cluster_near_duplicates
from metric_windows.llm.substring_dedup import drop_repeated_substrings
from metric_windows.llm.tables import literal_table
from metric_windows.llm.token_files import read_token_files, write_token_files
from metric_windows.llm.tokenization import TokenizerFile
from metric_windows.llm.url_filter import ALLOW, BLOCK, apply_url_rules

# URL filter rules as (verdict, host, path).
URL_RULES = (
    (BLOCK, "net", "/"),
    (ALLOW, "example.net", "/en/"),
    (BLOCK, "example.com", "/de/"),
    (ALLOW, "org", "/fr/"),
)

# Templates whose exact matches are counted in the license report.
BASE_PHRASES = ("under the mit license", "apache license version 2", "cc by nc")


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report how many words of each document are covered by benchmark 10-grams, and which items they match."""
    report = measure_contamination(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark")
    )
    sorted_item_ids = F.sort_array(F.col("item_ids").cast("array<string>"))
    return report.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join(sorted_item_ids, ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        F.size("near_item_ids").cast("long").alias("n_near_items"),
    )


def document_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's fingerprint as hex: the full-text hash followed by the sketch of phrase hashes."""
    docs = with_fingerprint(
        read_table(spark, sf_dir, "documents").select("doc_id", "text")
    )
    return docs.select(
        "doc_id", fingerprint_to_hex(F.col("fingerprint")).alias("fingerprint")
    )


def token_file_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents to token files, read them back, and report each one's location and token id checksum."""
    output_dir = str(new_scratch_path(spark, "token-files"))
    tokenizer = TokenizerFile.read("byte_bpe_50k.json", end_id=0)
    write_token_files(read_table(spark, sf_dir, "documents"), tokenizer, output_dir)
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove previously seen runs of lines and return each document's remaining text and removal counts."""
    docs = drop_repeated_lines(
        read_table(spark, sf_dir, "documents").select("doc_id", "text")
    )
    return docs.select(
        "doc_id",
        "n_lines_removed",
        F.size("removed_lines").cast("long").alias("n_runs"),
        "text",
    )


def deduplicated_substrings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's bytes covered by repeated 400-byte substrings, and hash the remaining bytes."""
    docs = drop_repeated_substrings(
        read_table(spark, sf_dir, "documents").select("doc_id", "text"), min_bytes=400
    )
    return docs.select(
        "doc_id",
        (F.length("kept") + F.col("n_removed")).alias("n_bytes"),
        "n_removed",
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def build_training_pieces(docs: DataFrame) -> DataFrame:
    """Pack ``docs`` into 4096-token sequences and return each piece's position, checksum and token ids."""
    sequences = pack_documents(
        docs, TokenizerFile.read("word_bpe_49k.json", end_id=2), capacity=4096
    )
    return explode_pieces(sequences).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack all documents into training sequences and report the position of each piece."""
    return build_training_pieces(read_table(spark, sf_dir, "documents")).drop("ids")


def license_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the licenses each document mentions or quotes, and where ``BASE_PHRASES`` match exactly."""
    templates = literal_table(spark, ("label", "text"), COMMON_TEMPLATES)
    scans = scan_licenses(read_table(spark, sf_dir, "documents"), templates)
    base_matches = F.filter(
        "matches",
        lambda match: match["phrase"].isin(*BASE_PHRASES) & (match["score"] == 1),
    )
    return scans.select(
        "doc_id",
        "n_words",
        F.size(base_matches).cast("long").alias("n_base"),
        F.array_min(base_matches["start"]).cast("long").alias("first_word"),
        F.array_max(base_matches["start"]).cast("long").alias("last_word"),
        F.array_join(F.sort_array(F.array_distinct(base_matches["label"])), ",").alias(
            "base_labels"
        ),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def simhash_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash over three-word shingles and its cluster, linking at Hamming distance <= 2."""
    clusters = cluster_near_duplicates(
        read_table(spark, sf_dir, "documents"), shingle_words=3, max_distance=2
    )
    return clusters.select(
        "doc_id",
        to_padded_hex(F.col("fingerprint"), 16).alias("fingerprint"),
        "component_id",
    )


def quality_ratings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's perplexity under a model trained on trusted documents, and whether to keep it."""
    trusted_ids = get_trusted_ids(read_table(spark, sf_dir, "labels"))
    return rate_quality(read_table(spark, sf_dir, "documents"), trusted_ids).drop(
        *DOC_KEY
    )


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report whether each page is allowed or blocked, and which rule in ``URL_RULES`` applied."""
    rules = literal_table(spark, ("verdict", "host", "path"), URL_RULES)
    return apply_url_rules(
        read_table(spark, sf_dir, "pages").select("page_id", "url"), rules
    ).drop("url")
