"""Match URLs against allow and block rules using hash prefixes. Only DataFrame functions are used.

Each URL is expanded into the lookup keys a rule could match: a host suffix combined with a path prefix. The keys
are semi-joined with four-byte prefixes of the rules' SHA-256 digests, which are small enough to broadcast even for
millions of rules and filter out nearly all keys. The remaining candidates are verified against the full digests.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metric_windows.llm.documents import ROW, unwrap_rows
from metric_windows.llm.expressions import lower_ascii
from metric_windows.llm.tables import aggregate_for_skew_join, broadcast_if_small

ALLOW = "allow"
BLOCK = "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Add the ``host`` and ``path`` of each page's ``url``, the best matching ``rule`` and the ``verdict``.

    A rule (``verdict``, ``host``, ``path``) matches its host and all subdomains if the URL's path starts with the
    rule's path. The longest rule takes precedence; ties go to the longer host, then to block. If no rule matches,
    the verdict is ``default``. Host matching is ASCII case-insensitive and includes any port.

    A null URL, or one without ``://``, has an empty host and path and matches no rule. Rules without a host or a
    known verdict are ignored, and a null rule path matches every path. Rows are not deduplicated, and other
    columns are passed through unless their names collide with an output column.
    """
    rules = _hash_rules(rules)
    host, path = (
        F.regexp_extract(F.coalesce("url", F.lit("")), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    parsed = pages.select(
        F.struct("*").alias(ROW), lower_ascii(host).alias("host"), path.alias("path")
    )

    # Truncate to the rules' maximum host depth and path length, so URLs that differ only beyond it are matched once.
    host_depths, path_lengths = _collect_rule_lengths(rules)
    site_columns = {
        "site_host": F.substring_index("host", ".", -max(host_depths)),
        "site_path": F.substring("path", 1, max(path_lengths)),
    }
    parsed = parsed.withColumns(site_columns)
    lookup_keys = _expand_lookup_keys(
        parsed.select(*site_columns).distinct(), host_depths, path_lengths
    )
    candidates = lookup_keys.join(
        broadcast_if_small(rules.select("prefix")), "prefix", "left_semi"
    )
    matches = candidates.join(broadcast_if_small(rules), ["prefix", "digest"])
    best_matches = aggregate_for_skew_join(
        matches, list(site_columns), F.max("precedence").alias("winner")
    )

    output_columns = {
        "host": F.col("host"),
        "path": F.col("path"),
        "rule": F.col("winner.rule"),
        "verdict": F.coalesce("winner.verdict", F.lit(default)),
    }
    return unwrap_rows(
        parsed.join(best_matches, list(site_columns), "left"),
        pages.columns,
        output_columns,
    )


def _hash_rules(rules: DataFrame) -> DataFrame:
    """Return the valid rules with their digests and a ``precedence`` struct, where greater values take priority."""
    host = F.col("host")
    path = F.col("path")
    verdict = F.col("verdict")
    rules = rules.select(
        verdict,
        lower_ascii(host).alias("host"),
        F.coalesce(path, F.lit("")).alias("path"),
    )
    precedence = F.struct(
        F.length(F.concat(host, path)).alias("length"),
        F.length(host).alias("host_length"),
        (verdict == BLOCK).alias("blocks"),
        F.concat(host, path).alias("rule"),
        verdict,
    )
    return rules.filter((host != "") & verdict.isin(ALLOW, BLOCK)).select(
        *_hash_host_and_path(host, path),
        precedence.alias("precedence"),
        F.size(F.split(host, r"\.")).alias("host_depth"),
        F.length(path).alias("path_length"),
    )


def _collect_rule_lengths(rules: DataFrame) -> tuple[list[int], list[int]]:
    """Collect the distinct host label counts and path lengths. The longest rule bounds the size of both lists."""
    depths, lengths = rules.agg(
        F.collect_set("host_depth"), F.collect_set("path_length")
    ).collect()[0]
    return sorted(depths) or [1], sorted(lengths) or [0]


def _expand_lookup_keys(
    sites: DataFrame, host_depths: list[int], path_lengths: list[int]
) -> DataFrame:
    suffixes = F.array_distinct(
        F.array(*(F.substring_index("site_host", ".", -depth) for depth in host_depths))
    )
    prefixes = F.array_distinct(
        F.transform(F.lit(path_lengths), lambda length: F.left("site_path", length))
    )
    expanded = sites.withColumn("suffix", F.explode(suffixes)).withColumn(
        "path_prefix", F.explode(prefixes)
    )
    return expanded.select(
        *sites.columns, *_hash_host_and_path(F.col("suffix"), F.col("path_prefix"))
    )


def _hash_host_and_path(host: Column, path: Column) -> list[Column]:
    # A URL's host and path cannot contain the separator, so the concatenated key is unambiguous.
    digest = F.sha2(F.concat(host, F.lit("#"), path), 256)
    return [
        F.conv(F.substring(digest, 1, 8), 16, 10).cast("long").alias("prefix"),
        F.unhex(digest).alias("digest"),
    ]
