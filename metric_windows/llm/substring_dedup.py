"""Exact substring deduplication with sharded suffix arrays.

1. A window with a unique anchor cannot have a duplicate. Spans of the other windows are extracted as *passages*,
   and identical passages are deduplicated and flagged, so a million copies of a text are indexed once.
2. Passages are partitioned into bounded-size shards, colocating similar passages.
3. Each shard builds a suffix array, in which equal windows are adjacent, and a longest common prefix (LCP) array.
4. For anchors that occur in multiple shards, each shard emits its distinct windows as a sorted run of 128-bit
   digests. The runs are range-partitioned by key, and each range's runs are merged by binary search.
5. Repeated windows are mapped from shards back to passages, and then to documents.
"""

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metric_windows.functions.workers import register_pickle_by_value
from metric_windows.llm.anchors import (
    BLOCK_WINDOWS,
    AnchorFinder,
    find_anchor_runs,
    window_start_mask,
)
from metric_windows.llm.batches import (
    Batches,
    lengths_to_offsets,
    split_bytes,
    map_batches,
    iter_rows,
    find_run_starts,
    iter_runs,
    flatten_text_bytes,
)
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
from metric_windows.llm.suffix_arrays import (
    build_lcp_array,
    merge_runs,
    build_suffix_array,
)
from metric_windows.llm.tables import (
    Materializer,
    aggregate_for_skew_join,
    get_shuffle_partitions,
    broadcast_if_small,
    stored,
    workspace,
)

register_pickle_by_value(__name__)

_DIGEST_DTYPE = np.dtype("S16")
_MERGE_RESULT_COLUMNS = ["shard", "places"]


def drop_repeated_substrings(
    docs: DataFrame, min_bytes: int = 400, shard_bytes: int = 1 << 19
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` bytes that occurs more than once in ``docs``.

    All occurrences are removed, including overlapping ones and repeats within a document. Matches are computed on
    the input and never cross documents. Adds ``removed`` (maximal UTF-8 byte spans), ``n_removed`` (their total
    length) and ``kept`` (the remaining bytes, as binary because a span may end mid-character). Task memory is
    bounded by a multiple of ``shard_bytes`` in the hundreds; the setting does not affect the result.

    Nothing is removed from null or short texts. See ``documents`` for other edge cases.
    """
    if min_bytes < 1 or shard_bytes < 1:
        raise ValueError("min_bytes and shard_bytes must be positive")
    with workspace(docs.sparkSession, "substring-dedup") as store:
        candidates = store(_find_candidate_passages(docs, min_bytes, store))
        passages, n_shards = _assign_shards(candidates, min_bytes, shard_bytes, store)
        shard_indexes = store(_build_shard_indexes(passages, min_bytes, n_shards))
        repeated_spans = store(_find_repeated_spans(shard_indexes, min_bytes))
        doc_span = span(
            F.col("offset") + F.col("start"), F.col("offset") + F.col("end")
        )
        removals = stored(
            candidates.select(*DOC_KEY, "passage", "offset")
            .join(repeated_spans, "passage")
            .groupBy(DOC_KEY)
            .agg(F.collect_set(doc_span).alias("spans"))
            .select(*DOC_KEY, merge_spans(F.col("spans")).alias("runs"))
        )
    removed_spans = array_or_empty("runs")
    remaining_bytes = let(
        text_or_empty(f"{ROW}.text").cast("binary"),
        lambda data: _remove_spans(data, removed_spans),
    )
    return annotate_documents(
        docs,
        removals,
        {
            "removed": removed_spans,
            "n_removed": total_length(removed_spans),
            "kept": remaining_bytes,
        },
    )


def _slice_span(data: Column, byte_span: Column, extra_bytes: int = 0) -> Column:
    return F.substring(
        data,
        byte_span["start"] + 1,
        byte_span["end"] - byte_span["start"] + extra_bytes,
    )


def _remove_spans(data: Column, spans: Column) -> Column:
    # array_join only accepts strings. Casting to string and back preserves the bytes.
    parts = F.transform(
        complement_spans(spans, F.length(data)),
        lambda gap: _slice_span(data, gap).cast("string"),
    )
    return F.array_join(parts, "").cast("binary")


def _find_candidate_passages(
    docs: DataFrame, window: int, store: Materializer
) -> DataFrame:
    """Extract spans of windows with repeated anchors: document key, ``offset``, ``data`` and its digest ``passage``."""
    anchor_runs = store(find_anchor_runs(docs, window))
    repeated_anchors = aggregate_for_skew_join(
        anchor_runs, ["anchor"], F.sum("n_places").alias("total")
    ).filter(F.col("total") > 1)
    candidate_spans = store(
        anchor_runs.join(repeated_anchors, "anchor", "left_semi")
        .repartition(*DOC_KEY)
        .groupBy(*DOC_KEY, F.floor(F.col("start") / BLOCK_WINDOWS))
        .agg(F.collect_set(F.struct("start", "end")).alias("spans"))
        .groupBy(DOC_KEY)
        .agg(F.flatten(F.collect_list(merge_spans(F.col("spans")))).alias("stretches"))
    )
    texts = docs.select(*doc_key_columns(), F.col("text").cast("binary")).join(
        broadcast_if_small(candidate_spans), DOC_KEY
    )

    def extract_passage(text: Column, window_span: Column) -> Column:
        return F.struct(
            window_span["start"].alias("offset"),
            _slice_span(text, window_span, window - 1).alias("data"),
        )

    passages = let(
        F.col("text"),
        lambda text: F.transform(
            "stretches", lambda window_span: extract_passage(text, window_span)
        ),
    )
    return texts.select(*DOC_KEY, F.inline(passages)).withColumn(
        "passage", F.unhex(F.sha2("data", 256))
    )


def _assign_shards(
    candidates: DataFrame, window: int, shard_bytes: int, store: Materializer
) -> tuple[DataFrame, int]:
    """Return the deduplicated passages with ``is_copied``, ``anchors`` and ``shard``, and the shard count.

    Passages with the same minimum anchor form a ``family`` and are usually near-duplicates. A family goes to one
    shard unless it exceeds half a shard, in which case its key is salted to spread it over as many as needed.
    """
    location = F.struct(*DOC_KEY, "offset")
    passages = candidates.groupBy("passage").agg(
        F.first("data").alias("data"),
        (F.min(location) != F.max(location)).alias("is_copied"),
    )
    schema = "passage binary, data binary, is_copied boolean, anchors array<long>"
    passages = map_batches(passages, _add_anchors, schema, window=window)
    passages = store(
        passages.withColumns(
            {"family": F.array_min("anchors"), "size": F.length("data")}
        )
    )
    n_shards = 1 + (passages.agg(F.sum("size")).collect()[0][0] or 0) // shard_bytes
    families = aggregate_for_skew_join(
        passages, ["family"], F.ceil(2 * F.sum("size") / shard_bytes).alias("n_parts")
    )
    oversized_families = broadcast_if_small(
        store(families.filter(F.col("n_parts") > 1))
    )
    shard = F.pmod(
        F.xxhash64("family", F.pmod(F.xxhash64("passage"), F.col("n_parts"))),
        F.lit(n_shards),
    )
    return (
        passages.join(oversized_families, "family", "left").withColumn("shard", shard),
        n_shards,
    )


def _add_anchors(batches: Batches, window: int) -> Batches:
    finder = AnchorFinder(window)

    def find_anchors(passage: bytes) -> np.ndarray:
        anchors = finder.find(np.frombuffer(passage, np.uint8))[0][
            : len(passage) - window + 1
        ]
        return anchors[find_run_starts(anchors)]

    for batch in batches:
        anchors = pa.array(
            map(find_anchors, batch["data"].to_pylist()), pa.list_(pa.int64())
        )
        yield batch.append_column("anchors", anchors)


def _build_shard_indexes(passages: DataFrame, window: int, n_shards: int) -> DataFrame:
    """Return one row per shard with its passage layout, locally repeated windows and sorted ``runs`` to merge."""
    n_partitions = get_shuffle_partitions(passages.sparkSession)
    shard_anchors = passages.select(
        "shard", F.explode("anchors").alias("anchor")
    ).distinct()
    cross_shard_anchors = aggregate_for_skew_join(
        shard_anchors, ["anchor"], F.count("*").alias("n_homes")
    ).filter(F.col("n_homes") > 1)
    shared_anchors = shard_anchors.join(cross_shard_anchors, "anchor", "left_semi")
    members = passages.select(
        "shard", F.struct("passage", "is_copied", "data").alias("member")
    )
    shards = (
        members.unionByName(shared_anchors, allowMissingColumns=True)
        .repartition(n_partitions, "shard")
        .groupBy("shard")
        .agg(
            F.collect_list("member").alias("members"),
            F.collect_list("anchor").alias("shared_anchors"),
        )
    )
    schema = (
        "shard long, passages array<binary>, lengths array<long>, repeated binary, "
        "runs array<struct<key_range: long, digests: binary, places: binary>>"
    )
    return map_batches(
        shards,
        _index_shard_batches,
        schema,
        window=window,
        n_ranges=max(n_shards, n_partitions),
    )


def _index_shard_batches(batches: Batches, window: int, n_ranges: int) -> Batches:
    finder = AnchorFinder(window)
    for batch in batches:
        for shard, members, shared_anchors in zip(*batch.columns):
            passages, is_duplicated, texts = members.values.flatten()
            data, offsets = flatten_text_bytes(texts)
            is_repeated, distinct_starts = _find_repeated_windows(
                data, offsets, is_duplicated.to_numpy(zero_copy_only=False), window
            )
            anchors, _ = finder.find(data)
            anchor_starts = find_run_starts(anchors)
            is_shared = np.isin(
                anchors[anchor_starts], shared_anchors.values.to_numpy()
            )
            cross_shard_starts = distinct_starts[
                np.repeat(is_shared, np.diff(anchor_starts, append=len(data)))[
                    distinct_starts
                ]
            ]
            runs = _build_sorted_runs(
                data, cross_shard_starts, is_repeated, window, n_ranges
            )
            yield pa.record_batch(
                {
                    "shard": pa.array([shard]),
                    "passages": pa.array([passages.to_pylist()], pa.list_(pa.binary())),
                    "lengths": pa.array([np.diff(offsets)]),
                    "repeated": pa.array([np.packbits(is_repeated).tobytes()]),
                    "runs": pa.ListArray.from_arrays([0, len(runs)], runs),
                }
            )


def _find_repeated_windows(
    data: np.ndarray, offsets: np.ndarray, is_duplicated: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a per-byte mask of a shard's repeated window starts, and one start offset per distinct window."""
    suffix_array = build_suffix_array(data)
    group_ids = np.cumsum(build_lcp_array(data, suffix_array) < window)
    is_window_start = window_start_mask(offsets, window)[suffix_array]
    suffix_array = suffix_array[is_window_start]
    group_ids = group_ids[is_window_start]
    group_counts = np.bincount(
        group_ids, weights=1 + np.repeat(is_duplicated, np.diff(offsets))[suffix_array]
    )
    is_repeated = np.zeros(len(data), bool)
    is_repeated[suffix_array] = group_counts[group_ids] > 1
    return is_repeated, suffix_array[find_run_starts(group_ids)]


def _build_sorted_runs(
    data: np.ndarray,
    starts: np.ndarray,
    is_repeated: np.ndarray,
    window: int,
    n_ranges: int,
) -> pa.Array:
    """Sort windows by digest and split them into key ranges. Known repeats need no merge result and get position -1."""
    text = data.tobytes()
    digests = np.fromiter(
        (
            xxhash.xxh3_128_digest(text[start : start + window])
            for start in starts.tolist()
        ),
        _DIGEST_DTYPE,
    )
    digest_halves = digests.view(">u8").reshape(-1, 2)
    order = np.lexsort((digest_halves[:, 1], digest_halves[:, 0]))
    digests = digests[order]
    positions = np.where(is_repeated[starts], -1, starts).astype(np.int32)[order]
    range_ids = ((digest_halves[order, 0] >> 32) * n_ranges >> 32).astype(np.int64)
    range_starts = find_run_starts(range_ids)
    columns = [
        range_ids[range_starts],
        _split_to_binary(digests, range_starts),
        _split_to_binary(positions, range_starts),
    ]
    return pa.StructArray.from_arrays(columns, ["key_range", "digests", "places"])


def _split_to_binary(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    return split_bytes(values.view(np.uint8), starts * values.itemsize).cast(
        pa.binary()
    )


def _find_repeated_spans(shard_indexes: DataFrame, window: int) -> DataFrame:
    """Return ``passage``, ``start`` and ``end`` for byte spans covered by windows repeated within or across shards."""
    runs = shard_indexes.select("shard", F.inline("runs"))
    runs = runs.repartition(
        get_shuffle_partitions(shard_indexes.sparkSession), "key_range"
    ).sortWithinPartitions("key_range")
    matches = map_batches(runs, _merge_ranges, "shard long, places binary")
    matches = matches.groupBy("shard").agg(F.collect_list("places").alias("answers"))
    shards = shard_indexes.drop("runs").join(matches.hint("merge"), "shard", "left")
    return map_batches(
        shards,
        _emit_repeated_spans,
        "passage binary, start long, end long",
        window=window,
    )


def _merge_ranges(batches: Batches) -> Batches:
    """Merge runs that arrive sorted by key range. Memory scales only with the number of distinct keys in a range."""
    key_range = keys = locations = None
    for batch in batches:
        for batch_range, row_slice in iter_runs(batch["key_range"].to_numpy()):
            new_keys, new_locations, matched = merge_runs(
                *_deserialize_runs(batch[row_slice])
            )
            if batch_range == key_range:
                run_ids = np.repeat([0, 1], [len(keys), len(new_keys)])
                keys, locations, new_matches = merge_runs(
                    np.append(keys, new_keys),
                    np.append(locations, new_locations),
                    run_ids,
                )
                matched = np.append(matched, new_matches)
            else:
                key_range = batch_range
                keys = new_keys
                locations = new_locations
            matched = np.sort(matched)
            shard_starts = find_run_starts(matched >> 32)
            yield pa.record_batch(
                [
                    matched[shard_starts] >> 32,
                    _split_to_binary(matched.astype(np.int32), shard_starts),
                ],
                _MERGE_RESULT_COLUMNS,
            )


def _deserialize_runs(
    batch: pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return digests, locations and run ids. A location is ``shard << 32 | position``, or -1 for a known repeat."""
    digests, offsets = flatten_text_bytes(batch["digests"])
    run_ids = np.repeat(
        np.arange(len(batch)), np.diff(offsets) // _DIGEST_DTYPE.itemsize
    )
    locations = batch["shard"].to_numpy()[run_ids] << 32 | flatten_text_bytes(
        batch["places"]
    )[0].view(np.int32)
    return digests.view(_DIGEST_DTYPE), locations, run_ids


def _emit_repeated_spans(batches: Batches, window: int) -> Batches:
    for shard in iter_rows(batches):
        is_repeated = np.unpackbits(np.frombuffer(shard["repeated"], np.uint8)).view(
            bool
        )
        is_repeated[np.frombuffer(b"".join(shard["answers"] or ()), np.int32)] = True
        offsets = lengths_to_offsets(shard["lengths"])
        boundaries = np.union1d(find_run_starts(is_repeated[: offsets[-1]]), offsets)
        is_repeated_span = is_repeated[boundaries[:-1]]
        starts = boundaries[:-1][is_repeated_span]
        ends = boundaries[1:][is_repeated_span]
        passage_idx = np.searchsorted(offsets, starts, side="right") - 1
        yield pa.record_batch(
            {
                "passage": pa.array(shard["passages"], pa.binary()).take(passage_idx),
                "start": starts - offsets[passage_idx],
                "end": ends + window - 1 - offsets[passage_idx],
            }
        )
