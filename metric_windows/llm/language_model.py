"""Distributed n-gram language model whose counts stay sharded during both training and scoring.

Counts are stored in two tables: one with a serialized row per bucket of pivots (see ``kneser_ney``), and one with a
row per word. Scoring first looks up the word counts for each block of documents. The block's n-grams are then
routed to shards by pivot, joined with the counts, and their costs are summed per document. Only the discounts and a
few totals are collected to the driver, so vocabulary size is not limited by driver memory.
"""

import functools
import itertools
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metric_windows.functions.workers import register_pickle_by_value
from metric_windows.llm.batches import (
    Batches,
    lengths_to_offsets,
    map_batches,
    mix64,
    iter_rows,
    find_run_starts,
    iter_runs,
)
from metric_windows.llm.key_arrays import ArrayLookup, factorize, factorize_bounded
from metric_windows.llm.kneser_ney import (
    NgramCounts,
    ModelShard,
    WordLevel,
    add_up,
    compute_adjusted_counts,
    estimate_discounts,
    build_ngrams,
)
from metric_windows.llm.tables import Materializer, workspace
from metric_windows.llm.token_blocks import (
    BEGIN,
    END,
    pack_arrays,
    read_block,
    unpack_arrays,
)

register_pickle_by_value(__name__)

# Fixed-point unit for costs, in nats. Summing integers keeps perplexity independent of summation order.
_COST_UNIT = 2.0**-16
_NGRAMS_PER_CHUNK = 1 << 19
_MIN_SLICES = 32
# Buckets only control how counts are partitioned. Words in the same bucket are still counted separately.
_N_BUCKETS = 1 << 10
# Requests are larger than their source text, so large inputs are scored in passes, each over a subset of the shards.
_TOKENS_PER_PASS, _MOST_PASSES = 1 << 24, 4
# Sentinel block id for count rows, so that they sort before the requests within a shard.
_NO_BLOCK = -1
_MESSAGES = "shard long, block long, payload binary"
_DEALT = "slice_no long, counts binary"


@dataclass(frozen=True)
class _ShardRouter:
    """Routes buckets and words to shards. A shard is one slice of the pivots in one lane (model replica).

    Buckets are range-partitioned across the slices in proportion to their token counts. A hot bucket spans several
    slices and each block picks one of them, which balances the load. Each block also uses a single lane, so a larger
    cluster adds lanes instead of splitting blocks into ever smaller messages.
    """

    edges: np.ndarray
    n_slices: int
    n_lanes: int

    @property
    def n_shards(self) -> int:
        return self.n_slices * self.n_lanes

    def for_block(self, block: int) -> np.ndarray:
        """Return the target shard of each bucket for the given block."""
        fraction = float(mix64(np.array([block + 1], np.uint64))[0] >> 32) / 2**32
        slices = np.minimum(
            self.edges[:-1] + fraction * np.diff(self.edges), self.edges[1:]
        ).astype(np.int64)
        return self.in_lane(slices, block)

    def in_lane(self, slices: np.ndarray, block: int) -> np.ndarray:
        """Map slices to shard ids in the block's lane."""
        # A block id holds the partition id in its upper bits and the index within that partition in the lower 33.
        lane = sum(divmod(block, 1 << 33)) % self.n_lanes
        return (slices * self.n_lanes + lane).astype(np.min_scalar_type(self.n_shards))

    def word_slices(self, words: np.ndarray) -> np.ndarray:
        """Return the slice holding each word's count. A block requests each word once, so there are no hot keys."""
        return (words % self.n_slices).astype(np.int64)

    def buckets_of(self, shards: range) -> tuple[int, int]:
        """Return the first and last bucket that can be routed to the given shards."""
        first = shards[0] // self.n_lanes
        last = shards[-1] // self.n_lanes
        return (
            int(np.searchsorted(self.edges[1:], first)),
            int(np.searchsorted(self.edges[:-1], last + 1)) - 1,
        )

    def slices_of(self, bucket: int) -> list[int]:
        """Return all slices that the bucket can be routed to."""
        return list(range(int(self.edges[bucket]), int(self.edges[bucket + 1]) + 1))


@dataclass(frozen=True)
class NgramModel:
    """An interpolated modified Kneser-Ney model. ``words`` has each word's id as ``key`` and adjusted count ``n``."""

    counts: DataFrame
    words: DataFrame
    n_ngrams: int
    discounts: np.ndarray
    word_level: WordLevel

    @classmethod
    def train(cls, blocks: DataFrame, order: int, store: Materializer) -> "NgramModel":
        """Train a model on token blocks, aggregating n-gram counts by block, then by shard, then by bucket."""
        if not 2 <= order <= 4:
            raise ValueError("the order must be 2, 3 or 4")
        schema = "slot long, counts binary"
        with workspace(blocks.sparkSession, "ngram-counts") as store_temp:
            blocks = store_temp(blocks.select("block", "words", "places"))
            routes = _build_balanced_router(
                blocks, _count_tokens_per_bucket(blocks), _MIN_SLICES
            )
            rows = map_batches(
                blocks, _count_block_ngrams, schema, order=order, routes=routes
            )
            rows = _repartition_by_shard(rows, "slot", range(routes.n_shards))
            rows = store_temp(map_batches(rows, _merge_shards, schema, order=order))
            rows = rows.repartition(
                min(routes.n_shards, _N_BUCKETS), "slot"
            ).sortWithinPartitions("slot")
            counts = store(map_batches(rows, _merge_buckets, schema, order=order))

        stats = map_batches(
            counts,
            _compute_count_statistics,
            "size long, key long, n long",
            order=order,
        )
        stats = store(stats.groupBy("size", "key").agg(F.sum("n").alias("n")))
        is_word = F.col("size") == 1
        count_bins = stats.groupBy(
            "size", F.when(is_word, F.least("n", F.lit(5))).otherwise(F.col("key"))
        )
        counts_of_counts = np.zeros((order, 5), np.int64)
        total = 0
        for size, count, n_rows, bin_total in count_bins.agg(
            F.count("*"), F.sum("n")
        ).collect():
            counts_of_counts[size - 1, count - 1] = n_rows if size == 1 else bin_total
            total += bin_total if size == 1 else 0
        discounts = np.array(
            [estimate_discounts(row[:4]) for row in counts_of_counts[1:]]
        )
        words = stats.filter(is_word).select("key", "n")
        return cls(
            counts,
            words,
            int(counts_of_counts[-1].sum()),
            discounts,
            WordLevel.estimate(counts_of_counts[0], total),
        )

    def score(self, blocks: DataFrame, store: Materializer) -> DataFrame:
        """Return ``n_tokens`` (including the end token) and ``perplexity`` for each ``doc`` in the token blocks."""
        with workspace(blocks.sparkSession, "ngram-scores") as store_pass:
            with workspace(blocks.sparkSession, "token-blocks") as store_temp:
                blocks = store_temp(blocks)
                token_counts = _count_tokens_per_bucket(blocks)
                routes = _build_balanced_router(
                    blocks,
                    token_counts,
                    _MIN_SLICES + self.n_ngrams // _NGRAMS_PER_CHUNK,
                )
                n_passes = min(
                    1 + int(token_counts.sum()) // _TOKENS_PER_PASS,
                    _MOST_PASSES,
                    routes.n_shards,
                )
                word_counts = store_temp(self._word_counts(blocks, routes))
                joined = blocks.join(word_counts.hint("merge"), "block")
                pass_no = F.pmod(F.hash("block"), n_passes)
                enriched = _union_all(
                    [store_pass(joined.filter(pass_no == i)) for i in range(n_passes)]
                )
            shard_bounds = (
                routes.n_shards * i // n_passes for i in range(n_passes + 1)
            )
            partial_scores = _union_all(
                [
                    store_pass(self._answers(enriched, routes, range(*bounds)))
                    for bounds in itertools.pairwise(shard_bounds)
                ]
            )
            return store(_compute_perplexities(enriched, partial_scores))

    def _answers(
        self, blocks: DataFrame, routes: _ShardRouter, shards: range
    ) -> DataFrame:
        """Compute each document's partial n-gram cost, with one row per block and shard."""
        order = len(self.discounts) + 1
        blocks = blocks.select("block", "words", "places", "word_counts")
        requests = map_batches(
            blocks,
            _build_score_requests,
            _MESSAGES,
            order=order,
            routes=routes,
            shards=shards,
        )
        counts = self.counts.filter(F.col("slot").between(*routes.buckets_of(shards)))
        rows = _colocate_counts_and_requests(
            requests,
            map_batches(counts, _route_ngram_counts, _DEALT, routes=routes),
            routes,
            shards,
        )
        schema = "block long, costs binary"
        return map_batches(
            rows,
            _score_requests,
            schema,
            discounts=self.discounts,
            word_level=self.word_level,
        )

    def _word_counts(self, blocks: DataFrame, routes: _ShardRouter) -> DataFrame:
        """Look up the adjusted counts of each block's words, ordered by slice."""
        requests = map_batches(
            blocks.select("block", "words"),
            _build_word_requests,
            _MESSAGES,
            routes=routes,
        )
        counts = map_batches(self.words, _route_word_counts, _DEALT, routes=routes)
        shards = _colocate_counts_and_requests(
            requests, counts, routes, range(routes.n_shards)
        )
        sorted_payloads = F.sort_array(F.collect_list(F.struct("shard", "payload")))[
            "payload"
        ]
        return (
            map_batches(shards, _lookup_word_counts, _MESSAGES)
            .groupBy("block")
            .agg(sorted_payloads.alias("word_counts"))
        )


def _union_all(dfs: list[DataFrame]) -> DataFrame:
    return functools.reduce(DataFrame.union, dfs)


def _compute_perplexities(blocks: DataFrame, partial_scores: DataFrame) -> DataFrame:
    partial_scores = partial_scores.groupBy("block").agg(
        F.collect_list("costs").alias("answers")
    )
    totals = map_batches(
        partial_scores,
        _sum_partial_scores,
        "block long, n_tokens array<long>, cost array<long>",
    )
    docs = blocks.select("block", F.col("docs").alias("doc")).join(
        totals.hint("merge"), "block"
    )
    docs = docs.select(F.inline(F.arrays_zip("doc", "n_tokens", "cost")))
    return docs.select(
        "doc",
        "n_tokens",
        F.exp(F.col("cost") * _COST_UNIT / F.col("n_tokens")).alias("perplexity"),
    )


def _count_tokens_per_bucket(blocks: DataFrame) -> np.ndarray:
    """Count the tokens whose pivot falls in each bucket."""
    totals = np.zeros(_N_BUCKETS, np.int64)
    partial_counts = map_batches(
        blocks.select("words", "places"), _count_pivots, "slot long, n long"
    )
    for slot, total in partial_counts.groupBy("slot").sum("n").collect():
        totals[slot] = total
    return totals


def _build_balanced_router(
    blocks: DataFrame, token_counts: np.ndarray, n_slices: int
) -> _ShardRouter:
    """Build a load-balanced router. Each lane replicates the model, so use only enough to saturate the cluster."""
    n_lanes = math.ceil(blocks.sparkSession.sparkContext.defaultParallelism / n_slices)
    return _ShardRouter(
        lengths_to_offsets(token_counts) / (token_counts.sum() + 1) * n_slices,
        n_slices,
        n_lanes,
    )


def _repartition_by_shard(df: DataFrame, shard: str, shards: range) -> DataFrame:
    """Create one partition per shard. Hash partitioning would give some tasks several shards and others none."""
    return df.repartitionById(len(shards), (F.col(shard) - shards.start).cast("int"))


def _colocate_counts_and_requests(
    requests: DataFrame, counts: DataFrame, routes: _ShardRouter, shards: range
) -> DataFrame:
    """Replicate counts to every lane and partition by shard, sorting each shard's counts before its requests."""
    first_shard = F.col("slice_no") * routes.n_lanes
    replica_shards = F.explode(
        F.sequence(first_shard, first_shard + routes.n_lanes - 1)
    )
    rows = requests.union(counts.select(replica_shards, F.lit(_NO_BLOCK), "counts"))
    rows = rows.filter(F.col("shard").between(shards[0], shards[-1]))
    return _repartition_by_shard(rows, "shard", shards).sortWithinPartitions("block")


def _to_bucket_ids(ids: np.ndarray) -> np.ndarray:
    return (ids % _N_BUCKETS).astype(np.int16)


def _group_indices_by_slot(slots: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct slot, in ascending order, with the indices where it occurs."""
    sort_order = np.argsort(slots, kind="stable")
    return ((slot, sort_order[run]) for slot, run in iter_runs(slots[sort_order]))


def _messages(block: int, payloads: dict[int, bytes]) -> pa.RecordBatch:
    blocks = [block] * len(payloads)
    return pa.record_batch(
        {"shard": list(payloads), "block": blocks, "payload": list(payloads.values())}
    )


def _count_pivots(batches: Batches) -> Batches:
    totals = np.zeros(_N_BUCKETS, np.int64)
    for words, codes in map(read_block, iter_rows(batches)):
        np.add.at(
            totals,
            _to_bucket_ids(np.where(words == END, BEGIN, words)),
            np.bincount(codes),
        )
    slots = np.flatnonzero(totals)
    yield pa.record_batch({"slot": slots, "n": totals[slots]})


def _serialize_counts_by_slot(slots: np.ndarray, counts: NgramCounts) -> pa.RecordBatch:
    """Serialize counts into one row per distinct value of ``slots``."""
    rows = {
        slot: _serialize_counts(counts[0].take(idx, axis=1), counts[1][idx])
        for slot, idx in _group_indices_by_slot(slots)
    }
    return pa.record_batch({"slot": list(rows), "counts": list(rows.values())})


def _serialize_counts(ngrams: np.ndarray, frequencies: np.ndarray) -> bytes:
    """Serialize n-gram counts, sorted by predicted word so that its codes delta-encode compactly as 0s and 1s."""
    words, codes = factorize(np.roll(ngrams, 1, axis=0))
    # Split the sort key into halves, since NumPy sorts 16-bit integers in linear time.
    sort_order = np.lexsort(
        [codes[0].astype(np.uint16), (codes[0] >> 16).astype(np.uint16)]
    )
    predicted, *context = codes.take(sort_order, axis=1)
    return pack_arrays(
        words,
        *context,
        np.diff(predicted, prepend=np.int32(0)),
        frequencies[sort_order]
    )


def _deserialize_counts(counts: bytes, order: int) -> NgramCounts:
    words, *context, deltas, frequencies = unpack_arrays(
        counts, np.uint64, *[np.int32] * order, np.int64
    )
    return words[np.stack([*context, np.cumsum(deltas)])], frequencies


def _iter_count_chunks(rows: Iterable[dict], order: int) -> Iterator[list[NgramCounts]]:
    """Deserialize count rows and yield them in chunks of bounded size."""
    chunk, size = [], 0
    for row in rows:
        chunk.append(_deserialize_counts(row["counts"], order))
        size += len(chunk[-1][1])
        if size >= _NGRAMS_PER_CHUNK:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


def _count_block_ngrams(batches: Batches, order: int, routes: _ShardRouter) -> Batches:
    for row in iter_rows(batches):
        ids = np.take(*read_block(row))
        ngrams, frequencies = add_up(
            [(build_ngrams(ids, ids == END, order), np.ones(len(ids), np.int64))]
        )
        yield _serialize_counts_by_slot(
            routes.for_block(row["block"])[_to_bucket_ids(ngrams[0])],
            (ngrams, frequencies),
        )


def _merge_shards(batches: Batches, order: int) -> Batches:
    for ngrams, frequencies in map(
        add_up, _iter_count_chunks(iter_rows(batches), order)
    ):
        yield _serialize_counts_by_slot(
            _to_bucket_ids(ngrams[0]), (ngrams, frequencies)
        )


def _merge_buckets(batches: Batches, order: int) -> Batches:
    for bucket, rows in itertools.groupby(iter_rows(batches), itemgetter("slot")):
        merged = []
        for chunk in _iter_count_chunks(rows, order):
            merged = [add_up(merged + chunk)]
        yield pa.record_batch(
            {"slot": [bucket], "counts": [_serialize_counts(*merged[0])]}
        )


def _compute_count_statistics(batches: Batches, order: int) -> Batches:
    """Yield each word's adjusted count for size 1, and counts of counts (1 to 4, and 5+) for larger sizes."""
    for ngram_counts in map(add_up, _iter_count_chunks(iter_rows(batches), order)):
        (words, counts), *higher_orders = compute_adjusted_counts(ngram_counts, order)
        counts_of_counts = (
            np.unique(frequencies.clip(max=5), return_counts=True)
            for _, frequencies in higher_orders
        )
        for size, (keys, totals) in enumerate(
            [(words[0].view(np.int64), counts), *counts_of_counts], start=1
        ):
            yield pa.record_batch(
                {"size": np.full(len(keys), size), "key": keys, "n": totals}
            )


def _route_word_counts(batches: Batches, routes: _ShardRouter) -> Batches:
    for batch in filter(len, batches):
        words, counts = batch["key"].to_numpy().view(np.uint64), batch["n"].to_numpy()
        rows = {
            slice_no: pack_arrays(words[idx], counts[idx])
            for slice_no, idx in _group_indices_by_slot(routes.word_slices(words))
        }
        yield pa.record_batch({"slice_no": list(rows), "counts": list(rows.values())})


def _build_word_requests(batches: Batches, routes: _ShardRouter) -> Batches:
    for row in iter_rows(batches):
        (words,) = unpack_arrays(row["words"], np.uint64)
        shards = routes.in_lane(routes.word_slices(words), row["block"])
        yield _messages(
            row["block"],
            {
                shard: pack_arrays(words[idx])
                for shard, idx in _group_indices_by_slot(shards)
            },
        )


def _lookup_word_counts(batches: Batches) -> Batches:
    """Join one shard's word requests with its counts. Out-of-vocabulary words get a count of 0."""
    chunks = [[np.empty(0, np.uint64), np.empty(0, np.int64)]]
    counts = None
    for row in iter_rows(batches):
        if row["block"] == _NO_BLOCK:
            chunks.append(unpack_arrays(row["payload"], np.uint64, np.int64))
            continue
        counts = counts or ArrayLookup(*map(np.concatenate, zip(*chunks)), default=0)
        yield _messages(
            row["block"],
            {
                row["shard"]: pack_arrays(
                    counts.get(*unpack_arrays(row["payload"], np.uint64))
                )
            },
        )


def _route_ngram_counts(batches: Batches, routes: _ShardRouter) -> Batches:
    for row in iter_rows(batches):
        slices = routes.slices_of(row["slot"])
        yield pa.record_batch(
            {"slice_no": slices, "counts": [row["counts"]] * len(slices)}
        )


def _build_score_requests(
    batches: Batches, order: int, routes: _ShardRouter, shards: range
) -> Batches:
    """Build a request per block and shard with its words, word counts, n-grams and delta-encoded document indices."""
    for row in iter_rows(batches):
        words, codes = read_block(row)
        counts = np.zeros(len(words) + 1, np.int64)
        for (_, idx), packed_counts in zip(
            _group_indices_by_slot(routes.word_slices(words)),
            row["word_counts"],
            strict=True,
        ):
            (counts[idx],) = unpack_arrays(packed_counts, np.int64)
        is_end = (words == END).take(codes)
        ngrams = build_ngrams(codes, is_end, order, begin=len(words))
        words = np.append(words, np.uint64(BEGIN))
        doc_indices = np.cumsum(np.roll(is_end, 1), dtype=np.int32) - 1
        payloads = {}
        for shard, idx in _group_indices_by_slot(
            routes.for_block(row["block"])[_to_bucket_ids(words)].take(ngrams[0])
        ):
            if shard in shards:
                used_codes, local_codes = factorize_bounded(
                    ngrams.take(idx, axis=1), len(words)
                )
                doc_deltas = np.diff(doc_indices[idx], prepend=np.int32(0))
                payloads[shard] = pack_arrays(
                    words.take(used_codes),
                    counts.take(used_codes),
                    *local_codes,
                    doc_deltas
                )
        if payloads:
            yield _messages(row["block"], payloads)


def _score_requests(
    batches: Batches, discounts: np.ndarray, word_level: WordLevel
) -> Batches:
    """Load one shard's counts, then stream its requests and score them against those counts."""
    counts = []
    model = None
    order = len(discounts) + 1
    for row in iter_rows(batches):
        if row["block"] == _NO_BLOCK:
            counts.append(_deserialize_counts(row["payload"], order))
            continue
        model = model or ModelShard(counts, discounts)
        counts = []
        words, word_counts, *codes, doc_deltas = unpack_arrays(
            row["payload"], np.uint64, np.int64, *[np.int32] * (order + 1)
        )
        probabilities = model.probabilities(
            words.take(codes), word_level.probabilities(word_counts).take(codes[-1])
        )
        costs = np.rint(-np.log(probabilities) / _COST_UNIT).astype(np.int64)
        doc_starts = find_run_starts(np.cumsum(doc_deltas))
        payload = pack_arrays(
            doc_deltas[doc_starts],
            np.diff(doc_starts, append=len(costs)),
            np.add.reduceat(costs, doc_starts),
        )
        yield pa.record_batch({"block": [row["block"]], "costs": [payload]})


def _sum_partial_scores(batches: Batches) -> Batches:
    for row in iter_rows(batches):
        doc_deltas, n_tokens, costs = zip(
            *(
                unpack_arrays(payload, np.int32, np.int64, np.int64)
                for payload in row["answers"]
            )
        )
        doc_indices = np.concatenate(list(map(np.cumsum, doc_deltas)))
        totals = np.zeros((2, doc_indices.max() + 1), np.int64)
        for total, column in zip(totals, (n_tokens, costs)):
            np.add.at(total, doc_indices, np.concatenate(column))
        yield pa.record_batch(
            {"block": [row["block"]], "n_tokens": [totals[0]], "cost": [totals[1]]}
        )
