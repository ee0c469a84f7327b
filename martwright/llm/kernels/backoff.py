"""Katz backoff (Katz, 1987) kernels that run on one text block or one n-gram shard.

With c for counts, h for a context, h' for h without its first word and f(c) for the discount:

    P(w | h) = (c(h w) - f(c(h w))) / c(h)    if h w was seen, and otherwise
    P(w | h) = weight(h) P(w | h')

The backoff weight is the probability mass discounted after h, divided by the probability that h'
assigns to the words never seen after h. This makes the probabilities for every context sum to one.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast

from martwright.llm.kernels.batches import lengths_to_offsets, positions_in_runs
from martwright.llm.kernels.ngrams import (
    PACKET_SCHEMA,
    Block,
    iter_blocks,
    partition_by_shard,
    find_ngram_indices,
    decode_packets,
    group_rows,
    pack,
    filter_rows_by_order,
    compute_shard_ids,
    sum_by_key,
    unpack_order,
)
from martwright.llm.kernels.varints import decode_runs, encode_runs

MAX_DISCOUNTED_COUNT = 6
# Discounts are integer multiples of 1 / FIXED_POINT_SCALE, so their sums are exact in any order.
FIXED_POINT_SCALE = 1 << 20
# High counts get a small discount too, or a context with only frequent continuations could not
# back off.
MIN_DISCOUNT = 2**-10
FALLBACK_DISCOUNT = 0.5
COUNTS_SCHEMA = PACKET_SCHEMA.append(pa.field("spectrum", pa.list_(pa.int64())))


def good_turing_discounts(counts_of_counts: Sequence[int]) -> list[int]:
    """Return fixed-point Good-Turing discounts for counts from 0 to ``MAX_DISCOUNTED_COUNT``.

    ``counts_of_counts[c]`` is the number of n-grams with count c. Where these are too sparse or
    irregular for an estimate between 0 and the count, ``FALLBACK_DISCOUNT`` is used.
    """
    cutoff_mass = MAX_DISCOUNTED_COUNT * counts_of_counts[MAX_DISCOUNTED_COUNT]
    discounts = []
    for count in range(1, MAX_DISCOUNTED_COUNT):
        discount = 0.0
        if counts_of_counts[count] and cutoff_mass < counts_of_counts[1]:
            adjusted_count = (
                (count + 1) * counts_of_counts[count + 1] / counts_of_counts[count]
            )
            discount = (count - adjusted_count) / (
                1 - cutoff_mass / counts_of_counts[1]
            )
        is_valid = MIN_DISCOUNT <= discount <= count - MIN_DISCOUNT
        discounts.append(discount if is_valid else FALLBACK_DISCOUNT)
    return [
        round(FIXED_POINT_SCALE * discount)
        for discount in (0, *discounts, MIN_DISCOUNT)
    ]


@dataclass(frozen=True)
class ModelSummary:
    """Model metadata needed by every task. ``discounts`` has one list per n-gram order."""

    shards: int
    tokens: int
    words: int
    unknown_share: float
    discounts: list[list[int]]

    @property
    def orders(self) -> range:
        return range(1, len(self.discounts) + 1)

    def facts(self, n: int) -> int:
        """Return the number of values per ``n``-gram: a count, plus a weight for context orders."""
        return 2 if n < len(self.discounts) else 1

    def freed(self, n: int, counts: np.ndarray) -> np.ndarray:
        """Return the discounts for these ``n``-gram counts, scaled by ``FIXED_POINT_SCALE``."""
        return np.take(self.discounts[n - 1], counts, mode="clip")


def count_ngrams(
    batches: Iterator[pa.RecordBatch], order: int, shards: int
) -> Iterator:
    """Yield packets with all n-grams of each block and their counts in its training documents."""
    for block in iter_blocks(batches):
        for n in range(1, order + 1):
            ngrams, ngram_ids = block.ngrams(n)
            counts = np.bincount(
                ngram_ids[block.training], minlength=len(ngrams[0]) + 1
            )[:-1]
            yield partition_by_shard(block.number, ngrams, [counts], shards)


def merge_counts(packets: pa.Table, order: int) -> pa.Table:
    """Sum the partial counts of one shard and order, and compute counts of counts for small counts.

    Highest-order n-grams are never contexts and have no backoff weights, so their lookup responses
    are returned immediately, as extra rows with a null ``spectrum``.
    """
    shard = packets["shard"][0].as_py()
    n = packets["n"][0].as_py()
    rows, packet_bounds = decode_packets(packets, n, n + 1)
    sort_indices, bounds = group_rows(rows[:n])
    counts = np.diff(lengths_to_offsets(rows[n][sort_indices])[bounds])
    results = [COUNTS_SCHEMA.empty_table()]
    if len(seen := np.flatnonzero(counts)):
        packed = pack(
            [*rows[:n].take(sort_indices[bounds[seen]], axis=1), counts[seen]]
        )
        clipped_counts = np.minimum(counts[seen], MAX_DISCOUNTED_COUNT + 1)
        counts_of_counts = np.bincount(
            clipped_counts, minlength=MAX_DISCOUNTED_COUNT + 2
        )
        merged = {"shard": shard, "n": n, "rows": packed, "spectrum": counts_of_counts}
        results.append(pa.Table.from_pylist([merged], COUNTS_SCHEMA))
    if n == order:
        rows[n][sort_indices] = counts.repeat(np.diff(bounds))
        results.append(_build_lookup_responses(packets, rows[n:], packet_bounds))
    return pa.concat_tables(results, promote_options="default")


def _build_lookup_responses(
    requests: pa.Table, stats: np.ndarray, bounds: np.ndarray
) -> pa.Table:
    return requests.drop_columns("rows").append_column(
        "rows", encode_runs(stats, bounds)
    )


def _suffix_counts(
    counts: pa.Table, ngrams: np.ndarray, unigram_lookup: Broadcast
) -> np.ndarray:
    """Return the counts of a shard's n-grams with their first word removed, for n >= 2.

    Multi-word suffixes are in the same shard. Word ids are ordered by descending count, so unigram
    counts come from ``unigram_lookup``, which holds each distinct count and its first word id.
    """
    suffixes = ngrams[1:]
    if len(suffixes) == 1:
        first_ids, word_counts = unigram_lookup.value
        return word_counts[np.searchsorted(first_ids, suffixes[0], side="right") - 1]
    lower_order = unpack_order(counts, len(suffixes), len(ngrams))
    return lower_order[-1, find_ngram_indices(lower_order[:-1], suffixes)]


def compute_context_sums(
    counts: pa.Table, model: ModelSummary, unigram_lookup: Broadcast
) -> pa.Table:
    """Return packets with one shard's partial sums per context, used to compute backoff weights."""
    packets = []
    for n in counts["n"].to_pylist():
        rows = unpack_order(counts, n, n + 1)
        lower_counts = _suffix_counts(counts, rows[:n], unigram_lookup)
        terms = model.freed(n, rows[n]), lower_counts, model.freed(n - 1, lower_counts)
        sums = sum_by_key(rows[: n - 1], terms)
        packets.append(
            partition_by_shard(0, sums[: n - 1], sums[n - 1 :], model.shards)
        )
    return pa.Table.from_batches(packets, PACKET_SCHEMA)


def compute_backoff_weights(
    counts: pa.Table, sums: pa.Table, model: ModelSummary, unigram_lookup: Broadcast
) -> pa.Table:
    """Return the log10 backoff weight of each n-gram in a shard, aligned with ``counts``."""
    packets = []
    for shard, n in zip(counts["shard"].to_pylist(), counts["n"].to_pylist()):
        ngrams, (rows, _) = unpack_order(counts, n, n + 1)[:n], decode_packets(
            sums, n, n + 3
        )
        rows = sum_by_key(rows[:n], rows[n:])
        contexts, (discounts, lower_counts, lower_discounts) = rows[:n], rows[n:]
        indices = find_ngram_indices(ngrams, contexts)
        total = unpack_order(counts, n, n + 1)[n, indices]
        lower_total = (
            _suffix_counts(counts, contexts, unigram_lookup) if n > 1 else model.tokens
        )
        lower_unseen_mass = (
            lower_total - lower_counts + lower_discounts / FIXED_POINT_SCALE
        ) / lower_total
        weights = np.zeros(ngrams.shape[1])
        weights[indices] = np.log10(
            discounts / FIXED_POINT_SCALE / total / lower_unseen_mass
        )
        packets.append({"shard": shard, "n": n, "rows": pack([weights.view(np.int64)])})
    return pa.Table.from_pylist(packets, PACKET_SCHEMA)


def ask_for_ngrams(
    batches: Iterator[pa.RecordBatch], orders: range, shards: int
) -> Iterator:
    """Yield lookup request packets with the distinct n-grams of each block."""
    for block in iter_blocks(batches):
        for n in orders:
            yield partition_by_shard(block.number, block.ngrams(n)[0], [], shards)


def lookup_ngrams(
    shard_rows: pa.Table, requests: pa.Table, model: ModelSummary
) -> pa.Table:
    """Replace the n-grams requested from one shard and order with their counts and weights."""
    if not len(requests):
        return PACKET_SCHEMA.empty_table()
    n = requests["n"][0].as_py()
    is_weights = shard_rows["is_weights"].to_numpy()
    table = unpack_order(shard_rows.filter(~is_weights), n, n + 1)
    [weights] = unpack_order(shard_rows.filter(is_weights), n, 1)
    # The last column holds the zero defaults for unseen n-grams.
    stats = np.zeros((2, table.shape[1] + 1), np.int64)
    stats[0, :-1], stats[1, : len(weights)] = table[n], weights

    requested, bounds = decode_packets(requests, n, n)
    results = stats[: model.facts(n)].take(
        find_ngram_indices(table[:n], requested), axis=1
    )
    return _build_lookup_responses(requests, results, bounds)


def score_block(rows: pa.Table, responses: pa.Table, model: ModelSummary) -> pa.Table:
    """Run the backoff recursion for each token in a block, unigrams first, and sum by document."""
    block, responses = Block(rows), responses.sort_by("shard")

    def get_ngram_stats(n: int) -> list[np.ndarray]:
        """Return the count and, if present, the weight of the ``n``-gram ending at each token."""
        ngrams, ngram_ids = block.ngrams(n)
        shard_order, _ = group_rows([compute_shard_ids(ngrams, model.shards)])
        decoded, _ = decode_runs(filter_rows_by_order(responses, n), model.facts(n))
        stats = np.zeros((len(decoded), len(shard_order) + 1), np.int64)
        for column, values in zip(stats, decoded):
            column[shard_order] = values
        return [column[ngram_ids] for column in stats]

    def discounted_log_prob(
        n: int, counts: np.ndarray, totals: np.ndarray | int
    ) -> np.ndarray:
        return np.log10((counts - model.freed(n, counts) / FIXED_POINT_SCALE) / totals)

    stats = get_ngram_stats(1)
    word_counts, is_known = stats[0], stats[0] > 0
    scores = np.full(len(word_counts), np.log10(model.unknown_share))
    scores[is_known] = discounted_log_prob(1, word_counts[is_known], model.tokens)
    for n in model.orders[1:]:
        (context_counts, weights), stats = stats, get_ngram_stats(n)
        # A document's first n - 2 tokens have no context of n - 1 tokens.
        has_context = positions_in_runs(block.lengths) >= n - 2
        scores[1:] += np.where(has_context, weights.view(np.float64)[:-1], 0)
        seen = np.flatnonzero(stats[0])
        scores[seen] = discounted_log_prob(n, stats[0][seen], context_counts[seen - 1])

    baseline = np.log10((word_counts + 0.5) / (model.tokens + 0.5 * (model.words + 1)))
    starts = lengths_to_offsets(block.lengths)[:-1] + 1
    return pa.table(
        {
            "doc_id": rows["doc_ids"][0].values,
            "n_tokens": block.lengths,
            "n_known": np.add.reduceat(is_known, starts, dtype=np.int64),
            "unigram_score": np.add.reduceat(baseline, starts),
            "score": np.add.reduceat(scores, starts),
        }
    )
