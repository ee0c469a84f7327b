import cProfile
import math
import random
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from martwright.llm.katz import KatzModel, fit_and_score
from martwright.llm.kernels import ngrams
from martwright.llm.kernels.backoff import FIXED_POINT_SCALE, good_turing_discounts
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents_df
from tests.support import sorted_rows

BOUNDARY, UNKNOWN = b" ", b"\t"


def tokenize(text):
    return [*(text or "").encode().lower().split(), BOUNDARY]


class ReferenceKatzModel:
    """Reference Katz model that computes each backoff weight directly by summing probabilities."""

    def __init__(self, texts, order):
        self.order = order
        self.followers = defaultdict(Counter)
        for text in texts:
            for context, token in self.steps(text):
                for start in range(len(context) + 1):
                    self.followers[context[start:]][token] += 1
        count_histograms = [Counter() for _ in range(order)]
        for context, counts in self.followers.items():
            count_histograms[len(context)].update(counts.values())
        self.discounts = [
            good_turing_discounts(histogram) for histogram in count_histograms
        ]
        self.seen, self.weight = cache(self._seen), cache(self._weight)

    def steps(self, text):
        tokens = [BOUNDARY, *tokenize(text)]
        for i in range(1, len(tokens)):
            yield tuple(tokens[max(0, i - self.order + 1) : i]), tokens[i]

    def _seen(self, context):
        counts = self.followers[context]
        discounts = self.discounts[len(context)]
        total = counts.total()
        return {
            token: (n - discounts[min(n, 6)] / FIXED_POINT_SCALE) / total
            for token, n in counts.items()
        }

    def _weight(self, context):
        lower_order_probs = [
            self.probability(context[1:], token)
            for token in self.seen(context)
            if context
        ]
        return (1 - math.fsum(self.seen(context).values())) / (
            1 - math.fsum(lower_order_probs)
        )

    def probability(self, context, token):
        if token in self.seen(context):
            return self.seen(context)[token]
        return self.weight(context) * (
            self.probability(context[1:], token) if context else 1
        )

    def row(self, doc_id, text):
        unigram_counts = self.followers[()]
        counts = [unigram_counts[token] for token in tokenize(text)]
        smoothed_total = unigram_counts.total() + 0.5 * (len(unigram_counts) + 1)
        unigram_score = sum(
            math.log10((count + 0.5) / smoothed_total) for count in counts
        )
        score = sum(math.log10(self.probability(*ngram)) for ngram in self.steps(text))
        return doc_id, len(counts), sum(map(bool, counts)), unigram_score, score


def assert_scores(scores, model, rows):
    def sort_key(row):
        return str(row[0]), row[3]

    expected = sorted((model.row(*row) for row in rows), key=sort_key)
    assert sorted(sorted_rows(scores), key=sort_key) == [
        pytest.approx(row) for row in expected
    ]


def test_discounts_follow_good_turing():
    count_histogram = [0, 1000, 300, 150, 90, 60, 40]
    cutoff_correction = 6 * 40 / 1000
    for count, discount in list(enumerate(good_turing_discounts(count_histogram)))[1:6]:
        discount_ratio = (
            (count + 1) * count_histogram[count + 1] / count_histogram[count] / count
            - cutoff_correction
        ) / (1 - cutoff_correction)
        assert count - discount / FIXED_POINT_SCALE == pytest.approx(
            discount_ratio * count, abs=1e-5
        )


@pytest.mark.parametrize("order", [2, 3])
def test_scores_match_reference_model(spark, tmp_path, order):
    rng = random.Random(order)
    skewed_texts = [
        " ".join(f"w{int(rng.paretovariate(0.5))}" for _ in range(80))
        for _ in range(60)
    ]
    rows = EDGE_CASE_ROWS + list(enumerate(skewed_texts, 1000))
    model = ReferenceKatzModel(
        [text for doc_id, text in rows if doc_id is not None and doc_id % 3], order
    )
    for context in (BOUNDARY,), (b"w1",), (b"w1", b"w2")[: order - 1], (UNKNOWN,):
        total = sum(
            model.probability(context, token) for token in [*model.seen(()), UNKNOWN]
        )
        assert total == pytest.approx(1)

    model_path = str(tmp_path / "model")
    is_training = col("doc_id") % 3 != 0
    scores = fit_and_score(
        make_documents_df(spark, rows), model_path, is_training, order, 4096, 8000
    )
    assert_scores(scores, model, rows)
    new_rows = [(1, "w1 w2 unheard w1"), (2, None)]
    assert_scores(
        KatzModel(spark, model_path).score(make_documents_df(spark, new_rows)),
        model,
        new_rows,
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, "two words")]], ids=["no rows", "no training"]
)
def test_handles_empty_training_set(spark, tmp_path, rows):
    scores = fit_and_score(
        make_documents_df(spark, rows), str(tmp_path / "model"), training=False
    )
    assert sorted_rows(scores) == [(1, 3, 0, 0, 0)] * len(rows)


def test_unigram_scores_match_reference_model(spark, tmp_path):
    model = ReferenceKatzModel(
        [text for doc_id, text in EDGE_CASE_ROWS if doc_id is not None and doc_id % 3],
        1,
    )
    model_path = str(tmp_path / "model")
    is_training = col("doc_id") % 3 != 0
    assert_scores(
        fit_and_score(
            make_documents_df(spark, EDGE_CASE_ROWS), model_path, is_training, 1
        ),
        model,
        EDGE_CASE_ROWS,
    )


def test_call_count_does_not_scale_with_shard_count():
    def count_calls(num_shards):
        ngram_keys = list(np.divmod(np.arange(20_000), 100))
        with cProfile.Profile() as profile:
            assert (
                len(ngrams.partition_by_shard(0, ngram_keys, [], num_shards))
                == num_shards
            )
        return sum(entry.callcount for entry in profile.getstats())

    assert 2 * min(count_calls(2), count_calls(2)) > count_calls(1000)


@pytest.mark.parametrize("size", [0, 1, 70_000])
def test_packets_round_trip_integers_of_all_bit_widths(size):
    rng = np.random.default_rng(size)
    numbers = rng.integers(-(2**63), 2**63, (3, size)) >> rng.integers(0, 64, (3, size))
    ngram_keys = ngrams.sum_by_key(numbers[:2] & 2**30 - 1, [])
    assert list(zip(*ngram_keys)) == sorted(set(zip(*numbers[:2] & 2**30 - 1)))
    values = numbers[2, : ngram_keys.shape[1]]
    packets = pa.table(ngrams.partition_by_shard(0, ngram_keys, [values], 50))
    decoded, bounds = ngrams.decode_packets(packets, 2, 3)
    assert sorted(zip(*decoded)) == list(zip(*ngram_keys, values))
    shard_ids = packets["shard"].to_numpy().repeat(np.diff(bounds))
    assert shard_ids.tolist() == ngrams.compute_shard_ids(decoded[:2], 50).tolist()
