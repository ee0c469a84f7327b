"""Bradley-Terry quality ranking: train on pairwise preferences, then filter at a quantile.

A text's strength is a weighted sum of its features. The probability that one text is preferred to
another is the logistic function of their strength difference. Weights are fitted on a bounded
sample of preferences, while strengths and the quantile are computed over all documents.
"""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    broadcast,
    col,
    count,
    count_if,
    exp,
    explode,
    floor,
    lit,
    struct,
    xxhash64,
)

from martwright.llm.corpus import store, text_bytes
from martwright.llm.kernels.text_features import (
    feature_lists,
    features,
    sum_weighted_features,
)
from martwright.operators.ordered import compute_order_statistics
from martwright.sources.scratch import materialize, create_small_df

STEPS_PER_UNIT = 10**6
NEWTON_MAX_ITERATIONS = 50
NEWTON_TOLERANCE = 1e-9


@dataclass(frozen=True)
class QualityRanker:
    """Feature ``weights`` and ``par``, the strength threshold separating winners from losers."""

    weights: tuple[float, ...]
    par: float


def preferences_from_labels(
    labels: DataFrame, max_examples: int = 2000, pairs_per_doc: int = 8
) -> DataFrame:
    """Build (``winner``, ``loser``) id pairs from labels (``doc_id``, ``quality`` of 1 or 0).

    Samples at most ``max_examples`` documents per class by id hash. Each is paired with up to
    ``pairs_per_doc`` documents of the other class, or more if it is in the minority class. Null
    ids, null labels and documents with conflicting labels are ignored.
    """
    mean_labels = (
        labels.dropna(subset=["doc_id", "quality"])
        .groupBy("doc_id")
        .agg(avg("quality").alias("quality"))
    )

    def sample_ids(quality: int) -> list:
        ids = mean_labels.filter(col("quality") == quality).select("doc_id")
        return [row.doc_id for row in _sample_by_hash(ids, max_examples).collect()]

    positives = sample_ids(1)
    negatives = sample_ids(0)
    indices = range(
        max(len(positives), len(negatives)) if positives and negatives else 0
    )
    pairs = {
        (positives[i % len(positives)], negatives[(i + shift) % len(negatives)])
        for i in indices
        for shift in range(pairs_per_doc)
    }
    schema = labels.select(
        col("doc_id").alias("winner"), col("doc_id").alias("loser")
    ).schema
    return create_small_df(labels.sparkSession, sorted(pairs), schema)


def fit_ranker(
    docs: DataFrame,
    preferences: DataFrame,
    max_pairs: int = 50_000,
    ridge: float = 1e-4,
) -> QualityRanker:
    """Fit a ranker to preferences (``winner``, ``loser``) between documents (``doc_id``, ``text``).

    Samples at most ``max_pairs`` distinct preferences by hash. Pairs with a null or unknown id are
    ignored. If an id has multiple texts, only one is used. With no usable preferences, all texts
    get the same strength and none falls below ``par``.
    """
    pairs = _sample_by_hash(
        preferences.select("winner", "loser").dropna().distinct(), max_pairs
    )
    sampled_ids = pairs.select(
        explode(array("winner", "loser")).alias("doc_id")
    ).distinct()
    features_df = (
        docs.select("doc_id", text_bytes())
        .join(broadcast(sampled_ids), "doc_id", "left_semi")
        .select(
            "doc_id",
            arrow_udf(feature_lists, "array<double>")("text").alias("features"),
        )
    )
    features_by_id = dict(
        features_df.groupBy("doc_id").agg(F.min("features")).collect()
    )
    feature_pairs = [
        (features_by_id[a], features_by_id[b])
        for a, b in pairs.collect()
        if a in features_by_id and b in features_by_id
    ]
    if not feature_pairs:
        return QualityRanker((0.0,) * len(features(b"")), 0.0)
    winners, losers = np.array(feature_pairs).swapaxes(0, 1)
    weights = _minimise_logistic_loss(winners - losers, ridge)
    return QualityRanker(
        tuple(weights.tolist()),
        _find_best_threshold(winners @ weights, losers @ weights),
    )


def score_documents(
    docs: DataFrame,
    ranker: QualityRanker,
    reject_share: float | None = None,
    pass_score: float = 0.5,
) -> DataFrame:
    """Score documents (``doc_id``, ``text``) and reject the lowest-scoring ``reject_share``.

    ``reject_share`` defaults to the fraction of documents below ``ranker.par``, so nothing is
    rejected from an already clean corpus. The threshold is the exact quantile of all strengths,
    and documents at the threshold are kept.

    Returns ``doc_id``, ``strength``, ``score`` and ``kept`` for every input row, including
    duplicates and null ids. Empty input produces empty output. The score increases from 0 to 1 with
    strength, and is at least ``pass_score`` if and only if the document is kept. Null text is
    treated as empty, and long texts are not truncated. Other columns are ignored.
    """
    if not (0 <= (reject_share or 0) <= 1 and 0 < pass_score < 1):
        raise ValueError(
            "the share to reject and the pass score must lie between 0 and 1"
        )
    weights = np.array(ranker.weights)
    strength = arrow_udf(lambda texts: sum_weighted_features(texts, weights), "double")(
        text_bytes()
    )
    scored = store(
        docs.select("doc_id", floor(strength * STEPS_PER_UNIT).alias("steps"))
    )

    quantized = col("steps")
    n_docs, n_below_par, max_quantized = scored.agg(
        count("*"),
        count_if(quantized < math.floor(ranker.par * STEPS_PER_UNIT)),
        F.max(quantized),
    ).first()
    n_rejected = (
        n_below_par if reject_share is None else math.floor(reject_share * n_docs)
    )
    if n_rejected < n_docs:
        threshold = (
            compute_order_statistics(scored, [], quantized, {"at": lit(n_rejected + 1)})
            .first()
            .at
        )
    else:
        threshold = (max_quantized or 0) + 1

    odds_against = (1 - pass_score) * exp((threshold - quantized) / STEPS_PER_UNIT)
    return scored.select(
        "doc_id",
        (quantized / STEPS_PER_UNIT).alias("strength"),
        (pass_score / (pass_score + odds_against)).alias("score"),
        (quantized >= threshold).alias("kept"),
    )


def drop_low_quality_documents(
    docs: DataFrame, ranker: QualityRanker, reject_share: float | None = None
) -> DataFrame:
    """Return the rows that ``score_documents`` marks as kept, preserving all columns.

    Each full row is stored with its strength, which avoids shuffling text. Ids are not used, so
    they may be null or duplicated.
    """
    wrapped_rows = docs.select(struct("*").alias("doc_id"), "text")
    return (
        score_documents(wrapped_rows, ranker, reject_share)
        .filter("kept")
        .select("doc_id.*")
    )


def _sample_by_hash(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample the rows with the lowest hashes, so the result is independent of partitioning."""
    return materialize(df.orderBy(xxhash64(*df.columns), *df.columns).limit(max_rows))


def _minimise_logistic_loss(differences: np.ndarray, ridge: float) -> np.ndarray:
    """Minimise mean log(1 + exp(-w . d)) plus an L2 penalty on scaled weights by Newton's method."""
    scale = np.sqrt(np.mean(differences**2, axis=0))
    scale[scale == 0] = 1
    scaled = differences / scale
    weights = np.zeros(len(scale))
    for _ in range(NEWTON_MAX_ITERATIONS):
        error_prob = np.exp(-np.logaddexp(0, scaled @ weights))
        gradient = ridge * weights - error_prob @ scaled / len(scaled)
        hessian = scaled.T * (error_prob * (1 - error_prob)) @ scaled / len(scaled)
        step = np.linalg.solve(hessian + ridge * np.eye(len(scale)), gradient)
        weights -= step
        if np.abs(step).max() < NEWTON_TOLERANCE:
            break
    return weights / scale


def _find_best_threshold(winners: np.ndarray, losers: np.ndarray) -> float:
    """Find the threshold with the fewest distinct winners below it and losers at or above it."""
    winners = np.unique(winners)
    losers = np.unique(losers)
    strengths = np.union1d(winners, losers)
    thresholds = np.append(strengths[0], (strengths[1:] + strengths[:-1]) / 2)
    errors = np.searchsorted(winners, thresholds) - np.searchsorted(losers, thresholds)
    return float(thresholds[errors.argmin()])
