"""Text scoring with a distributed Katz backoff language model that scales with its corpus.

No word or n-gram is pruned, and the model is never broadcast. Words are mapped to ids with a join,
and n-grams of ids are hash-partitioned into shards of bounded size. Each text block sends each
shard one packet of distinct n-grams, so even the most frequent n-gram is requested only once per
block. Responses are grouped by block, where the backoff recursion runs for each token
(``kernels.backoff``). During fitting, the count packets for the highest-order n-grams also serve as
lookup requests.

A model is a directory of Parquet tables: ``vocabulary``, ``counts`` and ``weights``, the last two
partitioned by n-gram order with one row per shard, and ``summary``, which is written last.
"""

import json
import math
from dataclasses import asdict
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    desc,
    explode,
    inline,
    isnull,
    lit,
    monotonically_increasing_id,
    posexplode,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import ArrayType, StructType

from martwright.llm.corpus import store, text_bytes, build_schema_with_doc_id
from martwright.llm.kernels.backoff import (
    COUNTS_SCHEMA,
    MAX_DISCOUNTED_COUNT,
    FIXED_POINT_SCALE,
    ModelSummary,
    lookup_ngrams,
    ask_for_ngrams,
    compute_backoff_weights,
    compute_context_sums,
    count_ngrams,
    good_turing_discounts,
    merge_counts,
    score_block,
)
from martwright.llm.kernels.ngrams import (
    PACKET_SCHEMA,
    apply_word_ids,
    split_into_blocks,
)
from martwright.operators.ordered import with_running_sums, with_range_bucket
from martwright.session import get_shuffle_partitions
from martwright.sources.scratch import scratch_scope, create_small_df, new_scratch_path

BLOCK_BYTES = 8 << 20
SHARD_TOKENS = 1 << 20
TASK_WORDS = 1 << 18
PACKET_SPARK_SCHEMA = from_arrow_schema(PACKET_SCHEMA)


class KatzModel:
    """A Katz backoff model loaded from Parquet."""

    def __init__(self, spark: SparkSession, path: str):
        self.summary = ModelSummary(
            **json.loads(spark.read.parquet(f"{path}/summary").first()[0])
        )
        self.vocabulary = spark.read.parquet(f"{path}/vocabulary")
        self.counts = spark.read.schema(PACKET_SPARK_SCHEMA).parquet(f"{path}/counts")
        self.weights = spark.read.schema(PACKET_SPARK_SCHEMA).parquet(f"{path}/weights")

    def score(self, docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
        """Score documents (``doc_id``, ``text``).

        Text is split on ASCII whitespace, A to Z are lowercased, and an end token is appended. All
        out-of-vocabulary words map to one token, which gets the probability mass discounted from
        the unigrams.

        Returns one row per input row, including duplicates and null ids (empty for empty input):
        ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``score`` (the log10
        probability of the text) and ``unigram_score``, a unigram baseline with add-0.5 smoothing.
        A null or blank text has only the end token, and long texts are not truncated. A model
        trained on an empty corpus scores 0. Other columns are ignored.
        """
        encoded_path = new_scratch_path(docs.sparkSession)
        with scratch_scope(docs.sparkSession):
            blocks = _build_word_blocks(docs, lit(False), block_bytes)
            encoded = store(_with_word_ids(blocks, self.vocabulary), encoded_path)
        return self.score_blocks(encoded)

    def score_blocks(
        self, blocks: DataFrame, max_order_responses: DataFrame | None = None
    ) -> DataFrame:
        """Score text blocks that are already encoded with this model's word ids.

        ``max_order_responses`` holds the lookup responses for the blocks' highest-order n-grams,
        if they were computed during fitting.
        """
        model = self.summary
        orders = model.orders if max_order_responses is None else model.orders[:-1]
        model_df = self.counts.withColumn("is_weights", lit(False)).unionByName(
            self.weights.withColumn("is_weights", lit(True))
        )
        model_df = model_df.where(col("n") <= len(orders))
        build_requests = partial(ask_for_ngrams, orders=orders, shards=model.shards)
        requests = blocks.mapInArrow(build_requests, PACKET_SPARK_SCHEMA)
        by_shard = model_df.groupBy("shard", "n").cogroup(
            requests.groupBy("shard", "n")
        )
        responses = store(
            by_shard.applyInArrow(
                lambda rows, packets: lookup_ngrams(rows, packets, model),
                PACKET_SPARK_SCHEMA,
            )
        )
        if max_order_responses is not None:
            responses = responses.unionByName(max_order_responses)
        schema = build_schema_with_doc_id(
            blocks.select(explode("doc_ids").alias("doc_id")),
            "n_tokens bigint, n_known bigint, unigram_score double, score double",
        )
        by_block = blocks.groupBy("block").cogroup(responses.groupBy("block"))
        return by_block.applyInArrow(
            lambda rows, packets: score_block(rows, packets, model), schema
        )


def fit_and_score(
    docs: DataFrame,
    path: str,
    training: Column | bool = True,
    order: int = 2,
    block_bytes: int = BLOCK_BYTES,
    shard_tokens: int = SHARD_TOKENS,
) -> DataFrame:
    """Fit and save a model on the documents where ``training`` is true, and score all documents.

    The model counts n-grams of up to ``order`` tokens, including those in duplicate rows, and is
    written eagerly to ``path``, which must be new. The scores match ``KatzModel.score`` but do not
    require rereading the texts. ``block_bytes`` and ``shard_tokens`` bound memory per task and do
    not affect the result.
    """
    if order < 1:
        raise ValueError("the order must be at least 1")
    spark = docs.sparkSession
    encoded_path = new_scratch_path(spark)
    with scratch_scope(spark):
        blocks = _build_word_blocks(docs, lit(training), block_bytes)
        vocabulary = store(_build_vocabulary(blocks), f"{path}/vocabulary")
        encoded = store(_with_word_ids(blocks, vocabulary), encoded_path)
    max_order_responses = _fit(encoded, vocabulary, path, order, shard_tokens)
    return KatzModel(spark, path).score_blocks(encoded, max_order_responses)


def _build_word_blocks(
    docs: DataFrame, training: Column, block_bytes: int
) -> DataFrame:
    schema = StructType.fromDDL("block bigint, tokens binary")
    schema.add("doc_ids", ArrayType(docs.schema["doc_id"].dataType))
    array_ddl = "training array<boolean>, lengths array<bigint>, words array<string>, counts array<bigint>"
    texts = docs.select(
        monotonically_increasing_id().alias("block"),
        "doc_id",
        training.eqNullSafe(True).alias("training"),
        text_bytes(),
    )
    split = partial(split_into_blocks, block_bytes=block_bytes)
    return store(
        texts.mapInArrow(split, StructType([*schema, *StructType.fromDDL(array_ddl)]))
    )


def _build_vocabulary(blocks: DataFrame) -> DataFrame:
    """Return each training ``word``, its ``count`` and its ``word_id`` (1 is the most frequent)."""
    block_counts = blocks.select(inline(arrays_zip("words", "counts"))).where(
        col("counts") > 0
    )
    totals = store(
        block_counts.groupBy(col("words").alias("word")).agg(
            F.sum("counts").alias("count")
        )
    )
    sort_keys = [desc("count"), "word"]
    ranked = with_running_sums(
        with_range_bucket(totals, [], sort_keys), [], sort_keys, word_id=lit(1)
    )
    return ranked.select("word", "word_id", "count")


def _with_word_ids(blocks: DataFrame, vocabulary: DataFrame) -> DataFrame:
    # Words are deduplicated within each block, so frequent words do not skew the join.
    words = blocks.select(
        col("block").alias("asker"), posexplode("words").alias("place", "word")
    )
    # A shuffle hash join on bounded vocabulary partitions avoids sorting the blocks' words.
    num_partitions = max(
        get_shuffle_partitions(blocks.sparkSession),
        math.ceil(vocabulary.count() / TASK_WORDS),
    )
    word_ids = vocabulary.repartition(num_partitions, "word").hint("shuffle_hash")
    known_words = (
        words.repartition(num_partitions, "word")
        .join(word_ids, "word")
        .select("asker", "place", "word_id")
    )
    token_blocks = blocks.drop("words", "counts")
    by_block = token_blocks.groupBy("block").cogroup(known_words.groupBy("asker"))
    return by_block.applyInArrow(
        apply_word_ids, StructType([*token_blocks.schema]).add("word_ids", "binary")
    )


def _fit(
    blocks: DataFrame, vocabulary: DataFrame, path: str, order: int, shard_tokens: int
) -> DataFrame:
    """Fit and save the model, and return packets with each block's highest-order n-gram counts."""
    spark = blocks.sparkSession
    # Distinct counts sum to at most the number of tokens N, so there are fewer than sqrt(2 N).
    histogram = vocabulary.groupBy("count").agg(
        F.min("word_id").alias("first"), F.count("*").alias("n")
    )
    histogram = histogram.toArrow().sort_by("first")
    first_ids, word_counts, num_words = (
        histogram[name].to_numpy() for name in ("first", "count", "n")
    )
    unigram_lookup = spark.sparkContext.broadcast((first_ids, word_counts))
    num_tokens = int(word_counts @ num_words)
    num_shards = max(1, math.ceil(num_tokens / shard_tokens))

    partial_counts = blocks.mapInArrow(
        partial(count_ngrams, order=order, shards=num_shards), PACKET_SPARK_SCHEMA
    )
    merged = partial_counts.groupBy("shard", "n").applyInArrow(
        lambda packets: merge_counts(packets, order), from_arrow_schema(COUNTS_SCHEMA)
    )
    merged = store(
        merged.withColumn("answer", isnull("spectrum").cast("int")), None, ["answer"]
    )
    counts = store(merged.where("answer = 0").drop("answer"), f"{path}/counts", ["n"])

    discounts = [
        good_turing_discounts(count_freqs)
        for count_freqs in _compute_counts_of_counts(counts, order)
    ]
    total_discount = (
        np.take(discounts[0], word_counts, mode="clip") / FIXED_POINT_SCALE @ num_words
    )
    model = ModelSummary(
        num_shards,
        num_tokens,
        int(num_words.sum()),
        total_discount / num_tokens if num_tokens else 1.0,
        discounts,
    )

    continuations = counts.where(col("n") > 1).groupBy("shard")
    context_sums = continuations.applyInArrow(
        lambda rows: compute_context_sums(rows, model, unigram_lookup),
        PACKET_SPARK_SCHEMA,
    )
    contexts = (
        counts.where(col("n") < order)
        .groupBy("shard")
        .cogroup(context_sums.groupBy("shard"))
    )
    weights = contexts.applyInArrow(
        lambda rows, sums: compute_backoff_weights(rows, sums, model, unigram_lookup),
        PACKET_SPARK_SCHEMA,
    )
    store(weights, f"{path}/weights", ["n"])
    summary = create_small_df(spark, [(json.dumps(asdict(model)),)], "summary string")
    summary.write.parquet(f"{path}/summary")
    return merged.where("answer = 1").select(PACKET_SPARK_SCHEMA.names)


def _compute_counts_of_counts(counts: DataFrame, order: int) -> list[list[int]]:
    """Return, per order, the number of n-grams with each count up to ``MAX_DISCOUNTED_COUNT``."""
    counts_of_counts = [[0] * (MAX_DISCOUNTED_COUNT + 2) for _ in range(order)]
    shard_histograms = counts.select(
        "n", posexplode("spectrum").alias("count", "grams")
    )
    for n, count, num_ngrams in (
        shard_histograms.groupBy("n", "count").agg(F.sum("grams")).collect()
    ):
        counts_of_counts[n - 1][count] = num_ngrams
    return counts_of_counts
