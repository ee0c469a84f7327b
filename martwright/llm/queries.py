"""Queries that run the operators with production settings on a folder of Parquet tables.

The folder contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality)
and ``embeddings`` (vec_id, embedding, label). Tokenizer files are loaded from ``$TOKENIZER_DIR``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, length, lit, lower, lpad

from martwright.llm.corpus import in_fold, read_table
from martwright.llm.embedding_dedup import group_similar_embeddings
from martwright.llm.katz import KatzModel, fit_and_score
from martwright.llm.line_rules import clean_documents
from martwright.llm.mixing import schedule_sources, compute_tempered_weights
from martwright.llm.packing import split_into_pieces, pack_pieces
from martwright.llm.quality_ranking import (
    QualityRanker,
    fit_ranker,
    preferences_from_labels,
    score_documents,
)
from martwright.llm.simhash import group_by_simhash
from martwright.llm.token_counts import count_document_tokens
from martwright.llm.token_store import read_token_store, write_token_store
from martwright.sources.scratch import materialize, new_scratch_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
SHINGLE_WORDS = 4
MAX_BIT_DISTANCE = 4
MIN_COSINE = 0.93
PASS_SCORE = 0.7
TOKEN_LIMIT = 512
SEQUENCE_TOKENS = 2048


def simhash_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the lowest id in its near-duplicate group."""
    groups = group_by_simhash(
        read_table(spark, folder, "documents"), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def language_model_scores(
    spark: SparkSession, folder: str, model_path: str | None = None
) -> DataFrame:
    """Train a Katz model on 80% of the documents, save it to ``model_path``, and score them all."""
    model_path = model_path or new_scratch_path(spark)
    held_out = in_fold(1, 5)
    scores = fit_and_score(
        read_table(spark, folder, "documents"), model_path, training=~held_out
    )
    return scores.select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(KatzModel(spark, model_path).summary.tokens)
        .cast("bigint")
        .alias("train_tokens"),
        col("unigram_score").alias("base_score"),
        "score",
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Schedule all documents, weighting each source by the square root of its size."""
    return mix_sources_by_char_count(read_table(spark, folder, "documents"))


def mix_sources_by_char_count(docs: DataFrame) -> DataFrame:
    """Build the ``source_mix`` schedule for ``docs``, measuring size in characters."""
    doc_sizes = materialize(
        docs.select("doc_id", "source", length("text").alias("size"))
    )
    return schedule_sources(doc_sizes, compute_tempered_weights(doc_sizes))


def stored_token_ids(
    spark: SparkSession, folder: str, output_path: str | None = None
) -> DataFrame:
    """Write all documents' token ids to ``output_path``, then read them back and checksum them."""
    output_path = output_path or new_scratch_path(spark)
    write_token_store(
        read_table(spark, folder, "documents"), output_path, WORD_TOKENIZER, end_id=2
    )
    return _with_checksums(read_token_store(spark, output_path))


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate embeddings within each label by cosine similarity."""
    return group_similar_embeddings(read_table(spark, folder, "embeddings"), MIN_COSINE)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag those over the token limit."""
    counts = count_document_tokens(
        read_table(spark, folder, "documents"), BYTE_TOKENIZER
    )
    return counts.withColumn("over_limit", col("n_tokens") > TOKEN_LIMIT)


def line_rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text metrics, removed line counts and ``kept`` flag."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return clean_documents(docs).drop("text", "clean_text")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into training sequences and return each piece's placement."""
    return pack_documents(read_table(spark, folder, "documents"))


def pack_documents(docs: DataFrame) -> DataFrame:
    """Compute the ``packed_sequences`` placements for ``docs``."""
    pieces = split_into_pieces(docs, BYTE_TOKENIZER, end_id=0, capacity=SEQUENCE_TOKENS)
    return pack_pieces(_with_checksums(pieces), SEQUENCE_TOKENS)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's quality using a ranker trained with 25% of the labels held out."""
    docs = read_table(spark, folder, "documents")
    scores = score_documents(
        docs, fit_ranker_from_labels(spark, folder), pass_score=PASS_SCORE
    )
    return scores.select(
        "doc_id",
        in_fold(2, 4).alias("held_out"),
        "score",
        col("kept").cast("int").alias("predicted"),
        "strength",
    )


def fit_ranker_from_labels(spark: SparkSession, folder: str) -> QualityRanker:
    """Fit the ranker used by ``quality_scores``, excluding the held-out fold."""
    labels = read_table(spark, folder, "labels").filter(~in_fold(2, 4))
    return fit_ranker(
        read_table(spark, folder, "documents"), preferences_from_labels(labels)
    )


def _with_checksums(df: DataFrame) -> DataFrame:
    return df.withColumn("ids_crc32", crc32("ids")).drop("ids")
