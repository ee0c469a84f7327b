"""Pipeline that turns raw documents into packed training sequences.

Each stage reads the previous stage's output, which is written to storage first, so losing an
executor recomputes at most part of one stage. All stages but the last return only the document
columns. See each operator's docstring for how it handles null, empty and long texts, null ids,
ties, duplicate rows and empty tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from martwright.llm import queries
from martwright.llm.corpus import (
    DOCUMENT_COLUMNS,
    read_table,
    select_by_row_ids,
    store,
    with_row_ids,
)
from martwright.llm.line_rules import clean_documents
from martwright.llm.quality_ranking import drop_low_quality_documents
from martwright.llm.simhash import drop_near_duplicates


def apply_line_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the rules, remove their failing lines and recompute ``n_chars``.

    Null and empty texts are dropped. Duplicate rows are either all kept or all dropped.
    """
    valid_docs = clean_documents(docs.select(*DOCUMENT_COLUMNS)).filter("kept")
    cleaned = valid_docs.withColumns(
        {"text": col("clean_text"), "n_chars": length("clean_text")}
    )
    return cleaned.withColumn("n_chars", col("n_chars").cast("bigint")).select(
        *DOCUMENT_COLUMNS
    )


def apply_quality_ranker(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter documents with the quality ranker; identical texts, even null, get the same result.

    The ranker is trained on the uncleaned labelled documents in ``sf_dir``, because cleaning leaves
    few negative examples. The score threshold is a quantile of this stage's input.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    return drop_low_quality_documents(
        docs, queries.fit_ranker_from_labels(spark, sf_dir)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster; null and blank texts form a single cluster."""
    docs = docs.select(*DOCUMENT_COLUMNS)
    return drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the documents that start within the source mix, untruncated and in schedule order.

    A null source is treated like any other, and duplicate rows are scheduled separately.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    schedule = queries.mix_sources_by_char_count(with_row_ids(docs))
    selected = schedule.filter(col("in_mix") & (col("start") == 0))
    return select_by_row_ids(docs, selected, order=["slot", "offset"])


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all document chunks into training sequences; a null text yields only its end token."""
    return queries.pack_documents(docs)


STAGES = [
    ("quality_rules", apply_line_rules),
    ("quality_classifier", apply_quality_ranker),
    ("simhash_near_dedup", remove_near_duplicates),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return each chunk's sequence assignment."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs
