"""SimHash near-duplicate detection, using Golay-code fuzzy hashing to find similar fingerprints.

Texts are read once and never shuffled. Fingerprints are deduplicated before the search, so a group
of exact duplicates costs the same as one document. See ``kernels.golay`` for why the bucket keys
produce no false negatives.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col

from martwright.llm.buckets import assign_bucket_tiles, with_component_ids
from martwright.llm.corpus import select_by_row_ids, text_bytes, with_row_ids
from martwright.llm.kernels.golay import (
    MAX_DISTANCE,
    bucket_fingerprints,
    compute_fingerprints,
    link_fingerprints,
)
from martwright.operators.joins import join_dimension
from martwright.session import get_shuffle_partitions
from martwright.sources.scratch import materialize


def group_by_simhash(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    block_rows: int = 8192,
) -> DataFrame:
    """Group documents (``doc_id``, ``text``) by the Hamming distance between their fingerprints.

    Text is split on ASCII whitespace, and A-Z is lowercased. A fingerprint bit is set if it is set
    in over half of the XXH64 hashes of the text's shingles. Fingerprints are linked if they differ
    in at most ``max_distance`` bits (maximum 4). ``block_rows`` limits the work per task and does
    not affect the result.

    Returns ``doc_id``, ``fingerprint`` (``bigint``) and ``component_id`` (the lowest id in the
    connected component) for every input row. Empty input produces empty output, and other columns
    are ignored. Text shorter than a shingle is treated as one shingle, null or blank text has
    fingerprint 0, and long texts are not truncated. Duplicate rows share a group. ``component_id``
    is null only if every id in the group is null.
    """
    if shingle_words < 1 or not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(
            f"shingles need a word, and the distance must be 0 to {MAX_DISTANCE}"
        )
    fingerprint_udf = arrow_udf(
        lambda texts: compute_fingerprints(texts, shingle_words), "bigint"
    )
    fingerprints = materialize(
        docs.select("doc_id", fingerprint_udf(text_bytes()).alias("node"))
    )
    nodes = materialize(
        fingerprints.groupBy("node").agg(F.min("doc_id").alias("first_id"))
    )

    find_edges = partial(link_fingerprints, max_distance=max_distance)
    edges = assign_bucket_tiles(nodes, _explode_buckets, block_rows).mapInArrow(
        find_edges, "a bigint, b bigint"
    )
    groups = materialize(with_component_ids(nodes, edges))
    return join_dimension(fingerprints, groups, "node", spread_by="doc_id").select(
        "doc_id", col("node").alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Deduplicate to exactly one row per ``group_by_simhash`` group, preserving all columns.

    Keeps the row with the lowest id. Null ids sort last, and ties are broken by content hash.
    """
    groups = group_by_simhash(with_row_ids(docs), shingle_words, max_distance)
    return select_by_row_ids(
        docs, groups.select(col("component_id").alias("doc_id")).distinct()
    )


def _explode_buckets(nodes: DataFrame) -> DataFrame:
    # Repartition first: each fingerprint expands to about 30 rows, so file size understates the work.
    repartitioned = nodes.select("node").repartition(
        get_shuffle_partitions(nodes.sparkSession), "node"
    )
    return repartitioned.mapInArrow(bucket_fingerprints, "node bigint, bucket bigint")
