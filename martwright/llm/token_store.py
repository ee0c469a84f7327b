"""Compressed storage for token ids, in document order, with support for parallel reads.

A store is a directory of three Parquet tables, so Spark can commit it safely on any file system:

- ``frequencies``: the global token frequency table used to encode all blocks.
- ``blocks``: whole documents, entropy-coded with checkpoints and checksums (see ``kernels.rans``).
  Each block records its documents and its ``offset`` within a ``part`` (a document id range).
- ``parts``: the starting token offset of each part.
"""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    explode,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType
from tokenizers import Tokenizer

from martwright.llm.corpus import store, text_bytes, build_schema_with_doc_id
from martwright.llm.kernels.rans import (
    count_ids,
    decode_blocks,
    encode_blocks,
    scale_frequencies,
)
from martwright.llm.kernels.token_ids import encode_documents
from martwright.llm.tokenizer_files import read_tokenizer, broadcast_tokenizer
from martwright.operators.joins import join_dimension
from martwright.sources.scratch import scratch_scope, create_small_df

MAX_IDS = 1 << 20
BLOCK_SCHEMA = """
    part int, offset bigint, n_tokens bigint, lengths array<bigint>,
    checkpoints array<struct<states binary, cursor bigint, checksum bigint>>, payload binary
"""


def write_token_store(
    docs: DataFrame,
    location: str,
    tokenizer_path: str,
    end_id: int,
    block_tokens: int = 1 << 20,
) -> None:
    """Tokenize documents (``doc_id``, ``text``) and write their token ids to a new ``location``.

    Documents are sorted by ascending id, and each is terminated with ``end_id``. Null or empty text
    produces only ``end_id``. All rows are stored, including duplicates: null ids sort last, and ties
    are broken by content hash. Each block holds about ``block_tokens`` tokens, or more if it ends
    with a long document. Other columns are ignored, and empty input produces an empty store.
    """
    spark = docs.sparkSession
    definition = read_tokenizer(tokenizer_path)
    vocab_size = 1 + max(end_id, *Tokenizer.from_str(definition).get_vocab().values())
    if end_id < 0 or vocab_size > MAX_IDS:
        raise ValueError(f"ids must lie from 0 to {MAX_IDS - 1}")
    id_type = "<u2" if vocab_size <= 1 << 16 else "<u4"
    tokenizer_bc = broadcast_tokenizer(spark, definition)
    tokenized = docs.select("doc_id", text_bytes()).mapInArrow(
        partial(encode_documents, shared=tokenizer_bc, end_id=end_id, id_type=id_type),
        build_schema_with_doc_id(docs, "ids binary"),
    )
    with scratch_scope(spark):
        tokenized = store(tokenized)
        frequencies = scale_frequencies(
            _count_token_ids(tokenized, id_type, vocab_size)
        )
        blocks = _encode_blocks(tokenized, frequencies, id_type, block_tokens)
        blocks = store(blocks, f"{location}/blocks", compression="uncompressed")

    frequencies_df = create_small_df(
        spark, [(frequencies.tolist(),)], "frequencies array<bigint>"
    )
    frequencies_df.write.parquet(f"{location}/frequencies")
    # One row per task that wrote blocks. This table is written last to mark the store as complete.
    parts = blocks.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    part_start = F.sum("size").over(Window.orderBy("part")) - col("size")
    parts.select("part", part_start.alias("part_start")).write.parquet(
        f"{location}/parts"
    )


def read_token_store(spark: SparkSession, location: str) -> DataFrame:
    """Read a store as ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    ``ids`` holds little-endian uint32 values. A corrupt block fails the job.
    """
    frequencies = np.array(spark.read.parquet(f"{location}/frequencies").first()[0])
    blocks, parts = (
        spark.read.parquet(f"{location}/{name}") for name in ("blocks", "parts")
    )
    joined_blocks = join_dimension(blocks, parts, "part", spread_by="offset")
    doc_ids = blocks.select(explode("doc_ids").alias("doc_id"))
    return joined_blocks.withColumn(
        "offset", col("part_start") + col("offset")
    ).mapInArrow(
        partial(decode_blocks, frequencies=spark.sparkContext.broadcast(frequencies)),
        build_schema_with_doc_id(doc_ids, "start bigint, n_tokens bigint, ids binary"),
    )


def _count_token_ids(tokenized: DataFrame, id_type: str, vocab_size: int) -> np.ndarray:
    partial_counts = tokenized.select("ids").mapInArrow(
        partial(count_ids, id_type=id_type), "token bigint, count bigint"
    )
    totals = (
        partial_counts.groupBy("token").agg(F.sum("count").alias("count")).toArrow()
    )
    counts = np.zeros(vocab_size, np.int64)
    counts[totals["token"].to_numpy()] = totals["count"].to_numpy()
    return counts


def _encode_blocks(
    tokenized: DataFrame, frequencies: np.ndarray, id_type: str, block_tokens: int
) -> DataFrame:
    schema = StructType.fromDDL(BLOCK_SCHEMA)
    schema.add("doc_ids", ArrayType(tokenized.schema["doc_id"].dataType))
    encode = partial(
        encode_blocks,
        frequencies=tokenized.sparkSession.sparkContext.broadcast(frequencies),
        id_type=id_type,
        block_tokens=block_tokens,
        schema=to_arrow_schema(schema),
    )
    # Include the file row index so that even duplicate rows can be spread across partitions.
    sort_cols = asc_nulls_last("doc_id"), "content", "place"
    return (
        tokenized.withColumns(
            {"content": xxhash64("ids"), "place": col("_metadata.row_index")}
        )
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .select(spark_partition_id().alias("part"), "doc_id", "ids")
        .mapInArrow(encode, schema)
    )
