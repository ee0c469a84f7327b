"""Pack documents into training sequences using the minimum bin slack heuristic.

Only documents longer than a sequence are split. The algorithm needs only a histogram of piece
lengths, whose size is bounded by the sequence capacity. A single plan therefore covers the whole
corpus, and each piece looks up its placement by its row number among pieces of the same length.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
)

from martwright.llm.corpus import store, text_bytes, build_schema_with_doc_id
from martwright.llm.expressions import floor_div
from martwright.llm.kernels.bin_slack import plan_placements
from martwright.llm.kernels.token_ids import encode_pieces
from martwright.llm.tokenizer_files import read_tokenizer, broadcast_tokenizer
from martwright.operators.ordered import SLICE_COL, with_running_sums
from martwright.sources.scratch import create_small_df


def split_into_pieces(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = 2048
) -> DataFrame:
    """Tokenize documents (``doc_id``, ``text``), append ``end_id``, and split to fit ``capacity``.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length``
    and ``ids`` (little-endian uint32). Every piece except a document's first has exactly
    ``capacity`` tokens. Null or empty text produces one piece containing only ``end_id``. Each row
    is treated as a document, including duplicates and null ids. Other columns are ignored.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one token")
    tokenizer_bc = broadcast_tokenizer(
        docs.sparkSession, read_tokenizer(tokenizer_path)
    )
    return docs.select("doc_id", text_bytes()).mapInArrow(
        partial(encode_pieces, shared=tokenizer_bc, end_id=end_id, capacity=capacity),
        build_schema_with_doc_id(
            docs, "piece int, start bigint, length bigint, ids binary"
        ),
    )


def pack_pieces(
    pieces: DataFrame, capacity: int = 2048, pool_pieces: int = 32_768
) -> DataFrame:
    """Bin-pack pieces by ``length`` into sequences of at most ``capacity`` tokens.

    Returns every input row with ``sequence_id`` and ``offset`` added, replacing any columns with
    those names. Empty input produces empty output. Pieces in a sequence are contiguous from offset
    0. Pieces of equal length, including duplicate rows, are placed in read order. Raises
    ``ValueError`` if a length is null, below 1 or above ``capacity``. Row numbers are computed in
    slices of at most ``pool_pieces`` rows, which affects parallelism but not the result.
    """
    pieces = pieces.drop("sequence_id", "offset")
    indexed = store(
        pieces.select(
            struct("*").alias("row"),
            "length",
            monotonically_increasing_id().alias("serial"),
        )
    )
    length = col("length")
    row_number = col("number")
    counts = dict(
        indexed.groupBy(when(length.between(1, capacity), length)).count().collect()
    )
    if None in counts:
        raise ValueError(
            f"{counts[None]} pieces do not have a length from 1 to {capacity}"
        )

    placement_runs = create_small_df(
        pieces.sparkSession,
        plan_placements(counts, capacity),
        "length bigint, first bigint, last bigint, copies bigint, sequence bigint, offset bigint",
    )
    sliced = indexed.withColumn(SLICE_COL, floor_div(col("serial"), pool_pieces))
    index_in_run = row_number - col("first")
    pieces_per_sequence = col("copies")
    return (
        with_running_sums(sliced, ["length"], ["serial"], number=lit(1))
        .join(broadcast(placement_runs), "length")
        .filter(row_number.between(col("first"), col("last")))
        .select(
            "row.*",
            (col("sequence") + floor_div(index_in_run, pieces_per_sequence)).alias(
                "sequence_id"
            ),
            (col("offset") + index_in_run % pieces_per_sequence * length).alias(
                "offset"
            ),
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed pieces, returning ``sequence_id``, ``ids`` and piece start ``offsets``."""
    parts = sort_array(collect_list(struct("offset", "ids")))
    token_ids = aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    return (
        packed.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id", token_ids.alias("ids"), col("parts.offset").alias("offsets")
        )
    )
