"""Interleave sources at target weights using Pfair scheduling (Baruah et al., 1996).

Each source's documents are shuffled, concatenated and split into fixed-size blocks. For a source
with share w, block j is released in slot floor(j / w) and is due before slot ceil((j + 1) / w).
Each slot is assigned to the released block with the earliest deadline. This meets every deadline,
so after any number of slots t a source is less than one block away from its target of w * t.

Weights stay in a DataFrame and are joined to the blocks, so any number of sources is supported,
however small. The implementation uses only the DataFrame API.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    isnull,
    least,
    lit,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
)

from martwright.llm.deadlines import schedule_earliest_deadline_first
from martwright.llm.expressions import floor_div
from martwright.operators.joins import null_safe_join, join_dimension, with_summary
from martwright.operators.ordered import SLICE_COL, with_running_sums
from martwright.session import get_shuffle_partitions
from martwright.sources.scratch import materialize, create_small_df

SLICES_PER_TASK = 8
WHOLE_BITS = 62

type Weights = DataFrame | Mapping[str | None, float]


def compute_tempered_weights(
    doc_sizes: DataFrame, exponent: float = 0.5, max_boost: float = 2.0
) -> DataFrame:
    """Compute weights from documents (``source``, ``size``) that upweight smaller sources.

    Returns ``source`` and ``weight`` for every source, including null; the weights sum to 1.
    A source's weight is proportional to its total size raised to ``exponent``, capped at
    ``max_boost`` times its share of the corpus so that a tiny source cannot end the mix early.
    Excess weight is redistributed to uncapped sources. A source of size 0 has weight 0, unless all
    sources have size 0, in which case weights are uniform.
    """
    if max_boost < 1:
        raise ValueError("weights cannot sum to 1 if max_boost is below 1")
    totals = materialize(
        doc_sizes.groupBy("source").agg(F.sum(_non_negative_size()).alias("size"))
    )
    total_size, n_sources = totals.agg(F.sum("size"), count("*")).first()
    if not total_size:
        return totals.select("source", lit(1 / max(n_sources, 1)).alias("weight"))
    share = col("size") / total_size
    tempered = when(share > 0, share**exponent).otherwise(0.0)
    cap = max_boost * share

    # Redistributing the excess may push more sources to their cap, so iterate until stable.
    scale = 0.0
    while True:
        is_capped = scale * tempered >= cap
        capped_sum, uncapped_sum = totals.agg(
            F.sum(when(is_capped, cap).otherwise(0.0)),
            F.sum(when(~is_capped, tempered)),
        ).first()
        scale = max(scale, (1 - capped_sum) / uncapped_sum) if uncapped_sum else scale
        if totals.filter(~is_capped & (scale * tempered >= cap)).isEmpty():
            return totals.select("source", least(scale * tempered, cap).alias("weight"))


def schedule_sources(
    doc_sizes: DataFrame, weights: Weights, block_size: int = 4096, seed: int = 0
) -> DataFrame:
    """Schedule documents (``doc_id``, ``source``, ``size``) so source shares match ``weights``.

    Sizes may use any unit; if every size is 1, blocks are measured in documents. Weights are a
    DataFrame (``source``, ``weight``) or a mapping, and need not be normalized. The null source's
    weight is shared between it and all unlisted sources.

    Returns one row per document part, where a part lies within one block: ``doc_id``, ``source``,
    the part's ``start`` and ``length`` in the document, its ``block`` in the source and ``offset``
    in the block, the source's ``target_share``, the block's ``release``, ``deadline`` and ``slot``,
    and ``in_mix``. The mix ends at the first slot whose source is exhausted. Later blocks are still
    assigned slots, preserving the relative proportions of the remaining sources.

    Sources without a positive weight get null slots and are excluded from the mix. The share of a
    weighted source with no documents is redistributed. Deadline ties are broken by source name. A
    null or negative size is treated as 0 and produces one zero-length part. Duplicate rows and null
    ids are scheduled normally. Other columns are ignored, and empty input produces empty output.
    """
    parts = materialize(
        _split_into_blocks(_with_weights(doc_sizes, weights), block_size, seed)
    )
    blocks = _compute_block_windows(parts).withColumn("unnamed", isnull("stream"))
    slots = materialize(
        schedule_earliest_deadline_first(blocks, ties=["unnamed", "stream"])
    )
    mix_end = slots.filter("missing").agg(F.min("slot").alias("end"))
    return with_summary(
        null_safe_join(parts, slots, ["stream", "block"], "left"), mix_end
    ).select(
        "doc_id",
        "source",
        "start",
        "length",
        "block",
        "offset",
        coalesce("target_share", lit(0.0)).alias("target_share"),
        "release",
        "deadline",
        "slot",
        coalesce(col("slot") < col("end"), lit(False)).alias("in_mix"),
    )


def _with_weights(doc_sizes: DataFrame, weights: Weights) -> DataFrame:
    """Add ``weight`` and ``stream`` (the source if listed in ``weights``, otherwise null)."""
    if isinstance(weights, Mapping):
        rows = [(name, float(weight)) for name, weight in weights.items()]
        weights = create_small_df(
            doc_sizes.sparkSession, rows, "source string, weight double"
        )
    source = col("source")
    weight = col("weight").cast("double")
    n_rows, n_sources, n_valid, default_weight = weights.agg(
        count("*"),
        count_distinct(struct(source)),
        count_if((weight >= 0) & (weight < math.inf)),
        F.max(when(source.isNull(), weight)),
    ).first()
    if not n_rows == n_sources == n_valid:
        raise ValueError(
            "a source must have one weight, which is finite and not negative"
        )
    weight_lookup = weights.select(
        source, source.alias("stream"), weight.alias("weight")
    )
    docs = doc_sizes.select("doc_id", "source", "size")
    weighted = join_dimension(
        docs, weight_lookup, "source", "left", spread_by=["doc_id", "size"]
    )
    return weighted.withColumn("weight", coalesce("weight", lit(default_weight or 0.0)))


def _compute_block_windows(parts: DataFrame) -> DataFrame:
    """Compute release and deadline for weighted blocks and each stream's ``missing`` sentinel."""
    block, weight = col("block"), col("weight")
    blocks = parts.filter(weight > 0).select("stream", "weight", "block")
    sentinels = materialize(
        blocks.groupBy("stream", "weight").agg((F.max(block) + 1).alias("block"))
    )
    total_weight, max_span = sentinels.agg(
        F.sum(weight), F.max((block + 1) / weight)
    ).first()
    if total_weight and total_weight * max_span >= 2**WHOLE_BITS:
        raise ValueError(
            "a weight is so small that its slots do not fit 64-bit integers"
        )

    # Scale by a power of two to get integer weights with the same proportions. Integer arithmetic
    # then prevents rounding errors from shifting a release or deadline by a slot.
    int_weight = ceil(weight * 2.0 ** (WHOLE_BITS - math.frexp(total_weight or 1)[1]))
    period = sentinels.agg(F.sum(int_weight)).first()[0] or 1
    elapsed = block.cast("decimal(38, 0)") * period
    data_blocks = blocks.distinct().withColumn("missing", lit(False))
    return data_blocks.unionByName(sentinels.withColumn("missing", lit(True))).select(
        "stream",
        "block",
        "missing",
        (int_weight / period).alias("target_share"),
        call_function("div", elapsed, int_weight).alias("release"),
        call_function("div", elapsed + period + int_weight - 1, int_weight).alias(
            "deadline"
        ),
    )


def _non_negative_size() -> Column:
    return greatest(col("size").cast("bigint"), lit(0))


def _split_into_blocks(
    weighted_docs: DataFrame, block_size: int, seed: int
) -> DataFrame:
    """Shuffle documents (with ``stream`` and ``weight``) and split them at block boundaries."""
    # Slice on the leading bits of the shuffle hash so even the largest source is split evenly.
    slice_bits = (
        SLICES_PER_TASK * get_shuffle_partitions(weighted_docs.sparkSession)
    ).bit_length()
    hashed_docs = weighted_docs.select(
        "doc_id",
        "source",
        _non_negative_size().alias("size"),
        "stream",
        "weight",
        xxhash64(lit(seed), "doc_id", _non_negative_size()).alias("draw"),
    ).withColumn(SLICE_COL, shiftright("draw", 64 - slice_bits))
    sort_cols = ["draw", "doc_id", "source", "size"]
    doc_offsets = with_running_sums(hashed_docs, ["stream"], sort_cols, end=col("size"))

    end = col("end")
    begin = col("end") - col("size")
    first_block = floor_div(begin, block_size)
    last_block = floor_div(greatest(begin, end - 1), block_size)
    block_begin = col("block") * block_size
    part_begin = greatest(begin, block_begin)
    return doc_offsets.withColumn(
        "block", explode(sequence(first_block, last_block))
    ).select(
        "doc_id",
        "source",
        "stream",
        "weight",
        "block",
        (part_begin - begin).alias("start"),
        (least(end, block_begin + block_size) - part_begin).alias("length"),
        (part_begin - block_begin).alias("offset"),
    )
