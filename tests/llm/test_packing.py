import math
import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from hypothesis import given
from hypothesis import strategies as st

from martwright.llm.kernels.bin_slack import fill_bins, solve_subset_sum
from martwright.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from martwright.llm.queries import BYTE_TOKENIZER, pack_documents
from martwright.sources.scratch import create_small_df
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    pack_token_ids,
    make_documents_df,
    reference_token_ids,
)
from tests.support import collect_dicts


@given(st.lists(st.integers(1, 40), max_size=9), st.integers(0, 90))
def test_subset_sum_matches_brute_force_optimum(lengths, capacity):
    length_counts = Counter(lengths)
    selected = solve_subset_sum(
        length_counts, sum(1 << length for length in length_counts), capacity
    )
    subset_sums = (
        sum(subset)
        for size in range(len(lengths) + 1)
        for subset in combinations(lengths, size)
    )
    assert Counter(selected) <= length_counts
    assert sum(selected) == max(total for total in subset_sums if total <= capacity)


def test_bin_count_is_near_lower_bound():
    rng = random.Random(9)
    lengths = [min(2048, math.ceil(rng.lognormvariate(5.5, 1))) for _ in range(5000)]
    total_bins = sum(num_bins for _, num_bins in fill_bins(Counter(lengths), 2048))
    assert total_bins <= 1.005 * math.ceil(sum(lengths) / 2048)


@given(st.dictionaries(st.integers(1, 40), st.integers(1, 30), max_size=12))
def test_reusing_bin_pattern_matches_solving_each_bin(length_counts):
    remaining = Counter(length_counts)
    for pattern, num_bins in fill_bins(length_counts, 40):
        for _ in range(num_bins):
            longest = max(remaining)
            remaining -= Counter([longest])
            selected = solve_subset_sum(
                remaining, sum(1 << length for length in remaining), 40 - longest
            )
            remaining -= Counter(selected)
            assert pattern == Counter([longest, *selected])
    assert not remaining


def test_packs_complementary_pieces_across_pools(spark):
    pieces_df = create_small_df(
        spark, [(length,) for length in range(1, 255)] * 2, "length bigint"
    )
    packed_df = pack_pieces(pieces_df, capacity=255, pool_pieces=20)
    sequence_lengths = dict(packed_df.groupBy("sequence_id").sum("length").collect())
    assert sequence_lengths == dict.fromkeys(range(254), 255)


def test_sequences_contain_every_token_once_without_gaps(spark):
    expected = Counter()
    for doc_id, text in EDGE_CASE_ROWS:
        token_ids = [*reference_token_ids(BYTE_TOKENIZER, text), 0]
        end_offsets = sorted(range(len(token_ids), 0, -256))
        for piece, (start, end) in enumerate(zip([0, *end_offsets], end_offsets)):
            expected[doc_id, piece, start, pack_token_ids(token_ids[start:end])] += 1

    pieces_df = split_into_pieces(
        make_documents_df(spark, EDGE_CASE_ROWS), BYTE_TOKENIZER, 0, capacity=256
    )
    packed_df = pack_pieces(pieces_df, capacity=256, pool_pieces=100)
    packed_pieces = sorted(collect_dicts(packed_df), key=lambda piece: piece["offset"])
    assert (
        Counter((p["doc_id"], p["piece"], p["start"], p["ids"]) for p in packed_pieces)
        == expected
    )
    sequences = defaultdict(bytes)
    for piece in packed_pieces:
        assert 4 * piece["offset"] == len(sequences[piece["sequence_id"]])
        assert piece["offset"] + piece["length"] <= 256
        sequences[piece["sequence_id"]] += piece["ids"]
    assert {
        s["sequence_id"]: s["ids"] for s in collect_dicts(assemble_sequences(packed_df))
    } == sequences


def test_rejects_invalid_piece_lengths(spark):
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(
            create_small_df(spark, [(None,), (0,), (8,), (9,)], "length bigint"),
            capacity=8,
        )


def test_empty_input(spark):
    assert pack_documents(make_documents_df(spark, [])).isEmpty()
