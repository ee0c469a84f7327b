import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from martwright.llm.kernels.golay import compute_bucket_keys
from martwright.llm.simhash import drop_near_duplicates, group_by_simhash
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    min_reachable_ids,
    generate_text,
)
from tests.support import sorted_rows


def reference_simhash(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [words[i : i + 4] for i in range(max(len(words) - 3, bool(words)))]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def test_fingerprints_within_hamming_distance_four_share_a_bucket_key():
    bit_combinations = (
        bits for size in range(5) for bits in combinations(range(64), size)
    )
    flip_masks = np.array(
        [sum(1 << bit for bit in bits) for bits in bit_combinations], np.uint64
    ).view(np.int64)
    for seed, masks in enumerate(np.array_split(flip_masks, 20)):
        fingerprints = np.random.default_rng(seed).integers(-(2**63), 2**63, len(masks))
        key_matches = (
            compute_bucket_keys(fingerprints)[:, :, None]
            == compute_bucket_keys(fingerprints ^ masks)[:, None, :]
        )
        assert key_matches.any(axis=(1, 2)).all()


@pytest.mark.parametrize(
    "block_rows", [4, 8192], ids=["crowded buckets", "small buckets"]
)
def test_groups_match_all_pairs_comparison(spark, block_rows):
    rows = EDGE_CASE_ROWS + [
        (1000 + i, f"{generate_text(77, 300)} {generate_text(i, i % 12)}")
        for i in range(60)
    ]
    doc_ids = [row[0] for row in rows]
    fingerprints = [reference_simhash(row[1]) for row in rows]
    adjacency = [
        [i for i, b in enumerate(fingerprints) if (a ^ b).bit_count() <= 4]
        for a in fingerprints
    ]
    components = min_reachable_ids(doc_ids, adjacency)
    assert len(set(components)) < len(set(fingerprints)) - 10

    groups = sorted_rows(
        group_by_simhash(make_documents_df(spark, rows), block_rows=block_rows)
    )
    actual = Counter(
        (doc_id, signed_hash % 2**64, component)
        for doc_id, signed_hash, component in groups
    )
    assert actual == Counter(zip(doc_ids, fingerprints, components))


def test_deduplication_keeps_one_row_per_group(spark):
    a, b, c = (generate_text(seed, 60) for seed in range(3))
    rows = [(5, a), (5, a), (9, a), (None, a), (None, b), (5, c), (2, None), (3, " ")]
    docs_df = make_documents_df(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = [(5, a), (None, b), (5, c), (2, None)]
    assert Counter(sorted_rows(deduplicated_df.select("doc_id", "text"))) == Counter(
        expected
    )


def test_empty_input(spark):
    assert group_by_simhash(make_documents_df(spark, [])).isEmpty()
