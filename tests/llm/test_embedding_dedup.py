import math
from collections import Counter

import numpy as np
import pytest

from martwright.llm.embedding_dedup import group_similar_embeddings
from martwright.sources.scratch import create_small_df
from tests.llm.corpora import min_reachable_ids, with_conflicting_columns
from tests.support import sorted_rows


def make_embeddings_df(spark, rows):
    return with_conflicting_columns(
        create_small_df(spark, rows, "vec_id bigint, embedding array<float>, label int")
    )


@pytest.mark.parametrize(
    "block_rows", [16, 512], ids=["crowded buckets", "small buckets"]
)
def test_groups_approximate_brute_force_comparison(spark, block_rows):
    rng = np.random.default_rng(6)
    vectors = rng.normal(size=(20, 24)).repeat(20, axis=0) + 0.27 * rng.normal(
        size=(400, 24)
    )
    vectors = vectors.astype(np.float32).astype(float)
    labels = rng.integers(2, size=400)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(400, dtype=bool)
    )
    expected_component_ids = min_reachable_ids(
        list(range(400)), [np.flatnonzero(row) for row in adjacency]
    )

    embeddings_df = make_embeddings_df(
        spark, zip(range(400), vectors.tolist(), labels.tolist())
    )
    ids, link_counts, component_ids, is_kept = np.array(
        sorted_rows(group_similar_embeddings(embeddings_df, block_rows=block_rows))
    ).T
    assert (link_counts <= adjacency.sum(axis=1)).all()
    assert link_counts.sum() >= 0.99 * adjacency.sum() > 500
    assert np.mean(component_ids == expected_component_ids) >= 0.99
    assert (is_kept == (ids == component_ids)).all()


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [None, [], [0, 0], [1, None], [1, math.nan], [1, math.inf]] * 2
    singletons = [(100 + n, vector, 1) for n, vector in enumerate(invalid_vectors)]
    singletons += [
        (50, [1, 2], None),
        (51, [1, 2], None),
        (52, [1, 2], 2),
        (53, [1, 2, 0], 1),
    ]
    duplicates = [
        (7, [1, 2], 1),
        (7, [1, 2], 1),
        (8, [1e30, 2e30], 1),
        (None, [1, 2], 1),
    ]
    expected = [(vec_id, 0, vec_id, True) for vec_id, _, _ in singletons]
    expected += [(vec_id, 3, 7, vec_id == 7) for vec_id, _, _ in duplicates]
    assert Counter(
        sorted_rows(
            group_similar_embeddings(make_embeddings_df(spark, singletons + duplicates))
        )
    ) == Counter(expected)


def test_empty_input_returns_no_rows(spark):
    assert group_similar_embeddings(make_embeddings_df(spark, [])).isEmpty()
