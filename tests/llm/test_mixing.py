import heapq
import math
import random
from collections import Counter, defaultdict
from fractions import Fraction

import pytest

from martwright.llm.deadlines import schedule_earliest_deadline_first
from martwright.llm.mixing import schedule_sources, compute_tempered_weights
from martwright.sources.scratch import create_small_df
from tests.llm.corpora import with_conflicting_columns
from tests.support import collect_dicts, session_settings


def make_document_sizes_df(spark, rows):
    return with_conflicting_columns(
        create_small_df(spark, rows, "doc_id bigint, source string, size bigint")
    )


def assert_mix_within_one_block(scheduled_sources, weights):
    block_counts = Counter()
    total_weight = sum(weights.values())
    for num_slots, source in enumerate(scheduled_sources, 1):
        block_counts[source] += 1
        assert all(
            abs(block_counts[s] - Fraction(num_slots * w, total_weight)) < 1
            for s, w in weights.items()
        )


@pytest.mark.parametrize(
    "weights", [[1], [5, 5, 5], [97, 1, 0, 1, 1], [13, 8, 21, 34, 2, 55]]
)
def test_each_source_stays_within_one_block_of_target(spark, weights):
    source_weights = {str(i): weight for i, weight in enumerate(weights)}
    docs_df = make_document_sizes_df(
        spark, [(int(name), name, weight) for name, weight in source_weights.items()]
    )
    schedule = collect_dicts(
        schedule_sources(docs_df, source_weights, block_size=1)
        .filter("in_mix")
        .orderBy("slot")
    )
    assert [row["slot"] for row in schedule] == list(range(sum(weights)))
    assert_mix_within_one_block([row["source"] for row in schedule], source_weights)


def test_schedule_matches_sequential_earliest_deadline_first(spark):
    rng = random.Random(7)
    releases = [0] * 50 + [rng.randrange(900) for _ in range(700)] + [5000] * 3
    jobs = [
        (job_id, release, release + rng.choice([1, 3, 40, 900]))
        for job_id, release in enumerate(releases)
    ]
    expected = {}
    ready_heap = []
    jobs_by_release = defaultdict(list)
    for job_id, release, deadline in jobs:
        jobs_by_release[release].append((deadline, job_id))
    for slot in range(5003):
        for entry in jobs_by_release[slot]:
            heapq.heappush(ready_heap, entry)
        if ready_heap:
            expected[heapq.heappop(ready_heap)[1]] = slot

    jobs_df = create_small_df(
        spark, jobs, "job bigint, release bigint, deadline bigint"
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        scheduled_df = schedule_earliest_deadline_first(jobs_df, ["job"], band_jobs=4)
        assert dict(scheduled_df.select("job", "slot").collect()) == expected


def test_downweights_dominant_source_among_many_small_sources(spark):
    small_sources = [None, *(f"small {i}" for i in range(11_999))]
    docs_df = make_document_sizes_df(
        spark,
        [
            (-1, "hot", 120_000),
            *((i, name, 20) for i, name in enumerate(small_sources)),
        ],
    )
    schedule = collect_dicts(
        schedule_sources(docs_df, compute_tempered_weights(docs_df), block_size=10)
    )

    sqrt_sizes = {"hot": math.sqrt(120_000)} | dict.fromkeys(
        small_sources, math.sqrt(20)
    )
    total_weight = math.fsum(sqrt_sizes.values())
    shares = {row["source"]: row["target_share"] for row in schedule}
    assert shares["hot"] < 0.01
    assert shares == pytest.approx(
        {name: weight / total_weight for name, weight in sqrt_sizes.items()}
    )
    assert all(row["release"] <= row["slot"] < row["deadline"] for row in schedule)
    assert len({row["slot"] for row in schedule}) == len(schedule) == 36_000

    source_by_slot = {row["slot"]: row["source"] for row in schedule if row["in_mix"]}
    block_counts = Counter()
    for slot in range(len(source_by_slot)):
        source = source_by_slot[slot]
        assert (
            slot * shares[source] - 1
            < block_counts[source]
            < (slot + 1) * shares[source]
        )
        block_counts[source] += 1
    assert block_counts.keys() == shares.keys()
    assert all(
        abs(block_counts[name] - len(source_by_slot) * share) < 1
        for name, share in shares.items()
    )


def test_splits_documents_into_blocks_scheduled_by_weight(spark):
    rng = random.Random(4)
    sources = ["web"] * 5 + ["books", "code", "unnamed", None]
    rows = [(doc_id, rng.choice(sources), rng.randrange(300)) for doc_id in range(400)]
    rows += [
        rows[0],
        (None, "web", 70),
        (500, "web", None),
        (501, "web", -4),
        (502, "books", 9000),
    ]
    weights = {"web": 5, "books": 3, "code": 0, None: 2}
    schedule = collect_dicts(
        schedule_sources(make_document_sizes_df(spark, rows), weights, block_size=100)
    )

    remaining_sizes = Counter()
    blocks = defaultdict(list)
    for doc_id, _, size in rows:
        remaining_sizes[doc_id] += max(size or 0, 0)
    for row in schedule:
        remaining_sizes[row["doc_id"]] -= row["length"]
        if row["source"] == "code":
            assert row["slot"] is None and not row["in_mix"]
        else:
            assert row["release"] <= row["slot"] < row["deadline"]
            blocks[row["slot"]] += range(row["offset"], row["offset"] + row["length"])
    assert not any(remaining_sizes.values())
    assert sum(row["start"] == 0 for row in schedule) == len(rows)
    assert all(
        sorted(offsets) == list(range(len(offsets))) for offsets in blocks.values()
    )
    assert sum(len(offsets) != 100 for offsets in blocks.values()) <= 3

    source_by_slot = {row["slot"]: row["source"] for row in schedule if row["in_mix"]}
    assert len(source_by_slot) > 300
    scheduled_sources = [
        source_by_slot[slot] if source_by_slot[slot] in weights else None
        for slot in range(len(source_by_slot))
    ]
    assert_mix_within_one_block(scheduled_sources, weights)


def test_tempered_weights_are_proportional_to_sqrt_of_size(spark):
    rows = [(1, "large", 900), (2, "small", 400)]
    weights = dict(
        compute_tempered_weights(make_document_sizes_df(spark, rows)).collect()
    )
    assert weights == pytest.approx({"large": 0.6, "small": 0.4}, rel=1e-12)


def test_redistributed_weight_respects_max_boost(spark):
    rows = [(1, "large", 890), (2, "medium", 100), (3, "small", 10), (4, "blank", 0)]
    weights = dict(
        compute_tempered_weights(
            make_document_sizes_df(spark, rows), max_boost=2.4
        ).collect()
    )
    assert weights == pytest.approx(
        {"large": 0.736, "medium": 0.24, "small": 0.024, "blank": 0}
    )


def test_tiny_sources_are_capped_at_max_boost(spark):
    docs_df = make_document_sizes_df(
        spark, [(1, "large", 9996), (2, "small", 3), (3, None, 1)]
    )
    schedule = collect_dicts(
        schedule_sources(docs_df, compute_tempered_weights(docs_df), block_size=1)
    )
    shares = {row["source"]: row["target_share"] for row in schedule}
    assert shares == pytest.approx(
        {"large": 0.9992, "small": 0.0006, None: 0.0002}, rel=1e-12
    )
    assert all(row["release"] <= row["slot"] < row["deadline"] for row in schedule)
    block_counts = Counter(row["source"] for row in schedule if row["in_mix"])
    assert (
        block_counts["small"] == 3
        and block_counts[None] == 1
        and block_counts.total() >= 5000
    )


def test_empty_input(spark):
    empty_df = make_document_sizes_df(spark, [])
    assert schedule_sources(empty_df, compute_tempered_weights(empty_df)).isEmpty()
