"""Verify that approximate and sampled results stay within their documented error bounds."""

import math
from collections import Counter, defaultdict

import pytest

from martwright.plain_sql import load_sql
from martwright.plans.customers.activity import approx_customer_counts
from martwright.plans.customers.scoring import approx_rfm_scores
from martwright.plans.customers.segments import segment_control_sample
from martwright.plans.sales.products import approx_best_sellers
from martwright.plans.sales.trends import approx_order_value_quantiles
from martwright.plans.sites.ranking import approx_site_distance
from tests.support import read_export, collect_dicts, run_sql, sorted_rows


@pytest.fixture(params=["large sample", "awkward", "empty"])
def folder(request, samples, awkward, exports):
    folders = {"large sample": str(samples / "sf0.1"), "awkward": awkward}
    return folders.get(request.param) or exports()


def query_exact_rows(folder, query_name, *columns):
    table = run_sql(folder, load_sql(query_name))
    return sorted_rows(table.select(columns or table.column_names))


def test_customer_counts(spark, folder, lake):
    expected = query_exact_rows(folder, "exact_customer_counts")
    actual = sorted_rows(approx_customer_counts(spark, folder, lake.location))
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    errors = [
        (abs(approx[3] - exact[3]), exact[3]) for approx, exact in zip(actual, expected)
    ]
    assert all(error <= max(2, 0.1 * count) for error, count in errors)
    assert sum(error <= max(1, 0.03 * count) for error, count in errors) >= 0.95 * len(
        errors
    )


def test_rfm_scores(spark, folder):
    rank_rows = run_sql(folder, load_sql("rfm_percent_ranks")).to_pylist()
    ranks_by_user = {row["user_id"]: row for row in rank_rows}
    scores_df = approx_rfm_scores(spark, folder)
    columns = ("user_id", "recency_days", "frequency", "monetary")
    assert sorted_rows(scores_df.select(*columns)) == query_exact_rows(
        folder, "mart_rfm_customers", *columns
    )

    def rank_to_score(rank):
        return 1 + sum(rank >= boundary for boundary in (0.2, 0.4, 0.6, 0.8))

    for row in collect_dicts(scores_df):
        ranks = ranks_by_user[row["user_id"]]
        tolerance = 0.005 + 2 / len(ranks_by_user)
        rfm_ranks = (
            1 - ranks["recency_rank"],
            ranks["frequency_rank"],
            ranks["monetary_rank"],
        )
        for name, rank in zip(("r_score", "f_score", "m_score"), rfm_ranks):
            assert (
                rank_to_score(rank - tolerance)
                <= row[name]
                <= rank_to_score(rank + tolerance)
            )


def test_order_value_quantiles(spark, folder):
    groups = defaultdict(list)
    for order in read_export(folder, "orders"):
        amount = order["total_amount"]
        created_at = order["created_at"]
        if order["status"] == "delivered" and None not in (amount, created_at):
            groups[order["country_iso"], created_at.date().replace(day=1)].append(
                float(amount)
            )
    actual = sorted_rows(approx_order_value_quantiles(spark, folder))
    assert {row[:2]: row[2] for row in actual} == {
        key: len(group) for key, group in groups.items()
    }
    for country, month, n, *estimates in actual:
        amounts = sorted(groups[country, month])
        assert estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            low = math.floor((quantile - 0.005) * n)
            high = math.ceil((quantile + 0.005) * n) + 1
            assert amounts[max(low, 1) - 1] <= estimate <= amounts[min(high, n) - 1]


def test_site_distances(spark, folder):
    exact_rows = query_exact_rows(folder, "exact_site_distance")
    expected = [
        (city, line_count, pytest.approx(km, abs=2))
        for city, line_count, km in exact_rows
    ]
    assert sorted_rows(approx_site_distance(spark, folder)) == expected


def assert_best_sellers(spark, folder):
    counts = Counter(line["product_id"] for line in read_export(folder, "order_items"))
    del counts[None]
    line_count = counts.total()
    actual = sorted_rows(approx_best_sellers(spark, folder))
    assert {key for key, n in counts.items() if n >= line_count / 1000} <= {
        row[0] for row in actual
    }
    for key, estimate, total in actual:
        assert total == line_count and counts[key] >= line_count / 2000
        assert abs(estimate - counts[key]) <= line_count / 2000


def test_best_sellers(spark, folder):
    assert_best_sellers(spark, folder)


@pytest.mark.parametrize("direction", [1, -1], ids=["sellers first", "sellers last"])
def test_best_sellers_with_more_products_than_counters(spark, exports, direction):
    product_ids = [key for key in range(1, 300) for _ in range(key)] + list(
        range(1000, 106_150)
    )
    assert_best_sellers(
        spark,
        exports(order_items=[{"product_id": p} for p in product_ids[::direction]]),
    )


def test_control_groups_are_unbiased_ten_percent_samples(spark, folder):
    actual = sorted_rows(segment_control_sample(spark, folder))
    expected = query_exact_rows(
        folder, "mart_rfm_customers", "user_id", "segment", "monetary"
    )
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    segments = defaultdict(list)
    for (user_id, segment, is_control), (*_, spend) in zip(actual, expected):
        segments[segment].append(
            (math.inf if spend is None else spend, user_id, is_control)
        )
    for sorted_by_id in segments.values():
        size = sum(is_control for *_, is_control in sorted_by_id)
        assert size == math.ceil(len(sorted_by_id) / 10)
        for members in (
            (sorted_by_id, sorted(sorted_by_id)) if len(sorted_by_id) >= 1000 else ()
        ):
            first_half = members[: len(members) // 2]
            assert (
                0.3 * size
                <= sum(is_control for *_, is_control in first_half)
                <= 0.7 * size
            )


def test_control_sample_depends_on_seed_not_row_order(spark, awkward, exports):
    reversed_source = exports(
        **{table: read_export(awkward, table)[::-1] for table in ("orders", "users")}
    )
    baseline = sorted_rows(segment_control_sample(spark, awkward, seed=5))
    assert (
        sorted_rows(segment_control_sample(spark, reversed_source, seed=5)) == baseline
    )
    assert sorted_rows(segment_control_sample(spark, awkward, seed=6)) != baseline
