"""Check that physical plans retain the properties needed to scale to large inputs."""

import re

import pytest
from martwright.plans.loads.full_refresh import full_refresh
from martwright.plans.marts.rfm import build_rfm_customers
from martwright.plans.sales.products import product_abc_classes, top_products_by_country
from martwright.plans.sites.maps import site_radius_coverage
from martwright.plans.sites.ranking import warehouse_candidates_corrected
from martwright.sources.tables import Tables


@pytest.fixture
def tables(spark, samples):
    return Tables(spark, str(samples / "sf0.1"))


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_rfm_scoring_avoids_window_sort_and_single_partition(tables, plan_of):
    main_plan, _ = plan_of(build_rfm_customers(tables)).split("===== Subqueries =====")
    assert not re.search("Window|Sort|SinglePartition", main_plan)


def test_top_products_applies_partial_limit_before_shuffle(spark, tables, plan_of):
    assert re.search(
        r"row_number\(\), 10, Partial",
        plan_of(top_products_by_country(spark, tables.source)),
    )
