"""Test the distributed operators against their single-task or brute-force equivalents."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_distinct,
    expr,
    lag,
    lit,
    percent_rank,
    spark_partition_id,
)

from martwright.functions.geo import haversine_km
from martwright.operators import distances
from martwright.operators.components import connected_components
from martwright.operators.distinct import count_distinct_ids
from martwright.operators.itemsets import find_frequent_itemsets
from martwright.operators.joins import (
    join_dimension_deferred,
    fits_broadcast,
    join_dimension,
    get_hot_dimension_rows,
)
from martwright.operators.ordered import (
    SLICE_COL,
    compute_order_statistics,
    quantile_position,
    with_running_sums,
    with_range_bucket,
    with_percent_ranks,
    with_previous_row,
)
from martwright.sources.scratch import materialize, create_small_df
from tests.support import (
    assert_same_rows,
    great_circle_km,
    session_settings,
    sorted_rows,
)


@pytest.fixture(autouse=True)
def many_partitions(spark):
    """Disable AQE partition coalescing so that groups span partitions even on small inputs."""
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a skewed DataFrame with many tied values and some null values.

    A third of the rows have key 7 and a sixth have a null key.
    """
    return materialize(
        spark.range(30_000).selectExpr(
            "id",
            "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 6 > 1 THEN id % 1000 END AS key",
            "CASE WHEN id % 5 = 0 THEN 0 WHEN id % 97 > 0 THEN hash(id) % 5000 END AS value",
        )
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_builtin(spark, skewed, no_broadcast, how):
    dim_df = spark.range(900).selectExpr("int(id % 800) AS key", "id AS detail")
    joined_df = join_dimension(skewed, dim_df, "key", how, spread_by="id")
    assert_same_rows(joined_df, skewed.join(dim_df, "key", how))


def test_salted_join_distributes_hot_keys_across_partitions(
    spark, skewed, no_broadcast
):
    joined_df = join_dimension(
        skewed, spark.range(1000).toDF("key"), "key", "left", spread_by="id"
    )
    partition_sizes = [
        n for _, n in sorted_rows(joined_df.groupBy(spark_partition_id()).count())
    ]
    assert max(partition_sizes) < 0.25 * sum(partition_sizes)


@pytest.mark.parametrize("threshold", ["-1", "100", "8k", "10m"])
@pytest.mark.parametrize("how", ["inner", "left"])
def test_deferred_join_matches_builtin(spark, skewed, how, threshold):
    key = "int(nullif(id % 800, 5)) AS key"
    detail = "if(id % 7 > 0, md5(string(id)), null) detail"
    dim_df = materialize(spark.range(0, 900, 1, 1).selectExpr(key, detail))
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        partial_df, finish_join = join_dimension_deferred(
            skewed, dim_df, "key", how, spread_by="id"
        )
        assert_same_rows(finish_join(partial_df), skewed.join(dim_df, "key", how))


def test_hot_dimension_rows_fit_broadcast_even_when_widest(spark, skewed):
    detail = "if(id < 1000, sha2(string(id), 512), '') AS detail"
    dim_df = materialize(spark.range(0, 10_000, 1, 1).selectExpr("id AS key", detail))
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "16k"}):
        hot_df = get_hot_dimension_rows(dim_df, skewed, "key")
        assert fits_broadcast(hot_df) and not fits_broadcast(dim_df)
    assert (7,) in sorted_rows(hot_df.select("key"))


def test_only_small_dataframes_fit_broadcast(spark):
    assert fits_broadcast(spark.range(1000))
    assert not fits_broadcast(spark.range(10**9))


@pytest.mark.parametrize("by", [["key"], []])
def test_range_bucketed_windows_match_builtin(skewed, by):
    order_by = ["value", "id"]
    bucketed_df = with_range_bucket(skewed, by, order_by)
    assert bucketed_df.filter("key = 7").select(SLICE_COL).distinct().count() > 2
    sums_df = with_running_sums(
        bucketed_df, by, order_by, number=lit(1), total=col("id")
    )
    window = Window.partitionBy(*by).orderBy(*order_by)
    expected_cols = {
        "number": count("*").over(window),
        "total": F.sum("id").over(window),
    }
    assert_same_rows(sums_df.drop(SLICE_COL), skewed.withColumns(expected_cols))
    assert_same_rows(
        with_previous_row(bucketed_df, by, order_by, ["id"]).selectExpr(
            "id", "previous.id AS before"
        ),
        skewed.select("id", lag("id").over(window).alias("before")),
    )


def test_count_distinct_ids_matches_builtin(skewed):
    df = skewed.withColumn("value", expr("if(id % 7 = 0, xxhash64(value), value)"))
    expected_df = df.groupBy("key").agg(count_distinct("value").alias("ids"))
    assert_same_rows(count_distinct_ids(df, ["key"], "value", "ids"), expected_df)


def test_order_statistics_are_exact(skewed):
    df = skewed.filter("value IS NOT NULL")
    percentiles = (1, 37, 50, 100)
    groups = defaultdict(list)
    for key, value in sorted_rows(df.select("key", "value")):
        groups[key].append(value)
    expected = [
        (key, *(v[-(-p * len(v) // 100) - 1] for p in percentiles))
        for key, v in groups.items()
    ]
    positions = {
        f"p{percentile}": quantile_position(percentile, 100)
        for percentile in percentiles
    }
    assert (
        sorted_rows(compute_order_statistics(df, ["key"], "value", positions))
        == expected
    )


def test_percent_ranks_match_builtin(skewed, no_broadcast):
    ranked_df = with_percent_ranks(
        skewed, {"by_value": "value", "by_key": "key"}, spread_by="id"
    )
    expected_cols = {
        f"by_{name}": percent_rank().over(Window.orderBy(asc_nulls_last(name)))
        for name in ("value", "key")
    }
    assert_same_rows(ranked_df, skewed.withColumns(expected_cols))


@pytest.mark.parametrize("batch_rows", ["1", "5", "10000"])
def test_connected_components_of_long_chain_star_and_pairs(spark, batch_rows):
    nodes = random.Random(0).sample(range(-(2**61), 2**61), 1000)
    chain = nodes[:600]
    star = nodes[600:980]
    rest = nodes[980:]
    pairs = list(zip(rest[::2], rest[1::2]))
    edges = [
        *zip(chain, chain[1:]),
        *[(leaf, star[0]) for leaf in star],
        *pairs,
        *pairs,
        (5, 5),
    ]
    components = defaultdict(set)
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows}
    ):
        labels_df = connected_components(
            create_small_df(spark, edges, "a bigint, b bigint")
        )
    for node, component_id in sorted_rows(labels_df):
        components[component_id].add(node)
    assert sorted(map(sorted, components.values())) == sorted(
        map(sorted, [chain, star, *pairs])
    )
    assert all(component_id in members for component_id, members in components.items())


@pytest.mark.parametrize(
    "tile", [3, 12, 256], ids=["tiles and giants", "giants", "neither"]
)
def test_frequent_itemsets_match_brute_force(spark, tile):
    rng = random.Random(tile)
    baskets = [rng.sample(range(12), rng.randint(1, 7)) for _ in range(150)]
    baskets += [rng.sample(range(30), rng.randint(13, 25)) for _ in range(6)]
    baskets += rng.choices(baskets, k=30) + [baskets[-1]]
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    basket_items_df = materialize(
        create_small_df(spark, rows, "basket bigint, item bigint")
    )
    for size, itemsets_df in enumerate(
        find_frequent_itemsets(basket_items_df, 3, 4, tile), 1
    ):
        counts = Counter(
            items for b in baskets for items in combinations(sorted(b), size)
        )
        assert sorted_rows(itemsets_df) == sorted(
            (*items, n) for items, n in counts.items() if n >= 3
        )


def test_frequent_itemsets_with_more_large_baskets_than_bits_per_word(spark):
    rng = random.Random(64)
    baskets = [rng.sample(range(90), rng.randint(10, 12)) for _ in range(200)]
    baskets += [rng.sample(range(90), 3) for _ in range(100)]
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    basket_items_df = materialize(
        create_small_df(spark, rows, "basket bigint, item bigint")
    )
    for size, itemsets_df in enumerate(
        find_frequent_itemsets(basket_items_df, 3, 3, tile=4), 1
    ):
        counts = Counter(
            items for b in baskets for items in combinations(sorted(b), size)
        )
        assert sorted_rows(itemsets_df) == sorted(
            (*items, n) for items, n in counts.items() if n >= 3
        )


def test_large_baskets_are_counted_without_enumerating_pairs(spark):
    items_df = spark.range(100_000).toDF("item")
    basket_items_df = items_df.selectExpr(
        "explode(array(-1, -2, item div 2)) AS basket", "item"
    )
    _, pairs_df = find_frequent_itemsets(
        materialize(basket_items_df), min_baskets=3, max_size=2
    )
    assert sorted_rows(pairs_df) == [
        (item, item + 1, 3) for item in range(0, 100_000, 2)
    ]


def test_duplicate_baskets_are_enumerated_once(spark):
    basket_items_df = materialize(
        spark.range(20 * 50_000).selectExpr("id div 20 basket", "id % 20 item")
    )
    itemsets_df = find_frequent_itemsets(basket_items_df, min_baskets=5, max_size=4)[-1]
    assert sorted_rows(itemsets_df) == [
        (*items, 50_000) for items in combinations(range(20), 4)
    ]


class TestDistances:
    EDGES = [
        (90.0, 0.0),
        (-90.0, 5.0),
        (0.0, 180.0),
        (0.1, -179.9),
        (0.0, 0.0),
        (89.0, 120.0),
    ]

    @pytest.fixture
    def places(self):
        rng = random.Random(0)
        random_coords = [
            (rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(300)
        ]
        points = [
            (n, *coords, n % 3 + 1)
            for n, coords in enumerate(self.EDGES + random_coords)
        ]
        sites = [
            (n, *coords) for n, coords in enumerate(self.EDGES * 2 + random_coords[:20])
        ]
        return points, sites

    @pytest.fixture
    def frames(self, spark, places):
        points, sites = places
        return (
            create_small_df(
                spark, points, "id bigint, lat double, lon double, weight bigint"
            ),
            create_small_df(spark, sites, "site_id bigint, lat double, lon double"),
        )

    @pytest.fixture(params=[1000, 3], ids=["broadcast", "tiled"])
    def site_limit(self, request, monkeypatch):
        monkeypatch.setattr(distances, "MAX_SITES_PER_TASK", request.param)

    def test_mean_distances(self, places, frames, site_limit):
        points, sites = places
        total_weight = sum(w for *_, w in points)
        means = [
            sum(great_circle_km(lat, lon, *site) * w for _, lat, lon, w in points)
            / total_weight
            for _, *site in sites
        ]
        expected = [
            (n, total_weight, pytest.approx(mean, abs=1e-5))
            for n, mean in enumerate(means)
        ]
        assert sorted_rows(distances.compute_mean_distances(*frames)) == expected

    def test_nearest_sites(self, places, frames, site_limit):
        points, sites = places
        result_df = distances.with_nearest_site(*frames).select(
            "id", "distance_km", "site_id"
        )
        nearest = [
            min((great_circle_km(*p[1:3], *s[1:]), s[0]) for s in sites) for p in points
        ]
        expected = [
            (n, pytest.approx(km, abs=1e-8), site)
            for n, (km, site) in enumerate(nearest)
        ]
        assert sorted_rows(result_df) == expected

    @pytest.mark.parametrize("km", [20, 1500, 25_000])
    def test_sites_within_range(self, places, frames, km):
        points, sites = places
        result_df = distances.join_within_distance(
            *frames, km, spread_by=["id"]
        ).select("id", "site_id")
        expected = [
            (p[0], s[0])
            for p in points
            for s in sites
            if great_circle_km(*p[1:3], *s[1:]) <= km
        ]
        assert sorted_rows(result_df) == expected

    def test_haversine_handles_antipodes_and_propagates_nulls(self, frames):
        lat, lon = col("lat"), col("lon")
        antipodal_distance = haversine_km(lat, lon, -lat, lon + 180).alias("opposite")
        null_distance = haversine_km(lat, lon, lit(None), lon).alias("missing")
        for row in frames[0].select(antipodal_distance, null_distance).collect():
            assert tuple(row) == (pytest.approx(20015.087, abs=1e-3), None)
