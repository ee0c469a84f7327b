"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each node merges into the lowest-hash node that any task finds it connected to, whose hash is no
higher than that of any direct neighbour. For any graph, this removes a constant fraction of the
nodes on average, so even a long chain needs only a logarithmic number of iterations, each over
a smaller graph than the last.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, greatest, least, lit, min_by, xxhash64

from martwright.kernels.graphs import offer_leaders
from martwright.operators.joins import join_dimension
from martwright.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label the components of an undirected graph with ``bigint`` endpoints ``a`` and ``b``.

    Returns ``node`` and ``component``, the id of a representative node. Nodes that have only
    self-loops are excluded.
    """
    graph = _deduplicate_edges(edges)
    leader_mappings = []
    while not graph.isEmpty():
        leader_mappings.append(
            materialize(_assign_leaders(graph, seed=len(leader_mappings)))
        )
        graph = _deduplicate_edges(_contract_edges(graph, leader_mappings[-1]))

    labels = (leader_mappings.pop() if leader_mappings else graph).toDF(
        "node", "component"
    )
    for leaders in reversed(leader_mappings):
        leader_labels = labels.withColumnRenamed("node", "leader")
        joined_df = join_dimension(
            leaders, leader_labels, "leader", "left", spread_by="node"
        )
        labels = materialize(
            joined_df.select("node", coalesce("component", "leader").alias("component"))
        )
    return labels


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Remove duplicate undirected edges and self-loops."""
    non_loop_edges = edges.filter(col("a") != col("b"))
    canonical_edges = non_loop_edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    return materialize(canonical_edges.distinct())


def _assign_leaders(graph: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` to the ``leader`` it merges into."""
    # Hashing a single 64-bit value is one-to-one, so node hashes cannot collide.
    hashed_edges = graph.withColumns(
        {f"draw_{endpoint}": xxhash64(lit(seed), endpoint) for endpoint in "ab"}
    )
    candidates = hashed_edges.mapInArrow(
        offer_leaders, "node bigint, leader bigint, draw bigint"
    )
    return candidates.groupBy("node").agg(min_by("leader", "draw").alias("leader"))


def _contract_edges(graph: DataFrame, leaders: DataFrame) -> DataFrame:
    """Replace both endpoints of each edge with their leaders."""
    with_leader_a = join_dimension(
        graph, leaders.toDF("a", "leader_a"), "a", spread_by="b"
    )
    with_leaders = join_dimension(
        with_leader_a, leaders.toDF("b", "leader_b"), "b", spread_by="a", probe=graph
    )
    return with_leaders.select(col("leader_a").alias("a"), col("leader_b").alias("b"))
