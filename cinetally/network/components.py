"""Connected components by iterative graph contraction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinetally.network.graph import Network, label_groups
from cinetally.operators.joins import lookup_join
from cinetally.storage.workspace import delete_staged, stage, stage_with_count

# Reusing a seed for several iterations lets a low-hash node keep absorbing its neighbours.
# Reseeding periodically prevents an unfavourable ordering from slowing convergence for long.
PASSES_PER_SEED = 8


def connected_components(network: Network) -> DataFrame:
    """Label each person with their connected component's smallest member id and its size.

    Each crew is represented as a star around one member. In each iteration, every node merges
    towards its lowest-hash neighbour. This shrinks the graph by a constant factor, so the iteration
    count is logarithmic even for long chains, and each iteration processes less data.
    """
    star_edges = network.seats.selectExpr(
        "min(person) OVER (PARTITION BY crew) AS a", "person AS b"
    )
    edges, edge_count = _stage_edges(star_edges)
    merges = []
    while edge_count:
        parents = stage(_find_parents(edges, seed=len(merges) // PASSES_PER_SEED))
        merges.append(parents)
        previous_edges = edges
        for endpoint in ("a", "b"):
            edges = lookup_join(
                edges, parents.toDF(endpoint, f"parent_{endpoint}"), endpoint
            )
        edges, edge_count = _stage_edges(
            edges.selectExpr("parent_a AS a", "parent_b AS b")
        )
        delete_staged(previous_edges)
    return label_groups(network.follow(merges), "component")


def _find_parents(edges: DataFrame, seed: int) -> DataFrame:
    """Return (node, parent) by hopping twice to the lowest-hash neighbour, self included."""
    min_hash_endpoint = (
        f"if(xxhash64(a, {seed}) < xxhash64(b, {seed}), a, b) AS first_end"
    )
    next_hops = (
        edges.selectExpr(min_hash_endpoint, "explode(array(a, b)) AS node")
        .filter(
            "node IS NOT NULL"
        )  # Spark would infer this on one join side only and scan twice.
        .groupBy("node")
        .agg(F.expr(f"min_by(first_end, xxhash64(first_end, {seed})) AS step"))
    )
    return lookup_join(next_hops, next_hops.toDF("step", "parent"), "step").select(
        "node", "parent"
    )


def _stage_edges(pairs: DataFrame) -> tuple[DataFrame, int]:
    edges = pairs.filter("a <> b").selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
    return stage_with_count(edges.distinct())
