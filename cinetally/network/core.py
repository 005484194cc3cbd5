"""Compute the network's k-core by iteratively peeling low-degree nodes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinetally.network.graph import Network
from cinetally.network.links import MAX_SMALL_CREW_SIZE, Links
from cinetally.operators.joins import broadcast_if_small, lookup_join
from cinetally.storage.workspace import delete_staged, stage, stage_with_count


def find_k_core(network: Network, min_collaborators: int = 6) -> DataFrame:
    """Return the largest set of people who each have at least ``min_collaborators`` within it.

    Members of a crew larger than that are guaranteed to be in the core (``safe``) and skip peeling.
    Among the rest, nodes whose degree is too low are iteratively removed along with their edges.
    """
    links = Links.from_network(network, max(MAX_SMALL_CREW_SIZE, min_collaborators))
    known_core = stage(
        network.seats.filter(f"size > {min_collaborators}").select("person").distinct()
    )
    edges = links.direct().selectExpr("person_a AS person", "person_b AS other")

    # An edge to a known core node is only removed with its source, so model it as a self-loop.
    candidate_edges = lookup_join(edges, known_core, "person", "left_anti")
    flagged_edges = lookup_join(
        candidate_edges,
        known_core.selectExpr("person AS other", "true safe"),
        "other",
        "left",
    )
    weighted_edges = flagged_edges.groupBy(
        "person", F.expr("if(safe, person, other) AS other")
    ).count()
    core = stage(
        _peel_low_degree_nodes(weighted_edges, min_collaborators)
        .select("person")
        .distinct()
        .union(known_core)
    )

    non_core_degrees = (
        lookup_join(edges, core.toDF("other"), "other", "left_anti")
        .groupBy("person")
        .count()
    )
    members = (
        links.collaborators()
        .join(core, "person")
        .join(non_core_degrees, "person", "left")
    )
    return network.people.join(members, "person").selectExpr(
        "nconst",
        "collaborators - zeroifnull(count) AS core_collaborators",
        "collaborators",
    )


def _peel_low_degree_nodes(edges: DataFrame, min_degree: int) -> DataFrame:
    """Drop the (person, other, count) edges of nodes below ``min_degree`` until convergence."""
    edges, edge_count = stage_with_count(edges)
    while True:
        degrees = edges.groupBy("person").agg(F.sum("count").alias("total"))
        retained_nodes = broadcast_if_small(
            degrees.filter(f"total >= {min_degree}").select("person"), edge_count
        )
        previous_edges, previous_count = edges, edge_count
        for endpoint in ("person", "other"):
            edges = lookup_join(
                edges, retained_nodes.toDF(endpoint), endpoint, "left_semi"
            )
        edges, edge_count = stage_with_count(edges)
        delete_staged(previous_edges)
        if edge_count == previous_count:
            return edges
