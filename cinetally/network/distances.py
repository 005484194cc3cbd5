"""Graph distances between people: exact degrees of separation and estimated reach."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinetally.network.blocks import aggregate_over_crew, seat_blocks
from cinetally.network.graph import Network
from cinetally.operators.joins import broadcast_if_small, lookup_join
from cinetally.operators.unions import stack
from cinetally.storage.workspace import stage, stage_with_metrics

# Compact the BFS levels into one table whenever there are this many, to keep the query plan small.
MAX_LEVEL_TABLES = 32

# Memberships sorted per task. Each carries a sketch of about a kilobyte.
SKETCH_MEMBERSHIPS_PER_BLOCK = 100_000


def distances_from_top_person(network: Network) -> DataFrame:
    """Return each person's shortest-path distance from the person with the most titles.

    ``via_nconst`` is the smallest-id collaborator who is one hop closer. Both columns are null for
    unreachable people. The search is breadth-first and has no depth limit.
    """
    source = network.people.orderBy(F.desc("titles"), "person").limit(1)
    level = source.selectExpr("person", "strength", "bigint(NULL) AS via")
    levels, recent_frontiers = [], []
    for distance in count():
        frontier, metrics = stage_with_metrics(level, links=F.sum("strength"))
        levels.append(frontier.withColumn("distance", F.lit(distance)))
        if not metrics["links"]:
            break
        if len(levels) == MAX_LEVEL_TABLES:
            levels = [stage(stack(levels))]
        # An already visited neighbour can only be in the current or previous frontier.
        recent_frontiers = [*recent_frontiers[-1:], frontier]
        level = _expand_frontier(network.seats, frontier, metrics["links"])
        level = level.join(stack(recent_frontiers), "person", "left_anti")
    predecessors = network.people.selectExpr("person AS via", "nconst AS via_nconst")
    visited = lookup_join(stack(levels), predecessors, "via", "left")
    return network.people.join(visited, "person", "left").select(
        "nconst", "distance", "via_nconst"
    )


def estimated_reach(
    network: Network, hops: int = 3, precision_bits: int = 10
) -> DataFrame:
    """Estimate how many people are within ``hops`` edges of each person, including themselves.

    Each person has a HyperLogLog sketch of the people reached so far. Each hop unions the sketches
    per crew and then per person. The standard error is 1.04 / sqrt(2 ** precision_bits), 3.3% by
    default.

    Per-crew unions are block-local, so a sketch is shuffled once per block, not per membership.
    """
    with seat_blocks(network, SKETCH_MEMBERSHIPS_PER_BLOCK) as blocks:
        memberships, sketch_agg = blocks.seats, F.hll_sketch_agg(
            "person", precision_bits
        )
        for _ in range(hops):
            crew_sketches = memberships.withColumn(
                "sketch", aggregate_over_crew(sketch_agg)
            )
            person_sketches = blocks.to_people(crew_sketches, "sketch", F.hll_union_agg)
            memberships, sketch_agg = blocks.to_seats(person_sketches), F.hll_union_agg(
                "sketch"
            )
        estimates = stage(
            person_sketches.select(
                "person", F.hll_sketch_estimate("sketch").alias("reach")
            )
        )
    reach = F.coalesce("reach", F.lit(1)).alias("reach")
    return network.people.join(estimates, "person", "left").select("nconst", reach)


def _expand_frontier(
    memberships: DataFrame, frontier: DataFrame, total_strength: int
) -> DataFrame:
    """Return everyone sharing a crew with a frontier member, with the smallest such id as ``via``.

    ``total_strength`` is an upper bound on the frontier's crew count, so a small frontier costs two
    scans of the memberships and does not shuffle them.
    """
    frontier_memberships = memberships.join(frontier, "person", "left_semi")
    crews = broadcast_if_small(
        frontier_memberships.groupBy("crew").agg(F.min("person").alias("via")),
        total_strength,
    )
    return (
        memberships.join(crews, "crew")
        .groupBy("person", "strength")
        .agg(F.min("via").alias("via"))
    )
