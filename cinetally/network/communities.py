"""Detect communities of people who mostly work with each other."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinetally.network.graph import Network, label_groups
from cinetally.operators.joins import lookup_join
from cinetally.storage.workspace import delete_staged, stage, stage_with_metrics

# Default minimum fraction of a community's collaboration weight that must be internal.
MIN_COHESION = 2 / 3

# Weights are stored as integer millionths of a title, so that sums and ties are exact.
WEIGHT_SCALE = 1_000_000


def detect_communities(
    network: Network, min_cohesion: float = MIN_COHESION
) -> DataFrame:
    """Label each person with their community's smallest member id and its size."""
    return label_groups(assign_communities(network, min_cohesion), "community")


def assign_communities(
    network: Network, min_cohesion: float = MIN_COHESION
) -> DataFrame:
    """Return (person, nconst, group), with at least ``min_cohesion`` of each group's weight internal.

    On each title, a person's one unit of collaboration weight is split among the rest of the crew.
    Groups start as singletons. In each iteration, every group below the threshold merges with its
    most strongly connected neighbour. Merges go towards the higher-volume group, which guarantees
    termination; crews contained in one group are dropped, so each iteration processes less data.

    Unlike modularity, cohesion does not depend on the size of the whole network, so small teams
    are still resolved in a very large catalogue.
    """
    memberships = network.seats.selectExpr(
        "crew", "person AS node", "1 AS members", "size", "titles"
    )
    nodes = memberships.groupBy("node").agg(F.sum("titles").alias("volume"))
    merges, stale_tables = [], []
    while True:
        choices, metrics = stage_with_metrics(
            _choose_merge_targets(memberships, nodes, min_cohesion),
            moving=F.count("target"),
        )
        if not metrics["moving"]:
            delete_staged(choices, *stale_tables)
            return network.follow(merges)
        parents = stage(_resolve_parents(choices))
        merges.append(parents.drop("volume"))
        nodes = parents.groupBy(F.expr("parent AS node")).agg(
            F.sum("volume").alias("volume")
        )
        memberships = stage(
            lookup_join(memberships, merges[-1], "node")
            .groupBy("crew", F.expr("parent AS node"), "size", "titles")
            .agg(F.sum("members").alias("members"))
            .filter("members < size")
        )
        delete_staged(choices, *stale_tables)
        stale_tables = [memberships]


def _choose_merge_targets(
    memberships: DataFrame, nodes: DataFrame, min_cohesion: float
) -> DataFrame:
    """Return (node, volume, target), where the merge target is null for cohesive groups.

    Within a crew, each group contributes edge weight (``pull``) towards the largest other group.
    """
    crew_window = Window.partitionBy("crew").orderBy(
        F.desc("members"), F.desc("volume"), "node"
    )
    group = F.struct("node", "members", "volume")
    second_largest = F.when(
        F.row_number().over(crew_window) == 1, F.lead(group).over(crew_window)
    )
    edge_weights = (
        lookup_join(memberships, nodes, "node")
        .withColumn("other", second_largest.otherwise(F.first(group).over(crew_window)))
        .withColumn("share", F.expr(f"{WEIGHT_SCALE} * titles * members / (size - 1)"))
        .groupBy(
            "node",
            F.expr("other.node AS target"),
            F.expr("other.volume AS target_volume"),
        )
        .agg(
            F.expr("sum(bigint(share * other.members)) AS pull"),
            F.expr("sum(bigint(share * (size - members))) AS outside"),
        )
    )
    best_targets = edge_weights.groupBy("node").agg(
        F.max(F.struct("pull", "target_volume", "target"))["target"].alias("target"),
        F.sum("outside").alias("outside"),
    )
    needs_merge = F.col("outside") > (1 - min_cohesion) * WEIGHT_SCALE * F.col("volume")
    return nodes.join(best_targets, "node", "left").select(
        "node", "volume", F.when(needs_merge, F.col("target")).alias("target")
    )


def _resolve_parents(choices: DataFrame) -> DataFrame:
    """Return (node, volume, parent), choosing among the node, its target and its target's target.

    Cohesive groups take priority, followed by higher volume and then higher node id.
    """
    priority = "struct(target IS NULL AS cohesive, volume, node)"
    next_hops = choices.selectExpr(
        "node AS step", "target AS next_step", f"{priority} AS firmness"
    )
    paths = choices.selectExpr(
        "node", "volume", "target AS step", f"{priority} AS firmest"
    )
    for _ in range(2):
        paths = lookup_join(paths, next_hops, "step", "left").selectExpr(
            "node",
            "volume",
            "next_step AS step",
            "greatest(firmest, firmness) AS firmest",
        )
    return paths.selectExpr("node", "volume", "firmest.node AS parent")
