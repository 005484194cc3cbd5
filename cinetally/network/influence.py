"""Weighted PageRank over the collaboration network."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinetally.network.blocks import aggregate_over_crew, seat_blocks
from cinetally.network.graph import Network
from cinetally.storage.workspace import delete_staged, stage

# How often, in iterations, the ranks are staged to truncate their lineage.
STAGING_INTERVAL = 4

# Number of membership rows a task sorts at a time. Each has only a few numeric columns.
MEMBERSHIPS_PER_BLOCK = 500_000


def page_rank(
    network: Network, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank (``influence``) for non-isolated people, weighting edges by shared titles.

    A person contributes the same amount to each collaborator per shared title, so the inflow from
    a crew is the sum of its members' contributions minus the recipient's own. An iteration
    therefore costs one row per membership rather than per edge. Only the ranks and inflows are
    shuffled, not the memberships.
    """
    connected_people = network.people.filter("strength > 0")
    uniform_rank = 1 / max(connected_people.count(), 1)
    ranks = connected_people.select("person", F.lit(uniform_rank).alias("influence"))
    contribution = F.col("influence") / F.col("strength")
    inflow = F.col("titles") * (aggregate_over_crew(F.sum("share")) - F.col("share"))
    influence = ((1 - damping) * uniform_rank + damping * F.col("inflow")).alias(
        "influence"
    )
    previous_staged = []
    with seat_blocks(network, MEMBERSHIPS_PER_BLOCK) as blocks:
        for iteration in range(1, iterations + 1):
            memberships = (
                blocks.to_seats(ranks)
                .withColumn("share", contribution)
                .withColumn("inflow", inflow)
            )
            ranks = blocks.to_people(memberships, "inflow", F.sum).select(
                "person", influence
            )
            if iteration % STAGING_INTERVAL == 0 or iteration == iterations:
                ranks = stage(ranks)
                delete_staged(*previous_staged)
                previous_staged = [ranks]
    return connected_people.join(ranks, "person").select("nconst", "influence")
