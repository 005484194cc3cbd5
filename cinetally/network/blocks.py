"""Cached, partitioned crew memberships for iterative message passing between people and crews.

Crews are partitioned into blocks, mostly co-locating those that share members. A value is sent once
to each block containing its person, and one result is sent back, however many memberships the
person has there. All per-crew computation is local to the crew's block.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinetally.network.graph import Network
from cinetally.operators.joins import lookup_join
from cinetally.storage.workspace import delete_staged, stage

# To avoid partition skew, crews are not co-located around anyone with a higher weighted degree.
MAX_ANCHOR_STRENGTH = 1_000


@dataclass(frozen=True)
class MembershipBlocks:
    """A network's crew memberships in ``count`` cached partitions.

    ``seats`` holds the memberships as (block, crew, titles, person, strength), and ``routes`` is
    the routing table of their distinct (person, block) pairs.
    """

    seats: DataFrame
    routes: DataFrame
    count: int

    def to_seats(self, values: DataFrame) -> DataFrame:
        """Join each membership to its ``person``'s row in ``values``."""
        routed = values.repartition(self.count, "person").join(
            self.routes.hint("merge"), "person"
        )
        messages = routed.repartitionById(self.count, "block")
        return self.seats.join(messages.hint("merge"), ["person", "block"])

    def to_people(
        self, memberships: DataFrame, column: str, agg_func: Callable[[str], Column]
    ) -> DataFrame:
        """Aggregate ``column`` per person with ``agg_func``, pre-aggregating within each block."""
        agg_expr = agg_func(column).alias(column)
        partials = memberships.groupBy("person", "block").agg(agg_expr).drop("block")
        return (
            partials.repartition(self.count, "person").groupBy("person").agg(agg_expr)
        )


def aggregate_over_crew(aggregate: Column) -> Column:
    """Apply ``aggregate`` over each membership's crew. Needs no shuffle on ``MembershipBlocks``."""
    return aggregate.over(Window.partitionBy("crew", "block"))


@contextmanager
def seat_blocks(network: Network, block_seats: int) -> Iterator[MembershipBlocks]:
    """Yield cached blocks averaging at most ``block_seats`` memberships each.

    Stage any result that must outlive the context.
    """
    num_blocks = _choose_block_count(network.seats, block_seats)
    crews = _partition_crews(network.seats, num_blocks)
    # Partition by id rather than hash so that joins on additional keys do not reshuffle.
    memberships = (
        crews.repartitionById(num_blocks, "block")
        .select("block", "crew", "titles", F.inline("members"))
        .sortWithinPartitions("person", "block")
        .persist()
    )
    routes = memberships.select("person", "block").distinct()
    routes = (
        routes.repartition(num_blocks, "person")
        .sortWithinPartitions("person")
        .persist()
    )
    try:
        routes.count()  # The planner only uses a cache's partitioning once it is materialized.
        yield MembershipBlocks(memberships, routes, num_blocks)
    finally:
        routes.unpersist()
        memberships.unpersist()
        delete_staged(crews)


def _choose_block_count(memberships: DataFrame, block_seats: int) -> int:
    """Return a multiple of the core count, or fewer if blocks would be under a quarter full."""
    cores = memberships.sparkSession.sparkContext.defaultParallelism
    full_blocks = memberships.count() / block_seats
    # Use at least two blocks: Spark would reshuffle a single partition for every join.
    return max(min(cores * ceil(full_blocks / cores), ceil(4 * full_blocks)), 2)


def _partition_crews(memberships: DataFrame, num_blocks: int) -> DataFrame:
    """Assign each crew to a block and return the staged (block, crew, titles, members).

    A crew's *anchor* is its highest-strength member not exceeding ``MAX_ANCHOR_STRENGTH``. A
    person's *leader* is the most frequent anchor of their crews, excluding themselves. Crews are
    hash-partitioned by their anchor's leader, falling back to the anchor and then the crew id.
    """
    member = F.struct("strength", "person")
    anchor = F.max(F.when(F.col("strength") <= MAX_ANCHOR_STRENGTH, member))[
        "person"
    ].alias("anchor")
    members = F.collect_list(member).alias("members")
    crews = stage(memberships.groupBy("crew", "titles").agg(members, anchor))
    leaders = (
        crews.selectExpr("anchor AS leader", "explode(members.person) AS person")
        .filter("person <> leader")
        .groupBy("person", "leader")
        .count()
        .groupBy(F.expr("person AS anchor"))
        .agg(F.max(F.struct("count", "leader"))["leader"].alias("leader"))
    )
    block = F.pmod(
        F.xxhash64(F.coalesce("leader", "anchor", "crew")), F.lit(num_blocks)
    ).cast("int")
    crews_with_leader = lookup_join(crews, leaders, "anchor", "left")
    assigned = stage(
        crews_with_leader.select(block.alias("block"), "crew", "titles", "members")
    )
    delete_staged(crews)
    return assigned
