"""A compact representation of the network's distinct edges that avoids expanding large crews.

People who belong to exactly the same large crews form a *cohort* (the ``circle`` column). They have
the same collaborators through those crews, so these edges are stored between cohorts. A crew of 300
that overlaps with few others then takes a handful of cohorts instead of 44,850 pairs. Only edges
not covered by a large crew are stored between people.

A cohort's largest crew is its *primary crew* (the ``house`` column). People with the same primary
crew form a clique, so only edges between cohorts with different primary crews are materialized.
The cost of a crew that splits into many cohorts is thus still bounded by its member count.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinetally.network.graph import Network
from cinetally.operators.joins import lookup_join, self_join, suffix_columns, tiled_join
from cinetally.storage.workspace import stage

# Crews up to this size are expanded into pairs, at fewer than this many rows per membership.
MAX_SMALL_CREW_SIZE = 8

_COHORT_PAIR_COLUMNS = ["circle_a", "circle_b"]


@dataclass(frozen=True)
class Links:
    """The network's edges as two disjoint sets: large-crew edges and direct edges.

    ``members`` has (person, circle, house) for the people in large crews. ``touching`` has
    (circle_a, house_a, circle_b, house_b), in both directions, for adjacent cohorts: those that
    share a large crew but have different primary crews.

    ``pairs`` has (person, circle, house) for endpoints a and b of each remaining, *direct* edge,
    with the smaller person id first. ``circle`` and ``house`` are null for people in no large crew.
    """

    members: DataFrame
    touching: DataFrame
    pairs: DataFrame

    @classmethod
    def from_network(
        cls, network: Network, max_small_size: int = MAX_SMALL_CREW_SIZE
    ) -> "Links":
        large_crews = network.seats.filter(f"size > {max_small_size}")
        members = stage(_assign_cohorts(large_crews))
        crew_cohorts = (
            lookup_join(large_crews, members, "person")
            .select("crew", "circle", "house")
            .distinct()
        )
        cohort_edges = stage(
            _symmetrize_pairs(
                pair_across_primary_crews(crew_cohorts, "crew"), "circle", "house"
            ).distinct()
        )

        small_crews = network.seats.filter(f"size <= {max_small_size}").select(
            "crew", "person"
        )
        pairs = self_join(lookup_join(small_crews, members, "person", "left"), "crew")
        pairs = pairs.filter("person_a < person_b").drop("crew").distinct()
        return cls(
            members, cohort_edges, _exclude_large_crew_pairs(pairs, cohort_edges)
        )

    def direct(self) -> DataFrame:
        """Return the direct edges (``pairs``) in both directions."""
        return _symmetrize_pairs(self.pairs, "person", "circle", "house")

    def circles(self) -> DataFrame:
        """Return (circle, house, size, at_home, around) for each cohort.

        ``size`` counts its members, ``at_home`` counts the people with the same primary crew, and
        ``around`` is ``at_home`` plus the people in adjacent cohorts.
        """
        sizes = self.members.groupBy("circle", "house").agg(F.count("*").alias("size"))
        primary_crew_counts = self.members.groupBy("house").agg(
            F.count("*").alias("at_home")
        )
        adjacent_counts = (
            lookup_join(
                self.touching,
                sizes.selectExpr("circle AS circle_b", "size"),
                "circle_b",
            )
            .groupBy(F.col("circle_a").alias("circle"))
            .agg(F.sum("size").alias("abroad"))
        )
        counts = lookup_join(sizes, primary_crew_counts, "house").join(
            adjacent_counts, "circle", "left"
        )
        return counts.selectExpr(
            *sizes.columns, "at_home", "at_home + zeroifnull(abroad) around"
        )

    def collaborators(self) -> DataFrame:
        """Return the degree of each non-isolated person as (person, collaborators)."""
        via_large_crews = self.per_member(
            self.circles().selectExpr("circle", "around - 1 AS amount")
        )
        direct = self.direct().selectExpr("person_a AS person", "1 AS amount")
        return (
            via_large_crews.union(direct)
            .groupBy("person")
            .agg(F.sum("amount").alias("collaborators"))
        )

    def per_member(self, cohort_amounts: DataFrame) -> DataFrame:
        """Expand each cohort's (circle, amount) into one (person, amount) row per member."""
        return lookup_join(self.members, cohort_amounts, "circle").select(
            "person", "amount"
        )

    def strangers(self, df: DataFrame) -> DataFrame:
        """Keep the rows where ``person_a`` and ``person_b`` differ and share no edge."""
        ordered = df.filter("person_a <> person_b").selectExpr(
            "*",
            "least(person_a, person_b) AS low",
            "greatest(person_a, person_b) AS high",
        )
        direct_edges = self.pairs.selectExpr("person_a AS low", "person_b AS high")
        remaining = ordered.join(direct_edges, ["low", "high"], "left_anti")
        for side in ("a", "b"):
            remaining = lookup_join(
                remaining, suffix_columns(self.members, side), f"person_{side}", "left"
            )
        return _exclude_large_crew_pairs(remaining, self.touching).select(*df.columns)


def pair_across_primary_crews(df: DataFrame, key: str) -> DataFrame:
    """Return each unordered pair (a, b) of rows with the same ``key`` and a different ``house``.

    Rows in a key's most frequent primary crew are never compared with each other.
    """
    df = stage(df)
    most_frequent = F.max_by("house", F.struct("count", "house")).alias("house")
    dominant_crews = df.groupBy(key, "house").count().groupBy(key).agg(most_frequent)
    non_dominant = stage(lookup_join(df, dominant_crews, [key, "house"], "left_anti"))
    annotated = lookup_join(df, dominant_crews.toDF(key, "host"), key)
    pairs = tiled_join(
        suffix_columns(non_dominant, "a", key),
        suffix_columns(annotated, "b", key, "host"),
        key,
    )
    return pairs.filter("house_b = host OR house_a < house_b").drop("host")


def _symmetrize_pairs(pairs: DataFrame, *columns: str) -> DataFrame:
    a, b = (", ".join(f"{column}_{side}" for column in columns) for side in "ab")
    return pairs.selectExpr(f"stack(2, {a}, {b}, {b}, {a}) AS ({a}, {b})")


def _exclude_large_crew_pairs(pairs: DataFrame, cohort_edges: DataFrame) -> DataFrame:
    """Drop pairs that share a large crew. Only pairs across primary crews need a lookup."""
    pairs = stage(pairs)
    non_adjacent = lookup_join(
        pairs.filter("house_a <> house_b"),
        cohort_edges,
        _COHORT_PAIR_COLUMNS,
        "left_anti",
    )
    return pairs.filter("house_a IS NULL OR house_b IS NULL").unionByName(
        stage(non_adjacent)
    )


def _assign_cohorts(large_crew_memberships: DataFrame) -> DataFrame:
    """Assign each person a cohort and a primary crew, returning (person, circle, house).

    ``circle`` is the cohort's smallest person id and ``house`` is the id of its largest crew. Crew
    sets are compared by count, largest crew and a 128-bit digest, which avoids collecting all of a
    person's crews into one row.
    """
    signature_exprs = {
        "crews": "count(*)",
        "house": "max_by(crew, struct(size, crew))",
        "digest_high": "bit_xor(xxhash64(1, crew))",
        "digest_low": "bit_xor(xxhash64(2, crew))",
    }
    signatures = large_crew_memberships.groupBy("person").agg(
        *[F.expr(aggregate).alias(name) for name, aggregate in signature_exprs.items()]
    )
    cohorts = signatures.groupBy(*signature_exprs).agg(F.min("person").alias("circle"))
    return lookup_join(signatures, cohorts, list(signature_exprs)).select(
        "person", "circle", "house"
    )
