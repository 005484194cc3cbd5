"""The collaboration graph as two staged tables with numeric ids, shared by the iterative jobs."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinetally.functions.lists import crew_members
from cinetally.operators.joins import lookup_join
from cinetally.storage.workspace import stage


@dataclass(frozen=True)
class Network:
    """The collaboration graph, stored as people and their crew memberships.

    ``people`` has (person, nconst, titles, strength) for every crew member. ``person`` is a
    numeric id with the same sort order as ``nconst``; ``strength`` is the weighted degree.

    ``seats`` is the membership table. It has (crew, size, titles, person, strength) for each member
    of each distinct crew of two or more. Crews with identical members are deduplicated, and
    ``titles`` is their title count.
    """

    people: DataFrame
    seats: DataFrame

    @classmethod
    def from_crew(cls, crew: DataFrame) -> "Network":
        """Build the network from the current crew records."""
        crews = stage(
            crew.groupBy(F.sort_array(crew_members()).alias("members"))
            .agg(F.count("*").alias("titles"))
            .withColumn("crew", F.monotonically_increasing_id())
        )
        memberships = crews.selectExpr(
            "crew", "explode(members) AS nconst", "size(members) AS size", "titles"
        )
        people = stage(
            memberships.groupBy("nconst")
            .agg(
                F.sum("titles").alias("titles"),
                F.expr("sum(titles * (size - 1)) AS strength"),
            )
            .orderBy("nconst")
            .withColumn("person", F.monotonically_increasing_id())
        )
        with_ids = lookup_join(
            memberships.filter("size > 1"), people.drop("titles"), "nconst"
        )
        return cls(people, stage(with_ids.drop("nconst")))

    def follow(self, parent_maps: list[DataFrame]) -> DataFrame:
        """Apply successive (node, parent) mappings and return (person, nconst, group).

        The mappings are composed in reverse order, starting with the last and smallest.
        """
        identity_map = self.people.withColumn("parent", F.col("person"))
        groups = reduce(_compose_parent_maps, reversed([identity_map, *parent_maps]))
        return stage(groups.selectExpr("person", "nconst", "parent AS group"))


def label_groups(people: DataFrame, prefix: str) -> DataFrame:
    """Label each ``nconst`` with its group's smallest id and size, in columns named by ``prefix``."""
    groups = people.groupBy("group").agg(
        F.min("nconst").alias(f"{prefix}_id"), F.count("*").alias(f"{prefix}_size")
    )
    return lookup_join(people.select("nconst", "group"), groups, "group").drop("group")


def _compose_parent_maps(later: DataFrame, earlier: DataFrame) -> DataFrame:
    """Replace each parent in ``earlier`` with its own parent in ``later``, if it has one."""
    parent_to_root = later.selectExpr("node AS parent", "parent AS root")
    joined = lookup_join(earlier, parent_to_root, "parent", "left")
    return joined.withColumn("parent", F.coalesce("root", "parent")).drop("root")
