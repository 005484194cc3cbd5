"""Entity resolution for people who were entered under multiple ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinetally.network.components import connected_components
from cinetally.network.graph import Network
from cinetally.operators.joins import lookup_join, join_shared_groups, tiled_join
from cinetally.operators.titles import per_member
from cinetally.quality.similar_names import find_similar_people
from cinetally.sources.catalog import TABLE_EXTENSION
from cinetally.sources.schemas import CREW, PEOPLE
from cinetally.storage.versions import VersionedFolder
from cinetally.storage.workspace import stage


def consolidate_people(
    people: DataFrame, crew: DataFrame, target: VersionedFolder
) -> DataFrame:
    """Deduplicate people and publish the ``id_map`` with the updated people and crew tables.

    Two current people match if they have the same birth year, their names are within edit distance
    1, and they share a crew or a collaborator. Matches are grouped transitively, and each group's
    smallest id survives. Returns each id with its surviving id, the group size and the group's
    title count.
    """
    people, crew = stage(people), stage(crew)
    matches = _find_connected_pairs(
        find_similar_people(people), Network.from_crew(crew)
    )
    match_edges = matches.selectExpr(
        "array(nconst_a) AS directors", "array(nconst_b) AS writers"
    )
    id_map = stage(
        people.join(
            connected_components(Network.from_crew(match_edges)), "nconst", "left"
        ).selectExpr(
            "nconst",
            "coalesce(component_id, nconst) AS surviving_nconst",
            "coalesce(component_size, 1) AS group_size",
        )
    )
    merged_ids = id_map.filter("nconst <> surviving_nconst")
    survivors = people.join(merged_ids, "nconst", "left_anti").select(*people.columns)
    people_table, crew_table = (
        f"{table.name}{TABLE_EXTENSION}" for table in (PEOPLE, CREW)
    )
    tables = {
        "id_map": id_map,
        people_table: survivors,
        crew_table: _remap_crew_ids(crew, merged_ids),
    }

    credits = per_member(target.publish(**tables)[crew_table])
    title_counts = credits.groupBy(F.col("nconst").alias("surviving_nconst")).count()
    with_counts = lookup_join(id_map, title_counts, "surviving_nconst", "left")
    return with_counts.select(
        *id_map.columns, F.zeroifnull("count").alias("title_count")
    )


def _find_connected_pairs(pairs: DataFrame, network: Network) -> DataFrame:
    """Return the (nconst_a, nconst_b) pairs sharing a crew or a collaborator. Pairs may repeat."""
    for side in ("a", "b"):
        person_ids = network.people.selectExpr(
            f"nconst AS nconst_{side}", f"person AS {side}"
        )
        pairs = lookup_join(pairs, person_ids, f"nconst_{side}")
    pairs = stage(pairs.select("a", "b", "nconst_a", "nconst_b"))
    memberships = network.seats.selectExpr("person AS member", "crew")
    direct_matches = stage(
        join_shared_groups(pairs, memberships.toDF("member", "group"))
        .drop("group")
        .distinct()
    )

    # Limit the collaborator join to unmatched pairs, and to collaborators in more than one crew.
    unmatched_pairs = pairs.join(direct_matches, ["a", "b"], "left_anti")
    candidates = unmatched_pairs.selectExpr("explode(array(a, b)) AS member").distinct()
    multi_crew_members = memberships.groupBy("member").count().filter("count > 1")
    candidate_crews = stage(lookup_join(memberships, candidates, "member", "left_semi"))
    collaborator_crews = stage(
        lookup_join(memberships, multi_crew_members, "member", "left_semi")
    ).toDF("group", "crew")
    collaborators = stage(
        tiled_join(candidate_crews, collaborator_crews, "crew")
        .select("member", "group")
        .distinct()
    )
    return direct_matches.unionByName(
        join_shared_groups(unmatched_pairs, collaborators).drop("group")
    )


def _remap_crew_ids(crew: DataFrame, merged_ids: DataFrame) -> DataFrame:
    """Replace merged ids with their surviving ids and deduplicate the affected crew lists."""
    id_mapping = F.map_from_entries(
        F.collect_list(F.struct("nconst", "surviving_nconst"))
    )
    changes_by_title = lookup_join(per_member(crew), merged_ids, "nconst").groupBy(
        "tconst"
    )
    remapped_cols = {
        name: F.expr(
            f"if(moves IS NULL, {name}, "
            f"array_distinct(transform({name}, id -> coalesce(try_element_at(moves, id), id))))"
        )
        for name in CREW.list_columns
    }
    with_mapping = crew.join(
        changes_by_title.agg(id_mapping.alias("moves")), "tconst", "left"
    )
    return with_mapping.withColumns(remapped_cols).select(*crew.columns)
