"""Exact triangle counts and clustering coefficients.

Each edge of a triangle is either direct or lies within a large crew, and the four combinations are
counted separately. Large-crew edges are counted between cohorts and weighted by cohort size, and
those within one primary crew are counted in closed form, so the millions of triangles inside a
large crew are never enumerated.

Every ``amount`` is a count of closed walks of length three from a vertex, two per triangle.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinetally.network.graph import Network
from cinetally.network.links import Links, pair_across_primary_crews
from cinetally.operators.joins import lookup_join, self_join, join_shared_groups
from cinetally.operators.unions import stack
from cinetally.storage.workspace import stage


def clustering_coefficients(network: Network, links: Links) -> DataFrame:
    """Compute each person's degree, triangle count and local clustering coefficient."""
    cohorts = stage(links.circles())
    edges_to_cohorts = stage(links.direct().filter("circle_b IS NOT NULL"))
    walks = stack(
        [
            _count_with_no_direct_edges(links, cohorts),
            _count_with_one_direct_edge(links, cohorts, edges_to_cohorts),
            _count_with_two_direct_edges(links, edges_to_cohorts),
            _count_with_three_direct_edges(links),
        ]
    )
    triangles = walks.groupBy("person").agg(F.expr("sum(amount) div 2 AS triangles"))
    return (
        network.people.join(links.collaborators(), "person", "left")
        .join(triangles, "person", "left")
        .fillna(0, ["collaborators", "triangles"])
        .selectExpr(
            "nconst",
            "collaborators",
            "triangles",
            "try_divide(2 * triangles, double(collaborators) * (collaborators - 1)) AS clustering",
        )
    )


def _count_with_no_direct_edges(links: Links, cohorts: DataFrame) -> DataFrame:
    """Count closed walks over large-crew edges, excluding the 3 * around - 2 with a self-loop."""
    one_crew_walks = cohorts.selectExpr(
        "circle", "at_home * at_home - 3 * around + 2 AS amount"
    )

    # Any two neighbours of a vertex (the apex) that share a primary crew form a triangle's base.
    edges = stage(
        _with_cohort_size(
            _with_cohort_size(links.touching, cohorts, "circle_a"), cohorts, "circle_b"
        )
    )
    neighbour_counts = edges.groupBy("circle_a", "house_b").agg(
        F.sum("size_circle_b").alias("reached")
    )
    apex_walks = neighbour_counts.selectExpr(
        "circle_a AS circle", "reached * reached AS amount"
    )
    base_walks = lookup_join(
        edges, neighbour_counts, ["circle_a", "house_b"]
    ).selectExpr("circle_b AS circle", "2 * size_circle_a * reached AS amount")

    oriented_edges = _orient_by_degree(edges, "circle_a", "circle_b").selectExpr(
        "circle_a AS corner", "circle_b AS circle", "house_b AS house"
    )
    triangles = lookup_join(
        pair_across_primary_crews(oriented_edges, "corner"),
        edges,
        ["circle_a", "circle_b"],
    )
    three_crew_walks = _with_cohort_size(triangles, cohorts, "corner").selectExpr(
        "stack(3, corner, 2 * size_circle_a * size_circle_b, circle_a, 2 * size_corner * "
        "size_circle_b, circle_b, 2 * size_corner * size_circle_a) AS (circle, amount)"
    )
    walks = stack([one_crew_walks, apex_walks, base_walks, three_crew_walks])
    return links.per_member(
        walks.groupBy("circle").agg(F.sum("amount").alias("amount"))
    )


def _count_with_one_direct_edge(
    links: Links, cohorts: DataFrame, edges_to_cohorts: DataFrame
) -> DataFrame:
    """Count closed walks through a direct edge and a cohort sharing a large crew with each end."""
    cross_cohort_edges = edges_to_cohorts.filter("circle_a IS NOT NULL").selectExpr(
        "person_a AS person", "circle_a AS a", "circle_b AS b", "house_b"
    )
    edge_counts = cross_cohort_edges.groupBy("a", "b", "house_b").count()
    neighbours = links.touching.selectExpr(
        "circle_a AS a", "house_b", "circle_b AS group"
    )
    via_primary_crew = lookup_join(
        edge_counts, neighbours, ["a", "house_b"]
    ).selectExpr("stack(2, a, b, b, a) AS (a, b)", "count", "group")
    common_neighbours = stage(
        stack(
            [
                via_primary_crew,
                join_shared_groups(
                    edge_counts.drop("house_b"), _cohort_adjacency(links)
                ),
            ]
        )
    )
    apex_walks = common_neighbours.groupBy(F.expr("group AS circle")).agg(
        F.sum("count").alias("amount")
    )
    by_cohort_pair = _with_cohort_size(common_neighbours, cohorts, "group").groupBy(
        "a", "b"
    )
    base_walks = lookup_join(
        cross_cohort_edges,
        by_cohort_pair.agg(F.expr("2 * sum(size_group) AS amount")),
        ["a", "b"],
    )
    return links.per_member(apex_walks).union(base_walks.select("person", "amount"))


def _count_with_two_direct_edges(
    links: Links, edges_to_cohorts: DataFrame
) -> DataFrame:
    """Count closed walks through a person and two direct neighbours who share a large crew."""
    same_primary_crew = edges_to_cohorts.groupBy("person_a", "house_b").agg(
        F.expr("count(*) - 1 AS partners")
    )

    # Cohorts and people share an id space, so use the bitwise complement of each person id.
    edge_counts = stage(
        edges_to_cohorts.groupBy(
            F.expr("~person_a AS a"), F.expr("circle_b AS b")
        ).count()
    )
    endpoints = edge_counts.select("a", "b")
    common_neighbours = join_shared_groups(
        endpoints, _cohort_adjacency(links).union(endpoints)
    )
    cross_primary_crew = (
        lookup_join(
            common_neighbours,
            edge_counts.withColumnRenamed("b", "group"),
            ["a", "group"],
        )
        .groupBy(F.expr("~a AS person_a"), F.expr("b AS circle_b"))
        .agg(F.sum("count").alias("partners"))
    )
    partner_counts = stack(
        lookup_join(edges_to_cohorts, df, df.columns[:2])
        for df in (same_primary_crew, cross_primary_crew)
    )
    return partner_counts.selectExpr(
        "stack(2, person_a, partners, person_b, 2 * partners) AS (person, amount)"
    )


def _count_with_three_direct_edges(links: Links) -> DataFrame:
    """Count closed walks over direct edges, finding each triangle at its lowest-degree vertex."""
    directed_edges = links.direct().selectExpr("person_a AS corner", "person_b AS end")
    wedges = self_join(
        _orient_by_degree(directed_edges, "corner", "end"), "corner"
    ).filter("end_a < end_b")
    closing_edges = links.pairs.selectExpr("person_a AS end_a", "person_b AS end_b")
    triangles = lookup_join(wedges, closing_edges, closing_edges.columns, "left_semi")
    return triangles.selectExpr(
        "explode(array(corner, end_a, end_b)) AS person", "2 AS amount"
    )


def _orient_by_degree(symmetric_edges: DataFrame, src: str, dst: str) -> DataFrame:
    """Orient each edge towards its higher-degree endpoint, so that hubs generate few wedges."""
    degrees = stage(symmetric_edges.groupBy(src).count())
    with_degrees = symmetric_edges
    for node in (src, dst):
        with_degrees = lookup_join(
            with_degrees, degrees.toDF(node, f"degree_{node}"), node
        )
    is_forward = (
        f"if(degree_{src} = degree_{dst}, {src} < {dst}, degree_{src} < degree_{dst})"
    )
    return with_degrees.filter(is_forward).select(*symmetric_edges.columns)


def _cohort_adjacency(links: Links) -> DataFrame:
    return links.touching.selectExpr("circle_a AS member", "circle_b AS group")


def _with_cohort_size(df: DataFrame, cohorts: DataFrame, cohort_col: str) -> DataFrame:
    sizes = cohorts.selectExpr(f"circle AS {cohort_col}", f"size AS size_{cohort_col}")
    return lookup_join(df, sizes, cohort_col)
