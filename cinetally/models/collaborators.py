"""Recommend writers to directors.

People mostly find new collaborators within their own community, and otherwise among globally
active people. The model therefore detects communities from the credits and ranks the writers in
each by recency-weighted credits. Candidates come from the director's community ranking first, then
from the overall ranking, excluding existing collaborators.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinetally.network.communities import assign_communities
from cinetally.network.graph import Network
from cinetally.network.links import Links
from cinetally.operators.joins import lookup_join
from cinetally.operators.ranking import top_per_group, with_position
from cinetally.operators.titles import explode_members_with_roles
from cinetally.operators.unions import stack
from cinetally.storage.workspace import stage, stage_with_count, stage_with_metrics

# Sentinel id for the ranking of all writers. Real community ids are never negative.
OVERALL_COMMUNITY_ID = -1

# Half-life of the exponential decay applied to credit weights.
HALF_LIFE_YEARS = 20

# Search depth multiplier for directors who still have too few recommendations.
DEPTH_GROWTH_FACTOR = 16

# Highly connected directors need deep searches, which are split into this many steps per task.
RANKING_BUCKET_SIZE = 256


def recommend_writers(titles: DataFrame, crew: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each director's ``top_n`` writers among those who never shared a crew with them.

    ``basis`` names the source ranking, ``community`` or ``overall``, and ``score`` is the writer's
    share of its recency-weighted writing credits. Rankings are not truncated: the search deepens
    until each director has enough recommendations or all writers have been considered.
    """
    crew = stage(
        crew.drop("line_no").join(
            titles.select("tconst", "start_year"), "tconst", "left"
        )
    )
    network = Network.from_crew(crew)
    links = Links.from_network(network)
    people, totals = stage_with_metrics(
        _summarize_activity(crew).join(assign_communities(network), "nconst"),
        all_writers=F.count("output"),
        all_output=F.zeroifnull(F.sum("output")),
    )
    rankings = _build_rankings(people)
    directors = _get_director_ranking_ranges(people, rankings).withColumns(
        {k: F.lit(v) for k, v in totals.items()}
    )
    # Extending the depth by the number of direct collaborators is enough for most directors.
    directors = directors.join(
        links.direct().groupBy("person_a").count(), "person_a", "left"
    )
    directors = stage(directors.withColumn("depth", 2 * top_n + F.zeroifnull("count")))

    completed, pending = [], True
    while pending:
        candidates = links.strangers(_generate_candidates(directors, rankings))
        top_writers = stage(top_per_group(candidates, ["person_a"], ["step"], top_n))
        directors, pending = stage_with_count(
            directors.join(
                top_writers.filter(f"place = {top_n}"), "person_a", "left_anti"
            )
            .filter("depth < local_writers + all_writers")
            .withColumn(
                "depth",
                F.expr(
                    f"least({DEPTH_GROWTH_FACTOR} * depth, local_writers + all_writers)"
                ),
            )
        )
        completed.append(top_writers.join(directors, "person_a", "left_anti"))
    return stack(completed).select(
        "director_id", "place", "writer_id", "basis", "score"
    )


def _summarize_activity(crew: DataFrame) -> DataFrame:
    """Return each person's ``directed`` flag and weighted writing credits (``output``), if any."""
    # Use a percentile so that a mistyped outlier year cannot make all valid credits look old.
    reference_year = crew.agg(F.percentile("start_year", 0.95)).first()[0]
    credits = explode_members_with_roles(
        crew.withColumn("weight", _credit_weight(reference_year))
    )
    return credits.groupBy("nconst").agg(
        F.expr("bool_or(directed) AS directed"),
        F.expr("sum(if(wrote, weight, NULL)) AS output"),
    )


def _credit_weight(reference_year: float | None) -> Column:
    """Return a credit's time-decayed weight. Undated credits get half weight.

    The weight is an integer so that sums and ties are deterministic.
    """
    age = F.lit(reference_year).cast("double") - F.col("start_year")
    half_lives = F.greatest(F.coalesce(age / HALF_LIFE_YEARS, F.lit(1)), F.lit(0))
    return F.floor(1_000_000 * 0.5**half_lives) + 1


def _build_rankings(people: DataFrame) -> DataFrame:
    """Concatenate all rankings under one global ``position``, with the overall ranking first."""
    entries = people.filter("output IS NOT NULL").selectExpr(
        f"explode(array(group, {OVERALL_COMMUNITY_ID})) AS ranked_in",
        "group AS writer_group",
        "person AS person_b",
        "nconst AS writer_id",
        "output",
    )
    return with_position(entries, ["ranked_in", F.desc("output"), "person_b"])


def _get_director_ranking_ranges(people: DataFrame, rankings: DataFrame) -> DataFrame:
    """Return each director with the start, length and total output of their community ranking."""
    ranges = rankings.groupBy(F.col("ranked_in").alias("group")).agg(
        F.min("position").alias("local_start"),
        F.count("*").alias("local_writers"),
        F.sum("output").alias("local_output"),
    )
    directors = people.filter("directed").selectExpr(
        "person AS person_a", "nconst AS director_id", "group"
    )
    return lookup_join(directors, ranges, "group", "left").fillna(0, ["local_writers"])


def _generate_candidates(directors: DataFrame, rankings: DataFrame) -> DataFrame:
    """Return the distinct writers among each director's first ``depth`` ranking entries."""
    steps = (
        directors.selectExpr(
            "*", f"explode(sequence(1L, depth, {RANKING_BUCKET_SIZE})) AS start"
        )
        .repartition("person_a", "start")
        .selectExpr(
            "*",
            f"explode(sequence(start, least(depth, start + {RANKING_BUCKET_SIZE} - 1))) AS step",
        )
        .selectExpr(
            "*",
            "step <= local_writers AS is_local",
            "if(step <= local_writers, local_start + step - 1, step - local_writers) AS position",
        )
    )
    # Hint a sort-merge join: Spark estimates steps at its pre-explode size and would broadcast it.
    return (
        lookup_join(steps, rankings.hint("merge"), "position")
        .filter("is_local OR writer_group <> group")
        .selectExpr(
            "person_a",
            "person_b",
            "director_id",
            "writer_id",
            "step",
            "if(is_local, 'community', 'overall') AS basis",
            "output / if(is_local, local_output, all_output) AS score",
        )
    )
