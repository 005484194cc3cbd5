"""Recurring collaborations between directors and writers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinetally.functions.lists import clean_list
from cinetally.functions.predicates import is_movie
from cinetally.operators.joins import lookup_join, join_shared_groups, tiled_join
from cinetally.operators.titles import with_crew, with_rating
from cinetally.storage.workspace import stage, stage_with_metrics

# A crew is large if both its director and writer lists exceed this size. Any other crew produces
# at most this many pairs per credit.
MAX_SMALL_CREW_SIZE = 16

# Maps each metric column to the function that merges its partial aggregates.
METRIC_AGGREGATES = {
    "movie_count": F.sum,
    "first_year": F.min,
    "last_year": F.max,
    "points": F.sum,
    "rated": F.sum,
}


def director_writer_pairs(
    titles: DataFrame,
    ratings: DataFrame,
    crew: DataFrame,
    max_small_crew_size: int = MAX_SMALL_CREW_SIZE,
) -> DataFrame:
    """Find (director, writer) pairs with at least two movies, with year range and mean rating.

    Pairs are ordered by role, and self-pairs are excluded. Movies count regardless of crew size.
    """
    movies = with_crew(
        with_rating(titles.filter(is_movie()), ratings, "left"), crew
    ).select(
        clean_list("directors").alias("directors"),
        clean_list("writers").alias("writers"),
        F.lit(1).alias("movie_count"),
        F.col("start_year").alias("first_year"),
        F.col("start_year").alias("last_year"),
        F.col("average_rating").alias("points"),
        F.isnotnull("average_rating").cast("int").alias("rated"),
    )
    has_large_crew = (
        F.least(F.size("directors"), F.size("writers")) > max_small_crew_size
    )
    movies, metrics = stage_with_metrics(movies, crowded=F.count_if(has_large_crew))
    pairs = (
        movies.filter(~has_large_crew)
        .withColumn("a", F.explode("directors"))
        .select("a", F.explode("writers").alias("b"), *METRIC_AGGREGATES)
    )
    if metrics["crowded"]:
        large_crews = _aggregate_metrics(
            movies.filter(has_large_crew), "directors", "writers"
        )
        large_crews = stage(
            large_crews.withColumn("group", F.monotonically_increasing_id())
        )
        candidates = _find_large_crew_candidate_pairs(
            large_crews, pairs.select("a", "b")
        )
        pairs = pairs.union(
            lookup_join(candidates, large_crews, "group").select(*pairs.columns)
        )
    return (
        _aggregate_metrics(pairs.filter("a <> b"), "a", "b")
        .filter("movie_count > 1")
        .selectExpr(
            "a AS director_id",
            "b AS writer_id",
            "movie_count",
            "first_year",
            "last_year",
            "try_divide(points, rated) AS mean_rating",
        )
    )


def _aggregate_metrics(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(
        *[agg_fn(name).alias(name) for name, agg_fn in METRIC_AGGREGATES.items()]
    )


def _find_large_crew_candidate_pairs(
    large_crews: DataFrame, small_crew_pairs: DataFrame
) -> DataFrame:
    """Return (a, b, group) for large-crew pairs that may recur, without a full cross product.

    A pair's second movie has either a small crew, so the pair is in ``small_crew_pairs``, or a
    large crew, so both people hold their respective roles in multiple large-crew movies.
    """
    directors = large_crews.select(
        F.explode("directors").alias("a"), "group", "movie_count"
    )
    writers = large_crews.select(
        F.explode("writers").alias("b"), "group", "movie_count"
    )
    multi_movie_pairs = tiled_join(
        _filter_multi_movie_credits(directors, "a"),
        _filter_multi_movie_credits(writers, "b"),
        "group",
    )

    memberships = directors.select(_person_role_key("a"), "group").union(
        writers.select(_person_role_key("b"), "group")
    )
    known_pairs = lookup_join(
        small_crew_pairs, directors.select("a").distinct(), "a", "left_semi"
    )
    known_pairs = known_pairs.select(
        _person_role_key("a"), _person_role_key("b")
    ).distinct()
    matched_pairs = join_shared_groups(known_pairs, memberships.toDF("member", "group"))
    return multi_movie_pairs.unionByName(
        matched_pairs.selectExpr("a.id AS a", "b.id AS b", "group")
    ).distinct()


def _filter_multi_movie_credits(credits: DataFrame, role_col: str) -> DataFrame:
    multi_movie_people = (
        credits.groupBy(role_col)
        .agg(F.sum("movie_count").alias("movies"))
        .filter("movies > 1")
    )
    return stage(
        lookup_join(
            credits.drop("movie_count"), multi_movie_people, role_col, "left_semi"
        )
    )


def _person_role_key(role_col: str) -> Column:
    """Build a (role, id) key that distinguishes a person's director (a) and writer (b) credits."""
    return F.struct(F.lit(role_col).alias("role"), F.col(role_col).alias("id")).alias(
        role_col
    )
