"""Reusable transformations for the catalogue queries.

Inputs are records as loaded: ids may be duplicated, and array columns are not cleaned.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinetally.functions.lists import union_lists
from cinetally.functions.predicates import AcclaimThresholds, ReleaseFilter
from cinetally.functions.text import display_name, display_title
from cinetally.operators.joins import lookup_join
from cinetally.operators.ranking import get_latest_records
from cinetally.operators.titles import explode_listed_genres


def filter_with_runtime_and_genres(titles: DataFrame) -> DataFrame:
    """Keep the titles whose runtime and genres are both non-null."""
    return titles.filter(
        F.col("runtime_minutes").isNotNull() & F.col("genres").isNotNull()
    )


def explode_genre_runtimes(titles: DataFrame) -> DataFrame:
    """Explode each title that has a runtime into one row per listed ``genre``."""
    return explode_listed_genres(filter_with_runtime_and_genres(titles))


def runtime_stats(titles: DataFrame, *group_cols: str) -> DataFrame:
    """Compute the runtime count, mean (as a 32-bit float), minimum and maximum per group."""
    return titles.groupBy(*group_cols).agg(
        F.count("runtime_minutes").alias("runtime_count"),
        F.avg("runtime_minutes").cast("float").alias("avg_runtime"),
        F.min("runtime_minutes").alias("min_runtime"),
        F.max("runtime_minutes").alias("max_runtime"),
    )


def join_all_ratings(titles: DataFrame, ratings: DataFrame) -> DataFrame:
    """Inner join title and rating records on id, keeping every matching pair."""
    return titles.join(ratings.withColumnRenamed("line_no", "rating_line_no"), "tconst")


def with_last_rating(titles: DataFrame, ratings: DataFrame) -> DataFrame:
    """Join each rated title record to the last rating listed for its id, regardless of value."""
    return lookup_join(
        titles, get_latest_records(ratings, "tconst").drop("line_no"), "tconst"
    )


def with_best_rating(titles: DataFrame, ratings: DataFrame) -> DataFrame:
    """Join each rated title record to its highest rating, ignoring NaN unless all are NaN."""
    best_ratings = ratings.groupBy("tconst").agg(
        (-F.min(_rating_desc_nan_last())).alias("average_rating")
    )
    return lookup_join(titles, best_ratings, "tconst")


def filter_acclaimed_titles(
    titles: DataFrame, ratings: DataFrame, thresholds: AcclaimThresholds
) -> DataFrame:
    """Semi join title records to the ids with at least one rating that meets the thresholds."""
    acclaimed_ids = ratings.filter(thresholds.condition()).select("tconst").distinct()
    return lookup_join(titles, acclaimed_ids, "tconst", "left_semi")


def best_rated_title(rated_titles: DataFrame, *group_cols: str) -> DataFrame:
    """Return the ``title`` with the highest rating in each group.

    NaN ranks last. Ties are broken by title in ascending order, with missing titles first.
    """
    top_ranked = F.min(F.struct(_rating_desc_nan_last().alias("rank"), display_title()))
    return rated_titles.groupBy(*group_cols).agg(top_ranked["title"].alias("title"))


def distinct_release_ids(titles: DataFrame, release_filter: ReleaseFilter) -> DataFrame:
    """Return the distinct ids of the title records that match the filter."""
    return titles.filter(release_filter.condition()).select("tconst").distinct()


def filter_crew_by_titles(crew: DataFrame, title_ids: DataFrame) -> DataFrame:
    """Keep the crew records for the given title ids."""
    return lookup_join(crew, title_ids, "tconst", "left_semi")


def explode_crew_credits(crew: DataFrame) -> DataFrame:
    """Explode each crew record into one (tconst, nconst) row per distinct director or writer."""
    return crew.select(
        "tconst", F.explode(union_lists("directors", "writers")).alias("nconst")
    )


def distinct_person_names(people: DataFrame) -> DataFrame:
    """Return the distinct (nconst, name) pairs, filling null names with an empty string."""
    return people.select("nconst", display_name()).distinct()


def join_credit_names(crew: DataFrame, names: DataFrame) -> DataFrame:
    """Return (nconst, tconst, name) for each credit and matching name, dropping unmatched ids."""
    return lookup_join(explode_crew_credits(crew), names, "nconst")


def count_movies_per_name(credits: DataFrame) -> DataFrame:
    """Compute the exact distinct title count per name. People with the same name share a count."""
    return (
        credits.select("name", "tconst")
        .distinct()
        .groupBy("name")
        .agg(F.count("*").cast("int").alias("movie_count"))
    )


def _rating_desc_nan_last() -> Column:
    # Spark sorts NaN above every number. Negation reverses the numbers but keeps NaN last.
    return -F.col("average_rating")
