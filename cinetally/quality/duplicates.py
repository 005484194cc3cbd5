"""Detection of potential duplicate titles and of names shared by several people."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinetally.functions.text import normalize_for_matching
from cinetally.operators.joins import lookup_join
from cinetally.plans.questions import MIN_PROLIFIC_MOVIES
from cinetally.storage.workspace import stage


def duplicate_titles(titles: DataFrame) -> DataFrame:
    """Find current titles with the same type, year and name, ignoring case and extra spaces.

    Each row includes its group's minimum id and size. Groups are aggregated and joined back rather
    than collected into arrays because of skew: some names cover a large share of all episodes.
    """
    group_cols = ["match_title", "title_type", "start_year"]
    normalized = titles.withColumn(
        "match_title", normalize_for_matching("primary_title")
    ).select("tconst", *group_cols)
    normalized = stage(normalized.dropna(subset=group_cols[1:])).filter(
        F.col("match_title") != ""
    )
    groups = normalized.groupBy(*group_cols).agg(
        F.min("tconst").alias("group_id"), F.count("*").alias("group_size")
    )
    duplicates = lookup_join(
        normalized, groups.filter(F.col("group_size") > 1), group_cols
    )
    return duplicates.select("tconst", "match_title", "group_id", "group_size")


def find_name_collisions(
    credits: DataFrame, min_movies: int = MIN_PROLIFIC_MOVIES
) -> DataFrame:
    """Find people who share a name that is credited on at least ``min_movies`` movies.

    Takes (nconst, tconst, name) credits. Each row has the person's movie count and the name's total.
    """
    credits = stage(credits.distinct())
    name_counts = credits.groupBy("name").agg(
        F.count_distinct("nconst").alias("bearers"),
        F.count_distinct("tconst").alias("name_movie_count"),
    )
    shared_names = name_counts.filter(
        (F.col("bearers") > 1) & (F.col("name_movie_count") >= min_movies)
    )
    person_counts = credits.groupBy("name", "nconst").agg(
        F.count("*").alias("person_movie_count")
    )
    return lookup_join(person_counts, shared_names.drop("bearers"), "name")
