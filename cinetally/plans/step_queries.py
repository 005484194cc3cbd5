"""Individual steps of the catalogue queries, run against a data directory.

These expose intermediate results, for debugging why a title or name appears in a result or is
missing from it.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinetally.functions import lists
from cinetally.functions.periods import decade_index
from cinetally.functions.text import display_title
from cinetally.operators.titles import explode_listed_genres
from cinetally.plans import questions, steps
from cinetally.sources.catalog import read_stored_catalog
from cinetally.sources.schemas import Table


def filter_present(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the title records whose runtime and genres are both non-null."""
    return steps.filter_with_runtime_and_genres(
        read_stored_catalog(spark, data_dir).titles
    )


def filter_type_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records of movies released from 1990 to 2018."""
    return read_stored_catalog(spark, data_dir).titles.filter(
        questions.ACCLAIMED_RELEASES.condition()
    )


def filter_rating_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ratings of 7.5 or more with at least 500,000 votes."""
    return read_stored_catalog(spark, data_dir).ratings.filter(
        questions.ACCLAIM.condition()
    )


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the title columns used by the core queries."""
    return read_stored_catalog(spark, data_dir).titles.select(
        "tconst",
        "title_type",
        "primary_title",
        "start_year",
        "runtime_minutes",
        "genres",
    )


def fill_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill null titles with an empty string and null genres with an empty array."""
    return read_stored_catalog(spark, data_dir).titles.select(
        "line_no", "tconst", display_title(), lists.or_empty("genres").alias("genres")
    )


def decade_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the number of whole decades from 1900 to each title record's release year."""
    return read_stored_catalog(spark, data_dir).titles.select(
        "line_no",
        "tconst",
        "start_year",
        decade_index(F.col("start_year")).alias("decade"),
    )


def union_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each crew record's directors and writers into one deduplicated array."""
    return read_stored_catalog(spark, data_dir).crew.select(
        "line_no", "tconst", lists.union_lists("directors", "writers").alias("people")
    )


def explode_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each title record into one row per listed genre."""
    exploded = explode_listed_genres(read_stored_catalog(spark, data_dir).titles)
    return exploded.select("line_no", "tconst", "genre")


def explode_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each crew record into one row per distinct director or writer."""
    return steps.explode_crew_credits(read_stored_catalog(spark, data_dir).crew)


def join_titles_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join title and rating records on id, keeping every matching pair."""
    catalog = read_stored_catalog(spark, data_dir)
    return steps.join_all_ratings(catalog.titles, catalog.ratings).select(
        "line_no",
        "rating_line_no",
        "tconst",
        "primary_title",
        "average_rating",
        "num_votes",
    )


def semi_join_rated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return title records of any type and year with a rating that meets the acclaim thresholds."""
    catalog = read_stored_catalog(spark, data_dir)
    acclaimed = steps.filter_acclaimed_titles(
        catalog.titles, catalog.ratings, questions.ACCLAIM
    )
    return acclaimed.select(
        "line_no", "tconst", "title_type", "primary_title", "start_year"
    )


def distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct ids of movies released from 2010 to 2021."""
    return steps.distinct_release_ids(
        read_stored_catalog(spark, data_dir).titles, questions.RECENT_RELEASES
    )


def semi_join_crew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the crew records of movies released from 2010 to 2021."""
    crew = read_stored_catalog(spark, data_dir).crew
    return steps.filter_crew_by_titles(crew, distinct_keys(spark, data_dir)).select(
        *crew.columns
    )


def join_names_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each credit to every distinct name recorded for the person."""
    catalog = read_stored_catalog(spark, data_dir)
    return steps.join_credit_names(
        catalog.crew, steps.distinct_person_names(catalog.people)
    )


def group_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the runtime count, mean, minimum and maximum per title type and genre."""
    runtimes = steps.explode_genre_runtimes(read_stored_catalog(spark, data_dir).titles)
    return steps.runtime_stats(runtimes, "title_type", "genre")


def best_per_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top-rated title per release year and title type."""
    catalog = read_stored_catalog(spark, data_dir)
    rated = steps.with_best_rating(catalog.titles, catalog.ratings)
    return steps.best_rated_title(rated, "start_year", "title_type")


def count_distinct_per_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct titles of any type and year credited to each name."""
    counts = steps.count_movies_per_name(join_names_credits(spark, data_dir))
    return counts.withColumnRenamed("movie_count", "title_count")


def having_min_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the names credited on at least two titles of any type and year."""
    counts = count_distinct_per_group(spark, data_dir)
    return counts.filter(F.col("title_count") >= questions.MIN_PROLIFIC_MOVIES)


def sort_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct pairs of person id and name, sorted by name."""
    return steps.distinct_person_names(
        read_stored_catalog(spark, data_dir).people
    ).orderBy("name", "nconst")


def sort_by_composite_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per title record and listed genre, sorted by decade and then genre."""
    exploded = explode_listed_genres(read_stored_catalog(spark, data_dir).titles)
    decade = decade_index(F.col("start_year")).alias("decade")
    return exploded.select(decade, "genre", "line_no", "tconst").orderBy(
        "decade", "genre", "line_no"
    )


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records in each stored table."""

    def count_rows(records: DataFrame, table: Table) -> DataFrame:
        return records.agg(
            F.lit(table.name).alias("table_name"), F.count("*").alias("row_count")
        )

    return read_stored_catalog(spark, data_dir).stack(count_rows)


def first_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored title record with the lowest input line number."""
    return read_stored_catalog(spark, data_dir).titles.orderBy("line_no").limit(1)
