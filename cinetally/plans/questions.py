"""The four core catalogue queries, over typed records from stored tables or text files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinetally.functions.periods import decade_index
from cinetally.functions.predicates import AcclaimThresholds, ReleaseFilter
from cinetally.functions.text import display_title
from cinetally.operators.titles import explode_listed_genres
from cinetally.plans import steps

# Default filters and thresholds for the queries.
ACCLAIM = AcclaimThresholds()
ACCLAIMED_RELEASES = ReleaseFilter(1990, 2018)
CLASSIC_RELEASES = ReleaseFilter(1900, 1999)
RECENT_RELEASES = ReleaseFilter(2010, 2021)
MIN_PROLIFIC_MOVIES = 2


def genre_runtime_stats(titles: DataFrame) -> DataFrame:
    """Compute the mean, minimum and maximum runtime per genre, sorted by genre.

    All title types are included. A record is counted once per occurrence of the genre in its list.
    """
    stats = steps.runtime_stats(steps.explode_genre_runtimes(titles), "genre")
    return stats.drop("runtime_count").orderBy("genre")


def acclaimed_matches(
    titles: DataFrame,
    ratings: DataFrame,
    release_filter: ReleaseFilter = ACCLAIMED_RELEASES,
    thresholds: AcclaimThresholds = ACCLAIM,
) -> DataFrame:
    """Join the filtered title records on id to every rating record that meets the thresholds."""
    matches = steps.join_all_ratings(
        titles.filter(release_filter.condition()),
        ratings.filter(thresholds.condition()),
    )
    return matches.select(
        F.col("line_no").alias("title_line_no"),
        "rating_line_no",
        "tconst",
        display_title(),
    )


def acclaimed_movies(
    titles: DataFrame,
    ratings: DataFrame,
    release_filter: ReleaseFilter = ACCLAIMED_RELEASES,
    thresholds: AcclaimThresholds = ACCLAIM,
) -> DataFrame:
    """Return movie titles that meet the rating and vote thresholds, once per qualifying rating."""
    return acclaimed_matches(titles, ratings, release_filter, thresholds).select(
        "title"
    )


def acclaimed_movies_once(
    titles: DataFrame,
    ratings: DataFrame,
    release_filter: ReleaseFilter = ACCLAIMED_RELEASES,
    thresholds: AcclaimThresholds = ACCLAIM,
) -> DataFrame:
    """Return each acclaimed movie record once, even if several of its ratings qualify."""
    movies = steps.filter_acclaimed_titles(
        titles.filter(release_filter.condition()), ratings, thresholds
    )
    return movies.select("line_no", "tconst", display_title())


def best_movie_by_decade_genre(
    titles: DataFrame,
    ratings: DataFrame,
    release_filter: ReleaseFilter = CLASSIC_RELEASES,
) -> DataFrame:
    """Return the top-rated movie per decade and genre, sorted by decade and then genre.

    All ratings are considered, but only a title's highest can rank first. The rest are dropped
    before the join, which avoids fan-out on duplicate ids.
    """
    return _best_per_decade_genre(
        steps.with_best_rating(titles.filter(release_filter.condition()), ratings)
    )


def best_movie_by_last_rating(
    titles: DataFrame,
    ratings: DataFrame,
    release_filter: ReleaseFilter = CLASSIC_RELEASES,
) -> DataFrame:
    """Return the top-rated movie per decade and genre, using each title's last listed rating."""
    return _best_per_decade_genre(
        steps.with_last_rating(titles.filter(release_filter.condition()), ratings)
    )


def release_credits(
    titles: DataFrame,
    crew: DataFrame,
    people: DataFrame,
    release_filter: ReleaseFilter = RECENT_RELEASES,
) -> DataFrame:
    """Return (nconst, tconst, name) for the director and writer credits on the filtered titles."""
    selected_crew = steps.filter_crew_by_titles(
        crew, steps.distinct_release_ids(titles, release_filter)
    )
    return steps.join_credit_names(selected_crew, steps.distinct_person_names(people))


def prolific_crew(
    titles: DataFrame,
    crew: DataFrame,
    people: DataFrame,
    release_filter: ReleaseFilter = RECENT_RELEASES,
    min_movies: int = MIN_PROLIFIC_MOVIES,
) -> DataFrame:
    """Return the names credited as director or writer on at least ``min_movies`` filtered titles.

    Results are grouped and sorted by name, so people who share a name are counted together, as
    are all people with a missing name.
    """
    counts = steps.count_movies_per_name(
        release_credits(titles, crew, people, release_filter)
    )
    return counts.filter(F.col("movie_count") >= min_movies).orderBy("name")


def _best_per_decade_genre(rated_titles: DataFrame) -> DataFrame:
    exploded = explode_listed_genres(
        rated_titles.withColumn("decade", decade_index(F.col("start_year")))
    )
    return steps.best_rated_title(exploded, "decade", "genre").orderBy(
        "decade", "genre"
    )
