"""Query entry points that run each analysis against a data folder."""

from pyspark.sql import DataFrame, SparkSession

from cinetally.analytics import (
    careers,
    charts,
    estimates,
    genres,
    partnerships,
    runtimes,
)
from cinetally.analytics.search import build_index, search_titles
from cinetally.sources.catalog import (
    read_current_catalog,
    read_rating_feed,
    read_stored_catalog,
)
from cinetally.storage.versions import output_folder


def top_movies_by_decade_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best-rated movies of each decade and genre among those with at least 100 votes."""
    catalog = read_current_catalog(spark, data_dir)
    return charts.top_movies_by_decade_genre(catalog.titles, catalog.ratings)


def weighted_movie_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """The top 250 movies by Bayesian average, which shrinks low-vote ratings towards the mean."""
    catalog = read_current_catalog(spark, data_dir)
    return charts.weighted_movie_chart(catalog.titles, catalog.ratings)


def top_directors_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten directors with the best-rated movies in each genre."""
    return charts.top_directors_by_genre(read_stored_catalog(spark, data_dir))


def vote_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """All rated titles ranked by votes, with the cumulative vote share at each rank."""
    return charts.vote_ranking(read_current_catalog(spark, data_dir).ratings)


def weekly_vote_gainers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty titles that gained the most votes in each week."""
    titles = read_stored_catalog(spark, data_dir).titles
    return charts.weekly_vote_gainers(read_rating_feed(spark, data_dir), titles)


def runtime_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title counts and runtime statistics by type, decade and genre, with every subtotal."""
    return runtimes.build_runtime_cube(read_current_catalog(spark, data_dir).titles)


def runtime_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles whose runtime is an outlier for their title type."""
    return runtimes.runtime_outliers(read_current_catalog(spark, data_dir).titles)


def genre_rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mean, vote-weighted mean, standard deviation and median of each genre's ratings."""
    catalog = read_current_catalog(spark, data_dir)
    return genres.genre_rating_distribution(catalog.titles, catalog.ratings)


def genre_year_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly trends in each genre's movie count, share and runtime."""
    return genres.genre_year_trends(read_current_catalog(spark, data_dir).titles)


def genre_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Association rules for co-occurring genres, with confidence and lift."""
    return genres.genre_rules(read_current_catalog(spark, data_dir).titles)


def title_search(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    search: str = "last night return",
    size: int = 100,
) -> DataFrame:
    """Build an inverted index of all titles and return the top matches for a search."""
    index = output_folder(spark, output)
    build_index(read_current_catalog(spark, data_dir).titles, index)
    return search_titles(index, search, size)


def filmographies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every person's titles in chronological order, with their roles."""
    return careers.build_filmographies(read_current_catalog(spark, data_dir))


def career_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each person's titles, roles, years active, mean rating and best title."""
    return careers.career_summary(read_current_catalog(spark, data_dir))


def career_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each person's longest streak of consecutive active years and their longest gap."""
    catalog = read_current_catalog(spark, data_dir)
    return careers.career_streaks(catalog.titles, catalog.crew)


def crew_turnover_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly counts of active directors and writers, debuts, exits and ongoing careers."""
    catalog = read_current_catalog(spark, data_dir)
    return careers.crew_turnover_by_year(catalog.titles, catalog.crew)


def director_track_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each title and director, how that director's earlier titles were rated."""
    catalog = read_current_catalog(spark, data_dir)
    return careers.director_track_record(catalog.titles, catalog.ratings, catalog.crew)


def director_writer_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Director-writer pairs with at least two movies together, and their mean rating."""
    catalog = read_current_catalog(spark, data_dir)
    return partnerships.director_writer_pairs(
        catalog.titles, catalog.ratings, catalog.crew
    )


def approx_crew_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct counts of directors and writers by genre, per decade and overall."""
    catalog = read_current_catalog(spark, data_dir)
    return estimates.estimate_crew_counts(catalog.titles, catalog.crew)


def approx_runtime_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimates of the median and other percentiles of runtime per genre."""
    return estimates.estimate_runtime_quantiles(
        read_stored_catalog(spark, data_dir).titles
    )


def approx_busiest_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles that account for at least 0.1% of the rating feed, with estimated counts."""
    return estimates.find_frequently_updated_titles(read_rating_feed(spark, data_dir))
