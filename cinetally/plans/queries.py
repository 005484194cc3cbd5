"""Catalogue queries that read their inputs from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from cinetally.plans import questions, steps
from cinetally.plans.report import build_report_from_lines
from cinetally.sources.catalog import read_checked_lines, read_stored_catalog
from cinetally.sources.lines import stage_checked


def catalog_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the profile and the four query results for the raw input, skipping invalid lines."""
    checked = read_checked_lines(spark, data_dir)
    staged = checked.map(lambda lines, _: stage_checked(lines, ["line_no"]))
    return build_report_from_lines(staged.open_all(spark), strict=False).stacked()


def genre_runtime_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, minimum and maximum runtime per genre."""
    return questions.genre_runtime_stats(read_stored_catalog(spark, data_dir).titles)


def acclaimed_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the titles of movies from 1990 to 2018 rated 7.5 or more with at least 500,000 votes."""
    catalog = read_stored_catalog(spark, data_dir)
    return questions.acclaimed_movies(catalog.titles, catalog.ratings)


def acclaimed_movies_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each acclaimed movie record once, even if several of its ratings qualify."""
    catalog = read_stored_catalog(spark, data_dir)
    return questions.acclaimed_movies_once(catalog.titles, catalog.ratings)


def best_movie_by_decade_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top-rated movie per decade and genre from 1900 to 1999."""
    catalog = read_stored_catalog(spark, data_dir)
    return questions.best_movie_by_decade_genre(catalog.titles, catalog.ratings)


def best_movie_by_last_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top-rated movie per decade and genre, using each title's last listed rating."""
    catalog = read_stored_catalog(spark, data_dir)
    return questions.best_movie_by_last_rating(catalog.titles, catalog.ratings)


def prolific_crew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the names credited as director or writer on at least two movies from 2010 to 2021."""
    catalog = read_stored_catalog(spark, data_dir)
    return questions.prolific_crew(catalog.titles, catalog.crew, catalog.people)


def join_last_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each rated title record to its last listed rating."""
    catalog = read_stored_catalog(spark, data_dir)
    rated = steps.with_last_rating(catalog.titles, catalog.ratings)
    return rated.select(
        "line_no", "tconst", "primary_title", "average_rating", "num_votes"
    )
