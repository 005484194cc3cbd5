"""Streaming job entry points for a data directory.

Each job processes the available files and returns the resulting table. ``options`` are passed to
:class:`StreamJob`; a later call with the same ``output`` processes only new files.
"""

from pyspark.sql import DataFrame, SparkSession

from cinetally.sources.catalog import (
    read_current_catalog,
    read_stored_catalog,
    table_path,
)
from cinetally.sources.schemas import (
    CREW,
    FEED_SCHEMA,
    FEED_TABLE,
    LINE_SCHEMA,
    RATINGS,
    TITLES,
    Table,
)
from cinetally.streaming.activity import HourlyActivity
from cinetally.streaming.alerts import AcclaimAlerts
from cinetally.streaming.bursts import RatingBursts
from cinetally.streaming.job import StreamJob
from cinetally.streaming.ratings import BestMovies, CurrentRatings
from cinetally.streaming.records import (
    AcclaimedMovies,
    CurrentTitles,
    GenreRuntimeStats,
    ProlificCrew,
)


def stream_load_titles(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Ingest raw title lines into the current titles table, quarantining invalid lines."""
    with StreamJob(spark, **options) as job:
        titles = CurrentTitles(job)
        titles.start(job.read(table_path(data_dir, TITLES.lines_name), LINE_SCHEMA))
    return titles.read()


def stream_genre_runtime_stats(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Incrementally aggregate runtime statistics per genre from the title stream."""
    with StreamJob(spark, **options) as job:
        stats = GenreRuntimeStats(job)
        stats.start(_read_record_stream(job, data_dir, TITLES))
    return stats.read()


def stream_acclaimed_movies(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Join the title and rating streams to emit acclaimed movies, regardless of arrival order."""
    with StreamJob(spark, **options) as job:
        movies = AcclaimedMovies(job)
        movies.start(
            _read_record_stream(job, data_dir, TITLES),
            _read_record_stream(job, data_dir, RATINGS),
        )
    return movies.read()


def stream_prolific_crew(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Incrementally update the list of prolific directors and writers from the crew stream."""
    catalog = read_stored_catalog(spark, data_dir)
    with StreamJob(spark, **options) as job:
        prolific_crew = ProlificCrew(job)
        prolific_crew.start(
            _read_record_stream(job, data_dir, CREW), catalog.titles, catalog.people
        )
    return prolific_crew.read()


def stream_current_ratings(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Upsert the rating feed into the ratings table, quarantining invalid updates."""
    with StreamJob(spark, **options) as job:
        ratings = CurrentRatings(job)
        ratings.start(
            _read_feed_stream(job, data_dir),
            read_current_catalog(spark, data_dir).ratings,
        )
    return ratings.read()


def stream_best_movies(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Maintain the top-rated movie per decade and genre as ratings change."""
    catalog = read_current_catalog(spark, data_dir)
    with StreamJob(spark, **options) as job:
        best_movies = BestMovies(job)
        best_movies.start(
            _read_feed_stream(job, data_dir), catalog.titles, catalog.ratings
        )
    return best_movies.read()


def stream_acclaim_changes(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Emit an alert whenever a title gains or loses acclaimed status."""
    with StreamJob(spark, **options) as job:
        alerts = AcclaimAlerts(job)
        alerts.start(_read_feed_stream(job, data_dir))
    return alerts.read()


def stream_hourly_activity(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Count rating updates per hour and genre, excluding duplicate and late events."""
    with StreamJob(spark, **options) as job:
        activity = HourlyActivity(job)
        activity.start(
            _read_feed_stream(job, data_dir),
            read_current_catalog(spark, data_dir).titles,
        )
    return activity.read()


def stream_rating_bursts(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Detect bursts of updates per title, which may indicate sudden interest or organised voting."""
    with StreamJob(spark, **options) as job:
        bursts = RatingBursts(job)
        bursts.start(_read_feed_stream(job, data_dir))
    return bursts.read()


def _read_record_stream(job: StreamJob, data_dir: str, table: Table) -> DataFrame:
    return job.read(table_path(data_dir, table.name), table.stored_schema)


def _read_feed_stream(job: StreamJob, data_dir: str) -> DataFrame:
    return job.read(table_path(data_dir, FEED_TABLE), FEED_SCHEMA)
