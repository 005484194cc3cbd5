"""Data quality queries that read their inputs from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from cinetally.plans.questions import release_credits
from cinetally.quality import duplicates, feed, integrity, profile, similar_names
from cinetally.sources.catalog import (
    read_current_catalog,
    read_rating_feed,
    read_stored_catalog,
)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute null counts, distinct counts and min/max for every column of the four stored tables."""
    return read_stored_catalog(spark, data_dir).stack(profile.column_profile)


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys in each table and report whether their records conflict."""
    return read_stored_catalog(spark, data_dir).stack(profile.duplicate_keys)


def dangling_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find referenced title and person ids that have no matching record."""
    return integrity.dangling_references(read_stored_catalog(spark, data_dir))


def implausible_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records that load without error but violate a plausibility rule."""
    return read_stored_catalog(spark, data_dir).stack(integrity.implausible_values)


def credits_outside_lifetime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find credits on titles released before the person's birth or after their death."""
    return integrity.credits_outside_lifetime(read_current_catalog(spark, data_dir))


def known_for_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each person's known-for titles against the crew credits."""
    return integrity.known_for_check(read_current_catalog(spark, data_dir))


def prolific_namesakes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find prolific crew names shared by several people, with each person's own movie count."""
    catalog = read_stored_catalog(spark, data_dir)
    credits = release_credits(catalog.titles, catalog.crew, catalog.people)
    return duplicates.find_name_collisions(credits)


def duplicate_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find potential duplicate titles with the same name, type and year."""
    return duplicates.duplicate_titles(read_current_catalog(spark, data_dir).titles)


def similar_person_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of people with the same birth year and names within edit distance 1."""
    return similar_names.find_similar_people(
        read_current_catalog(spark, data_dir).people
    )


def feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate, late and out-of-range updates in the rating feed per day."""
    return feed.feed_health(read_rating_feed(spark, data_dir))
