"""Queries that load and validate the input tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinetally.functions.fields import null_if_marker, parse_number, split_list
from cinetally.sources.catalog import read_checked_lines, read_raw_lines
from cinetally.sources.lines import (
    invalid_lines,
    load_lines,
    profile_lines,
    extract_raw_fields,
)
from cinetally.sources.schemas import CREW, FLOAT, INTEGER, PEOPLE, RATINGS, TITLES


def load_title_basics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load titles as typed records, skipping invalid lines."""
    return load_lines(
        read_checked_lines(spark, data_dir).titles, TITLES, strict=False
    ).records


def load_title_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load ratings as typed records, skipping invalid lines."""
    return load_lines(
        read_checked_lines(spark, data_dir).ratings, RATINGS, strict=False
    ).records


def load_title_crew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load director and writer lists as typed records, skipping invalid lines."""
    return load_lines(
        read_checked_lines(spark, data_dir).crew, CREW, strict=False
    ).records


def load_name_basics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load people as typed records, skipping invalid lines."""
    return load_lines(
        read_checked_lines(spark, data_dir).people, PEOPLE, strict=False
    ).records


def validate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every invalid input line with its rejection reason and the field that failed."""
    return read_checked_lines(spark, data_dir).stack(invalid_lines).drop("file_name")


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name, valid line count and first valid line of each input table."""
    return read_checked_lines(spark, data_dir).stack(profile_lines)


def normalize_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split every person line, valid or not, into strings, converting null markers to null."""
    fields_df = extract_raw_fields(read_raw_lines(spark, data_dir).people, PEOPLE)
    return fields_df.withColumns(
        {name: null_if_marker(F.col(name)) for name in PEOPLE.columns}
    )


def split_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the directors and writers of every crew line, valid or not, into arrays."""
    fields_df = extract_raw_fields(read_raw_lines(spark, data_dir).crew, CREW)
    return fields_df.withColumns(
        {name: split_list(null_if_marker(F.col(name))) for name in CREW.list_columns}
    )


def cast_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and parsed numbers of every rating line. Malformed values parse to null."""
    return extract_raw_fields(read_raw_lines(spark, data_dir).ratings, RATINGS).select(
        "line_no",
        F.col("average_rating").alias("rating_text"),
        parse_number(F.col("average_rating"), FLOAT).alias("average_rating"),
        F.col("num_votes").alias("votes_text"),
        parse_number(F.col("num_votes"), INTEGER).alias("num_votes"),
    )
