"""A container for the four catalogue tables, and readers for a directory of Parquet tables.

A data directory contains ``<name>.parquet`` (a file or a directory) for each stored table, for
its raw input lines (``<name>_tsv``) and for the rating feed.
"""

from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cinetally.operators.ranking import get_latest_records
from cinetally.operators.unions import stack
from cinetally.sources.lines import check_lines
from cinetally.sources.schemas import (
    CREW,
    FEED_SCHEMA,
    FEED_TABLE,
    LINE_SCHEMA,
    PEOPLE,
    RATINGS,
    TABLES,
    TITLES,
    Table,
)
from cinetally.threads import run_concurrently

TABLE_EXTENSION = ".parquet"

TableTransform = Callable[[DataFrame, Table], DataFrame]


class Catalog:
    """The four catalogue tables as DataFrames, each loaded lazily on first access."""

    def __init__(self, loader: Callable[[Table], DataFrame]):
        self._open_table = cache(loader)

    def __getitem__(self, table: Table) -> DataFrame:
        return self._open_table(table)

    @property
    def titles(self) -> DataFrame:
        return self[TITLES]

    @property
    def ratings(self) -> DataFrame:
        return self[RATINGS]

    @property
    def crew(self) -> DataFrame:
        return self[CREW]

    @property
    def people(self) -> DataFrame:
        return self[PEOPLE]

    def map(self, transform: TableTransform) -> "Catalog":
        """Return a new catalogue with ``transform`` applied to each table."""
        return Catalog(lambda table: transform(self[table], table))

    def stack(self, transform: TableTransform) -> DataFrame:
        """Union the results of ``transform`` for titles, ratings, crew and people, in that order."""
        return stack(transform(self[table], table) for table in TABLES)

    def open_all(self, spark: SparkSession) -> "Catalog":
        """Eagerly load all four tables concurrently. Useful when loading triggers a Spark job."""
        run_concurrently(spark, self._open_table, TABLES)
        return self

    def current(self) -> "Catalog":
        """Return a catalogue deduplicated by id, keeping the last listed record."""
        return self.map(lambda records, table: get_latest_records(records, table.key))


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table in a data directory."""
    return f"{data_dir}/{name}{TABLE_EXTENSION}"


def read_stored_catalog(spark: SparkSession, data_dir: str) -> Catalog:
    """Read all stored records, including those with duplicate ids."""
    return Catalog(
        lambda table: _read_table(spark, data_dir, table.name, table.stored_schema)
    )


def read_current_catalog(spark: SparkSession, data_dir: str) -> Catalog:
    """Read the latest stored record for each id."""
    return read_stored_catalog(spark, data_dir).current()


def read_raw_lines(spark: SparkSession, data_dir: str) -> Catalog:
    """Read the raw input lines for each table."""
    return Catalog(
        lambda table: _read_table(spark, data_dir, table.lines_name, LINE_SCHEMA)
    )


def read_checked_lines(spark: SparkSession, data_dir: str) -> Catalog:
    """Read, parse and validate the raw input lines."""
    return read_raw_lines(spark, data_dir).map(check_lines)


def read_rating_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all rating feed messages received so far as a batch DataFrame."""
    return _read_table(spark, data_dir, FEED_TABLE, FEED_SCHEMA)


def _read_table(
    spark: SparkSession, data_dir: str, name: str, schema: StructType | str
) -> DataFrame:
    return spark.read.schema(schema).parquet(table_path(data_dir, name))
