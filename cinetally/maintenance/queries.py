"""Entry points for the jobs that write tables from a data folder.

Each job writes to ``output`` and leaves the data folder unchanged. Without ``output``, it writes to
scratch space that lasts for the lifetime of the application. With ``chain``, an upsert starts from
the version last published in ``output`` instead of the data folder's stored table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinetally.maintenance import (
    cleaning,
    consolidation,
    cycle,
    export,
    file_load,
    genre_stats,
    history,
    overview,
    upserts,
)
from cinetally.sources.catalog import (
    read_checked_lines,
    read_current_catalog,
    read_raw_lines,
    read_rating_feed,
    read_stored_catalog,
)
from cinetally.sources.schemas import PEOPLE, RATINGS, TABLES, TITLES, Table
from cinetally.storage.versions import output_folder


def strict_file_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the delivery into typed tables, atomically per file, and return validation results."""
    return file_load.load_delivery(
        read_checked_lines(spark, data_dir), output_folder(spark, output)
    )


def upsert_titles(
    spark: SparkSession, data_dir: str, output: str | None = None, chain: bool = False
) -> DataFrame:
    """Upsert the delivered titles into the stored table, keeping one record per title."""
    return _upsert(spark, data_dir, TITLES, output, chain)


def upsert_ratings(
    spark: SparkSession, data_dir: str, output: str | None = None, chain: bool = False
) -> DataFrame:
    """Upsert the delivered ratings into the stored table, keeping one rating per title."""
    return _upsert(spark, data_dir, RATINGS, output, chain)


def upsert_people(
    spark: SparkSession, data_dir: str, output: str | None = None, chain: bool = False
) -> DataFrame:
    """Upsert the delivered people into the stored table, keeping one record per person."""
    return _upsert(spark, data_dir, PEOPLE, output, chain)


def upsert_credits(
    spark: SparkSession, data_dir: str, output: str | None = None, chain: bool = False
) -> DataFrame:
    """Replace the credits of each delivered title and return every credit's merge outcome."""
    target = output_folder(spark, output)
    crew = target.read("crew") if chain else read_current_catalog(spark, data_dir).crew
    return upserts.upsert_credits(
        crew, read_checked_lines(spark, data_dir).crew, target
    )


def delivery_title_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the field-level changes that the delivery would make to the stored titles."""
    stored = read_current_catalog(spark, data_dir)
    delivery = read_checked_lines(spark, data_dir)
    return upserts.preview_title_changes(stored.titles, delivery.titles)


def refresh_genre_runtime_stats(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save the runtime statistics of the stored titles, then apply the delivery incrementally."""
    target = output_folder(spark, output)
    genre_stats.save_genre_stats(read_current_catalog(spark, data_dir).titles, target)
    return genre_stats.apply_delivery(
        read_checked_lines(spark, data_dir).titles, target
    )


def rating_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the validity periods of each title's ratings."""
    periods = history.build_rating_periods(read_rating_feed(spark, data_dir))
    return output_folder(spark, output).publish(history=periods)["history"]


def title_overview(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish every title with its rating and the names of its directors and writers."""
    df = overview.build_title_overview(read_current_catalog(spark, data_dir))
    return output_folder(spark, output).publish(overview=df)["overview"]


def export_catalog_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the current catalogue as tab-separated files and return the lines written."""
    target = output_folder(spark, output)
    export.export_catalog(read_current_catalog(spark, data_dir), target)
    return export.read_exported_lines(target)


def catalog_update_cycle(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the delivery in two batches, split by line number, and report after each."""
    target = output_folder(spark, output)
    midpoints = {
        table: read_raw_lines(spark, data_dir)[table]
        .selectExpr("min(line_no) + (max(line_no) - min(line_no)) div 2")
        .first()[0]
        for table in TABLES
    }

    def ingest_and_report(delivery_no: int) -> DataFrame:
        def filter_batch(lines: DataFrame, table: Table) -> DataFrame:
            in_first_half = F.col("line_no") <= F.lit(midpoints[table])
            return lines.filter(in_first_half if delivery_no == 1 else ~in_first_half)

        initial_dir = data_dir if delivery_no == 1 else None
        report = cycle.update_catalog(
            read_checked_lines(spark, data_dir).map(filter_batch), target, initial_dir
        )
        return (
            report.stacked()
            .drop("first_row")
            .selectExpr(f"{delivery_no} AS delivery_no", "*")
        )

    return ingest_and_report(1).union(ingest_and_report(2))


def clean_catalog(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish cleaned tables and quarantine duplicate, implausible and orphaned records."""
    return cleaning.clean_catalog(
        read_stored_catalog(spark, data_dir), output_folder(spark, output)
    )


def consolidate_people(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge people entered under multiple ids and reassign their credits to the surviving id."""
    catalog = read_current_catalog(spark, data_dir)
    target = output_folder(spark, output)
    return consolidation.consolidate_people(catalog.people, catalog.crew, target)


def _upsert(
    spark: SparkSession, data_dir: str, table: Table, output: str | None, chain: bool
) -> DataFrame:
    target = output_folder(spark, output)
    stored = (
        target.read("records")
        if chain
        else read_current_catalog(spark, data_dir)[table]
    )
    return upserts.upsert_records(
        stored, read_checked_lines(spark, data_dir)[table], table, target
    )
