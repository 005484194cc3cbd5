"""Export the catalogue as tab-separated files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinetally.functions.fields import FIELD_SEPARATOR
from cinetally.operators.unions import stack
from cinetally.sources.catalog import Catalog
from cinetally.sources.lines import format_line
from cinetally.sources.schemas import TABLES, Table
from cinetally.storage.versions import VersionedFolder
from cinetally.threads import run_concurrently


def export_catalog(catalog: Catalog, target: VersionedFolder) -> str:
    """Write one folder of headerless UTF-8 files per table, replacing the previous export.

    Returns the path of the new version, which the report and the loaders accept as input.
    """
    with target.new_version() as path:

        def export_table(table: Table) -> None:
            catalog[table].select(format_line(table)).write.text(f"{path}/{table.name}")

        run_concurrently(target.spark, export_table, TABLES)
    return path


def read_exported_lines(target: VersionedFolder) -> DataFrame:
    """Read the lines of the current export as (table_name, record_id, line_text)."""
    path = target.current()
    return stack(
        target.spark.read.text(f"{path}/{table.name}").select(
            F.lit(table.name).alias("table_name"),
            F.substring_index("value", FIELD_SEPARATOR, 1).alias("record_id"),
            F.col("value").alias("line_text"),
        )
        for table in TABLES
    )
