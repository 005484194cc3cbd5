"""Load each file of a delivery atomically and idempotently."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cinetally.operators.joins import lookup_join
from cinetally.operators.ranking import first_per_group
from cinetally.operators.unions import stack
from cinetally.sources.catalog import Catalog
from cinetally.sources.lines import content_fingerprint
from cinetally.sources.schemas import INTEGER, TABLES, TEXT, Table
from cinetally.storage.versions import VersionedFolder
from cinetally.storage.workspace import write_table
from cinetally.threads import run_concurrently

FILE_VALIDATION_SCHEMA = (
    "file_name string, line_count bigint, bad_lines bigint, first_bad_line_no bigint, "
    "accepted boolean, fingerprint string, check_no int, load_no int"
)

_FILE_KEY = ["file_name", "fingerprint"]


def load_delivery(delivery: Catalog, target: VersionedFolder) -> DataFrame:
    """Append fully valid files to the four typed tables and return each file's validation result.

    A table's new records and validation results are committed together. A rerun skips files that
    are already loaded and retries rejected files, which may have been fixed. Files are identified
    by name and content fingerprint, so a known name with different content counts as a new file.
    """
    run_concurrently(
        target.spark, lambda table: load_table(delivery[table], table, target), TABLES
    )
    return stack(read_file_validations(target, table) for table in TABLES)


def load_table(checked_lines: DataFrame, table: Table, target: VersionedFolder) -> None:
    """Validate one table's files and append the accepted ones that are not yet loaded."""
    folder = target.subfolder(table.name)
    version = folder.next_number()
    loaded_files = folder.read_all("verdicts", FILE_VALIDATION_SCHEMA).filter(
        "accepted AND check_no = load_no"
    )
    validations = (
        _validate_files(checked_lines)
        .join(loaded_files.select(*_FILE_KEY, "load_no"), _FILE_KEY, "left")
        .withColumns(
            {
                "check_no": F.lit(version),
                "load_no": F.coalesce("load_no", F.lit(version)),
            }
        )
    )
    with folder.new_version(version) as path:
        new_files = write_table(validations, f"{path}/verdicts").filter(
            "accepted AND check_no = load_no"
        )
        records = lookup_join(
            checked_lines, new_files.select("file_name", "load_no"), "file_name"
        )
        records.select(_record_schema(table).names).write.parquet(f"{path}/records")


def read_loaded_records(target: VersionedFolder, table: Table) -> DataFrame:
    """Read the typed records of all accepted files, with ``file_name`` and 0-based ``load_no``."""
    return target.subfolder(table.name).read_all("records", _record_schema(table))


def read_file_validations(target: VersionedFolder, table: Table) -> DataFrame:
    """Return the latest validation result for each file name, with its loaded row count."""
    validations = target.subfolder(table.name).read_all(
        "verdicts", FILE_VALIDATION_SCHEMA
    )
    latest = first_per_group(validations, ["file_name"], [F.desc("check_no")])
    row_counts = (
        read_loaded_records(target, table).groupBy("file_name", "load_no").count()
    )
    return latest.join(row_counts, ["file_name", "load_no"], "left").select(
        F.lit(table.name).alias("table_name"),
        *latest.drop("fingerprint", "check_no", "load_no").columns,
        F.zeroifnull("count").alias("loaded_rows"),
    )


def _validate_files(checked_lines: DataFrame) -> DataFrame:
    bad_line_no = F.when(F.col("reason").isNotNull(), F.col("line_no"))
    return checked_lines.groupBy("file_name").agg(
        F.count("*").alias("line_count"),
        F.count(bad_line_no).alias("bad_lines"),
        F.min(bad_line_no).alias("first_bad_line_no"),
        (F.count(bad_line_no) == 0).alias("accepted"),
        content_fingerprint(),
    )


def _record_schema(table: Table) -> StructType:
    return table.stored_schema.add("file_name", TEXT).add("load_no", INTEGER)
