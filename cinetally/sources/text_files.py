"""Readers for the catalogue's headerless TSV files, plain or compressed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinetally.operators.ranking import assign_global_positions
from cinetally.sources.catalog import Catalog
from cinetally.sources.lines import LoadResult, check_lines, load_lines, stage_checked
from cinetally.sources.schemas import TABLES, Table
from cinetally.storage import filesystem
from cinetally.storage.versions import resolve_current_version

FILE_EXTENSIONS = "{.tsv,.tsv.gz,.tsv.bz2,.tsv.zst}"


def locate_input(spark: SparkSession, folder: str, table: Table) -> str:
    """Return the glob pattern for a table's files in ``folder``, or raise ``FileNotFoundError``.

    For example, titles are read from ``title.basics*.tsv`` or from the files in ``title_basics/``.
    """
    patterns = (
        f"{folder}/{table.file_stem}*{FILE_EXTENSIONS}",
        f"{folder}/{table.name}",
    )
    for pattern in patterns:
        if filesystem.glob(spark, pattern):
            return pattern
    raise FileNotFoundError(
        f"Input {table.name} is missing: found no {' and no '.join(patterns)}"
    )


def check_files(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Parse and validate the text files at ``path``, which may be a file, folder or glob pattern.

    The files are read and parsed once, and the result is staged for downstream jobs.
    ``line_no`` starts at 1 and continues across files in path order.
    """
    paths = filesystem.glob(spark, path)
    if not paths:
        raise FileNotFoundError(f"Input {table.name} is missing: found no {path}")
    lines = spark.read.text(paths).select(
        "_metadata.file_path",
        "_metadata.file_block_start",
        "_metadata.file_name",
        F.monotonically_increasing_id().alias("serial"),
        F.col("value").alias("line_text"),
    )
    split_keys = ["file_path", "file_block_start"]
    numbered_df = assign_global_positions(
        stage_checked(check_lines(lines, table), [*split_keys, "serial"]), split_keys
    )
    return numbered_df.withColumnRenamed("position", "line_no").drop(*split_keys)


def load_files(
    spark: SparkSession, path: str, table: Table, strict: bool = True
) -> LoadResult:
    """Load the text files at ``path``. If ``strict``, fail on any invalid line."""
    return load_lines(check_files(spark, path, table), table, strict)


def check_folder(spark: SparkSession, folder: str) -> Catalog:
    """Parse and validate all four inputs, failing before any is read if one is missing.

    If the folder contains versioned exports, the latest version is read.
    """
    folder = resolve_current_version(spark, folder)
    paths = {table: locate_input(spark, folder, table) for table in TABLES}
    return Catalog(lambda table: check_files(spark, paths[table], table)).open_all(
        spark
    )
