"""Runtime support for operators: Arrow UDFs, code and file distribution, and staging tables."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cache
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from cinetally.storage import filesystem, workspace

Batches = Iterator[pa.RecordBatch]

# Python worker memory is a multiple of the batch size, which can reach 64 MB by default in Spark.
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 * 2**20

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition's Arrow batches."""
    _prepare_session(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_cogroups(
    left: GroupedData, right: GroupedData, func: Callable, schema: str
) -> DataFrame:
    """Apply ``func`` to each key's two Arrow tables. The caller must bound their sizes."""
    _prepare_session(left.session)
    return left.cogroup(right).applyInArrow(func, schema)


def apply_batch_udf(
    func: Callable[..., pa.Array], return_type: str, *columns: Column | str
) -> Column:
    """Apply ``func`` to the given columns as a vectorized Arrow UDF."""

    def process_batch(*arrays: pa.Array) -> pa.Array:
        return func(*arrays)

    _prepare_session(SparkSession.active())
    return F.arrow_udf(process_batch, return_type)(*columns)


def apply_row_udf(func: Callable, return_type: str, *columns: Column | str) -> Column:
    """Apply ``func`` row by row inside an Arrow UDF. Intended for expensive per-row work."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def process_rows(*arrays: pa.Array) -> pa.Array:
        return pa.array(
            list(map(func, *(array.to_pylist() for array in arrays))), arrow_type
        )

    return apply_batch_udf(process_rows, return_type, *columns)


def iter_rows(batches: Batches) -> Iterator[tuple]:
    """Yield the rows of a stream of batches as tuples."""
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def share_file(spark: SparkSession, content: bytes, suffix: str) -> str:
    """Distribute a file to all current and future executors and return its ``SparkFiles`` name."""
    path = _write_scratch_file(spark, content, suffix)
    spark.sparkContext.addFile(path)
    return path.rpartition("/")[2]


def stage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a table on shared storage and clean up its shuffle files."""
    with _shuffle_cleanup_enabled(df.sparkSession):
        return workspace.stage(df)


def stage_and_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Stage ``df`` and count its rows in the same pass."""
    with _shuffle_cleanup_enabled(df.sparkSession):
        return workspace.stage_with_count(df)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)


@cache
def _prepare_session(spark: SparkSession) -> None:
    """Ship the package to executors, and cap the Arrow batch size unless already configured."""
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, str(BATCH_BYTES))
    pkg_dir = Path(__file__).parents[1]
    if not pkg_dir.is_dir():
        return  # The package was imported from an archive submitted with the application.
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in pkg_dir.rglob("*.py"):
            archive.writestr(
                source.relative_to(pkg_dir.parent).as_posix(), source.read_bytes()
            )
    spark.sparkContext.addPyFile(_write_scratch_file(spark, buffer.getvalue(), ".zip"))


def _write_scratch_file(spark: SparkSession, content: bytes, suffix: str) -> str:
    path = f"{workspace.scratch_path(spark, 'file')}/{uuid.uuid4().hex}{suffix}"
    filesystem.write_file(spark, path, content)
    return filesystem.qualify_path(spark, path)
