"""Hadoop FileSystem helpers that work on any file system Spark can read."""

from pyspark.sql import SparkSession


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a Hadoop glob pattern."""
    filesystem, path = _resolve_filesystem(spark, pattern)
    return sorted(
        status.getPath().toString() for status in filesystem.globStatus(path) or []
    )


def is_file(spark: SparkSession, location: str) -> bool:
    """Return whether ``location`` exists and is a file."""
    filesystem, path = _resolve_filesystem(spark, location)
    return filesystem.exists(path) and filesystem.getFileStatus(path).isFile()


def touch(spark: SparkSession, file: str) -> None:
    """Create an empty file. Fails if it exists."""
    filesystem, path = _resolve_filesystem(spark, file)
    filesystem.create(path, False).close()


def write_file(spark: SparkSession, file: str, content: bytes) -> None:
    """Create a small file with the given content. Fails if it exists."""
    filesystem, path = _resolve_filesystem(spark, file)
    stream = filesystem.create(path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return ``location`` as a fully qualified URI that resolves the same way on every node."""
    filesystem, path = _resolve_filesystem(spark, location)
    return filesystem.makeQualified(path).toString()


def make_temporary_folder(spark: SparkSession, parent: str, name: str) -> str:
    """Create a folder that is deleted when the application exits. Fails if it exists."""
    filesystem, path = _resolve_filesystem(spark, f"{parent}/{name}")
    if filesystem.exists(path):
        raise FileExistsError(path.toString())
    filesystem.mkdirs(path)
    filesystem.deleteOnExit(path)
    return path.toString()


def remove_folder(spark: SparkSession, folder: str) -> None:
    """Delete a folder recursively. Use only on folders created by this application."""
    filesystem, path = _resolve_filesystem(spark, folder)
    filesystem.delete(path, True)


def _resolve_filesystem(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
