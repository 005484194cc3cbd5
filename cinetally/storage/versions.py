"""Versioned output with atomic commits.

Each write goes to a new numbered folder, and a commit marker is added once all of its tables are
complete. Readers only see committed folders, so a failed job leaves the previous version in place.
Nothing is overwritten or deleted; cleanup of old versions is left to the storage retention policy.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cinetally.storage import filesystem
from cinetally.storage.workspace import scratch_path, write_table
from cinetally.threads import run_concurrently

COMMIT_MARKER = "_COMMITTED"

# Version numbers are zero-padded to this width so that their folders sort in numeric order.
VERSION_DIGITS = 12
VERSION_RANGE = range(10**VERSION_DIGITS)


@dataclass(frozen=True)
class VersionedFolder:
    """A folder of versioned tables, laid out as ``<root>/<version>-<attempt>/<table>``.

    Supports a single writer and any number of concurrent readers.
    """

    spark: SparkSession
    root: str

    def versions(self) -> dict[int, str]:
        """Return a mapping of committed version numbers to paths, oldest first."""
        paths = self._committed("[0-9]" * VERSION_DIGITS)
        return {int(path.rpartition("/")[2][:VERSION_DIGITS]): path for path in paths}

    def find(self, version: int) -> str | None:
        """Return the path of ``version``, or ``None`` if it is not committed."""
        return max(self._committed(f"{version:0{VERSION_DIGITS}d}"), default=None)

    def current(self) -> str:
        """Return the path of the latest committed version."""
        versions = self.versions()
        if not versions:
            raise FileNotFoundError(f"Nothing has been published in {self.root} yet.")
        return versions[max(versions)]

    def next_number(self) -> int:
        """Return the latest committed version number plus one, or 0 if there is none."""
        return max(self.versions(), default=-1) + 1

    def subfolder(self, name: str) -> "VersionedFolder":
        """Return an independently versioned subfolder."""
        return VersionedFolder(self.spark, f"{self.root}/{name}")

    @contextmanager
    def new_version(self, version: int | None = None) -> Iterator[str]:
        """Yield a path to write tables under, and commit it if the block succeeds."""
        version = self.next_number() if version is None else version
        path = f"{self.root}/{version:0{VERSION_DIGITS}d}-{uuid.uuid4().hex[:12]}"
        yield path
        filesystem.touch(self.spark, f"{path}/{COMMIT_MARKER}")

    def publish(self, **tables: DataFrame) -> dict[str, DataFrame]:
        """Atomically publish the tables as a new version and return them read back from storage."""
        with self.new_version() as path:
            written_dfs = run_concurrently(
                self.spark,
                lambda name: write_table(tables[name], f"{path}/{name}"),
                list(tables),
            )
        return dict(zip(tables, written_dfs))

    def read(self, table: str) -> DataFrame:
        """Read a table from the current version."""
        return self.spark.read.parquet(f"{self.current()}/{table}")

    def read_all(
        self, table: str, schema: StructType | str, versions: range = VERSION_RANGE
    ) -> DataFrame:
        """Read an append-only table across the given committed ``versions`` (all by default)."""
        paths = [
            f"{path}/{table}"
            for version, path in self.versions().items()
            if version in versions
        ]
        df = self.spark.read.schema(schema).parquet(*paths)
        # limit(0) tells the optimiser that the table is empty, so it can eliminate joins with it.
        return df if paths else df.limit(0)

    def _committed(self, version_pattern: str) -> list[str]:
        markers = filesystem.glob(
            self.spark, f"{self.root}/{version_pattern}-*/{COMMIT_MARKER}"
        )
        return [marker.removesuffix(f"/{COMMIT_MARKER}") for marker in markers]


def output_folder(spark: SparkSession, output: str | None) -> VersionedFolder:
    """Return the versioned folder at ``output``, or a scratch folder if no path is given."""
    return VersionedFolder(spark, output or scratch_path(spark, "output"))


def resolve_current_version(spark: SparkSession, location: str) -> str:
    """Return the latest committed version's path, or ``location`` itself if it has no versions."""
    versions = VersionedFolder(spark, location).versions()
    return versions[max(versions)] if versions else location
