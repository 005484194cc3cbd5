"""Streaming sink tables with exactly-once micro-batch writes."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinetally.operators.ranking import first_per_group
from cinetally.storage.versions import VERSION_DIGITS, VersionedFolder
from cinetally.streaming.pruning import filter_by_keys

# Batch id of the initial data, loaded before the first micro-batch.
INITIAL_BATCH_ID = -1

# Number of batches compacted into a segment, and of segments compacted into one at the next level.
COMPACTION_FAN_IN = 4


class BatchTable:
    """An append-only table with idempotent writes: a batch replayed on restart adds no rows.

    If ``sort_by`` is set, batches are compacted into segments sorted by those columns. A read then
    opens O(log n) directories for n batches, and filters on those columns benefit from data
    skipping. Paths are derived from batch ids, so directories are never listed to find them.
    """

    def __init__(
        self,
        folder: VersionedFolder,
        schema: str,
        sort_by: Sequence[str] = (),
        compact_fn: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ):
        self._folder = folder
        self._schema = schema
        self._sort_by = sort_by
        self._reduce = compact_fn
        self._found: dict[range, str] = {}
        self._last_seen = INITIAL_BATCH_ID

    def write(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch unless it is already committed, and return its stored rows."""
        batch_path = self._write_once(range(batch_id, batch_id + 1), lambda: rows)
        segment = _segment_before(batch_id + 1)
        if self._sort_by and len(segment) > 1:
            self._write_once(segment, lambda: self._merged(segment))
        return self._scan([batch_path])

    def last_batch_id(self) -> int:
        """Return the last committed batch id, or ``INITIAL_BATCH_ID`` if there is none."""
        stride = 1
        while stride:
            probe_id = self._last_seen + stride
            if self._find(range(probe_id, probe_id + 1)):
                self._last_seen, stride = probe_id, 2 * stride
            else:
                stride //= 2
        return self._last_seen

    def read(self, before_batch: int | None = None) -> DataFrame:
        """Read all batches, or only those before ``before_batch``."""
        end = self.last_batch_id() + 1 if before_batch is None else before_batch
        paths = []
        while end > INITIAL_BATCH_ID:
            segment = _segment_before(end)
            paths = paths + self._paths(segment)
            end = segment.start
        return self._scan(paths)

    def read_last(self) -> DataFrame:
        """Read the latest batch, for tables where each batch is a full snapshot."""
        batch_id = self.last_batch_id()
        return self._scan(self._paths(range(batch_id, batch_id + 1)))

    def _merged(self, segment: range) -> DataFrame:
        return self._reduce(self._scan(self._paths(segment))).orderBy(*self._sort_by)

    def _paths(self, segment: range) -> list[str]:
        """Return the segment's path, or the paths of its subsegments if it is not compacted."""
        if path := self._find(segment):
            return [path]
        size = len(segment) // COMPACTION_FAN_IN
        subsegments = (
            [range(start, start + size) for start in segment[::size]] if size else []
        )
        return [path for subsegment in subsegments for path in self._paths(subsegment)]

    def _write_once(self, segment: range, rows: Callable[[], DataFrame]) -> str:
        if self._find(segment) is None:
            with self._home(segment).new_version(0) as path:
                rows().write.parquet(f"{path}/rows")
            self._found[segment] = path
        return self._found[segment]

    def _find(self, segment: range) -> str | None:
        if segment not in self._found and (path := self._home(segment).find(0)):
            self._found[segment] = path
        return self._found.get(segment)

    def _home(self, segment: range) -> VersionedFolder:
        prefix = "" if len(segment) == 1 else f"merged-{len(segment)}/"
        return self._folder.subfolder(f"{prefix}{segment.stop:0{VERSION_DIGITS}d}")

    def _scan(self, paths: list[str]) -> DataFrame:
        df = self._folder.spark.read.schema(self._schema).parquet(
            *[f"{p}/rows" for p in paths]
        )
        # limit(0) marks the relation as empty, so the optimiser can eliminate joins with it.
        return df if paths else df.limit(0)


class KeyedTable:
    """A merge-on-read table with one row per key, upserted without rewriting the whole table.

    Each batch appends only its changes, and reads select the latest row per key. Rows are ranked
    by ``recency_order`` if given, so that a late row cannot overwrite a newer one, then by batch
    id. A change with the optional ``deleted`` column set to true is a tombstone for its key.
    Segments are sorted by key; set ``sort_by`` if reads mostly filter on other columns.
    """

    def __init__(
        self,
        folder: VersionedFolder,
        schema: str,
        keys: Sequence[str],
        recency_order: Sequence[Column] = (),
        sort_by: Sequence[str] = (),
    ):
        changelog_schema = f"{schema}, batch_id bigint, deleted boolean"
        self._changes = BatchTable(
            folder, changelog_schema, sort_by or keys, self._newest
        )
        self._keys = keys
        self._order = [*recency_order, F.desc("batch_id")]

    def upsert(self, changes: DataFrame, batch_id: int) -> DataFrame:
        """Upsert a batch of changes (at most one per key) and return the stored changes."""
        versioned_changes = changes.withColumn("batch_id", F.lit(batch_id).cast("long"))
        return self._changes.write(versioned_changes, batch_id).drop("batch_id")

    def read(
        self, where: Column | None = None, among: DataFrame | None = None
    ) -> DataFrame:
        """Read current rows, optionally filtered by ``where`` and the single column of ``among``.

        Both filters are pushed down to the scans, so only matching rows are shuffled and merged.
        If ``where`` holds for a row, it must therefore hold for every newer row with the same key.
        """
        changes = self._changes.read()
        if where is not None:
            changes = changes.filter(where)
        if among is not None:
            changes = filter_by_keys(changes, among)
        return (
            self._newest(changes)
            .filter("deleted IS NOT TRUE")
            .drop("batch_id", "deleted")
        )

    def _newest(self, rows: DataFrame) -> DataFrame:
        return first_per_group(rows, self._keys, self._order)


def get_or_create_snapshot(rows: DataFrame, folder: VersionedFolder) -> DataFrame:
    """Snapshot a stream's static input on the first run, and reuse it on later runs."""
    return BatchTable(folder, rows.schema.toDDL()).write(rows, INITIAL_BATCH_ID)


def _segment_before(end: int) -> range:
    """Return the batch id range of the largest segment ending at ``end`` (exclusive)."""
    size = 1
    while end > 0 and end % (size * COMPACTION_FAN_IN) == 0:
        size *= COMPACTION_FAN_IN
    return range(end - size, end)
