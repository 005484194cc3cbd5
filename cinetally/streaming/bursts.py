"""Burst detection by sessionising each title's rating updates."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinetally.functions.periods import MICROSECONDS, MINUTE, period_no
from cinetally.streaming.feed import foreach_on_time_batch
from cinetally.streaming.job import StreamJob
from cinetally.streaming.pruning import covering_ranges, overlaps_ranges
from cinetally.streaming.tables import BatchTable, KeyedTable

# A session stores its update count and its first and last update. Times are epoch microseconds.
SESSION_SCHEMA = (
    "tconst string, update_count bigint, first_time bigint, first_id bigint, first_votes int, "
    "last_time bigint, last_id bigint, last_votes int"
)
SESSION_KEYS = ["tconst", "first_time"]


class RatingBursts:
    """Per-title sessions of ``min_updates`` or more updates at most ``max_gap`` seconds apart.

    Only deduplicated, on-time updates are counted. Updates in the same ``max_gap``-second slot
    always share a session, so each batch is pre-aggregated by title and slot to limit skew. Slots
    are then merged with stored sessions within the gap, and one slot may bridge two sessions.
    """

    def __init__(
        self, job: StreamJob, max_gap: int = 30 * MINUTE, min_updates: int = 5
    ):
        self._job = job
        self._max_gap = max_gap
        self._min_updates = min_updates
        self._slots = BatchTable(job.folder("slots"), SESSION_SCHEMA)
        self._runs = KeyedTable(
            job.folder("runs"), SESSION_SCHEMA, SESSION_KEYS, sort_by=["last_time"]
        )
        self._bursts = KeyedTable(job.folder("bursts"), SESSION_SCHEMA, SESSION_KEYS)

    def start(self, updates: DataFrame) -> None:
        foreach_on_time_batch(
            self._job, updates, ["tconst", "updated_at", "num_votes"], self._extend
        )

    def read(self) -> DataFrame:
        return self._bursts.read().select(
            "tconst",
            F.timestamp_micros("first_time").alias("first_at"),
            F.timestamp_micros("last_time").alias("last_at"),
            "update_count",
            (F.col("last_votes").cast("long") - F.col("first_votes")).alias(
                "vote_change"
            ),
        )

    def _extend(self, batch_df: DataFrame, batch_id: int) -> None:
        gap_us = self._max_gap * MICROSECONDS
        new_df = self._slots.write(
            _sessions_per_slot(batch_df, self._max_gap), batch_id
        )
        ranges = covering_ranges(new_df, "first_time", "last_time")
        within_gap = overlaps_ranges(
            [(lo - gap_us, hi + gap_us) for lo, hi in ranges], "first_time", "last_time"
        )
        stored_df = self._runs.read(within_gap, among=new_df.select("tconst"))
        changes = self._runs.upsert(
            _merge_sessions(stored_df, new_df, gap_us), batch_id
        )
        self._bursts.upsert(
            changes.filter(F.col("update_count") >= self._min_updates), batch_id
        )


def _sessions_per_slot(updates: DataFrame, slot_seconds: int) -> DataFrame:
    fields = {
        "time": "unix_micros(updated_at)",
        "id": "update_id",
        "votes": "num_votes",
    }
    boundary_exprs = [
        f"{sql} AS {prefix}_{name}"
        for prefix in ("first", "last")
        for name, sql in fields.items()
    ]
    return (
        updates.selectExpr("*", "1 AS update_count", *boundary_exprs)
        .groupBy("tconst", period_no("updated_at", slot_seconds))
        .agg(*[agg.alias(name) for name, agg in _session_aggregates().items()])
        .selectExpr("tconst", "length AS update_count", "first.*", "last.*")
    )


def _session_aggregates() -> dict[str, Column]:
    """Return the aggregate expressions that merge several sessions into one."""
    return {
        "length": F.sum("update_count"),
        "first": F.min(F.struct("first_time", "first_id", "first_votes")),
        "last": F.max(F.struct("last_time", "last_id", "last_votes")),
    }


def _merge_sessions(stored_df: DataFrame, new_df: DataFrame, gap_us: int) -> DataFrame:
    """Return the merged sessions, plus superseded stored sessions flagged ``deleted``."""
    # A stored session sorts before a new one with the same start time, so it keeps its key.
    title_window = Window.partitionBy("tconst").orderBy("first_time", F.desc("stored"))
    prev_end = F.max("last_time").over(
        title_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    session_no = F.count_if("opens").over(
        title_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    session_window = Window.partitionBy("tconst", "run_no")
    segments = (
        stored_df.withColumn("stored", F.lit(True))
        .unionByName(new_df.withColumn("stored", F.lit(False)))
        .withColumn(
            "opens", F.coalesce(F.col("first_time") - prev_end > gap_us, F.lit(True))
        )
        .withColumn("run_no", session_no)
        .withColumns(
            {
                name: agg.over(session_window)
                for name, agg in _session_aggregates().items()
            }
        )
    )
    return segments.filter("opens OR stored").selectExpr(
        "tconst",
        "length AS update_count",
        "first_time",
        "first.first_id",
        "first.first_votes",
        "last.*",
        "NOT opens AS deleted",
    )
