"""Hourly counts of rating updates by genre."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinetally.functions.lists import clean_list
from cinetally.functions.periods import HOUR, period_no
from cinetally.operators.joins import lookup_join
from cinetally.streaming.feed import foreach_on_time_batch
from cinetally.streaming.job import StreamJob
from cinetally.streaming.pruning import covering_ranges, overlaps_ranges, filter_by_keys
from cinetally.streaming.tables import BatchTable, KeyedTable, get_or_create_snapshot

TITLE_HOUR_SCHEMA = "hour bigint, tconst string, count bigint"
COUNT_SCHEMA = "hour bigint, genre string, update_count bigint, title_count bigint"


class HourlyActivity:
    """Update counts and exact distinct title counts per UTC hour and genre (null for no genre).

    Only deduplicated, on-time updates are counted. Each batch is pre-aggregated by hour and title
    to limit skew from hot titles, then added to the hourly totals. A title increments an hour's
    ``title_count`` only if no previous batch contained it for that hour.
    """

    def __init__(self, job: StreamJob):
        self._job = job
        self._title_hours = BatchTable(
            job.folder("title_hours"), TITLE_HOUR_SCHEMA, ["hour"]
        )
        self._counts = KeyedTable(job.folder("counts"), COUNT_SCHEMA, ["hour", "genre"])

    def start(self, updates: DataFrame, titles: DataFrame) -> None:
        """Start processing ``updates``. Genres are snapshotted from ``titles`` on the first run."""
        title_genres = titles.select("tconst", clean_list("genres").alias("genres"))
        genres = get_or_create_snapshot(title_genres, self._job.folder("genres"))
        foreach_on_time_batch(
            self._job, updates, ["tconst", "updated_at"], partial(self._add, genres)
        )

    def read(self) -> DataFrame:
        hour_start = F.timestamp_seconds(F.col("hour") * HOUR).alias("hour_start")
        return self._counts.read().select(
            hour_start, "genre", "update_count", "title_count"
        )

    def _add(self, genres: DataFrame, batch_df: DataFrame, batch_id: int) -> None:
        hour = period_no("updated_at", HOUR).alias("hour")
        batch_counts = self._title_hours.write(
            batch_df.groupBy(hour, "tconst").count(), batch_id
        )
        in_range = overlaps_ranges(covering_ranges(batch_counts, "hour"), "hour")
        prior_counts = self._title_hours.read(before_batch=batch_id).filter(in_range)
        increments = _compute_genre_increments(batch_counts, prior_counts, genres)
        grouped = increments.unionByName(self._counts.read(in_range)).groupBy(
            "hour", "genre"
        )
        sums = [F.sum(name).alias(name) for name in ("update_count", "title_count")]
        self._counts.upsert(grouped.agg(*sums), batch_id)


def _compute_genre_increments(
    batch_counts: DataFrame, prior_counts: DataFrame, genres: DataFrame
) -> DataFrame:
    """Return the per-genre count increments for each (hour, tconst, count) row in the batch."""
    seen_df = prior_counts.select(
        "hour", "tconst", F.lit(True).alias("counted")
    ).distinct()
    flagged_df = batch_counts.join(seen_df, ["hour", "tconst"], "left")
    batch_genres = filter_by_keys(genres, batch_counts.select("tconst"))
    return lookup_join(flagged_df, batch_genres, "tconst", "left").select(
        "hour",
        F.explode_outer("genres").alias("genre"),
        F.col("count").alias("update_count"),
        F.isnull("counted").cast("long").alias("title_count"),
    )
