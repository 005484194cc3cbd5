"""Tests for streaming jobs with multiple micro-batches, out-of-order data and crash recovery."""

import time
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from cinetally.sources.schemas import LINE_SCHEMA
from cinetally.storage.versions import VersionedFolder
from cinetally.storage.workspace import stage
from cinetally.streaming import queries
from cinetally.streaming.job import StreamJob
from cinetally.streaming.pruning import covering_ranges, overlaps_ranges, filter_by_keys
from cinetally.streaming.records import CurrentTitles
from cinetally.streaming.tables import KeyedTable
from tests.support import (
    add_file,
    assert_same_rows,
    make_timestamp,
    with_line_numbers,
    physical_plan,
    collect_rows,
    make_title,
    write_data_folder,
)

# Maps each job to its streaming source tables and the last table written in each micro-batch.
JOBS = {
    queries.stream_load_titles: (["title_basics_tsv"], "titles"),
    queries.stream_genre_runtime_stats: (["title_basics"], "genre_stats"),
    queries.stream_acclaimed_movies: (["title_basics", "title_ratings"], "matches"),
    queries.stream_prolific_crew: (["title_crew"], "counts"),
    queries.stream_current_ratings: (["rating_updates"], "ratings"),
    queries.stream_best_movies: (["rating_updates"], "leaders"),
    queries.stream_acclaim_changes: (["rating_updates"], "alerts"),
    queries.stream_hourly_activity: (["rating_updates"], "counts"),
    queries.stream_rating_bursts: (["rating_updates"], "bursts"),
}

# Maps each job that quarantines rows to its quarantine table and the kind of rows it holds.
QUARANTINE_OUTPUTS = {
    queries.stream_load_titles: ("quarantine", "quarantined_lines"),
    queries.stream_current_ratings: ("rejected", "rejected_updates"),
    queries.stream_acclaim_changes: ("too_late", "too_late_updates"),
    queries.stream_hourly_activity: ("too_late", "too_late_updates"),
    queries.stream_rating_bursts: ("too_late", "too_late_updates"),
}


def test_outlier_does_not_widen_batch_scan_ranges(spark):
    batch = spark.range(90_000, 90_100).union(spark.range(7, 8))
    assert (
        spark.range(100_000)
        .filter(overlaps_ranges(covering_ranges(batch, "id"), "id"))
        .count()
        == 101
    )


@pytest.mark.parametrize("keys", [3, 3_000])
def test_filter_by_keys_avoids_shuffle(spark, keys):
    matching = filter_by_keys(stage(spark.range(10_000)), spark.range(keys))
    assert matching.count() == keys and "hashpartitioning" not in physical_plan(
        matching
    )


def test_filter_by_keys_pushes_down_range_for_large_key_sets(spark):
    keys = spark.range(5_000, 5_500).selectExpr("nullif(id, 5000) AS id")
    matching = filter_by_keys(stage(spark.range(10_000)), keys)
    assert_same_rows(matching, keys.dropna())
    assert "GreaterThanOrEqual(id,5001), LessThanOrEqual(id,5499)" in physical_plan(
        matching
    )


class StreamingFeed:
    """Test harness that appends source files one at a time and runs the job after each."""

    def __init__(self, spark, folder, job, **tables):
        self._data = Path(write_data_folder(folder / "data", **tables))
        self._run = lambda: job(spark, str(self._data), output=str(folder / "out"))

    def deliver(self, *updates):
        """Append rating updates, run the job and return its sorted rows.

        Each update is (minute, tconst, rating, votes). The minute is also the update ID.
        """
        rows = [
            (m, *rest, make_timestamp(minutes=m), make_timestamp(minutes=m + 1))
            for m, *rest in updates
        ]
        add_file(self._data, "rating_updates", rows)
        return sorted(collect_rows(self._run()))


def test_best_movie_is_replaced_when_its_rating_drops(spark, tmp_path):
    feed = StreamingFeed(
        spark,
        tmp_path,
        queries.stream_best_movies,
        title_basics=with_line_numbers(
            make_title(f"tt{name}", name, 1950, genres=["War"]) for name in "AB"
        ),
        title_ratings=with_line_numbers([("ttA", 6.0, 1), ("ttB", 7.0, 1)]),
    )
    assert feed.deliver((10, "ttA", 9.0, 1)) == [(5, "War", "ttA", "A", 9.0)]
    assert feed.deliver((20, "ttA", 2.0, 1)) == [(5, "War", "ttB", "B", 7.0)]
    assert feed.deliver((15, "ttA", 10.0, 1)) == [(5, "War", "ttB", "B", 7.0)]


def test_late_update_retracts_alert(spark, tmp_path):
    feed = StreamingFeed(spark, tmp_path, queries.stream_acclaim_changes)
    alerts = feed.deliver((0, "tt1", 5.0, 10**6), (600, "tt1", 8.0, 10**6))
    assert alerts == [(600, "tt1", make_timestamp(minutes=600), "entered")]
    assert feed.deliver((300, "tt1", 8.0, 10**6)) == [
        (300, "tt1", make_timestamp(minutes=300), "entered")
    ]


def test_late_update_merges_bursts_and_duplicate_is_ignored(spark, tmp_path):
    feed = StreamingFeed(spark, tmp_path, queries.stream_rating_bursts)
    updates = [
        (minute, "tt1", 5.0, minute) for minute in (0, 1, 2, 3, 4, 64, 65, 66, 67, 68)
    ]
    assert [burst[3] for burst in feed.deliver(*updates)] == [5, 5]
    merged = [("tt1", make_timestamp(minutes=0), make_timestamp(minutes=68), 11, 68)]
    assert feed.deliver((34, "tt1", 5.0, 34)) == merged
    assert feed.deliver(updates[2]) == merged


def test_running_job_ingests_new_files_and_allows_concurrent_reads(spark, tmp_path):
    data_dir = Path(write_data_folder(tmp_path / "data"))
    output_dir = str(tmp_path / "out")
    reader = CurrentTitles(StreamJob(spark, output_dir))
    with StreamJob(spark, output_dir, interval="200 milliseconds") as job:
        CurrentTitles(job).start(
            job.read(f"{data_dir}/title_basics_tsv.parquet", LINE_SCHEMA)
        )
        assert reader.read().isEmpty()
        add_file(
            data_dir,
            "title_basics_tsv",
            [(1, "a.tsv", "tt1\tmovie\tA\tA\t0\t1990\t1\t90\tWar")],
        )
        deadline = time.monotonic() + 60
        while reader.read().isEmpty() and time.monotonic() < deadline:
            time.sleep(0.2)
        job.stop()
    assert collect_rows(reader.read().select("tconst")) == [("tt1",)]
    assert not spark.streams.active


def test_keyed_table_reads_are_consistent_across_compaction(spark, tmp_path):
    schema = "key string, value int"
    table = KeyedTable(VersionedFolder(spark, str(tmp_path)), schema, ["key"])
    batches = [
        {"a": 1, "b": 1},
        {"a": None, "c": 2},
        {"b": 3},
        {"a": 4, "c": None},
        {"b": None},
    ]
    expected = {}
    for batch_id, batch in enumerate(batches):
        changes = spark.createDataFrame(list(batch.items()), schema)
        table.upsert(changes.withColumn("deleted", F.isnull("value")), batch_id)
        table.upsert(changes.withColumn("value", F.lit(99)), batch_id)
        expected = {key: value for key, value in (expected | batch).items() if value}
        assert_same_rows(table.read(), list(expected.items()))
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 2
