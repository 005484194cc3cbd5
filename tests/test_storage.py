"""Tests for scratch storage and versioned publishing."""

from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from cinetally.storage.filesystem import is_file
from cinetally.storage.versions import VersionedFolder
from cinetally.storage.workspace import (
    delete_staged,
    scratch_path,
    stage,
    stage_with_count,
    write_table,
)
from tests.support import collect_rows


def test_stage_writes_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(checkpoint_dir in file for file in stage(spark.range(3)).inputFiles())


def test_stage_with_count_handles_empty_and_nonempty_tables(spark):
    assert [stage_with_count(spark.range(num_rows))[1] for num_rows in (0, 5)] == [0, 5]


def test_delete_staged_only_deletes_staged_tables(spark, tmp_path):
    staged = stage(spark.range(3))
    written = write_table(spark.range(3), str(tmp_path / "mine"))
    files = staged.inputFiles()
    delete_staged(staged)
    assert files and not any(is_file(spark, file) for file in files)
    with pytest.raises(KeyError):
        delete_staged(written)
    assert written.count() == 3


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(SimpleNamespace(conf={}, sparkContext=context), "stage")


def test_publish_replaces_current_version_atomically(spark, tmp_path):
    folder = VersionedFolder(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        folder.read("numbers")
    folder.publish(numbers=spark.range(1))
    failing = spark.range(1).select(F.raise_error("lost").cast("int").alias("id"))
    with pytest.raises(PySparkException, match="lost"):
        folder.publish(numbers=spark.range(5, 6), others=failing)
    assert collect_rows(folder.read("numbers")) == [(0,)]
    folder.publish(numbers=spark.range(7, 8))
    assert collect_rows(folder.read("numbers")) == [(7,)]
    assert sorted(collect_rows(folder.read_all("numbers", "id bigint"))) == [(0,), (7,)]


def test_publish_preserves_unrelated_files(spark, tmp_path):
    (tmp_path / "2024-notes").mkdir()
    (tmp_path / "2024-notes" / "mine.txt").write_text("keep")
    VersionedFolder(spark, str(tmp_path)).publish(numbers=spark.range(1))
    assert (tmp_path / "2024-notes" / "mine.txt").read_text() == "keep"
