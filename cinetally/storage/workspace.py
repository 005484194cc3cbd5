"""Scratch space on shared storage for intermediate tables that must survive executor loss."""

import tempfile
import uuid
from functools import cache
from pathlib import Path
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cinetally.storage.filesystem import make_temporary_folder, remove_folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_staged_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the application's scratch folder, which is deleted on exit."""
    return f"{_application_folder(spark, _shared_folder(spark))}/{label}-{uuid.uuid4().hex}"


def write_table(frame: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet table and read it back. Fails if the path exists."""
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def stage(frame: DataFrame) -> DataFrame:
    """Materialise ``frame`` as a Parquet table in the scratch folder and read it back.

    This truncates the lineage, survives executor loss, and gives the optimiser the actual size
    instead of an estimate.
    """
    path = scratch_path(frame.sparkSession, "stage")
    staged_df = write_table(frame, path)
    _staged_paths[staged_df] = path
    return staged_df


def delete_staged(*staged_dfs: DataFrame) -> None:
    """Delete the files of DataFrames returned by ``stage``. Stage any dependent results first."""
    for frame in staged_dfs:
        remove_folder(frame.sparkSession, _staged_paths.pop(frame))


def stage_with_metrics(
    frame: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Stage ``frame`` and compute the named global aggregates in the same pass."""
    observation = Observation()
    metric_cols = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return stage(frame.observe(observation, *metric_cols)), observation.get


def stage_with_count(frame: DataFrame) -> tuple[DataFrame, int]:
    """Stage ``frame`` and count its rows in the same pass."""
    staged_df, metrics = stage_with_metrics(frame, rows=F.count("*"))
    return staged_df, metrics["rows"]


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.startswith("local"):
        return Path(tempfile.gettempdir()).as_uri()
    raise RuntimeError(
        f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach."
    )


@cache
def _application_folder(spark: SparkSession, shared_folder: str) -> str:
    return make_temporary_folder(spark, shared_folder, f"cinetally-{uuid.uuid4().hex}")
