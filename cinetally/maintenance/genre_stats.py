"""Incrementally maintained runtime statistics per genre.

Sums and counts can be updated by subtraction, but a maximum cannot. The saved state is therefore a
runtime histogram per genre, which stays small and supports exact retraction of replaced records.
Each version also stores its titles' contributions so that they can be retracted later.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinetally.operators.ranking import first_per_group
from cinetally.operators.unions import stack
from cinetally.plans.steps import explode_genre_runtimes
from cinetally.sources.lines import content_fingerprint, latest_valid_records
from cinetally.sources.schemas import TITLES
from cinetally.storage.versions import VERSION_RANGE, VersionedFolder
from cinetally.storage.workspace import write_table

CONTRIBUTION_SCHEMA = (
    "tconst string, runtime_minutes int, genres array<string>, version int"
)
DELIVERY_SCHEMA = "fingerprint string, version int"


def save_genre_stats(titles: DataFrame, target: VersionedFolder) -> None:
    """Save initial statistics for the current titles, unless the folder already has a version."""
    if target.versions():
        return
    with target.new_version(0) as path:
        contributions = _write_contributions(titles, 0, path)
        _sum_counts(_to_signed_counts(contributions, 1)).write.parquet(
            f"{path}/runtimes"
        )


def apply_delivery(checked_lines: DataFrame, target: VersionedFolder) -> DataFrame:
    """Apply delivered title lines to the saved statistics and return a before/after comparison.

    Only the delivered titles are looked up and re-aggregated. Reapplying a delivery is a no-op
    that returns the original comparison.
    """
    (fingerprint,) = checked_lines.agg(content_fingerprint()).first()
    deliveries = target.read_all("delivery", DELIVERY_SCHEMA, VERSION_RANGE[1:])
    if applied := deliveries.filter(F.col("fingerprint") == fingerprint).first():
        paths = (
            target.find(version_no)
            for version_no in (applied.version - 1, applied.version)
        )
        return _compare_stats(
            *(target.spark.read.parquet(f"{path}/runtimes") for path in paths)
        )

    before = target.read("runtimes")
    contributions = target.read_all("contributions", CONTRIBUTION_SCHEMA)
    version = target.next_number()
    with target.new_version(version) as path:
        delivered = _write_contributions(
            latest_valid_records(checked_lines, TITLES), version, path
        )
        affected = contributions.join(delivered, "tconst", "left_semi")
        replaced = first_per_group(affected, ["tconst"], [F.desc("version")])
        updated = _sum_counts(
            before, _to_signed_counts(delivered, 1), _to_signed_counts(replaced, -1)
        )
        after = write_table(updated, f"{path}/runtimes")
        metadata = {"fingerprint": F.lit(fingerprint), "version": F.lit(version)}
        target.spark.range(1).withColumns(metadata).drop("id").write.parquet(
            f"{path}/delivery"
        )
    return _compare_stats(before, after)


def _write_contributions(titles: DataFrame, version: int, path: str) -> DataFrame:
    df = titles.select(
        "tconst", "runtime_minutes", "genres", F.lit(version).alias("version")
    )
    return write_table(df, f"{path}/contributions")


def _to_signed_counts(contributions: DataFrame, sign: int) -> DataFrame:
    count = F.lit(sign).cast("long").alias("count")
    return explode_genre_runtimes(contributions).select(
        "genre", "runtime_minutes", count
    )


def _sum_counts(*counts: DataFrame) -> DataFrame:
    totals = (
        stack(counts)
        .groupBy("genre", "runtime_minutes")
        .agg(F.sum("count").alias("count"))
    )
    return totals.filter(F.col("count") != 0)


def _compare_stats(before: DataFrame, after: DataFrame) -> DataFrame:
    combined = stack(
        [before.select("genre", F.col("count").alias("count_before")), after]
    )
    total_minutes = F.sum(F.col("runtime_minutes").cast("double") * F.col("count"))
    return combined.groupBy("genre").agg(
        F.zeroifnull(F.sum("count_before")).alias("count_before"),
        F.zeroifnull(F.sum("count")).alias("count_after"),
        (total_minutes / F.sum("count")).cast("float").alias("avg_runtime"),
        F.min("runtime_minutes").alias("min_runtime"),
        F.max("runtime_minutes").alias("max_runtime"),
    )
