"""Top-N selection, deduplication, row numbering and running totals."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinetally.storage.workspace import stage, stage_with_count

Columns = Sequence[Column | str]

# Distinct keys per block of a running total. For a 32-bit key, also the maximum block count.
KEYS_PER_BLOCK = 2**16

# Maximum number of slice offsets to broadcast. Slice keys may be file paths.
MAX_BROADCAST_SLICES = 50_000


def top_per_group(
    df: DataFrame, group_by: Columns, order_by: Columns, limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with their 1-based rank as ``place``.

    Spark also applies rank limits of up to 1,000 before the shuffle, so each task emits at
    most ``limit`` rows per group, regardless of group size.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(f"place <= {limit}")


def first_per_group(df: DataFrame, group_by: Columns, order_by: Columns) -> DataFrame:
    """Return the first row of each group."""
    return top_per_group(df, group_by, order_by, 1).drop("place")


def get_latest_records(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate by ``key``, keeping the record with the highest ``line_no``."""
    return first_per_group(df, [key], [F.desc("line_no")])


def top_overall(df: DataFrame, order_by: Columns, limit: int) -> DataFrame:
    """Return the first ``limit`` rows overall, with their 1-based rank as ``place``."""
    top_rows = df.orderBy(*order_by).limit(limit)
    return top_rows.withColumn("place", F.row_number().over(Window.orderBy(*order_by)))


def with_position(df: DataFrame, order_by: Columns) -> DataFrame:
    """Add a 1-based global row number as ``position``, without a single-partition sort."""
    sorted_df = df.orderBy(*order_by).withColumns(
        {"slice": F.spark_partition_id(), "serial": F.monotonically_increasing_id()}
    )
    return assign_global_positions(stage(sorted_df), ["slice"]).drop("slice")


def assign_global_positions(staged_df: DataFrame, slice_keys: list[str]) -> DataFrame:
    """Convert a ``serial`` that is consecutive within each slice into a global ``position``.

    A slice is the rows processed by one task, and ``slice_keys`` define the slice order. The input
    is read twice, so it must be staged for ``serial`` to be stable across reads.
    """
    cumulative_window = Window.orderBy(*slice_keys).rowsBetween(
        Window.unboundedPreceding, 0
    )
    offset = F.sum("rows").over(cumulative_window) - F.col("last_serial")
    offsets, num_slices = stage_with_count(
        staged_df.groupBy(*slice_keys)
        .agg(F.count("*").alias("rows"), F.max("serial").alias("last_serial"))
        .select(*slice_keys, offset.alias("shift"))
    )
    if num_slices <= MAX_BROADCAST_SLICES:
        offsets = F.broadcast(offsets)
    return (
        staged_df.join(offsets, slice_keys, "left")
        .withColumn("position", F.col("serial") + F.col("shift"))
        .drop("serial", "shift")
    )


def with_running_totals(df: DataFrame, key: Column, **totals: Column) -> DataFrame:
    """Add an inclusive running total, ordered by ``key``, for each named column.

    ``key`` must be a unique 32-bit integer. Sums are computed within blocks of adjacent keys and
    then across blocks, so no window holds more than ``KEYS_PER_BLOCK`` rows.
    """
    with_blocks = df.withColumns({"block": F.floor(key / KEYS_PER_BLOCK), **totals})
    preceding_blocks = Window.orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    block_offsets = (
        with_blocks.groupBy("block")
        .agg(*[F.sum(name).alias(name) for name in totals])
        .select(
            "block",
            *[F.sum(n).over(preceding_blocks).alias(f"carried_{n}") for n in totals],
        )
    )
    block_window = (
        Window.partitionBy("block")
        .orderBy(key)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = [
        (F.sum(name).over(block_window) + F.zeroifnull(f"carried_{name}")).alias(name)
        for name in totals
    ]
    return with_blocks.join(block_offsets, "block").select(*df.columns, *running_totals)
