"""Approximate aggregations using mergeable sketches, whose size does not grow with the data."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinetally.functions.periods import decade_start
from cinetally.operators.titles import explode_distinct_genres, per_member, with_crew
from cinetally.plans.steps import explode_genre_runtimes

PERCENTILES = (10, 50, 90, 99)

# Per-task sketches are merged in a two-level tree so that no single task has to merge them all.
SKETCHES_PER_MERGE = 1_000


def estimate_crew_counts(
    titles: DataFrame, crew: DataFrame, precision_bits: int = 13
) -> DataFrame:
    """Estimate distinct directors and writers per genre and decade, and per genre (null decade).

    HyperLogLog's standard error is 1.04 / sqrt(2 ** precision_bits), 1.1% by default. A genre's
    total is the union of its per-decade sketches, which avoids double counting.
    """
    dated_titles = titles.filter(F.col("start_year").isNotNull()).select(
        "tconst", "genres", decade_start(F.col("start_year")).alias("decade_start")
    )
    return (
        explode_distinct_genres(per_member(with_crew(dated_titles, crew)))
        .groupBy("genre", "decade_start")
        .agg(F.hll_sketch_agg(F.xxhash64("nconst"), precision_bits).alias("sketch"))
        .groupingSets([["genre", "decade_start"], ["genre"]], "genre", "decade_start")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("people"))
    )


def estimate_runtime_quantiles(
    titles: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate runtime percentiles per genre, without deduplicating title records or genres.

    Each estimate is an observed runtime whose relative rank error within the genre is at most
    ``rank_error``.
    """
    estimates = F.percentile_approx(
        "runtime_minutes",
        [percent / 100 for percent in PERCENTILES],
        math.ceil(1 / rank_error),
    )
    return (
        explode_genre_runtimes(titles)
        .groupBy("genre")
        .agg(
            F.count("*").alias("runtime_count"),
            *[
                estimates[i].alias(f"p{percent}")
                for i, percent in enumerate(PERCENTILES)
            ],
        )
    )


def find_frequently_updated_titles(
    updates: DataFrame, min_share: float = 0.001
) -> DataFrame:
    """Find titles with at least ``min_share`` of the feed's rows, in one pass over one column.

    A frequent-items sketch with m counters has an error of at most 3.5 / m of all rows. The sketch
    is sized to keep that within a quarter of ``min_share``, with a threshold at three quarters.
    Every title that reaches ``min_share`` is therefore reported, and none below half of it is.
    """
    max_error = min_share / 4
    threshold = 3 * min_share / 4
    max_titles = math.ceil(2 / min_share)
    num_counters = math.ceil(3.5 / max_error)
    partial_sketch = F.expr(f"approx_top_k_accumulate(tconst, {num_counters})")
    merged_sketch = F.expr(f"approx_top_k_combine(sketch, {num_counters})")
    top_titles = F.inline(F.expr(f"approx_top_k_estimate(sketch, {max_titles})"))
    # Group the final merge by a constant key, because combining zero sketches raises an error.
    return (
        updates.withColumn(
            "branch", F.floor(F.spark_partition_id() / SKETCHES_PER_MERGE)
        )
        .groupBy("branch")
        .agg(partial_sketch.alias("sketch"), F.count("*").alias("rows"))
        .groupBy(F.lit(True))
        .agg(merged_sketch.alias("sketch"), F.sum("rows").alias("total_rows"))
        .select(top_titles.alias("tconst", "estimated_rows"), "total_rows")
        .filter(F.col("estimated_rows") >= threshold * F.col("total_rows"))
    )
