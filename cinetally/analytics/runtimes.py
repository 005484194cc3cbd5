"""Runtime statistics by type, decade and genre, and runtime outlier detection."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinetally.functions.periods import decade_start
from cinetally.operators.histograms import value_at_position, with_cumulative_counts
from cinetally.operators.joins import lookup_join
from cinetally.operators.titles import explode_genres_with_overall
from cinetally.storage.workspace import stage


def build_runtime_cube(titles: DataFrame) -> DataFrame:
    """Compute title counts and runtime statistics for all eight groupings by type, decade and genre.

    The ``by_`` flags distinguish subtotal nulls from null values. A title counts once per group,
    so totals across genres are computed from titles rather than from per-genre rows. The other
    two dimensions are additive and are rolled up from the small set of finest-grain aggregates.
    """
    base_aggregates = (
        explode_genres_with_overall(titles)
        .groupBy(
            "by_genre",
            "genre",
            "title_type",
            decade_start(F.col("start_year")).alias("decade_start"),
        )
        .agg(
            F.count("*").alias("titles"),
            F.count("runtime_minutes").alias("timed"),
            F.sum("runtime_minutes").alias("minutes"),
            F.min("runtime_minutes").alias("shortest"),
            F.max("runtime_minutes").alias("longest"),
        )
    )
    rollups = ([], ["title_type"], ["decade_start"], ["title_type", "decade_start"])
    grouping_sets = [["by_genre", "genre", *rollup] for rollup in rollups]
    measures = {
        "title_count": F.sum("titles"),
        "avg_runtime": F.try_divide(F.sum("minutes"), F.sum("timed")),
        "min_runtime": F.min("shortest"),
        "max_runtime": F.max("longest"),
    }
    cube = base_aggregates.groupingSets(grouping_sets, *grouping_sets[-1]).agg(
        (F.grouping("title_type") == 0).alias("by_type"),
        (F.grouping("decade_start") == 0).alias("by_decade"),
        *[measure.alias(name) for name, measure in measures.items()],
    )
    return cube.select(
        "by_type",
        "by_decade",
        "by_genre",
        "title_type",
        "decade_start",
        "genre",
        *measures,
    )


def runtime_outliers(titles: DataFrame, iqr_multiplier: int = 3) -> DataFrame:
    """Find titles with a runtime more than ``iqr_multiplier`` IQRs outside their type's quartiles.

    For n sorted runtimes, the quartiles are the exact values at positions ceil(n/4) and ceil(3n/4).
    """
    runtimes = stage(titles.select("tconst", "title_type", "runtime_minutes").dropna())
    histogram = runtimes.groupBy("title_type", "runtime_minutes").count()
    quartile_size = F.col("group_rows") / 4
    quartiles = (
        with_cumulative_counts(histogram, "title_type", "runtime_minutes")
        .groupBy("title_type")
        .agg(
            value_at_position("runtime_minutes", F.ceil(quartile_size)).alias(
                "lower_quartile"
            ),
            value_at_position("runtime_minutes", F.ceil(3 * quartile_size)).alias(
                "upper_quartile"
            ),
        )
    )
    q1 = F.col("lower_quartile")
    q3 = F.col("upper_quartile")
    margin = iqr_multiplier * (q3.cast("long") - q1)
    within_bounds = F.col("runtime_minutes").between(q1 - margin, q3 + margin)
    outliers = lookup_join(runtimes, quartiles, "title_type").filter(~within_bounds)
    return outliers.select(*runtimes.columns, q1, q3)
