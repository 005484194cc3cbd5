"""Build an SCD Type 2 history of title ratings from the rating feed."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinetally.functions.periods import WEEK, period_no
from cinetally.functions.predicates import has_usable_rating


def build_rating_periods(updates: DataFrame) -> DataFrame:
    """Collapse each title's consecutive updates with the same rating into one validity period.

    ``valid_to`` is exclusive, and null for the title's last period. Out-of-range ratings are
    dropped, and timestamp ties are resolved by the highest ``update_id``.

    The feed can be heavily skewed towards one title, so runs are merged within each week first.
    Only a week's first and last runs can cross a week boundary, so only those are shuffled to a
    single task per title.
    """
    deduplicated = (
        updates.filter(has_usable_rating())
        .groupBy("tconst", F.col("updated_at").alias("valid_from"))
        .agg(
            F.lit(None).cast("timestamp").alias("valid_to"),
            F.max_by("average_rating", "update_id").alias("average_rating"),
            F.max_by("num_votes", "update_id").alias("first_votes"),
            F.max_by("num_votes", "update_id").alias("last_votes"),
        )
    )
    weekly_runs = _merge_runs(
        deduplicated.withColumn("stretch", period_no("valid_from", WEEK))
    )
    return _merge_runs(weekly_runs).drop("stretch")


def _merge_runs(periods: DataFrame) -> DataFrame:
    """Merge open periods with consecutive periods of the same rating, per title and ``stretch``.

    The first and last periods of each window partition get a null ``stretch``, so the next pass
    can merge them across partitions.
    """
    window = Window.partitionBy("tconst", "stretch").orderBy("valid_from")
    running_window = window.rowsBetween(Window.unboundedPreceding, 0)
    rating = F.col("average_rating")
    open_rating = F.when(F.col("valid_to").isNull(), rating)
    flagged = periods.withColumns(
        {
            "starts": ~F.lag(open_rating).over(window).eqNullSafe(rating),
            "ends": ~F.coalesce(
                F.lead(rating).over(window) == open_rating, F.lit(False)
            ),
            "valid_to": F.coalesce("valid_to", F.lead("valid_from").over(window)),
        }
    )
    run_start_cols = {
        name: F.last(F.when(F.col("starts"), F.col(name)), ignorenulls=True).over(
            running_window
        )
        for name in ("valid_from", "first_votes")
    }
    is_interior = (F.count_if("starts").over(running_window) > 1) & F.col(
        "valid_to"
    ).isNotNull()
    merged = flagged.withColumns(
        {**run_start_cols, "stretch": F.when(is_interior, F.col("stretch"))}
    )
    return merged.filter("ends").select(*periods.columns)
