"""Data quality metrics for the rating feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinetally.functions.periods import utc_date
from cinetally.functions.predicates import (
    has_usable_rating,
    is_too_late,
    publication_delay,
)


def feed_health(updates: DataFrame) -> DataFrame:
    """Count distinct updates, and those the streaming jobs would drop, per UTC publication date.

    ``repeats`` counts duplicate deliveries. All other metrics use deduplicated updates.
    """
    deduplicated = updates.groupBy(
        "update_id",
        utc_date("published_at").alias("published_on"),
        publication_delay().alias("delay"),
        is_too_late().alias("too_late"),
        (~has_usable_rating()).alias("off_scale"),
    ).count()
    return deduplicated.groupBy("published_on").agg(
        F.count("*").alias("updates"),
        F.sum(F.col("count") - 1).alias("repeats"),
        F.count_if("too_late").alias("too_late"),
        F.count_if("off_scale").alias("off_scale"),
        F.max("delay").alias("longest_delay_seconds"),
    )
