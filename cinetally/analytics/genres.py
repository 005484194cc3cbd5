"""Genre rating distributions, yearly trends and association rules."""

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinetally.functions.lists import clean_list
from cinetally.functions.predicates import is_movie
from cinetally.operators.histograms import value_at_position, with_cumulative_counts
from cinetally.operators.titles import (
    explode_distinct_genres,
    explode_genres_with_overall,
    with_rating,
)
from cinetally.storage.workspace import stage_with_count


def genre_rating_distribution(titles: DataFrame, ratings: DataFrame) -> DataFrame:
    """Compute the rating mean, vote-weighted mean, standard deviation and exact median by genre."""
    voted_titles = with_rating(titles, ratings).filter(F.col("num_votes") > 0)
    histogram = (
        explode_distinct_genres(voted_titles)
        .groupBy("genre", F.col("average_rating").cast("double").alias("rating"))
        .agg(F.count("*").alias("count"), F.sum("num_votes").alias("votes"))
    )
    rating = F.col("rating")
    count = F.col("count")
    group_size = F.col("group_rows")
    mean = F.sum(rating * count).over(Window.partitionBy("genre")) / group_size
    sum_of_squares = F.sum(count * (rating - F.col("mean")) ** 2)
    midpoint = (group_size + 1) / 2
    median = (
        value_at_position("rating", F.floor(midpoint))
        + value_at_position("rating", F.ceil(midpoint))
    ) / 2
    return (
        with_cumulative_counts(histogram, "genre", "rating")
        .withColumn("mean", mean)
        .groupBy("genre")
        .agg(
            F.sum(count).alias("title_count"),
            F.sum("votes").alias("total_votes"),
            F.first("mean").alias("mean_rating"),
            (F.sum(rating * F.col("votes")) / F.sum("votes")).alias("weighted_rating"),
            F.sqrt(sum_of_squares / F.sum(count)).alias("stddev_rating"),
            median.alias("median_rating"),
        )
    )


def genre_year_trends(titles: DataFrame) -> DataFrame:
    """Compute movie count, share, year-over-year change and 5-year mean runtime per genre and year.

    The change and the rolling mean use range windows over calendar years, so years without movies
    still count towards the lookback.
    """
    movies = titles.filter(is_movie() & F.col("start_year").isNotNull())
    yearly_stats = (
        explode_genres_with_overall(movies)
        .groupBy("by_genre", "genre", "start_year")
        .agg(
            F.count("*").alias("movie_count"),
            F.count("runtime_minutes").alias("timed"),
            F.sum("runtime_minutes").alias("minutes"),
        )
    )
    count = F.col("movie_count")
    year_total = F.sum(F.when(~F.col("by_genre"), count)).over(
        Window.partitionBy("start_year")
    )
    window = Window.partitionBy("genre").orderBy(F.col("start_year").cast("long"))
    previous_year = window.rangeBetween(-1, -1)
    trailing_5y = window.rangeBetween(-4, 0)
    rolling_mean = F.try_divide(
        F.sum("minutes").over(trailing_5y), F.sum("timed").over(trailing_5y)
    )
    return (
        yearly_stats.withColumn("year_share", count / year_total)
        .filter(F.col("genre").isNotNull())
        .select(
            "genre",
            "start_year",
            "movie_count",
            "year_share",
            (count - F.zeroifnull(F.sum(count).over(previous_year))).alias(
                "count_change"
            ),
            rolling_mean.alias("avg_runtime_5y"),
        )
    )


def genre_rules(
    titles: DataFrame, min_support: float = 0.005, min_confidence: float = 0.2
) -> DataFrame:
    """Mine association rules with any number of antecedent genres and a single consequent genre.

    ``min_support`` is a fraction of the titles that have at least one genre.
    """
    baskets = titles.select(clean_list("genres").alias("items")).filter(
        F.size("items") > 0
    )
    baskets, basket_count = stage_with_count(baskets)
    model = FPGrowth(minSupport=min_support, minConfidence=min_confidence).fit(baskets)
    return model.associationRules.select(
        F.array_join(F.sort_array("antecedent"), ",").alias("antecedent"),
        F.get("consequent", 0).alias("consequent"),
        F.round(F.col("support") * basket_count).cast("long").alias("title_count"),
        "confidence",
        "lift",
    )
