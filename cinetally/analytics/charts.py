"""Charts of movies, directors and vote counts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinetally.functions.periods import decade_start, week_start
from cinetally.functions.predicates import is_movie
from cinetally.functions.text import display_title
from cinetally.operators.joins import lookup_join
from cinetally.operators.ranking import (
    first_per_group,
    get_latest_records,
    top_overall,
    top_per_group,
    with_running_totals,
)
from cinetally.operators.titles import (
    explode_directors,
    explode_distinct_genres,
    with_crew,
    with_rating,
)
from cinetally.sources.catalog import Catalog
from cinetally.storage.workspace import stage, stage_with_metrics


def top_movies_by_decade_genre(
    titles: DataFrame, ratings: DataFrame, size: int = 10, min_votes: int = 100
) -> DataFrame:
    """The best-rated movies of each decade and genre; ties go by title, then by id."""
    movies = with_rating(
        titles.filter(is_movie() & F.col("start_year").isNotNull()), ratings
    )
    entries = explode_distinct_genres(
        movies.filter(F.col("num_votes") >= min_votes)
    ).withColumns(
        {"decade_start": decade_start(F.col("start_year")), "title": display_title()}
    )
    order = [F.desc("average_rating"), "title", "tconst"]
    chart = top_per_group(entries, ["decade_start", "genre"], order, size)
    return chart.select(
        "decade_start", "genre", "place", "tconst", "title", "average_rating"
    )


def weighted_movie_chart(
    titles: DataFrame, ratings: DataFrame, size: int = 250, prior_votes: int = 25_000
) -> DataFrame:
    """The best movies when each gets ``prior_votes`` extra votes for the mean rating of all."""
    movies = with_rating(titles.filter(is_movie()), ratings).filter(
        F.col("num_votes") > 0
    )
    movies, overall = stage_with_metrics(
        movies.select("tconst", display_title(), "num_votes", "average_rating"),
        mean=F.avg("average_rating"),
    )
    votes = F.col("num_votes").cast("double")
    points = votes * F.col("average_rating") + prior_votes * F.lit(overall["mean"])
    scored = movies.withColumn("score", points / (votes + prior_votes))
    chart = top_overall(scored, [F.desc("score"), "tconst"], size)
    return chart.select("place", "tconst", "title", "num_votes", "score")


def top_directors_by_genre(
    stored: Catalog, size: int = 10, min_movies: int = 3
) -> DataFrame:
    """The directors with the best mean movie rating in each genre, from all stored records.

    Means are compared to four decimals; ties go to more movies, then to the smaller id.
    """
    current = stored.current()
    movies = with_crew(
        with_rating(current.titles.filter(is_movie()), current.ratings), current.crew
    )
    records = (
        explode_distinct_genres(explode_directors(movies))
        .groupBy("genre", "nconst")
        .agg(
            F.count("*").alias("movie_count"),
            F.avg("average_rating").alias("mean_rating"),
        )
        .filter(F.col("movie_count") >= min_movies)
        .withColumn("rounded", F.round("mean_rating", 4))
    )
    order = [F.desc("rounded"), F.desc("movie_count"), "nconst"]
    chart = top_per_group(records, ["genre"], order, size)
    return _add_latest_label(chart, stored.people, "nconst", "primary_name").select(
        "genre", "place", "nconst", "primary_name", "movie_count", "mean_rating"
    )


def vote_ranking(ratings: DataFrame) -> DataFrame:
    """Each voted-on title's exact rank by votes, and the share of all votes down to that rank.

    Titles with equal votes share both, so only the distinct vote counts are ranked.
    """
    votes = F.col("num_votes")
    voted, overall = stage_with_metrics(
        ratings.filter(votes > 0).select("tconst", votes), votes=F.sum(votes)
    )
    levels = with_running_totals(
        voted.groupBy(votes).count(),
        -votes,
        titles_so_far=F.col("count"),
        votes_so_far=F.col("count") * votes,
    )
    ranks = levels.select(
        votes,
        (F.col("titles_so_far") - F.col("count") + 1).alias("vote_rank"),
        (F.col("votes_so_far") / F.lit(overall["votes"])).alias("cumulative_share"),
    )
    return lookup_join(voted, stage(ranks), "num_votes").select(
        "tconst", *ranks.columns
    )


def weekly_vote_gainers(
    updates: DataFrame, titles: DataFrame, size: int = 20
) -> DataFrame:
    """Per UTC week, the titles whose votes rose most since their previous week with an update.

    ``titles`` only supplies the names, and may hold all stored records.
    """
    weekly = updates.withColumn("week_start", week_start("updated_at"))
    closings = first_per_group(
        weekly, ["tconst", "week_start"], [F.desc("updated_at"), F.desc("update_id")]
    )
    previous = F.lag("num_votes").over(
        Window.partitionBy("tconst").orderBy("week_start")
    )
    gain = F.col("num_votes").cast("long") - previous
    gains = closings.select("week_start", "tconst", gain.alias("vote_gain")).filter(
        "vote_gain > 0"
    )
    chart = top_per_group(gains, ["week_start"], [F.desc("vote_gain"), "tconst"], size)
    return _add_latest_label(chart, titles, "tconst", "primary_title").select(
        "week_start", "place", "tconst", "vote_gain", "primary_title"
    )


def _add_latest_label(
    chart: DataFrame, records: DataFrame, key: str, label: str
) -> DataFrame:
    """Add a label from each id's last record to a short chart; null if the id has no record.

    Once staged, the chart is known to be small, and filters the records where they are scanned.
    """
    chart = stage(chart)
    charted = get_latest_records(records.join(chart, key, "left_semi"), key)
    return chart.join(charted.select(key, label), key, "left")
