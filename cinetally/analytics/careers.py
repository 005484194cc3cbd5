"""Career analytics for directors and writers. People are keyed by id, not by name."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinetally.functions.text import display_name, display_title
from cinetally.operators.joins import lookup_join
from cinetally.operators.ranking import with_position, with_running_totals
from cinetally.operators.titles import (
    explode_directors,
    per_member,
    explode_members_with_roles,
    with_crew,
    with_rating,
)
from cinetally.sources.catalog import Catalog
from cinetally.storage.workspace import stage


def build_filmographies(catalog: Catalog) -> DataFrame:
    """Return each known person's titles, numbered by year (nulls last) and then by id.

    Credits can be heavily skewed towards one person, so this avoids a per-person window. Credits
    are sorted globally and numbered by their offset from the person's first position.
    """
    titles = catalog.titles.select("tconst", display_title(), "start_year")
    credits = with_position(
        explode_members_with_roles(with_crew(titles, catalog.crew)),
        ["nconst", F.asc_nulls_last("start_year"), "tconst"],
    )
    names = catalog.people.select("nconst", display_name())
    offsets = (
        credits.groupBy("nconst")
        .agg(F.min("position").alias("debut"))
        .join(names, "nconst")
    )
    credit_no = (F.col("position") - F.col("debut") + 1).alias("credit_no")
    return lookup_join(credits, offsets, "nconst").select(
        "nconst",
        "tconst",
        "name",
        "title",
        "start_year",
        "directed",
        "wrote",
        credit_no,
    )


def career_summary(catalog: Catalog) -> DataFrame:
    """Return each person's title counts by role, year range, mean rating and top-rated title.

    People with no titles are included.
    """
    titles = with_rating(
        catalog.titles.select("tconst", "start_year"), catalog.ratings, "left"
    )
    rating = F.col("average_rating")
    count_exprs = {
        "title_count": F.count("*"),
        "directed_count": F.count_if("directed"),
        "written_count": F.count_if("wrote"),
    }
    best_title = F.min(F.when(rating.isNotNull(), F.struct(-rating, "tconst")))
    careers = (
        explode_members_with_roles(with_crew(titles, catalog.crew))
        .groupBy("nconst")
        .agg(
            *[expr.alias(name) for name, expr in count_exprs.items()],
            F.min("start_year").alias("first_year"),
            F.max("start_year").alias("last_year"),
            F.avg(rating).alias("mean_rating"),
            best_title["tconst"].alias("best_tconst"),
        )
    )
    people = catalog.people.select("nconst", "primary_name")
    return people.join(careers, "nconst", "left").fillna(0, list(count_exprs))


def career_streaks(titles: DataFrame, crew: DataFrame) -> DataFrame:
    """Compute each person's active year count, longest streak and longest gap.

    A streak is a run of consecutive active years. Ties resolve to the earliest streak.
    """
    year = F.col("start_year")
    window = Window.partitionBy("nconst").orderBy(year)
    gaps = _get_active_years(titles, crew).withColumn(
        "pause", year - F.lag(year).over(window) - 1
    )
    streak_start = F.max(F.when(~F.col("pause").eqNullSafe(0), year)).over(window)
    streak_length = year - F.col("streak_start") + 1
    return (
        gaps.withColumn("streak_start", streak_start)
        .groupBy("nconst")
        .agg(
            F.count("*").cast("int").alias("active_years"),
            F.max(streak_length).alias("longest_streak"),
            F.min(F.struct(-streak_length, "streak_start"))["streak_start"].alias(
                "streak_start"
            ),
            F.zeroifnull(F.max("pause")).alias("longest_break"),
        )
    )


def crew_turnover_by_year(titles: DataFrame, crew: DataFrame) -> DataFrame:
    """Count active people, debuts, exits and ongoing careers per year."""
    year = F.col("start_year")
    window = Window.partitionBy("nconst")
    yearly_counts = (
        _get_active_years(titles, crew)
        .withColumns(
            {"debut": F.min(year).over(window), "exit": F.max(year).over(window)}
        )
        .groupBy(year)
        .agg(
            F.count("*").alias("active_people"),
            F.count_if(year == F.col("debut")).alias("debuts"),
            F.count_if(year == F.col("exit")).alias("exits"),
        )
    )
    totals = with_running_totals(
        stage(yearly_counts), year, staying=F.col("debuts") - F.col("exits")
    )
    return totals.select(
        *yearly_counts.columns, (F.col("staying") + F.col("exits")).alias("in_career")
    )


def director_track_record(
    titles: DataFrame, ratings: DataFrame, crew: DataFrame
) -> DataFrame:
    """For each dated title and director, aggregate that director's titles from prior years.

    Metrics are computed once per director and year, then joined back to the titles.
    """
    year = F.col("start_year")
    dated_titles = titles.select("tconst", year).filter(year.isNotNull())
    director_titles = explode_directors(
        with_crew(with_rating(dated_titles, ratings, "left"), crew)
    )
    credits = stage(director_titles.select("tconst", "nconst", year, "average_rating"))
    prior_years = (
        Window.partitionBy("nconst")
        .orderBy(year)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    metrics = {
        "earlier_titles": F.zeroifnull(F.sum("titles").over(prior_years)),
        "earlier_mean_rating": F.try_divide(
            F.sum("points").over(prior_years), F.sum("rated").over(prior_years)
        ),
        "years_since_previous": year - F.max(year).over(prior_years),
    }
    yearly_stats = credits.groupBy("nconst", year).agg(
        F.count("*").alias("titles"),
        F.count("average_rating").alias("rated"),
        F.sum("average_rating").alias("points"),
    )
    enriched = lookup_join(
        credits, yearly_stats.withColumns(metrics), ["nconst", "start_year"]
    )
    return enriched.select("tconst", "nconst", year, *metrics)


def _get_active_years(titles: DataFrame, crew: DataFrame) -> DataFrame:
    """Return distinct (nconst, start_year) pairs, limiting even skewed keys to one row per year."""
    dated_titles = titles.select("tconst", "start_year").filter(
        F.col("start_year").isNotNull()
    )
    return (
        per_member(with_crew(dated_titles, crew))
        .select("nconst", "start_year")
        .distinct()
    )
