"""Common transformations for credits, genre memberships and usable ratings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinetally.functions.lists import clean_list, crew_members
from cinetally.functions.predicates import has_usable_rating


def filter_usable_ratings(ratings: DataFrame) -> DataFrame:
    """Return (tconst, average_rating, num_votes) for ratings within the valid range."""
    return ratings.filter(has_usable_rating()).select(
        "tconst", "average_rating", "num_votes"
    )


def with_rating(titles: DataFrame, ratings: DataFrame, how: str = "inner") -> DataFrame:
    """Join current titles to their usable current rating; ``how="left"`` keeps unrated titles."""
    return titles.join(filter_usable_ratings(ratings), "tconst", how)


def with_crew(titles: DataFrame, crew: DataFrame, how: str = "inner") -> DataFrame:
    """Join current titles to the ``directors`` and ``writers`` of their current crew record."""
    return titles.join(crew.select("tconst", "directors", "writers"), "tconst", how)


def explode_distinct_genres(titles: DataFrame) -> DataFrame:
    """Return one row per title and distinct ``genre``, excluding placeholders."""
    return titles.withColumn("genre", F.explode(clean_list("genres"))).drop("genres")


def explode_genres_with_overall(titles: DataFrame) -> DataFrame:
    """Return each title once per genre (``by_genre``) and once overall, to aggregate in one pass.

    ``genre`` is null in the overall row, and in the single genre row of a title without genres.
    """
    cleaned = titles.withColumn("genres", clean_list("genres"))
    null_genre = F.array(F.lit(None))
    entries = F.concat(
        null_genre, F.when(F.size("genres") > 0, F.col("genres")).otherwise(null_genre)
    )
    exploded = cleaned.select("*", F.posexplode(entries).alias("entry", "genre"))
    return exploded.withColumn("by_genre", F.col("entry") > 0).drop("genres", "entry")


def explode_listed_genres(titles: DataFrame) -> DataFrame:
    """Return one row per title and non-null ``genre``, keeping duplicates and placeholders."""
    exploded = titles.withColumn("genre", F.explode("genres")).drop("genres")
    return exploded.filter(F.col("genre").isNotNull())


def per_member(crew: DataFrame) -> DataFrame:
    """Return one row per crew record and person (``nconst``) in either role."""
    return crew.withColumn("nconst", F.explode(crew_members())).drop(
        "directors", "writers"
    )


def explode_directors(crew: DataFrame) -> DataFrame:
    """Return one row per crew record and director (``nconst``)."""
    exploded = crew.withColumn("nconst", F.explode(clean_list("directors")))
    return exploded.drop("directors", "writers")


def explode_members_with_roles(crew: DataFrame) -> DataFrame:
    """Return one row per crew record and person (``nconst``), flagged ``directed`` and ``wrote``.

    Members are ordered by role: director only, then both roles, then writer only. Roles can then
    be derived from the array offset, which avoids an array scan per person.
    """
    passthrough_cols = [
        name for name in crew.columns if name not in ("directors", "writers")
    ]
    cleaned = crew.withColumns(
        {role: clean_list(role) for role in ("directors", "writers")}
    )
    members_by_role = F.concat(
        F.array_except("directors", "writers"),
        F.array_intersect("directors", "writers"),
        F.array_except("writers", "directors"),
    )
    return (
        cleaned.select(
            *passthrough_cols,
            members_by_role.alias("members"),
            F.size("directors").alias("directors"),
            F.size("writers").alias("writers"),
        )
        .withColumn("first_writer", F.size("members") - F.col("writers"))
        .select("*", F.posexplode_outer("members").alias("offset", "nconst"))
        .filter(F.col("nconst").isNotNull())
        .select(
            *passthrough_cols,
            "nconst",
            (F.col("offset") < F.col("directors")).alias("directed"),
            (F.col("offset") >= F.col("first_writer")).alias("wrote"),
        )
    )
