"""A denormalised table of titles with their rating and their director and writer names."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinetally.functions.lists import clean_list, or_empty
from cinetally.functions.text import display_name
from cinetally.operators.joins import lookup_join
from cinetally.operators.titles import with_rating
from cinetally.sources.catalog import Catalog


def build_title_overview(catalog: Catalog) -> DataFrame:
    """Return one row per title, with names in crew list order. Unknown people are omitted."""
    titles = catalog.titles.select(
        "tconst", "title_type", "primary_title", "start_year"
    )
    titles_with_rating = with_rating(titles, catalog.ratings, "left")
    enriched = titles_with_rating.join(
        _collect_crew_names(catalog.crew, catalog.people), "tconst", "left"
    )
    return enriched.withColumns(
        {name: or_empty(name) for name in ("director_names", "writer_names")}
    )


def _collect_crew_names(crew: DataFrame, people: DataFrame) -> DataFrame:
    cleaned_crew = crew.withColumns(
        {role: clean_list(role) for role in ("directors", "writers")}
    )
    credits = cleaned_crew.select(
        "tconst",
        F.size("directors").alias("director_count"),
        F.posexplode(F.concat("directors", "writers")).alias("place", "nconst"),
    )
    names = people.select("nconst", display_name())
    is_director = F.col("place") < F.col("director_count")
    # Each collected list is bounded by the size of the list in its source crew record.
    return (
        lookup_join(credits, names, "nconst")
        .groupBy("tconst")
        .agg(
            _collect_ordered_names(is_director).alias("director_names"),
            _collect_ordered_names(~is_director).alias("writer_names"),
        )
    )


def _collect_ordered_names(has_role: Column) -> Column:
    return F.sort_array(F.collect_list(F.when(has_role, F.struct("place", "name"))))[
        "name"
    ]
