"""The catalogue report: validate and profile the four inputs, then run the four core queries."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinetally.operators.unions import stack
from cinetally.plans import questions
from cinetally.sources.catalog import Catalog
from cinetally.sources.lines import (
    invalid_lines,
    profile_lines,
    require_valid,
    valid_records,
)
from cinetally.sources.schemas import TABLES
from cinetally.sources.text_files import check_folder

STACKED_COLUMNS = (
    "section",
    "table_name",
    "row_count",
    "first_row",
    "genre",
    "avg_runtime",
    "min_runtime",
    "max_runtime",
    "decade",
    "title",
    "name",
    "movie_count",
)


@dataclass(frozen=True)
class Report:
    """Report sections keyed by name, with the profile first, and the rejected input lines."""

    sections: dict[str, DataFrame]
    rejected: DataFrame

    def stacked(self) -> DataFrame:
        """Union all sections in order, filling missing columns with nulls."""
        section_dfs = (
            df.withColumn("section", F.lit(name)) for name, df in self.sections.items()
        )
        return stack(section_dfs).select(*STACKED_COLUMNS)


def build_report_from_files(
    spark: SparkSession, input_dir: str, strict: bool = True
) -> Report:
    """Build the report from the four TSV inputs in ``input_dir``."""
    return build_report_from_lines(check_folder(spark, input_dir), strict)


def build_report_from_lines(checked: Catalog, strict: bool = True) -> Report:
    """Build the report from parsed lines and their validation results.

    In strict mode, an invalid line fails the run before any analysis. Otherwise, invalid lines
    are returned in ``rejected`` and excluded from all results.
    """
    if strict:
        for table in TABLES:
            require_valid(checked[table], table)
    records = checked.map(valid_records)
    titles, ratings = records.titles, records.ratings
    sections = {
        "table_profile": checked.stack(profile_lines),
        "genre_runtime_stats": questions.genre_runtime_stats(titles),
        "acclaimed_movies": questions.acclaimed_movies(titles, ratings),
        "best_movie_by_decade_genre": questions.best_movie_by_decade_genre(
            titles, ratings
        ),
        "prolific_crew": questions.prolific_crew(titles, records.crew, records.people),
    }
    return Report(sections, checked.stack(invalid_lines))
