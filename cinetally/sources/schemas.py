"""Schemas for the four catalogue tables, their raw lines and the rating feed."""

from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

TEXT = StringType()
INTEGER = IntegerType()
FLOAT = FloatType()
TEXT_LIST = ArrayType(StringType())


@dataclass(frozen=True)
class Table:
    """An input table definition. Fields are in file order, and the first is the primary key."""

    name: str
    fields: tuple[StructField, ...]

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def list_columns(self) -> list[str]:
        return [field.name for field in self.fields if field.dataType == TEXT_LIST]

    @property
    def lines_name(self) -> str:
        """The name of the table that holds the raw input lines."""
        return f"{self.name}_tsv"

    @property
    def file_stem(self) -> str:
        """The file name prefix, such as ``title.basics`` in ``title.basics.0003.tsv``."""
        return self.name.replace("_", ".")

    @property
    def stored_schema(self) -> StructType:
        """The schema of loaded records: ``line_no`` followed by the table's fields."""
        return StructType(
            [StructField("line_no", LongType(), nullable=False), *self.fields]
        )


TITLES = Table(
    "title_basics",
    (
        StructField("tconst", TEXT, nullable=False),
        StructField("title_type", TEXT),
        StructField("primary_title", TEXT),
        StructField("original_title", TEXT),
        StructField("is_adult", INTEGER, nullable=False),
        StructField("start_year", INTEGER),
        StructField("end_year", INTEGER),
        StructField("runtime_minutes", INTEGER),
        StructField("genres", TEXT_LIST),
    ),
)
RATINGS = Table(
    "title_ratings",
    (
        StructField("tconst", TEXT, nullable=False),
        StructField("average_rating", FLOAT, nullable=False),
        StructField("num_votes", INTEGER, nullable=False),
    ),
)
CREW = Table(
    "title_crew",
    (
        StructField("tconst", TEXT, nullable=False),
        StructField("directors", TEXT_LIST),
        StructField("writers", TEXT_LIST),
    ),
)
PEOPLE = Table(
    "name_basics",
    (
        StructField("nconst", TEXT, nullable=False),
        StructField("primary_name", TEXT),
        StructField("birth_year", INTEGER),
        StructField("death_year", INTEGER),
        StructField("primary_profession", TEXT_LIST),
        StructField("known_for_titles", TEXT_LIST),
    ),
)
TABLES = (TITLES, RATINGS, CREW, PEOPLE)

LINE_SCHEMA = "line_no bigint, file_name string, line_text string"

FEED_TABLE = "rating_updates"
FEED_SCHEMA = (
    "update_id bigint, tconst string, average_rating float, num_votes int, "
    "updated_at timestamp, published_at timestamp"
)
