"""Parsing and validation of raw lines with the schema (line_no, file_name, line_text).

Spark's CSV reader is unsuitable here: it treats quotes as special, reads empty fields as null,
skips blank lines, and does not validate columns that are pruned from a query.
"""

from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from cinetally.functions.fields import (
    FIELD_SEPARATOR,
    LIST_SEPARATOR,
    NULL_MARKER,
    format_field,
    parse_field,
    split_fields,
)
from cinetally.operators.ranking import get_latest_records
from cinetally.sources.schemas import Table
from cinetally.storage.workspace import stage


class InvalidInputError(ValueError):
    """Raised when a strict load encounters an invalid line."""


@dataclass(frozen=True)
class LoadResult:
    """Typed ``records`` parsed from valid lines, and ``rejected`` lines with their reasons."""

    records: DataFrame
    rejected: DataFrame


def extract_raw_fields(lines: DataFrame, table: Table) -> DataFrame:
    """Split each line into named string columns. Missing trailing fields are null."""
    split_df = lines.select("line_no", split_fields(F.col("line_text")).alias("fields"))
    field_cols = [
        F.get("fields", index).alias(name) for index, name in enumerate(table.columns)
    ]
    return split_df.select("line_no", *field_cols)


def check_lines(lines: DataFrame, table: Table) -> DataFrame:
    """Parse each line into typed columns, setting ``reason`` and ``field_name`` if it is invalid.

    The reason is ``field_count``, or else ``missing_required`` or ``bad_number`` for the leftmost
    invalid field. Every field is validated, regardless of which columns are selected downstream.
    """
    fields, parsed_cols, error_cols = _line_expressions(table)
    parsed_df = lines.withColumn("fields", fields).withColumns(parsed_cols)
    return parsed_df.select(*lines.columns, *table.columns, error_cols)


def stage_checked(checked: DataFrame, order_by: list[str]) -> DataFrame:
    """Stage validated lines so they are parsed only once, omitting redundant raw text.

    ``line_text`` is kept for invalid lines and for the first valid line by ``order_by``, which
    appears in the table profile. It is null for all other lines.
    """
    is_valid = F.col("reason").isNull()
    sort_key = F.struct(*order_by)
    obs = Observation()
    sample_cols = [*order_by, "line_text"]
    first_valid = F.min(F.when(is_valid, F.struct(*sample_cols)))
    observed_df = checked.observe(
        obs, *[first_valid[name].alias(name) for name in sample_cols]
    )
    staged_df = stage(
        observed_df.withColumn("line_text", F.when(~is_valid, F.col("line_text")))
    )
    is_first = sort_key == F.struct(
        *[F.lit(obs.get[name]).alias(name) for name in order_by]
    )
    line_text = F.when(is_first, obs.get["line_text"]).otherwise(F.col("line_text"))
    return staged_df.withColumn("line_text", line_text)


def content_fingerprint() -> Column:
    """Return an aggregate fingerprint of line text and order, ignoring any ``line_no`` offset."""
    line_no = F.col("line_no").cast("decimal(19)")
    line_crc = F.crc32("line_text").cast("decimal(10)")
    order_checksum = F.sum(line_crc * line_no) - F.sum(line_crc) * F.min(line_no)
    text_checksum = F.sum(F.xxhash64("line_text").cast("decimal(19)"))
    return F.concat_ws("/", F.count("*"), text_checksum, order_checksum).alias(
        "fingerprint"
    )


def valid_records(checked: DataFrame, table: Table) -> DataFrame:
    """Return the typed record and ``line_no`` of each valid line."""
    return checked.filter(F.col("reason").isNull()).select("line_no", *table.columns)


def latest_valid_records(checked: DataFrame, table: Table) -> DataFrame:
    """Deduplicate valid records by key, keeping the last line for each."""
    return get_latest_records(valid_records(checked, table), table.key)


def invalid_lines(checked: DataFrame, table: Table) -> DataFrame:
    """Return the invalid lines with their raw text, source location and rejection reason."""
    return checked.filter(F.col("reason").isNotNull()).select(
        F.lit(table.name).alias("table_name"),
        "file_name",
        "line_no",
        "line_text",
        "reason",
        "field_name",
    )


def require_valid(checked: DataFrame, table: Table) -> None:
    """Raise :class:`InvalidInputError` on any invalid line, naming the table and first error."""
    error = F.struct("line_no", "file_name", "reason", "field_name")
    invalid_count, first = (
        invalid_lines(checked, table).agg(F.count("*"), F.min(error)).first()
    )
    if invalid_count:
        detail = (
            f"{first.reason} in {first.field_name}"
            if first.field_name
            else first.reason
        )
        raise InvalidInputError(
            f"{table.name} has {invalid_count} invalid line(s); "
            f"the first is line {first.line_no} ({first.file_name}): {detail}"
        )


def load_lines(checked: DataFrame, table: Table, strict: bool = True) -> LoadResult:
    """Split validated lines into records and rejects. If ``strict``, fail on any invalid line."""
    if strict:
        require_valid(checked, table)
    return LoadResult(valid_records(checked, table), invalid_lines(checked, table))


def profile_lines(checked: DataFrame, table: Table) -> DataFrame:
    """Return one row with the table name, valid line count and first valid line."""
    return (
        checked.filter(F.col("reason").isNull())
        .agg(
            F.count("*").alias("row_count"),
            F.min_by("line_text", "line_no").alias("first_row"),
        )
        .select(F.lit(table.name).alias("table_name"), "row_count", "first_row")
    )


def format_line(table: Table) -> Column:
    """Serialise a typed record to a line that :func:`check_lines` accepts."""
    fields = [format_field(F.col(field.name), field.dataType) for field in table.fields]
    # An empty trailing field would be dropped. Only the list [""] produces one, so write it as [].
    last_field = F.when(fields[-1] == "", LIST_SEPARATOR).otherwise(fields[-1])
    return F.concat_ws(FIELD_SEPARATOR, *fields[:-1], last_field)


@cache
def _line_expressions(table: Table) -> tuple[Column, dict[str, Column], Column]:
    raw_cols = [F.get("fields", index) for index in range(len(table.fields))]
    parsed_cols = {
        f.name: parse_field(raw, f.dataType) for f, raw in zip(table.fields, raw_cols)
    }
    # The generator blocks predicate pushdown. Without it, a filter on the reason would be pushed
    # below the projections and split the line again for each field it references.
    error_cols = F.inline(F.array(_first_error(table, raw_cols)))
    return split_fields(F.col("line_text")), parsed_cols, error_cols


def _first_error(table: Table, raw_cols: list[Column]) -> Column:
    error = F.when(
        F.size("fields") != len(raw_cols), _error_struct("field_count", None)
    )
    for field, raw in zip(table.fields, raw_cols):
        if not field.nullable:
            error = error.when(
                raw == NULL_MARKER, _error_struct("missing_required", field.name)
            )
        if isinstance(field.dataType, NumericType):
            is_malformed = F.isnull(field.name) & (raw != NULL_MARKER)
            error = error.when(is_malformed, _error_struct("bad_number", field.name))
    return error.otherwise(_error_struct(None, None))


def _error_struct(reason: str | None, field_name: str | None) -> Column:
    return F.struct(
        F.lit(reason).alias("reason"), F.lit(field_name).alias("field_name")
    )
