"""Upsert a delivery into the current records and credits.

The latest valid line for an id replaces its stored record; ids absent from the delivery are kept.
Each merge publishes a new version, so it is safe to retry and a failed merge changes nothing.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinetally.functions.fields import as_text
from cinetally.functions.lists import clean_list
from cinetally.operators.ranking import get_latest_records
from cinetally.sources.catalog import TABLE_EXTENSION, Catalog
from cinetally.sources.lines import invalid_lines, latest_valid_records
from cinetally.sources.schemas import CREW, TABLES, TITLES, Table
from cinetally.storage.versions import VersionedFolder
from cinetally.storage.workspace import stage

# Maps each crew list column to its credit role.
ROLES = {"directors": "director", "writers": "writer"}


def upsert_records(
    stored: DataFrame, checked_lines: DataFrame, table: Table, target: VersionedFolder
) -> DataFrame:
    """Publish the merged ``records`` and the ``rejected`` lines, and return the records.

    ``stored`` holds one record per id and may be the result of the previous merge. Each merged
    record has an ``outcome``: ``inserted``, ``updated`` or ``unchanged``.
    """
    old, new = F.col("old"), F.col("new")
    outcome = (
        F.when(old.isNull(), "inserted")
        .when(new.isNull() | old.eqNullSafe(new), "unchanged")
        .otherwise("updated")
    )
    merged = (
        _join_old_and_new(stored, checked_lines, table, "full")
        .select(
            table.key, F.coalesce(new, old).alias("record"), outcome.alias("outcome")
        )
        .select(table.key, "record.*", "outcome")
    )
    return target.publish(records=merged, rejected=invalid_lines(checked_lines, table))[
        "records"
    ]


def merge_catalog(stored: Catalog, delivery: Catalog, target: VersionedFolder) -> None:
    """Publish all four merged tables as a data folder, together with the ``rejected`` lines.

    Any job, including the next merge, can read that version as its stored tables. New and changed
    records get line numbers after all the stored ones, in delivery order.
    """
    merged = {
        f"{table.name}{TABLE_EXTENSION}": _merge_records(
            stored[table], delivery[table], table
        )
        for table in TABLES
    }
    target.publish(**merged, rejected=delivery.stack(invalid_lines))


def preview_title_changes(titles: DataFrame, checked_lines: DataFrame) -> DataFrame:
    """Return the old and new value of each field that a merge would change in existing titles."""
    comparisons = [
        F.struct(
            F.lit(field.name).alias("field_name"),
            as_text(F.col("old")[field.name], field.dataType).alias("old_value"),
            as_text(F.col("new")[field.name], field.dataType).alias("new_value"),
            F.equal_null(f"old.{field.name}", f"new.{field.name}").alias("same"),
        )
        for field in TITLES.fields[1:]
    ]
    fields = _join_old_and_new(titles, checked_lines, TITLES, "inner").select(
        "tconst", F.inline(F.array(*comparisons))
    )
    return fields.filter(~F.col("same")).drop("same")


def upsert_credits(
    crew: DataFrame, checked_lines: DataFrame, target: VersionedFolder
) -> DataFrame:
    """Publish the merged ``credits`` and return every old and new credit with its outcome.

    A delivered crew record replaces all credits of its title, so a credit's ``outcome`` is
    ``inserted``, ``kept`` or ``deleted``. The version also holds the ``rejected`` lines and the
    merged ``crew`` lists, which are the input to the next merge.
    """
    list_cols = {}
    for column in ROLES:
        list_cols[f"old_{column}"] = clean_list(f"old.{column}")
        list_cols[column] = clean_list(F.coalesce("new", "old")[column])
    merged = stage(
        _join_old_and_new(crew, checked_lines, CREW, "full")
        .withColumns(list_cols)
        .drop("old", "new")
    )
    groups = [group for column in ROLES for group in _credit_groups(column)]
    changes = merged.select("tconst", F.inline(F.array(*groups))).select(
        "tconst", F.explode("people").alias("nconst"), "credit_role", "outcome"
    )
    target.publish(
        credits=changes.filter(F.col("outcome") != "deleted").drop("outcome"),
        crew=merged.select(*CREW.columns),
        rejected=invalid_lines(checked_lines, CREW),
    )
    return changes


def _merge_records(
    stored: DataFrame, checked_lines: DataFrame, table: Table
) -> DataFrame:
    (last_stored_line,), (first_new_line,) = (
        stored.agg(F.max("line_no")).first(),
        checked_lines.agg(F.min("line_no")).first(),
    )
    renumbered = checked_lines.withColumn(
        "line_no",
        F.col("line_no") - (first_new_line or 0) + (last_stored_line or 0) + 1,
    )
    record = F.struct("line_no", *table.columns)
    old = get_latest_records(stored, table.key).select(table.key, record.alias("old"))
    new = latest_valid_records(renumbered, table).select(table.key, record.alias("new"))
    is_unchanged = F.col("old").dropFields("line_no") == F.col("new").dropFields(
        "line_no"
    )
    merged_record = F.when(is_unchanged, F.col("old")).otherwise(
        F.coalesce("new", "old")
    )
    return (
        old.join(new, table.key, "full")
        .select(merged_record.alias("record"))
        .select("record.*")
    )


def _join_old_and_new(
    stored: DataFrame, checked_lines: DataFrame, table: Table, how: str
) -> DataFrame:
    """Join on the table key, with the stored fields as ``old`` and delivered fields as ``new``."""
    fields = F.struct(*table.columns[1:])
    delivered = latest_valid_records(checked_lines, table).select(
        table.key, fields.alias("new")
    )
    return stored.select(table.key, fields.alias("old")).join(delivered, table.key, how)


def _credit_groups(column: str) -> list[Column]:
    old_col, new_col = f"old_{column}", column
    ids_by_outcome = {
        "kept": F.array_intersect(old_col, new_col),
        "inserted": F.array_except(new_col, old_col),
        "deleted": F.array_except(old_col, new_col),
    }
    role = F.lit(ROLES[column]).alias("credit_role")
    return [
        F.struct(role, F.lit(outcome).alias("outcome"), person_ids.alias("people"))
        for outcome, person_ids in ids_by_outcome.items()
    ]
