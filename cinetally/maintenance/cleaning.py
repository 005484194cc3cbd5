"""Clean the catalogue: deduplicate by id and remove implausible values and broken references."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinetally.functions.lists import clean_list, or_empty
from cinetally.operators.joins import lookup_join
from cinetally.operators.unions import stack
from cinetally.quality.integrity import FOREIGN_KEYS, plausibility_rules
from cinetally.sources.catalog import TABLE_EXTENSION, Catalog
from cinetally.sources.lines import format_line
from cinetally.sources.schemas import CREW, PEOPLE, RATINGS, TABLES, TITLES, Table
from cinetally.storage.versions import VersionedFolder
from cinetally.storage.workspace import stage

IS_PUBLISHED = "outcome = 'published'"


def clean_catalog(stored: Catalog, target: VersionedFolder) -> DataFrame:
    """Publish the cleaned tables as a data folder and return an audit row per stored record.

    A record's ``outcome`` is the first that applies: ``superseded`` (a later record has the same
    id), ``implausible``, ``orphaned`` (its title is not published) or ``published``. The first
    three are written unchanged to ``quarantine/<table>``. For published records, ``line_text``
    holds the cleaned record.
    """
    classified = {
        table: stage(_with_outcome(stored[table], table)) for table in (TITLES, PEOPLE)
    }
    valid_ids = {
        table: df.filter(IS_PUBLISHED).select(table.key)
        for table, df in classified.items()
    }
    for table in (RATINGS, CREW):
        classified[table] = stage(
            _mark_orphans(_with_outcome(stored[table], table), valid_ids[TITLES])
        )

    tables = {}
    for table, df in classified.items():
        tables[f"{table.name}{TABLE_EXTENSION}"] = _with_clean_lists(
            df.filter(IS_PUBLISHED), table, valid_ids
        )
        tables[f"quarantine/{table.name}"] = df.filter(f"NOT {IS_PUBLISHED}")
    written = target.publish(**tables)

    def build_audit_rows(table: Table) -> DataFrame:
        audit_cols = {"outcome": F.lit("published"), "line_text": format_line(table)}
        cleaned = written[f"{table.name}{TABLE_EXTENSION}"].withColumns(audit_cols)
        return stack([cleaned, written[f"quarantine/{table.name}"]]).selectExpr(
            f"'{table.name}' AS table_name",
            "line_no",
            f"{table.key} AS record_id",
            *audit_cols,
        )

    return stack(map(build_audit_rows, TABLES))


def _with_outcome(records: DataFrame, table: Table) -> DataFrame:
    rules = plausibility_rules(table)
    rules.pop(
        "bad_list_element", None
    )  # Lists with bad elements are repaired, not quarantined.
    outcome = (
        F.when(F.col("line_no") < F.col("last_line_no"), "superseded")
        .when(reduce(or_, rules.values(), F.lit(False)), "implausible")
        .otherwise("published")
    )
    latest = records.groupBy(table.key).agg(F.max("line_no").alias("last_line_no"))
    return lookup_join(records, latest, table.key).select(
        *records.columns, outcome.alias("outcome")
    )


def _mark_orphans(records: DataFrame, title_ids: DataFrame) -> DataFrame:
    joined = lookup_join(
        records, title_ids.withColumn("has_title", F.lit(True)), "tconst", "left"
    )
    outcome = F.expr(f"if({IS_PUBLISHED} AND has_title IS NULL, 'orphaned', outcome)")
    return joined.withColumn("outcome", outcome).select(*records.columns)


def _with_clean_lists(
    records: DataFrame, table: Table, valid_ids: dict[Table, DataFrame]
) -> DataFrame:
    """Remove placeholders, duplicates and unpublished ids from the list columns."""
    list_cols = {
        name: F.when(F.isnotnull(name), clean_list(name)) for name in table.list_columns
    }
    records = records.withColumns(list_cols)
    for parent, references in FOREIGN_KEYS.items():
        if fk_columns := [name for name in list_cols if (table, name) in references]:
            referenced_id = F.explode(F.concat(*map(or_empty, fk_columns))).alias(
                parent.key
            )
            unmatched = lookup_join(
                records.select("line_no", referenced_id),
                valid_ids[parent],
                parent.key,
                "anti",
            )
            missing_ids = unmatched.groupBy("line_no").agg(
                F.collect_set(parent.key).alias("lost")
            )
            filtered_cols = {
                name: F.array_except(name, or_empty("lost")) for name in fk_columns
            }
            records = (
                records.join(missing_ids, "line_no", "left")
                .withColumns(filtered_cols)
                .drop("lost")
            )
    return records.select("line_no", *table.columns)
