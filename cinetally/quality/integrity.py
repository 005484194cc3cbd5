"""Referential integrity, consistency and plausibility checks."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinetally.functions.lists import clean_list, crew_members
from cinetally.functions.predicates import has_usable_rating
from cinetally.operators.joins import lookup_join
from cinetally.operators.titles import per_member, with_crew
from cinetally.operators.unions import stack
from cinetally.sources.catalog import Catalog
from cinetally.sources.schemas import CREW, PEOPLE, RATINGS, TITLES, Table

# Maps each parent table to the (table, column) pairs that reference its key.
FOREIGN_KEYS = {
    TITLES: [(RATINGS, "tconst"), (CREW, "tconst"), (PEOPLE, "known_for_titles")],
    PEOPLE: [(CREW, "directors"), (CREW, "writers")],
}


def dangling_references(catalog: Catalog) -> DataFrame:
    """Find ids with no parent record and count the referencing rows per foreign key column."""
    return stack(
        _find_missing_ids(catalog, parent_table) for parent_table in FOREIGN_KEYS
    )


def implausible_values(records: DataFrame, table: Table) -> DataFrame:
    """Return one row per record and violated plausibility rule. Nulls are not violations."""
    violations = [
        F.when(condition, name) for name, condition in plausibility_rules(table).items()
    ]
    findings = records.select(
        F.lit(table.name).alias("table_name"),
        "line_no",
        F.explode(F.array(*violations)).alias("rule_name"),
        F.col(table.key).alias("record_id"),
    )
    return findings.filter(F.col("rule_name").isNotNull())


def plausibility_rules(table: Table) -> dict[str, Column]:
    """Return the table's violation conditions, keyed by rule name."""
    rules = {}
    if table == TITLES:
        rules["end_before_start"] = F.col("end_year") < F.col("start_year")
        rules["runtime_not_positive"] = F.col("runtime_minutes") <= 0
        rules["bad_adult_flag"] = ~F.col("is_adult").isin(0, 1)
    elif table == RATINGS:
        rules["rating_out_of_range"] = ~has_usable_rating()
        rules["votes_not_positive"] = F.col("num_votes") <= 0
    elif table == PEOPLE:
        rules["death_before_birth"] = F.col("death_year") < F.col("birth_year")
    if table.list_columns:
        bad_element_checks = [
            F.size(clean_list(name)) < F.array_size(name) for name in table.list_columns
        ]
        rules["bad_list_element"] = reduce(or_, bad_element_checks)
    return rules


def credits_outside_lifetime(current_catalog: Catalog) -> DataFrame:
    """Flag credits on titles released outside a person's lifetime as ``before_birth`` or ``after_death``."""
    release_year = F.col("start_year")
    birth_year = F.col("birth_year")
    death_year = F.col("death_year")
    dated_titles = current_catalog.titles.select("tconst", "start_year").filter(
        release_year.isNotNull()
    )
    lifetimes = current_catalog.people.filter(
        birth_year.isNotNull() | death_year.isNotNull()
    )
    credits = lookup_join(
        per_member(with_crew(dated_titles, current_catalog.crew)), lifetimes, "nconst"
    )
    finding = F.when(release_year < birth_year, "before_birth").when(
        release_year > death_year, "after_death"
    )
    return credits.filter(finding.isNotNull()).select(
        "tconst",
        "nconst",
        release_year,
        birth_year,
        death_year,
        finding.alias("finding"),
    )


def known_for_check(current_catalog: Catalog) -> DataFrame:
    """Validate each person's known-for titles against the crew credits.

    The ``finding`` is ``unknown_title``, ``credited``, ``no_crew`` or ``not_credited``.
    """
    known_for_id = F.explode(clean_list("known_for_titles")).alias("tconst")
    crews = with_crew(
        current_catalog.titles.select("tconst"), current_catalog.crew, "left"
    ).select("tconst", crew_members().alias("members"))
    finding = (
        F.when(F.isnull("members"), "unknown_title")
        .when(F.array_contains("members", F.col("nconst")), "credited")
        .when(F.size("members") == 0, "no_crew")
        .otherwise("not_credited")
    )
    known_for = lookup_join(
        current_catalog.people.select("nconst", known_for_id), crews, "tconst", "left"
    )
    return known_for.select("nconst", "tconst", finding.alias("finding"))


def _find_missing_ids(catalog: Catalog, parent_table: Table) -> DataFrame:
    """Count references to missing parent ids, using one aggregation to avoid skew from hot keys."""
    references = {}
    for table, column in FOREIGN_KEYS[parent_table]:
        foreign_key = (
            F.explode(clean_list(column))
            if column in table.list_columns
            else F.col(column)
        )
        references[f"{table.name}.{column}"] = catalog[table].select(
            foreign_key.alias("missing_id")
        )
    parent_ids = catalog[parent_table].select(
        F.col(parent_table.key).alias("missing_id")
    )
    labelled_refs = [
        df.withColumn("source", F.lit(source)) for source, df in references.items()
    ]
    counts = [
        F.struct(
            F.lit(source).alias("source_column"),
            F.count_if(F.col("source") == source).alias("row_count"),
        )
        for source in references
    ]
    return (
        stack([parent_ids, *labelled_refs])
        .groupBy("missing_id")
        .agg(
            F.bool_or(F.isnull("source")).alias("has_record"),
            F.array(*counts).alias("counts"),
        )
        .filter(~F.col("has_record"))
        .select("missing_id", F.inline("counts"))
        .filter(F.col("row_count") > 0)
        .select("source_column", "missing_id", "row_count")
    )
