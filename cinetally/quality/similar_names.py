"""Fuzzy name matching to find likely duplicate person records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinetally.functions.text import normalize_for_matching
from cinetally.operators.joins import lookup_join, self_join, suffix_columns
from cinetally.storage.workspace import stage

# People with the same spelling are split into blocks of about this size to salt the join key.
PEOPLE_PER_BLOCK = 500


def find_similar_people(
    people: DataFrame, block_people: int = PEOPLE_PER_BLOCK
) -> DataFrame:
    """Find pairs of current person records with the same birth year and names within edit distance 1.

    Comparison ignores case and extra spaces. Distinct spellings are matched first, so the cost
    scales with the total length of the names and the size of the output.
    """
    normalized = people.filter(F.col("birth_year").isNotNull()).select(
        "nconst", "birth_year", normalize_for_matching("primary_name").alias("name")
    )
    normalized = stage(
        normalized.withColumn("spelling", F.xxhash64("birth_year", "name"))
    )
    normalized = normalized.filter("name <> ''")
    shared_spellings = normalized.groupBy("spelling").count().filter("count > 1")
    candidates = (
        _match_within_one_edit(normalized)
        .union(shared_spellings.select("spelling", "spelling"))
        .distinct()
    )
    # Candidates were matched by hash, so compare the actual years and names to rule out collisions.
    return (
        _expand_to_person_pairs(candidates, normalized, shared_spellings, block_people)
        .filter(
            "birth_year_a = birth_year_b AND (spelling_a < spelling_b OR nconst_a < nconst_b)"
        )
        .selectExpr(
            "least(nconst_a, nconst_b) AS nconst_a",
            "greatest(nconst_a, nconst_b) AS nconst_b",
            "birth_year_a AS birth_year",
            "levenshtein(name_a, name_b, 1) AS distance",
        )
        .filter("distance >= 0")
    )


def _match_within_one_edit(people: DataFrame) -> DataFrame:
    """Find candidate pairs by self-joining on each name (gap 0) and its single-character deletions.

    Two names differ by a substitution if deleting the same position makes them equal, and by an
    insertion if deleting a character from one gives the other.
    """
    delete_pos = F.col("gap")
    variant = F.when(delete_pos == 0, F.col("name")).otherwise(
        F.overlay("name", F.lit(""), delete_pos, 1)
    )
    variants = (
        people.select("spelling", "birth_year", "name")
        .distinct()
        .withColumn("gap", F.explode(F.sequence(F.lit(0), F.length("name"))))
        .select("spelling", "gap", F.xxhash64("birth_year", variant).alias("variant"))
    )
    return (
        self_join(variants, "variant")
        .filter("spelling_a < spelling_b AND (gap_a = gap_b OR gap_a = 0 OR gap_b = 0)")
        .select("spelling_a", "spelling_b")
    )


def _expand_to_person_pairs(
    candidates: DataFrame,
    people: DataFrame,
    shared_spellings: DataFrame,
    block_size: int,
) -> DataFrame:
    """Expand spelling pairs to person pairs, salting the right side of the join to limit skew."""
    counts = suffix_columns(shared_spellings, "b")
    num_blocks = F.ceil(F.coalesce("count_b", F.lit(1)) / block_size)
    salted_candidates = lookup_join(candidates, counts, "spelling_b", "left").select(
        *candidates.columns,
        F.explode(F.sequence(F.lit(0), num_blocks - 1)).alias("block")
    )
    left = lookup_join(suffix_columns(people, "a"), salted_candidates, "spelling_a")
    right = lookup_join(suffix_columns(people, "b"), counts, "spelling_b", "left")
    right = right.withColumn("block", F.pmod(F.xxhash64("nconst_b"), num_blocks))
    return left.join(right, ["spelling_b", "block"])
