"""Column expressions for displaying, normalizing and tokenizing titles and names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a maximal sequence of Unicode letters, marks and numbers.
WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"


def display_title() -> Column:
    """Return ``primary_title`` as ``title``, replacing null with an empty string."""
    return F.coalesce("primary_title", F.lit("")).alias("title")


def display_name() -> Column:
    """Return ``primary_name`` as ``name``, replacing null with an empty string."""
    return F.coalesce("primary_name", F.lit("")).alias("name")


def normalize_for_matching(text: Column | str) -> Column:
    """Lowercase and trim the text and collapse repeated spaces. Accents are preserved."""
    return F.regexp_replace(F.trim(F.lower(text)), "  +", " ")


def tokenize_words(text: Column | str) -> Column:
    """Split the text into lowercase words, preserving order and duplicates."""
    return F.regexp_extract_all(F.lower(text), F.lit(WORD_PATTERN), 0)
