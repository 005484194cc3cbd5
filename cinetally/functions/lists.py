"""Expressions over the array columns: genres, directors, writers and known-for titles."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cinetally.functions.fields import NULL_MARKER


def or_empty(items: Column | str) -> Column:
    """Replace a null array with an empty array."""
    return F.coalesce(items, F.array())


def union_lists(left: Column | str, right: Column | str) -> Column:
    """Return the distinct elements of two arrays in order of appearance, treating null as empty."""
    return F.array_union(or_empty(left), or_empty(right))


def clean_list(items: Column | str) -> Column:
    """Deduplicate an array and drop null elements, empty strings and null markers.

    Order of appearance is preserved, and the result is never null.
    """
    placeholders = F.array(F.lit(None), F.lit(""), F.lit(NULL_MARKER))
    return F.array_except(or_empty(items), placeholders)


def crew_members() -> Column:
    """Return the distinct person ids in a crew record's ``directors`` and ``writers``."""
    return clean_list(F.concat(or_empty("directors"), or_empty("writers")))
