"""Helpers for keying documents and joining per-document results back to their rows."""

from collections.abc import Callable, Iterable
from typing import AnyStr

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# An id may be null or reused with a different text, so the join key also includes a text hash.
DOC_KEY = ["doc_id", "text_hash"]

SPANS_TYPE = "array<struct<start: int, end: int>>"


def sanitize_text(column: str = "text") -> Column:
    """Return the text, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def key_columns() -> list[Column]:
    """Return the column expressions that compute ``DOC_KEY`` for a document row."""
    return [
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    ]


def to_keyed_rows(docs: DataFrame) -> DataFrame:
    """Wrap documents as (key, row) structs, for null-safe joins without column name collisions."""
    return docs.select(
        F.struct(*key_columns()).alias("key"), F.struct("*").alias("row")
    )


def join_on_doc_key(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Left join ``results``, which must have at most one row per ``DOC_KEY``, onto the documents.

    This is the only kind of step in which an operator shuffles all the texts.
    """
    result_columns = [name for name in results.columns if name not in DOC_KEY]
    keyed_results = results.select(F.struct(*DOC_KEY).alias("key"), *result_columns)
    return (
        to_keyed_rows(docs.drop(*result_columns))
        .join(keyed_results, "key", "left")
        .select("row.*", *result_columns)
    )


def rewrite_texts(
    docs: DataFrame, operator: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply an operator, keeping only its changes to ``text``. Recompute ``n_chars`` if present."""
    passthrough = F.struct("*").withField("text", F.lit(""))
    row = F.col("rest").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
        )
    rewritten = operator(docs.select("doc_id", "text", passthrough.alias("rest")))
    return rewritten.select(row.alias("row")).select("row.*")


def with_fields(df: DataFrame, struct_column: Column, *field_names: str) -> DataFrame:
    """Add the named fields of a struct as columns."""
    return df.withColumns({name: struct_column[name] for name in field_names})


def collect_spans(spans: DataFrame) -> DataFrame:
    """Aggregate (``DOC_KEY``, start, end) rows into (``DOC_KEY``, removed).

    The size of each collected array is bounded by the length of its text.
    """
    return spans.groupBy(*DOC_KEY).agg(
        F.collect_set(F.array("start", "end")).alias("removed")
    )


def merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent half-open spans and return them in sorted order."""
    merged = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], end))
        else:
            merged.append((start, end))
    return merged


def cut_spans(text: AnyStr, spans: list | None) -> tuple[AnyStr, list[tuple[int, int]]]:
    """Remove the spans from a text, returning the remaining text and the merged spans."""
    merged = merge_spans(spans or [])
    boundaries = [0, *(offset for span in merged for offset in span), len(text)]
    return (
        text[:0].join(
            text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
        ),
        merged,
    )
