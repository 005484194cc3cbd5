"""Deduplicate passages by hashing text units and keeping each unit's first occurrence.

Units are lines or paragraphs. Because a copied passage often starts and ends mid-unit, every
passage of a fixed number of words is also a unit. Passages are shuffled in chunks of about eight,
with one digest per chunk. Only chunks that share an anchor but differ in content, as at the ends of
a copied passage, are expanded into passages. Each is expanded once, however often it occurs.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinetally.llm.documents import (
    DOC_KEY,
    SPANS_TYPE,
    join_on_doc_key,
    cut_spans,
    collect_spans,
    key_columns,
    sanitize_text,
    with_fields,
)
from cinetally.llm.runtime import Batches, map_batches, apply_row_udf, stage
from cinetally.llm.text_units import UnitSplitter
from cinetally.operators.joins import lookup_join
from cinetally.storage.workspace import delete_staged

_DOC_COLUMNS = [*DOC_KEY, "rank"]
_DIGEST_COLUMNS = ["anchor", "content"]
_UNIT_SCHEMA = "doc_id long, text_hash long, rank long, anchor long, content long, start int, end int"


def find_duplicate_units(
    docs: DataFrame, units: UnitSplitter = UnitSplitter(), rank: Column | None = None
) -> DataFrame:
    """Return spans covering all but a unit's first occurrence, each referencing an earlier copy.

    The columns are doc_id, text_hash, start, end, first_doc_id and first_start. Offsets are
    zero-based code point positions in the original text, with exclusive ends. Occurrences are
    ordered by ``rank`` (an optional integer expression over ``docs``) and id, both with nulls last,
    then by text hash and offset. Duplicates within a text are included. Duplicate rows are treated
    as one document with their minimum rank.
    """
    rank = F.lit(0) if rank is None else rank
    texts = docs.select(
        *key_columns(), rank.cast("long").alias("rank"), sanitize_text().alias("text")
    )
    occurrences = _extract_occurrences(texts, units.cut)

    # Most anchors occur once. Filter those out first with a count, which is cheaper than ranking.
    shared_anchors = stage(_find_shared_anchors(occurrences))
    candidates = stage(lookup_join(occurrences, shared_anchors, "anchor", "left_semi"))
    delete_staged(occurrences, shared_anchors)
    earliest = stage(_get_first_occurrences(candidates))
    duplicates = _get_duplicate_occurrences(candidates, earliest)
    if units.passage_words is None:
        return duplicates

    variants = lookup_join(
        earliest, _find_shared_anchors(earliest), "anchor", "left_semi"
    )
    spans = (
        variants.select("first.*")
        .groupBy(*DOC_KEY)
        .agg(
            F.min("rank").alias("rank"),
            F.collect_list(F.array("start", "end")).alias("spans"),
        )
    )
    matched = join_on_doc_key(docs.select("doc_id", "text"), stage(spans)).filter(
        F.isnotnull("spans")
    )
    excerpts = matched.select(
        *key_columns(), "rank", sanitize_text().alias("text"), "spans"
    )
    passages = _extract_occurrences(excerpts, units.passages)
    return duplicates.union(
        _get_duplicate_occurrences(passages, _get_first_occurrences(passages))
    )


def remove_repeated_units(
    docs: DataFrame, units: UnitSplitter = UnitSplitter(), rank: Column | None = None
) -> DataFrame:
    """Remove the ``find_duplicate_units`` spans from ``text`` and record them in ``removed``.

    A word is removed if and only if it is part of a unit that occurred earlier. The spans are
    maximal runs in the original text. Everything else is preserved, including surrounding
    whitespace and documents whose words are all removed. Null text becomes an empty string.
    """
    joined = join_on_doc_key(
        docs, stage(collect_spans(find_duplicate_units(docs, units, rank)))
    )
    cleaned = apply_row_udf(
        cut_spans, f"text string, removed {SPANS_TYPE}", sanitize_text(), "removed"
    )
    return with_fields(joined, cleaned, "text", "removed")


def _extract_occurrences(texts: DataFrame, cut: Callable[..., np.ndarray]) -> DataFrame:
    """Extract and stage units by applying ``cut`` to the columns after ``_DOC_COLUMNS``."""
    return stage(
        map_batches(texts, partial(_extract_unit_batches, cut=cut), _UNIT_SCHEMA)
    )


def _find_shared_anchors(df: DataFrame) -> DataFrame:
    return df.groupBy("anchor").count().filter("count > 1").select("anchor")


def _get_first_occurrences(occurrences: DataFrame) -> DataFrame:
    sort_key = F.struct(
        F.isnull("rank"), "rank", F.isnull("doc_id"), *DOC_KEY, "start", "end"
    )
    return occurrences.groupBy(*_DIGEST_COLUMNS).agg(
        F.min(sort_key).alias("first"), F.count("*").alias("occurrences")
    )


def _get_duplicate_occurrences(
    occurrences: DataFrame, earliest: DataFrame
) -> DataFrame:
    is_first = "doc_id <=> first.doc_id AND text_hash = first.text_hash AND start = first.start"
    return (
        lookup_join(occurrences, earliest.filter("occurrences > 1"), _DIGEST_COLUMNS)
        .filter(f"NOT ({is_first})")
        .selectExpr(
            *DOC_KEY,
            "start",
            "end",
            "first.doc_id first_doc_id",
            "first.start first_start",
        )
    )


def _extract_unit_batches(batches: Batches, cut: Callable[..., np.ndarray]) -> Batches:
    for batch in filter(len, batches):
        units = list(map(cut, *batch.drop_columns(_DOC_COLUMNS).to_pydict().values()))
        anchor, content, start, end = np.concatenate(units).T
        docs = batch.select(_DOC_COLUMNS).take(
            np.repeat(range(len(batch)), list(map(len, units)))
        )
        columns = [
            *docs.columns,
            anchor,
            content,
            start.astype(np.int32),
            end.astype(np.int32),
        ]
        yield pa.record_batch(
            columns, [*_DOC_COLUMNS, *_DIGEST_COLUMNS, "start", "end"]
        )
