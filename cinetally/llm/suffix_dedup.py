"""Exact substring deduplication: find and remove long repeats with a partitioned suffix array.

A *window* is any ``min_length`` consecutive bytes of a text, and its *anchor* (minimizer) is its
fixed-length substring with the lowest hash. Equal windows have equal anchors. When suffixes are
bucketed by the anchor of their first window, each bucket therefore holds complete subtrees of the
LCP interval tree and can be sorted and scanned independently. Adjacent windows usually share an
anchor and are shuffled together as one *excerpt*.

1. Split texts into excerpts, keeping only their hashes and positions.
2. Drop buckets with a single excerpt, then deduplicate and count the remaining excerpts.
3. Fetch the bytes of the distinct excerpts and scan each bucket's enhanced suffix array.
4. Recursively process buckets with too many distinct excerpts using longer anchors. In the worst
   case the anchor is the whole window, which leaves one distinct excerpt per bucket.

Excerpts are deduplicated by a 128-bit hash; everything else is compared byte by byte.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from cinetally.llm.documents import (
    DOC_KEY,
    SPANS_TYPE,
    join_on_doc_key,
    cut_spans,
    collect_spans,
    key_columns,
    merge_spans,
    with_fields,
)
from cinetally.llm.excerpts import EXCERPT_KEY, extract_excerpts
from cinetally.llm.runtime import (
    Batches,
    map_batches,
    apply_row_udf,
    iter_rows,
    stage,
    stage_and_count,
)
from cinetally.llm.suffix_array import EnhancedSuffixArray, Excerpt, agreements_around
from cinetally.operators.joins import broadcast_if_small, lookup_join
from cinetally.operators.ranking import first_per_group

# Maximum number of distinct excerpts per suffix array.
BUCKET_EXCERPTS = 256

_MATCH_SCHEMA = "bucket long, digest long, offset int, length int, repeat_id binary"
_MATCH_ARROW_TYPES = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.binary()]

# Extracts (excerpt index, offset, length, repeat id) rows from a bucket's suffix array.
MatchExtractor = Callable[[EnhancedSuffixArray], Iterator[tuple]]


def find_maximal_repeats(docs: DataFrame, min_length: int = 400) -> DataFrame:
    """Return (repeat_id, length, occurrences, doc_id, text_hash, start) per repeat occurrence.

    A repeat is maximal if its occurrences differ both immediately before and after it. Offsets are
    zero-based UTF-8 byte positions. For every repeated window, the result includes the maximal
    repeat with the same occurrences. A repeat made up solely of more frequent ones may be omitted.

    Suffixes are only sorted up to the end of their excerpts, so the scan finds a long repeat in
    fragments. Each fragment is then extended for as long as all its occurrences match the first.
    """
    texts = _select_binary_texts(docs)
    fragments = _find(
        texts, min_length, _count_anchor_candidates(min_length), _iter_occurrences
    )
    fragments = stage(
        fragments.select("repeat_id", F.struct(*DOC_KEY).alias("key"), "start")
    )
    first_occurrences = fragments.groupBy("repeat_id").agg(
        F.min(F.struct("key", "start")).alias("first")
    )
    occurrences = lookup_join(fragments, first_occurrences, "repeat_id")

    extended = (
        _compute_match_extents(occurrences, _deduplicate_texts(texts))
        .groupBy("repeat_id", "first")
        .agg(
            F.min("left").alias("left"),
            F.min("right").alias("right"),
            F.count("*").alias("n"),
        )
        .selectExpr("*", "left + right AS length", "first.start - left AS origin")
        .withColumn(
            "whole_id", F.md5(F.to_json(F.struct("first.key", "origin", "length")))
        )
    )
    distinct_repeats = first_per_group(extended, ["whole_id"], ["repeat_id"])
    return lookup_join(fragments, distinct_repeats, "repeat_id").selectExpr(
        "whole_id AS repeat_id",
        "length",
        "n AS occurrences",
        "key.*",
        "start - left AS start",
    )


def remove_repeats(docs: DataFrame, min_length: int = 400) -> DataFrame:
    """Add each text's remaining bytes (``kept``) and its merged ``removed`` byte spans.

    A byte is removed if it lies in a ``min_length``-byte window that also occurs elsewhere: in
    another row (including a duplicate row) or in the same text (including overlaps). All
    occurrences are removed, and matches never span texts. ``kept`` is binary because a span
    boundary may fall inside a multi-byte character.
    """
    matches = _find(
        _select_binary_texts(docs),
        min_length,
        _count_anchor_candidates(min_length),
        _iter_covered_spans,
    )
    spans = stage(
        collect_spans(matches.withColumn("end", F.col("start") + F.col("length")))
    )
    cut_result = apply_row_udf(
        cut_spans, f"kept binary, removed {SPANS_TYPE}", _text_as_bytes(), "removed"
    )
    return with_fields(join_on_doc_key(docs, spans), cut_result, "kept", "removed")


def _text_as_bytes() -> Column:
    return F.coalesce(F.col("text").cast("binary"), F.lit(b""))


def _select_binary_texts(docs: DataFrame) -> DataFrame:
    copies = F.lit(1).cast("long")
    return docs.select(
        *key_columns(), copies.alias("copies"), _text_as_bytes().alias("text")
    )


def _count_anchor_candidates(min_length: int) -> int:
    """Return the number of candidate anchor positions in a window.

    Anchors of a third of a window rarely match by chance, yet seldom change as the window slides.
    """
    if min_length < 1:
        raise ValueError("min_length must be positive.")
    return min_length - min_length // 3


def _find(
    texts: DataFrame, min_length: int, choices: int, report: MatchExtractor
) -> DataFrame:
    """Return matches as (``DOC_KEY``, start, length, repeat_id) rows.

    ``choices`` is the number of candidate anchor positions in a window.
    """
    all_positions = stage(extract_excerpts(texts, min_length, choices))
    bucket_sizes = all_positions.groupBy("bucket").agg(F.sum("copies").alias("size"))
    candidate_buckets = stage(bucket_sizes.filter("size > 1").select("bucket"))
    positions = stage(
        lookup_join(all_positions, candidate_buckets, "bucket", "left_semi")
    )
    excerpts = stage(_fetch_distinct_excerpts(texts, positions))

    large_buckets = (
        excerpts.groupBy("bucket").count().filter(F.col("count") > BUCKET_EXCERPTS)
    )
    skewed, n_skewed = stage_and_count(
        large_buckets.filter(F.lit(choices > 1)).select("bucket")
    )
    skewed = broadcast_if_small(skewed, n_skewed)
    buckets = excerpts.join(skewed, "bucket", "left_anti").repartition("bucket")
    scan = partial(_scan_buckets, min_length=min_length, report=report)
    matches = map_batches(buckets.sortWithinPartitions("bucket"), scan, _MATCH_SCHEMA)
    if n_skewed:
        skewed_texts = (
            excerpts.join(skewed, "bucket", "left_semi")
            .drop("anchor")
            .toDF(*texts.columns)
        )
        matches = matches.union(
            _find(skewed_texts, min_length, max(choices // 8, 1), report)
        )
    return lookup_join(positions, matches, EXCERPT_KEY).select(
        *DOC_KEY,
        (F.col("start") + F.col("offset")).alias("start"),
        "length",
        "repeat_id",
    )


def _fetch_distinct_excerpts(texts: DataFrame, positions: DataFrame) -> DataFrame:
    """Return (bucket, digest, copies, anchor, text) for each distinct excerpt."""
    # Any occurrence would work, but a retried task must pick the same document.
    first_occurrence = F.min(F.struct(*DOC_KEY, "start", "end", "anchor")).alias(
        "first"
    )
    request = F.struct(*EXCERPT_KEY, "copies", "anchor", "start", "end")
    requests_by_doc = (
        positions.groupBy(*EXCERPT_KEY)
        .agg(F.sum("copies").alias("copies"), first_occurrence)
        .select(*EXCERPT_KEY, "copies", "first.*")
        .groupBy(F.struct(*DOC_KEY).alias("key"))
        .agg(F.collect_list(request).alias("wanted"))
    )
    slices = apply_row_udf(
        _slice_text, "array<binary>", "text", "wanted.start", "wanted.end"
    )
    return (
        _deduplicate_texts(texts)
        .join(requests_by_doc, "key")
        .select("wanted", slices.alias("text"))
        .select(F.inline_outer(F.arrays_zip("wanted", "text")))
        .select("wanted.*", "text")
        .drop("start", "end")
    )


def _deduplicate_texts(texts: DataFrame) -> DataFrame:
    return texts.select(F.struct(*DOC_KEY).alias("key"), "text").dropDuplicates(["key"])


def _compute_match_extents(occurrences: DataFrame, sources: DataFrame) -> DataFrame:
    """Compute how far ``left`` and ``right`` of its start each occurrence matches ``first``."""
    requests = F.collect_list(F.struct("repeat_id", "first", "start")).alias("asked")
    pairs = occurrences.groupBy("key", F.col("first.key").alias("first_key")).agg(
        requests
    )
    pairs = lookup_join(pairs, sources.toDF("first_key", "first_text"), "first_key")
    udf_args = ["text", "asked.start", "first_text", "asked.first.start"]
    extents = apply_row_udf(
        agreements_around, "array<struct<left: int, right: int>>", *udf_args
    )
    return (
        lookup_join(pairs, sources, "key")
        .select("asked", extents.alias("reach"))
        .select(F.inline_outer(F.arrays_zip("asked", "reach")))
        .select("asked.*", "reach.*")
    )


def _slice_text(text: bytes, starts: list[int], ends: list[int]) -> list[bytes]:
    return [text[start:end] for start, end in zip(starts, ends)]


def _scan_buckets(batches: Batches, min_length: int, report: MatchExtractor) -> Batches:
    def iter_matches() -> Iterator[tuple]:
        for bucket, rows in groupby(iter_rows(batches), itemgetter(0)):
            _, digests, copies, anchors, texts = zip(*rows)
            array = EnhancedSuffixArray(
                list(map(Excerpt, texts, anchors, copies)), min_length
            )
            for excerpt_idx, *match_fields in report(array):
                yield bucket, digests[excerpt_idx], *match_fields

    matches = iter_matches()
    while rows := list(islice(matches, 50_000)):
        columns = list(map(pa.array, zip(*rows), _MATCH_ARROW_TYPES))
        yield pa.record_batch(columns, [*EXCERPT_KEY, "offset", "length", "repeat_id"])


def _iter_occurrences(array: EnhancedSuffixArray) -> Iterator[tuple]:
    for length, interval in array.maximal_repeats():
        excerpt_idx, start = array.suffixes[interval.start]
        repeat_id = xxh3_128_digest(
            array.excerpts[excerpt_idx].text[start : start + length]
        )
        for excerpt_idx, start in array.suffixes[interval]:
            yield excerpt_idx, start, length, repeat_id


def _iter_covered_spans(array: EnhancedSuffixArray) -> Iterator[tuple]:
    """Yield the merged repeat spans of each excerpt, without enumerating nested occurrences."""
    max_lengths = [0] * len(array.suffixes)
    for length, interval in reversed(list(array.maximal_repeats())):
        max_lengths[interval] = [length] * (interval.stop - interval.start)
    spans = [[] for _ in array.excerpts]
    for (excerpt_idx, start), length in zip(array.suffixes, max_lengths):
        if length:
            spans[excerpt_idx].append((start, start + length))
    for excerpt_idx, excerpt_spans in enumerate(spans):
        for start, end in merge_spans(excerpt_spans):
            yield excerpt_idx, start, end - start, None
