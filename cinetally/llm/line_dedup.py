"""Remove boilerplate lines shared by many documents, such as menus and licence notices.

Only line digests are sorted. They are range-partitioned with a secondary sort by document and
position to avoid skew: even a line found in a third of all documents is spread over many tasks.
One streaming pass finds each digest's first document. The result is a compressed bitmap per
document.
"""

import zlib
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from cinetally.llm.documents import DOC_KEY, join_on_doc_key, key_columns, sanitize_text
from cinetally.llm.runtime import Batches, map_batches, apply_row_udf, stage
from cinetally.operators.joins import lookup_join

_LINE_DIGESTS_SCHEMA = "n_lines long, lines array<struct<digest: binary, line: int>>"
_SCAN_SCHEMA = "digest binary, doc_id long, text_hash long, line int, unsettled boolean, witness boolean"


def build_keep_bitmaps(
    docs: DataFrame, min_length: int = 40, min_documents: int = 5
) -> DataFrame:
    """Return (doc_id, text_hash, n_lines, n_dropped, keep) for each distinct document.

    Texts are split on ``\\n``; a null or empty text counts as one empty line. Lines are normalized
    by trimming ASCII whitespace and lowercasing A-Z. A normalized line of at least ``min_length``
    code points that occurs under at least ``min_documents`` ids is dropped everywhere except under
    the largest id. ``keep`` is a DEFLATE-compressed bitmap of the retained lines.
    """
    digest_fn = partial(_digest_lines, min_length=min_length)
    digests = apply_row_udf(
        digest_fn, _LINE_DIGESTS_SCHEMA, sanitize_text().cast("binary")
    )
    doc_digests = stage(
        docs.select(*key_columns(), digests.alias("d")).select(*DOC_KEY, "d.*")
    )

    order = ["digest", F.desc("doc_id"), "text_hash", "line"]
    lines = doc_digests.select(*DOC_KEY, F.inline("lines")).select(
        "digest", *DOC_KEY, "line"
    )
    ordered = lines.repartitionByRange(*order).sortWithinPartitions(*order)
    scanned = stage(
        map_batches(ordered, partial(_scan, min_documents=min_documents), _SCAN_SCHEMA)
    )
    dropped_lines = (
        scanned.filter("NOT unsettled")
        .unionByName(_resolve_split_runs(scanned.filter("unsettled"), min_documents))
        .groupBy(F.struct(*DOC_KEY).alias("key"))
        .agg(F.collect_set("line").alias("dropped"))
    )
    counts = doc_digests.select(
        F.struct(*DOC_KEY).alias("key"), "n_lines"
    ).dropDuplicates(["key"])
    return counts.join(dropped_lines, "key", "left").select(
        "key.*",
        "n_lines",
        F.zeroifnull(F.array_size("dropped")).cast("long").alias("n_dropped"),
        apply_row_udf(_encode_bitmap, "binary", "n_lines", "dropped").alias("keep"),
    )


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Filter each document's ``text`` to its retained lines, and add n_lines, n_dropped and keep.

    A document whose lines are all dropped is returned with empty text.
    """
    filtered_text = apply_row_udf(_filter_lines, "string", sanitize_text(), "keep")
    return join_on_doc_key(docs, bitmaps).withColumn("text", filtered_text)


def read_bitmap(keep: bytes, n_lines: int) -> np.ndarray:
    """Decode a compressed bitmap into a boolean mask of the lines to keep."""
    bits = np.frombuffer(zlib.decompress(keep, wbits=-zlib.MAX_WBITS), np.uint8)
    return np.unpackbits(bits, count=n_lines).astype(bool)


def _digest_lines(text: bytes, min_length: int) -> tuple[int, list[tuple[bytes, int]]]:
    keys = [line.strip() for line in text.lower().split(b"\n")]
    long_keys = [
        (key, idx) for idx, key in enumerate(keys) if len(key.decode()) >= min_length
    ]
    return len(keys), [(xxh3_128_digest(key), idx) for key, idx in long_keys]


def _scan(batches: Batches, min_documents: int) -> Batches:
    """Yield the lines to drop from each sorted batch, plus unresolved lines at its boundaries.

    A batch's first and last digests may continue in another batch or task, so their lines are
    flagged ``unsettled``. The ``witness`` flag marks the first line in each of a digest's first
    ``min_documents`` documents.
    """
    for batch in filter(len, batches):
        is_run_start = _changes(batch["digest"])
        is_doc_start = is_run_start | _changes(batch["doc_id"])
        run_idx = np.cumsum(is_run_start) - 1
        doc_idx = np.cumsum(is_doc_start)
        first_doc_idx = doc_idx[is_run_start]
        rank = doc_idx - first_doc_idx[run_idx]
        is_frequent = np.diff(first_doc_idx, append=doc_idx[-1] + 1) >= min_documents
        is_boundary_run = (run_idx == 0) | (run_idx == run_idx[-1])
        is_representative = is_doc_start & (rank < max(min_documents, 1))
        flagged = batch.append_column("unsettled", pa.array(is_boundary_run))
        flagged = flagged.append_column("witness", pa.array(is_representative))
        yield flagged.filter(is_boundary_run | (is_frequent[run_idx] & (rank > 0)))


def _changes(values: pa.Array) -> np.ndarray:
    """Return a mask of values that differ from the previous value, using null-safe equality."""
    prev, curr = values[:-1], values[1:]
    differs = pc.coalesce(
        pc.not_equal(prev, curr), pc.xor(prev.is_null(), curr.is_null())
    )
    return np.concatenate([[True], differs.to_numpy(zero_copy_only=False)])


def _resolve_split_runs(boundary_lines: DataFrame, min_documents: int) -> DataFrame:
    """Return the lines to drop from runs that may span batches, using all ``witness`` rows."""
    frequent_digests = (
        boundary_lines.filter("witness")
        .groupBy("digest")
        .agg(
            F.max("doc_id").alias("owner"),
            F.count_distinct(F.struct("doc_id")).alias("seen"),
        )
        .filter(F.col("seen") >= min_documents)
    )
    joined = lookup_join(boundary_lines, frequent_digests, "digest")
    return joined.filter("doc_id IS DISTINCT FROM owner").select(boundary_lines.columns)


def _encode_bitmap(n_lines: int, dropped: list[int] | None) -> bytes:
    keep = np.ones(n_lines, bool)
    keep[dropped or []] = False
    return zlib.compress(np.packbits(keep), wbits=-9)


def _filter_lines(text: str, keep: bytes | None) -> str:
    if keep is None:
        return text
    lines = text.split("\n")
    return "\n".join(
        line for line, is_kept in zip(lines, read_bitmap(keep, len(lines))) if is_kept
    )
