"""Split texts into excerpts: runs of consecutive sliding windows that share an anchor.

An anchor is a minimizer (Roberts et al., 2004; Schleimer et al., "Winnowing", 2003): the window's
fixed-length substring with the lowest hash. It depends only on the window's contents.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh3_64_digest

from cinetally.llm.documents import DOC_KEY
from cinetally.llm.ragged import get_bytes_and_offsets
from cinetally.llm.runtime import Batches, map_batches

# Number of windows processed at a time; small enough for the arrays to fit in the CPU cache.
WINDOWS_PER_CHUNK = 2**16

EXCERPT_KEY = ["bucket", "digest"]
_EXCERPT_SCHEMA = (
    "doc_id long, text_hash long, copies long, bucket long, digest long, "
    "start int, end int, anchor int"
)


def extract_excerpts(texts: DataFrame, min_length: int, choices: int) -> DataFrame:
    """Extract excerpts from (``DOC_KEY``, copies, text) rows.

    ``choices`` is the number of candidate anchors per window. Each output row has the excerpt's
    start and end in the text, the ``anchor`` offset within the excerpt, the anchor hash
    (``bucket``) and the hash of the whole excerpt (``digest``).
    """
    return map_batches(
        texts,
        partial(_extract_excerpt_batches, min_length=min_length, choices=choices),
        _EXCERPT_SCHEMA,
    )


def _extract_excerpt_batches(
    batches: Batches, min_length: int, choices: int
) -> Batches:
    anchor_length = min_length - choices + 1
    for batch in batches:
        data, offsets = get_bytes_and_offsets(batch["text"])
        if len(data) < min_length:
            continue
        # Select anchors over the concatenated batch, then drop windows that cross text boundaries.
        changes, anchors = _find_anchor_changes(data, min_length, choices)
        last_windows = offsets[1:] - min_length
        boundaries = np.unique(
            np.concatenate([changes, offsets, (last_windows + 1).clip(offsets[:-1])])
        )
        row_indices = np.searchsorted(offsets, boundaries[:-1], side="right") - 1
        valid_indices = np.flatnonzero(boundaries[:-1] <= last_windows[row_indices])
        for chunk in np.array_split(
            valid_indices, len(valid_indices) // WINDOWS_PER_CHUNK + 1
        ):
            starts = boundaries[chunk]
            ends = boundaries[chunk + 1] + min_length - 1
            text_starts = offsets[row_indices[chunk]]
            anchor_starts = anchors[np.searchsorted(changes, starts, side="right") - 1]
            yield pa.record_batch(
                [
                    *batch.drop_columns("text").take(row_indices[chunk]).columns,
                    _hash_slices(data, anchor_starts, anchor_starts + anchor_length),
                    _hash_slices(data, starts, ends),
                    *np.array(
                        [
                            starts - text_starts,
                            ends - text_starts,
                            anchor_starts - starts,
                        ],
                        np.int32,
                    ),
                ],
                [*DOC_KEY, "copies", *EXCERPT_KEY, "start", "end", "anchor"],
            )


def _find_anchor_changes(data: np.ndarray, min_length: int, choices: int) -> np.ndarray:
    """Return the window offsets at which the anchor changes, and the start of each new anchor."""
    results, previous_anchor = [], -1
    for chunk_start in range(0, len(data) - min_length + 1, WINDOWS_PER_CHUNK):
        chunk = data[
            chunk_start : chunk_start + WINDOWS_PER_CHUNK + min_length - 1
        ].astype(np.uint32)
        hashes = _reduce_sliding_windows(
            chunk, min_length - choices + 1, _combine_hashes
        )
        sort_keys = hashes.astype(np.int64) << 32 | np.arange(
            len(hashes)
        )  # Break ties by lowest offset.
        anchors = (
            _reduce_sliding_windows(sort_keys, choices, np.minimum) & 0xFFFFFFFF
        ) + chunk_start
        changes = np.flatnonzero(np.diff(anchors, prepend=previous_anchor))
        results.append([changes + chunk_start, anchors[changes]])
        previous_anchor = anchors[-1]
    return np.concatenate(results, axis=1)


def _reduce_sliding_windows(
    values: np.ndarray, width: int, combine: Callable
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values, doubling the covered width at each step."""
    covered_width = 1
    while covered_width < width:
        step = min(covered_width, width - covered_width)
        values = combine(values[:-step], values[step:])
        covered_width = covered_width + step
    return values


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = left * np.uint32(
        0x9E3779B1
    )  # Any odd multiplier with well-mixed bits works.
    mixed ^= mixed >> 15
    mixed += right
    return mixed


def _hash_slices(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    view = memoryview(data)
    digests = [
        xxh3_64_digest(view[start:end])
        for start, end in zip(starts.tolist(), ends.tolist())
    ]
    return np.frombuffer(b"".join(digests), np.int64)
