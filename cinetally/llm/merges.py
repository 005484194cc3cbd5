"""Exact BPE merging: always merge a word's lowest-ranked pair, taking the leftmost on ties."""

import heapq
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa

from cinetally.llm.ragged import (
    to_binary_array,
    get_bytes_and_offsets,
    lengths_to_offsets,
)

# Words up to this many bytes use vectorized matrix merging; longer words each use a heap.
MATRIX_WIDTH = 48

REMOVED_ID = -1


@dataclass(frozen=True)
class Merges:
    """BPE merge rules in rank order, with token ids for word-internal and word-final bytes."""

    byte_ids: np.ndarray
    last_byte_ids: np.ndarray
    pairs: np.ndarray
    merged_ids: np.ndarray

    def apply(self, words: pa.Array) -> pa.Array:
        """Encode each word as packed token ids. Words must be non-empty."""
        data, offsets = get_bytes_and_offsets(words)
        ids = self.byte_ids[data]
        ids[offsets[1:] - 1] = self.last_byte_ids[data[offsets[1:] - 1]]
        starts, lengths = offsets[:-1], np.diff(offsets)
        self._merge_short(ids, starts, lengths)
        for word_idx in np.flatnonzero(lengths > MATRIX_WIDTH):
            span = slice(offsets[word_idx], offsets[word_idx + 1])
            ids[span] = self._merge_long(ids[span].tolist())
        keep_mask = ids != REMOVED_ID
        return to_binary_array(
            ids[keep_mask].astype("<u4"), lengths_to_offsets(keep_mask)[offsets]
        )

    @cached_property
    def _pair_index(self) -> pd.Index:
        return pd.Index(self.pairs)

    @cached_property
    def _pair_ranks(self) -> dict[int, int]:
        return {pair: rank for rank, pair in enumerate(self.pairs.tolist())}

    def _merge_short(
        self, ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> None:
        """Merge short words in place. Each step drops a column and adds words of the new width."""
        max_width = min(MATRIX_WIDTH, lengths.max(initial=0))
        row_starts = starts[:0]
        matrix = np.empty((0, max_width), ids.dtype)
        for width in range(max_width, 0, -1):
            columns = np.arange(width)
            new_starts = starts[lengths == width]
            row_starts = np.concatenate([row_starts, new_starts])
            matrix = np.concatenate([matrix, ids[new_starts[:, None] + columns]])
            ids[new_starts[:, None] + columns] = REMOVED_ID

            ranks = np.full(matrix.shape, -1)
            pairs = matrix[:, :-1] << 32 | matrix[:, 1:]
            ranks[:, :-1] = self._pair_index.get_indexer(pairs.ravel()).reshape(
                pairs.shape
            )
            pos = ranks.view(np.uint64).argmin(
                axis=1
            )  # As uint64, -1 (no merge) ranks last.
            min_ranks = ranks[np.arange(len(pos)), pos]
            done = min_ranks < 0
            ids[row_starts[done, None] + columns] = matrix[done]

            row_starts = row_starts[~done]
            matrix = matrix[~done]
            pos = pos[~done]
            matrix[np.arange(len(pos)), pos] = self.merged_ids[min_ranks[~done]]
            matrix = matrix[columns != pos[:, None] + 1].reshape(len(pos), width - 1)

    def _merge_long(self, word: list[int]) -> list[int]:
        ids = [REMOVED_ID, *word, REMOVED_ID]
        next_pos = list(range(1, len(ids) + 1))
        prev_pos = list(range(-1, len(ids) - 1))
        heap = []

        def get_pair_rank(pos: int) -> int | None:
            return self._pair_ranks.get(ids[pos] << 32 | ids[next_pos[pos]])

        def push_candidates(*positions: int) -> None:
            for pos in positions:
                if (rank := get_pair_rank(pos)) is not None:
                    heapq.heappush(heap, (rank, pos))

        push_candidates(*range(1, len(word)))
        while heap:
            rank, pos = heapq.heappop(heap)
            if rank == get_pair_rank(pos):
                right = next_pos[pos]
                ids[pos], ids[right] = int(self.merged_ids[rank]), REMOVED_ID
                next_pos[pos], prev_pos[next_pos[right]] = next_pos[right], pos
                push_candidates(prev_pos[pos], pos)
        return ids[1:-1]
