"""Split text into normalised units and hash them.

A unit's 128-bit digest has two halves: ``content`` hashes all of its words, and ``anchor`` hashes
the part it must have in common with any unit it could share a passage with.
"""

from dataclasses import dataclass

import numpy as np
from xxhash import xxh3_64_intdigest

# Whitespace lookup by code point. Those above U+3000 are never whitespace and use the last entry.
_IS_SPACE = np.array([chr(point).isspace() for point in range(0x3002)])

# Anchor length as a fraction of a passage. Shorter anchors give fewer runs but more chance matches.
ANCHOR_SHARE = 0.72

# 2^64 divided by the golden ratio, the standard constant for multiplicative (Fibonacci) hashing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class UnitSplitter:
    """Splits text into units, which are compared by their words, ignoring case and whitespace.

    A unit ends at ``line_breaks`` consecutive line breaks: 1 for lines, 2 for paragraphs. Units
    shorter than ``min_words`` are skipped. Unless ``passage_words`` is None, every window of that
    many words, within or across lines, is a *passage* and also counts as a unit.
    """

    line_breaks: int = 1
    min_words: int = 36
    passage_words: int | None = 50

    def __post_init__(self):
        upper_bound = (
            self.min_words if self.passage_words is None else self.passage_words
        )
        if self.line_breaks < 1 or not 1 <= self.min_words <= upper_bound:
            raise ValueError(
                "Need line_breaks >= 1 and 1 <= min_words <= passage_words."
            )

    def cut(self, text: str) -> np.ndarray:
        """Return (anchor, content, start, end) rows for lines or paragraphs, and passage runs."""
        words = _Words(text)
        if self.passage_words is None or len(words) < self.passage_words:
            return self._blocks(words)
        return np.concatenate([self._blocks(words), self._stretches(words)])

    def passages(self, text: str, spans: list[tuple[int, int]]) -> np.ndarray:
        """Return an (anchor, content, start, end) row for each passage contained in a span."""
        words = _Words(text)
        ranges = words.starting_before(spans).tolist()
        starts = np.array(
            [n for a, b in ranges for n in range(a, b - self.passage_words + 1)], int
        )
        return words.units(starts, starts + self.passage_words)

    def _blocks(self, words: "_Words") -> np.ndarray:
        starts, ends = _runs(words.line_numbers(), self.line_breaks)
        long_enough = ends - starts >= self.min_words
        return words.units(starts[long_enough], ends[long_enough])

    def _stretches(self, words: "_Words") -> np.ndarray:
        """Return a row for each run of overlapping passages that share an anchor.

        A passage's anchor (minimizer) is the word n-gram whose first and last bytes have the lowest
        hash, so every copy of the passage selects the same one.
        """
        anchor_words = round(ANCHOR_SHARE * self.passage_words)
        anchor_starts = _sliding_argmin(
            words.lots(anchor_words), self.passage_words - anchor_words + 1
        )
        starts, ends = _runs(anchor_starts, 1)
        anchors = anchor_starts[starts], anchor_starts[starts] + anchor_words
        return words.units(starts, ends - 1 + self.passage_words, anchors)


class _Words:
    """The normalised words of a text and their offsets in the original."""

    def __init__(self, text: str):
        self._normal = " ".join(text.casefold().split()).encode()
        separators = np.flatnonzero(np.frombuffer(self._normal, np.uint8) == ord(" "))
        self._edges = np.concatenate([[-1], separators, [len(self._normal)]])
        self._points = np.frombuffer(text.encode("utf-32-le"), "<u4")
        is_space = np.concatenate(
            [[True], _IS_SPACE.take(self._points, mode="clip"), [True]]
        )
        self._starts, self._ends = (
            np.flatnonzero(is_space[1:] != is_space[:-1]).reshape(-1, 2).T
        )

    def __len__(self) -> int:
        return len(self._starts)

    def lots(self, n_words: int) -> np.ndarray:
        """Return a 32-bit hash of the first and last bytes of each window of ``n_words`` words."""
        width = (
            8 if n_words > 4 else 1
        )  # Five words plus separators always exceed eight bytes.
        windows = np.ndarray(
            len(self._normal) - width + 1, f"<u{width}", self._normal, strides=1
        )
        heads = windows[self._edges[:-n_words] + 1]
        tails = windows[self._edges[n_words:] - width]
        return ((heads * _HASH_MULTIPLIER >> 32 ^ tails) * _HASH_MULTIPLIER) >> 32

    def starting_before(self, offsets: list) -> np.ndarray:
        return np.searchsorted(self._starts, offsets)

    def line_numbers(self) -> np.ndarray:
        return np.searchsorted(np.flatnonzero(self._points == ord("\n")), self._starts)

    def units(
        self, starts: np.ndarray, ends: np.ndarray, anchors: tuple = ()
    ) -> np.ndarray:
        """Build a unit row per word range. Without ``anchors``, each range is its own anchor."""
        rows = np.empty((len(starts), 4), np.int64)
        rows[:, 0] = self._digests(*(anchors or (starts, ends)), seed=0)
        rows[:, 1] = self._digests(starts, ends, seed=1)
        rows[:, 2], rows[:, 3] = self._starts[starts], self._ends[ends - 1]
        return rows

    def _digests(self, starts: np.ndarray, ends: np.ndarray, seed: int) -> np.ndarray:
        byte_ranges = zip(
            (self._edges[starts] + 1).tolist(), self._edges[ends].tolist()
        )
        digests = [
            xxh3_64_intdigest(self._normal[start:end], seed)
            for start, end in byte_ranges
        ]
        return np.array(digests, np.uint64).view(np.int64)


def _runs(sorted_values: np.ndarray, min_gap: int) -> tuple[np.ndarray, np.ndarray]:
    """Split sorted values at gaps of at least ``min_gap``; return each run's start and end."""
    splits = np.flatnonzero(sorted_values[1:] - sorted_values[:-1] >= min_gap) + 1
    boundaries = np.concatenate([[0], splits, [len(sorted_values)]])
    return boundaries[:-1], boundaries[1:]


def _sliding_argmin(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the index of the minimum hash in each sliding window, taking the first on ties."""
    minima = hashes << 32 | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while step := min(covered, window_size - covered):
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    return (minima & 2**32 - 1).view(np.int64)
