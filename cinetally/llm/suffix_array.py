"""Find maximal repeats in a bucket of excerpts using an enhanced suffix array.

The bottom-up traversal of the longest common prefix (LCP) interval tree follows Abouelhoda, Kurtz
and Ohlebusch, "Replacing Suffix Trees with Enhanced Suffix Arrays", 2004.
"""

from collections.abc import Iterator, Sequence
from itertools import count, pairwise
from typing import NamedTuple

# Sentinel for a set of suffixes that are not all preceded by the same byte.
LEFT_DIVERSE = -1


class Excerpt(NamedTuple):
    """A byte string occurring ``copies`` times, whose windows share the anchor at ``anchor``."""

    text: bytes
    anchor: int
    copies: int


class Repeat(NamedTuple):
    """A prefix of ``length`` bytes shared by exactly the suffixes in one suffix array interval."""

    length: int
    suffixes: slice


class EnhancedSuffixArray:
    """Sorted suffixes as (excerpt index, start), with their LCP lengths and preceding bytes.

    Suffixes that share ``min_length`` bytes start at the same distance before their anchors. A
    left-maximal repeat therefore starts where two excerpts first differ when read backwards from
    their anchors, or at the start of an excerpt. Only suffixes at those distances are sorted.
    """

    def __init__(self, excerpts: Sequence[Excerpt], min_length: int):
        self.excerpts = excerpts
        self.min_length = min_length
        reversed_prefixes = sorted(text[:anchor][::-1] for text, anchor, _ in excerpts)
        distances = {
            common_prefix_length(*pair) for pair in pairwise(reversed_prefixes)
        }
        distances |= {anchor for _, anchor, copies in excerpts if copies > 1}
        entries = sorted(
            (text[anchor - distance :], excerpt_idx, anchor - distance)
            for excerpt_idx, (text, anchor, _) in enumerate(excerpts)
            for distance in distances
            if 0 <= anchor - distance <= len(text) - min_length
        )
        self.suffixes = [(excerpt_idx, start) for _, excerpt_idx, start in entries]
        self.common_with_next = [
            common_prefix_length(a[0], b[0]) for a, b in pairwise(entries)
        ]
        self.preceding = [
            excerpts[excerpt_idx].text[start - 1] if start else LEFT_DIVERSE
            for excerpt_idx, start in self.suffixes
        ]

    def maximal_repeats(self) -> Iterator[Repeat]:
        """Yield left-diverse intervals with an LCP of at least ``min_length``, in post-order."""
        stack = (
            []
        )  # Open intervals, outermost first: [length, first suffix, preceding byte].
        for idx, lcp in zip(range(len(self.suffixes)), [*self.common_with_next, 0]):
            excerpt_idx, start = self.suffixes[idx]
            left_bound, preceding = idx, self.preceding[idx]
            text, _, copies = self.excerpts[excerpt_idx]
            if copies > 1 and (not stack or stack[-1][0] < len(text) - start):
                stack.append([len(text) - start, idx, preceding])
            while stack and stack[-1][0] >= lcp:
                length, left_bound, interval_preceding = stack.pop()
                preceding = (
                    preceding if preceding == interval_preceding else LEFT_DIVERSE
                )
                if length > lcp and preceding == LEFT_DIVERSE:
                    yield Repeat(length, slice(left_bound, idx + 1))
            if lcp >= self.min_length:
                stack.append([lcp, left_bound, preceding])


def common_prefix_length(a: bytes, b: bytes) -> int:
    length = min(len(a), len(b))
    diff_bits = int.from_bytes(a[:length]) ^ int.from_bytes(b[:length])
    return length - (diff_bits.bit_length() + 7) // 8


def agreements_around(
    a: bytes, a_starts: list[int], b: bytes, b_starts: list[int]
) -> list[tuple]:
    """Return (left, right) match lengths for each pair of positions, scanning each match once."""
    extents, prev_offset, start, end = {}, None, 0, 0
    for offset, i in sorted({(j - i, i) for i, j in zip(a_starts, b_starts)}):
        if offset != prev_offset or i >= end:
            prev_offset, j = offset, i + offset
            start = i - _chunked_common_prefix_length(
                memoryview(a)[:i][::-1], memoryview(b)[:j][::-1]
            )
            end = i + _chunked_common_prefix_length(
                memoryview(a)[i:], memoryview(b)[j:]
            )
        extents[i, i + offset] = (i - start, end - i)
    return [extents[pair] for pair in zip(a_starts, b_starts)]


def _chunked_common_prefix_length(
    a: memoryview, b: memoryview, step: int = 1_024
) -> int:
    for start in count(0, step):
        lcp = common_prefix_length(
            bytes(a[start : start + step]), bytes(b[start : start + step])
        )
        if lcp < step:
            return start + lcp
