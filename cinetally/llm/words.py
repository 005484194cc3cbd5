"""Vectorised pre-tokenization: split texts into words, which BPE merges never cross.

A word is a run of letters, digits, whitespace or other characters, an English contraction or a
special token. Boundaries are found for a whole batch by comparing the classes of adjacent bytes.
"""

import re
import sys
from dataclasses import dataclass
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Regex, normalizers, pre_tokenizers

from cinetally.llm.ragged import to_binary_array, get_bytes_and_offsets

OTHER, LETTER, DIGIT, SPACE = range(4)

CONTRACTIONS = "'s|'t|'re|'ve|'m|'ll|'d"
_CONTRACTION = re.compile(CONTRACTIONS.encode())

# Text below the first combining mark is already NFC and lowercases identically in all libraries.
_BEYOND_LATIN = re.compile(r"[^\u0000-\u02ff]")


@cache
def character_classes() -> np.ndarray:
    """Return the class of every code point, using the tokenizers library's Unicode version."""
    code_points = np.arange(
        0x40000, dtype="<u4"
    )  # Higher planes have no letters, digits or spaces.
    code_points[0xD800:0xE000] = 0  # Surrogates cannot occur in text.
    all_chars = code_points.tobytes().decode("utf-32-le")
    classes = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    for char_class, pattern in (
        (LETTER, r"\p{L}+"),
        (DIGIT, r"\p{N}+"),
        (SPACE, r"\s+"),
    ):
        splitter = pre_tokenizers.Split(Regex(pattern), "removed", invert=True)
        for _, (start, end) in splitter.pre_tokenize_str(all_chars):
            classes[start:end] = char_class
    return classes


@dataclass(frozen=True)
class PreTokenizer:
    """Split text into words. Without ``word_ends`` this is lossless and words keep a leading space.

    With ``word_ends``, text is NFC-normalised and lowercased, whitespace is dropped and each digit
    is a separate word.
    """

    classes: np.ndarray
    special_tokens: tuple[str, ...]
    word_ends: bool

    def cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return a flat array of all words in order, and each text's offsets into that array."""
        segments, special_flags, text_offsets = self._parts(texts)
        data, segment_offsets = get_bytes_and_offsets(segments)
        byte_classes = self._classes_of(data)
        is_segment_boundary = np.zeros(len(data) + 1, bool)
        is_segment_boundary[segment_offsets] = True
        split_mask = is_segment_boundary.copy()
        split_mask[1:-1] |= byte_classes[1:] != byte_classes[:-1]
        if self.word_ends:
            split_mask[:-1] |= (byte_classes == DIGIT) & ~_is_continuation_byte(data)
        else:
            last_spaces = np.flatnonzero(
                (byte_classes == SPACE) & split_mask[1:] & ~is_segment_boundary[1:]
            )
            split_mask[last_spaces[data[last_spaces] == ord(" ")] + 1] = False
            while (is_continuation := _is_continuation_byte(data[last_spaces])).any():
                last_spaces -= is_continuation
            split_mask[last_spaces] = True
        for is_special, (start, end) in zip(
            special_flags, pairwise(segment_offsets.tolist())
        ):
            if is_special:
                split_mask[start + 1 : end], byte_classes[start] = False, OTHER
                continue
            for contraction in _CONTRACTION.finditer(data, start, end):
                if split_mask[contraction.start()]:
                    (
                        split_mask[contraction.start() + 1],
                        split_mask[contraction.end()],
                    ) = (False, True)

        word_offsets = np.flatnonzero(split_mask)
        words = to_binary_array(data, word_offsets)
        word_starts = word_offsets[:-1]
        if self.word_ends:
            non_space_mask = byte_classes[word_starts] != SPACE
            words = words.filter(non_space_mask)
            word_starts = word_starts[non_space_mask]
        return words, np.searchsorted(word_starts, segment_offsets[text_offsets])

    def _parts(self, texts: pa.Array) -> tuple[pa.Array, list[bool], list[int]]:
        """Split texts on special tokens, normalising the other segments if ``word_ends`` is set.

        Returns the segments, a special-token flag per segment and each text's segment offsets.
        """
        longest_first = sorted(self.special_tokens, key=len, reverse=True)
        separator = re.compile(f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})")
        segments = []
        special_flags = []
        text_offsets = [0]
        for text in texts.to_pylist():
            for index, segment in enumerate(separator.split(text)):
                special_flags.append(index % 2 == 1)
                segments.append(
                    _normalise(segment)
                    if self.word_ends and not special_flags[-1]
                    else segment
                )
            text_offsets.append(len(segments))
        return pa.array(segments, pa.large_string()), special_flags, text_offsets

    def _classes_of(self, data: np.ndarray) -> np.ndarray:
        """Map each byte of UTF-8 text to the class of the character it belongs to."""
        byte_classes = np.frombuffer(
            bytearray(data).translate(self.classes[:256]), np.uint8
        )
        non_ascii = np.flatnonzero(data >= 0x80)
        code_points = np.frombuffer(
            data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        byte_classes[non_ascii] = self.classes[code_points][
            np.cumsum(~_is_continuation_byte(data[non_ascii])) - 1
        ]
        return byte_classes


def _is_continuation_byte(data: np.ndarray) -> np.ndarray:
    return data & 0xC0 == 0x80


def _normalise(text: str) -> str:
    if _BEYOND_LATIN.search(text):
        return normalizers.Lowercase().normalize_str(
            normalizers.NFC().normalize_str(text)
        )
    return text.lower()
