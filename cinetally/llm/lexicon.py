"""A minimal acyclic transducer that maps words to their token ids.

Words share states for common prefixes and, because ids are emitted as early as possible, for common
suffixes too (Mihov and Maurel, "Direct Construction of Minimal Acyclic Subsequential Transducers",
2000). It is stored as flat arrays, so it can be traversed directly in a memory-mapped file.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from itertools import groupby
from os.path import commonprefix

import numpy as np
import pyarrow as pa

from cinetally.llm.ragged import (
    to_binary_array,
    get_bytes_and_offsets,
    concatenate_runs,
)

ID_BYTES = 4

# An arc label is either a byte value plus one or the end-of-word marker.
END, LABELS = 0, 257


@dataclass(frozen=True)
class Lexicon:
    """A transducer with arcs sorted by ``state * LABELS + label``. The start state comes last."""

    arc_keys: np.ndarray
    arc_targets: np.ndarray
    output_bytes: np.ndarray
    output_offsets: np.ndarray

    @classmethod
    def compile(cls, entries: Iterable[tuple[bytes, bytes]]) -> "Lexicon":
        """Build a transducer from (word, packed ids) pairs. The empty word is always included."""
        states: dict[tuple, int] = {(): 0}

        def build_state(
            subtree_entries: list[tuple[bytes, bytes]], depth: int, output_start: int
        ) -> int:
            arcs = []
            for byte, group in groupby(
                subtree_entries, lambda entry: entry[0][depth : depth + 1]
            ):
                group = list(group)
                output_prefix = (
                    group[0][1]
                    if len(group) == 1
                    else commonprefix([e[1] for e in group])
                )
                output_end = len(output_prefix) - len(output_prefix) % ID_BYTES
                target = build_state(group, depth + 1, output_end) if byte else 0
                arcs.append(
                    (
                        byte[0] + 1 if byte else END,
                        target,
                        output_prefix[output_start:output_end],
                    )
                )
            return states.setdefault(tuple(arcs), len(states))

        build_state(sorted({b"": b"", **dict(entries)}.items()), 0, 0)
        keys, targets, outputs = zip(
            *(
                (state * LABELS + label, target, output)
                for arcs, state in states.items()
                for label, target, output in arcs
            )
        )
        return cls(
            np.array(keys), np.array(targets), *get_bytes_and_offsets(pa.array(outputs))
        )

    @property
    def states(self) -> int:
        return int(self.arc_keys[-1]) // LABELS + 1

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Run a vectorized lookup, returning a match mask and packed ids (valid only for matches)."""
        data, offsets = get_bytes_and_offsets(words)
        labels = np.insert(data.astype(np.int16) + 1, offsets[1:], END)
        label_offsets = offsets + np.arange(len(offsets))
        matched_arcs = np.full(len(labels), -1)
        positions = label_offsets[:-1]
        states = np.full(len(positions), self.states - 1)
        while len(positions):
            keys = states * LABELS + labels[positions]
            arcs = np.searchsorted(self.arc_keys, keys).clip(max=len(self.arc_keys) - 1)
            has_arc = self.arc_keys[arcs] == keys
            matched_arcs[positions[has_arc]] = arcs[has_arc]
            active = has_arc & (labels[positions] != END)
            positions = positions[active] + 1
            states = self.arc_targets[arcs[active]]
        outputs = to_binary_array(self.output_bytes, self.output_offsets)
        ids = concatenate_runs(
            outputs, pa.array(matched_arcs, mask=matched_arcs < 0), label_offsets
        )
        return matched_arcs[label_offsets[1:] - 1] >= 0, ids
