"""Test that segments cover each passage exactly once and identical passages share an anchor."""

import random

import pytest

from cinetally.llm.text_units import UnitSplitter


@pytest.mark.parametrize("size", [1, 2, 6, 7, 12, 50])
def test_each_passage_belongs_to_one_segment_with_content_defined_anchor(size):
    splitter = UnitSplitter(min_words=size, passage_words=size)
    rng = random.Random(size)
    anchors = {}
    source_words = rng.choices(["a", "b", "ß", "🙂"], k=200)
    for length in range(size, 150):
        words = source_words[rng.randrange(50) :][:length]
        text = "".join(word + rng.choice([" ", "\t "]) for word in words)
        _, *segments = splitter.cut(text).tolist()
        passages = []
        for anchor, _, *span in segments:
            for *_, start, end in splitter.passages(text, [span]).tolist():
                passages.append(text[start:end].split())
                assert anchors.setdefault(tuple(passages[-1]), anchor) == anchor
        assert passages == [words[i : i + size] for i in range(length - size + 1)]


@pytest.mark.parametrize("text", ["", " \n ", "too short"])
def test_short_text_has_no_units(text):
    assert (
        UnitSplitter().cut(text).shape
        == UnitSplitter().passages(text, [(0, len(text))]).shape
        == (0, 4)
    )
