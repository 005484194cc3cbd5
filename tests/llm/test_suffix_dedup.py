"""Test partitioned suffix array deduplication against brute-force sliding window counts."""

import random
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest

from cinetally.llm import queries, suffix_dedup
from cinetally.llm.suffix_array import EnhancedSuffixArray, Excerpt
from cinetally.llm.suffix_dedup import remove_repeats, find_maximal_repeats
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    make_documents,
    replace_random_words,
    edge_case_rows,
    generate_text,
)
from tests.support import assert_same_rows, collect_rows


def reference_removal_masks(rows, window_size):
    texts = [(text or "").encode() for _, text in rows]
    hashes_per_doc = [
        [hash(t[i : i + window_size]) for i in range(len(t) - window_size + 1)]
        for t in texts
    ]
    counts = Counter(
        window_hash for doc_hashes in hashes_per_doc for window_hash in doc_hashes
    )
    for (doc_id, _), text, doc_hashes in zip(rows, texts, hashes_per_doc):
        mask = np.zeros(len(text), bool)
        for start, window_hash in enumerate(doc_hashes):
            if counts[window_hash] > 1:
                mask[start : start + window_size] = True
        yield doc_id, np.frombuffer(text, np.uint8), mask


def mask_to_spans(mask):
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False)).reshape(
        -1, 2
    )
    return [{"start": start, "end": end} for start, end in boundaries.tolist()]


def two_letter_rows(num_rows):
    rng = random.Random(5)
    return [
        (n, "".join(rng.choices("ab", k=rng.randrange(90)))) for n in range(num_rows)
    ]


def test_query_matches_brute_force(spark, sample_data, sample_rows):
    expected = [
        (
            i,
            len(text),
            int(mask.sum()),
            len(mask_to_spans(mask)),
            sha256(text[~mask]).hexdigest(),
        )
        for i, text, mask in reference_removal_masks(sample_rows, 400)
    ]
    assert_same_rows(queries.repeated_bytes(spark, sample_data), expected)


@pytest.mark.parametrize(
    "rows, length, bucket_size",
    [
        (
            edge_case_rows()
            + [
                (n, replace_random_words(generate_text(200, "base"), 2, n))
                for n in range(40)
            ],
            400,
            12,
        ),
        (two_letter_rows(60), 13, 10_000),
        (two_letter_rows(60), 13, 3),
        ([(1, "x" * 400), (2, "y" * 401), (3, "z" * 399), (4, "z" * 399)], 400, 256),
        ([], 400, 256),
    ],
    ids=["odd and near copies", "dense", "crowded buckets", "thresholds", "empty"],
)
def test_removes_only_repeated_windows(
    spark, as_if_large, monkeypatch, rows, length, bucket_size
):
    monkeypatch.setattr(suffix_dedup, "BUCKET_EXCERPTS", bucket_size)
    result = remove_repeats(make_documents(spark, rows), length).toArrow()
    masks = reference_removal_masks(rows, length)
    expected = [
        (doc_id, text[~mask].tobytes(), mask_to_spans(mask))
        for doc_id, text, mask in masks
    ]
    assert_same_rows(result.select(["doc_id", "kept", "removed"]), expected)
    assert_extra_columns_preserved(result)


def test_maximal_repeats_returns_left_diverse_intervals_with_all_occurrences():
    texts = [b"1abXcd2", b"3abXcd4", b"5abXce", b"6bXcd7"]
    suffix_array = EnhancedSuffixArray(
        [Excerpt(text, text.index(b"X"), 1) for text in texts], 4
    )
    actual = {
        (length, frozenset(suffix_array.suffixes[interval]))
        for length, interval in suffix_array.maximal_repeats()
    }
    assert actual == {
        (5, frozenset({(0, 1), (1, 1)})),
        (4, frozenset({(0, 1), (1, 1), (2, 1)})),
        (4, frozenset({(0, 2), (1, 2), (3, 1)})),
    }


def test_nested_repeat_does_not_split_longer_repeat(spark):
    passage = generate_text(500, "passage").replace("é", "e").replace("ü", "u")
    rows = [(n, f"{'<[{'[n] * (n + 1)}{passage}{n}") for n in range(3)] + [
        (9, passage[900:2400])
    ]
    groups = find_maximal_repeats(make_documents(spark, rows)).toArrow()
    assert len(set(groups["repeat_id"].to_pylist())) == 2
    full_matches = [(len(passage), 3, n, n + 1) for n in range(3)]
    nested_matches = [(1500, 4, n, n + 901) for n in range(3)] + [(1500, 4, 9, 0)]
    assert_same_rows(
        groups.select(["length", "occurrences", "doc_id", "start"]),
        full_matches + nested_matches,
    )


@pytest.mark.parametrize(
    "rows", [[*two_letter_rows(40), (None, "a" * 30), *[(77, "xyz" * 5)] * 2], []]
)
def test_groups_are_maximal_complete_and_cover_all_repeated_windows(spark, rows):
    def find_occurrences(substring):
        return Counter(
            (i, n) for i, t in rows for n in range(len(t)) if t.startswith(substring, n)
        )

    length = 12
    texts = dict(rows)
    groups = defaultdict(Counter)
    covered_windows = set()
    repeats_df = find_maximal_repeats(make_documents(spark, rows), length).drop(
        "text_hash"
    )
    for repeat_id, size, occurrences, doc_id, start in collect_rows(repeats_df):
        groups[repeat_id, texts[doc_id][start : start + size], occurrences][
            doc_id, start
        ] += 1
    assert len({repeat for _, repeat, _ in groups}) == len(groups)
    for (_, repeat, occurrences), positions in groups.items():
        assert (
            positions == find_occurrences(repeat)
            and positions.total() == occurrences > 1
        )
        extensions = [
            extension
            for letter in "abxyz"
            for extension in (letter + repeat, repeat + letter)
        ]
        assert all(
            find_occurrences(substring).total() < occurrences
            for substring in extensions
        )
        repeat_windows = {
            repeat[n : n + length] for n in range(len(repeat) - length + 1)
        }
        covered_windows |= {
            window
            for window in repeat_windows
            if find_occurrences(window).total() == occurrences
        }
    window_counts = Counter(
        t[n : n + length] for _, t in rows for n in range(len(t) - length + 1)
    )
    assert covered_windows == {
        window for window, count in window_counts.items() if count > 1
    }
