"""Test SimHash near-duplicate groups against a brute-force pairwise fingerprint comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from cinetally.llm import components, golay, queries, simhash
from cinetally.llm.components import find_connected_components
from cinetally.llm.simhash import SimHash
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    make_documents,
    replace_random_words,
    edge_case_rows,
    generate_text,
)
from tests.support import assert_same_rows, collect_rows


def fingerprint(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0d]+", lowercased)
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_clusters(fingerprints, max_distance=4):
    groups = []
    for value in set(fingerprints):
        matching_groups = [
            g
            for g in groups
            if any((value ^ member).bit_count() <= max_distance for member in g)
        ]
        groups = [g for g in groups if g not in matching_groups] + [
            frozenset({value}).union(*matching_groups)
        ]
    return groups


def reference_near_dedup(rows):
    fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in rows]
    for group in reference_clusters(value for _, value in fingerprints):
        members = [(doc_id, value) for doc_id, value in fingerprints if value in group]
        min_doc_id = min(
            (doc_id for doc_id, _ in members if doc_id is not None), default=None
        )
        yield from ((doc_id, value, min_doc_id) for doc_id, value in members)


def groups_from_roots(roots_df):
    pairs = collect_rows(roots_df)
    return {frozenset(n % 2**64 for n, r in pairs if r == root) for _, root in pairs}


def test_query_matches_brute_force(spark, sample_data, sample_rows):
    expected = [
        (i, f"{value:016x}", group)
        for i, value, group in reference_near_dedup(sample_rows)
    ]
    assert_same_rows(queries.near_duplicate_groups(spark, sample_data), expected)


@pytest.mark.parametrize(
    "rows",
    [
        edge_case_rows()
        + [
            (n, replace_random_words(generate_text(300, n % 2), n % 4, n))
            for n in range(90)
        ],
        [],
    ],
    ids=["odd and near copies", "empty"],
)
def test_deduplicate_keeps_one_row_per_group(spark, as_if_large, rows):
    docs = make_documents(spark, rows)
    expected = list(reference_near_dedup(rows))
    groups = [
        (i, value % 2**64, group)
        for i, value, group in collect_rows(SimHash().groups(docs))
    ]
    assert_same_rows(groups, expected)
    deduplicated = SimHash().deduplicate(docs).toArrow()
    assert len(deduplicated) == len(
        reference_clusters(value for _, value, _ in expected)
    )
    assert all(
        (i, fingerprint(text), i) in expected
        for i, text, *_ in collect_rows(deduplicated)
    )
    assert_extra_columns_preserved(deduplicated)


@pytest.mark.parametrize("distance", [4, 7])
def test_skewed_buckets_preserve_connected_components(spark, monkeypatch, distance):
    monkeypatch.setattr(simhash, "PART_FINGERPRINTS", 16)
    rng = random.Random(distance)
    base = rng.getrandbits(64)
    bit_flips = [rng.sample(range(23, 64), distance + 1) for _ in range(300)]
    fingerprints = [base ^ sum(1 << bit for bit in bits) for bits in bit_flips]
    table = pa.table({"fingerprint": np.array(fingerprints, np.uint64).view(np.int64)})
    edges_df = SimHash(max_distance=distance).links(spark.createDataFrame(table))
    expected = {
        group for group in reference_clusters(fingerprints, distance) if len(group) > 1
    }
    assert (
        groups_from_roots(find_connected_components(edges_df)) == expected
        and len(expected) > 1
    )


def test_connected_components_merges_chain_and_star_graphs_over_multiple_passes(
    spark, monkeypatch
):
    monkeypatch.setattr(components, "LINKS_PER_TASK", 60)
    edges = (
        [(n, n + 1) for n in range(150)]
        + [(999, n) for n in range(500, 700)]
        + [(800, 801)]
    )
    roots_df = find_connected_components(spark.createDataFrame(edges, "a long, b long"))
    assert groups_from_roots(roots_df) == set(
        map(frozenset, [range(151), [*range(500, 700), 999], [800, 801]])
    )


def test_golay_words_have_one_or_six_indices_and_collide_within_hamming_distance_two():
    words = np.arange(2**golay.CHECK_BITS) | 0b101101 << 15  # One word per syndrome.
    base_indices = golay.nearby_indices(words)
    assert {len(set(indices)) for indices in base_indices.tolist()} == {1, 6}
    for first_mask, second_mask in combinations(
        [0, *(1 << bit for bit in range(golay.LENGTH))], 2
    ):
        neighbor_indices = golay.nearby_indices(words ^ first_mask ^ second_mask)
        assert (
            (base_indices[:, :, None] == neighbor_indices[:, None, :])
            .any(axis=(1, 2))
            .all()
        )


def test_fingerprints_at_hamming_distance_four_share_a_key():
    base = np.array([0x1234_5678_9ABC_DEF1])
    tables = golay.select_hash_tables(4)
    error_patterns = np.array(
        [sum(c) for c in combinations([1 << b for b in range(64)], 4)], np.uint64
    )
    base_keys, _ = golay.fuzzy_keys(base, tables)
    for batch in np.array_split(error_patterns.view(np.int64), 40):
        keys, row_indices = golay.fuzzy_keys(base ^ batch, tables)
        assert len(np.unique(row_indices[np.isin(keys, base_keys)])) == len(batch)
