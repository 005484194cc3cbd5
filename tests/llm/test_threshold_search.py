"""Test the top-k threshold algorithm against brute-force search."""

import math
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.sql import functions as F

from cinetally.llm import queries, threshold_search
from cinetally.llm.threshold_search import SortedLists, quantize, search_top_k
from tests.support import INFINITY, NAN, assert_same_rows, table_rows


def brute_force_top_k(rows, k=5):
    valid_vectors = [
        (vec_id, [math.floor(256 * x) for x in embedding])
        for vec_id, embedding, *_ in rows
        if embedding is not None
        and all(x is not None and abs(x) < 1e6 for x in embedding)
    ]
    for query_index, (query_id, query) in enumerate(valid_vectors):
        if query_id is not None and query_id % 50 == 0:
            candidates = sorted(
                (-sum(a * b for a, b in zip(query, vector)), vec_id is None, vec_id)
                for vec_id, vector in valid_vectors[:query_index]
                + valid_vectors[query_index + 1 :]
            )
            for rank, (negated_score, _, vec_id) in enumerate(candidates[:k], 1):
                yield query_id, rank, vec_id, -negated_score


def edge_case_vectors():
    rng = random.Random(3)
    rows = [
        (n, [rng.choice([-0.5, -(2**-10), 0.0, 0.25]) for _ in range(4)])
        for n in range(300)
    ]
    rows += [(n, [0.25] * 4) for n in range(300, 451)]
    rows += [
        (500, None),
        (550, [1.0, None]),
        (600, [NAN]),
        (650, [-INFINITY]),
        (700, [3e38]),
    ]
    rows += [
        (750, []),
        (800, [0.0] * 4),
        (-50, [4096.0]),
        (850, [1.0] * 6),
        (850, [1.0] * 6),
    ]
    return [*rows, (None, [1.0] * 6)]


def test_query_matches_brute_force(spark, sample_data):
    expected = list(brute_force_top_k(table_rows("embeddings", sample_data)))
    assert_same_rows(queries.nearest_vectors(spark, sample_data), expected)


@pytest.mark.parametrize(
    "rows",
    [edge_case_vectors(), [(0, [1.0]), (1, [-1.0])], []],
    ids=["odd", "too few", "empty"],
)
def test_multi_block_search_matches_brute_force(spark, as_if_large, monkeypatch, rows):
    monkeypatch.setattr(threshold_search, "BLOCK_VECTORS", 60)
    monkeypatch.setattr(threshold_search, "BLOCK_QUERIES", 4)
    embeddings_df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    quantized_df = quantize(
        embeddings_df.withColumns(dict.fromkeys(["row", "score", "vector"], F.lit("x")))
    )
    assert_same_rows(
        search_top_k(quantized_df, F.col("vec_id") % 50 == 0),
        list(brute_force_top_k(rows)),
    )


@settings(max_examples=300, deadline=None, database=None)
@given(
    arrays(
        np.int64, st.tuples(st.integers(1, 60), st.just(3)), elements=st.integers(-2, 2)
    ),
    st.sampled_from([0, 2**10, 2**13, 2**25, 2**30]),
)
def test_early_stopping_and_rounding_preserve_tie_breaking(vectors, shift):
    vectors = vectors + [shift, 0, 0]
    top_k = SortedLists(vectors).search(vectors, 3, skip=np.arange(len(vectors)))
    for query_index, scores in enumerate((vectors @ vectors.T).tolist()):
        candidates = [i for i in range(len(vectors)) if i != query_index]
        expected = sorted(candidates, key=lambda i: -scores[i])[:3]
        assert top_k.places[query_index].tolist() == (expected + [-1] * 3)[:3]
        assert top_k.scores[query_index, : len(expected)].tolist() == [
            scores[n] for n in expected
        ]


def test_upper_bound_exceeding_int64_does_not_stop_search():
    vectors = np.random.default_rng(2).integers(0, 1_000, (400, 32))
    vectors[np.arange(399), np.arange(399) % 32] = 2**31 - 2**10
    vectors[-1] = query = np.full(32, 2**28 + 2**26)
    assert SortedLists(vectors).search(
        query[None], 1, np.array([-1])
    ).places.tolist() == [[399]]


def test_search_stops_early_when_upper_bound_allows():
    vectors = np.random.default_rng(1).normal(0, 100, (20_000, 3)).astype(np.int64)
    query = np.array([90, -10, 20])
    top_k = SortedLists(vectors).search(query[None], 5, np.array([-1]))
    assert top_k.scores[0].tolist() == sorted(vectors @ query, reverse=True)[:5]
    assert top_k.scored[0] < len(vectors) / 20


def test_early_stopping_uses_per_query_bounds():
    vectors = np.random.default_rng(1).normal(0, 100, (20_000, 8)).astype(np.int64)
    sparse_query, dense_query = [1] + [0] * 7, [1] * 8
    top_k = SortedLists(vectors).search(
        np.array([sparse_query, dense_query]), 5, np.array([-1, -1])
    )
    assert top_k.scored[0] < top_k.scored[1] / 10
