"""Test that packing assigns each piece once, without gaps, to a near-minimal number of sequences."""

import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cinetally.llm import cutting_stock, packing, queries
from cinetally.llm.queries import WORD_TOKENIZER
from tests.llm.corpora import make_documents, edge_case_rows
from tests.llm.test_bpe import reference_token_ids, pack_token_ids
from tests.support import assert_same_rows, collect_rows


def reference_chunks(rows, capacity):
    for doc_id, text in rows:
        token_ids = [*reference_token_ids(text, WORD_TOKENIZER), 0]
        for start in range(0, len(token_ids), capacity):
            chunk = token_ids[start : start + capacity]
            yield doc_id, start // capacity, start, len(chunk), pack_token_ids(*chunk)


def assert_tightly_packed(packed, capacity):
    sequence_lengths = defaultdict(int)
    assignments = collect_rows(packed.select(["sequence_id", "offset", "length"]))
    for sequence_id, offset, length in sorted(assignments):
        assert offset == sequence_lengths[sequence_id] <= capacity - length
        sequence_lengths[sequence_id] += length
    assert len(sequence_lengths) <= 1.005 * math.ceil(
        sum(sequence_lengths.values()) / capacity
    )


def test_query_packs_reference_token_ids(spark, sample_data, sample_rows):
    packed = queries.packed_pieces(spark, sample_data).toArrow()
    expected = [
        (*metadata, zlib.crc32(ids))
        for *metadata, ids in reference_chunks(sample_rows, 2048)
    ]
    assert_same_rows(
        packed.select(["doc_id", "piece", "start", "length", "ids_crc32"]), expected
    )
    assert_tightly_packed(packed, 2048)


@pytest.mark.parametrize(
    "rows", [edge_case_rows() + [(7, "same")] * 50, []], ids=["odd", "empty"]
)
def test_sequences_contain_each_piece_at_its_offset(spark, as_if_large, rows):
    encoded_df = queries.load_tokenizer(spark, WORD_TOKENIZER).encode(
        make_documents(spark, rows)
    )
    extra_columns = dict.fromkeys(
        ["position", "slice", "row", "offset"], F.lit("extra")
    )
    packed_df = packing.pack_pieces(
        packing.split_into_pieces(encoded_df, 64).withColumns(extra_columns), 64
    )
    table = packed_df.toArrow()
    columns = ["doc_id", "piece", "start", "length", "ids"]
    assert_same_rows(table.select(columns), list(reference_chunks(rows, 64)))
    assert_tightly_packed(table, 64)
    sequences = dict(
        collect_rows(packing.assemble_sequences(packed_df).select("sequence_id", "ids"))
    )
    for piece in table.to_pylist():
        assert sequences[piece["sequence_id"]].startswith(
            piece["ids"], 4 * piece["offset"]
        )
        assert piece["position"] == piece["slice"] == piece["row"] == "extra"


def test_splits_only_documents_exceeding_sequence_length(spark):
    rows = [(1, pack_token_ids(5, 6, 7)), (2, pack_token_ids(5, 6, 7, 8)), (3, None)]
    pieces_df = packing.split_into_pieces(
        spark.createDataFrame(rows, "doc_id long, ids binary"), 4
    )
    assert_same_rows(
        pieces_df.drop("ids"), [(1, 0, 0, 4), (2, 0, 0, 4), (2, 1, 4, 1), (3, 0, 0, 1)]
    )


def test_rejects_piece_exceeding_capacity(spark):
    with pytest.raises(ValueError, match="length"):
        packing.pack_pieces(
            spark.sql("SELECT 1 AS doc_id, 0 AS piece, 9 AS length"), capacity=8
        )


def test_linear_program_finds_optimum_on_best_fit_decreasing_worst_case():
    demand = np.zeros(101, np.int64)
    demand[[51, 27, 26, 23]] = np.array([6, 6, 6, 12]) * 10**10
    assert cutting_stock.round_solution({}, demand).total() == 11 * 10**10
    assert cutting_stock.plan_sequences(demand).total() == 9 * 10**10


@settings(max_examples=60, deadline=None, database=None)
@given(st.lists(st.sampled_from([0, 0, 1, 2, 7, 1000]), min_size=1, max_size=24))
def test_plan_satisfies_demand_exactly(counts):
    demand = np.array([0, *counts])
    plan = cutting_stock.plan_sequences(demand)
    planned_counts = Counter(
        length for configuration in plan.elements() for length in configuration
    )
    assert planned_counts == +Counter(dict(enumerate(demand.tolist())))
    assert all(sum(configuration) <= len(counts) for configuration in plan)
    _, lower_bound = cutting_stock.solve_relaxation(
        demand, cutting_stock.STEP_SCHEDULES[-1]
    )
    assert lower_bound - 1e-6 <= plan.total() <= 2 * lower_bound + 1
