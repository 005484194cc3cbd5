"""Test OrderMinHash fingerprints against a reference implementation and check similarity scores."""

import struct
from collections import Counter

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from cinetally.llm.order_minhash import OrderMinHash
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    make_documents,
    replace_random_words,
    edge_case_rows,
    generate_text,
)
from tests.support import assert_same_rows, physical_plan, collect_rows


def spark_hash(*values: bytes) -> int:
    state = 42
    for value in values:
        state = xxh64_intdigest(value, state)
    return state


def reference_fingerprint(text: str | None, sketch: OrderMinHash) -> str:
    words = (text or "").encode().split()
    kmer_counts = Counter()
    ranks = []
    for start in range(max(len(words) - sketch.k, 0) + 1):
        kmer = spark_hash(*words[start : start + sketch.k]) % 2**63 >> 31 << 31
        occurrence_hash = spark_hash(
            struct.pack("<q", kmer), struct.pack("<i", kmer_counts[kmer])
        )
        ranks.append(occurrence_hash % 2**63 >> 31)
        kmer_counts[kmer] += 1
    hex_digest = ""
    for slot in range(sketch.slots):
        origin = slot * 2**32 // sketch.slots
        order = sorted(range(len(ranks)), key=lambda i: (ranks[i] - origin) % 2**32)
        selected_ranks = [
            struct.pack("<q", ranks[i]) for i in sorted(order[: sketch.tuple_size])
        ]
        hex_digest += f"{spark_hash(*selected_ranks) >> 32:08x}"
    return hex_digest


def similarity_to_first(spark, sketch, *texts):
    fingerprints_df = sketch.fingerprint(
        make_documents(spark, list(enumerate(texts)))
    ).orderBy("doc_id")
    baseline = F.lit(fingerprints_df.first().fingerprint)
    return [
        score
        for (score,) in collect_rows(
            fingerprints_df.select(sketch.likeness("fingerprint", baseline))
        )
    ][1:]


@pytest.mark.parametrize(
    "sketch", [OrderMinHash(), OrderMinHash(k=1, tuple_size=3, slots=8)]
)
@pytest.mark.parametrize("rows", [edge_case_rows(), []], ids=["odd", "empty"])
def test_fingerprints_match_reference(spark, sketch, rows):
    result = sketch.fingerprint(make_documents(spark, rows)).toArrow()
    expected = [(doc_id, reference_fingerprint(text, sketch)) for doc_id, text in rows]
    assert_same_rows(result.select(["doc_id", "fingerprint"]), expected)
    assert_extra_columns_preserved(result)


def test_similarity_decreases_with_edit_count(spark):
    text = generate_text(1000, "base")
    variants = [replace_random_words(text, edits, "seed") for edits in (0, 15, 80, 250)]
    scores = similarity_to_first(
        spark, OrderMinHash(), text, *variants, generate_text(1000, "other")
    )
    assert 1 == scores[0] > scores[1] > scores[2] > scores[3] > scores[4] == 0


def test_similarity_depends_on_kmer_order_and_frequency(spark):
    words = [f"w{i}" for i in range(800)]
    texts = [" ".join(sequence) for sequence in (words, words[::-1], words * 3)]
    reversed_score, tripled_score = similarity_to_first(
        spark, OrderMinHash(k=1), *texts
    )
    assert reversed_score == 0 and tripled_score < 0.3


def test_supports_character_level_kmers(spark):
    text = generate_text(300, "base").replace(" ", "")
    sketch = OrderMinHash(k=6, symbol="(?s).")
    assert (
        similarity_to_first(spark, sketch, text, f"{text[:900]}!{text[900:]}")[0] > 0.9
    )


def test_plan_has_no_python_udfs_shuffles_or_redundant_sorts(spark, tiny_data):
    docs = spark.read.parquet(f"{tiny_data}/documents.parquet")
    plan = physical_plan(OrderMinHash().fingerprint(docs))
    assert "Python" not in plan and "Exchange" not in plan
    assert plan.count("regexp_extract_all") == 1 and plan.count("sort_array") == 3
