"""Test context-aware clause weighting and evaluate the toxicity model on held-out labels.

All abusive sentences in this module are synthetic test data.
"""

import zlib
from collections import Counter

import numpy as np
import pytest

from cinetally.llm import queries
from cinetally.llm.abuse_grammar import Grammar
from cinetally.llm.toxicity import THRESHOLD, ToxicityModel, fit_logistic_curve
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    make_documents,
    edge_case_rows,
    generate_text,
)
from tests.support import assert_same_rows, collect_rows, table_rows

LABEL_SCHEMA = "doc_id long, toxic int"


def find_abusive_clauses(text):
    return list(Grammar(ToxicityModel().insults).abusive_clauses(text))


@pytest.mark.parametrize(
    "text, weights",
    [
        ("You are an IDIOT", [0.9]),
        ("What a stupid bug", [0.9 * 0.6]),
        ("You aren't an idiot", [0.9 * 0.1]),
        ("No, you idiot", [0.9]),
        ("You are not kind but stupid", [0.9]),
        ("The paper said you are a fool", [0.9 * 0.15]),
        ('"Stop. You fool!" was the reply', [0.9 * 0.15]),
        ("I'll kill you. You moron", [0.95, 0.9]),
        ("Ich werde dich töten", [0.95]),
        ("I will never hurt you", [0.95 * 0.1]),
        ("This will kill the process", []),
        ("They beat you at chess", []),
        ("You need a foolproof plan", []),
        ("You stupid fool", [1 - 0.1**2]),
        ("idiot idiot idiot", [1 - (1 - 0.9 * 0.6) ** 3]),
    ],
)
def test_clause_weight_depends_on_context(text, weights):
    assert [weight for *_, weight in find_abusive_clauses(text)] == pytest.approx(
        weights
    )


def test_logistic_fit_stays_calibrated_when_coefficient_is_clamped_to_zero():
    rng = np.random.default_rng(1)
    features = np.column_stack([np.ones(5_000), rng.random((5_000, 2))])
    labels = rng.logistic(size=5_000) < features @ [-2, -4, 6]
    coefficients = fit_logistic_curve(features, labels, np.array(ToxicityModel().curve))
    assert coefficients[1] == 0 < coefficients[2]
    assert np.mean(1 / (1 + np.exp(-features @ coefficients))) == pytest.approx(
        labels.mean(), abs=1e-3
    )


def test_filters_unpunctuated_repeated_insults_but_keeps_single_insult(spark):
    rows = [(1, "idiot " * 5_000), (2, "idiot")]
    assert_same_rows(
        ToxicityModel().keep_clean(make_documents(spark, rows)).select("doc_id"), [(2,)]
    )


def test_clause_offsets_refer_to_original_text():
    text = "İ don't mind. You fool! Fine."
    assert [text[start:end] for start, end, _ in find_abusive_clauses(text)] == [
        " You fool"
    ]


@pytest.fixture(scope="module")
def held_out_outcomes(spark, sample_data) -> Counter:
    """Return the largest sample's held-out confusion matrix, keyed by (label, prediction)."""
    data_dir = sample_data.replace("sf0.01", "sf0.1")
    labels = {doc_id: toxic for doc_id, _, toxic in table_rows("labels", data_dir)}
    outcomes = []
    for doc_id, held_out, score, predicted in collect_rows(
        queries.toxicity_scores(spark, data_dir)
    ):
        assert held_out == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        assert 0 <= score <= 1 and predicted == (score >= THRESHOLD)
        if held_out and doc_id in labels:
            outcomes.append((labels[doc_id], predicted))
    return Counter(outcomes)


def test_held_out_precision(held_out_outcomes):
    true_positives = held_out_outcomes[1, 1]
    assert true_positives >= 0.98 * (true_positives + held_out_outcomes[0, 1]) > 0


XFAIL_BELOW_TARGET = pytest.mark.xfail(
    strict=True, reason="0.92: some insults have too few labels"
)


@pytest.mark.parametrize("recall", [0.9, pytest.param(0.95, marks=XFAIL_BELOW_TARGET)])
def test_held_out_recall(held_out_outcomes, recall):
    true_positives = held_out_outcomes[1, 1]
    assert true_positives >= recall * (true_positives + held_out_outcomes[1, 0])


def test_held_out_labels_do_not_leak_into_training(spark, tiny_data, tmp_path):
    labels_df = queries.read_table(spark, tiny_data, "labels")
    flipped_df = labels_df.withColumn(
        "toxic", (labels_df.toxic + queries.is_held_out().cast("int")) % 2
    )
    flipped_df.write.parquet(str(tmp_path / "labels.parquet"))
    docs = queries.read_table(spark, tiny_data)
    assert queries.train_toxicity_model(
        docs, str(tmp_path)
    ) == queries.train_toxicity_model(docs, tiny_data)


def test_learns_new_insults_but_not_cooccurring_words(spark):
    rows = [
        (n, f"{generate_text(20, n)} {'grz' if n < 30 else ''}") for n in range(300)
    ]
    rows += [(n, "grz bystander") for n in range(300, 315)]
    labels = [(n, int("grz" in text)) for n, text in rows] + [
        (None, 1),
        (40, None),
        (0, 0),
    ]
    model = ToxicityModel.fit(
        make_documents(spark, rows), spark.createDataFrame(labels, LABEL_SCHEMA)
    )
    assert model.insults.keys() - ToxicityModel().insults.keys() == {"grz"}
    eval_docs = make_documents(
        spark, [(1, "you grz"), (2, "you are no grz"), (3, "you bystander")]
    )
    assert_same_rows(model.keep_clean(eval_docs).select("doc_id"), [(2,), (3,)])


@pytest.mark.parametrize("rows", [edge_case_rows(), []], ids=["odd", "empty"])
def test_keeps_edge_case_rows_and_detects_abuse_at_end_of_long_text(
    spark, as_if_large, rows
):
    labels_df = spark.createDataFrame([(doc_id, 0) for doc_id, _ in rows], LABEL_SCHEMA)
    model = ToxicityModel.fit(make_documents(spark, rows), labels_df)
    toxic_rows = (
        [(1, generate_text(30_000, 1) + ". You idiot. You fool.")] if rows else []
    )
    result = model.keep_clean(make_documents(spark, rows + toxic_rows)).toArrow()
    assert_same_rows(result.select(["doc_id", "text"]), rows)
    assert_extra_columns_preserved(result)
