"""Score documents for toxicity using a weighted grammar that detects abusive clauses.

The grammar's patterns are fixed. Its insult lexicon, covering any language in the corpus, is
learned from labelled documents, as is the logistic regression that maps clause weights to a score.
"""

from dataclasses import dataclass, field, replace
from functools import cached_property

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinetally.llm.abuse_grammar import (
    KNOWN_INSULT_WEIGHT,
    KNOWN_INSULTS,
    Grammar,
    get_text_entries,
)
from cinetally.llm.documents import sanitize_text
from cinetally.llm.order_minhash import OrderMinHash
from cinetally.llm.runtime import apply_row_udf, stage

THRESHOLD = 0.7
TRAINING_ROWS = 20_000
LEXICON_ENTRIES = 2_000

# A word or stem is an insult if at least MIN_PRECISION of the texts containing it are toxic and its
# log-likelihood ratio against the base rate is at least MIN_SURPRISE. Both thresholds were
# cross-validated on training labels.
MIN_PRECISION = 0.5
MIN_SURPRISE = 7.0

# An entry's weight is its toxic rate, smoothed with this many pseudo-counts at its prior weight.
PRIOR_TEXTS = 2
NEW_INSULT_WEIGHT = 0.5

# Texts sharing this single-slot fingerprint are near-duplicates and must not be double-counted.
_FAMILY_MINHASH = OrderMinHash(k=4, tuple_size=1, slots=1)

# Number of characters that abuse density is normalised to.
PART_LENGTH = 1_000

# L2 penalty toward the default coefficients, which only matters when labels are scarce.
LOGISTIC_REGULARIZATION = 0.01
LOGISTIC_MAX_ITERATIONS = 100


@dataclass(frozen=True)
class ToxicityModel:
    """Insult weights and logistic regression coefficients. The defaults work without training.

    ``curve`` holds the intercept and two coefficients: one for the probability that at least one
    clause is abusive, and one for the density of abusive clauses.
    """

    insults: dict[str, float] = field(
        default_factory=lambda: dict.fromkeys(KNOWN_INSULTS, KNOWN_INSULT_WEIGHT)
    )
    curve: tuple[float, ...] = (-4.0, 8.0, 0.0)

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        training_rows: int = TRAINING_ROWS,
        lexicon_entries: int = LEXICON_ENTRIES,
    ) -> "ToxicityModel":
        """Train on the full texts of up to ``training_rows`` rows of ``labels`` (doc_id, toxic).

        Rows are sampled by a hash of their ids. Null labels and ids are ignored. An id is toxic if
        any of its labels is, and its lexicographically first text is used. The sample's most
        predictive words and stems, up to ``lexicon_entries``, are added to the lexicon.
        """
        labels_by_doc = labels.dropna(subset=["doc_id", "toxic"]).groupBy("doc_id")
        train_labels = labels_by_doc.agg((F.max("toxic") > 0).alias("toxic"))
        train_labels = train_labels.orderBy(F.xxhash64("doc_id")).limit(training_rows)
        texts = docs.select("doc_id", "text").join(F.broadcast(train_labels), "doc_id")
        sample = stage(
            texts.groupBy("doc_id", "toxic").agg(F.min(sanitize_text()).alias("text"))
        )
        return cls(
            cls().insults | _learn_insult_weights(sample, lexicon_entries)
        )._calibrated(sample)

    def score(self, docs: DataFrame) -> DataFrame:
        """Add each full text's abusive ``clauses`` (start, end, weight) and ``score`` from 0 to 1.

        Texts without abusive clauses, including null and empty texts, get the lowest score.
        """
        logit = sum(
            coef * feature for coef, feature in zip(self.curve, _logistic_features())
        )
        parsed = docs.withColumn("clauses", self._clauses())
        return parsed.withColumn("score", 1 / (1 + F.exp(-logit)))

    def keep_clean(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return the rows that score below ``threshold``, unchanged."""
        scored = self.score(docs.select(F.struct("*").alias("row"), "text"))
        return scored.filter(F.col("score") < threshold).select("row.*")

    def _clauses(self) -> Column:
        return_type = "array<struct<start: int, end: int, weight: double>>"
        return apply_row_udf(_ClauseFinder(self.insults), return_type, sanitize_text())

    def _calibrated(self, sample: DataFrame) -> "ToxicityModel":
        rows = self.score(sample).select(*_logistic_features(), "toxic").collect()
        matrix = np.array(rows, float).reshape(-1, len(self.curve) + 1)
        coefs = fit_logistic_curve(matrix[:, :-1], matrix[:, -1], np.array(self.curve))
        return replace(self, curve=tuple(coefs.round(6).tolist()))


def fit_logistic_curve(
    features: np.ndarray, labels: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Fit a logistic regression with Newton's method, clipping steps to prevent divergence.

    More abuse must never lower a score, so a feature with a negative coefficient is dropped and the
    remaining coefficients, which had compensated for it, are refitted.
    """
    coefs = prior
    for _ in range(LOGISTIC_MAX_ITERATIONS):
        scores = 1 / (1 + np.exp(-features @ coefs))
        gradient = features.T @ (scores - labels) + LOGISTIC_REGULARIZATION * (
            coefs - prior
        )
        hessian = features.T * scores * (1 - scores) @ features
        step = np.linalg.solve(
            hessian + LOGISTIC_REGULARIZATION * np.eye(len(coefs)), gradient
        )
        coefs = coefs - step / max(np.linalg.norm(step), 1)
    if (coefs[1:] >= 0).all():
        return coefs
    drop_idx = 1 + coefs[1:].argmin()
    refitted = fit_logistic_curve(
        np.delete(features, drop_idx, axis=1), labels, np.delete(prior, drop_idx)
    )
    return np.insert(refitted, drop_idx, 0.0)


@dataclass
class _ClauseFinder:
    """Finds abusive clauses, building the grammar lazily on the executor."""

    insults: dict[str, float]

    @cached_property
    def grammar(self) -> Grammar:
        return Grammar(self.insults)

    def __call__(self, text: str) -> list[tuple[int, int, float]]:
        return list(self.grammar.abusive_clauses(text))


def _logistic_features() -> list[Column]:
    """Return the bias term and the probabilities of abuse in the text and in a typical segment."""
    neg_log_p_clean = F.aggregate(
        "clauses", F.lit(0.0), lambda acc, c: acc - F.log1p(-c.weight)
    )
    segment_fraction = PART_LENGTH / (F.length(sanitize_text()) + PART_LENGTH)
    return [
        F.lit(1.0),
        1 - F.exp(-neg_log_p_clean),
        1 - F.exp(-neg_log_p_clean * segment_fraction),
    ]


def _learn_insult_weights(sample: DataFrame, limit: int) -> dict[str, float]:
    """Estimate weights for the known and newly identified insults in the sample."""
    duplicate_groups = _FAMILY_MINHASH.fingerprint(sample).groupBy(
        "fingerprint", "toxic"
    )
    texts = duplicate_groups.agg(F.min("text").alias("text"))
    entries = apply_row_udf(
        lambda text: list(get_text_entries(text)), "array<string>", "text"
    )
    counts = stage(
        texts.select("toxic", F.explode_outer(entries).alias("entry"))
        .groupBy("entry")
        .agg(F.count_if("toxic").alias("toxic"), F.count("*").alias("texts"))
    )
    n_toxic, n_texts = F.col("toxic"), F.col("texts")
    (base_rate,) = counts.agg(F.sum(n_toxic) / F.sum(n_texts)).first()

    def llr_term(count: Column, expected_rate: Column) -> Column:
        return F.zeroifnull(count * F.log(F.try_divide(count, n_texts * expected_rate)))

    llr = llr_term(n_toxic, F.lit(base_rate)) + llr_term(
        n_texts - n_toxic, 1 - F.lit(base_rate)
    )
    is_predictive = (n_toxic >= MIN_PRECISION * n_texts) & (llr >= MIN_SURPRISE)
    is_known = F.col("entry").isin(KNOWN_INSULTS)
    prior_weight = F.when(is_known, KNOWN_INSULT_WEIGHT).otherwise(NEW_INSULT_WEIGHT)
    return dict(
        counts.filter(F.isnotnull("entry") & (is_predictive | is_known))
        .orderBy(llr.desc(), "entry")
        .select(
            "entry", (n_toxic + PRIOR_TEXTS * prior_weight) / (n_texts + PRIOR_TEXTS)
        )
        .take(limit)
    )
