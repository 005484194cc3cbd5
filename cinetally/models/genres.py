"""Predict a title's genre from its words and crew."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinetally.functions.lists import clean_list, crew_members, union_lists
from cinetally.functions.text import tokenize_words
from cinetally.models.holdout import (
    Predictions,
    select_best_hyperparameter,
    is_training_row,
    is_validation_row,
    assign_split,
)
from cinetally.operators.joins import lookup_join
from cinetally.operators.titles import with_crew
from cinetally.storage.workspace import stage, stage_with_metrics


class Smoothing(NamedTuple):
    """Smoothing hyperparameters for the genre classifier.

    A feature's genre counts are smoothed with ``prior_labels`` pseudo-counts from the overall
    distribution, so rare features carry little weight. A feature only contributes to genres for
    which its lift is at least ``min_lift``, so stop words such as "the" contribute to none.
    """

    prior_labels: int
    min_lift: float


# Hyperparameter grid evaluated on the validation set.
SMOOTHING_GRID = [
    Smoothing(labels, lift) for labels in (4, 16, 64) for lift in (1.1, 1.5)
]


def predict_genres(titles: DataFrame, crew: DataFrame) -> Predictions:
    """Predict a genre for the ``unlabeled`` and test titles using naive Bayes.

    A title's features (``clues``) are its distinct words and crew members. A genre's score is its
    prior, its share of all training labels, times each feature's lift. The vocabulary grows with
    the data, so the model is joined as a table rather than broadcast as an object.
    """
    dataset = with_crew(titles, crew, "left").withColumn("actual", clean_list("genres"))
    features = union_lists(tokenize_words("primary_title"), crew_members()).alias(
        "clues"
    )
    dataset, training_stats = stage_with_metrics(
        dataset.select(
            "tconst",
            assign_split(F.size("actual") > 0, "unlabeled"),
            features,
            "actual",
        ),
        labels=F.sum(F.when(is_training_row(), F.size("actual"))),
    )
    labels = dataset.filter(is_training_row()).select(
        F.explode("actual").alias("genre")
    )
    label_share = F.count("*") / F.lit(training_stats["labels"])
    priors = stage(labels.groupBy("genre").agg(label_share.alias("prior")))
    majority_genre, majority_prior = priors.orderBy(
        F.desc("prior"), "genre"
    ).first() or (None, None)

    def fit_predict(
        predict_filter: Column, train_filter: Column, smoothings: list[Smoothing]
    ) -> DataFrame:
        scores = _score_genres(
            dataset.filter(predict_filter),
            dataset.filter(train_filter),
            priors,
            smoothings,
        )
        # Among genres with no contributing features, only the most frequent can score highest.
        top_genres = [
            F.min(
                F.when(score > F.log(F.lit(majority_prior)), F.struct(-score, "genre"))
            )["genre"]
            for score in map(F.col("scores").getItem, range(len(smoothings)))
        ]
        top_by_title = scores.groupBy("tconst").agg(
            F.array(*top_genres).alias("guesses")
        )
        return dataset.filter(predict_filter).join(top_by_title, "tconst", "left")

    def get_prediction(index: int) -> Column:
        return F.coalesce(F.col("guesses")[index], F.lit(majority_genre))

    validation = fit_predict(
        is_validation_row(), is_training_row() & ~is_validation_row(), SMOOTHING_GRID
    )
    losses = {
        smoothing: 1 - _hit_rate(get_prediction(i))
        for i, smoothing in enumerate(SMOOTHING_GRID)
    }
    predictions = fit_predict(
        ~is_training_row(),
        is_training_row(),
        [select_best_hyperparameter(validation, losses)],
    )
    return Predictions(
        predictions.select(
            "tconst", "split_name", get_prediction(0).alias("predicted_genre"), "actual"
        ),
        metric="hit_rate",
        model_score=_hit_rate(F.col("predicted_genre")),
        constant_score=_hit_rate(F.lit(majority_genre).cast("string")),
    )


def _score_genres(
    titles: DataFrame,
    training_titles: DataFrame,
    priors: DataFrame,
    smoothings: list[Smoothing],
) -> DataFrame:
    """Return (tconst, genre, scores): a log score per smoothing, null if no feature contributes."""
    labels = _explode_hashed_features(
        training_titles.select("clues", F.explode("actual").alias("genre"))
    )
    counts = labels.groupBy("clue", "genre").count()
    totals = counts.withColumn("total", F.sum("count").over(Window.partitionBy("clue")))
    lifts = {}
    for index, (prior_labels, min_lift) in enumerate(smoothings):
        lift = (F.col("count") / F.col("prior") + prior_labels) / (
            F.col("total") + prior_labels
        )
        lifts[f"lift_{index}"] = F.when(lift >= min_lift, lift)
    model = (
        lookup_join(totals, priors, "genre")
        .withColumns(lifts)
        .dropna("all", subset=[*lifts])
    )
    scores = [
        (F.sum(F.log(lift)) + F.log(F.max("prior"))).cast("float") for lift in lifts
    ]
    matched_features = lookup_join(_explode_hashed_features(titles), model, "clue")
    return matched_features.groupBy("tconst", "genre").agg(
        F.array(*scores).alias("scores")
    )


def _explode_hashed_features(titles: DataFrame) -> DataFrame:
    """Explode to one row per feature (``clue``), hashed to reduce shuffle size."""
    return titles.withColumn("clue", F.explode("clues")).withColumn(
        "clue", F.xxhash64("clue")
    )


def _hit_rate(genre: Column) -> Column:
    return F.avg(F.array_contains("actual", genre).cast("int"))
