"""Predict title ratings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinetally.functions.predicates import HIGHEST_RATING, LOWEST_RATING
from cinetally.models.description import title_features, with_expected_label
from cinetally.models.holdout import (
    Predictions,
    select_best_hyperparameter,
    is_training_row,
    is_validation_row,
    assign_split,
)
from cinetally.operators.joins import lookup_join
from cinetally.operators.titles import explode_directors, with_crew, with_rating
from cinetally.storage.workspace import stage, stage_with_metrics

# Shrinkage strengths for director effects, evaluated on the validation set.
PRIOR_WEIGHT_GRID = (4, 1, 2, 8, 16, 64)


def predict_ratings(
    titles: DataFrame, ratings: DataFrame, crew: DataFrame
) -> Predictions:
    """Predict ratings for the ``unrated`` and test titles from their metadata and directors.

    A linear model predicts a base rating from the metadata. A director's effect is the mean
    residual of their training titles, shrunk towards zero so that a single hit has little
    influence. The number of directors grows with the data, so the effects stay in a DataFrame.
    """
    actual = F.col("actual")
    expected = F.col("expected")
    dataset = with_crew(with_rating(titles, ratings, "left"), crew, "left").select(
        "tconst",
        assign_split(F.col("average_rating").isNotNull(), "unrated"),
        title_features(),
        "directors",
        F.col("average_rating").cast("double").alias("actual"),
    )
    training_label = F.when(is_training_row(), actual)
    dataset, training_stats = stage_with_metrics(
        dataset,
        mean=F.coalesce(
            F.avg(training_label), F.lit((LOWEST_RATING + HIGHEST_RATING) / 2)
        ),
        varies=F.min(training_label) < F.max(training_label),
    )
    fitted = stage(
        with_expected_label(
            dataset, actual, training_stats["mean"], training_stats["varies"]
        )
    )

    validation = _with_director_effects(
        fitted,
        is_validation_row(),
        is_training_row() & ~is_validation_row(),
        PRIOR_WEIGHT_GRID,
    )
    losses = {
        n: F.avg((expected + F.col(f"lift_{n}") - actual) ** 2)
        for n in PRIOR_WEIGHT_GRID
    }
    prior_weight = select_best_hyperparameter(validation, losses)
    predictions = _with_director_effects(
        fitted, ~is_training_row(), is_training_row(), [prior_weight]
    )

    estimate = F.round(expected + F.col(f"lift_{prior_weight}"), 4)
    clamped = F.greatest(F.least(estimate, F.lit(HIGHEST_RATING)), F.lit(LOWEST_RATING))
    return Predictions(
        predictions.select(
            "tconst", "split_name", clamped.alias("predicted_rating"), actual
        ),
        metric="root_mean_squared_error",
        model_score=F.sqrt(F.avg((F.col("predicted_rating") - actual) ** 2)),
        constant_score=F.sqrt(F.avg((training_stats["mean"] - actual) ** 2)),
    )


def _with_director_effects(
    titles: DataFrame,
    predict_filter: Column,
    train_filter: Column,
    prior_weights: Sequence,
) -> DataFrame:
    """Add ``lift_<prior weight>``, the mean director effect, to titles matching ``predict_filter``.

    Only those titles are returned. Effects are estimated from the titles matching ``train_filter``.
    """
    residual_sum = F.sum(F.expr("actual - expected"))
    lift_cols = {f"lift_{n}": n for n in prior_weights}
    effects = explode_directors(titles.filter(train_filter)).groupBy("nconst")
    effects = effects.agg(
        *[
            (residual_sum / (F.count("*") + n)).alias(name)
            for name, n in lift_cols.items()
        ]
    )
    title_effects = lookup_join(
        explode_directors(titles.filter(predict_filter)), effects, "nconst"
    )
    lifts = title_effects.groupBy("tconst").agg(
        *[F.avg(name).alias(name) for name in lift_cols]
    )
    return (
        titles.filter(predict_filter)
        .join(lifts, "tconst", "left")
        .fillna(0.0, list(lift_cols))
    )
