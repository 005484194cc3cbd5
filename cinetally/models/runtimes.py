"""Impute missing runtimes."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinetally.models.description import title_features, with_expected_label
from cinetally.models.holdout import Predictions, is_training_row, assign_split
from cinetally.storage.workspace import stage

# Fallback estimate when the training set is empty.
DEFAULT_RUNTIME_MINUTES = 60


def impute_runtimes(titles: DataFrame) -> Predictions:
    """Estimate runtimes for test titles and titles with a ``missing`` or non-positive runtime.

    The model is linear in log runtime, so a genre scales a short and a movie by the same factor,
    and outliers of thousands of minutes have little influence on the fit.
    """
    actual = F.col("actual")
    dataset = stage(
        titles.select(
            "tconst",
            assign_split(F.col("runtime_minutes") > 0, "missing"),
            title_features(),
            F.col("runtime_minutes").cast("double").alias("actual"),
        )
    )
    median, has_variance = (
        dataset.filter(is_training_row())
        .agg(F.percentile_approx(actual, 0.5), F.min(actual) < F.max(actual))
        .first()
    )
    median = median or DEFAULT_RUNTIME_MINUTES
    fitted = with_expected_label(dataset, F.log(actual), math.log(median), has_variance)
    minutes = F.greatest(F.round(F.exp("expected"), 2), F.lit(1.0)).alias(
        "predicted_minutes"
    )
    return Predictions(
        fitted.filter(~is_training_row()).select(
            "tconst", "split_name", minutes, actual
        ),
        metric="median_absolute_error",
        model_score=F.percentile_approx(
            F.abs(F.col("predicted_minutes") - actual), 0.5
        ),
        constant_score=F.percentile_approx(F.abs(median - actual), 0.5),
    )
