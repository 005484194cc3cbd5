"""Deterministic train/test split and model evaluation on the test set."""

import logging
from dataclasses import dataclass
from typing import TypeVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinetally.storage.versions import VersionedFolder
from cinetally.storage.workspace import write_table

logger = logging.getLogger(__name__)

Setting = TypeVar("Setting")

TRAINING = "training"
TEST = "test"

# Titles with these id suffixes are held out, regardless of what else is in the catalogue.
TEST_ENDINGS = ("0", "5")

# Hyperparameter tuning validates on training titles with these id suffixes and fits on the rest.
VALIDATION_ENDINGS = ("1", "6")


def assign_split(has_label: Column, unlabeled_split: str) -> Column:
    """Assign labeled titles to ``test`` or ``training``, and the rest to ``unlabeled_split``."""
    is_test = F.substring("tconst", -1, 1).isin(*TEST_ENDINGS)
    split = F.when(is_test, TEST).otherwise(TRAINING)
    return F.when(has_label, split).otherwise(unlabeled_split).alias("split_name")


def is_training_row() -> Column:
    """True for titles in the training set."""
    return F.col("split_name") == TRAINING


def is_validation_row() -> Column:
    """True for the training titles used to evaluate hyperparameters."""
    return is_training_row() & F.substring("tconst", -1, 1).isin(*VALIDATION_ENDINGS)


def select_best_hyperparameter(
    validation: DataFrame, losses: dict[Setting, Column]
) -> Setting:
    """Return the setting with the lowest aggregate loss, taking the first on ties or empty input."""
    loss_by_setting = dict(zip(losses, validation.agg(*losses.values()).first()))
    best = min(
        loss_by_setting, key=lambda setting: round(loss_by_setting[setting] or 0, 9)
    )
    logger.info("Chose %s on the validation titles", best)
    return best


@dataclass(frozen=True)
class Predictions:
    """Prediction ``rows`` for non-training titles, with expressions to score the test set.

    The rows include the ``actual`` value where it is known. ``model_score`` aggregates the metric
    over them, and ``constant_score`` does the same for the best constant baseline.
    """

    rows: DataFrame
    metric: str
    model_score: Column
    constant_score: Column

    def publish(self, target: VersionedFolder) -> DataFrame:
        """Write ``predictions`` and ``scores``, log the scores, and return the predictions."""
        with target.new_version() as path:
            predictions = write_table(self.rows, f"{path}/predictions")
            scores = predictions.filter(F.col("split_name") == TEST).agg(
                F.lit(self.metric).alias("metric"),
                F.count("*").alias("test_titles"),
                self.model_score.alias("model_score"),
                self.constant_score.alias("constant_score"),
            )
            summary = write_table(scores, f"{path}/scores").first()
        logger.info(
            "%s on %d test titles: %s for the model, %s for a constant", *summary
        )
        return predictions.drop("actual")
