"""Entry points that run the models on a data directory.

The three predictors publish their ``predictions`` to ``output``, together with ``scores``: the
test-set metric for the model and for a constant baseline.
"""

from pyspark.sql import DataFrame, SparkSession

from cinetally.models import genres, ratings, runtimes
from cinetally.models.career_clusters import cluster_careers
from cinetally.models.collaborators import recommend_writers
from cinetally.models.regression import fit_rating_regression
from cinetally.sources.catalog import read_current_catalog
from cinetally.storage.versions import output_folder


def predict_ratings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict the rating of each unrated or test title from its metadata and directors."""
    catalog = read_current_catalog(spark, data_dir)
    predictions = ratings.predict_ratings(catalog.titles, catalog.ratings, catalog.crew)
    return predictions.publish(output_folder(spark, output))


def predict_genres(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict a genre for each unlabeled or test title from its words and crew."""
    catalog = read_current_catalog(spark, data_dir)
    predictions = genres.predict_genres(catalog.titles, catalog.crew)
    return predictions.publish(output_folder(spark, output))


def impute_runtimes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate runtimes for test titles and titles with a missing or non-positive runtime."""
    predictions = runtimes.impute_runtimes(read_current_catalog(spark, data_dir).titles)
    return predictions.publish(output_folder(spark, output))


def rating_regression_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress movie ratings on year, runtime and vote count for each genre."""
    catalog = read_current_catalog(spark, data_dir)
    return fit_rating_regression(catalog.titles, catalog.ratings)


def cluster_crew_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group directors and writers into eight career clusters by the genres they work in."""
    catalog = read_current_catalog(spark, data_dir)
    return cluster_careers(catalog.titles, catalog.crew)


def recommend_collaborators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five writers to each director, excluding existing collaborators."""
    catalog = read_current_catalog(spark, data_dir)
    return recommend_writers(catalog.titles, catalog.crew)
