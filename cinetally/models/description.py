"""Linear regression on title metadata: type, decade, genres and adult flag."""

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinetally.functions.lists import clean_list
from cinetally.functions.periods import decade_start
from cinetally.models.features import feature_entries, index_features, sparse_vector
from cinetally.models.holdout import is_training_row
from cinetally.operators.joins import lookup_join
from cinetally.storage.workspace import stage

# A small ridge penalty keeps the solution unique despite collinear one-hot types and decades.
REG_PARAM = 0.01


def title_features() -> Column:
    """Build ``traits``, an array of a title's categorical features. Null is its own category."""
    scalar_fields = {
        "type": F.col("title_type"),
        "decade": decade_start(F.col("start_year")),
        "adult": F.col("is_adult"),
    }
    tokens = [
        F.concat_ws("=", F.lit(name), value) for name, value in scalar_fields.items()
    ]
    genres = F.transform(
        clean_list("genres"), lambda genre: F.concat(F.lit("genre="), genre)
    )
    return F.concat(F.array(*tokens), F.sort_array(genres)).alias("traits")


def with_expected_label(
    titles: DataFrame, label: Column, fallback: float, has_variance: bool
) -> DataFrame:
    """Fit ``label`` on the training titles and add each title's prediction as ``expected``.

    Each feature seen in training gets its own coefficient, and unseen features are ignored.
    Titles with identical features are fitted as one weighted sample. If ``has_variance`` is false,
    fitting is skipped and ``fallback`` is predicted.
    """
    if not has_variance:
        return titles.withColumn("expected", F.lit(fallback))
    training_label = F.when(is_training_row(), label)
    feature_groups = stage(
        titles.groupBy("traits").agg(
            F.avg(training_label).alias("label"), F.count(training_label).alias("known")
        )
    )
    exploded = feature_groups.withColumn("trait", F.explode("traits"))
    feature_index, num_features = index_features(
        exploded.filter("known > 0").select("trait")
    )
    samples = stage(
        lookup_join(exploded, feature_index, "trait", "left")
        .groupBy(*feature_groups.columns)
        .agg(feature_entries(F.lit(1)).alias("entries"))
        .select(
            *feature_groups.columns,
            sparse_vector("entries", num_features).alias("features")
        )
    )
    regression = LinearRegression(
        predictionCol="expected", weightCol="known", regParam=REG_PARAM
    )
    model = regression.fit(samples.filter("known > 0"))
    return lookup_join(
        titles, model.transform(samples).select("traits", "expected"), "traits"
    )
