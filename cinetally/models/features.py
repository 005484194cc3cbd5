"""Sparse feature vectors with one index per distinct feature and no vocabulary size limit."""

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from cinetally.operators.joins import is_broadcastable
from cinetally.operators.ranking import with_position
from cinetally.storage.workspace import stage_with_count


def index_features(feature_names: DataFrame) -> tuple[DataFrame, int]:
    """Return the distinct rows with a zero-based ``feature`` index, and their count."""
    vocabulary, count = stage_with_count(feature_names.distinct())
    if is_broadcastable(count):
        window = Window.orderBy(*feature_names.columns)
        indexed = vocabulary.withColumn("position", F.row_number().over(window))
    else:
        indexed = with_position(vocabulary, feature_names.columns)
    return (
        indexed.select(*feature_names.columns, F.expr("int(position - 1) AS feature")),
        count,
    )


def feature_entries(value: Column) -> Column:
    """Aggregate a group into sorted (feature, value) pairs, skipping null feature indices."""
    entry = F.struct("feature", value.cast("double").alias("value"))
    return F.sort_array(F.collect_list(F.when(F.isnotnull("feature"), entry)))


def sparse_vector(entries_col: str, size: int) -> Column:
    """Build an MLlib sparse vector from sorted (feature, value) pairs.

    A JSON round trip is the only conversion that stays inside the JVM.
    """
    vector_struct = F.struct(
        F.lit(0).alias("type"),
        F.lit(size).alias("size"),
        F.col(f"{entries_col}.feature").alias("indices"),
        F.col(f"{entries_col}.value").alias("values"),
    )
    return F.from_json(F.to_json(F.array(vector_struct)), ArrayType(VectorUDT()))[0]
