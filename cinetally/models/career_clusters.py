"""Cluster people's careers by the genres they work in."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinetally.functions.lists import clean_list, crew_members
from cinetally.models.features import feature_entries, index_features, sparse_vector
from cinetally.operators.joins import lookup_join
from cinetally.operators.ranking import top_per_group
from cinetally.operators.titles import with_crew
from cinetally.storage.workspace import stage, stage_with_count


def cluster_careers(
    titles: DataFrame, crew: DataFrame, num_clusters: int = 8, min_titles: int = 3
) -> DataFrame:
    """Assign each person with enough titles a 0-based ``cluster_no`` by k-means on genre profiles.

    A profile is the fraction of a person's titles in each genre; titles without a genre are
    ignored. Identical profiles are deduplicated into one weighted point, which also keeps the
    initial centroids distinct when many people share a profile. A cluster is empty only if there
    are fewer distinct profiles than clusters.
    """
    title_crews = with_crew(titles, crew).select(
        clean_list("genres").alias("genres"), crew_members().alias("members")
    )
    title_crews = stage(title_crews).filter("size(genres) > 0")
    genre_index, num_features = index_features(
        title_crews.select(F.explode("genres").alias("genre"))
    )
    profiles, num_people = stage_with_count(
        _build_genre_profiles(title_crews, genre_index, min_titles)
    )
    if not num_people:
        return profiles.select("nconst", "title_count", F.lit(0).alias("cluster_no"))

    features = sparse_vector("profile", num_features)
    points = stage(profiles.groupBy("profile").count().withColumn("features", features))
    model = KMeans(
        k=num_clusters, seed=1, weightCol="count", maxIter=100, tol=0.002
    ).fit(points)
    non_empty = {
        cluster_id for cluster_id, size in enumerate(model.summary.clusterSizes) if size
    }
    cluster_no = fill_empty_clusters(
        model.transform(points), sorted(set(range(num_clusters)) - non_empty)
    )
    predictions = model.transform(profiles.withColumn("features", features))
    return predictions.select("nconst", "title_count", cluster_no.alias("cluster_no"))


def fill_empty_clusters(points: DataFrame, empty_clusters: list[int]) -> Column:
    """Return ``prediction`` with one ``profile`` reassigned to each empty cluster where possible.

    A cluster's most frequent profile is never reassigned, so no other cluster becomes empty.
    """
    cluster_no = F.col("prediction")
    profile_hash = F.sha2(F.to_json("profile"), 256)
    if not empty_clusters:
        return cluster_no
    top_profiles = top_per_group(
        points, ["prediction"], [F.desc("count"), profile_hash], len(empty_clusters) + 1
    )
    candidates = (
        top_profiles.filter("place > 1")
        .orderBy(F.desc("count"), profile_hash)
        .select(profile_hash)
    )
    for cluster_id, (candidate_hash,) in zip(
        empty_clusters, candidates.take(len(empty_clusters))
    ):
        cluster_no = F.when(profile_hash == candidate_hash, cluster_id).otherwise(
            cluster_no
        )
    return cluster_no


def _build_genre_profiles(
    title_crews: DataFrame, genre_index: DataFrame, min_titles: int
) -> DataFrame:
    """Aggregate per-title (genres, members) rows into (nconst, title_count, profile)."""
    genre_counts = (
        title_crews.select("genres", F.explode("members").alias("nconst"))
        .select("nconst", F.posexplode("genres").alias("place", "genre"))
        .groupBy("nconst", "genre")
        .agg(
            F.count("*").alias("titles"),
            F.count_if(F.col("place") == 0).alias("as_first"),
        )
    )
    profile_sql = "transform(counts, c -> named_struct('feature', c.feature, 'value', c.value / total))"
    return (
        lookup_join(genre_counts, genre_index, "genre")
        .groupBy("nconst")
        .agg(
            F.sum("as_first").alias("total"),
            feature_entries(F.col("titles")).alias("counts"),
        )
        .filter(F.col("total") >= min_titles)
        .selectExpr("nconst", "total AS title_count", f"{profile_sql} AS profile")
    )
