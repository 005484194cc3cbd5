"""Entry points for running the network queries on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from cinetally.network import related
from cinetally.network.communities import detect_communities
from cinetally.network.components import connected_components
from cinetally.network.core import find_k_core
from cinetally.network.distances import distances_from_top_person, estimated_reach
from cinetally.network.graph import Network
from cinetally.network.influence import page_rank
from cinetally.network.links import Links
from cinetally.network.triangles import clustering_coefficients
from cinetally.sources.catalog import read_current_catalog


def related_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each title's five most similar titles by overlap of directors and writers."""
    return related.find_related_titles(read_current_catalog(spark, data_dir).crew)


def crew_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each person's triangle count and local clustering coefficient."""
    network = _load_network(spark, data_dir)
    return clustering_coefficients(network, Links.from_network(network))


def crew_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of directors and writers linked by shared titles."""
    return connected_components(_load_network(spark, data_dir))


def crew_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each director's and writer's centrality with 20 iterations of weighted PageRank."""
    return page_rank(_load_network(spark, data_dir))


def crew_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the degrees of separation between the most prolific person and everyone else."""
    return distances_from_top_person(_load_network(spark, data_dir))


def crew_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 6-core: the largest subgraph in which everyone has at least six collaborators."""
    return find_k_core(_load_network(spark, data_dir))


def crew_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities, each with at least two thirds of its collaboration internal."""
    return detect_communities(_load_network(spark, data_dir))


def approx_crew_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of people within three hops of each director and writer."""
    return estimated_reach(_load_network(spark, data_dir))


def _load_network(spark: SparkSession, data_dir: str) -> Network:
    return Network.from_crew(read_current_catalog(spark, data_dir).crew)
