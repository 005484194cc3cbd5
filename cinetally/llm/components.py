"""Connected components over 64-bit node ids, using iterative per-partition graph contraction."""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinetally.llm.runtime import Batches, map_batches, stage, stage_and_count
from cinetally.operators.joins import lookup_join

LINKS_PER_TASK = 500_000

# Reusing a node ordering for several passes lets the same root keep absorbing its neighbours.
# Reseeding periodically prevents a bad ordering from slowing convergence for long.
PASSES_PER_ORDER = 3


def find_connected_components(links: DataFrame) -> DataFrame:
    """Return (node, root) for each node in the edge list (a, b). Connected nodes share a root.

    In each pass, every task builds a spanning forest over a bounded partition of the edges. Trees
    that share a node are linked to form a smaller graph for the next pass.
    """
    links, num_links = stage_and_count(links.distinct())
    roots_by_pass = []
    while num_links or not roots_by_pass:
        seed = len(roots_by_pass) // PASSES_PER_ORDER
        contract = partial(_contract, seed=seed, limit=2 * LINKS_PER_TASK)
        partitioned_links = links.repartition(
            max(math.ceil(num_links / LINKS_PER_TASK), 1)
        )
        trees = stage(map_batches(partitioned_links, contract, "node long, tree long"))
        roots_by_pass.append(
            stage(trees.groupBy("node").agg(F.min("tree").alias("root")))
        )
        overlapping_trees = lookup_join(trees, roots_by_pass[-1], "node").filter(
            "tree <> root"
        )
        links, num_links = stage_and_count(
            overlapping_trees.selectExpr("tree AS a", "root AS b").distinct()
        )

    roots = roots_by_pass.pop()
    for previous_roots in reversed(roots_by_pass):
        joined = lookup_join(
            previous_roots, roots.toDF("root", "later"), "root", "left"
        )
        roots = stage(joined.selectExpr("node", "coalesce(later, root) AS root"))
    return roots


def union_sets(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Union the sets containing ``a[i]`` and ``b[i]``.

    ``roots`` maps each item to the smallest member of its set and is updated in place.
    """
    while (disjoint := roots[a] != roots[b]).any():
        a, b = roots[a[disjoint]], roots[b[disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents


def _contract(batches: Batches, seed: int, limit: int) -> Batches:
    buffer, num_buffered = [], 0
    for batch in batches:
        buffer.append([batch["a"].to_numpy(), batch["b"].to_numpy()])
        num_buffered += len(batch)
        if num_buffered >= limit:
            yield _build_spanning_forest(np.concatenate(buffer, axis=1), seed)
            buffer, num_buffered = [], 0
    if num_buffered:
        yield _build_spanning_forest(np.concatenate(buffer, axis=1), seed)


def _build_spanning_forest(ends: np.ndarray, seed: int) -> pa.RecordBatch:
    """Map each node to the first node of its tree, in a seeded hash order shared by all tasks."""
    hashes = ends.ravel().view(np.uint64)
    for multiplier in np.random.default_rng(seed).integers(
        2**64, size=2, dtype=np.uint64
    ):
        hashes = (hashes ^ hashes >> 32) * (multiplier | 1)
    _, first_indices, node_ranks = np.unique(
        hashes, return_index=True, return_inverse=True
    )
    nodes = ends.ravel()[first_indices]
    roots = np.arange(len(first_indices))
    union_sets(roots, *node_ranks.reshape(2, -1))
    return pa.record_batch({"node": nodes, "tree": nodes[roots]})
