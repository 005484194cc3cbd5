"""Exact top-k search by inner product with Fagin's threshold algorithm.

The vectors are dealt into blocks, and each block is sorted once per dimension. A query walks down
those lists, from the end that its sign favours, and scores each vector that it meets. No vector it
has not met can score more than the values at the present depth would together, so it stops when
that bound cannot beat its k-th result (Fagin, Lotem and Naor, "Optimal Aggregation Algorithms for
Middleware", 2001). It stops early if a few dimensions dominate, and late if all matter alike.

Queries are dealt into blocks too. A task holds one block of each, and nothing is broadcast.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinetally.llm.runtime import map_cogroups, stage_and_count
from cinetally.operators.ranking import top_per_group

BLOCK_VECTORS = 16_384
BLOCK_QUERIES = 4_096

# A block of queries is multiplied by this many vectors at a time.
SCORING_BATCH_SIZE = 512

# Below every score, and exact in each of the number types.
_NO_SCORE = -(2**62)

_HIT_SCHEMA = "query_row long, query_id long, vec_id long, score long"


def quantize(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """Add the integer ``vector`` floor(scale * x) of each ``embedding``, dropping unusable rows.

    An embedding is unusable if it is null, has a null or non-finite component, or is so long that
    its inner products might not fit in 63 bits.
    """
    scaled = F.transform("embedding", lambda x: x.cast("double") * scale)
    square = F.aggregate(
        scaled, F.lit(0.0), lambda total, x: total + (F.abs(x) + 1) ** 2
    )
    usable = vectors.filter(square < 2.0**62)  # NaN counts as larger than any number.
    return usable.withColumn("vector", F.transform(scaled, lambda x: F.floor(x)))


def search_top_k(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` best other rows for each row that ``is_query``.

    ``vectors`` has ``vec_id`` and the integer ``vector``. The score is the inner product, with
    shorter vectors padded by zeros. Ties go to the smaller id, nulls last. Every row stands for
    itself, so a repeated row is a query twice and a candidate for its twin.
    """
    if k < 1:
        raise ValueError("k must be positive.")
    columns = [F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")]
    number = F.monotonically_increasing_id().alias("row")
    rows, n_vectors = stage_and_count(
        vectors.select(*columns, is_query.alias("is_query"), number)
    )
    queries = rows.filter("is_query")
    cores = vectors.sparkSession.sparkContext.defaultParallelism
    vector_blocks = max(math.ceil(n_vectors / BLOCK_VECTORS), 1)
    query_blocks = math.ceil(
        max(queries.count() / BLOCK_QUERIES, 2 * cores / vector_blocks)
    )

    def tiles(
        frame: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int
    ):
        return (
            frame.withColumn(
                own, F.pmod(F.xxhash64("row"), F.lit(own_blocks)).cast("int")
            )
            .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(other_blocks - 1))))
            .groupBy("query_block", "vector_block")
        )

    hits = map_cogroups(
        tiles(queries, "query_block", query_blocks, "vector_block", vector_blocks),
        tiles(rows, "vector_block", vector_blocks, "query_block", query_blocks),
        lambda some_queries, block: _search_block(some_queries, block, k),
        _HIT_SCHEMA,
    )
    best = top_per_group(
        hits, ["query_row"], [F.desc("score"), F.asc_nulls_last("vec_id")], k
    )
    return best.select("query_id", F.col("place").alias("rank"), "vec_id", "score")


class SortedLists:
    """A block of vectors, in the order that breaks ties, with one sorted list per dimension."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        ascending = np.argsort(vectors.T, axis=1).astype(np.int32)
        self.lists = np.concatenate([ascending, ascending[:, ::-1]])

    def search(self, queries: np.ndarray, k: int, skip: np.ndarray) -> "Leaders":
        """For each query, the best ``k`` vectors but that at its place in ``skip`` (-1: none).

        The queries walk in step, so that one matrix product scores what any of them meets for all
        of them. Each leaves the walk as soon as its own bound allows.
        """
        size, width = self.vectors.shape
        number = _select_exact_dtype(queries, self.vectors)
        # A bound adds up the extremes of different vectors, and may overflow where no score does.
        wide = object if number is np.int64 else np.int64
        weights = np.hstack([queries.clip(max=0), queries.clip(min=0)]).astype(wide)
        leaders = Leaders(len(queries), k)
        scored = np.zeros(size, bool)
        walking = np.arange(len(queries))
        depth = 0
        step = k
        while len(walking) and not scored.all():
            met = np.zeros(size, bool)
            met[
                self.lists[(weights[walking] != 0).any(axis=0), depth : depth + step]
            ] = True
            met[: depth + step] = (
                True  # The order that breaks ties is one more sorted list.
            )
            new = np.flatnonzero(met & ~scored)
            scored[new] = True
            asking = queries[walking].astype(number)
            for start in range(0, len(new), SCORING_BATCH_SIZE):
                places = new[start : start + SCORING_BATCH_SIZE]
                products = asking @ self.vectors[places].astype(number).T
                leaders.offer(walking, places, products, skip[walking])

            depth, step = min(depth + step, size - 1), depth + step
            frontier = self.vectors[self.lists[:, depth], np.tile(np.arange(width), 2)]
            bounds = weights[walking] @ frontier.astype(wide)
            # An unseen vector that only equals the k-th score could still win the tie.
            walking = walking[leaders.admit(walking, bounds, scored.argmin())]
        return leaders


class Leaders:
    """Each query's best ``places`` (-1: vacant), their ``scores``, and how many it ``scored``."""

    def __init__(self, queries: int, k: int):
        self.places = np.full((queries, k), -1)
        self.scores = np.full((queries, k), _NO_SCORE)
        self.scored = np.zeros(queries, np.int64)

    def admit(
        self, queries: np.ndarray, scores: np.ndarray, places: np.ndarray
    ) -> np.ndarray:
        """Whether each query would rank a vector with this score and place before its k-th."""
        last = self.scores[queries, -1]
        return (scores > last) | (
            (scores == last) & (places < self.places[queries, -1])
        )

    def offer(
        self,
        queries: np.ndarray,
        places: np.ndarray,
        products: np.ndarray,
        skip: np.ndarray,
    ) -> None:
        """Take in the best of each query's products with the vectors at the ascending places."""
        self.scored[queries] += len(places)
        own = np.flatnonzero(np.isin(skip, places))
        products[own, np.searchsorted(places, skip[own])] = _NO_SCORE
        while len(queries):
            highest = np.arange(len(queries)), products.argmax(axis=1)
            scores = products[highest].astype(np.int64)
            found = places[highest[1]]
            products[highest] = _NO_SCORE
            better = self.admit(queries, scores, found)
            queries = queries[better]
            products = products[better]
            self.scores[queries, -1], self.places[queries, -1] = (
                scores[better],
                found[better],
            )
            order = np.lexsort((self.places[queries], -self.scores[queries]))
            for table in (self.places, self.scores):
                table[queries] = np.take_along_axis(table[queries], order, axis=1)


def _select_exact_dtype(queries: np.ndarray, vectors: np.ndarray) -> type:
    """The fastest number type that holds every partial sum of these inner products exactly."""
    reach = (np.abs(queries) @ np.abs(vectors).max(axis=0).astype(float)).max()
    return next(
        (t for t in (np.float32, np.float64) if reach < 2 ** np.finfo(t).nmant),
        np.int64,
    )


def _search_block(queries: pa.Table, block: pa.Table, k: int) -> pa.Table:
    asked = found = scores = np.empty(0, np.int64)
    if len(queries) and len(block):
        block = block.sort_by("vec_id")
        both = _to_matrix(
            pa.concat_arrays([*queries["vector"].chunks, *block["vector"].chunks])
        )
        own = (
            pc.index_in(queries["row"], block["row"].combine_chunks())
            .fill_null(-1)
            .to_numpy()
        )
        leaders = SortedLists(both[len(queries) :]).search(both[: len(queries)], k, own)
        filled = leaders.places >= 0
        asked = filled.nonzero()[0]
        found = leaders.places[filled]
        scores = leaders.scores[filled]
    return pa.table(
        {
            "query_row": queries["row"].take(asked),
            "query_id": queries["vec_id"].take(asked),
            "vec_id": block["vec_id"].take(found),
            "score": scores,
        }
    )


def _to_matrix(vectors: pa.ListArray) -> np.ndarray:
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(lengths), lengths.max()), np.int64)
    matrix[np.arange(lengths.max()) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix
