"""Group near-duplicate documents by the Hamming distance between their SimHash fingerprints.

Fingerprints are deduplicated first, so exact copies add no comparisons. Distinct fingerprints are
bucketed by Golay-code keys, and distances are verified within each bucket. A bucket emits a
spanning forest rather than all matching pairs, and skewed buckets are split into tiles verified by
many tasks. There are no false negatives.
"""

from dataclasses import dataclass
from functools import partial
from itertools import count, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from cinetally.llm.components import find_connected_components, union_sets
from cinetally.llm.documents import DOC_KEY, key_columns, to_keyed_rows, sanitize_text
from cinetally.llm.golay import fuzzy_keys, select_hash_tables
from cinetally.llm.runtime import (
    Batches,
    map_batches,
    apply_row_udf,
    stage,
    stage_and_count,
)
from cinetally.operators.joins import broadcast_if_small, lookup_join
from cinetally.operators.ranking import first_per_group

SEED = 42

# Larger buckets are split into parts of about this size; each pair of parts forms a tile.
PART_FINGERPRINTS = 1_024


@dataclass(frozen=True)
class SimHash:
    """SimHash over shingles of ``shingle_words`` words, matching within ``max_distance`` bits."""

    shingle_words: int = 4
    max_distance: int = 4

    def fingerprint(self) -> Column:
        """Compute the bitwise strict majority of the XXH64 hashes of a text's shingles.

        Text is split on ASCII whitespace, with A-Z lowercased. Repeated shingles count each time.
        A text shorter than ``shingle_words`` is one shingle, and a text with no words hashes to 0.
        """
        fingerprint_fn = partial(_compute_fingerprint, shingle_words=self.shingle_words)
        return apply_row_udf(fingerprint_fn, "long", sanitize_text().cast("binary"))

    def groups(self, docs: DataFrame) -> DataFrame:
        """Return (doc_id, fingerprint, component_id) for each row.

        ``component_id`` is the smallest doc_id in the connected component. It is null only if all
        ids in the component are null.
        """
        members = self._members(docs)
        labels = members.groupBy("root").agg(F.min("doc_id").alias("component_id"))
        return lookup_join(members, labels, "root").select(
            "doc_id", "fingerprint", "component_id"
        )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Keep exactly one row per group, choosing the smallest id and preserving all columns."""
        order = [F.asc_nulls_last("doc_id"), "text_hash"]
        canonical = stage(
            first_per_group(self._members(docs), ["root"], order).select(*DOC_KEY)
        )
        keys = canonical.select(F.struct(*DOC_KEY).alias("key"))
        return (
            to_keyed_rows(docs)
            .dropDuplicates(["key"])
            .join(keys, "key")
            .select("row.*")
        )

    def links(self, fingerprints: DataFrame) -> DataFrame:
        """Return edges (a, b) that give the same connected components as all matching pairs."""
        expand_keys = partial(
            _expand_fuzzy_keys, tables=select_hash_tables(self.max_distance)
        )
        n_partitions = int(
            fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        # Each row expands about 100x next, so stop Spark from coalescing the small partitions.
        distinct = stage(fingerprints.select("fingerprint").distinct()).repartition(
            n_partitions
        )
        keyed = map_batches(distinct, expand_keys, "key long, fingerprint long")

        sizes = keyed.groupBy("key").agg(
            F.ceil(F.count("*") / PART_FINGERPRINTS).alias("parts")
        )
        skewed_buckets = broadcast_if_small(*stage_and_count(sizes.filter("parts > 1")))
        tiled = (
            keyed.join(skewed_buckets, "key", "left")
            .fillna({"parts": 1})
            .selectExpr(
                "key",
                "fingerprint",
                "pmod(xxhash64(fingerprint), parts) AS own",
                "explode(sequence(0, parts - 1)) AS other",
            )
            .withColumn(
                "tile", F.expr("xxhash64(key, least(own, other), greatest(own, other))")
            )
            .select("tile", "fingerprint")
        )
        ordered = tiled.repartition("tile").sortWithinPartitions("tile")
        return map_batches(
            ordered,
            partial(_verify_candidates, limit=self.max_distance),
            "a long, b long",
        )

    def _members(self, docs: DataFrame) -> DataFrame:
        """Return (``DOC_KEY``, fingerprint, root) for each row. Rows in a group share a root."""
        hashed_docs = stage(
            docs.select(*key_columns(), self.fingerprint().alias("fingerprint"))
        )
        roots = find_connected_components(self.links(hashed_docs)).toDF(
            "fingerprint", "root"
        )
        members = lookup_join(hashed_docs, roots, "fingerprint", "left")
        return members.withColumn("root", F.coalesce("root", "fingerprint"))


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    if not words:
        return 0
    shingles = map(
        b" ".join, zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), "<u8")
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2), "little", signed=True
    )


def _expand_fuzzy_keys(batches: Batches, tables: list) -> Batches:
    for batch in filter(len, batches):
        columns = fuzzy_keys(batch["fingerprint"].to_numpy(), tables)
        yield pa.record_batch(list(columns), ["key", "fingerprint"])


def _verify_candidates(batches: Batches, limit: int) -> Batches:
    """Yield each tile's edges, buffering a batch's last tile since it may continue in the next."""
    pending = np.empty((2, 0), np.int64)
    for batch in filter(len, batches):
        rows = np.hstack([pending, [column.to_numpy() for column in batch.columns]])
        complete, pending = np.hsplit(rows, [np.searchsorted(rows[0], rows[0, -1])])
        yield _find_spanning_edges(*complete, limit)
    yield _find_spanning_edges(*pending, limit)


def _find_spanning_edges(
    tiles: np.ndarray, fingerprints: np.ndarray, limit: int
) -> pa.RecordBatch:
    nodes, node_ids = np.unique(fingerprints, return_inverse=True)
    roots = np.arange(len(nodes))
    left = np.arange(len(tiles))
    for offset in count(1):
        left = left[: np.searchsorted(left, len(tiles) - offset)]
        left = left[tiles[left] == tiles[left + offset]]
        if not len(left):
            break
        diff_bits = (fingerprints[left] ^ fingerprints[left + offset]).view(np.uint64)
        matches = left[np.bitwise_count(diff_bits) <= limit]
        union_sets(roots, node_ids[matches], node_ids[matches + offset])
    has_parent = roots != np.arange(len(nodes))
    return pa.record_batch({"a": nodes[has_parent], "b": nodes[roots[has_parent]]})
