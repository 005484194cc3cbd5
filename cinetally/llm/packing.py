"""Pack tokenized documents into as few fixed-size training sequences as possible.

Pieces of equal length are interchangeable, so the packing plan only needs a length histogram.
The plan assigns a slot to every piece, ordered by length. Spark numbers the pieces in the same
order and looks up each slot by row number. The plan's size depends only on the capacity.
"""

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinetally.llm.bpe import token_count
from cinetally.llm.cutting_stock import plan_sequences
from cinetally.llm.lexicon import ID_BYTES
from cinetally.llm.runtime import apply_batch_udf, stage
from cinetally.operators.ranking import with_position

CAPACITY = 2_048

# Spark copies a binary value to slice it, so long documents are first split into chunks of this
# many pieces.
PART_PIECES = 64


def split_into_pieces(
    encoded: DataFrame, capacity: int = CAPACITY, eos_id: int = 0
) -> DataFrame:
    """Append ``eos_id`` to packed ``ids`` and split into (doc_id, piece, start, length, ids) rows.

    Only documents longer than ``capacity`` are split, into full pieces and a remainder. A document
    without ids produces one piece containing only ``eos_id``.
    """
    ids = F.concat(
        F.coalesce("ids", F.lit(b"")), F.lit(eos_id.to_bytes(ID_BYTES, "little"))
    )
    pieces = encoded.select(
        "doc_id", F.lit(0).cast("long").alias("start"), ids.alias("ids")
    )
    for size in (capacity * PART_PIECES * ID_BYTES, capacity * ID_BYTES):
        pieces = pieces.selectExpr(
            "*", f"explode(sequence(0, length(ids) - 1, {size})) AS at"
        )
        pieces = pieces.selectExpr(
            "doc_id",
            f"start + at div {ID_BYTES} AS start",
            f"substr(ids, at + 1, {size}) AS ids",
        )
    piece_idx = F.expr(f"int(start div {capacity}) AS piece")
    return pieces.select(
        "doc_id", piece_idx, "start", token_count("ids").alias("length"), "ids"
    )


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Assign each piece a zero-based ``sequence_id`` and ``offset``, with no gaps between pieces.

    ``pieces`` must have doc_id, piece and a length from 1 to ``capacity``. Every row gets its own
    slot, including duplicates. Drop the ids column first if only the placement is needed.
    """
    order = ["length", "doc_id", "piece"]
    row_id = F.monotonically_increasing_id().alias("row_id")
    staged = stage(pieces.select(*order, row_id, F.struct("*").alias("row")))
    histogram = dict(staged.groupBy("length").count().take(capacity + 1))
    if not histogram.keys() <= set(range(1, capacity + 1)):
        raise ValueError(f"Every piece must have a length from 1 to {capacity}.")
    demand = np.array([histogram.get(length, 0) for length in range(capacity + 1)])
    layout = _Layout(plan_sequences(demand))

    numbered = with_position(staged.drop("row"), order)
    placement = apply_batch_udf(
        layout.places, "sequence_id long, offset long", "position"
    )
    packed = staged.join(numbered.select("row_id", placement.alias("place")), "row_id")
    for name in ("sequence_id", "offset"):
        packed = packed.withColumn(
            "row", F.col("row").withField(name, F.col("place")[name])
        )
    return packed.select("row.*")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Build (sequence_id, ids, doc_ids, offsets) rows, where offsets mark document starts."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


class _Layout:
    """A run-length encoded packing plan.

    Each run repeats one piece length a fixed number of times in each of consecutive sequences.
    """

    def __init__(self, plan: Counter):
        runs, first_sequence = [], 0
        for pattern, n_sequences in sorted(plan.items()):
            offset = 0
            for length, n_pieces in Counter(pattern).items():
                runs.append(
                    (length, first_sequence, offset, n_pieces, n_pieces * n_sequences)
                )
                offset += length * n_pieces
            first_sequence += n_sequences
        self.runs = np.array(sorted(runs), np.int64).reshape(-1, 5)
        self.starts = np.cumsum(self.runs[:, -1]) - self.runs[:, -1]

    def places(self, positions: pa.Array) -> pa.Array:
        """Map the one-based positions of length-sorted pieces to (sequence_id, offset)."""
        indices = positions.to_numpy() - 1
        run_idx = np.searchsorted(self.starts, indices, side="right") - 1
        length, first_sequence, offset, n_pieces, _ = self.runs[run_idx].T
        sequence_idx, slot_idx = np.divmod(indices - self.starts[run_idx], n_pieces)
        columns = [first_sequence + sequence_idx, offset + slot_idx * length]
        return pa.StructArray.from_arrays(columns, ["sequence_id", "offset"])
