"""Late-data filtering and deduplication for the rating update feed.

A message can be redelivered after any delay, so every id must be retained. Storing the ids in a
bitmap table, 64 consecutive ids per row, takes a small fraction of the space of one state store
entry per id and keeps no state on the executors.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinetally.functions.predicates import is_too_late
from cinetally.streaming.job import StreamJob
from cinetally.streaming.pruning import covering_ranges, overlaps_ranges
from cinetally.streaming.tables import BatchTable


def foreach_on_time_batch(
    job: StreamJob,
    updates: DataFrame,
    columns: list[str],
    handler: Callable[[DataFrame, int], object],
) -> None:
    """Call ``handler`` with the id and ``columns`` of each batch's deduplicated, on-time updates.

    Late updates are appended to the ``too_late`` table. A replayed batch is deduplicated against
    earlier batches only, so it produces the same updates again.
    """
    seen_ids = BatchTable(
        job.folder("seen_ids"), "word bigint, bits bigint", sort_by=["word"]
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        bitmaps = (
            _with_bitmap_position(batch_df)
            .groupBy("word")
            .agg(F.bit_or("bit").alias("bits"))
        )
        batch_bitmaps = seen_ids.write(bitmaps, batch_id)
        prior_bitmaps = (
            seen_ids.read(before_batch=batch_id)
            .filter(overlaps_ranges(covering_ranges(batch_bitmaps, "word"), "word"))
            .join(batch_bitmaps, "word", "left_semi")
            .groupBy("word")
            .agg(F.bit_or("bits").alias("bits"))
        )
        joined_df = _with_bitmap_position(batch_df.distinct()).join(
            prior_bitmaps, "word", "left"
        )
        handler(
            joined_df.filter("zeroifnull(bits) & bit = 0").select(*batch_df.columns),
            batch_id,
        )

    job.append(updates.filter(is_too_late()), "too_late")
    job.each_batch(
        updates.filter(~is_too_late()).select("update_id", *columns),
        "timely",
        process_batch,
    )


def _with_bitmap_position(updates: DataFrame) -> DataFrame:
    return updates.selectExpr(
        "*",
        "shiftright(update_id, 6) AS word",
        "shiftleft(1L, int(update_id & 63)) AS bit",
    )
