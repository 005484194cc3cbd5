"""Pushdown filters that prune a stream's history to the rows a batch can affect."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinetally.operators.joins import broadcast_if_small, lookup_join
from cinetally.storage.workspace import stage_with_metrics

# Maximum number of ranges covering a batch's values. An old outlier gets its own narrow range
# instead of widening a single range to include all the history in between.
MAX_RANGES = 16

# Maximum number of keys pushed down to the scan as an IN list for data skipping.
MAX_IN_LIST_KEYS = 100


def covering_ranges(
    batch_df: DataFrame, low_col: str, high_col: str | None = None
) -> list[tuple[int, int]]:
    """Return inclusive ranges covering each row's integer ``low_col``, up to ``high_col`` if set."""
    min_low, max_low = batch_df.agg(F.min(low_col), F.max(low_col)).first()
    if min_low is None:
        return []
    bucket = F.floor(
        (F.col(low_col) - min_low) / ((max_low - min_low) // MAX_RANGES + 1)
    )
    bucket_bounds = batch_df.groupBy(bucket).agg(
        F.min(low_col), F.max(high_col or low_col)
    )
    return [(start, end) for _, start, end in bucket_bounds.collect()]


def overlaps_ranges(
    ranges: list[tuple[int, int]], low_col: str, high_col: str | None = None
) -> Column:
    """Return a predicate testing if ``low_col``, up to ``high_col`` if set, overlaps any range."""
    predicates = (
        (F.col(high_col or low_col) >= start) & (F.col(low_col) <= end)
        for start, end in ranges
    )
    return reduce(or_, predicates, F.lit(False))


def filter_by_keys(history_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Filter a stored table to the keys in the single-column ``keys_df``.

    The keys, or their min/max range if there are many, are pushed down to the scan to skip files.
    The table is shuffled only if there are too many keys to broadcast.
    """
    if not history_df.inputFiles():
        return history_df
    (key,) = keys_df.columns
    distinct_keys, metrics = stage_with_metrics(
        keys_df.distinct(), keys=F.count(key), low=F.min(key), high=F.max(key)
    )
    if metrics["keys"] <= MAX_IN_LIST_KEYS:
        return history_df.filter(
            F.col(key).isin([value for (value,) in distinct_keys.collect()])
        )
    pruned_df = history_df.filter(F.col(key).between(metrics["low"], metrics["high"]))
    matched_df = lookup_join(
        pruned_df, broadcast_if_small(distinct_keys, metrics["keys"]), key, "left_semi"
    )
    return matched_df.select(*history_df.columns)
