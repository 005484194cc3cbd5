"""Exact order statistics from value counts.

Pre-aggregating reduces a group of any size to its distinct values, so the median of a genre
that contains a third of all titles costs no more than any other.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_cumulative_counts(
    histogram: DataFrame, group_col: str, value_col: str
) -> DataFrame:
    """Add the cumulative sum (``rows_up_to``) and total (``group_rows``) of ``count`` per group."""
    group_window = Window.partitionBy(group_col)
    return histogram.withColumns(
        {
            "rows_up_to": F.sum("count").over(group_window.orderBy(value_col)),
            "group_rows": F.sum("count").over(group_window),
        }
    )


def value_at_position(value_col: str, position: Column) -> Column:
    """Build an aggregate over cumulative counts that returns the value at 1-based ``position``."""
    return F.min(F.when(F.col("rows_up_to") >= position, F.col(value_col)))
