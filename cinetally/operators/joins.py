"""Join helpers for skewed keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinetally.storage.workspace import stage_with_count

# Maximum row count to broadcast. With a few numeric columns, this is tens of megabytes.
BROADCAST_ROWS = 1_000_000

# Approximate number of rows from each side in one tile of a many-to-many join.
TILE_ROWS = 256


def is_broadcastable(rows: int) -> bool:
    """Return whether a narrow DataFrame with this many rows is small enough to broadcast."""
    return rows <= BROADCAST_ROWS


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast a narrow DataFrame if its known row count bound, ``max_rows``, is small enough."""
    return F.broadcast(df) if is_broadcastable(max_rows) else df


def suffix_columns(df: DataFrame, suffix: str, *exclude: str) -> DataFrame:
    """Append ``_<suffix>`` to every column name not in ``exclude``, for one side of a self-join."""
    return df.toDF(
        *[name if name in exclude else f"{name}_{suffix}" for name in df.columns]
    )


def self_join(df: DataFrame, key: str) -> DataFrame:
    """Return all ordered pairs of rows with the same ``key``. Groups must be known to be small.

    Both sides reuse one shuffle. The merge hint prevents a broadcast join, which Spark might choose
    because it estimates exploded data to be no larger than its source.
    """
    return suffix_columns(df, "a", key).join(
        suffix_columns(df, "b", key).hint("merge"), key
    )


def tiled_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Run a many-to-many inner join with both sides salted. Both inputs are read twice.

    Adaptive query execution (AQE) detects skew by input size, so it cannot help when only the
    output is large. Each side of a key is split into salt buckets, and each pair of buckets is
    joined as a separate tile.
    """
    tagged_keys = left.selectExpr(key, "true AS on_left").union(
        right.selectExpr(key, "false")
    )
    bucket_counts = tagged_keys.groupBy(key).agg(
        F.expr(f"ceil(count_if(on_left) / {TILE_ROWS}) AS left_parts"),
        F.expr(f"ceil(count_if(NOT on_left) / {TILE_ROWS}) AS right_parts"),
    )
    bucket_counts = broadcast_if_small(
        *stage_with_count(bucket_counts.filter("left_parts > 0 AND right_parts > 0"))
    )
    tile_keys = [key, "left_part", "right_part"]
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def add_salt(rows: DataFrame, side: str, other_side: str) -> DataFrame:
        return (
            lookup_join(rows, bucket_counts, key)
            .withColumn(
                f"{side}_part",
                F.pmod(F.xxhash64(*rows.columns), F.col(f"{side}_parts")),
            )
            .withColumn(
                f"{other_side}_part",
                F.expr(f"explode(sequence(0L, {other_side}_parts - 1))"),
            )
            .drop("left_parts", "right_parts")
            .repartition(num_partitions, *tile_keys)
        )

    joined = add_salt(left, "left", "right").join(
        add_salt(right, "right", "left").hint("merge"), tile_keys
    )
    return joined.drop("left_part", "right_part")


def lookup_join(
    facts: DataFrame, lookup: DataFrame, keys: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join ``facts``, whose keys may be skewed, to a ``lookup`` with few rows per key.

    AQE broadcasts the lookup if it turns out to be small, and otherwise splits the skewed
    partitions of the facts. Skew handling only applies when both sides come directly from a
    shuffle and no later step relies on the join's partitioning. A lookup that was just
    grouped by the join key, the usual case, would silently disable it. Wrapping the keys in
    an identity expression that the optimizer cannot simplify keeps it enabled, at the cost of
    one extra shuffle of the lookup.
    """
    keys = [keys] if isinstance(keys, str) else keys
    opaque_keys = {key: F.expr(f"greatest({key}, {key})") for key in keys}
    return facts.join(lookup.withColumns(opaque_keys), keys, how).withColumns(
        opaque_keys
    )


def join_shared_groups(pairs: DataFrame, memberships: DataFrame) -> DataFrame:
    """Join each row of ``pairs`` to every ``group`` that contains both its ``a`` and its ``b``.

    ``memberships`` must be distinct (member, group) rows. Each pair is joined to the groups of the
    member with fewer groups, then semi-joined on the other member. This avoids fanning out a member
    of very many groups once per pair.
    """
    group_counts = memberships.groupBy("member").agg(F.count("*").alias("groups"))
    with_counts = pairs
    for side in ("a", "b"):
        with_counts = lookup_join(
            with_counts, group_counts.toDF(side, f"groups_{side}"), side
        )
    oriented_pairs = with_counts.selectExpr(
        *pairs.columns,
        "if(groups_a <= groups_b, a, b) AS near",
        "if(groups_a <= groups_b, b, a) AS far",
    )
    candidates = lookup_join(
        oriented_pairs, memberships.selectExpr("member AS near", "group"), "near"
    )
    other_groups = memberships.selectExpr("member AS far", "group")
    return lookup_join(candidates, other_groups, ["far", "group"], "left_semi").drop(
        "near", "far"
    )
