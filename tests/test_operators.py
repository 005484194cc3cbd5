"""Tests for the join and ranking operators on skewed inputs."""

from collections import Counter
from itertools import accumulate, combinations
from random import Random

from pyspark.sql import functions as F

from cinetally.operators.joins import lookup_join, join_shared_groups, tiled_join
from cinetally.operators.ranking import (
    get_latest_records,
    with_position,
    with_running_totals,
)
from tests.support import assert_same_rows, physical_plan, collect_rows, settings

# Make Spark plan and partition a small input as it would a large one.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.shuffle.partitions": "32",
}


def make_skewed_df(spark, num_rows):
    """Return a (line_no, key) DataFrame in which a third of the rows have key 0."""
    return spark.range(num_rows, numPartitions=8).selectExpr(
        "id AS line_no", "if(id % 3 = 0, 0, id) AS key"
    )


def test_lookup_join_uses_skew_join_between_aggregations_on_join_key(spark):
    lookup = spark.range(90_000).groupBy(F.col("id").alias("key")).count()
    with settings(spark, LARGE_DATA_CONF):
        joined = lookup_join(make_skewed_df(spark, 90_000), lookup, "key")
        totals = joined.groupBy("key").agg(F.sum("count"), F.max("line_no"))
        assert (0, 30_000, 89_997) in totals.collect()
    assert "skew=true" in physical_plan(totals)


def test_tiled_join_distributes_hot_key_across_partitions(spark):
    left = make_skewed_df(spark, 3_000)
    right = left.toDF("other", "key").filter("other < 2000")
    pairs = (
        tiled_join(left, right, "key")
        .withColumn("task", F.spark_partition_id())
        .toArrow()
    )
    assert pairs.drop("task").group_by(["line_no", "other"]).aggregate(
        []
    ).num_rows == len(pairs)
    assert len(pairs) == left.join(right, "key").count()
    assert max(Counter(pairs["task"].to_pylist()).values()) < len(pairs) / 2


def test_get_latest_records_partially_deduplicates_before_shuffle(spark):
    latest = get_latest_records(make_skewed_df(spark, 900), "key")
    pre_shuffle_plan = physical_plan(latest).partition("Exchange")[2]
    assert "partial" in pre_shuffle_plan.lower()
    assert collect_rows(latest.filter("key = 0").select("line_no")) == [(897,)]


def test_positions_are_consecutive_across_partitions(spark):
    df = make_skewed_df(spark, 3000)
    with settings(spark, LARGE_DATA_CONF):
        numbered = with_position(df, ["key", F.desc("line_no")])
    ordered = sorted(collect_rows(df), key=lambda row: (row[1], -row[0]))
    assert_same_rows(
        numbered, [(*row, position) for position, row in enumerate(ordered, 1)]
    )


def test_running_totals_accumulate_across_blocks(spark):
    keys = [-(2**31), -70_000, -1, 0, 5, 65_535, 65_536, 2**31 - 1]
    df = spark.createDataFrame(list(zip(keys, range(1, 9))), "key int, amount int")
    totals = with_running_totals(df, F.col("key"), total=F.col("amount"))
    assert_same_rows(totals, list(zip(keys, range(1, 9), accumulate(range(1, 9)))))


def test_join_shared_groups_matches_set_intersection(spark):
    random = Random(1)
    groups = {
        member: set(random.sample(range(30), member % 7)) for member in range(1, 25)
    }
    groups[12] = set(range(30))
    pairs = list(combinations(groups, 2))
    memberships = [(member, group) for member in groups for group in groups[member]]
    result = join_shared_groups(
        spark.createDataFrame(pairs, "a int, b int"),
        spark.createDataFrame(memberships, "member int, group int"),
    )
    expected = [(a, b, group) for a, b in pairs for group in groups[a] & groups[b]]
    assert_same_rows(result.select("a", "b", "group"), expected)
