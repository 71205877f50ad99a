"""Test the distributed operators against plain Python on skewed data, where one hot key has a third of the rows."""

import random
from collections import defaultdict
from itertools import accumulate, product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit, repeat, spark_partition_id

from cartlake.operators import similarity
from cartlake.operators.batches import BATCH_GROUP, BATCH_ID, assign_batch_ids
from cartlake.operators.joins import lookup_join, prune_by_id_ranges
from cartlake.operators.sizing import is_estimated_small
from cartlake.storage.scratch import materialize
from tests.helpers import get_query_plan, rows_of


def generate_skewed_rows(count: int = 3000) -> list[tuple]:
    """Generate (key, position, value) rows with two hot keys: "busy" and null."""
    rng = random.Random(3)
    keys = [
        rng.choice(
            ["busy", "busy", None, *(f"k{rng.randrange(200)}" for _ in range(3))]
        )
        for _ in range(count)
    ]
    positions = rng.sample(range(-count, count), count)
    return [
        (key, position, rng.choice([-1, 1, 1, 1, 5]))
        for key, position in zip(keys, positions)
    ]


def group_by_key(rows: list[tuple]) -> dict:
    groups = defaultdict(list)
    for key, position, value in sorted(rows, key=lambda row: row[1]):
        groups[key].append((position, value))
    return groups


def test_salted_lookup_join_spreads_duplicate_rows_across_partitions(
    spark, no_broadcasts
):
    keys_df = spark.range(400_000).selectExpr("if(id % 3 = 0, 0L, id) AS key")
    skewed_df = keys_df.selectExpr("key", "sha2(string(key), 256) AS payload")
    joined_df = lookup_join(
        skewed_df, spark.range(10).toDF("key"), ["key"], "left"
    ).withColumn("task", spark_partition_id())
    partition_stats = (
        joined_df.groupBy("task")
        .agg(count_if(col("key") == 0).alias("busy"), F.max("payload"))
        .collect()
    )
    assert sum(stats.busy > 0 for stats in partition_stats) > 1


def test_table_small_only_when_compressed_is_not_broadcast(spark):
    keys_df = spark.range(2000).toDF("key")
    wide_df, narrow_df = (
        materialize(keys_df.withColumn("text", repeat(lit("x"), width)))
        for width in (10_000, 10)
    )
    assert is_estimated_small(wide_df) and "Broadcast" not in get_query_plan(
        lookup_join(keys_df, wide_df, ["key"])
    )
    assert "Broadcast" in get_query_plan(lookup_join(keys_df, narrow_df, ["key"]))


def test_range_pruning_retains_all_ids_in_large_target_set(spark):
    target_ids_df = spark.range(40_000).selectExpr(
        "id + if(id % 2 = 0, 0, 500000) AS id"
    )
    pruned_df = prune_by_id_ranges(spark.range(1_000_000), target_ids_df, "id")
    assert target_ids_df.exceptAll(pruned_df).isEmpty() and pruned_df.count() < 100_000


def test_long_names_with_common_prefix_share_no_blocking_key(spark):
    names_df = spark.range(200).selectExpr(
        "'SEASONAL OFFERS / GARDEN / ' || left(md5(string(id)), 14) AS name"
    )
    assert (
        similarity._explode_blocking_keys(names_df, "name", slack=0)
        .groupBy("_key")
        .count()
        .filter("count > 1")
        .isEmpty()
    )


def test_batch_assignment_splits_large_source_into_bounded_batch_groups(spark):
    batched_df = assign_batch_ids(spark.range(0, 9_000_000, 3), "id", 5000)
    mismatch_count = count_if(expr(f"{BATCH_ID} != id div 15000 + 1"))
    _, group_sizes, mismatches = zip(
        *batched_df.groupBy(BATCH_GROUP).agg(F.count("*"), mismatch_count).collect()
    )
    assert (
        sum(group_sizes) == 3_000_000
        and max(group_sizes) < 300_000
        and not any(mismatches)
    )
