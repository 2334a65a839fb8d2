from pyspark.sql import functions as F

from anaquel.operators.joins import (
    anti_join,
    semi_join,
    lookup,
    bloom_prefilter,
    update_from,
)
from anaquel.operators.rows import update_where, with_defaults
from anaquel.session import with_settings
from tests.support import make_df, collect_sorted_tuples

# Simulate terabyte-scale joins on a few megabytes: disable broadcasts and lower skew thresholds.
LARGE_TABLE_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
    "spark.sql.shuffle.partitions": "32",
}


def test_skewed_key_is_split_even_when_joined_to_aggregate(spark):
    df = spark.range(0, 300_000, numPartitions=16)
    df = df.selectExpr(
        "IF(id % 3 = 0, 0, nullif(id, 1)) AS key", "xxhash64(id) AS payload"
    )
    counts_df = df.groupBy("key").agg(F.count("*").alias("n"))

    def count_max_task_rows(joined_df):
        partition_stats_df = joined_df.groupBy(F.spark_partition_id()).agg(
            F.count("n"), F.max("payload")
        )
        return max(n_rows for _, n_rows, _ in collect_sorted_tuples(partition_stats_df))

    with with_settings(spark, LARGE_TABLE_JOIN_CONF):
        assert count_max_task_rows(df.join(counts_df, "key", "left")) > 100_000
        assert count_max_task_rows(lookup(df, counts_df, "key")) < 20_000
        assert (
            count_max_task_rows(lookup(df, semi_join(counts_df, df, "key"), "key"))
            < 20_000
        )
        assert (
            count_max_task_rows(
                lookup(semi_join(df, counts_df, "key"), counts_df, "key")
            )
            < 20_000
        )


def test_bloom_prefilter_keeps_all_matches_with_few_false_positives(spark):
    keys_df = spark.range(0, 200_000, 10).selectExpr("int(id) AS id")
    filtered_df = bloom_prefilter(spark.range(200_000), keys_df, "id")
    ((n_matches, n_false_positives),) = collect_sorted_tuples(
        filtered_df.selectExpr(*(f"count_if(id % 10 {op} 0)" for op in "=>"))
    )
    assert n_matches == 20_000 and n_false_positives < 100


def test_null_join_keys_never_match(spark):
    left_df = make_df(spark, "key int", [(None,), (0,), (1,), (1,)])
    right_df = make_df(spark, "key int, value string", [(None, "x"), (1, "y")])
    assert collect_sorted_tuples(lookup(left_df, right_df, "key")) == [
        (None, None),
        (0, None),
        (1, "y"),
        (1, "y"),
    ]
    assert collect_sorted_tuples(
        semi_join(left_df, right_df.union(right_df), "key")
    ) == [(1,), (1,)]
    assert collect_sorted_tuples(anti_join(left_df, right_df, "key")) == [(None,), (0,)]


def test_update_from_overwrites_matched_rows_even_with_null(spark):
    target_df = make_df(spark, "key int, value int", [(1, 10), (2, 20), (3, 30)])
    source_df = make_df(spark, "key int, value int", [(1, None), (2, 7)])
    assert collect_sorted_tuples(update_from(target_df, source_df, "key")) == [
        (1, None),
        (2, 7),
        (3, 30),
    ]


def test_update_where_evaluates_against_original_values(spark):
    df = make_df(spark, "a int, b int", [(1, 2), (None, 3), (4, 5)])
    swapped_df = update_where(df, F.col("a") == 1, a=F.col("b"), b=F.col("a"))
    assert collect_sorted_tuples(swapped_df) == [(None, 3), (2, 1), (4, 5)]


def test_with_defaults_adds_missing_columns_and_preserves_nulls(spark):
    df = make_df(spark, "a int", [(None,)])
    assert collect_sorted_tuples(with_defaults(df, a=F.lit(1), b=F.lit(2))) == [
        (None, 2)
    ]
