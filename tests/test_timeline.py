from random import Random

import pytest
from pyspark.sql import functions as F

from anaquel.operators import timeline
from anaquel.session import with_settings
from tests.support import to_multiset, make_df, collect_sorted_tuples


def build_running_aggregates():
    value = F.col("value")
    return {
        "last": timeline.last_before(value),
        "next": timeline.first_after(value),
        "high": timeline.max_before(value),
        "low": timeline.min_before(value),
        "total": timeline.sum_before(value),
    }


@pytest.mark.parametrize("min_slice_rows", ["1", "100000"])
@pytest.mark.parametrize("share_of_values", [0.02, 0.7])
def test_running_aggregates_match_sequential_scan(
    spark, min_slice_rows, share_of_values
):
    rng = Random(7)
    rows = [
        (
            rng.choice([None, None, "hot", "hot", "hot", f"cold{rng.randrange(30)}"]),
            event_time,
            rng.randint(-9, 9) if rng.random() < share_of_values else None,
        )
        for event_time in [None, *range(1500)]
    ]
    expected = []
    for i, (key, event_time, value) in enumerate(rows):
        preceding = [v for k, _, v in rows[:i] if k == key and v is not None]
        following = [v for k, _, v in rows[i + 1 :] if k == key and v is not None]
        aggregates = (
            (max(preceding), min(preceding), sum(preceding))
            if preceding
            else (None,) * 3
        )
        expected.append(
            (
                key,
                event_time,
                value,
                [None, *preceding][-1],
                [*following, None][0],
                *aggregates,
            )
        )

    shuffled_df = make_df(spark, "key string, at long, value long", rows).repartition(
        5, "value"
    )
    with with_settings(spark, {timeline.MIN_SLICE_ROWS: min_slice_rows}):
        assert to_multiset(
            timeline.scan(shuffled_df, "key", "at", **build_running_aggregates())
        ) == to_multiset(expected)


def test_hot_key_is_split_across_partitions(spark):
    df = spark.range(400_000).selectExpr("id DIV 400000 AS key", "id AS at")
    with with_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        scanned_df = timeline.scan(df, "key", "at", n=timeline.sum_before(F.lit(1)))
        partition_stats_df = scanned_df.groupBy(F.spark_partition_id()).agg(
            F.expr("count(*) AS n_rows"),
            F.expr("count_if(coalesce(n, 0) <> at) AS n_wrong"),
        )
        row_counts, mismatch_counts = zip(
            *collect_sorted_tuples(partition_stats_df, "n_rows", "n_wrong")
        )
    assert sum(mismatch_counts) == 0
    assert max(row_counts) < sum(row_counts) / 3


def test_slice_boundaries_are_downsampled_to_broadcast_limit(
    spark, small_slices, monkeypatch
):
    monkeypatch.setattr(timeline, "_MAX_CUTS", 20)
    df = spark.range(2_000).selectExpr("id % 2 AS key", "id AS at")
    underestimated_timeline = timeline.Timeline(df, "key", "at", n_rows=200)
    assert (
        sum(
            len(boundaries)
            for (boundaries,) in collect_sorted_tuples(
                underestimated_timeline._cuts, "_cuts"
            )
        )
        <= 20
    )
    scanned_df = underestimated_timeline.scan(df, n=timeline.sum_before(F.lit(1)))
    assert scanned_df.filter("coalesce(n, 0) <> at DIV 2").isEmpty()


def test_as_of_join_treats_tied_event_as_preceding(spark, small_slices):
    events_df = make_df(
        spark, "key int, at int, value int", [(1, 10, 1), (1, 20, 2), (2, 5, 3)]
    )
    left_df = make_df(
        spark,
        "key int, at int",
        [(1, None), (1, 10), (1, 10), (1, 15), (1, 25), (3, 9)],
    )
    joined_df = timeline.as_of_join(
        left_df, events_df, "key", "at", **build_running_aggregates()
    )
    assert collect_sorted_tuples(joined_df, "key", "at", "last", "next") == [
        (1, None, None, 1),
        (1, 10, 1, 2),
        (1, 10, 1, 2),
        (1, 15, 1, 2),
        (1, 25, 2, None),
        (3, 9, None, None),
    ]
