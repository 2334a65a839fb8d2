from random import Random

from anaquel.operators import interval_join
from anaquel.operators.timeline import Timeline
from tests.support import make_df, collect_sorted_tuples


def test_aggregates_match_naive_join_on_open_reversed_and_duplicate_intervals(
    spark, small_slices
):
    choice, times = Random(1).choice, range(60)
    points = [(choice([1, 1, 1, 2, 3]), choice(times), seq) for seq in range(120)]
    intervals = [
        (
            choice([1, 1, 2, 4]),
            choice(times),
            choice([None, choice(times)]),
            choice([None, n // 2]),
            n,
        )
        for n in range(240)
    ]
    intervals += intervals[:30]
    expected = []
    for key, point_time, seq in points:
        values = [
            value
            for interval_key, start, end, since_seq, value in intervals
            if interval_key == key
            and start <= point_time
            and (end is None or point_time < end)
            if since_seq is None or since_seq < seq
        ]
        expected.append((key, seq, len(values), max(values, default=None)))
    result_df = interval_join.aggregate_covering_intervals(
        make_df(spark, "key int, at int, seq long", points),
        make_df(spark, "key int, start int, end int, since long, value int", intervals),
        ["key"],
    )
    assert collect_sorted_tuples(result_df) == sorted(expected)


def test_skewed_key_with_overlapping_intervals_is_split_without_row_explosion(
    spark, monkeypatch
):
    n = 10_000
    row_counts = []
    original_scan = Timeline.scan
    points_df = spark.range(n).selectExpr("1 AS key", "id AS at", "id AS seq")
    intervals_df = spark.range(n).selectExpr(
        "1 AS key",
        "id DIV 2 AS start",
        f"{n} - id DIV 2 AS end",
        "id AS since",
        "id AS value",
    )

    def spy_scan(timeline, df, **running_aggs):
        row_counts.append(df.count())
        return original_scan(timeline, df, **running_aggs)

    monkeypatch.setattr(Timeline, "scan", spy_scan)
    actual = collect_sorted_tuples(
        interval_join.aggregate_covering_intervals(points_df, intervals_df, ["key"]),
        "seq",
        "n_covering",
    )
    assert actual == [(seq, min(seq, 2 * (n - seq))) for seq in range(n)]
    assert max(row_counts) < 3 * n * n.bit_length()
