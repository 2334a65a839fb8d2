from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from anaquel.operators import estimates
from anaquel.plans import assets, locations
from anaquel.specs import build_spec_query
from tests.support import read_table, connect_to_tables, collect_sorted_tuples


@pytest.fixture(params=["data_dir", "messy_dir", "empty_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def assert_frequency_estimates(
    approx_counts: dict, exact_counts: dict, n_rows: int
) -> None:
    assert all(
        item in approx_counts
        for item, count in exact_counts.items()
        if count >= 0.002 * n_rows
    )
    assert all(exact_counts[item] >= 0.001 * n_rows for item in approx_counts)
    assert all(
        abs(estimate - exact_counts[item]) <= 0.0002 * n_rows
        for item, estimate in approx_counts.items()
    )


def test_frequent_items_are_within_error_bounds(spark, folder):
    exact_counts = Counter(
        a["item_id"] for a in read_table(folder, "assets") if a["item_id"] is not None
    )
    approx_counts = dict(
        collect_sorted_tuples(assets.approx_frequent_items(spark, folder))
    )
    assert_frequency_estimates(approx_counts, exact_counts, exact_counts.total())


def test_frequent_items_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    n_rows = 2_000_000
    value_expr = """CASE WHEN id % 500 = 0 THEN -1 WHEN id < 4100 THEN -2 WHEN id < 6000 THEN -3
                    ELSE id END"""
    df = spark.range(0, n_rows, numPartitions=7).selectExpr(f"{value_expr} AS value")
    exact_counts = dict(
        collect_sorted_tuples(df.filter("value < 0").groupBy("value").count())
    )
    assert_frequency_estimates(
        dict(
            collect_sorted_tuples(
                estimates.estimate_frequent_values(df, "value", 0.002)
            )
        ),
        exact_counts,
        n_rows,
    )


def test_distinct_serials_are_within_five_percent(spark, folder):
    exact = connect_to_tables(folder).sql(
        f"""SELECT group_id, count(*), count(*) FILTER (priority_rank = 1)
            FROM ({build_spec_query("ranked_assets")})
            LEFT JOIN item_family USING (family_id) LEFT JOIN item_class USING (class_id)
            GROUP BY group_id ORDER BY group_id NULLS FIRST"""
    )
    actual = collect_sorted_tuples(assets.approx_distinct_serials(spark, folder))
    for (group_id, n_assets, estimate), expected in zip(
        actual, exact.fetchall(), strict=True
    ):
        assert (group_id, n_assets) == expected[:2]
        assert 1 <= estimate <= n_assets
        assert abs(estimate - expected[2]) <= max(2, 0.05 * expected[2])


def test_lifetime_quantiles_are_observed_values_within_rank_error(spark, folder):
    lifetimes = defaultdict(list)
    for row in read_table(folder, "location_history"):
        if row["valid_to"] and row["valid_to"] >= row["valid_from"]:
            seconds = (row["valid_to"] - row["valid_from"]) // timedelta(seconds=1)
            lifetimes[row["site_id"]].append(seconds)
    actual = collect_sorted_tuples(locations.approx_version_lifetimes(spark, folder))
    assert {site: n for site, n, *_ in actual} == {
        site: len(v) for site, v in lifetimes.items()
    }
    for site, n, *quantiles in actual:
        ordered = sorted(lifetimes[site])
        assert quantiles == sorted(quantiles)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            ranks = range(
                bisect_left(ordered, value) + 1, bisect_right(ordered, value) + 1
            )
            assert any(abs(rank - probability * n) <= 0.01 * n + 1 for rank in ranks)
