from itertools import accumulate, groupby

import pyarrow.parquet as pq
import pytest

from anaquel.operators.numbering import (
    batch_rows,
    get_next_key,
    number_rows,
    with_running_offsets,
)
from anaquel.plans.catalog import sort_multi_key
from anaquel.session import with_settings
from anaquel.store import Store
from tests.support import make_df, collect_sorted_tuples

# Sorted by code point; UTF-16 ordering would swap the last two non-null values.
TEXTS = ["", " ", "B", "a", "ñ", "\uffee", "😀", None]


@pytest.fixture(autouse=True)
def many_partitions(spark):
    with with_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


@pytest.mark.parametrize("n_partitions", [1, 13])
def test_row_numbers_follow_sort_order_regardless_of_partitioning(spark, n_partitions):
    sorted_rows = [
        (text, n) for text in TEXTS for n in range(200 if text == "a" else 20)
    ]
    df = make_df(spark, "text string, n int", sorted_rows).repartition(
        n_partitions, "n"
    )
    numbered_df = number_rows(df, ["text", "n"], "id", start=2)
    assert collect_sorted_tuples(numbered_df, "id", "text", "n") == [
        (i, *row) for i, row in enumerate(sorted_rows, 2)
    ]


def test_catalog_is_globally_sorted_across_files(spark, messy_dir, out_dir):
    n_rows = sort_multi_key(spark, messy_dir, out_dir).count()
    files = sorted(Store(spark, out_dir).read("sorted_catalog").inputFiles())
    row_numbers = [
        n for file in files for n in pq.read_table(file)["sort_no"].to_pylist()
    ]
    assert len(files) > 1 and row_numbers == list(range(1, n_rows + 1))


def test_running_offsets_sum_preceding_weights(spark):
    weights = [n % 4 for n in range(100)]
    df = make_df(spark, "at int, weight int", list(enumerate(weights))).repartition(3)
    offsets_df = with_running_offsets(df, ["at"], "weight", "before")
    assert collect_sorted_tuples(offsets_df, "at", "before") == list(
        enumerate(accumulate(weights[:-1], initial=0))
    )


@pytest.mark.parametrize("order", [(), ("id",)])
def test_batches_respect_size_limit_and_flag_first_and_last_rows(spark, order):
    batched_df = batch_rows(spark.range(0, 103, numPartitions=4), 10, order)
    rows = collect_sorted_tuples(
        batched_df, "place", "batch_no", "opens_batch", "closes_batch"
    )
    assert [row[0] for row in rows] == list(range(1, 104))
    for expected_no, (batch_no, batch) in enumerate(
        groupby(rows, lambda row: row[1]), start=1
    ):
        _, _, start_flags, end_flags = zip(*batch)
        assert batch_no == expected_no and len(start_flags) <= 10
        assert (
            start_flags == end_flags[::-1] == (True, *[False] * (len(start_flags) - 1))
        )


def test_zero_batch_size_is_rejected(spark):
    with pytest.raises(ValueError, match="at least one row"):
        batch_rows(spark.range(3), 0)


def test_next_key_follows_max_key_or_sentinel(spark):
    assert get_next_key(make_df(spark, "id long", [(3,), (40,)]), "id") == 41
    assert get_next_key(spark.range(0), "id") == 2
