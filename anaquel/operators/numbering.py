"""Gap-free global row numbering without moving all rows to a single partition.

Rows are range-partitioned, sorted and materialized, so the sampled partition bounds cannot change
on retry. A row's number is its index within its partition plus the total size of all preceding
partitions. Only the per-partition row counts are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from anaquel.hierarchy import SENTINEL_ID
from anaquel.scratch import pin, pin_measured

# monotonically_increasing_id() stores the row index within a partition in its lower 33 bits.
_ROW_POSITION_EXPRS = (
    "spark_partition_id() AS _part",
    f"monotonically_increasing_id() % {1 << 33} AS _index",
)


def number_rows(
    rows: DataFrame, order_by: Sequence[str], output_col: str, start: int = 1
) -> DataFrame:
    """Add consecutive row numbers by ascending ``order_by``, nulls last. Output partitions are sorted."""
    indexed, partition_sizes = _index_within_partitions(
        _sort_nulls_last(rows, order_by)
    )
    row_number = (
        f"{_partition_lookup_sql(accumulate(partition_sizes, initial=start))} + _index"
    )
    return indexed.withColumn(output_col, F.expr(row_number)).drop("_part", "_index")


def batch_rows(
    rows: DataFrame, batch_size: int, order_by: Sequence[str] = ()
) -> DataFrame:
    """Split rows into batches of at most ``batch_size`` consecutive rows that never span partitions.

    Adds place and batch_no, both 1-based, and the flags opens_batch and closes_batch. Rows are not
    shuffled unless ``order_by`` is given.
    """
    if batch_size < 1:
        raise ValueError(f"a batch must hold at least one row, not {batch_size}")
    indexed, partition_sizes = _index_within_partitions(
        _sort_nulls_last(rows, order_by) if order_by else rows
    )
    batch_counts = (-(-n // batch_size) for n in partition_sizes)
    return indexed.selectExpr(
        "* EXCEPT (_part, _index)",
        f"{_partition_lookup_sql(accumulate(partition_sizes, initial=1))} + _index AS place",
        f"{_partition_lookup_sql(accumulate(batch_counts, initial=1))} + _index DIV {batch_size} AS batch_no",
        f"_index % {batch_size} = 0 AS opens_batch",
        f"(_index + 1) % {batch_size} = 0 OR _index + 1 = {_partition_lookup_sql(partition_sizes)} AS closes_batch",
    )


def with_running_offsets(
    rows: DataFrame, order_by: Sequence[str], weight_col: str, output_col: str
) -> DataFrame:
    """Add the cumulative sum of ``weight_col`` ordered by ``order_by``, excluding the current row."""
    indexed = pin(
        _sort_nulls_last(rows, order_by).selectExpr("*", *_ROW_POSITION_EXPRS)
    )
    totals = _partition_totals(indexed, f"coalesce(sum({weight_col}), 0)")
    window = Window.partitionBy("_part").orderBy("_index")
    local_offset = F.sum(weight_col).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    offset = F.expr(_partition_lookup_sql(accumulate(totals, initial=0))) + F.coalesce(
        local_offset, F.lit(0)
    )
    return indexed.withColumn(output_col, offset).drop("_part", "_index")


def get_key_stats(rows: DataFrame, key: str) -> DataFrame:
    """Return one row with high_water_mark (max key, or the sentinel id if none), next_id and n_rows."""
    max_key = f"coalesce(max({key}), {SENTINEL_ID})"
    return rows.selectExpr(
        f"{max_key} AS high_water_mark",
        f"{max_key} + 1 AS next_id",
        "count(*) AS n_rows",
    )


def get_next_key(rows: DataFrame, key: str) -> int:
    """Return the next key after the current maximum. Gaps are never reused."""
    return get_key_stats(rows, key).first()["next_id"]


def _sort_nulls_last(rows: DataFrame, order_by: Sequence[str]) -> DataFrame:
    return rows.orderBy(*map(F.asc_nulls_last, order_by))


def _index_within_partitions(rows: DataFrame) -> tuple[DataFrame, list[int]]:
    indexed, n_rows, max_partition_id = pin_measured(
        rows.selectExpr("*", *_ROW_POSITION_EXPRS), "count(*)", "max(_part)"
    )
    return indexed, (
        _partition_totals(indexed, "count(*)") if max_partition_id else [n_rows]
    )


def _partition_totals(indexed: DataFrame, agg_expr: str) -> list[int]:
    totals = dict(indexed.groupBy("_part").agg(F.expr(agg_expr)).collect())
    return [
        totals.get(partition_id, 0)
        for partition_id in range(max(totals, default=0) + 1)
    ]


def _partition_lookup_sql(values: Iterable[int]) -> str:
    """Build SQL that indexes ``values`` by the row's partition id. The array is constant-folded."""
    return f"CAST(split('{','.join(map(str, values))}', ',') AS array<bigint>)[_part]"
