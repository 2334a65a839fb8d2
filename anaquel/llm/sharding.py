"""Assign groups of rows to fixed-capacity shards using best-fit-decreasing bin packing.

Groups are never split and are sorted by size on the cluster. Groups of equal size are
interchangeable, so packing only needs a size histogram, which has fewer than sqrt(2 * total size)
entries regardless of the row count. The resulting plan maps ranges of group ranks to shards, and
each task uses it to look up the shards for its own groups.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from anaquel.llm import avl
from anaquel.llm.arrays import run_index_at
from anaquel.llm.tasks import share
from anaquel.operators.joins import lookup
from anaquel.operators.numbering import number_rows
from anaquel.scratch import pin_table


@dataclass(frozen=True)
class ShardPlan:
    """Run-length encoded mapping from group rank (by descending size) to shard.

    The run of groups starting at ``first_ranks[i]`` is assigned to ``shards[i]``.
    """

    first_ranks: np.ndarray
    shards: np.ndarray
    n_shards: int


def best_fit_decreasing(
    histogram: np.ndarray, capacity: int, n_full: float = math.inf
) -> ShardPlan:
    """Pack a histogram of (size, group count) rows, sorted by descending size, into shards.

    Each group goes to the shard with the least free space that fits it, with ties broken by lowest
    shard id. That shard remains the best fit while groups of the same size fit, so they are
    assigned in bulk, with the same result as assigning them one by one. A group larger than
    ``capacity`` gets its own shard. Shards after the first ``n_full`` hold ``capacity - 1``.
    """
    free_space_tree = None
    n_shards = 0
    rank = 0
    first_ranks = []
    shards = []
    for size, n_remaining in map(np.ndarray.tolist, histogram):
        while n_remaining:
            best_fit, free_space_tree = avl.pop_ceiling(free_space_tree, (size, 0))
            free_space, shard = best_fit or (capacity - (n_shards >= n_full), n_shards)
            n_assigned = (
                min(n_remaining, max(free_space // size, 1)) if size else n_remaining
            )
            free_space_tree = avl.insert(
                free_space_tree, (free_space - n_assigned * size, shard)
            )
            if shards[-1:] != [shard]:
                first_ranks.append(rank)
                shards.append(shard)
            n_shards = max(n_shards, shard + 1)
            rank = rank + n_assigned
            n_remaining = n_remaining - n_assigned
    return ShardPlan(
        np.array(first_ranks, np.int64), np.array(shards, np.int32), n_shards
    )


def fit_to_count(histogram: np.ndarray, n_shards: int) -> ShardPlan:
    """Pack into at most ``n_shards`` balanced shards by searching for a capacity that just fits.

    Only as many shards as necessary may use the full capacity. Otherwise, groups of equal size
    would fill the first shards completely and leave the last ones underfilled.
    """
    remaining_size = int(histogram.prod(axis=1).sum())
    n_remaining_shards = n_shards
    for size, n_groups in histogram[:n_shards].tolist():
        if size * n_remaining_shards > remaining_size:
            remaining_size = remaining_size - size * n_groups
            n_remaining_shards = n_remaining_shards - n_groups
    lower_bound, step = -(-remaining_size // n_remaining_shards) - 1, 1
    while (
        plan := best_fit_decreasing(histogram, lower_bound + step)
    ).n_shards > n_shards:
        lower_bound, step = lower_bound + step, 2 * step
    while step := step // 2:
        if (
            candidate := best_fit_decreasing(histogram, lower_bound + step)
        ).n_shards > n_shards:
            lower_bound += step
        else:
            plan = candidate

    def is_feasible(n_full: int) -> bool:
        return (
            best_fit_decreasing(histogram, lower_bound + 1, n_full).n_shards <= n_shards
        )

    n_full = bisect_left(range(n_shards), True, key=is_feasible)
    return (
        plan
        if n_full == n_shards
        else best_fit_decreasing(histogram, lower_bound + 1, n_full)
    )


def assign_shards(
    df: DataFrame,
    group_col: str,
    size_col: str,
    capacity: int | None = None,
    n_shards: int | None = None,
) -> DataFrame:
    """Add zero-based ``shard`` and ``slot`` columns, replacing any existing ones.

    Pass either ``capacity``, to use as few shards as best fit allows, or ``n_shards``, to get at
    most that many balanced shards. Rows with the same ``group_col`` value, including null, get the
    same shard and consecutive slots. A null or negative ``size_col`` value counts as 0. Groups of
    equal size are ordered by key, so the result is independent of partitioning and row order.
    Duplicate rows each get a slot, and empty input produces no shards. All columns are shuffled,
    so replace long group keys with a digest and drop unneeded columns first.
    """
    if (capacity is None) == (n_shards is None) or (capacity or n_shards or 0) < 1:
        raise ValueError("give either a capacity or a number of shards, of at least 1")
    df = df.drop("shard", "slot")
    members = pin_table(
        df.select(
            F.struct(F.col(group_col).alias("value")).alias("group"),
            F.greatest(F.col(size_col).cast("long"), F.lit(0)).alias("size"),
            F.struct("*").alias("row"),
        )
    )
    groups = members.groupBy("group").agg((-F.sum("size")).alias("minus_size"))
    groups = number_rows(groups, ["minus_size", "group"], "rank", start=0)
    size_counts = groups.groupBy(-F.col("minus_size")).count().toArrow()
    histogram = np.column_stack([column.to_numpy() for column in size_counts.columns])
    histogram = histogram[np.argsort(-histogram[:, 0])]
    pack = best_fit_decreasing if capacity else fit_to_count
    plan = share(df.sparkSession, pack(histogram, capacity or n_shards))

    @F.arrow_udf("int")
    def lookup_shard(ranks: pa.Array) -> pa.Array:
        return pa.array(
            plan.value.shards[run_index_at(plan.value.first_ranks, ranks.to_numpy())]
        )

    groups = groups.select("group", "rank", lookup_shard("rank").alias("shard"))
    assigned = lookup(members, groups, "group")
    # Salt with a row hash so that a skewed group can be numbered by many tasks.
    assigned = assigned.select(
        "row", "shard", "rank", F.xxhash64(F.to_json("row")).alias("lot")
    )
    assigned = number_rows(assigned, ["shard", "rank", "lot"], "place")
    shard_starts = assigned.groupBy("shard").agg(F.min("place").alias("first"))
    return lookup(assigned, shard_starts, "shard").selectExpr(
        "row.*", "shard", "place - first AS slot"
    )
