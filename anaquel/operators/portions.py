"""Skew-aware joins and aggregations that keep task size constant as a table grows.

Adaptive query execution sizes tasks by compressed bytes and splits only very large ones, but narrow
rows use many times that size in a sort or hash table. These operators sample the input to estimate
the partition count and detect hot keys. The sample affects only partitioning, never the result.
The input is scanned up to three times, so it should be read directly from files.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager
from functools import wraps

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from anaquel.operators.joins import lookup
from anaquel.operators.rows import union_by_name
from anaquel.session import with_settings

# Session config key for the target number of rows per task.
ROWS_PER_TASK = "spark.anaquel.rowsPerTask"

_DEFAULT_ROWS_PER_TASK = 500_000
_SAMPLES_PER_TASK = 500
# A key is hot above this fraction of a task's rows, so there are at most ten hot keys per task.
_HOT_KEY_FRACTION = 0.1

_MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
# A narrow row takes about ten bytes on disk, so a split holds a few tasks' worth of rows.
_SPLIT_BYTES_PER_ROW = 32


def use_small_splits(spark: SparkSession) -> AbstractContextManager[None]:
    """Reduce the input split size within a ``with`` block, unless it is already smaller.

    A map task that shuffles to hundreds of partitions buffers its entire input in memory, which is
    about a gigabyte for a default-sized split of narrow rows.
    """
    split_bytes = _rows_per_task(spark) * _SPLIT_BYTES_PER_ROW
    is_smaller = split_bytes < _parse_byte_size(
        spark.conf.get(_MAX_PARTITION_BYTES_KEY)
    )
    return with_settings(
        spark, {_MAX_PARTITION_BYTES_KEY: str(split_bytes)} if is_smaller else {}
    )


def in_small_splits(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Apply :func:`use_small_splits` to everything a job computes before it returns."""

    @wraps(job)
    def wrapper(spark: SparkSession, *args, **kwargs) -> DataFrame:
        with use_small_splits(spark):
            return job(spark, *args, **kwargs)

    return wrapper


def reduce_skew_aware(
    rows: DataFrame, keys: Sequence[str], reduce_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``reduce_fn``, an aggregation or first-row selection that groups by all ``keys``.

    Rows with hot keys are reduced before the shuffle; all other rows are reduced only after it.
    """
    n_tasks, is_hot = _profile_key_skew(rows, keys)
    if is_hot is None:
        return reduce_fn(_dealt(rows, n_tasks, *keys))
    return union_by_name(
        [
            reduce_fn(_dealt(rows.filter(~is_hot), n_tasks, *keys)),
            reduce_fn(rows.filter(is_hot)),
        ]
    )


def join_in_portions(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    join: Callable[[DataFrame, DataFrame, str], DataFrame] = lookup,
) -> DataFrame:
    """Join on an integer key using :func:`lookup` or a ``join`` function built on it.

    Hot keys use a broadcast join to avoid a shuffle.
    """
    n_tasks, is_hot = _profile_key_skew(rows, [key])
    # lookup partitions by these two expressions, so matching them avoids a second shuffle.
    null_safe_keys = F.coalesce(key, F.lit(0)), F.isnull(key)
    if is_hot is None:
        return join(_dealt(rows, n_tasks, *null_safe_keys), table, key)
    non_hot_joined = join(
        _dealt(rows.filter(~is_hot), n_tasks, *null_safe_keys), table, key
    )
    return union_by_name(
        [
            non_hot_joined,
            join(rows.filter(is_hot), F.broadcast(table.filter(is_hot)), key),
        ]
    )


def _profile_key_skew(
    rows: DataFrame, keys: Sequence[str]
) -> tuple[int, Column | None]:
    """Return the estimated task count and a hot-key predicate (None if no key is hot)."""
    rows_per_task = _rows_per_task(rows.sparkSession)
    samples_per_task = min(_SAMPLES_PER_TASK, rows_per_task)
    key_hash = F.xxhash64(
        *(F.col(key).try_cast(rows.schema[key].dataType) for key in keys)
    )
    sample = rows.select(*keys).sample(samples_per_task / rows_per_task, seed=0)
    counts = sample.groupBy(key_hash.alias("hash")).agg(F.expr("count(*) AS n"))
    hot_hashes_sql = (
        f"collect_list(IF(n > {samples_per_task * _HOT_KEY_FRACTION}, hash, NULL))"
    )
    n_sampled, hot_hashes = counts.selectExpr(
        "coalesce(sum(n), 0)", hot_hashes_sql
    ).first()
    return round(n_sampled / samples_per_task), (
        key_hash.isin(hot_hashes) if hot_hashes else None
    )


def _dealt(rows: DataFrame, n_tasks: int, *keys: Column | str) -> DataFrame:
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(max(n_tasks, n_cores), *keys) if n_tasks > 1 else rows


def _rows_per_task(spark: SparkSession) -> int:
    return int(spark.conf.get(ROWS_PER_TASK, str(_DEFAULT_ROWS_PER_TASK)))


def _parse_byte_size(size: str) -> int:
    number, unit = re.fullmatch(r"(\d+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)
