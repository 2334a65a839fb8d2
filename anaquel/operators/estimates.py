"""Approximate statistics for large tables. Tasks shuffle fixed-size sketches instead of rows."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from anaquel.operators.assets import SERIAL_KEY

# 2**14 HyperLogLog registers give a standard error of 0.8%.
_LOG_REGISTERS = 14
_PERCENTILES = (50, 90, 99)
# A quantile's rank error is at most the number of values divided by this.
_QUANTILE_ACCURACY = 2_000
# Frequency sketches are merged in this many tasks before the final merge.
_MERGE_TASKS = 256


def estimate_distinct_serials(assets: DataFrame, group_col: str) -> DataFrame:
    """Return n_assets and the approximate distinct serial count (approx_kept) per ``group_col``."""
    # xxhash64 skips nulls, so without the null flags (1, null) and (null, 1) would collide.
    hash_args = ", ".join(f"{column}, {column} IS NULL" for column in SERIAL_KEY)
    estimate = (
        f"hll_sketch_estimate(hll_sketch_agg(xxhash64({hash_args}), {_LOG_REGISTERS}))"
    )
    return assets.groupBy(group_col).agg(
        F.expr("count(*) AS n_assets"),
        F.expr(f"least({estimate}, count(*)) AS approx_kept"),
    )


def estimate_frequent_values(
    df: DataFrame, column: str, min_support: float
) -> DataFrame:
    """Find values in at least a ``min_support`` fraction of non-null rows, with approx_frequency.

    Values below half that threshold are never reported, and the error of each estimate is at most
    a tenth of the threshold.
    """
    n_tracked = math.ceil(30 / min_support)
    n_reported = math.ceil(2 / min_support)
    sketches = (
        df.filter(f"{column} IS NOT NULL")
        .select(column, (F.spark_partition_id() % _MERGE_TASKS).alias("task"))
        .groupBy("task")
        .agg(
            F.expr(f"approx_top_k_accumulate({column}, {n_tracked}) AS sketch"),
            F.expr("count(*) AS n_rows"),
        )
    )
    # Group by a constant so that empty input produces no rows rather than a null sketch.
    merged = sketches.groupBy(F.lit(True)).agg(
        F.expr(f"approx_top_k_combine(sketch, {n_tracked}) AS sketch"),
        F.expr("sum(n_rows) AS n_rows"),
    )
    return (
        merged.selectExpr(
            "n_rows", f"inline(approx_top_k_estimate(sketch, {n_reported}))"
        )
        .filter(f"count >= {0.75 * min_support} * n_rows")
        .selectExpr(f"item AS {column}", "count AS approx_frequency")
    )


def estimate_lifetime_quantiles(history: DataFrame, group_col: str) -> DataFrame:
    """Estimate the p50, p90 and p99 lifetime of closed versions, in seconds, per ``group_col``."""
    seconds = F.expr("CAST(valid_to - valid_from AS bigint)")
    quantiles = F.percentile_approx(
        seconds, [p / 100 for p in _PERCENTILES], _QUANTILE_ACCURACY
    )
    quantile_cols = (
        quantiles[i].alias(f"p{p}_seconds") for i, p in enumerate(_PERCENTILES)
    )
    closed_versions = history.filter("valid_to >= valid_from")
    return closed_versions.groupBy(group_col).agg(
        F.expr("count(*) AS n_versions"), *quantile_cols
    )
