"""Point-in-time aggregates over the intervals covering each point, without a pairwise range join.

Each key's distinct point timestamps are ranked and grouped into bins of 1, 2, 4, ... consecutive
ranks. An interval decomposes into at most two bins per width, and a point falls in one bin per
width. They share exactly one bin if the interval covers the point, so a running aggregate within
each bin gives the result. The cost is O(n log n), even if all of a hot key's intervals overlap.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from anaquel.operators.joins import lookup
from anaquel.operators.rows import union_by_name
from anaquel.operators.timeline import Timeline, max_before, sum_before
from anaquel.scratch import pin_measured, pin_table

_POINT_BINS = """inline(transform(sequence(0, length(bin(n_times)) - 1),
    width -> struct(width AS width, shiftright(rank, width) AS bin)))"""

_BIN_WIDTHS = "explode(sequence(0, length(bin(high - low)) - 1)) AS width"
_FULL_BIN_BOUNDS = (
    "shiftright(low - 1, width) + 1 AS first",
    "shiftright(high, width) AS beyond",
)

# At each width, only the first and last fully covered bins can fall outside a wider covered bin.
_INTERVAL_BINS = """explode(array_compact(array(
    IF(first % 2 = 1, first, NULL), IF(beyond % 2 = 1, beyond - 1, NULL)))) AS bin"""


def aggregate_covering_intervals(
    points: DataFrame, intervals: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the count (n_covering) and max value (greatest) of the intervals covering each point.

    Results are keyed by ``keys`` and ``seq``. Points have a timestamp ``at`` and a ``seq`` that is
    unique within their non-null keys. Intervals have ``start``, ``end``, ``since`` and ``value``.
    An interval covers a point with the same keys if start <= at < end and since < seq; a null end
    or since is unbounded. Duplicate intervals are counted separately, and reversed or empty
    intervals are ignored.
    """
    points = pin_table(points.select(*keys, "at", "seq"))
    timestamp_counts = points.groupBy(*keys).agg(
        F.count_distinct("at").alias("n_times")
    )
    intervals = intervals.filter("end IS NULL OR start < end")
    intervals = pin_table(lookup(intervals, timestamp_counts, keys, "inner"))
    ranks = _rank_timestamps(points, intervals, keys)

    def with_rank(rows: DataFrame, time_col: str, rank_col: str) -> DataFrame:
        return lookup(
            rows,
            ranks.withColumnsRenamed({"at": time_col, "rank": rank_col}),
            [*keys, time_col],
        )

    point_bins = lookup(with_rank(points, "at", "rank"), timestamp_counts, keys)
    point_bins = point_bins.selectExpr(*keys, "seq", "false AS is_entry", _POINT_BINS)
    bin_keys = [*keys, "width", "bin"]
    interval_bins = (
        with_rank(with_rank(intervals, "start", "low"), "end", "high")
        .withColumn("high", F.coalesce("high", "n_times"))
        .filter("low < high")
        .selectExpr("*", _BIN_WIDTHS)
        .selectExpr("*", *_FULL_BIN_BOUNDS)
        .filter("first < beyond")
        .selectExpr("*", _INTERVAL_BINS)
        .groupBy(*bin_keys, F.col("since").alias("seq"), F.lit(True).alias("is_entry"))
        .agg(F.count("*").alias("n"), F.max("value").alias("value"))
    )
    binned, n_rows = pin_measured(
        union_by_name([point_bins, interval_bins]), "count(*)"
    )
    running_totals = Timeline(binned, bin_keys, ["seq", "is_entry"], n_rows).scan(
        binned, n_covering=sum_before(F.col("n")), greatest=max_before(F.col("value"))
    )
    agg_exprs = (
        "coalesce(sum(n_covering), 0) AS n_covering",
        "max(greatest) AS greatest",
    )
    return (
        running_totals.filter("NOT is_entry")
        .groupBy(*keys, "seq")
        .agg(*map(F.expr, agg_exprs))
    )


def _rank_timestamps(
    points: DataFrame, intervals: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Rank each timestamp ``at`` within its key by the count of earlier distinct point timestamps."""
    endpoints = intervals.selectExpr(
        *keys, "explode(array_compact(array(start, end))) AS at"
    )
    times = union_by_name(
        [points.selectExpr(*keys, "at", "1 AS is_point"), endpoints]
    ).groupBy(*keys, "at")
    times, n_times = pin_measured(
        times.agg(F.max("is_point").alias("is_point")), "count(*)"
    )
    ranked = Timeline(times, keys, "at", n_times).scan(
        times, rank=sum_before(F.col("is_point"))
    )
    return pin_table(ranked.selectExpr(*keys, "at", "coalesce(rank, 0) AS rank"))
