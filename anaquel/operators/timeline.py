"""Running aggregates over ordered groups, where a skewed group may be too large for one task.

A window function processes each group in a single task. This module first samples the data to find
the groups that exceed a task's share of the rows, and range boundaries at which to split them. The
window then runs within each slice, and one summary row per slice carries the aggregate across the
boundaries. Sampling affects only load balancing, never the result.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from anaquel.operators.joins import Keys, key_list
from anaquel.operators.rows import union_by_name
from anaquel.scratch import pin_measured

# Session config key: groups are not split into slices of fewer rows than this.
MIN_SLICE_ROWS = "spark.anaquel.minSliceRows"

_DEFAULT_MIN_SLICE_ROWS = 25_000
_SLICES_PER_PARTITION = 2
_SAMPLES_PER_SLICE = 32
# Limit checked before broadcasting the slice boundaries and the values carried across them.
_MAX_CUTS = 100_000


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over the rows that come strictly before, or strictly after, each row."""

    value: Column
    fold: Callable[[Column], Column]
    summarize: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]
    looks_ahead: bool = False

    def over(
        self, value: Column, partition_keys: Sequence[str], order: Sequence[str]
    ) -> Column:
        direction = F.desc if self.looks_ahead else F.asc
        window = Window.partitionBy(*partition_keys).orderBy(*map(direction, order))
        return self.fold(value).over(window.rowsBetween(Window.unboundedPreceding, -1))


def last_before(value: Column) -> RunningAggregate:
    """Return the last non-null value before each row."""
    return RunningAggregate(
        value,
        fold=lambda v: F.last(v, ignorenulls=True),
        summarize=lambda v, sort_key: F.max_by(v, F.when(v.isNotNull(), sort_key)),
        combine=F.coalesce,
    )


def first_after(value: Column) -> RunningAggregate:
    """Return the first non-null value after each row."""
    return RunningAggregate(
        value,
        fold=lambda v: F.last(v, ignorenulls=True),
        summarize=lambda v, sort_key: F.min_by(v, F.when(v.isNotNull(), sort_key)),
        combine=F.coalesce,
        looks_ahead=True,
    )


def max_before(value: Column) -> RunningAggregate:
    """Return the maximum of the preceding values, or null if there are none."""
    return RunningAggregate(
        value, fold=F.max, summarize=lambda v, _: F.max(v), combine=F.greatest
    )


def min_before(value: Column) -> RunningAggregate:
    """Return the minimum of the preceding values, or null if there are none."""
    return RunningAggregate(
        value, fold=F.min, summarize=lambda v, _: F.min(v), combine=F.least
    )


def sum_before(value: Column) -> RunningAggregate:
    """Return the sum of the preceding values, or null if there are none."""
    return RunningAggregate(
        value,
        fold=F.sum,
        summarize=lambda v, _: F.sum(v),
        combine=lambda local, carried: F.coalesce(local + carried, local, carried),
    )


class Timeline:
    """A window partitioned by ``keys`` (nulls are equal) in ascending ``order`` (nulls first).

    ``reference`` is only counted and sampled, so it may be any cheap DataFrame whose keys and order
    are distributed like those of the rows to scan; pass ``n_rows`` to skip the count. Rows with
    equal sort keys stay in one slice, so deduplicate before scanning.
    """

    def __init__(
        self, reference: DataFrame, keys: Keys, order: Keys, n_rows: int | None = None
    ):
        self._keys = key_list(keys)
        self._order = key_list(order)
        self._cuts, self._most_cuts = None, 0
        conf = reference.sparkSession.conf
        n_partitions = int(conf.get("spark.sql.shuffle.partitions"))
        n_slices = min(n_partitions * _SLICES_PER_PARTITION, _MAX_CUTS // 2)
        n_rows = reference.count() if n_rows is None else n_rows
        min_slice_rows = int(conf.get(MIN_SLICE_ROWS, str(_DEFAULT_MIN_SLICE_ROWS)))
        slice_rows = max(min_slice_rows, -(-n_rows // n_slices))
        if n_rows > 2 * slice_rows:
            self._find_cuts(reference, slice_rows)

    def scan(self, rows: DataFrame, **aggregates: RunningAggregate) -> DataFrame:
        """Add one column for each running aggregate."""
        keys, order = self._keys, self._order
        if not self._most_cuts:
            return rows.withColumns(
                {
                    name: agg.over(agg.value, keys, order)
                    for name, agg in aggregates.items()
                }
            )

        sliced = self._with_slices(rows)
        summaries = (
            sliced.filter("_group IS NOT NULL")
            .groupBy("_group", "_slice")
            .agg(
                *(
                    agg.summarize(agg.value, F.col("_place")).alias(name)
                    for name, agg in aggregates.items()
                )
            )
        )
        carried = summaries.select(
            "_group",
            "_slice",
            *(
                agg.over(F.col(name), ["_group"], ["_slice"]).alias(f"_{name}")
                for name, agg in aggregates.items()
            ),
        )
        within_slice = {
            name: agg.over(agg.value, [*keys, "_slice"], order)
            for name, agg in aggregates.items()
        }
        return (
            sliced.withColumns(within_slice)
            .join(F.broadcast(carried), ["_group", "_slice"], "left")
            .withColumns(
                {
                    name: agg.combine(F.col(name), F.col(f"_{name}"))
                    for name, agg in aggregates.items()
                }
            )
            .select(*rows.columns, *aggregates)
        )

    def _with_places(self, rows: DataFrame) -> DataFrame:
        return rows.withColumns(
            {"_of": F.struct(*self._keys), "_place": F.struct(*self._order)}
        )

    def _find_cuts(self, reference: DataFrame, slice_rows: int) -> None:
        stride = min(_SAMPLES_PER_SLICE, slice_rows)
        sample = reference.select(*self._keys, *self._order).sample(
            stride / slice_rows, seed=0
        )
        boundaries = (
            self._with_places(sample)
            .selectExpr(
                "*", "row_number() OVER (PARTITION BY _of ORDER BY _place) AS _n"
            )
            .filter(f"_n % {stride} = 0")
            .groupBy("_of")
            .agg(F.expr("sort_array(collect_set(_place)) AS _cuts"))
            .withColumn("_group", F.monotonically_increasing_id())
        )
        self._cuts, self._most_cuts, n_boundaries = pin_measured(
            boundaries, "max(size(_cuts))", "coalesce(sum(size(_cuts)), 0)"
        )
        if n_boundaries > _MAX_CUTS:
            self._find_cuts(reference, 2 * slice_rows)

    def _with_slices(self, rows: DataFrame) -> DataFrame:
        """Add _slice, the number of boundaries before each row in its group, using binary search."""
        sliced = self._with_places(rows).join(F.broadcast(self._cuts), "_of", "left")
        sliced = sliced.withColumn("_slice", F.lit(0))
        for bit in reversed(range(self._most_cuts.bit_length())):
            candidate = f"_slice + {1 << bit}"
            step = f"IF(get(_cuts, {candidate} - 1) < _place, {candidate}, _slice)"
            sliced = sliced.withColumn("_slice", F.expr(step))
        return sliced.drop("_of", "_cuts")


def scan(
    rows: DataFrame, keys: Keys, order: Keys, **aggregates: RunningAggregate
) -> DataFrame:
    """Add running aggregates to ``rows``, which should be cheap to read several times."""
    return Timeline(rows, keys, order).scan(rows, **aggregates)


def as_of_join(
    rows: DataFrame,
    events: DataFrame,
    keys: Keys,
    order: str,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running aggregates over same-key ``events`` to ``rows``, without building row-event pairs.

    The aggregates must use columns that exist only in ``events``. An event with the same ``order``
    value as a row is treated as preceding it.
    """
    probes = rows.withColumn("_probe", F.xxhash64(*rows.columns))
    merged = scan(
        union_by_name([probes, events]), keys, [order, "_probe"], **aggregates
    )
    return merged.filter("_probe IS NOT NULL").select(*rows.columns, *aggregates)
