"""Diff two table snapshots using Merkle trees, shuffling only the key ranges that differ.

A row's *position* is its key if that is a single integer column, and otherwise a hash of the key.
Each tree node covers the positions that match in all but their lowest ``shift`` bits, and stores an
order-independent 128-bit digest of its rows. Trees are small tables that can be stored alongside
their snapshots. They are then compared top-down, so identical ranges are never read.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    IntegralType,
    MapType,
    StructField,
    StructType,
    VariantType,
)

from anaquel.operators.portions import reduce_skew_aware
from anaquel.operators.rows import quoted_col
from anaquel.scratch import pin_measured, pin_table
from anaquel.session import run_concurrently

# Bit shift per tree level, top-down. Integer keys are usually dense, so their leaf ranges are narrow.
_INTEGER_SHIFTS = (44, 30, 16, 8)
_HASH_SHIFTS = (56, 44)

# Limits on the differing ranges to push down as a filter (to skip files and pages) and to
# broadcast. If a level exceeds a limit, the coarser ranges of the level above are used instead.
_MAX_FILTERED, _MAX_BROADCAST = 64, 1_000_000


@dataclass(frozen=True)
class NodeRanges:
    """A subset of the nodes at one Merkle tree level."""

    shift: int
    nodes: DataFrame
    n_nodes: int


def build_merkle_tree(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return (shift, node, digest) for every non-empty node. Only digests are shuffled."""
    position, shifts = _get_tree_layout(rows, keys)
    # xxhash64 ignores nulls and the boundaries of nested values, so encode both explicitly.
    hash_inputs = [F.lit(rows.schema.simpleString())]
    for field in rows.schema:
        value = quoted_col(field.name)
        hash_inputs += [value.isNull(), _to_hashable(value, field.dataType)]
    hashes = (
        F.xxhash64(F.lit(seed), *hash_inputs).alias(name)
        for seed, name in enumerate("ab")
    )
    hashed = rows.select(F.shiftright(position, shifts[-1]).alias("leaf"), *hashes)
    # Sum the 32-bit halves instead of XORing them, so duplicate rows do not cancel out.
    sum_exprs = (
        f"sum(shiftright(shiftleft({h}, {bits}), 32))" for h in "ab" for bits in (0, 32)
    )
    leaves = hashed.groupBy("leaf").agg(
        F.expr(f"array({', '.join(sum_exprs)}) AS sums")
    )
    ancestors = ", ".join(
        f"{shift}, shiftright(leaf, {shift - shifts[-1]})" for shift in shifts
    )
    digest = ", ".join(f"bit_xor(xxhash64({seed}, leaf, sums))" for seed in (0, 1))
    nodes = leaves.selectExpr(
        "*", f"stack({len(shifts)}, {ancestors}) AS (shift, node)"
    )
    return nodes.groupBy("node", "shift").agg(F.expr(f"array({digest}) AS digest"))


def find_differing_ranges(
    old_tree: DataFrame, new_tree: DataFrame, shifts: Sequence[int]
) -> list[NodeRanges]:
    """Return the differing nodes per level, down to the deepest level small enough to broadcast."""
    all_nodes = old_tree.unionByName(new_tree)
    levels = []
    for shift in shifts:
        nodes = all_nodes.filter(F.col("shift") == shift)
        nodes = _filter_to_ranges(nodes, F.shiftleft("node", shift), levels)
        is_equal = F.expr(
            "count(*) = 2 AND bit_xor(digest[0]) = 0 AND bit_xor(digest[1]) = 0"
        )
        compared = nodes.groupBy("node").agg(is_equal.alias("is_equal"))
        differing = compared.filter("NOT is_equal").select("node")
        differing, n_nodes = pin_measured(differing, "count(*)", using=pin_table)
        if n_nodes > _MAX_BROADCAST:
            break
        levels.append(NodeRanges(shift, differing, n_nodes))
        if not n_nodes:
            break
    return levels


def get_diff_candidates(
    old: DataFrame,
    new: DataFrame,
    keys: Sequence[str],
    trees: Sequence[DataFrame | None],
) -> list[DataFrame]:
    """Filter both snapshots to the ranges that differ, building any missing trees first."""
    (position, shifts), snapshots = _get_tree_layout(old, keys), [old, new]
    if _get_tree_layout(new, keys)[1] != shifts:
        return snapshots

    def get_or_build_tree(side: int) -> DataFrame:
        return (
            pin_table(build_merkle_tree(snapshots[side], keys))
            if trees[side] is None
            else trees[side]
        )

    levels = find_differing_ranges(
        *run_concurrently(old.sparkSession, get_or_build_tree, (0, 1)), shifts
    )
    return [_filter_to_ranges(rows, position, levels) for rows in snapshots]


def diff_snapshots(
    old: DataFrame,
    new: DataFrame,
    keys: Sequence[str],
    trees: Sequence[DataFrame | None] = (None, None),
) -> DataFrame:
    """Return one row per differing key with the keys, outcome, changed_fields, old_row and new_row.

    The outcome is 'added', 'removed' or 'changed'. Changed rows list changed_fields in schema order.
    Comparisons are null-safe, including on keys, and a column missing from one snapshot is treated
    as null. A duplicate key within a differing range has the outcome 'repeated', with null old_row
    and new_row. ``trees`` optionally provides precomputed Merkle trees for the two snapshots.
    """
    schema_template = new.limit(0).unionByName(old.limit(0), allowMissingColumns=True)
    position = _get_tree_layout(schema_template, keys)[0].alias("position")
    candidates = [
        schema_template.unionByName(rows, allowMissingColumns=True).select(
            position, F.struct("*").alias("row"), F.lit(is_new).alias("is_new")
        )
        for is_new, rows in zip(
            (False, True), get_diff_candidates(old, new, keys, trees)
        )
    ]
    key = F.struct(*(F.col("row")[name].alias(name) for name in keys))

    def pair_rows_by_key(rows: DataFrame) -> DataFrame:
        return rows.groupBy("position", key.alias("key")).agg(
            F.expr("first(IF(is_new, NULL, row), true) AS old_row"),
            F.expr("first(IF(is_new, row, NULL), true) AS new_row"),
            F.expr(
                "greatest(count_if(is_new), count_if(NOT is_new)) > 1 AS is_repeated"
            ),
        )

    paired = reduce_skew_aware(
        reduce(DataFrame.union, candidates), ["position"], pair_rows_by_key
    )

    def get_name_if_changed(field: StructField) -> Column:
        old_value, new_value = (
            F.col(row)[field.name] for row in ("old_row", "new_row")
        )
        is_equal = _to_hashable(old_value, field.dataType).eqNullSafe(
            _to_hashable(new_value, field.dataType)
        )
        return F.when(~is_equal, field.name)

    outcome = """CASE WHEN is_repeated THEN 'repeated' WHEN old_row IS NULL THEN 'added'
                      WHEN new_row IS NULL THEN 'removed' ELSE 'changed' END"""
    changed_fields = F.array_compact(
        F.array(*map(get_name_if_changed, schema_template.schema))
    )
    classified = paired.withColumns(
        {"outcome": F.expr(outcome), "changed": changed_fields}
    )
    return classified.filter("outcome <> 'changed' OR size(changed) > 0").selectExpr(
        "key.*",
        "outcome",
        "IF(outcome = 'changed', changed, array()) AS changed_fields",
        *(f"IF(is_repeated, NULL, {row}) AS {row}" for row in ("old_row", "new_row")),
    )


def _get_tree_layout(
    rows: DataFrame, keys: Sequence[str]
) -> tuple[Column, Sequence[int]]:
    """Return the row position expression and the bit shift of each tree level."""
    if len(keys) == 1 and isinstance(rows.schema[keys[0]].dataType, IntegralType):
        return quoted_col(keys[0]).cast("long"), _INTEGER_SHIFTS
    return F.xxhash64(*(quoted_col(key).cast("string") for key in keys)), _HASH_SHIFTS


def _filter_to_ranges(
    rows: DataFrame, position: Column, levels: Sequence[NodeRanges]
) -> DataFrame:
    """Filter rows to the narrowest ranges in ``levels``. Null positions form their own range."""
    if pushdown_levels := [level for level in levels if level.n_nodes <= _MAX_FILTERED]:
        shift = pushdown_levels[-1].shift
        predicates = (
            (
                position.isNull()
                if n is None
                else position.between(n << shift, (n + 1 << shift) - 1)
            )
            for (n,) in pushdown_levels[-1].nodes.collect()
        )
        rows = rows.filter(reduce(or_, predicates, F.lit(False)))
    if len(pushdown_levels) == len(levels):
        return rows
    nodes = levels[-1].nodes.toDF("_differing_node")
    is_in_range = F.shiftright(position, levels[-1].shift).eqNullSafe(nodes[0])
    return rows.join(F.broadcast(nodes), is_in_range, "left_semi")


def _to_hashable(value: Column, kind: DataType) -> Column:
    """Serialize nested values to lossless JSON with maps sorted by key; return scalars unchanged."""
    if not isinstance(kind, (ArrayType, MapType, StructType, VariantType)):
        return value
    timestamp_format = "yyyy-MM-dd HH:mm:ss.SSSSSS"
    json_options = {
        "timestampNTZFormat": timestamp_format,
        "timestampFormat": f"{timestamp_format}XXX",
    }
    return F.to_json(_with_sorted_maps(value, kind), json_options)


def _with_sorted_maps(value: Column, kind: DataType) -> Column:
    if isinstance(kind, StructType):
        fields = (
            _with_sorted_maps(value[f.name], f.dataType).alias(f.name) for f in kind
        )
        return F.when(value.isNotNull(), F.struct(*fields))
    if isinstance(kind, ArrayType):
        return F.transform(value, lambda x: _with_sorted_maps(x, kind.elementType))
    if isinstance(kind, MapType):
        normalized_map = F.transform_values(
            value, lambda _, v: _with_sorted_maps(v, kind.valueType)
        )
        return F.sort_array(F.map_entries(normalized_map))
    return value
