"""Skew-tolerant equi-joins between a large table and a lookup table with unique keys.

Adaptive query execution (AQE) broadcasts the lookup side if it is small enough, and otherwise splits
a hot key's rows across tasks. It can only split a join that has its own shuffles, though: if the
join shares its partitioning with a ``groupBy`` before or after it, the hot key stays in one task.
These joins compare keys with ``<=>``, which Spark partitions differently from a plain key, so they
remain splittable. Null keys are filtered out of the lookup side, so they still never match.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Keys = str | Sequence[str]

_BLOOM_FILTER_WORDS = 1 << 19


def key_list(keys: Keys) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def lookup(rows: DataFrame, table: DataFrame, on: Keys, how: str = "left") -> DataFrame:
    """Join ``rows`` to a ``table`` that has at most one row for each value of ``on``."""
    aliases = {key: f"_key_{i}" for i, key in enumerate(key_list(on))}
    lookup_table = table.filter(" AND ".join(f"`{key}` IS NOT NULL" for key in aliases))
    conditions = [f"`{key}` <=> {alias}" for key, alias in aliases.items()]
    if how in ("left_semi", "left_anti"):
        # Redundant, but stops a semi or anti join from sharing partitioning with an adjacent lookup.
        conditions += [
            f"isnotnull(`{key}`) = isnotnull({alias})" for key, alias in aliases.items()
        ]
    join_condition = F.expr(" AND ".join(conditions))
    return rows.join(
        lookup_table.withColumnsRenamed(aliases), join_condition, how
    ).drop(*aliases.values())


def semi_join(rows: DataFrame, other: DataFrame, on: Keys) -> DataFrame:
    """Return rows whose join key exists in ``other``, which may contain duplicate keys."""
    return lookup(rows, other.select(*key_list(on)).distinct(), on, "left_semi")


def anti_join(rows: DataFrame, other: DataFrame, on: Keys) -> DataFrame:
    """Return rows whose join key does not exist in ``other``, including rows with null keys."""
    return lookup(rows, other.select(*key_list(on)).distinct(), on, "left_anti")


def update_from(rows: DataFrame, source: DataFrame, on: Keys) -> DataFrame:
    """Overwrite matched rows with the source's non-key values, even nulls; keep other rows as is."""
    keys = key_list(on)
    update_cols = [name for name in source.columns if name not in keys]
    joined = lookup(
        rows, source.select(*keys, F.struct(*update_cols).alias("_source")), keys
    )
    updates = {
        name: F.expr(f"IF(_source IS NULL, `{name}`, _source.`{name}`)")
        for name in update_cols
    }
    return joined.withColumns(updates).drop("_source")


def bloom_prefilter(rows: DataFrame, other: DataFrame, on: Keys) -> DataFrame:
    """Drop nearly all rows whose join key does not exist in ``other``, without shuffling ``rows``.

    There are no false negatives. The keys are broadcast as a Bloom filter of bounded size, so the
    false positive rate rises beyond a few million keys.
    """
    # Cast keys to string so that different integer types produce the same hash.
    hash_expr = f"xxhash64({', '.join(f'string(`{key}`)' for key in key_list(on))})"
    word_index = f"_hash & {_BLOOM_FILTER_WORDS - 1}"
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright(_hash, {n}) & 63))" for n in range(40, 64, 6)
    )
    bloom_filter = other.selectExpr(f"{hash_expr} AS _hash").groupBy(
        F.expr(word_index).alias("_word")
    )
    bloom_filter = F.broadcast(bloom_filter.agg(F.expr(f"bit_or({bitmask}) AS _bits")))
    might_contain = F.expr(f"({word_index}) = _word AND (({bitmask}) | _bits) = _bits")
    return (
        rows.withColumn("_hash", F.expr(hash_expr))
        .join(bloom_filter, might_contain, "left_semi")
        .drop("_hash")
    )
