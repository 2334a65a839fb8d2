"""Common DataFrame helpers shared across jobs."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from anaquel.operators.joins import Keys, key_list


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def quoted_col(name: str) -> Column:
    """Return the column with this exact name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def project(rows: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Select and rename the columns in ``mapping``, in mapping order."""
    return rows.select(*mapping).toDF(*mapping.values())


def with_defaults(rows: DataFrame, **defaults: Column) -> DataFrame:
    """Add missing columns with default values. Existing columns are unchanged, including nulls."""
    missing = {
        name: value for name, value in defaults.items() if name not in rows.columns
    }
    return rows.withColumns(missing)


def update_where(
    rows: DataFrame, condition: Column, **values: Column | object
) -> DataFrame:
    """Update columns in rows matching ``condition``. All expressions read the pre-update values."""
    updates = {
        name: F.when(condition, value).otherwise(F.col(name))
        for name, value in values.items()
    }
    return rows.withColumns(updates)


def nulls_last(*columns: str) -> list[str]:
    """Return sort expressions for :func:`first_per_key` that order nulls last."""
    return [expr for column in columns for expr in (f"({column}) IS NULL", column)]


def descending_time_key(timestamp_col: str) -> str:
    """Return a sort expression that orders a TIMESTAMP_NTZ column from newest to oldest."""
    return f"TIMESTAMP_NTZ '1970-01-01' - {timestamp_col}"


def first_per_key(
    rows: DataFrame, keys: Keys, order: Sequence[str], *more: Column
) -> DataFrame:
    """Return the first row per key by the SQL expressions ``order``, plus the aggregates ``more``.

    Uses an aggregation instead of a window so that each task shuffles only one row for a hot key.
    """
    keys = key_list(keys)
    value_cols = [name for name in rows.columns if name not in keys]
    fields = [
        expr if expr in value_cols else f"{expr} AS _order_{i}"
        for i, expr in enumerate(order)
    ]
    fields += [name for name in value_cols if name not in order]
    first_rows = rows.groupBy(*keys).agg(
        F.expr(f"min(struct({', '.join(fields)})) AS _first"), *more
    )
    values = (f"_first.{name}" for name in value_cols)
    return first_rows.selectExpr(*keys, *values, *first_rows.columns[len(keys) + 1 :])


def row_differences(
    before: Mapping[str, DataFrame], after: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the final n_rows and the added, removed and changed row counts per table_name.

    Each table's first column is its key. Rows with duplicate keys, including null, are matched so
    as to minimize the number of differences.
    """
    json_options = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}

    def hash_rows(name: str, rows: DataFrame, sign: int) -> DataFrame:
        row_hash = F.unhex(F.sha2(F.to_json(F.struct("*"), json_options), 256))
        return rows.select(
            F.lit(name), rows[0], row_hash, F.lit(sign), F.lit(int(sign > 0))
        )

    hashed_tables = [
        hash_rows(name, before[name], -1).union(hash_rows(name, after[name], 1))
        for name in after
    ]
    rows = reduce(DataFrame.union, hashed_tables).toDF(
        "table_name", "key", "content", "gain", "n_rows"
    )
    sums = [F.sum(name).alias(name) for name in ("gain", "n_rows")]
    by_content = rows.groupBy("table_name", "key", "content").agg(*sums)
    n_new = F.expr("sum(greatest(gain, 0)) AS n_new")
    by_key = by_content.groupBy("table_name", "key").agg(*sums, n_new)
    table_names = (
        rows.sparkSession.sql("SELECT 1")
        .select(F.explode(F.lit([*after])))
        .toDF("table_name")
    )
    return (
        union_by_name([by_key, table_names])
        .fillna(0)
        .groupBy("table_name")
        .agg(
            F.expr("sum(n_rows) AS n_rows"),
            F.expr("sum(greatest(gain, 0)) AS n_added"),
            F.expr("sum(greatest(-gain, 0)) AS n_removed"),
            F.expr("sum(n_new - greatest(gain, 0)) AS n_changed"),
        )
    )


def ensure_min_parallelism(rows: DataFrame, key: str) -> DataFrame:
    """Repartition by ``key`` if the input has too few files to use all cores.

    Intended for work that costs far more per row than the scan. Large tables are not repartitioned.
    """
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    n_splits = rows.rdd.getNumPartitions()
    # The split count overstates parallelism for files: only one split per row group is non-empty.
    if (len(rows.inputFiles()) or n_splits) >= n_cores or n_splits > 2 * n_cores:
        return rows
    return rows.repartition(max(n_cores, n_splits), key)


def force_repartition(rows: DataFrame, key: str) -> DataFrame:
    """Repartition across all shuffle partitions before a row explosion or an expensive step.

    Adaptive query execution would coalesce partitions by current size, ignoring downstream cost.
    The key is hashed so that Spark does not treat this as redundant with an aggregation's shuffle.
    """
    n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(n_partitions, F.xxhash64(key))
