"""Hash-bucket clustering for key lookups without a full table scan.

Rows are sorted by a hash bucket of the key, which is stored as a column. Lookups filter on that
column, so Parquet statistics can prune the files, row groups and pages of all other buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKET_COLUMN = "_bucket"

_N_BUCKETS = 1 << 20

# Parquet evaluates OR-ed equality predicates per page, but an IN list only per row group.
MAX_ALTERNATIVES = 256

# Lookups with more buckets than this fall back to a full scan.
_MAX_LISTED_BUCKETS = 20_000


def cluster_by_bucket(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Add the bucket column, then range-partition and sort by it. Hot keys span partitions."""
    hashable_columns = [name for name, dtype in df.dtypes if "map<" not in dtype]
    return df.withColumn(BUCKET_COLUMN, F.expr(_bucket_expr(key_columns))).orderBy(
        BUCKET_COLUMN, F.hash(*hashable_columns)
    )


def build_bucket_predicate(keys_df: DataFrame, key_columns: Sequence[str]) -> str:
    """Build a SQL predicate matching the buckets of the given keys and all unclustered rows."""
    buckets_df = keys_df.selectExpr(
        f"{_bucket_expr(key_columns)} AS {BUCKET_COLUMN}"
    ).distinct()
    buckets = [
        str(bucket) for (bucket,) in buckets_df.limit(_MAX_LISTED_BUCKETS + 1).collect()
    ]
    if len(buckets) > _MAX_LISTED_BUCKETS:
        return "true"
    if len(buckets) > MAX_ALTERNATIVES:
        return f"{BUCKET_COLUMN} IS NULL OR {BUCKET_COLUMN} IN ({', '.join(buckets)})"
    return " OR ".join(
        [
            f"{BUCKET_COLUMN} IS NULL",
            *(f"{BUCKET_COLUMN} = {bucket}" for bucket in buckets),
        ]
    )


def _bucket_expr(key_columns: Sequence[str]) -> str:
    # Cast to string so the hash does not depend on the key's integer type.
    return f"pmod(hash({', '.join(f'string(`{column}`)' for column in key_columns)}), {_N_BUCKETS})"
