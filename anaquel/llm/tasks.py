"""Helpers for running NumPy code over a corpus: Arrow UDF wrappers and size-checked broadcasts."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from anaquel.llm.arrays import bounded_slices
from anaquel.scratch import pin_measured, pin_table

MAX_SHARED_BYTES = 256 << 20
MAX_BROADCAST_IDS = 2_000_000

BATCH_BYTES = 6 << 20
_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

# Small enough for the arrays derived from one text slice to fit in the CPU cache.
SLICE_BYTES = 256 << 10

# Per-row overhead, so that a slice of empty texts is also bounded.
_ROW_BYTES = 64

Columns = Mapping[str, Iterable]


def whole_text(name: str = "text") -> Column:
    """Return a text column as valid UTF-8, with nulls replaced by empty strings."""
    return F.coalesce(F.make_valid_utf8(F.col(name).cast("string")), F.lit("")).alias(
        name
    )


def text_digest() -> Column:
    """Return the SHA-256 digest of the text, used to detect exact duplicates."""
    return F.unhex(F.sha2(whole_text(), 256))


def text_slices(*texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Split rows into contiguous slices of about ``limit`` bytes of text each."""
    sizes = sum(
        pc.binary_length(column).to_numpy().astype(np.int64) for column in texts
    )
    return bounded_slices(sizes + _ROW_BYTES, limit)


def ddl_to_arrow_schema(columns: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(columns))


def n_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def temp_column_name(rows: DataFrame, suffix: str) -> str:
    """Return a temporary column name that cannot collide with an existing column."""
    return "_" * max(map(len, rows.columns)) + suffix


def annotate(
    docs: DataFrame, func: Callable[[pa.Array], Columns], columns: str
) -> DataFrame:
    """Add or replace ``columns`` by applying ``func`` to slices of the text column.

    Only the text is sent to Python workers, and no shuffle is needed.
    """
    _set_default_batch_limit(docs.sparkSession)
    schema = ddl_to_arrow_schema(columns)

    def apply_to_slices(texts: pa.Array) -> pa.Array:
        _use_system_memory_pool()
        results = (func(texts[row_slice]) for row_slice in text_slices(texts))
        batches = [pa.record_batch(result, schema=schema) for result in results]
        return pa.concat_batches(batches).to_struct_array()

    # Mark the UDF nondeterministic, or Spark would inline it into a later filter and run it twice.
    udf = F.arrow_udf(apply_to_slices, StructType.fromDDL(columns)).asNondeterministic()
    temp_col = temp_column_name(docs, "result")
    annotated = docs.withColumn(temp_col, udf(whole_text()))
    return annotated.withColumns(
        {name: F.col(temp_col)[name] for name in schema.names}
    ).drop(temp_col)


def map_batches(
    rows: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[Columns]],
    columns: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields mappings of column names to values."""
    _set_default_batch_limit(rows.sparkSession)
    schema = ddl_to_arrow_schema(columns)

    def apply_func(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _use_system_memory_pool()
        return (pa.record_batch(result, schema=schema) for result in func(batches))

    return rows.mapInArrow(apply_func, columns)


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    func: Callable[..., Columns],
    columns: str,
    beside: DataFrame | None = None,
) -> DataFrame:
    """Run ``applyInArrow`` on groups of bounded size, cogrouped with ``beside`` if provided.

    Uses all shuffle partitions because the work is compute-heavy relative to the data size.
    """
    _set_default_batch_limit(rows.sparkSession)
    schema = ddl_to_arrow_schema(columns)

    def apply_func(*tables: pa.Table) -> pa.Table:
        _use_system_memory_pool()
        return pa.table(func(*tables), schema=schema)

    def group_by_keys(df: DataFrame) -> GroupedData:
        return df.repartition(n_partitions(df), *keys).groupBy(*keys)

    if beside is None:
        return group_by_keys(rows).applyInArrow(
            lambda table: apply_func(table), columns
        )
    return (
        group_by_keys(rows)
        .cogroup(group_by_keys(beside))
        .applyInArrow(lambda a, b: apply_func(a, b), columns)
    )


def _set_default_batch_limit(spark: SparkSession) -> None:
    """Set the Arrow batch size limit if it is unset, since each batch has several off-heap copies."""
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, BATCH_BYTES)


def _use_system_memory_pool() -> None:
    """Use the system allocator. Arrow's default retains freed memory on top of what NumPy's does."""
    pa.set_memory_pool(pa.system_memory_pool())


class _PickledValue:
    """A cloudpickle wrapper that unpickles to the wrapped value.

    Needed because Spark broadcasts cannot serialize classes by value.
    """

    def __init__(self, value):
        self.content = cloudpickle.dumps(value)

    def __reduce__(self):
        return pickle.loads, (self.content,)


def share(spark: SparkSession, value) -> Broadcast:
    """Broadcast a model or index, raising if its serialized size exceeds ``MAX_SHARED_BYTES``."""
    pickled = _PickledValue(value)
    if len(pickled.content) > MAX_SHARED_BYTES:
        raise ValueError(
            f"{len(pickled.content):,} bytes are too many to send to every executor"
        )
    return spark.sparkContext.broadcast(pickled)


def filter_by_ids(rows: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Semi or anti join on one integer key. Small id sets are broadcast to avoid a shuffle."""
    ids, n_ids = pin_measured(ids, "count(*)", using=pin_table)
    return rows.join(
        F.broadcast(ids) if n_ids <= MAX_BROADCAST_IDS else ids, ids.columns, how
    )


def collect_training_sample(
    rows: DataFrame,
    key: Sequence[str],
    limit: int,
    preprocess: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> pa.Table:
    """Collect the ``limit`` rows with the lowest hash of ``key``, regardless of partitioning or order.

    A map-side filter drops nearly all other rows. ``preprocess`` is applied to the remaining
    candidates so that only compact examples are sent over the network.
    """
    normalized_hash = F.pmod(F.xxhash64(*key), F.lit(1 << 53)) / (1 << 53)
    candidates = preprocess(
        rows.where(normalized_hash < (1.2 * limit + 100) / max(rows.count(), 1))
    )
    return (
        candidates.orderBy(normalized_hash, *candidates.columns).limit(limit).toArrow()
    )
