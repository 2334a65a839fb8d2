"""Materialize intermediate results to shared storage so they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from urllib.parse import urlparse

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from anaquel.filesystem import TemporaryFolder
from anaquel.session import is_local

_CLEANUP_STACK: ContextVar[ExitStack] = ContextVar("cleanup")


def shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    current_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None) or current_dir
    if not checkpoint_dir:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="anaquel-")
    if not current_dir or urlparse(checkpoint_dir).path.rstrip("/") not in current_dir:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_output_dir(spark: SparkSession) -> str:
    """Return a unique path in the shared directory for a job with no configured output path."""
    return f"{shared_dir(spark)}/anaquel-out-{uuid.uuid4().hex}"


def pin(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` so all downstream reads see the same values, partitions and order."""
    shared_dir(rows.sparkSession)
    # Spark can fail to plan a union directly over a checkpoint that is used twice. The dummy column
    # forces a projection between the union and the checkpoint.
    return (
        rows.withColumn("_spare", F.lit(None).cast("int")).checkpoint().drop("_spare")
    )


def pin_table(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Materialize ``rows`` as a temporary Parquet table.

    More expensive than :func:`pin` for small inputs, but enables column pruning and gives the
    optimizer the actual size instead of an estimate compounded across upstream joins.
    """
    spark = rows.sparkSession
    temp_dir = TemporaryFolder(spark, shared_dir(spark))
    if (cleanup := _CLEANUP_STACK.get(None)) is not None:
        cleanup.callback(temp_dir.discard)
    rows.write.parquet(temp_dir.path("rows"), partitionBy=list(partition_by) or None)
    return spark.read.schema(rows.schema).parquet(temp_dir.path("rows"))


@contextmanager
def short_lived_tables() -> Iterator[None]:
    """Delete a block's or function's temporary tables on exit, not at application shutdown."""
    with ExitStack() as cleanup:
        cleanup.callback(_CLEANUP_STACK.reset, _CLEANUP_STACK.set(cleanup))
        yield


def pin_measured(
    rows: DataFrame, *measures: str, using: Callable[[DataFrame], DataFrame] = pin
) -> tuple:
    """Materialize ``rows`` and evaluate SQL aggregates over them in the same pass.

    Returns the materialized DataFrame followed by the value of each aggregate in ``measures``.
    """
    observation = Observation()
    metric_cols = [F.expr(f"{measure} AS m{i}") for i, measure in enumerate(measures)]
    materialized_df = using(rows.observe(observation, *metric_cols))
    metrics = observation.get
    return materialized_df, *(metrics[f"m{i}"] for i in range(len(measures)))
