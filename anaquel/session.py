"""Spark session helpers and tuning settings. Job results do not depend on these settings."""

from __future__ import annotations

import re
import warnings
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Skew detection uses shuffle size, and a hot key's similar rows compress unusually well.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    # Above 2,000 partitions Spark averages shuffle block sizes, which would hide a hot key.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Iterative and streaming jobs reuse more than the 100 compiled stages cached by default.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by ``settings``."""
    builder = SparkSession.builder.appName("anaquel")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def warn_if_skew_unhandled(spark: SparkSession) -> None:
    """Warn if AQE skew join handling is disabled, which leaves each hot key in a single task."""
    required = ("spark.sql.adaptive.enabled", "spark.sql.adaptive.skewJoin.enabled")
    if disabled := [
        name for name in required if spark.conf.get(name).lower() != "true"
    ]:
        warnings.warn(
            f"joins cannot split hot keys without {' and '.join(disabled)}",
            stacklevel=2,
        )


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return bool(re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master))


def run_concurrently(spark: SparkSession, func: Callable, inputs: Iterable) -> list:
    """Apply ``func`` to each input, submitting the Spark jobs concurrently to avoid idle cores."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(func), item
            )
            for item in inputs
        ]
    return [future.result() for future in futures]


@contextmanager
def with_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply session settings, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
