"""Versioned job output: plain Parquet or text directories plus a numbered manifest.

Every write goes to a new directory, and a version is committed by writing its manifest. As a
result, tables published together become visible atomically, an interrupted run leaves the previous
version intact, and a rerun replaces an output without deleting anything::

    out/_versions/00000002.json
    out/item_group/00000002-5f1c09ab/part-00000-....parquet

A store does not support concurrent writers.
"""

from __future__ import annotations

import copy
import json
import re
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from anaquel.buckets import BUCKET_COLUMN, cluster_by_bucket, build_bucket_predicate
from anaquel.filesystem import Folder
from anaquel.operators.joins import semi_join, bloom_prefilter
from anaquel.session import run_concurrently

# This many directories of one generation are compacted into one of the next, so the number of
# directories to read grows only logarithmically with the number of appends and upserts.
_FOLDERS_PER_GENERATION = 8

_PART_PATTERN = re.compile(r".+/(\d{8})-[0-9a-f]{8}")


@dataclass(frozen=True)
class Replace:
    """Overwrite the table with ``rows``. Passing a plain DataFrame is equivalent.

    ``found_by``, here and in Append and Upsert, clusters these rows and all later additions so that
    :meth:`Store.read` can look up a few values of those columns without a full table scan.
    """

    rows: DataFrame
    partition_by: Sequence[str] = ()
    found_by: Sequence[str] = ()


@dataclass(frozen=True)
class Append:
    """Append ``rows`` to the table, leaving existing files in place. Missing columns are null."""

    rows: DataFrame
    found_by: Sequence[str] = ()


@dataclass(frozen=True)
class Upsert:
    """Upsert ``rows``, replacing existing rows with the same non-null ``key``.

    Existing rows for the keys in ``cleared`` are deleted even if ``rows`` has no replacement.
    """

    rows: DataFrame
    key: Sequence[str]
    cleared: DataFrame | None = None
    found_by: Sequence[str] = ()


@dataclass(frozen=True)
class Export:
    """Export files for external consumers. ``write`` is called with a new directory to write to."""

    write: Callable[[str], None]


Output = DataFrame | Replace | Append | Upsert | Export
Step = Mapping[str, Output] | Callable[["Store"], Mapping[str, Output]]


def build_sequential_steps(outputs: Mapping[str, Output]) -> list[dict[str, Output]]:
    """Build :meth:`Store.publish` steps that write outputs in order, e.g. parent tables first."""
    return [{name: output} for name, output in outputs.items()]


class Store:
    """Reads the latest version in ``location`` as of opening, and publishes new versions.

    ``base`` is recorded as the fallback location for tables missing from this store.
    """

    def __init__(self, spark: SparkSession, location: str, base: str | None = None):
        self.spark = spark
        self.folder = Folder(spark, location)
        manifests = [
            name for name in self.folder.names("_versions") if name.endswith(".json")
        ]
        self._manifest = self._manifest_of(int(manifests[-1][:8]) if manifests else 0)
        self.base = base or self._manifest["base"]

    @property
    def version(self) -> int:
        return self._manifest["version"]

    @property
    def progress(self) -> Mapping[str, object]:
        """Metadata committed by the writer, such as the last micro-batch applied."""
        return self._manifest["progress"]

    @property
    def names(self) -> list[str]:
        return sorted(self._manifest["outputs"])

    def __contains__(self, name: str) -> bool:
        return name in self._manifest["outputs"]

    def paths(self, name: str) -> list[str]:
        """Return an output's current data directories. An export has exactly one."""
        return [
            self.folder.path(part)
            for part, _ in self._manifest["outputs"][name]["parts"]
        ]

    def edition(self, name: str | None = None) -> str:
        """Return an ID for the version that last wrote ``name``, or the next version if omitted."""
        version = (
            int(_PART_PATTERN.fullmatch(self.paths(name)[-1])[1])
            if name
            else self.version + 1
        )
        return f"{self.folder.location}@{version}"

    def addition(self, name: str, rows: DataFrame) -> Append | Upsert:
        """Wrap rows with new keys in an Upsert if the table is keyed, or an Append otherwise."""
        key = self._manifest["outputs"].get(name, {}).get("key")
        return Upsert(rows, key) if key else Append(rows)

    def unused_paths(self) -> list[str]:
        """List directories left by old versions and interrupted runs, for retention cleanup."""
        active_paths = {path for name in self.names for path in self.paths(name)}
        entries = (
            f"{name}/{part}"
            for name in self.folder.names("")
            for part in self.folder.names(name)
        )
        part_paths = (
            self.folder.path(part) for part in entries if _PART_PATTERN.fullmatch(part)
        )
        return [path for path in part_paths if path not in active_paths]

    def read(self, name: str, matching: DataFrame | None = None) -> DataFrame:
        """Read a table, optionally semi-joined to ``matching`` on that DataFrame's columns.

        Rows are filtered before upserts are resolved, so those columns must be immutable per key.
        """
        entry = self._manifest["outputs"][name]
        df = self._read_parts(entry, entry["parts"], matching)
        if entry["key"]:
            df = df.filter("_cleared IS NULL").drop("_version", "_cleared")
        return df

    def revisions(self, name: str) -> DataFrame:
        """Read a table without a shuffle, including superseded rows that are still stored.

        _is_new flags the rows from the latest upsert.
        """
        schema = _parse_schema(self._manifest["outputs"][name])
        paths = self.paths(name)
        schema.add("_version", "long").add("_cleared", "boolean")
        df = self.spark.read.schema(schema).parquet(*paths).filter("_cleared IS NULL")
        is_new = F.col("_version").eqNullSafe(
            int(_PART_PATTERN.fullmatch(paths[-1])[1])
        )
        return df.withColumn("_is_new", is_new).drop("_version", "_cleared")

    def publish(self, *steps: Step, progress: Mapping | None = None) -> None:
        """Run the steps in order, writing each step's outputs concurrently, then commit atomically.

        A step may be a callable, which receives the store with earlier steps' writes applied.
        """
        version = self.version + 1
        outputs = dict(self._manifest["outputs"])
        staged_store = copy.copy(self)
        staged_store._manifest = {**self._manifest, "outputs": outputs}

        def write_output(named_output: tuple[str, Output]) -> tuple[str, dict]:
            name, output = named_output
            return name, self._write(name, output, outputs.get(name), version)

        for step in steps:
            step_outputs = step(staged_store) if callable(step) else step
            outputs.update(
                run_concurrently(self.spark, write_output, step_outputs.items())
            )
        self._reveal(outputs, progress)

    def revert(
        self, names: Sequence[str], version: int, progress: Mapping | None = None
    ) -> None:
        """Restore the named outputs to ``version`` in a new commit, dropping any absent from it."""
        previous = self._manifest_of(version)["outputs"]
        unchanged = {
            name: self._manifest["outputs"][name]
            for name in self.names
            if name not in names
        }
        self._reveal(
            unchanged | {name: previous[name] for name in names if name in previous},
            progress,
        )

    def _manifest_of(self, version: int) -> dict:
        if not version:
            return {"version": 0, "base": None, "progress": {}, "outputs": {}}
        return json.loads(self.folder.read_text(f"_versions/{version:08d}.json"))

    def _reveal(self, outputs: dict, progress: Mapping | None) -> None:
        version = self.version + 1
        manifest = {
            "version": version,
            "base": self.base,
            "progress": {**self.progress, **(progress or {})},
            "outputs": outputs,
        }
        self.folder.create_text(
            f"_versions/{version:08d}.json", json.dumps(manifest, indent=1)
        )
        self._manifest = manifest

    def _write(
        self, name: str, output: Output, previous_entry: dict | None, version: int
    ) -> dict:
        part = _new_part_path(name, version)
        path = self.folder.path(part)
        if isinstance(output, DataFrame):
            output = Replace(output)
        if isinstance(output, Export):
            output.write(path)
            return {"parts": [(part, None)]}
        if isinstance(output, Replace):
            entry = _entry(output, None)
            partition_cols = list(output.partition_by) or None
            _apply_clustering(output.rows, entry).write.parquet(
                path, partitionBy=partition_cols
            )
            return {**entry, "parts": [(part, None)]}

        entry = _entry(output, previous_entry)
        df = output.rows
        if isinstance(output, Upsert):
            entry["key"] = list(output.key)
            if output.cleared is not None:
                tombstones = output.cleared.select(
                    *output.key, F.lit(True).alias("_cleared")
                )
                df = df.unionByName(tombstones, allowMissingColumns=True)
            df = df.withColumn("_version", F.lit(version).cast("long"))
        if previous_entry and previous_entry["key"] not in ([], entry["key"]):
            raise ValueError(
                f"{name} is keyed by {previous_entry['key']}; upsert it by that key"
            )
        _apply_clustering(df, entry).write.parquet(path)
        parts = [*(previous_entry["parts"] if previous_entry else []), (part, 0)]
        return {**entry, "parts": self._compact(name, entry, parts, version)}

    def _compact(self, name: str, entry: dict, parts: list, version: int) -> list:
        older_parts = parts[:-_FOLDERS_PER_GENERATION]
        recent_parts = parts[-_FOLDERS_PER_GENERATION:]
        generation = parts[-1][1]
        if [g for _, g in recent_parts] != [generation] * _FOLDERS_PER_GENERATION:
            return parts
        compacted_part = _new_part_path(name, version)
        _apply_clustering(self._read_parts(entry, recent_parts), entry).write.parquet(
            self.folder.path(compacted_part)
        )
        return self._compact(
            name, entry, [*older_parts, (compacted_part, generation + 1)], version
        )

    def _read_parts(
        self, entry: dict, parts: list, matching: DataFrame | None = None
    ) -> DataFrame:
        schema = _parse_schema(entry)
        key = entry["key"]
        cluster_cols = entry.get("found_by")
        if key:
            schema.add("_version", "long").add("_cleared", "boolean")
        bucket_predicate = None
        if (
            cluster_cols
            and matching is not None
            and set(cluster_cols) <= set(matching.columns)
        ):
            schema.add(BUCKET_COLUMN, "integer")
            bucket_predicate = build_bucket_predicate(matching, cluster_cols)

        def scan(paths: list[str]) -> DataFrame:
            df = self.spark.read.schema(schema).parquet(*paths)
            if matching is None:
                return df
            join_keys = matching.columns
            df = (
                df.filter(bucket_predicate).drop(BUCKET_COLUMN)
                if bucket_predicate
                else bloom_prefilter(df, matching, join_keys)
            )
            return semi_join(df, matching, join_keys)

        paths = [self.folder.path(part) for part, _ in parts]
        if not key or len(paths) == 1:
            return scan(paths)
        all_rows, updates = scan(paths), scan(paths[1:])
        key_condition = " AND ".join(f"row.{column} = later.{column}" for column in key)
        is_superseded = F.expr(
            f"{key_condition} AND coalesce(row._version, 0) < later._version"
        )
        return all_rows.alias("row").join(
            updates.alias("later"), is_superseded, "left_anti"
        )


def _entry(output: Replace | Append | Upsert, previous_entry: dict | None) -> dict:
    """Build a table's manifest entry. Appends and upserts keep existing columns and clustering."""
    fields = [
        *(_parse_schema(previous_entry) if previous_entry else []),
        *output.rows.schema,
    ]
    schema = StructType(list({field.name: field for field in fields}.values()))
    cluster_cols = (previous_entry or {}).get("found_by") or list(output.found_by)
    return {"schema": schema.json(), "key": [], "found_by": cluster_cols}


def _parse_schema(entry: dict) -> StructType:
    return StructType.fromJson(json.loads(entry["schema"]))


def _apply_clustering(rows: DataFrame, entry: dict) -> DataFrame:
    return cluster_by_bucket(rows, entry["found_by"]) if entry["found_by"] else rows


def _new_part_path(name: str, version: int) -> str:
    return f"{name}/{version:08d}-{uuid.uuid4().hex[:8]}"
