"""Reads a job's input tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from anaquel.schemas import TABLES
from anaquel.scratch import new_output_dir
from anaquel.session import warn_if_skew_unhandled
from anaquel.sources import catalog_csv
from anaquel.sources.landing import read_files
from anaquel.store import Output, Store

CHANGE_FEED_TABLES = ("hierarchy_changes", "location_changes")


class Tables:
    """Looks up tables by name in a directory of ``<name>.parquet`` entries or another job's output.

    An output directory serves the tables published or placed there and falls back to its job's
    input directory for the rest, so jobs can be chained. Change feeds are read from
    ``changes_dir`` if given. The landing table may be replaced by a ``source_files``
    subdirectory containing the raw files.
    """

    def __init__(
        self, spark: SparkSession, location: str, changes_dir: str | None = None
    ):
        warn_if_skew_unhandled(spark)
        self.spark = spark
        self._store = Store(spark, location)
        self._changes = Tables(spark, changes_dir) if changes_dir else None
        self.location = self._store.folder.location

    @classmethod
    def of(cls, store: Store) -> Tables:
        """Create an instance backed by an already open store."""
        tables = cls(store.spark, store.folder.location)
        tables._store = store
        return tables

    def __getitem__(self, name: str) -> DataFrame:
        """Read a table with only its declared columns."""
        return self._holder(name)._read(name, TABLES[name])

    def __contains__(self, name: str) -> bool:
        return self._holder(name)._has(name)

    def stored(self, name: str) -> DataFrame:
        """Read a table including any undeclared columns. Use this when rewriting a table."""
        source = self._holder(name)
        fields = [*source._read(name).schema, *TABLES.get(name, [])]
        return source._read(
            name, StructType(list({f.name: f for f in fields}.values()))
        )

    def catalog_lines(self) -> DataFrame:
        """Read the raw catalog files as lines. Files in a landing directory have no size limit."""
        if landing_dir := self._holder("source_files")._landing_folder():
            return catalog_csv.read_catalog_lines(self.spark, landing_dir)
        return catalog_csv.catalog_lines(self["source_files"])

    def edition(self, name: str) -> str:
        """Return a fingerprint that changes when the table is rewritten or gains or loses files."""
        source = self._holder(name)
        if name in source._store:
            return source._store.edition(name)
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        digest_sql = (
            "hex(coalesce(bit_xor(xxhash64(path, length, modificationTime)), 0))"
        )
        return reader.load(source._path(name)).selectExpr(digest_sql).first()[0]

    def derived(self, name: str, origin: list) -> DataFrame | None:
        """Return a published table if its recorded ``<name>_origin`` is ``origin``, else None."""
        store = self._holder(name)._store
        return (
            store.read(name) if store.progress.get(f"{name}_origin") == origin else None
        )

    def output(self, out_dir: str | None) -> Store:
        """Open the store for results computed from these tables, possibly in the same directory."""
        store = Store(self.spark, out_dir or new_output_dir(self.spark))
        if store.folder.location not in self._lineage():
            store.base = self.location
        return store

    def copies_for(self, store: Store, *names: str) -> dict[str, DataFrame]:
        """Return the named tables that must be copied to ``store`` before it can append to them."""
        in_place = store.folder.location == self.location
        return {
            name: self.stored(name)
            for name in names
            if not (in_place and name in store)
        }

    def extended(self, store: Store, **new_rows: DataFrame) -> list[dict[str, Output]]:
        """Build two :meth:`Store.publish` steps that append to tables, creating missing ones."""
        existing = [name for name in new_rows if name in self]
        appends = {name: store.addition(name, new_rows[name]) for name in existing}
        return [self.copies_for(store, *existing), new_rows | appends]

    def _holder(self, name: str) -> Tables:
        if name in CHANGE_FEED_TABLES and self._changes:
            return self._changes._holder(name)
        if self._store.base in (None, self.location) or self._has(name):
            return self
        return Tables(self.spark, self._store.base)._holder(name)

    def _has(self, name: str) -> bool:
        return name in self._store or self._store.folder.exists(self._entry(name))

    def _entry(self, name: str) -> str:
        is_landing_dir = name == "source_files" and self._store.folder.exists(name)
        return name if is_landing_dir else f"{name}.parquet"

    def _path(self, name: str) -> str:
        return self._store.folder.path(self._entry(name))

    def _landing_folder(self) -> str | None:
        path = self._path("source_files")
        return (
            None if "source_files" in self._store or path.endswith(".parquet") else path
        )

    def _read(self, name: str, schema: StructType | None = None) -> DataFrame:
        if name in self._store:
            return (
                self._store.read(name).to(schema) if schema else self._store.read(name)
            )
        if name == "source_files" and self._landing_folder():
            return read_files(self.spark, self._path(name))
        return self.spark.read.load(
            self._path(name), "parquet", schema, mergeSchema=True
        )

    def _lineage(self) -> list[str]:
        base = self._store.base
        return [self.location, *(Tables(self.spark, base)._lineage() if base else [])]
