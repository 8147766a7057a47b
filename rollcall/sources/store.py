"""A store of Parquet tables with a versioned catalog.

A table starts out as `<store>/<name>.parquet`. Jobs never modify files in place. They write new
folders, then commit a small catalog file listing each table's current folders. Commits are
therefore atomic across tables, and a job that fails before committing has no visible effect and
can safely be rerun. A store supports one writer at a time.
"""

from __future__ import annotations

import hashlib
import json
import logging
import re
import threading
import uuid
from collections import defaultdict
from collections.abc import Iterable, Mapping
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, regexp_extract

from rollcall.frames import create_local_dataframe, union_all
from rollcall.session import run_concurrently, tuned_for_wide_rows
from rollcall.sources.files import HadoopFileSystem, escape_glob
from rollcall.sources.scratch import scratch_location
from rollcall.tables import ALL_TABLES, BASE_TABLES, DWELLING_KEY, Table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CatalogEntry:
    """Catalog metadata for a table: its definition, data folders and already applied inputs.

    `retired` lists the files in these folders that a rewrite has superseded, by `relative_file_path`.
    """

    name: str
    schema: str
    required: list[str] = field(default_factory=list)
    key: list[str] = field(default_factory=list)
    parent: str | None = None
    folders: list[str] = field(default_factory=list)
    applied: list[str] = field(default_factory=list)
    retired: list[str] = field(default_factory=list)

    @classmethod
    def empty(cls, table: Table) -> CatalogEntry:
        return cls(
            table.name,
            table.schema,
            table.required,
            table.key,
            table.parent and table.parent.name,
        )

    @classmethod
    def like(cls, name: str, df: DataFrame) -> CatalogEntry:
        """Create an entry for an empty table with the schema of `df`."""
        return cls(name, df.schema.toNullable().toDDL())

    def holding(self, folders: list[str]) -> CatalogEntry:
        """Return a copy that references only the given folders."""
        return replace(self, folders=folders)

    def plus(self, other: CatalogEntry) -> CatalogEntry:
        """Return a copy with another entry's folders appended."""
        return self.holding(self.folders + other.folders)

    def without(self, folders: list[str]) -> CatalogEntry:
        """Return a copy without the given folders. Their files are not deleted."""
        return self.holding(
            [folder for folder in self.folders if folder not in folders]
        )

    def after(self, *inputs: str) -> CatalogEntry:
        """Return a copy with these inputs marked as applied, so that a rerun can skip them."""
        return replace(self, applied=[*self.applied, *inputs])


def wave_of(folder: str) -> int | None:
    """Parse the survey wave from a folder path, or return None if it isn't an `anio` partition."""
    match = re.search(r"/anio=(-?\d+)$", folder)
    return int(match[1]) if match else None


def relative_file_path() -> Column:
    """Return each row's source file name with its partition folders. The value is stable if the store moves."""
    return regexp_extract("_metadata.file_path", "/((?:[^/=]*+=[^/]*+/)*+[^/]*+)$", 1)


class Store:
    """A snapshot of the tables at a location, as of when this instance was opened or last published."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self._files = HadoopFileSystem(spark)
        self.location = self._files.absolute(str(location))
        self._publishing = threading.Lock()
        self._version = 0
        self._entries: dict[str, CatalogEntry] = {}
        self._read_catalog()

    @classmethod
    def at(cls, spark: SparkSession, location: str | None) -> Store:
        """Open the store at `location`, or a new scratch store for a dry run if no location is given."""
        return cls(spark, location or scratch_location(spark, "store"))

    def writing_to(self, target: str | None) -> Store:
        """Return the target store for changes to this store's tables.

        If `target` is this store's location, changes apply to this store. Any other target (scratch space
        if None) keeps its existing tables and inherits the rest from this store without copying data.
        """
        store = Store.at(self.spark, target)
        shared = [
            table for table in BASE_TABLES if self.has(table) and store.has(table)
        ]
        if changed := [
            table.name for table in shared if store.entry(table) != self.entry(table)
        ]:
            log.warning(
                "%s goes on with its own %s, not those of %s",
                store.location,
                ", ".join(changed),
                self.location,
            )
        for table in (*ALL_TABLES, *self._entries):
            if self.has(table) and not store.has(table):
                inherited = self.entry(table)
                store._entries[inherited.name] = inherited
        return store

    def has(self, table: Table | str) -> bool:
        name = table if isinstance(table, str) else table.name
        return name in self._entries or self._files.exists(
            f"{self.location}/{name}.parquet"
        )

    def entry(self, table: Table | str) -> CatalogEntry:
        """Return a table's current catalog entry, which is empty for a declared table that was never written."""
        name = table if isinstance(table, str) else table.name
        if name in self._entries:
            return self._entries[name]
        original_path = f"{self.location}/{name}.parquet"
        if isinstance(table, str):
            return CatalogEntry.like(
                name, self.spark.read.parquet(escape_glob(original_path))
            ).holding([original_path])
        return CatalogEntry.empty(table).holding(
            [original_path] if self.has(table) else []
        )

    def read(self, table: Table | str) -> DataFrame:
        """Read a table, using the declared schema for a `Table` and the stored schema for a table name."""
        if not self.has(table):
            raise FileNotFoundError(
                f"No table {getattr(table, 'name', table)} in {self.location}"
            )
        entry = self.entry(table)
        return self.scan(
            entry if isinstance(table, str) else replace(entry, schema=table.schema)
        )

    def versions(self, tables: Iterable[Table]) -> list[str]:
        """Return a version fingerprint for each table. Derived tables record these to detect staleness.

        Folders written by jobs are immutable, so their unique names identify them. An original
        `<name>.parquet` may be replaced manually, so it is identified by size and modification time.
        """

        def get_folder_id(folder: str) -> object:
            return (
                self._files.stamp(folder)
                if folder.endswith(".parquet")
                else folder.split("/")[-2:]
            )

        contents = {
            entry.name: [*map(get_folder_id, entry.folders), entry.retired]
            for entry in map(self.entry, tables)
        }
        return [
            f"{name} {hashlib.sha256(repr(parts).encode()).hexdigest()[:24]}"
            for name, parts in contents.items()
        ]

    def is_current(self, name: str, versions: list[str]) -> bool:
        """Return whether the table is in the catalog and was derived from exactly these `versions`."""
        return name in self._entries and self._entries[name].applied == versions

    def scan(self, entry: CatalogEntry, file_column: str | None = None) -> DataFrame:
        """Read an entry, optionally with a source file column. Uses one scan per wave so `anio` filters prune scans."""
        folders_by_wave = defaultdict(list)
        for folder in entry.folders:
            folders_by_wave[wave_of(folder)].append(escape_glob(folder))
        scans = []
        for wave, folders in folders_by_wave.items():
            df = self.spark.read.schema(entry.schema).parquet(*folders)
            df = (
                df.filter(~relative_file_path().isin(entry.retired))
                if entry.retired
                else df
            )
            df = df.withColumn(file_column, relative_file_path()) if file_column else df
            scans.append(df if wave is None else df.withColumn("anio", lit(wave)))
        return (
            union_all(scans)
            if scans
            else create_local_dataframe(self.spark, [], entry.schema)
        )

    def stage(self, table: Table | str, df: DataFrame) -> CatalogEntry:
        """Write `df` to new folders, partitioning survey data by wave. Readers don't see it until it is published."""
        entry = (
            CatalogEntry.like(table, df)
            if isinstance(table, str)
            else CatalogEntry.empty(table)
        )
        folder = f"{self.location}/{entry.name}/{uuid.uuid4().hex}"
        if not set(DWELLING_KEY) <= set(df.columns):
            df.write.parquet(folder)
            return entry.holding([folder])
        with tuned_for_wide_rows(df.sparkSession):
            df.write.partitionBy("anio").parquet(folder)
        return entry.holding(self._files.subfolders(folder))

    def stage_all(
        self, tables: Mapping[Table | str, DataFrame]
    ) -> dict[Table | str, CatalogEntry]:
        return run_concurrently(
            self.spark, lambda table: self.stage(table, tables[table]), tables
        )

    def extended(self, staged: CatalogEntry) -> CatalogEntry:
        """Return the table's current entry with the staged folders appended, or `staged` if the table is new."""
        return self.entry(staged.name).plus(staged) if self.has(staged.name) else staged

    def publish(self, *entries: CatalogEntry) -> None:
        """Atomically commit entries as a new catalog version. Fails if another writer committed it first."""
        with self._publishing:
            updated_entries = {
                **self._entries,
                **{entry.name: entry for entry in entries},
            }
            self._write_catalog(self._version + 1, updated_entries)
            self._version, self._entries = self._version + 1, updated_entries

    def save(self, tables: Mapping[Table | str, DataFrame]) -> None:
        """Write tables and publish them in a single commit, replacing any previous versions."""
        self.publish(*self.stage_all(tables).values())

    def unused_folders(self) -> list[str]:
        """List orphaned folders left by previous versions and interrupted jobs. They are never deleted automatically."""
        referenced = {
            path for entry in self._entries.values() for path in entry.folders
        }
        orphans = []
        for name in self._entries:
            for version in self._files.subfolders(f"{self.location}/{name}"):
                orphans += [
                    folder
                    for folder in self._files.subfolders(version) or [version]
                    if folder not in referenced
                ]
        return orphans

    def _read_catalog(self) -> None:
        folder = f"{self.location}/_catalog"
        catalog_files = [
            file.name
            for file in self._files.listing(folder)
            if file.name.endswith(".json")
        ]
        if not catalog_files:
            return
        catalog = json.loads(
            "".join(self._files.lines(f"{folder}/{catalog_files[-1]}"))
        )
        self._version = catalog["version"]
        for metadata in catalog["tables"]:
            folders = [
                _rebase(path, ".", self.location) for path in metadata["folders"]
            ]
            self._entries[metadata["name"]] = CatalogEntry(**metadata).holding(folders)

    def _write_catalog(self, version: int, entries: Mapping[str, CatalogEntry]) -> None:
        """Write a catalog version. Paths inside the store are saved as relative paths so the store can be moved."""
        tables = [
            asdict(
                entry.holding(
                    [_rebase(path, self.location, ".") for path in entry.folders]
                )
            )
            for entry in entries.values()
        ]
        catalog = {"version": version, "tables": tables}
        self._files.create(
            f"{self.location}/_catalog/{version:010d}.json", json.dumps(catalog)
        )


def _rebase(path: str, old_prefix: str, new_prefix: str) -> str:
    return (
        new_prefix + path.removeprefix(old_prefix)
        if f"{path}/".startswith(f"{old_prefix}/")
        else path
    )
