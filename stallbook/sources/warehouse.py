"""Warehouse storage layout and commit protocol, following the write-audit-publish pattern.

Rows are first written to a new Parquet folder that is not visible to readers. Once validated, the
folder is either appended to its table with a single rename, or published as a new table version.

    <root>/<layer>/<table>/appended/load=<id>/    rows appended to the table
    <root>/<layer>/<table>/load=<id>/             a full version of the table
    <root>/<layer>/_releases/<number>.json        manifest of the layer's current table versions

Files are never overwritten, so a failed job leaves the tables unchanged and a running query keeps
reading the snapshot it started with. Each layer supports one writing application at a time.
"""

from __future__ import annotations

import json
import threading
from collections.abc import Collection, Iterable, Mapping, Sequence
from functools import cache
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from stallbook.schema import LAYERS, Frames, Table
from stallbook.scratch import COMPRESSION, scratch_folder
from stallbook.session import run_concurrently, prepare_session, create_local_df
from stallbook.sources.exports import LazyFrames
from stallbook.sources.files import Files, escape_glob, new_id

APPENDED = "appended"


class Version(NamedTuple):
    """A table version: a list of folders or individual files, relative to the table's folder.

    ``inputs`` identifies the loads that the version was built from.
    """

    folders: Sequence[str]
    inputs: Sequence[str] = ()

    @classmethod
    def of_loads(cls, load_ids: Iterable[str]) -> Version:
        """Return a version containing only the given appended loads."""
        return cls([f"{APPENDED}/load={load_id}" for load_id in load_ids])


class Warehouse:
    """Tables stored under ``root``. Each layer maps to the SQL database ``prefix`` + layer."""

    def __init__(self, spark: SparkSession, root: str, prefix: str = "") -> None:
        prepare_session(spark)
        self.spark = spark
        self.files = Files(spark, root)
        self.root = self.files.qualified(root)
        self.prefix = prefix
        self._publishing = threading.Lock()

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in shared scratch storage, with a unique database prefix."""
        return cls(spark, scratch_folder(spark, "warehouse"), f"scratch_{new_id()}_")

    def sql_name(self, layer: str, name: str) -> str:
        return f"{self.prefix}{layer}.{name}"

    def folder(self, table: Table) -> str:
        return f"{self.root}/{table.layer}/{table.name}"

    def make_loads_folder(self, table: Table) -> str:
        """Return the folder for a table's appended loads, creating it if needed."""
        folder = f"{self.folder(table)}/{APPENDED}"
        self.files.make_folder(folder)
        return folder

    def create_layers(self) -> None:
        """Create any missing databases and tables in the catalog without modifying stored data.

        Also updates entries left stale by a publisher that failed or used a different catalog.
        """
        for layer, tables in LAYERS.items():
            database = self.prefix + layer
            location = _sql_string(f"{self.root}/{layer}")
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {location}"
            )
            if not self._in_catalog(layer):
                raise ValueError(f"database {database} isn't stored under {self.root}")
            run_concurrently(self.spark, self._register, tables)

    def version(self, table: Table) -> Version:
        """Return the table's current version."""
        return _resolve_version(self._release(table.layer)[1], table.name)

    def paths(self, table: Table, version: Version) -> list[str]:
        """Return a version's paths, glob-escaped for a Spark reader."""
        table_dir = self.folder(table)
        return [
            escape_glob(f"{table_dir}/{folder}")
            for folder in version.folders
            if folder != APPENDED or self.files.exists(f"{table_dir}/{folder}")
        ]

    def read(
        self, table: Table, version: Version | None = None, extra: str = ""
    ) -> DataFrame:
        """Read the given version of a table, defaulting to the current one.

        ``extra`` is the DDL for metadata columns that are in the files but not the table schema.
        """
        ddl = f"{extra}, {table.ddl}" if extra else table.ddl
        paths = self.paths(table, version or self.version(table))
        if not paths:
            return create_local_df(self.spark, [], ddl)
        return (
            self.spark.read.schema(ddl)
            .option("recursiveFileLookup", True)
            .parquet(*paths)
        )

    def read_placed(self, table: Table, version: Version) -> DataFrame:
        """Read a published version, adding each row's ``file`` relative to the table's folder."""
        path_expr = "_metadata.file_path" if self.paths(table, version) else "''"
        file_expr = f"'load=' || substring_index({path_expr}, '/load=', -1) AS file"
        return self.read(table, version).selectExpr("*", file_expr)

    def without(
        self, table: Table, version: Version, excluded: Collection[str]
    ) -> list[str]:
        """Return the folders and files of a version that remain after removing ``excluded``."""
        excluded, entries = set(excluded), []
        parent_dirs = {
            name[:i] for name in excluded for i, char in enumerate(name) if char == "/"
        }
        for name in version.folders:
            entries += (
                self._data_files(self.folder(table), name)
                if name in parent_dirs
                else [name]
            )
        return [name for name in entries if name not in excluded and name != APPENDED]

    def snapshot(self, layer: str) -> Frames:
        """Return a layer's tables pinned to the current release, unaffected by later publishes."""
        _, release = self._release(layer)
        return LazyFrames(
            LAYERS[layer],
            lambda table: self.read(table, _resolve_version(release, table.name)),
        )

    def write(
        self,
        table: Table,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        **options: str,
    ) -> Version:
        """Write rows to a new, unpublished folder of the table."""
        folder = f"load={new_id()}"
        writer = rows.write.options(**options).partitionBy(*partition_by)
        writer.parquet(f"{self.folder(table)}/{folder}", compression=COMPRESSION)
        return Version([folder])

    def publish(self, versions: Mapping[Table, Version]) -> None:
        """Atomically publish new versions of tables in a single layer.

        Catalog entries are then updated individually, since the catalog has no transactions.
        """
        (layer,) = {table.layer for table in versions}
        with self._publishing:
            release_number, release = self._release(layer)
            release.update(
                {table.name: version._asdict() for table, version in versions.items()}
            )
            path = f"{self.root}/{layer}/_releases/{release_number + 1:010d}.json"
            self.files.write_text(path, json.dumps(release, indent=1))
            if self._in_catalog(layer):
                run_concurrently(self.spark, self._register, versions)

    def append(
        self, table: Table, version: Version, load_id: str | None = None
    ) -> None:
        """Atomically add newly written rows to an append-only table."""
        (source,) = version.folders
        self.append_folder(table, f"{self.folder(table)}/{source}", load_id or new_id())

    def append_folder(self, table: Table, source: str, load_id: str) -> None:
        """Move a folder of Parquet files on the warehouse's file system into a table, as a load."""
        (target,) = Version.of_loads([load_id]).folders
        self.files.move(source, f"{self.folder(table)}/{target}")
        if self._in_catalog(table.layer):
            self.spark.catalog.refreshTable(self.sql_name(table.layer, table.name))

    def append_once(self, table: Table, rows: DataFrame, load_id: str) -> None:
        """Append rows unless ``load_id`` already exists, making replays idempotent."""
        if not self.has_load(table, load_id):
            self.append(table, self.write(table, rows), load_id)

    def has_load(self, table: Table, load_id: str) -> bool:
        (folder,) = Version.of_loads([load_id]).folders
        return self.files.exists(f"{self.folder(table)}/{folder}")

    def load_ids(self, table: Table) -> list[str]:
        """List the IDs of the loads appended to a table."""
        folders = self.files.find(
            f"{escape_glob(self.folder(table))}/{APPENDED}/load=*"
        )
        return [folder.rpartition("=")[2] for folder in folders]

    def unused_folders(self, table: Table | None = None) -> list[str]:
        """List old versions and abandoned writes for one table or all, including streaming tables.

        For a partially referenced folder, only the replaced files are listed. Every returned path
        is safe to delete once no job is running.
        """
        table_glob = (
            escape_glob(self.folder(table))
            if table
            else f"{escape_glob(self.root)}/*/*"
        )
        get_release, unused = cache(self._release), []
        for path in self.files.find(f"{table_glob}/load=*"):
            layer, name, load = path.split("/")[-3:]
            version, table_dir = (
                _resolve_version(get_release(layer)[1], name),
                path.rpartition("/")[0],
            )
            used = {entry for entry in version.folders if entry.startswith(load)}
            if not used:
                unused.append(path)
            elif load not in used:
                replaced = [
                    file
                    for file in self._data_files(table_dir, load)
                    if file not in used
                ]
                unused += [f"{table_dir}/{file}" for file in replaced]
        return unused

    def superseded_releases(self) -> list[str]:
        """List obsolete release manifests: all except the latest in each layer."""
        paths = self.files.find(f"{escape_glob(self.root)}/*/_releases/*.json")
        latest = {path.rpartition("/")[0]: path for path in paths}
        return sorted(set(paths).difference(latest.values()))

    def _data_files(self, table_dir: str, folder: str) -> list[str]:
        names = self.files.walk(f"{table_dir}/{folder}")
        return [f"{folder}/{name}" for name in names if name.endswith(".parquet")]

    def _release(self, layer: str) -> tuple[int, dict]:
        pattern = f"{escape_glob(self.root)}/{layer}/_releases/*.json"
        for latest in self.files.find(pattern, slice(-1, None)):
            release_number = int(latest.rpartition("/")[2].removesuffix(".json"))
            return release_number, json.loads(self.files.read_text(latest))
        return 0, {}

    def _in_catalog(self, layer: str) -> bool:
        """Return whether the layer's database exists and belongs to this warehouse."""
        catalog = self.spark.catalog
        database = self.prefix + layer
        if not catalog.databaseExists(database):
            return False
        location = self.files.qualified(
            unquote(catalog.getDatabase(database).locationUri)
        )
        return location == f"{self.root}/{layer}"

    def _register(self, table: Table) -> None:
        """Create or update the table's catalog entry to point to its current version."""
        name = self.sql_name(table.layer, table.name)
        folders = self.version(table).folders
        pattern = folders[0] if len(folders) == 1 else f"{{{','.join(folders)}}}"
        location = _sql_string(f"{escape_glob(self.folder(table))}/{pattern}")
        if self.spark.catalog.tableExists(name):
            self.spark.sql(f"ALTER TABLE {name} SET LOCATION {location}")
        else:
            self.make_loads_folder(table)
            self.spark.sql(
                f"CREATE TABLE {name} ({table.ddl}) USING parquet "
                f"OPTIONS (recursiveFileLookup true) LOCATION {location}"
            )


def _resolve_version(release: dict, table_name: str) -> Version:
    return (
        Version(**release[table_name]) if table_name in release else Version([APPENDED])
    )


def _sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
