"""Read raw feeds from a directory of Parquet exports, one ``raw_<table>.parquet`` per table."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from stallbook.schema import RAW, Frames, Table
from stallbook.session import prepare_session


class LazyFrames(Mapping[str, DataFrame]):
    """DataFrames keyed by table name, read lazily to avoid listing files for unused tables."""

    def __init__(
        self, tables: Iterable[Table], read_table: Callable[[Table], DataFrame]
    ) -> None:
        self._tables = {table.name: table for table in tables}
        self._read = cache(read_table)

    def __getitem__(self, name: str) -> DataFrame:
        return self._read(self._tables[name])

    def __contains__(self, name: object) -> bool:
        return name in self._tables

    def __iter__(self) -> Iterator[str]:
        return iter(self._tables)

    def __len__(self) -> int:
        return len(self._tables)


def read_exports(spark: SparkSession, export_dir: str, suffix: str = "") -> Frames:
    """Lazily read the raw tables in ``export_dir``. ``suffix`` selects a variant, e.g. '_next'."""
    prepare_session(spark)
    return LazyFrames(
        RAW.values(), lambda table: read_export(spark, export_dir, table, suffix)
    )


def read_export(
    spark: SparkSession, export_dir: str, table: Table, suffix: str = ""
) -> DataFrame:
    """Read one table's Parquet export from ``export_dir``."""
    return spark.read.schema(table.ddl).parquet(_path(export_dir, table, suffix))


def export_fingerprint(
    spark: SparkSession, export_dir: str, tables: Iterable[Table]
) -> str:
    """Hash the export files' paths, sizes and modification times for change detection."""
    paths = [_path(export_dir, table) for table in tables]
    files = spark.read.load(paths, "binaryFile", recursiveFileLookup=True)
    (digest,) = files.selectExpr(
        "hex(bit_xor(xxhash64(path, length, modificationTime)))"
    ).first()
    return f"exports/{digest}"


def _path(export_dir: str, table: Table, suffix: str = "") -> str:
    return f"{export_dir}/raw_{table.name}{suffix}.parquet"
