"""Read and append raw data by load, so that jobs can track exactly which rows they processed."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame

from stallbook.schema import RAW, Frames, Table
from stallbook.session import run_concurrently
from stallbook.sources.exports import LazyFrames
from stallbook.sources.files import new_id
from stallbook.sources.warehouse import Version, Warehouse


def append_raw(warehouse: Warehouse, dfs: Frames) -> None:
    """Append the given tables to the raw layer unchanged, as one new load."""
    load_id = new_id()
    run_concurrently(
        warehouse.spark,
        lambda name: warehouse.append_once(RAW[name], dfs[name], load_id),
        dfs,
    )


def raw_loads(warehouse: Warehouse) -> list[str]:
    """List all loads in the raw layer as ``<table>/<load id>``."""
    return [
        f"{name}/{load}"
        for name, table in RAW.items()
        for load in warehouse.load_ids(table)
    ]


def read_raw_loads(warehouse: Warehouse, loads: Collection[str]) -> Frames:
    """Lazily read the raw tables, restricted to ``loads`` (a subset of ``raw_loads``)."""

    def read_table(table: Table) -> DataFrame:
        prefix = f"{table.name}/"
        load_ids = [
            load.removeprefix(prefix) for load in loads if load.startswith(prefix)
        ]
        return warehouse.read(table, Version.of_loads(load_ids))

    return LazyFrames(RAW.values(), read_table)
