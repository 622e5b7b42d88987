"""Copy-on-write Parquet upserts whose cost scales with batch size rather than table size.

Rows are range-partitioned and sorted by key. A batch's keys are pushed down to the scan, where
Parquet statistics skip the other ranges, and only files containing a matching key are rewritten.
Every version is plain Parquet with one row per key, so SQL users see each batch immediately.

Key conflicts are resolved by the table's precedence, not by arrival order. The result is therefore
independent of batch boundaries, and replaying a batch is idempotent.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame

from stallbook.operators.dedup import first_per_key, deduplicate_by_key
from stallbook.operators.joins import KeyFilter, make_key_filter
from stallbook.schema import Table
from stallbook.sources.warehouse import Version, Warehouse

# Each insert-only batch leaves a small file. Compact once this many loads are under this size.
SMALL_LOADS = 32
SMALL_LOAD_BYTES = 8 << 20


class Rewrite(NamedTuple):
    """Result of a merge: the next table version and the rewritten files' rows before and after."""

    version: Version
    before: DataFrame
    after: DataFrame


def merge_into_files(
    warehouse: Warehouse,
    table: Table,
    rows: DataFrame,
    key_filter: KeyFilter | None = None,
) -> Rewrite:
    """Merge ``rows`` with every file that has a matching value in the first key column.

    ``rows`` is read more than once. ``key_filter`` is ``make_key_filter(rows)``, if precomputed.
    """
    current, replaced = warehouse.version(table), []
    if warehouse.paths(table, current):
        matches = (key_filter or make_key_filter(rows))(
            warehouse.read_placed(table, current), table.key[0]
        )
        matched_files = [
            file for (file,) in matches.select("file").distinct().collect()
        ]
        replaced = [
            *matched_files,
            *_loads_to_compact(warehouse, table, current, matched_files),
        ]
    existing = warehouse.read(table, Version(replaced))
    incoming = deduplicate_by_key(
        rows.select(table.columns), table.key, table.precedence
    )
    # Each key now has at most two rows, so deduplication can reuse the range-partitioning shuffle.
    partitioned = existing.union(incoming).repartitionByRange(*table.key)
    merged = first_per_key(partitioned, table.key, table.precedence)
    written = warehouse.write(table, merged.sortWithinPartitions(*table.key))
    version = Version([*warehouse.without(table, current, replaced), *written.folders])
    return Rewrite(version, existing, warehouse.read(table, written))


def write_upsert(
    warehouse: Warehouse,
    table: Table,
    rows: DataFrame,
    key_filter: KeyFilter | None = None,
) -> Version:
    """Upsert ``rows`` into a new version of the table and return it without publishing."""
    return merge_into_files(warehouse, table, rows, key_filter).version


def upsert(warehouse: Warehouse, table: Table, rows: DataFrame) -> None:
    """Insert new keys, replace lower-precedence rows and publish the result."""
    warehouse.publish({table: write_upsert(warehouse, table, rows)})


def _loads_to_compact(
    warehouse: Warehouse, table: Table, current: Version, matched_files: list[str]
) -> list[str]:
    matched_loads = {file.partition("/")[0] for file in matched_files}
    candidates = [
        name
        for name in current.folders
        if "/" not in name and name not in matched_loads
    ]
    if len(candidates) < SMALL_LOADS:
        return []
    table_dir = warehouse.folder(table)
    small_loads = [
        name
        for name in candidates
        if warehouse.files.size(f"{table_dir}/{name}") < SMALL_LOAD_BYTES
    ]
    return small_loads if len(small_loads) >= SMALL_LOADS else []
