"""Referential integrity checks for micro-batches, with support for late-arriving parent rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager, nullcontext

from pyspark.sql import DataFrame

from stallbook.operators import sieves
from stallbook.operators.joins import lookup, make_pushdown_filter, find_unknown_ids
from stallbook.schema import Frames, Table
from stallbook.scratch import Workspace, cached, temporary_workspace
from stallbook.session import create_local_df
from stallbook.sources.warehouse import Warehouse
from stallbook.streaming.batches import StreamRun


def pending_table(layer: str, table: Table) -> Table:
    """Define the table where a stream buffers rows of ``table`` until their parents arrive."""
    return Table(layer, f"waiting_{table.name}", table.types)


@contextmanager
def admitted(
    warehouse: Warehouse,
    table: Table,
    batch: DataFrame,
    parents: Frames,
    waiting: Table | None,
) -> Iterator[DataFrame]:
    """Yield the rows of ``batch`` and ``waiting`` whose keys are non-null and parents all exist.

    Rows are enriched with any non-key columns of the DataFrames in ``parents``. Orphan rows are
    dropped if there is no ``waiting`` table. Otherwise they replace its contents only after the
    ``with`` block succeeds, so the same rows are retried after a failure.

    Ready and orphan rows are each read several times, so they are materialized in separate files.
    """
    candidates = batch.dropna(subset=table.required)
    if waiting:
        candidates = candidates.unionByName(warehouse.read(waiting))
    with temporary_workspace(warehouse.spark) as workspace:
        with cached(candidates) if table.foreign_keys else nullcontext():
            flagged = _flag_ready_rows(workspace, table, candidates, parents)
            flagged = workspace.store_by(flagged, "is_ready", table.name)
        yield flagged.filter("is_ready").drop("is_ready")
        if waiting:
            orphans = flagged.filter("NOT is_ready").select(table.columns)
            possible_duplicates, unique = sieves.split(
                orphans, sieves.build_duplicate_key_filter(orphans, *table.key)
            )
            warehouse.publish(
                {
                    waiting: warehouse.write(
                        waiting, unique.union(possible_duplicates.distinct())
                    )
                }
            )


def _flag_ready_rows(
    workspace: Workspace, table: Table, candidates: DataFrame, parents: Frames
) -> DataFrame:
    """Add the parent columns and an ``is_ready`` flag that is true when all parents exist.

    If a parent has no columns to add, a large batch is joined to the IDs missing from that parent
    instead. This avoids shuffling the batch as long as few IDs are missing.
    """
    key_filter = make_pushdown_filter(candidates) if table.foreign_keys else None
    flagged = candidates
    for column, parent in table.foreign_keys:
        parent_df = parents[parent.name]
        flag = f"has_{column}"
        parent_df = (
            key_filter(parent_df, column)
            if key_filter
            else sieves.prefilter_by_keys(parent_df, candidates, column)
        )
        if key_filter or parent_df.columns != [column]:
            flags = parent_df.distinct().selectExpr("*", f"TRUE AS {flag}")
            default = False
        else:
            unknown_ids = workspace.store(
                find_unknown_ids(candidates, parent_df, column),
                f"unknown-{parent.name}",
            )
            flags = unknown_ids.selectExpr(column, f"FALSE AS {flag}")
            default = True
        flagged = lookup(flagged, flags, column, how="left").fillna({flag: default})
    flag_columns = [f"has_{column}" for column, _ in table.foreign_keys]
    is_ready = " AND ".join(["TRUE", *flag_columns])
    return flagged.selectExpr("*", f"{is_ready} AS is_ready").drop(*flag_columns)


def process_ready_rows(
    warehouse: Warehouse,
    table: Table,
    stream: DataFrame,
    parents: Callable[[], Frames],
    waiting: Table | None,
    run: StreamRun,
    action: Callable[[DataFrame], None],
) -> None:
    """Call ``action``, which must be idempotent, with the rows ``admitted`` yields for each batch.

    Pending rows are retried at stream startup and with every batch.
    """

    def process_batch(batch: DataFrame) -> None:
        with admitted(warehouse, table, batch, parents(), waiting) as ready_rows:
            action(ready_rows)

    if waiting and not warehouse.read(waiting).isEmpty():
        process_batch(create_local_df(warehouse.spark, [], table.ddl))
    run.apply(stream, lambda batch, _: process_batch(batch))
