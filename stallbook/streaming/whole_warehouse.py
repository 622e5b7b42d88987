"""Incrementally update the staging, dimension and fact tables from all eight streaming feeds.

Each batch is upserted into staging, parent tables first, and the fact rows of affected orders are
rebuilt. The fact table is published first, then staging, then the pending rows. This ensures that
an interrupted batch identifies the same affected orders when it is replayed.

The fact table records which version of the staged orders it was built from. As long as no other
job modifies either table, a batch reads only the fact months that contain its orders.
"""

from __future__ import annotations

from collections import ChainMap
from contextlib import ExitStack

from pyspark.sql import DataFrame

from stallbook.operators.joins import KeyFilter, make_key_filter
from stallbook.operators.sets import union_all
from stallbook.plans.fact import prune_to_months
from stallbook.plans.incremental import REFERENCED_BY, purchase_months, rebuild_orders
from stallbook.plans.staging import ORDER_TABLES, parent_keys
from stallbook.schema import (
    FACT_SALES,
    ORDER_REVIEWS,
    ORDERS,
    STAGING,
    STAGING_LEVELS,
    Frames,
    Table,
)
from stallbook.scratch import Workspace, cached, temporary_workspace
from stallbook.session import run_concurrently
from stallbook.sources.warehouse import Version, Warehouse
from stallbook.streaming.admission import admitted, pending_table
from stallbook.streaming.batches import StreamRun
from stallbook.streaming.upserts import write_upsert

PENDING_TABLES = {
    table: pending_table("live_feeds", table) for table in STAGING if table.foreign_keys
}

# Staging columns that are not used to build the dimensions or the fact table.
_STAGING_ONLY = (
    "order_approved_at",
    "order_delivered_carrier_date",
    "shipping_limit_date",
    "review_comment_title",
    "review_comment_message",
    "review_creation_date",
)


def stream_warehouse(warehouse: Warehouse, feeds: Frames, run: StreamRun) -> None:
    """Process the streams in ``feeds``, one per staging table, as one query with one checkpoint."""
    warehouse.create_layers()
    events = union_all(
        feeds[table.name].selectExpr(f"struct(*) AS {table.name}") for table in STAGING
    )
    run.apply(events, lambda batch, _: _process_batch(warehouse, batch))


def _process_batch(warehouse: Warehouse, events: DataFrame) -> None:
    snapshot = warehouse.snapshot("stg")
    staged = ChainMap({}, snapshot)
    incoming: dict[str, DataFrame] = {}
    key_filters: dict[Table, KeyFilter] = {}
    versions: dict[Table, Version] = {}
    with cached(events), ExitStack() as stack, temporary_workspace(
        warehouse.spark
    ) as workspace:

        def stage_table(table: Table) -> None:
            # This filter lets Spark use the cache's statistics to skip rows from other feeds.
            batch = events.filter(f"{table.name} IS NOT NULL").select(f"{table.name}.*")
            keys = parent_keys(table, staged)
            ready_rows_context = admitted(
                warehouse, table, batch, keys, PENDING_TABLES.get(table)
            )
            incoming[table.name] = stack.enter_context(ready_rows_context)
            key_filters[table] = make_key_filter(incoming[table.name])
            versions[table] = write_upsert(
                warehouse, table, incoming[table.name], key_filters[table]
            )
            staged[table.name] = warehouse.read(table, versions[table])

        # Materialize the cache first, or concurrent loads would each read the feeds.
        events.count()
        for level in STAGING_LEVELS:
            run_concurrently(warehouse.spark, stage_table, level)
        affected_ids = _affected_orders(snapshot, incoming, key_filters[ORDER_REVIEWS])
        affected_ids = workspace.store(affected_ids, "affected")
        order_filter = make_key_filter(affected_ids, unique=True)
        pruned_fact = _prune_fact_to_orders(warehouse, order_filter)
        staged_subset = _extract_staged_rows(workspace, staged, order_filter, incoming)
        rebuild_orders(
            warehouse,
            affected_ids,
            staged_subset,
            workspace,
            pruned_fact,
            _orders_version_inputs(versions[ORDERS]),
        )
        warehouse.publish(versions)


def _affected_orders(
    snapshot: Frames, incoming: Frames, review_filter: KeyFilter
) -> DataFrame:
    """Return the IDs of orders that have incoming rows or whose review may have been reassigned."""
    existing_reviews = review_filter(snapshot[ORDER_REVIEWS.name], "review_id")
    dfs = [existing_reviews, *(incoming[table.name] for table in ORDER_TABLES)]
    return union_all(df.select("order_id") for df in dfs).distinct()


def _prune_fact_to_orders(warehouse: Warehouse, order_filter: KeyFilter) -> Version:
    """Return the subset of the stored fact table that may contain the selected orders."""
    fact_version = warehouse.version(FACT_SALES)
    orders_version = warehouse.version(ORDERS)
    if list(fact_version.inputs) != _orders_version_inputs(orders_version):
        return fact_version
    existing_orders = order_filter(warehouse.read(ORDERS, orders_version), "order_id")
    return prune_to_months(warehouse, fact_version, purchase_months(existing_orders))


def _orders_version_inputs(orders_version: Version) -> list[str]:
    """Identify a staged orders version by its last folder, which is new in every version."""
    return [f"{ORDERS.layer}/{ORDERS.name}/{orders_version.folders[-1]}"]


def _extract_staged_rows(
    workspace: Workspace, staged: Frames, order_filter: KeyFilter, incoming: Frames
) -> Frames:
    """Extract the staged rows for the selected orders, their parents and any incoming parents."""
    projected = {
        table.name: staged[table.name].drop(*_STAGING_ONLY) for table in ORDER_TABLES
    }
    order_rows = workspace.store_each(
        {name: order_filter(df, "order_id") for name, df in projected.items()}
    )
    parents = {}
    for parent, child in REFERENCED_BY.items():
        ids = (
            order_rows[child.name]
            .select(*parent.key)
            .union(incoming[parent.name].select(*parent.key))
        )
        parents[parent.name] = make_key_filter(ids)(staged[parent.name], *parent.key)
    return ChainMap(order_rows, workspace.store_each(parents), staged)
