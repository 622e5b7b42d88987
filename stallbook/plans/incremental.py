"""Incrementally merge new raw loads into the mart, as a cheaper step between full refreshes.

Only orders that the new rows can affect are restaged, and only their monthly fact partitions are
read. Inserted and updated rows are appended, and only files with obsolete rows are rewritten. The
resulting fact table matches a full rebuild. Staging tables are left for the next full refresh.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from stallbook.functions.dates import date_id, day_of
from stallbook.operators.joins import semi_join, anti_join, prefiltered_semi_join
from stallbook.operators.sets import diff_rows, union_all
from stallbook.plans.dimensions import (
    insert_new_members,
    build_date_dimension,
    generate_date_range,
    extract_members,
)
from stallbook.plans.fact import (
    ORDER_MONTH,
    build_fact,
    prune_to_months,
    write_fact,
    write_months,
)
from stallbook.plans.sales import MartSales
from stallbook.plans.staging import ORDER_TABLES, stage, stage_all
from stallbook.schema import (
    CATEGORY_TRANSLATION,
    CUSTOMERS,
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_PRODUCT,
    DIM_SELLER,
    FACT_SALES,
    ORDER_ITEMS,
    ORDER_PAYMENTS,
    ORDER_REVIEWS,
    ORDERS,
    PRODUCTS,
    SELLERS,
    SURROGATE_DIMENSIONS,
    Frames,
)
from stallbook.scratch import Workspace, materialize, temporary_workspace
from stallbook.sources.raw_layer import raw_loads, read_raw_loads
from stallbook.sources.warehouse import Version, Warehouse

REFERENCED_BY = {CUSTOMERS: ORDERS, PRODUCTS: ORDER_ITEMS, SELLERS: ORDER_ITEMS}
"""Maps each parent table that is independent of orders to the child table that references it."""

_GROWING_DIMENSIONS = {
    DIM_CUSTOMER: CUSTOMERS,
    DIM_PRODUCT: PRODUCTS,
    DIM_SELLER: SELLERS,
}


def merge_new_loads(warehouse: Warehouse) -> DataFrame:
    """Merge unprocessed raw loads into the mart and return the fact changes from ``diff_rows``.

    The fact table records which raw loads it includes, so the merge is idempotent.
    """
    current_version = warehouse.version(FACT_SALES)
    loads = raw_loads(warehouse)
    if not current_version.inputs or not set(loads).issuperset(current_version.inputs):
        raise ValueError(
            "refresh the warehouse from its own raw layer before merging into it"
        )
    new_loads = sorted(set(loads).difference(current_version.inputs))
    if not new_loads:
        empty_df = warehouse.read(FACT_SALES, Version([]))
        return diff_rows(empty_df, empty_df, FACT_SALES.key)

    raw = read_raw_loads(warehouse, loads)
    new_raw = read_raw_loads(warehouse, new_loads)
    with temporary_workspace(warehouse.spark) as workspace:
        changed_ids = _affected_orders(
            read_raw_loads(warehouse, current_version.inputs), new_raw
        )
        changed_ids = workspace.store(changed_ids, "touched")
        # Reviews are deduplicated by id across orders, so a changed order affects orders that share
        # its review ids. Deduplicating their reviews in turn needs the orders they share ids with.
        shared_reviews = _reviews_with_shared_ids(workspace, changed_ids, raw)
        affected_ids = workspace.store(
            _distinct_order_ids(changed_ids, shared_reviews), "affected"
        )
        order_frames = _select_raw_order_rows(workspace, affected_ids, raw)
        staged = _stage_orders(workspace, order_frames, raw, new_raw)
        # Any raw duplicate of an order may have been staged before, so read all of their months.
        pruned_version = prune_to_months(
            warehouse, current_version, purchase_months(order_frames[ORDERS.name])
        )
        changes = rebuild_orders(
            warehouse, affected_ids, staged, workspace, pruned_version, loads
        )
        return materialize(changes, "fact-changes")


def rebuild_orders(
    warehouse: Warehouse,
    order_ids: DataFrame,
    staged: Frames,
    workspace: Workspace,
    pruned_version: Version | None = None,
    inputs: Sequence[str] = (),
) -> DataFrame:
    """Rebuild and publish the fact rows for the distinct ``order_ids``, and return the changes.

    ``staged`` must contain at least these orders' rows and their parents. ``pruned_version`` is the
    part of the fact table that contains their existing rows, and defaults to the whole table.
    ``inputs`` is recorded on the new version.
    """
    current_version = warehouse.version(FACT_SALES)
    existing = warehouse.read_placed(FACT_SALES, pruned_version or current_version)
    before = workspace.store(
        prefiltered_semi_join(existing, order_ids, "order_id", unique=True),
        "earlier-rows",
    )
    rebuilt = build_fact(staged, _extend_dimensions(warehouse, staged))
    after = semi_join(rebuilt, order_ids, "order_id", unique=True)
    changes = workspace.store(
        diff_rows(before.drop("file"), after, FACT_SALES.key), "changes"
    )
    warehouse.publish(
        {
            FACT_SALES: Version(
                _write_changes(warehouse, current_version, before, changes), inputs
            )
        }
    )
    return changes


def change_report(warehouse: Warehouse, changes: DataFrame) -> DataFrame:
    """Return the main columns of each changed fact row: new values, or old ones if deleted."""
    report_columns = (
        "order_date_id",
        "order_status",
        "item_price",
        "payment_value",
        "review_score",
    )
    changed_df = changes.selectExpr("change", "coalesce(after, before) AS row").select(
        "change", "row.*"
    )
    return MartSales(warehouse.snapshot("dm"), changed_df).items(
        *FACT_SALES.key, "change", *report_columns
    )


def purchase_months(orders: DataFrame) -> set[int]:
    """Return the yyyymm fact partitions for these orders."""
    date_ids = orders.selectExpr(
        f"{date_id('order_purchase_timestamp')} AS order_date_id"
    )
    return {month for (month,) in date_ids.selectExpr(ORDER_MONTH).distinct().collect()}


def _affected_orders(previous_raw: Frames, new_raw: Frames) -> DataFrame:
    """Return ids of orders with new rows, or with existing rows that have a late-arriving parent.

    A redelivered parent affects no orders, however many reference it.
    """
    affected_dfs = [new_raw[table.name] for table in ORDER_TABLES]
    for parent, child in REFERENCED_BY.items():
        (key,) = parent.key
        incoming_keys = new_raw[parent.name].select(key)
        existing = prefiltered_semi_join(previous_raw[parent.name], incoming_keys, key)
        affected_dfs.append(
            prefiltered_semi_join(
                previous_raw[child.name], anti_join(incoming_keys, existing, key), key
            )
        )
    return _distinct_order_ids(*affected_dfs)


def _distinct_order_ids(*dfs: DataFrame) -> DataFrame:
    return union_all(df.select("order_id") for df in dfs).distinct()


def _reviews_with_shared_ids(
    workspace: Workspace, order_ids: DataFrame, raw: Frames
) -> DataFrame:
    """Return the raw reviews, from any order, that share a review id with these orders.

    The ids are materialized so that Spark knows how few there are and can avoid shuffling reviews.
    """
    reviews = raw[ORDER_REVIEWS.name]
    review_ids = (
        prefiltered_semi_join(reviews, order_ids, "order_id", unique=True)
        .select("review_id")
        .distinct()
    )
    return prefiltered_semi_join(
        reviews, workspace.store(review_ids, "review-ids"), "review_id", unique=True
    )


def _select_raw_order_rows(
    workspace: Workspace, order_ids: DataFrame, raw: Frames
) -> Frames:
    """Return these orders' raw rows, plus those of other orders needed to deduplicate reviews."""
    reviews = workspace.store(
        _reviews_with_shared_ids(workspace, order_ids, raw), ORDER_REVIEWS.name
    )
    expanded_ids = workspace.store(_distinct_order_ids(order_ids, reviews), "consulted")
    ids_by_table = {
        ORDERS.name: expanded_ids,
        ORDER_ITEMS.name: order_ids,
        ORDER_PAYMENTS.name: order_ids,
    }
    frames = {
        name: prefiltered_semi_join(raw[name], ids, "order_id", unique=True)
        for name, ids in ids_by_table.items()
    }
    return {**workspace.store_each(frames), ORDER_REVIEWS.name: reviews}


def _stage_orders(
    workspace: Workspace, order_frames: Frames, raw: Frames, new_raw: Frames
) -> Frames:
    """Stage the given orders, the parents they reference, and the parents in the new loads.

    Each raw parent table is scanned once here. Downstream steps read the materialized subsets.
    """
    raw_subset = {
        **order_frames,
        CATEGORY_TRANSLATION.name: raw[CATEGORY_TRANSLATION.name],
    }
    for parent, child in REFERENCED_BY.items():
        parent_ids = (
            raw_subset[child.name]
            .select(*parent.key)
            .union(new_raw[parent.name].select(*parent.key))
        )
        raw_subset[parent.name] = prefiltered_semi_join(
            raw[parent.name], parent_ids, *parent.key
        )
    staged = workspace.store_each(
        {parent.name: stage(parent, raw_subset) for parent in REFERENCED_BY}
    )
    staged[ORDERS.name] = workspace.store(
        stage_all(raw_subset, **staged)[ORDERS.name], "orders"
    )
    return stage_all(raw_subset, **staged)


def _extend_dimensions(warehouse: Warehouse, staged: Frames) -> Frames:
    """Insert the new members from ``staged`` and return dimensions that cover all its members.

    Dimensions that grow with the business are filtered to those members to avoid shuffling them.
    """
    dates = warehouse.read(DIM_DATE).select("full_date")
    dates = dates.union(
        staged[ORDERS.name].selectExpr(day_of("order_purchase_timestamp"))
    )
    members = {
        dimension: extract_members(dimension, staged)
        for dimension in SURROGATE_DIMENSIONS
    }
    members[DIM_DATE] = build_date_dimension(generate_date_range(dates, "full_date"))
    insert_new_members(warehouse, members)

    dimensions = {table.name: warehouse.read(table) for table in SURROGATE_DIMENSIONS}
    for table, source in _GROWING_DIMENSIONS.items():
        source_df = staged[source.name]
        dimensions[table.name] = prefiltered_semi_join(
            dimensions[table.name], source_df, *source.key, unique=True
        )
    return dimensions


def _write_changes(
    warehouse: Warehouse,
    current_version: Version,
    before: DataFrame,
    changes: DataFrame,
) -> Sequence[str]:
    """Write the changes and return all folders and files of the new fact table version."""
    if changes.isEmpty():
        return current_version.folders
    written_versions = [
        write_fact(warehouse, changes.filter("after IS NOT NULL").select("after.*"))
    ]
    obsolete_df = changes.filter("before IS NOT NULL")
    files_df = (
        semi_join(before, obsolete_df, *FACT_SALES.key, unique=True)
        .select("file")
        .distinct()
    )
    files_to_rewrite = [file for (file,) in files_df.collect()]
    if files_to_rewrite:
        existing_df = warehouse.read(FACT_SALES, Version(files_to_rewrite))
        unchanged_df = anti_join(existing_df, obsolete_df, *FACT_SALES.key, unique=True)
        written_versions.append(write_months(warehouse, unchanged_df))
    new_folders = [folder for version in written_versions for folder in version.folders]
    return [
        *warehouse.without(FACT_SALES, current_version, files_to_rewrite),
        *new_folders,
    ]
