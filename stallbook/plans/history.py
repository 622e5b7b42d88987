"""Customer address history, which the insert-only dimension doesn't track.

This is an append-only type 2 slowly changing dimension (SCD). Only the start of each version is
stored; its end is derived from the start of the customer's next version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stallbook.functions.arithmetic import aliased_exprs
from stallbook.functions.measures import GMV
from stallbook.operators.dedup import first_per_key
from stallbook.operators.joins import lookup, semi_join
from stallbook.operators.sets import diff_rows
from stallbook.plans.sales import Sales
from stallbook.schema import CUSTOMERS, DATE, INT, Table
from stallbook.sources.warehouse import Warehouse

CUSTOMER_EXPORTS = Table(
    "raw",
    "customer_exports",
    {**CUSTOMERS.types, "export_date": DATE},
    key=("customer_id", "export_date"),
)
CUSTOMER_VERSIONS = Table(
    "history",
    "customer_versions",
    {**CUSTOMERS.types, "from_export": INT},
    key=("customer_id", "from_export"),
)


def record_export(warehouse: Warehouse, customers: DataFrame, export_no: int) -> None:
    """Append a version for each staged customer who is new or differs from their latest version.

    Exports must be recorded in ascending order of ``export_no``, such as a yyyymmdd date. Recording
    an export again is a no-op, and customers missing from an export keep their latest version.
    """
    recorded_exports = [
        int(load_id) for load_id in warehouse.load_ids(CUSTOMER_VERSIONS)
    ]
    if export_no in recorded_exports:
        return
    if export_no < max(recorded_exports, default=0):
        raise ValueError(
            f"export {export_no} is older than one that is already recorded"
        )

    versions = semi_join(
        warehouse.read(CUSTOMER_VERSIONS), customers, *CUSTOMERS.key, unique=True
    )
    latest_versions = first_per_key(versions, CUSTOMERS.key, ["-from_export"]).drop(
        "from_export"
    )
    changes = diff_rows(latest_versions, customers, CUSTOMERS.key)
    new_versions = changes.selectExpr("after.*", f"INT({export_no}) AS from_export")
    warehouse.append_once(CUSTOMER_VERSIONS, new_versions, str(export_no))


def customer_history(warehouse: Warehouse) -> DataFrame:
    """Return every customer version with its validity range, ``[from_export, until_export)``.

    ``until_export`` is null for the current version. A customer has at most one version per export,
    so window partitions don't grow with the size of the feed.
    """
    customer_window = Window.partitionBy(*CUSTOMERS.key).orderBy("from_export")
    return warehouse.read(CUSTOMER_VERSIONS).withColumn(
        "until_export", F.lead("from_export").over(customer_window)
    )


def dated_versions(exports: DataFrame) -> DataFrame:
    """Derive versions with ``version_no`` and ``valid_from`` from a batch of staged exports."""
    customer_window = "OVER (PARTITION BY customer_id ORDER BY export_date)"
    address = f"struct({', '.join(CUSTOMERS.columns)})"
    return (
        exports.selectExpr(
            "*",
            f"{address} IS DISTINCT FROM lag({address}) {customer_window} AS is_new",
        )
        .filter("is_new")
        .withColumn("version_no", F.expr(f"row_number() {customer_window}"))
        .selectExpr(*CUSTOMERS.columns, "version_no", "export_date AS valid_from")
    )


def orders_as_of_purchase(sales: Sales, versions: DataFrame) -> DataFrame:
    """Return each order with its customer's version as of the purchase date and current state.

    Each customer's few versions are joined as one sorted array, so the join never duplicates an
    order. ``version_no`` and ``state_at_purchase`` are null for orders before the first version.
    """
    orders = (
        sales.items("order_id", "customer_id", "purchase_date", "item_value")
        .groupBy("order_id", "customer_id", "purchase_date")
        .agg(*aliased_exprs(gmv=GMV))
    )
    timelines = versions.groupBy("customer_id").agg(
        *aliased_exprs(
            timeline="sort_array(collect_list(struct(valid_from, version_no, customer_state)))"
        )
    )
    version_at_purchase = (
        "try_element_at(filter(timeline, v -> v.valid_from <= purchase_date), -1)"
    )
    return lookup(orders, timelines, "customer_id", how="left").selectExpr(
        "order_id",
        "customer_id",
        "purchase_date",
        f"{version_at_purchase}.version_no AS version_no",
        f"{version_at_purchase}.customer_state AS state_at_purchase",
        "try_element_at(timeline, -1).customer_state AS current_state",
        "gmv",
    )
