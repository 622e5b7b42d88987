"""Maintain exact daily sales aggregates for the dashboard from a stream of order items.

Streaming aggregations can neither count distinct orders exactly nor retract a row superseded by a
duplicate that sorts first. Instead, each batch computes its orders' contribution before and after
the upsert, and applies the delta to the daily table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from stallbook.functions.arithmetic import money_total, aliased_exprs
from stallbook.functions.dates import day_of
from stallbook.functions.measures import item_value
from stallbook.schema import (
    BIGINT,
    MONEY,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    SELLERS,
    TEXT,
    Frames,
    Table,
)
from stallbook.sources.warehouse import Warehouse
from stallbook.streaming.admission import process_ready_rows
from stallbook.streaming.batches import StreamRun
from stallbook.streaming.upserts import merge_into_files

COUNTED_ITEMS = Table(
    "live_sales",
    "counted_items",
    {**ORDER_ITEMS.types, "label": TEXT},
    key=ORDER_ITEMS.key,
)
DAILY_SALES = Table(
    "live_sales",
    "daily_sales",
    {"label": TEXT, "orders": BIGINT, "gmv_brl": MONEY},
    key=("label",),
)


def stream_daily_sales(
    warehouse: Warehouse,
    items: DataFrame,
    read_staging: Callable[[], Frames],
    run: StreamRun,
    waiting: Table | None = None,
) -> None:
    """Maintain ``DAILY_SALES``. ``read_staging`` returns the current orders, products and sellers.

    The daily table is published atomically with the items it aggregates, so a replayed batch is
    never double-counted. Items with a missing parent or purchase timestamp are buffered in
    ``waiting``, if provided.
    """

    def read_parents() -> Frames:
        tables = read_staging()
        day = day_of("order_purchase_timestamp")
        order_dates = (
            tables[ORDERS.name]
            .selectExpr("order_id", f"STRING({day}) AS label")
            .dropna()
        )
        keys = {
            table.name: tables[table.name].select(*table.key)
            for table in (PRODUCTS, SELLERS)
        }
        return {ORDERS.name: order_dates, **keys}

    def update_totals(ready_items: DataFrame) -> None:
        items_version, before, after = merge_into_files(
            warehouse, COUNTED_ITEMS, ready_items
        )
        sales_version = warehouse.write(
            DAILY_SALES, _update_daily_sales(warehouse, before, after)
        )
        warehouse.publish({COUNTED_ITEMS: items_version, DAILY_SALES: sales_version})

    process_ready_rows(
        warehouse, ORDER_ITEMS, items, read_parents, waiting, run, update_totals
    )


def _update_daily_sales(
    warehouse: Warehouse, before: DataFrame, after: DataFrame
) -> DataFrame:
    """Return the stored daily totals plus the delta between the ``before`` and ``after`` items.

    Any previously counted order that appears in ``after`` must also appear in ``before``.
    """
    value = item_value("price", "freight_value")
    order_deltas = (
        after.selectExpr("label", "order_id", "TRUE AS is_new", f"{value} AS value")
        .union(before.selectExpr("label", "order_id", "FALSE", f"-({value})"))
        .groupBy("label", "order_id")
        .agg(
            *aliased_exprs(orders="BIGINT(every(is_new))", gmv_brl=money_total("value"))
        )
    )
    return (
        warehouse.read(DAILY_SALES)
        .unionByName(order_deltas.drop("order_id"))
        .groupBy("label")
        .agg(*aliased_exprs(orders="sum(orders)", gmv_brl=money_total("gmv_brl")))
    )
