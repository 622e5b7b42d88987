"""Streaming entry points. Each reads a warehouse's raw layer and returns the table it maintains.

Rows with missing parents are buffered, then retried at startup and with every batch.
``daily_sales`` and ``last_payments`` look up parents in the staging tables.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from stallbook.schema import (
    DIM_CUSTOMER,
    FACT_SALES,
    ORDER_ITEMS,
    ORDER_PAYMENTS,
    ORDERS,
    RAW,
    STAGING,
)
from stallbook.sources.warehouse import Warehouse
from stallbook.streaming import item_matching, sales_trend, tables
from stallbook.streaming.admission import pending_table
from stallbook.streaming.batches import StreamRun, read_feed
from stallbook.streaming.whole_warehouse import stream_warehouse

PENDING_ORDERS = pending_table("live_orders", ORDERS)
PENDING_PAYMENTS = pending_table("live_payments", ORDER_PAYMENTS)
PENDING_ITEMS = pending_table("live_sales", ORDER_ITEMS)


def staged_orders(warehouse: Warehouse, run: StreamRun) -> DataFrame:
    """Upsert raw orders into the staging table."""
    read_customers = partial(warehouse.read, RAW["customers"])
    orders = _read_raw_stream(warehouse, "orders")
    tables.stream_staged_orders(warehouse, orders, read_customers, run, PENDING_ORDERS)
    return warehouse.read(ORDERS)


def new_customers(warehouse: Warehouse, run: StreamRun) -> DataFrame:
    """Insert new customers into the customer dimension."""
    tables.stream_new_customers(
        warehouse, _read_raw_stream(warehouse, "customers"), run
    )
    return warehouse.read(DIM_CUSTOMER)


def last_payments(warehouse: Warehouse, run: StreamRun) -> DataFrame:
    """Maintain the last payment for each staged order."""
    payments = _read_raw_stream(warehouse, "order_payments")
    read_orders = partial(warehouse.read, ORDERS)
    tables.stream_last_payments(warehouse, payments, read_orders, run, PENDING_PAYMENTS)
    return warehouse.read(tables.LAST_PAYMENTS)


def item_matches(warehouse: Warehouse, run: StreamRun) -> DataFrame:
    """Track which items have a matching order and which are still unmatched."""
    items = _read_raw_stream(warehouse, "order_items")
    orders = _read_raw_stream(warehouse, "orders")
    item_matching.stream_item_matches(warehouse, items, orders, run)
    return warehouse.read(item_matching.ITEM_MATCHES)


def daily_sales(warehouse: Warehouse, run: StreamRun) -> DataFrame:
    """Maintain daily order counts and sales totals."""
    items = _read_raw_stream(warehouse, "order_items")
    read_staging = partial(warehouse.snapshot, "stg")
    sales_trend.stream_daily_sales(warehouse, items, read_staging, run, PENDING_ITEMS)
    return warehouse.read(sales_trend.DAILY_SALES).orderBy("label")


def fact(warehouse: Warehouse, run: StreamRun) -> DataFrame:
    """Incrementally update all staging tables, the dimensions and the fact table."""
    feeds = {table.name: _read_raw_stream(warehouse, table.name) for table in STAGING}
    stream_warehouse(warehouse, feeds, run)
    return warehouse.read(FACT_SALES)


STREAMS = {
    stream.__name__: stream
    for stream in (
        staged_orders,
        new_customers,
        last_payments,
        item_matches,
        daily_sales,
        fact,
    )
}


def _read_raw_stream(warehouse: Warehouse, table_name: str) -> DataFrame:
    """Stream all existing and future rows appended to a raw table."""
    return read_feed(
        warehouse.spark, RAW[table_name], warehouse.make_loads_folder(RAW[table_name])
    )
