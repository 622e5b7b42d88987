"""Streaming jobs that each maintain one table: staged orders, customers or last payments.

No watermarks are used, because late data must never be dropped. The stored table is the only
state, so executor state does not grow with history. Parent tables are passed as callables and
re-read for every batch, so long-running streams pick up newly added parent rows.
If parents may arrive late, orphan rows are buffered in the ``waiting`` table.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from stallbook.operators.joins import make_key_filter
from stallbook.plans.dimensions import insert_new_members, extract_members
from stallbook.plans.fact import HIGHEST_SEQUENCE_FIRST
from stallbook.plans.staging import stage
from stallbook.schema import (
    CUSTOMERS,
    DIM_CUSTOMER,
    ORDER_PAYMENTS,
    ORDERS,
    Frames,
    Table,
)
from stallbook.scratch import cached
from stallbook.sources.warehouse import Warehouse
from stallbook.streaming.admission import process_ready_rows
from stallbook.streaming.batches import StreamRun
from stallbook.streaming.upserts import upsert

LAST_PAYMENTS = Table(
    "live_payments",
    "last_payments",
    ORDER_PAYMENTS.types,
    key=("order_id",),
    precedence=(HIGHEST_SEQUENCE_FIRST,),
)


def stream_staged_orders(
    warehouse: Warehouse,
    orders: DataFrame,
    read_customers: Callable[[], DataFrame],
    run: StreamRun,
    waiting: Table | None = None,
) -> None:
    """Upsert a stream of raw orders into staging, using the same rules as a full reload."""

    def read_parents() -> Frames:
        return {CUSTOMERS.name: read_customers().select(*CUSTOMERS.key)}

    upsert_orders = partial(upsert, warehouse, ORDERS)
    process_ready_rows(
        warehouse, ORDERS, orders, read_parents, waiting, run, upsert_orders
    )


def stream_new_customers(
    warehouse: Warehouse, customers: DataFrame, run: StreamRun
) -> None:
    """Insert each new customer into the dimension, using the first batch that contains its ID."""

    def process_batch(batch: DataFrame, _: str) -> None:
        with cached(batch):
            staged = {CUSTOMERS.name: stage(CUSTOMERS, {CUSTOMERS.name: batch})}
            candidates = {DIM_CUSTOMER: extract_members(DIM_CUSTOMER, staged)}
            insert_new_members(warehouse, candidates, make_key_filter(batch))

    run.apply(customers, process_batch)


def stream_last_payments(
    warehouse: Warehouse,
    payments: DataFrame,
    read_orders: Callable[[], DataFrame],
    run: StreamRun,
    waiting: Table | None = None,
) -> None:
    """Keep each staged order's payment with the highest sequence number in ``LAST_PAYMENTS``."""

    def read_parents() -> Frames:
        return {ORDERS.name: read_orders().select(*ORDERS.key)}

    upsert_payments = partial(upsert, warehouse, LAST_PAYMENTS)
    process_ready_rows(
        warehouse, ORDER_PAYMENTS, payments, read_parents, waiting, run, upsert_payments
    )
