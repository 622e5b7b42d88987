"""Match a stream of items to a stream of orders, regardless of which arrives first.

A stream-stream join can emit unmatched rows only when a watermark evicts them from state. Here,
unmatched items are persisted in a table so they can be matched however late the order arrives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from stallbook.operators.dedup import first_per_key
from stallbook.operators.joins import lookup, make_key_filter
from stallbook.plans.staging import has_key
from stallbook.schema import BOOLEAN, INT, ORDER_ITEMS, ORDERS, TEXT, TIME, Table
from stallbook.scratch import cached
from stallbook.session import run_concurrently
from stallbook.sources.warehouse import Warehouse
from stallbook.streaming.batches import StreamRun
from stallbook.streaming.upserts import write_upsert

SEEN_ORDERS = Table(
    "live_matches",
    "seen_orders",
    {"order_id": TEXT, "order_purchase_ts": TIME},
    key=ORDERS.key,
)
ITEM_MATCHES = Table(
    "live_matches",
    "item_matches",
    {
        "order_id": TEXT,
        "order_item_id": INT,
        "has_order": BOOLEAN,
        "order_purchase_ts": TIME,
    },
    key=ORDER_ITEMS.key,
    precedence=("NOT has_order",),
)
"""Every item seen, matched or unmatched, with the earliest purchase timestamp of its order."""


def stream_item_matches(
    warehouse: Warehouse, items: DataFrame, orders: DataFrame, run: StreamRun
) -> None:
    """Maintain ``ITEM_MATCHES``. Both streams run as one query with one checkpoint."""
    events = (
        items.filter(has_key(ORDER_ITEMS))
        .select(*ORDER_ITEMS.key)
        .unionByName(
            orders.filter(has_key(ORDERS)).selectExpr(
                "order_id", "order_purchase_timestamp AS order_purchase_ts"
            ),
            allowMissingColumns=True,
        )
    )

    def process_batch(batch: DataFrame, _: str) -> None:
        with cached(batch):
            _match_batch(warehouse, batch)

    run.apply(events, process_batch)


def _match_batch(warehouse: Warehouse, events: DataFrame) -> None:
    new_orders = events.filter("order_item_id IS NULL").select(*SEEN_ORDERS.columns)
    new_items = events.filter("order_item_id IS NOT NULL").select(*ORDER_ITEMS.key)

    key_filter = make_key_filter(events)
    existing_orders = key_filter(warehouse.read(SEEN_ORDERS), "order_id")
    existing_items = key_filter(warehouse.read(ITEM_MATCHES), "order_id")
    orders = first_per_key(new_orders.unionByName(existing_orders), SEEN_ORDERS.key)
    items = new_items.unionByName(existing_items.select(*ORDER_ITEMS.key))
    matches = lookup(
        items, orders.selectExpr("*", "TRUE AS found"), "order_id", how="left"
    )

    changes = {
        SEEN_ORDERS: new_orders,
        ITEM_MATCHES: matches.selectExpr("*", "found IS NOT NULL AS has_order"),
    }
    versions = run_concurrently(
        warehouse.spark,
        lambda table: write_upsert(warehouse, table, changes[table], key_filter),
        changes,
    )
    warehouse.publish(dict(zip(changes, versions)))
