"""Payment reconciliation from staging, since the fact table keeps only one payment per order."""

from __future__ import annotations

from pyspark.sql import DataFrame

from stallbook.functions.arithmetic import money_total, aliased_exprs
from stallbook.functions.measures import GMV, item_value
from stallbook.operators.sets import union_all

_OUTCOME = """
    CASE
        WHEN items_cnt = 0 THEN 'no_items'
        WHEN payments_cnt = 0 THEN 'no_payment'
        WHEN paid = billed THEN 'matched'
        WHEN paid < billed THEN 'underpaid'
        ELSE 'overpaid'
    END
"""


def reconcile(orders: DataFrame, items: DataFrame, payments: DataFrame) -> DataFrame:
    """Return the total billed, the total paid and their difference for each staged order."""
    charges = items.selectExpr(
        "order_id", f"{item_value('price', 'freight_value')} AS item_value"
    )
    receipts = payments.selectExpr("order_id", "coalesce(payment_value, 0) AS receipt")
    return (
        union_all([orders.select("order_id"), charges, receipts])
        .groupBy("order_id")
        .agg(
            *aliased_exprs(
                items_cnt="count(item_value)",
                payments_cnt="count(receipt)",
                billed=GMV,
                paid=money_total("receipt"),
            )
        )
        .select(
            "*",
            *aliased_exprs(
                difference="CAST(paid - billed AS DECIMAL(18,2))", outcome=_OUTCOME
            ),
        )
    )
