"""Seller performance metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame

from stallbook.functions.arithmetic import aliased_exprs, percent
from stallbook.functions.measures import (
    AVG_REVIEW,
    GMV,
    ITEM_COUNT,
    LATE_RATE_PCT,
    ORDER_COUNT,
)
from stallbook.operators.ranking import with_descending_rank
from stallbook.plans.sales import RawSales, Sales
from stallbook.scratch import materialize


def scorecard(sales: Sales) -> DataFrame:
    """Summarize sales, reviews and late deliveries per seller, with each seller's GMV rank."""
    seller_metrics = (
        sales.items("seller_id", "order_id", "item_value", "review_score", "days_late")
        .groupBy("seller_id")
        .agg(
            *aliased_exprs(
                orders=ORDER_COUNT,
                items_cnt=ITEM_COUNT,
                gmv=GMV,
                avg_review=AVG_REVIEW,
                late_rate_pct=LATE_RATE_PCT,
            )
        )
    )
    return with_descending_rank(
        materialize(seller_metrics, "sellers"), "gmv", "gmv_rank"
    )


def dispatch_record(sales: RawSales) -> DataFrame:
    """Count missed shipping deadlines per seller, and the late deliveries that followed.

    This separates seller delays from carrier delays. An order counts once per seller, against the
    earliest deadline of that seller's items, and only if it has a deadline and was shipped.
    """
    shipped_col = "order_delivered_carrier_date"
    shipments = (
        sales.items(
            "seller_id", "order_id", "shipping_limit_date", shipped_col, "days_late"
        )
        .groupBy("seller_id", "order_id")
        .agg(
            *aliased_exprs(
                left_late=f"any({shipped_col} > shipping_limit_date)",
                late="any(days_late > 0)",
            )
        )
        .filter("left_late IS NOT NULL")
    )
    return shipments.groupBy("seller_id").agg(
        *aliased_exprs(
            shipped_orders="count(*)",
            late_dispatches="count_if(left_late)",
            late_dispatch_pct=percent("count_if(left_late)", "count(*)"),
            late_deliveries="count_if(late)",
            late_after_late_dispatch="count_if(late AND left_late)",
        )
    )
