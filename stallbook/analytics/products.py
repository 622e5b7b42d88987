"""Sales by category and product."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stallbook.functions.arithmetic import money_total, aliased_exprs, percent
from stallbook.functions.measures import GMV, ITEM_COUNT, ORDER_COUNT
from stallbook.plans.sales import Sales
from stallbook.schema import MONEY


def sales_by_state_and_category(sales: Sales) -> DataFrame:
    """Aggregate orders, items and GMV by customer state and category."""
    return (
        sales.items("customer_state", "category", "order_id", "item_value")
        .groupBy("customer_state", "category")
        .agg(*aliased_exprs(orders=ORDER_COUNT, items_cnt=ITEM_COUNT, gmv=GMV))
    )


def cube(sales: Sales) -> DataFrame:
    """Aggregate orders, items and GMV by every subset of year, customer state and category.

    ``rollup_level`` is a bitmask of rolled-up dimensions: 4 for year, 2 for state, 1 for category.
    An order has one year and one state, so order counts are additive over both. The item-level
    aggregation therefore needs only two grouping sets (with and without category) instead of eight.
    """
    items = sales.items(
        "purchase_date", "customer_state", "category", "order_id", "item_value"
    )
    additive_cols = ["year", "customer_state"]
    base_aggregates = (
        items.withColumn("year", F.year("purchase_date"))
        .groupingSets(
            [[*additive_cols, "category"], additive_cols], *additive_cols, "category"
        )
        .agg(
            *aliased_exprs(
                any_category="grouping(category)",
                orders=ORDER_COUNT,
                items_cnt=ITEM_COUNT,
                gmv=GMV,
            )
        )
    )
    category_cols = ["any_category", "category"]
    grouping_sets = [
        [*category_cols, *subset]
        for subset in (additive_cols, ["year"], ["customer_state"], [])
    ]
    return (
        base_aggregates.groupingSets(grouping_sets, *category_cols, *additive_cols)
        .agg(
            *aliased_exprs(
                rollup_level="4 * grouping(year) + 2 * grouping(customer_state) + any_category",
                orders="sum(orders)",
                items_cnt="sum(items_cnt)",
                gmv=money_total("gmv"),
            )
        )
        .select(
            "rollup_level", *additive_cols, "category", "orders", "items_cnt", "gmv"
        )
    )


def monthly_growth(sales: Sales) -> DataFrame:
    """Return monthly GMV per category, with growth over the prior calendar month and GMV to date."""
    category_window = Window.partitionBy("category").orderBy("month")
    is_consecutive_month = F.lag("month").over(category_window) == F.add_months(
        "month", -1
    )
    previous_gmv = F.when(
        is_consecutive_month, F.lag("gmv").over(category_window)
    ).otherwise(0)
    return (
        sales.items("category", "purchase_month", "item_value")
        .groupBy("category", *aliased_exprs(month="purchase_month"))
        .agg(*aliased_exprs(gmv=GMV))
        .withColumn("previous_gmv", previous_gmv.cast(MONEY))
        .select(
            "*",
            *aliased_exprs(
                growth_pct=percent("gmv - previous_gmv", "previous_gmv", precision=18)
            ),
        )
        .withColumn("running_gmv", F.sum("gmv").over(category_window).cast(MONEY))
    )


def top_products(sales: Sales, per_category: int = 5) -> DataFrame:
    """Return the top products by GMV in each category, breaking ties by the smaller product id.

    Spark applies the limit in each task before the shuffle, so large categories don't cause skew.
    """
    rank_window = Window.partitionBy("category").orderBy(F.desc("gmv"), "product_id")
    return (
        sales.items("category", "product_id", "order_id", "item_value")
        .groupBy("category", "product_id")
        .agg(*aliased_exprs(gmv=GMV, orders=ORDER_COUNT, items_cnt=ITEM_COUNT))
        .withColumn("product_rank", F.row_number().over(rank_window))
        .filter(F.col("product_rank") <= per_category)
        .select("category", "product_rank", "product_id", "gmv", "orders", "items_cnt")
    )
