"""Sales dashboard reports. Periods and groups without sales are omitted, not zero-filled."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallbook.functions.arithmetic import money_total, aliased_exprs, ratio
from stallbook.functions.measures import (
    GMV,
    IS_CANCELED,
    ITEM_COUNT,
    ORDER_COUNT,
    UNKNOWN,
)
from stallbook.plans.sales import Sales

# Default, minimum and maximum number of categories in the best-seller chart.
DEFAULT_LIMIT, MIN_LIMIT, MAX_LIMIT = 10, 1, 30


def parse_grain(grain: str | None) -> str:
    """Return 'hour' if ``grain`` is 'hour' (case-insensitive), otherwise 'day'."""
    return "hour" if str(grain).lower() == "hour" else "day"


def parse_limit(limit: object) -> int:
    """Parse an integer limit and clamp it to the allowed range, or use the default if invalid."""
    try:
        return min(max(int(str(limit)), MIN_LIMIT), MAX_LIMIT)
    except ValueError:
        return DEFAULT_LIMIT


def overview(sales: Sales) -> DataFrame:
    """Return one row of headline KPIs, all 0 if there are no sales.

    Customers are counted by ``customer_unique_id``, not ``customer_id``. Items are pre-aggregated
    by order because two distinct counts in one aggregation would triple the rows.
    """
    orders = (
        sales.items("order_id", "customer_unique_id", "item_value", "review_score")
        .groupBy("order_id", "customer_unique_id")
        .agg(
            *aliased_exprs(
                value=GMV, points="sum(review_score)", scored="count(review_score)"
            )
        )
    )
    return orders.agg(
        *aliased_exprs(
            orders_cnt="count(*)",
            gmv_brl=money_total("value"),
            unique_customers="count(DISTINCT customer_unique_id)",
            avg_review=_ratio_or_zero(
                "sum(points)", "sum(scored)", precision=10, scale=3
            ),
        )
    )


def hourly_sales(sales: Sales) -> DataFrame:
    """Aggregate orders and revenue by ``purchase_date`` and ``purchase_hour``.

    Each order falls in exactly one hour, so every time-based report can roll up these rows.
    """
    return (
        sales.items("purchase_date", "purchase_hour", "order_id", "item_value")
        .groupBy("purchase_date", "purchase_hour")
        .agg(*aliased_exprs(orders=ORDER_COUNT, gross_revenue=GMV))
    )


def sales_trend(hours: DataFrame, grain: str | None = "day") -> DataFrame:
    """Return ``hourly_sales`` as a daily or hourly time series, in chronological order."""
    label_expr = "STRING(purchase_date)"
    if parse_grain(grain) == "hour":
        label_expr += " || format_string(' %02d:00', purchase_hour)"
        trend = hours.withColumn("label", F.expr(label_expr))
    else:
        trend = _roll_up_hourly_sales(hours, label=label_expr)
    return trend.selectExpr("label", "orders", "gross_revenue AS gmv_brl").orderBy(
        "label"
    )


def sales_by_year(hours: DataFrame) -> DataFrame:
    """Roll up ``hourly_sales`` to GMV per year."""
    yearly_sales = _roll_up_hourly_sales(hours, year="year(purchase_date)")
    return yearly_sales.selectExpr("year", "gross_revenue AS gmv_brl").orderBy("year")


def sales_by_weekday(hours: DataFrame) -> DataFrame:
    """Roll up ``hourly_sales`` by day of the week (Monday = 1)."""
    weekday_sales = _roll_up_hourly_sales(
        hours, dow="weekday(purchase_date) + 1", label="dayname(purchase_date)"
    )
    return weekday_sales.orderBy("dow")


def sales_by_hour(hours: DataFrame) -> DataFrame:
    """Roll up ``hourly_sales`` by hour of the day, across all dates."""
    return _roll_up_hourly_sales(hours, hour="purchase_hour").orderBy("hour")


def best_categories(sales: Sales, limit: object = DEFAULT_LIMIT) -> DataFrame:
    """Return the top categories by order count. An order counts once in each of its categories."""
    return (
        sales.items("category", "order_id")
        .groupBy("category")
        .agg(*aliased_exprs(orders=ORDER_COUNT))
        .orderBy(F.desc("orders"), "category")
        .limit(parse_limit(limit))
    )


def items_by_payment_type(sales: Sales) -> DataFrame:
    """Count items by the trimmed payment type of their order's last payment."""
    label_expr = f"if(trim(payment_type) <> '', trim(payment_type), {UNKNOWN})"
    return (
        sales.items("payment_type")
        .groupBy(*aliased_exprs(payment_type=label_expr))
        .agg(*aliased_exprs(rows_cnt=ITEM_COUNT))
        .orderBy(F.desc("rows_cnt"), "payment_type")
    )


def state_table(sales: Sales) -> DataFrame:
    """Return orders, revenue and average order value per customer state, then a total row."""
    items = sales.items("customer_state", "order_id", "item_value")
    return _aggregate_with_total(
        items.withColumnRenamed("customer_state", "state"), "state"
    )


def category_items(sales: Sales, with_status: bool = False) -> DataFrame:
    """Select the input for ``category_table``. Cancellation rates require ``with_status``."""
    status_cols = ["order_status"] if with_status else []
    return sales.items("category", "order_id", "item_value", *status_cols)


def category_table(items: DataFrame) -> DataFrame:
    """Return orders, revenue, average order value and basket size per category, then a total row.

    ``cancel_rate`` is the fraction of orders that were cancelled, or null if ``items`` has no
    ``order_status`` column. Cancelled orders still count as revenue.
    """
    has_status = "order_status" in items.columns
    cancel_rate = _ratio_or_zero("flagged_orders", "total_orders", scale=4)
    return _aggregate_with_total(
        items,
        "category",
        flag=IS_CANCELED if has_status else "FALSE",
        avg_basket_size=_ratio_or_zero("items_cnt", "total_orders"),
        cancel_rate=cancel_rate if has_status else "CAST(NULL AS DECIMAL(18,4))",
    )


def _roll_up_hourly_sales(hours: DataFrame, **group_exprs: str) -> DataFrame:
    totals = aliased_exprs(
        orders="sum(orders)", gross_revenue=money_total("gross_revenue")
    )
    return hours.groupBy(*aliased_exprs(**group_exprs)).agg(*totals)


def _ratio_or_zero(total: str, count: str, precision: int = 18, scale: int = 2) -> str:
    return ratio(f"coalesce({total}, 0)", f"greatest({count}, 1)", precision, scale)


def _aggregate_with_total(
    items: DataFrame, group_col: str, flag: str = "FALSE", **extra_exprs: str
) -> DataFrame:
    """Aggregate by ``group_col`` and add a grand total that counts each order once, in one pass.

    ``extra_exprs`` may reference ``items_cnt`` and ``flagged_orders``, the number of orders that
    match the predicate ``flag``.
    """
    order_groups = (
        items.groupBy("order_id", group_col)
        .agg(*aliased_exprs(value=GMV, units=ITEM_COUNT, flagged=f"bool_or({flag})"))
        .selectExpr(
            "*",
            f"row_number() OVER (PARTITION BY order_id ORDER BY flagged DESC, {group_col}) AS turn",
        )
    )
    # Every group of an order adds its value to the total, but only the first counts as an order.
    stacked_df = order_groups.selectExpr(
        "value",
        "units",
        f"stack(2, FALSE, {group_col}, order_id, flagged, "
        "TRUE, NULL, if(turn = 1, order_id, NULL), flagged AND turn = 1) "
        f"AS (is_total, {group_col}, order_id, flagged)",
    )
    # The placeholder affects no metric, but guarantees a total row when the input is empty.
    placeholder_total = items.sparkSession.sql("SELECT TRUE AS is_total")
    return (
        stacked_df.unionByName(placeholder_total, allowMissingColumns=True)
        .groupBy("is_total", group_col)
        .agg(
            *aliased_exprs(
                total_orders="count(order_id)",
                gross_revenue=money_total("value"),
                items_cnt="sum(units)",
                flagged_orders="count_if(flagged)",
            )
        )
        .select(
            "is_total",
            F.expr(f"if(is_total, 'Total', {group_col})").alias(group_col),
            "total_orders",
            "gross_revenue",
            *aliased_exprs(
                aov=_ratio_or_zero("gross_revenue", "total_orders"), **extra_exprs
            ),
        )
        .orderBy("is_total", F.desc("total_orders"), F.asc_nulls_last(group_col))
    )
