"""Forecast daily orders per customer state.

Most states have too few daily orders to estimate their own trend or weekly seasonality. Both are
therefore estimated across all states and allocated top-down by each state's share of recent orders.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallbook.functions.arithmetic import aliased_exprs
from stallbook.functions.measures import ORDER_COUNT
from stallbook.models.fitting import DIGITS
from stallbook.plans.sales import Sales
from stallbook.scratch import materialize

LEVEL_WEEKS = 8
"""The level is the median over this many weeks, making it robust to promotions and outages."""

TREND_SPANS = 3
"""Lag, in spans of ``LEVEL_WEEKS``, between the two levels used to estimate the trend."""

SHARE_HALF_LIFE_DAYS = 180


def forecast_state_orders(
    sales: Sales, first_day: date, horizon_days: int = 28
) -> DataFrame:
    """Return actual and forecast orders per state and day, trained on data before ``first_day``."""
    start = f"DATE '{first_day}'"
    end = f"DATE '{first_day + timedelta(horizon_days - 1)}'"
    daily_orders = (
        sales.items("customer_state", "purchase_date", "order_id")
        .filter("customer_state IS NOT NULL")
        .groupBy("customer_state", "purchase_date")
        .agg(*aliased_exprs(orders=ORDER_COUNT))
    )
    daily_orders = materialize(daily_orders, "daily-orders")
    age_days = F.expr(f"datediff({start}, purchase_date) - 1")
    history = daily_orders.withColumn("age", age_days).filter("age >= 0")

    decayed_orders = (
        f"sum(orders * greatest(pow(0.5, age / {SHARE_HALF_LIFE_DAYS}), 1e-9))"
    )
    state_shares = history.groupBy("customer_state").agg(
        *aliased_exprs(state_share=_share_of_total(decayed_orders))
    )
    weekday_shares = history.groupBy(
        *aliased_exprs(weekday="weekday(purchase_date)")
    ).agg(*aliased_exprs(weekday_share=_share_of_total("sum(orders)")))
    level, growth = _weekly_level_and_growth(history)

    weeks_ahead = f"(datediff(forecast_date, {start}) + 0.5) / 7 + {LEVEL_WEEKS / 2}"
    weekly_orders = f"greatest({level}D + {growth}D * ({weeks_ahead}), 0)"
    forecast = f"{weekly_orders} * coalesce(weekday_share, 0) * state_share"
    actuals = daily_orders.withColumnRenamed("purchase_date", "forecast_date")
    return (
        state_shares.withColumn(
            "forecast_date", F.expr(f"explode(sequence({start}, {end}))")
        )
        .withColumn("weekday", F.weekday("forecast_date"))
        .join(weekday_shares, "weekday", "left")
        .join(actuals, ["customer_state", "forecast_date"], "left")
        .selectExpr(
            "customer_state",
            "forecast_date",
            "coalesce(orders, 0) AS actual_orders",
            f"round({forecast}, {DIGITS}) AS forecast_orders",
        )
    )


def _share_of_total(measure: str) -> str:
    return f"{measure} / sum({measure}) OVER ()"


def _weekly_level_and_growth(history: DataFrame) -> tuple[float, float]:
    """Return the recent weekly order level and its change per week. Empty weeks count as 0."""
    week_spine = history.selectExpr("max(age) DIV 7 AS oldest").selectExpr(
        "explode(sequence(0L, oldest)) AS week", "0L AS orders"
    )
    weekly_orders = (
        history.selectExpr("age DIV 7 AS week", "orders")
        .union(week_spine)
        .groupBy("week")
        .agg(*aliased_exprs(orders="sum(orders)", span=f"week DIV {LEVEL_WEEKS}"))
    )
    level, earlier_level = weekly_orders.selectExpr(
        "coalesce(median(if(span = 0, orders, NULL)), 0)",
        f"median(if(span = {TREND_SPANS}, orders, NULL))",
    ).first()
    return level, (
        0.0
        if earlier_level is None
        else (level - earlier_level) / (TREND_SPANS * LEVEL_WEEKS)
    )
