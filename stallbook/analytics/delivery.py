"""Delivery analytics: fulfilment funnel, backlog, cost by distance and reviews by lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame

from stallbook.functions.arithmetic import mean, aliased_exprs
from stallbook.functions.dates import day_of, days_between, month_of
from stallbook.functions.geo import great_circle_km
from stallbook.functions.measures import AVG_REVIEW, IS_CANCELED, ITEM_COUNT
from stallbook.operators.joins import lookup
from stallbook.operators.ranking import lower_median
from stallbook.plans.sales import RawSales, Sales
from stallbook.scratch import materialize

ZIP_PREFIXES = ("seller_zip_code_prefix", "customer_zip_code_prefix")


def scores_by_lateness(sales: Sales) -> DataFrame:
    """Return order counts and mean review score by days late, counting each order once."""
    return (
        sales.items("order_id", "days_late", "review_score")
        .distinct()
        .groupBy("days_late")
        .agg(
            *aliased_exprs(
                orders="count(*)",
                scored_orders="count(review_score)",
                avg_review=AVG_REVIEW,
            )
        )
    )


def funnel(orders: DataFrame) -> DataFrame:
    """Return staged order counts and mean duration for each funnel step, by purchase month.

    An order has reached a step if its timestamp is non-null, regardless of status. Durations are
    calendar days since the previous step, averaged over orders that have both timestamps.
    """
    placed_col = "order_purchase_timestamp"
    approved_col = "order_approved_at"
    shipped_col = "order_delivered_carrier_date"
    delivered_col = "order_delivered_customer_date"
    metrics = aliased_exprs(
        placed="count(*)",
        approved=f"count({approved_col})",
        shipped=f"count({shipped_col})",
        delivered=f"count({delivered_col})",
        canceled=f"count_if({IS_CANCELED})",
        days_to_approve=mean(days_between(placed_col, approved_col)),
        days_to_ship=mean(days_between(approved_col, shipped_col)),
        days_in_transit=mean(days_between(shipped_col, delivered_col)),
    )
    orders_by_month = orders.filter(f"{placed_col} IS NOT NULL").groupBy(
        *aliased_exprs(month=month_of(placed_col))
    )
    return orders_by_month.agg(*metrics).orderBy("month")


def backlog(orders: DataFrame) -> DataFrame:
    """Count the open and overdue staged orders at the end of each calendar day.

    Each order emits +1 on the day it opens or becomes overdue, and -1 on delivery. The cost is thus
    independent of how long orders stay open, and the running sums process one row per day.
    """
    order_dates = orders.filter("order_purchase_timestamp IS NOT NULL").selectExpr(
        f"{day_of('order_purchase_timestamp')} AS purchased",
        f"{day_of('order_delivered_customer_date')} AS delivered",
        f"{day_of('order_estimated_delivery_date')} AS promised",
        "greatest(promised + 1, purchased) AS due",
        f"INT(NOT {IS_CANCELED} AND (delivered > purchased) IS NOT FALSE) AS opens",
        "opens * INT(promised IS NOT NULL AND (delivered > due) IS NOT FALSE) AS runs_over",
    )
    deltas = order_dates.selectExpr("""
        stack(
            3,
            purchased, TRUE, opens, 0,
            due, FALSE, 0, runs_over,
            coalesce(delivered, purchased), FALSE,
            nvl2(delivered, -opens, 0), nvl2(delivered, -runs_over, 0)
        ) AS (day, is_purchase, opened, ran_over)
        """).filter("is_purchase OR opened <> 0 OR ran_over <> 0")
    running_totals = deltas.groupBy("day").agg(
        *aliased_exprs(
            open_orders="sum(sum(opened)) OVER (ORDER BY day)",
            overdue_orders="sum(sum(ran_over)) OVER (ORDER BY day)",
            next_change="lead(day) OVER (ORDER BY day)",
            last_day="max(max(day) FILTER (WHERE is_purchase)) OVER ()",
        )
    )
    return running_totals.filter("day <= last_day").selectExpr(
        "explode(sequence(day, least(next_change - 1, last_day))) AS full_date",
        "open_orders",
        "overdue_orders",
    )


def get_zip_prefix_locations(geolocation: DataFrame) -> DataFrame:
    """Return the median ``lat`` and ``lng`` per zip ``prefix``. Medians are robust to outliers."""
    points = geolocation.selectExpr(
        "geolocation_zip_code_prefix AS prefix",
        "DOUBLE(geolocation_lat) AS lat",
        "DOUBLE(geolocation_lng) AS lng",
    ).dropna()
    coordinates = points.unpivot("prefix", ["lat", "lng"], "axis", "degrees")
    return (
        lower_median(coordinates, "degrees", ["prefix", "axis"])
        .groupBy("prefix")
        .pivot("axis", ["lat", "lng"])
        .max("degrees")
    )


def with_distance(df: DataFrame, geolocation: DataFrame) -> DataFrame:
    """Add ``distance_km`` between the two ``ZIP_PREFIXES``; null if either has no location."""
    locations = materialize(get_zip_prefix_locations(geolocation), "locations")
    geocoded = df
    for suffix, prefix_col in zip("ab", ZIP_PREFIXES):
        coordinates = locations.toDF(prefix_col, f"lat_{suffix}", f"lng_{suffix}")
        geocoded = lookup(geocoded, coordinates, prefix_col, how="left")
    distance = great_circle_km("lat_a", "lng_a", "lat_b", "lng_b")
    return geocoded.selectExpr(*df.columns, f"{distance} AS distance_km")


def cost_by_distance(
    sales: RawSales, geolocation: DataFrame, band_km: int = 250
) -> DataFrame:
    """Return item count, mean freight and mean delivery days per seller-customer distance band."""
    items = sales.items(*ZIP_PREFIXES, "freight_value", "days_to_deliver")
    return (
        with_distance(items, geolocation)
        .groupBy(
            *aliased_exprs(band_km=f"INT(floor(distance_km / {band_km}) * {band_km})")
        )
        .agg(
            *aliased_exprs(
                items_cnt=ITEM_COUNT,
                avg_freight=mean("freight_value", precision=18),
                avg_days_to_deliver=mean("days_to_deliver"),
            )
        )
    )
