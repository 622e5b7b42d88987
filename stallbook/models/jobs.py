"""Job entry points that run each model on a directory of raw exports.

Predictions are backtested: a model is trained on data before a cutoff date, and its predictions for
the following period are returned alongside the actual outcomes.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stallbook.analytics.customers import lifetime_value
from stallbook.models import delivery, forecast, recommendations, reviews, segments
from stallbook.plans.sales import RawSales, exported_sales
from stallbook.plans.staging import stage
from stallbook.schema import ORDER_REVIEWS
from stallbook.scratch import temporary_workspace
from stallbook.sources.exports import read_exports

TRAIN_BEFORE = date(2024, 7, 1)
FORECAST_FROM = date(2024, 10, 1)


def late_deliveries(
    spark: SparkSession, raw_dir: str, train_before: date = TRAIN_BEFORE
) -> DataFrame:
    """Predict each order's probability of missing its promised date, as of purchase time."""
    sales = exported_sales(spark, raw_dir)
    return delivery.predict_lateness(sales, sales.raw["geolocation"], train_before)


def delivery_days(
    spark: SparkSession, raw_dir: str, train_before: date = TRAIN_BEFORE
) -> DataFrame:
    """Predict each order's delivery days as of purchase time, to improve promised dates."""
    sales = exported_sales(spark, raw_dir)
    return delivery.predict_delivery_days(sales, sales.raw["geolocation"], train_before)


def unhappy_reviews(
    spark: SparkSession, raw_dir: str, train_before: date = TRAIN_BEFORE
) -> DataFrame:
    """Predict each written review's probability of a low score from its text."""
    staged_reviews = stage(ORDER_REVIEWS, read_exports(spark, raw_dir))
    return reviews.predict_low_scores(staged_reviews, train_before)


def orders_forecast(
    spark: SparkSession, raw_dir: str, first_day: date = FORECAST_FROM
) -> DataFrame:
    """Forecast four weeks of daily orders per customer state."""
    return forecast.forecast_state_orders(exported_sales(spark, raw_dir), first_day)


def buyer_segments(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Assign each customer to one of five segments by recency, frequency and spend."""
    buyers = lifetime_value(exported_sales(spark, raw_dir))
    return segments.segment_buyers(
        buyers.select("customer_unique_id", "recency_days", "orders", "gmv")
    )


def next_products(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Recommend five products per customer, excluding those already purchased."""
    with temporary_workspace(spark) as workspace:
        return recommendations.recommend(
            RawSales(read_exports(spark, raw_dir), workspace.store)
        )
