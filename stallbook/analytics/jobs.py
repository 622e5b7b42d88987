"""Job entry points that run each analysis on a directory of raw exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stallbook.analytics import (
    baskets,
    customers,
    delivery,
    payments,
    products,
    quality,
    sellers,
    sketches,
)
from stallbook.plans.sales import exported_sales
from stallbook.plans.staging import stage
from stallbook.schema import ORDER_ITEMS, ORDER_PAYMENTS, ORDERS
from stallbook.sources.exports import read_exports
from stallbook.sources.warehouse import Warehouse


def sales_cube(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Aggregate sales by year, customer state and category, with all subtotals."""
    return products.cube(exported_sales(spark, raw_dir))


def category_growth(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Compute month-over-month growth and cumulative GMV per category."""
    return products.monthly_growth(exported_sales(spark, raw_dir))


def top_products(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return the top five products by GMV in each category."""
    return products.top_products(exported_sales(spark, raw_dir))


def product_families(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Group products that are repeatedly bought together, as candidates for bundles."""
    return baskets.product_families(exported_sales(spark, raw_dir))


def frequent_categories(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Find sets of categories that frequently appear in the same order."""
    return baskets.frequent_categories(exported_sales(spark, raw_dir))


def seller_scorecard(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Summarize sales, reviews and late deliveries per seller, ranked by GMV."""
    return sellers.scorecard(exported_sales(spark, raw_dir))


def seller_dispatch(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Count missed shipping deadlines per seller, and the late deliveries that followed."""
    return sellers.dispatch_record(exported_sales(spark, raw_dir))


def lifetime_value(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Compute recency, order count and spend per unique customer."""
    return customers.lifetime_value(exported_sales(spark, raw_dir))


def customer_cohorts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Compute customer retention by month of first purchase."""
    return customers.cohorts(exported_sales(spark, raw_dir))


def identity_groups(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Group unique ids that are linked by conflicting customer rows and are likely one buyer."""
    return customers.identity_groups(read_exports(spark, raw_dir)["customers"])


def payment_reconciliation(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Reconcile each order's billed amount against its total payments."""
    raw = read_exports(spark, raw_dir)
    return payments.reconcile(
        stage(ORDERS, raw, keep=()), stage(ORDER_ITEMS, raw), stage(ORDER_PAYMENTS, raw)
    )


def scores_by_lateness(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Compute the mean review score by number of days late."""
    return delivery.scores_by_lateness(exported_sales(spark, raw_dir))


def fulfilment_funnel(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Count orders placed, approved, shipped and delivered per month, with mean step durations."""
    return delivery.funnel(stage(ORDERS, read_exports(spark, raw_dir)))


def delivery_backlog(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Count open and overdue orders at the end of each day, excluding cancelled orders."""
    return delivery.backlog(stage(ORDERS, read_exports(spark, raw_dir)))


def cost_by_distance(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Compute freight and delivery time per 250 km band of seller-customer distance."""
    sales = exported_sales(spark, raw_dir)
    return delivery.cost_by_distance(sales, sales.raw["geolocation"])


def estimated_unique_customers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Store daily HLL sketches and merge them to estimate unique customers per month and year."""
    warehouse = Warehouse.scratch(spark)
    table = sketches.DAILY_CUSTOMERS
    daily_sketches = sketches.build_daily_customer_sketches(
        exported_sales(spark, raw_dir)
    )
    warehouse.publish({table: warehouse.write(table, daily_sketches)})
    return sketches.unique_customers_by_period(warehouse.read(table))


def estimated_lateness_quantiles(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Estimate median and tail days late per customer state, which the mean hides."""
    return sketches.lateness_quantiles(exported_sales(spark, raw_dir))


def estimated_best_sellers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Estimate which products account for at least 0.2% of all items sold."""
    return sketches.best_sellers(exported_sales(spark, raw_dir))


def raw_profile(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Profile row, null and estimated distinct counts per raw column, as a pre-refresh check."""
    return sketches.profile_columns(read_exports(spark, raw_dir))


def suspect_values(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Count raw rows with implausible values, such as a delivery before the purchase."""
    return quality.suspect_values(read_exports(spark, raw_dir))


def untranslated_categories(spark: SparkSession, raw_dir: str) -> DataFrame:
    """List categories with no English translation, ordered by GMV."""
    sales = exported_sales(spark, raw_dir)
    return quality.untranslated_categories(sales, sales.raw["category_translation"])
