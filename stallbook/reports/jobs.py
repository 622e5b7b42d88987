"""Job entry points that compute KPI views and dashboard reports from a folder of raw exports.

Single-report jobs stage only the columns they need and persist nothing. Multi-report jobs
materialize the star schema once, in a scratch warehouse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallbook.operators.sets import union_all
from stallbook.plans.refresh import refresh, scratch_mart
from stallbook.plans.sales import MartSales, exported_sales
from stallbook.reports import dashboard, export, requests, views
from stallbook.scratch import scratch_folder
from stallbook.session import run_concurrently
from stallbook.sources.warehouse import Warehouse

QUARTER_BETWEEN_STATES = """
    SELECT
        seller_state,
        customer_state,
        count(DISTINCT order_id) AS orders,
        count(*) AS items_cnt,
        CAST(sum(coalesce(item_price, 0) + coalesce(freight_value, 0)) AS DECIMAL(18,2)) AS gmv
    FROM {dm}.fact_sales
    JOIN {dm}.dim_seller USING (seller_sk)
    JOIN {dm}.dim_customer USING (customer_sk)
    WHERE order_date_id BETWEEN 20241001 AND 20241231
    GROUP BY seller_state, customer_state
"""

SAMPLE_REQUESTS = (
    *(("sales_trend", grain, "label", "gmv_brl") for grain in (None, "HOUR", "week")),
    *(
        ("best_category_by_orders", limit, "category", "NULL")
        for limit in ("8", "0", "99", "ten")
    ),
    ("seller_scorecard", None, "seller_id", "gmv"),
)
"""Tuples of (report name, unparsed user parameter, label column, GMV expression)."""


def monthly_kpis(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return orders, GMV and average review score per purchase month."""
    return views.MONTHLY.over(exported_sales(spark, raw_dir))


def sales_by_state(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return orders and GMV per customer state."""
    return views.SALES_BY_STATE.over(exported_sales(spark, raw_dir))


def category_item_revenue(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return items sold and revenue, excluding freight, per category."""
    return views.CATEGORY_ITEM_REVENUE.over(exported_sales(spark, raw_dir))


def delivery_by_month(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return delivered orders and average days late (negative if early) per purchase month."""
    return views.DELIVERY_BY_MONTH.over(exported_sales(spark, raw_dir))


def last_payment_mix(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Count orders by the type of their last payment.

    ``total_paid`` counts that payment once per item, so it isn't the amount actually received.
    """
    return views.LAST_PAYMENT_MIX.over(exported_sales(spark, raw_dir))


def monthly_gmv(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return GMV, orders and average order value per month."""
    return views.MONTHLY_GMV.over(exported_sales(spark, raw_dir))


def review_distribution(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return items sold per review score, and their percentage of all scored items."""
    return views.REVIEW_DISTRIBUTION.over(exported_sales(spark, raw_dir))


def delivery_by_state(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return the late delivery rate per customer state.

    ``avg_delivery_days`` measures days late, not transit time.
    """
    return views.DELIVERY_BY_STATE.over(exported_sales(spark, raw_dir))


def category_shares(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return GMV, including freight, and its percentage of the total per category."""
    return views.CATEGORY_SHARES.over(exported_sales(spark, raw_dir))


def publish_kpi_views(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Build the mart, publish the nine views, and summarize each column by querying them."""
    warehouse = scratch_mart(spark, raw_dir)
    warehouse.create_layers()
    views.publish_views(warehouse)
    return views.summarize_views(warehouse)


def overview(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return the headline KPIs: orders, GMV, unique customers and average review score."""
    return dashboard.overview(exported_sales(spark, raw_dir))


def daily_trend(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return orders and GMV per day."""
    return dashboard.sales_trend(_hourly_sales(spark, raw_dir), "day")


def hourly_trend(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return orders and GMV per date and hour."""
    return dashboard.sales_trend(_hourly_sales(spark, raw_dir), "hour")


def sales_by_year(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return GMV per purchase year."""
    return dashboard.sales_by_year(_hourly_sales(spark, raw_dir))


def best_categories(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return the top ten categories by order count."""
    return dashboard.best_categories(exported_sales(spark, raw_dir))


def items_by_payment_type(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Count items sold per payment type."""
    return dashboard.items_by_payment_type(exported_sales(spark, raw_dir))


def sales_by_weekday(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return orders and revenue per day of the week."""
    return dashboard.sales_by_weekday(_hourly_sales(spark, raw_dir))


def sales_by_hour(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return orders and revenue per hour of the day."""
    return dashboard.sales_by_hour(_hourly_sales(spark, raw_dir))


def state_table(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return key metrics per customer state, with a total row."""
    return dashboard.state_table(exported_sales(spark, raw_dir))


def category_table(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return key metrics per category, with a total row. The cancellation rate is null."""
    return dashboard.category_table(
        dashboard.category_items(exported_sales(spark, raw_dir))
    )


def category_cancellations(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return key metrics and the cancellation rate per category, with a total row."""
    items = dashboard.category_items(exported_sales(spark, raw_dir), with_status=True)
    return dashboard.category_table(items)


def export_dashboard(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Build the mart, export the ten dashboard JSON documents, and return their scalar values."""
    folder = scratch_folder(spark, "dashboard")
    export.export_dashboard(
        spark, MartSales(scratch_mart(spark, raw_dir).snapshot("dm")), folder
    )
    return export.read_document_values(spark, folder).filter("path <> 'note'")


def answered_requests(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Refresh a scratch warehouse, run the eight sample report requests, and union the results."""
    warehouse = Warehouse.scratch(spark)
    refresh(warehouse, raw_dir, retry_wait=0)
    results = []
    for request_no, (name, parameter, label_col, gmv_expr) in enumerate(
        SAMPLE_REQUESTS, start=1
    ):
        df, applied_param = requests.run_report(spark, warehouse.root, name, parameter)
        request_cols = F.lit(request_no).alias("request_no"), F.lit(applied_param).cast(
            "string"
        ).alias("applied")
        gmv = F.expr(gmv_expr).cast("decimal(18,2)").alias("gmv")
        results.append(
            df.select(*request_cols, F.col(label_col).alias("label"), "orders", gmv)
        )
    return union_all(results)


def extreme_members_sales(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Build the mart and return sales for the top and bottom customer, seller and product.

    Members of each dimension are ranked by item count.
    """
    warehouse = scratch_mart(spark, raw_dir)

    def get_top_and_bottom_sales(dimension: str) -> DataFrame:
        table = requests.MEMBER_DIMENSIONS[dimension]
        mart = warehouse.snapshot("dm")
        (surrogate_key,), natural_key = table.key, table.natural_key
        item_counts = (
            MartSales(mart).items(surrogate_key).groupBy(surrogate_key).count()
        )
        item_counts = item_counts.join(mart[table.name], surrogate_key)
        member_ids = item_counts.selectExpr(
            *(f"min(struct({sign}count, {natural_key})).{natural_key}" for sign in "-+")
        )
        return union_all(
            requests.member_sales(spark, warehouse.root, dimension, member_id)
            for member_id in set(member_ids.first())
        ).selectExpr(f"'{dimension}' AS dimension", f"{natural_key} AS member_id", "*")

    return union_all(
        run_concurrently(spark, get_top_and_bottom_sales, requests.MEMBER_DIMENSIONS)
    )


def sales_between_states(
    spark: SparkSession, raw_dir: str, query: str = QUARTER_BETWEEN_STATES
) -> DataFrame:
    """Build the mart and run ad hoc SQL on it. ``{dm}`` is a placeholder for the mart database."""
    warehouse = scratch_mart(spark, raw_dir)
    query = query.replace("{dm}", f"{warehouse.prefix}dm")
    return requests.run_sql(spark, warehouse.root, query, warehouse.prefix)


def _hourly_sales(spark: SparkSession, raw_dir: str) -> DataFrame:
    return dashboard.hourly_sales(exported_sales(spark, raw_dir))
