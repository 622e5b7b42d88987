"""On-demand warehouse queries: named reports, sales for one dimension member, and ad hoc SQL.

Each request computes only its own result and never modifies a stored table.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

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
from stallbook.models.recommendations import recommend
from stallbook.plans.fact import NATURAL_COLUMNS, read_for_member
from stallbook.plans.sales import MartSales, RawSales
from stallbook.reports import dashboard
from stallbook.reports.views import KPI_VIEWS, publish_views
from stallbook.schema import DIM_CUSTOMER, DIM_PRODUCT, DIM_SELLER
from stallbook.sources.warehouse import Warehouse

MEMBER_DIMENSIONS = {
    "customer": DIM_CUSTOMER,
    "seller": DIM_SELLER,
    "product": DIM_PRODUCT,
}


class Report(NamedTuple):
    """A report definition: its compute function, input readers and optional parameter parser."""

    compute: Callable[..., DataFrame]
    inputs: tuple[Callable[[Warehouse], object], ...]
    parse: Callable[[str | None], object] | None = None


class ReportResult(NamedTuple):
    """A report's rows and its effective parameter value, as a string."""

    rows: DataFrame
    applied: str | None


def _read_mart_sales(warehouse: Warehouse) -> MartSales:
    return MartSales(warehouse.snapshot("dm"))


def _read_staged_sales(warehouse: Warehouse) -> RawSales:
    """Read sales from staging, which has columns that the mart omits."""
    return RawSales(warehouse.snapshot("stg"))


def _read_hourly_sales(warehouse: Warehouse) -> DataFrame:
    return dashboard.hourly_sales(_read_mart_sales(warehouse))


def _category_items_reader(with_status: bool) -> Callable[[Warehouse], DataFrame]:
    return lambda warehouse: dashboard.category_items(
        _read_mart_sales(warehouse), with_status
    )


def _tables(layer: str, *names: str) -> tuple[Callable[[Warehouse], DataFrame], ...]:
    return tuple(
        lambda warehouse, name=name: warehouse.snapshot(layer)[name] for name in names
    )


def _read_raw_layer(warehouse: Warehouse) -> object:
    return warehouse.snapshot("raw")


_SALES_REPORTS = {
    "kpi_overview": dashboard.overview,
    "payment_mix": dashboard.items_by_payment_type,
    "state_key_metrics": dashboard.state_table,
    **{view.name: view.over for view in KPI_VIEWS},
    "sales_cube": products.cube,
    "sales_by_state_and_category": products.sales_by_state_and_category,
    "category_growth": products.monthly_growth,
    "top_products": products.top_products,
    "product_families": baskets.product_families,
    "frequent_categories": baskets.frequent_categories,
    "seller_scorecard": sellers.scorecard,
    "lifetime_value": customers.lifetime_value,
    "customer_cohorts": customers.cohorts,
    "scores_by_lateness": delivery.scores_by_lateness,
    "estimated_lateness_quantiles": sketches.lateness_quantiles,
    "estimated_best_sellers": sketches.best_sellers,
    "estimated_unique_customers": lambda sales: sketches.unique_customers_by_period(
        sketches.build_daily_customer_sketches(sales)
    ),
    "next_products": recommend,
}
REPORTS = {
    "sales_trend": Report(
        dashboard.sales_trend, (_read_hourly_sales,), dashboard.parse_grain
    ),
    "best_category_by_orders": Report(
        dashboard.best_categories, (_read_mart_sales,), dashboard.parse_limit
    ),
    "transaction_by_year": Report(dashboard.sales_by_year, (_read_hourly_sales,)),
    "orders_revenue_by_dow": Report(dashboard.sales_by_weekday, (_read_hourly_sales,)),
    "orders_revenue_by_hour": Report(dashboard.sales_by_hour, (_read_hourly_sales,)),
    "category_key_metrics": Report(
        dashboard.category_table, (_category_items_reader(False),)
    ),
    "category_cancel_metrics": Report(
        dashboard.category_table, (_category_items_reader(True),)
    ),
    **{
        name: Report(compute, (_read_mart_sales,))
        for name, compute in _SALES_REPORTS.items()
    },
    "seller_dispatch": Report(sellers.dispatch_record, (_read_staged_sales,)),
    "fulfilment_funnel": Report(delivery.funnel, _tables("stg", "orders")),
    "delivery_backlog": Report(delivery.backlog, _tables("stg", "orders")),
    "payment_reconciliation": Report(
        payments.reconcile, _tables("stg", "orders", "order_items", "order_payments")
    ),
    "cost_by_distance": Report(
        delivery.cost_by_distance, (_read_staged_sales, *_tables("raw", "geolocation"))
    ),
    "untranslated_categories": Report(
        quality.untranslated_categories,
        (_read_mart_sales, *_tables("stg", "category_translation")),
    ),
    "identity_groups": Report(customers.identity_groups, _tables("raw", "customers")),
    "raw_profile": Report(sketches.profile_columns, (_read_raw_layer,)),
    "suspect_values": Report(quality.suspect_values, (_read_raw_layer,)),
}


def run_report(
    spark: SparkSession, warehouse_dir: str, name: str, parameter: str | None = None
) -> ReportResult:
    """Run a report from ``REPORTS`` by name.

    ``parameter`` is the grain for ``sales_trend`` or the limit for ``best_category_by_orders``.
    """
    report = REPORTS[name]
    warehouse = Warehouse(spark, warehouse_dir)
    inputs = [read(warehouse) for read in report.inputs]
    if not report.parse:
        return ReportResult(report.compute(*inputs), None)
    applied_param = report.parse(parameter)
    return ReportResult(report.compute(*inputs, applied_param), str(applied_param))


def member_sales(
    spark: SparkSession, warehouse_dir: str, dimension: str, member_id: str | None
) -> DataFrame:
    """Return all fact rows for one customer, seller or product.

    Surrogate keys are replaced with natural keys.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    fact_df = read_for_member(warehouse, MEMBER_DIMENSIONS[dimension], member_id)
    return MartSales.of_part(warehouse.snapshot("dm"), fact_df).items(*NATURAL_COLUMNS)


def run_sql(
    spark: SparkSession, warehouse_dir: str, query: str, prefix: str = ""
) -> DataFrame:
    """Run a query on the ``raw``, ``stg`` and ``dm`` databases, each prefixed with ``prefix``."""
    warehouse = Warehouse(spark, warehouse_dir, prefix)
    warehouse.create_layers()
    publish_views(warehouse)
    return spark.sql(query)
