"""The nine KPI views. Each can be evaluated as a DataFrame or registered in the catalog."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql.types import NumericType

from stallbook.functions.arithmetic import mean, money_total, percent_of_total, ratio
from stallbook.functions.measures import (
    AVG_REVIEW,
    GMV,
    ITEM_COUNT,
    LATE_RATE_PCT,
    ORDER_COUNT,
    UNKNOWN,
)
from stallbook.plans.sales import Sales, mart_items_sql
from stallbook.session import run_concurrently, create_local_df
from stallbook.sources.warehouse import Warehouse


@dataclass(frozen=True)
class KpiView:
    """An aggregation over sold items. ``groups`` and ``measures`` map column names to SQL."""

    name: str
    reads: tuple[str, ...]
    groups: dict[str, str]
    measures: dict[str, str]
    where: str = "TRUE"
    largest_first: str | None = None

    def over(self, sales: Sales) -> DataFrame:
        """Evaluate the view against any sales source."""
        items = sales.items(*self.reads)
        return items.sparkSession.sql(self.sql("{items}"), items=items)

    def sql(self, items: str) -> str:
        """Build the view's query over the relation ``items``.

        Rows are sorted by ``largest_first`` descending, if set, and then by the grouping columns.
        """
        select_exprs = [
            f"{expr} AS {name}"
            for name, expr in {**self.groups, **self.measures}.items()
        ]
        sort_exprs = [f"{self.largest_first} DESC"] if self.largest_first else []
        sort_exprs += [f"{name} NULLS LAST" for name in self.groups]
        return (
            f"SELECT {', '.join(select_exprs)} FROM {items} WHERE {self.where} "
            f"GROUP BY {', '.join(self.groups.values())} ORDER BY {', '.join(sort_exprs)}"
        )


_BY_MONTH = {"year": "year(purchase_date)", "month": "month(purchase_date)"}
_BY_STATE = {"customer_state": "customer_state"}
_BY_CATEGORY = {"category": "category"}

MONTHLY = KpiView(
    "v_kpi_monthly",
    reads=("purchase_date", "order_id", "item_value", "review_score"),
    groups=_BY_MONTH,
    measures={"orders": ORDER_COUNT, "gmv": GMV, "avg_review": AVG_REVIEW},
)
SALES_BY_STATE = KpiView(
    "v_kpi_sales_by_state",
    reads=("customer_state", "order_id", "item_value"),
    groups=_BY_STATE,
    measures={"orders": ORDER_COUNT, "gmv": GMV},
    largest_first="gmv",
)
CATEGORY_ITEM_REVENUE = KpiView(
    "v_kpi_top_categories",
    reads=("category", "item_price"),
    groups=_BY_CATEGORY,
    measures={"items_sold": ITEM_COUNT, "revenue_items": money_total("item_price")},
    largest_first="revenue_items",
)
DELIVERY_BY_MONTH = KpiView(
    "v_kpi_sla",
    reads=("purchase_date", "order_id", "delivered_customer_ts", "days_late"),
    where="delivered_customer_ts IS NOT NULL",
    groups=_BY_MONTH,
    measures={"delivered_orders": ORDER_COUNT, "avg_days_late": mean("days_late")},
)
LAST_PAYMENT_MIX = KpiView(
    "v_kpi_payment_mix",
    reads=("payment_type", "order_id", "payment_value"),
    groups={"payment_type": f"coalesce(payment_type, {UNKNOWN})"},
    measures={"orders": ORDER_COUNT, "total_paid": money_total("payment_value")},
    largest_first="total_paid",
)
MONTHLY_GMV = KpiView(
    "v_monthly_gmv",
    reads=("purchase_month", "order_id", "item_value"),
    groups={"month": "purchase_month"},
    measures={
        "gmv_brl": GMV,
        "orders_cnt": ORDER_COUNT,
        "aov_brl": ratio(GMV, ORDER_COUNT),
    },
)
REVIEW_DISTRIBUTION = KpiView(
    "v_review_distribution",
    reads=("review_score",),
    where="review_score IS NOT NULL",
    groups={"review_score": "review_score"},
    measures={"cnt": ITEM_COUNT, "pct": percent_of_total(ITEM_COUNT)},
)
DELIVERY_BY_STATE = KpiView(
    "v_delivery_by_state",
    reads=("customer_state", "days_late"),
    where="days_late IS NOT NULL",
    groups=_BY_STATE,
    measures={
        "avg_delivery_days": mean("days_late"),
        "late_rate_pct": LATE_RATE_PCT,
        "items_cnt": ITEM_COUNT,
    },
)
CATEGORY_SHARES = KpiView(
    "v_top_categories",
    reads=("category", "item_value"),
    groups=_BY_CATEGORY,
    measures={
        "gmv_brl": GMV,
        "revenue_share_pct": percent_of_total(GMV),
        "items_cnt": ITEM_COUNT,
    },
    largest_first="gmv_brl",
)

KPI_VIEWS = (
    MONTHLY,
    SALES_BY_STATE,
    CATEGORY_ITEM_REVENUE,
    DELIVERY_BY_MONTH,
    LAST_PAYMENT_MIX,
    MONTHLY_GMV,
    REVIEW_DISTRIBUTION,
    DELIVERY_BY_STATE,
    CATEGORY_SHARES,
)


def publish_views(warehouse: Warehouse) -> None:
    """Create the views in the mart database. They read the current fact table at query time."""

    def create_view(view: KpiView) -> None:
        items_sql = mart_items_sql(
            view.reads, lambda table: warehouse.sql_name("dm", table.name)
        )
        name = warehouse.sql_name("dm", view.name)
        warehouse.spark.sql(
            f"CREATE OR REPLACE VIEW {name} AS {view.sql(f'({items_sql})')}"
        )

    run_concurrently(warehouse.spark, create_view, KPI_VIEWS)


def summarize_views(warehouse: Warehouse) -> DataFrame:
    """Return control totals per published view column: row count, non-null count and exact sum."""
    spark = warehouse.spark

    def summarize_view(view: KpiView) -> list[Row]:
        df = spark.sql(f"SELECT * FROM {warehouse.sql_name('dm', view.name)}")
        summary_exprs = []
        for column_no, field in enumerate(df.schema, start=1):
            sum_expr = (
                f"sum({field.name})"
                if isinstance(field.dataType, NumericType)
                else "NULL"
            )
            summary_exprs.append(
                f"struct('{view.name}', '{field.name}', {column_no}, count(*), "
                f"count({field.name}), CAST({sum_expr} AS DECIMAL(28,2)))"
            )
        return list(df.selectExpr(*summary_exprs).first())

    return create_local_df(
        spark,
        [
            row
            for summary in run_concurrently(spark, summarize_view, KPI_VIEWS)
            for row in summary
        ],
        "view_name string, column_name string, column_no int, row_cnt bigint, "
        "filled_cnt bigint, column_sum decimal(28,2)",
    )
