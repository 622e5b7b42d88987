"""Export each dashboard report as a JSON file that any static web server can serve.

A document holds one aggregated report, so its size is bounded by the number of hours, states,
categories or payment types, regardless of sales volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallbook.plans.sales import Sales, held_by_order
from stallbook.reports import dashboard
from stallbook.scratch import temporary_workspace
from stallbook.session import run_concurrently
from stallbook.sources.files import Files, escape_glob

CHART_CATEGORIES = 8
"""Number of best-selling categories shown on the dashboard page."""

NO_STATUS_NOTE = (
    "cancel_rate is null: this export doesn't join the order status to the fact"
)
STATUS_NOTE = "cancel_rate is the share of orders whose status is canceled"

_ORDER_COLUMNS = (
    "purchase_date",
    "purchase_hour",
    "customer_unique_id",
    "customer_state",
    "review_score",
)


def export_dashboard(
    spark: SparkSession,
    sales: Sales,
    folder: str,
    limit: object = CHART_CATEGORIES,
    with_status: bool = False,
) -> None:
    """Write ``<report>.json`` for all ten reports. ``folder`` must not already contain an export.

    The files are moved into place only after every report has been computed.
    """
    files = Files(spark, folder)
    if files.find(f"{escape_glob(folder)}/*.json"):
        raise FileExistsError(f"{folder} already holds an export")

    status_cols = ["order_status"] if with_status else []
    with (
        files.temporary_folder(folder) as temp_dir,
        temporary_workspace(spark) as workspace,
        held_by_order(sales, "item_value", *_ORDER_COLUMNS) as customer_sales,
        held_by_order(sales, "item_value", "category", *status_cols) as category_sales,
    ):
        hours = workspace.store(dashboard.hourly_sales(customer_sales), "hours")
        payments = dashboard.items_by_payment_type(sales).withColumnRenamed(
            "rows_cnt", "counts"
        )
        documents = {
            **_documents_by_time(hours),
            **_documents_by_category(category_sales, limit, with_status),
            "kpi_overview": dashboard.overview(customer_sales),
            "state_key_metrics": _build_table_document(
                dashboard.state_table(customer_sales), "state"
            ),
            "payment_mix": _build_chart_document(
                payments, "payment_type", "-counts", "counts"
            ),
        }

        def write_document(name: str) -> str:
            documents[name].write.json(f"{temp_dir}/{name}", ignoreNullFields=False)
            (part_file,) = files.find(f"{escape_glob(temp_dir)}/{name}/part-*")
            return part_file

        for name, part_file in zip(
            documents, run_concurrently(spark, write_document, documents)
        ):
            files.move(part_file, f"{folder}/{name}.json")


def _documents_by_time(hours: DataFrame) -> dict[str, DataFrame]:
    """Build a single-row DataFrame for each time-based report, with one column per JSON field."""

    def build_trend_document(grain: str) -> DataFrame:
        chart = _build_chart_document(
            dashboard.sales_trend(hours, grain), "label", "label", "orders", "gmv_brl"
        )
        return chart.selectExpr(f"'{grain}' AS grain", "*")

    series = ("orders", "gross_revenue")
    return {
        "sales_trend_day": build_trend_document("day"),
        "sales_trend_hour": build_trend_document("hour"),
        "transaction_by_year": _build_chart_document(
            dashboard.sales_by_year(hours), "year", "year", "gmv_brl"
        ),
        "orders_revenue_by_dow": _build_chart_document(
            dashboard.sales_by_weekday(hours), "label", "dow", *series
        ),
        "orders_revenue_by_hour": _build_chart_document(
            dashboard.sales_by_hour(hours), "hour", "hour", *series
        ),
    }


def _documents_by_category(
    sales: Sales, limit: object, with_status: bool
) -> dict[str, DataFrame]:
    chart = _build_chart_document(
        dashboard.best_categories(sales, limit), "category", "-orders", "orders"
    )
    categories = dashboard.category_table(dashboard.category_items(sales, with_status))
    note = STATUS_NOTE if with_status else NO_STATUS_NOTE
    return {
        "best_category_by_orders": chart.withColumn(
            "limit", F.lit(dashboard.parse_limit(limit))
        ),
        "category_key_metrics": _build_table_document(
            categories, "category"
        ).withColumn("note", F.lit(note)),
    }


def read_document_values(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten the exported documents to one row per scalar, for validating or comparing exports.

    Each row has the ``report``, a ``path`` like 'rows[2].aov', and ``text_value`` or
    ``number_value``; both are null for a JSON null.
    """
    nodes = spark.read.text(escape_glob(folder), wholetext=True).selectExpr(
        r"regexp_replace(_metadata.file_name, '\\.json$', '') AS report",
        "'' AS path",
        "parse_json(value) AS node",
    )
    # Documents nest at most three levels deep: top-level field, array index and nested field.
    for _ in range(3):
        nodes = nodes.selectExpr("report", f"inline({_CHILD_NODES_SQL})")
    is_text = "schema_of_variant(node) = 'STRING'"
    return nodes.selectExpr(
        "report",
        "substring(path, 2) AS path",
        f"if({is_text}, STRING(node), NULL) AS text_value",
        f"if({is_text}, NULL, CAST(node AS DECIMAL(22,4))) AS number_value",
    )


_CHILD_NODES_SQL = """
    coalesce(
        transform(
            try_cast(node AS ARRAY<VARIANT>),
            (child, i) -> struct(concat(path, '[', i, ']') AS path, child AS node)
        ),
        transform(
            map_entries(try_cast(node AS MAP<STRING, VARIANT>)),
            member -> struct(concat(path, '.', member.key) AS path, member.value AS node)
        ),
        array(struct(path, node))
    )
"""


def _build_chart_document(
    report: DataFrame, label_col: str, sort_expr: str, *series: str
) -> DataFrame:
    """Collect string ``labels`` and each series into parallel arrays, sorted by ``sort_expr``, then label."""
    point_expr = f"struct({sort_expr} AS position, STRING({label_col}) AS labels, {', '.join(series)})"
    points = report.selectExpr(f"sort_array(collect_list({point_expr})) AS points")
    return points.selectExpr(
        *(f"points.{name} AS {name}" for name in ["labels", *series])
    )


def _build_table_document(report: DataFrame, label_col: str) -> DataFrame:
    """Build a document with the detail ``rows``, in report order, and the ``total`` row."""
    row_expr = (
        f"struct({', '.join(name for name in report.columns if name != 'is_total')})"
    )
    sortable_row_expr = (
        f"struct(-total_orders, {label_col} IS NULL, {row_expr} AS line)"
    )
    return report.selectExpr(
        f"sort_array(collect_list({sortable_row_expr}) FILTER (WHERE NOT is_total)).line AS rows",
        f"first({row_expr}) FILTER (WHERE is_total) AS total",
    )
