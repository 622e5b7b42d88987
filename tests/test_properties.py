"""Invariants that must hold for any input feeds and for query plans used only at large scale."""

import pytest
from pyspark.sql import functions as F
from stallbook.plans import jobs as plans
from stallbook.plans.staging import stage, stage_all
from stallbook.reports import jobs as reports
from stallbook.schema import ORDER_ITEMS
from stallbook.session import run_concurrently
from stallbook.sources.exports import read_exports
from tests import samples
from tests.support import (
    LARGE_SCALE_SETTINGS,
    bag,
    collect_rows,
    settings,
    write_exports,
)

SALES_VALUE = {
    reports.overview: "gmv_brl",
    reports.monthly_kpis: "gmv",
    reports.sales_by_state: "gmv",
    reports.monthly_gmv: "gmv_brl",
    reports.category_shares: "gmv_brl",
    reports.daily_trend: "gmv_brl",
    reports.hourly_trend: "gmv_brl",
    reports.sales_by_year: "gmv_brl",
    reports.sales_by_weekday: "gross_revenue",
    reports.sales_by_hour: "gross_revenue",
    reports.state_table: "if(is_total, 0, gross_revenue)",
    plans.item_value_by_outcome: "if(outcome = 'sold', gmv, 0)",
}


@pytest.fixture(scope="module")
def raw_dir(tmp_path_factory):
    return write_exports(tmp_path_factory.mktemp("feeds"), samples.messy_feeds(seed=21))


def test_staging_is_idempotent_and_ignores_row_order_and_duplicates(spark, raw_dir):
    def stage_and_collect(tables):
        return run_concurrently(spark, bag, stage_all(tables).values())

    raw = read_exports(spark, raw_dir)
    duplicated = {name: df.union(df).repartition(5) for name, df in raw.items()}
    assert (
        stage_and_collect(raw)
        == stage_and_collect(duplicated)
        == stage_and_collect(stage_all(raw))
    )


def test_sales_totals_reconcile_across_reports(spark, raw_dir):
    def sum_sales(job):
        return job(spark, raw_dir).selectExpr(f"sum({SALES_VALUE[job]})").first()[0]

    (total_sales,) = set(run_concurrently(spark, sum_sales, SALES_VALUE))
    assert total_sales > 0


def test_staging_splits_skewed_order_across_partitions(spark):
    def generate_df(num_rows, **columns):
        return spark.range(0, num_rows, 1, 8).selectExpr(
            *(f"{expr} AS {name}" for name, expr in columns.items())
        )

    def skewed_key_sql(remainder):
        return f"STRING(if(id % 3 = {remainder}, 0, id % 5000))"

    raw = {
        "customers": generate_df(5000, customer_id="STRING(id)"),
        "sellers": generate_df(5000, seller_id="STRING(id)"),
        "products": generate_df(5000, product_id="STRING(id)"),
        "orders": generate_df(
            5000, order_id="STRING(id)", customer_id=skewed_key_sql(0)
        ),
        "order_items": generate_df(
            150_000,
            order_id=skewed_key_sql(0),
            order_item_id="INT(id)",
            product_id=skewed_key_sql(1),
            seller_id=skewed_key_sql(2),
        ),
    }
    with settings(spark, LARGE_SCALE_SETTINGS):
        staged_df = stage(ORDER_ITEMS, raw, keep=["product_id", "seller_id"])
        partition_counts = staged_df.groupBy(F.spark_partition_id()).agg(
            F.count("*"), F.max(F.hash("*"))
        )
        partition_sizes = [size for _, size, _ in collect_rows(partition_counts)]

    assert sum(partition_sizes) == 150_000 and max(partition_sizes) < 15_000
