"""Approximate aggregates from mergeable sketches, which shuffle fixed-size state per group."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from stallbook.functions.arithmetic import aliased_exprs
from stallbook.functions.measures import ITEM_COUNT
from stallbook.operators.sets import union_all
from stallbook.plans.sales import Sales
from stallbook.schema import BIGINT, DATE, Frames, Table

DISTINCT_SKETCH_BITS = 14
"""16,384 HyperLogLog (HLL) registers: at most 16 KB, with a standard error of 0.8%."""

QUANTILE_ACCURACY = 10_000
"""Accuracy for ``percentile_approx``. The relative rank error is about 1 / accuracy."""

MERGE_BUCKETS = 256
"""Parallelism of the first stage of merging frequent-items sketches."""

LATENESS_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

DAILY_CUSTOMERS = Table(
    "summary",
    "daily_customers",
    {"purchase_date": DATE, "items_cnt": BIGINT, "customers": "binary"},
    key=("purchase_date",),
)


def build_daily_customer_sketches(sales: Sales) -> DataFrame:
    """Build the ``DAILY_CUSTOMERS`` rows: an item count and an HLL sketch of customers per day."""
    return (
        sales.items("purchase_date", "customer_unique_id")
        .groupBy("purchase_date")
        .agg(
            *aliased_exprs(
                items_cnt=ITEM_COUNT, customers=_distinct_sketch("customer_unique_id")
            )
        )
    )


def unique_customers_by_period(daily_sketches: DataFrame) -> DataFrame:
    """Roll up daily sketches to items and estimated unique customers per month, year and overall."""
    periods_expr = """
        stack(
            3,
            'month', format_string('%04d-%02d', year(purchase_date), month(purchase_date)),
            'year', format_string('%04d', year(purchase_date)),
            'all', 'all'
        ) AS (grain, period)
    """
    return (
        daily_sketches.selectExpr(periods_expr, "items_cnt", "customers")
        .groupBy("grain", "period")
        .agg(
            *aliased_exprs(
                items_cnt="sum(items_cnt)",
                unique_customers="hll_sketch_estimate(hll_union_agg(customers))",
            )
        )
    )


def lateness_quantiles(
    sales: Sales, quantiles: Mapping[str, float] = LATENESS_QUANTILES
) -> DataFrame:
    """Estimate quantiles of days late per customer state, over items with both delivery dates."""
    probabilities = ", ".join(map(str, quantiles.values()))
    quantiles_expr = (
        f"percentile_approx(days_late, array({probabilities}), {QUANTILE_ACCURACY})"
    )
    return (
        sales.items("customer_state", "days_late")
        .filter("days_late IS NOT NULL")
        .groupBy("customer_state")
        .agg(
            *aliased_exprs(items_cnt=ITEM_COUNT),
            *aliased_exprs(
                **{
                    name: f"{quantiles_expr}[{index}]"
                    for index, name in enumerate(quantiles)
                }
            ),
        )
    )


def best_sellers(sales: Sales, share: float = 0.002) -> DataFrame:
    """Return all products with at least ``share`` of items sold, and none below ``share / 2``.

    The frequent-items sketch is sized so that the error is at most a quarter of ``share``.
    Partial sketches are merged in two stages, so that no single task has to merge them all.
    """
    # Count error is at most 3.5 / max_tracked of all items; only 2 / share products can qualify.
    max_tracked = round(14 / share)
    max_candidates = round(2 / share)
    items = sales.items("product_id")
    # Spark can't merge zero sketches. Add a null row, which isn't counted, to guarantee one.
    partial_sketches = (
        items.union(items.sparkSession.sql("SELECT NULL"))
        .selectExpr(
            "product_id", f"pmod(spark_partition_id(), {MERGE_BUCKETS}) AS lane"
        )
        .groupBy("lane")
        .agg(
            *aliased_exprs(
                items="count(product_id)",
                sketch=f"approx_top_k_accumulate(product_id, {max_tracked})",
            )
        )
    )
    top_k_expr = f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_tracked}), {max_candidates})"
    return (
        partial_sketches.agg(*aliased_exprs(total_items="sum(items)", top=top_k_expr))
        .selectExpr("inline(top) AS (product_id, items_est)", "total_items")
        .filter(f"product_id IS NOT NULL AND items_est >= {0.75 * share} * total_items")
    )


def profile_columns(frames: Frames) -> DataFrame:
    """Return row, null and estimated distinct counts for every column, in one scan per table."""

    def profile_table(table_name: str, df: DataFrame) -> DataFrame:
        column_stats = ", ".join(
            f"struct('{column}' AS column_name, count(*) AS row_cnt, "
            f"count_if({column} IS NULL) AS null_cnt, "
            f"hll_sketch_estimate({_distinct_sketch(column)}) AS distinct_est)"
            for column in df.columns
        )
        profiles = df.selectExpr(f"array({column_stats}) AS profiles")
        return profiles.selectExpr(f"'{table_name}' AS table_name", "inline(profiles)")

    return union_all(profile_table(table_name, df) for table_name, df in frames.items())


def _distinct_sketch(column: str) -> str:
    """Return a SQL aggregate that builds an HLL sketch of the column's non-null values.

    Values are hashed first because the sketch supports few types and ignores empty strings.
    """
    return f"hll_sketch_agg(nvl2({column}, xxhash64({column}), NULL), {DISTINCT_SKETCH_BITS})"
