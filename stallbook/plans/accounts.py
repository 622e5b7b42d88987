"""Reconciliation of raw rows against staging and the fact table, with rejection reasons."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallbook.functions.arithmetic import money_total, aliased_exprs, percent_of_total
from stallbook.functions.measures import ITEM_COUNT, item_value
from stallbook.operators.dedup import first_per_key
from stallbook.operators.joins import lookup
from stallbook.operators.sets import union_all
from stallbook.plans.staging import has_key, stage
from stallbook.schema import ORDER_ITEMS, STAGING, Frames, Table
from stallbook.scratch import materialize
from stallbook.sources.warehouse import Warehouse


def reconcile_raw_rows(warehouse: Warehouse, raw: Frames) -> DataFrame:
    """Count the rows staged and dropped at each step, per table just refreshed from ``raw``."""

    def tag_raw_rows(table: Table) -> DataFrame:
        columns = aliased_exprs(table_name=f"'{table.name}'", has_key=has_key(table))
        return raw[table.name].select(*columns)

    def tag_staged_rows(table: Table) -> DataFrame:
        staged_df = warehouse.read(table, extra="raw_copies bigint")
        return staged_df.selectExpr(f"'{table.name}' AS table_name", "raw_copies")

    table_names = F.lit([table.name for table in STAGING])
    table_names_df = warehouse.spark.tvf.explode(table_names).toDF("table_name")
    return (
        union_all(
            [
                *map(tag_raw_rows, STAGING),
                *map(tag_staged_rows, STAGING),
                table_names_df,
            ]
        )
        .groupBy("table_name")
        .agg(
            *aliased_exprs(
                raw_rows="count(has_key)",
                null_key_rows="count_if(NOT has_key)",
                orphan_rows="count_if(has_key) - coalesce(sum(raw_copies), 0)",
                duplicate_rows="coalesce(sum(raw_copies - 1), 0)",
                staged_rows="count(raw_copies)",
            )
        )
    )


def rejected_items(raw: Frames) -> DataFrame:
    """Return the raw order items excluded from the fact table, each with its ``reason``."""
    return _items_with_rejection_reason(raw).filter("reason IS NOT NULL")


def value_by_outcome(raw: Frames) -> DataFrame:
    """Aggregate the count and value of raw order items by outcome: 'sold' or a rejection reason.

    The rows sum to the raw feed, and the 'sold' row matches the fact table, so together they
    explain any revenue discrepancy between the source system and the dashboard.
    """
    gmv_expr = money_total(item_value("price", "freight_value"))
    return (
        _items_with_rejection_reason(raw)
        .groupBy(*aliased_exprs(outcome="coalesce(reason, 'sold')"))
        .agg(
            *aliased_exprs(
                items_cnt=ITEM_COUNT,
                gmv=gmv_expr,
                gmv_share_pct=percent_of_total(gmv_expr),
            )
        )
    )


def _items_with_rejection_reason(raw: Frames) -> DataFrame:
    """Return every raw order item with its first rejection ``reason``, or null if it is accepted.

    Rows are assigned IDs and materialized first, so exactly one of several identical duplicates
    can be kept without shuffling the others into a single task.
    """
    items = raw[ORDER_ITEMS.name]
    reason = F.when(~F.expr(has_key(ORDER_ITEMS)), "null_key")
    for foreign_key in ORDER_ITEMS.foreign_keys:
        entity = foreign_key.column.removesuffix("_id")
        parent_df = stage(foreign_key.parent, raw, keep=["order_purchase_timestamp"])
        known_df = parent_df.withColumn(f"known_{entity}", F.lit(True))
        items = lookup(items, known_df, foreign_key.column, how="left")
        reason = reason.when(F.isnull(f"known_{entity}"), f"unknown_{entity}")
    flagged_df = materialize(
        items.select(
            *ORDER_ITEMS.columns,
            F.monotonically_increasing_id().alias("row_no"),
            reason.alias("reason"),
            F.isnull("order_purchase_timestamp").alias("undated"),
        ),
        "judged-items",
    )

    candidates = flagged_df.filter("reason IS NULL").select(
        *ORDER_ITEMS.columns, "row_no"
    )
    duplicate_keys = (
        first_per_key(candidates, ORDER_ITEMS.key, count_as="copies")
        .filter("copies > 1")
        .selectExpr(*ORDER_ITEMS.key, "row_no AS survivor")
    )
    fallback_reason = """
        CASE WHEN row_no <> survivor THEN 'duplicate' WHEN undated THEN 'undated_order' END
    """
    return lookup(flagged_df, duplicate_keys, *ORDER_ITEMS.key, how="left").selectExpr(
        *ORDER_ITEMS.columns, f"coalesce(reason, {fallback_reason}) AS reason"
    )
