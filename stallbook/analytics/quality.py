"""Data quality checks for values that load successfully but are likely wrong and distort reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallbook.functions.arithmetic import aliased_exprs, percent
from stallbook.functions.measures import GMV, ITEM_COUNT
from stallbook.operators.sets import union_all
from stallbook.plans.sales import Sales
from stallbook.schema import Frames


def _normalize_text(column: str) -> str:
    """Return a SQL expression that lowercases the column and trims spaces and tabs."""
    return rf"lower(btrim({column}, ' \t'))"


def _is_unnormalized(column: str) -> str:
    return f"{column} = '' OR {column} <> {_normalize_text(column)}"


def _address_checks(column_prefix: str) -> dict[str, str]:
    return {
        "malformed_state": rf"{column_prefix}_state NOT RLIKE r'\A[A-Z]{{2}}\z'",
        "malformed_zip_prefix": rf"{column_prefix}_zip_code_prefix NOT RLIKE r'\A[0-9]{{5}}\z'",
    }


SUSPECT_ROW_CHECKS = {
    "customers": _address_checks("customer"),
    "sellers": _address_checks("seller"),
    "products": {
        "untidy_category": _is_unnormalized("product_category_name"),
        "no_weight": "product_weight_g <= 0",
    },
    "orders": {
        "untidy_status": _is_unnormalized("order_status"),
        "approved_before_purchase": "order_approved_at < order_purchase_timestamp",
        "delivered_before_purchase": "order_delivered_customer_date < order_purchase_timestamp",
        "delivered_before_shipped": "order_delivered_customer_date < order_delivered_carrier_date",
        "delivered_without_time": (
            "order_status = 'delivered' AND order_delivered_customer_date IS NULL"
        ),
    },
    "order_items": {"no_price": "price <= 0", "negative_freight": "freight_value < 0"},
    "order_payments": {
        "untidy_type": _is_unnormalized("payment_type"),
        "no_value": "payment_value <= 0",
        "no_installments": "payment_installments < 1",
    },
    "order_reviews": {
        "score_off_scale": "review_score NOT BETWEEN 1 AND 5",
        "answered_before_created": "review_answer_timestamp < review_creation_date",
    },
}
"""SQL conditions that flag suspect rows, by table and check name. A null result is not flagged."""


def suspect_values(frames: Frames) -> DataFrame:
    """Count total and suspect rows per table and check, scanning each table once."""

    def run_checks(table_name: str) -> DataFrame:
        checks = SUSPECT_ROW_CHECKS[table_name]
        count_exprs = {
            check_name: f"count_if({condition})"
            for check_name, condition in checks.items()
        }
        totals = frames[table_name].agg(
            *aliased_exprs(
                table_name=f"'{table_name}'", row_cnt="count(*)", **count_exprs
            )
        )
        return totals.unpivot(
            ["table_name", "row_cnt"], list(count_exprs), "finding", "suspect_rows"
        )

    suspect_pct = aliased_exprs(suspect_pct=percent("suspect_rows", "row_cnt"))
    return union_all(map(run_checks, SUSPECT_ROW_CHECKS)).select(
        "table_name", "finding", "row_cnt", "suspect_rows", *suspect_pct
    )


def untranslated_categories(sales: Sales, translations: DataFrame) -> DataFrame:
    """Return the categories that have no English name in reports, by descending GMV.

    ``likely_english`` is the translation of a name that differs only in case or padding, if any.
    """
    normalized_translations = translations.groupBy(
        *aliased_exprs(tidy_name=_normalize_text("product_category_name"))
    ).agg(*aliased_exprs(likely_english="min(product_category_name_english)"))
    return (
        sales.items("category_name", "category_english", "product_id", "item_value")
        .filter("category_name IS NOT NULL AND category_english IS NULL")
        .groupBy("category_name")
        .agg(
            *aliased_exprs(
                products="count(DISTINCT product_id)", items_cnt=ITEM_COUNT, gmv=GMV
            )
        )
        .join(
            normalized_translations,
            F.expr(f"{_normalize_text('category_name')} = tidy_name"),
            "left",
        )
        .drop("tidy_name")
        .orderBy(F.desc("gmv"), "category_name")
    )
