"""Reference SQL for each job with exact results, stored in a ``sql`` folder next to its code.

The queries run on DuckDB over the raw tables, are not optimized, and share no code with the jobs.
They document the expected results, and the tests compare the jobs' output against them.
"""

from __future__ import annotations

from collections.abc import Mapping
from pathlib import Path

_ROOT = Path(__file__).parent

# Statements that other statements can reference as CTEs, listed with dependencies first.
_SHARED_CTES = (
    "staged_translations",
    "staged_customers",
    "staged_sellers",
    "staged_products",
    "staged_orders",
    "staged_items",
    "staged_payments",
    "staged_reviews",
    "last_payments",
    "latest_reviews",
    "date_dimension",
    "product_dimension",
    "sales_fact",
    "sold_items",
    "rejected_items",
    "stored_row_counts",
    "monthly_kpis",
    "sales_by_state",
    "category_item_revenue",
    "delivery_by_month",
    "last_payment_mix",
    "monthly_gmv",
    "review_distribution",
    "delivery_by_state",
    "category_shares",
    "overview",
    "daily_trend",
    "hourly_trend",
    "sales_by_year",
    "best_categories",
    "items_by_payment_type",
    "sales_by_weekday",
    "sales_by_hour",
    "state_table",
    "category_cancellations",
    "category_table",
)


def load_statement(name: str) -> str:
    """Load ``<name>.sql`` and prepend the shared CTEs it depends on."""
    return with_shared_ctes(_read_sql_file(name))


def with_shared_ctes(query: str) -> str:
    """Prepend the shared CTEs that ``query`` depends on."""
    return with_ctes({name: _read_sql_file(name) for name in _SHARED_CTES}, query)


def with_ctes(ctes: Mapping[str, str], query: str) -> str:
    """Prepend the ``ctes`` that ``query`` mentions by name, directly or transitively."""
    required_ctes: list[str] = []
    for name, cte_sql in reversed(ctes.items()):
        if any(name in statement for statement in [query, *required_ctes]):
            required_ctes.insert(0, f"{name} AS (\n{cte_sql})")
    return (
        "WITH " + ",\n".join(required_ctes) + f"\nSELECT * FROM (\n{query})"
        if required_ctes
        else query
    )


def _read_sql_file(name: str) -> str:
    (path,) = _ROOT.glob(f"*/sql/{name}.sql")
    return path.read_text(encoding="utf-8")
