"""Business metrics shared by reports, defined as SQL over the columns of sold items."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from stallbook.functions.arithmetic import mean, money_total, percent
from stallbook.functions.dates import day_of, days_between, month_of

UNKNOWN = "'unknown'"
"""The label for a missing category or payment type."""

IS_CANCELED = "(trim(order_status) <=> 'canceled')"
"""Case-sensitive match that trims spaces but not tabs. A null status is not cancelled."""

ORDER_COUNT = "count(DISTINCT order_id)"
ITEM_COUNT = "count(*)"

GMV = money_total("item_value")
"""Gross merchandise value: price plus freight. Includes cancelled orders and negative amounts."""

AVG_REVIEW = mean("review_score")
"""Mean review score. At item grain, orders with more items carry more weight."""

LATE_RATE_PCT = percent("count_if(days_late > 0)", "count(days_late)")
"""Late percentage of items with both actual and estimated delivery dates. Same day is on time."""


def item_value(price: str, freight: str) -> str:
    """Return SQL for an item's price plus freight, treating null amounts as 0."""
    return f"coalesce({price}, 0) + coalesce({freight}, 0)"


def category(english: str, original: str) -> str:
    """Return SQL for the English category name, falling back to the original, then ``UNKNOWN``."""
    return f"coalesce({english}, {original}, {UNKNOWN})"


class DerivedColumn(NamedTuple):
    """The SQL for a derived sold-item column, and the source columns it depends on."""

    sql: str
    reads: tuple[str, ...]


def _build_derived_column(
    build_sql: Callable[..., str], *source_cols: str
) -> DerivedColumn:
    return DerivedColumn(build_sql(*source_cols), source_cols)


DERIVED_COLUMNS = {
    "item_value": _build_derived_column(item_value, "item_price", "freight_value"),
    "category": _build_derived_column(category, "category_english", "category_name"),
    "purchase_date": _build_derived_column(day_of, "order_purchase_ts"),
    "purchase_month": _build_derived_column(month_of, "order_purchase_ts"),
    "purchase_hour": _build_derived_column("hour({})".format, "order_purchase_ts"),
    "days_late": _build_derived_column(
        days_between, "estimated_delivery_ts", "delivered_customer_ts"
    ),
    "days_to_deliver": _build_derived_column(
        days_between, "order_purchase_ts", "delivered_customer_ts"
    ),
    "days_promised": _build_derived_column(
        days_between, "order_purchase_ts", "estimated_delivery_ts"
    ),
}
