"""Warehouse table definitions: columns, keys, non-null constraints and foreign keys.

These definitions drive CSV parsing, table creation, staging and the integrity checks.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame

Frames = Mapping[str, DataFrame]
"""DataFrames keyed by table name."""

TEXT = "string"
INT = "int"
BIGINT = "bigint"
BOOLEAN = "boolean"
DATE = "date"
TIME = "timestamp_ntz"
MONEY = "decimal(18,2)"
DEGREES = "decimal(38,18)"


class ForeignKey(NamedTuple):
    """A column whose non-null values must reference the primary key of ``parent``."""

    column: str
    parent: Table


@dataclass(frozen=True, eq=False)
class Table:
    """A table's name, schema and constraints.

    Deduplication keeps the first row per key, sorting in ascending order by the SQL expressions in
    ``precedence`` and then by the table's columns.
    """

    layer: str
    name: str
    types: Mapping[str, str]
    key: tuple[str, ...] = ()
    natural_key: str | None = None
    required: tuple[str, ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()
    precedence: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{column} {sql_type}" for column, sql_type in self.types.items()
        )

    def __str__(self) -> str:
        return f"{self.layer}.{self.name}"


# Schemas of the nine CSV feeds, in file column order. The "lenght" typo comes from the source feed.
_FEEDS = {
    "category_translation": {
        "product_category_name": TEXT,
        "product_category_name_english": TEXT,
    },
    "customers": {
        "customer_id": TEXT,
        "customer_unique_id": TEXT,
        "customer_zip_code_prefix": TEXT,
        "customer_city": TEXT,
        "customer_state": TEXT,
    },
    "sellers": {
        "seller_id": TEXT,
        "seller_zip_code_prefix": TEXT,
        "seller_city": TEXT,
        "seller_state": TEXT,
    },
    "products": {
        "product_id": TEXT,
        "product_category_name": TEXT,
        "product_name_lenght": INT,
        "product_description_lenght": INT,
        "product_photos_qty": INT,
        "product_weight_g": INT,
        "product_length_cm": INT,
        "product_height_cm": INT,
        "product_width_cm": INT,
    },
    "orders": {
        "order_id": TEXT,
        "customer_id": TEXT,
        "order_status": TEXT,
        "order_purchase_timestamp": TIME,
        "order_approved_at": TIME,
        "order_delivered_carrier_date": TIME,
        "order_delivered_customer_date": TIME,
        "order_estimated_delivery_date": TIME,
    },
    "order_items": {
        "order_id": TEXT,
        "order_item_id": INT,
        "product_id": TEXT,
        "seller_id": TEXT,
        "shipping_limit_date": TIME,
        "price": MONEY,
        "freight_value": MONEY,
    },
    "order_payments": {
        "order_id": TEXT,
        "payment_sequential": INT,
        "payment_type": TEXT,
        "payment_installments": INT,
        "payment_value": MONEY,
    },
    "order_reviews": {
        "review_id": TEXT,
        "order_id": TEXT,
        "review_score": INT,
        "review_comment_title": TEXT,
        "review_comment_message": TEXT,
        "review_creation_date": TIME,
        "review_answer_timestamp": TIME,
    },
    "geolocation": {
        "geolocation_zip_code_prefix": TEXT,
        "geolocation_lat": DEGREES,
        "geolocation_lng": DEGREES,
        "geolocation_city": TEXT,
        "geolocation_state": TEXT,
    },
}

RAW = {name: Table("raw", name, types) for name, types in _FEEDS.items()}
"""Raw tables that store the feeds as delivered, with no non-null or uniqueness constraints."""


def _staging_table(name: str, key: tuple[str, ...], *parents: Table) -> Table:
    foreign_keys = tuple(ForeignKey(parent.key[0], parent) for parent in parents)
    required = tuple(dict.fromkeys([*key, *(fk.column for fk in foreign_keys)]))
    return Table(
        "stg", name, _FEEDS[name], key, required=required, foreign_keys=foreign_keys
    )


CATEGORY_TRANSLATION = _staging_table(
    "category_translation", ("product_category_name",)
)
CUSTOMERS = _staging_table("customers", ("customer_id",))
SELLERS = _staging_table("sellers", ("seller_id",))
PRODUCTS = _staging_table("products", ("product_id",))
ORDERS = _staging_table("orders", ("order_id",), CUSTOMERS)
ORDER_ITEMS = _staging_table(
    "order_items", ("order_id", "order_item_id"), ORDERS, PRODUCTS, SELLERS
)
ORDER_PAYMENTS = _staging_table(
    "order_payments", ("order_id", "payment_sequential"), ORDERS
)
ORDER_REVIEWS = _staging_table("order_reviews", ("review_id",), ORDERS)

STAGING_LEVELS = (
    (CATEGORY_TRANSLATION, CUSTOMERS, SELLERS, PRODUCTS),
    (ORDERS,),
    (ORDER_ITEMS, ORDER_PAYMENTS, ORDER_REVIEWS),
)
"""Staging tables grouped by dependency level, with parent tables before their children."""

STAGING = tuple(table for level in STAGING_LEVELS for table in level)


def _dimension(entity: str, natural_key: str, *attributes: str) -> Table:
    sk_column = f"{entity}_sk"
    types = {sk_column: BIGINT, **dict.fromkeys([natural_key, *attributes], TEXT)}
    return Table(
        "dm",
        f"dim_{entity}",
        types,
        (sk_column,),
        natural_key,
        (sk_column, natural_key),
    )


DIM_DATE = Table(
    "dm",
    "dim_date",
    {
        "date_id": INT,
        "full_date": DATE,
        "year": INT,
        "month": INT,
        "day": INT,
        "quarter": INT,
        "month_name": TEXT,
        "day_name": TEXT,
        "is_weekend": BOOLEAN,
    },
    key=("date_id",),
    natural_key="full_date",
    required=("date_id", "full_date"),
)
DIM_CUSTOMER = _dimension(
    "customer", "customer_id", "customer_unique_id", "customer_city", "customer_state"
)
DIM_SELLER = _dimension("seller", "seller_id", "seller_city", "seller_state")
DIM_PRODUCT = _dimension("product", "product_id", "category_name", "category_english")
DIM_ORDER_STATUS = _dimension("order_status", "order_status")
DIM_PAYMENT_TYPE = _dimension("payment_type", "payment_type")

SURROGATE_DIMENSIONS = (
    DIM_CUSTOMER,
    DIM_SELLER,
    DIM_PRODUCT,
    DIM_ORDER_STATUS,
    DIM_PAYMENT_TYPE,
)
DIMENSIONS = (DIM_DATE, *SURROGATE_DIMENSIONS)

FACT_SALES = Table(
    "dm",
    "fact_sales",
    {
        "order_id": TEXT,
        "order_item_id": INT,
        "order_date_id": INT,
        "customer_sk": BIGINT,
        "seller_sk": BIGINT,
        "product_sk": BIGINT,
        "order_status_sk": BIGINT,
        "payment_type_sk": BIGINT,
        "item_price": MONEY,
        "freight_value": MONEY,
        "payment_value": MONEY,
        "payment_installments": INT,
        "review_score": INT,
        "order_purchase_ts": TIME,
        "delivered_customer_ts": TIME,
        "estimated_delivery_ts": TIME,
    },
    key=("order_id", "order_item_id"),
    required=(
        "order_id",
        "order_item_id",
        "order_date_id",
        "customer_sk",
        "seller_sk",
        "product_sk",
    ),
    foreign_keys=(
        ForeignKey("order_date_id", DIM_DATE),
        *(
            ForeignKey(dimension.key[0], dimension)
            for dimension in SURROGATE_DIMENSIONS
        ),
    ),
)

MART = (*DIMENSIONS, FACT_SALES)

LAYERS = {"raw": tuple(RAW.values()), "stg": STAGING, "dm": MART}
