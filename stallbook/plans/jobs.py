"""Standalone jobs that run warehouse loads and checks on a directory of raw exports.

Each job takes a SparkSession and that directory, and returns a DataFrame. Jobs that write tables
use a new scratch warehouse and return the data read back from it, so they can run on any export
without affecting a live warehouse. For a persistent warehouse, see ``refresh_warehouse``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stallbook.functions.measures import IS_CANCELED
from stallbook.operators.sets import union_all
from stallbook.plans import accounts, dimensions, fact, history, integrity, staging
from stallbook.plans.inspection import audit, inventory
from stallbook.plans.refresh import refresh, scratch_mart
from stallbook.plans.sales import MartSales, exported_sales
from stallbook.plans.staging import stage, stage_all
from stallbook.schema import (
    CATEGORY_TRANSLATION,
    CUSTOMERS,
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_ORDER_STATUS,
    DIM_PAYMENT_TYPE,
    DIM_PRODUCT,
    DIM_SELLER,
    FACT_SALES,
    LAYERS,
    ORDER_ITEMS,
    ORDER_PAYMENTS,
    ORDER_REVIEWS,
    ORDERS,
    PRODUCTS,
    SELLERS,
    STAGING,
    Table,
)
from stallbook.scratch import materialize
from stallbook.sources.exports import read_export, read_exports
from stallbook.sources.raw_layer import append_raw
from stallbook.sources.warehouse import Warehouse

NEXT_EXPORT = "_next"
"""The suffix of a subsequent export stored in the same directory as the first."""


def staged_translations(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return translations deduplicated by category name."""
    return stage(CATEGORY_TRANSLATION, read_exports(spark, raw_dir))


def staged_customers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return customers deduplicated by customer id."""
    return stage(CUSTOMERS, read_exports(spark, raw_dir))


def staged_sellers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return sellers deduplicated by seller id."""
    return stage(SELLERS, read_exports(spark, raw_dir))


def staged_products(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return products deduplicated by product id."""
    return stage(PRODUCTS, read_exports(spark, raw_dir))


def staged_orders(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return deduplicated orders that reference a known customer."""
    return stage(ORDERS, read_exports(spark, raw_dir))


def staged_items(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return deduplicated order items that reference a known order, product and seller."""
    return stage(ORDER_ITEMS, read_exports(spark, raw_dir), store=materialize)


def staged_payments(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return payments for known orders, deduplicated by order and payment sequence number."""
    return stage(ORDER_PAYMENTS, read_exports(spark, raw_dir))


def staged_reviews(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return reviews for known orders, deduplicated by review id, keeping the lowest order id."""
    return stage(ORDER_REVIEWS, read_exports(spark, raw_dir))


def refresh_staging(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Load and validate all eight staging tables, and reconcile them against the raw rows."""
    warehouse = Warehouse.scratch(spark)
    raw = read_exports(spark, raw_dir)
    staging.refresh_staging(warehouse, raw)
    return accounts.reconcile_raw_rows(warehouse, raw)


def reload_staged_customers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Load the customer staging table, then overwrite it from the next export."""
    warehouse = Warehouse.scratch(spark)
    for suffix in ("", NEXT_EXPORT):
        staging.refresh_staging(
            warehouse, read_exports(spark, raw_dir, suffix), [CUSTOMERS]
        )
    return warehouse.read(CUSTOMERS)


def rejected_items(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return raw order items excluded from the fact table, with reasons, to trace lost revenue."""
    return accounts.rejected_items(read_exports(spark, raw_dir))


def item_value_by_outcome(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Reconcile the total value of raw order items with the reported sales value."""
    return accounts.value_by_outcome(read_exports(spark, raw_dir))


def delete_cancelled_orders(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Delete cancelled orders and their child rows from staging, and count the deleted rows."""
    warehouse = Warehouse.scratch(spark)
    tables = [CUSTOMERS, SELLERS, PRODUCTS, *staging.ORDER_TABLES]
    staging.refresh_staging(warehouse, read_exports(spark, raw_dir), tables)
    before = warehouse.snapshot("stg")
    staging.delete_orders(warehouse, before[ORDERS.name].filter(IS_CANCELED))
    after = warehouse.snapshot("stg")
    return union_all(
        before[table.name]
        .selectExpr("TRUE AS is_old")
        .union(after[table.name].selectExpr("FALSE"))
        .selectExpr(
            f"'{table.name}' AS table_name",
            "count_if(is_old) AS rows_before",
            "count_if(is_old) - count_if(NOT is_old) AS rows_deleted",
            "count_if(NOT is_old) AS rows_after",
        )
        for table in staging.ORDER_TABLES
    )


def date_dimension(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Load the date dimension from the earliest to the latest staged purchase date."""
    return _load_dimension(Warehouse.scratch(spark), DIM_DATE, raw_dir)


def customer_dimension(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Load the customer dimension with surrogate keys."""
    return _load_dimension(Warehouse.scratch(spark), DIM_CUSTOMER, raw_dir)


def seller_dimension(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Load the seller dimension with surrogate keys."""
    return _load_dimension(Warehouse.scratch(spark), DIM_SELLER, raw_dir)


def product_dimension(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Load the product dimension with surrogate keys and original and translated category names."""
    return _load_dimension(Warehouse.scratch(spark), DIM_PRODUCT, raw_dir)


def order_status_dimension(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Load the order status dimension with surrogate keys, keeping staged values verbatim."""
    return _load_dimension(Warehouse.scratch(spark), DIM_ORDER_STATUS, raw_dir)


def payment_type_dimension(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Load the payment type dimension with surrogate keys, keeping staged values verbatim."""
    return _load_dimension(Warehouse.scratch(spark), DIM_PAYMENT_TYPE, raw_dir)


def merge_next_customers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Load the customer dimension from two consecutive exports.

    ``load_no`` identifies the export that inserted a customer, and ``first_sk`` is the customer's
    surrogate key after the first load.
    """
    warehouse = Warehouse.scratch(spark)
    initial = _load_dimension(warehouse, DIM_CUSTOMER, raw_dir)
    merged = _load_dimension(warehouse, DIM_CUSTOMER, raw_dir, NEXT_EXPORT)
    initial_keys = initial.selectExpr("customer_id", "customer_sk AS first_sk")
    return merged.join(initial_keys, "customer_id", "left").selectExpr(
        *DIM_CUSTOMER.columns, "nvl2(first_sk, 1, 2) AS load_no", "first_sk"
    )


def customer_drift(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return attributes of the insert-only customer dimension that differ from the next export."""
    existing, latest = (
        stage(CUSTOMERS, read_exports(spark, raw_dir, suffix))
        for suffix in ("", NEXT_EXPORT)
    )
    return dimensions.detect_attribute_drift(DIM_CUSTOMER, existing, latest)


def customer_history(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Record two consecutive customer exports and return every version of each customer."""
    warehouse = Warehouse.scratch(spark)
    for export_number, suffix in enumerate(("", NEXT_EXPORT), start=1):
        customers = stage(CUSTOMERS, read_exports(spark, raw_dir, suffix))
        history.record_export(warehouse, customers, export_number)
    return history.customer_history(warehouse)


def orders_as_of_purchase(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Join each order to its customer's state as of the purchase, using dated customer exports."""
    sales = exported_sales(spark, raw_dir)
    table = history.CUSTOMER_EXPORTS
    exports = stage(table, {table.name: read_export(spark, raw_dir, table)})
    return history.orders_as_of_purchase(sales, history.dated_versions(exports))


def last_payments(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return the last payment per order, as used in the fact table."""
    return fact.last_payments(staged_payments(spark, raw_dir)).drop(
        "payment_sequential"
    )


def latest_reviews(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return the latest review per order, as used in the fact table."""
    return fact.latest_reviews(staged_reviews(spark, raw_dir))


def sales_fact(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Load the star schema and return the fact table with its dimensions' natural keys."""
    return MartSales(scratch_mart(spark, raw_dir).snapshot("dm")).items(
        *fact.NATURAL_COLUMNS
    )


def sales_in_date_range(
    spark: SparkSession, raw_dir: str, from_id: int = 20231115, to_id: int = 20240229
) -> DataFrame:
    """Load the star schema and return items sold in a date range, pruning partitions by month."""
    warehouse = scratch_mart(spark, raw_dir)
    fact_df = fact.read_date_range(warehouse, from_id, to_id)
    return MartSales.of_part(warehouse.snapshot("dm"), fact_df).items(
        *FACT_SALES.key,
        "order_date_id",
        "customer_id",
        "seller_id",
        "product_id",
        "item_price",
        "freight_value",
    )


def create_layers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Create the three layers, load the raw layer, rerun the creation, and list all tables."""
    warehouse = Warehouse.scratch(spark)
    warehouse.create_layers()
    append_raw(warehouse, read_exports(spark, raw_dir))
    warehouse.create_layers()
    return inventory(warehouse, *LAYERS)


def refresh_everything(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Run a full refresh and return the row count of every published table and view."""
    warehouse = Warehouse.scratch(spark)
    refresh(warehouse, raw_dir, retry_wait=0)
    return inventory(warehouse, "stg", "dm").drop("column_cnt")


def raw_key_violations(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Count the duplicate keys in each raw feed, and those with conflicting rows."""
    return integrity.key_report(STAGING, read_exports(spark, raw_dir))


def raw_null_violations(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Count the nulls in raw feed columns that staging requires."""
    return integrity.required_column_report(STAGING, read_exports(spark, raw_dir))


def raw_foreign_key_violations(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Count the raw rows that reference a parent missing from the feeds."""
    return integrity.foreign_key_report(STAGING, read_exports(spark, raw_dir))


def audit_stored_tables(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Run a full refresh and check every staging and mart rule against the published tables."""
    warehouse = Warehouse.scratch(spark)
    refresh(warehouse, raw_dir, retry_wait=0)
    return audit(warehouse)


def _load_dimension(
    warehouse: Warehouse, dimension: Table, raw_dir: str, suffix: str = ""
) -> DataFrame:
    staged = stage_all(read_exports(warehouse.spark, raw_dir, suffix))
    return dimensions.load_dimension(warehouse, dimension, staged)
