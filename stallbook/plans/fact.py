"""The sales fact table: one row per staged item of an order that has a purchase timestamp.

The table is partitioned by purchase month and sorted by date and seller, with Bloom filters on the
customer, seller and product keys wherever Parquet's dictionaries don't already cover them. Date
range reads prune whole partitions; date filters in SQL and key lookups skip row groups.
"""

from __future__ import annotations

import re
from collections.abc import Container, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallbook.functions.dates import date_id
from stallbook.operators import sieves
from stallbook.operators.dedup import first_per_key
from stallbook.operators.joins import lookup
from stallbook.plans.integrity import IntegrityError, enforce
from stallbook.schema import (
    DIM_CUSTOMER,
    DIM_ORDER_STATUS,
    DIM_PAYMENT_TYPE,
    DIM_PRODUCT,
    DIM_SELLER,
    DIMENSIONS,
    FACT_SALES,
    STAGING,
    SURROGATE_DIMENSIONS,
    Frames,
    Table,
)
from stallbook.scratch import temporary_workspace
from stallbook.sources.warehouse import Version, Warehouse

FACT_NAMES = {
    "price": "item_price",
    "order_purchase_timestamp": "order_purchase_ts",
    "order_delivered_customer_date": "delivered_customer_ts",
    "order_estimated_delivery_date": "estimated_delivery_ts",
}
"""Column renames from staging to the fact table."""

_NATURAL_KEYS = {table.key[0]: table.natural_key for table in SURROGATE_DIMENSIONS}
NATURAL_COLUMNS = [_NATURAL_KEYS.get(name, name) for name in FACT_SALES.columns]
"""Fact table columns, with each dimension's natural key in place of its surrogate key."""

# Deduplication keeps the first row in ascending order, so these sort keys are negated.
# A timestamp is negated by subtracting it from the epoch.
HIGHEST_SEQUENCE_FIRST = "-BIGINT(payment_sequential)"
LATEST_ANSWER_FIRST = "TIMESTAMP_NTZ '1970-01-01' - review_answer_timestamp"

ORDER_MONTH = "INT(order_date_id DIV 100)"
"""The partition value of a fact row, as yyyymm."""

FACT_CHECKPOINT = Table("unfinished", "fact_rows", FACT_SALES.types)
"""Checkpoint of built fact rows, saved after a failed write for reuse on retry."""

_ROW_ORDER = ("order_date_id", "seller_sk", "product_sk")
_BLOOM_FILTER_OPTIONS = {
    "parquet.bloom.filter.adaptive.enabled": "true",
    "parquet.bloom.filter.enabled#customer_sk": "true",
    "parquet.bloom.filter.enabled#seller_sk": "true",
    "parquet.bloom.filter.enabled#product_sk": "true",
}


def last_payments(payments: DataFrame) -> DataFrame:
    """Return each order's payment with the highest sequence number. Ties keep the smallest row."""
    return first_per_key(payments, ["order_id"], [HIGHEST_SEQUENCE_FIRST])


def latest_reviews(reviews: DataFrame) -> DataFrame:
    """Return each order's latest review by answer time, with nulls last and ties broken by ID."""
    projected_df = reviews.selectExpr(
        "order_id", "review_id", "review_score", "review_answer_timestamp"
    )
    latest_df = first_per_key(projected_df, ["order_id"], [LATEST_ANSWER_FIRST])
    return latest_df.drop("review_answer_timestamp")


def get_latest_review_scores(reviews: DataFrame) -> DataFrame:
    """Return the score of each order's latest review.

    Review IDs and timestamps are shuffled only for orders that may have several reviews.
    """
    possible_duplicates, unique_reviews = sieves.split(
        reviews, sieves.build_duplicate_key_filter(reviews, "order_id")
    )
    columns = ["order_id", "review_score"]
    return unique_reviews.select(columns).union(
        latest_reviews(possible_duplicates).select(columns)
    )


def build_fact(staged: Frames, dimensions: Frames) -> DataFrame:
    """Build fact rows from the staged tables and their dimensions.

    Order-level attributes are resolved once per order and then repeated on each item. This
    includes the last payment, so ``payment_value`` doesn't sum to cash collected. A row with a
    missing dimension member is kept with a null key for the integrity checks to detect.
    """

    def join_dimension_keys(rows: DataFrame, *tables: Table) -> DataFrame:
        for table in tables:
            keys_df = dimensions[table.name].selectExpr(table.natural_key, *table.key)
            rows = rows.join(keys_df, table.natural_key, "left")
        return rows

    # Resolve the long customer ID to its surrogate key first, while the rows are narrowest.
    orders = (
        join_dimension_keys(
            staged["orders"].filter("order_purchase_timestamp IS NOT NULL"),
            DIM_CUSTOMER,
        )
        .join(last_payments(staged["order_payments"]), "order_id", "left")
        .join(get_latest_review_scores(staged["order_reviews"]), "order_id", "left")
    )
    orders = join_dimension_keys(orders, DIM_ORDER_STATUS, DIM_PAYMENT_TYPE)
    items = join_dimension_keys(staged["order_items"], DIM_SELLER, DIM_PRODUCT)
    return (
        lookup(items, orders, "order_id")
        .withColumnsRenamed(FACT_NAMES)
        .withColumn("order_date_id", F.expr(date_id("order_purchase_ts")))
        .selectExpr(*FACT_SALES.columns)
    )


def write_fact(
    warehouse: Warehouse, rows: DataFrame, is_arranged: bool = False
) -> Version:
    """Write fact rows partitioned by month and validate them, without publishing.

    Each file holds one range of dates and sellers, so even a high-volume day is spread over many
    tasks. Set ``is_arranged`` if the rows are read from files that are already range-partitioned.
    """
    new_version = write_months(
        warehouse, rows if is_arranged else _repartition_by_range(rows)
    )
    dimensions = {dimension.name: warehouse.read(dimension) for dimension in DIMENSIONS}
    enforce(
        [FACT_SALES],
        {**dimensions, FACT_SALES.name: warehouse.read(FACT_SALES, new_version)},
    )
    return new_version


def write_months(warehouse: Warehouse, rows: DataFrame) -> Version:
    """Write fact rows partitioned by month, without shuffling or validating them."""
    output_df = rows.withColumn("order_month", F.expr(ORDER_MONTH))
    output_df = output_df.sortWithinPartitions("order_month", *_ROW_ORDER)
    return warehouse.write(
        FACT_SALES, output_df, ["order_month"], **_BLOOM_FILTER_OPTIONS
    )


def load_fact(warehouse: Warehouse, staged: Frames, inputs: Sequence[str] = ()) -> None:
    """Replace the fact table, recording ``inputs`` as its lineage. Load the dimensions first."""
    new_version = write_fact(warehouse, build_fact(staged, warehouse.snapshot("dm")))
    warehouse.publish({FACT_SALES: Version(new_version.folders, inputs)})


def load_staged_fact(warehouse: Warehouse, inputs: Sequence[str] = ()) -> None:
    """Load the fact table from the stored staging tables, like ``load_fact`` but resumable.

    If the write fails, the built rows are checkpointed. A retry resumes from the checkpoint as long
    as staging and the dimensions are unchanged. Rows that fail validation are never reused.
    """
    source_versions = _source_versions(warehouse)
    has_checkpoint = has_valid_checkpoint(warehouse)
    with temporary_workspace(warehouse.spark) as workspace:
        if has_checkpoint:
            rows = warehouse.read(FACT_CHECKPOINT)
        else:
            rows = build_fact(warehouse.snapshot("stg"), warehouse.snapshot("dm"))
            rows = workspace.store(
                _repartition_by_range(rows).sortWithinPartitions(*_ROW_ORDER),
                "fact-rows",
            )
        try:
            new_version = write_fact(warehouse, rows, is_arranged=True)
        except IntegrityError:
            _unpublish_saved_rows(warehouse)
            raise
        except Exception:
            if not has_checkpoint:
                checkpoint = warehouse.write(FACT_CHECKPOINT, rows)
                warehouse.publish(
                    {FACT_CHECKPOINT: Version(checkpoint.folders, source_versions)}
                )
            raise
    warehouse.publish({FACT_SALES: Version(new_version.folders, inputs)})
    _unpublish_saved_rows(warehouse)


def has_valid_checkpoint(warehouse: Warehouse) -> bool:
    """Return whether a checkpoint exists for the current staging and dimension versions."""
    return list(warehouse.version(FACT_CHECKPOINT).inputs) == _source_versions(
        warehouse
    )


def _source_versions(warehouse: Warehouse) -> list[str]:
    staging_folders = [
        f"{table}/{folder}"
        for table in STAGING
        for folder in warehouse.version(table).folders
    ]
    dimension_loads = [
        f"{table}/{load_id}"
        for table in DIMENSIONS
        for load_id in warehouse.load_ids(table)
    ]
    return staging_folders + dimension_loads


def _repartition_by_range(rows: DataFrame) -> DataFrame:
    return rows.repartitionByRange(*_ROW_ORDER, "order_id")


def _unpublish_saved_rows(warehouse: Warehouse) -> None:
    """Unpublish the checkpoint, if any, so its folders are listed as unused."""
    if warehouse.version(FACT_CHECKPOINT).inputs:
        warehouse.publish({FACT_CHECKPOINT: Version([])})


def prune_to_months(
    warehouse: Warehouse, version: Version, months: Container[int]
) -> Version:
    """Prune a fact table version to the folders and files for the given yyyymm months."""
    partition_paths = [entry for entry in version.folders if "order_month=" in entry]
    for path in warehouse.paths(
        FACT_SALES, Version(set(version.folders).difference(partition_paths))
    ):
        folders = warehouse.files.find(f"{path}/order_month=*")
        partition_paths += ["/".join(folder.split("/")[-2:]) for folder in folders]
    month_pattern = re.compile(r"order_month=(-?\d+)")
    return Version(
        [
            entry
            for entry in partition_paths
            if int(month_pattern.search(entry)[1]) in months
        ]
    )


def read_date_range(
    warehouse: Warehouse, start_date_id: int, end_date_id: int
) -> DataFrame:
    """Read the fact rows between two yyyymmdd dates, inclusive."""
    months = range(start_date_id // 100, end_date_id // 100 + 1)
    pruned_version = prune_to_months(warehouse, warehouse.version(FACT_SALES), months)
    return warehouse.read(FACT_SALES, pruned_version).filter(
        F.col("order_date_id").between(start_date_id, end_date_id)
    )


def read_for_member(
    warehouse: Warehouse, dimension: Table, member_id: str | None
) -> DataFrame:
    """Read the fact rows for one customer, seller or product.

    The surrogate key is fetched first so it can be pushed down to the scan as a literal.
    """
    (key,) = dimension.key
    member = (
        warehouse.read(dimension)
        .filter(F.col(dimension.natural_key) == member_id)
        .first()
    )
    fact_df = warehouse.read(FACT_SALES)
    return fact_df.filter(F.col(key) == member[key]) if member else fact_df.limit(0)
