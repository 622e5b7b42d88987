"""Loads for the six dimensions. They are insert-only: stored rows are never updated or deleted.

A customer who moves therefore keeps their original state, and a late-arriving translation applies
only to new products. ``detect_attribute_drift`` reports these cases.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallbook.functions.dates import date_id, day_of
from stallbook.operators import sieves
from stallbook.operators.joins import KeyFilter, lookup, find_unknown_ids
from stallbook.operators.ranking import with_surrogate_keys
from stallbook.plans.integrity import enforce
from stallbook.schema import (
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_ORDER_STATUS,
    DIM_PAYMENT_TYPE,
    DIM_PRODUCT,
    DIM_SELLER,
    DIMENSIONS,
    Frames,
    Table,
)
from stallbook.scratch import temporary_workspace
from stallbook.session import run_concurrently
from stallbook.sources.files import new_id
from stallbook.sources.warehouse import Version, Warehouse


def generate_date_range(df: DataFrame, timestamp_col: str) -> DataFrame:
    """Generate each ``full_date`` from the earliest to the latest non-null timestamp, if any."""
    date_expr = day_of(timestamp_col)
    date_bounds = df.selectExpr(
        f"min({date_expr}) AS first_day", f"max({date_expr}) AS last_day"
    )
    return date_bounds.selectExpr("explode(sequence(first_day, last_day)) AS full_date")


def build_date_dimension(dates: DataFrame) -> DataFrame:
    """Build date dimension rows for the given ``full_date`` values."""
    return dates.selectExpr(
        f"{date_id('full_date')} AS date_id",
        "full_date",
        "year(full_date) AS year",
        "month(full_date) AS month",
        "day(full_date) AS day",
        "quarter(full_date) AS quarter",
        "monthname(full_date) AS month_name",
        "dayname(full_date) AS day_name",
        "weekday(full_date) >= 5 AS is_weekend",
    )


def with_translation(products: DataFrame, translations: DataFrame) -> DataFrame:
    """Return staged products with ``category_name`` and, where available, ``category_english``."""
    return lookup(
        products, translations, "product_category_name", how="left"
    ).withColumnsRenamed(
        {
            "product_category_name": "category_name",
            "product_category_name_english": "category_english",
        }
    )


def _distinct_labels(df: DataFrame, column: str) -> DataFrame:
    return df.select(column).dropna().distinct()


_SOURCES: dict[Table, Callable[[Frames], DataFrame]] = {
    DIM_DATE: lambda staged: build_date_dimension(
        generate_date_range(staged["orders"], "order_purchase_timestamp")
    ),
    DIM_CUSTOMER: lambda staged: staged["customers"],
    DIM_SELLER: lambda staged: staged["sellers"],
    DIM_PRODUCT: lambda staged: with_translation(
        staged["products"], staged["category_translation"]
    ),
    DIM_ORDER_STATUS: lambda staged: _distinct_labels(staged["orders"], "order_status"),
    DIM_PAYMENT_TYPE: lambda staged: _distinct_labels(
        staged["order_payments"], "payment_type"
    ),
}


def extract_members(dimension: Table, staged: Frames) -> DataFrame:
    """Extract a dimension's members from the staged tables, without surrogate keys."""
    source_df = _SOURCES[dimension](staged)
    return source_df.selectExpr(
        *(name for name in dimension.columns if name in source_df.columns)
    )


def insert_new_members(
    warehouse: Warehouse,
    candidates: Mapping[Table, DataFrame],
    key_filter: KeyFilter | None = None,
) -> None:
    """Append to each dimension the candidates whose natural key isn't stored yet.

    New rows can't conflict with stored ones, so only the new rows are validated. The call is
    idempotent and safe to retry. ``key_filter`` can restrict the stored rows to the candidates'
    keys more cheaply than a join.

    Each load ID is prefixed with the maximum key before that load, so the load that sorts last
    holds the highest keys and is the only one read to continue the sequence.
    """
    new_load_ids: dict[Table, str] = {}

    def write_new_members(dimension: Table) -> Version | None:
        (key,), natural_key, max_key = dimension.key, dimension.natural_key, 0
        members = candidates[dimension]
        load_ids = warehouse.load_ids(dimension)
        if load_ids:
            # Filter the stored side first to avoid shuffling it when there are few candidates.
            stored_df = warehouse.read(dimension)
            existing_df = (
                key_filter(stored_df, natural_key)
                if key_filter
                else stored_df.join(members, natural_key, "semi")
            )
            members = members.join(existing_df, natural_key, "left_anti")
            latest_load_df = warehouse.read(
                dimension, Version.of_loads([max(load_ids)])
            )
            max_key = latest_load_df.agg(F.max(key)).first()[0] or 0
        if key not in members.columns:
            members = with_surrogate_keys(members, natural_key, key, above=max_key)
        new_load_ids[dimension] = f"over-{max_key:019d}-{new_id()}"
        bloom_filter_options = {
            "parquet.bloom.filter.adaptive.enabled": "true",
            f"parquet.bloom.filter.enabled#{natural_key}": "true",
        }
        new_version = warehouse.write(
            dimension, members.select(dimension.columns), **bloom_filter_options
        )
        return (
            new_version
            if not load_ids or warehouse.read(dimension, new_version).head()
            else None
        )

    write_results = zip(
        candidates, run_concurrently(warehouse.spark, write_new_members, candidates)
    )
    new_versions = {
        dimension: version for dimension, version in write_results if version
    }
    if new_versions:
        new_members = {
            table.name: warehouse.read(table, version)
            for table, version in new_versions.items()
        }
        enforce(new_versions, new_members)
    for dimension, version in new_versions.items():
        warehouse.append(dimension, version, new_load_ids[dimension])


def load_dimension(warehouse: Warehouse, dimension: Table, staged: Frames) -> DataFrame:
    """Insert new members from the staged tables into one dimension and return all its rows."""
    insert_new_members(warehouse, {dimension: extract_members(dimension, staged)})
    return warehouse.read(dimension)


def load_dimensions(warehouse: Warehouse, staged: Frames) -> None:
    """Insert new members from the staged tables into all six dimensions.

    After the initial load most members already exist, so candidates for the large dimensions are
    prefiltered using only their IDs.
    """
    with temporary_workspace(warehouse.spark) as workspace:

        def get_candidates(dimension: Table) -> DataFrame:
            members = extract_members(dimension, staged)
            key = dimension.natural_key
            if dimension not in (DIM_CUSTOMER, DIM_PRODUCT) or not warehouse.load_ids(
                dimension
            ):
                return members
            unknown_ids = find_unknown_ids(members, warehouse.read(dimension), key)
            return workspace.store(
                sieves.prefilter_by_keys(members, unknown_ids, key), dimension.name
            )

        candidates = run_concurrently(warehouse.spark, get_candidates, DIMENSIONS)
        insert_new_members(warehouse, dict(zip(DIMENSIONS, candidates)))


def detect_attribute_drift(
    dimension: Table, stored_df: DataFrame, latest_df: DataFrame
) -> DataFrame:
    """Return one row per member and attribute whose stored value differs from the latest one."""
    key = dimension.natural_key
    comparisons = ", ".join(
        f"struct('{name}' AS column_name, old.{name} AS stored_value, new.{name} AS latest_value)"
        for name in dimension.columns
        if name != key and name not in dimension.key
    )
    return (
        stored_df.alias("old")
        .join(latest_df.alias("new"), key)
        .selectExpr(key, f"inline(array({comparisons}))")
        .filter("stored_value IS DISTINCT FROM latest_value")
    )


def with_staleness(
    dimension: Table, stored_df: DataFrame, latest_df: DataFrame
) -> DataFrame:
    """Add ``is_stale``, which flags stored rows whose attributes differ from the latest values."""
    key = dimension.natural_key
    stale_keys = (
        detect_attribute_drift(dimension, stored_df, latest_df)
        .selectExpr(key, "TRUE AS is_stale")
        .distinct()
    )
    return stored_df.join(stale_keys, key, "left").fillna({"is_stale": False})
