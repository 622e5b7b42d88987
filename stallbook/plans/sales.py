"""Item-level sales data for reports, read from the mart or computed directly from raw data.

Reports request the columns they need, and only the tables that provide them are read and joined.
Spark can't eliminate the unused joins itself, since it doesn't know which keys are unique.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from stallbook.functions.measures import DERIVED_COLUMNS
from stallbook.operators import sieves
from stallbook.plans.dimensions import with_translation
from stallbook.plans.fact import FACT_NAMES, last_payments, latest_reviews
from stallbook.plans.staging import has_key, stage
from stallbook.schema import (
    CATEGORY_TRANSLATION,
    CUSTOMERS,
    DIM_CUSTOMER,
    DIM_PRODUCT,
    FACT_SALES,
    ORDER_ITEMS,
    ORDER_PAYMENTS,
    ORDER_REVIEWS,
    ORDERS,
    PRODUCTS,
    SELLERS,
    SURROGATE_DIMENSIONS,
    Frames,
    Table,
)
from stallbook.scratch import Store, cached
from stallbook.sources.exports import read_exports

_STAGED_NAMES = {
    fact_name: staged_name for staged_name, fact_name in FACT_NAMES.items()
}


class Sales(Protocol):
    """A source of sold items: the staged items of orders that have a purchase timestamp."""

    def items(self, *columns: str) -> DataFrame:
        """Return one row per item with the given measures, dimension attributes or derived columns."""


@dataclass(frozen=True)
class MartSales:
    """Sold items from the star schema. ``fact`` restricts them to a subset of the fact table."""

    mart: Frames
    fact: DataFrame | None = None

    @classmethod
    def of_part(cls, mart: Frames, fact: DataFrame) -> MartSales:
        """Create a source for a small fact table subset, prefiltering dimensions by its keys.

        This rescans the subset, but keeps most unreferenced customers and products out of the joins
        and their shuffles.
        """
        filtered_dimensions = {
            table.name: sieves.prefilter_by_keys(mart[table.name], fact, *table.key)
            for table in (DIM_CUSTOMER, DIM_PRODUCT)
        }
        return cls({**mart, **filtered_dimensions}, fact)

    def items(self, *columns: str) -> DataFrame:
        df = self.mart[FACT_SALES.name] if self.fact is None else self.fact
        for dimension in _required_dimensions(columns):
            df = df.join(self.mart[dimension.name], list(dimension.key), "left")
        return df.selectExpr(*_select_list(columns))


@dataclass(frozen=True)
class RawSales:
    """The items that an initial refresh would load, computed without writing any tables.

    Staged columns that the mart omits, such as zip prefixes and weights, are also available. Given
    a ``store`` for the unmatched ids, staging prefilters the rows: more scans, but fewer shuffles.
    """

    raw: Frames
    store: Store | None = None

    def items(self, *columns: str) -> DataFrame:
        source_columns = {
            _STAGED_NAMES.get(name, name) for name in _stored_columns(columns)
        }
        parents = self._described(source_columns, SELLERS, PRODUCTS) | {
            ORDERS.name: self._orders(source_columns)
        }
        if source_columns & {"category_name", "category_english"}:
            products = self._stage(PRODUCTS, source_columns | {"product_category_name"})
            translations = stage(CATEGORY_TRANSLATION, self.raw)
            parents[PRODUCTS.name] = with_translation(products, translations)
        df = self._stage(ORDER_ITEMS, source_columns, parents)
        return df.withColumnsRenamed(FACT_NAMES).selectExpr(*_select_list(columns))

    def _orders(self, source_columns: set[str]) -> DataFrame:
        customers = self._described(source_columns, CUSTOMERS)
        orders = self._stage(
            ORDERS, source_columns | {"order_purchase_timestamp"}, customers
        )
        orders = orders.filter("order_purchase_timestamp IS NOT NULL")
        if source_columns & {"payment_type", "payment_installments", "payment_value"}:
            # Selecting the last payment also deduplicates keys, and the join drops orphan rows.
            payments = self.raw[ORDER_PAYMENTS.name].filter(has_key(ORDER_PAYMENTS))
            orders = orders.join(last_payments(payments), "order_id", "left")
        if "review_score" in source_columns:
            orders = orders.join(
                latest_reviews(stage(ORDER_REVIEWS, self.raw)), "order_id", "left"
            )
        return orders

    def _stage(
        self,
        table: Table,
        source_columns: Collection[str],
        parents: Frames | None = None,
    ) -> DataFrame:
        return stage(
            table,
            self.raw,
            source_columns,
            parents,
            store=self.store,
            sift=bool(self.store),
        )

    def _described(
        self, source_columns: set[str], *tables: Table
    ) -> dict[str, DataFrame]:
        """Stage only the tables that have a non-key column in ``source_columns``."""
        return {
            table.name: self._stage(table, source_columns)
            for table in tables
            if source_columns.intersection(table.columns).difference(table.key)
        }


@dataclass(frozen=True)
class JoinedSales:
    """Pre-joined sold items that already contain every column callers will request."""

    rows: DataFrame

    def items(self, *columns: str) -> DataFrame:
        return self.rows.select(*columns)


@contextmanager
def held_by_order(sales: Sales, *columns: str) -> Iterator[Sales]:
    """Join and cache the items with ``order_id`` and ``columns`` for all reports in the block.

    The items are partitioned by ``order_id``, so reports can count orders without a shuffle.
    """
    with cached(sales.items("order_id", *columns).repartition("order_id")) as cached_df:
        # Materialize the cache, since the planner only knows its partitioning once it is computed.
        cached_df.count()
        yield JoinedSales(cached_df)


def exported_sales(spark: SparkSession, raw_dir: str) -> RawSales:
    """Return a sales source backed by the raw exports in ``raw_dir``."""
    return RawSales(read_exports(spark, raw_dir))


def mart_items_sql(columns: Sequence[str], sql_name: Callable[[Table], str]) -> str:
    """Build the SQL equivalent of ``MartSales.items`` over catalog tables, for use in a view."""
    joins = "".join(
        f" LEFT JOIN {sql_name(dimension)} USING ({dimension.key[0]})"
        for dimension in _required_dimensions(columns)
    )
    return (
        f"SELECT {', '.join(_select_list(columns))} FROM {sql_name(FACT_SALES)}{joins}"
    )


def _select_list(columns: Iterable[str]) -> list[str]:
    return [
        f"{DERIVED_COLUMNS[name].sql} AS {name}" if name in DERIVED_COLUMNS else name
        for name in columns
    ]


def _stored_columns(columns: Iterable[str]) -> set[str]:
    return set().union(
        *(
            DERIVED_COLUMNS[name].reads if name in DERIVED_COLUMNS else [name]
            for name in columns
        )
    )


def _required_dimensions(columns: Iterable[str]) -> list[Table]:
    """Return the dimensions needed for ``columns``, in join order.

    The largest come first, so that their shuffles don't include the other dimensions' attributes.
    """
    attributes = _stored_columns(columns).difference(FACT_SALES.columns)
    tables = [
        table
        for table in SURROGATE_DIMENSIONS
        if attributes.intersection(table.columns)
    ]
    return sorted(tables, key=lambda table: table not in (DIM_CUSTOMER, DIM_PRODUCT))
