"""Staging layer: drop null keys and orphan rows from the raw data, and deduplicate by key.

Foreign keys are checked before deduplication, so a duplicate that references an unknown parent
never displaces a valid row. Values are not modified, and strings are compared exactly.
"""

from __future__ import annotations

from collections import ChainMap
from collections.abc import Callable, Collection, Sequence

from pyspark.sql import DataFrame

from stallbook.operators import sieves
from stallbook.operators.dedup import first_per_key
from stallbook.operators.joins import lookup, semi_join, anti_join, find_unknown_ids
from stallbook.plans.integrity import IntegrityError, enforce
from stallbook.schema import ORDERS, STAGING, STAGING_LEVELS, ForeignKey, Frames, Table
from stallbook.scratch import Store, temporary_workspace
from stallbook.session import run_concurrently
from stallbook.sources.exports import LazyFrames
from stallbook.sources.warehouse import Version, Warehouse

ORDER_TABLES = (
    ORDERS,
    *(
        table
        for table in STAGING
        if any(fk.parent is ORDERS for fk in table.foreign_keys)
    ),
)
"""The orders table and its child tables."""


def has_key(table: Table) -> str:
    """Return a SQL predicate that is true when every key column is non-null."""
    return " AND ".join(f"{column} IS NOT NULL" for column in table.key)


def stage(
    table: Table,
    raw: Frames,
    keep: Collection[str] | None = None,
    parents: Frames | None = None,
    count_as: str | None = None,
    store: Store | None = None,
    sift: bool = False,
    by_hash: bool = False,
    joined_later: Table | None = None,
) -> DataFrame:
    """Drop raw rows with null keys or missing parents, then keep the row that sorts first per key.

    ``keep`` lists the non-key columns to return; the default is all. A DataFrame in ``parents`` is
    used as that staged parent, and child rows inherit its other columns, which avoids a second
    join. ``count_as`` adds a column with the number of valid rows per key before deduplication.

    With ``store``, a table with several foreign keys outside its key isn't joined to those parents.
    The few missing parent ids are materialized first, and rows that reference them are filtered
    out without a shuffle. No columns are inherited from those parents.

    ``sift`` (requires ``store``) does the same for every parent with no columns to inherit. It also
    uses Bloom filters to shuffle only the rows that may have a duplicate key or a missing parent.

    ``by_hash`` (requires ``sift``) checks a row's foreign keys exactly only if its key is
    duplicated or an id's hash is missing from the parent. Those rows are materialized in one scan
    for all parents. An orphan with a unique key may survive a hash collision with a valid id, so
    the caller must validate referential integrity.

    ``joined_later`` (requires ``sift``) is a parent that the caller joins downstream. Its orphans
    may be left for that join to drop, but never displace another row.
    """
    parents = parents or {}
    output_cols = [
        name
        for name in table.columns
        if keep is None or name in keep or name in table.key
    ]
    inherited = _inherited_columns(table, parents)
    sort_cols = _dedup_order_columns(table, [*output_cols, *inherited.values()])

    filter_fks = [fk for fk in table.foreign_keys if fk.column not in table.key]
    if sift:
        filter_fks = [
            fk for fk in table.foreign_keys if fk.column not in inherited.values()
        ]
    elif not store or len(filter_fks) < 2:
        filter_fks = []
    join_fks = [fk for fk in table.foreign_keys if fk not in filter_fks]
    filter_fks = [
        fk
        for fk in filter_fks
        if fk.parent is not joined_later or fk.column not in table.key
    ]
    # Duplicates share any foreign key that is part of the key, so that join can run after dedup.
    post_dedup_fks = [fk for fk in join_fks if fk.column in table.key]
    pre_dedup_fks = [fk for fk in join_fks if fk not in post_dedup_fks]
    carried_cols = [
        name for name, fk_column in inherited.items() if fk_column not in table.key
    ]

    def prepare_candidates(df: DataFrame) -> DataFrame:
        return _join_parents(df, pre_dedup_fks, raw, parents).selectExpr(
            *sort_cols, *carried_cols
        )

    df = raw[table.name].filter(has_key(table))
    for fk in filter_fks:
        df = df.dropna(subset=fk.column)
    duplicate_filter = (
        sieves.build_duplicate_key_filter(df, *table.key) if sift else None
    )
    if any(by_hash or fk.parent is joined_later for fk in filter_fks):
        duplicate_filter = sieves.BloomFilter(
            table.key, store(duplicate_filter.words, f"repeated-{table.name}")
        )
    clean_df = None
    if by_hash and filter_fks:
        missing_hash_filters = _build_orphan_filters(
            df, filter_fks, raw, parents, store
        )
        df, clean_df = sieves.split(df, duplicate_filter, *missing_hash_filters)
        df = store(df, f"doubtful-{table.name}")

    def find_missing_ids(fk: ForeignKey, parent_df: DataFrame) -> DataFrame:
        column = fk.column
        if fk.parent is joined_later:
            suspect_df, _ = sieves.split(df, duplicate_filter)
        elif by_hash:
            suspect_df = df
        else:
            return find_unknown_ids(df, parent_df, column)
        return find_unknown_ids(
            suspect_df, sieves.prefilter_by_keys(parent_df, suspect_df, column), column
        )

    missing_ids = (
        _find_missing_parent_ids(df, filter_fks, raw, parents, store, find_missing_ids)
        if filter_fks
        else {}
    )
    if sift and clean_df is None:
        orphan_filters = (
            sieves.build_key_filter(ids, column) for column, ids in missing_ids.items()
        )
        df, clean_df = sieves.split(df, duplicate_filter, *orphan_filters)
    for column, ids in missing_ids.items():
        df = anti_join(df, ids, column, unique=True)
    df = first_per_key(prepare_candidates(df), table.key, count_as=count_as)
    if sift:
        df = df.union(
            prepare_candidates(clean_df).selectExpr("*", *(["1L"] if count_as else []))
        )
    df = _join_parents(df, post_dedup_fks, raw, parents)
    return df.selectExpr(*output_cols, *inherited, *([count_as] if count_as else []))


def _join_parents(
    df: DataFrame, foreign_keys: Sequence[ForeignKey], raw: Frames, parents: Frames
) -> DataFrame:
    """Keep the rows that reference staged parents, adding the columns of those in ``parents``."""
    for column, parent in foreign_keys:
        if parent.name in parents:
            df = lookup(df, parents[parent.name], column)
        else:
            # An id is staged if any of its rows has staged parents, whichever row dedup keeps.
            parent_df = _join_parents(raw[parent.name], parent.foreign_keys, raw, {})
            df = semi_join(df, parent_df, column)
    return df


def _valid_parent_ids(parent: Table, raw: Frames, parents: Frames) -> DataFrame:
    """Return parent rows with exactly the staged parent's ids, possibly with duplicates."""
    if parent.name in parents:
        return parents[parent.name]
    return _join_parents(raw[parent.name], parent.foreign_keys, raw, {})


def _build_orphan_filters(
    df: DataFrame,
    foreign_keys: Sequence[ForeignKey],
    raw: Frames,
    parents: Frames,
    store: Store,
) -> list[sieves.BloomFilter]:
    """Materialize a Bloom filter per foreign key for ids whose hash isn't in the staged parent."""

    def build_filter(fk: ForeignKey) -> sieves.BloomFilter:
        column, parent = fk
        key, words = sieves.of_missing_keys(
            df, _valid_parent_ids(parent, raw, parents), column
        )
        return sieves.BloomFilter(key, store(words, f"missing-{parent.name}"))

    return run_concurrently(df.sparkSession, build_filter, foreign_keys)


def _find_missing_parent_ids(
    df: DataFrame,
    foreign_keys: Sequence[ForeignKey],
    raw: Frames,
    parents: Frames,
    store: Store,
    find_missing_ids: Callable[[ForeignKey, DataFrame], DataFrame],
) -> dict[str, DataFrame]:
    """Map each foreign key column to the ids that ``find_missing_ids`` reports for its parent.

    The ids are materialized so that Spark has accurate size statistics for broadcast decisions.
    """

    def materialize_ids(fk: ForeignKey) -> tuple[str, DataFrame]:
        column, parent = fk
        parent_df = _valid_parent_ids(parent, raw, parents)
        return column, store(find_missing_ids(fk, parent_df), f"unknown-{parent.name}")

    return dict(run_concurrently(df.sparkSession, materialize_ids, foreign_keys))


def _inherited_columns(table: Table, parents: Frames) -> dict[str, str]:
    """Map each non-key column in ``parents`` to the foreign key column it is joined through."""
    return {
        name: column
        for column, parent in table.foreign_keys
        if parent.name in parents
        for name in parents[parent.name].columns
        if name != column
    }


def _dedup_order_columns(table: Table, required_cols: Collection[str]) -> list[str]:
    """Return the columns through the last required one. Later ones can't affect the output."""
    return table.columns[: max(map(table.columns.index, required_cols)) + 1]


def parent_keys(table: Table, staged: Frames) -> Frames:
    """Select the key column of each of the table's parents that is present in ``staged``."""
    return {
        parent.name: staged[parent.name].selectExpr(column)
        for column, parent in table.foreign_keys
        if parent.name in staged
    }


def stage_all(raw: Frames, **staged: DataFrame) -> Frames:
    """Return all staging tables, built lazily. Tables passed in ``staged`` are used as is."""

    def get_or_stage(table: Table) -> DataFrame:
        if table.name in staged:
            return staged[table.name]
        return stage(table, raw, parents=parent_keys(table, staged))

    return LazyFrames(STAGING, get_or_stage)


def refresh_staging(
    warehouse: Warehouse,
    raw: Frames,
    tables: Collection[Table] = STAGING,
    inputs: Sequence[str] = (),
) -> None:
    """Overwrite staging tables. Nothing is published unless all of them load and pass validation.

    Foreign keys in tables that aren't reloaded must remain valid. ``inputs`` identifies the
    sources of ``raw`` and is recorded with the new versions.

    The first attempt detects orphans by id hash. Validation compares exact ids, and if it fails,
    the load is retried with exact ids too.
    """
    try:
        versions = _write_and_validate(warehouse, raw, tables, inputs, by_hash=True)
    except IntegrityError:
        versions = _write_and_validate(warehouse, raw, tables, inputs, by_hash=False)
    warehouse.publish(versions)


def _write_and_validate(
    warehouse: Warehouse,
    raw: Frames,
    tables: Collection[Table],
    inputs: Sequence[str],
    by_hash: bool,
) -> dict[Table, Version]:
    staged = ChainMap({}, warehouse.snapshot("stg"))
    versions: dict[Table, Version] = {}

    def load_table(table: Table) -> None:
        df = stage(
            table,
            raw,
            parents=parent_keys(table, staged),
            count_as="raw_copies",
            store=workspace.store,
            sift=True,
            by_hash=by_hash,
        )
        versions[table] = Version(warehouse.write(table, df).folders, inputs)
        staged[table.name] = warehouse.read(table, versions[table])

    with temporary_workspace(warehouse.spark) as workspace:
        for level in STAGING_LEVELS:
            run_concurrently(
                warehouse.spark,
                load_table,
                [table for table in level if table in tables],
            )
    affected_tables = [
        table
        for table in STAGING
        if table in versions or any(fk.parent in versions for fk in table.foreign_keys)
    ]
    enforce(affected_tables, staged)
    return versions


def delete_orders(warehouse: Warehouse, order_ids: DataFrame) -> None:
    """Delete orders from staging, cascading to items, payments and reviews, in one release."""
    staged = warehouse.snapshot("stg")
    with temporary_workspace(warehouse.spark) as workspace:
        ids_to_delete = workspace.store(order_ids.select("order_id"), "deleted-orders")

        def rewrite_table(table: Table) -> Version:
            return warehouse.write(
                table, anti_join(staged[table.name], ids_to_delete, "order_id")
            )

        versions = run_concurrently(warehouse.spark, rewrite_table, ORDER_TABLES)
    warehouse.publish(dict(zip(ORDER_TABLES, versions)))
