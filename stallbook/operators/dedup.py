"""Deduplication operators that keep one complete row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from stallbook.functions.arithmetic import aliased_exprs
from stallbook.operators import sieves


def first_per_key(
    df: DataFrame,
    key_columns: Sequence[str],
    order_by: Sequence[str] = (),
    count_as: str | None = None,
) -> DataFrame:
    """Keep the first row per key in sort order, regardless of input order or partitioning.

    Rows are compared by the SQL expressions in ``order_by``, then by the non-key columns from left
    to right, all ascending with nulls last. ``count_as`` adds a column with the key's row count.

    Partial aggregation reduces rows before the shuffle, so each task sends only one row per key,
    however many duplicates there are.
    """
    value_columns = [column for column in df.columns if column not in key_columns]
    if not value_columns and not count_as:
        return df.distinct()

    sort_exprs = {f"precedence_{i}": expr for i, expr in enumerate(order_by)}
    sort_exprs |= {column: column for column in value_columns}
    nulls_last_fields = ", ".join(
        f"({expr}) IS NULL, {expr} AS {name}" for name, expr in sort_exprs.items()
    )
    first_row_agg = (
        {"winner": f"min(struct({nulls_last_fields}))"} if value_columns else {}
    )
    count_agg = {count_as: "count(*)"} if count_as else {}
    columns = [
        f"winner.{column}" if column in value_columns else column
        for column in df.columns
    ]
    return (
        df.groupBy(*key_columns)
        .agg(*aliased_exprs(**first_row_agg, **count_agg))
        .selectExpr(*columns, *count_agg)
    )


def deduplicate_by_key(
    df: DataFrame, key_columns: Sequence[str], order_by: Sequence[str] = ()
) -> DataFrame:
    """Apply ``first_per_key``, shuffling only duplicate keys. Use when ``df`` is cheap to rescan."""
    duplicate_candidates, unique_rows = sieves.split(
        df, sieves.build_duplicate_key_filter(df, *key_columns)
    )
    return unique_rows.union(first_per_key(duplicate_candidates, key_columns, order_by))
