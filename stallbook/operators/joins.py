"""Many-to-one joins that stay parallel when the join key is skewed."""

from __future__ import annotations

from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallbook.functions.arithmetic import aliased_exprs
from stallbook.operators import sieves

KeyFilter = Callable[[DataFrame, str], DataFrame]

MAX_PUSHDOWN_VALUES = 1_000
"""Maximum number of literals in a pushed-down IN filter."""


def lookup(
    df: DataFrame, lookup_df: DataFrame, *key: str, how: str = "inner"
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which must have at most one row per key.

    No join strategy is forced. Spark broadcasts ``lookup_df`` if it is under the session's
    threshold; otherwise both sides shuffle, and adaptive execution splits the skewed partitions.

    Skew join optimization only applies when both sides come directly from a shuffle, but
    ``lookup_df`` is usually aggregated by the key, and the join would reuse that partitioning.
    Wrapping the key in a no-op expression forces a separate shuffle on that side.
    """
    reshuffled_df = lookup_df.selectExpr(
        *(
            f"greatest({name}, {name}) AS {name}" if name in key else name
            for name in lookup_df.columns
        )
    )
    return df.join(reshuffled_df, list(key), how)


def semi_join(
    df: DataFrame, other: DataFrame, *key: str, unique: bool = False
) -> DataFrame:
    """Return the rows whose key exists in ``other``. Null keys never match.

    The keys of ``other`` are deduplicated first to avoid skew. Set ``unique`` to skip this step
    when they are known to be unique.
    """
    return _filter_by_join(df, other, key, "left_semi", unique)


def anti_join(
    df: DataFrame, other: DataFrame, *key: str, unique: bool = False
) -> DataFrame:
    """Return the rows whose key doesn't exist in ``other``, including rows with a null key."""
    return _filter_by_join(df, other, key, "left_anti", unique)


def prefiltered_semi_join(
    df: DataFrame, other: DataFrame, *key: str, unique: bool = False
) -> DataFrame:
    """Apply a Bloom filter before ``semi_join`` to avoid shuffling most non-matching rows.

    Use this to select a small part of a large table. ``other`` is read twice, and the key columns
    must have the same types on both sides.
    """
    return semi_join(
        sieves.prefilter_by_keys(df, other, *key), other, *key, unique=unique
    )


def find_unknown_ids(df: DataFrame, known_df: DataFrame, column: str) -> DataFrame:
    """Return the distinct ``column`` values not in ``known_df``, shuffling that column once."""
    ids = df.selectExpr(column, "FALSE AS is_known").union(
        known_df.selectExpr(column, "TRUE")
    )
    ids = ids.groupBy(column).agg(*aliased_exprs(is_known="bool_or(is_known)"))
    return ids.filter("NOT is_known").select(column)


def make_key_filter(batch: DataFrame, unique: bool = False) -> KeyFilter:
    """Return a function that filters a large table to rows whose column value is in ``batch``.

    A small batch's values are pushed down to the scan as literals, so Parquet can skip row groups
    that don't contain them. A large batch falls back to a semi join, with the same result.
    See ``semi_join`` for ``unique``.
    """
    pushdown_filter = make_pushdown_filter(batch)
    return pushdown_filter or (
        lambda df, column: semi_join(df, batch, column, unique=unique)
    )


def make_pushdown_filter(batch: DataFrame) -> KeyFilter | None:
    """Return the pushdown variant of ``make_key_filter``, or None if the batch is too large."""
    if batch.limit(MAX_PUSHDOWN_VALUES + 1).count() > MAX_PUSHDOWN_VALUES:
        return None

    @cache
    def collect_distinct_values(column: str) -> list:
        return sorted({value for (value,) in batch.select(column).collect()} - {None})

    def apply_filter(df: DataFrame, column: str) -> DataFrame:
        return df.filter(F.col(column).isin(collect_distinct_values(column)))

    return apply_filter


def _filter_by_join(
    df: DataFrame, other: DataFrame, key: tuple[str, ...], how: str, unique: bool
) -> DataFrame:
    keys_df = other.selectExpr(*key)
    return lookup(df, keys_df if unique else keys_df.distinct(), *key, how=how).select(
        df.columns
    )
