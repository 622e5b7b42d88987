"""Helpers for adding columns to a caller's DataFrame without name collisions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallbook.operators import sieves


def as_string(name: str) -> Column:
    """Cast a column to string, including an untyped all-null column."""
    return F.col(name).cast("string")


def unused_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that doesn't collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, replacing any columns of the same names.

    Spark doesn't push filters through a generator, so the struct is evaluated only once, regardless
    of how it is used downstream.
    """
    temp_col = unused_column_name(df, "fields")
    df = df.withColumn(temp_col, F.explode(F.array(struct_col)))
    new_cols = {
        field: F.col(temp_col)[field] for field in df.schema[temp_col].dataType.names
    }
    return df.withColumns(new_cols).drop(temp_col)


def document_key(id_col: str, text_col: str) -> Column:
    """Build a non-null join key that distinguishes different texts with the same id.

    Keys sort by id, nulls last. Duplicate texts with different ids get different keys, which
    avoids skew.
    """
    return F.struct(
        F.col(id_col).isNull().alias("lacks_id"),
        F.col(id_col).alias("id"),
        F.xxhash64(as_string(text_col)).alias("digest"),
    )


def split_by_candidate_keys(
    docs: DataFrame, key: Column, candidate_keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``docs`` into rows whose ``key`` may be in ``candidate_keys`` and definite non-matches.

    ``candidate_keys`` must have a single column. No text is shuffled. The first result can contain
    false positives, so follow it with an exact join.
    """
    keyed_docs = docs.select(F.struct("*").alias("document"), key.alias("member"))
    candidates, unmatched = sieves.split(
        keyed_docs, sieves.build_key_filter(candidate_keys.toDF("member"), "member")
    )
    return candidates.select("document.*"), unmatched.select("document.*")
