"""Unions and comparisons of DataFrames that share a schema."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallbook.functions.arithmetic import aliased_exprs

CHECKSUM_BUCKETS = 256
"""Must be a power of two, because the low bits of a row's hash select its bucket."""


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, filling missing columns with null."""
    dfs = list(dfs)
    if len(dfs) < 2:
        return dfs[0]
    # Spark analyses the whole plan on every union, so a balanced tree is faster than a chain.
    left = dfs[: len(dfs) // 2]
    right = dfs[len(dfs) // 2 :]
    return union_all(left).unionByName(union_all(right), allowMissingColumns=True)


def row_counts(dfs: Mapping[str, DataFrame], name_col: str) -> DataFrame:
    """Return the name and ``row_cnt`` of each DataFrame, counting them all in one stage."""
    tagged_df = union_all(
        df.selectExpr(f"'{name}' AS {name_col}", "1 AS one") for name, df in dfs.items()
    )
    name_literals = ", ".join(f"'{name}'" for name in dfs)
    names_df = tagged_df.sparkSession.sql(
        f"SELECT explode(array({name_literals})) AS {name_col}"
    )
    return (
        union_all([tagged_df, names_df])
        .groupBy(name_col)
        .agg(*aliased_exprs(row_cnt="count(one)"))
    )


def diff_rows(before: DataFrame, after: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return one row per key that differs between two snapshots, using null-safe row comparison.

    ``change`` is 'insert', 'update' or 'delete'. The ``before`` and ``after`` structs hold the
    full row, or null on the side where it is missing.
    """
    row_struct = f"struct({', '.join(before.columns)})"
    change_type = """
        CASE WHEN before IS NULL THEN 'insert' WHEN after IS NULL THEN 'delete' ELSE 'update' END
    """
    return (
        before.selectExpr(*key, f"{row_struct} AS before")
        .join(after.selectExpr(*key, f"{row_struct} AS after"), list(key), "full")
        .filter("before IS DISTINCT FROM after")
        .selectExpr(*key, f"{change_type} AS change", "before", "after")
    )


def compare_counts(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return one row with ``rows_before``, ``rows_after`` and ``rows_gone`` (deleted or changed).

    Rows are hashed into buckets. A bucket is unchanged if its row count and two checksums (sums of
    64-bit row hashes) match on both sides. Only changed buckets are compared row by row.
    If both inputs are plain scans of the same files, they can't differ and are just counted once.
    """
    if _read_same_files(before, after):
        return before.agg(
            *aliased_exprs(
                rows_before="count(*)", rows_after="count(*)", rows_gone="0L"
            )
        )

    hash_args = ", ".join(f"{column} IS NULL, {column}" for column in before.columns)
    bucketed_df = (
        before.selectExpr("*", "TRUE AS is_earlier")
        .unionByName(after.selectExpr("*", "FALSE AS is_earlier"))
        .selectExpr("*", f"xxhash64({hash_args}) & {CHECKSUM_BUCKETS - 1} AS row_lot")
    )
    count_exprs = aliased_exprs(
        earlier="count_if(is_earlier)", later="count_if(NOT is_earlier)"
    )
    diff_template = (
        "sum(if(is_earlier, 1, -1) * CAST(xxhash64({}, {}) AS DECIMAL(19,0)))"
    )
    checksum_diffs = aliased_exprs(
        first=diff_template.format(1, hash_args),
        second=diff_template.format(2, hash_args),
    )
    bucket_stats = bucketed_df.groupBy("row_lot").agg(*count_exprs, *checksum_diffs)
    is_changed = "earlier > 0 AND (earlier <> later OR first <> 0 OR second <> 0)"
    # Both uses of bucket_stats need all of its aggregates, which lets Spark compute them once.
    bucket_matches = bucket_stats.selectExpr(
        "earlier", "later", f"if({is_changed}, 0, earlier) AS kept"
    )
    row_matches = (
        bucketed_df.join(
            F.broadcast(bucket_stats.filter(is_changed)), "row_lot", "left_semi"
        )
        .groupBy(*before.columns)
        .agg(*count_exprs)
        .selectExpr("least(earlier, later) AS kept")
    )
    return union_all([bucket_matches, row_matches]).selectExpr(
        "coalesce(sum(earlier), 0) AS rows_before",
        "coalesce(sum(later), 0) AS rows_after",
        "coalesce(sum(earlier) - sum(kept), 0) AS rows_gone",
    )


def _read_same_files(left: DataFrame, right: DataFrame) -> bool:
    """Return whether both DataFrames are plain scans of the same files.

    Equal plans only imply the same directories, so the input files are compared too.
    """
    is_plain_scan = left._jdf.queryExecution().analyzed().children().isEmpty()
    if not is_plain_scan or not left.sameSemantics(right):
        return False
    return set(left.inputFiles()) == set(right.inputFiles())
