"""Surrogate keys, ranks and exact medians without sorting a table or skewed group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stallbook.functions.arithmetic import aliased_exprs
from stallbook.operators.joins import lookup
from stallbook.scratch import materialize

KEY_BUCKETS = 16_384
"""Number of hash buckets, each with an independent surrogate key sequence."""


def with_surrogate_keys(
    df: DataFrame, natural_key: str, output_col: str, above: int = 0
) -> DataFrame:
    """Add a unique surrogate key greater than ``above``. The natural key must be unique.

    Natural keys are hashed into buckets and numbered within each bucket, and the sequences are
    interleaved. The result depends only on the set of keys, so it is deterministic across task
    retries. Gaps occur only where buckets differ in size.
    """
    position = f"BIGINT(row_number() OVER (PARTITION BY lane ORDER BY {natural_key}))"
    return df.withColumn(
        "lane", F.pmod(F.xxhash64(natural_key), F.lit(KEY_BUCKETS))
    ).selectExpr(
        f"{above} + ({position} - 1) * {KEY_BUCKETS} + lane + 1 AS {output_col}",
        *df.columns,
    )


def compute_value_positions(
    df: DataFrame, value_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute the sorted position of each distinct numeric value within its group.

    The group and value columns must not be null. They are returned with ``rows_below``,
    ``rows_at`` and ``rows_total``.

    Equal values are counted before the shuffle, and the distinct values are split into range
    partitions of similar size, however tightly they cluster. Each partition is sorted
    independently, and only the partition totals are combined in one task. Range boundaries are
    sampled, so the partitioned data is materialized to compute them only once.
    """
    counts = df.groupBy(*group_cols, value_col).agg(*aliased_exprs(rows_at="count(*)"))
    partitioned_df = counts.repartitionByRange(*group_cols, value_col).withColumn(
        "band", F.spark_partition_id()
    )
    counts = materialize(partitioned_df, "bands")

    group_window = Window.partitionBy(*group_cols)
    partition_offsets = (
        counts.groupBy(*group_cols, "band")
        .agg(F.sum("rows_at").alias("size"))
        .select(
            *group_cols,
            "band",
            (F.sum("size").over(group_window.orderBy("band")) - F.col("size")).alias(
                "band_start"
            ),
            F.sum("size").over(group_window).alias("rows_total"),
        )
    )
    partition_window = Window.partitionBy(*group_cols, "band").orderBy(value_col)
    return (
        counts.withColumn("running", F.sum("rows_at").over(partition_window))
        .join(partition_offsets, [*group_cols, "band"])
        .selectExpr(
            *group_cols,
            value_col,
            "band_start + running - rows_at AS rows_below",
            "rows_at",
            "rows_total",
        )
    )


def with_descending_rank(
    df: DataFrame, value_col: str, output_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add a descending rank by ``value_col`` per group. Ties share a rank, as in SQL ``RANK``."""
    ranks = compute_value_positions(df, value_col, group_cols).selectExpr(
        *group_cols, value_col, f"rows_total - rows_below - rows_at + 1 AS {output_col}"
    )
    return lookup(df, ranks, *group_cols, value_col).select(*df.columns, output_col)


def lower_median(df: DataFrame, value_col: str, group_cols: Sequence[str]) -> DataFrame:
    """Return each group's exact median, using the lower middle value for even row counts."""
    return (
        compute_value_positions(df, value_col, group_cols)
        .filter(
            "(rows_total + 1) DIV 2 BETWEEN rows_below + 1 AND rows_below + rows_at"
        )
        .select(*group_cols, value_col)
    )
