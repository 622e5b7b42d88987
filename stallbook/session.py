"""SparkSession configuration and helpers for running independent actions concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

import pyarrow
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

FORCE_SKEW_SPLITS = "spark.sql.adaptive.forceOptimizeSkewedJoin"
FILE_SPLITS = "spark.sql.files.minPartitionNum"

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    # Prefer shuffled hash join to sort-merge join when AQE finds all build-side partitions small.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # One refresh generates several hundred classes, and the default codegen cache holds only 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("stallbook").config(
        map={**SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    prepare_session(spark)
    return spark


def prepare_session(spark: SparkSession) -> None:
    """Set defaults for the two settings that jobs rely on, without overriding existing values.

    Jobs call this when they open their input; operators never modify the session config.
    ``FORCE_SKEW_SPLITS`` enables skew join optimization even if it introduces an extra shuffle.
    ``FILE_SPLITS`` keeps file splits consistent across queries as the executor count changes.
    """
    defaults = {
        FORCE_SKEW_SPLITS: "true",
        FILE_SPLITS: str(spark.sparkContext.defaultParallelism),
    }
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def create_local_df(spark: SparkSession, rows: Sequence[tuple], ddl: str) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow to avoid starting Python workers."""
    schema = StructType.fromDDL(ddl)
    columns = {
        name: [row[index] for row in rows] for index, name in enumerate(schema.names)
    }
    return spark.createDataFrame(pyarrow.table(columns), schema)


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one Spark action per item concurrently and return the results in input order.

    If an action fails, its exception is raised after all other actions have finished.
    """
    items = list(items)
    with ThreadPoolExecutor(max_workers=len(items) or 1) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]
