"""Materialize intermediate results in shared storage under ``spark.checkpoint.dir``.

A materialized result has no lineage, survives executor loss, and gives the planner accurate size
statistics.
"""

from __future__ import annotations

import tempfile
import warnings
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from stallbook.schema import Frames
from stallbook.session import run_concurrently
from stallbook.sources.files import Files, escape_glob, new_id

CHECKPOINT_DIR = "spark.checkpoint.dir"

COMPRESSION = "zstd"
"""Codec for intermediate results. Spark's default, Snappy, doesn't compress non-repetitive text."""

Store = Callable[[DataFrame, str], DataFrame]
"""A function that materializes a DataFrame under a label and reads it back."""


@dataclass(frozen=True)
class Workspace:
    """A directory for intermediate results."""

    spark: SparkSession
    folder: str

    def store(self, rows: DataFrame, label: str) -> DataFrame:
        """Materialize ``rows`` as Parquet and read them back."""
        path = f"{self.folder}/{label}-{new_id()}"
        rows.write.parquet(path, compression=COMPRESSION)
        return self.spark.read.schema(rows.schema).parquet(escape_glob(path))

    def store_by(self, rows: DataFrame, partition_column: str, label: str) -> DataFrame:
        """Materialize ``rows`` partitioned by ``partition_column`` to enable partition pruning."""
        path = f"{self.folder}/{label}-{new_id()}"
        rows.write.parquet(path, partitionBy=partition_column, compression=COMPRESSION)
        return self.spark.read.schema(rows.schema).parquet(escape_glob(path))

    def store_each(self, dfs: Frames) -> dict[str, DataFrame]:
        """Materialize several DataFrames concurrently."""
        stored_dfs = run_concurrently(
            self.spark, lambda name: self.store(dfs[name], name), dfs
        )
        return dict(zip(dfs, stored_dfs))


@contextmanager
def temporary_workspace(spark: SparkSession) -> Iterator[Workspace]:
    """Yield a temporary workspace and delete it on exit."""
    root = _scratch_root(spark)
    with Files(spark, root).temporary_folder(root) as temp_dir:
        yield Workspace(spark, temp_dir)


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to scratch storage and read them back, leaving the files in place for reuse."""
    spark = rows.sparkSession
    return Workspace(spark, _scratch_root(spark)).store(rows, label)


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a unique, unused path in shared scratch storage."""
    return f"{_scratch_root(spark)}/{label}-{new_id()}"


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` and unpersist them on exit. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def _scratch_root(spark: SparkSession) -> str:
    """Return the scratch root under the checkpoint directory.

    The checkpoint directory is required except in local mode, which falls back to a temporary one.
    On a cluster, a ``file:`` path only triggers a warning because it may be a shared mount.
    """
    sc = spark.sparkContext
    is_local = sc.master.partition("[")[0] == "local"
    root = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if not root:
        if not is_local:
            raise RuntimeError(
                f"set {CHECKPOINT_DIR} to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="stallbook-")
        sc.setCheckpointDir(root)
    if root.startswith("file:") and not is_local:
        warnings.warn(f"rows will be lost unless all machines share the folder {root}")
    return f"{root.rstrip('/')}/stallbook"
