"""Helpers for building test inputs and comparing results."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager
from pathlib import Path

import duckdb
import pyarrow
import pyarrow.parquet
from pyspark.sql import DataFrame, SparkSession

from stallbook.plans.history import CUSTOMER_EXPORTS
from stallbook.schema import DATE, DEGREES, INT, MONEY, RAW, TEXT, TIME, Table
from stallbook.sources.files import new_id

Feeds = Mapping[str, Sequence[tuple]]

LARGE_SCALE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "64",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
}
"""Settings that make Spark plan queries on small tables as if they were large."""

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}

RETAINED_STAGES = 500
"""Minimum number of executed stages whose metrics Spark retains. Skipped stages may be evicted immediately."""

_ARROW_TYPES = {
    TEXT: pyarrow.string(),
    INT: pyarrow.int32(),
    DATE: pyarrow.date32(),
    TIME: pyarrow.timestamp("us"),
    MONEY: pyarrow.decimal128(18, 2),
    DEGREES: pyarrow.decimal128(38, 18),
}
_SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "HUGEINT": "bigint",
    "TIMESTAMP": "timestamp_ntz",
}
"""Mapping from DuckDB to Spark type names, where the two differ."""


def write_parquet(path: Path, table: Table, rows: Sequence[tuple]) -> None:
    """Write raw table rows to Parquet, filling missing trailing columns with nulls."""
    schema = pyarrow.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in table.types.items()}
    )
    records = [dict(zip(table.columns, row)) for row in rows]
    path.parent.mkdir(parents=True, exist_ok=True)
    pyarrow.parquet.write_table(pyarrow.Table.from_pylist(records, schema), path)


def write_exports(export_dir: Path, feeds: Feeds) -> str:
    """Write one Parquet export per feed, using empty tables for omitted feeds."""
    extra_tables = {
        "customers_next": RAW["customers"],
        CUSTOMER_EXPORTS.name: CUSTOMER_EXPORTS,
    }
    for name, table in (RAW | extra_tables).items():
        write_parquet(export_dir / f"raw_{name}.parquet", table, feeds.get(name, []))
    return str(export_dir)


def generate_rows(
    spark: SparkSession, table: Table, size: int, **columns: str
) -> DataFrame:
    """Generate rows from SQL expressions over a sequential ``id``. Unspecified columns are null."""
    exprs = {name: columns.get(name, "NULL") for name in table.columns}
    return spark.range(size).selectExpr(
        *(
            f"CAST({exprs[name]} AS {dtype}) AS {name}"
            for name, dtype in table.types.items()
        )
    )


def long_text_sql() -> str:
    """Return SQL for a 1,024-character string per ``id`` that resists shuffle compression."""
    return " || ".join(f"sha2(concat(id, '/{part}'), 512)" for part in range(8))


def run_sql(raw_dir: str, query: str) -> duckdb.DuckDBPyRelation:
    """Run a query in DuckDB with each Parquet file in ``raw_dir`` registered as a view."""
    connection = duckdb.connect()
    for path in Path(raw_dir).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection.sql(query)


def collect_rows(frame: DataFrame) -> list[tuple]:
    return [tuple(row) for row in frame.collect()]


def bag(frame: DataFrame) -> Counter:
    """Collect rows into a multiset for order-independent comparison."""
    return Counter(collect_rows(frame))


def assert_matches_sql(
    frame: DataFrame, raw_dir: str, query: str, in_order: bool = False
) -> None:
    expected = run_sql(raw_dir, query)
    assert frame.columns == expected.columns
    for (name, spark_type), duckdb_type in zip(frame.dtypes, map(str, expected.types)):
        assert spark_type == _SPARK_TYPES.get(duckdb_type, duckdb_type.lower()), name
    if in_order:
        assert collect_rows(frame) == expected.fetchall()
    else:
        assert bag(frame) == Counter(expected.fetchall())


def physical_plan(frame: DataFrame) -> str:
    """Return the physical plan as text. After a collect, this is the final executed plan."""
    return frame._jdf.queryExecution().executedPlan().toString()


def track_scanned_rows(spark: SparkSession) -> AbstractContextManager[list[int]]:
    """Track rows read from files per stage. The yielded list is populated on exit."""
    return _track_stage_metric(spark, "inputRecords")


def track_shuffle_bytes(spark: SparkSession) -> AbstractContextManager[list[int]]:
    """Track shuffle bytes written per stage. The yielded list is populated on exit."""
    return _track_stage_metric(spark, "shuffleWriteBytes")


@contextmanager
def _track_stage_metric(spark: SparkSession, metric: str) -> Iterator[list[int]]:
    sc = spark.sparkContext
    job_group_id = new_id()
    metric_values = []
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        yield metric_values
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker, jvm_sc = sc.statusTracker(), sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group_id))
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    if len(stage_ids) < RETAINED_STAGES:
        stage_ids = filter(tracker.getStageInfo, stage_ids)
    for stage_id in stage_ids:
        metric_values.append(
            getattr(jvm_sc.statusStore().lastStageAttempt(stage_id), metric)()
        )


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
