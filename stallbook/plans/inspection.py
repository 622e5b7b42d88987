"""Inspect a published warehouse: list its tables and audit their integrity rules."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from stallbook.operators.sets import row_counts
from stallbook.plans.integrity import check, declared_rules
from stallbook.reports.views import KPI_VIEWS
from stallbook.schema import MART, STAGING
from stallbook.session import run_concurrently, create_local_df
from stallbook.sources.warehouse import Warehouse


def audit(warehouse: Warehouse) -> DataFrame:
    """Return every staging and mart rule with its ``violations`` count in the published tables."""
    frames = {**warehouse.snapshot("stg"), **warehouse.snapshot("dm")}
    counts = check(declared_rules([*STAGING, *MART]), frames, expect_clean=True)
    return counts.drop("bad_values", "conflicts")


def inventory(warehouse: Warehouse, *layers: str) -> DataFrame:
    """List every catalog table and view in the given layers, with column and row counts."""
    spark = warehouse.spark
    catalog_tables = {
        warehouse.sql_name(layer, entry.tableName): (layer, entry.tableName)
        for layer in layers
        for entry in spark.sql(f"SHOW TABLES IN {warehouse.prefix}{layer}").collect()
        if not entry.isTemporary
    }

    def collect_stats(names: Sequence[str]) -> list[tuple]:
        frames = {name: spark.table(name) for name in names}
        counts = row_counts(frames, "sql_name").collect()
        return [
            (*catalog_tables[name], len(frames[name].columns), row_count)
            for name, row_count in counts
        ]

    # Count all tables in one query. Each view is a multi-stage query, so plan it separately.
    view_names = {view.name for view in KPI_VIEWS}
    views = [
        name
        for name, (_, table_name) in catalog_tables.items()
        if table_name in view_names
    ]
    batches = [
        [name for name in catalog_tables if name not in views],
        *([name] for name in views),
    ]
    stats = [
        row for rows in run_concurrently(spark, collect_stats, batches) for row in rows
    ]
    ddl = "layer string, table_name string, column_cnt int, row_cnt bigint"
    return create_local_df(spark, stats, ddl)
