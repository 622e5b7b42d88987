"""The full refresh: raw tables, then staging, dimensions, the fact table and the KPI views."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from time import sleep

from pyspark.sql import DataFrame, SparkSession

from stallbook.plans.dimensions import load_dimensions
from stallbook.plans.fact import has_valid_checkpoint, load_fact, load_staged_fact
from stallbook.plans.staging import parent_keys, refresh_staging, stage
from stallbook.reports.views import publish_views
from stallbook.schema import (
    FACT_SALES,
    ORDER_ITEMS,
    ORDER_REVIEWS,
    ORDERS,
    STAGING,
    Frames,
    Table,
)
from stallbook.scratch import temporary_workspace
from stallbook.session import run_concurrently
from stallbook.sources.exports import export_fingerprint, read_exports
from stallbook.sources.raw_layer import raw_loads, read_raw_loads
from stallbook.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

# The number of retries for a failed step, and the delay before each retry.
MAX_RETRIES = 2
RETRY_DELAY_SECONDS = 120.0


class RefreshError(Exception):
    """Raised when a step exhausts its retries. Earlier steps stay published; later ones don't run."""

    def __init__(self, step: str, attempts: int) -> None:
        super().__init__(f"the {step} step failed {attempts} times")
        self.step = step
        self.attempts = attempts


def refresh_warehouse(
    spark: SparkSession, raw_dir: str, warehouse_dir: str, prefix: str = ""
) -> Warehouse:
    """Create or refresh the warehouse in ``warehouse_dir`` from the exports in ``raw_dir``."""
    warehouse = Warehouse(spark, warehouse_dir, prefix)
    refresh(warehouse, raw_dir)
    return warehouse


def refresh(
    warehouse: Warehouse,
    raw_dir: str | None = None,
    retries: int = MAX_RETRIES,
    retry_wait: float = RETRY_DELAY_SECONDS,
) -> None:
    """Rebuild the warehouse from the exports in ``raw_dir``, or from its own raw layer.

    Every step is idempotent and publishes only validated rows, so rerun a failed refresh to
    recover. A rerun on the same input changes no rows, including surrogate keys, and skips staging
    if the failed run completed it. If only the fact table write failed, the dimensions and the
    computed fact rows are reused too.
    """
    if raw_dir:
        inputs = [export_fingerprint(warehouse.spark, raw_dir, STAGING)]
        raw = read_exports(warehouse.spark, raw_dir)
    else:
        inputs = raw_loads(warehouse)
        raw = read_raw_loads(warehouse, inputs)
    steps = {
        "layers": warehouse.create_layers,
        "staging": lambda: refresh_staging(warehouse, raw, inputs=inputs),
        "dimensions": lambda: load_dimensions(warehouse, warehouse.snapshot("stg")),
        "fact": lambda: load_staged_fact(warehouse, inputs),
        "views": lambda: publish_views(warehouse),
    }
    if _stopped_after_staging(warehouse, inputs):
        logger.info(
            "keeping the staging tables that an unfinished refresh built from this input"
        )
        del steps["staging"]
        if has_valid_checkpoint(warehouse):
            logger.info("keeping the dimensions from which it built the fact's rows")
            del steps["dimensions"]
    for name, step in steps.items():
        _run_step(name, step, retries, retry_wait)


def load_mart(warehouse: Warehouse, raw: Frames, inputs: Sequence[str] = ()) -> None:
    """Load the dimensions and fact table as a refresh would, without publishing staging tables.

    Only the staged orders are materialized, since several loads read them. ``inputs`` lists the
    ``raw_loads`` that ``raw`` was read from, which a later incremental merge requires.
    """
    with temporary_workspace(warehouse.spark) as workspace:
        staged: dict[str, DataFrame] = {}

        def stage_table(table: Table) -> DataFrame:
            # For tables that feed no dimension, the fact's join to orders drops the orphan rows.
            return stage(
                table,
                raw,
                parents=parent_keys(table, staged),
                store=workspace.store,
                sift=True,
                joined_later=ORDERS if table in (ORDER_ITEMS, ORDER_REVIEWS) else None,
            )

        staged[ORDERS.name] = workspace.store(stage_table(ORDERS), "orders")
        other_tables = {table.name: table for table in STAGING if table is not ORDERS}
        staged.update(
            zip(
                other_tables,
                run_concurrently(warehouse.spark, stage_table, other_tables.values()),
            )
        )
        load_dimensions(warehouse, staged)
        load_fact(warehouse, staged, inputs)


def scratch_mart(spark: SparkSession, raw_dir: str) -> Warehouse:
    """Create a scratch warehouse and load its star schema from the exports in ``raw_dir``."""
    warehouse = Warehouse.scratch(spark)
    load_mart(warehouse, read_exports(spark, raw_dir))
    return warehouse


def _stopped_after_staging(warehouse: Warehouse, inputs: list[str]) -> bool:
    def is_current(table: Table) -> bool:
        return list(warehouse.version(table).inputs) == inputs

    return bool(inputs) and all(map(is_current, STAGING)) and not is_current(FACT_SALES)


def _run_step(
    name: str, step: Callable[[], None], retries: int, retry_wait: float
) -> None:
    for attempt in range(1, retries + 2):
        try:
            step()
        except Exception as error:
            if attempt > retries:
                raise RefreshError(name, attempt) from error
            logger.warning("the %s step failed on attempt %d: %s", name, attempt, error)
            sleep(retry_wait)
        else:
            logger.info("the %s step is done", name)
            return
