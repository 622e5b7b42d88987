"""Command-line interface: manage a warehouse, or run a single job on a folder of raw exports."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from stallbook.plans.incremental import merge_new_loads
from stallbook.plans.inspection import audit
from stallbook.plans.refresh import MAX_RETRIES, RETRY_DELAY_SECONDS, refresh
from stallbook.plans.sales import MartSales
from stallbook.reports.export import CHART_CATEGORIES, export_dashboard
from stallbook.reports.requests import (
    MEMBER_DIMENSIONS,
    REPORTS,
    member_sales,
    run_report,
    run_sql,
)
from stallbook.session import build_session
from stallbook.sources.dropzone import DropZone, ingest
from stallbook.sources.warehouse import Warehouse
from stallbook.streaming.batches import StreamRun
from stallbook.streaming.dropzone import watch_dropzone
from stallbook.streaming.follow import STREAMS

MAX_DISPLAY_ROWS = 200
JOB_PACKAGES = ("sources", "plans", "reports", "analytics", "models")

Command = Callable[[argparse.Namespace], int | None]
Job = Callable[[SparkSession, str], DataFrame]


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("stallbook").setLevel(logging.INFO)
    return options.command(options) or 0


def _ingest(options: argparse.Namespace) -> None:
    """Load pending CSV files from a drop zone into the raw layer."""
    _show(
        ingest(_open_warehouse(options), DropZone.under(options.dropzone)).orderBy(
            "file_path"
        )
    )


def _watch(options: argparse.Namespace) -> None:
    """Load CSV files as a stream as they arrive in a drop zone."""
    stream_run = StreamRun(options.checkpoint, options.every)
    watch_dropzone(
        _open_warehouse(options), DropZone.under(options.dropzone), stream_run
    )


def _follow(options: argparse.Namespace) -> None:
    """Update one table as rows arrive in the raw layer, and show it when the stream ends."""
    stream_run = StreamRun(options.checkpoint, options.every)
    _write_or_show(
        STREAMS[options.table](_open_warehouse(options), stream_run), options
    )


def _refresh(options: argparse.Namespace) -> None:
    """Rebuild the staging tables, dimensions, fact table and views."""
    refresh(
        _open_warehouse(options), options.exports, options.retries, options.retry_wait
    )


def _merge(options: argparse.Namespace) -> None:
    """Merge the raw loads since the last refresh into the mart."""
    _show(merge_new_loads(_open_warehouse(options)).groupBy("change").count())


def _check(options: argparse.Namespace) -> int:
    """Validate all staging and mart constraints, and fail on any violation."""
    violated_rules = audit(_open_warehouse(options)).filter("violations > 0").collect()
    for rule in violated_rules:
        print(
            f"{rule.violations} rows of {rule.table_name} break {rule.kind} ({rule.column_name})"
        )
    if not violated_rules:
        print("all rules hold")
    return 1 if violated_rules else 0


def _sql(options: argparse.Namespace) -> None:
    """Run a SQL query over the tables and KPI views."""
    warehouse = _open_warehouse(options)
    _write_or_show(
        run_sql(warehouse.spark, warehouse.root, options.query, warehouse.prefix),
        options,
    )


def _report(options: argparse.Namespace) -> None:
    """Run one dashboard report, KPI view or analysis on the stored tables."""
    warehouse = _open_warehouse(options)
    result = run_report(
        warehouse.spark, warehouse.root, options.name, options.parameter
    )
    _write_or_show(result.rows, options)


def _lookup(options: argparse.Namespace) -> None:
    """Fetch all sales for one customer, seller or product."""
    warehouse = _open_warehouse(options)
    _write_or_show(
        member_sales(warehouse.spark, warehouse.root, options.dimension, options.id),
        options,
    )


def _export(options: argparse.Namespace) -> None:
    """Write the dashboard's JSON documents."""
    warehouse = _open_warehouse(options)
    sales = MartSales(warehouse.snapshot("dm"))
    export_dashboard(
        warehouse.spark, sales, options.folder, options.limit, options.cancel_rates
    )


def _unused(options: argparse.Namespace) -> None:
    """List the folders and release files of old table versions, for a retention job to delete."""
    warehouse = _open_warehouse(options)
    for path in [*warehouse.unused_folders(), *warehouse.superseded_releases()]:
        print(path)


def _list_jobs(_: argparse.Namespace) -> None:
    """List the loads, checks, reports, analyses and models available to 'run'."""
    lines = [
        f"{name:30} {job.__doc__.splitlines()[0]}"
        for name, job in _discover_jobs().items()
    ]
    print("\n".join(lines).replace("``", ""))


def _run(options: argparse.Namespace) -> None:
    """Run one job on a folder of raw exports. No warehouse is required or modified."""
    job = _discover_jobs().get(options.job)
    if not job:
        raise SystemExit(f"there is no job {options.job}; 'stallbook jobs' lists them")
    _write_or_show(job(build_session(options.master), options.exports), options)


def _discover_jobs() -> dict[str, Job]:
    """Return the public functions of each package's ``jobs`` module, keyed by name."""
    modules = [import_module(f"stallbook.{package}.jobs") for package in JOB_PACKAGES]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _open_warehouse(options: argparse.Namespace) -> Warehouse:
    if not options.warehouse:
        raise SystemExit("this command needs --warehouse")
    return Warehouse(build_session(options.master), options.warehouse, options.prefix)


def _write_or_show(df: DataFrame, options: argparse.Namespace) -> None:
    if options.out:
        df.write.save(options.out, options.format, header=True, escape='"')
    else:
        _show(df)


def _show(df: DataFrame) -> None:
    df.show(MAX_DISPLAY_ROWS, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="stallbook", description=__doc__)
    parser.add_argument("--warehouse", help="the folder that holds the tables")
    parser.add_argument(
        "--prefix", default="", help="put before the SQL names raw, stg and dm"
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit gives one"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, command: Command, has_result: bool = False
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        if has_result:
            subparser.add_argument(
                "--out", help="write all rows to this new folder, showing none"
            )
            subparser.add_argument(
                "--format", choices=["parquet", "csv"], default="parquet"
            )
        return subparser

    dropzone_help = "the folder that holds inbox, archive and error"
    add_command("ingest", _ingest).add_argument("dropzone", help=dropzone_help)

    watch_parser = add_command("watch", _watch)
    watch_parser.add_argument("dropzone", help=dropzone_help)
    follow_parser = add_command("follow", _follow, has_result=True)
    follow_parser.add_argument("table", choices=STREAMS)
    for stream_parser in (watch_parser, follow_parser):
        stream_parser.add_argument(
            "--checkpoint", required=True, help="a shared folder for the progress"
        )
        stream_parser.add_argument(
            "--every", help="keep running, and look this often, such as '1 minute'"
        )

    refresh_parser = add_command("refresh", _refresh)
    refresh_parser.add_argument(
        "--exports", help="read raw_<table>.parquet here, not the raw layer"
    )
    refresh_parser.add_argument(
        "--retries", type=int, default=MAX_RETRIES, help="per failed step"
    )
    refresh_parser.add_argument(
        "--retry-wait", type=float, default=RETRY_DELAY_SECONDS, help="in seconds"
    )

    add_command("merge", _merge)
    add_command("check", _check)
    add_command("sql", _sql, has_result=True).add_argument("query")

    report_parser = add_command("report", _report, has_result=True)
    report_parser.add_argument(
        "name", choices=REPORTS, metavar="name", help="one of %(choices)s"
    )
    report_parser.add_argument(
        "--limit",
        "--grain",
        dest="parameter",
        help="for best_category_by_orders or sales_trend",
    )
    lookup_parser = add_command("lookup", _lookup, has_result=True)
    lookup_parser.add_argument("dimension", choices=MEMBER_DIMENSIONS)
    lookup_parser.add_argument("id")

    export_parser = add_command("export", _export)
    export_parser.add_argument("folder", help="a folder without an earlier export")
    export_parser.add_argument(
        "--limit", default=CHART_CATEGORIES, help="best-selling categories shown"
    )
    export_parser.add_argument(
        "--cancel-rates", action="store_true", help="fill in cancel_rate"
    )

    add_command("unused", _unused)
    add_command("jobs", _list_jobs)

    run_parser = add_command("run", _run, has_result=True)
    run_parser.add_argument("job")
    run_parser.add_argument("exports", help="the folder that holds raw_<table>.parquet")
    return parser
