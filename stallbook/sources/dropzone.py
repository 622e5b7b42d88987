"""Exactly-once ingestion of CSV files from a drop zone into the raw layer.

A file ``<inbox>/<table>/<name>.csv`` is loaded into the raw table matching its directory, and may
be compressed as ``.csv.gz``. Producers should upload with a ``.part`` suffix and rename the file
when it is complete. All other files are logged and moved out of the inbox, regardless of path.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from stallbook.functions.arithmetic import aliased_exprs
from stallbook.operators.sets import union_all
from stallbook.schema import BIGINT, RAW, TEXT, Table
from stallbook.scratch import temporary_workspace
from stallbook.session import run_concurrently, create_local_df
from stallbook.sources.claims import FILES_PER_LOAD, REJECTS, Claim, DropZone, claims
from stallbook.sources.csv_records import (
    UNKNOWN_TABLE,
    describe_blocks,
    read_numbered_lines,
    parse_table,
)
from stallbook.sources.files import escape_glob
from stallbook.sources.warehouse import Version, Warehouse

FILE_LOG = Table(
    "ingest",
    "files",
    {
        "file_path": TEXT,
        "destination": TEXT,
        "loaded_rows": BIGINT,
        "rejected_rows": BIGINT,
    },
)

_DECOMPRESSION_ERROR_PATTERN = re.compile(r"hadoop\.io\.compress\.|java\.util\.zip\.")
_GZIP_FILE_PATTERN = re.compile(r"\w+/[0-9a-f]+-[0-9]+\.csv\.gz")


def ingest(
    warehouse: Warehouse, zone: DropZone, files_per_load: int = FILES_PER_LOAD
) -> DataFrame:
    """Load all pending files, move them out of the inbox, and return their file log entries.

    Files are claimed before each load starts. If a run is interrupted, the next run first resumes
    that load with the same files, skipping tables that have already committed it.
    """

    def load_files(claim: Claim) -> None:
        load_lines(
            warehouse,
            claim,
            read_numbered_lines(warehouse.spark, zone.claimed, claim.held()),
        )

    load_ids = []
    for claim in claims(warehouse, zone, files_per_load):
        process_claim(warehouse, claim, load_files)
        load_ids.append(claim.load_id)
    return warehouse.read(FILE_LOG, Version.of_loads(load_ids))


def process_claim(
    warehouse: Warehouse, claim: Claim, load_fn: Callable[[Claim], None]
) -> None:
    """Load a claim's files with ``load_fn``, then move each to the archive or error directory.

    Files that fail to decompress are rejected, and the load is retried without them.
    """
    zone, load_id = claim.zone, claim.load_id
    while not warehouse.has_load(FILE_LOG, load_id) and (claimed_paths := claim.held()):
        try:
            load_fn(claim)
            break
        except Exception as error:
            message = str(error)
            corrupt_paths = set(_GZIP_FILE_PATTERN.findall(message)).intersection(
                claimed_paths
            )
            if not corrupt_paths or not _DECOMPRESSION_ERROR_PATTERN.search(message):
                raise
            claim.release(dict.fromkeys(corrupt_paths, zone.error))
    if not warehouse.has_load(FILE_LOG, load_id):
        rows = list(_rejected_log_entries(claim.names.values()).values())
        warehouse.append_once(
            FILE_LOG, create_local_df(warehouse.spark, rows, FILE_LOG.ddl), load_id
        )

    log_entries = warehouse.read(FILE_LOG, Version.of_loads([load_id])).collect()
    loaded = {
        entry.file_path for entry in log_entries if entry.destination == "archive"
    }
    claim.release(
        {
            path: zone.archive if claim.names[path] in loaded else zone.error
            for path in claim.held()
        }
    )


def load_lines(warehouse: Warehouse, claim: Claim, lines: DataFrame) -> None:
    """Append valid records to the raw tables and quarantine invalid ones.

    ``lines`` must contain complete files. The file log is written last and serves as the load's
    commit marker. Empty files in the claim are logged as rejected.
    """
    spark = warehouse.spark
    fs = warehouse.files
    load_id = claim.load_id
    with fs.temporary_folder(f"{warehouse.root}/{FILE_LOG.layer}") as temp_dir:
        file_stats = _parse_and_write(temp_dir, claim, lines)
        records = spark.read.schema(f"{REJECTS.ddl}, line_cnt bigint").parquet(
            escape_glob(temp_dir), recursiveFileLookup=True
        )
        file_log = _build_file_log(claim.names.values(), file_stats, records)
        rejected_records = records.filter("reason IS NOT NULL").drop("line_cnt")
        Warehouse(spark, claim.zone.error).append_once(
            REJECTS, rejected_records, load_id
        )
        for table in RAW.values():
            loadable_dir = f"{temp_dir}/{table.name}/loadable=true"
            if fs.exists(loadable_dir) and not warehouse.has_load(table, load_id):
                warehouse.append_folder(table, loadable_dir, load_id)
    warehouse.append_once(FILE_LOG, file_log, load_id)


def _parse_and_write(folder: str, claim: Claim, lines: DataFrame) -> list[Row]:
    """Write each table's parsed records partitioned by ``loadable``, and return per-file stats."""
    with temporary_workspace(lines.sparkSession) as workspace:
        # Materialize blocks so Spark knows their size and can broadcast them to avoid a shuffle.
        blocks = workspace.store(describe_blocks(lines, claim.names), "blocks")
        blocks_by_file = blocks.groupBy("file_path", "table_name", "file_reason")
        agg_exprs = aliased_exprs(
            spans_lines="bool_or(spans_lines)", line_cnt="sum(block_lines)"
        )
        file_stats = blocks_by_file.agg(*agg_exprs).collect()
        multiline_tables = {
            stats.table_name for stats in file_stats if stats.spans_lines
        }

        def write_table(name: str) -> None:
            records = parse_table(
                lines, blocks, RAW.get(name, UNKNOWN_TABLE), name in multiline_tables
            )
            records = records.selectExpr("*", "reason IS NULL AS loadable")
            records.write.parquet(f"{folder}/{name}", partitionBy="loadable")

        run_concurrently(
            lines.sparkSession, write_table, {stats.table_name for stats in file_stats}
        )
    return file_stats


def _build_file_log(
    paths: Iterable[str], file_stats: Sequence[Row], records: DataFrame
) -> DataFrame:
    """Build one log entry per file, reconciling line counts before marking a file for archiving."""
    agg_exprs = aliased_exprs(
        loaded="count_if(reason IS NULL)",
        rejected="count(reason)",
        line_cnt="sum(line_cnt)",
    )
    counts = {
        path: rest
        for path, *rest in records.groupBy("file_path").agg(*agg_exprs).collect()
    }
    log_entries = _rejected_log_entries(paths)
    for stats in file_stats:
        loaded_cnt, rejected_cnt, line_cnt = counts.get(stats.file_path, (0, 0, 0))
        if not stats.file_reason and 1 + line_cnt != stats.line_cnt:
            raise RuntimeError(
                f"the two passes over {stats.file_path} read different lines"
            )
        destination = "error" if stats.file_reason else "archive"
        log_entries[stats.file_path] = (
            stats.file_path,
            destination,
            loaded_cnt,
            rejected_cnt,
        )
    return create_local_df(
        records.sparkSession, list(log_entries.values()), FILE_LOG.ddl
    )


def _rejected_log_entries(paths: Iterable[str]) -> dict[str, tuple]:
    return {path: (path, "error", 0, 0) for path in paths}


def read_with_source(warehouse: Warehouse, table: Table) -> DataFrame:
    """Read a raw table with each row's ``file_path``, which is null if it has no source file."""
    return warehouse.read(table, extra="file_path string")


def ingestion_report(warehouse: Warehouse, zone: DropZone) -> DataFrame:
    """Return the loaded, distinct and rejected row counts for each raw table."""
    loaded_counts = union_all(
        df.groupBy(*df.columns)
        .count()
        .selectExpr(
            f"'{name}' AS table_name",
            "coalesce(sum(count), 0) AS loaded_rows",
            "count(*) AS distinct_rows",
        )
        for name, df in warehouse.snapshot("raw").items()
    )
    rejected_counts = (
        zone.rejected_records(warehouse.spark)
        .groupBy(F.substring_index("file_path", "/", 1).alias("table_name"))
        .agg(F.count("*").alias("rejected_rows"))
    )
    return loaded_counts.join(rejected_counts, "table_name", "left").fillna(
        {"rejected_rows": 0}
    )
