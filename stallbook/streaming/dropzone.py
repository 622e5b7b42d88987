"""Streaming ingestion of CSV files from the drop zone."""

from __future__ import annotations

from dataclasses import replace
from time import sleep

from pyspark.sql import DataFrame

from stallbook.sources.claims import FILES_PER_LOAD, Claim, DropZone, claims
from stallbook.sources.csv_records import lines_of_batch, read_lines
from stallbook.sources.dropzone import FILE_LOG, process_claim, load_lines
from stallbook.sources.files import escape_glob
from stallbook.sources.warehouse import Warehouse
from stallbook.streaming.batches import MAX_FILE_AGE, StreamRun


def watch_dropzone(
    warehouse: Warehouse,
    zone: DropZone,
    run: StreamRun,
    files_per_load: int = FILES_PER_LOAD,
) -> None:
    """Load, quarantine and archive incoming CSV files using the same rules as batch ingestion.

    A file stream tracks files by path, so files are read only after being claimed under unique
    names. Each claim is one micro-batch, and a replay only completes the unfinished steps.
    """
    spark = warehouse.spark

    def stream_files(claim: Claim) -> None:
        def load_batch(batch: DataFrame, _: str) -> None:
            if not warehouse.has_load(FILE_LOG, claim.load_id):
                with lines_of_batch(batch) as lines:
                    # A replayed batch is empty if its files have already been cleaned up.
                    if not lines.isEmpty():
                        load_lines(warehouse, claim, lines)

        reader = spark.readStream.options(maxFileAge=MAX_FILE_AGE)
        lines = read_lines(reader, f"{escape_glob(zone.claimed)}/*/*")
        replace(run, interval=None).apply(lines, load_batch)

    while True:
        for claim in claims(warehouse, zone, files_per_load):
            process_claim(warehouse, claim, stream_files)
        if not run.interval:
            return
        interval_seconds_sql = (
            "SELECT DOUBLE(timestamp_seconds(0) + CAST(? AS INTERVAL))"
        )
        sleep(spark.sql(interval_seconds_sql, [run.interval]).first()[0])
