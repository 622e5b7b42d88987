"""Read feeds as streams and process micro-batches under names that are stable across restarts."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from stallbook.schema import Table
from stallbook.sources.files import Files, escape_glob, new_id

MAX_FILE_AGE = "36500d"
"""Never skip late files. By default, a file stream ignores files a week older than its newest."""

MAX_FILE_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"
"""Two concurrent writers let a task write accepted and other rows separately without a sort."""


def read_feed(
    spark: SparkSession, table: Table, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from a folder and its subfolders using the table's schema."""
    reader = spark.readStream.schema(table.ddl).options(
        recursiveFileLookup=True, maxFileAge=MAX_FILE_AGE
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(escape_glob(folder))


@dataclass(frozen=True)
class StreamRun:
    """Checkpoint location and trigger interval for a streaming query.

    With an interval such as '1 minute', the query runs until stopped. Without one, it processes
    all available input and exits, and the next run resumes from the checkpoint.
    """

    checkpoint: str
    interval: str | None = None

    def apply(
        self, stream: DataFrame, action: Callable[[DataFrame, str], None]
    ) -> None:
        """Call ``action(batch, batch_name)`` for each micro-batch.

        After a failure, the last batch may be replayed with the same rows and name. A new
        checkpoint generates new names, so its batches are never mistaken for replays.
        """
        files = Files(stream.sparkSession, self.checkpoint)
        stream_id_path = f"{self.checkpoint}/name"
        if not files.exists(stream_id_path):
            files.write_text(stream_id_path, new_id())
        stream_id = files.read_text(stream_id_path)

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            # Batches use the stream's cloned session, so the caller's config is unaffected.
            if batch.sparkSession.conf.get(MAX_FILE_WRITERS_CONF, None) is None:
                batch.sparkSession.conf.set(MAX_FILE_WRITERS_CONF, "2")
            action(batch, f"{stream_id}-{batch_id}")

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        query = (
            stream.writeStream.foreachBatch(process_batch)
            .option("checkpointLocation", f"{self.checkpoint}/progress")
            .trigger(**trigger)
            .start()
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()
