"""Claim incoming files by moving them from the inbox to unique paths that Spark can read.

Producers may reuse file names or choose names that Spark would skip or fail on. Each claim records
a load's original file names in a manifest before the files are moved and numbered.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched

from pyspark.sql import DataFrame, SparkSession

from stallbook.schema import RAW, TEXT, Table
from stallbook.sources.csv_records import UNKNOWN_TABLE
from stallbook.sources.files import Files, escape_glob, new_id
from stallbook.sources.warehouse import Warehouse

FILES_PER_LOAD = 2_000
"""Maximum number of files per load. Larger backlogs are split into multiple loads."""

UPLOAD_SUFFIX = ".part"
"""Suffix of in-progress uploads, which are the only files left in the inbox."""

REJECTS = Table(
    "quarantine", "records", {"file_path": TEXT, "record_text": TEXT, "reason": TEXT}
)


@dataclass(frozen=True)
class DropZone:
    """Directories for incoming, claimed, archived and rejected files."""

    inbox: str
    claimed: str
    archive: str
    error: str

    @classmethod
    def under(cls, root: str) -> DropZone:
        return cls(
            f"{root}/inbox", f"{root}/claimed", f"{root}/archive", f"{root}/error"
        )

    def rejected_records(self, spark: SparkSession) -> DataFrame:
        """Return all quarantined records with their original text, file and rejection reason."""
        return Warehouse(spark, self.error).read(REJECTS)


class Claim:
    """The files in one load. ``names`` maps each claimed path to its original inbox path."""

    def __init__(
        self, fs: Files, zone: DropZone, load_id: str, inbox_paths: Sequence[str]
    ) -> None:
        self.files = fs
        self.zone = zone
        self.load_id = load_id
        self.names: dict[str, str] = {}
        for index, inbox_path in enumerate(inbox_paths):
            table = RAW.get(inbox_path.rpartition("/")[0], UNKNOWN_TABLE)
            suffix = ".csv.gz" if inbox_path.lower().endswith(".gz") else ".csv"
            self.names[f"{table.name}/{load_id}-{index}{suffix}"] = inbox_path

    def held(self) -> list[str]:
        """Return the claimed paths of files that haven't been archived or rejected yet."""
        return [
            path for path in self.files.walk(self.zone.claimed) if path in self.names
        ]

    def take(self) -> None:
        """Move files from the inbox to the claimed directory, skipping any the producer removed."""
        claimed_paths, zone = set(self.held()), self.zone
        self.files.move_each(
            {
                f"{zone.inbox}/{inbox_path}": f"{zone.claimed}/{path}"
                for path, inbox_path in self.names.items()
                if path not in claimed_paths
                and self.files.exists(f"{zone.inbox}/{inbox_path}")
            }
        )

    def release(self, target_dirs: dict[str, str]) -> None:
        """Move each claimed path in ``target_dirs`` to ``<target dir>/<load id>/<inbox path>``."""
        self.files.move_each(
            {
                f"{self.zone.claimed}/{path}": f"{target_dir}/{self.load_id}/{self.names[path]}"
                for path, target_dir in target_dirs.items()
            }
        )


def claims(
    warehouse: Warehouse, zone: DropZone, files_per_load: int
) -> Iterator[Claim]:
    """Yield any unfinished claim from a previous run, then new claims for the files in the inbox.

    Each claim is marked as done when the caller advances the iterator.
    """
    warehouse_fs = warehouse.files
    inbox_fs = Files(warehouse.spark, zone.inbox)
    claims_dir = f"{warehouse.root}/ingest/claims"

    def open_claim(load_id: str) -> Iterator[Claim]:
        claim = Claim(
            inbox_fs,
            zone,
            load_id,
            json.loads(warehouse_fs.read_text(f"{claims_dir}/{load_id}.json")),
        )
        if not warehouse_fs.exists(f"{claims_dir}/{load_id}.taken"):
            claim.take()
            warehouse_fs.write_text(f"{claims_dir}/{load_id}.taken", "")
        yield claim
        warehouse_fs.write_text(f"{claims_dir}/{load_id}.done", "")

    for latest_manifest in warehouse_fs.find(
        f"{escape_glob(claims_dir)}/*.json", slice(-1, None)
    ):
        load_id = latest_manifest.rpartition("/")[2].removesuffix(".json")
        if not warehouse_fs.exists(f"{claims_dir}/{load_id}.done"):
            yield from open_claim(load_id)
    inbox_paths = [
        path for path in inbox_fs.walk(zone.inbox) if not path.endswith(UPLOAD_SUFFIX)
    ]
    for batch in batched(inbox_paths, files_per_load):
        load_id = new_id()
        warehouse_fs.write_text(f"{claims_dir}/{load_id}.json", json.dumps(batch))
        yield from open_claim(load_id)
