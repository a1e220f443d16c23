"""A per-table commit log that records each job run."""

import json
import uuid
from dataclasses import asdict, dataclass
from typing import Generic, TypeVar

from pyspark.sql import SparkSession

from tripstrata import filesystem

Entry = TypeVar("Entry")


@dataclass(frozen=True)
class Journal(Generic[Entry]):
    """A commit log with one small JSON file per batch, stored in a subdirectory that table readers ignore.

    Entries are instances of the dataclass `kind`, which needs a `batch_id`. They list files and months, never rows.
    """

    table: str
    kind: type[Entry]

    def read(self, spark: SparkSession) -> list[Entry]:
        files = filesystem.glob_paths(spark, f"{self._folder}/*.json")
        return [
            self.kind(**json.loads(filesystem.read_text(spark, file))) for file in files
        ]

    def commit(self, spark: SparkSession, entry: Entry) -> None:
        """Add an entry atomically. A batch without an entry is uncommitted, and the next run rewrites it."""
        temp_path = f"{self._folder}/{uuid.uuid4().hex}.draft"
        filesystem.write_text(spark, temp_path, json.dumps(asdict(entry), indent=1))
        filesystem.rename(spark, temp_path, f"{self._folder}/{entry.batch_id:08d}.json")

    @property
    def _folder(self) -> str:
        return f"{filesystem.require_location(self.table)}/_journal"
