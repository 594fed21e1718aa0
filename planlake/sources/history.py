"""Commit log that tracks a table's versions and their data locations."""

import json
from dataclasses import asdict, dataclass, field, fields
from datetime import datetime
from pathlib import PurePosixPath

from pyspark.sql import DataFrame, SparkSession

from planlake.sources.storage import Folder

OVERWRITE = "overwrite"
MERGE = "merge"
RESTORE = "restore"

_PUBLIC_COLUMNS = (
    "version bigint, committed_at timestamp, operation string, n_rows bigint, "
    "batch string, data_kept boolean"
)


@dataclass(frozen=True)
class Commit:
    """Metadata for one table version.

    ``batch`` is the writer-supplied identifier of the input, and ``last_batch_id`` is the highest
    batch ID committed so far. The data is stored in ``folder`` or, for partition-level writes, in
    the partitions that ``parts`` lists for each of several directories.
    """

    version: int
    committed_at: datetime
    n_rows: int
    folder: str = field(repr=False)
    columns: str = field(repr=False)
    partition_by: list[str] = field(repr=False)
    operation: str = OVERWRITE
    batch: str | None = None
    data_kept: bool = True
    last_batch_id: int = field(default=-1, repr=False)
    parts: dict[str, list[str]] | None = field(default=None, repr=False)

    def folders(self) -> list[str]:
        """Return the directories that contain exactly this version's data."""
        if self.parts is None:
            return [self.folder]
        return [
            f"{folder}/{name}" for folder, names in self.parts.items() for name in names
        ]

    def summary(self) -> dict[str, object]:
        """Return the commit's fields for reporting, excluding storage details."""
        return {f.name: getattr(self, f.name) for f in fields(self) if f.repr}

    def to_json(self) -> str:
        """Serialize the commit to a single JSON line."""
        return json.dumps(asdict(self), default=datetime.isoformat)

    @classmethod
    def from_json(cls, line: str) -> "Commit":
        """Deserialize a commit from a JSON line."""
        entry = json.loads(line)
        return cls(
            **entry | {"committed_at": datetime.fromisoformat(entry["committed_at"])}
        )


class CommitLog:
    """A list of commits, saved as a new numbered JSON file on every change.

    Readers use the highest revision. Files are never overwritten, which provides optimistic
    concurrency control: if two writers start from the same revision, only the first can save.
    """

    def __init__(self, storage: Folder, folder: str):
        self._storage = storage
        self._folder = folder
        self._revision = -1
        self._commits: list[Commit] = []

    def load(self) -> list[Commit]:
        """Load the stored commits, oldest first."""
        latest_file = self._newest_file()
        if latest_file and latest_file != self._file(self._revision):
            lines = self._storage.read_text(latest_file).splitlines()
            self._commits = [Commit.from_json(line) for line in lines]
            self._revision = int(PurePosixPath(latest_file).stem)
        return list(self._commits)

    def save(self, commits: list[Commit]) -> None:
        """Save the commits as the next revision. Raises ``FileExistsError`` on a write conflict."""
        if commits == self._commits:
            return
        lines = "".join(f"{commit.to_json()}\n" for commit in commits)
        self._storage.write_text(self._file(self._revision + 1), lines)
        # Retain the revision just superseded, since concurrent readers may still be using it.
        self._storage.discard(self._file(self._revision - 1))
        self._revision, self._commits = self._revision + 1, commits

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the stored commits as a DataFrame."""
        latest_file = self._newest_file()
        files = [self._storage.pattern(latest_file)] if latest_file else []
        return spark.read.schema(_PUBLIC_COLUMNS).json(files)

    def _file(self, revision: int) -> str:
        return f"{self._folder}/{revision:012d}.json"

    def _newest_file(self) -> str | None:
        return self._storage.find_last(f"{self._folder}/[0-9]*.json")
