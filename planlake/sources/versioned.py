"""Versioned tables with atomic overwrites and time travel.

Each version is a regular Spark output folder, tracked in a small commit log alongside the data::

    silver/table_version=0-<id>/part-...parquet
    silver/table_version=1-<id>/part-...parquet
    silver/history/000000000001.json

Data is written first and committed to the log afterwards, so readers still see the previous
version if a run fails partway. Only one writer per table is supported at a time.
"""

import hashlib
from collections.abc import Collection, Sequence
from dataclasses import replace
from datetime import UTC, datetime, timedelta
from math import ceil

from pyspark.sql import Column, DataFrame, Observation, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    count,
    explode,
    pmod,
    regexp_extract,
    unix_micros,
    xxhash64,
)
from pyspark.sql.types import StructType

from planlake.functions.times import as_utc, from_micros
from planlake.session import PARTITIONED_WRITE_CONF, settings, create_small_dataframe
from planlake.sources.history import OVERWRITE, RESTORE, Commit, CommitLog
from planlake.sources.warehouse import Warehouse, schema_to_ddl

DATA_RETENTION = timedelta(days=7)
HISTORY_RETENTION = timedelta(days=30)

_VERSION = "table_version"
_LOAD = "_load"
_PART = "_part"
_N_PARTS = "_n_parts"
_LOCATIONS_SCHEMA = f"{_LOAD} string, {_VERSION} string, {_N_PARTS} int"


class VersionUnavailableError(LookupError):
    """The requested version was never written or has expired."""


class VersionedTable:
    """A table that is fully overwritten on each write and retains its previous versions.

    ``partition_by`` applies to the versions written through this instance. Reads need only the
    table name, because every version records its own schema.
    """

    def __init__(
        self, warehouse: Warehouse, name: str, partition_by: Sequence[str] = ()
    ):
        self.warehouse = warehouse
        self.name = name.lower()
        self._spark = warehouse.spark
        self._storage = warehouse.folder
        self._format = warehouse.file_format
        self._partition_by = list(partition_by)
        self._history = CommitLog(self._storage, f"{self.name}/history")

    def commits(self) -> list[Commit]:
        """Return the commit history, oldest version first."""
        return self._history.load()

    def history(self) -> DataFrame:
        """Return the commit history as a DataFrame, one row per version."""
        return self._history.read(self._spark)

    def current(self) -> Commit | None:
        """Return the latest commit, or None if the table has no versions."""
        commits = self.commits()
        return commits[-1] if commits else None

    def as_of(self, timestamp: datetime) -> Commit | None:
        """Return the highest version committed at or before ``timestamp``, or None."""
        prior = [
            commit
            for commit in self.commits()
            if commit.committed_at <= as_utc(timestamp)
        ]
        return prior[-1] if prior else None

    def commit_of(self, batch: str | int | None) -> Commit | None:
        """Return the commit that covers a batch, or None if the batch was never committed.

        Named batches are tracked even after their version expires. Numeric batch IDs are assumed
        to increase, as in streaming, so every ID up to the highest so far counts as committed.
        """
        commits = self.commits()
        if batch is None or not commits:
            return None
        if isinstance(batch, int) and batch <= commits[-1].last_batch_id:
            return commits[-1]
        if self._storage.exists(marker_path := self._receipt(str(batch))):
            return Commit.from_json(self._storage.read_text(marker_path))
        return next((commit for commit in commits if commit.batch == str(batch)), None)

    def readable(self, version: int | None = None) -> Commit:
        """Return the commit for a version (default: current), or raise if it is unavailable."""
        commits = {commit.version: commit for commit in self.commits()}
        version = max(commits, default=0) if version is None else version
        if version not in commits:
            raise VersionUnavailableError(
                f"{self.name} has no version {version} in its history"
            )
        if not commits[version].data_kept:
            raise VersionUnavailableError(
                f"Retention has removed the data of version {version} of {self.name}"
            )
        return commits[version]

    def read(self, version: int | None = None) -> DataFrame:
        """Read a version (default: current) from its folders, using its recorded schema."""
        commit = self.readable(version)
        return self._read_folders(commit.folders(), commit.columns)

    def overwrite(
        self,
        df: DataFrame,
        committed_at: datetime | None = None,
        batch: str | int | None = None,
    ) -> Commit:
        """Overwrite the data, and the schema if it differs. Idempotent for a given ``batch``."""
        if existing_commit := self.commit_of(batch):
            self._publish_current()
            return existing_commit
        return self._enter(self._write(df, OVERWRITE, committed_at, batch))

    def restore(
        self,
        version: int,
        committed_at: datetime | None = None,
        batch: str | None = None,
    ) -> Commit:
        """Restore an earlier version by committing a new version that shares its files."""
        if existing_commit := self.commit_of(batch):
            self._publish_current()
            return existing_commit
        restore_commit = replace(
            self.readable(version),
            version=_next_version(self.commits()),
            committed_at=as_utc(committed_at or datetime.now(UTC)),
            operation=RESTORE,
            batch=batch,
        )
        return self._enter(restore_commit)

    def overwrite_in_turn(self, df: DataFrame, load: Column, time: str) -> None:
        """Write one version per value of ``load``, ordered by each load's maximum ``time``.

        This backfills many loads, such as one per day, in a single write. Each load's write
        parallelism is proportional to its row count.
        """
        labelled = df.withColumn(_LOAD, load.cast("string"))
        loads = _collect_ordered_loads(labelled, time)
        if not loads:
            return
        n_cores = self._spark.sparkContext.defaultParallelism
        rows_per_core = sum(n_rows for _, _, n_rows in loads) / n_cores
        commits = self.commits()
        schema = schema_to_ddl(df.schema)
        locations = []
        for version, (label, last_micros, n_rows) in enumerate(
            loads, _next_version(commits)
        ):
            folder = self._new_folder(version)
            ended_at = from_micros(last_micros)
            commits.append(
                Commit(version, ended_at, n_rows, folder, schema, self._partition_by)
            )
            name = folder.removeprefix(self._folder_prefix)
            n_parts = ceil(n_rows / rows_per_core)
            locations.append({_LOAD: label, _VERSION: name, _N_PARTS: n_parts})

        rebalanced = (
            labelled.join(
                broadcast(
                    create_small_dataframe(self._spark, locations, _LOCATIONS_SCHEMA)
                ),
                _LOAD,
            )
            .withColumn(_PART, pmod(xxhash64(time), _N_PARTS))
            .hint("rebalance", _LOAD, _PART)
            .select(*df.columns, _VERSION)
        )
        with settings(self._spark, PARTITIONED_WRITE_CONF):
            writer = rebalanced.write.format(self._format).partitionBy(
                _VERSION, *self._partition_by
            )
            writer.mode("append").save(self._storage.path(self.name))
        self._history.save(commits)
        self._publish_current()

    def expire(
        self,
        now: datetime,
        data_retention: timedelta = DATA_RETENTION,
        history_retention: timedelta = HISTORY_RETENTION,
    ) -> None:
        """Expire each version's data and history entry after their respective retention periods."""
        ages = {
            commit.version: as_utc(now) - commit.committed_at
            for commit in self.commits()
        }
        self.keep_only(
            data=[version for version, age in ages.items() if age <= data_retention],
            history=[
                version for version, age in ages.items() if age <= history_retention
            ],
        )

    def keep_only(self, data: Collection[int], history: Collection[int] = ()) -> None:
        """Retain the current and ``data`` versions in full, and ``history`` versions as metadata.

        The commit log is updated first, so readers never see a partial version. An expired
        version's files are deleted if this run wrote them, and become :meth:`leftovers` otherwise.
        """
        commits = self.commits()
        if not commits:
            return
        data_versions = {*data, commits[-1].version}
        history_versions = data_versions.union(history)
        retained = [
            (
                commit
                if commit.version in data_versions
                else replace(commit, data_kept=False)
            )
            for commit in commits
            if commit.version in history_versions
        ]
        for commit in commits:
            if commit.version not in history_versions and commit.batch is not None:
                self._keep_receipt(commit)
        self._history.save(retained)
        for folder in self._storage.made_here(self._folder_prefix) - _folders_in_use(
            retained
        ):
            self._storage.discard(folder)

    def leftovers(self) -> list[str]:
        """Return the URIs of orphaned folders for the storage owner to clean up.

        Orphans come from failed writes and from expired versions written by an earlier run. A
        version that is currently being written is excluded.
        """
        stored_folders = self._stored_folders()
        commits = self.commits()
        pending_prefix = f"{self._folder_prefix}{_next_version(commits)}-"
        orphans = sorted(stored_folders - _folders_in_use(commits))
        return [
            self._storage.path(name)
            for name in orphans
            if not name.startswith(pending_prefix)
        ]

    def rows_in_storage(self) -> DataFrame:
        """Count the rows physically stored for each version in the history."""
        stored_folders = self._stored_folders()
        locations = [
            {"version": commit.version, "folder": folder.removeprefix(f"{self.name}/")}
            for commit in self.commits()
            for folder in commit.folders()
        ]
        folders = stored_folders & set().union(*map(_version_folders, self.commits()))
        reader = self._spark.read.format(self._format).schema(StructType())
        df = reader.load(
            sorted(map(self._storage.pattern, folders)), recursiveFileLookup=True
        )
        # A commit references either version folders or their subfolders, so join on both paths.
        path_regex = f".*/(({_VERSION}=[^/]+)/[^/]+)"
        subfolder, root = (
            regexp_extract("file_path", path_regex, group) for group in (1, 2)
        )
        rows_per_file = df.groupBy("_metadata.file_path").count()
        return (
            rows_per_file.withColumn("folder", explode(array(root, subfolder)))
            .join(
                create_small_dataframe(
                    self._spark, locations, "version bigint, folder string"
                ),
                "folder",
            )
            .groupBy("version")
            .agg(F.sum("count").alias("n_rows"))
        )

    def _write(
        self,
        df: DataFrame,
        operation: str,
        committed_at: datetime | None = None,
        batch: str | int | None = None,
    ) -> Commit:
        """Write the next version's data files, counting rows during the write."""
        version = _next_version(self.commits())
        folder = self._new_folder(version)
        observation = Observation()
        writer = df.observe(observation, count("*").alias("n_rows")).write.format(
            self._format
        )
        writer.partitionBy(self._partition_by).save(self._storage.path(folder))
        return Commit(
            version=version,
            committed_at=as_utc(committed_at or datetime.now(UTC)),
            n_rows=observation.get["n_rows"],
            folder=folder,
            columns=schema_to_ddl(df.schema),
            partition_by=self._partition_by,
            operation=operation,
            batch=batch if isinstance(batch, str) else None,
            last_batch_id=batch if isinstance(batch, int) else -1,
        )

    def _enter(self, commit: Commit) -> Commit:
        """Commit and publish a version, or raise if a concurrent writer already used its number."""
        prior_commits = self.commits()
        if commit.version != _next_version(prior_commits):
            raise FileExistsError(
                f"Another job wrote version {commit.version} of {self.name}"
            )
        max_batch_id = max(entry.last_batch_id for entry in (*prior_commits, commit))
        new_commit = replace(commit, last_batch_id=max_batch_id)
        self._history.save([*prior_commits, new_commit])
        self._publish_current()
        return new_commit

    def _publish_current(self) -> None:
        """Publish the current version to the catalog. A no-op for a plain versioned table."""

    def _read_folders(self, folders: Sequence[str], schema: str) -> DataFrame:
        reader = self._spark.read.format(self._format).schema(schema)
        return reader.load([self._storage.pattern(folder) for folder in folders])

    def _receipt(self, batch: str) -> str:
        return f"{self.name}/batches/{hashlib.sha256(batch.encode()).hexdigest()}.json"

    def _keep_receipt(self, commit: Commit) -> None:
        if not self._storage.exists(marker_path := self._receipt(commit.batch)):
            self._storage.write_text(
                marker_path, replace(commit, data_kept=False).to_json()
            )

    @property
    def _folder_prefix(self) -> str:
        return f"{self.name}/{_VERSION}="

    def _new_folder(self, version: int) -> str:
        return self._storage.new_name(f"{self._folder_prefix}{version}")

    def _stored_folders(self) -> set[str]:
        return set(self._storage.find(f"{self._folder_prefix}*"))


def _next_version(commits: Sequence[Commit]) -> int:
    return commits[-1].version + 1 if commits else 0


def _version_folders(commit: Commit) -> set[str]:
    return {commit.folder, *(commit.parts or ())}


def _folders_in_use(commits: Sequence[Commit]) -> set[str]:
    return set().union(
        *(_version_folders(commit) for commit in commits if commit.data_kept)
    )


def _collect_ordered_loads(df: DataFrame, time: str) -> list[Row]:
    """Collect each load's label, end time and row count, oldest first (one row per commit)."""
    load_stats = df.groupBy(_LOAD).agg(
        unix_micros(F.max(time)).alias("last_micros"), count("*").alias("n_rows")
    )
    rows = load_stats.collect()
    if any(None in row for row in rows):
        raise ValueError("Every load needs a name and a time")
    return sorted(rows, key=lambda row: (row.last_micros, row[_LOAD]))
