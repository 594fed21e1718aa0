"""Base classes for streaming jobs, with checkpointing, RocksDB state and idempotent writes."""

from abc import ABC, abstractmethod
from datetime import datetime, timedelta
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from planlake.session import settings
from planlake.sources.merged import MergedTable, Split
from planlake.sources.versioned import VersionedTable
from planlake.sources.warehouse import Warehouse

# How long old versions of a per-batch table are retained, so in-flight queries can finish.
BATCH_RETENTION = timedelta(hours=1)

# Records can arrive arbitrarily late, so jobs cannot evict state. RocksDB keeps that state on
# disk instead of on the heap. Values already set on the session take precedence.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count costs a lookup before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob(ABC):
    """A streaming query that stores its output and checkpoint in a warehouse."""

    name: ClassVar[str]

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations, including any stateful ones."""
        return stream

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. Must be idempotent, as a batch is replayed after a failure.

        The state in :meth:`prepare` only advances when the batch is evaluated, so stateful jobs
        must fully consume every batch, including replays.
        """

    def start(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query, resuming from its checkpoint if one exists.

        By default the query processes the available data and stops. Set ``every`` to a trigger
        interval, such as ``"1 minute"``, to keep it running.
        """
        spark = self.warehouse.spark
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.prepare(stream)
            .writeStream.outputMode("update")
            .foreachBatch(self.store)
            .option(
                "checkpointLocation",
                self.warehouse.folder.path(f"_checkpoints/{self.name}"),
            )
            .trigger(**trigger)
        )
        missing_settings = {
            k: v for k, v in _STATE_SETTINGS.items() if spark.conf.get(k, None) is None
        }
        with settings(spark, missing_settings):
            return writer.start()


class UpsertJob(StreamJob):
    """A job that upserts each micro-batch into a catalog table named after the job."""

    keys: ClassVar[tuple[str, ...]]

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.table = MergedTable(warehouse, self.name, self.keys, self.split())

    def split(self) -> Split | None:
        """Return the table's partitioning, or ``None`` (the default) to hash-bucket by key."""
        return None

    @abstractmethod
    def combine(self, df: DataFrame) -> DataFrame:
        """Merge incoming and existing rows per key, following the :class:`MergedTable` contract."""

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.table.commit_of(batch_id):
            batch_df.write.format("noop").mode("append").save()
        self.table.merge(batch_df, self.combine, batch_id)
        _expire_old_batches(self.table)

    def read(self) -> DataFrame:
        """Read the table from the catalog, as of the latest batch."""
        return self.warehouse.read(self.name)


def overwrite_from_batch(
    table: VersionedTable,
    df: DataFrame,
    batch_id: int,
    committed_at: datetime | None = None,
) -> None:
    """Overwrite a small table once per batch, skipping replays and expiring old versions."""
    table.overwrite(df, committed_at, batch_id)
    _expire_old_batches(table)


def _expire_old_batches(table: VersionedTable) -> None:
    """Expire old versions relative to the previous commit, which readers may still be using."""
    if len(commits := table.commits()) > 1:
        table.expire(commits[-2].committed_at, BATCH_RETENTION, BATCH_RETENTION)
