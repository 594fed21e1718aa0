"""Chunked replay of stored rows through a streaming job, to rebuild tables or test recovery."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, count, lit, unix_micros

from planlake.session import SHUFFLE_PARTITIONS, scratch_path, settings
from planlake.sources.storage import Folder
from planlake.streaming.job import StreamJob

NUM_CHUNKS = 3

# Chunks larger than this are read in multiple micro-batches.
BATCH_BYTES = 64 * 1024**3
# Every state store partition writes files on every batch, regardless of its row count.
ROWS_PER_PARTITION = 1_000_000


def chunk_by_time(
    rows: DataFrame, time_column: str, num_chunks: int = NUM_CHUNKS
) -> Column:
    """Return a zero-based chunk index that splits the table's time range into equal intervals."""
    min_micros = rows.agg(unix_micros(F.min(time_column))).scalar()
    max_micros = rows.agg(unix_micros(F.max(time_column))).scalar()
    return call_function(
        "div",
        (unix_micros(time_column) - min_micros) * num_chunks,
        max_micros - min_micros + 1,
    )


class TableFeed:
    """A file source that stages rows in chunks and exposes each in ``stream`` once delivered."""

    def __init__(self, rows: DataFrame, chunk_column: Column):
        spark = rows.sparkSession
        observation = Observation()
        self._no_rows = rows.filter(lit(False))
        self._folder = Folder(spark, scratch_path(spark, "feed"))
        chunked = rows.withColumn("wave", chunk_column).observe(
            observation, count("*").alias("n_rows")
        )
        chunked.write.partitionBy("wave").parquet(self._folder.path("waiting"))
        self.n_rows: int = observation.get["n_rows"]
        reader = spark.readStream.schema(rows.schema).option(
            "maxBytesPerTrigger", BATCH_BYTES
        )
        self.stream = reader.parquet(self._folder.pattern("delivered/*"))

    @classmethod
    def in_order_of(cls, rows: DataFrame, time_column: str) -> "TableFeed":
        """Create a feed whose chunks are in chronological order of ``time_column``."""
        return cls(rows, chunk_by_time(rows, time_column))

    def deliver(self, chunk_index: int) -> None:
        """Move a staged chunk into the source directory. An empty chunk still triggers a batch."""
        staging_path = f"waiting/wave={chunk_index}"
        if not self._folder.exists(staging_path):
            self._no_rows.write.parquet(self._folder.path(staging_path))
        self._folder.move({staging_path: f"delivered/{chunk_index}"})


def replay(job: StreamJob, stream: DataFrame, feeds: Sequence[TableFeed]) -> None:
    """Run a job over all chunks, restarting it from its checkpoint before the last one."""

    def deliver_chunk(chunk_index: int) -> None:
        for feed in feeds:
            feed.deliver(chunk_index)

    spark = stream.sparkSession
    num_partitions = _state_partitions(spark, sum(feed.n_rows for feed in feeds))
    with settings(spark, {SHUFFLE_PARTITIONS: str(num_partitions)}):
        query = job.start(stream, every="0 seconds")
        try:
            for chunk_index in range(NUM_CHUNKS - 1):
                deliver_chunk(chunk_index)
                query.processAllAvailable()
        finally:
            query.stop()
        deliver_chunk(NUM_CHUNKS - 1)
        job.start(stream).awaitTermination()


def _state_partitions(spark: SparkSession, n_rows: int) -> int:
    """Return the state partition count: one per core, or more for large inputs.

    The count is capped at the configured shuffle partitions. AQE cannot coalesce state partitions.
    """
    target_partitions = max(
        spark.sparkContext.defaultParallelism, n_rows // ROWS_PER_PARTITION
    )
    return min(target_partitions, int(spark.conf.get(SHUFFLE_PARTITIONS)))
