"""Kafka and file-backed topics, and their message schemas.

An outgoing message has a UTF-8 ``value``, no key, and one header that traces it to its input row.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit, map_from_entries, struct, xxhash64

from planlake.functions.json import record_to_json

MESSAGE_SCHEMA = "value binary, headers array<struct<key: string, value: binary>>"

# The columns that identify a consumed message.
POSITION = ("partition_no", "message_offset")


def to_messages(records: DataFrame, trace: str) -> DataFrame:
    """Serialize records as JSON messages, with the numeric column ``trace`` as their header."""
    trace_id = col(trace).cast("string").cast("binary")
    header = struct(lit(trace).alias("key"), trace_id.alias("value"))
    return records.select(
        record_to_json().cast("binary").alias("value"), array(header).alias("headers")
    )


def from_messages(messages: DataFrame, trace: str) -> DataFrame:
    """Decode the ``trace`` header and ``message`` text from the output of :func:`to_messages`."""
    header = map_from_entries("headers")[trace]
    return messages.select(
        header.cast("string").cast("bigint").alias(trace),
        col("value").cast("string").alias("message"),
    )


@dataclass(frozen=True)
class FolderTopic:
    """A file-backed topic that stores exactly the rows that would be sent to Kafka."""

    path: str

    def send(self, messages: DataFrame) -> None:
        """Append messages to the topic."""
        messages.write.mode("append").parquet(self.path)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages sent so far."""
        return spark.read.schema(MESSAGE_SCHEMA).parquet(self.path)

    def read_stream(
        self, spark: SparkSession, max_files_per_batch: int = 10_000
    ) -> DataFrame:
        """Stream the folder with the ``topic_messages`` schema. Each file is a topic partition."""
        reader = spark.readStream.schema(MESSAGE_SCHEMA)
        stream = reader.option("maxFilesPerTrigger", max_files_per_batch).parquet(
            self.path
        )
        return stream.select(
            xxhash64("_metadata.file_name").alias("partition_no"),
            col("_metadata.row_index").alias("message_offset"),
            col("_metadata.file_modification_time").alias("received_at"),
            col("value").alias("payload"),
        )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. The session requires Spark's ``spark-sql-kafka`` package."""

    bootstrap_servers: str
    name: str

    def send(self, messages: DataFrame) -> None:
        """Publish messages with at-least-once delivery."""
        options = {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            "topic": self.name,
        }
        messages.write.format("kafka").options(**options).save()

    def read_stream(
        self, spark: SparkSession, max_per_batch: int = 10_000_000
    ) -> DataFrame:
        """Stream the topic from the earliest offsets with the ``topic_messages`` schema."""
        options = {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "maxOffsetsPerTrigger": max_per_batch,
        }
        stream = spark.readStream.format("kafka").options(**options).load()
        return stream.select(
            col("partition").cast("bigint").alias("partition_no"),
            col("offset").alias("message_offset"),
            col("timestamp").alias("received_at"),
            col("value").alias("payload"),
        )


Topic = FolderTopic | KafkaTopic
