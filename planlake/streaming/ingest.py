"""Streaming jobs that ingest records from the topic and the landing zone."""

import hashlib
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, current_timestamp, when

from planlake.functions.text import replace_line_breaks, is_non_empty, try_decode_utf8
from planlake.functions.times import hour_folder, timestamp_literal
from planlake.functions.values import checked_int32, fingerprint
from planlake.operators.decoding import decode_messages
from planlake.operators.zones import (
    STATE_GOLD_SCHEMA,
    merge_plan_counts,
    count_by_plan,
    to_bronze,
    to_silver,
)
from planlake.schema import RECORD_COLUMNS, record_schema
from planlake.session import cached
from planlake.sources.batches import BatchLog
from planlake.sources.dataset import TABLE_SCHEMAS
from planlake.sources.landing import LandingZone
from planlake.sources.published import PublishedTable
from planlake.sources.topic import POSITION
from planlake.sources.warehouse import Warehouse
from planlake.streaming.deduplication import deduplicate_by_key
from planlake.streaming.job import StreamJob, overwrite_from_batch

_MESSAGE_COLUMNS = (*POSITION, "received_at", "payload")


class TopicToLanding(StreamJob):
    """Writes deduplicated topic messages to the landing zone, one per line, by hour received.

    Null, empty or non-UTF-8 payloads are written to ``quarantine`` with their topic position.
    """

    name = "topic_to_landing"

    def __init__(self, warehouse: Warehouse, landing: LandingZone):
        super().__init__(warehouse)
        self.landing = landing
        self.quarantine = BatchLog(
            warehouse, "unlanded_messages", TABLE_SCHEMAS["topic_messages"]
        )
        # Batch IDs are only unique per checkpoint, and several jobs may share a landing zone.
        self._writer = hashlib.sha256(warehouse.folder.uri.encode()).hexdigest()[:12]

    def prepare(self, stream: DataFrame) -> DataFrame:
        return deduplicate_by_key(stream, POSITION)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        payload_text = try_decode_utf8(col("payload"))
        with cached(batch_df.select(*_MESSAGE_COLUMNS)) as messages:
            self.quarantine.append(
                messages.filter(~is_non_empty(payload_text)), batch_id
            )
            lines = messages.filter(is_non_empty(payload_text)).select(
                hour_folder("received_at").alias("hour_folder"),
                replace_line_breaks(payload_text).alias("line_text"),
            )
            delivery_id = f"batch-{self._writer}-{batch_id}"
            self.landing.write_lines(
                lines.hint("rebalance", "hour_folder"), delivery_id
            )


class StreamingMedallion(StreamJob):
    """Appends new landing records to bronze and silver, and adds their counts to gold."""

    name = "medallion"
    GOLD_SCHEMA = "plan string, price decimal(4,2), sla string, user_amount bigint"

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        empty_df = warehouse.spark.range(0).to(record_schema(RECORD_COLUMNS))
        bronze = to_bronze(empty_df, current_timestamp())
        silver = to_silver(bronze, current_timestamp())
        self.bronze = BatchLog(warehouse, "live_bronze", bronze.schema)
        self.silver = BatchLog(warehouse, "live_silver", silver.schema)
        self.gold = PublishedTable(warehouse, "live_plans")
        self.gold.create_if_absent(self.GOLD_SCHEMA)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        processed_at = timestamp_literal(datetime.now(UTC))
        self.bronze.append(to_bronze(batch_df, processed_at), batch_id)
        self.silver.append(
            to_silver(self.bronze.read([batch_id]), processed_at), batch_id
        )
        plans = self.silver.read([batch_id]).select(
            col("SUBSCRIPTION_PLAN").alias("plan")
        )
        counts = count_by_plan(plans)
        if self.gold.current():
            counts = merge_plan_counts(counts.unionByName(self.gold.read()))
        overwrite_from_batch(self.gold, counts, batch_id)


class TopicToCatalog(StreamJob):
    """Appends each decodable message once to a raw table and updates totals per plan and state."""

    name = "topic_to_catalog"

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.raw = BatchLog(warehouse, "live_subscriptions", record_schema())
        self.quarantine = BatchLog(
            warehouse, "unread_messages", TABLE_SCHEMAS["topic_messages"]
        )
        self.plans = PublishedTable(warehouse, "live_subscription_plans")
        self.plans.create_if_absent(STATE_GOLD_SCHEMA)

    def prepare(self, stream: DataFrame) -> DataFrame:
        decoded = decode_messages(deduplicate_by_key(stream, POSITION))
        return decoded.withColumn("payload", when(~col("readable"), col("payload")))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            self.raw.append(
                batch_df.filter("readable").select(*RECORD_COLUMNS), batch_id
            )
            self.quarantine.append(
                batch_df.filter("NOT readable").select(*_MESSAGE_COLUMNS), batch_id
            )
        counts = count_by_plan(self.raw.read([batch_id]), "state_uf")
        if self.plans.current():
            counts = merge_plan_counts(
                counts.unionByName(self.plans.read()), "state_uf"
            )
        totals = counts.withColumn("user_amount", checked_int32("user_amount"))
        output_df = totals.select("PLAN", "PRICE", "SLA", "USER_AMOUNT", "STATE_UF")
        overwrite_from_batch(self.plans, output_df, batch_id)


class DistinctRecords(StreamJob):
    """Deduplicates records by content and appends the first occurrence of each.

    Records are compared after decoding, and only their fingerprints are kept in state.
    """

    name = "distinct_records"

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.records = BatchLog(
            warehouse, "live_distinct_records", record_schema(RECORD_COLUMNS)
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        records = decode_messages(stream).filter("readable").select(*RECORD_COLUMNS)
        fingerprinted = records.withColumn("fingerprint", fingerprint(*RECORD_COLUMNS))
        return deduplicate_by_key(fingerprinted, ["fingerprint"]).drop("fingerprint")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.records.append(batch_df, batch_id)
