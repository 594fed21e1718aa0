"""Queries that replay a dataset through the streaming jobs in three chunks, with a restart."""

from pyspark.sql import DataFrame, SparkSession

from planlake.operators.zones import lowercase_columns
from planlake.sources.dataset import read_events, read_table
from planlake.sources.landing import LandingZone
from planlake.sources.warehouse import Warehouse
from planlake.streaming import ingest, updates
from planlake.streaming.closed_hours import ClosedHourGold
from planlake.streaming.job import StreamJob
from planlake.streaming.pairing import (
    ResponseProfileMatch,
    union_responses_and_profiles,
)
from planlake.streaming.replay import NUM_CHUNKS, TableFeed, replay, chunk_by_time

_UPDATE_COLUMNS = ("message_id", "received_at", "uid", "updatedat", "plan", "status")


def stream_topic_to_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write deduplicated topic messages to the hourly landing folders and return the lines."""
    job = ingest.TopicToLanding(Warehouse.scratch(spark), LandingZone.scratch(spark))
    _replay_as_received(job, read_table(spark, data_dir, "topic_messages"))
    return job.landing.read_lines().select("hour_folder", "line_text")


def stream_medallion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest landing files incrementally, including late ones, and return gold counts per plan."""
    warehouse = Warehouse.scratch(spark)
    landing = LandingZone.scratch(spark)
    landing_lines = read_table(spark, data_dir, "landing_lines")
    chunk_column = chunk_by_time(landing_lines, "landed_at")
    job = ingest.StreamingMedallion(warehouse)
    for chunk_index in range(NUM_CHUNKS):
        landing.restore(landing_lines.filter(chunk_column == chunk_index))
        job.start(landing.read_stream()).awaitTermination()
    return warehouse.read(job.gold.name)


def stream_catalog_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw table directly from the topic and return the totals per plan and state."""
    job = ingest.TopicToCatalog(Warehouse.scratch(spark))
    _replay_as_received(job, read_table(spark, data_dir, "topic_messages"))
    return lowercase_columns(job.warehouse.read(job.plans.name))


def stream_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate topic records, dropping both redeliveries and resends."""
    job = ingest.DistinctRecords(Warehouse.scratch(spark))
    _replay_as_received(job, read_table(spark, data_dir, "topic_messages"))
    return job.records.read()


def stream_hourly_plan_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain hourly counts of updates and cancellations per plan, including late records."""
    job = updates.HourlyPlanWindows(Warehouse.scratch(spark))
    _replay_as_received(job, read_events(spark, data_dir).select(*_UPDATE_COLUMNS))
    return job.read()


def stream_current_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each subscription's current state from out-of-order updates."""
    job = updates.CurrentStateUpsert(Warehouse.scratch(spark))
    events = read_events(spark, data_dir).select(
        *_UPDATE_COLUMNS, "payment_method", "state_uf"
    )
    _replay_as_received(job, events)
    return job.read()


def stream_cancellation_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert per day and status for each blocked or cancelled high-SLA subscription."""
    job = updates.CancellationAlerts(Warehouse.scratch(spark))
    _replay_as_received(job, read_events(spark, data_dir).select(*_UPDATE_COLUMNS))
    return job.alerts.read()


def stream_update_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize updates to detect subscriptions with bursts of activity."""
    job = updates.UpdateSessions(Warehouse.scratch(spark))
    _replay_as_received(job, read_events(spark, data_dir).select(*_UPDATE_COLUMNS))
    return job.read()


def stream_response_profile_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match the response and profile streams, flagging late and unmatched rows."""
    responses = TableFeed.in_order_of(
        read_table(spark, data_dir, "api_responses"), "fetched_at"
    )
    profiles = TableFeed.in_order_of(
        read_table(spark, data_dir, "user_profiles"), "captured_at"
    )
    job = ResponseProfileMatch(Warehouse.scratch(spark))
    replay(
        job,
        union_responses_and_profiles(responses.stream, profiles.stream),
        [responses, profiles],
    )
    return job.read()


def stream_closed_hour_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish hourly plan counts once after a two-hour grace period, setting late records aside."""
    job = ClosedHourGold(Warehouse.scratch(spark))
    _replay_as_received(job, read_events(spark, data_dir))
    return job.published.read()


def _replay_as_received(job: StreamJob, df: DataFrame) -> None:
    feed = TableFeed.in_order_of(df, "received_at")
    replay(job, feed.stream, [feed])
