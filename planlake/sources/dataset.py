"""Schemas and readers for a dataset directory, with one ``<table>.parquet`` per input table."""

from pyspark.sql import DataFrame, SparkSession

from planlake.schema import RECORD_COLUMNS, record_schema
from planlake.sources.landing import LandingZone

_RECORD = ", ".join(
    f"{f.name} {f.dataType.simpleString()}" for f in record_schema(RECORD_COLUMNS)
)

TABLE_SCHEMAS = {
    # Event archive, one row per delivery. Rows with the same message_id are duplicates.
    "subscription_events": f"message_id bigint, received_at timestamp, {_RECORD}",
    # Landing zone listing, one row per line of each file, including hidden files.
    "landing_lines": (
        "line_id bigint, hour_folder string, file_name string, landed_at timestamp, "
        "line_text string"
    ),
    # Messages consumed from the topic. Rows with the same partition and offset are duplicates.
    "topic_messages": (
        "partition_no bigint, message_offset bigint, received_at timestamp, payload binary"
    ),
    # Subscription service responses, one per request.
    "api_responses": "request_id bigint, fetched_at timestamp, http_status int, body string",
    # User profile fields of a record, at most one row per request.
    "user_profiles": (
        "request_id bigint, captured_at timestamp, user_name string, birth_date date, "
        "gender string, state_uf string, address string, created_at timestamp"
    ),
    # Scheduler log, one row per attempt.
    "job_runs": (
        "run_id bigint, job_name string, attempt int, started_at timestamp, outcome string"
    ),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the subscription event archive."""
    return read_table(spark, data_dir, "subscription_events")


def restore_landing(
    spark: SparkSession, data_dir: str, file_by_file: bool = False
) -> LandingZone:
    """Restore the dataset's ``landing_lines`` table as files in a scratch landing zone."""
    listing = read_table(spark, data_dir, "landing_lines")
    return LandingZone.scratch(spark).restore(listing, file_by_file)
