"""Queries that run the data quality checks against a dataset directory."""

from pyspark.sql import DataFrame, SparkSession

from planlake.quality import delivery, fields, volume
from planlake.sources.dataset import read_events, read_table


def hour_folder_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records in each local-hour landing folder, to plan and size hourly loads."""
    return volume.count_by_folder(read_events(spark, data_dir))


def hourly_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag hours with over three times, or under a third of, the baseline record count."""
    return volume.detect_volume_anomalies(read_events(spark, data_dir))


def approx_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily arrival lag, to decide how long a load should wait for late data."""
    return volume.arrival_lag(read_events(spark, data_dir))


def approx_noisy_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find subscriptions that account for 1% or more of a week's traffic."""
    return volume.find_heavy_hitters(read_events(spark, data_dir))


def service_response_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failed requests and unpublishable responses per hour, by cause."""
    responses = read_table(spark, data_dir, "api_responses")
    return delivery.response_health(
        responses, read_table(spark, data_dir, "user_profiles")
    )


def topic_landing_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find updates that were lost, added or duplicated between the topic and the landing files."""
    messages = read_table(spark, data_dir, "topic_messages")
    return delivery.reconcile(messages, read_table(spark, data_dir, "landing_lines"))


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the offsets that the consumer skipped, so that they can be replayed."""
    return delivery.find_offset_gaps(read_table(spark, data_dir, "topic_messages"))


def landing_file_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count late files and records, to choose between current-hour and previous-hour loads."""
    return delivery.file_delays(read_table(spark, data_dir, "landing_lines"))


def run_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how many records the current-hour append schedule missed or loaded twice."""
    job_runs = read_table(spark, data_dir, "job_runs")
    return delivery.run_coverage(read_events(spark, data_dir), job_runs)


def field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, empty strings, distinct values and the most frequent value of every field."""
    return fields.profile_fields(read_events(spark, data_dir))


def landing_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find JSON fields and types in the landing files that the schema would drop or misread."""
    return fields.detect_schema_drift(read_table(spark, data_dir, "landing_lines"))


def unpriced_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List unknown plan names that are silently priced at zero, each with its likely match."""
    return fields.find_unknown_plans(read_events(spark, data_dir))


def subscription_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find numeric ids that map to multiple subscriptions and so are unsafe as a merge key."""
    return fields.find_id_collisions(read_events(spark, data_dir))


def conflicting_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List conflicting updates with the same timestamp, where message order breaks the tie."""
    return fields.find_update_conflicts(read_events(spark, data_dir))
