"""Maintenance jobs for a dataset directory. Each job writes to its own scratch warehouse."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from planlake.functions.times import utc_date
from planlake.maintenance import landing, raw, versions
from planlake.sources.dataset import (
    TABLE_SCHEMAS,
    read_events,
    read_table,
    restore_landing,
)
from planlake.sources.landing import LandingZone
from planlake.sources.published import PublishedTable
from planlake.sources.versioned import VersionedTable
from planlake.sources.warehouse import Warehouse

LOOK_BACK = timedelta(hours=72)


def table_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the version history of a table overwritten with each day's records."""
    return versions.describe_history(_build_daily_overwrite_table(spark, data_dir))


def table_version_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare row counts per plan between the last two daily overwrites."""
    return versions.compare_with_previous_version(
        _build_daily_overwrite_table(spark, data_dir), "plan"
    )


def table_read_as_of(
    spark: SparkSession, data_dir: str, timestamp: datetime | None = None
) -> DataFrame:
    """Read the daily table as of ``timestamp``, by default 72 hours before its last commit."""
    table = _build_daily_overwrite_table(spark, data_dir)
    df = versions.read_as_of(table, timestamp or _last_commit_time(table) - LOOK_BACK)
    return df.select(
        "version", "committed_at", "message_id", "uid", "plan", "status", "state_uf"
    )


def table_retention(
    spark: SparkSession, data_dir: str, now: datetime | None = None
) -> DataFrame:
    """Expire data after 7 days and history after 30, and return each version's retention status."""
    table = _build_daily_overwrite_table(spark, data_dir)
    table.expire(now or _last_commit_time(table))
    return versions.describe_retention(table)


def landing_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the small files in each hourly partition and return the new partition sizes."""
    compacted = LandingZone.scratch(spark)
    landing.compact(restore_landing(spark, data_dir, file_by_file=True), compacted)
    return landing.folder_sizes(compacted)


def landing_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid landing records and return the quarantined lines with their rejection reasons."""
    validator = landing.LandingValidator(Warehouse.scratch(spark))
    validator.run(read_table(spark, data_dir, "landing_lines"))
    return validator.quarantine.read()


def missed_records_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill landing records that the hourly loads missed due to late files or failed runs."""
    listing = read_table(spark, data_dir, "landing_lines")
    job_runs = read_table(spark, data_dir, "job_runs")
    return landing.backfill(listing, job_runs, Warehouse.scratch(spark)).read()


def raw_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate redelivered and resent records in the archive and store the result."""
    table = VersionedTable(Warehouse.scratch(spark), "distinct_records")
    table.overwrite(raw.deduplicate_events(read_events(spark, data_dir)))
    return table.read()


def cancelled_data_purge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the archive, then purge PII from subscriptions cancelled over 30 days ago."""
    table = VersionedTable(Warehouse.scratch(spark), "archive")
    table.overwrite(read_events(spark, data_dir))
    raw.purge(table)
    return table.read()


def _build_daily_overwrite_table(spark: SparkSession, data_dir: str) -> PublishedTable:
    events = read_events(spark, data_dir)
    table = PublishedTable(Warehouse.scratch(spark), "daily_load")
    table.create_if_absent(TABLE_SCHEMAS["subscription_events"])
    table.overwrite_in_turn(events, load=utc_date("received_at"), time="received_at")
    return table


def _last_commit_time(table: VersionedTable) -> datetime:
    commit = table.current()
    return commit.committed_at if commit else datetime.now(UTC)
