"""Subscription state queries over a dataset folder."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from planlake.functions.times import timestamp_literal, shift_timestamp
from planlake.operators.decoding import landing_records
from planlake.operators.updates import archive_end
from planlake.sources.dataset import read_events, read_table
from planlake.sources.versioned import VersionedTable
from planlake.sources.warehouse import Warehouse
from planlake.state.current import CurrentStateTable, get_changes_since, current_state
from planlake.state.history import HistoryTable, build_history

CHANGE_FEED_SPAN = timedelta(hours=168)


def current_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the current state of every subscription, with its price and SLA."""
    table = VersionedTable(Warehouse.scratch(spark), "current_subscriptions")
    table.overwrite(current_state(read_events(spark, data_dir)))
    return table.read()


def subscription_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert landing records into the state built from the archive, ignoring stale updates."""
    state = CurrentStateTable(Warehouse.scratch(spark))
    state.rebuild(read_events(spark, data_dir))
    state.merge(
        landing_records(read_table(spark, data_dir, "landing_lines"), state.FIELDS)
    )
    return state.table.read()


def subscription_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the plan and status validity periods of each subscription."""
    table = VersionedTable(Warehouse.scratch(spark), "subscription_periods")
    table.overwrite(build_history(read_events(spark, data_dir)))
    return table.read()


def subscription_history_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge landing records, including late arrivals, into the history built from the archive."""
    history = HistoryTable(Warehouse.scratch(spark))
    history.load_archive(read_events(spark, data_dir))
    history.merge(
        landing_records(read_table(spark, data_dir, "landing_lines"), history.FIELDS)
    )
    return history.periods.read()


def subscription_change_feed(
    spark: SparkSession, data_dir: str, cutoff: datetime | None = None
) -> DataFrame:
    """Return subscriptions added or changed since ``cutoff`` (default: archive end - 7 days)."""
    events = read_events(spark, data_dir)
    cutoff_ts = (
        timestamp_literal(cutoff)
        if cutoff
        else shift_timestamp(archive_end(events), -CHANGE_FEED_SPAN)
    )
    return get_changes_since(events, cutoff_ts)
