"""Subscriber queries over a dataset's archived events."""

from pyspark.sql import DataFrame, SparkSession

from planlake.session import compute_with_cleanup
from planlake.sources.dataset import read_events
from planlake.sources.warehouse import Warehouse
from planlake.subscribers import addresses, identity
from planlake.subscribers.export import SubscriberExport


def subscriber_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group subscriptions that belong to the same person, for counting unique subscribers."""
    return compute_with_cleanup(
        spark, lambda: identity.group_subscribers(read_events(spark, data_dir))
    )


def subscriber_name_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match names to find subscription pairs that may belong to the same person."""
    return compute_with_cleanup(
        spark, lambda: identity.match_names(read_events(spark, data_dir))
    )


def address_state_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the state used in regional reports with the state parsed from the address."""
    return addresses.compare_states(read_events(spark, data_dir))


def address_standardization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each subscription's addresses into street, number, district, postcode and town."""
    return addresses.standardise_addresses(read_events(spark, data_dir))


def coarsened_subscriber_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export de-identified subscriptions, suppressing quasi-identifiers for k-anonymity (k=10)."""
    export = SubscriberExport(Warehouse.scratch(spark))
    export.run(read_events(spark, data_dir))
    return export.table.read()
