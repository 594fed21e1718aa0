"""Raw table cleanup: deduplication and PII purging."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lit, struct, when

from planlake.functions.times import parse_epoch_millis, shift_timestamp
from planlake.operators.skew import (
    SALT,
    broadcast_if_small,
    aggregate_salted_groups,
    with_salt,
)
from planlake.operators.updates import CANCELLED, archive_end, has_status
from planlake.schema import PII_COLUMNS, RECORD_COLUMNS
from planlake.session import intermediates
from planlake.sources.versioned import VersionedTable

PERSONAL_DATA_RETENTION = timedelta(days=30)

# Salt columns for rows read directly from files. Including the file path distributes even exact
# duplicates of a message across partitions.
BY_MESSAGE_AND_FILE = ("message_id", "_metadata.file_path")


class IncompletePurgeError(RuntimeError):
    """Raised when purged values remain in files that this run is not allowed to delete."""


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Keep the earliest delivery of each distinct record, with its total delivery count."""
    records = events.groupBy(*RECORD_COLUMNS).agg(
        F.min(struct("received_at", "message_id")).alias("first"),
        count("*").alias("n_copies"),
    )
    return records.select(
        "first.message_id", "first.received_at", *RECORD_COLUMNS, "n_copies"
    )


def purge_expired_personal_data(
    events: DataFrame,
    retention: timedelta = PERSONAL_DATA_RETENTION,
    salt_columns: Sequence[str] = ("message_id",),
) -> DataFrame:
    """Set the PII columns of expired subscriptions to null and flag their rows as ``purged``.

    A subscription has expired if its latest update is a cancellation more than ``retention``
    before the end of the archive. All of its rows are purged, including those with an invalid
    update time. ``salt_columns`` distribute a subscription's rows across tasks to mitigate skew.
    """
    salted = with_salt(events, salt_columns)
    updates = salted.filter(isnotnull("uid")).withColumn(
        "at", parse_epoch_millis("updatedat")
    )
    # Null update times sort first and never count as expired.
    latest = F.max(struct("at", "message_id", has_status(CANCELLED).alias("cancelled")))
    cutoff = shift_timestamp(archive_end(events), -retention)
    expired = aggregate_salted_groups(
        updates,
        ["uid"],
        having=col("last.cancelled") & (col("last.at") < cutoff),
        last=latest,
    )
    expired_keys = broadcast_if_small(
        expired.select("uid", SALT, lit(True).alias("expired"))
    )
    flagged = salted.join(expired_keys, ["uid", SALT], "left").withColumn(
        "purged", isnotnull("expired")
    )
    redactions = {name: when(~col("purged"), col(name)) for name in PII_COLUMNS}
    return flagged.withColumns(redactions).select(
        "message_id", "received_at", *RECORD_COLUMNS, "purged"
    )


def purge(
    table: VersionedTable, retention: timedelta = PERSONAL_DATA_RETENTION
) -> None:
    """Apply :func:`purge_expired_personal_data` to a stored table and drop its earlier versions.

    Raises :class:`IncompletePurgeError` if directories from earlier runs remain, since they still
    contain the PII. The table itself has already been purged at that point.
    """
    with intermediates(table.warehouse.spark):
        purged = purge_expired_personal_data(
            table.read(), retention, BY_MESSAGE_AND_FILE
        )
        commit = table.overwrite(purged)
    table.keep_only(data=[], history=range(commit.version))
    if orphan_dirs := table.leftovers():
        raise IncompletePurgeError(
            f"Folders of earlier runs still hold personal data; remove {', '.join(orphan_dirs)}"
        )
