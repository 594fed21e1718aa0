"""Operators for reading the archive as a sequence of updates per subscription.

An update is a record with a ``uid`` and a valid update time. A subscription's updates are
ordered by update time and then by message ID, regardless of arrival order.

First and latest rows are selected by aggregation rather than a window, so partial aggregation
reduces a high-volume subscription to one row per task before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    struct,
    timestamp_micros,
    timestamp_millis,
    unix_micros,
)

from planlake.functions.times import is_epoch_millis
from planlake.functions.values import alias_columns

ACTIVE = "Active"
BLOCKED = "Blocked"
CANCELLED = "Cancelled"

UPDATE_ORDER = ("update_ms", "message_id")


def with_update_ms(records: DataFrame) -> DataFrame:
    """Keep the records whose ``updatedat`` is epoch milliseconds, and add it as ``update_ms``."""
    valid_records = records.filter(is_epoch_millis("updatedat"))
    return valid_records.withColumn("update_ms", col("updatedat").try_cast("bigint"))


def filter_valid_updates(records: DataFrame) -> DataFrame:
    """Keep the records with a non-null ``uid`` and a valid update time, and add ``update_ms``."""
    return with_update_ms(records.filter(col("uid").isNotNull()))


def select_update_columns(events: DataFrame, *columns: str) -> DataFrame:
    """Select ``uid``, the ordering columns and the given columns from valid updates."""
    return filter_valid_updates(events).select("uid", *UPDATE_ORDER, *columns)


def updated_at() -> Column:
    """Return ``update_ms`` as a timestamp."""
    return timestamp_millis("update_ms")


def has_status(*statuses: str) -> Column:
    """Check whether ``status`` exactly matches one of ``statuses``. A null status yields false."""
    return col("status").isNotNull() & col("status").isin(*statuses)


def get_latest_updates(
    updates: DataFrame,
    columns: Sequence[str],
    per: Sequence[str] = ("uid",),
    order: Sequence[str] = UPDATE_ORDER,
    **aggregates: Column,
) -> DataFrame:
    """Return ``order`` and ``columns`` of each ``per`` group's latest update, plus aggregates."""
    latest = F.max(struct(*order, *columns)).alias("last")
    return (
        updates.groupBy(*per)
        .agg(latest, *alias_columns(aggregates))
        .select(*per, "last.*", *aggregates)
    )


def get_first_updates(
    updates: DataFrame,
    columns: Sequence[str],
    order: Sequence[str] = UPDATE_ORDER,
    **aggregates: Column,
) -> DataFrame:
    """Return ``order`` and ``columns`` of each subscription's first update, plus aggregates."""
    first = F.min(struct(*order, *columns)).alias("first")
    return (
        updates.groupBy("uid")
        .agg(first, *alias_columns(aggregates))
        .select("uid", "first.*", *aggregates)
    )


def archive_end(events: DataFrame) -> Column:
    """Return the archive's maximum ``received_at`` as a scalar subquery."""
    return events.agg(F.max("received_at")).scalar()


def archive_bounds(events: DataFrame) -> tuple[Column, Column]:
    """Compute min and max ``received_at`` in one pass, as literals (null for an empty archive)."""
    received_micros = unix_micros("received_at")
    start, end = events.agg(F.min(received_micros), F.max(received_micros)).first()
    return tuple(timestamp_micros(lit(bound).cast("bigint")) for bound in (start, end))
