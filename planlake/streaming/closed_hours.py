"""Hourly plan counts that are published once, when their window closes, and never updated."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    isnotnull,
    isnull,
    unix_micros,
    when,
)

from planlake.functions.times import (
    EPOCH,
    HOUR,
    from_micros,
    timestamp_literal,
    parse_epoch_millis,
    shift_timestamp,
    truncate_timestamp,
)
from planlake.operators.zones import merge_plan_counts, count_by_plan
from planlake.session import cached
from planlake.sources.batches import BatchLog
from planlake.sources.dataset import TABLE_SCHEMAS
from planlake.sources.versioned import VersionedTable
from planlake.sources.warehouse import Warehouse
from planlake.streaming.job import StreamJob, overwrite_from_batch

ALLOWED_LATENESS = timedelta(hours=2)


class ClosedHourGold(StreamJob):
    """Counts records by plan and update hour, publishing each window after the allowed lateness.

    The high-water mark is the maximum ``received_at`` so far, so a bad update time cannot close
    windows early. Only counts for open windows are kept as state between batches. Spark's built-in
    watermark would silently drop late records; here every record ends up in exactly one of
    ``published``, ``open_hours`` and ``diverted``, which quarantines it for repair with a reason:

    ``late``
        Its window had already closed when it was received or read.
    ``early``
        Its window starts over the allowed lateness after receipt, and would stay open too long.
    ``no_update_time``
        It has no valid update time and cannot be assigned to a window.

    As in the other gold tables, duplicates are counted and ``user_amount`` is 0 for the null plan.
    """

    name = "closed_hour_gold"
    SCHEMA = (
        "hour_start timestamp, plan string, price decimal(4,2), sla string, "
        "user_amount bigint, n_records bigint"
    )

    def __init__(
        self, warehouse: Warehouse, allowed_lateness: timedelta = ALLOWED_LATENESS
    ):
        super().__init__(warehouse)
        self._wait = allowed_lateness
        self.published = BatchLog(warehouse, "closed_hours", self.SCHEMA)
        self.open_hours = VersionedTable(warehouse, "open_hours")
        diverted_schema = f"{TABLE_SCHEMAS['subscription_events']}, reason string"
        self.diverted = BatchLog(warehouse, "diverted_records", diverted_schema)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.withColumn(
            "hour_start", truncate_timestamp(parse_epoch_millis("updatedat"), HOUR)
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        # open_hours is committed last, stamped with the high-water mark, and so completes a batch.
        if self.open_hours.commit_of(batch_id):
            return
        prev_commit = self.open_hours.current()
        prev_high_water = prev_commit.committed_at if prev_commit else EPOCH
        (max_received_micros,) = batch.agg(unix_micros(F.max("received_at"))).first()
        high_water = max(prev_high_water, from_micros(max_received_micros or 0))

        closes_at = shift_timestamp("hour_start", HOUR + self._wait)
        reason = (
            when(isnull("hour_start"), "no_update_time")
            .when(
                closes_at
                <= greatest("received_at", timestamp_literal(prev_high_water)),
                "late",
            )
            .when(
                col("hour_start") > shift_timestamp("received_at", self._wait), "early"
            )
        )
        classified = batch.withColumn("reason", reason)
        self.diverted.append(
            classified.filter(isnotnull("reason")).drop("hour_start"), batch_id
        )

        on_time = classified.filter(isnull("reason"))
        counts = count_by_plan(on_time, "hour_start", n_records=count("*"))
        if prev_commit:
            combined = counts.unionByName(self.open_hours.read())
            counts = merge_plan_counts(
                combined, "hour_start", amounts=["user_amount", "n_records"]
            )
        is_closed = closes_at <= timestamp_literal(high_water)
        with cached(counts):
            self.published.append(counts.filter(is_closed), batch_id)
            overwrite_from_batch(
                self.open_hours, counts.filter(~is_closed), batch_id, high_water
            )
