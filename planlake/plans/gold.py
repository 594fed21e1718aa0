"""Gold tables that are updated incrementally instead of fully rebuilt."""

from datetime import date, datetime, time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from planlake.functions.times import DAY, timestamp_literal, utc_date
from planlake.operators.updates import with_update_ms, updated_at
from planlake.operators.zones import merge_plan_counts, count_by_plan, with_event_date
from planlake.session import intermediates, materialize
from planlake.sources.versioned import VersionedTable
from planlake.sources.warehouse import Table, Warehouse


class DailyGold:
    """Daily plan counts, partitioned by the UTC date of ``received_at``."""

    SCHEMA = (
        "plan string, price decimal(4,2), sla string, user_amount bigint, "
        "gold_event_time timestamp, date date"
    )

    def __init__(self, warehouse: Warehouse):
        self.table = Table(warehouse, "daily_plans", self.SCHEMA, partition_by=["date"])

    def load(self, events: DataFrame, day: date | None = None) -> None:
        """Recompute every date in ``events``, or only ``day``. Other partitions are unchanged."""
        if day is not None:
            start = datetime.combine(day, time.min)
            received_at = col("received_at")
            events = events.filter(
                (received_at >= timestamp_literal(start))
                & (received_at < timestamp_literal(start + DAY))
            )
        counts = count_by_plan(
            events,
            utc_date("received_at").alias("day"),
            gold_event_time=F.max("received_at"),
        )
        gold_df = with_event_date(counts.drop("day"))
        self.table.replace_partitions(gold_df.hint("rebalance", "date"))

    def latest_date(self) -> date | None:
        """Return the latest partition date, or ``None`` if there are no partitions."""
        return max(
            (date.fromisoformat(day) for (day,) in self.table.partitions()),
            default=None,
        )


class RunningTotals:
    """Running totals per plan and state, with each named batch merged exactly once.

    A batch's name and counts are stored in the same commit, so the batch history is always
    consistent with the totals. ``added_amount`` is the increment from the latest batch.
    """

    def __init__(self, warehouse: Warehouse):
        self.table = VersionedTable(warehouse, "plan_state_totals")

    def start_from(self, records: DataFrame) -> None:
        """Overwrite the totals with the counts from ``records``."""
        counts = count_by_plan(records, "state_uf")
        self.table.overwrite(counts.withColumn("added_amount", lit(0).cast("bigint")))

    def merge(self, records: DataFrame, batch: str) -> None:
        """Merge a batch incrementally, reading only its records and the stored totals."""
        counts = count_by_plan(records, "state_uf").withColumn(
            "added_amount", col("user_amount")
        )
        if self.table.current():
            counts = counts.unionByName(
                self.table.read().withColumn("added_amount", lit(0))
            )
        totals = merge_plan_counts(
            counts, "state_uf", amounts=["user_amount", "added_amount"]
        )
        self.table.overwrite(totals, batch=batch)


class RestatedGold:
    """Message counts per plan and UTC update date, restated for late-arriving messages."""

    KEY = ("update_date", "plan")
    SCHEMA = (
        "plan string, first_amount bigint, late_amount bigint, final_amount bigint, "
        "restated_at timestamp, update_date date"
    )

    def __init__(self, warehouse: Warehouse):
        self.table = Table(
            warehouse, "restated_plans", self.SCHEMA, partition_by=["update_date"]
        )

    def publish(self, events: DataFrame) -> None:
        """Write the counts of messages received by the end of their UTC update date."""
        on_time = self._messages(events).filter(~col("late"))
        counts = on_time.groupBy(*self.KEY).agg(count("*").alias("first_amount"))
        self._store(
            counts.withColumns({"late_amount": lit(0), "restated_at": lit(None)})
        )

    def restate(self, events: DataFrame) -> None:
        """Overwrite only the date partitions that have late-arriving messages.

        Late counts are replaced rather than incremented, so restatement is idempotent. ``events``
        must therefore contain all late messages for each affected date.
        """
        late_messages = self._messages(events).filter("late")
        counts = late_messages.groupBy(*self.KEY).agg(
            count("*").alias("late_amount"), F.max("received_at").alias("restated_at")
        )
        with intermediates(events.sparkSession):
            late_counts = materialize(counts)
            published = self.table.read().join(late_counts, "update_date", "left_semi")
            combined = published.select(*self.KEY, "first_amount").unionByName(
                late_counts, True
            )
            self._store(
                combined.groupBy(*self.KEY).agg(
                    coalesce(F.sum("first_amount"), lit(0)).alias("first_amount"),
                    coalesce(F.sum("late_amount"), lit(0)).alias("late_amount"),
                    F.max("restated_at").alias("restated_at"),
                )
            )

    def _store(self, counts: DataFrame) -> None:
        gold_df = counts.withColumn(
            "final_amount", col("first_amount") + col("late_amount")
        )
        self.table.replace_partitions(gold_df.hint("rebalance", "update_date"))

    @staticmethod
    def _messages(events: DataFrame) -> DataFrame:
        messages = with_update_ms(events).select(
            "message_id",
            "received_at",
            "plan",
            utc_date(updated_at()).alias("update_date"),
        )
        is_late = utc_date("received_at") > col("update_date")
        return messages.distinct().withColumn("late", is_late)
