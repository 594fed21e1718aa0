"""Streaming views of subscription updates. Late updates are never dropped."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, make_interval, session_window, unix_micros

from planlake.functions.pricing import plan_sla
from planlake.functions.times import (
    HOUR,
    to_micros,
    shift_timestamp,
    truncate_timestamp,
    utc_date,
)
from planlake.operators.updates import (
    BLOCKED,
    CANCELLED,
    has_status,
    get_latest_updates,
    with_update_ms,
    updated_at,
    filter_valid_updates,
)
from planlake.sources.batches import BatchLog
from planlake.sources.merged import Split
from planlake.sources.warehouse import Warehouse
from planlake.streaming.deduplication import deduplicate_rows
from planlake.streaming.job import StreamJob, UpsertJob

SESSION_GAP = timedelta(minutes=30)

_STATE_COLUMNS = ("plan", "sla", "status", "payment_method", "state_uf")


class HourlyPlanWindows(UpsertJob):
    """Counts updates and cancellations per plan and event-time hour, including late data.

    Streaming state is used only to deduplicate messages. The counts are stored in the table and
    incremented with each batch's new messages.
    """

    name = "hourly_plan_windows"
    keys = ("window_start", "plan")

    def split(self) -> Split:
        return Split("window_date", utc_date("window_start"))

    def prepare(self, stream: DataFrame) -> DataFrame:
        messages = with_update_ms(stream).select(
            "message_id",
            truncate_timestamp(updated_at(), HOUR).alias("window_start"),
            "plan",
            has_status(CANCELLED).cast("int").alias("n_cancelled"),
            col("received_at").alias("last_received"),
        )
        deduplicated = deduplicate_rows(messages).drop("message_id")
        return deduplicated.withColumns(
            {"window_end": shift_timestamp("window_start", HOUR), "n_updates": lit(1)}
        )

    def combine(self, df: DataFrame) -> DataFrame:
        return df.groupBy("window_start", "window_end", "plan").agg(
            F.sum("n_updates").alias("n_updates"),
            F.sum("n_cancelled").alias("n_cancelled"),
            F.max("last_received").alias("last_received"),
        )


class CurrentStateUpsert(UpsertJob):
    """Upserts the latest update per subscription, ignoring older updates that arrive late."""

    name = "live_current_state"
    keys = ("uid",)

    def prepare(self, stream: DataFrame) -> DataFrame:
        updates = filter_valid_updates(stream).withColumns(
            {"sla": plan_sla(), "updated_at": updated_at()}
        )
        return updates.select("uid", "message_id", *_STATE_COLUMNS, "updated_at")

    def combine(self, df: DataFrame) -> DataFrame:
        latest = get_latest_updates(
            df, _STATE_COLUMNS, order=("updated_at", "message_id")
        )
        return latest.select(*df.columns)


class CancellationAlerts(StreamJob):
    """Emits one alert per day and status for each blocked or cancelled high-SLA subscription."""

    name = "cancellation_alerts"

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.alerts = BatchLog(
            warehouse, "alerts", "uid string, alert_date date, status string"
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        alert_events = filter_valid_updates(stream).filter(
            has_status(BLOCKED, CANCELLED) & (plan_sla() == "High")
        )
        alert_date = utc_date(updated_at()).alias("alert_date")
        return deduplicate_rows(alert_events.select("uid", alert_date, "status"))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.alerts.append(batch_df, batch_id)


class UpdateSessions(UpsertJob):
    """Groups each subscription's updates into sessions with gaps of at most 30 minutes.

    Single-update sessions are stored too, since a later update may extend or merge them.
    """

    name = "update_bursts"
    keys = ("uid",)

    def prepare(self, stream: DataFrame) -> DataFrame:
        is_blocked = has_status(BLOCKED).alias("blocked")
        messages = filter_valid_updates(stream).select(
            "message_id", "uid", "update_ms", is_blocked
        )
        return deduplicate_rows(messages).select(
            "uid",
            updated_at().alias("burst_start"),
            updated_at().alias("burst_end"),
            lit(1).alias("n_updates"),
            col("blocked").cast("int").alias("n_blocked"),
        )

    def combine(self, df: DataFrame) -> DataFrame:
        """Merge a subscription's sessions that overlap or are at most ``SESSION_GAP`` apart.

        Sessions starting in the same time bucket of that length always merge, so they are
        pre-aggregated before the shuffle. A hot key sends at most 48 rows a day to the session window.
        """
        aggregations = [
            F.min("burst_start").alias("burst_start"),
            F.max("burst_end").alias("burst_end"),
            F.sum("n_updates").alias("n_updates"),
            F.sum("n_blocked").alias("n_blocked"),
        ]
        time_buckets = df.groupBy(
            "uid", truncate_timestamp("burst_start", SESSION_GAP)
        ).agg(*aggregations)
        gap_micros = (
            unix_micros("burst_end")
            - unix_micros("burst_start")
            + to_micros(SESSION_GAP)
        )
        gap = make_interval(secs=gap_micros.cast("decimal(20,0)") / 1_000_000)
        sessions = time_buckets.groupBy("uid", session_window("burst_start", gap)).agg(
            *aggregations
        )
        return sessions.drop("session_window")

    def read(self) -> DataFrame:
        """Return sessions with at least two messages, including open sessions."""
        return super().read().filter(col("n_updates") >= 2)
