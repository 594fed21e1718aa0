"""The current state of every subscription."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    isnotnull,
    isnull,
    lit,
    struct,
    timestamp_millis,
    when,
)

from planlake.functions.pricing import plan_price, plan_sla
from planlake.operators.updates import (
    UPDATE_ORDER,
    get_latest_updates,
    updated_at,
    filter_valid_updates,
)
from planlake.session import cached
from planlake.sources.merged import MergedTable
from planlake.sources.warehouse import Warehouse

STATE_COLUMNS = ("id", "plan", "status", "payment_method", "state_uf")
TRACKED_COLUMNS = ("plan", "status", "state_uf")


def current_state(events: DataFrame) -> DataFrame:
    """Return each subscription's latest update with its price, SLA and distinct message count."""
    latest = get_latest_updates(
        filter_valid_updates(events),
        STATE_COLUMNS,
        n_messages=count_distinct("message_id"),
    )
    return latest.select(
        "uid",
        "message_id",
        *STATE_COLUMNS,
        plan_price().alias("price"),
        plan_sla().alias("sla"),
        updated_at().alias("updated_at"),
        "n_messages",
    )


class CurrentStateTable:
    """A table with one row per subscription. ``action`` records the row's last merge action."""

    # The JSON fields required by a merge.
    FIELDS = ("uid", "updatedAt", "id", "plan", "status", "payment_method", "state_UF")

    def __init__(self, warehouse: Warehouse):
        self.table = MergedTable(warehouse, "current_state", keys=["uid"])

    def rebuild(self, events: DataFrame) -> None:
        """Rebuild the table from the event archive."""
        self.table.rebuild(
            _get_latest_state(events, UPDATE_ORDER).withColumn("action", lit("kept"))
        )

    def merge(self, records: DataFrame) -> None:
        """Upsert landing records, inserting new subscriptions and applying newer updates.

        Stale and duplicate records are ignored, and only buckets with changes are rewritten.
        Both sides of the join have one row per subscription, so there is no skew.
        """
        with cached(_get_latest_state(records, ("update_ms", "line_id"))) as incoming:
            existing = self.table.rows_for(incoming).selectExpr(
                "uid", "updated_at AS known_at"
            )
            action = (
                when(isnull("known_at"), "inserted")
                .when(col("updated_at") > col("known_at"), "updated")
                .alias("action")
            )
            classified = incoming.join(existing, "uid", "left").select(
                *incoming.columns, action
            )
            self.table.replace_keys(classified.filter(isnotnull("action")))


def get_changes_since(events: DataFrame, cutoff: Column) -> DataFrame:
    """Return subscriptions added, or changed in a tracked column, since a ``received_at`` cutoff.

    One aggregation computes both states, so the archive is read and shuffled only once.
    """
    state = struct(*UPDATE_ORDER, struct(*TRACKED_COLUMNS).alias("watched"))
    states = (
        filter_valid_updates(events)
        .withColumn("known", col("received_at") <= cutoff)
        .groupBy("uid")
        .agg(F.max(when(col("known"), state)).alias("old"), F.max(state).alias("new"))
    )
    changed = states.filter(~col("old.watched").eqNullSafe(col("new.watched")))
    return changed.select(
        "uid",
        when(isnull("old"), "insert").otherwise("update").alias("change_type"),
        *(
            col(f"{side}.watched.{column}").alias(f"{side}_{column}")
            for column in TRACKED_COLUMNS
            for side in ("old", "new")
        ),
        timestamp_millis("new.update_ms").alias("updated_at"),
    )


def _get_latest_state(records: DataFrame, order_by: Sequence[str]) -> DataFrame:
    latest = get_latest_updates(
        filter_valid_updates(records), STATE_COLUMNS, order=order_by
    )
    return latest.select("uid", *STATE_COLUMNS, updated_at().alias("updated_at"))
