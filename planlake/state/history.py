"""Plan and status validity periods (SCD Type 2) for point-in-time queries."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, every, isnull, lit, timestamp_millis

from planlake.operators.sequences import runs
from planlake.operators.updates import updated_at, filter_valid_updates
from planlake.session import intermediates, materialize
from planlake.sources.merged import MergedTable
from planlake.sources.warehouse import Warehouse

TRACKED_COLUMNS = ("plan", "status")

# For updates in the same millisecond, landing records take precedence over archived records.
_ARCHIVE, _LANDING = 0, 1


def build_history(events: DataFrame) -> DataFrame:
    """Build numbered validity periods per subscription, with no gaps, overlaps or empty periods."""
    return _build_validity_periods(_with_precedence(events, _ARCHIVE, "message_id"))


class HistoryTable:
    """A table of validity periods that supports merging arbitrarily late records.

    Storing only the periods is not enough: when a late record splits one, the old values resume at
    the next update, which falls inside the period. The individual updates are therefore stored
    too, and each merge uses them to recompute the periods of only the affected subscriptions.
    """

    COLUMNS = ("uid", "valid_from", "valid_to", *TRACKED_COLUMNS)
    # The JSON fields required by a merge.
    FIELDS = ("uid", "updatedAt", *TRACKED_COLUMNS)

    def __init__(self, warehouse: Warehouse):
        self.periods = MergedTable(warehouse, "subscription_periods", keys=["uid"])
        self.updates = MergedTable(warehouse, "subscription_updates", keys=["uid"])

    def load_archive(self, events: DataFrame) -> None:
        """Ingest archived records, skipping those already loaded."""
        self._take_in(events, _ARCHIVE, "message_id")

    def merge(self, records: DataFrame) -> None:
        """Merge landing records. Idempotent, so it is safe to retry after a partial failure."""
        self._take_in(records, _LANDING, "line_id")

    def _take_in(
        self, records: DataFrame, source_priority: int, sequence_column: str
    ) -> None:
        updates = _with_precedence(records, source_priority, sequence_column)
        with intermediates(updates.sparkSession):
            if self.periods.current():
                incoming = materialize(updates)
                existing = materialize(self.updates.rows_for(incoming))
                self.updates.append(
                    _exclude_known_updates(
                        incoming, existing.filter(col("source") == source_priority)
                    )
                )
                affected = existing.unionByName(incoming)
                self.periods.replace_keys(
                    _build_validity_periods(affected).select(*self.COLUMNS)
                )
            else:
                self.updates.rebuild(_deduplicate(updates))
                self.periods.rebuild(
                    _build_validity_periods(self.updates.read()).select(*self.COLUMNS)
                )


def _deduplicate(updates: DataFrame) -> DataFrame:
    return updates.distinct()


def _exclude_known_updates(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return distinct updates not in ``existing``, using one shuffle (``subtract`` needs two)."""
    combined = incoming.withColumn("is_new", lit(True)).unionByName(
        existing.withColumn("is_new", lit(False))
    )
    flagged = combined.groupBy(*incoming.columns).agg(every("is_new").alias("is_new"))
    return flagged.filter("is_new").drop("is_new")


def _with_precedence(
    records: DataFrame, source_priority: int, sequence_column: str
) -> DataFrame:
    """Select valid updates. Columns after ``update_ms`` break timestamp ties, highest first."""
    return filter_valid_updates(records).select(
        "uid",
        "update_ms",
        lit(source_priority).alias("source"),
        col(sequence_column).alias("sequence"),
        *TRACKED_COLUMNS,
    )


def _build_validity_periods(updates: DataFrame) -> DataFrame:
    return runs(updates, "uid", ["update_ms"], TRACKED_COLUMNS).select(
        "uid",
        col("run_no").alias("period_no"),
        *TRACKED_COLUMNS,
        updated_at().alias("valid_from"),
        timestamp_millis("next.update_ms").alias("valid_to"),
        isnull("next").alias("is_current"),
    )
