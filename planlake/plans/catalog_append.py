"""The append job: load landing hours into a raw table and their counts into a plans table.

Each hour folder is a separate batch. All batches in a run share one scan and one aggregation,
grouped by folder, so catching up on many hours takes no more Spark jobs than loading one.
"""

import logging
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from planlake.functions.values import checked_int32
from planlake.operators.zones import STATE_GOLD_SCHEMA, count_by_plan
from planlake.schema import RECORD_COLUMNS, record_schema
from planlake.session import cached, create_small_dataframe
from planlake.sources.batches import BatchLog
from planlake.sources.landing import LandingZone
from planlake.sources.warehouse import Table, Warehouse

log = logging.getLogger(__name__)

_LEDGER_SCHEMA = "table_name string, hour_folder string, batch_id bigint"


@dataclass(frozen=True)
class AppendReport:
    """The hours appended by a run and the raw table's resulting row count."""

    hours: list[str]
    raw_rows: int


def get_or_create_raw_table(warehouse: Warehouse) -> Table:
    """Return the raw records table, creating it if it does not exist."""
    return Table(warehouse, "subscriptions", record_schema())


def get_or_create_plans_table(warehouse: Warehouse) -> Table:
    """Return the table of counts per plan and state, creating it if it does not exist."""
    return Table(warehouse, "subscription_plans", STATE_GOLD_SCHEMA)


def count_by_plan_and_state(records: DataFrame, *group_cols: str) -> DataFrame:
    """Count records per plan and state. Evaluation fails if a count overflows int32."""
    counts = count_by_plan(records, "state_uf", *group_cols)
    return counts.withColumn("user_amount", checked_int32("user_amount"))


def append_hours(
    landing: LandingZone, warehouse: Warehouse, hours: Sequence[str] | None = None
) -> AppendReport:
    """Append the given hours (default: all). Not idempotent: reloading an hour duplicates it."""
    hours = landing.hours() if hours is None else sorted(set(hours))
    raw = get_or_create_raw_table(warehouse)
    plans = get_or_create_plans_table(warehouse)
    # List and parse the files once, so both tables get the same input even if more files arrive.
    with cached(landing.read(hours)) as records:
        raw.append(records.select(*RECORD_COLUMNS))
        plans.append(
            count_by_plan_and_state(records, "hour_folder").drop("hour_folder")
        )
    return _build_report(hours, raw)


class ResumableAppend:
    """An idempotent append job that loads each hour exactly once across restarts.

    Each write goes to a batch ID partition, and its hours are then recorded in a ledger. If the
    job fails between these steps, the next run reuses the batch ID and overwrites the uncommitted
    rows instead of duplicating them. The ledger has one row per table and hour.

    An hour is never reprocessed, so load it only after it has ended. Late-arriving files require
    a backfill.
    """

    def __init__(self, warehouse: Warehouse):
        self._spark = warehouse.spark
        raw_schema = record_schema().add("hour_folder", "string")
        plans_schema = f"{STATE_GOLD_SCHEMA}, hour_folder string"
        self.raw = BatchLog(warehouse, "hourly_subscriptions", raw_schema)
        self.plans = BatchLog(warehouse, "hourly_subscription_plans", plans_schema)
        self.ledger = Table(warehouse, "loaded_hours", _LEDGER_SCHEMA)

    def run(
        self, landing: LandingZone, hours: Sequence[str] | None = None
    ) -> AppendReport:
        """Load the given hours (default: all) into each table, skipping those already loaded."""
        hours = landing.hours() if hours is None else hours
        appended_hours = self.append_raw(landing, hours)
        self.append_plans(hours)
        return _build_report(appended_hours, self.raw)

    def append_raw(self, landing: LandingZone, hours: Sequence[str]) -> list[str]:
        """Append records for the hours missing from the raw table and return those hours."""
        return self._append_missing(self.raw, hours, landing.read)

    def append_plans(self, hours: Sequence[str]) -> None:
        """Append counts computed from the raw table, so both tables agree despite late files."""
        raw_batches = self._batches_by_hour(self.raw)

        def build_counts(missing_hours: list[str]) -> DataFrame:
            raw_df = self.raw.read({raw_batches[hour] for hour in missing_hours})
            return count_by_plan_and_state(
                raw_df.filter(col("hour_folder").isin(missing_hours)), "hour_folder"
            )

        self._append_missing(self.plans, raw_batches.keys() & hours, build_counts)

    def loaded(self) -> DataFrame:
        """Return each table's row count and the total ``user_amount`` per hour."""
        raw_counts = (
            self.raw.read().groupBy("hour_folder").agg(count("*").alias("raw_rows"))
        )
        plans_by_hour = self.plans.read().groupBy("hour_folder")
        plan_counts = plans_by_hour.agg(
            count("*").alias("plan_rows"), F.sum("user_amount").alias("user_amount")
        )
        return raw_counts.join(plan_counts, "hour_folder", "full").fillna(0)

    def _batches_by_hour(self, table: BatchLog) -> dict[str, int]:
        entries = self.ledger.read().filter(col("table_name") == table.name)
        return dict(entries.select("hour_folder", "batch_id").collect())

    def _append_missing(
        self,
        table: BatchLog,
        hours: Collection[str],
        build_batch: Callable[[list[str]], DataFrame],
    ) -> list[str]:
        batch_by_hour = self._batches_by_hour(table)
        missing_hours = sorted(set(hours) - batch_by_hour.keys())
        if missing_hours:
            batch_id = max(batch_by_hour.values(), default=-1) + 1
            table.append(build_batch(missing_hours), batch_id)
            base_entry = {"table_name": table.name, "batch_id": batch_id}
            entries = [base_entry | {"hour_folder": hour} for hour in missing_hours]
            self.ledger.append(
                create_small_dataframe(self._spark, entries, _LEDGER_SCHEMA)
            )
        return missing_hours


def _build_report(hours: list[str], raw: Table | BatchLog) -> AppendReport:
    report = AppendReport(hours, raw.read().count())
    log.info(
        "Appended %d hours; %s holds %d rows", len(hours), raw.name, report.raw_rows
    )
    return report
