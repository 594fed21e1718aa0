"""Simulate a gold table schema cutover, injecting a failure at each step that can fail."""

from contextlib import suppress
from functools import reduce

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, raise_error

from planlake.functions.times import utc_date
from planlake.session import materialize
from planlake.sources.published import EvolvableTable
from planlake.sources.warehouse import Warehouse

GOLD = "plans"


def publish_plan_totals(events: DataFrame, warehouse: Warehouse) -> None:
    """Publish gold with its initial schema: ``plan`` and ``amount``."""
    totals = events.groupBy("plan").agg(count("plan").alias("amount"))
    EvolvableTable(warehouse, GOLD).overwrite(totals)


def cut_over_to_daily_counts(events: DataFrame, warehouse: Warehouse) -> None:
    """Migrate gold to counts partitioned by UTC date. Rerunning completes a failed cutover."""
    grouped = events.groupBy(utc_date("received_at").alias("date"), "plan")
    counts = grouped.agg(count("plan").alias("user_amount")).hint("rebalance", "date")
    EvolvableTable(warehouse, GOLD, partition_by=["date"]).overwrite(
        counts, batch="daily counts"
    )


def simulate_cutover_failures(events: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Inject write and view switch failures, then cut over. Return a gold snapshot per step."""

    def reopen_warehouse(warehouse_cls: type[Warehouse] = Warehouse) -> Warehouse:
        location = warehouse.folder.uri
        return warehouse_cls(
            warehouse.spark, warehouse.database, location, warehouse.file_format
        )

    publish_plan_totals(events, warehouse)
    snapshots = [_read_by_name(warehouse, "before")]

    error_col = (
        raise_error("stopped on purpose while writing").cast("string").alias("plan")
    )
    failing_events = events.unionByName(
        warehouse.spark.range(1).select(error_col), True
    )
    with suppress(PySparkException):
        cut_over_to_daily_counts(failing_events, reopen_warehouse())
    snapshots.append(_read_by_name(warehouse, "write_failed"))

    with suppress(InterruptedError):
        cut_over_to_daily_counts(events, reopen_warehouse(_FailOnViewSwitch))
    snapshots.append(_read_by_name(warehouse, "switch_failed"))

    cut_over_to_daily_counts(events, reopen_warehouse())
    return reduce(DataFrame.union, [*snapshots, _read_by_name(warehouse, "after")])


class _FailOnViewSwitch(Warehouse):
    def point_view(self, view: str, query: str) -> None:
        raise InterruptedError("stopped on purpose before the switch")


def _read_by_name(warehouse: Warehouse, phase: str) -> DataFrame:
    """Materialize a snapshot of gold, read by its catalog name. Supports both schemas."""
    gold = warehouse.spark.table(warehouse.full_name(GOLD))
    is_daily = "date" in gold.columns
    return materialize(
        gold.select(
            lit(phase).alias("moment"),
            lit(",".join(sorted(map(str.lower, gold.columns)))).alias("column_names"),
            (col("date") if is_daily else lit(None)).cast("date").alias("date"),
            "plan",
            col("user_amount" if is_daily else "amount").alias("n_counted"),
        )
    )
