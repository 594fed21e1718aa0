"""The billing ledger: subscription charges prorated by active time on each plan."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    explode,
    greatest,
    least,
    lit,
    sequence,
    timestamp_millis,
    unix_date,
)

from planlake.functions.pricing import MONEY_TYPE, plan_price
from planlake.functions.times import DAY, to_millis
from planlake.operators.sequences import runs
from planlake.operators.updates import (
    ACTIVE,
    UPDATE_ORDER,
    has_status,
    filter_valid_updates,
)
from planlake.reports.periods import MONTHS
from planlake.session import intermediates
from planlake.sources.merged import MergedTable, Split
from planlake.sources.warehouse import Warehouse


class BillingLedger:
    """A table with one charge per subscription, UTC month and plan."""

    def __init__(self, warehouse: Warehouse):
        month_partitioning = Split("month", col("month_start"))
        self.table = MergedTable(
            warehouse, "billing_ledger", ["uid", "month_start"], month_partitioning
        )

    def bill(self, events: DataFrame, month: date | None = None) -> None:
        """Bill the month containing ``month``, or by default the full ``received_at`` range.

        The range includes months without events. Each billed month's partition is overwritten,
        even if it now has no charges, and other months are left untouched.
        """
        months = _single_month_range(month) if month else _archive_month_range(events)
        month_starts = [date(index // 12, index % 12 + 1, 1) for index in months]
        with intermediates(events.sparkSession):
            self.table.replace_parts(monthly_charges(events, months), month_starts)


def monthly_charges(events: DataFrame, months: range) -> DataFrame:
    """Prorate each plan's price by the fraction of the month a subscription was active on it.

    An update is effective until the next one. Each charge is rounded once, half up, to cents using
    integer arithmetic. ``months`` holds indexes from :data:`planlake.reports.periods.MONTHS`.
    """
    updates = filter_valid_updates(events).select(
        "uid", *UPDATE_ORDER, "plan", has_status(ACTIVE).alias("on")
    )
    active_intervals = runs(updates, "uid", UPDATE_ORDER, ["plan", "on"]).filter("on")
    billable_intervals = active_intervals.select(
        "uid",
        "plan",
        greatest("update_ms", _month_start_ms(lit(months.start))).alias("since"),
        least("next.update_ms", _month_start_ms(lit(months.stop))).alias("until"),
    ).filter("since < until")

    start_ms = col("since")
    end_ms = col("until")
    month = col("month")
    first_month, last_month = (
        MONTHS.number(timestamp_millis(ms)) for ms in (start_ms, end_ms - 1)
    )
    overlap_ms = least(end_ms, _month_start_ms(month + 1)) - greatest(
        start_ms, _month_start_ms(month)
    )
    totals = (
        billable_intervals.withColumn(
            "month", explode(sequence(first_month, last_month))
        )
        .groupBy("uid", "month", "plan")
        .agg(F.sum(overlap_ms).alias("active_ms"))
    )
    month_ms = _month_start_ms(month + 1) - _month_start_ms(month)
    numerator = (plan_price() * 100).cast("bigint") * col("active_ms")
    cents = call_function("div", 2 * numerator + month_ms, 2 * month_ms)
    return totals.select(
        "uid",
        MONTHS.start(month).alias("month_start"),
        "plan",
        plan_price().alias("price"),
        "active_ms",
        (cents.cast(MONEY_TYPE) / 100).cast(MONEY_TYPE).alias("charge"),
    )


def _month_start_ms(month: Column) -> Column:
    return unix_date(MONTHS.start(month)).cast("bigint") * to_millis(DAY)


def _single_month_range(day: date) -> range:
    month_index = day.year * 12 + day.month - 1
    return range(month_index, month_index + 1)


def _archive_month_range(events: DataFrame) -> range:
    bounds = (MONTHS.number(agg_fn("received_at")) for agg_fn in (F.min, F.max))
    first_month, last_month = events.agg(*bounds).first()
    return range(0) if first_month is None else range(first_month, last_month + 1)
