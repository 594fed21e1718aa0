"""Period-end subscription state by UTC day, week or month."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_from_unix_date,
    lag,
    lit,
    make_date,
    struct,
    unix_date,
    year,
)

from planlake.functions.times import utc_date
from planlake.functions.values import floor_div
from planlake.operators.updates import get_latest_updates

# The Unix epoch fell on a Thursday.
_EPOCH_WEEKDAY = 3


@dataclass(frozen=True)
class Calendar:
    """Indexes consecutive periods.

    ``number`` maps a timestamp to its period index, and ``start`` maps an index to its start date.
    """

    number: Callable[[Column], Column]
    start: Callable[[Column], Column]


DAYS = Calendar(
    number=lambda ts: unix_date(utc_date(ts)),
    start=date_from_unix_date,
)
WEEKS = Calendar(
    number=lambda ts: floor_div(DAYS.number(ts) + _EPOCH_WEEKDAY, 7).cast("int"),
    start=lambda week: date_from_unix_date(week * 7 - _EPOCH_WEEKDAY),
)
MONTHS = Calendar(
    number=lambda ts: year(utc_date(ts)) * 12 + F.month(utc_date(ts)) - 1,
    start=lambda month: make_date(
        floor_div(month, 12).cast("int"), month % 12 + 1, lit(1)
    ),
)


def get_period_end_states(
    updates: DataFrame, period: Column, columns: Sequence[str]
) -> DataFrame:
    """Return each subscription's latest update in every ``period`` in which it was updated.

    ``previous`` holds the column values from before that period (null for the first), and
    ``first_period`` is the subscription's earliest period. Updates are reduced to one per period
    before the window, so even a hot key's window partition has at most one row per period.
    """
    end_states = get_latest_updates(
        updates.withColumn("period", period), columns, per=("uid", "period")
    )
    uid_window = Window.partitionBy("uid").orderBy("period")
    return end_states.withColumns(
        {
            "previous": lag(struct(*columns)).over(uid_window),
            "first_period": F.min("period").over(uid_window),
        }
    )
