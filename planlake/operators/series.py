"""Gap-filled time series over numbered periods, such as hours, days or weeks.

These operators work on aggregates with one row per key and period, so their size scales with
the time range rather than the event volume.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lead,
    least,
    lit,
    sequence,
    timestamp_micros,
    unix_micros,
    when,
)

from planlake.functions.times import HOUR, to_micros
from planlake.functions.values import floor_div
from planlake.session import materialize


def hourly_volume(events: DataFrame, min_hours: int = 1) -> DataFrame:
    """Count the rows received in each UTC hour of the archive, including empty hours.

    Returns ``hour`` (hours since the epoch), ``hour_start``, ``hours_ago`` (0 for the latest) and
    ``n_rows``. An archive shorter than ``min_hours`` is padded with empty hours at its start.
    """
    hour = floor_div(unix_micros("received_at"), to_micros(HOUR)).alias("hour")
    counts = materialize(events.groupBy(hour).agg(count("*").alias("n_rows")))
    bounds = counts.agg(F.min("hour").alias("first"), F.max("hour").alias("last"))
    first_hour = least("first", col("last") - (min_hours - 1))
    hours = bounds.withColumn("hour", explode(sequence(first_hour, "last")))
    return hours.join(counts, "hour", "left").select(
        "hour",
        timestamp_micros(col("hour") * to_micros(HOUR)).alias("hour_start"),
        (col("last") - col("hour")).alias("hours_ago"),
        coalesce("n_rows", lit(0)).alias("n_rows"),
    )


def running_levels(changes: DataFrame, key: str, last_period: Column) -> DataFrame:
    """Compute ``level``, the running total of ``change`` per key at the end of each ``period``.

    Each key gets a row for every period from its first change through ``last_period``, with a
    ``change`` of 0 for missing periods. Aggregating before forward-filling avoids generating a
    row per subscription and period.
    """
    period = col("period")
    window = Window.partitionBy(key).orderBy("period")
    running_totals = (
        changes.groupBy(key, "period")
        .agg(F.sum("change").alias("change"))
        .withColumn("last_period", last_period)
        .filter(period <= col("last_period"))
        .withColumns(
            {
                "level": F.sum("change").over(window),
                "until": coalesce(lead("period").over(window) - 1, "last_period"),
            }
        )
    )
    return running_totals.withColumn(
        "filled", explode(sequence("period", "until"))
    ).select(
        key,
        col("filled").alias("period"),
        when(col("filled") == period, col("change")).otherwise(0).alias("change"),
        "level",
    )
