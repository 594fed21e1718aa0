"""Feed volume metrics: row counts, anomalies, arrival lag and heavy hitters."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    call_function,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    get,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    pmod,
    sort_array,
    spark_partition_id,
    trunc,
    unix_millis,
    when,
)

from planlake.functions.times import (
    HOUR,
    LANDING_TIMEZONE,
    hour_folder,
    to_micros,
    to_millis,
    shift_timestamp,
    utc_date,
    to_local_micros,
)
from planlake.functions.values import floor_div, alias_columns
from planlake.operators.series import hourly_volume
from planlake.operators.updates import with_update_ms

BASELINE_DAYS = 7
ANOMALY_FACTOR = 3

# The relative rank error of the approximate percentiles is at most 1 / LAG_ACCURACY.
LAG_ACCURACY = 10_000

# Subscriptions with at least 1% of a week's rows must be reported, and those below 0.5% must not.
# The threshold is midway, and the sketch error is far smaller than the margin to either bound.
HEAVY_HITTER_SHARE = 0.0075
HEAVY_HITTER_CANDIDATES = 200
HEAVY_HITTER_SKETCH_SIZE = 10_000


def count_by_folder(events: DataFrame, timezone: str = LANDING_TIMEZONE) -> DataFrame:
    """Return each landing folder's row and message counts, arrival time range and previous folder.

    Rows are grouped by local hour index, so folder names are only formatted after aggregation.
    """

    def local_hour(timestamp: Column | str) -> Column:
        return floor_div(to_local_micros(timestamp, timezone), to_micros(HOUR))

    by_hour = events.groupBy(
        local_hour("received_at"), local_hour(shift_timestamp("received_at", -HOUR))
    )
    first_received = F.min("received_at")
    aggregations = {
        "hour_folder": hour_folder(first_received, timezone),
        "previous_folder": hour_folder(
            shift_timestamp(first_received, -HOUR), timezone
        ),
        "n_rows": count("*"),
        "n_messages": count_distinct("message_id"),
        "first_received": first_received,
        "last_received": F.max("received_at"),
    }
    return by_hour.agg(*alias_columns(aggregations)).select(*aggregations)


def count_rows_per_partition(df: DataFrame) -> DataFrame:
    """Count the rows in each Spark partition. Empty partitions are omitted."""
    return df.groupBy(spark_partition_id().alias("partition")).agg(
        count("*").alias("n_rows")
    )


def detect_volume_anomalies(
    events: DataFrame, factor: int = ANOMALY_FACTOR
) -> DataFrame:
    """Compare each hour's row count with the median for that hour over the previous seven days."""
    baseline_window = (
        Window.partitionBy(pmod("hour", lit(24)))
        .orderBy("hour")
        .rowsBetween(-BASELINE_DAYS, -1)
    )
    prior_counts = sort_array(collect_list("n_rows").over(baseline_window))
    hourly_counts = hourly_volume(events).withColumn("earlier", prior_counts)
    median = when(
        array_size("earlier") == BASELINE_DAYS, get("earlier", BASELINE_DAYS // 2)
    )
    n_rows = col("n_rows")
    baseline = col("usual_rows")
    finding = (
        when(baseline.isNull(), "unknown")
        .when(n_rows > baseline * factor, "spike")
        .when(n_rows * factor < baseline, "drop")
        .otherwise("normal")
    )
    with_baseline = hourly_counts.select(
        "hour_start", "n_rows", median.alias("usual_rows")
    )
    return with_baseline.withColumn("finding", finding)


def arrival_lag(events: DataFrame) -> DataFrame:
    """Summarize update-to-arrival lag per arrival date. Percentiles are approximate."""
    lag_ms = unix_millis("received_at") - col("update_ms")
    daily_stats = (
        with_update_ms(events)
        .groupBy(utc_date("received_at").alias("report_date"))
        .agg(
            count("*").alias("n_rows"),
            count_if(lag_ms > to_millis(HOUR)).alias("n_over_hour"),
            F.max(lag_ms).alias("max_ms"),
            percentile_approx(lag_ms, [0.5, 0.95, 0.99], LAG_ACCURACY).alias(
                "percentiles"
            ),
        )
    )
    names = ("p50_ms", "p95_ms", "p99_ms")
    percentiles = {name: get("percentiles", index) for index, name in enumerate(names)}
    return daily_stats.withColumns(percentiles).drop("percentiles")


def find_heavy_hitters(events: DataFrame) -> DataFrame:
    """Find subscriptions that account for about 1% or more of a week's rows.

    Each task keeps one frequent-items sketch of bounded size per week, so only sketches are
    shuffled rather than per-subscription rows.
    """
    top_k = call_function(
        "approx_top_k",
        col("uid"),
        lit(HEAVY_HITTER_CANDIDATES),
        lit(HEAVY_HITTER_SKETCH_SIZE),
    )
    weekly_stats = (
        events.filter(isnotnull("uid"))
        .groupBy(trunc(utc_date("received_at"), "week").alias("week_start"))
        .agg(count("*").alias("week_rows"), top_k.alias("top"))
    )
    candidates = weekly_stats.select(
        "week_start", "week_rows", inline("top").alias("uid", "est_rows")
    )
    heavy_hitters = candidates.filter(
        col("est_rows") >= col("week_rows") * HEAVY_HITTER_SHARE
    )
    return heavy_hitters.select("week_start", "uid", "week_rows", "est_rows")
