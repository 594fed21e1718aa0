"""Subscriber demographics, signups and distinct subscription counts."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    unix_date,
    when,
    xxhash64,
)

from planlake.functions.pricing import plan_sla
from planlake.functions.times import age_in_years, parse_date, parse_utc_time, utc_date
from planlake.functions.values import floor_to
from planlake.operators.updates import (
    get_first_updates,
    get_latest_updates,
    filter_valid_updates,
)

AGE_BAND_YEARS = 10

# An HLL sketch with 2^14 buckets takes at most 16 KB and has a standard error of 0.8%.
SKETCH_BITS = 14
ROLLING_SPANS = (1, 7, 30)


def count_by_age_and_gender(events: DataFrame, report_date: date) -> DataFrame:
    """Count subscribers by SLA tier, gender and age band, with each group's share of its tier."""
    age = age_in_years(parse_date("birth_date"), lit(report_date))
    counts = (
        get_latest_updates(
            filter_valid_updates(events), ["plan", "gender", "birth_date"]
        )
        .groupBy(
            plan_sla().alias("sla"),
            "gender",
            floor_to(age, AGE_BAND_YEARS).alias("age_band"),
        )
        .agg(count("*").alias("n_subscriptions"))
    )
    sla_total = F.sum("n_subscriptions").over(Window.partitionBy("sla"))
    return counts.withColumn("sla_share", col("n_subscriptions") / sla_total)


def signups_by_day(events: DataFrame) -> DataFrame:
    """Count new subscriptions per state and day, with seven-day and running totals.

    Each subscription is counted once, at its earliest ``createdat`` that parses as a timestamp
    and is not later than the record's ``received_at``.
    """
    parsed = events.withColumn("created_at", parse_utc_time("createdat"))
    valid_events = parsed.filter(
        isnotnull("uid") & (col("created_at") <= col("received_at"))
    )
    daily_signups = (
        get_first_updates(
            valid_events, ["state_uf"], order=("created_at", "message_id")
        )
        .groupBy("state_uf", utc_date("created_at").alias("signup_date"))
        .agg(count("*").alias("n_signups"))
    )
    state_window = Window.partitionBy("state_uf").orderBy(unix_date("signup_date"))
    return daily_signups.withColumns(
        {
            "signups_7d": F.sum("n_signups").over(state_window.rangeBetween(-6, 0)),
            "signups_total": F.sum("n_signups").over(state_window),
        }
    )


def estimate_subscriptions(events: DataFrame) -> DataFrame:
    """Estimate distinct subscriptions per SLA tier and state, per tier, and overall.

    Subtotals merge the finest-grained sketches, so events are scanned once and a subscription
    that appears in multiple groups is counted only once in each rollup.
    """
    sketches = _build_sketches(events, plan_sla().alias("sla"), col("state_uf"))
    rollup_level = when(grouping("sla") == 1, "total").when(
        grouping("state_uf") == 1, "sla"
    )
    return (
        sketches.rollup("sla", "state_uf")
        .agg(
            rollup_level.otherwise("state").alias("level"),
            F.sum("n_rows").alias("n_rows"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("est_subscriptions"),
        )
        .select("level", "sla", "state_uf", "n_rows", "est_subscriptions")
    )


def daily_summaries(events: DataFrame) -> DataFrame:
    """Compute a row count and an HLL sketch of subscriptions per UTC arrival date."""
    return _build_sketches(events, utc_date("received_at").alias("report_date"))


def estimate_rolling_subscriptions(summaries: DataFrame) -> DataFrame:
    """Estimate rolling 1-, 7- and 30-day distinct subscriptions using only the daily summaries."""
    day_offset = col("age")
    exploded = summaries.withColumn(
        "age", explode(lit(list(range(max(ROLLING_SPANS)))))
    )

    def estimate_distinct(days: int) -> Column:
        merged_sketch = hll_union_agg(when(day_offset < days, col("sketch")))
        return hll_sketch_estimate(merged_sketch).alias(f"est_{days}d")

    estimates = exploded.groupBy(
        date_add("report_date", day_offset).alias("report_date")
    ).agg(
        F.sum(when(day_offset == 0, col("n_rows"))).alias("n_rows"),
        *map(estimate_distinct, ROLLING_SPANS),
    )
    return estimates.filter(isnotnull("n_rows"))


def _build_sketches(events: DataFrame, *group_columns: Column) -> DataFrame:
    # Hash the uid because the sketch skips empty strings, and an empty uid must still be counted.
    sketch = hll_sketch_agg(xxhash64("uid"), SKETCH_BITS)
    with_uid = events.filter(isnotnull("uid"))
    return with_uid.groupBy(*group_columns).agg(
        count("*").alias("n_rows"), sketch.alias("sketch")
    )
