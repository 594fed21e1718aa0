"""Subscription lifecycle reports: status durations, retention, survival and reactivations."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    desc,
    inline,
    isnotnull,
    isnull,
    lit,
    product,
    struct,
    trunc,
    unix_millis,
    when,
)

from planlake.functions.pricing import plan_sla
from planlake.functions.times import DAY, to_millis, utc_date
from planlake.functions.values import floor_div
from planlake.operators.ranking import exact_distribution
from planlake.operators.sequences import runs
from planlake.operators.series import running_levels
from planlake.operators.updates import (
    CANCELLED,
    UPDATE_ORDER,
    archive_end,
    get_first_updates,
    has_status,
    select_update_columns,
    updated_at,
    filter_valid_updates,
)
from planlake.reports.periods import WEEKS, get_period_end_states


def spell_lengths(events: DataFrame) -> DataFrame:
    """Summarize the durations of completed status intervals, by status and next status."""
    updates = select_update_columns(events.filter(isnotnull("status")), "status")
    intervals = runs(updates, "uid", UPDATE_ORDER, ["status"]).filter(isnotnull("next"))
    durations = intervals.select(
        "status",
        col("next.status").alias("next_status"),
        (col("next.update_ms") - col("update_ms")).alias("length_ms"),
    )
    summary = exact_distribution(
        durations,
        ["status", "next_status"],
        "length_ms",
        {"median_ms": 50, "p90_ms": 90},
    )
    return summary.select(
        "status",
        "next_status",
        col("n").alias("n_spells"),
        col("mean").alias("mean_ms"),
        "median_ms",
        "p90_ms",
        col("max").alias("max_ms"),
    )


def weekly_cohorts(events: DataFrame) -> DataFrame:
    """Compute weekly retention (the share not cancelled) for cohorts defined by first-seen week.

    Cohort size and retained count are separate series, each a running sum of weekly deltas.
    """
    flagged = filter_valid_updates(events).withColumn(
        "retained", (~has_status(CANCELLED)).cast("int")
    )
    states = get_period_end_states(flagged, WEEKS.number(updated_at()), ["retained"])

    def build_delta(measure: str, amount: Column) -> Column:
        series = struct(
            col("first_period").alias("cohort"), lit(measure).alias("measure")
        )
        return struct(series.alias("series"), amount.alias("change"))

    measure_deltas = array(
        build_delta("cohort_size", isnull("previous").cast("int")),
        build_delta(
            "n_retained", col("retained") - coalesce("previous.retained", lit(0))
        ),
    )
    deltas = states.select("period", inline(measure_deltas))
    running_totals = running_levels(deltas, "series", WEEKS.number(archive_end(events)))

    def pivot_measure(measure: str) -> Column:
        return F.max(when(col("series.measure") == measure, col("level"))).alias(
            measure
        )

    weekly_counts = running_totals.groupBy(
        WEEKS.start(col("series.cohort")).alias("cohort_week"),
        (col("period") - col("series.cohort")).alias("week_no"),
    ).agg(pivot_measure("cohort_size"), pivot_measure("n_retained"))
    return weekly_counts.withColumn("retention", col("n_retained") / col("cohort_size"))


def survival_curves(events: DataFrame) -> DataFrame:
    """Compute Kaplan-Meier curves of days to first cancellation, per initial SLA tier.

    Subscriptions that never cancelled are right-censored at the end of the archive.
    """
    end_ms = unix_millis(archive_end(events))
    subscriptions = get_first_updates(
        filter_valid_updates(events).filter(col("update_ms") <= end_ms),
        ["plan"],
        cancelled_ms=F.min(when(has_status(CANCELLED), col("update_ms"))),
    )
    duration_ms = coalesce("cancelled_ms", end_ms) - col("update_ms")
    durations = subscriptions.select(
        plan_sla().alias("sla"),
        floor_div(duration_ms, to_millis(DAY)).cast("int").alias("duration_days"),
        "cancelled_ms",
    )
    exit_counts = durations.groupBy("sla", "duration_days").agg(
        count("*").alias("n_ending"), count("cancelled_ms").alias("n_cancelled")
    )
    asc_window = Window.partitionBy("sla").orderBy("duration_days")
    desc_window = Window.partitionBy("sla").orderBy(desc("duration_days"))
    conditional_survival = 1 - col("n_cancelled") / col("n_at_risk")
    return (
        exit_counts.withColumn("n_at_risk", F.sum("n_ending").over(desc_window))
        .filter(col("n_cancelled") > 0)
        .withColumn("survival", product(conditional_survival).over(asc_window))
        .select("sla", "duration_days", "n_at_risk", "n_cancelled", "survival")
    )


def reactivations(events: DataFrame) -> DataFrame:
    """Count cancellations per UTC month and how many of them were later reactivated.

    Consecutive cancelled updates count as one cancellation. The first subsequent update with any
    other status is the reactivation.
    """
    flagged = events.filter(isnotnull("status")).withColumn(
        "cancelled", has_status(CANCELLED)
    )
    intervals = runs(
        select_update_columns(flagged, "cancelled"), "uid", UPDATE_ORDER, ["cancelled"]
    )
    inactive_ms = col("next.update_ms") - col("update_ms")
    return (
        intervals.filter("cancelled")
        .groupBy(trunc(utc_date(updated_at()), "month").alias("cancelled_month"))
        .agg(
            count("*").alias("n_cancellations"),
            count(inactive_ms).alias("n_returns"),
            (count(inactive_ms) / count("*")).alias("return_rate"),
            (avg(inactive_ms) / to_millis(DAY)).alias("mean_days_away"),
        )
    )
