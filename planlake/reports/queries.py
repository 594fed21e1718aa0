"""Business reports computed from a dataset's event archive."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from planlake.reports import audience, lifecycle, projection, revenue, switching
from planlake.reports.billing import BillingLedger
from planlake.sources.dataset import read_events
from planlake.sources.versioned import VersionedTable
from planlake.sources.warehouse import Warehouse

REPORT_DATE = date(2024, 5, 1)


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate active subscriptions and revenue by plan, state and gender, with all subtotals."""
    return revenue.active_cube(read_events(spark, data_dir))


def top_plans_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three plans by revenue in each state, with their share of its revenue."""
    return revenue.top_plans(read_events(spark, data_dir))


def payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down subscriptions by payment method and terms, with blocked and cancelled counts."""
    return revenue.payment_breakdown(read_events(spark, data_dir))


def daily_active_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute end-of-day active subscriptions and revenue per plan."""
    return revenue.active_by_day(read_events(spark, data_dir))


def monthly_revenue_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down monthly revenue changes into gains, expansions, contractions and losses."""
    return revenue.monthly_movements(read_events(spark, data_dir))


def monthly_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return monthly charges per subscription, prorated by active time on each plan."""
    ledger = BillingLedger(Warehouse.scratch(spark))
    ledger.bill(read_events(spark, data_dir))
    return ledger.table.read()


def plan_migrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plan changes and classify them as upgrades, downgrades or lateral moves."""
    return switching.migrations(read_events(spark, data_dir))


def trial_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 30-day trial-to-paid conversion by start month and payment method."""
    return switching.trial_conversions(read_events(spark, data_dir))


def plan_mix_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the future plan mix from historical plan transitions."""
    return projection.project_plan_mix(read_events(spark, data_dir))


def status_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time subscriptions spend in a status before each transition."""
    return lifecycle.spell_lengths(read_events(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly cohort retention: the share not cancelled in each subsequent week."""
    return lifecycle.weekly_cohorts(read_events(spark, data_dir))


def subscription_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate subscription survival probability by service level and duration in days."""
    return lifecycle.survival_curves(read_events(spark, data_dir))


def subscription_reactivations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute reactivations and time to reactivation by cancellation month."""
    return lifecycle.reactivations(read_events(spark, data_dir))


def age_gender_profile(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Count subscribers by service level, age band and gender."""
    return audience.count_by_age_and_gender(read_events(spark, data_dir), report_date)


def daily_signups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new subscriptions per state and day, with seven-day and running totals."""
    return audience.signups_by_day(read_events(spark, data_dir))


def approx_distinct_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct subscriptions per service level and state, with subtotals."""
    return audience.estimate_subscriptions(read_events(spark, data_dir))


def approx_rolling_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, weekly and monthly distinct subscriptions from stored daily summaries."""
    summary_table = VersionedTable(Warehouse.scratch(spark), "daily_summaries")
    summary_table.overwrite(audience.daily_summaries(read_events(spark, data_dir)))
    return audience.estimate_rolling_subscriptions(summary_table.read())
