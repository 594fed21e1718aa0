"""Current and historical revenue reports, based on list prices."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    desc,
    greatest,
    grouping_id,
    inline,
    isnotnull,
    lit,
    row_number,
    struct,
    try_divide,
    when,
)

from planlake.functions.pricing import MONEY_TYPE, plan_price, sum_money
from planlake.operators.series import running_levels
from planlake.operators.skew import join_on_values
from planlake.operators.updates import (
    ACTIVE,
    BLOCKED,
    CANCELLED,
    archive_bounds,
    has_status,
    get_latest_updates,
    updated_at,
    filter_valid_updates,
)
from planlake.reports.periods import DAYS, MONTHS, get_period_end_states
from planlake.session import materialize

TOP_PLANS = 3


def active_cube(events: DataFrame) -> DataFrame:
    """Build a cube of active subscriptions and revenue over plan, state and gender.

    ``rolled_up`` is the grouping ID bitmask (plan=4, state=2, gender=1), which distinguishes
    subtotals from null values. The cube expands pre-aggregated totals, not subscription rows.
    """
    dimensions = ("plan", "state_uf", "gender")
    return (
        _active_totals(events, *dimensions)
        .cube(*dimensions)
        .agg(
            grouping_id().cast("int").alias("rolled_up"),
            F.sum("n_subscriptions").alias("n_subscriptions"),
            sum_money("revenue").alias("revenue"),
        )
        .select("rolled_up", *dimensions, "n_subscriptions", "revenue")
    )


def top_plans(events: DataFrame, n: int = TOP_PLANS) -> DataFrame:
    """Return the top ``n`` plans by revenue in each state, with their share of its revenue."""
    totals = materialize(
        _active_totals(events, "plan", "state_uf").filter(isnotnull("plan"))
    )
    rank_window = Window.partitionBy("state_uf").orderBy(desc("revenue"), "plan")
    ranked = totals.withColumn("position", row_number().over(rank_window))
    state_totals = totals.groupBy("state_uf").agg(
        F.sum("revenue").cast("double").alias("of_state")
    )
    return join_on_values(
        ranked.filter(col("position") <= n), state_totals, ["state_uf"]
    ).select(
        "state_uf",
        "position",
        "plan",
        "n_subscriptions",
        "revenue",
        try_divide("revenue", "of_state").alias("revenue_share"),
    )


def payment_breakdown(events: DataFrame) -> DataFrame:
    """Aggregate subscriptions by payment method and terms, with status counts and revenue."""
    dimensions = ("payment_method", "payment_term", "subscription_term")
    breakdown = materialize(
        get_latest_updates(
            filter_valid_updates(events), [*dimensions, "plan", "status"]
        )
        .groupBy(*dimensions)
        .agg(
            count("*").alias("n_subscriptions"),
            count_if(has_status(ACTIVE)).alias("n_active"),
            count_if(has_status(BLOCKED)).alias("n_blocked"),
            count_if(has_status(CANCELLED)).alias("n_cancelled"),
            sum_money(_active_price()).alias("active_revenue"),
        )
    )
    grand_total = breakdown.agg(F.sum("n_subscriptions")).scalar()
    return breakdown.withColumn(
        "subscription_share", col("n_subscriptions") / grand_total
    )


def active_by_day(events: DataFrame) -> DataFrame:
    """Compute end-of-day active subscriptions and revenue per plan for each day in the archive.

    On each day with an update, a subscription emits -1 for its previous state and +1 for its new
    one. The running sum of these deltas is the active count, so days without updates need no
    per-subscription rows.
    """
    first_day, last_day = map(DAYS.number, archive_bounds(events))
    day = greatest(DAYS.number(updated_at()), first_day)
    states = get_period_end_states(
        filter_valid_updates(events), day, ["plan", "status"]
    )
    state_deltas = array(
        struct("plan", "status", lit(1).alias("change")),
        struct("previous.plan", "previous.status", lit(-1).alias("change")),
    )
    changes = states.select("period", inline(state_deltas)).filter(has_status(ACTIVE))
    running_totals = running_levels(changes, "plan", last_day)
    return running_totals.filter(col("level") > 0).select(
        DAYS.start(col("period")).alias("report_date"),
        "plan",
        col("level").alias("n_active"),
        (plan_price() * col("level")).cast(MONEY_TYPE).alias("revenue"),
    )


def monthly_movements(events: DataFrame) -> DataFrame:
    """Compute monthly opening, gained, expansion, contraction, lost and closing revenue."""
    first_month, last_month = map(MONTHS.number, archive_bounds(events))
    # Assign updates that predate the archive's first month to the month just before it.
    month = greatest(MONTHS.number(updated_at()), first_month - 1)
    priced_updates = filter_valid_updates(events).withColumn("value", _active_price())
    old_value = coalesce("previous.value", lit(0))
    new_value = col("value")
    movement_type = (
        when(old_value == 0, "gained")
        .when(new_value == 0, "lost")
        .when(new_value > old_value, "expansion")
        .otherwise("contraction")
    )
    changes = get_period_end_states(priced_updates, month, ["value"]).select(
        movement_type.alias("kind"), "period", (new_value - old_value).alias("change")
    )
    # Seed the first month with a zero change so that months without updates still get a row.
    seed_row = events.sparkSession.range(1).select(lit("gained"), first_month, lit(0))
    running_totals = running_levels(changes.union(seed_row), "kind", last_month)

    def sum_movement(kind: str) -> Column:
        return sum_money(when(col("kind") == kind, F.abs("change"))).alias(kind)

    return (
        running_totals.filter(col("period") >= first_month)
        .groupBy(MONTHS.start(col("period")).alias("month_start"))
        .agg(
            sum_money(col("level") - col("change")).alias("opening"),
            *map(sum_movement, ("gained", "expansion", "contraction", "lost")),
            sum_money("level").alias("closing"),
        )
    )


def _active_price() -> Column:
    return when(has_status(ACTIVE), plan_price()).otherwise(0)


def _active_totals(events: DataFrame, *dimensions: str) -> DataFrame:
    active = get_latest_updates(
        filter_valid_updates(events), ["status", *dimensions]
    ).filter(has_status(ACTIVE))
    counts = active.groupBy(*dimensions).agg(count("*").alias("n_subscriptions"))
    return counts.withColumn(
        "revenue", (plan_price() * col("n_subscriptions")).cast(MONEY_TYPE)
    )
