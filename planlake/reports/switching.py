"""Plan migration and trial conversion reports."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    isnotnull,
    struct,
    timestamp_millis,
    trunc,
    when,
)

from planlake.functions.pricing import PAID_PLANS, PRICE_TYPE, TRIAL_PLAN, plan_price
from planlake.functions.times import HOUR, to_millis, utc_date
from planlake.operators.sequences import with_previous
from planlake.operators.skew import with_group_aggregates
from planlake.operators.updates import (
    ACTIVE,
    UPDATE_ORDER,
    has_status,
    select_update_columns,
)

CONVERSION_WINDOW = timedelta(days=30)


def migrations(events: DataFrame) -> DataFrame:
    """Count transitions between plan names, with the price change and its direction."""
    updates = select_update_columns(events.filter(isnotnull("plan")), "plan")
    transitions = (
        with_previous(updates, "uid", UPDATE_ORDER)
        .filter(col("previous.plan") != col("plan"))
        .groupBy(col("previous.plan").alias("from_plan"), col("plan").alias("to_plan"))
        .agg(
            count("*").alias("n_moves"), count_distinct("uid").alias("n_subscriptions")
        )
    )
    change = (plan_price("to_plan") - plan_price("from_plan")).cast(PRICE_TYPE)
    direction = (
        when(change > 0, "upgrade").when(change < 0, "downgrade").otherwise("lateral")
    )
    return transitions.withColumns({"price_change": change, "direction": direction})


def trial_conversions(
    events: DataFrame, window: timedelta = CONVERSION_WINDOW
) -> DataFrame:
    """Compute trial conversion rate and mean time to convert by start month and payment method.

    A trial converts if it becomes an active paid subscription within ``window``.
    """
    is_trial = col("plan") == TRIAL_PLAN
    is_paying = has_status(ACTIVE) & col("plan").isin(*PAID_PLANS)
    funnel_events = events.filter(is_trial | is_paying).withColumn("is_trial", is_trial)
    update = struct(*UPDATE_ORDER, "payment_method")
    with_trial_start = with_group_aggregates(
        select_update_columns(funnel_events, "is_trial", "payment_method").distinct(),
        keys=["uid"],
        spread=["message_id"],
        having=isnotnull("start"),
        start=F.min(when(col("is_trial"), update)),
    )
    elapsed_ms = col("update_ms") - col("start.update_ms")
    is_conversion = (
        ~col("is_trial") & (update > col("start")) & (elapsed_ms <= to_millis(window))
    )
    trials = with_trial_start.groupBy("uid", "start").agg(
        F.min(when(is_conversion, elapsed_ms)).alias("wait_ms")
    )
    return trials.groupBy(
        trunc(utc_date(timestamp_millis("start.update_ms")), "month").alias(
            "trial_month"
        ),
        col("start.payment_method").alias("payment_method"),
    ).agg(
        count("*").alias("n_trials"),
        count("wait_ms").alias("n_converted"),
        (count("wait_ms") / count("*")).alias("conversion_rate"),
        (avg("wait_ms") / to_millis(HOUR)).alias("mean_hours"),
    )
