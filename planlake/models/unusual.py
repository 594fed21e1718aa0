"""Anomaly scoring of subscriptions based on the rarity of their field transitions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    col,
    count,
    count_if,
    explode,
    format_string,
    isnotnull,
    isnull,
    lit,
    log2,
    quote,
    struct,
    when,
)

from planlake.operators.ranking import with_rank
from planlake.operators.sequences import with_previous
from planlake.operators.skew import with_group_aggregates
from planlake.operators.updates import UPDATE_ORDER, select_update_columns
from planlake.session import materialize, materialize_with_metrics

TRACKED_FIELDS = ("plan", "status", "payment_method", "payment_term")


def score_subscriptions(events: DataFrame) -> DataFrame:
    """Rank all subscriptions by anomaly score, with rank 1 for the highest score.

    A field's transition from one value to another has a surprisal of ``log2(N / n)`` bits, where
    ``n`` of all ``N`` subscriptions made it at least once. Counting subscriptions keeps a
    high-volume one from skewing the baseline. A transition made ``k`` times is weighted by
    ``1 + log2(k)``, which raises the score of flapping subscriptions. ``score`` is the sum over a
    subscription's transitions, and ``main_change`` is the largest contributor. Ties share a ``rank``.
    """
    is_total = isnull("change")
    counts, (n_subscriptions,) = materialize_with_metrics(
        _count_transitions(events), count_if(is_total)
    )
    transitions = with_group_aggregates(
        counts.filter(~is_total), ["change"], ["uid"], makers=count("*")
    )
    bits = log2(n_subscriptions / col("makers")) * (1 + log2("times"))
    old = quote("change.old")
    new = quote("change.new")
    transition_scores = transitions.select(
        "uid",
        "times",
        # Use integer millibits so the score does not depend on summation order.
        F.round(bits * 1000).cast("bigint").alias("millibits"),
        format_string("%s: %s -> %s", "change.field", old, new).alias("text"),
    )
    message_counts = counts.filter(is_total).select(
        "uid", col("times").alias("n_messages")
    )
    scores = (
        transition_scores.unionByName(message_counts, allowMissingColumns=True)
        .groupBy("uid")
        .agg(
            F.sum("n_messages").alias("n_messages"),
            F.sum("times").alias("n_changes"),
            F.sum("millibits").alias("millibits"),
            F.max(struct("millibits", "text"))["text"].alias("main_change"),
        )
        .fillna(0)
    )
    return with_rank(materialize(scores), "millibits", band_width=1000).select(
        "rank",
        "uid",
        (col("millibits") / 1000).alias("score"),
        "n_messages",
        "n_changes",
        "main_change",
    )


def _count_transitions(events: DataFrame) -> DataFrame:
    """Count each ``change`` per subscription as ``times``; a null change holds the message count."""

    def build_transition(field: str) -> Column:
        old, new = col("previous")[field], col(field)
        transition = struct(
            lit(field).alias("field"), old.alias("old"), new.alias("new")
        )
        return when(isnotnull("previous") & ~old.eqNullSafe(new), transition)

    transitions = array_compact(array(*map(build_transition, TRACKED_FIELDS)))
    return (
        with_previous(
            select_update_columns(events, *TRACKED_FIELDS), "uid", UPDATE_ORDER
        )
        .select("uid", explode(array_append(transitions, lit(None))).alias("change"))
        .groupBy("uid", "change")
        .agg(count("*").alias("times"))
    )
