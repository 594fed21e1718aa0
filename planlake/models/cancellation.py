"""Churn prediction: the probability that an active subscription is cancelled within 30 days."""

import logging
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    count,
    inline,
    least,
    lit,
    struct,
    timestamp_millis,
    unix_millis,
    when,
)

from planlake.functions.times import (
    DAY,
    age_in_years,
    timestamp_literal,
    to_millis,
    parse_date,
    utc_date,
)
from planlake.functions.values import floor_div, alias_columns
from planlake.models.training import train_classifier
from planlake.operators.updates import (
    ACTIVE,
    BLOCKED,
    CANCELLED,
    UPDATE_ORDER,
    has_status,
    filter_valid_updates,
)
from planlake.session import materialize

log = logging.getLogger(__name__)

HORIZON = timedelta(days=30)
# Number of earlier cutoffs used for training, spaced one horizon apart.
N_TRAINING_CUTOFFS = 2
AGE_BAND_YEARS = 15

_CONTRACT_FEATURES = ("plan", "payment_method", "payment_term", "subscription_term")
_FEATURES = (
    *_CONTRACT_FEATURES,
    "age_band",
    "tenure_band",
    "idle_band",
    "was_blocked",
    "was_cancelled",
)


@dataclass(frozen=True)
class RiskMetrics:
    """Metrics comparing predicted risk with actual outcomes. Undefined metrics are ``None``."""

    n_subscriptions: int
    mean_risk: float | None
    cancellation_rate: float | None
    area_under_roc: float | None


def score_risk(events: DataFrame, cutoff: datetime, model_path: str) -> DataFrame:
    """Predict the cancellation ``risk`` of each subscription that is active at the cutoff.

    The model is saved to ``model_path``. To prevent data leakage, it is trained on earlier cutoffs
    whose horizons end by this one. The returned ``label`` is the actual outcome and is only for
    :func:`evaluate_risk`. Without training data, no cancellations are observed and every risk is 0.
    """
    snapshots = materialize(_build_feature_snapshots(events, cutoff))
    current_snapshot = snapshots.filter(col("cuts_ago") == 0)
    model = train_classifier(
        snapshots.filter(col("cuts_ago") > 0), _FEATURES, model_path
    )
    if model is None:
        return current_snapshot.select("uid", "plan", lit(0.0).alias("risk"), "label")
    # Round off floating-point noise caused by the summation order across tasks.
    risk = F.round(1 - vector_to_array(col("probability"))[0], 4)
    return model.transform(current_snapshot).select(
        "uid", "plan", risk.alias("risk"), "label"
    )


def evaluate_risk(scored: DataFrame) -> RiskMetrics:
    """Evaluate risk scores against actual cancellations after the cutoff and log the metrics."""
    n, mean_risk, rate = scored.agg(count("*"), avg("risk"), avg("label")).first()
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="risk")
    auc = evaluator.evaluate(scored) if n and 0 < rate < 1 else None
    metrics = RiskMetrics(n, mean_risk, rate, auc)
    log.info("%s", metrics)
    return metrics


def _build_feature_snapshots(events: DataFrame, cutoff: datetime) -> DataFrame:
    """Build each subscription's features and label for every cutoff at which it was active."""
    cutoff_aggs = array(
        *(_aggregate_at_cutoff(cutoff, lag) for lag in range(N_TRAINING_CUTOFFS + 1))
    )
    subscriptions = (
        filter_valid_updates(events).groupBy("uid").agg(cutoff_aggs.alias("at_cuts"))
    )
    snapshots = subscriptions.select("uid", inline("at_cuts")).select("*", "last.*")
    cutoff_ms = col("cut_ms")
    age = age_in_years(parse_date("birth_date"), utc_date(timestamp_millis(cutoff_ms)))
    derived_features = {
        "age_band": floor_div(age, AGE_BAND_YEARS),
        "tenure_band": _fortnight_band(cutoff_ms - col("first_ms")),
        "idle_band": _fortnight_band(cutoff_ms - col("update_ms")),
        "was_blocked": col("was_blocked"),
        "was_cancelled": col("was_cancelled"),
    }
    return snapshots.filter(has_status(ACTIVE)).select(
        "uid",
        "cuts_ago",
        *_CONTRACT_FEATURES,
        *alias_columns(
            {name: value.cast("string") for name, value in derived_features.items()}
        ),
        col("cancels").cast("double").alias("label"),
    )


def _aggregate_at_cutoff(cutoff: datetime, lag: int) -> Column:
    """Aggregate updates into point-in-time state and outcome, ``lag`` horizons before ``cutoff``."""
    update_ms = col("update_ms")
    cutoff_ms = unix_millis(timestamp_literal(cutoff)) - lag * to_millis(HORIZON)
    before_cutoff = update_ms < cutoff_ms
    in_horizon = ~before_cutoff & (update_ms < cutoff_ms + to_millis(HORIZON))
    state = struct(*UPDATE_ORDER, "status", "birth_date", *_CONTRACT_FEATURES)
    return struct(
        lit(lag).alias("cuts_ago"),
        cutoff_ms.alias("cut_ms"),
        F.max(when(before_cutoff, state)).alias("last"),
        F.min(update_ms).alias("first_ms"),
        bool_or(before_cutoff & has_status(BLOCKED)).alias("was_blocked"),
        bool_or(before_cutoff & has_status(CANCELLED)).alias("was_cancelled"),
        bool_or(in_horizon & has_status(CANCELLED)).alias("cancels"),
    )


def _fortnight_band(duration_ms: Column) -> Column:
    """Bucket a duration into 14-day bands, capped at 2 so early and late cutoffs share bands."""
    return least(floor_div(duration_ms, to_millis(14 * DAY)), lit(2))
