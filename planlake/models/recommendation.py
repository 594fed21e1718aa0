"""Plan recommendations for new subscribers."""

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, avg, col, count, get, lit, mode

from planlake.functions.pricing import KNOWN_PLANS
from planlake.functions.times import (
    age_in_years,
    timestamp_literal,
    parse_date,
    utc_date,
)
from planlake.functions.values import floor_div
from planlake.models.training import train_classifier
from planlake.operators.updates import (
    get_first_updates,
    updated_at,
    filter_valid_updates,
)
from planlake.session import materialize

log = logging.getLogger(__name__)

AGE_BAND_YEARS = 3

_PROFILE = ("gender", "state_uf", "payment_method", "payment_term", "subscription_term")


@dataclass(frozen=True)
class RecommendationMetrics:
    """Accuracy of the model and a majority-class baseline on new subscribers with a known plan."""

    n_subscriptions: int
    accuracy: float | None
    commonest_plan_accuracy: float | None


def recommend_plans(events: DataFrame, cutoff: datetime, model_path: str) -> DataFrame:
    """Recommend a plan to each subscriber first seen at or after the cutoff.

    The model is trained on earlier subscribers' initial plans and saved to ``model_path``. Each row
    includes ``suggested_plan`` (null only if there is no training data), ``actual_plan`` and
    ``commonest_plan``, the most frequent plan in the training data.
    """
    plans = lit(list(KNOWN_PLANS))
    age = age_in_years(parse_date("birth_date"), utc_date(timestamp_literal(cutoff)))
    first_updates = materialize(
        get_first_updates(
            filter_valid_updates(events), ["plan", "birth_date", *_PROFILE]
        ).select(
            "uid",
            col("plan").alias("actual_plan"),
            *_PROFILE,
            floor_div(age, AGE_BAND_YEARS).cast("string").alias("age_band"),
            (updated_at() >= timestamp_literal(cutoff)).alias("is_new"),
        )
    )
    training = first_updates.filter(
        ~col("is_new") & col("actual_plan").isin(*KNOWN_PLANS)
    )
    examples = training.withColumn(
        "label", array_position(plans, col("actual_plan")) - 1
    )
    model = train_classifier(examples, [*_PROFILE, "age_band"], model_path)

    new_subscribers = first_updates.filter("is_new")
    if model is None:
        scored = new_subscribers.withColumn("prediction", lit(None))
    else:
        scored = model.transform(new_subscribers)
    return scored.select(
        "uid",
        "actual_plan",
        get(plans, col("prediction").cast("int")).alias("suggested_plan"),
        training.agg(mode("actual_plan", deterministic=True))
        .scalar()
        .alias("commonest_plan"),
    )


def evaluate_recommendations(predictions: DataFrame) -> RecommendationMetrics:
    """Compute and log recommendation accuracy against the plans actually chosen."""
    actual = col("actual_plan")
    summary = predictions.filter(actual.isin(*KNOWN_PLANS)).agg(
        count("*"),
        avg((actual == col("suggested_plan")).cast("int")),
        avg((actual == col("commonest_plan")).cast("int")),
    )
    metrics = RecommendationMetrics(*summary.first())
    log.info("%s", metrics)
    return metrics
