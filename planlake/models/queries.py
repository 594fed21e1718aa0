"""Model training and scoring jobs for the event archive in a dataset directory."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from planlake.models import cancellation, forecast, recommendation, segments, unusual
from planlake.session import materialize, compute_with_cleanup, scratch_path
from planlake.sources.dataset import read_events
from planlake.sources.versioned import VersionedTable
from planlake.sources.warehouse import Warehouse

CUTOFF = datetime(2024, 4, 1, tzinfo=UTC)


def cancellation_risk(
    spark: SparkSession, data_dir: str, cut: datetime = CUTOFF
) -> DataFrame:
    """Predict the 30-day cancellation probability of each subscription active at the cutoff."""
    events = read_events(spark, data_dir)
    model_path = scratch_path(spark, "model")
    scored = compute_with_cleanup(
        spark, lambda: cancellation.score_risk(events, cut, model_path)
    )
    cancellation.evaluate_risk(scored)
    return scored.select("uid", "plan", "risk")


def plan_recommendation(
    spark: SparkSession, data_dir: str, cut: datetime = CUTOFF
) -> DataFrame:
    """Recommend a plan to each new subscriber based on age, gender, state and payment options."""
    events = read_events(spark, data_dir)
    model_path = scratch_path(spark, "model")
    predictions = compute_with_cleanup(
        spark, lambda: recommendation.recommend_plans(events, cut, model_path)
    )
    recommendation.evaluate_recommendations(predictions)
    return predictions.select("uid", "actual_plan", "suggested_plan")


def subscription_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster subscriptions into five segments by price, activity and observed lifetime."""
    model_table = VersionedTable(Warehouse.scratch(spark), "segment_model")

    def fit_and_assign() -> DataFrame:
        subscriptions = materialize(
            segments.build_subscription_features(read_events(spark, data_dir))
        )
        model_table.overwrite(segments.fit_segments(subscriptions))
        return segments.assign_segments(subscriptions, model_table.read())

    return compute_with_cleanup(spark, fit_and_assign)


def hourly_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the last week's hourly volume from earlier weeks and return it with the actuals."""
    predictions = compute_with_cleanup(
        spark, lambda: forecast.forecast_volume(read_events(spark, data_dir))
    )
    forecast.evaluate_forecast(predictions)
    return predictions.select("hour_start", "actual_rows", "forecast_rows")


def unusual_subscription_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank subscriptions by how anomalous their changes are, for abuse and fault investigation."""
    return compute_with_cleanup(
        spark, lambda: unusual.score_subscriptions(read_events(spark, data_dir))
    )
