"""K-means segmentation of subscriptions by price, activity and observed lifetime."""

import logging

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    count_distinct,
    lit,
    ln,
    struct,
    when,
)

from planlake.functions.pricing import plan_price
from planlake.functions.times import DAY, to_millis
from planlake.functions.values import floor_div
from planlake.models.training import build_weighted_samples
from planlake.operators.updates import get_latest_updates, filter_valid_updates
from planlake.session import create_small_dataframe

log = logging.getLogger(__name__)

NUM_SEGMENTS = 5
# Run k-means once per seed and keep the model with the lowest training cost.
SEEDS = (1, 2, 3)
MAX_ITERATIONS = 40
# K-means has converged when no centroid moves by more than this many standard deviations.
TOLERANCE = 0.005

MODEL_SCHEMA = (
    "segment int, centre array<double>, mean array<double>, scale array<double>"
)

_FEATURE_COLUMNS = ("price", "n_messages", "span_days")


def build_subscription_features(events: DataFrame) -> DataFrame:
    """Return each subscription's current price, distinct message count and days observed."""
    latest = get_latest_updates(
        filter_valid_updates(events),
        ["plan"],
        n_messages=count_distinct("message_id"),
        first_ms=F.min("update_ms"),
    )
    span = floor_div(col("update_ms") - col("first_ms"), to_millis(DAY)).cast("int")
    return latest.select(
        "uid", plan_price().alias("price"), "n_messages", span.alias("span_days")
    )


def fit_segments(subscriptions: DataFrame, k: int = NUM_SEGMENTS) -> DataFrame:
    """Fit k-means and return one row per segment with its centroid and the scaling parameters."""
    spark = subscriptions.sparkSession
    samples = build_weighted_samples(subscriptions, _FEATURE_COLUMNS)
    if samples.n_cases == 0:
        return create_small_dataframe(spark, [], MODEL_SCHEMA)
    mean, scale = _compute_scaling_params(samples.rows)
    if samples.n_cases == 1:
        # K-means cannot initialise from a single sample, which standardises to the origin.
        centroids = [[0.0] * len(mean)]
    else:
        centroids = _fit_best_centroids(samples.rows, mean, scale, k)
    segments = [
        {"segment": segment_id, "centre": centroid, "mean": mean, "scale": scale}
        for segment_id, centroid in enumerate(sorted(centroids))
    ]
    return create_small_dataframe(spark, segments, MODEL_SCHEMA)


def assign_segments(subscriptions: DataFrame, model: DataFrame) -> DataFrame:
    """Add the ``segment`` with the nearest centroid, using a model from :func:`fit_segments`."""

    def distance_to(segment: Row) -> Column:
        features = _standardise_features(segment.mean, segment.scale)
        squared_distance = sum(
            (value - centre) ** 2 for value, centre in zip(features, segment.centre)
        )
        return struct(
            squared_distance.alias("squares"), lit(segment.segment).alias("segment")
        )

    distances = [distance_to(segment) for segment in model.collect()]
    nearest = array_min(array(*distances))["segment"] if distances else lit(None)
    return subscriptions.withColumn("segment", nearest.cast("int"))


def _fit_best_centroids(
    samples: DataFrame, mean: list[float], scale: list[float], k: int
) -> list[list[float]]:
    features = samples.withColumn(
        "features", array_to_vector(array(*_standardise_features(mean, scale)))
    )
    k_means = KMeans(k=k, weightCol="weight", maxIter=MAX_ITERATIONS, tol=TOLERANCE)
    models = [k_means.fit(features, {k_means.seed: seed}) for seed in SEEDS]
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    if best_model.summary.numIter >= MAX_ITERATIONS:
        log.warning(
            "The search for segments stopped at its limit of %d iterations",
            MAX_ITERATIONS,
        )
    return [centroid.tolist() for centroid in best_model.clusterCenters()]


def _feature_exprs() -> list[Column]:
    return [
        col("price").cast("double"),
        ln("n_messages"),
        col("span_days").cast("double"),
    ]


def _standardise_features(mean: list[float], scale: list[float]) -> list[Column]:
    return [(value - m) * s for value, m, s in zip(_feature_exprs(), mean, scale)]


def _compute_scaling_params(samples: DataFrame) -> tuple[list[float], list[float]]:
    """Return each feature's mean and unit-variance scale factor (0 for constant features)."""

    def weighted_mean(value: Column) -> Column:
        return F.sum(value * col("weight")) / F.sum("weight")

    mean = list(samples.agg(*map(weighted_mean, _feature_exprs())).first())
    scale_exprs = [
        when(
            F.min(value) < F.max(value), weighted_mean((value - m) ** 2) ** -0.5
        ).otherwise(0.0)
        for value, m in zip(_feature_exprs(), mean)
    ]
    return mean, list(samples.agg(*scale_exprs).first())
