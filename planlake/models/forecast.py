"""Hourly record volume forecasting."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, hour, lit, try_divide, weekday

from planlake.functions.times import LANDING_TIMEZONE, to_local_time
from planlake.operators.series import hourly_volume
from planlake.session import materialize

log = logging.getLogger(__name__)

HORIZON_HOURS = 168
# Half-life of the exponentially decaying weights used to estimate the current level.
LEVEL_HALF_LIFE_HOURS = 240


@dataclass(frozen=True)
class ForecastMetrics:
    """Mean absolute error of the forecast and of a historical-mean baseline."""

    error: float | None
    constant_error: float | None


def forecast_volume(events: DataFrame, horizon: int = HORIZON_HOURS) -> DataFrame:
    """Forecast the archive's last ``horizon`` hours from the preceding history.

    The forecast is the recent level multiplied by seasonal factors for the local hour of day and
    weekday. A factor defaults to 1 if the history is too short to estimate it. Each row also
    includes ``actual_rows`` and the historical-mean baseline, ``constant_rows``.
    """
    local_time = to_local_time("hour_start", LANDING_TIMEZONE)
    hourly_counts = materialize(
        hourly_volume(events, min_hours=horizon).withColumns(
            {"hour_of_day": hour(local_time), "weekday": weekday(local_time)}
        )
    )
    is_history = col("hours_ago") >= horizon
    history = hourly_counts.filter(is_history)
    overall_mean = history.agg(avg("n_rows")).scalar()

    def seasonal_factor(season: str) -> Column:
        return coalesce(try_divide(f"{season}_mean", overall_mean), lit(1.0))

    seasonal = hourly_counts
    for season in ("hour_of_day", "weekday"):
        seasonal_means = history.groupBy(season).agg(
            avg("n_rows").alias(f"{season}_mean")
        )
        seasonal = seasonal.join(seasonal_means, season, "left")
    seasonal = seasonal.withColumn(
        "shape", seasonal_factor("hour_of_day") * seasonal_factor("weekday")
    )

    weight = F.pow(0.5, col("hours_ago") / LEVEL_HALF_LIFE_HOURS)
    level = try_divide(F.sum(weight * col("n_rows")), F.sum(weight * col("shape")))
    forecast = seasonal.filter(is_history).agg(level).scalar() * col("shape")
    return seasonal.filter(~is_history).select(
        "hour_start",
        col("n_rows").alias("actual_rows"),
        F.round(coalesce(forecast, lit(0.0)), 3).alias("forecast_rows"),
        coalesce(overall_mean, lit(0.0)).alias("constant_rows"),
    )


def evaluate_forecast(forecast: DataFrame) -> ForecastMetrics:
    """Compute and log error metrics for the output of :func:`forecast_volume`."""
    actual = col("actual_rows")
    mae_exprs = [
        avg(F.abs(actual - col(name))) for name in ("forecast_rows", "constant_rows")
    ]
    metrics = ForecastMetrics(*forecast.agg(*mae_exprs).first())
    log.info("%s", metrics)
    return metrics
