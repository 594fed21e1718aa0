"""Filters for hourly load runs in the scheduler log."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col


def filter_successful_appends(job_runs: DataFrame) -> DataFrame:
    """Return successful append job runs. Each read its hourly folder as of the run's start time."""
    return job_runs.filter(
        (col("job_name") == "append") & (col("outcome") == "succeeded")
    )
