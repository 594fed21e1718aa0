"""Matching of API responses to user profiles by request ID, before a record is published."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull, unix_micros, when

from planlake.functions.times import to_micros
from planlake.streaming.job import UpsertJob

PAIRING_TOLERANCE = timedelta(minutes=10)

_RESPONSE_COLUMNS = ("fetched_at", "http_status")
_PROFILE_COLUMNS = ("captured_at", "user_name", "state_uf")


def union_responses_and_profiles(
    responses: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Union responses and profiles into one stream, filling missing columns with nulls."""
    return responses.select("request_id", *_RESPONSE_COLUMNS).unionByName(
        profiles.select("request_id", *_PROFILE_COLUMNS), allowMissingColumns=True
    )


class ResponseProfileMatch(UpsertJob):
    """Upserts one outcome per request from the output of :func:`union_responses_and_profiles`.

    An unmatched row is stored immediately as ``no_profile`` or ``no_response``, and becomes
    ``paired`` or ``late`` when its match arrives. A watermarked join could not wait indefinitely.
    """

    name = "request_outcomes"
    keys = ("request_id",)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return _with_outcome(stream)

    def combine(self, df: DataFrame) -> DataFrame:
        """Merge rows per request. ``max`` is safe as each has at most one response and profile."""
        aggregations = (
            F.max(name).alias(name) for name in (*_RESPONSE_COLUMNS, *_PROFILE_COLUMNS)
        )
        return _with_outcome(df.groupBy("request_id").agg(*aggregations))


def _with_outcome(requests: DataFrame) -> DataFrame:
    gap_micros = F.abs(unix_micros("captured_at") - unix_micros("fetched_at"))
    outcome = (
        when(isnull("captured_at"), "no_profile")
        .when(isnull("fetched_at"), "no_response")
        .when(gap_micros <= to_micros(PAIRING_TOLERANCE), "paired")
        .otherwise("late")
    )
    return requests.select(
        "request_id", outcome.alias("outcome"), *_RESPONSE_COLUMNS, *_PROFILE_COLUMNS
    )
