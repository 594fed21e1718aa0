"""Checks that every fetched record was published, consumed, landed and loaded exactly once."""

from http import HTTPStatus

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lag,
    lit,
    when,
)

from planlake.functions.times import (
    HOUR,
    hour_folder,
    shift_timestamp,
    truncate_timestamp,
)
from planlake.operators.decoding import (
    DECODED,
    classify_responses,
    landing_records,
    filter_record_lines,
    decode_messages,
)
from planlake.operators.schedule import filter_successful_appends
from planlake.operators.sequences import with_previous
from planlake.operators.skew import broadcast_if_small
from planlake.sources.topic import POSITION

_UPDATE_FIELDS = ("uid", "updatedAt")


def response_health(responses: DataFrame, profiles: DataFrame) -> DataFrame:
    """Count API requests per UTC hour by outcome, including how many were publishable.

    ``n_undecoded``, ``n_without_profile`` and ``n_publishable`` add up to ``n_requests``.
    """
    profile_flags = profiles.select("request_id", lit(True).alias("has_profile"))
    is_decoded = col("outcome") == DECODED
    return (
        classify_responses(responses)
        .join(profile_flags, "request_id", "left")
        .groupBy(truncate_timestamp("fetched_at", HOUR).alias("hour_start"))
        .agg(
            count("*").alias("n_requests"),
            count_if(isnull("http_status")).alias("n_timed_out"),
            count_if(col("http_status") >= HTTPStatus.BAD_REQUEST.value).alias(
                "n_refused"
            ),
            count_if(~is_decoded).alias("n_undecoded"),
            count_if(is_decoded & isnull("has_profile")).alias("n_without_profile"),
            count_if(is_decoded & col("has_profile")).alias("n_publishable"),
        )
    )


def reconcile(messages: DataFrame, landing_lines: DataFrame) -> DataFrame:
    """Find updates, keyed by ``uid`` and ``updatedat``, whose topic and landing counts differ."""
    key_columns = ["uid", "updatedat"]
    published = (
        decode_messages(messages, _UPDATE_FIELDS)
        .select(*POSITION, *key_columns)
        .distinct()
    )
    landed = landing_records(landing_lines, _UPDATE_FIELDS)
    combined = published.select(*key_columns, lit(True).alias("in_topic")).union(
        landed.select(*key_columns, lit(False))
    )
    counts = (
        combined.filter(isnotnull("uid") & isnotnull("updatedat"))
        .groupBy(*key_columns)
        .agg(
            count_if("in_topic").alias("n_topic"),
            count_if(~col("in_topic")).alias("n_landing"),
        )
    )
    finding = (
        when(col("n_landing") == 0, "not_landed")
        .when(col("n_topic") == 0, "not_in_topic")
        .otherwise("count_differs")
    )
    return counts.filter(col("n_topic") != col("n_landing")).withColumn(
        "finding", finding
    )


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Find the missing ranges between consumed offsets in each topic partition."""
    offsets = messages.select(*POSITION, "received_at")
    prev_offset = col("previous.message_offset")
    offset = col("message_offset")
    offset_pairs = with_previous(offsets, "partition_no", ["message_offset"])
    return offset_pairs.filter(prev_offset + 1 < offset).select(
        "partition_no",
        (prev_offset + 1).alias("first_missing"),
        (offset - 1).alias("last_missing"),
        (offset - prev_offset - 1).alias("n_missing"),
        col("previous.received_at").alias("received_before"),
        col("received_at").alias("received_after"),
    )


def file_delays(landing_lines: DataFrame) -> DataFrame:
    """Count the files and records that arrived too late for an hourly load, per hour folder.

    A ``late`` file landed after its folder's hour, so a current-hour load misses it. An ``overdue``
    file landed more than an hour after that, so a previous-hour load misses it too.
    """
    files = (
        filter_record_lines(landing_lines)
        .groupBy("hour_folder", "file_name")
        .agg(count("*").alias("n_records"), F.max("landed_at").alias("landed_at"))
    )
    is_late = hour_folder("landed_at") > col("hour_folder")
    is_overdue = hour_folder(shift_timestamp("landed_at", -HOUR)) > col("hour_folder")
    n_records = col("n_records")
    return files.groupBy("hour_folder").agg(
        count("*").alias("n_files"),
        count_if(is_late).alias("n_late_files"),
        F.sum(n_records).alias("n_records"),
        F.sum(when(is_late, n_records).otherwise(0)).alias("n_late_records"),
        F.sum(when(is_overdue, n_records).otherwise(0)).alias("n_overdue_records"),
        F.max("landed_at").alias("last_landed"),
    )


def run_coverage(events: DataFrame, job_runs: DataFrame) -> DataFrame:
    """Count each hour's rows that were loaded by zero, one or multiple append runs of that hour.

    A run loads the rows received before it started. The hour's last two start times are therefore
    enough to classify every row, so events are joined to a single lookup row per hour.
    """
    received_at = col("received_at")
    load_count = (
        when(received_at <= col("start_before"), 2)
        .when(received_at <= col("last_start"), 1)
        .otherwise(0)
    )
    return (
        events.withColumn("hour_start", truncate_timestamp("received_at", HOUR))
        .join(broadcast_if_small(_appends_per_hour(job_runs)), "hour_start", "left")
        .groupBy("hour_start", coalesce("n_runs", lit(0)).alias("n_runs"))
        .agg(
            count("*").alias("n_rows"),
            count_if(load_count == 0).alias("n_missed"),
            count_if(load_count == 1).alias("n_once"),
            count_if(load_count == 2).alias("n_repeated"),
        )
    )


def _appends_per_hour(job_runs: DataFrame) -> DataFrame:
    """Count successful append runs per hour, with the start times of the last two."""
    runs = filter_successful_appends(job_runs).withColumn(
        "hour_start", truncate_timestamp("started_at", HOUR)
    )
    hour_window = Window.partitionBy("hour_start").orderBy("started_at")
    return (
        runs.withColumn("start_before", lag("started_at").over(hour_window))
        .groupBy("hour_start")
        .agg(
            count("*").alias("n_runs"),
            F.max("started_at").alias("last_start"),
            F.max("start_before").alias("start_before"),
        )
    )
