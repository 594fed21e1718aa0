"""The producer: join service responses with user profiles and publish them to the topic."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, count

from planlake.functions.text import replace_line_breaks
from planlake.functions.times import round_to_epoch_millis, format_utc_time
from planlake.operators.decoding import DECODED, decode_responses
from planlake.schema import SERVICE_FIELDS
from planlake.sources.topic import Topic, to_messages

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class PublishReport:
    """Counts of published responses and of those skipped for a missing subscription or profile."""

    published: int
    without_message: int


def build_records(responses: DataFrame, profiles: DataFrame) -> DataFrame:
    """Build one record per response with a subscription and a profile, joined on ``request_id``."""
    decoded = decode_responses(responses).filter(col("outcome") == DECODED)
    subscriptions = decoded.select(
        "request_id",
        *SERVICE_FIELDS,
        round_to_epoch_millis("fetched_at").cast("string").alias("updatedat"),
    )
    users = profiles.select(
        "request_id",
        "user_name",
        "gender",
        "state_uf",
        col("birth_date").cast("string").alias("birth_date"),
        replace_line_breaks("address").alias("address"),
        format_utc_time("created_at").alias("createdat"),
    )
    return subscriptions.join(users, "request_id")


def publish_responses(
    responses: DataFrame, profiles: DataFrame, topic: Topic
) -> PublishReport:
    """Publish the records from :func:`build_records`, using ``request_id`` as the trace ID."""
    observation = Observation()
    messages = to_messages(build_records(responses, profiles), trace="request_id")
    topic.send(messages.observe(observation, count("*").alias("messages")))
    n_published = observation.get["messages"]
    report = PublishReport(n_published, without_message=responses.count() - n_published)
    log.info(
        "Published %d messages; %d responses gave none",
        n_published,
        report.without_message,
    )
    return report


def replay_archive(events: DataFrame, topic: Topic) -> None:
    """Deduplicate and republish archived messages, using ``message_id`` as the trace ID."""
    topic.send(to_messages(events.drop("received_at").distinct(), trace="message_id"))
