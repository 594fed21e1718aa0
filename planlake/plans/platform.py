"""The end-to-end pipeline, from service responses to the gold tables of both load jobs."""

import logging
import uuid
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from planlake.functions.times import hour_folder
from planlake.operators.skew import join_on_values
from planlake.operators.zones import lowercase_columns
from planlake.plans.catalog_append import append_hours, get_or_create_plans_table
from planlake.plans.medallion import Medallion
from planlake.plans.publishing import publish_responses
from planlake.sources.landing import LandingZone
from planlake.sources.topic import FolderTopic, from_messages
from planlake.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_TOPIC, _LANDING = "topic", "landing"


class TotalsMismatchError(RuntimeError):
    """Raised when the overwrite and append jobs produce different totals for a plan."""


@dataclass(frozen=True)
class PlatformReport:
    """Row counts per stage, in pipeline order."""

    row_counts: dict[str, int]


def run_platform(
    responses: DataFrame, profiles: DataFrame, warehouse: Warehouse, run_time: datetime
) -> PlatformReport:
    """Publish, land and load all data in a new warehouse, then reconcile both jobs' totals."""
    if warehouse.folder.exists(_TOPIC):
        raise FileExistsError(f"{warehouse.folder.uri} already holds a run")
    topic = FolderTopic(warehouse.folder.path(_TOPIC))
    landing = LandingZone(warehouse.spark, warehouse.folder.path(_LANDING))

    publish_report = publish_responses(responses, profiles, topic)
    hours = responses.select(
        "request_id", hour_folder("fetched_at").alias("hour_folder")
    )
    messages = from_messages(topic.read(warehouse.spark), "request_id").join(
        hours, "request_id"
    )
    lines = messages.withColumnRenamed("message", "line_text").hint(
        "rebalance", "hour_folder"
    )
    landing.write_lines(lines, f"messages-{uuid.uuid4().hex[:12]}")
    medallion_report = Medallion(warehouse).run(landing, run_time)
    append_report = append_hours(landing, warehouse)

    check_totals(warehouse)
    report = PlatformReport(
        {
            "responses": publish_report.published + publish_report.without_message,
            "messages": publish_report.published,
            **medallion_report.row_counts,
            "raw": append_report.raw_rows,
            "plans": get_or_create_plans_table(warehouse).read().count(),
        }
    )
    log.info("Rows per stage: %s", report.row_counts)
    return report


def check_totals(warehouse: Warehouse) -> None:
    """Raise if ``PLANS`` and the appended counts differ for a plan, or either one is missing it."""
    overwritten = warehouse.read("PLANS").select(
        "plan", col("user_amount").alias("overwritten")
    )
    appended = (
        get_or_create_plans_table(warehouse)
        .read()
        .select("plan", col("user_amount").alias("appended"))
    )
    totals = (
        overwritten.unionByName(appended, allowMissingColumns=True)
        .groupBy("plan")
        .agg(
            F.sum("overwritten").alias("overwritten"),
            F.sum("appended").alias("appended"),
        )
    )
    if mismatch := totals.filter("overwritten IS DISTINCT FROM appended").first():
        raise TotalsMismatchError(
            f"Plan {mismatch.plan!r} counts {mismatch.overwritten} in PLANS but {mismatch.appended} when appended"
        )


def join_plan_totals(warehouse: Warehouse) -> DataFrame:
    """Join the append job's totals per plan and state with the overwrite job's plan totals."""
    state_totals = (
        lowercase_columns(get_or_create_plans_table(warehouse).read())
        .groupBy("plan", "price", "sla", "state_uf")
        .agg(count("*").alias("n_batches"), F.sum("user_amount").alias("state_amount"))
    )
    plan_totals = warehouse.read("PLANS").select(
        "plan", col("user_amount").alias("plan_amount")
    )
    return join_on_values(state_totals, plan_totals, ["plan"])
