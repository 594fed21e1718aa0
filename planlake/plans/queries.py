"""Entry points that run the load jobs on a dataset folder, each in its own scratch warehouse."""

import logging
import uuid
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    count,
    lit,
    unix_micros,
)

from planlake.functions.times import DAY, HOUR, from_micros, timestamp_literal
from planlake.operators.decoding import (
    decode_responses,
    landing_records,
    with_parsed_record,
)
from planlake.operators.zones import (
    lowercase_columns,
    count_by_plan,
    to_bronze,
    to_silver,
)
from planlake.plans import catalog_append, cutover, platform, publishing, silver
from planlake.plans.gold import DailyGold, RestatedGold, RunningTotals
from planlake.plans.medallion import Medallion
from planlake.plans.retry import with_retries
from planlake.plans.star import ReportingStar
from planlake.schema import RECORD_COLUMNS, SERVICE_FIELDS
from planlake.session import materialize, scratch_path
from planlake.sources.dataset import read_events, read_table, restore_landing
from planlake.sources.landing import MissingHourError
from planlake.sources.published import EvolvableTable
from planlake.sources.topic import FolderTopic, from_messages
from planlake.sources.versioned import VersionedTable
from planlake.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

RUN_TIME = datetime(2024, 5, 3, tzinfo=UTC)

SLA_STATEMENT = """
SELECT subscription_id, subscription_uid, subscription_plan,
       fn_subscription_sla(subscription_plan) AS subscription_sla
FROM vw_subscription
"""


def medallion_refresh(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Load every landing file through bronze and silver, and return the stored gold table."""
    warehouse = Warehouse.scratch(spark)
    report = Medallion(warehouse).run(restore_landing(spark, data_dir), run_time)
    log.info("%s", report)
    return lowercase_columns(warehouse.read("PLANS")).orderBy("plan")


def medallion_hourly_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the hourly overwrite one hour before the latest file's arrival, then at its arrival.

    Each run overwrites the previous one, so gold contains only the last successfully loaded hour.
    """
    warehouse = Warehouse.scratch(spark)
    job = Medallion(warehouse)
    landing = restore_landing(spark, data_dir)
    landing_lines = read_table(spark, data_dir, "landing_lines")
    (last_landed_us,) = landing_lines.agg(unix_micros(F.max("landed_at"))).first()
    if last_landed_us is not None:
        for run_time in (
            from_micros(last_landed_us) - HOUR,
            from_micros(last_landed_us),
        ):
            try:
                job.run_hour(landing, run_time)
            except MissingHourError as error:
                log.error("The run at %s failed: %s", run_time, error)
    gold = lowercase_columns(warehouse.read("PLANS"))
    return gold.select(
        "plan", "price", "sla", "user_amount", "gold_event_time"
    ).orderBy("plan")


def medallion_restart(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Simulate a failure between silver and gold, and return row counts before and after retry.

    The first run loads the earliest hour. The second loads all hours and fails after the silver
    commit. Until the retry, gold still contains the complete output of the first run.
    """
    warehouse = Warehouse.scratch(spark)
    landing = restore_landing(spark, data_dir)
    Medallion(warehouse).run(landing, run_time - HOUR, hours=landing.hours()[:1])
    snapshots = []

    def fail_once_after_silver(zone: str) -> None:
        if zone == "silver" and not snapshots:
            snapshots.append(_count_zone_rows(Medallion(warehouse), "stopped"))
            raise InterruptedError("stopped on purpose between silver and gold")

    run_id = uuid.uuid4().hex
    with_retries(
        lambda: Medallion(warehouse, fail_once_after_silver).run(
            landing, run_time, run_id=run_id
        ),
        pause_seconds=0,
    )
    return snapshots[0].union(_count_zone_rows(Medallion(warehouse), "restarted"))


def medallion_rollback(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Roll back an accidental overwrite of all zones, and count each version's records per plan.

    The archive is loaded two days before the overwrite and restored one day after it. The restored
    version is read a week after the restore, once the two earlier versions have expired.
    """
    job = Medallion(Warehouse.scratch(spark))
    job.load(read_events(spark, data_dir), run_time - 2 * DAY)
    job.load(landing_records(read_table(spark, data_dir, "landing_lines")), run_time)
    job.restore(0, run_time + DAY)
    prior_counts = materialize(
        _count_records_per_plan(job, 0).union(_count_records_per_plan(job, 1))
    )
    for table in job.zones.values():
        table.expire(now=run_time + 8 * DAY)
    return prior_counts.union(_count_records_per_plan(job))


def service_to_gold(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Run the service responses through the full pipeline, and join both jobs' totals."""
    warehouse = Warehouse.scratch(spark)
    inputs = (
        read_table(spark, data_dir, name) for name in ("api_responses", "user_profiles")
    )
    platform.run_platform(*inputs, warehouse, run_time)
    return platform.join_plan_totals(warehouse)


def reporting_star_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archive, then the landing records, into a star schema and return it denormalized."""
    star = ReportingStar(Warehouse.scratch(spark))
    star.load(read_events(spark, data_dir), "archive", "message_id", is_stored=True)
    star.load(
        landing_records(read_table(spark, data_dir, "landing_lines")),
        "landing",
        "line_id",
    )
    star.validate()
    return star.read()


def catalog_append_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append every landing hour to the raw table, and return each hour's stored counts."""
    warehouse = Warehouse.scratch(spark)
    catalog_append.append_hours(restore_landing(spark, data_dir), warehouse)
    return lowercase_columns(catalog_append.get_or_create_plans_table(warehouse).read())


def catalog_append_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a failure between the latest hour's two appends, restart, and return row counts."""
    warehouse = Warehouse.scratch(spark)
    landing = restore_landing(spark, data_dir)
    hours = landing.hours()
    interrupted_job = catalog_append.ResumableAppend(warehouse)
    interrupted_job.append_raw(landing, hours)
    interrupted_job.append_plans(hours[:-1])

    restarted_job = catalog_append.ResumableAppend(warehouse)
    restarted_job.run(landing)
    return restarted_job.loaded()


def raw_table_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archive into the raw table, then append the landing records by column name."""
    warehouse = Warehouse.scratch(spark)
    for records in (
        read_events(spark, data_dir),
        restore_landing(spark, data_dir).read(),
    ):
        catalog_append.get_or_create_raw_table(warehouse).append(
            records.select(*RECORD_COLUMNS)
        )
    return lowercase_columns(catalog_append.get_or_create_raw_table(warehouse).read())


def bronze_load(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Write all landing records to bronze, with the run time as the ingestion timestamp."""
    bronze = VersionedTable(Warehouse.scratch(spark), "bronze")
    records = restore_landing(spark, data_dir).read()
    commit = bronze.overwrite(to_bronze(records, timestamp_literal(run_time)), run_time)
    log.info("Ingested %d rows", commit.n_rows)
    return lowercase_columns(bronze.read())


def silver_enrich(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Write the archive to a silver table with business column names, SLA and price."""
    table = VersionedTable(Warehouse.scratch(spark), "silver")
    bronze = to_bronze(read_events(spark, data_dir), col("received_at"))
    table.overwrite(to_silver(bronze, timestamp_literal(run_time)), run_time)
    return lowercase_columns(table.read())


def silver_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic preview of the 20 latest enriched messages."""
    return silver.get_latest_messages(read_events(spark, data_dir))


def silver_typed_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each message's parsed birth date, creation time and update time, plus user age."""
    table = VersionedTable(Warehouse.scratch(spark), "typed_dates")
    table.overwrite(silver.typed_dates(read_events(spark, data_dir)))
    return table.read()


def sla_sql_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query each record's SLA through the analyst-facing SQL view and function."""
    silver.register_sql_objects(read_events(spark, data_dir))
    return spark.sql(SLA_STATEMENT)


def gold_by_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild each plan's count and latest ``received_at`` from the full archive."""
    table = VersionedTable(Warehouse.scratch(spark), "plans")
    events = read_events(spark, data_dir)
    table.overwrite(count_by_plan(events, bronze_event_time=F.max("received_at")))
    return table.read().orderBy(asc_nulls_first("plan"))


def gold_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the counts per plan and state from the full archive."""
    table = catalog_append.get_or_create_plans_table(Warehouse.scratch(spark))
    table.append(catalog_append.count_by_plan_and_state(read_events(spark, data_dir)))
    return lowercase_columns(table.read()).orderBy(asc_nulls_first("plan"), "state_uf")


def gold_schema_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add gender and state to a gold table, overwriting its data and schema under the same name."""
    warehouse = Warehouse.scratch(spark)
    events = read_events(spark, data_dir)
    table = EvolvableTable(warehouse, "plans")
    table.overwrite(count_by_plan(events))
    table.overwrite(count_by_plan(events, "gender", "state_uf"))
    return warehouse.read("plans")


def gold_schema_cutover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate gold's schema and partitioning with two injected failures; snapshot each step."""
    return cutover.simulate_cutover_failures(
        read_events(spark, data_dir), Warehouse.scratch(spark)
    )


def gold_daily_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily plan counts, then overwrite only the latest date partition."""
    gold = DailyGold(Warehouse.scratch(spark))
    events = read_events(spark, data_dir)
    gold.load(events)
    if latest_date := gold.latest_date():
        gold.load(events, latest_date)
    return gold.table.read().select(
        "date", "plan", "price", "sla", "user_amount", "gold_event_time"
    )


def gold_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the landing records into the archive's stored totals per plan and state."""
    totals = RunningTotals(Warehouse.scratch(spark))
    totals.start_from(read_events(spark, data_dir))
    landing_lines = read_table(spark, data_dir, "landing_lines")
    totals.merge(
        landing_records(landing_lines, ("plan", "state_UF")), batch="landing_lines"
    )
    return totals.table.read().select(
        "plan", "state_uf", "price", "sla", "user_amount", "added_amount"
    )


def gold_late_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish daily plan counts, then restate the dates that have late-arriving messages."""
    gold = RestatedGold(Warehouse.scratch(spark))
    events = read_events(spark, data_dir)
    gold.publish(events)
    gold.restate(events)
    return gold.table.read().select(
        "update_date",
        "plan",
        "first_amount",
        "late_amount",
        "final_amount",
        "restated_at",
    )


def response_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the first subscription in each service response, or report why there is none."""
    decoded = decode_responses(read_table(spark, data_dir, "api_responses"))
    return decoded.select("request_id", "http_status", "outcome", *SERVICE_FIELDS)


def publish_subscription_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish responses joined with profiles, then consume and decode them from the topic."""
    topic = FolderTopic(scratch_path(spark, "topic"))
    responses = read_table(spark, data_dir, "api_responses")
    publishing.publish_responses(
        responses, read_table(spark, data_dir, "user_profiles"), topic
    )
    consumed = with_parsed_record(
        from_messages(topic.read(spark), "request_id"), "message"
    )
    records = consumed.select("request_id", *RECORD_COLUMNS)
    return records.withColumn("updatedat", col("updatedat").cast("bigint"))


def message_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archive to a topic, and return each message with its decoded fields."""
    topic = FolderTopic(scratch_path(spark, "topic"))
    publishing.replay_archive(read_events(spark, data_dir), topic)
    consumed = with_parsed_record(
        from_messages(topic.read(spark), "message_id"), "message"
    )
    return consumed.select("message_id", "message", *RECORD_COLUMNS)


def _count_records_per_plan(job: Medallion, version: int | None = None) -> DataFrame:
    """Count records per zone and plan at a version (default: current). Gold is pre-aggregated."""

    def count_zone_records(zone: str, table: VersionedTable) -> DataFrame:
        commit = table.readable(version)
        df = table.read(version)
        if zone == "gold":
            counts = df.select("PLAN", "USER_AMOUNT")
        else:
            counts = df.groupBy(
                "plan" if zone == "bronze" else "SUBSCRIPTION_PLAN"
            ).count()
        return counts.toDF("plan", "n_records").select(
            lit(zone).alias("zone"),
            lit(commit.version).cast("bigint").alias("version"),
            lit(commit.operation).alias("operation"),
            timestamp_literal(commit.committed_at).alias("committed_at"),
            "*",
        )

    return reduce(
        DataFrame.union, (count_zone_records(*entry) for entry in job.zones.items())
    )


def _count_zone_rows(job: Medallion, phase: str) -> DataFrame:
    """Count rows in each zone's current version. Later overwrites do not affect the result."""
    zone_measures = {
        "bronze": (job.bronze, count("plan")),
        "silver": (job.silver, count("SUBSCRIPTION_PLAN")),
        "gold": (job.gold, coalesce(F.sum("USER_AMOUNT"), lit(0))),
    }
    zone_counts = [
        table.read().agg(
            lit(phase).alias("moment"),
            lit(zone).alias("zone"),
            count("*").alias("n_rows"),
            measure.alias("n_with_plan"),
        )
        for zone, (table, measure) in zone_measures.items()
    ]
    return reduce(DataFrame.union, zone_counts)
