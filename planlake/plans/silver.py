"""Access to enriched silver records: a SQL view, a preview and typed date columns."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    isnotnull,
    posexplode,
    sort_array,
    struct,
)

from planlake.functions.pricing import plan_price, plan_sla, register_functions
from planlake.functions.times import (
    age_in_years,
    parse_date,
    parse_epoch_millis,
    parse_utc_time,
    truncate_timestamp,
    utc_date,
)
from planlake.operators.zones import enrich

SUBSCRIPTION_VIEW = "vw_subscription"
PREVIEW_ROWS = 20


def register_sql_objects(records: DataFrame) -> None:
    """Create or replace ``vw_subscription`` and ``fn_subscription_sla``."""
    register_functions(records.sparkSession)
    enrich(records).createOrReplaceTempView(SUBSCRIPTION_VIEW)


def get_latest_messages(events: DataFrame, n: int = PREVIEW_ROWS) -> DataFrame:
    """Return the ``n`` latest messages, enriched and ranked from 1. Break ties by highest ID.

    The ``n`` latest non-empty minutes each have at least one message, so they contain the result.
    Filtering to those minutes first avoids shuffling the full archive for deduplication.
    """
    minutes = events.select(
        truncate_timestamp("received_at", timedelta(minutes=1)).alias("minute")
    )
    cutoff = (
        minutes.distinct()
        .orderBy(desc("minute"))
        .limit(n)
        .agg(F.min("minute"))
        .scalar()
    )
    recent_events = events.filter(col("received_at") >= cutoff)
    latest_messages = (
        recent_events.select("received_at", "message_id", "uid", "plan", "state_uf")
        .distinct()
        .orderBy(desc("received_at"), desc("message_id"))
        .limit(n)
        .agg(sort_array(collect_list(struct("*")), asc=False).alias("rows"))
        .select(posexplode("rows").alias("index", "row"))
        .select("index", "row.*")
    )
    return latest_messages.select(
        (col("index") + 1).alias("position"),
        "message_id",
        "received_at",
        col("uid").alias("subscription_uid"),
        col("plan").alias("subscription_plan"),
        plan_sla().alias("subscription_sla"),
        plan_price().alias("subscription_price"),
        "state_uf",
    )


def typed_dates(events: DataFrame) -> DataFrame:
    """Parse each message's three date/time strings, and add user age and a parse failure count."""

    def count_non_null(*col_names: str) -> Column:
        return sum(isnotnull(name).cast("int") for name in col_names)

    raw_cols = ("birth_date", "createdat", "updatedat")
    messages = events.select("message_id", "received_at", "uid", *raw_cols).distinct()
    parsed = messages.select(
        "message_id",
        "received_at",
        "uid",
        parse_date("birth_date").alias("birth_date"),
        parse_utc_time("createdat").alias("created_at"),
        parse_epoch_millis("updatedat").alias("updated_at"),
        count_non_null(*raw_cols).alias("n_texts"),
    )
    parsed_cols = ("birth_date", "created_at", "updated_at")
    return parsed.select(
        "message_id",
        "uid",
        *parsed_cols,
        age_in_years(col("birth_date"), utc_date("received_at")).alias("age"),
        (col("n_texts") - count_non_null(*parsed_cols)).alias("n_unparsed"),
    )
