"""Bronze, silver and gold transformations for subscription records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from planlake.functions.pricing import plan_price, plan_sla
from planlake.functions.times import utc_date
from planlake.functions.values import alias_columns
from planlake.schema import RECORD_COLUMNS

GOLD_SCHEMA = (
    "PLAN string, PRICE decimal(4,2), SLA string, USER_AMOUNT bigint, "
    "BRONZE_EVENT_TIME timestamp, SILVER_EVENT_TIME timestamp, GOLD_EVENT_TIME timestamp, "
    "DATE date"
)
STATE_GOLD_SCHEMA = (
    "PLAN string, PRICE decimal(4,2), SLA string, USER_AMOUNT int, STATE_UF string"
)


def to_bronze(records: DataFrame, load_time: Column) -> DataFrame:
    """Select the raw record fields and add the ingestion timestamp."""
    return records.select(*RECORD_COLUMNS, load_time.alias("BRONZE_EVENT_TIME"))


def enrich(records: DataFrame, *passthrough_cols: Column | str) -> DataFrame:
    """Rename columns to their business names and add SLA and price, leaving values unchanged."""
    business_columns = {
        "SUBSCRIPTION_ID": col("id"),
        "SUBSCRIPTION_UID": col("uid"),
        "SUBSCRIPTION_PLAN": col("plan"),
        "SUBSCRIPTION_SLA": plan_sla(),
        "SUBSCRIPTION_PRICE": plan_price(),
        "SUBSCRIPTION_STATUS": col("status"),
        "SUBSCRIPTION_PAYMENT_TERM": col("payment_term"),
        "SUBSCRIPTION_PAYMENT_METHOD": col("payment_method"),
        "SUBSCRIPTION_TERM": col("subscription_term"),
        "USER_NAME": col("user_name"),
        "BIRTH_DATE": col("birth_date"),
        "GENDER": col("gender"),
        "ADDRESS": col("address"),
        "STATE_UF": col("state_uf"),
        "CREATEDAT": col("createdat"),
        "UPDATEDAT": col("updatedat"),
    }
    return records.select(*alias_columns(business_columns), *passthrough_cols)


def to_silver(bronze: DataFrame, load_time: Column) -> DataFrame:
    """Enrich each bronze row, keeping its bronze timestamp and adding the silver timestamp."""
    return enrich(bronze, "BRONZE_EVENT_TIME", load_time.alias("SILVER_EVENT_TIME"))


def to_gold(silver: DataFrame, load_time: Column) -> DataFrame:
    """Count records per plan, with the plan's latest timestamp per zone and the gold load date."""
    per_plan = silver.groupBy(
        col("SUBSCRIPTION_PLAN").alias("PLAN"),
        col("SUBSCRIPTION_PRICE").alias("PRICE"),
        col("SUBSCRIPTION_SLA").alias("SLA"),
    ).agg(
        count("SUBSCRIPTION_PLAN").alias("USER_AMOUNT"),
        F.max("BRONZE_EVENT_TIME").alias("BRONZE_EVENT_TIME"),
        F.max("SILVER_EVENT_TIME").alias("SILVER_EVENT_TIME"),
    )
    return with_event_date(per_plan.withColumn("GOLD_EVENT_TIME", load_time))


def with_event_date(gold: DataFrame) -> DataFrame:
    """Derive the ``DATE`` partition column from ``GOLD_EVENT_TIME`` so the two stay consistent."""
    return gold.withColumn("DATE", utc_date("GOLD_EVENT_TIME"))


def count_by_plan(
    records: DataFrame, *group_cols: Column | str, **aggregates: Column
) -> DataFrame:
    """Count records by exact ``plan`` value and ``group_cols``, including duplicates.

    ``user_amount`` counts non-null plans, so records with a null plan appear in the result with
    a count of 0. Price and SLA are looked up after aggregation.
    """
    user_amount = count("plan").alias("user_amount")
    return with_price_and_sla(
        records.groupBy("plan", *group_cols).agg(
            user_amount, *alias_columns(aggregates)
        )
    )


def merge_plan_counts(
    counts: DataFrame, *group_cols: str, amounts: Sequence[str] = ("user_amount",)
) -> DataFrame:
    """Sum partial results of :func:`count_by_plan` into one row per plan and ``group_cols``."""
    totals = counts.groupBy("plan", *group_cols).agg(
        *(F.sum(name).alias(name) for name in amounts)
    )
    return with_price_and_sla(totals)


def with_price_and_sla(rows: DataFrame) -> DataFrame:
    """Select ``plan`` with its ``price`` and ``sla``, followed by the remaining columns."""
    other_cols = [name for name in rows.columns if name != "plan"]
    return rows.select(
        "plan", plan_price().alias("price"), plan_sla().alias("sla"), *other_cols
    )


def lowercase_columns(rows: DataFrame) -> DataFrame:
    """Lowercase all column names. Zone tables use upper case, while query results use lower case."""
    return rows.toDF(*(name.lower() for name in rows.columns))
