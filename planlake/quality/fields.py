"""Field profiling, and checks for values that violate the reports' assumptions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    from_json,
    isnotnull,
    least,
    length,
    levenshtein,
    lit,
    min_by,
    row_number,
    struct,
    trim,
    when,
)

from planlake.functions.json import is_json_object, json_type
from planlake.functions.pricing import KNOWN_PLANS
from planlake.functions.text import lower_ascii
from planlake.operators.decoding import filter_record_lines
from planlake.operators.updates import (
    get_latest_updates,
    updated_at,
    filter_valid_updates,
)
from planlake.schema import RECORD_COLUMNS, RECORD_FIELDS
from planlake.session import materialize

MAX_PLAN_EDITS = 2


def profile_fields(records: DataFrame) -> DataFrame:
    """Profile the completeness and value distribution of all record fields in one scan."""
    string_df = records.select(*(col(name).cast("string") for name in RECORD_COLUMNS))
    unpivoted = string_df.unpivot([], list(RECORD_COLUMNS), "field_name", "value")
    value_counts = unpivoted.groupBy("field_name", "value").agg(count("*").alias("n"))
    # Add a zero count per field so that every field is reported even when the input is empty.
    zero_counts = records.sparkSession.range(1).select(
        explode(lit(list(RECORD_COLUMNS))), lit(None), lit(0)
    )

    value, n = col("value"), col("n")
    most_frequent = F.min(
        when(value.isNotNull(), struct((-n).alias("fewer"), value, n))
    )
    return (
        value_counts.union(zero_counts)
        .groupBy("field_name")
        .agg(
            F.sum(n).alias("n_rows"),
            F.sum(when(value.isNull(), n).otherwise(0)).alias("n_null"),
            F.sum(when(value == "", n).otherwise(0)).alias("n_empty"),
            count(value).alias("n_distinct"),
            F.max(length(value)).alias("max_length"),
            most_frequent["value"].alias("top_value"),
            coalesce(most_frequent["n"], lit(0)).alias("top_count"),
        )
    )


def detect_schema_drift(landing_lines: DataFrame) -> DataFrame:
    """List each hour's top-level JSON fields and types, flagging those declared in the schema."""
    json_lines = filter_record_lines(landing_lines).filter(is_json_object("line_text"))
    fields = json_lines.select(
        "hour_folder",
        "line_id",
        explode(from_json("line_text", "map<string, variant>")).alias(
            "field_name", "value"
        ),
    )
    return fields.groupBy(
        "hour_folder", "field_name", json_type("value").alias("json_type")
    ).agg(
        col("field_name").isin(*RECORD_FIELDS).alias("declared"),
        count("*").alias("n_lines"),
        F.min("line_id").alias("first_line_id"),
    )


def find_unknown_plans(events: DataFrame) -> DataFrame:
    """Find plan names missing from the price list and fuzzy-match them to known plans."""
    unknown_plans = (
        events.filter(~col("plan").isin(*KNOWN_PLANS))
        .groupBy("plan")
        .agg(
            count("*").alias("n_rows"),
            count_distinct("uid").alias("n_subscriptions"),
            F.max("received_at").alias("last_received"),
        )
    )
    normalized_plan = lower_ascii(trim("plan"))
    candidates = [
        struct(
            levenshtein(normalized_plan, lit(plan.lower())).alias("edits"),
            lit(index).alias("place"),
            lit(plan).alias("plan"),
        )
        for index, plan in enumerate(KNOWN_PLANS)
    ]
    likely_plan = when(col("best.edits") <= MAX_PLAN_EDITS, col("best.plan"))
    best_matches = unknown_plans.withColumn("best", least(*candidates))
    return best_matches.withColumn("likely_plan", likely_plan).drop("best")


def find_id_collisions(events: DataFrame) -> DataFrame:
    """Find numeric ids shared by subscriptions, with the first uid and first collision time."""
    id_uid_pairs = materialize(
        events.filter(isnotnull("id") & isnotnull("uid"))
        .groupBy("id", "uid")
        .agg(
            F.min(struct("received_at", "message_id")).alias("since"),
            count_distinct("message_id").alias("n_messages"),
        )
    )
    collisions = (
        id_uid_pairs.groupBy("id")
        .agg(count("*").alias("n_uids"), F.sum("n_messages").alias("n_messages"))
        .filter(col("n_uids") > 1)
    )
    # Spark applies a rank limit before the shuffle too, so no task receives all uids of an id.
    row_num = row_number().over(Window.partitionBy("id").orderBy("since"))
    first_two = (
        id_uid_pairs.withColumn("place", row_num)
        .filter(col("place") <= 2)
        .groupBy("id")
        .agg(
            min_by("uid", "place").alias("first_uid"),
            F.max("since.received_at").alias("collided_at"),
        )
    )
    return collisions.join(first_two, "id")


def find_update_conflicts(events: DataFrame) -> DataFrame:
    """Find conflicting states per subscription and update time, with the one the reports keep."""
    key_columns = ("uid", "update_ms")
    states = (
        filter_valid_updates(events)
        .groupBy(*key_columns, "plan", "status")
        .agg(F.max("message_id").alias("message_id"))
    )
    latest_states = get_latest_updates(
        states,
        ["plan", "status"],
        per=key_columns,
        order=["message_id"],
        n_states=count("*"),
    )
    return latest_states.filter(col("n_states") > 1).select(
        "uid",
        updated_at().alias("updated_at"),
        "n_states",
        col("message_id").alias("kept_message_id"),
        col("plan").alias("kept_plan"),
        col("status").alias("kept_status"),
    )
