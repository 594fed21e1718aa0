"""Tests that Spark chooses physical plans that scale."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, expr, lit, spark_partition_id, when

from planlake.maintenance.landing import LandingValidator
from planlake.operators.decoding import landing_records
from planlake.operators.sequences import runs, with_previous
from planlake.operators.similarity import find_similar_pairs
from planlake.operators.skew import salt_hot_keys, salted_join
from planlake.operators.zones import count_by_plan
from planlake.plans.catalog_append import append_hours
from planlake.registry import get_all_queries
from planlake.session import materialize, settings
from planlake.sources.batches import BatchLog
from planlake.sources.dataset import read_events, read_table
from planlake.state.history import build_history
from tests.building import write_landing_file
from tests.comparing import get_physical_plan
from tests.watching import find_child_operators, written_plans

SEQUENCE_COLUMNS = {"uid", "updatedat", "message_id"}


def get_scanned_columns(df: DataFrame) -> set[str]:
    schemas = re.findall(r"ReadSchema: struct<(.*)>", get_physical_plan(df))
    return {column.split(":")[0] for schema in schemas for column in schema.split(",")}


def operators(df: DataFrame) -> list[str]:
    """Return the operator names in the physical plan, ordered from the scans upwards."""
    return re.findall(r"^\(\d+\) (\w+)", get_physical_plan(df), re.MULTILINE)


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("sla_sql_access", {"id", "uid", "plan"}),
        ("hour_folder_counts", {"message_id", "received_at"}),
        ("approx_noisy_subscriptions", {"uid", "received_at"}),
        ("plan_migrations", {*SEQUENCE_COLUMNS, "plan"}),
        ("revenue_cube", {*SEQUENCE_COLUMNS, "plan", "status", "state_uf", "gender"}),
        ("topic_offset_gaps", {"partition_no", "message_offset", "received_at"}),
    ],
)
def test_queries_prune_unused_columns(spark, small_data, name, columns):
    assert get_scanned_columns(get_all_queries()[name](spark, small_data)) == columns


def test_count_by_plan_partially_aggregates_before_single_shuffle(spark, small_data):
    operator_names = operators(
        count_by_plan(read_events(spark, small_data), "state_uf")
    )
    assert operator_names[:4] == ["Scan", "HashAggregate", "Exchange", "HashAggregate"]
    assert operator_names.count("Exchange") == 1


def test_short_histories_use_one_shuffle_and_one_sort(spark, small_data):
    operator_names = operators(build_history(read_events(spark, small_data)))
    assert (operator_names.count("Exchange"), operator_names.count("Sort")) == (1, 1)


def test_hot_key_adds_one_shuffle(spark):
    key_col = when(col("id") < 50_000, -1).otherwise(col("id")).alias("key")
    lagged_df = with_previous(
        materialize(spark.range(150_000).select(key_col, "id")), "key", ["id"]
    )
    assert operators(lagged_df).count("Exchange") == 2


def test_only_hot_key_runs_are_materialized(spark):
    key_col = when(col("id") < 50_000, -1).otherwise(col("id")).alias("key")
    df = spark.range(60_000).select(key_col, "id", lit("same").alias("value"))
    runs_df = runs(df, "key", ["id"], ["value"])
    assert (runs_df.count(), spark.read.parquet(*runs_df.inputFiles()).count()) == (
        10_001,
        1,
    )


def test_salted_join_shuffles_each_side_once_and_replicates_only_hot_keys(spark):
    skewed_df = spark.range(12_000).selectExpr(
        "if(id < 4000, NULL, id % 1000) AS key", "id"
    )
    lookup_df = spark.range(1_001).selectExpr(
        "int(nullif(id, 1000)) AS key", "id AS found"
    )
    large_scale_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, large_scale_conf):
        joined_df = salted_join(skewed_df, lookup_df, ["key"], spread=["id"])
        assert operators(joined_df).count("Exchange") == 2
        n_correct_matches = count_if(expr("found = coalesce(key, 1000)"))
        matches_per_partition = [
            n
            for _, n in joined_df.groupBy(spark_partition_id())
            .agg(n_correct_matches)
            .collect()
        ]
    assert sum(matches_per_partition) == 12_000 and max(matches_per_partition) < 4_000
    _, replicated_lookup_df = salt_hot_keys(
        skewed_df, lookup_df, ["key"], spread=["id"]
    )
    assert replicated_lookup_df.count() < 1_100


def test_signatures_of_many_similar_names_are_repartitioned_and_not_broadcast(spark):
    names_df = spark.range(100).selectExpr(
        "1 AS block", "'maria da silva ' || id AS text"
    )
    plan = get_physical_plan(find_similar_pairs(names_df))
    assert re.search(r"hashpartitioning\(text_no#\d+L, 8\), REPARTITION_BY_NUM", plan)
    assert re.search(r"SortMergeJoin\nLeft keys \[1\]: \[signature#", plan)


def test_count_by_plan_prunes_unused_landing_fields(landing):
    write_landing_file(landing, "2024/05/01/10/a.json", {"plan": "Gold"})
    assert get_scanned_columns(count_by_plan(landing.read())) == {
        "plan",
        "_damaged_text",
    }


def test_filters_on_parsed_fields_do_not_reparse_json(spark, small_data):
    records_df = landing_records(read_table(spark, small_data, "landing_lines"))
    plan = get_physical_plan(records_df.filter("uid IS NOT NULL AND plan = 'Gold'"))
    assert plan.count("from_json(StructField(address") == 1


def test_jobs_with_two_outputs_parse_their_input_once(
    spark, warehouse, landing, small_data
):
    write_landing_file(landing, "2024/05/01/10/a.json", {"plan": "Gold"})
    with written_plans() as plans:
        append_hours(landing, warehouse)
        LandingValidator(warehouse).run(read_table(spark, small_data, "landing_lines"))
    raw_plan, counts_plan, *validation_plans = plans[None]
    assert [
        find_child_operators(plan, "InMemoryRelation")
        for plan in (raw_plan, counts_plan)
    ] == [["Scan"]] * 2
    assert [
        find_child_operators(plan, "InMemoryRelation") for plan in validation_plans
    ] == [["Generate"]] * 2


def test_uid_not_null_filter_is_pushed_down_to_scan(spark, small_data):
    plan = get_physical_plan(get_all_queries()["age_gender_profile"](spark, small_data))
    assert re.search(r"PushedFilters: \[.*IsNotNull\(uid\)", plan)


def test_reading_one_batch_prunes_other_partitions(spark, warehouse):
    batch_log = BatchLog(warehouse, "t", "id bigint")
    for batch_id in range(2):
        batch_log.append(spark.range(1), batch_id)
    assert re.search(
        r"PartitionFilters: \[.*batch_id#\d+L = 1",
        get_physical_plan(batch_log.read([1])),
    )
