"""Tests for the reporting star schema. All personal data is synthetic."""

import pytest

from planlake.plans.queries import reporting_star_load
from planlake.plans.star import DIMENSIONS, ReferentialIntegrityError, ReportingStar
from planlake.registry import with_shared_relations
from planlake.schema import RECORD_COLUMNS
from planlake.session import materialize, settings
from planlake.sources.warehouse import Table
from tests.building import make_event, make_events_df, reopen_warehouse
from tests.comparing import assert_results_equal, collect_sorted_rows, run_sql
from tests.failing import SimulatedCrash, crash_on
from tests.watching import get_shuffled_columns, written_plans


def test_star_join_reproduces_records_and_surrogate_keys_map_one_to_one(
    spark, awkward_data
):
    select_list = ", ".join([*RECORD_COLUMNS, "price", "sla"])
    records_sql = f"""
        SELECT DISTINCT 'archive' AS source, message_id AS source_id, {select_list} FROM archive
        UNION ALL SELECT 'landing', line_id, {select_list} FROM landing_records"""
    expected = run_sql(with_shared_relations(records_sql), awkward_data)
    actual = reporting_star_load(spark, awkward_data).toArrow()
    assert_results_equal(actual.select(expected.column_names), expected)
    for dimension in DIMENSIONS:
        members = set(
            collect_sorted_rows(actual.select([dimension.key, *dimension.columns]))
        )
        keys = {key for key, *_ in members} - {None}
        assert len(keys) == len(members) == len({member[1:] for member in members})


def test_surrogate_keys_are_stable_across_incremental_repeated_and_failed_loads(
    spark, warehouse
):
    ana = make_event(1, "a", user_name="Ana")
    bia = make_event(2, "b", user_name="Bia", plan="Gold")
    ReportingStar(warehouse).load(make_events_df(spark, ana), "archive", "message_id")
    (first_fact,) = collect_sorted_rows(warehouse.read("fact_records"))
    events_df = make_events_df(spark, ana, bia)
    with crash_on(Table, "append", call=3), pytest.raises(SimulatedCrash):
        ReportingStar(warehouse).load(events_df, "archive", "message_id")

    star = ReportingStar(reopen_warehouse(warehouse))
    assert [star.load(events_df, "archive", "message_id") for _ in range(2)] == [1, 0]
    assert collect_sorted_rows(star.facts.read())[0] == first_fact
    assert [table.read().count() for table in star.tables.values()] == [2, 1, 2]

    star.validate()
    payment_dim = star.tables[DIMENSIONS[1]]
    payment_dim.append(payment_dim.read())
    with pytest.raises(
        ReferentialIntegrityError, match="2 rows in the payment dimension"
    ):
        star.validate()


def test_initial_load_avoids_full_record_and_deduplication_shuffles(spark, warehouse):
    events = [make_event(n, f"u{n}", user_name=f"Ana {n}") for n in range(200)]
    hot_key_events = [make_event(200, "hot", user_name="Bia")] * 100
    records_df = materialize(make_events_df(spark, *events, *hot_key_events, *events))
    star = ReportingStar(warehouse)
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ), written_plans() as plans:
        assert star.load(records_df, "archive", "message_id") == 201
    fact_shuffles = [
        columns for columns in get_shuffled_columns(*plans[None]) if "uid" in columns
    ]
    # One of the two shuffles contains only the hot-key rows.
    assert ["address" in columns for columns in fact_shuffles] == [False, False]
    expected = [*((n, f"Ana {n}") for n in range(200)), (200, "Bia")]
    assert collect_sorted_rows(star.read().select("source_id", "user_name")) == expected


def test_materialized_input_is_not_copied_and_existing_id_adds_no_dimension_row(
    spark, warehouse
):
    star = ReportingStar(warehouse)
    initial_df = materialize(make_events_df(spark, make_event(1, "a")))
    with written_plans() as plans:
        star.load(initial_df, "archive", "message_id", is_stored=True)
        star.read()
    assert len(plans[None]) == len([star.facts, *star.tables])

    incremental_df = materialize(
        make_events_df(
            spark, make_event(1, "a", plan="Gold"), *[make_event(2, "b")] * 2
        )
    )
    assert star.load(incremental_df, "archive", "message_id", is_stored=True) == 1
    assert [table.read().count() for table in star.tables.values()] == [1, 1, 1]
