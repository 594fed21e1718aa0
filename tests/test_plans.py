"""Tests for load job outputs and reports, including reruns and crash recovery.

All personal data and malformed lines are synthetic.
"""

import json
from datetime import UTC, date, datetime, timedelta

import pytest

from planlake.plans import catalog_append, platform, queries
from planlake.plans.gold import DailyGold, RestatedGold, RunningTotals
from planlake.plans.medallion import Medallion
from planlake.plans.publishing import PublishReport, publish_responses
from planlake.plans.retry import with_retries
from planlake.reports.billing import BillingLedger
from planlake.schema import RECORD_COLUMNS, RECORD_FIELDS
from planlake.sources.landing import MissingHourError
from planlake.sources.published import PublishedTable
from planlake.sources.topic import FolderTopic
from planlake.sources.versioned import VersionedTable, VersionUnavailableError
from planlake.sources.warehouse import Table, Warehouse
from tests.building import (
    at,
    make_event,
    make_events_df,
    make_df,
    write_landing_file,
    get_local_path,
    reopen_warehouse,
    list_stored_versions,
)
from tests.comparing import read_input_rows, collect_sorted_rows
from tests.failing import SimulatedCrash, crash_on

NINE, TEN = "2024/05/01/09", "2024/05/01/10"
TIME_IN_HOUR_TEN = datetime(2024, 5, 1, 13, 50, tzinfo=UTC)


@pytest.fixture
def two_hours(landing):
    gold_record = {
        "plan": "Gold",
        "state_UF": "SP",
        "user_name": "Ana",
        "subscription_term": "Yearly",
    }
    write_landing_file(landing, f"{NINE}/a.json", gold_record, gold_record, "not json")
    write_landing_file(landing, f"{TEN}/a.json", gold_record, {"plan": "Basic"})
    return landing


def collect_plan_user_counts(df) -> list[tuple]:
    return collect_sorted_rows(df.select("plan", "user_amount"))


def test_medallion_writes_and_reports_all_three_zones(spark, warehouse, two_hours):
    job = Medallion(warehouse)
    report = job.run(two_hours, TIME_IN_HOUR_TEN)
    assert report.row_counts == {"bronze": 5, "silver": 5, "gold": 3}
    assert [commit.committed_at for commit in report.silver_history] == [
        TIME_IN_HOUR_TEN
    ]
    assert collect_plan_user_counts(warehouse.read("PLANS")) == [
        (None, 0),
        ("Basic", 1),
        ("Gold", 3),
    ]
    silver_df = job.silver.read()
    assert all(name.isupper() for name in silver_df.columns)
    assert ("Ana", "Yearly") in collect_sorted_rows(
        silver_df.select("USER_NAME", "SUBSCRIPTION_TERM")
    )
    columns = spark.catalog.listColumns(warehouse.full_name("PLANS"))
    assert [column.name for column in columns if column.isPartition] == ["DATE"]


def test_both_load_jobs_support_orc(spark, warehouse, two_hours):
    orc_warehouse = Warehouse(
        spark, warehouse.database, warehouse.folder.uri, file_format="orc"
    )
    Medallion(orc_warehouse).run(two_hours, TIME_IN_HOUR_TEN)
    assert catalog_append.append_hours(two_hours, orc_warehouse).raw_rows == 5
    assert collect_plan_user_counts(orc_warehouse.read("PLANS")) == [
        (None, 0),
        ("Basic", 1),
        ("Gold", 3),
    ]
    assert {
        file.suffix for file in get_local_path(orc_warehouse.folder).rglob("part-*")
    } == {".orc"}


def test_later_run_overwrites_schema_and_expires_old_gold_versions(
    spark, warehouse, two_hours
):
    old_schema_df = make_df(spark, "PLAN string, AMOUNT int", [("Gold", 99)])
    PublishedTable(warehouse, "PLANS").overwrite(
        old_schema_df, TIME_IN_HOUR_TEN - timedelta(days=8)
    )
    job = Medallion(warehouse)
    job.run(two_hours, TIME_IN_HOUR_TEN)
    first_run_rows = collect_sorted_rows(warehouse.read("PLANS"))
    report = job.run(two_hours, TIME_IN_HOUR_TEN)
    assert (
        collect_sorted_rows(warehouse.read("PLANS")) == first_run_rows
        and len(first_run_rows) == 3
    )
    assert [commit.data_kept for commit in report.gold_history] == [False, True, True]
    assert list_stored_versions(job.gold) == [1, 2]
    job.run(two_hours, TIME_IN_HOUR_TEN + timedelta(days=8))
    assert list_stored_versions(job.gold) == [3]


def test_hourly_run_loads_one_hour_and_fails_without_writing_if_missing(
    warehouse, two_hours
):
    job = Medallion(warehouse)
    job.run_hour(two_hours, TIME_IN_HOUR_TEN, offset_hours=-1)
    assert collect_plan_user_counts(job.gold.read()) == [(None, 0), ("Gold", 2)]
    job.run_hour(two_hours, TIME_IN_HOUR_TEN)
    with pytest.raises(MissingHourError):
        job.run_hour(two_hours, TIME_IN_HOUR_TEN, zone="UTC")
    assert collect_plan_user_counts(job.gold.read()) == [("Basic", 1), ("Gold", 1)]
    assert job.bronze.current().version == 1


def test_restarted_run_builds_only_missing_zones(warehouse, two_hours):
    with crash_on(VersionedTable, "overwrite", call=3), pytest.raises(SimulatedCrash):
        Medallion(warehouse).run(two_hours, TIME_IN_HOUR_TEN, run_id="nightly")
    assert collect_sorted_rows(warehouse.read("PLANS")) == []
    write_landing_file(two_hours, f"{TEN}/late.json", {"plan": "Student"})
    reopened_warehouse = reopen_warehouse(warehouse)
    report = Medallion(reopened_warehouse).run(
        two_hours, TIME_IN_HOUR_TEN, run_id="nightly"
    )
    assert len(report.silver_history) == 1
    assert collect_plan_user_counts(reopened_warehouse.read("PLANS")) == [
        (None, 0),
        ("Basic", 1),
        ("Gold", 3),
    ]


def test_restore_rolls_all_zones_back_to_same_run_or_changes_nothing(
    warehouse, two_hours
):
    job = Medallion(warehouse)
    with crash_on(VersionedTable, "overwrite", call=2), pytest.raises(SimulatedCrash):
        job.run(two_hours, at(days=0), [TEN])
    job.run(two_hours, at(days=1), [NINE])
    expected = [collect_sorted_rows(table.read()) for table in job.zones.values()]
    job.run(two_hours, at(days=2), [TEN])

    with crash_on(VersionedTable, "restore", call=3), pytest.raises(SimulatedCrash):
        job.restore(0, at(days=3))
    job.restore(0, at(days=3))
    job.silver.expire(now=at(days=10))
    with pytest.raises(VersionUnavailableError):
        job.restore(1, at(days=11))
    assert [
        collect_sorted_rows(table.read()) for table in job.zones.values()
    ] == expected
    assert [table.current().version for table in job.zones.values()] == [3, 2, 2]
    assert collect_sorted_rows(warehouse.read("PLANS")) == expected[2]


def test_check_totals_reconciles_plan_totals_between_load_jobs(warehouse, two_hours):
    Medallion(warehouse).run(two_hours, TIME_IN_HOUR_TEN)
    catalog_append.append_hours(two_hours, warehouse, [NINE])
    with pytest.raises(platform.TotalsMismatchError):
        platform.check_totals(warehouse)
    catalog_append.append_hours(two_hours, warehouse, [TEN])
    platform.check_totals(warehouse)


def test_rebilling_overwrites_month_even_when_result_is_empty(spark, warehouse):
    ledger = BillingLedger(warehouse)
    signup = make_event(1, "a")
    ledger.bill(make_events_df(spark, signup, make_event(2, "a", at(days=40))))
    files_before = set(ledger.table.read().inputFiles())
    cancellation = make_event(3, "a", at(days=31), status="Cancelled")
    ledger.bill(make_events_df(spark, signup, cancellation), date(2024, 2, 15))
    charges_df = warehouse.read("billing_ledger")
    assert collect_sorted_rows(charges_df.select("month_start", "charge")) == [
        (date(2024, 1, 1), 6)
    ]
    assert set(charges_df.inputFiles()) < files_before


def test_run_is_retried_at_most_three_times():
    attempts = []

    def always_fail():
        attempts.append(1)
        raise SimulatedCrash

    with pytest.raises(SimulatedCrash):
        with_retries(always_fail, pause_seconds=0)
    assert len(attempts) == 4


def test_appending_same_hour_twice_duplicates_rows(warehouse, two_hours):
    assert catalog_append.append_hours(two_hours, warehouse).raw_rows == 5
    assert catalog_append.append_hours(two_hours, warehouse, [TEN]).raw_rows == 7
    gold_plan_counts = [("Gold", 1), ("Gold", 1), ("Gold", 2)]
    plans_df = catalog_append.get_or_create_plans_table(warehouse).read()
    assert collect_plan_user_counts(plans_df) == [
        (None, 0),
        ("Basic", 1),
        ("Basic", 1),
        *gold_plan_counts,
    ]


@pytest.mark.parametrize(
    ("method", "call"),
    [("replace_partition", 1), ("append", 1), ("replace_partition", 2)],
    ids=["before raw is noted", "between the tables", "before plans is noted"],
)
def test_resumable_append_recovers_from_crash_after_any_write(
    warehouse, two_hours, method, call
):
    with crash_on(Table, method, call, after=True), pytest.raises(SimulatedCrash):
        catalog_append.ResumableAppend(warehouse).run(two_hours)
    job = catalog_append.ResumableAppend(reopen_warehouse(warehouse))
    job.run(two_hours)
    files_before = job.raw.read().inputFiles()
    assert job.run(two_hours).hours == []
    assert collect_sorted_rows(job.loaded()) == [(NINE, 3, 2, 2), (TEN, 2, 2, 2)]
    assert job.raw.read().inputFiles() == files_before


def test_uncommitted_write_is_ignored_when_other_hours_are_loaded_next(
    warehouse, two_hours
):
    job = catalog_append.ResumableAppend(warehouse)
    with crash_on(Table, "replace_partition", after=True), pytest.raises(
        SimulatedCrash
    ):
        job.run(two_hours, [NINE])
    assert job.run(two_hours, [TEN]).raw_rows == 2
    assert job.run(two_hours).hours == [NINE]
    assert collect_sorted_rows(job.loaded()) == [(NINE, 3, 2, 2), (TEN, 2, 2, 2)]


def test_reloading_one_date_leaves_other_partitions_unchanged(spark, warehouse):
    gold = DailyGold(warehouse)
    events = [
        make_event(1, "a", at(days=1, microseconds=-1)),
        make_event(2, "a", at(days=1)),
    ]
    gold.load(make_events_df(spark, *events))
    files_before = set(gold.table.read().inputFiles())
    new_events = [
        make_event(3, "b", at(hours=1)),
        make_event(4, "b", at(days=1, hours=1)),
    ]
    gold.load(make_events_df(spark, *events, *new_events), gold.latest_date())
    actual = collect_sorted_rows(gold.table.read().select("date", "user_amount"))
    assert actual == [(date(2024, 1, 1), 1), (date(2024, 1, 2), 2)]
    (unchanged_file,) = files_before & set(gold.table.read().inputFiles())
    assert "date=2024-01-01" in unchanged_file


def test_restate_rewrites_only_partitions_with_late_messages(spark, warehouse):
    late_event = make_event(3, "c", at(days=1), received_at=at(days=5))
    events_df = make_events_df(
        spark,
        make_event(1, "a", at(days=0)),
        make_event(2, "b", at(days=1)),
        late_event,
        late_event,
    )
    gold = RestatedGold(warehouse)
    gold.publish(events_df)
    files_before = set(gold.table.read().inputFiles())
    for _ in range(2):
        gold.restate(events_df)
        restated_df = gold.table.read().select(
            "first_amount", "late_amount", "restated_at"
        )
        assert collect_sorted_rows(restated_df) == [(1, 0, None), (1, 1, at(days=5))]
    (unchanged_file,) = files_before & set(gold.table.read().inputFiles())
    assert "update_date=2024-01-01" in unchanged_file


def test_batch_merge_is_idempotent_across_restarts(spark, warehouse):
    records_df = make_events_df(spark, make_event(1, "a", state_uf="SP"))
    RunningTotals(warehouse).start_from(records_df)
    RunningTotals(warehouse).merge(records_df, batch=NINE)
    totals = RunningTotals(reopen_warehouse(warehouse))
    totals.merge(records_df.union(records_df), batch=TEN)
    totals.merge(records_df, batch=NINE)
    assert collect_sorted_rows(
        totals.table.read().select("user_amount", "added_amount")
    ) == [(4, 2)]


def test_published_message_is_keyless_json_with_numeric_id_and_timestamp(
    spark, tmp_path
):
    body = '[{"id": 7, "plan": "Gold"}, {"id": 8}]'
    fetched_at = at(microseconds=1500)
    responses = [
        (1, fetched_at, 500, body),
        (2, fetched_at, 200, "[]"),
        (3, fetched_at, 200, body),
    ]
    profile = (
        fetched_at,
        "João",
        date(1990, 1, 2),
        "M",
        "SP",
        "a\r\nb",
        at(seconds=1.9),
    )
    topic = FolderTopic(str(tmp_path / "topic"))
    report = publish_responses(
        make_df(spark, "api_responses", responses),
        make_df(spark, "user_profiles", [(1, *profile), (2, *profile)]),
        topic,
    )
    assert report == PublishReport(published=1, without_message=2)
    (message,) = topic.read(spark).collect()
    assert "key" not in spark.read.parquet(topic.path).columns
    assert json.loads(message.value.decode("utf-8")) == {
        "address": "a  b",
        "birth_date": "1990-01-02",
        "createdAt": "2024-01-01 00:00:01",
        "gender": "M",
        "id": 7,
        "plan": "Gold",
        "state_UF": "SP",
        "updatedAt": 1704067200002,
        "user_name": "João",
    }


@pytest.mark.parametrize("dataset", ["small_data", "awkward_data"])
def test_replayed_messages_round_trip_to_archived_records(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    archived_by_id = {
        row["message_id"]: row
        for row in read_input_rows(data_dir, "subscription_events")
    }
    replayed_rows = queries.message_replay(spark, data_dir).collect()
    assert sorted(row.message_id for row in replayed_rows) == sorted(archived_by_id)
    for row in replayed_rows:
        original = archived_by_id[row.message_id]
        assert [row[name] for name in RECORD_COLUMNS] == [
            original[name] for name in RECORD_COLUMNS
        ]
        payload = {name: original[name.lower()] for name in RECORD_FIELDS}
        updated_at = payload["updatedAt"] or ""
        if (
            updated_at.isascii()
            and updated_at.isdigit()
            and len(updated_at) <= 18
            and updated_at[0] != "0"
        ):
            payload["updatedAt"] = int(updated_at)
        assert json.loads(row.message) == {
            k: v for k, v in payload.items() if v is not None
        }
        assert "\n" not in row.message and "\r" not in row.message


@pytest.mark.parametrize("query", [queries.gold_by_plan, queries.gold_by_state])
def test_gold_is_sorted_by_plan_with_nulls_first(spark, awkward_data, query):
    plans = [row.plan for row in query(spark, awkward_data).collect()]
    assert plans[0] is None
    assert plans == sorted(plans, key=lambda plan: (plan is not None, plan))
