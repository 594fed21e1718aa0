"""Tests that streaming results are unaffected by out-of-order input and mid-batch crashes."""

from collections import Counter
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, lit, monotonically_increasing_id, pmod

from planlake.functions.times import EPOCH
from planlake.operators.zones import lowercase_columns
from planlake.registry import get_sql_definition
from planlake.sources.dataset import read_events, read_table
from planlake.streaming import ingest, queries, updates
from planlake.streaming.closed_hours import ClosedHourGold
from planlake.streaming.pairing import (
    ResponseProfileMatch,
    union_responses_and_profiles,
)
from planlake.streaming.replay import TableFeed
from tests.building import (
    at,
    make_event,
    make_events_df,
    make_df,
    write_landing_file,
    reopen_warehouse,
)
from tests.comparing import (
    assert_results_equal,
    read_input_rows,
    collect_sorted_rows,
    run_sql,
)
from tests.failing import crash_on


def run_with_fault_injection(make_job, warehouse, df):
    """Stream rows out of order, with duplicates across batches, and crash after a batch write.

    Return the new job instance that finishes the run, recovered only from the warehouse directory.
    """
    feed = TableFeed(df, pmod(monotonically_increasing_id(), lit(3)))
    job = make_job(warehouse)
    feed.deliver(0)
    job.start(feed.stream).awaitTermination()
    feed.deliver(1)
    with crash_on(type(job), "store", after=True), pytest.raises(
        StreamingQueryException
    ):
        job.start(feed.stream).awaitTermination()
    feed.deliver(2)
    restarted_job = make_job(reopen_warehouse(warehouse))
    restarted_job.start(feed.stream).awaitTermination()
    return restarted_job


def assert_matches_reference_sql(result_df, query, data_dir: str) -> None:
    assert_results_equal(
        lowercase_columns(result_df), run_sql(get_sql_definition(query), data_dir)
    )


@pytest.fixture
def messages(spark, awkward_data):
    return read_table(spark, awkward_data, "topic_messages")


@pytest.mark.parametrize(
    ("job_type", "result_of", "query"),
    [
        (
            updates.HourlyPlanWindows,
            lambda job: job.read(),
            queries.stream_hourly_plan_windows,
        ),
        (
            updates.CurrentStateUpsert,
            lambda job: job.read(),
            queries.stream_current_upsert,
        ),
        (
            updates.CancellationAlerts,
            lambda job: job.alerts.read(),
            queries.stream_cancellation_alerts,
        ),
        (updates.UpdateSessions, lambda job: job.read(), queries.stream_update_bursts),
    ],
    ids=["windows", "current", "alerts", "bursts"],
)
def test_update_jobs_match_reference_sql(
    spark, warehouse, awkward_data, job_type, result_of, query
):
    job = run_with_fault_injection(
        job_type, warehouse, read_events(spark, awkward_data)
    )
    assert_matches_reference_sql(result_of(job), query, awkward_data)


def test_each_message_is_landed_or_quarantined_exactly_once(
    warehouse, landing, messages, awkward_data
):
    job = run_with_fault_injection(
        lambda job_warehouse: ingest.TopicToLanding(job_warehouse, landing),
        warehouse,
        messages,
    )
    lines_df = landing.read_lines().select("hour_folder", "line_text")
    assert_matches_reference_sql(
        lines_df, queries.stream_topic_to_landing, awkward_data
    )
    assert (
        lines_df.count() + job.quarantine.read().count() == messages.distinct().count()
    )


def test_each_message_is_appended_or_quarantined_exactly_once(
    warehouse, messages, awkward_data
):
    job = run_with_fault_injection(ingest.TopicToCatalog, warehouse, messages)
    assert_matches_reference_sql(
        job.plans.read(), queries.stream_catalog_append, awkward_data
    )
    assert (
        job.raw.read().count() + job.quarantine.read().count()
        == messages.distinct().count()
    )


def test_records_are_deduplicated_across_batches(warehouse, messages, awkward_data):
    job = run_with_fault_injection(ingest.DistinctRecords, warehouse, messages)
    assert_matches_reference_sql(
        job.records.read(), queries.stream_deduplicate, awkward_data
    )


def test_responses_and_profiles_are_matched_across_batches(
    spark, warehouse, awkward_data
):
    source_dfs = (
        read_table(spark, awkward_data, name)
        for name in ("api_responses", "user_profiles")
    )
    job = run_with_fault_injection(
        ResponseProfileMatch, warehouse, union_responses_and_profiles(*source_dfs)
    )
    assert_matches_reference_sql(
        job.read(), queries.stream_response_profile_match, awkward_data
    )


def test_late_file_in_old_partition_is_loaded_into_each_zone_exactly_once(
    warehouse, landing
):
    write_landing_file(landing, "2024/05/01/10/a.json", {"plan": "Gold"}, "not json")
    with crash_on(ingest.StreamingMedallion, "store", after=True):
        with pytest.raises(StreamingQueryException):
            ingest.StreamingMedallion(warehouse).start(
                landing.read_stream()
            ).awaitTermination()
    write_landing_file(landing, "2023/01/01/00/late.json", {"plan": "Gold"})
    write_landing_file(landing, "2024/05/01/10/_open.json", {"plan": "Gold"})

    job = ingest.StreamingMedallion(reopen_warehouse(warehouse))
    job.start(landing.read_stream()).awaitTermination()
    assert (job.bronze.read().count(), job.silver.read().count()) == (3, 3)
    assert collect_sorted_rows(job.gold.read().select("plan", "user_amount")) == [
        (None, 0),
        ("Gold", 2),
    ]


def run_in_batches(spark, job, *batches: list[dict]):
    """Run a job on each batch of events in order, yielding after each batch."""
    tagged_events = [
        row | {"id": batch_id}
        for batch_id, batch in enumerate(batches)
        for row in batch
    ]
    feed = TableFeed(make_events_df(spark, *tagged_events), col("id"))
    for batch_id in range(len(batches)):
        feed.deliver(batch_id)
        job.start(feed.stream).awaitTermination()
        yield


def test_late_update_merges_two_sessions(spark, warehouse):
    job = updates.UpdateSessions(warehouse)
    initial_batch = [
        make_event(n, "a", at(minutes=minute))
        for n, minute in enumerate((0, 30, 90, 100))
    ]
    late_batch = [make_event(9, "a", at(minutes=60), status="Blocked")]
    assert [
        collect_sorted_rows(job.read())
        for _ in run_in_batches(spark, job, initial_batch, late_batch)
    ] == [
        [
            ("a", at(), at(minutes=30), 2, 0),
            ("a", at(minutes=90), at(minutes=100), 2, 0),
        ],
        [("a", at(), at(minutes=100), 5, 1)],
    ]


def test_alert_is_emitted_in_first_triggering_batch(spark, warehouse):
    job = updates.CancellationAlerts(warehouse)
    blocked_events = [
        make_event(n, "a", at(hours=12 * n), plan="Gold", status="Blocked")
        for n in range(3)
    ]
    assert [
        job.alerts.read().count()
        for _ in run_in_batches(spark, job, blocked_events[:1], blocked_events)
    ] == [1, 2]


def test_duplicates_are_preaggregated_before_state_update(spark, warehouse):
    blocked_event = make_event(1, "a", plan="Gold", status="Blocked")
    feed = TableFeed(
        make_events_df(spark, *[blocked_event] * 4_000).repartition(4), lit(0)
    )
    feed.deliver(0)
    job = updates.CancellationAlerts(warehouse)
    query = job.start(feed.stream)
    query.awaitTermination()
    assert query.lastProgress.numInputRows == 4_000
    assert [
        state_operator.numRowsUpdated
        for state_operator in query.lastProgress.stateOperators
    ] == [1]
    assert job.alerts.read().count() == 1


def test_single_state_operator_receives_one_duplicate_per_input_task(spark, warehouse):
    duplicates_df = make_df(
        spark, "topic_messages", [(0, 7, at(), b'{"id": 1}')] * 4_000
    )
    feed = TableFeed(duplicates_df.repartition(4), lit(0))
    feed.deliver(0)
    job = ingest.DistinctRecords(warehouse)
    query = job.start(feed.stream)
    query.awaitTermination()
    (state_operator,) = query.lastProgress.stateOperators
    n_received = (
        state_operator.numRowsUpdated
        + state_operator.customMetrics["numDroppedDuplicateRows"]
    )
    assert (n_received, state_operator.numRowsUpdated, job.records.read().count()) == (
        4,
        1,
        1,
    )


def test_late_profile_updates_outcome_and_batch_replay_is_idempotent(spark, warehouse):
    responses_df = make_df(spark, "api_responses", [(1, at())])
    profiles_df = make_df(spark, "user_profiles", [(1, at())])
    batches = [
        union_responses_and_profiles(responses_df, profiles_df.limit(0)),
        union_responses_and_profiles(responses_df.limit(0), profiles_df),
    ]
    job = ResponseProfileMatch(warehouse)
    outcomes = []
    for batch_id in (0, 1, 0):
        job.store(job.prepare(batches[batch_id]), batch_id)
        files = spark.table(warehouse.full_name(job.name)).inputFiles()
        outcomes += collect_sorted_rows(spark.read.parquet(*files).select("outcome"))
    assert outcomes == [("no_profile",), ("paired",), ("paired",)]


def test_hour_is_published_exactly_once_after_allowed_lateness(spark, warehouse):
    job = ClosedHourGold(warehouse)
    open_hour_batch = [
        make_event(1, "a", at(minutes=10)),
        make_event(2, "a", at(minutes=20), received_at=at(hours=3, microseconds=-1)),
        make_event(3, "a", at(days=900), received_at=at(hours=1)),
        make_event(4, "a", updatedat="junk"),
    ]
    closing_batch = [
        make_event(5, "a", at(hours=3)),
        make_event(6, "a", at(minutes=30), received_at=at(hours=3)),
    ]
    late_batch = [make_event(7, "a", at(minutes=40))]

    def collect_hourly_counts(df):
        return collect_sorted_rows(df.select("hour_start", "n_records"))

    batch_runs = run_in_batches(spark, job, open_hour_batch, closing_batch, late_batch)
    assert [collect_hourly_counts(job.published.read()) for _ in batch_runs] == [
        [],
        [(at(), 2)],
        [(at(), 2)],
    ]
    assert collect_hourly_counts(job.open_hours.read()) == [(at(hours=3), 1)]
    reasons = dict(
        collect_sorted_rows(job.diverted.read().select("message_id", "reason"))
    )
    assert reasons == {3: "early", 4: "no_update_time", 6: "late", 7: "late"}


def test_closed_hour_gold_counts_or_diverts_every_record(
    spark, warehouse, awkward_data
):
    events_df = read_events(spark, awkward_data)
    job = run_with_fault_injection(ClosedHourGold, warehouse, events_df)
    hourly_counts = job.published.read().unionByName(job.open_hours.read()).collect()
    assert len({(row.hour_start, row.plan) for row in hourly_counts}) == len(
        hourly_counts
    )
    assert (
        sum(row.n_records for row in hourly_counts) + job.diverted.read().count()
        == events_df.count()
    )


@pytest.mark.parametrize("dataset", ["small_data", "awkward_data"])
def test_closed_hours_count_records_within_allowed_lateness(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    rows = read_input_rows(data_dir, "subscription_events")
    max_received_at = max(row["received_at"] for row in rows)
    expected = Counter()
    for row in rows:
        updated_at = row["updatedat"] or ""
        if len(updated_at) == 13 and updated_at.isascii() and updated_at.isdigit():
            hour = EPOCH + timedelta(hours=int(updated_at) // 3_600_000)
            if (
                hour - timedelta(hours=2)
                <= row["received_at"]
                < hour + timedelta(hours=3)
                <= max_received_at
            ):
                expected[hour, row["plan"]] += 1
    published_df = queries.stream_closed_hour_gold(spark, data_dir)
    actual = collect_sorted_rows(published_df.select("hour_start", "plan", "n_records"))
    assert (
        len(actual) == len(expected)
        and {(hour, plan): n for hour, plan, n in actual} == expected
    )
