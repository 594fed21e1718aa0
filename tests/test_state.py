"""Tests for merging new and late-arriving records into the current-state and history tables."""

from unittest.mock import patch

import pytest

from planlake.session import settings
from planlake.sources.merged import MergedTable
from planlake.state.current import CurrentStateTable
from planlake.state.history import HistoryTable
from tests.building import at, make_event, make_events_df, reopen_warehouse
from tests.comparing import collect_sorted_rows
from tests.failing import SimulatedCrash, crash_on
from tests.watching import written_plans


def make_landing_df(spark, *events: dict):
    return make_events_df(spark, *events).withColumnRenamed("message_id", "line_id")


def test_upsert_applies_only_newer_updates_and_is_idempotent(spark, warehouse):
    state = CurrentStateTable(warehouse)
    state.rebuild(
        make_events_df(
            spark, *(make_event(n, uid, at(days=1)) for n, uid in enumerate("abc"))
        )
    )
    updates_df = make_landing_df(
        spark,
        make_event(1, "a", at(days=0), plan="Gold"),
        make_event(2, "b", at(days=1), plan="Gold"),
        make_event(3, "c", at(days=2), plan=None),
        make_event(4, "d", at(days=0), plan="Gold"),
    )
    for _ in range(2):
        state.merge(updates_df)
        assert collect_sorted_rows(
            state.table.read().select("uid", "plan", "action")
        ) == [
            ("a", "Basic", "kept"),
            ("b", "Basic", "kept"),
            ("c", None, "updated"),
            ("d", "Gold", "inserted"),
        ]


def test_late_records_split_and_coalesce_periods_after_failed_merge(spark, warehouse):
    archive_df = make_events_df(
        spark,
        make_event(1, "split", at(days=0)),
        make_event(2, "split", at(days=2)),
        make_event(3, "joined", at(days=0)),
        make_event(4, "joined", at(days=1), plan="Gold"),
        make_event(5, "joined", at(days=2)),
        make_event(6, "untouched", at(days=0)),
    )
    late_df = make_landing_df(
        spark,
        make_event(1, "split", at(days=1), plan="Gold"),
        make_event(2, "joined", at(days=1)),
    )
    HistoryTable(warehouse).load_archive(archive_df)
    with crash_on(MergedTable, "replace_keys"), pytest.raises(SimulatedCrash):
        HistoryTable(warehouse).merge(late_df)

    history = HistoryTable(reopen_warehouse(warehouse))
    for _ in range(2):
        history.merge(late_df)
        assert history.updates.read().count() == 8
        assert collect_sorted_rows(history.periods.read().drop("status")) == [
            ("joined", at(days=0), None, "Basic"),
            ("split", at(days=0), at(days=1), "Basic"),
            ("split", at(days=1), at(days=2), "Gold"),
            ("split", at(days=2), None, "Basic"),
            ("untouched", at(days=0), None, "Basic"),
        ]


def test_batch_too_large_to_broadcast_is_joined_once_per_table(spark, warehouse):
    history = HistoryTable(warehouse)
    history.load_archive(
        make_events_df(spark, make_event(1, "changed"), make_event(2, "untouched"))
    )
    updates_df = make_landing_df(
        spark, *[make_event(1, "changed", at(days=1), plan=None)] * 2
    )
    with (
        settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}),
        patch("planlake.sources.merged.MAX_BROADCAST_BYTES", 0),
        written_plans() as plans,
    ):
        history.merge(updates_df)
    assert sum(plan.count(") SortMergeJoin") for plan in plans[None]) == 2
    assert history.updates.read().count() == history.updates.current().n_rows == 3
    assert collect_sorted_rows(history.periods.read().drop("status")) == [
        ("changed", at(days=0), at(days=1), "Basic"),
        ("changed", at(days=1), None, None),
        ("untouched", at(days=0), None, "Basic"),
    ]
