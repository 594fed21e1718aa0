"""Tests that approximate queries match the exact results within their error bounds."""

import re
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from planlake.functions.pricing import SLA_PLANS
from planlake.functions.times import EPOCH, to_millis
from planlake.quality.queries import approx_arrival_lag, approx_noisy_subscriptions
from planlake.reports.queries import (
    approx_distinct_subscriptions,
    approx_rolling_subscriptions,
)
from tests.comparing import read_input_rows, collect_sorted_rows


@pytest.fixture(scope="module", params=["awkward_data", "large_data"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def events(data_dir) -> list[dict]:
    return read_input_rows(data_dir, "subscription_events")


def group_uids(events: list[dict], get_group_keys) -> dict:
    uids = defaultdict(list)
    for row in events:
        for group in get_group_keys(row) if row["uid"] is not None else ():
            uids[group].append(row["uid"])
    return dict(uids)


def approx_distinct_uid_count(uids: list[str]):
    return pytest.approx(len(set(uids)), rel=0.05, abs=2)


def test_distinct_subscriptions_with_subtotals(spark, data_dir, events):
    sla_by_plan = {plan: sla for sla, plans in SLA_PLANS.items() for plan in plans}

    def get_rollup_keys(row):
        sla = sla_by_plan.get(row["plan"], "Low")
        return [
            ("state", sla, row["state_uf"]),
            ("sla", sla, None),
            ("total", None, None),
        ]

    actual = collect_sorted_rows(approx_distinct_subscriptions(spark, data_dir))
    uids_by_group = group_uids(events, get_rollup_keys)
    assert len(actual) == len(uids_by_group)
    for *group, n_rows, estimate in actual:
        assert (n_rows, estimate) == (
            len(uids := uids_by_group[tuple(group)]),
            approx_distinct_uid_count(uids),
        )


def test_rolling_subscriptions(spark, data_dir, events):
    uids_by_day = group_uids(events, lambda row: [row["received_at"].date()])

    def get_window_uids(day, n_days: int) -> list[str]:
        return [
            uid
            for offset in range(n_days)
            for uid in uids_by_day.get(day - timedelta(offset), [])
        ]

    assert collect_sorted_rows(approx_rolling_subscriptions(spark, data_dir)) == [
        (
            day,
            len(uids_by_day[day]),
            *(approx_distinct_uid_count(get_window_uids(day, n)) for n in (1, 7, 30)),
        )
        for day in sorted(uids_by_day)
    ]


def test_noisy_subscriptions(spark, data_dir, events):
    def get_week_keys(row):
        return [row["received_at"].date() - timedelta(row["received_at"].weekday())]

    actual = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(approx_noisy_subscriptions(spark, data_dir))
    }
    assert actual
    for week, uids in group_uids(events, get_week_keys).items():
        for uid, n_rows in Counter(uids).items():
            if reported := actual.pop((week, uid), None):
                assert n_rows >= 0.005 * len(uids)
                assert reported == (
                    len(uids),
                    pytest.approx(n_rows, abs=0.005 * len(uids)),
                )
            else:
                assert n_rows < 0.01 * len(uids)
    assert not actual


def test_arrival_lag(spark, data_dir, events):
    lags_by_day = defaultdict(list)
    for row in events:
        if re.fullmatch("[0-9]{13}", row["updatedat"] or ""):
            lag = to_millis(row["received_at"] - EPOCH) - int(row["updatedat"])
            lags_by_day[row["received_at"].date()].append(lag)
    actual = collect_sorted_rows(approx_arrival_lag(spark, data_dir))
    assert [day for day, *_ in actual] == sorted(lags_by_day)
    for day, n_rows, n_over_hour, max_ms, *percentiles in actual:
        lags = sorted(lags_by_day[day])
        assert (n_rows, max_ms) == (len(lags), lags[-1])
        assert n_over_hour == sum(lag > 3_600_000 for lag in lags)
        rank_tolerance = 0.002 * n_rows + 1
        for quantile, lag in zip((0.5, 0.95, 0.99), percentiles):
            min_rank = bisect_left(lags, lag) + 1
            max_rank = bisect_right(lags, lag)
            assert (
                min_rank <= max_rank
                and min_rank - rank_tolerance
                <= quantile * n_rows
                <= max_rank + rank_tolerance
            )
