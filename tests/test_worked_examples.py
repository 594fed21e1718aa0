"""Edge-case tests for each query, with hand-computed expected results.

Expected results are independent of the SQL definitions. Personal data and malformed lines are synthetic.
"""

import json
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import UTC, date, datetime
from decimal import Decimal

import pytest

from planlake.registry import get_all_queries
from tests.building import at, make_event, write_dataset
from tests.comparing import collect_sorted_rows

JANUARY, FEBRUARY, MARCH = (date(2024, month, 1) for month in (1, 2, 3))
DAY_MS = 86_400_000
# Landing partition for the first hour of 2024.
HOUR_PARTITION = "2023/12/31/21"


def archive(*updates: tuple) -> dict[str, list[dict]]:
    """Build events from (uid, update time, fields) tuples, delivering each event twice."""
    events = [
        make_event(n, uid, updated_at, **fields)
        for n, (uid, updated_at, fields) in enumerate(updates)
    ]
    return {"subscription_events": events * 2}


def line(
    line_id: int, record: dict | str, file_name: str = "a.json", landed_at=at()
) -> tuple:
    text = record if isinstance(record, str) else json.dumps(record)
    return line_id, HOUR_PARTITION, file_name, landed_at, text


def message(offset: int, record: dict, partition_no: int = 0) -> tuple:
    return partition_no, offset, at(seconds=offset), json.dumps(record).encode()


def make_person(name: str | None, birth_date: str | None, address: str | None) -> dict:
    return {"user_name": name, "birth_date": birth_date, "address": address}


GOLD = {"plan": "Gold"}
TRIAL = {"plan": "Free Trial"}
CANCELLED = {"status": "Cancelled"}
PAUSED = {"status": "Paused"}

# Query name -> (input tables, expected rows, optional filter applied to the result).
EXAMPLES = {
    "subscription_survival": (
        archive(
            ("a", at(), {}),
            ("a", at(days=1, milliseconds=-1), CANCELLED),
            ("b", at(), {}),
            ("b", at(days=1), GOLD | CANCELLED),
            ("stays", at(days=1), {"received_at": at(days=2)}),
            ("stays", at(days=3), CANCELLED | {"received_at": at()}),
            ("young", at(days=1, milliseconds=1), {}),
        ),
        [("Low", 0, 4, 1, 0.75), ("Low", 1, 2, 1, 0.375)],
    ),
    "cohort_retention": (
        archive(
            ("a", at(), {}),
            ("a", at(days=7), CANCELLED),
            ("a", at(days=21), {"status": None}),
            ("b", at(days=7, milliseconds=-1), {}),
            ("later", at(days=28), {"received_at": at()}),
        ),
        [(JANUARY, week, 2, n, n / 2) for week, n in enumerate([2, 1, 1, 2])],
    ),
    "monthly_revenue_movements": (
        archive(
            ("old", at(days=-90), GOLD | {"received_at": at()}),
            ("old", at(days=60), {}),
            ("new", at(days=31, milliseconds=-1), {}),
            ("new", at(days=60), GOLD),
            ("gone", at(), {}),
            ("gone", at(days=31), PAUSED),
        ),
        [
            (JANUARY, 25, 12, 0, 0, 0, 37),
            (FEBRUARY, 37, 0, 0, 0, 6, 31),
            (MARCH, 31, 0, 19, 19, 0, 31),
        ],
    ),
    "monthly_billing": (
        archive(
            ("a", at(days=-90), GOLD | {"received_at": at()}),
            ("a", at(days=45, hours=12), {"plan": None}),
            ("half a cent", at(), {}),
            ("half a cent", at(milliseconds=2_232_000), PAUSED),
            ("less", at(), {}),
            ("less", at(milliseconds=2_231_999), PAUSED),
            ("never", at(), {}),
            ("never", at(), PAUSED),
        ),
        [
            ("a", JANUARY, "Gold", 25, 31 * DAY_MS, 25),
            ("a", FEBRUARY, None, 0, 14.5 * DAY_MS, 0),
            ("a", FEBRUARY, "Gold", 25, 14.5 * DAY_MS, Decimal("12.50")),
            ("half a cent", JANUARY, "Basic", 6, 2_232_000, Decimal("0.01")),
            ("less", JANUARY, "Basic", 6, 2_231_999, 0),
        ],
    ),
    "status_durations": (
        archive(
            *((uid, at(), {}) for uid in "abcd"),
            ("d", at(milliseconds=5), {"status": None}),
            ("d", at(milliseconds=6), {}),
            *(
                (uid, at(milliseconds=n), PAUSED)
                for uid, n in zip("abcd", (0, 10, 20, 90))
            ),
        ),
        [("Active", "Paused", 4, 30.0, 10, 90, 90)],
    ),
    "subscription_reactivations": (
        archive(
            ("back", at(days=30), CANCELLED),
            ("back", at(days=31), CANCELLED),
            ("back", at(days=32, hours=12), PAUSED),
            ("gone", at(), CANCELLED),
            ("gone", at(days=1), {"status": None}),
            ("later", at(days=31), CANCELLED),
        ),
        [(JANUARY, 2, 1, 0.5, 2.5), (FEBRUARY, 1, 0, 0.0, None)],
    ),
    "trial_conversion": (
        archive(
            ("paid first", at(), {}),
            *(
                (uid, at(), TRIAL)
                for uid in ("paid first", "at once", "in time", "too late")
            ),
            ("at once", at(), {}),
            ("in time", at(hours=1), GOLD | PAUSED),
            ("in time", at(hours=720), {}),
            ("too late", at(hours=720, milliseconds=1), {}),
        ),
        [(JANUARY, None, 4, 2, 0.5, 360.0)],
    ),
    "plan_migrations": (
        archive(
            *(
                ("a", at(), {"plan": plan})
                for plan in ("Basic", None, "Gold", "Basic", "Gold")
            ),
            *(("b", at(), {"plan": plan}) for plan in ("Premium", "Standard")),
        ),
        [
            ("Basic", "Gold", 2, 1, 19, "upgrade"),
            ("Gold", "Basic", 1, 1, -19, "downgrade"),
            ("Premium", "Standard", 1, 1, 0, "lateral"),
        ],
    ),
    "plan_mix_projection": (
        archive(("a", at(), {}), ("a", at(), {}), ("a", at(), GOLD), ("b", at(), {})),
        [
            (1, "Basic", 0.25),
            (1, "Gold", 0.75),
            (2, "Basic", 0.125),
            (2, "Gold", 0.875),
        ],
        "round_no IN (1, 2) AND share > 0",
    ),
    "revenue_cube": (
        archive(("a", at(), GOLD), ("b", at(), {"plan": None}), ("c", at(), PAUSED)),
        [
            (3, None, None, None, 1, 0),
            (3, "Gold", None, None, 1, 25),
            (7, None, None, None, 2, 25),
        ],
        "rolled_up IN (3, 7)",
    ),
    "top_plans_by_state": (
        archive(
            *(
                (p, at(), {"plan": p})
                for p in ("Standard", "Premium", "Platinum", "Essential")
            ),
            ("free", at(), TRIAL | {"state_uf": "SP"}),
        ),
        [
            (None, 1, "Premium", 1, 13, 13 / 44),
            (None, 2, "Standard", 1, 13, 13 / 44),
            (None, 3, "Essential", 1, 9, 9 / 44),
            ("SP", 1, "Free Trial", 1, 0, None),
        ],
    ),
    "payment_mix": (
        archive(
            ("a", at(), {}),
            ("b", at(), {"status": "Blocked"}),
            ("c", at(), {"status": None}),
            ("d", at(), {}),
            ("d", at(), CANCELLED | {"payment_method": "Pix"}),
        ),
        [
            (None, None, None, 3, 1, 1, 0, 6, 0.75),
            ("Pix", None, None, 1, 0, 0, 1, 0, 0.25),
        ],
    ),
    "daily_active_revenue": (
        archive(
            ("a", at(days=-9), {"received_at": at()}),
            ("b", at(days=1, milliseconds=-1), {}),
            ("b", at(days=2), PAUSED),
        ),
        [
            (date(2024, 1, day), "Basic", n, 6 * n)
            for day, n in ((1, 2), (2, 2), (3, 1))
        ],
    ),
    "age_gender_profile": (
        archive(
            *(
                (birth_date, at(), {"birth_date": birth_date})
                for birth_date in (
                    "1994-05-01",
                    "1994-05-02",
                    "2024-05-02",
                    "1899-12-31",
                )
            )
        ),
        [
            ("Low", None, None, 2, 0.5),
            ("Low", None, 20, 1, 0.25),
            ("Low", None, 30, 1, 0.25),
        ],
    ),
    "daily_signups": (
        archive(
            ("a", at(), {"createdat": "2023-12-31 00:00:00", "state_uf": "SP"}),
            ("a", at(), {"createdat": "2023-12-25 23:59:59"}),
            ("b", at(), {"createdat": "2023-12-26 00:00:00"}),
            ("c", at(), {"createdat": "2024-01-01 00:00:00"}),
            ("future", at(), {"createdat": "2024-01-01 00:00:01"}),
        ),
        [
            (None, date(2023, 12, 25), 1, 1, 1),
            (None, date(2023, 12, 26), 1, 2, 2),
            (None, JANUARY, 1, 2, 3),
        ],
    ),
    "hour_folder_counts": (
        archive(
            ("summer", datetime(2018, 1, 1, 2, tzinfo=UTC), {}), ("a", at(hours=3), {})
        ),
        [
            (
                "2018/01/01/00",
                "2017/12/31/23",
                2,
                1,
                *[datetime(2018, 1, 1, 2, tzinfo=UTC)] * 2,
            ),
            ("2024/01/01/00", "2023/12/31/23", 2, 1, at(hours=3), at(hours=3)),
        ],
    ),
    "hourly_volume_anomalies": (
        archive(
            *(
                ("a", at(days=day, hours=hour), {})
                for day in range(7)
                for hour in range(3)
            ),
            *[("a", at(days=7), {})] * 3,
            *[("a", at(days=7, hours=2), {})] * 4,
        ),
        [
            (at(days=7), 6, 2, "normal"),
            (at(days=7, hours=1), 0, 2, "drop"),
            (at(days=7, hours=2), 8, 2, "spike"),
        ],
        "finding != 'unknown'",
    ),
    "service_response_health": (
        {
            "api_responses": [
                (1, at(), 399, "[{}]"),
                (2, at(), 400, "[{}]"),
                (3, at(hours=1, microseconds=-1), None, None),
                (4, at(hours=1), 200, "[]"),
            ],
            "user_profiles": [(2, at()), (3, at()), (9, at())],
        },
        [(at(), 3, 1, 1, 1, 1, 1), (at(hours=1), 1, 0, 0, 1, 0, 0)],
    ),
    "landing_file_delays": (
        {
            "landing_lines": [
                line(1, {}, "in time", at(hours=1, microseconds=-1)),
                line(2, {}, "late", at(hours=1)),
                line(3, "junk", "late", at(hours=1)),
                line(4, {}, "overdue", at(hours=2)),
                line(5, " ", "overdue", at(hours=2)),
                line(6, {}, "_hidden", at(hours=9)),
            ]
        },
        [(HOUR_PARTITION, 3, 2, 4, 3, 1, at(hours=2))],
    ),
    "conflicting_updates": (
        archive(
            *(("a", at(), {"plan": plan}) for plan in ("Gold", None, "Gold")),
            *[("b", at(), {})] * 2,
        ),
        [("a", at(), 2, 2, "Gold", "Active")],
    ),
    "topic_landing_reconcile": (
        {
            "topic_messages": [
                message(ord(uid), {"uid": uid, "updatedAt": 1}) for uid in "abca"
            ],
            "landing_lines": [
                line(n, {"uid": u, "updatedAt": "1"}) for n, u in enumerate("abbd")
            ],
        },
        [
            ("b", "1", 1, 2, "count_differs"),
            ("c", "1", 1, 0, "not_landed"),
            ("d", "1", 0, 1, "not_in_topic"),
        ],
    ),
    "topic_offset_gaps": (
        {
            "topic_messages": [
                *(message(n, {}) for n in (5, 6, 6, 8, 90_000)),
                message(7, {}, 1),
            ]
        },
        [
            (0, 7, 7, 1, at(seconds=6), at(seconds=8)),
            (0, 9, 89_999, 89_991, at(seconds=8), at(seconds=90_000)),
        ],
    ),
    "run_coverage_audit": (
        archive(*(("a", at(minutes=minute), {}) for minute in (10, 11, 21, 60)))
        | {
            "job_runs": [
                (1, "append", 1, at(minutes=10), "succeeded"),
                (2, "append", 1, at(minutes=20), "succeeded"),
                (3, "append", 1, at(minutes=30), None),
                (4, "medallion", 1, at(minutes=70), "succeeded"),
            ]
        },
        [(at(), 2, 6, 2, 2, 2), (at(hours=1), 0, 2, 2, 0, 0)],
    ),
    "field_profile": (
        archive(
            *(
                ("a", at(), {"plan": plan})
                for plan in ("😀😀", "😀😀", "～", "～", "", None)
            )
        ),
        [("gender", 12, 12, 0, 0, None, None, 0), ("plan", 12, 2, 2, 3, 2, "～", 4)],
        "field_name IN ('gender', 'plan')",
    ),
    "landing_schema_drift": (
        {
            "landing_lines": [
                line(1, {"id": 1}, ".hidden"),
                line(2, {"id": 1.5, "state_uf": {"plan": 1}}),
                line(3, {"id": 2, "plan": None}),
                line(4, '{"id": 3'),
            ]
        },
        [
            (HOUR_PARTITION, "id", "number", True, 2, 2),
            (HOUR_PARTITION, "plan", "null", True, 1, 3),
            (HOUR_PARTITION, "state_uf", "object", False, 1, 2),
        ],
    ),
    "unpriced_plans": (
        archive(
            *(
                (None, at(), {"plan": p})
                for p in ("", " GOLD ", "Golden", "Goldens", "Gold")
            )
        ),
        [
            ("", 2, 0, at(), None),
            (" GOLD ", 2, 0, at(), "Gold"),
            ("Golden", 2, 0, at(), "Gold"),
            ("Goldens", 2, 0, at(), None),
        ],
    ),
    "subscription_id_collisions": (
        archive(
            *(
                (u, at(hours=h), {"id": 1})
                for u, h in (("a", 1), ("A", 1), ("", 2), (None, 0))
            ),
            *((uid, at(), {"id": 2}) for uid in ("a", "a", None)),
        ),
        [(1, 3, 3, "a", at(hours=1))],
    ),
    "response_decode": (
        {
            "api_responses": [
                (n, at(), 500, body)
                for n, body in enumerate(
                    ["", " [ ] ", "[null]", '["{}"]', '[{"id":"3","uid":1.50},7]']
                )
            ]
        },
        [
            *(
                (n, 500, outcome, *[None] * 7)
                for n, outcome in enumerate(["no_body", "empty"])
            ),
            *((n, 500, "unreadable", *[None] * 7) for n in (2, 3)),
            (4, 500, "decoded", None, "1.50", *[None] * 5),
        ],
    ),
    "silver_preview": (
        archive(("a", at(days=1), GOLD), *[("b", at(), {})] * 25),
        [
            (1, 0, at(days=1), "a", "Gold", "High", 25, None),
            (20, 7, at(), "b", "Basic", "Low", 6, None),
        ],
        "position NOT BETWEEN 2 AND 19",
    ),
    "silver_typed_dates": (
        archive(
            ("a", datetime(2023, 2, 28, tzinfo=UTC), {"birth_date": "2000-02-29"}),
            ("a", datetime(2023, 3, 1, tzinfo=UTC), {"birth_date": "2000-02-29"}),
            (
                "a",
                at(),
                {"birth_date": "2023-02-29", "createdat": "2024-01-01 24:00:00"},
            ),
            (
                "a",
                at(),
                {"createdat": "2024-01-01 00:00:00", "updatedat": "1704067200"},
            ),
        ),
        [
            (0, "a", date(2000, 2, 29), None, datetime(2023, 2, 28, tzinfo=UTC), 22, 0),
            (1, "a", date(2000, 2, 29), None, datetime(2023, 3, 1, tzinfo=UTC), 23, 0),
            (2, "a", None, None, at(), None, 2),
            (3, "a", None, at(), None, None, 1),
        ],
    ),
    "current_subscriptions": (
        archive(
            ("a", at(days=1), GOLD),
            ("a", at(days=1), {"plan": None}),
            ("a", at(), {"received_at": at(days=5)}),
            ("a", at(), {"updatedat": "junk"}),
        ),
        [("a", 1, None, None, "Active", None, None, 0, "Low", at(days=1), 3)],
    ),
    "subscription_change_feed": (
        archive(
            *((uid, at(), {}) for uid in ("changed", "and back")),
            *((uid, at(hours=1), {"plan": None}) for uid in ("changed", "and back")),
            ("and back", at(hours=168), {}),
            ("new", at(), {"received_at": at(microseconds=1)}),
        ),
        [
            (
                "changed",
                "update",
                "Basic",
                None,
                "Active",
                "Active",
                None,
                None,
                at(hours=1),
            ),
            ("new", "insert", None, "Basic", None, "Active", None, None, at()),
        ],
    ),
    "subscriber_groups": (
        archive(
            ("c", at(), make_person("Ana", "1990", "Rua 1")),
            ("b", at(), make_person("Ana", "1990", "Rua 2")),
            ("a", at(), make_person("Anna", "1990", "Rua 2")),
            *((uid, at(), make_person("Ana", "", None)) for uid in "de"),
        ),
        [("a", "a", 3), ("b", "a", 3), ("c", "a", 3), ("d", "d", 1), ("e", "e", 1)],
    ),
    "address_state_check": (
        archive(
            *(
                ("a", at(), {"state_uf": "SP", "address": a})
                for a in ("/ sp  ", "x / RJ", "x /SP")
            ),
            (None, at(), {"state_uf": "sp", "address": "x / sp"}),
        ),
        [
            ("SP", None, "unknown", 1, 1),
            ("SP", "RJ", "differ", 1, 1),
            ("SP", "SP", "agree", 1, 1),
            ("sp", "SP", "differ", 1, 0),
        ],
    ),
    "coarsened_subscriber_export": (
        archive(
            *(
                (str(n), at(), {"state_uf": "SP", "birth_date": f"199{n}-01-01"})
                for n in range(10)
            ),
            *(
                (f"b{n}", at(), {"state_uf": str(n), "birth_date": "1980-01-01"})
                for n in range(10)
            ),
            *(
                (f"c{n}", at(), {"state_uf": "RJ", "birth_date": "1990-01-01"})
                for n in range(9)
            ),
            ("undated", at(), {"birth_date": "1990-02-30"}),
            ("withheld", at(), {"gender": "F"}),
        ),
        [
            (*attributes, None, "Basic", "Active", None)
            for attributes in ((0, "SP", 1990), (1, None, 1980), (2, None, None))
            for _ in range(10)
        ],
    ),
    "table_version_compare": (
        archive(
            ("a", at(), {}),
            ("a", at(days=5, milliseconds=-1), GOLD),
            ("a", at(days=5), {"plan": None}),
        ),
        [(None, 2, 2, 0, 2), ("Gold", 2, 0, 2, -2)],
    ),
}


@pytest.fixture(scope="module")
def results(spark, request, tmp_path_factory) -> Iterator[dict[str, Future]]:
    """Run the selected examples concurrently, since no single one saturates the available cores."""

    def run_example(name: str, data_dir) -> list[tuple]:
        tables, _, *condition = EXAMPLES[name]
        result_df = get_all_queries()[name](
            spark.newSession(), write_dataset(data_dir, **tables)
        )
        return collect_sorted_rows(
            result_df.filter(*condition) if condition else result_df
        )

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    query_names = [item.callspec.params["name"] for item in selected_tests]
    with ThreadPoolExecutor(3) as pool:
        yield {
            name: pool.submit(run_example, name, tmp_path_factory.mktemp(name))
            for name in query_names
        }


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_returns_expected_rows(results, name):
    assert results[name].result() == EXAMPLES[name][1]
