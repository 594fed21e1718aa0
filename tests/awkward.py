"""Random dataset generator biased towards edge cases and boundary values.

All data is synthetic, including the personal details and the intentionally malformed JSON.
"""

import json
import random
from datetime import UTC, date, datetime, timedelta

from planlake.schema import RECORD_FIELDS, SERVICE_FIELDS
from planlake.sources.landing import format_hour_folder
from tests.building import at, format_epoch_millis

END = at(days=100)

FIELD_VALUES = {
    "plan": ["Gold", "Basic", "Premium", "Standard", "Free Trial"] * 3
    + ["gold", " Gold ", "\tGold", "Básico", "Stxxxent", "Starder", "G😀ld", "", None],
    "status": ["Active"] * 6
    + ["Cancelled", "Blocked"] * 2
    + ["Paused", "active", "", None],
    "gender": ["M", "F", "f", "", None],
    "state_uf": ["SP", "SP", "RJ", "sp", "SP ", "", None],
    "payment_method": ["Card", "Slip", "", None],
    "payment_term": ["Up front", None],
    "subscription_term": ["Monthly", "Yearly", None],
    "id": [*range(8), -1, 2**63 - 1, -(2**63), None],
    "birth_date": ["1990-05-01", "1994-05-02", "2000-02-29", "1900-01-01", "2024-05-01"]
    * 2
    + [
        "1899-12-31",
        "2023-02-29",
        "0000-00-00",
        "2071-01-01",
        "1990-5-1",
        "1990-05-01\n",
    ]
    + [" 1990-05-01", "01/05/1990", "１９９０-05-01", "", None],
    "createdat": [f"2023-12-{day:02} 23:59:59" for day in (1, 6, 7, 8, 20, 31)] * 6
    + [
        "2024-03-10 02:30:00",
        "2023-06-30 23:59:60",
        "2023-01-01 24:00:00",
        "2023-02-30 00:00:00",
    ]
    + [
        "1899-12-31 23:59:59",
        "2030-01-01 00:00:00",
        "2023-01-01T00:00:00",
        "2023-01-01",
        "",
        None,
    ],
}
NAMES = [
    "Ana Lima",
    "ANA LIMA",
    "Ána Lima",
    "Ána Lima",
    'Ana "😀" L\\ma',
    "Al",
    "A",
    "",
    None,
]
ADDRESS_SUFFIXES = [
    " / SP",
    " / rj  ",
    " / SP\n",
    " /SP",
    " / ÇÁ",
    "\t\\ 1 \u0000",
    "\r\nb\rc",
]
INVALID_UPDATE_TIMES = [
    "1704067200",
    "1704067200000\n",
    "+704067200000",
    "١٧٠٤٠٦٧٢٠٠٠٠٠",
    "",
    None,
]
EDGE_CASE_UPDATE_TIMES = ["0000000000001", "9999999999999", "1" * 18, "9" * 19]
EDGE_CASE_JSON_VALUES = [
    True,
    7,
    2.5,
    2**63,
    "3",
    {"plan": "inner", "list": [1, "x"]},
    [],
    ["a"],
    None,
]
MALFORMED_LINES = [
    "",
    " \t ",
    "not json",
    "null",
    "17",
    '"text"',
    "{}",
    "<p>busy</p>",
    " ",
]
EDGE_CASE_ARRAYS = ["[]", " [\n] ", "[null]", "[3]", '["{}"]']
MALFORMED_BODIES = [None, "", " ", *EDGE_CASE_ARRAYS, '{"id": 1}', "[{}]", "[[]]"]
FILE_NAMES = ["a.json"] * 9 + ["b c:[1].gz", "x/../y", "_a=1", ".a.crc", ""]
MALFORMED_PAYLOADS = [
    None,
    b"",
    b" ",
    b"ping",
    b'{"plan": "B\xe1sico"}',
    b"\xed\xa0\x80",
    b"{\r\n}",
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every input table, satisfying only its documented constraints."""
    rng = random.Random(seed)
    lines, messages = _generate_feed(rng)
    responses, profiles = _generate_responses_and_profiles(rng)
    return {
        "subscription_events": _generate_archive(rng),
        "landing_lines": lines,
        "topic_messages": messages,
        "api_responses": responses,
        "user_profiles": profiles,
        "job_runs": [_generate_job_run(rng, run_id) for run_id in range(500)],
    }


def _generate_timestamp(rng: random.Random) -> datetime:
    """Sample from a coarse time grid so ties and exact 30-minute or 30-day gaps are common."""
    day = rng.choice([0, 1, 30, 31, 59, 60, 69, 70, 91, 93, 97, 99])
    return at(
        days=day,
        minutes=rng.choice([0, 0, 30, 60, 150]),
        milliseconds=rng.randint(-1, 1),
    )


def _generate_record(rng: random.Random, updated_at: datetime, people: int) -> dict:
    person_id = 0 if rng.random() < 1 / 3 else rng.randrange(people)
    record = {name: rng.choice(values) for name, values in FIELD_VALUES.items()}
    return record | {
        "uid": rng.choices(
            [f"u{person_id}", "U0", "", "～", "😀", None], [60, 1, 1, 1, 1, 2]
        )[0],
        "user_name": rng.choice(NAMES) if person_id % 2 else f"Pessoa {person_id * 37}",
        "address": rng.choice(
            [f"Rua {person_id // 3}{rng.choice(ADDRESS_SUFFIXES)}", "", None]
        ),
        "updatedat": rng.choices(
            [
                format_epoch_millis(updated_at),
                rng.choice(INVALID_UPDATE_TIMES),
                rng.choice(EDGE_CASE_UPDATE_TIMES),
            ],
            [40, 4, 1],
        )[0],
    }


def _generate_archive(rng: random.Random) -> list[dict]:
    rows = [
        {"message_id": 10_000, "received_at": END},
        {"message_id": -1, "received_at": END},
    ]
    for message_id in rng.sample(range(10_000), 700):
        updated_at = _generate_timestamp(rng)
        received_at = rng.choice(
            [
                updated_at,
                updated_at + timedelta(microseconds=999),
                _generate_timestamp(rng),
            ]
        )
        record = (
            rng.choice(rows)
            if rng.random() < 0.05
            else _generate_record(rng, updated_at, people=90)
        )
        rows.append(record | {"message_id": message_id, "received_at": received_at})
    rows += rng.choices(rows, k=80)
    rng.shuffle(rows)
    return rows


def _generate_json_object(rng: random.Random, fields: tuple[str, ...]) -> str:
    record = _generate_record(rng, _generate_timestamp(rng), people=120)
    values = {name: record[name.lower()] for name in fields if rng.random() < 0.95}
    if values.get("updatedAt") not in INVALID_UPDATE_TIMES and rng.random() < 0.8:
        values["updatedAt"] = int(values["updatedAt"])
    if rng.random() < 0.4:
        values[rng.choice([*fields, "state_uf", "PLAN", "é.x", ""])] = rng.choice(
            EDGE_CASE_JSON_VALUES
        )
    shuffled = dict(rng.sample(sorted(values.items()), len(values)))
    text = json.dumps(shuffled, ensure_ascii=rng.random() < 0.5, separators=(",", ":"))
    return text[: rng.randrange(1, len(text))] if rng.random() < 0.08 else f" {text}\t"


def _generate_feed(rng: random.Random) -> tuple[list[dict], list[dict]]:
    # The first timestamp is the end of daylight saving time in São Paulo.
    hours = [datetime(2018, 2, 18, 2, tzinfo=UTC), at(days=69, hours=5), at(days=99)]
    lines, messages = [], []
    for i in range(400):
        received_at = rng.choice(hours) + timedelta(minutes=rng.choice([-30, 0, 30]))
        text = (
            rng.choice(MALFORMED_LINES)
            if rng.random() < 0.1
            else _generate_json_object(rng, RECORD_FIELDS)
        )
        if lines and rng.random() < 0.05:
            text = lines[-1]["line_text"]
        line = {
            "hour_folder": format_hour_folder(received_at),
            "file_name": rng.choice(FILE_NAMES),
            "landed_at": received_at,
            "line_text": text,
        }
        for _ in range(rng.choices([0, 1, 2], [1, 12, 1])[0]):
            lines.append(line | {"line_id": len(lines)})
        message = {
            "partition_no": i % 3,
            "message_offset": 2**40 + i // 3,
            "received_at": received_at,
            "payload": (
                rng.choice(MALFORMED_PAYLOADS) if rng.random() < 0.1 else text.encode()
            ),
        }
        messages += [message] * rng.choices([0, 1, 3], [2, 12, 1])[0]
    rng.shuffle(lines)
    rng.shuffle(messages)
    return lines, messages


def _generate_responses_and_profiles(
    rng: random.Random,
) -> tuple[list[dict], list[dict]]:
    responses, profiles = [], []
    for request_id in range(200):
        fetched_at = _generate_timestamp(rng) + timedelta(
            microseconds=rng.choice([0, 499, 500, 501])
        )
        extra_element = rng.choice(["", "", ", 5", ', {"id": "x"}', ", null"])
        body = f"\n[{_generate_json_object(rng, SERVICE_FIELDS)}{extra_element}]"
        offset_micros = rng.choice(
            [0, 600_000_000, 600_000_001, 10**12]
        ) * rng.choice([1, -1])
        response = {
            "fetched_at": fetched_at,
            "http_status": rng.choice([200, 500, None]),
            "body": rng.choice(MALFORMED_BODIES) if rng.random() < 0.3 else body,
        }
        profile = _generate_record(rng, fetched_at, people=30) | {
            "captured_at": fetched_at + timedelta(microseconds=offset_micros),
            "birth_date": rng.choice([date(2000, 2, 29), date(1500, 1, 1), None]),
            "created_at": rng.choice(
                [at(days=69, hours=2.5), at(microseconds=-1), None]
            ),
        }
        for rows, record in ((responses, response), (profiles, profile)):
            if rng.random() < 0.9:
                rows.append(record | {"request_id": request_id})
    return responses, profiles


def _generate_job_run(rng: random.Random, run_id: int) -> dict:
    return {
        "run_id": run_id,
        "job_name": rng.choice(["append", "append", "Append", "medallion"]),
        "attempt": 1,
        "started_at": _generate_timestamp(rng),
        "outcome": rng.choice(["succeeded", "succeeded", "failed", None]),
    }
