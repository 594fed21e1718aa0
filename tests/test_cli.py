"""Tests for the command-line interface."""

import json
import uuid
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from planlake.cli import ALL_COMMANDS, main
from planlake.registry import get_all_queries, get_sql_definition
from planlake.sources.dataset import TABLE_SCHEMAS
from tests.building import (
    make_arrow_table,
    at,
    make_event,
    write_landing_file,
    write_dataset,
)
from tests.comparing import assert_results_equal, run_sql

pytestmark = pytest.mark.usefixtures("spark")

INPUT_TABLES = {
    "--archive": "subscription_events",
    "--listing": "landing_lines",
    "--profiles": "user_profiles",
    "--responses": "api_responses",
    "--runs": "job_runs",
}


@pytest.fixture
def database(tmp_path) -> list[str]:
    return ["--database", f"cli_{uuid.uuid4().hex}", "--output", str(tmp_path / "lake")]


@pytest.fixture
def hour(landing) -> list[str]:
    write_landing_file(
        landing, "2024/05/01/10/a.json", {"plan": "Gold"}, {"plan": "Gold"}
    )
    return ["--landing", landing.folder.uri, "--run-time", "2024-05-01T10:50:00-03:00"]


def run_cli(capsys, *arguments: str) -> str:
    assert main(arguments) == 0
    return capsys.readouterr().out


def build_input_option(flag: str, data_dir: str) -> list[str]:
    return [flag, f"{data_dir}/{INPUT_TABLES[flag]}.parquet"]


def run_reference_sql(query_name: str, data_dir: str) -> pa.Table:
    return run_sql(get_sql_definition(get_all_queries()[query_name]), data_dir)


def test_medallion_run_supports_time_travel_restore_and_expiry(capsys, hour, database):
    for _ in range(2):
        report = json.loads(run_cli(capsys, "medallion", *hour, *database))
    assert report["row_counts"] == {"bronze": 2, "silver": 2, "gold": 1}
    assert len(run_cli(capsys, "history", "plans", *database).splitlines()) == 2
    assert "25.00" in run_cli(capsys, "show", "plans", "--version", "0", *database)
    assert "25.00" in run_cli(
        capsys, "show", "plans", "--as-of", "2024-05-01T13:50", *database
    )
    assert main(["show", "plans", "--as-of", "2024-05-01T13:49", *database]) == 1
    restored = json.loads(run_cli(capsys, "restore", "--version", "1", *database))
    assert restored["gold"]["operation"] == "restore"
    expired = json.loads(
        run_cli(capsys, "expire", "plans", "--now", "2024-05-20", *database)
    )
    assert ["table_version=0-" in folder for folder in expired["leftovers"]] == [True]
    assert main(["show", "plans", "--version", "0", *database]) == 1


def test_run_fails_if_hour_partition_is_missing(caplog, hour, database):
    assert (
        main(["medallion", *hour, *database, "--offset", "-1", "--retry-pause", "0"])
        == 1
    )
    assert "2024/05/01/09" in caplog.records[-1].message


@pytest.mark.parametrize(("options", "raw_rows"), [([], 4), (["--once"], 2)])
def test_append_is_idempotent_only_with_once_flag(
    capsys, hour, database, options, raw_rows
):
    for _ in range(2):
        report = json.loads(run_cli(capsys, "append", *hour, *database, *options))
    assert report["raw_rows"] == raw_rows


def test_messages_flow_from_topic_through_landing_zone_to_gold(
    capsys, tmp_path, database
):
    (tmp_path / "topic").mkdir()
    messages = make_arrow_table(
        TABLE_SCHEMAS["topic_messages"], [(0, 5, at(), b'{"plan": "Gold"}')]
    )
    pq.write_table(messages, tmp_path / "topic" / "0.parquet")
    landing_args = ["--landing", str(tmp_path / "landing")]
    run_cli(
        capsys,
        "stream-topic",
        "--messages",
        str(tmp_path / "topic"),
        *landing_args,
        *database,
    )
    run_cli(capsys, "stream-files", *landing_args, *database)
    assert "|Gold|25.00|High|1 " in run_cli(capsys, "show", "live_plans", *database)

    run_cli(
        capsys,
        "compact",
        *landing_args,
        "--all-hours",
        "--target",
        str(tmp_path / "compacted"),
    )
    output = run_cli(
        capsys, "inspect", "--landing", str(tmp_path / "compacted"), "--all-hours"
    )
    assert "Scan json" in output and "n_rows" in output and "High" in output


def test_every_published_message_can_be_consumed(
    capsys, small_data, tmp_path, database
):
    input_args = [
        *build_input_option("--responses", small_data),
        *build_input_option("--profiles", small_data),
    ]
    report = json.loads(
        run_cli(capsys, "publish", *input_args, "--folder", str(tmp_path / "topic"))
    )
    assert report["published"] == pq.read_table(tmp_path / "topic").num_rows > 0
    run_cli(capsys, "stream-topic", "--folder", str(tmp_path / "topic"), *database)
    assert (
        pq.read_table(tmp_path / "lake" / "live_subscriptions").num_rows
        == report["published"]
    )


def test_sql_command_registers_view_and_function(capsys, hour):
    statement = "SELECT fn_subscription_sla(max(subscription_plan)), count(*) FROM vw_subscription"
    assert "|High|2|" in run_cli(capsys, "sql", statement, *hour).replace(" ", "")


def test_build_state_then_merge_state_matches_reference_sql(
    capsys, small_data, database, tmp_path
):
    run_cli(
        capsys, "build-state", *build_input_option("--archive", small_data), *database
    )
    run_cli(
        capsys, "merge-state", *build_input_option("--listing", small_data), *database
    )
    query_by_table = {
        "current_state": "subscription_upsert",
        "subscription_periods": "subscription_history_merge",
    }
    for table, query in query_by_table.items():
        run_cli(capsys, "show", table, *database, "--save", str(tmp_path / table))
        assert_results_equal(
            pq.read_table(tmp_path / table), run_reference_sql(query, small_data)
        )


def test_validate_and_backfill_report_row_counts(capsys, small_data, database):
    listing_args = build_input_option("--listing", small_data)
    report = json.loads(run_cli(capsys, "validate", *listing_args, *database))
    assert (
        report["rejected"]
        == run_reference_sql("landing_quarantine", small_data).num_rows
    )
    runs_args = build_input_option("--runs", small_data)
    report = json.loads(
        run_cli(capsys, "backfill", *listing_args, *runs_args, *database)
    )
    assert (
        report["n_rows"]
        == run_reference_sql("missed_records_backfill", small_data).num_rows
    )


@pytest.mark.parametrize(
    ("command", "query"),
    [("deduplicate", "raw_deduplicate"), ("purge", "cancelled_data_purge")],
)
def test_archive_cleanup_matches_reference_sql(
    capsys, small_data, tmp_path, command, query
):
    target = tmp_path / "cleaned"
    run_cli(
        capsys,
        command,
        *build_input_option("--archive", small_data),
        "--target",
        str(target),
    )
    assert_results_equal(pq.read_table(target), run_reference_sql(query, small_data))


def test_archive_can_be_replayed_and_streamed(capsys, tmp_path, database):
    (tmp_path / "archive").mkdir()
    cancellations = [make_event(1, "a", plan="Gold", status="Cancelled")] * 2
    events = make_arrow_table(TABLE_SCHEMAS["subscription_events"], cancellations)
    pq.write_table(events, tmp_path / "archive" / "0.parquet")
    archive_args = ["--archive", str(tmp_path / "archive")]
    run_cli(capsys, "replay", *archive_args, "--folder", str(tmp_path / "topic"))
    run_cli(capsys, "stream-updates", "alerts", *archive_args, *database)
    assert [
        pq.read_table(tmp_path / name).num_rows for name in ("topic", "lake/alerts")
    ] == [1, 1]
    run_cli(capsys, "stream-updates", "current", *archive_args, *database)
    assert "Cancelled" in run_cli(capsys, "show", "live_current_state", *database)


def test_archive_jobs_report_row_counts(capsys, tmp_path, database):
    events = [make_event(n, f"u{n}", gender="MMF"[n]) for n in range(3)]
    data_dir = write_dataset(tmp_path, subscription_events=events)
    job_args = [*build_input_option("--archive", data_dir), *database]
    assert (
        json.loads(run_cli(capsys, "bill", "--month", "2024-03", *job_args))["n_rows"]
        == 3
    )
    exported = json.loads(run_cli(capsys, "export", "--k", "2", *job_args))
    assert exported == {"released": 2, "withheld": 1}
    assert json.loads(run_cli(capsys, "load-star", *job_args)) == {"new_facts": 3}


def test_platform_reports_row_counts_per_stage_and_rejects_rerun(
    capsys, small_data, database
):
    input_args = [
        *build_input_option("--responses", small_data),
        *build_input_option("--profiles", small_data),
    ]
    counts = json.loads(run_cli(capsys, "platform", *input_args, *database))[
        "row_counts"
    ]
    assert (
        counts["responses"]
        > counts["messages"]
        == counts["silver"]
        == counts["raw"]
        > 0
    )
    assert main(["platform", *input_args, *database]) == 1


def test_readme_lists_every_command_and_query():
    readme = (Path(__file__).parents[1] / "README.md").read_text("utf-8")
    names = [*(command.name for command in ALL_COMMANDS), *get_all_queries()]
    assert [name for name in names if f"`{name}`" not in readme] == []


def test_lists_queries_and_saves_query_results(capsys, small_data, tmp_path):
    assert len(run_cli(capsys, "queries").splitlines()) == len(get_all_queries())
    run_cli(
        capsys,
        "query",
        "field_profile",
        "--data",
        small_data,
        "--save",
        str(tmp_path / "out"),
    )
    assert pq.read_table(tmp_path / "out").num_rows == 14
