"""Tests for the data persisted by the validation, backfill and purge jobs."""

import pyarrow.parquet as pq
import pytest

from planlake.maintenance.landing import LandingValidator, backfill
from planlake.maintenance.raw import IncompletePurgeError, purge
from planlake.operators.decoding import landing_records
from planlake.schema import RECORD_COLUMNS
from planlake.sources.dataset import read_table
from planlake.sources.versioned import VersionedTable
from tests.building import (
    at,
    make_event,
    make_events_df,
    get_local_path,
    reopen_warehouse,
)
from tests.comparing import collect_sorted_rows


def test_every_record_is_either_accepted_or_quarantined(spark, warehouse, awkward_data):
    lines_df = read_table(spark, awkward_data, "landing_lines")
    validator = LandingValidator(warehouse)
    report = validator.run(lines_df)
    accepted_df = validator.accepted.read()
    assert tuple(accepted_df.columns) == RECORD_COLUMNS
    assert (
        0
        < report.accepted
        == accepted_df.dropna(subset=["id", "uid", "plan", "updatedat"]).count()
    )
    assert report.accepted + report.rejected == landing_records(lines_df).count()


def test_backfill_is_incremental_and_idempotent(spark, warehouse, awkward_data):
    lines_df = read_table(spark, awkward_data, "landing_lines")
    job_runs_df = read_table(spark, awkward_data, "job_runs")
    partial_count = (
        backfill(lines_df.filter("line_id < 100"), job_runs_df, warehouse)
        .read()
        .count()
    )
    reopened_warehouse = reopen_warehouse(warehouse)
    all_rows = collect_sorted_rows(
        backfill(lines_df, job_runs_df, reopened_warehouse).read()
    )
    assert (
        0 < partial_count < len(all_rows) == len({line_id for line_id, *_ in all_rows})
    )
    assert (
        collect_sorted_rows(backfill(lines_df, job_runs_df, reopened_warehouse).read())
        == all_rows
    )


@pytest.fixture
def archive(spark, warehouse) -> VersionedTable:
    table = VersionedTable(warehouse, "archive")
    events_df = make_events_df(
        spark,
        make_event(
            1, "expired", at(milliseconds=-1), status="Cancelled", user_name="Gone"
        ),
        make_event(2, "expired", updatedat="junk", user_name="Gone"),
        make_event(
            3, "on the limit", at(days=0), status="Cancelled", user_name="Stays"
        ),
        make_event(4, None, at(days=30), user_name="Stays"),
    )
    table.overwrite(events_df)
    return table


def test_purge_removes_expired_pii_from_all_files_and_is_idempotent(archive):
    for _ in range(2):
        purge(archive)
        actual = collect_sorted_rows(
            archive.read().select("message_id", "user_name", "purged")
        )
        assert actual == [
            (1, None, True),
            (2, None, True),
            (3, "Stays", False),
            (4, "Stays", False),
        ]
        files = get_local_path(archive.warehouse.folder).rglob("*.parquet")
        assert "Gone" not in str(
            [pq.ParquetFile(file).read().to_pylist() for file in files]
        )


def test_purge_raises_when_old_files_cannot_be_deleted(archive):
    with pytest.raises(IncompletePurgeError, match="still hold personal data"):
        purge(VersionedTable(reopen_warehouse(archive.warehouse), "archive"))
