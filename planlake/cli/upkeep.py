"""Maintenance commands for stored data."""

from argparse import ArgumentParser, Namespace
from datetime import timedelta

from planlake.cli import common
from planlake.cli.common import (
    Command,
    get_hour_folders,
    get_landing_zone,
    print_json,
    get_table,
    get_warehouse,
)
from planlake.maintenance.landing import LandingValidator, backfill, compact
from planlake.maintenance.raw import (
    BY_MESSAGE_AND_FILE,
    PERSONAL_DATA_RETENTION,
    deduplicate_events,
    purge_expired_personal_data,
)
from planlake.plans.medallion import Medallion
from planlake.session import temporary_scratch
from planlake.sources.landing import LandingZone
from planlake.sources.versioned import DATA_RETENTION, HISTORY_RETENTION


def _compact(options: Namespace) -> None:
    """Compact hourly landing data into a few large files under a separate root."""
    source = get_landing_zone(options)
    compact(
        source, LandingZone(source.spark, options.target), get_hour_folders(options)
    )


def _validate(options: Namespace) -> None:
    """Store valid landing records and quarantine invalid lines with a rejection reason."""
    listing = common.read_input("landing_lines", options.listing)
    print_json(LandingValidator(get_warehouse(options)).run(listing))


def _backfill(options: Namespace) -> None:
    """Append landing records missed by scheduled runs and previous backfills."""
    listing = common.read_input("landing_lines", options.listing)
    job_runs = common.read_input("job_runs", options.runs)
    table = backfill(listing, job_runs, get_warehouse(options))
    print_json({"table": table.name, "n_rows": table.read().count()})


def _add_backfill_options(parser: ArgumentParser) -> None:
    common.add_uri_option(parser, "--runs", "the job_runs table")


def _expire(options: Namespace) -> None:
    """Expire old table versions and list the directories that are safe to delete."""
    table = get_table(options)
    table.expire(
        options.now, timedelta(options.data_days), timedelta(options.history_days)
    )
    print_json({"table": table.name, "leftovers": table.leftovers()})


def _add_expire_options(parser: ArgumentParser) -> None:
    common.add_time_option(parser, "--now", "the time from which ages are counted")
    _add_days_option(parser, "--data-days", DATA_RETENTION, "a version stays readable")
    _add_days_option(
        parser, "--history-days", HISTORY_RETENTION, "a version stays listed"
    )


def _restore(options: Namespace) -> None:
    """Restore the bronze, silver and gold (PLANS) tables to an earlier version."""
    commits = Medallion(get_warehouse(options)).restore(
        options.version, options.run_time
    )
    print_json({layer: commit.summary() for layer, commit in commits.items()})


def _add_restore_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--version", type=int, required=True, help="as 'history plans' lists it"
    )
    common.add_time_option(parser, "--run-time", "the time of the restore")


def _deduplicate(options: Namespace) -> None:
    """Write a deduplicated copy of the archive."""
    deduplicate_events(common.load_archive(options)).write.parquet(options.target)


def _purge(options: Namespace) -> None:
    """Copy the archive, purging personal data past its post-cancellation retention period."""
    events = common.load_archive(options)
    with temporary_scratch(events.sparkSession):
        purged = purge_expired_personal_data(
            events, timedelta(options.days), BY_MESSAGE_AND_FILE
        )
        purged.write.parquet(options.target)


def _add_purge_options(parser: ArgumentParser) -> None:
    _add_days_option(
        parser,
        "--days",
        PERSONAL_DATA_RETENTION,
        "personal data outlasts a cancellation",
    )


def _add_target_options(parser: ArgumentParser) -> None:
    common.add_uri_option(
        parser, "--target", "where the copy goes; the source stays as it is"
    )


def _add_days_option(
    parser: ArgumentParser, flag: str, default: timedelta, description: str
) -> None:
    help_text = f"how long {description} (default: %(default)s)"
    parser.add_argument(
        flag, type=float, default=default.days, metavar="DAYS", help=help_text
    )


_LISTING_LOAD_OPTIONS = (common.listing_options, common.warehouse_options)

COMMANDS = (
    Command("compact", _compact, [common.hour_options, _add_target_options]),
    Command("validate", _validate, _LISTING_LOAD_OPTIONS),
    Command("backfill", _backfill, [*_LISTING_LOAD_OPTIONS, _add_backfill_options]),
    Command("expire", _expire, [common.table_options, _add_expire_options]),
    Command("restore", _restore, [common.warehouse_options, _add_restore_options]),
    Command("deduplicate", _deduplicate, [common.archive_options, _add_target_options]),
    Command(
        "purge",
        _purge,
        [common.archive_options, _add_target_options, _add_purge_options],
    ),
)
