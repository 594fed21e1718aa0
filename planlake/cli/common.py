"""Shared CLI options and helpers that build objects from them."""

import json
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, is_dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from planlake.functions.times import LANDING_TIMEZONE
from planlake.sources.dataset import TABLE_SCHEMAS
from planlake.sources.landing import HOUR_OFFSETS, LandingZone, format_hour_folder
from planlake.sources.versioned import VersionedTable
from planlake.sources.warehouse import FILE_FORMATS, Warehouse


@dataclass(frozen=True)
class Command:
    """A CLI subcommand. The docstring of ``run`` is used as its help text."""

    name: str
    run: Callable[[Namespace], None]
    option_groups: Sequence[Callable[[ArgumentParser], None]] = ()


def session() -> SparkSession:
    """Get or create the SparkSession configured by ``spark-submit``."""
    return SparkSession.builder.appName("planlake").getOrCreate()


def print_json(report: object) -> None:
    """Print a dataclass or dict as single-line JSON for a scheduler to parse."""
    print(json.dumps(asdict(report) if is_dataclass(report) else report, default=str))


def read_input(table_name: str, uri: str) -> DataFrame:
    """Read Parquet files using the schema of the given input table."""
    return session().read.schema(TABLE_SCHEMAS[table_name]).parquet(uri)


def stream_input(
    table_name: str, uri: str, max_files_per_batch: int = 10_000
) -> DataFrame:
    """Like :func:`read_input`, but stream a directory, reading each file once as it arrives."""
    reader = session().readStream.schema(TABLE_SCHEMAS[table_name])
    return reader.option("maxFilesPerTrigger", max_files_per_batch).parquet(uri)


def add_uri_option(
    parser: ArgumentParser, flag: str, help_text: str, required: bool = True
) -> None:
    """Add an option that takes a file or directory URI."""
    parser.add_argument(flag, metavar="URI", required=required, help=help_text)


def add_time_option(parser: ArgumentParser, flag: str, help_text: str) -> None:
    """Add an ISO timestamp option that defaults to the current time."""
    parser.add_argument(
        flag,
        type=datetime.fromisoformat,
        default=datetime.now(UTC),
        metavar="TIME",
        help=f"{help_text}, in ISO form and in UTC unless it names an offset (default: now)",
    )


def warehouse_options(parser: ArgumentParser) -> None:
    """Add the options used by :func:`get_warehouse`."""
    add_uri_option(parser, "--output", "folder of the tables")
    parser.add_argument("--database", default="planlake", help="default: %(default)s")
    parser.add_argument(
        "--format", choices=FILE_FORMATS, default="parquet", help="of the files"
    )


def get_warehouse(options: Namespace) -> Warehouse:
    """Return the warehouse specified by the CLI options."""
    return Warehouse(session(), options.database, options.output, options.format)


def table_options(parser: ArgumentParser) -> None:
    """Add the options used by :func:`get_table`."""
    parser.add_argument(
        "table", help="a versioned table, such as bronze, silver or plans"
    )
    warehouse_options(parser)


def get_table(options: Namespace) -> VersionedTable:
    """Return the versioned table specified by the CLI options."""
    return VersionedTable(get_warehouse(options), options.table)


def archive_options(parser: ArgumentParser) -> None:
    """Add the option used by :func:`load_archive`."""
    add_uri_option(parser, "--archive", "the subscription_events table")


def load_archive(options: Namespace) -> DataFrame:
    """Load the event archive specified by the CLI options."""
    return read_input("subscription_events", options.archive)


def listing_options(parser: ArgumentParser) -> None:
    """Add the option for the landing zone listing URI."""
    add_uri_option(parser, "--listing", "the landing_lines table")


def landing_options(parser: ArgumentParser) -> None:
    """Add the option used by :func:`get_landing_zone`."""
    add_uri_option(parser, "--landing", "root of the hour folders")


def get_landing_zone(options: Namespace) -> LandingZone:
    """Return the landing zone specified by the CLI options."""
    return LandingZone(session(), options.landing)


def hour_options(parser: ArgumentParser) -> None:
    """Add the options used by :func:`get_landing_zone` and :func:`get_hour_folders`."""
    landing_options(parser)
    add_time_option(parser, "--run-time", "the time whose hour is read")
    parser.add_argument(
        "--zone", default=LANDING_TIMEZONE, help="time zone of the folder names"
    )
    group = parser.add_mutually_exclusive_group()
    group.add_argument(
        "--offset",
        type=int,
        choices=HOUR_OFFSETS,
        default=0,
        help="-1 for the hour before",
    )
    group.add_argument(
        "--hours", nargs="+", metavar="yyyy/MM/dd/HH", help="exactly these hours"
    )
    group.add_argument("--all-hours", action="store_true", help="every hour folder")


def get_hour_folders(options: Namespace) -> list[str] | None:
    """Return the hour folders selected by the CLI options, or ``None`` for all hours."""
    if options.all_hours:
        return None
    return options.hours or [
        format_hour_folder(options.run_time, options.zone, options.offset)
    ]
