"""Query and inspection commands that do not modify tables."""

import inspect
from argparse import ArgumentParser, Namespace
from datetime import datetime

from pyspark.sql import DataFrame

from planlake.cli import common
from planlake.cli.common import (
    Command,
    get_hour_folders,
    get_landing_zone,
    print_json,
    get_table,
)
from planlake.operators.zones import enrich
from planlake.plans.silver import register_sql_objects
from planlake.quality.volume import count_rows_per_partition
from planlake.registry import get_all_queries
from planlake.session import temporary_scratch
from planlake.sources.versioned import VersionUnavailableError


def _history(options: Namespace) -> None:
    """List the versions of a table."""
    for commit in get_table(options).commits():
        print_json(commit.summary())


def _show(options: Namespace) -> None:
    """Show a table's current version, or time travel to an earlier one."""
    table = get_table(options)
    version = options.version
    if options.as_of:
        commit = table.as_of(options.as_of)
        if commit is None:
            raise VersionUnavailableError(
                f"{table.name} has no version as old as {options.as_of}"
            )
        version = commit.version
    _output_result(table.read(version), options)


def _add_version_options(parser: ArgumentParser) -> None:
    group = parser.add_mutually_exclusive_group()
    group.add_argument(
        "--version", type=int, help="a number that the history command lists"
    )
    group.add_argument(
        "--as-of", type=datetime.fromisoformat, metavar="TIME", help="an ISO time"
    )


def _inspect(options: Namespace) -> None:
    """Show the query plan, partition row counts and sample records for hourly landing data."""
    records = enrich(get_landing_zone(options).read(get_hour_folders(options)))
    records.explain("formatted")
    count_rows_per_partition(records).orderBy("n_rows", ascending=False).show(
        options.rows
    )
    records.show(options.rows)


def _run_sql(options: Namespace) -> None:
    """Run SQL on hourly landing data using the vw_subscription view and fn_subscription_sla(plan)."""
    landing = get_landing_zone(options)
    register_sql_objects(landing.read(get_hour_folders(options)))
    _output_result(landing.spark.sql(options.statement), options)


def _add_sql_options(parser: ArgumentParser) -> None:
    parser.add_argument("statement", help="one Spark SQL query")


def _run_query(options: Namespace) -> None:
    """Run a named query against a dataset directory."""
    spark = common.session()
    with temporary_scratch(spark):
        _output_result(get_all_queries()[options.name](spark, options.data), options)


def _add_query_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "name", choices=get_all_queries(), metavar="NAME", help="as queries lists it"
    )
    common.add_uri_option(parser, "--data", "folder of the input tables")


def _list_queries(_options: Namespace) -> None:
    """List the named queries."""
    for name, query in get_all_queries().items():
        print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")


def _output_result(df: DataFrame, options: Namespace) -> None:
    if options.explain:
        df.explain("formatted")
    if options.save:
        df.write.parquet(options.save)
    else:
        df.show(options.rows, truncate=False)


def _add_preview_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--rows", type=int, default=20, help="rows to show (default: %(default)s)"
    )


def _add_result_options(parser: ArgumentParser) -> None:
    _add_preview_options(parser)
    common.add_uri_option(
        parser, "--save", "write all rows to this new Parquet folder", required=False
    )
    parser.add_argument(
        "--explain", action="store_true", help="also print the physical plan"
    )


COMMANDS = (
    Command("history", _history, [common.table_options]),
    Command(
        "show", _show, [common.table_options, _add_version_options, _add_result_options]
    ),
    Command("inspect", _inspect, [common.hour_options, _add_preview_options]),
    Command(
        "sql", _run_sql, [_add_sql_options, common.hour_options, _add_result_options]
    ),
    Command("query", _run_query, [_add_query_options, _add_result_options]),
    Command("queries", _list_queries),
)
