"""Batch and streaming ingestion commands."""

import uuid
from argparse import ArgumentParser, Namespace
from datetime import datetime

from planlake.cli import common
from planlake.cli.common import (
    Command,
    get_hour_folders,
    get_landing_zone,
    print_json,
    get_warehouse,
)
from planlake.operators.decoding import landing_records
from planlake.plans.catalog_append import ResumableAppend, append_hours
from planlake.plans.medallion import Medallion
from planlake.plans.platform import run_platform
from planlake.plans.publishing import publish_responses, replay_archive
from planlake.plans.retry import MAX_RETRIES, RETRY_DELAY_SECONDS, with_retries
from planlake.plans.star import ReportingStar
from planlake.reports.billing import BillingLedger
from planlake.sources.topic import FolderTopic, KafkaTopic, Topic
from planlake.state.current import CurrentStateTable
from planlake.state.history import HistoryTable
from planlake.streaming import ingest, updates
from planlake.streaming.closed_hours import ClosedHourGold
from planlake.subscribers.export import MIN_GROUP_SIZE, SubscriberExport

_UPDATE_VIEWS = {
    "current": updates.CurrentStateUpsert,
    "windows": updates.HourlyPlanWindows,
    "alerts": updates.CancellationAlerts,
    "bursts": updates.UpdateSessions,
    "closed-hours": ClosedHourGold,
}


def _run_medallion(options: Namespace) -> None:
    """Overwrite the bronze, silver and gold (PLANS) tables from landing files."""
    job = Medallion(get_warehouse(options))
    landing = get_landing_zone(options)
    hours = get_hour_folders(options)
    report = with_retries(
        lambda: job.run(landing, options.run_time, hours, options.run_id),
        options.retries,
        options.retry_pause,
    )
    print_json(
        {
            "run_id": report.run_id,
            "row_counts": report.row_counts,
            "silver_history": [commit.summary() for commit in report.silver_history],
            "gold_history": [commit.summary() for commit in report.gold_history],
            "gold_leftovers": job.gold.leftovers(),
        }
    )


def _add_retry_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--run-id", default=uuid.uuid4().hex, help="repeat it to resume a run"
    )
    parser.add_argument(
        "--retries", type=int, default=MAX_RETRIES, help="default: %(default)s"
    )
    parser.add_argument(
        "--retry-pause", type=float, default=RETRY_DELAY_SECONDS, metavar="SECONDS"
    )


def _append(options: Namespace) -> None:
    """Append hourly landing data to the raw table and its counts to the plans table."""
    warehouse = get_warehouse(options)
    landing = get_landing_zone(options)
    hours = get_hour_folders(options)
    if options.once:
        print_json(ResumableAppend(warehouse).run(landing, hours))
    else:
        print_json(append_hours(landing, warehouse, hours))


def _add_append_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--once", action="store_true", help="use tables that take each hour once"
    )


def _publish(options: Namespace) -> None:
    """Join API responses with user profiles and publish the records to a topic."""
    responses = common.read_input("api_responses", options.responses)
    profiles = common.read_input("user_profiles", options.profiles)
    print_json(publish_responses(responses, profiles, _get_topic(options)))


def _add_publish_options(parser: ArgumentParser) -> None:
    common.add_uri_option(parser, "--responses", "the api_responses table")
    common.add_uri_option(parser, "--profiles", "the user_profiles table")


def _run_platform(options: Namespace) -> None:
    """Publish, land and load responses in a new directory, then reconcile both jobs' outputs."""
    responses = common.read_input("api_responses", options.responses)
    profiles = common.read_input("user_profiles", options.profiles)
    print_json(
        run_platform(responses, profiles, get_warehouse(options), options.run_time)
    )


def _add_platform_options(parser: ArgumentParser) -> None:
    common.add_time_option(
        parser, "--run-time", "the time with which the zones are stamped"
    )


def _load_star(options: Namespace) -> None:
    """Incrementally load archive or landing records into the star schema."""
    star = ReportingStar(get_warehouse(options))
    if options.archive:
        n_facts = star.load(
            common.load_archive(options), "archive", "message_id", is_stored=True
        )
    else:
        listing = common.read_input("landing_lines", options.listing)
        n_facts = star.load(landing_records(listing), "landing", "line_id")
    star.validate()
    print_json({"new_facts": n_facts})


def _add_star_options(parser: ArgumentParser) -> None:
    group = parser.add_mutually_exclusive_group(required=True)
    group.add_argument("--archive", metavar="URI", help="the subscription_events table")
    group.add_argument("--listing", metavar="URI", help="the landing_lines table")


def _bill(options: Namespace) -> None:
    """Write charges to the billing ledger for one month or for all archived months."""
    ledger = BillingLedger(get_warehouse(options))
    ledger.bill(common.load_archive(options), options.month)
    print_json(ledger.table.current().summary())


def _add_bill_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--month",
        type=lambda text: datetime.strptime(text, "%Y-%m").date(),
        metavar="yyyy-MM",
    )


def _export(options: Namespace) -> None:
    """Export de-identified, k-anonymous subscriptions for external analysts."""
    print_json(
        SubscriberExport(get_warehouse(options)).run(
            common.load_archive(options), options.k
        )
    )


def _add_export_options(parser: ArgumentParser) -> None:
    help_text = "fewest rows that may share their traits (default: %(default)s)"
    parser.add_argument("--k", type=int, default=MIN_GROUP_SIZE, help=help_text)


def _replay(options: Namespace) -> None:
    """Replay all archived messages to a topic to bootstrap a new consumer."""
    replay_archive(common.load_archive(options), _get_topic(options))


def _build_state(options: Namespace) -> None:
    """Build the current-state and history (validity period) tables from the archive."""
    warehouse = get_warehouse(options)
    events = common.load_archive(options)
    CurrentStateTable(warehouse).rebuild(events)
    HistoryTable(warehouse).load_archive(events)


def _merge_state(options: Namespace) -> None:
    """Merge new and late-arriving landing records into the tables created by build-state."""
    warehouse = get_warehouse(options)
    listing = common.read_input("landing_lines", options.listing)
    for table in (CurrentStateTable(warehouse), HistoryTable(warehouse)):
        table.merge(landing_records(listing, table.FIELDS))


def _stream_files(options: Namespace) -> None:
    """Stream landing files into the bronze, silver and gold tables as they arrive."""
    job = ingest.StreamingMedallion(get_warehouse(options))
    job.start(get_landing_zone(options).read_stream(), options.every).awaitTermination()


def _stream_topic(options: Namespace) -> None:
    """Stream topic messages into the raw table or, with --landing, into the landing zone."""
    warehouse = get_warehouse(options)
    if options.landing:
        job = ingest.TopicToLanding(warehouse, get_landing_zone(options))
    else:
        job = ingest.TopicToCatalog(warehouse)
    if options.messages:
        messages = common.stream_input("topic_messages", options.messages)
    else:
        messages = _get_topic(options).read_stream(warehouse.spark)
    job.start(messages, options.every).awaitTermination()


def _add_stream_topic_options(parser: ArgumentParser) -> None:
    _add_topic_options(parser, or_consumed=True)
    common.add_uri_option(
        parser, "--landing", "root of the hour folders to write", required=False
    )


def _stream_updates(options: Namespace) -> None:
    """Maintain a streaming view of subscription updates as new archive files arrive."""
    job = _UPDATE_VIEWS[options.view](get_warehouse(options))
    events = common.stream_input("subscription_events", options.archive)
    job.start(events, options.every).awaitTermination()


def _add_view_options(parser: ArgumentParser) -> None:
    parser.add_argument("view", choices=_UPDATE_VIEWS)
    common.archive_options(parser)


def _add_stream_options(parser: ArgumentParser) -> None:
    common.warehouse_options(parser)
    parser.add_argument(
        "--every", help="keep running, such as '1 minute' (default: catch up once)"
    )


def _add_topic_options(parser: ArgumentParser, or_consumed: bool = False) -> None:
    group = parser.add_mutually_exclusive_group(required=True)
    group.add_argument("--kafka", nargs=2, metavar=("SERVERS", "TOPIC"))
    group.add_argument("--folder", metavar="URI", help="a folder in place of a topic")
    if or_consumed:
        group.add_argument(
            "--messages", metavar="URI", help="a folder of topic_messages files"
        )


def _get_topic(options: Namespace) -> Topic:
    return KafkaTopic(*options.kafka) if options.kafka else FolderTopic(options.folder)


_HOURLY_LOAD_OPTIONS = (common.hour_options, common.warehouse_options)
_ARCHIVE_LOAD_OPTIONS = (common.archive_options, common.warehouse_options)

COMMANDS = (
    Command("medallion", _run_medallion, [*_HOURLY_LOAD_OPTIONS, _add_retry_options]),
    Command("append", _append, [*_HOURLY_LOAD_OPTIONS, _add_append_options]),
    Command("publish", _publish, [_add_publish_options, _add_topic_options]),
    Command("replay", _replay, [common.archive_options, _add_topic_options]),
    Command(
        "platform",
        _run_platform,
        [_add_publish_options, common.warehouse_options, _add_platform_options],
    ),
    Command("load-star", _load_star, [_add_star_options, common.warehouse_options]),
    Command("bill", _bill, [*_ARCHIVE_LOAD_OPTIONS, _add_bill_options]),
    Command("export", _export, [*_ARCHIVE_LOAD_OPTIONS, _add_export_options]),
    Command("build-state", _build_state, _ARCHIVE_LOAD_OPTIONS),
    Command(
        "merge-state", _merge_state, [common.listing_options, common.warehouse_options]
    ),
    Command(
        "stream-files", _stream_files, [common.landing_options, _add_stream_options]
    ),
    Command(
        "stream-topic", _stream_topic, [_add_stream_topic_options, _add_stream_options]
    ),
    Command(
        "stream-updates", _stream_updates, [_add_view_options, _add_stream_options]
    ),
)
