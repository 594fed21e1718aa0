"""Landing zone maintenance jobs: compaction, validation and backfill."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    isnull,
    octet_length,
    pmod,
    when,
    xxhash64,
)

from planlake.functions.text import is_blank, is_non_empty
from planlake.functions.times import hour_folder, is_epoch_millis
from planlake.functions.values import floor_div
from planlake.operators.decoding import (
    landing_records,
    filter_record_lines,
    with_parsed_record,
)
from planlake.operators.schedule import filter_successful_appends
from planlake.operators.skew import broadcast_if_small
from planlake.schema import RECORD_COLUMNS
from planlake.session import cached, intermediates, materialize
from planlake.sources.landing import LandingZone
from planlake.sources.versioned import VersionedTable
from planlake.sources.warehouse import Table, Warehouse

log = logging.getLogger(__name__)

TARGET_FILE_BYTES = 128 * 1024 * 1024

_LINE_COLUMNS = ("line_id", "hour_folder", "file_name", "reason", "line_text")


def compact(
    source: LandingZone,
    target: LandingZone,
    hours: Sequence[str] | None = None,
    file_bytes: int = TARGET_FILE_BYTES,
) -> None:
    """Compact the given hourly partitions (all by default) into new partitions in ``target``.

    Lines are copied byte for byte, even if malformed; blank lines and hidden files are skipped.
    Each partition gets up to one file per ``file_bytes``, so large ones are written in parallel.
    """
    hours = source.hours() if hours is None else hours
    if existing_hours := sorted(set(hours) & set(target.hours())):
        raise FileExistsError(
            f"{target.folder.uri} already holds {', '.join(existing_hours)}"
        )
    with intermediates(source.spark):
        files = materialize(source.describe_files(hours))
        n_files = floor_div(F.sum("n_bytes"), file_bytes) + 1
        file_counts = files.groupBy("hour_folder").agg(n_files.alias("n_files"))
        lines = source.read_lines(hours, files).filter(~is_blank("line_text"))
        bucketed_lines = lines.join(
            broadcast_if_small(file_counts), "hour_folder"
        ).select(
            "hour_folder",
            "line_text",
            pmod(xxhash64("chunk", "line_text"), "n_files").alias("file_no"),
        )
        target.write_lines(
            bucketed_lines.repartition("hour_folder", "file_no"), "compacted"
        )


def folder_sizes(landing: LandingZone) -> DataFrame:
    """Count the lines, bytes (excluding line endings) and data files in each hourly partition."""
    return (
        landing.read_lines()
        .groupBy("hour_folder")
        .agg(
            count("*").alias("n_lines"),
            F.sum(octet_length("line_text")).alias("n_bytes"),
            count_distinct("file_name").alias("n_files"),
        )
    )


@dataclass(frozen=True)
class ValidationReport:
    """Counts of accepted and quarantined records."""

    accepted: int
    rejected: int


class LandingValidator:
    """Loads valid landing records and quarantines invalid lines with a rejection reason."""

    def __init__(self, warehouse: Warehouse):
        self.accepted = VersionedTable(warehouse, "accepted_records")
        self.quarantine = VersionedTable(warehouse, "quarantined_lines")

    def run(self, listing: DataFrame) -> ValidationReport:
        """Overwrite both tables from a landing listing, reading and parsing each line once."""
        is_valid = isnull("reason")
        validated = landing_records(listing).withColumn("reason", _rejection_reason())
        pruned = validated.withColumn("line_text", when(~is_valid, col("line_text")))
        with cached(pruned.select(*_LINE_COLUMNS, *RECORD_COLUMNS)) as lines:
            accepted = self.accepted.overwrite(
                lines.filter(is_valid).select(*RECORD_COLUMNS)
            )
            rejected = self.quarantine.overwrite(
                lines.filter(~is_valid).select(*_LINE_COLUMNS)
            )
        report = ValidationReport(accepted.n_rows, rejected.n_rows)
        log.info(
            "Accepted %d records and rejected %d", report.accepted, report.rejected
        )
        return report


def _rejection_reason() -> Column:
    return (
        when(~col("readable"), "unreadable")
        .when(~is_non_empty("uid"), "no_uid")
        .when(isnull("id"), "bad_id")
        .when(~is_non_empty("plan"), "no_plan")
        .when(isnull("updatedat") | ~is_epoch_millis("updatedat"), "bad_update_time")
    )


def find_late_arriving_lines(listing: DataFrame, job_runs: DataFrame) -> DataFrame:
    """Return record lines that landed after their hour's last successful append started.

    If an hour has no successful append, all of its record lines are returned.
    """
    last_starts = (
        filter_successful_appends(job_runs)
        .groupBy(hour_folder("started_at").alias("hour_folder"))
        .agg(F.max("started_at").alias("last_start"))
    )
    lines = filter_record_lines(listing).join(
        broadcast_if_small(last_starts), "hour_folder", "left"
    )
    is_unprocessed = isnull("last_start") | (col("last_start") < col("landed_at"))
    return lines.filter(is_unprocessed).drop("last_start")


def backfill(listing: DataFrame, job_runs: DataFrame, warehouse: Warehouse) -> Table:
    """Append records missed by scheduled runs to ``backfilled_records``.

    The backfill is idempotent: line IDs already in the table are skipped, so a rerun or a retry
    after a partial failure appends only the missing records.
    """

    def parse_records(lines: DataFrame) -> DataFrame:
        return with_parsed_record(lines, "line_text").select(
            "line_id", "hour_folder", *RECORD_COLUMNS
        )

    table = Table(warehouse, "backfilled_records", parse_records(listing).schema)
    with intermediates(listing.sparkSession):
        missing = find_late_arriving_lines(listing, job_runs).join(
            table.read(), "line_id", "left_anti"
        )
        table.append(parse_records(missing))
    return table
