"""The overwrite job: load landing files through bronze and silver into the gold table PLANS."""

import logging
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from planlake.functions.times import LANDING_TIMEZONE, as_utc, timestamp_literal
from planlake.operators.zones import GOLD_SCHEMA, to_bronze, to_gold, to_silver
from planlake.sources.history import Commit
from planlake.sources.landing import HOUR_OFFSETS, LandingZone, format_hour_folder
from planlake.sources.published import PublishedTable
from planlake.sources.versioned import VersionedTable
from planlake.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class MedallionReport:
    """Run summary: row counts per zone and the silver and gold commit histories."""

    run_id: str
    row_counts: dict[str, int]
    silver_history: list[Commit]
    gold_history: list[Commit]


class Medallion:
    """The bronze, silver and gold zones of a warehouse.

    Each zone is built from the persisted upstream zone, so the JSON is parsed once and downstream
    timestamps match the stored upstream values. ``on_commit`` is called with a zone's name as
    soon as its new version is visible to readers.
    """

    def __init__(
        self, warehouse: Warehouse, on_commit: Callable[[str], None] | None = None
    ):
        self.bronze = VersionedTable(warehouse, "bronze")
        self.silver = VersionedTable(warehouse, "silver")
        self.gold = PublishedTable(warehouse, "PLANS", partition_by=["DATE"])
        self.gold.create_if_absent(GOLD_SCHEMA)
        self.zones = {"bronze": self.bronze, "silver": self.silver, "gold": self.gold}
        self._on_stored = on_commit

    def run(
        self,
        landing: LandingZone,
        run_time: datetime,
        hours: Sequence[str] | None = None,
        run_id: str | None = None,
    ) -> MedallionReport:
        """Overwrite all zones from the given hours (default: all), then expire old gold versions.

        Retries with the same ``run_id`` are idempotent: zones committed by an earlier attempt
        are not rebuilt.
        """
        return self.load(landing.read(hours), run_time, run_id)

    def load(
        self, records: DataFrame, run_time: datetime, run_id: str | None = None
    ) -> MedallionReport:
        """Like :meth:`run`, but load a DataFrame of records from any source."""
        run_id = run_id or uuid.uuid4().hex
        log.info("Starting run %s", run_id)
        run_timestamp = timestamp_literal(run_time)
        row_counts = {}

        def write_zone(zone: str, table: VersionedTable, df: DataFrame) -> None:
            commit = table.overwrite(df, run_time, batch=run_id)
            row_counts[zone] = commit.n_rows
            log.info(
                "Version %d of %s holds %d rows", commit.version, zone, commit.n_rows
            )
            if self._on_stored:
                self._on_stored(zone)

        write_zone("bronze", self.bronze, to_bronze(records, run_timestamp))
        write_zone("silver", self.silver, to_silver(self.bronze.read(), run_timestamp))
        write_zone("gold", self.gold, to_gold(self.silver.read(), run_timestamp))
        self.gold.expire(now=run_time)
        return MedallionReport(
            run_id, row_counts, self.silver.commits(), self.gold.commits()
        )

    def restore(self, version: int, run_time: datetime) -> dict[str, Commit]:
        """Roll back all zones by recommitting an earlier version, without copying data.

        ``version`` refers to gold. The other zones are restored to the same run's commits, whose
        version numbers can differ after a partial run. If that data is unavailable in any zone,
        no zone is changed. Retrying with the same ``run_time`` completes the restore idempotently.
        """
        run_id = self.gold.readable(version).batch
        versions = {}
        for zone, table in self.zones.items():
            run_commit = table.commit_of(run_id)
            versions[zone] = table.readable(
                run_commit.version if run_commit else version
            ).version
        batch = f"restore {version} at {as_utc(run_time).isoformat()}"
        return {
            zone: self.zones[zone].restore(versions[zone], run_time, batch)
            for zone in versions
        }

    def run_hour(
        self,
        landing: LandingZone,
        run_time: datetime,
        zone: str = LANDING_TIMEZONE,
        offset_hours: int = 0,
        run_id: str | None = None,
    ) -> MedallionReport:
        """Load only the local hour's folder, or the previous hour's if ``offset_hours`` is -1.

        A missing folder raises ``MissingHourError`` before any zone is modified.
        """
        if offset_hours not in HOUR_OFFSETS:
            raise ValueError(
                f"The hour offset must be one of {HOUR_OFFSETS}, not {offset_hours}"
            )
        return self.run(
            landing,
            run_time,
            [format_hour_folder(run_time, zone, offset_hours)],
            run_id,
        )
