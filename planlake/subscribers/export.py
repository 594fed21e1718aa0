"""A k-anonymous subscriber export for external analysts."""

import logging
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when, year

from planlake.functions.times import parse_date
from planlake.functions.values import floor_to
from planlake.operators.skew import with_group_aggregates, join_lookup
from planlake.operators.updates import get_latest_updates, filter_valid_updates
from planlake.session import intermediates, materialize, materialize_with_metrics
from planlake.sources.versioned import VersionedTable
from planlake.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

MIN_GROUP_SIZE = 10

# Columns that could re-identify a person, in suppression order. Level n suppresses the first n.
QUASI_IDENTIFIERS = ("state_uf", "birth_decade", "gender")
_ATTRIBUTE_COLUMNS = ("plan", "status", "payment_method")


class KAnonymityError(RuntimeError):
    """Raised when an export would contain a quasi-identifier group with fewer than k rows."""


@dataclass(frozen=True)
class ExportReport:
    """Counts of subscriptions exported and of those withheld for not reaching k at any level."""

    released: int
    withheld: int


class SubscriberExport:
    """Exports current plans, statuses and payment methods with generalised quasi-identifiers."""

    def __init__(self, warehouse: Warehouse):
        self.table = VersionedTable(warehouse, "subscriber_export")

    def run(self, events: DataFrame, k: int = MIN_GROUP_SIZE) -> ExportReport:
        """Overwrite the export after validating that every group has at least ``k`` rows."""
        latest = get_latest_updates(
            filter_valid_updates(events),
            ["state_uf", "birth_date", "gender", *_ATTRIBUTE_COLUMNS],
        )
        decade = floor_to(year(parse_date("birth_date")), 10)
        with intermediates(events.sparkSession):
            projected = latest.withColumn("birth_decade", decade).select(
                "uid", *QUASI_IDENTIFIERS, *_ATTRIBUTE_COLUMNS
            )
            subscribers, (n_subscribers,) = materialize_with_metrics(
                projected, count("*")
            )
            export = generalise_quasi_identifiers(subscribers, k).select(
                "level", *QUASI_IDENTIFIERS, *_ATTRIBUTE_COLUMNS
            )
            group_sizes = export.groupBy("level", *QUASI_IDENTIFIERS).count()
            if not group_sizes.filter(col("count") < k).isEmpty():
                raise KAnonymityError(
                    f"Some group has fewer than {k} rows; nothing was exported"
                )
            n_released = self.table.overwrite(export).n_rows
        log.info(
            "Released %d subscriptions and withheld %d",
            n_released,
            n_subscribers - n_released,
        )
        return ExportReport(n_released, withheld=n_subscribers - n_released)


def generalise_quasi_identifiers(subscribers: DataFrame, k: int) -> DataFrame:
    """Assign each row the lowest ``level`` at which its group has at least ``k`` unassigned rows.

    Quasi-identifiers suppressed at that level are set to null, and rows that qualify for no level
    are dropped. Levels are computed from group counts, so the input rows are joined only once.
    """
    remaining = subscribers.groupBy(*QUASI_IDENTIFIERS).agg(
        count("*").alias("n_people")
    )
    released_groups = []
    for level in range(len(QUASI_IDENTIFIERS)):
        meets_min_size = F.sum("n_people") >= k
        flagged = materialize(
            with_group_aggregates(
                remaining,
                QUASI_IDENTIFIERS[level:],
                QUASI_IDENTIFIERS,
                large=meets_min_size,
            )
        )
        released_groups.append(
            flagged.filter("large").select(
                *QUASI_IDENTIFIERS, lit(level).alias("level")
            )
        )
        remaining = flagged.filter("NOT large").drop("large")
    with_levels = join_lookup(
        subscribers,
        reduce(DataFrame.union, released_groups),
        QUASI_IDENTIFIERS,
        spread=["uid"],
    )
    return with_levels.withColumns(
        {
            name: when(col("level") <= i, col(name))
            for i, name in enumerate(QUASI_IDENTIFIERS)
        }
    )
