"""History, time travel and retention queries for versioned tables."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit

from planlake.functions.times import timestamp_literal
from planlake.sources.published import PublishedTable
from planlake.sources.versioned import VersionedTable


def describe_history(table: VersionedTable) -> DataFrame:
    """Return one row per version in the stored history, with the previous version's row count."""
    history = table.history()
    previous_counts = history.select(
        (col("version") + 1).alias("version"), col("n_rows").alias("previous_rows")
    )
    is_current = col("version") == history.agg(F.max("version")).scalar()
    return history.join(previous_counts, "version", "left").select(
        "version",
        "committed_at",
        "operation",
        "n_rows",
        "previous_rows",
        is_current.alias("is_current"),
    )


def compare_with_previous_version(table: PublishedTable, key: str) -> DataFrame:
    """Compare row counts per ``key`` between the current and previous versions."""
    commit = table.current()
    version = commit.version if commit else 0
    df = (table.read() if commit else _no_rows(table)).select(
        key, lit(True).alias("current")
    )
    if version > 0:
        df = df.union(table.read(version - 1).select(key, lit(False)))
    counts = df.groupBy(key).agg(
        lit(version).cast("bigint").alias("current_version"),
        count_if("current").alias("current_rows"),
        count_if(~col("current")).alias("previous_rows"),
    )
    return counts.withColumn("row_change", col("current_rows") - col("previous_rows"))


def read_as_of(table: PublishedTable, timestamp: datetime) -> DataFrame:
    """Read the table as of ``timestamp``, adding the version number and commit time.

    The result is empty if ``timestamp`` precedes the first commit.
    """
    commit = table.as_of(timestamp)
    df = table.read(commit.version) if commit else _no_rows(table)
    version, committed_at = (
        (commit.version, commit.committed_at) if commit else (None, timestamp)
    )
    return df.select(
        lit(version).cast("bigint").alias("version"),
        timestamp_literal(committed_at).alias("committed_at"),
        "*",
    )


def describe_retention(table: VersionedTable) -> DataFrame:
    """Reconcile each version's recorded row count with the rows remaining in storage."""
    stored_counts = table.rows_in_storage().withColumnRenamed("n_rows", "rows_readable")
    history = table.history().join(stored_counts, "version", "left")
    return history.select(
        "version",
        "committed_at",
        col("n_rows").alias("rows_written"),
        "data_kept",
        coalesce("rows_readable", lit(0)).alias("rows_readable"),
    )


def _no_rows(table: PublishedTable) -> DataFrame:
    return table.warehouse.read(table.name).filter(lit(False))
