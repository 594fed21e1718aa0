"""Helpers for session configuration, shared scratch storage and intermediate results."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import coalesce, inline, lit
from pyspark.sql.types import StructType

from planlake.functions.values import constant_rows, alias_columns
from planlake.sources.storage import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
SCRATCH_DATABASE_PREFIX = "planlake_scratch_"
_SCRATCH_SETTING = "planlake.scratch.dir"

# Writes to many partition directories are dominated by per-file overhead. This setting keeps small
# writes parallel across all cores, where AQE would otherwise coalesce them into a single task.
PARTITIONED_WRITE_CONF = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1b"
}


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_shared_dir(spark: SparkSession) -> str:
    """Return a directory that all executors can access and that survives executor loss.

    On a cluster, it must be configured in ``spark.checkpoint.dir``. Only local mode, where all
    tasks share one disk, can fall back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="planlake-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique scratch path under the shared directory."""
    root = spark.conf.get(_SCRATCH_SETTING, None) or f"{get_shared_dir(spark)}/planlake"
    return f"{root}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def intermediates(spark: SparkSession) -> Iterator[str]:
    """Scope scratch paths to a new run directory that is deleted on exit.

    DataFrames backed by scratch paths must be consumed or written elsewhere inside the block.
    """
    shared_dir = Folder(spark, get_shared_dir(spark))
    run_dir = shared_dir.new_name("planlake/run")
    try:
        with settings(spark, {_SCRATCH_SETTING: shared_dir.path(run_dir)}):
            yield run_dir
    finally:
        shared_dir.discard(run_dir)


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """Like :func:`intermediates`, but also drop scratch databases located in the run directory."""
    with intermediates(spark) as run_dir:
        try:
            yield
        finally:
            for database in spark.catalog.listDatabases(f"{SCRATCH_DATABASE_PREFIX}*"):
                if f"/{run_dir}/" in database.locationUri:
                    spark.sql(f"DROP DATABASE {database.name} CASCADE")


def compute_with_cleanup(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` to a scratch path and delete its intermediate files."""
    path = scratch_path(spark, "result")
    with intermediates(spark):
        return _write_and_read_back(path, compute())


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to the shared directory and read it back.

    This truncates the lineage in a way that survives executor loss. It also gives the optimizer
    accurate size statistics, so the result is broadcast only when it is small.
    """
    return _write_and_read_back(scratch_path(rows.sparkSession, "rows"), rows)


def materialize_with_metrics(
    rows: DataFrame, *aggregates: Column
) -> tuple[DataFrame, list[int]]:
    """Like :func:`materialize`, but also collect count or sum metrics during the write."""
    observation = Observation()
    metrics = {f"total_{i}": coalesce(agg, lit(0)) for i, agg in enumerate(aggregates)}
    materialized = materialize(rows.observe(observation, *alias_columns(metrics)))
    return materialized, [observation.get[name] for name in metrics]


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of the block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[Mapping], ddl: str
) -> DataFrame:
    """Build a single-partition DataFrame of a few rows without starting a Python worker."""
    row_literals = constant_rows(rows, StructType.fromDDL(ddl))
    return spark.range(1, numPartitions=1).select(inline(row_literals))


def _write_and_read_back(path: str, rows: DataFrame) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
