"""Shared Spark session and dataset fixtures."""

import os
import sys
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from planlake.sources.landing import LandingZone
from planlake.sources.warehouse import Warehouse
from tests.awkward import generate_edge_case_tables
from tests.building import write_dataset

# The tests run thousands of tiny jobs, too short to benefit from the JVM's optimizing compiler.
# Without its native library, Hadoop also spawns a process for every file it writes.
LINUX_JAVA_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC "
    "-XX:+UseTransparentHugePages -Xms4g -Djdk.lang.Process.launchMechanism=VFORK"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local session in a DST time zone; results must not depend on the time zone."""
    java_options = LINUX_JAVA_OPTIONS if sys.platform == "linux" else ""
    return (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", java_options)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # Lets all sessions and streams share the code that Spark generates.
        .config("spark.sql.artifact.isolation.enabled", "false")
        .getOrCreate()
    )


def get_sample_dataset_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder of sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def small_data() -> str:
    return get_sample_dataset_path("sf0.001")


@pytest.fixture(scope="session")
def large_data() -> str:
    return get_sample_dataset_path("sf0.1")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory) -> str:
    return write_dataset(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    return write_dataset(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def warehouse(spark) -> Warehouse:
    return Warehouse.scratch(spark)


@pytest.fixture
def landing(spark, tmp_path) -> LandingZone:
    return LandingZone(spark, str(tmp_path / "landing"))
