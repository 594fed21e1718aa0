"""Tests for session settings and the shared scratch directory."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from planlake.session import (
    CHECKPOINT_SETTING,
    materialize,
    materialize_with_metrics,
    compute_with_cleanup,
    settings,
    get_shared_dir,
    temporary_scratch,
)
from planlake.sources.warehouse import Table, Warehouse
from tests.building import get_local_path


def make_fake_cluster_session(**conf: str) -> SimpleNamespace:
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_shared_dir_uses_cluster_checkpoint_setting():
    assert (
        get_shared_dir(
            make_fake_cluster_session(**{CHECKPOINT_SETTING: "hdfs:///work/"})
        )
        == "hdfs:///work"
    )


def test_shared_dir_has_no_local_fallback_on_cluster():
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_dir(make_fake_cluster_session())


def test_materialized_dataframe_is_read_from_shared_dir(spark):
    df = materialize(spark.range(3))
    assert sorted(row.id for row in df.collect()) == [0, 1, 2]
    assert all(
        get_shared_dir(spark).removeprefix("file:") in file for file in df.inputFiles()
    )


def test_settings_are_restored_after_an_error(spark):
    overrides = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.files.maxRecordsPerFile": "5",
    }
    with pytest.raises(ZeroDivisionError), settings(spark, overrides):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
        raise ZeroDivisionError
    assert [spark.conf.get(key, None) for key in overrides] == ["8", None]


@pytest.mark.parametrize(("n_rows", "totals"), [(4, [4, 6]), (0, [0, 0])])
def test_metrics_are_collected_during_materialization(spark, n_rows, totals):
    materialized_df, metrics = materialize_with_metrics(
        spark.range(n_rows), count("*"), F.sum("id")
    )
    assert (materialized_df.count(), metrics) == (n_rows, totals)


def test_cleanup_deletes_intermediates_and_keeps_result(spark, tmp_path):
    with settings(spark, {"planlake.scratch.dir": str(tmp_path)}):
        intermediate_dfs = []

        def compute():
            intermediate_dfs.append(materialize(spark.range(3)))
            return intermediate_dfs[0].filter("id > 0")

        assert compute_with_cleanup(spark, compute).count() == 2
    assert not any(
        Path(urlparse(file).path).exists() for file in intermediate_dfs[0].inputFiles()
    )
    assert [folder.name.partition("-")[0] for folder in tmp_path.iterdir()] == [
        "result"
    ]


def test_temporary_scratch_drops_only_its_own_tables(spark, warehouse):
    persistent_table = Table(warehouse, "t", "id bigint")
    persistent_table.append(spark.range(2))
    with temporary_scratch(spark):
        scratch_warehouse = Warehouse.scratch(spark)
        Table(scratch_warehouse, "t", "id bigint").append(spark.range(2))
        assert get_local_path(scratch_warehouse.folder).exists()
    assert not get_local_path(scratch_warehouse.folder).parent.exists()
    assert not spark.catalog.databaseExists(scratch_warehouse.database)
    assert persistent_table.read().count() == 2
