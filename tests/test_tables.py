"""Tests for catalog, versioned and merged tables."""

from contextlib import suppress
from datetime import timedelta
from itertools import count
from unittest.mock import patch

import pytest
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, floor, spark_partition_id

from planlake.session import settings
from planlake.sources.history import CommitLog
from planlake.sources.merged import MergedTable, Split
from planlake.sources.published import PublishedTable, EvolvableTable
from planlake.sources.versioned import VersionedTable, VersionUnavailableError
from planlake.sources.warehouse import Table, Warehouse
from tests.building import (
    at,
    make_df,
    get_local_path,
    reopen_warehouse,
    list_stored_versions,
)
from tests.comparing import collect_sorted_rows
from tests.failing import SimulatedCrash, crash_on
from tests.watching import find_child_operators, written_plans


def make_numbers_df(spark, *values: int):
    return make_df(spark, "n bigint", [(value,) for value in values])


def test_append_resolves_columns_by_name_and_preserves_existing_files(spark, warehouse):
    table = Table(warehouse, "t", "a string, b string")
    table.append(make_df(spark, "a string, b string", [("a1", "b1")]))
    files_before = set(table.read().inputFiles())
    reopened_warehouse = Warehouse(spark, warehouse.database, warehouse.folder.uri)
    reopened_table = Table(reopened_warehouse, "t", "a string, b string")
    reopened_table.append(make_df(spark, "B string, A string", [("b2", "a2")]))
    assert collect_sorted_rows(table.read()) == [("a1", "b1"), ("a2", "b2")]
    assert files_before < set(table.read().inputFiles())


def test_database_location_mismatch_raises(spark, warehouse, tmp_path):
    Table(warehouse, "t", "n bigint")
    with pytest.raises(ValueError, match="is at"):
        Table(Warehouse(spark, warehouse.database, str(tmp_path)), "t", "n bigint")


def test_warehouse_path_supports_spaces_quotes_and_accents(spark, warehouse, tmp_path):
    custom_warehouse = Warehouse(
        spark, warehouse.database, str(tmp_path / "São Paulo's lake")
    )
    Table(custom_warehouse, "plain", "n bigint").append(make_numbers_df(spark, 1))
    for value in (2, 3):
        PublishedTable(custom_warehouse, "t").overwrite(make_numbers_df(spark, value))
    assert [
        collect_sorted_rows(custom_warehouse.read(name)) for name in ("plain", "t")
    ] == [[(1,)], [(3,)]]


@pytest.mark.parametrize("session_mode", ["static", "dynamic"])
def test_partition_overwrite_ignores_session_overwrite_mode(
    spark, warehouse, session_mode
):
    schema = "v string, p bigint, q bigint"
    table = Table(warehouse, "t", schema, ["p", "q"])
    with settings(spark, {"spark.sql.sources.partitionOverwriteMode": session_mode}):
        table.append(
            make_df(spark, schema, [("old", 1, 1), ("old", 2, 1), ("old", 3, 1)])
        )
        table.replace_partitions(make_df(spark, schema, [("new", 2, 1)]))
        table.replace_partition(make_df(spark, "v string, q bigint", [("new", 9)]), 3)
        table.replace_partitions(make_df(spark, schema, []))
    assert collect_sorted_rows(table.read()) == [
        ("new", 2, 1),
        ("new", 3, 9),
        ("old", 1, 1),
    ]


def test_tables_survive_catalog_loss(spark, warehouse):
    schema = "v string, p bigint"
    Table(warehouse, "plain", schema, ["p"]).append(
        make_df(spark, schema, [("kept", 1)])
    )
    VersionedTable(warehouse, "t").overwrite(
        make_numbers_df(spark, 1), at(microseconds=7), batch="first"
    )

    reopened_warehouse = reopen_warehouse(warehouse)
    assert collect_sorted_rows(
        Table(reopened_warehouse, "plain", schema, ["p"]).read()
    ) == [("kept", 1)]
    table = PublishedTable(reopened_warehouse, "t")
    assert table.commit_of("first").committed_at == at(microseconds=7)
    assert table.overwrite(make_numbers_df(spark, 2)).version == 1
    assert (
        collect_sorted_rows(table.read(0)),
        collect_sorted_rows(reopened_warehouse.read("t")),
    ) == ([(1,)], [(2,)])


def test_each_version_keeps_its_own_rows_and_schema(spark, warehouse):
    table = PublishedTable(warehouse, "t")
    table.overwrite(make_numbers_df(spark, 1, 2), at(days=0))
    table.overwrite(make_df(spark, "n string, extra int", [("x", 5)]), at(days=1))
    assert (
        collect_sorted_rows(warehouse.read("t"))
        == collect_sorted_rows(table.read())
        == [("x", 5)]
    )
    assert collect_sorted_rows(table.read(0)) == [(1,), (2,)]
    assert [commit.n_rows for commit in table.commits()] == [2, 1]
    assert table.as_of(at(microseconds=-1)) is None
    assert table.as_of(at(days=1, microseconds=-1)).version == 0
    assert table.as_of(at(days=1)).version == 1


def test_partitioned_catalog_table_exposes_only_current_version(spark, warehouse):
    table = PublishedTable(warehouse, "t", partition_by=["p"])
    for partition in (1, 2):
        table.overwrite(make_df(spark, "v string, p int", [("v", partition)]))
        assert collect_sorted_rows(spark.table(warehouse.full_name("t"))) == [
            ("v", partition)
        ]


def test_overwrite_refuses_to_replace_managed_table(spark, warehouse):
    make_numbers_df(spark, 1).write.saveAsTable(warehouse.full_name("t"))
    with pytest.raises(ValueError, match="will not be replaced"):
        PublishedTable(warehouse, "t").overwrite(make_numbers_df(spark, 2))
    assert collect_sorted_rows(warehouse.read("t")) == [(1,)]


def test_failed_overwrite_does_not_expose_uncommitted_rows(spark, warehouse):
    table = PublishedTable(warehouse, "t")
    table.overwrite(make_numbers_df(spark, 1))
    with crash_on(CommitLog, "save"), pytest.raises(SimulatedCrash):
        table.overwrite(make_numbers_df(spark, 2))
    reopened_table = VersionedTable(reopen_warehouse(warehouse), "t")
    assert (
        collect_sorted_rows(reopened_table.read())
        == collect_sorted_rows(warehouse.read("t"))
        == [(1,)]
    )
    reopened_table.overwrite(make_numbers_df(spark))
    assert collect_sorted_rows(reopened_table.read()) == []


def test_overwrite_is_idempotent_per_batch_id(spark, warehouse):
    table = PublishedTable(warehouse, "t")
    for value, batch_id in ((1, "a"), (2, "b"), (3, "a")):
        table.overwrite(make_numbers_df(spark, value), batch=batch_id)
    assert len(table.commits()) == 2 and collect_sorted_rows(warehouse.read("t")) == [
        (2,)
    ]


@pytest.fixture
def aged_table(spark, warehouse) -> VersionedTable:
    """Build a table with versions 0 to 4, the first four straddling the two retention cutoffs."""
    microsecond = timedelta(microseconds=1)
    commit_times = [
        at(days=0) - microsecond,
        at(days=0),
        at(days=23) - microsecond,
        at(days=23),
        at(days=30),
    ]
    table = VersionedTable(warehouse, "t")
    loads_df = make_df(spark, "n bigint, time timestamp", list(enumerate(commit_times)))
    table.overwrite_in_turn(loads_df, col("n"), "time")
    return table


def test_retention_removes_expired_data_and_history(aged_table):
    for _ in range(2):
        aged_table.expire(now=at(days=30))
        data_kept_by_version = {
            commit.version: commit.data_kept for commit in aged_table.commits()
        }
        assert data_kept_by_version == {1: False, 2: False, 3: True, 4: True}
        assert collect_sorted_rows(aged_table.rows_in_storage()) == [(3, 1), (4, 1)]
    with pytest.raises(VersionUnavailableError, match="removed the data of version 2"):
        aged_table.read(2)
    with pytest.raises(VersionUnavailableError, match="no version 0"):
        aged_table.read(0)


def test_retention_never_removes_the_current_version(aged_table):
    aged_table.expire(now=at(days=10_000))
    assert list_stored_versions(aged_table) == [4]
    assert collect_sorted_rows(aged_table.read()) == [(4, at(days=30))]


def test_interrupted_retention_completes_on_retry(aged_table):
    with crash_on(CommitLog, "save", after=True), pytest.raises(SimulatedCrash):
        aged_table.expire(now=at(days=30))
    VersionedTable(aged_table.warehouse, "t").expire(now=at(days=30))
    assert list_stored_versions(aged_table) == [3, 4]


def test_expired_folders_from_previous_run_are_reported_but_not_deleted(aged_table):
    reopened_table = VersionedTable(reopen_warehouse(aged_table.warehouse), "t")
    expired_paths = [
        aged_table.warehouse.folder.path(c.folder) for c in reopened_table.commits()[:3]
    ]
    reopened_table.expire(now=at(days=30))
    with pytest.raises(VersionUnavailableError):
        reopened_table.read(2)
    assert list_stored_versions(reopened_table) == [0, 1, 2, 3, 4]
    assert reopened_table.leftovers() == expired_paths


def test_discard_preserves_preexisting_directories(warehouse):
    existing_dir = get_local_path(warehouse.folder) / "found"
    existing_dir.mkdir(parents=True)
    for name in ("found", "", ".", f"{warehouse.folder.new_name('own')}/../found"):
        warehouse.folder.discard(name)
    assert existing_dir.is_dir()


def test_concurrent_write_conflict_raises_and_preserves_first_commit(spark, warehouse):
    slow_writer = VersionedTable(warehouse, "t")
    fast_writer = VersionedTable(reopen_warehouse(warehouse), "t")
    original_save = slow_writer._history.save

    def save_after_concurrent_commit(commits):
        fast_writer.overwrite(make_numbers_df(spark, 1))
        original_save(commits)

    with patch.object(
        slow_writer._history, "save", save_after_concurrent_commit
    ), pytest.raises(FileExistsError):
        slow_writer.overwrite(make_numbers_df(spark, 2))
    assert (
        collect_sorted_rows(slow_writer.read()) == [(1,)]
        and len(slow_writer.leftovers()) == 1
    )


def test_partitioned_table_opens_without_specifying_partition_columns(spark, warehouse):
    table = VersionedTable(warehouse, "t", partition_by=["p"])
    for day in (0, 20):
        table.overwrite(make_df(spark, "v string, p int", [("v", day)]), at(days=day))
    reopened_table = VersionedTable(warehouse, "t")
    assert collect_sorted_rows(reopened_table.read(0)) == [("v", 0)]
    reopened_table.expire(now=at(days=20))
    assert list_stored_versions(reopened_table) == [1]


@pytest.mark.parametrize("kind", [PublishedTable, EvolvableTable])
def test_table_stays_readable_after_crash_at_any_schema_change_step(
    spark, warehouse, kind
):
    new_schema_df = make_df(spark, "v string, p string", [("new", "007")])
    for step in count(1):
        name, finished = f"t{step}", False
        kind(warehouse, name).overwrite(make_numbers_df(spark, 1))
        with crash_on(SparkSession, "sql", step), suppress(SimulatedCrash):
            finished = kind(warehouse, name, ["p"]).overwrite(
                new_schema_df, batch="change"
            )
        assert collect_sorted_rows(warehouse.read(name)) in ([(1,)], [("new", "007")])
        kind(warehouse, name, ["p"]).overwrite(new_schema_df, batch="change")
        assert collect_sorted_rows(warehouse.read(name)) == [("new", "007")]
        if finished:
            break
    assert step > 2


def test_replayed_batches_are_skipped_after_their_versions_expire(spark, warehouse):
    table = VersionedTable(warehouse, "t")
    for day, batch_id in enumerate(["a", 0, 1, None]):
        table.overwrite(make_numbers_df(spark, day), at(days=day), batch_id)
    table.expire(now=at(days=100))
    reopened_table = VersionedTable(reopen_warehouse(warehouse), "t")
    for batch_id in ("a", 0, 1):
        reopened_table.overwrite(make_numbers_df(spark, 9), batch=batch_id)
    assert len(reopened_table.commits()) == 1 and collect_sorted_rows(
        reopened_table.read()
    ) == [(3,)]


def add_up(rows):
    return rows.groupBy("key").agg(F.sum("n").alias("n"))


def make_unit_counts_df(spark, *keys: int | None):
    return make_df(spark, "key bigint, n bigint", [(key, 1) for key in keys])


def test_each_merge_publishes_one_aggregated_row_per_key(spark, warehouse):
    table = MergedTable(warehouse, "t", ["key"])
    table.merge(make_unit_counts_df(spark), add_up, batch=0)
    assert (
        collect_sorted_rows(spark.table(warehouse.full_name("t")).select("key", "n"))
        == []
    )
    for step in range(1, 4):
        for batch_id in (step, step, 0):
            table.merge(make_unit_counts_df(spark, None, None, step), add_up, batch_id)
        expected_rows = [(None, 2 * step), *((key, 1) for key in range(1, step + 1))]
        catalog_df = spark.table(warehouse.full_name("t"))
        assert (
            collect_sorted_rows(catalog_df)
            == collect_sorted_rows(spark.read.parquet(*catalog_df.inputFiles()))
            == expected_rows
        )
        assert table.current().n_rows == len(expected_rows)
    assert collect_sorted_rows(table.rows_in_storage()) == [(1, 2), (2, 3), (3, 4)]


def test_merge_does_not_shuffle_existing_rows_or_rewrite_untouched_partitions(
    spark, warehouse
):
    table = MergedTable(
        warehouse, "t", ["key"], Split("hundred", floor(col("key") / 100))
    )
    table.rebuild(make_unit_counts_df(spark, *range(300)))
    files_before = set(table.read().inputFiles())
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ), written_plans() as plans:
        table.merge(make_unit_counts_df(spark, 150), add_up)
    (plan,) = plans[None]
    assert (
        "Scan" not in find_child_operators(plan, "Exchange")
        and "SortMergeJoin" not in plan
    )
    assert [
        "hundred=1" in file for file in files_before - set(table.read().inputFiles())
    ] == [True]

    table.expire(now=at(days=10_000))
    assert collect_sorted_rows(warehouse.read("t").agg(F.count("*"), F.sum("n"))) == [
        (300, 301)
    ]


def test_batch_over_broadcast_limit_distributes_skewed_key_and_writes_few_files(
    spark, warehouse
):
    table = MergedTable(warehouse, "t", ["key"])
    table.rebuild(
        spark.range(3_000).selectExpr("if(id < 1000, NULL, id) AS key", "id AS n")
    )
    large_scale_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, large_scale_conf), patch(
        "planlake.sources.merged.MAX_BROADCAST_BYTES", 0
    ):
        partition_counts_df = (
            table.rows_for(make_unit_counts_df(spark, None))
            .groupBy(spark_partition_id())
            .count()
        )
        row_counts = [row["count"] for row in partition_counts_df.collect()]
        table.replace_keys(make_unit_counts_df(spark, *range(1_000, 1_100)))
    assert sum(row_counts) == 1_000 and max(row_counts) < 500
    assert len(table.read().inputFiles()) <= 2 * len(table.current().folders())
    assert collect_sorted_rows(
        table.read().agg(F.count("*"), count_if(col("n") == 1))
    ) == [(3_000, 101)]


def test_rows_are_clustered_by_key_within_files(spark, warehouse):
    table = MergedTable(
        warehouse, "t", ["key"], Split("hundred", floor(col("key") / 100))
    )
    table.rebuild(spark.range(0, 30, 1, 1).selectExpr("id % 10 AS key"))
    assert [row.key for row in table.read().collect()] == sorted([*range(10)] * 3)


def test_failed_merge_is_not_visible_and_retry_preserves_bucketing(spark, warehouse):
    table = MergedTable(warehouse, "t", ["key"])
    table.rebuild(make_unit_counts_df(spark, *range(20)))
    with crash_on(CommitLog, "save"), pytest.raises(SimulatedCrash):
        table.merge(make_unit_counts_df(spark, *range(20)), add_up, batch=0)
    assert collect_sorted_rows(warehouse.read("t")) == [(key, 1) for key in range(20)]

    reopened_warehouse = reopen_warehouse(warehouse)
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        with patch("planlake.sources.merged.MAX_BROADCAST_BYTES", 0):
            MergedTable(reopened_warehouse, "t", ["key"]).merge(
                make_unit_counts_df(spark, 7), add_up, batch=0
            )
    assert collect_sorted_rows(reopened_warehouse.read("t")) == [
        (key, 1 + (key == 7)) for key in range(20)
    ]


def test_merge_requires_rebuild_after_full_overwrite(spark, warehouse):
    VersionedTable(warehouse, "t").overwrite(make_unit_counts_df(spark, 1, 2))
    table = MergedTable(warehouse, "t", ["key"])
    with pytest.raises(ValueError, match="rebuild it first"):
        table.merge(make_unit_counts_df(spark, 1), add_up)
    table.rebuild(table.read())
    table.merge(make_unit_counts_df(spark, 1), add_up)
    assert collect_sorted_rows(warehouse.read("t")) == [(1, 2), (2, 1)]
