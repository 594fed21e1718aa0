"""Tests that skew-resistant operators match in-memory reference results under any partitioning."""

import math
import random
from itertools import combinations, groupby, product
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, when

from planlake.operators import sequences
from planlake.operators.components import connected_components
from planlake.operators.ranking import exact_distribution, with_rank
from planlake.operators.similarity import find_similar_pairs
from planlake.operators.skew import (
    SALT,
    broadcast_if_small,
    aggregate_salted_groups,
    with_group_aggregates,
    join_lookup,
    with_salt,
)
from planlake.session import materialize, settings
from tests.building import make_df
from tests.comparing import edit_distance, get_physical_plan, collect_sorted_rows

STEP_COLUMNS = "key string, time bigint, tie bigint, value string"


@pytest.fixture(scope="module")
def steps() -> list[tuple]:
    """Return sorted rows with a hot key at one timestamp and a key with long runs of equal values."""
    rng = random.Random(1)
    hot_key_rows = [
        ("flood", 5, tiebreaker, rng.choice(["a", "a", "b", None]))
        for tiebreaker in range(600)
    ]
    long_run_rows = [("😀", time, 0, "ab"[time // 150]) for time in range(300)]
    other_rows = [
        (rng.choice(["", "～", "x"]), rng.randrange(9), tiebreaker, "a")
        for tiebreaker in range(60)
    ]
    return sorted(
        [*hot_key_rows, *long_run_rows, *other_rows, ("lone", 1, 1, None)],
        key=lambda row: row[:3],
    )


@pytest.mark.parametrize("rows_per_slice", [1, 7, 10**9])
def test_with_previous_links_rows_across_slices(spark, steps, rows_per_slice):
    df = materialize(make_df(spark, STEP_COLUMNS, steps))
    lagged_df = sequences.with_previous(df, "key", ["time", "tie"], rows_per_slice)
    expected = [
        (*row, *(previous[1:] if previous[0] == row[0] else [None] * 3))
        for previous, row in zip([(None,), *steps], steps)
    ]
    result_df = lagged_df.select("key", "time", "tie", "value", "previous.*").toDF(
        *"abcdefg"
    )
    assert collect_sorted_rows(result_df) == expected


@pytest.mark.parametrize("rows_per_slice", [1, 7, 10**9])
def test_runs_are_numbered_and_linked_across_slices(spark, steps, rows_per_slice):
    expected = []
    for _, key_rows in groupby(steps, key=lambda row: row[0]):
        run_starts = [next(run) for _, run in groupby(key_rows, key=lambda row: row[3])]
        next_starts = [*(start[1:] for start in run_starts[1:]), (None,) * 3]
        expected += [
            (*a, run_no, *b)
            for run_no, (a, b) in enumerate(zip(run_starts, next_starts), 1)
        ]
    df = materialize(make_df(spark, STEP_COLUMNS, steps))
    runs_df = sequences.runs(df, "key", ["time", "tie"], ["value"], rows_per_slice)
    assert (
        collect_sorted_rows(
            runs_df.select(*df.columns, "run_no", "next.*").toDF(*"abcdefgh")
        )
        == expected
    )


def test_hot_key_at_single_timestamp_is_split_into_small_slices(spark):
    df = spark.range(100_000).select(
        lit("hot").alias("key"), lit(5).alias("time"), "id"
    )
    split_points = sequences._sample_split_points(df, rows_per_slice=1_000)
    sliced_df = sequences._with_previous_by_slice(
        df, "key", ["time", "id"], split_points
    )
    slice_sizes = [
        size for _, size in collect_sorted_rows(sliced_df.groupBy("_slice").count())
    ]
    assert sum(slice_sizes) == 100_000 and max(slice_sizes) < 10_000


def test_hot_key_of_duplicate_rows_is_detected_and_deduplicated(spark):
    time_col = when(col("id") < 3, col("id")).otherwise(1).alias("time")
    df = spark.range(100_000).select(lit("hot").alias("key"), time_col)
    split_points = sequences._sample_split_points(df, rows_per_slice=1_000)
    sliced_df = sequences._with_previous_by_slice(df, "key", ["time"], split_points)
    assert sliced_df.filter(isnull("_slice")).isEmpty()
    result_df = sliced_df.select("time", col("previous.time").alias("before"))
    assert collect_sorted_rows(result_df) == [(0, None), (1, 0), (2, 1)]


@pytest.mark.parametrize("rows_per_slice", [1, 10**9])
def test_runs_keep_greatest_row_when_sort_keys_tie(spark, rows_per_slice):
    rows = [("k", 1, 5, "b"), ("k", 1, 7, None), ("k", 1, 6, "c"), ("k", 2, 0, "a")]
    df = make_df(spark, STEP_COLUMNS, rows)
    runs_df = sequences.runs(df, "key", ["time"], ["value"], rows_per_slice)
    assert collect_sorted_rows(runs_df.select("run_no", "value")) == [
        (1, None),
        (2, "a"),
    ]


def test_group_aggregates_are_joined_to_all_rows_including_null_keys(spark):
    rows = [
        (key, n)
        for key, size in (("hot", 50), (None, 3), ("lone", 1))
        for n in range(size)
    ]
    df = make_df(spark, "key string, n bigint", rows)
    result_df = with_group_aggregates(
        df, ["key"], ["n"], col("size") > 1, size=count("*")
    )
    assert collect_sorted_rows(result_df) == [(None, n, 3) for n in range(3)] + [
        ("hot", n, 50) for n in range(50)
    ]


def test_only_hot_groups_are_replicated_to_every_salt(spark):
    df = make_df(
        spark, "key string, n bigint", [("lone", 0), *(("hot", n) for n in range(200))]
    )
    groups_df = aggregate_salted_groups(with_salt(df, ["n"]), ["key"])
    assert collect_sorted_rows(groups_df.groupBy("key").agg(count(SALT))) == [
        ("hot", 8),
        ("lone", 1),
    ]


@pytest.mark.parametrize(("width", "broadcast"), [(10, True), (1_000, False)])
def test_lookup_is_broadcast_only_within_size_limit(spark, width, broadcast):
    lookup_df = spark.range(5).withColumn("text", lit("x" * width))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_df = spark.range(100).join(
            broadcast_if_small(lookup_df, max_bytes=1_000), "id"
        )
        assert ("BroadcastHashJoin" in get_physical_plan(joined_df)) == broadcast
        assert joined_df.count() == 5


@pytest.mark.parametrize("band_width", [1, 16, 10**6])
def test_percentiles_are_exact(spark, band_width):
    rng = random.Random(2)
    groups = {
        None: [7],
        "even": list(range(10)),
        "ties": rng.choices(range(-50, 99), k=501),
    }
    rows = [(key, value) for key, values in groups.items() for value in values]
    percentiles = {"p1": 1, "p50": 50, "p90": 90, "p100": 100}
    df = make_df(spark, "k string, v bigint", rows)
    distribution_df = exact_distribution(df, ["k"], "v", percentiles, band_width)
    assert collect_sorted_rows(distribution_df) == [
        (key, len(v), sum(v) / len(v), max(v))
        + tuple(
            sorted(v)[math.ceil(len(v) * percent / 100) - 1]
            for percent in percentiles.values()
        )
        for key, v in groups.items()
    ]


@pytest.mark.parametrize("band_width", [4, 10**6])
def test_tied_values_have_same_rank(spark, band_width):
    values = random.Random(3).choices(range(-20, 40), k=200)
    ranked_df = with_rank(
        make_df(spark, "v bigint", [(v,) for v in values]), "v", band_width
    )
    assert collect_sorted_rows(ranked_df) == sorted(
        (v, 1 + sum(other > v for other in values)) for v in values
    )


def test_connected_components_handles_long_chains_stars_and_cycles(spark):
    chain = [(node, node + 1) for node in range(300)]
    star = [(1_000, leaf) for leaf in range(1_001, 1_200)]
    cycle = [(2_000, 2_001), (2_001, 2_002), (2_002, 2_000), (2_001, 2_000)]
    edges_df = make_df(
        spark, "a bigint, b bigint", [*chain, *star, *cycle, (9_000, 9_000)]
    )
    components = connected_components(edges_df).groupBy("component")
    result_df = components.agg(F.min("node"), F.max("node"), count("*")).drop(
        "component"
    )
    assert collect_sorted_rows(result_df) == [
        (0, 300, 301),
        (1_000, 1_199, 200),
        (2_000, 2_002, 3),
    ]


@pytest.mark.parametrize(
    "crowd", [1, 12, 10**6], ids=["deletions", "mixed", "segments"]
)
def test_similar_pairs_match_brute_force_with_either_candidate_filter(spark, crowd):
    rng = random.Random(4)
    texts = {
        "".join(chars) for length in range(6) for chars in product("aé", repeat=length)
    }
    for _ in range(150):
        chars = list("maria 😀 da conceição")
        for _ in range(rng.randrange(3)):
            index = rng.randrange(len(chars) + 1)
            chars[index : index + rng.randrange(2)] = rng.choice(["", "a", "ã", "😁"])
        texts.add("".join(chars))
    rows = [(1, text) for text in texts] + [(2, "aaa")]
    expected = [
        (1, a, b, distance)
        for a, b in combinations(sorted(texts), 2)
        if (distance := edit_distance(a, b)) <= 2
    ]
    assert (
        collect_sorted_rows(
            find_similar_pairs(make_df(spark, "block int, text string", rows), crowd)
        )
        == expected
    )


def test_split_points_are_deterministic(spark, steps):
    sort_keys_df = materialize(make_df(spark, STEP_COLUMNS, steps).drop("value"))
    first, second = (
        sequences._sample_split_points(sort_keys_df, rows_per_slice=7) for _ in range(2)
    )
    assert first == second != []


@pytest.mark.parametrize("max_bytes", [0, 10**6], ids=["salted", "broadcast"])
def test_salted_and_broadcast_lookup_joins_return_same_rows(spark, max_bytes):
    df = spark.range(300).selectExpr("nullif(id % 3, 0) AS key", "id")
    lookup_df = make_df(
        spark, "key bigint, name string", [(None, "none"), (1, "one"), (9, "unused")]
    )
    with patch("planlake.operators.skew.MAX_BROADCAST_BYTES", max_bytes):
        joined_df = join_lookup(df, lookup_df, ["key"], spread=["id"])
    assert collect_sorted_rows(joined_df.groupBy("key", "name").count()) == [
        (None, "none", 100),
        (1, "one", 100),
    ]
