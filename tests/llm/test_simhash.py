"""Tests for SimHash fingerprints, anchor-based pair search and near-duplicate grouping."""

import random
import re
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from planlake.llm.anchors import BUILD_ROWS_PER_TILE, find_near_duplicate_pairs
from planlake.llm.queries import simhash_groups
from planlake.llm.simhash import drop_near_duplicates, fingerprint
from planlake.session import settings
from tests.building import make_df
from tests.comparing import get_physical_plan, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    lowercase_ascii,
    generate_text,
    write_corpus,
)
from tests.watching import make_labelled_session, written_plans


def compute_expected_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercase_ascii(text))
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1)) if words
    ]
    hashes = [xxh64_intdigest(shingle, seed=42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def distance(a: int, b: int) -> int:
    return ((a ^ b) % 2**64).bit_count()


@pytest.mark.parametrize("max_distance", [0, 1, 2, 3])
def test_anchor_search_finds_each_near_duplicate_pair_exactly_once(spark, max_distance):
    rng = random.Random(max_distance)
    fingerprints = {0, *(1 << bit for bit in range(64))}
    for value in (rng.getrandbits(64) for _ in range(30)):
        for bit in rng.choices([0, 63, *range(64)], k=6):
            fingerprints.add(value := value ^ 1 << bit)
    signed = sorted(value - (value >> 63 << 64) for value in fingerprints)
    actual = find_near_duplicate_pairs(
        make_df(spark, "f bigint", [(value,) for value in signed]), max_distance
    )
    expected = [
        pair for pair in combinations(signed, 2) if distance(*pair) <= max_distance
    ]
    assert (
        sorted(tuple(sorted(pair)) for pair in collect_sorted_rows(actual)) == expected
    )


@pytest.mark.parametrize(
    "tile_residents", [BUILD_ROWS_PER_TILE, 5], ids=["whole regions", "tiles"]
)
def test_finds_all_pairs_in_dense_cluster_without_shuffling_individual_probes(
    spark, tile_residents
):
    rng = random.Random(1)
    varying_bits = [1 << bit for bit in range(0, 63, 4)] + [-(2**63)]
    fingerprints = sorted(
        {sum(rng.sample(varying_bits, rng.randint(0, 4))) for _ in range(1_500)}
    )
    with written_plans() as written:
        cluster_df = make_df(
            make_labelled_session(spark, "crowd"),
            "f bigint",
            [(value,) for value in fingerprints],
        )
        actual = find_near_duplicate_pairs(cluster_df, 2, tile_residents)
    expected = [pair for pair in combinations(fingerprints, 2) if distance(*pair) <= 2]
    assert (
        sorted(tuple(sorted(pair)) for pair in collect_sorted_rows(actual)) == expected
    )
    shuffle_keys = re.findall(
        r"hashpartitioning\((.*?)#\d+L?, \d+\)", written["crowd"][-1]
    )
    assert set(shuffle_keys) == {"visitor", "tile"}


def test_groups_match_brute_force_comparison(spark, tmp_path):
    similar_texts = [generate_text(1, n_words) for n_words in range(600, 640, 2)]
    texts = [
        *EDGE_CASE_TEXTS,
        "WORD",
        "a b c d",
        *similar_texts,
        generate_text(2, 20_000),
        generate_text(3),
    ]
    fingerprints = [compute_expected_fingerprint(text) for text in texts]
    groups = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if distance(fingerprints[a], fingerprints[b]) <= 2:
            low, high = sorted((groups[a], groups[b]))
            groups = [low if group == high else group for group in groups]
    assert any(
        distance(fingerprints[n], fingerprints[group]) > 2
        for n, group in enumerate(groups)
    )
    actual = simhash_groups(
        spark, write_corpus(tmp_path, documents=list(enumerate(texts)))
    )
    assert collect_sorted_rows(actual) == [
        (n, f"{fingerprints[n]:016x}", group) for n, group in enumerate(groups)
    ]


def test_deduplication_keeps_one_row_per_group_and_shuffles_texts_once(spark):
    rows = [(n, "copied text") for n in range(10, 3_000)]
    rows += [
        (None, "copied text"),
        (1, "twice"),
        (1, "twice"),
        (1, "same id"),
        (None, "no id"),
    ]
    rows += [(None, "no id"), (3, None), (4, "")]
    deduplicated_df = drop_near_duplicates(
        make_df(spark, "doc_id bigint, text string", rows)
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_physical_plan(deduplicated_df)
    assert len(re.findall(r"\) Exchange", plan)) == 2
    assert collect_sorted_rows(deduplicated_df) == [
        (None, "no id"),
        (1, "same id"),
        (1, "twice"),
        (3, None),
        (10, "copied text"),
    ]


@pytest.mark.parametrize("slice_bytes", [1, 7, 100])
def test_fingerprint_is_independent_of_slice_size(monkeypatch, slice_bytes):
    texts = [
        *EDGE_CASE_TEXTS[1:],
        "a b c" + " " * 300,
        *(generate_text(n, n, 4) for n in range(1, 60)),
    ]
    expected_by_width = {
        width: [fingerprint(text.encode(), width) for text in texts]
        for width in (1, 3, 5)
    }
    assert [value % 2**64 for value in expected_by_width[3]] == [
        compute_expected_fingerprint(text) for text in texts
    ]
    monkeypatch.setattr("planlake.llm.words.SLICE_BYTES", slice_bytes)
    for width, expected in expected_by_width.items():
        assert [fingerprint(text.encode(), width) for text in texts] == expected
