"""Tests for benchmark decontamination. All benchmark items and texts are synthetic."""

import random

import numpy as np
import pytest

from planlake.llm.decontamination import (
    IDS_PER_OUTPUT_BATCH,
    WINDOWS_PER_CHUNK,
    drop_contaminated,
    with_benchmark_overlap,
)
from planlake.llm.wu_manber import PatternSet
from tests.building import make_df
from tests.comparing import get_physical_plan, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    tokenize_words,
    collect_column_by_id,
    make_texts_df,
    generate_text,
)

BENCHMARK_ITEMS = [
    (9, generate_text(1, 30)),
    (9, generate_text(1, 30)),
    (10, generate_text(1, 12)),
    (2, "Who, me?"),
    (3, "STRAßE"),
    (None, generate_text(2, 10)),
    (4, None),
    (5, "?!"),
]
TEXTS = [
    *EDGE_CASE_TEXTS,
    generate_text(1, 9),
    generate_text(1, 10).upper().replace(" ", ",\n"),
    f"{generate_text(3, 50_000)} {generate_text(1, 30)}",
    f"who who me {generate_text(2, 11)}",
    "whom me",
]


def compute_expected_overlap(text: str | None) -> tuple:
    words = tokenize_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, tokenize_words(item_text)) for item_id, item_text in BENCHMARK_ITEMS
    ):
        width = min(len(item_words), 10)
        ngrams = {
            tuple(item_words[i : i + width])
            for i in range(len(item_words) - width + 1)
            if item_words
        }
        for i in range(len(words)):
            if tuple(words[i : i + width]) in ngrams:
                hit_positions.update(range(i, i + width))
                matched_ids.add(item_id)
    return (
        len(words),
        sorted(hit_positions),
        sorted(str(item_id) for item_id in matched_ids - {None}),
    )


@pytest.fixture
def items(spark):
    return make_df(spark, "item_id bigint, text string", BENCHMARK_ITEMS)


@pytest.mark.parametrize(
    "max_share_bytes", [10**6, 100], ids=["one pass", "several passes"]
)
def test_overlap_matches_brute_force(spark, items, max_share_bytes):
    overlap_df = with_benchmark_overlap(
        make_texts_df(spark, TEXTS), items, max_share_bytes=max_share_bytes
    )
    assert collect_sorted_rows(overlap_df.drop("text")) == [
        (n, *compute_expected_overlap(t)) for n, t in enumerate(TEXTS)
    ]
    assert ("Join" in get_physical_plan(overlap_df)) == (max_share_bytes == 100)


def test_drops_contaminated_documents_without_shuffle(spark, items):
    clean_df = drop_contaminated(make_texts_df(spark, TEXTS), items)
    assert collect_column_by_id(clean_df, "text") == [
        text for text in TEXTS if not compute_expected_overlap(text)[1]
    ]
    assert "Exchange" not in get_physical_plan(clean_df)


def test_matches_do_not_cross_document_boundaries(spark, items):
    words = generate_text(1, 10).split()
    texts = [" ".join(words[:6]), None, " ".join(words[6:]), "who", "me", "stra", "ße"]
    overlap_df = with_benchmark_overlap(make_texts_df(spark, texts).coalesce(1), items)
    assert collect_column_by_id(overlap_df, "hit_words") == [[]] * len(texts)
    assert collect_column_by_id(overlap_df, "n_words") == [6, 0, 4, 1, 1, 1, 1]


def test_matches_every_ngram_of_long_item_but_not_shorter_spans(spark):
    words = generate_text(4, 2 * WINDOWS_PER_CHUNK + 10).split()
    item_df = make_df(spark, "item_id bigint, text string", [(1, " ".join(words))])
    excerpts = [" ".join(words[start : start + 10]) for start in range(len(words))]
    assert (
        collect_column_by_id(
            drop_contaminated(make_texts_df(spark, excerpts), item_df), "text"
        )
        == excerpts[-9:]
    )


def test_shared_prompt_reports_each_item_id_once(spark):
    prompt = generate_text(5, 40)
    rows = [(n, f"{prompt} {prompt} question {n}") for n in range(2_000)]
    docs_df = make_texts_df(spark, [f"{prompt} " * 5_000])
    result = with_benchmark_overlap(
        docs_df, make_df(spark, "item_id bigint, text string", rows)
    ).first()
    assert (len(result.hit_words), result.item_ids) == (
        200_000,
        sorted(map(str, range(2_000))),
    )


def test_results_align_with_documents_across_output_batches(spark):
    prompt, n_items = generate_text(6, 10), 2_000
    items_df = spark.range(n_items).selectExpr(
        "id AS item_id", f"concat('{prompt} q', id) AS text"
    )
    texts = [None, prompt, "clean", f"so {prompt}"] * (
        IDS_PER_OUTPUT_BATCH // n_items + 3
    )
    docs_df = make_texts_df(spark, texts).coalesce(1)
    summary_df = with_benchmark_overlap(docs_df, items_df).selectExpr(
        "doc_id", "struct(n_words, array_min(hit_words), size(item_ids)) AS summary"
    )
    expected = [(0, None, 0), (10, 0, n_items), (1, None, 0), (11, 1, n_items)]
    assert collect_column_by_id(summary_df, "summary") == expected * (len(texts) // 4)
    assert (
        collect_column_by_id(drop_contaminated(docs_df, items_df), "text") == texts[::2]
    )


def test_empty_benchmark_keeps_all_documents(spark, items):
    assert (
        collect_column_by_id(
            drop_contaminated(make_texts_df(spark, TEXTS), items.limit(0)), "text"
        )
        == TEXTS
    )


@pytest.mark.parametrize("hashes_collide", [False, True])
def test_wu_manber_finds_all_occurrences(monkeypatch, hashes_collide):
    if hashes_collide:
        monkeypatch.setattr("planlake.llm.wu_manber._MULTIPLIER", np.uint64(0))
    rng = random.Random(1)
    for _ in range(200):
        length = rng.randint(1, 10)
        patterns = [rng.choices(range(3), k=length) for _ in range(rng.randint(1, 6))]
        text = rng.choices(range(3), k=rng.randint(0, 300)) + sum(patterns, [])
        expected = [
            (start, owner_id)
            for start in range(len(text))
            for owner_id, pattern in enumerate(patterns)
            if text[start : start + length] == pattern
        ]
        owner_ids = np.arange(len(patterns))
        pattern_set = PatternSet(
            np.uint32(patterns).ravel(), owner_ids * length, length, owner_ids
        )
        matches = zip(*pattern_set.occurrences(np.uint32(text)))
        actual = [
            (start, owner_id)
            for start, pattern in matches
            for owner_id in pattern_set.owners_of(pattern)
        ]
        assert sorted(actual) == expected
