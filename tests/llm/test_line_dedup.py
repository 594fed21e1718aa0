"""Tests for line deduplication. All texts are synthetic."""

import random

import pytest

from planlake.llm.line_dedup import remove_repeated_lines
from tests.building import make_df
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_column_by_id, make_texts_df


def deduplicate_lines_sequentially(texts: list[str | None], width: int) -> list[tuple]:
    seen, results = set(), []
    for doc_id, text in enumerate(texts):
        lines, removed = (text or "").split("\n"), set()
        nonblank_indices = [
            i for i, line in enumerate(lines) if line.strip(" \t\r\x0b\x0c")
        ]
        for indices in zip(*(nonblank_indices[offset:] for offset in range(width))):
            window = tuple(lines[i] for i in indices)
            if window in seen:
                removed.update(range(indices[0], indices[-1] + 1))
            seen.add(window)
        deduped_text = "\n".join(
            line for i, line in enumerate(lines) if i not in removed
        )
        results.append((doc_id, deduped_text if removed else text, sorted(removed)))
    return results


@pytest.mark.parametrize("width", [1, 3])
def test_matches_sequential_deduplication(spark, width):
    rng = random.Random(width)
    lines = ["a", "b", "c", "d", "d ", "", " "]
    texts = ["\n".join(rng.choices(lines, k=n % 12)) for n in range(90)]
    texts += [*EDGE_CASE_TEXTS, "\n".join(str(n % 20_000) for n in range(30_000))]
    result_df = remove_repeated_lines(make_texts_df(spark, texts), width)
    assert collect_sorted_rows(result_df) == deduplicate_lines_sequentially(
        texts, width
    )


def test_removes_duplicate_passages_but_keeps_two_line_overlaps(spark):
    texts = ["a\nb\nc\nd", "x\na\nb\n\nc\nd\ny", "a\nb\nz", "a\nb\nc\nd"]
    actual = collect_column_by_id(
        remove_repeated_lines(make_texts_df(spark, texts)), "text"
    )
    assert actual == ["a\nb\nc\nd", "x\ny", "a\nb\nz", ""]


def test_handles_duplicate_rows_duplicate_ids_and_null_ids(spark):
    rows = [
        (5, "a\nb\nc"),
        (5, "a\nb\nc"),
        (None, "a\nb\nc\nd"),
        (6, "x\na\nb\nc"),
        (6, "p\nq\nr"),
    ]
    result_df = remove_repeated_lines(
        make_df(spark, "doc_id bigint, text string", rows)
    )
    expected = [(None, "d"), (5, "a\nb\nc"), (5, "a\nb\nc"), (6, "p\nq\nr"), (6, "x")]
    assert collect_sorted_rows(result_df.select("doc_id", "text")) == expected
