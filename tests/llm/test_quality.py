"""Tests for the quality rules, using synthetic texts."""

import random
import re
from collections import Counter

import pytest

from planlake.llm.quality import Threshold, drop_low_quality, with_quality
from planlake.llm.queries import quality_rules
from tests.comparing import get_physical_plan, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_column_by_id,
    make_texts_df,
    generate_text,
)


def compute_expected_counts(text: str) -> tuple[int, ...]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\r\x0b\x0c")]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_reference_implementation(spark):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(["a ", "b ", "A\t", "é#\n", "\n", "|"], k=n))
        for n in range(80)
    ]
    # The long text has enough trigrams to cause 32-bit hash collisions.
    texts += [*EDGE_CASE_TEXTS, generate_text(1, 200_000)]
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    actual = collect_sorted_rows(
        with_quality(make_texts_df(spark, texts)).select("doc_id", *count_columns)
    )
    assert actual == [
        (n, *compute_expected_counts(text or "")) for n, text in enumerate(texts)
    ]


def test_each_rule_rejects_violations_and_thresholds_are_inclusive(spark):
    lines = generate_text(2, 100, words_per_line=25).split("\n")
    cases = {
        generate_text(1, 50): [],
        generate_text(1, 49): ["n_words"],
        generate_text(1, 50) + " again" * 50: [],
        generate_text(1, 50) + " again" * 51: ["repeat_word_ratio"],
        generate_text(1, 50) + "#" * 5: [],
        generate_text(1, 50) + "#" * 6: ["symbol_ratio"],
        generate_text(1, 50) + "x" * 400: ["mean_word_length"],
        " ".join(f"item{n}" for n in range(60)): ["stop_word_ratio"],
        generate_text(1, 100) + "\nMenu" * 4: ["dup_line_ratio"],
        "\n".join(f" • {line}" for line in lines): ["bullet_line_ratio"],
        "\n".join(f"{line}...\r" for line in lines): ["ellipsis_line_ratio"],
        None: ["n_words", "mean_word_length", "stop_word_ratio"],
    }
    docs = make_texts_df(spark, list(cases))
    assert collect_column_by_id(with_quality(docs), "failed_rules") == list(
        cases.values()
    )
    assert collect_column_by_id(drop_low_quality(docs), "text") == [
        t for t, failed in cases.items() if not failed
    ]


def test_thresholds_are_configurable(spark):
    docs = make_texts_df(spark, ["И так", "так так"])
    result = with_quality(
        docs, [Threshold("stop_word_ratio", minimum=0.5)], stop_words=["и"]
    )
    assert collect_column_by_id(result, "kept") == [True, False]
    assert collect_column_by_id(with_quality(docs, []), "kept") == [True, True]
    with pytest.raises(ValueError, match="Unknown measures"):
        with_quality(docs, [Threshold("beauty")])


def test_plan_has_no_shuffle_or_python_udf_and_splits_text_once(spark, small_data):
    plan = get_physical_plan(quality_rules(spark, small_data))
    assert not re.search("Exchange|Python|UDF|Generate", plan)
    assert plan.count("split(") == 1
