"""Tests for license detection. All license notices are synthetic."""

import random
from fractions import Fraction
from itertools import count, pairwise
from unittest.mock import patch

import pytest

from planlake.llm.licenses import BASE_TEMPLATES, Template, with_licenses
from planlake.llm.queries import license_scan
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    tokenize_words,
    collect_column_by_id,
    make_texts_df,
    generate_text,
    write_corpus,
)


def match_licenses_brute_force(
    text: str | None, templates: list[Template], containment: str
) -> list:
    bigrams = list(pairwise(tokenize_words(text)))
    matches = []
    for template in templates:
        template_bigrams = list(pairwise(tokenize_words(template.text)))
        stride, template_set = next(
            2**n for n in count(5) if 2**n >= len(template_bigrams)
        ), set(template_bigrams)
        scores = {
            start: Fraction(
                len(template_set & set(bigrams[start : start + 2 * stride])),
                len(template_set),
            )
            for start in range(0, len(bigrams), stride)
        }
        if block_starts := [
            start for start, score in scores.items() if score >= Fraction(containment)
        ]:
            positions = [
                i
                for i in range(len(bigrams))
                if bigrams[i : i + len(template_bigrams)] == template_bigrams
            ]
            max_score = float(max(scores.values()))
            matches.append(
                (template.label, template.text, max_score, block_starts, positions)
            )
    return sorted(matches)


@pytest.mark.parametrize("containment", ["0.5", "0.8"])
def test_candidate_filters_keep_all_matching_blocks(spark, containment):
    rng = random.Random(containment)

    def generate_words(n: int) -> str:
        return " ".join(rng.choices("abcdefg", k=n))

    templates = [Template(f"t{n % 9}", generate_words(n)) for n in range(2, 22)]
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            f"{generate_words(n)} {rng.choice(templates).text}"
            for n in range(0, 200, 5)
        ),
    ]
    result_df = with_licenses(
        make_texts_df(spark, texts), templates, float(containment)
    )
    expected = [
        match_licenses_brute_force(text, templates, containment) for text in texts
    ]
    assert collect_column_by_id(result_df, "licenses") == expected


@pytest.mark.parametrize("max_bytes", [0, 10**6], ids=["salted", "broadcast"])
def test_block_size_scales_with_template_length(spark, max_bytes):
    rng = random.Random(3)

    def generate_words(n: int) -> str:
        return " ".join(rng.choices("abcdefghijklmn", k=n))

    templates = [
        Template(f"t{n}", generate_words(n)) for n in (2, 5, 33, 34, 65, 66, 200)
    ]
    texts = [
        f"{generate_words(n)} {rng.choice(templates).text} {generate_words(n % 7)}"
        for n in range(0, 600, 25)
    ]
    with patch("planlake.llm.tables.MAX_BROADCAST_BYTES", max_bytes):
        result_df = with_licenses(make_texts_df(spark, texts), templates)
    expected = [match_licenses_brute_force(text, templates, "0.8") for text in texts]
    assert collect_column_by_id(result_df, "licenses") == expected


def test_full_license_template_matches_without_loosening_short_templates(spark):
    license_words = generate_text(1, 6_000).split()
    edited_words = [
        "other" if n % 50 == 25 else word for n, word in enumerate(license_words)
    ]
    texts = [
        " ".join([generate_text(2, 9_000), *license_words]),
        " ".join(edited_words),
        " ".join(license_words[:3_000]),
        f"all rights {generate_text(3, 100)} rights reserved",
    ]
    templates = [
        *BASE_TEMPLATES,
        Template("own", " ".join(license_words), name="own-1.0"),
    ]
    actual = collect_column_by_id(
        with_licenses(make_texts_df(spark, texts), templates), "licenses"
    )
    summary = [
        [(m.template, round(m.score, 2), m.places) for m in matches]
        for matches in actual
    ]
    assert summary == [[("own-1.0", 1.0, [9_000])], [("own-1.0", 0.96, [])], [], []]


def test_locates_exact_phrases_and_labels_reworded_notices(spark, tmp_path):
    reworded = (
        "// Permission is hereby granted, free of charge, to every person obtaining a\n"
        "// copy of this software and associated documentation files"
    )
    cases = {
        None: (0, 0, None, None, "", "", 0.0),
        "CC BY-NC; cc by": (5, 2, 0, 3, "cc-by", "cc-by,cc-by-nc", 1.0),
        "all rights were rights reserved": (5, 0, None, None, "", "reserved", 1.0),
        "mit der General\nPublic LICENSE": (5, 1, 2, 2, "gpl", "gpl", 1.0),
        "écc by": (2, 0, None, None, "", "", 0.0),
        reworded: (20, 0, None, None, "", "mit", 17 / 19),
        f"{generate_text(1, 64_031)} All rights reserved.": (
            64_034,
            1,
            64_031,
            64_031,
            "reserved",
            "reserved",
            1.0,
        ),
    }
    result_df = license_scan(
        spark, write_corpus(tmp_path, documents=list(enumerate(cases)) * 2)
    )
    assert collect_sorted_rows(result_df) == [
        (n, *row) for n, row in enumerate(cases.values()) for _ in range(2)
    ]


def test_rejects_single_word_template(spark):
    with pytest.raises(ValueError, match="two words"):
        with_licenses(make_texts_df(spark, []), [Template("any", "license")])
