"""Tests for secret scanning and its automata. All keys and passwords here are fake."""

import hashlib
import random
import re
from itertools import product

import numpy as np
import pytest

from planlake.llm.automaton import LANE_BYTES, compile_matcher, compile_start_finder
from planlake.llm.queries import secret_scan
from planlake.llm.secret_scan import DEFAULT_RULES, with_secrets
from tests.comparing import read_input_rows, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_column_by_id,
    make_texts_df,
    write_corpus,
)

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
# Secret kind -> (pattern, capture group to check, minimum length of that group).
SECRET_RULES = {
    "assign": (ASSIGNMENT_PATTERN, 2, 12),
    "access": ("AKIA[A-Z0-9]+", 0, 18),
    "hex": ("[0-9a-f]+", 0, 16),
}


def compute_expected_spans(text: str) -> list[str]:
    matches = [
        (match.start(), rank, kind, match.end())
        for rank, (kind, (pattern, group, min_length)) in enumerate(
            SECRET_RULES.items()
        )
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return [f"{kind}:{start}:{end}" for start, _, kind, end in sorted(matches)]


def test_spans_match_regex_reference(spark, small_data, tmp_path):
    rng = random.Random(1)
    parts = [
        "ToKen",
        "secret",
        "api_key",
        "ſecret",
        "=",
        ": ",
        '"',
        "'",
        " ",
        "AKIA",
        "😀",
        "é",
    ]
    parts += ["0123abcd", "ABCDEF7", "x.y-z/"]
    texts = ["".join(rng.choices(parts, k=n)) for n in range(500)]
    texts += [
        *EDGE_CASE_TEXTS,
        'token=secret: "abcdefghijklmnop"',
        "0123456789",
        "abcdef0123",
    ]
    texts += ["é" * 9_000 + "token" + " " * 9_000 + "=" + "f" * 90_000]
    texts += [row["text"] for row in read_input_rows(small_data, "documents")]

    expected = []
    for doc_id, spans in enumerate(
        compute_expected_spans(text or "") for text in texts
    ):
        counts = (sum(span.startswith(kind) for span in spans) for kind in SECRET_RULES)
        joined_spans = ",".join(spans)
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(joined_spans.encode()).hexdigest(),
                joined_spans,
            )
        )
    assert all(sum(row[i] for row in expected) > 10 for i in (1, 2, 3))
    data_dir = write_corpus(tmp_path, documents=list(enumerate(texts)))
    assert collect_sorted_rows(secret_scan(spark, data_dir)) == expected


def test_detects_full_span_of_each_additional_secret_kind(spark):
    label = "RSA PRIVATE KEY-----"
    samples = {
        "private_key": f"-----BEGIN {label}\nTk9U\nUkVBTA==\n-----END {label}",
        "github_token": "ghp_" + "X" * 36,
        "slack_token": "xoxb-" + "X" * 24,
        "stripe_key": "sk_live_" + "X" * 24,
        "google_key": "AIza" + "X" * 35,
        "web_token": ".".join(["eyJ" + "X" * 12] * 3),
        "bearer": "Bearer " + "X" * 24,
        "url_password": "://user:pretend@",
    }
    assert list(samples) == [rule.kind for rule in DEFAULT_RULES[3:]]
    texts = [
        *(f"ü {sample} more" for sample in samples.values()),
        "Bearer of ghp_news at x://a/b",
    ]
    spans = [[(kind, 2, 2 + len(sample))] for kind, sample in samples.items()]
    assert collect_column_by_id(
        with_secrets(make_texts_df(spark, texts)), "secrets"
    ) == [*spans, []]


def test_automaton_agrees_with_regex_fullmatch():
    patterns = ["a(b|ca)*", "(?i:A){2,3}[^a]?", "(a*b*)+c", r"\w.b"]
    matcher = compile_matcher(patterns)
    for text in (
        bytes(letters) for n in range(7) for letters in product(b"abc", repeat=n)
    ):
        state = matcher.start
        for byte in text:
            state = matcher.transitions[state, byte]
        expected_mask = sum(
            1 << n for n, p in enumerate(patterns) if re.fullmatch(p.encode(), text)
        )
        assert matcher.accepts[state] == expected_mask


def test_automaton_is_minimal():
    # The textbook minimal DFA has four states, plus a dead state for any other byte.
    assert len(compile_matcher(["(a|b)*abb"]).transitions) == 5
    assert len(compile_matcher(["ac+|bcc*"]).transitions) == 4


def test_multi_lane_scan_states_match_sequential_scan():
    finder = compile_start_finder(["ab*c", "bbb"])
    data = np.frombuffer(b"xc" + b"b" * 3 * LANE_BYTES + b"acba" * LANE_BYTES, np.uint8)
    state = finder.start
    assert list(finder.states_along(data)) == [
        state := finder.transitions[state, b] for b in data
    ]


@pytest.mark.parametrize("pattern", ["a*", r"\bkey", "(a)\\1", "a+?"])
def test_rejects_unsupported_patterns(pattern):
    with pytest.raises(ValueError):
        compile_matcher([pattern])
