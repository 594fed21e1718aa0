"""Secret scanning: detect keys, tokens and passwords with all rules in one pass over the bytes.

A combined automaton finds the start offset of every match, at a cost independent of the number of
rules. Only the matches are then rescanned to find their end offsets.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from planlake.llm.automaton import SEPARATOR, compile_matcher, compile_start_finder
from planlake.llm.columns import text_or_empty
from planlake.llm.workers import to_byte_buffer, map_batches


@dataclass(frozen=True)
class SecretRule:
    """Detects one kind of secret as the leftmost-longest, non-overlapping matches of ``pattern``.

    A match is dropped if it is shorter than ``min_length`` bytes or does not also fully match
    ``confirm``. Prefer these fields for length constraints, since counted repetition in ``pattern``
    multiplies the states of the combined automaton. Patterns match UTF-8 bytes and support
    character classes, groups, alternation and greedy quantifiers, but not anchors, lookarounds or
    backreferences.
    """

    kind: str
    pattern: str
    min_length: int = 1
    confirm: str | None = None


_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?[A-Za-z0-9+/_.=-]"""
_KEY_LABEL_PATTERN = "[A-Z ]*PRIVATE KEY( BLOCK)?-----"
_KEY_BODY_PATTERN = r"([\r\n]+[\w+/=]+)*"

BASE_RULES = (
    SecretRule(
        "assign", _ASSIGNMENT_PATTERN + "+", confirm=_ASSIGNMENT_PATTERN + "{12,}"
    ),
    SecretRule("access", "AKIA[A-Z0-9]+", min_length=18),
    SecretRule("hex", "[0-9a-f]{16,}"),
)
# The published formats of widely used credentials.
DEFAULT_RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key",
        rf"-----BEGIN{_KEY_LABEL_PATTERN}{_KEY_BODY_PATTERN}(\s*-----END{_KEY_LABEL_PATTERN})?",
    ),
    SecretRule("github_token", r"(gh[opsur]|github_pat)_\w+", min_length=40),
    SecretRule("slack_token", "xox[abprs]-[A-Za-z0-9-]+", min_length=24),
    SecretRule("stripe_key", "[sr]k_live_[A-Za-z0-9]+", min_length=28),
    SecretRule("google_key", r"AIza[\w-]+", confirm=r"AIza[\w-]{35}"),
    SecretRule("web_token", r"eyJ[\w-]+\.eyJ[\w-]+\.[\w-]+", min_length=40),
    SecretRule("bearer", r"Bearer [\w.~+/-]+=*", min_length=31),
    SecretRule("url_password", r"://[^\s:/@]+:[^\s/@]+@"),
)

_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)
_CONFIRMED = 0b10


def with_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    text_column: str = "text",
    output: str = "secrets",
) -> DataFrame:
    """Add the detected secrets as an array of structs with ``kind``, ``start`` and ``end``.

    Each span covers a full match, in zero-based code point offsets with an exclusive end. Spans
    from different rules may overlap. They are sorted by start offset, then by rule order.

    Null or empty text has no spans. Long texts are not truncated, duplicate rows get the same
    result, and an existing ``output`` column is overwritten. No shuffle is required.
    """
    text = text_or_empty(text_column).cast("binary")
    scanner = _get_scanner(tuple(rules))
    return docs.withColumn(
        output, map_batches(docs.sparkSession, text, scanner.scan, _SPANS_TYPE)
    )


class SecretScanner:
    """Scans text for secrets using a compiled set of rules."""

    def __init__(self, rules: Sequence[SecretRule]):
        self._rules = rules
        self._finder = compile_start_finder([rule.pattern for rule in rules])
        self._matchers = [
            compile_matcher([rule.pattern, rule.confirm or rule.pattern])
            for rule in rules
        ]

    def scan(self, texts: pa.Array) -> list[list[tuple[str, int, int]]]:
        """Return the ``(kind, start, end)`` spans for each text in a batch."""
        data, offsets = to_byte_buffer(texts)
        data = np.insert(data, offsets[1:], SEPARATOR)
        offsets = offsets + np.arange(len(offsets))
        matches = np.array(sorted(self._matches(data)), np.int64).reshape(-1, 3)
        starts, rule_indices, ends = matches.T
        text_indices = offsets.searchsorted(starts, side="right") - 1

        continuation_offsets = np.flatnonzero(data & 0xC0 == 0x80)
        byte_offsets = np.array([offsets[text_indices], starts, ends])
        text_starts, starts, ends = byte_offsets - continuation_offsets.searchsorted(
            byte_offsets
        )
        spans: list[list] = [[] for _ in range(len(texts))]
        relative_matches = zip(
            text_indices, rule_indices, starts - text_starts, ends - text_starts
        )
        for text_index, rule_index, start, end in relative_matches:
            spans[text_index].append(
                (self._rules[rule_index].kind, int(start), int(end))
            )
        return spans

    def _matches(self, data: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Yield ``(start, rule_index, end)`` for each match, using byte offsets."""
        states = self._finder.states_along(data[::-1])[::-1]
        starts = np.flatnonzero((self._finder.accepts != 0)[states])
        rule_masks = self._finder.accepts[states[starts]]
        for rule_index, (rule, matcher) in enumerate(zip(self._rules, self._matchers)):
            pending_starts = starts[rule_masks >> rule_index & 1 == 1]
            while len(pending_starts):
                start = int(pending_starts[0])
                end, accept_mask = matcher.longest_match(data.data, start)
                if end - start >= rule.min_length and accept_mask & _CONFIRMED:
                    yield start, rule_index, end
                pending_starts = pending_starts[pending_starts.searchsorted(end) :]


_get_scanner = cache(SecretScanner)
