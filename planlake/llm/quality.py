"""Document quality rules: thresholds compiled into a single projection of built-in functions.

The metrics follow Rae et al., "Scaling language models" (2021), appendix A. There is no shuffle
and no Python runs on the executors. The most expensive step sorts one integer per word of a text.
"""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from math import inf

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    concat_ws,
    flatten,
    get,
    length,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from planlake.functions.values import alias_columns
from planlake.llm.columns import (
    WORD_PATTERN,
    all_matches,
    count_matches,
    let,
    share,
    text_or_empty,
    window_starts,
    expand_struct,
)

REPEAT_WINDOW = 3
SYMBOL_PATTERN = r"[#*$%&|<>]"

# The most common function words in English, German, French, Spanish and Portuguese.
STOP_WORDS = frozenset("""
    a an and are as at be by for from have in is it not of on or that the this to was with
    als auf das dem den der des die ein eine für ist mit nicht sich und von zu
    au avec dans de du elle en est et il la le les ne pas pour que qui sur un une
    al con del el es las lo los no para por se su una y
    ao com da do dos e em na não o os um uma
    """.split())

# Ratio name -> (numerator count, denominator count).
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbol_ratio": ("n_symbols", "n_words"),
    "stop_word_ratio": ("n_stop_words", "n_words"),
    "repeat_word_ratio": ("n_repeat_words", "n_words"),
    "dup_line_ratio": ("n_dup_lines", "n_lines"),
    "bullet_line_ratio": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_ratio": ("n_ellipsis_lines", "n_lines"),
}


@dataclass(frozen=True)
class Threshold:
    """The allowed range for a count or ratio. Both bounds are inclusive."""

    measure: str
    minimum: float = -inf
    maximum: float = inf


# Thresholds that apply to every text, regardless of language or content type.
BASE_THRESHOLDS = (
    Threshold("n_words", minimum=50),
    Threshold("repeat_word_ratio", maximum=0.5),
)
PROSE_THRESHOLDS = (
    *BASE_THRESHOLDS,
    Threshold("mean_word_length", minimum=3, maximum=12),
    Threshold("symbol_ratio", maximum=0.1),
    Threshold("stop_word_ratio", minimum=0.03),
    Threshold("dup_line_ratio", maximum=0.5),
    Threshold("bullet_line_ratio", maximum=0.9),
    Threshold("ellipsis_line_ratio", maximum=0.5),
)


def with_quality(
    docs: DataFrame,
    thresholds: Sequence[Threshold] = PROSE_THRESHOLDS,
    stop_words: Collection[str] = STOP_WORDS,
    text_column: str = "text",
) -> DataFrame:
    """Add the counts and ratios named in ``RATIOS``, plus ``failed_rules`` and ``kept``.

    Words are delimited by ASCII whitespace, and lines without a word are ignored. ``n_dup_lines``
    counts lines that duplicate an earlier line. ``n_repeat_words`` counts words covered by a
    trigram that occurs more than once. Stop words match in lower, title and upper case.
    ``failed_rules`` lists the out-of-range metrics in the order of ``thresholds``; bounds are
    inclusive.

    All metrics are 0 for null or empty text. Long texts are not truncated, duplicate rows get the
    same result, and existing columns with an output name are overwritten.
    """
    return expand_struct(
        docs, _assess_quality(text_or_empty(text_column), thresholds, stop_words)
    )


def drop_low_quality(
    docs: DataFrame,
    thresholds: Sequence[Threshold] = PROSE_THRESHOLDS,
    stop_words: Collection[str] = STOP_WORDS,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that :func:`with_quality` marks as ``kept``, preserving the input schema."""
    return docs.filter(
        _assess_quality(text_or_empty(text_column), thresholds, stop_words)["kept"]
    )


def _assess_quality(
    text: Column, thresholds: Sequence[Threshold], stop_words: Collection[str]
) -> Column:
    def apply_thresholds(counts: Column) -> Column:
        metrics = {name: counts[name] for pair in RATIOS.values() for name in pair}
        metrics |= {
            name: share(counts[a], counts[b]) for name, (a, b) in RATIOS.items()
        }
        if unknown := {rule.measure for rule in thresholds} - metrics.keys():
            raise ValueError(
                f"Unknown measures {sorted(unknown)}; choose from {list(metrics)}"
            )
        checks = [
            when(
                ~metrics[rule.measure].between(rule.minimum, rule.maximum), rule.measure
            )
            for rule in thresholds
        ]
        failed_rules = array_compact(array(*checks).cast("array<string>"))
        return struct(
            *alias_columns(
                metrics
                | {"failed_rules": failed_rules, "kept": size(failed_rules) == 0}
            )
        )

    words = all_matches(text, WORD_PATTERN)
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    tokenized = struct(words.alias("words"), lines.alias("lines"))
    return let(
        let(
            tokenized,
            lambda parts: _compute_counts(
                text, parts["words"], parts["lines"], stop_words
            ),
        ),
        apply_thresholds,
    )


def _compute_counts(
    text: Column, words: Column, lines: Column, stop_words: Collection[str]
) -> Column:
    def count_matching_lines(pattern: str) -> Column:
        return size(F.filter(lines, lambda line: line.rlike(pattern)))

    case_variants = {
        to_case(word)
        for word in stop_words
        for to_case in (str.lower, str.title, str.upper)
    }
    counts = {
        "n_words": size(words),
        "word_chars": length(array_join(words, "")),
        "n_symbols": count_matches(text, SYMBOL_PATTERN),
        "n_stop_words": size(
            F.filter(words, lambda word: word.isin(sorted(case_variants)))
        ),
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_bullet_lines": count_matching_lines(r"^\s*[-*•‣◦]\s"),
        "n_ellipsis_lines": count_matching_lines(r"^(?s).*+(?<=\.\.\.\s?|…\s?)"),
    }
    return struct(*(count.cast("bigint").alias(name) for name, count in counts.items()))


def _count_repeated_words(words: Column) -> Column:
    """Count words in repeated n-grams. Candidates are found by hash, then compared exactly."""

    def ngram_at(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(REPEAT_WINDOW)]

    def pack_hash_and_start(start: Column) -> Column:
        return shiftleft(F.hash(*ngram_at(start)).cast("bigint"), 32) + start

    def unpack_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(0xFFFFFFFF).cast("int")
        return struct(
            concat_ws(" ", *ngram_at(start)).alias("words"), start.alias("start")
        )

    hashed = transform(window_starts(words, REPEAT_WINDOW), pack_hash_and_start)
    candidates = _entries_with_duplicate_keys(
        hashed, lambda packed: shiftright(packed, 32)
    )
    repeats = _entries_with_duplicate_keys(
        transform(candidates, unpack_ngram), lambda entry: entry["words"]
    )
    positions = transform(
        repeats["start"], lambda i: sequence(i, i + (REPEAT_WINDOW - 1))
    )
    return size(array_distinct(flatten(positions)))


def _entries_with_duplicate_keys(
    entries: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the entries with a non-unique key. Sorting the entries must also sort their keys."""

    def filter_to_duplicates(sorted_entries: Column) -> Column:
        def has_duplicate_key(entry: Column, i: Column) -> Column:
            return key(entry).isin(
                key(get(sorted_entries, i - 1)), key(get(sorted_entries, i + 1))
            )

        return F.filter(sorted_entries, has_duplicate_key)

    return let(sort_array(entries), filter_to_duplicates)
