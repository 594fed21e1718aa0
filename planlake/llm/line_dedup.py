"""Deduplicate lines across a corpus, keeping the first occurrence of each three-line window.

Sliding windows remove longer duplicate passages in full while preserving isolated common lines,
such as greetings. Duplicate detection uses only hashes and positions. Document text is shuffled
at most once, to join it with the line numbers to remove.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    inline,
    md5,
    sequence,
    split,
    struct,
    transform,
    unhex,
    when,
)

from planlake.functions.values import alias_columns
from planlake.llm.columns import (
    DOCUMENT_KEY_COLUMN,
    WORD_PATTERN,
    document_key,
    let,
    text_or_empty,
    flatten_distinct,
    window_starts,
    join_document_results,
)
from planlake.operators.skew import with_group_aggregates
from planlake.session import materialize

WINDOW_LINES = 3


def remove_repeated_lines(
    docs: DataFrame,
    window_size: int = WINDOW_LINES,
    id_column: str = "doc_id",
    text_column: str = "text",
    output: str = "removed_lines",
) -> DataFrame:
    """Remove duplicate passages from the text and add a column of the removed line numbers.

    Lines are split on line feeds, compared exactly and numbered from 0. A window is ``window_size``
    consecutive lines that contain a word; blank lines between them are ignored for comparison but
    removed with the window. Among identical windows, the first by document and line number is kept.
    Every line covered by a later occurrence is removed, even within the same document.

    Null or empty texts, and texts shorter than a window, are unchanged. If every line is removed,
    the row is kept with empty text. Rows with the same ID and text count as one document and are
    not deduplicated against each other. Texts sharing an ID are ordered by hash, and null IDs sort
    last. An existing ``output`` column is overwritten.
    """
    if window_size < 1:
        raise ValueError("A window needs at least one line")
    key = document_key(id_column, text_column)
    lines = split(text_or_empty(text_column), "\n")
    windows = materialize(
        docs.select(key.alias(DOCUMENT_KEY_COLUMN), lines.alias("lines")).select(
            DOCUMENT_KEY_COLUMN,
            inline(
                let(
                    col("lines"),
                    lambda doc_lines: _hash_windows(doc_lines, window_size),
                )
            ),
        )
    )

    def apply_removals(removed_indices: Column) -> Column:
        deduplicated_text = let(
            lines, lambda doc_lines: _drop_lines(doc_lines, removed_indices)
        )
        return struct(
            when(removed_indices.isNull(), col(text_column))
            .otherwise(deduplicated_text)
            .alias(text_column),
            coalesce(removed_indices, array()).alias(output),
        )

    return join_document_results(
        docs, key, materialize(_find_duplicate_lines(windows)), apply_removals
    )


def _hash_windows(lines: Column, window_size: int) -> Column:
    """Return each window's digest and its first and last line numbers.

    A 128-bit digest makes collisions negligible even across a trillion windows.
    """

    def hash_window(indices: list[Column]) -> Column:
        digest = unhex(md5(concat_ws("\n", *(lines[i] for i in indices))))
        return struct(
            *alias_columns({"digest": digest, "first": indices[0], "last": indices[-1]})
        )

    def build_windows(nonblank_indices: Column) -> Column:
        return transform(
            window_starts(nonblank_indices, window_size),
            lambda start: hash_window(
                [nonblank_indices[start + offset] for offset in range(window_size)]
            ),
        )

    return let(
        F.filter(window_starts(lines, 1), lambda i: lines[i].rlike(WORD_PATTERN)),
        build_windows,
    )


def _find_duplicate_lines(windows: DataFrame) -> DataFrame:
    """Return the distinct line numbers to remove per document, salting hot keys to handle skew."""
    position = struct(DOCUMENT_KEY_COLUMN, "first")
    duplicates = with_group_aggregates(
        windows,
        keys=["digest"],
        spread=[DOCUMENT_KEY_COLUMN, "first"],
        having=col("n_places") > 1,
        n_places=count("*"),
        earliest=F.min(position),
    )
    line_ranges = collect_set(sequence("first", "last"))
    return (
        duplicates.filter(position != col("earliest"))
        .groupBy(DOCUMENT_KEY_COLUMN)
        .agg(flatten_distinct(line_ranges).alias("removed"))
    )


def _drop_lines(lines: Column, removed_indices: Column) -> Column:
    remaining_indices = array_except(window_starts(lines, 1), removed_indices)
    return array_join(transform(remaining_indices, lambda i: lines[i]), "\n")
