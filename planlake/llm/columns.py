"""Column expressions for words and documents, and helpers for adding result columns."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    flatten,
    isnull,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

# A run of non-whitespace characters. In Spark, \s matches only ASCII whitespace.
WORD_PATTERN = r"\S+"

DOCUMENT_KEY_COLUMN = "document"


def text_or_empty(column_name: str) -> Column:
    """Return a text column with nulls replaced by the empty string."""
    return coalesce(col(column_name), lit(""))


def all_matches(text: Column, pattern: str) -> Column:
    """Extract all matches of a regular expression, from left to right."""
    return regexp_extract_all(text, lit(pattern), 0)


def count_matches(text: Column, pattern: str) -> Column:
    """Count the matches of a regular expression."""
    return regexp_count(text, lit(pattern)).cast("bigint")


def share(numerator: Column, denominator: Column) -> Column:
    """Return the ratio of two counts, or 0 if the denominator is zero or either count is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and pass it to ``body``.

    An expression referenced directly inside a higher-order array function is re-evaluated for
    every element, which would make the cost quadratic in the text length.
    """
    return transform(array(value), lambda x: body(x))[0]


def window_starts(items: Column, window_size: int) -> Column:
    """Return the zero-based start index of each sliding window of ``window_size`` array items."""
    last_start = size(items) - window_size
    return when(last_start >= 0, sequence(lit(0), last_start)).otherwise(
        array().cast("array<int>")
    )


def flatten_distinct(arrays: Column) -> Column:
    """Flatten an array of arrays, then deduplicate and sort the elements."""
    return sort_array(array_distinct(flatten(arrays)))


def document_key(id_column: str, text_column: str) -> Column:
    """Build a composite key that identifies and orders documents, even with null or duplicate ids."""
    return struct(
        isnull(id_column).alias("unnamed"),
        col(id_column).alias("id"),
        xxhash64(text_column).alias("content"),
    )


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while candidate.lower() in existing_names:
        candidate = f"_{candidate}"
    return candidate


def expand_struct(df: DataFrame, struct_expr: Column) -> DataFrame:
    """Evaluate a struct once per row, and add each of its fields as a column."""
    temp_column = unique_column_name(df, "result")
    struct_df = df.withColumn(temp_column, struct_expr)
    fields = struct_df.schema[temp_column].dataType.names
    return struct_df.withColumns(
        {field: col(temp_column)[field] for field in fields}
    ).drop(temp_column)


def join_document_results(
    df: DataFrame,
    join_key: Column,
    results_df: DataFrame,
    build_struct: Callable[[Column], Column],
) -> DataFrame:
    """Left join per-document results to ``df`` and add the fields returned by ``build_struct``.

    ``results_df`` has two columns: a unique join key and a value. ``build_struct`` converts the
    value, which is null for unmatched documents, to a struct. The results grow with the corpus, so
    they are never broadcast. A shuffle hash join is used instead, which avoids sorting the text.
    """
    key_column = unique_column_name(df, DOCUMENT_KEY_COLUMN)
    value_column = unique_column_name(df, "found")
    build_df = results_df.toDF(key_column, value_column).hint("shuffle_hash")
    joined_df = df.withColumn(key_column, join_key).join(build_df, key_column, "left")
    return expand_struct(joined_df, build_struct(col(value_column))).drop(
        key_column, value_column
    )
