"""Record parsing for JSON string columns.

Follows the same parsing rules as :meth:`planlake.sources.landing.LandingZone.read`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_size, col, explode, from_json, get, when

from planlake.functions.json import (
    CORRUPT_RECORD_COLUMN,
    PARSER_OPTIONS,
    is_json_object,
    may_need_quoting,
    parsed_as_json_object,
    quote_json_values,
)
from planlake.functions.text import is_blank, is_non_empty, try_decode_utf8
from planlake.schema import RECORD_FIELDS, SERVICE_FIELDS, record_schema
from planlake.sources.landing import is_hidden

DECODED = "decoded"


def with_parsed_record(
    df: DataFrame, json_col: Column | str, fields: tuple[str, ...] = RECORD_FIELDS
) -> DataFrame:
    """Add ``readable`` and the parsed fields, which are null unless the input is a JSON object."""
    record = col("record")
    should_quote = may_need_quoting(record) & is_json_object(record)
    quoted_json = when(should_quote, quote_json_values("record")).otherwise(record)
    json_df = df.withColumn(
        "record", col(json_col) if isinstance(json_col, str) else json_col
    )
    return _parse_json(json_df, quoted_json, fields)


def filter_record_lines(listing: DataFrame) -> DataFrame:
    """Drop blank lines and lines in hidden files from a landing listing."""
    return listing.filter(~is_hidden("file_name") & ~is_blank("line_text"))


def landing_records(
    listing: DataFrame, fields: tuple[str, ...] = RECORD_FIELDS
) -> DataFrame:
    """Parse the records in a landing listing, keeping the listing's columns."""
    return with_parsed_record(filter_record_lines(listing), "line_text", fields)


def decode_messages(
    messages: DataFrame, fields: tuple[str, ...] = RECORD_FIELDS
) -> DataFrame:
    """Parse message payloads. A payload is readable if it is a JSON object in valid UTF-8."""
    return with_parsed_record(messages, try_decode_utf8(col("payload")), fields)


def classify_responses(responses: DataFrame) -> DataFrame:
    """Replace each response's ``body`` with an ``outcome`` and its ``first_object`` as JSON.

    The outcome is ``decoded`` for a JSON array that starts with an object, ``empty`` for an
    empty array, ``no_body`` for a null or empty string, and otherwise ``unreadable``.
    """
    # Parse elements as strings so a type mismatch in a later one cannot invalidate the first.
    # A string containing JSON then looks like an object, so also check the raw body's prefix.
    elements = col("elements")
    starts_with_object = col("body").rlike(r"\A\s*\[\s*\{")
    outcome = (
        when(~is_non_empty("body"), "no_body")
        .when(array_size(elements) == 0, "empty")
        .when(elements.isNotNull() & starts_with_object, DECODED)
        .otherwise("unreadable")
    )
    first = when(may_need_quoting("body"), quote_json_values("body")).otherwise(
        get(elements, 0)
    )
    return (
        responses.withColumn(
            "elements", _with_pushdown_barrier(from_json("body", "array<string>"))
        )
        .withColumn("outcome", outcome)
        .withColumn("first_object", when(col("outcome") == DECODED, first))
        .drop("body", "elements")
    )


def decode_responses(responses: DataFrame) -> DataFrame:
    """Replace each response's ``body`` with its ``outcome`` and its first subscription's fields."""
    decoded = _parse_json(
        classify_responses(responses), col("first_object"), SERVICE_FIELDS
    )
    return decoded.drop("first_object", "readable")


def _parse_json(df: DataFrame, json_col: Column, fields: tuple[str, ...]) -> DataFrame:
    schema = record_schema(fields).add(CORRUPT_RECORD_COLUMN, "string")
    record = col("record")
    field_exprs = {
        name.lower(): F.expr(f"if(readable, record.{name}, null)") for name in fields
    }
    return (
        df.withColumn(
            "record",
            _with_pushdown_barrier(from_json(json_col, schema, PARSER_OPTIONS)),
        )
        .withColumn(
            "readable",
            record.isNotNull() & parsed_as_json_object(record[CORRUPT_RECORD_COLUMN]),
        )
        .withColumns(field_exprs)
        .drop("record")
    )


def _with_pushdown_barrier(expr: Column) -> Column:
    """Wrap an expensive expression in a generator to block predicate pushdown.

    With a plain projection, every downstream filter on the result would re-evaluate it.
    """
    return explode(array(expr))
