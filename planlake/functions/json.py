"""JSON expressions for subscription records."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    expr,
    from_json,
    lit,
    regexp_like,
    schema_of_variant,
    struct,
    to_json,
    when,
)

from planlake.functions.text import is_full_match
from planlake.schema import RECORD_FIELDS

# Spark's JSON parser stores the raw input in this column when it cannot fully parse a record.
CORRUPT_RECORD_COLUMN = "_damaged_text"
PARSER_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT_RECORD_COLUMN,
}

_QUOTE_VALUES_SQL = r"""
transform(
    array(regexp_extract_all(
        substr($text, instr($text, '{')), r'"(?:[^"\\]++|\\.)*+"|[^"\[\]{},:]++|.', 0
    )),
    tokens -> aggregate(
        sequence(0, size(tokens) - 1),
        named_struct('depth', 0, 'cuts', array(0)),
        (seen, n) -> if(n > 0 AND seen.depth = 0, seen, named_struct(
            'depth', seen.depth + int(tokens[n] IN ('{', '[')) - int(tokens[n] IN ('}', ']')),
            'cuts', if(
                seen.depth = 1 AND tokens[n] IN (':', ',', '}'), seen.cuts || array(n), seen.cuts
            )
        )),
        seen -> '{' || array_join(transform(slice(seen.cuts, 2, size(seen.cuts)), (cut, n) ->
            transform(
                array(btrim(
                    array_join(slice(tokens, seen.cuts[n] + 2, cut - seen.cuts[n] - 1), ''),
                    ' \t\r\n'
                )),
                part -> if(
                    n % 2 = 0 OR part RLIKE '^(?:["\']|null$|0$|-?[1-9][0-9]*$)',
                    part,
                    btrim(to_json(array(part)), '[]')
                )
            )[0] || tokens[cut]
        ), '')
    )
)[0]
"""


def is_json_object(text: Column | str) -> Column:
    """Check whether a string is a single complete JSON object, regardless of its field values."""
    parsed = from_json(text, f"{CORRUPT_RECORD_COLUMN} string", PARSER_OPTIONS)
    return parsed.eqNullSafe(
        struct(lit(None).cast("string").alias(CORRUPT_RECORD_COLUMN))
    )


def parsed_as_json_object(corrupt_record: Column) -> Column:
    """Check whether the input was a JSON object, given its corrupt record column.

    The parser flags both type mismatches and malformed JSON as corrupt, and keeps the leading
    fields of a record truncated inside a nested value. Only the few flagged records are reparsed.
    """
    return corrupt_record.isNull() | is_json_object(corrupt_record)


def may_need_quoting(text: Column | str) -> Column:
    """Check whether a JSON string appears to contain a decimal, exponent, -0 or nested value."""
    return regexp_like(text, lit(r'"\s*+:\s*+(?:[\[{]|-0|-?[0-9]++[.eE])'))


def quote_json_values(col_name: str) -> Column:
    """Return the first object in a column of valid JSON, quoting values Spark might reformat.

    ``from_json`` normalizes such values, e.g. ``12.50`` to ``12.5``; quoting preserves the original
    text. The object is split on top-level commas and colons by tracking nesting depth.
    """
    return expr(_QUOTE_VALUES_SQL.replace("$text", col_name))


def json_type(value: Column | str) -> Column:
    """Return the JSON type name of a variant value."""
    sql_type = schema_of_variant(value)
    return (
        when(sql_type == "STRING", "string")
        .when(sql_type.isNull() | (sql_type == "VOID"), "null")
        .when(sql_type == "BOOLEAN", "boolean")
        .when(sql_type.startswith("OBJECT"), "object")
        .when(sql_type.startswith("ARRAY"), "array")
        .otherwise("number")
    )


def record_to_json() -> Column:
    """Serialize the record columns as single-line JSON, omitting null fields.

    ``updatedAt`` is written as a number when it round-trips to the same string.
    """
    fields = ", ".join(f"{name.lower()} AS {name}" for name in RECORD_FIELDS)
    record = expr(f"struct({fields})")

    def serialize(updated_at: Column) -> Column:
        return to_json(
            record.withField("updatedAt", updated_at), {"ignoreNullFields": "true"}
        )

    text = col("updatedat")
    is_number = is_full_match(text, "[1-9][0-9]{0,17}")
    return when(is_number, serialize(text.try_cast("bigint"))).otherwise(
        serialize(text)
    )
