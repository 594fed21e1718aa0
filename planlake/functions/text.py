"""String column expressions."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    lit,
    regexp_like,
    replace,
    translate,
    try_validate_utf8,
)


def replace_line_breaks(text: Column | str) -> Column:
    """Replace each CR and LF with a space, so CRLF becomes two spaces."""
    return replace(replace(text, lit("\r"), lit(" ")), lit("\n"), lit(" "))


def lower_ascii(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def is_full_match(text: Column | str, pattern: str) -> Column:
    """Match a regex against the entire string. Unlike ``$``, this rejects a trailing newline."""
    return regexp_like(text, lit(rf"\A(?:{pattern})\z"))


def is_blank(text: Column | str) -> Column:
    """Check whether a string is empty or contains only spaces and tabs."""
    return btrim(text, lit(" \t")) == ""


def is_non_empty(text: Column | str) -> Column:
    """Check whether a string is neither null nor empty. The result is never null."""
    return coalesce(text, lit("")) != ""


def try_decode_utf8(payload: Column) -> Column:
    """Decode bytes as UTF-8, returning null for invalid input."""
    return try_validate_utf8(payload.cast("string"))
