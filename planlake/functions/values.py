"""Helpers for exact integer arithmetic, literals, column aliases and hashing."""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    from_json,
    lit,
    pmod,
    raise_error,
    sha2,
    struct,
    to_json,
    unhex,
    when,
)
from pyspark.sql.types import ArrayType, StructType

INT32_MAX = 2**31 - 1


def floor_to(value: Column, step: int) -> Column:
    """Round an integer down to the nearest multiple of ``step``."""
    return value - pmod(value, lit(step))


def floor_div(value: Column, divisor: int) -> Column:
    """Divide integers, rounding towards negative infinity, without using floating point."""
    return call_function("div", floor_to(value, divisor), lit(divisor))


def checked_int32(col_name: str) -> Column:
    """Cast a count to a 32-bit integer, raising on overflow regardless of ANSI mode."""
    overflow = raise_error(f"{col_name} does not fit its 32-bit column")
    return (
        when(col(col_name) > INT32_MAX, overflow).otherwise(col(col_name)).cast("int")
    )


def constant_rows(rows: Sequence[Mapping], schema: StructType) -> Column:
    """Build a constant array of structs from a small list of rows."""
    return from_json(lit(json.dumps(rows, default=str)), ArrayType(schema))


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each expression with its key in the mapping."""
    return [column.alias(name) for name, column in columns.items()]


def fingerprint(*columns: str) -> Column:
    """Return a fixed-size, 32-byte SHA-256 hash of the columns' names and values."""
    return unhex(sha2(to_json(struct(*columns)), 256))
