"""Helpers for comparing Spark results against DuckDB or other Spark results."""

import math
import re
from collections import Counter, defaultdict
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from planlake.sources.dataset import TABLE_SCHEMAS


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB statement over views of a dataset's tables."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in TABLE_SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(table)
        return connection.sql(sql).to_arrow_table()


def read_input_rows(data_dir: str, table: str) -> list[dict]:
    """Read an input table as dictionaries for brute-force reference implementations."""
    return pq.read_table(Path(data_dir, f"{table}.parquet")).to_pylist()


def read_update_sequences(data_dir: str) -> dict[str, list[dict]]:
    """Return valid, deduplicated messages per subscription, sorted by update time and ID."""
    messages = {
        row["message_id"]: row
        for row in read_input_rows(data_dir, "subscription_events")
    }
    valid_rows = [
        row
        for row in messages.values()
        if row["uid"] is not None and re.fullmatch("[0-9]{13}", row["updatedat"] or "")
    ]
    sequences = defaultdict(list)
    for row in sorted(
        valid_rows, key=lambda row: (row["updatedat"], row["message_id"])
    ):
        sequences[row["uid"]].append(row)
    return sequences


def edit_distance(a: str, b: str) -> int:
    """Compute the Levenshtein distance over code points using dynamic programming."""
    costs = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        prev_costs, costs = costs, [i]
        for j, char_b in enumerate(b):
            substitution = prev_costs[j] + (char_a != char_b)
            costs.append(min(prev_costs[j + 1] + 1, costs[-1] + 1, substitution))
    return costs[-1]


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. Thread-safe, unlike capturing ``explain()`` output."""
    sql_utils = df.sparkSession._jvm.PythonSQLUtils
    return sql_utils.explainString(df._jdf.queryExecution(), "formatted")


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as sorted tuples, with timestamps normalized to UTC."""
    table = _normalize_result(result)
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_results_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that schemas and rows match, comparing floats to nine significant digits."""
    actual, expected = _normalize_result(actual), _normalize_result(expected)
    assert actual.schema == expected.schema
    float_cols = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_cols = [name for name in actual.column_names if name not in float_cols]

    actual_counts, expected_counts = (
        Counter(collect_sorted_rows(table.select(exact_cols)))
        for table in (actual, expected)
    )
    unexpected = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert (
        not unexpected and not missing
    ), f"surplus: {unexpected[:3]}, missing: {missing[:3]}"

    sorted_results = (
        collect_sorted_rows(table.select(exact_cols + float_cols))
        for table in (actual, expected)
    )
    for actual_row, expected_row in zip(*sorted_results):
        for a, b in zip(actual_row[len(exact_cols) :], expected_row[len(exact_cols) :]):
            assert a == b or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12), (
                actual_row,
                expected_row,
            )


def _normalize_result(result: DataFrame | pa.Table) -> pa.Table:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    utc_type = pa.timestamp("us", "UTC")
    types = [
        utc_type if pa.types.is_timestamp(dtype) else dtype
        for dtype in table.schema.types
    ]
    return table.cast(pa.schema(zip(table.column_names, types)))
