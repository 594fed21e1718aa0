"""Tests that every query matches its SQL definition and handles empty tables."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from planlake.registry import get_all_queries, get_sql_definition
from tests.comparing import assert_results_equal, get_physical_plan, run_sql
from tests.watching import make_labelled_session, written_plans

QUERIES = get_all_queries()
QUERIES_WITH_SQL = [
    name for name, query in QUERIES.items() if get_sql_definition(query)
]
QUERIES_WITHOUT_SQL = [name for name in QUERIES if name not in QUERIES_WITH_SQL]

MAX_CONCURRENT_BATCH_QUERIES = 3
FORBIDDEN_OPERATORS = (
    "CartesianProduct",
    "NestedLoopJoin",
    "EvalPython",
    "CollectLimit",
)


@dataclass(frozen=True)
class QueryResult:
    rows: pa.Table
    plans: list[str]


def run_query(
    spark: SparkSession, name: str, data_dir: str, written: dict
) -> QueryResult:
    label = f"{name} over {data_dir}"
    result = QUERIES[name](make_labelled_session(spark, label), data_dir)
    return QueryResult(
        plans=[*written.pop(label, []), get_physical_plan(result)],
        rows=result.toArrow(),
    )


@pytest.fixture(scope="module")
def outcomes(spark, request) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected test cases concurrently, since no single query saturates the cores.

    Streaming queries run serially because PySpark's first stream startup is not thread-safe.
    """
    batch_pool = ThreadPoolExecutor(MAX_CONCURRENT_BATCH_QUERIES)
    stream_pool = ThreadPoolExecutor(1)

    def submit_query(name: str, dataset: str) -> Future:
        pool = stream_pool if name.startswith("stream_") else batch_pool
        return pool.submit(
            run_query, spark, name, request.getfixturevalue(dataset), written
        )

    selected = [item for item in request.session.items if item.module is request.module]
    cases = [
        (item.callspec.params["name"], item.callspec.params["dataset"])
        for item in selected
    ]
    with written_plans() as written:
        yield {case: submit_query(*case) for case in cases}
        for pool in (batch_pool, stream_pool):
            pool.shutdown(cancel_futures=True)


def assert_scalable(plans: list[str]) -> None:
    assert not [
        operator
        for operator in FORBIDDEN_OPERATORS
        for plan in plans
        if operator in plan
    ]


@pytest.mark.parametrize("dataset", ["small_data", "awkward_data", "empty_data"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_definition(outcomes, request, name, dataset):
    expected = run_sql(
        get_sql_definition(QUERIES[name]), request.getfixturevalue(dataset)
    )
    result = outcomes[name, dataset].result()
    assert_results_equal(result.rows, expected)
    assert_scalable(result.plans)


@pytest.mark.parametrize("dataset", ["empty_data"])
@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_query_returns_no_rows_for_empty_tables(outcomes, name, dataset):
    result = outcomes[name, dataset].result()
    assert result.rows.num_rows == 0
    assert_scalable(result.plans)
