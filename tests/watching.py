"""Helpers to capture and inspect a job's write plans, which its result does not expose."""

import re
from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from planlake.sources.warehouse import Table
from tests.comparing import get_physical_plan

# A streaming query's session inherits this config, so micro-batches get the parent job's label.
_LABEL_KEY = "planlake.tests.label"


def make_labelled_session(spark: SparkSession, label: str) -> SparkSession:
    session = spark.newSession()
    session.conf.set(_LABEL_KEY, label)
    return session


@contextmanager
def written_plans() -> Iterator[dict[str | None, list[str]]]:
    """Capture the physical plan of each DataFrame written in the block, keyed by session label."""
    plans = defaultdict(list)
    original_init = DataFrameWriter.__init__
    original_insert = Table._insert

    def record_plan(df: DataFrame) -> DataFrame:
        plans[df.sparkSession.conf.get(_LABEL_KEY, None)].append(get_physical_plan(df))
        return df

    with (
        patch.object(
            DataFrameWriter,
            "__init__",
            lambda writer, df: original_init(writer, record_plan(df)),
        ),
        patch.object(
            Table,
            "_insert",
            lambda _, df, target: original_insert(record_plan(df), target),
        ),
    ):
        yield plans


def find_child_operators(plan: str, operator: str) -> list[str]:
    """Return the child of each `operator` node in the plan, skipping pass-through operators."""
    tree_lines = plan.partition("\n\n")[0].splitlines()[1:]
    node_names = [line.lstrip(" :+-*").split()[0] for line in tree_lines]
    passthrough_operators = {
        "Project",
        "Filter",
        "Sort",
        "ColumnarToRow",
        "BroadcastHashJoin",
    }
    return [
        next(
            name
            for name in node_names[index + 1 :]
            if name not in passthrough_operators
        )
        for index, node_name in enumerate(node_names)
        if node_name == operator
    ]


def get_shuffled_columns(*plans: str) -> list[set[str]]:
    """Return the input column names of each shuffle in the given plans."""
    inputs = re.findall(
        r"^\(\d+\) Exchange\nInput \[\d+\]: (.*)", "\n".join(plans), re.MULTILINE
    )
    return [set(re.findall(r"(\w+)#", columns)) for columns in inputs]
