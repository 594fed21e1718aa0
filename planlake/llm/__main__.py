"""Run a single corpus operator on a dataset directory and write the result as Parquet.

python -m planlake.llm secret_scan DATA_DIR OUTPUT_DIR
"""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from planlake.llm import queries
from planlake.registry import get_module_queries
from planlake.session import temporary_scratch


def main(argv: Sequence[str] | None = None) -> None:
    """Run an operator, write its result to a new directory and clean up intermediate data."""
    operators = get_module_queries(queries)
    descriptions = (
        f"  {name}: {inspect.getdoc(query)}" for name, query in operators.items()
    )
    parser = argparse.ArgumentParser(
        prog="python -m planlake.llm",
        description="Apply one corpus operator to a dataset.",
        epilog="\n".join(["operators:", *descriptions]),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "operator", choices=operators, metavar="operator", help="see below"
    )
    parser.add_argument(
        "data_dir", help="folder with documents, pages and benchmark as Parquet"
    )
    parser.add_argument(
        "output_dir", help="folder for the result; it must not exist yet"
    )
    options = parser.parse_args(argv)
    spark = SparkSession.builder.config("spark.ui.enabled", "false").getOrCreate()
    with temporary_scratch(spark):
        operators[options.operator](spark, options.data_dir).write.parquet(
            options.output_dir
        )


if __name__ == "__main__":
    main()
