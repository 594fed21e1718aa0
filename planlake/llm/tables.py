"""Helpers for reading corpus tables and joining lookup tables built from operator parameters."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from planlake.operators.skew import MAX_BROADCAST_BYTES, salted_join

CORPUS_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    # Raw crawled web pages.
    "pages": "page_id bigint, url string, html string",
    # Evaluation items, which training data must not contain.
    "benchmark": "item_id bigint, text string",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` with its declared schema."""
    return spark.read.schema(CORPUS_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def join_table(
    df: DataFrame, table: pa.Table, keys: Sequence[str], salt_columns: Sequence[str]
) -> DataFrame:
    """Join a rule or template table to ``df`` by broadcast, or with a salted join if too large."""
    lookup_df = df.sparkSession.createDataFrame(table)
    if table.nbytes <= MAX_BROADCAST_BYTES:
        return df.join(broadcast(lookup_df), list(keys))
    return salted_join(df, lookup_df, keys, salt_columns)
