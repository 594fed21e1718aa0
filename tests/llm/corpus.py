"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from planlake.llm.tables import CORPUS_SCHEMAS
from tests.building import make_arrow_table, make_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "word",
    "  Two\u00a0words  here\n",
    "ÀÉ İ K straße 😀 漢字 ▁ \x00 e\u0301 \u2028 <s> <0x41>",
    "a" * 5_000,
]


def generate_text(seed: int, n_words: int = 120, words_per_line: int = 10**9) -> str:
    """Generate filler text of random words in which every third word is a stop word."""
    rng = random.Random(seed)
    words = [
        (
            "".join(rng.choices("etaoinshrl", k=7))
            if n % 3
            else rng.choice(["the", "and", "of"])
        )
        for n in range(n_words)
    ]
    line_starts = range(0, n_words, words_per_line)
    return "\n".join(
        " ".join(words[start : start + words_per_line]) for start in line_starts
    )


def make_texts_df(
    spark: SparkSession, texts: list[str | None], column: str = "text"
) -> DataFrame:
    """Create a DataFrame of texts with sequential ``doc_id`` values starting at 0."""
    return make_df(spark, f"doc_id bigint, {column} string", list(enumerate(texts)))


def collect_column_by_id(df: DataFrame, column: str) -> list:
    """Collect a column's values, ordered by ``doc_id``."""
    return [row[column] for row in sorted(df.select("doc_id", column).collect())]


def lowercase_ascii(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def tokenize_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_ascii(text))


def write_corpus(folder: Path, **tables: list[tuple]) -> str:
    """Write all corpus tables to a folder as Parquet. Omitted tables are written empty."""
    for name, schema_ddl in CORPUS_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema_ddl, tables.get(name, [])),
            folder / f"{name}.parquet",
        )
    return str(folder)


def run_corpus_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in CORPUS_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return connection.sql(sql).to_arrow_table()
