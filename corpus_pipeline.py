"""Five-stage pipeline that converts raw documents into token ids for training.

Each stage takes a SparkSession, the previous stage's output and the dataset directory. All stages
except the last preserve the input columns, regardless of their names, and empty input produces
empty output. No stage truncates the text it reads.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR [--work-dir WORK_DIR]
"""

import argparse
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from planlake.llm.columns import WORD_PATTERN, unique_column_name
from planlake.llm.decontamination import drop_contaminated
from planlake.llm.encoding import encode_and_verify
from planlake.llm.line_dedup import remove_repeated_lines
from planlake.llm.quality import drop_low_quality
from planlake.llm.simhash import drop_near_duplicates
from planlake.llm.tables import read_corpus_table
from planlake.session import (
    intermediates,
    materialize,
    compute_with_cleanup,
    temporary_scratch,
)
from planlake.sources.storage import Folder


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text.

    Metrics exactly at a threshold pass. Duplicate rows get the same result.
    """
    return drop_low_quality(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate three-line spans and drop documents left with no words.

    Each span is kept in the document with the lowest ``doc_id``, and ``n_chars`` is recomputed when
    the text changes. Documents with no removed lines pass through unchanged, even if their text is
    null or empty. Duplicate rows get the same result.
    """
    removed_col = unique_column_name(docs, "removed_lines")
    is_unchanged = size(removed_col) == 0
    text_length = length("text").cast("bigint")
    return (
        remove_repeated_lines(docs, output=removed_col)
        .filter(is_unchanged | col("text").rlike(WORD_PATTERN))
        .withColumn(
            "n_chars", when(is_unchanged, col("n_chars")).otherwise(text_length)
        )
        .drop(removed_col)
    )


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep only the row with the lowest ``doc_id`` in each near-duplicate cluster.

    Duplicate rows collapse to one, and all null and empty texts form a single cluster.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a word 10-gram from a benchmark item, or an entire shorter item.

    Null and empty texts are kept. Duplicate rows get the same result.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def piece_encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents, adding ``token_ids``, a ``round_trip`` decode check and ``n_tokens``.

    Null and empty texts produce no token ids. Duplicate rows are kept, and existing columns with
    these names are overwritten.
    """
    return encode_and_verify(docs).withColumn(
        "n_tokens", size("token_ids").cast("bigint")
    )


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("piece_encoding", piece_encoding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on a dataset's documents.

    Each stage's output is materialized as Parquet in the shared folder, so executor loss never
    causes an earlier stage to be recomputed. Only the final output is retained.
    """

    def run_stages() -> DataFrame:
        docs = read_corpus_table(spark, sf_dir, "documents")
        *cleaning_stages, final_stage = (stage for _, stage in STAGES)
        for stage in cleaning_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return final_stage(spark, docs, sf_dir)

    return compute_with_cleanup(spark, run_stages)


def run_resumably(
    spark: SparkSession, sf_dir: str, work_dir: str
) -> dict[str, DataFrame]:
    """Like :func:`run`, but checkpoint each stage in ``work_dir`` and return all outputs by name.

    An interrupted run resumes after its last completed stage. Checkpoints are keyed only by the
    dataset path, so use a new ``work_dir`` when the documents or stages change. Partial output from
    an incomplete stage is ignored, and nothing in ``work_dir`` is ever deleted.
    """
    work_folder, results = Folder(spark, work_dir), {}
    docs = read_corpus_table(spark, sf_dir, "documents")
    input_key = Folder(spark, sf_dir).uri
    for name, stage in STAGES:
        # Checkpoints are keyed by their input, so rerunning a stage invalidates downstream ones.
        prefix = f"{name}-{hashlib.sha256(input_key.encode()).hexdigest()[:16]}"
        marker_glob = f"{prefix}-*/_FINISHED"
        if not work_folder.find_last(marker_glob):
            attempt_dir = work_folder.new_name(prefix)
            with intermediates(spark):
                stage(spark, docs, sf_dir).write.parquet(work_folder.path(attempt_dir))
            work_folder.write_text(f"{attempt_dir}/_FINISHED", input_key)
        input_key = work_folder.find_last(marker_glob).partition("/")[0]
        results[name] = docs = spark.read.parquet(work_folder.pattern(input_key))
    return results


def main() -> None:
    """Write the result to a new directory. Stage outputs are retained only with ``--work-dir``."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into token ids for training."
    )
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output_dir", help="folder for the result; it must not exist yet"
    )
    parser.add_argument(
        "--work-dir", help="keep each stage's result here, and resume from there"
    )
    options = parser.parse_args()
    spark = SparkSession.builder.config("spark.ui.enabled", "false").getOrCreate()
    if Folder(spark, options.output_dir).exists(""):
        parser.error(f"{options.output_dir} exists already")
    with temporary_scratch(spark):
        if options.work_dir is None:
            result = run(spark, options.data_dir)
        else:
            for name, result in run_resumably(
                spark, options.data_dir, options.work_dir
            ).items():
                print(f"{name}: {result.count()} documents")
        result.write.parquet(options.output_dir)


if __name__ == "__main__":
    main()
