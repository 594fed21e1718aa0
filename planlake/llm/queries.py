"""Queries that run each corpus operator on a full dataset table with its standard parameters."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    arrays_overlap,
    coalesce,
    col,
    concat_ws,
    flatten,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from planlake.llm.columns import text_or_empty
from planlake.llm.decontamination import with_benchmark_overlap
from planlake.llm.encoding import encode_and_verify
from planlake.llm.html_extraction import with_main_text
from planlake.llm.licenses import BASE_TEMPLATES, with_licenses
from planlake.llm.line_dedup import remove_repeated_lines
from planlake.llm.quality import BASE_THRESHOLDS, with_quality
from planlake.llm.secret_scan import BASE_RULES, with_secrets
from planlake.llm.simhash import with_near_duplicate_groups
from planlake.llm.tables import read_corpus_table
from planlake.llm.token_counts import with_token_counts
from planlake.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlClassifier,
    UrlRule,
    label_by_host_words,
    with_url_verdicts,
)
from planlake.llm.words import count_normalised_words

CRAWL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, ``kept`` flag and failed rules."""
    base_metrics = lit([rule.measure for rule in BASE_THRESHOLDS])
    return with_quality(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        arrays_overlap("failed_rules", base_metrics).alias("base_failed"),
        "kept",
        array_join("failed_rules", ",").alias("failed_rules"),
    )


def piece_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids and verify that they decode to the input text."""
    return encode_and_verify(_read_documents(spark, data_dir)).select(
        "doc_id", "token_ids", _array_size("token_ids").alias("n_tokens"), "round_trip"
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate three-line spans in the documents, keeping the first occurrence."""
    return remove_repeated_lines(_read_documents(spark, data_dir)).select(
        "doc_id",
        "text",
        array_join("removed_lines", ",").alias("removed_lines"),
        _array_size("removed_lines").alias("n_removed_lines"),
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens in each document."""
    counts_df = with_token_counts(_read_documents(spark, data_dir))
    return counts_df.select("doc_id", "lang", "source", "n_tokens")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the smallest id in its near-duplicate group."""
    fingerprint_hex = lower(lpad(F.hex("fingerprint"), 16, "0"))
    groups_df = with_near_duplicate_groups(_read_documents(spark, data_dir))
    return groups_df.select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id"
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of the base rule matches."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    base_kinds = [rule.kind for rule in BASE_RULES]
    return with_secrets(_read_documents(spark, data_dir)).select(
        "doc_id",
        *(_array_size(filter_by_kind(kind)).alias(f"n_{kind}") for kind in base_kinds),
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the crawl rules, falling back to the URL classifier."""
    pages = read_corpus_table(spark, data_dir, "pages")
    verdicts_df = with_url_verdicts(
        pages, UrlClassifier.fit(label_by_host_words(pages)), CRAWL_RULES
    )
    return verdicts_df.select(
        "page_id", "host", "path", "rule", "verdict", "block_score"
    )


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    extracted_df = with_main_text(read_corpus_table(spark, data_dir, "pages"))
    n_chars = length("text").cast("bigint")
    return extracted_df.select("page_id", "url", "text", n_chars.alias("n_chars"))


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's overlap with the benchmark and summarise the matched items."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return with_benchmark_overlap(_read_documents(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        _array_size("hit_words").alias("n_hit"),
        _array_size("item_ids").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (_array_size("hit_words") > 0).alias("contaminated"),
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with its licenses and locate exact matches of the base templates."""

    def format_labels(entries: Column) -> Column:
        return array_join(array_distinct(entries["label"]), ",")

    n_words = count_normalised_words(spark, text_or_empty("text"))
    phrases = [template.text for template in BASE_TEMPLATES]
    exact_matches = F.filter("licenses", lambda entry: size(entry["places"]) > 0)
    base_matches = F.filter(
        exact_matches, lambda entry: entry["template"].isin(phrases)
    )
    positions = flatten(base_matches["places"]).cast("array<bigint>")
    return with_licenses(
        _read_documents(spark, data_dir).withColumn("n_words", n_words)
    ).select(
        "doc_id",
        "n_words",
        _array_size(positions).alias("n_base"),
        array_min(positions).alias("first_word"),
        array_max(positions).alias("last_word"),
        format_labels(base_matches).alias("base_labels"),
        format_labels(col("licenses")).alias("labels"),
        coalesce(array_max("licenses.score"), lit(0.0)).alias("score"),
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def _array_size(items: Column | str) -> Column:
    return size(items).cast("bigint")
