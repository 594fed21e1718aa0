"""URL filtering with explicit rules, falling back to gradient-boosted trees when no rule matches.

The model uses only the lexical form of a URL, as in Ma et al., "Beyond blacklists" (KDD 2009), so
it also scores unlisted hosts. Rules are looked up by host, so a URL is checked only against rules
for its host and parent domains. Filtering is a single pass in the JVM, with no shuffle as long as
the rule table is small enough to broadcast.
"""

import re
from collections import defaultdict
from collections.abc import Collection, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    approx_count_distinct,
    array,
    array_distinct,
    array_join,
    array_min,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    flatten,
    greatest,
    lit,
    log1p,
    log2,
    pmod,
    regexp_extract,
    sort_array,
    split,
    struct,
    substring_index,
    when,
    xxhash64,
    zeroifnull,
)

from planlake.functions.text import lower_ascii
from planlake.llm.columns import (
    all_matches,
    count_matches,
    unique_column_name,
    share,
    text_or_empty,
)
from planlake.operators.skew import MAX_BROADCAST_BYTES, salted_join
from planlake.session import materialize, materialize_with_metrics

ALLOW, BLOCK = "allow", "block"
MAX_TRAINING_URLS = 20_000
# Number of hash buckets for domain suffixes, which bounds the size of the suffix statistics table.
SUFFIX_SLOTS = 2**16
# Pseudo-count of URLs used to smooth each suffix's block rate towards the overall rate.
PRIOR_URLS = 20

# Hostname keywords that indicate gambling, pornography, pill sellers, adverts or spam.
UNWANTED_HOST_WORDS = frozenset(
    "ads adserver adult bet bets betting casino pills poker porn spam viagra xxx".split()
)

_URL_PATTERN = r"(?s)://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
_RULES_TYPE = pa.list_(
    pa.struct(
        {
            "turn": pa.int32(),
            "path": pa.string(),
            "name": pa.string(),
            "verdict": pa.string(),
        }
    )
)


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a lowercase host and its subdomains, under a ``path`` prefix."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"A verdict is {ALLOW} or {BLOCK}, not {self.verdict}")

    @property
    def name(self) -> str:
        """The rule identifier used in the output."""
        return self.host + self.path


@dataclass(frozen=True)
class UrlClassifier:
    """A gradient-boosted tree model and the domain suffix statistics it was trained with.

    If the training data lacks either class, ``trees`` is None and every URL scores ``block_rate``.
    """

    trees: GBTClassificationModel | None
    suffixes: DataFrame
    block_rate: float

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        max_training_urls: int = MAX_TRAINING_URLS,
        n_trees: int = 12,
        depth: int = 4,
    ) -> "UrlClassifier":
        """Train on ``url`` and a boolean ``blocked`` label, ignoring rows where either is null.

        Suffix statistics use all valid rows. The trees are fitted on a hash-based sample of at most
        ``max_training_urls`` distinct URLs, with each class capped at half of that limit.
        """
        valid_df = labelled_df.select("url", col("blocked").cast("int")).dropna()
        counts = struct(count("*").alias("n_urls"), F.sum("blocked").alias("n_blocked"))
        suffix_stats_df, (n_urls, n_blocked) = materialize_with_metrics(
            valid_df.groupBy(_suffix_slot(col("url")).alias("slot")).agg(
                counts.alias("counts")
            ),
            F.sum("counts.n_urls"),
            F.sum("counts.n_blocked"),
        )
        baseline = cls(None, suffix_stats_df, n_blocked / max(n_urls, 1))
        if n_blocked in (0, n_urls):
            return baseline
        sample_df = _sample_training_urls(valid_df, max_training_urls // 2)
        estimator = GBTClassifier(
            labelCol="blocked", maxIter=n_trees, maxDepth=depth, stepSize=0.3, seed=1
        )
        training_df = materialize(
            baseline._with_features(sample_df, col("url"), "features")
        )
        return cls(estimator.fit(training_df), suffix_stats_df, baseline.block_rate)

    def with_scores(self, df: DataFrame, url: Column, output: str) -> DataFrame:
        """Add each URL's predicted probability of being blocked, from 0 to 1."""
        if self.trees is None:
            return df.withColumn(output, lit(self.block_rate))
        features_column = unique_column_name(df, "features")
        probability_column = unique_column_name(df, "chances")
        model = (
            self.trees.copy()
            .setFeaturesCol(features_column)
            .setProbabilityCol(probability_column)
        )
        model.setPredictionCol("").setRawPredictionCol("")
        scored_df = model.transform(self._with_features(df, url, features_column))
        return scored_df.withColumn(
            output, vector_to_array(col(probability_column))[1]
        ).drop(features_column, probability_column)

    def _with_features(self, df: DataFrame, url: Column, output: str) -> DataFrame:
        slot_column = unique_column_name(df, "slot")
        counts_column = unique_column_name(df, "counts")
        n_urls, n_blocked = (
            zeroifnull(col(counts_column)[name]) for name in ("n_urls", "n_blocked")
        )
        suffix_rate = (n_blocked + PRIOR_URLS * self.block_rate) / (n_urls + PRIOR_URLS)
        features = array(*lexical_features(url).values(), suffix_rate, log1p(n_urls))
        return (
            df.withColumn(slot_column, _suffix_slot(url))
            .join(
                broadcast(self.suffixes.toDF(slot_column, counts_column)),
                slot_column,
                "left",
            )
            .withColumn(output, array_to_vector(features))
            .drop(slot_column, counts_column)
        )


def with_url_verdicts(
    pages: DataFrame,
    classifier: UrlClassifier,
    rules: Sequence[UrlRule] = (),
    threshold: float = 0.5,
    url_column: str = "url",
) -> DataFrame:
    """Add ``block_score``, ``host``, ``path``, the applied ``rule`` if any, and the ``verdict``.

    The host is parsed after the first ``://``, with ASCII letters lowercased. The matching rule
    with the longest name applies, and block rules take precedence on ties. If no rule matches, a
    URL is blocked when its score exceeds ``threshold``.

    A URL that is null, empty or missing ``://`` has an empty host and path and is scored like any
    other. Long URLs are not truncated, duplicate rows get the same result, and existing columns
    with an output name are overwritten.
    """
    url = text_or_empty(url_column)
    rules_column = unique_column_name(pages, "rules")
    scored_df = classifier.with_scores(pages, url, "block_score")
    parsed_df = scored_df.withColumns(
        {"host": _extract_host(url), "path": regexp_extract(url, _URL_PATTERN, 2)}
    )
    best_rule = array_min(
        F.filter(rules_column, lambda rule: col("path").startswith(rule["path"]))
    )
    model_verdict = when(col("block_score") > threshold, BLOCK).otherwise(ALLOW)
    verdict_columns = {
        "rule": best_rule["name"],
        "verdict": coalesce(best_rule["verdict"], model_verdict),
    }
    return (
        _join_host_rules(parsed_df, url, rules, rules_column)
        .withColumns(verdict_columns)
        .drop(rules_column)
    )


def label_by_host_words(
    pages: DataFrame,
    words: Collection[str] = UNWANTED_HOST_WORDS,
    url_column: str = "url",
) -> DataFrame:
    """Label URLs as ``blocked`` if the host contains any of ``words`` as a whole word.

    Provides weak labels for a crawl when no reviewed labels are available.
    """
    words_pattern = "|".join(map(re.escape, sorted(words))) or "(?!)"
    blocked = _extract_host(col(url_column)).rlike(
        f"(?<![a-z])({words_pattern})(?![a-z])"
    )
    return pages.select(col(url_column).alias("url"), blocked.alias("blocked"))


def lexical_features(url: Column) -> dict[str, Column]:
    """Return the lexical URL features that the model uses alongside the suffix statistics."""
    host, path, query = (
        regexp_extract(url, _URL_PATTERN, group) for group in (1, 2, 3)
    )
    return {
        "length": F.length(url),
        "host_length": F.length(host),
        "host_depth": count_matches(host, "[^.]+"),
        "path_depth": count_matches(path, "[^/]+"),
        "host_hyphens": count_matches(host, "-"),
        "digit_ratio": share(count_matches(url, "[0-9]"), F.length(url)),
        "host_digit_ratio": share(count_matches(host, "[0-9]"), F.length(host)),
        "entropy": _entropy(url),
        "host_entropy": _entropy(host),
        "n_parameters": count_matches(query, "[^&]+"),
        "n_tracking_parameters": count_matches(
            query, "(^|&)(utm_[a-z]+|ref|aff|[a-z]*clid)="
        ),
    }


def _join_host_rules(
    df: DataFrame, url: Column, rules: Sequence[UrlRule], output: str
) -> DataFrame:
    """Add the rules for each ``host`` and its parent domains. A lower ``turn`` takes precedence."""
    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule.name)
    )
    rules_by_host = defaultdict(list)
    for rank, rule in enumerate(sorted_rules):
        rules_by_host[rule.host].append((rank, rule.path, rule.name, rule.verdict))
    columns = [
        pa.array(list(rules_by_host), pa.string()),
        pa.array(list(rules_by_host.values()), _RULES_TYPE),
    ]
    table = pa.table(columns, ["domain", "rules"])
    depths = sorted({host.count(".") + 1 for host in rules_by_host})
    domains = [substring_index("host", ".", -depth) for depth in depths]
    rules_df = df.sparkSession.createDataFrame(table)
    if table.nbytes <= MAX_BROADCAST_BYTES:
        return _join_rules_broadcast(df, domains, rules_df, output)
    return _join_rules_salted(df, url, domains, rules_df, output)


def _join_rules_broadcast(
    df: DataFrame, domains: Sequence[Column], rules_df: DataFrame, output: str
) -> DataFrame:
    """Look up rules with one broadcast join per domain depth."""
    domain_column = unique_column_name(df, "domain")
    matches_column = unique_column_name(df, "found")
    broadcast_df = broadcast(rules_df.toDF(domain_column, matches_column))
    empty_rules = array().cast(rules_df.schema["rules"].dataType)
    df = df.withColumn(output, empty_rules)
    for domain in domains:
        df = (
            df.join(broadcast_df, domain == col(domain_column), "left")
            .withColumn(output, concat(output, coalesce(matches_column, empty_rules)))
            .drop(domain_column, matches_column)
        )
    return df


def _join_rules_salted(
    df: DataFrame,
    url: Column,
    domains: Sequence[Column],
    rules_df: DataFrame,
    output: str,
) -> DataFrame:
    """Look up rules per distinct host, then join them back, shuffling the full rows only once.

    Both joins are salted against skew: the first for domains with many hosts, the second for hosts
    with many URLs.
    """
    hosts_df = materialize(df.select("host").distinct())
    host_domains_df = hosts_df.withColumn(
        "domain", explode(array_distinct(array(*domains)))
    )
    matched_df = salted_join(
        host_domains_df, rules_df, keys=["domain"], spread=["host"]
    )
    host_rules_df = materialize(
        matched_df.groupBy("host").agg(flatten(collect_list("rules")).alias(output))
    )
    packed_df = df.select("host", url.alias("url"), struct("*").alias("row"))
    joined_df = salted_join(
        packed_df, host_rules_df, keys=["host"], spread=["url"], how="left"
    )
    return joined_df.select("row.*", output)


def _extract_host(url: Column) -> Column:
    return lower_ascii(regexp_extract(url, _URL_PATTERN, 1))


def _suffix_slot(url: Column) -> Column:
    suffix = substring_index(substring_index(_extract_host(url), ".", -1), ":", 1)
    return pmod(xxhash64(suffix), SUFFIX_SLOTS)


def _entropy(text: Column) -> Column:
    """Compute Shannon entropy in bits per character from run lengths of the sorted characters."""
    runs = all_matches(array_join(sort_array(split(text, "")), ""), r"(?s)(.)\1*+")
    weighted_sum = aggregate(
        runs, lit(0.0), lambda acc, run: acc + F.length(run) * log2(F.length(run))
    )
    length = greatest(F.length(text), lit(1))
    return log2(length) - weighted_sum / length


def _sample_training_urls(labelled_df: DataFrame, max_per_label: int) -> DataFrame:
    """Sample the distinct URLs with the lowest hashes per label, prefiltering to limit the sort."""
    hash_fraction = pmod(xxhash64("url"), 2**53) / 2**53
    label_counts = dict(
        labelled_df.groupBy("blocked").agg(approx_count_distinct("url")).collect()
    )
    allowed_df, blocked_df = (
        labelled_df.filter(
            (col("blocked") == label)
            & (hash_fraction * label_counts[label] < 2 * max_per_label + 100)
        )
        .distinct()
        .orderBy(hash_fraction, "url")
        .limit(max_per_label)
        for label in (0, 1)
    )
    return allowed_df.union(blocked_df)
