"""Tests for URL filtering, using synthetic URLs."""

import random
from math import log2
from unittest.mock import patch

import pytest
from pyspark.sql.functions import count, create_map, lit, spark_partition_id

from planlake.functions.values import alias_columns
from planlake.llm.queries import CRAWL_RULES, url_filter
from planlake.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlClassifier,
    UrlRule,
    label_by_host_words,
    lexical_features,
    with_url_verdicts,
)
from planlake.session import settings
from tests.building import make_df
from tests.comparing import get_physical_plan, collect_sorted_rows
from tests.llm.corpus import collect_column_by_id, make_texts_df, write_corpus


def generate_labelled_urls(spark, seed: int, n_urls: int):
    """Generate benign URLs and three kinds of blocked URLs, not separable by any single feature."""
    rng = random.Random(seed)

    def make_word(alphabet: str = "etaoinshrl") -> str:
        return "".join(rng.choices(alphabet, k=rng.randint(4, 10)))

    def make_example() -> tuple[str, int]:
        return rng.choice(
            [
                (
                    f"https://www.{make_word()}.com/{make_word()}/{make_word('0123456789')}",
                    0,
                ),
                (f"https://{make_word()}-{make_word()}.org/{make_word()}?page=2", 0),
                (f"https://{make_word()}.net/", 0),
                (f"https://{make_word('xq0123456789')}7.com/{make_word()}", 1),
                (
                    f"https://{make_word()}.org/go?ref={make_word()}&aff=1&u={make_word()}",
                    1,
                ),
                (f"https://{make_word()}.top/", 1),
            ]
        )

    return make_df(
        spark, "url string, blocked int", [make_example() for _ in range(n_urls)]
    )


def test_classifier_generalizes_to_unseen_hosts(spark):
    classifier = UrlClassifier.fit(
        generate_labelled_urls(spark, 1, 2_000), max_training_urls=400, n_trees=5
    )
    predictions = with_url_verdicts(
        generate_labelled_urls(spark, 2, 500), classifier
    ).collect()
    assert sum(
        (row.verdict == BLOCK) == row.blocked for row in predictions
    ) >= 0.97 * len(predictions)

    urls = [
        None,
        "",
        "no scheme",
        "://",
        "http://é😀/\n",
        "http://a.com/" + "ab/" * 100_000,
    ]
    extra_columns = dict.fromkeys(["features", "slot", "prediction"], lit("mine"))
    scored = with_url_verdicts(
        make_texts_df(spark, urls, "url").withColumns(extra_columns), classifier
    ).collect()
    assert [0 <= row.block_score <= 1 for row in scored] == [True] * len(urls)
    assert {(row.features, row.slot, row.prediction) for row in scored} == {
        ("mine",) * 3
    }


def test_longest_matching_rule_takes_precedence(spark, tmp_path):
    cases = {
        "http://A.Example.ORG/es/x?y#z": (
            "a.example.org",
            "/es/x",
            "example.org/es/",
            BLOCK,
        ),
        "http://example.org/en/12": (
            "example.org",
            "/en/12",
            "example.org/en/1",
            BLOCK,
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", ALLOW),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", ALLOW),
        "x://com/de/://a.org/": ("com", "/de/://a.org/", "com/de/", BLOCK),
        "http://É.org?next=/es/": ("É.org", "", None, ALLOW),
        "http://a.com:80/de/": ("a.com:80", "/de/", None, ALLOW),
        "example.org/es/": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    actual = url_filter(spark, write_corpus(tmp_path, pages=list(enumerate(cases))))
    assert collect_sorted_rows(actual.drop("block_score")) == [
        (n, *row) for n, row in enumerate(cases.values())
    ]


def test_block_rule_overrides_allow_rule_of_equal_length(spark):
    pages = make_texts_df(spark, ["http://a.b/cd"], "url")
    rules = [UrlRule(ALLOW, "a.b", "/"), UrlRule(BLOCK, "b", "/cd")]
    actual = with_url_verdicts(
        pages, UrlClassifier.fit(label_by_host_words(pages)), rules
    )
    assert collect_column_by_id(actual, "verdict") == [BLOCK]


def test_large_blocklist_lookup_avoids_shuffle(spark):
    rules = [UrlRule(BLOCK, f"site{n}.test", "") for n in range(100_000)]
    rules.append(UrlRule(ALLOW, "docs.site7.test", "/open"))
    cases = {
        "http://site99999.test": "site99999.test",
        "http://a.b.docs.site7.test/opening": "docs.site7.test/open",
        "http://docs.site7.test/closed": "site7.test",
        "http://mysite7.test/": None,
        "http://site7.test.example/": None,
    }
    pages = make_texts_df(spark, list(cases), "url")
    actual = with_url_verdicts(
        pages, UrlClassifier.fit(label_by_host_words(pages)), rules
    )
    assert collect_column_by_id(actual, "rule") == list(cases.values())
    assert "hashpartitioning" not in get_physical_plan(actual)


def test_rules_over_broadcast_limit_give_same_verdicts_and_mitigate_host_skew(spark):
    urls = [f"http://hot.example.org/en/{n}" for n in range(300)]
    urls += [
        None,
        "http://org/",
        "http://a.com/de/",
        "http://a.com/de/",
        "http://unlisted.net/",
    ]
    extra_columns = dict.fromkeys(
        ["row", "rules", "domain", "_salt"], create_map(lit(1), lit(2))
    )
    pages = make_texts_df(spark, urls, "url").withColumns(extra_columns)
    classifier = UrlClassifier.fit(label_by_host_words(pages))
    expected = with_url_verdicts(pages, classifier, CRAWL_RULES)
    with patch("planlake.llm.url_filter.MAX_BROADCAST_BYTES", 0):
        actual = with_url_verdicts(pages, classifier, CRAWL_RULES)
    large_scale_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, large_scale_conf):
        partition_counts = (
            actual.groupBy(spark_partition_id()).agg(count("rule").alias("n")).collect()
        )
    assert actual.columns == expected.columns
    assert sorted(actual.collect()) == sorted(expected.collect())
    assert max(row.n for row in partition_counts) < 200


def test_extracts_lexical_features_from_url(spark):
    features = lexical_features(lit("x://a-1.aabb/p/q/?utm_id=7&k#f&g"))
    actual = spark.range(1).select(*alias_columns(features)).first().asDict()
    # Of the 32 characters, "/" occurs five times, "a" three times, and "b" and "&" twice each.
    assert actual.pop("entropy") == pytest.approx(
        5 - (5 * log2(5) + 3 * log2(3) + 2 + 2) / 32
    )
    assert list(actual.values()) == [
        32,
        8,
        2,
        2,
        1,
        2 / 32,
        1 / 8,
        pytest.approx(2.155639),
        2,
        1,
    ]


def test_labelling_matches_only_whole_words_in_host(spark):
    urls = ["http://Free-BETS.test/", "http://alphabets.test/casino", None]
    labels = dict(
        collect_sorted_rows(label_by_host_words(make_texts_df(spark, urls, "url")))
    )
    assert [labels[url] for url in urls] == [True, False, None]
