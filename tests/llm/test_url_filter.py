"""Tests for URL filtering. All URLs are synthetic."""

import re
from urllib.parse import urlsplit

import pytest

from tests.llm.support import sample_rows, with_extra_columns
from tests.support import assert_rows, sample_data_dir
from tillroll.llm.queries import SITE_RULES, url_verdicts
from tillroll.llm.url_filter import (
    DEFAULT_VOCABULARY,
    SiteRule,
    Vocabulary,
    classify_urls,
)
from tillroll.sources.tables import small_table


def make_urls_df(spark, urls):
    return small_table(spark, [(url,) for url in urls], "url string")


def test_longest_matching_rule_takes_precedence(spark):
    expected = [
        ("http://a.com/casino", "a.com", "/casino", "com/", "allow"),
        (
            "http://M.Example.COM/en/1?x#y",
            "m.example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        (
            "http://www.example.com/en/",
            "www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("x://net/es/\n?u=http://b.com/", "net", "/es/\n", "net/es/", "block"),
        ("http://casino.com?/", "casino.com", "", None, "block"),
        ("http://É.net:80/fr/", "É.net:80", "/fr/", None, "allow"),
        ("a.net/fr/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    df = with_extra_columns(
        make_urls_df(spark, [row[0] for row in expected]), "host rule hits other"
    )
    classified = classify_urls(df, SITE_RULES)
    assert_rows(classified.select("url", "host", "path", "rule", "verdict"), expected)
    assert "other" in classified.columns


def test_blocks_on_strict_term_or_soft_term_weight_threshold(spark):
    expected = {
        "http://a.org/CASINO7": "block",
        "http://a.org/%63asino": "block",
        "http://buyviagranow.org/": "block",
        "http://specialist.org/essex/alphabet": "allow",
        "http://poker.org/poker/poker": "allow",
        "http://free-poker.org/": "block",
        "http://free-farm.org/": "allow",
        "http://a.org/" + "x" * 500_000 + "/poker_slots": "block",
    }
    assert_rows(
        classify_urls(make_urls_df(spark, expected)).select("url", "verdict"),
        expected.items(),
    )


def test_overlapping_terms_are_all_counted(spark):
    vocabulary = Vocabulary(frozenset(), {"a-b": 1.0, "b": 0.25, "b-c": 2.0})
    (row,) = classify_urls(
        make_urls_df(spark, ["a-b-c/b/bb"]), vocabulary=vocabulary
    ).collect()
    assert [(hit.term, hit["count"]) for hit in row.hits] == [
        ("a-b", 1),
        ("b", 2),
        ("b-c", 1),
    ]


def test_sample_pages_match_brute_force(spark):
    def classify_url(url):
        parts = urlsplit(url)
        words = set(re.findall("[a-z]+", url.lower()))
        matching_rules = [
            (len(rule.host + rule.path), rule.host + rule.path, rule.verdict)
            for rule in SITE_RULES
            if re.fullmatch(rf"(.*\.)?{rule.host}", parts.netloc)
            and parts.path.startswith(rule.path)
        ]
        weight = sum(DEFAULT_VOCABULARY.soft.get(word, 0) for word in words)
        term_verdict = (
            "block" if words & DEFAULT_VOCABULARY.strict or weight >= 1.5 else "allow"
        )
        return (
            parts.netloc,
            parts.path,
            *max(matching_rules, default=(0, None, term_verdict))[1:],
        )

    expected = [
        (page["page_id"], *classify_url(page["url"])) for page in sample_rows("pages")
    ]
    assert_rows(url_verdicts(spark, sample_data_dir("sf0.01")).drop("terms"), expected)


def test_empty_tables_and_vocabularies(spark):
    assert classify_urls(make_urls_df(spark, []), SITE_RULES).collect() == []
    empty_vocab = Vocabulary(frozenset(), {})
    assert (
        classify_urls(make_urls_df(spark, ["casino"]), vocabulary=empty_vocab)
        .first()
        .verdict
        == "allow"
    )


def test_rejects_unknown_verdict():
    with pytest.raises(ValueError, match="deny"):
        SiteRule("deny", "com")
