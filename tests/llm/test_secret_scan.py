"""Tests for secret scanning and redaction. All credentials are fake."""

import hashlib
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    get_executed_plan,
    sample_rows,
    with_extra_columns,
)
from tests.support import assert_rows, sample_data_dir
from tillroll.llm import queries
from tillroll.llm.secret_scan import (
    DEFAULT_RULES,
    SecretRule,
    redact_secrets,
    scan_secrets,
)
from tillroll.llm.trigram_index import (
    MATCH_ALL,
    AllOf,
    AnyOf,
    build_index,
    find_candidates,
    build_trigram_query,
)
from tillroll.sources.scratch import stage

EXAMPLES = {
    "assign": "API_Key' : 'made.up.value",
    "access": "AKIA" + "X" * 12,
    "hex": "0a" * 16,
    "github": "ghp_" + "x" * 36,
    "slack": "xoxb-" + "x" * 10,
    "stripe": "sk_live_" + "x" * 16,
    "google": "AIzaSy" + "x" * 33,
    "jwt": "eyJxxxxxxxx.eyJxxxxxxxx.xxxxxxxx",
    "bearer": "Authorization: Bearer " + "x" * 16,
    "login": "://nobody:nothing@",
    "pem": "-----BEGIN RSA PRIVATE KEY-----\nxxxx\n-----END RSA PRIVATE KEY-----",
}


def brute_force_scan(text, rules=DEFAULT_RULES):
    spans = [
        (rule.kind, *match.span())
        for rule in rules
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def matches_query(query, text):
    if isinstance(query, str):
        return query in text.lower()
    return (all if isinstance(query, AllOf) else any)(
        matches_query(part, text) for part in query.parts
    )


def test_queries_contain_required_trigrams():
    assert build_trigram_query("AKIA[A-Z0-9]+") == AllOf(frozenset({"aki", "kia"}))
    assert build_trigram_query("ab[cd]x*") == AnyOf(frozenset({"abc", "abd"}))
    assert (
        build_trigram_query("abc|d")
        == build_trigram_query("(abc)*")
        == build_trigram_query("a[^b]c")
        == MATCH_ALL
    )
    assert [
        r.kind for r in DEFAULT_RULES if build_trigram_query(r.pattern) == MATCH_ALL
    ] == ["hex"]


PATTERNS = st.recursive(
    st.sampled_from(["a", "Bc", "abc", "[ab]", "[^a]", "[a-d]", ".", "é", r"\d"]),
    lambda inner: st.builds("{}{}{}".format, inner, inner, inner)
    | st.builds("({}|{})".format, inner, inner)
    | st.builds(
        "(?:{}){}".format,
        inner,
        st.sampled_from(["?", "*", "+", "{2}", "{4}", "{2,3}"]),
    ),
    max_leaves=6,
)


@settings(max_examples=300, deadline=None)
@given(PATTERNS, st.data())
def test_trigram_query_has_no_false_negatives(pattern, data):
    assert matches_query(
        build_trigram_query(pattern), data.draw(st.from_regex(pattern, fullmatch=True))
    )


def test_postings_are_intersected_per_document(spark):
    rows = [
        (0, "AKI"),
        (1, "kia"),
        (2, "kia aki"),
        (-70, "x" * 8190 + "akia token"),
        (64, None),
    ]
    index = stage(build_index(make_documents_df(spark, rows)), "index")
    candidates = find_candidates(
        index, {0: build_trigram_query("AKIA"), 1: build_trigram_query("token")}
    )
    assert_rows(candidates, [(2, [0]), (-70, [0, 1])])


def test_only_rules_without_trigrams_bypass_the_index(spark):
    docs = make_documents_df(spark, [(1, EXAMPLES["access"] + " " + EXAMPLES["hex"])])
    (row,) = scan_secrets(docs, index=build_index(docs.limit(0))).collect()
    assert [span.kind for span in row.secrets] == ["hex"]


def test_spans_match_brute_force(spark):
    rng = random.Random(1)
    parts = [
        *EXAMPLES.values(),
        "token=secret",
        ": abcdefgh",
        "AKIA",
        "ſecret=",
        "🙂",
        " ",
        "\n",
    ]
    texts = ["".join(rng.choices(parts, k=6)) for _ in range(300)]
    texts += [
        *EXAMPLES.values(),
        *EDGE_CASE_TEXTS,
        "0" * 500_000,
        f"é {EXAMPLES['hex']}" * 20_000,
    ]
    rows = [(rng.choice([None, 1, i]), text) for i, text in enumerate(texts)]
    df = with_extra_columns(
        make_documents_df(spark, rows), "secrets key _secrets_queries slot"
    )
    scanned = scan_secrets(df)
    assert scanned.columns == df.columns and "Python" not in get_executed_plan(scanned)
    result = scanned.collect()
    assert len(result) == len(rows)
    assert all(
        list(map(tuple, row.secrets)) == brute_force_scan(row.text) for row in result
    )
    assert {span.kind for row in result for span in row.secrets} == set(EXAMPLES)


def test_sample_documents_match_reference_rules(spark):
    access_rule = SecretRule("access", "AKIA[A-Z0-9]+", min_length=16)
    hex_rule = SecretRule("hex", "[0-9a-f]+", min_length=32)
    rules = DEFAULT_RULES[0], access_rule, hex_rule

    def build_expected_row(doc):
        spans = brute_force_scan(doc["text"], rules)
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = ([span[0] for span in spans].count(rule.kind) for rule in rules)
        return (
            doc["doc_id"],
            *counts,
            hashlib.sha256(serialized.encode()).hexdigest(),
            serialized,
        )

    result = queries.secrets(spark, sample_data_dir("sf0.01"))
    assert_rows(result, map(build_expected_row, sample_rows("documents")))


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    key = EXAMPLES["hex"]
    expected = {
        f"🙂 token = {key}x\ufeff and {key}": "🙂 [SECRET]\ufeff and [SECRET]",
        f"{key}{EXAMPLES['access']}!": "[SECRET]!",
        f"é {key}" * 20_000: "é [SECRET]" * 20_000,
    }
    rows = [*enumerate(expected), *enumerate(EDGE_CASE_TEXTS)]
    df = with_extra_columns(make_documents_df(spark, rows), "_secrets").withColumn(
        "n_chars", F.lit(-1)
    )
    changed = [
        (n, text, "_secrets", len(text)) for n, text in enumerate(expected.values())
    ]
    unchanged = [(n, text, "_secrets", -1) for n, text in enumerate(EDGE_CASE_TEXTS)]
    assert_rows(redact_secrets(df), changed + unchanged)
    assert redact_secrets(df.limit(0)).collect() == []


def test_rejects_pattern_matching_empty_string():
    with pytest.raises(ValueError, match="empty"):
        SecretRule("any", "x*")
