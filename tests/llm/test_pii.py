"""Tests for PII detection and redaction. All names, addresses and numbers are synthetic."""

import hashlib
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_words,
    sample_rows,
    with_extra_columns,
)
from tests.support import assert_rows, sample_data_dir
from tillroll.llm.boosting import fit_boosted_trees
from tillroll.llm.calibration import fit_sigmoid, logistic
from tillroll.llm.pii import bootstrap_pii_model, find_pii, fit_pii_model, redact_pii
from tillroll.llm.pii_candidates import BASE_KINDS, find_base_spans
from tillroll.llm.pii_examples import generate_synthetic_examples
from tillroll.llm.queries import personal_data


@pytest.fixture(scope="module")
def model(spark):
    return bootstrap_pii_model(make_documents_df(spark, []))


def reference_base_spans(text):
    def get_digits(value):
        return [int(char) for char in value if char.isdigit()]

    def passes_luhn(value):
        terms = (
            digit * (1 + i % 2) for i, digit in enumerate(reversed(get_digits(value)))
        )
        return sum(term - 9 * (term > 9) for term in terms) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda v: 14 <= len(get_digits(v)) <= 19 and passes_luhn(v),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 10 <= len(get_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@settings(max_examples=1000, deadline=None)
@given(
    st.lists(
        st.sampled_from([*"a@.+- (é0", "1.", "0255", "256", "b.c", "4111111111111111"])
    )
)
def test_base_spans_match_reference_regexes(parts):
    assert find_base_spans("".join(parts)) == reference_base_spans("".join(parts))


def test_detects_base_spans_and_adjacent_cards_in_sample_documents(spark):
    def format_spans(spans):
        return ",".join(
            ":".join(map(str, span)) for span in sorted(spans, key=lambda s: s[1])
        )

    def build_expected_row(doc):
        base_spans = reference_base_spans(doc["text"])
        matches = re.finditer(r"\b\d{16}\b", doc["text"])
        card_spans = {
            ("card", *match.span())
            for match in matches
            if reference_base_spans(match[0])
        }
        counts = ([span[0] for span in base_spans].count(kind) for kind in BASE_KINDS)
        digest = hashlib.sha256(format_spans(base_spans).encode()).hexdigest()
        return (
            doc["doc_id"],
            *counts,
            digest,
            format_spans(card_spans.union(base_spans)),
        )

    assert_rows(
        personal_data(spark, sample_data_dir("sf0.01")),
        map(build_expected_row, sample_rows("documents")),
    )


def test_redacts_additional_pii_based_on_format_and_context(spark, model):
    expected = {
        "🙂 write to jo [at] example [dot] org today": "🙂 write to [PII] today",
        "or (202) 555-0147.": "or [PII].",
        "phone 2025550147 now": "phone [PII] now",
        "ssn: 000-12-3456": "ssn: [PII]",
        "pay DE89 3704 0044 0532 0130 00 soon": "pay [PII] soon",
        "from 2001:db8:85a3::7334 on": "from [PII] on",
        "so +1 (202) 555-0147 4111111111111111 then": "so [PII] [PII] then",
        "so 192.0.2.17 4111111111111111 then": "so [PII] [PII] then",
        "4111111111111111@example.com": "[PII]",
    }
    non_pii = [
        "order 2025550147 now",
        "on 2021-03-15 at 12:30:45",
        "as root@box",
        "1914-1918",
    ]
    expected |= {text: text for text in non_pii}
    redacted = redact_pii(make_documents_df(spark, enumerate(expected)), model)
    assert_rows(redacted, enumerate(expected.values()))


def test_held_out_precision_and_recall(spark, model):
    examples = list(
        generate_synthetic_examples(
            [" ".join(random_words(12, n)) for n in range(50)], 1500, seed=9
        )
    )
    ground_truth = {
        (doc_id, *span) for doc_id, (_, spans) in enumerate(examples) for span in spans
    }
    result = find_pii(
        make_documents_df(spark, enumerate(text for text, _ in examples)), model
    ).collect()
    spans = {(row.doc_id, *span[:3]): span.base for row in result for span in row.pii}
    model_spans = {span for span, is_base in spans.items() if not is_base}
    assert len(model_spans) > 300 and len(model_spans & ground_truth) >= 0.97 * len(
        model_spans
    )
    assert len(spans.keys() & ground_truth) >= 0.95 * len(ground_truth)


def test_handles_edge_cases_and_column_name_collisions(spark, model):
    long_texts = ["a" * 500_000 + " 1", "7" * 500_000, "1." + "0" * 9000 + ".1.999"]
    rows = [
        *enumerate(EDGE_CASE_TEXTS + long_texts),
        (None, "jo@example.com"),
        (None, "jo@example.com"),
    ]
    df = with_extra_columns(make_documents_df(spark, rows), "pii _pii")
    expected = [(n, "[PII]" if n is None else text, "pii", "_pii") for n, text in rows]
    assert_rows(redact_pii(df, model), expected)
    assert find_pii(df, model).filter("size(pii) = 0").count() == len(rows) - 2
    assert redact_pii(df.limit(0), model).collect() == []


def test_rejects_too_few_training_examples():
    with pytest.raises(ValueError, match="too few"):
        fit_pii_model([("no candidates", [])])


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(0).normal(size=(6000, 4))
    labels = (features[:, 0] > 0.3) ^ (features[:, 1] > -0.5)
    trees = fit_boosted_trees(features[:4000], labels[:4000])
    assert ((trees.margins(features[4000:]) > 0) == labels[4000:]).mean() > 0.97


def test_calibration_recovers_sigmoid_parameters():
    rng = np.random.default_rng(0)
    margins = rng.normal(size=50_000)
    fitted = fit_sigmoid(margins, rng.random(50_000) < logistic(3 * margins - 1))
    assert (fitted.slope, fitted.intercept) == pytest.approx((3, -1), abs=0.1)
