"""Tests for the quality classifier. The low-quality texts are deliberately corrupted."""

import zlib

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_words,
    sample_rows,
    with_extra_columns,
)
from tests.support import assert_rows, sample_data_dir
from tillroll.llm import quality, queries
from tillroll.sources.tables import small_table


def make_labels_df(spark, rows):
    return small_table(spark, rows, "doc_id bigint, quality int")


def make_synthetic_text(seed):
    words = random_words(40, seed)
    return " ".join(words) if seed % 3 else "!! ".join(words).upper()


@pytest.fixture(scope="module")
def model(spark):
    docs = make_documents_df(spark, [(n, make_synthetic_text(n)) for n in range(90)])
    labels = make_labels_df(spark, [(n, min(n % 3, 1)) for n in range(90)])
    return quality.fit_quality_model(docs, labels)


def test_held_out_accuracy_on_sample_data(spark):
    labels = {row["doc_id"]: row["quality"] for row in sample_rows("labels", "sf0.1")}
    rows = queries.quality_scores(spark, sample_data_dir("sf0.1")).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    for label in (0, 1):
        predictions = [
            r.predicted for r in rows if r.held_out and labels.get(r.doc_id) == label
        ]
        assert predictions.count(label) >= 0.98 * len(predictions) > 0


def test_held_out_labels_are_excluded_from_training(spark):
    train_ids = {
        row.doc_id
        for row in queries.training_labels(spark, sample_data_dir("sf0.01")).collect()
    }
    ids = (row["doc_id"] for row in sample_rows("labels"))
    assert train_ids == {
        doc_id for doc_id in ids if zlib.crc32(str(doc_id).encode()) % 5
    }


def test_svm_solver_maximizes_margin():
    # With two single-n-gram texts, log-count ratios are +-log 2 and margins must converge to +-1.
    ngrams = [np.array([0]), np.array([1])]
    labels = np.array([True, False])
    assert quality.log_count_ratios(ngrams, labels, 1.0)[:3] == pytest.approx(
        np.log([2, 0.5, 1])
    )
    hard_svm = quality.fit_machine(ngrams, labels, cost=100.0, smoothing=1.0)
    assert hard_svm.margins(ngrams) == pytest.approx([1, -1], abs=0.1)
    soft_svm = quality.fit_machine(ngrams, labels, cost=0.1, smoothing=1.0)
    assert soft_svm.margins(ngrams) == pytest.approx(
        0.1 * np.log(2) ** 2 * np.array([1, -1])
    )


def test_drops_unseen_low_quality_documents_and_preserves_columns(spark, model):
    rows = [(None, make_synthetic_text(n)) for n in range(999, 1020)] * 2
    df = with_extra_columns(make_documents_df(spark, rows), "score _score")
    expected = [(*row, "score", "_score") for row in rows if "!!" not in row[1]]
    assert_rows(quality.filter_by_quality(df, model), expected)


def test_score_is_deterministic_and_uses_full_text(spark, model):
    long_text = " ".join(random_words(7, 1) * 100_000)
    texts = [*EDGE_CASE_TEXTS, long_text, long_text + " " + make_synthetic_text(0)]
    rows = [*enumerate(texts), *reversed(list(enumerate(texts)))]
    scores = (
        quality.score_quality(make_documents_df(spark, rows), model)
        .drop("text")
        .collect()
    )
    assert len(set(scores)) == len(texts) and all(
        0 <= score <= 1 for _, score in scores
    )
    scores = dict(scores)
    assert scores[0] == scores[1] and scores[len(texts) - 1] < scores[len(texts) - 2]


def test_score_defaults_to_half_without_valid_labels(spark):
    docs = make_documents_df(spark, [(1, "a"), (2, "b"), (None, "c")])
    labels = make_labels_df(spark, [(1, 0), (1, 1), (2, None), (None, 1), (9, 1)])
    model = quality.fit_quality_model(docs, labels)
    assert {row.score for row in quality.score_quality(docs, model).collect()} == {0.5}
    empty_df = docs.limit(0)
    untrained = quality.fit_quality_model(empty_df, labels)
    assert quality.score_quality(empty_df, untrained).collect() == []


def test_training_sample_is_bounded_with_duplicate_ids(spark, monkeypatch):
    sizes, fit = [], quality.fit_machine
    monkeypatch.setattr(
        quality, "fit_machine", lambda *args: sizes.append(len(args[0])) or fit(*args)
    )
    docs = with_extra_columns(
        make_documents_df(spark, [(n % 20, str(n)) for n in range(500)]), "quality"
    )
    quality.fit_quality_model(
        docs, make_labels_df(spark, [(n, 1) for n in range(20)]), 12
    )
    assert sizes == [12]
