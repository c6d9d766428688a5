"""Tests for the corpus pipeline. The low-quality texts and the password are synthetic."""

import pytest

import corpus_pipeline
from tests.llm.support import random_words, substitute_words, with_extra_columns
from tests.support import assert_rows
from tillroll.llm import decontamination, documents
from tillroll.llm.queries import WORD_TOKENIZER
from tillroll.llm.tables import SCHEMAS, read_corpus_table
from tillroll.llm.tokenizing import load_tokenizer, read_tokenizer
from tillroll.sources.scratch import stage
from tillroll.sources.tables import small_table, table_path

CLEAN_DOCS = {n: " ".join(random_words(80, n)) for n in range(60)} | {
    60: " ".join(random_words(50_000, 60))
}
EMPTY_DOCS = {70: None, 71: ""}
LOW_QUALITY_DOCS = {n: "!! ".join(random_words(80, n)).upper() for n in range(100, 130)}
DUPLICATE_DOCS = {
    200: CLEAN_DOCS[1],
    201: substitute_words(CLEAN_DOCS[2].split(), [40]),
}
BENCHMARK_TEXT = " ".join(random_words(30, 999))
CONTAMINATED_DOCS = {300: " ".join(random_words(50, 300)) + " " + BENCHMARK_TEXT}
SECRET_TEMPLATE = " ".join(random_words(80, 400)) + " {} end"


def write_tables(spark, base_dir, **tables):
    for name, rows in tables.items():
        small_table(spark, rows, SCHEMAS[name]).write.parquet(
            table_path(str(base_dir), name)
        )
    return str(base_dir)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    texts = (
        CLEAN_DOCS
        | EMPTY_DOCS
        | LOW_QUALITY_DOCS
        | DUPLICATE_DOCS
        | CONTAMINATED_DOCS
        | {None: SECRET_TEMPLATE.format("password=notarealone")}
    )
    rows = [
        (n, text, None, None, len(text or ""))
        for n, text in [*texts.items(), (3, CLEAN_DOCS[3])]
    ]
    labels = [
        (n, int(n not in LOW_QUALITY_DOCS), None)
        for n in [*CLEAN_DOCS, *EMPTY_DOCS, *LOW_QUALITY_DOCS]
    ]
    tables = {"documents": rows, "labels": labels, "benchmark": [(0, BENCHMARK_TEXT)]}
    return write_tables(spark, tmp_path_factory.mktemp("corpus"), **tables)


def test_each_stage_drops_expected_documents_and_preserves_schema(spark, folder):
    docs = with_extra_columns(
        read_corpus_table(spark, folder, "documents"), "key score secrets a.b"
    )
    for (name, transform), expected_dropped in zip(
        corpus_pipeline.STAGES,
        [LOW_QUALITY_DOCS, DUPLICATE_DOCS, CONTAMINATED_DOCS, {}],
    ):
        result = stage(transform(spark, docs, folder), name)
        assert result.dtypes == docs.dtypes
        assert_rows(
            docs.select("doc_id").subtract(result.select("doc_id")),
            zip(expected_dropped),
        )
        docs = result


@pytest.fixture(params=["small", "large"])
def any_size(request, monkeypatch):
    if request.param == "large":
        request.getfixturevalue("like_a_cluster")
        monkeypatch.setattr(documents, "MAX_BROADCAST_KEYS", 0)
        monkeypatch.setattr(decontamination, "MAX_BROADCAST_SEEDS", 0)


def test_retained_documents_are_redacted_and_encoded_once(spark, folder, any_size):
    tokenizer = load_tokenizer(read_tokenizer(WORD_TOKENIZER))
    retained_docs = CLEAN_DOCS | EMPTY_DOCS | {None: SECRET_TEMPLATE.format("[SECRET]")}
    expected = [
        (n, tokenizer.encode(text or "").ids) for n, text in retained_docs.items()
    ]
    assert_rows(
        corpus_pipeline.run(spark, folder).select("doc_id", "token_ids"), expected
    )


def test_empty_tables_produce_no_rows(spark, tmp_path):
    input_dir = write_tables(spark, tmp_path, documents=[], labels=[], benchmark=[])
    assert corpus_pipeline.run(spark, input_dir).collect() == []
