import hashlib
import json
import struct

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    get_executed_plan,
    sample_rows,
    with_extra_columns,
)
from tests.support import assert_rows, sample_data_dir
from tillroll.llm import bpe
from tillroll.llm.bpe import MergeTable, decode_tokens, encode_texts, trie_encoder
from tillroll.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER, bpe_round_trip
from tillroll.llm.tokenizing import library_encoder, load_tokenizer, read_tokenizer
from tillroll.sources.tables import small_table


@pytest.fixture(scope="module", params=[WORD_TOKENIZER, BYTE_TOKENIZER])
def definition(request):
    return read_tokenizer(request.param)


@pytest.fixture(scope="module")
def library(definition):
    return load_tokenizer(definition)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text() | st.text("ahAéßµªÉ×'s.,!\n 1 ́ "), max_size=8))
def test_both_encoders_match_reference_tokenizer(definition, library, texts):
    expected = [library.encode(text, add_special_tokens=False).ids for text in texts]
    assert (
        trie_encoder(definition)(pa.array(texts, pa.string())).to_pylist() == expected
    )
    assert (
        library_encoder(definition)(pa.array(texts, pa.string())).to_pylist()
        == expected
    )


def test_vocab_tokens_and_prefixes_match_reference_tokenizer(definition, library):
    model = json.loads(definition)["model"]
    stems = {token.removesuffix("</w>") for token in model["vocab"]}
    words = stems | {stem[:-1] for stem in stems if len(stem) > 1}
    encoded = dict(MergeTable(model).encode_words(words))
    assert encoded == {
        word: [token.id for token in library.model.tokenize(word)] for word in words
    }


def test_shared_prefix_is_encoded_once(definition, monkeypatch):
    merges = MergeTable(json.loads(definition)["model"])
    calls = []
    last_token = bpe._last_token
    monkeypatch.setattr(
        bpe, "_last_token", lambda *args: calls.append(args) or last_token(*args)
    )
    list(merges.encode_words("international" + suffix for suffix in "abcdefgh"))
    assert len(calls) == len("international") + 8


def test_handles_edge_cases_and_column_name_collisions(spark, definition, library):
    texts = [*EDGE_CASE_TEXTS, "x", "ab" * 20_000, "long text, " * 30_000]
    df = with_extra_columns(
        make_documents_df(spark, [(None, t) for t in texts]), "token_ids decoded"
    )
    result = decode_tokens(encode_texts(df, definition), definition)
    ids = [library.encode(text or "", add_special_tokens=False).ids for text in texts]
    decoded = library.decode_batch(ids, skip_special_tokens=False)
    assert_rows(result.drop("doc_id"), zip(texts, ids, decoded))
    assert_rows(bpe.round_trip(df, definition).drop("token_bytes"), result.collect())
    assert (
        decode_tokens(encode_texts(df.limit(0), definition), definition).collect() == []
    )


def test_decoding_skips_invalid_token_ids(spark, definition, library):
    df = small_table(
        spark, [([5, None, -3, 10**6, 160],), (None,)], "token_ids array<int>"
    )
    decoded = decode_tokens(df, definition).select("decoded")
    assert_rows(decoded, [(library.decode([5, 160]),), ("",)])


def test_text_is_not_split_when_tokenizer_adds_prefix_space():
    config = json.loads(read_tokenizer(BYTE_TOKENIZER))
    config["pre_tokenizer"]["add_prefix_space"] = True
    definition = json.dumps(config)
    text = "One,two.\nThree"
    expected = load_tokenizer(definition).encode(text).ids
    assert trie_encoder(definition)(pa.array([text])).to_pylist() == [expected]


def test_rejects_unsupported_tokenizers(spark, definition):
    config = json.loads(definition)
    config["model"]["dropout"] = 0.1
    with pytest.raises(ValueError, match="plain byte-level"):
        encode_texts(make_documents_df(spark, []), json.dumps(config))


def test_sample_documents_match_reference_tokenizer(spark):
    tokenizer = load_tokenizer(read_tokenizer(WORD_TOKENIZER))

    def build_expected_row(doc):
        ids = tokenizer.encode(doc["text"], add_special_tokens=False).ids
        payloads = (
            struct.pack(f"<{len(ids)}I", *ids),
            tokenizer.decode(ids, False).encode(),
        )
        return (
            doc["doc_id"],
            len(ids),
            *(hashlib.sha256(data).hexdigest() for data in payloads),
        )

    result = bpe_round_trip(spark, sample_data_dir("sf0.01"))
    assert (
        "Exchange" not in get_executed_plan(result)
        and get_executed_plan(result).count("EvalPython") == 1
    )
    assert_rows(result, map(build_expected_row, sample_rows("documents")))
