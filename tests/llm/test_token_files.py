import itertools
import struct
import zlib

import pyarrow as pa
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_words,
    sample_rows,
    with_extra_columns,
)
from tests.support import assert_rows, sample_data_dir
from tillroll.llm.queries import BYTE_TOKENIZER, token_file_round_trip
from tillroll.llm.token_files import (
    SequenceDataset,
    read_token_files,
    write_token_files,
)
from tillroll.llm.tokenizing import load_tokenizer, read_tokenizer


@pytest.fixture(scope="module")
def tokenizer():
    return read_tokenizer(BYTE_TOKENIZER)


def expected_token_layout(rows, tokenizer, end_id=0):
    """Return (doc_id, start offset, token ids) for each (doc_id, text) row, in input order."""
    texts = [text or "" for _, text in rows]
    encodings = load_tokenizer(tokenizer).encode_batch(texts, add_special_tokens=False)
    ids = [[*encoding.ids, end_id] for encoding in encodings]
    return list(
        zip((n for n, _ in rows), itertools.accumulate(map(len, ids), initial=0), ids)
    )


@pytest.mark.parametrize("end_id", [0, 70_000])
def test_edge_case_rows_round_trip_in_order(
    spark, like_a_cluster, tokenizer, tmp_path, end_id
):
    rows = [(None, "no id!"), *enumerate(EDGE_CASE_TEXTS), (50, "twice"), (50, "twice")]
    rows += [(60, " ".join(random_words(5000, 1)))]
    df = with_extra_columns(
        make_documents_df(spark, reversed(rows)), "start token_ids shard"
    )
    output_dir = str(tmp_path / "token files")
    write_token_files(
        df, output_dir, tokenizer, end_id, sequence_length=7, sequences_per_batch=3
    )
    assert_rows(
        read_token_files(spark, output_dir),
        expected_token_layout(rows, tokenizer, end_id),
    )


def test_sequences_support_zero_copy_random_access(
    spark, like_a_cluster, tokenizer, tmp_path
):
    rows = [(n, " ".join(random_words(n, n))) for n in range(80)]
    manifest = write_token_files(
        make_documents_df(spark, rows), str(tmp_path), tokenizer, 0, 32, 4
    )
    assert manifest.count() == len(list(tmp_path.glob("*.arrows"))) > 1
    schema = pa.ipc.open_stream(next(tmp_path.glob("*.arrows")).read_bytes()).schema
    assert schema.field("input_ids").type == pa.list_(pa.uint16(), 32)

    sequences = SequenceDataset(str(tmp_path))
    allocated_before = pa.total_allocated_bytes()
    reversed_batches = [sequences[i] for i in reversed(range(len(sequences)))]
    assert pa.total_allocated_bytes() <= allocated_before
    table = pa.Table.from_batches(reversed_batches[::-1])
    flat = {name: table[name].combine_chunks().flatten() for name in table.column_names}
    expected = [
        token for _, _, ids in expected_token_layout(rows, tokenizer) for token in ids
    ]
    assert flat["input_ids"].filter(flat["attention_mask"]).to_pylist() == expected
    assert flat["input_ids"].filter(flat["document_end"]).to_pylist() == [0] * 80
    assert flat["doc_ids"].to_pylist() == list(range(80))
    with pytest.raises(IndexError):
        sequences[len(sequences)]


def test_empty_input_writes_no_shards_and_overwrite_is_rejected(
    spark, tokenizer, tmp_path
):
    assert (
        write_token_files(
            make_documents_df(spark, []), str(tmp_path), tokenizer, 0
        ).collect()
        == []
    )
    assert read_token_files(spark, str(tmp_path)).collect() == []
    assert len(SequenceDataset(str(tmp_path))) == 0
    with pytest.raises(FileExistsError):
        write_token_files(make_documents_df(spark, []), str(tmp_path), tokenizer, 0)


def test_sample_documents_match_reference_tokenizer(spark, tokenizer):
    rows = sorted((doc["doc_id"], doc["text"]) for doc in sample_rows("documents"))
    expected = [
        (doc_id, start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        for doc_id, start, ids in expected_token_layout(rows, tokenizer)
    ]
    assert_rows(token_file_round_trip(spark, sample_data_dir("sf0.01")), expected)
