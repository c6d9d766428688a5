"""Store token ids as Arrow stream files of fixed-length sequences for zero-copy random access.

A directory contains shards named `shard-<number>.arrows` and a Parquet `manifest`, written last,
with one row per shard. Documents are concatenated within a shard and may span sequences; only the
shard's last sequence is padded. Each record batch has one row per sequence, with these columns:

- `input_ids`: fixed-size list of uint16, or of uint32 for a larger vocabulary
- `attention_mask`: fixed-size list of booleans, false on padding
- `document_end`: fixed-size list of booleans, true on each document's last token
- `doc_ids`: the ids of the documents that end in the sequence

Document boundaries are stored as a mask because the end token may also occur inside a text.
"""

import bisect
import itertools
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillroll.llm.arrays import (
    flatten_list_array,
    to_list_array,
    row_indices_to_offsets,
    pack_token_ids,
    iter_text_slices,
)
from tillroll.llm.documents import text_or_empty
from tillroll.llm.tokenizing import library_encoder, load_tokenizer
from tillroll.llm.workers import prepare_workers
from tillroll.sources.filesystem import StoragePath, arrow_location
from tillroll.sources.tables import small_table

_MANIFEST_SCHEMA = pa.schema(
    {
        "shard": pa.int32(),
        "file": pa.string(),
        "n_documents": pa.int64(),
        "n_tokens": pa.int64(),
        "n_sequences": pa.int64(),
        "sequences_per_batch": pa.int32(),
        "batch_offsets": pa.list_(pa.int64()),
    }
)


@dataclass(frozen=True)
class _Run:
    """A contiguous run of tokens, with the ids and end offsets of the documents that end in it."""

    ids: np.ndarray
    ends: np.ndarray
    doc_ids: pa.Array

    def then(self, other: "_Run") -> "_Run":
        return _Run(
            np.concatenate([self.ids, other.ids]),
            np.concatenate([self.ends, other.ends + len(self.ids)]),
            pa.concat_arrays([self.doc_ids, other.doc_ids]),
        )

    def split(self, offset: int) -> tuple["_Run", "_Run"]:
        n_head_docs = np.searchsorted(self.ends, offset, side="right")
        head = _Run(
            self.ids[:offset], self.ends[:n_head_docs], self.doc_ids[:n_head_docs]
        )
        return head, _Run(
            self.ids[offset:],
            self.ends[n_head_docs:] - offset,
            self.doc_ids[n_head_docs:],
        )


_EMPTY_RUN = _Run(
    np.empty(0, np.int32), np.empty(0, np.int64), pa.array([], pa.int64())
)


def write_token_files(
    docs_df: DataFrame,
    output_dir: str,
    tokenizer_json: str,
    end_id: int,
    sequence_length: int = 2048,
    sequences_per_batch: int = 512,
) -> DataFrame:
    """Tokenize each full `text`, append `end_id`, write in `doc_id` order, and return the manifest.

    `output_dir` must be new or empty, and accessible to both Spark and PyArrow. At most one shard
    is written per shuffle partition. Each task renames its shard into place once complete, and a
    retry writes identical bytes, so the write tolerates executor loss.

    A null or empty text produces only `end_id`. Null ids sort first, rows with duplicate ids are
    all written in text hash order, and other columns are ignored. Empty input produces an empty
    manifest.
    """
    spark = docs_df.sparkSession
    output_path = StoragePath(spark, output_dir)
    if output_path.names():
        raise FileExistsError(f"{output_dir} is not empty")
    prepare_workers(spark)
    location = output_path.qualified()
    max_token_id = max(end_id, *load_tokenizer(tokenizer_json).get_vocab().values())
    id_type = pa.uint16() if max_token_id < 2**16 else pa.uint32()
    mask_type = pa.list_(pa.bool_(), sequence_length)
    schema = pa.schema(
        {
            "input_ids": pa.list_(id_type, sequence_length),
            "attention_mask": mask_type,
            "document_end": mask_type,
            "doc_ids": pa.list_(pa.int64()),
        }
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs = _rechunk(
            _encode_batches(batches, tokenizer_json, end_id),
            sequence_length * sequences_per_batch,
        )
        if first_run := next(runs, None):
            shard_id = TaskContext.get().partitionId()
            entry = _write_shard(
                itertools.chain([first_run], runs), location, shard_id, schema
            )
            entry["sequences_per_batch"] = sequences_per_batch
            yield pa.RecordBatch.from_pylist([entry], _MANIFEST_SCHEMA)

    sort_keys = ["doc_id", F.xxhash64("text")]
    (
        docs_df.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(write_partition, from_arrow_schema(_MANIFEST_SCHEMA))
        .write.parquet(f"{location}/manifest")
    )
    return _read_manifest(spark, output_dir)


def read_token_files(
    spark: SparkSession, input_dir: str, as_bytes: bool = False
) -> DataFrame:
    """Read the shards as one row per document: `doc_id`, `start` (token offset) and `token_ids`.

    Token ids are an array, or packed little-endian unsigned 32-bit integers if `as_bytes` is set.
    """
    prepare_workers(spark)
    location = StoragePath(spark, input_dir).qualified()
    shards = sorted(
        _read_manifest(spark, input_dir).select("shard", "file", "n_tokens").collect()
    )
    start_offsets = itertools.accumulate(
        (shard.n_tokens for shard in shards), initial=0
    )
    files_df = small_table(
        spark, zip((s.file for s in shards), start_offsets), "file string, start bigint"
    )

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.to_pylist():
                for docs in _read_documents(location, shard["file"], shard["start"]):
                    ids = (
                        pack_token_ids(docs["token_ids"])
                        if as_bytes
                        else docs["token_ids"]
                    )
                    yield docs.set_column(2, "token_ids", ids)

    id_type = "binary" if as_bytes else "array<int>"
    return files_df.repartition(max(1, len(shards))).mapInArrow(
        read_shards, f"doc_id bigint, start bigint, token_ids {id_type}"
    )


class SequenceDataset:
    """Random access to all sequences in a shard directory, for training without Spark.

    `dataset[n]` returns a single-row record batch. Local shards are memory-mapped, so its lists are
    zero-copy views of the file. For remote shards, only the batch with that sequence is fetched.
    """

    def __init__(self, input_dir: str):
        self._files, self._folder = arrow_location(input_dir)
        manifest = pq.read_table(f"{self._folder}/manifest", filesystem=self._files)
        self._shards = manifest.sort_by("shard").to_pylist()
        sequence_counts = (shard["n_sequences"] for shard in self._shards)
        self._firsts = list(itertools.accumulate(sequence_counts, initial=0))

    def __len__(self) -> int:
        return self._firsts[-1]

    def __getitem__(self, index: int) -> pa.RecordBatch:
        if not 0 <= index < len(self):
            raise IndexError(index)
        shard_index = bisect.bisect_right(self._firsts, index) - 1
        shard = self._shards[shard_index]
        batch_index, row_index = divmod(
            index - self._firsts[shard_index], shard["sequences_per_batch"]
        )
        with self._files.open_input_file(f"{self._folder}/{shard['file']}") as file:
            schema = pa.ipc.read_schema(pa.ipc.read_message(file))
            file.seek(shard["batch_offsets"][batch_index])
            return pa.ipc.read_record_batch(pa.ipc.read_message(file), schema).slice(
                row_index, 1
            )


def _read_manifest(spark: SparkSession, directory: str) -> DataFrame:
    path = StoragePath(spark, directory) / "manifest"
    return spark.read.schema(from_arrow_schema(_MANIFEST_SCHEMA)).parquet(
        path.as_pattern()
    )


def _encode_batches(
    batches: Iterable[pa.RecordBatch], tokenizer_json: str, end_id: int
) -> Iterator[_Run]:
    for batch in batches:
        doc_ids = batch["doc_id"]
        for texts in iter_text_slices(batch["text"]):
            ids, offsets = flatten_list_array(library_encoder(tokenizer_json)(texts))
            end_offsets = offsets[1:] + np.arange(1, len(texts) + 1)
            yield _Run(
                np.insert(ids.to_numpy(), offsets[1:], end_id),
                end_offsets,
                doc_ids[: len(texts)],
            )
            doc_ids = doc_ids[len(texts) :]


def _rechunk(runs: Iterable[_Run], chunk_size: int) -> Iterator[_Run]:
    """Rechunk the token stream into runs of `chunk_size` tokens; the last may be shorter."""
    buffer = _EMPTY_RUN
    for run in runs:
        buffer = buffer.then(run)
        while len(buffer.ids) >= chunk_size:
            chunk, buffer = buffer.split(chunk_size)
            yield chunk
    if len(buffer.ids):
        yield buffer


def _write_shard(
    runs: Iterable[_Run], location: str, shard_id: int, schema: pa.Schema
) -> dict:
    """Write one record batch per run and return the shard's manifest entry."""
    fs, directory = arrow_location(location)
    fs.create_dir(directory)
    filename = f"shard-{shard_id:06d}.arrows"
    temp_path = f"{directory}/_writing-{uuid.uuid4().hex}"
    counts = {"n_documents": 0, "n_tokens": 0, "n_sequences": 0}
    offsets = [schema.serialize().size]
    with fs.open_output_stream(temp_path) as sink, pa.ipc.new_stream(
        sink, schema
    ) as writer:
        for run in runs:
            batch = _to_sequence_batch(run, schema)
            writer.write_batch(batch)
            offsets.append(sink.tell())
            counts["n_documents"] += len(run.doc_ids)
            counts["n_tokens"] += len(run.ids)
            counts["n_sequences"] += len(batch)
    fs.move(temp_path, f"{directory}/{filename}")
    return {
        "shard": shard_id,
        "file": filename,
        "batch_offsets": offsets[:-1],
        **counts,
    }


def _to_sequence_batch(run: _Run, schema: pa.Schema) -> pa.RecordBatch:
    sequence_type = schema.field("input_ids").type
    sequence_length = sequence_type.list_size
    ids = np.pad(run.ids, (0, -len(run.ids) % sequence_length))
    attention_mask, document_end = np.zeros((2, len(ids)), bool)
    attention_mask[: len(run.ids)] = True
    document_end[run.ends - 1] = True
    flat_arrays = (
        pa.array(ids, sequence_type.value_type),
        pa.array(attention_mask),
        pa.array(document_end),
    )
    columns = [
        pa.FixedSizeListArray.from_arrays(values, sequence_length)
        for values in flat_arrays
    ]
    doc_ids = to_list_array(
        run.doc_ids,
        row_indices_to_offsets(
            (run.ends - 1) // sequence_length, len(ids) // sequence_length
        ),
    )
    return pa.record_batch([*columns, doc_ids], schema=schema)


def _read_documents(
    location: str, filename: str, start_offset: int
) -> Iterator[pa.RecordBatch]:
    fs, directory = arrow_location(location)
    buffer = _EMPTY_RUN
    with fs.open_input_stream(f"{directory}/{filename}") as file:
        for batch in pa.ipc.open_stream(file):
            ids = batch["input_ids"].flatten().to_numpy().astype(np.int32)
            document_end = (
                batch["document_end"].flatten().to_numpy(zero_copy_only=False)
            )
            buffer = buffer.then(
                _Run(ids, np.flatnonzero(document_end) + 1, batch["doc_ids"].flatten())
            )
            if len(buffer.ends):
                complete_docs, buffer = buffer.split(buffer.ends[-1])
                offsets = np.concatenate([[0], complete_docs.ends])
                columns = (
                    complete_docs.doc_ids,
                    pa.array(start_offset + offsets[:-1]),
                    to_list_array(complete_docs.ids, offsets),
                )
                yield pa.record_batch(
                    list(columns), names=["doc_id", "start", "token_ids"]
                )
                start_offset += len(complete_docs.ids)
