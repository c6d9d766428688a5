"""Conversation digests for auditing a formatted corpus against its source."""

import hashlib
from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillroll.llm.workers import prepare_workers

_ROWS_PER_BATCH = 10_000
_COUNTS = ("n_turns", "loss_chars", "formatted_chars")
_HASHES = ("turns_sha256", "loss_sha256")
_DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)


def digest_conversations(parts: DataFrame) -> DataFrame:
    """Return the sizes and SHA-256 digests of each conversation's turns and loss text.

    `parts` comes from `read_chat_trees`. Single-part conversations are hashed before the shuffle.
    Only multipart conversations shuffle their text, which is hashed incrementally so that a whole
    conversation never has to fit in memory.
    """
    prepare_workers(parts.sparkSession)

    def hash_if_single_part(texts: Column) -> Column:
        text = F.array_join(texts, "")
        return F.when(F.col("last_part") == 0, F.sha2(text, 256)).otherwise(text)

    def sum_array(values: Column) -> Column:
        return F.aggregate(values, F.lit(0).cast("long"), lambda acc, x: acc + x)

    turn_texts = F.transform(
        "turns", lambda t: F.concat_ws("\n", t["role"], t["text"], F.lit(""))
    )
    return (
        parts.select(
            "conv_id",
            "part",
            "last_part",
            F.size("turns").alias("n_turns"),
            hash_if_single_part(turn_texts).alias("turns_sha256"),
            sum_array(F.transform("turns.loss_text", F.length)).alias("loss_chars"),
            hash_if_single_part(F.col("turns.loss_text")).alias("loss_sha256"),
            sum_array(F.col("turns.formatted_chars")).alias("formatted_chars"),
        )
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
        .mapInArrow(_digest_multipart_conversations, from_arrow_schema(_DIGEST_SCHEMA))
    )


def _digest_multipart_conversations(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    parts = (part for batch in batches for part in batch.to_pylist())
    digests = (
        _digest_parts(conv_parts)
        for _, conv_parts in groupby(parts, itemgetter("conv_id"))
    )
    while batch_rows := list(islice(digests, _ROWS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(batch_rows, _DIGEST_SCHEMA)


def _digest_parts(parts: Iterator[dict]) -> dict:
    result = next(parts)
    if result["last_part"] == 0:
        return result
    hashers = {name: hashlib.sha256(result[name].encode()) for name in _HASHES}
    for part in parts:
        result |= {name: result[name] + part[name] for name in _COUNTS}
        for name, hasher in hashers.items():
            hasher.update(part[name].encode())
    return result | {name: hasher.hexdigest() for name, hasher in hashers.items()}
