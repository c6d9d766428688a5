"""Shared helpers for document tables, which have an integer `doc_id` and a `text` column."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import unique_column_name
from tillroll.operators.joins import shuffled_join

MAX_BROADCAST_KEYS = 2_000_000


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def row_key() -> Column:
    """Return a non-null 64-bit key that distinguishes documents even with null or duplicate ids."""
    return F.xxhash64(F.col("doc_id").cast("long"), text_or_empty())


def hash_sample(df: DataFrame, size: int) -> DataFrame:
    """Sample up to `size` distinct rows with the lowest hashes, independent of partitioning.

    Rows are prefiltered by a hash threshold, since every task would otherwise emit `size` rows.
    """
    normalized_hash = F.xxhash64(*df.columns) / 2.0**64 + 0.5
    candidates = df.filter(normalized_hash <= 2 * size / max(1, df.count()))
    return candidates.distinct().orderBy(normalized_hash).limit(size)


def join_decisions(
    docs: DataFrame, key: Column, decisions: DataFrame, how: str
) -> DataFrame:
    """Join `docs` to `decisions` on `key`.

    `decisions` must be materialized, with a unique, non-null `key` and a few numeric columns. It is
    broadcast if it has at most `MAX_BROADCAST_KEYS` rows, so the documents are not shuffled.
    Otherwise a bit set is broadcast as a prefilter, and only documents that pass it are shuffled.
    """
    key_col = unique_column_name(docs, "_key")
    keyed_docs = docs.withColumn(key_col, key)
    decisions = decisions.withColumnRenamed("key", key_col)
    if decisions.count() <= MAX_BROADCAST_KEYS:
        return keyed_docs.join(F.broadcast(decisions), key_col, how).drop(key_col)
    return shuffled_join(keyed_docs, decisions, [key_col], how, sparse=True).drop(
        key_col
    )
