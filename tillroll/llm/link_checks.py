"""Verify near-duplicate links against full shingle sets, in tiles of bounded size.

Throughout this module, `texts` is a materialized table of `key`, `text` and `n_shingles` with one
row per key. Links are (`source`, `target`) rows.
"""

import itertools
from collections.abc import Iterator
from dataclasses import dataclass
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.private_shingles import count_private_shingles
from tillroll.llm.shingles import iter_shingle_sets, find_spanning_links
from tillroll.operators.joins import lookup_join
from tillroll.sources.scratch import compact

# Target block size in shingles, or in sets when the sets are small.
BLOCK_SHINGLES = 256_000
_SETS_PER_BLOCK = 64


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size (`n_words`) and minimum Jaccard similarity (`min_percent`) for linking texts."""

    n_words: int = 5
    min_percent: int = 75

    def shingles(self, text_col: str) -> Column:
        @F.arrow_udf("array<bigint>")
        def hash_shingles(texts: pa.Array) -> pa.Array:
            return pa.array(
                list(iter_shingle_sets(texts, self.n_words)), pa.list_(pa.int64())
            )

        return hash_shingles(text_col)


def verify_candidate_pairs(
    pairs: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return a link for each candidate `pair` of keys that meets the similarity threshold."""
    endpoints = pairs.select(
        F.xxhash64("pair").alias("tile"), F.explode("pair").alias("key")
    )
    return _verify_tiles(endpoints.withColumn("label", F.col("key")), texts, similarity)


def find_remaining_links(
    labelled_entries: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    block_shingles: int,
) -> DataFrame:
    """Find enough links between labels to connect all similar sets that share a root.

    `labelled_entries` must be materialized, with each entry's `root`, `key` and current component
    `label`. Roots with a single label are skipped. The rest are pooled by their most frequent label,
    the `anchor`, so sets that collide in many trees are compared only once. A small pool forms one
    tile. A large pool is pruned of sets that provably have no link, then split into tiles.
    """
    multi_label_roots = (
        labelled_entries.groupBy("root", "label")
        .count()
        .groupBy("root")
        .agg(
            F.count("*").alias("labels"),
            F.max(F.struct("count", "label")).label.alias("anchor"),
        )
        .filter(F.col("labels") > 1)
    )
    members = compact(
        lookup_join(labelled_entries, compact(multi_label_roots), ["root"], "inner")
        .select("anchor", "key", "label")
        .distinct()
        .join(texts.select("key", "n_shingles"), "key")
        .withColumn("load", F.col("n_shingles") / block_shingles)
        .withColumn("load", F.greatest("load", F.lit(1 / _SETS_PER_BLOCK)))
    )
    large_pools = compact(
        members.groupBy("anchor")
        .agg(
            F.sum("load").alias("blocks"),
            F.min("n_shingles").alias("smallest"),
            F.ceil(F.sum("n_shingles") / block_shingles).alias("buckets"),
        )
        .filter(F.col("blocks") > 2)
    )
    single_tile_cols = [F.col("anchor").alias("tile"), "key", "label"]
    if large_pools.isEmpty():
        return _verify_tiles(members.select(single_tile_cols), texts, similarity)
    members = lookup_join(members, large_pools, ["anchor"])
    is_large = F.col("blocks").isNotNull()
    candidates = _prune_isolated_sets(
        members.filter(is_large), texts, similarity, block_shingles
    )
    tiles = _assign_tiles(compact(candidates))
    return _verify_tiles(
        tiles.union(members.filter(~is_large).select(single_tile_cols)),
        texts,
        similarity,
    )


def _prune_isolated_sets(
    members: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    block_shingles: int,
) -> DataFrame:
    """Drop sets that share too few shingles with all other labels in their pool combined.

    Runs in linear time. It avoids comparing texts that collide only on a common passage, and
    comparing heavily edited copies with every member of a large group they narrowly fail to match.
    """
    with_texts = members.join(texts.select("key", "text"), "key")
    private_counts = count_private_shingles(
        with_texts, similarity.n_words, block_shingles
    )
    with_counts = members.join(private_counts, ["anchor", "key"], "left")
    size = F.col("n_shingles")
    min_percent = similarity.min_percent
    max_intersection = size - F.coalesce("n_private", F.lit(0))
    min_union = F.greatest(size, size + F.col("smallest") - max_intersection)
    return with_counts.filter(100 * max_intersection >= min_percent * min_union).select(
        "anchor", "key", "label", "load"
    )


def _assign_tiles(members: DataFrame) -> DataFrame:
    """Split each pool into blocks, with one tile per block pair unless both are in the anchor group."""
    in_anchor_group = F.col("label") == F.col("anchor")
    block_counts = members.groupBy("anchor").agg(
        F.ceil(F.sum(F.when(in_anchor_group, 0).otherwise(F.col("load")))).alias(
            "outer"
        ),
        F.ceil(F.sum(F.when(in_anchor_group, F.col("load")).otherwise(0))).alias(
            "inner"
        ),
    )
    n_outer, n_inner = F.col("outer"), F.col("inner")
    block = F.when(in_anchor_group, n_outer + F.pmod("key", n_inner)).otherwise(
        F.pmod("key", n_outer)
    )
    n_paired_blocks = F.when(in_anchor_group, n_outer).otherwise(n_outer + n_inner)
    return (
        lookup_join(
            members, compact(block_counts.filter(n_outer > 0)), ["anchor"], "inner"
        )
        .withColumn("other", F.explode(F.sequence(F.lit(0), n_paired_blocks - 1)))
        .select(
            F.xxhash64(
                "anchor", F.least(block, "other"), F.greatest(block, "other")
            ).alias("tile"),
            "key",
            "label",
        )
    )


def _verify_tiles(
    tiles: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compare the sets (`key`, `label`) within each `tile` and link the labels of similar sets."""

    def verify_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = itertools.chain.from_iterable(
            zip(
                batch["tile"].to_pylist(),
                batch["label"].to_pylist(),
                iter_shingle_sets(batch["text"], similarity.n_words),
            )
            for batch in batches
        )
        tile_columns = (
            zip(*members) for _, members in itertools.groupby(rows, itemgetter(0))
        )
        links = itertools.chain.from_iterable(
            find_spanning_links(np.array(labels), shingle_sets, similarity.min_percent)
            for _, labels, shingle_sets in tile_columns
        )
        while link_batch := list(itertools.islice(links, 10_000)):
            yield pa.record_batch(
                list(np.array(link_batch).T), names=["source", "target"]
            )

    return (
        lookup_join(compact(tiles), texts.select("key", "text"), ["key"], "inner")
        .select("tile", "label", "text")
        .repartitionByRange("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(verify_partition, "source bigint, target bigint")
    )
