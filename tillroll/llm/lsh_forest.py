"""An LSH forest over MinHash signatures (Bawa, Condie and Ganesan, 2005), stored as sorted rows.

Each tree reads the signature from a different offset. Sorting by those values makes sets with a long
common prefix adjacent, so every subtree is a contiguous range of rows. All trees are sorted in one
range-partitioned shuffle, which spreads even a subtree with a third of all sets across many tasks.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.arrays import get_bytes_and_offsets
from tillroll.operators.joins import lookup_join
from tillroll.operators.ranking import top_per_group
from tillroll.sources.scratch import compact

_VALUE_BYTES = 2
_INITIAL_NEIGHBOURS = 2


@dataclass(frozen=True)
class ForestConfig:
    """LSH forest parameters.

    Sets collide if they share the first `root_depth` values in a tree, called their *root* (the LSH
    bucket). With the defaults, the false negative probability is 5e-6 at similarity 0.75 and 5e-8
    at 0.8. Below a root, a region is split on the next value while it contains more than
    `region_size` sets, down to `max_depth`.
    """

    n_trees: int = 32
    root_depth: int = 4
    max_depth: int = 10
    region_size: int = 8

    def __post_init__(self):
        if not 0 < self.root_depth < self.max_depth <= self.signature_length:
            raise ValueError(
                "expected 0 < root_depth < max_depth <= n_trees * root_depth"
            )

    @property
    def signature_length(self) -> int:
        return self.n_trees * self.root_depth


def build_forest_entries(signatures: DataFrame, forest: ForestConfig) -> DataFrame:
    """Insert each set (`key`, `signature`) into every tree and keep entries that may share a root.

    Each entry has a `root`, `key`, `neighbour`, `depth` (the common prefix length with that
    neighbour) and `crowd` (the number of entries with that root, within the same Arrow batch only).
    """
    root_bytes = forest.root_depth * _VALUE_BYTES
    path_bytes = (forest.max_depth - forest.root_depth) * _VALUE_BYTES
    circular_signature = F.concat("signature", "signature")
    start = F.col("tree") * root_bytes + 1
    entries = signatures.withColumn(
        "tree", F.explode(F.lit(list(range(forest.n_trees))))
    ).select(
        F.xxhash64("tree", F.substring("signature", start, root_bytes)).alias("root"),
        F.substring(circular_signature, start + root_bytes, path_bytes).alias("path"),
        "key",
    )

    def add_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_with_neighbours(batch, forest) for batch in batches if len(batch))

    sorted_entries = entries.repartitionByRange(*entries.columns).sortWithinPartitions(
        *entries.columns
    )
    return sorted_entries.mapInArrow(
        add_neighbours, "root long, key long, neighbour long, depth long, crowd long"
    )


def find_candidate_pairs(entries: DataFrame, forest: ForestConfig) -> DataFrame:
    """Return a few candidate matches per set in the materialized `entries`, as distinct key `pair`s.

    Candidates are the neighbours with the longest common prefixes summed over all trees. Sets in
    large buckets are also paired with the most central set in those buckets, because edited copies
    are more similar to their original than to each other.
    """
    neighbour_scores = (
        entries.filter(F.col("depth") > 0)
        .groupBy("key", "neighbour")
        .agg(F.sum("depth").alias("agreement"))
    )
    sort_order = [F.desc("agreement"), "neighbour"]
    nearest_neighbours = top_per_group(
        neighbour_scores, ["key"], sort_order, _INITIAL_NEIGHBOURS
    )

    large_bucket_entries = entries.filter(F.col("crowd") > forest.region_size)
    # Each set has one root per tree, so the collected lists stay small.
    centrality = large_bucket_entries.groupBy("key").agg(
        F.sum(F.log2("crowd")).alias("centrality"),
        F.collect_list("root").alias("roots"),
    )
    hubs = (
        centrality.withColumn("root", F.explode("roots"))
        .groupBy("root")
        .agg(F.max(F.struct("centrality", "key")).alias("hub"))
    )
    hub_neighbours = (
        lookup_join(
            large_bucket_entries.select("root", "key"), compact(hubs), ["root"], "inner"
        )
        .groupBy("key")
        .agg(F.max("hub")["key"].alias("neighbour"))
    )
    return (
        hub_neighbours.unionByName(nearest_neighbours.select("key", "neighbour"))
        .filter(F.col("key") != F.col("neighbour"))
        .select(F.sort_array(F.array("key", "neighbour")).alias("pair"))
        .distinct()
    )


def _with_neighbours(batch: pa.RecordBatch, forest: ForestConfig) -> pa.RecordBatch:
    """Pair each sorted entry with its region's minimum key, and the minimum with its nearest neighbour.

    A small group has the same minimum key in every tree where it collides, which limits the number
    of distinct pairs.
    """
    roots = batch["root"].to_numpy()
    keys = batch["key"].to_numpy()
    indices = np.arange(len(batch))
    paths = (
        get_bytes_and_offsets(batch["path"].cast(pa.large_binary()))[0]
        .view("<u2")
        .reshape(len(batch), -1)
    )

    def common_prefix_length(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        path_prefix_len = np.logical_and.accumulate(
            paths[left] == paths[right], axis=1
        ).sum(axis=1)
        return np.where(
            roots[left] == roots[right], forest.root_depth + path_prefix_len, 0
        )

    prev_prefix_len = np.concatenate(
        [[0], common_prefix_length(indices[:-1], indices[1:])]
    )
    is_region_start = prev_prefix_len == 0
    bucket_sizes = region_sizes = _region_sizes(is_region_start)
    for depth in range(forest.root_depth, forest.max_depth):
        is_region_start |= (region_sizes > forest.region_size) & (
            prev_prefix_len == depth
        )
        region_sizes = _region_sizes(is_region_start)

    region_ids = np.cumsum(is_region_start) - 1
    min_key_idx = np.lexsort([keys, region_ids])[is_region_start][region_ids]
    nearest_idx = np.where(
        prev_prefix_len >= np.roll(prev_prefix_len, -1), indices - 1, indices + 1
    ).clip(0)
    neighbour_idx = np.where(min_key_idx == indices, nearest_idx, min_key_idx)
    columns = {
        "root": roots,
        "key": keys,
        "neighbour": keys[neighbour_idx],
        "depth": common_prefix_length(indices, neighbour_idx),
        "crowd": bucket_sizes,
    }
    # Always keep the first and last rows, since their roots may continue in another batch.
    return pa.record_batch(columns).filter(
        (bucket_sizes > 1) | (indices == 0) | (indices == indices[-1])
    )


def _region_sizes(is_region_start: np.ndarray) -> np.ndarray:
    region_ids = np.cumsum(is_region_start)
    return np.bincount(region_ids)[region_ids]
