"""Count each set's private shingles: those not shared with a differently labelled set in its pool.

Each task pre-aggregates its sets block by block, so a frequently repeated shingle is shuffled only
once or twice per block. Each shuffled row packs one block's pairs for one hash bucket. Summary rows
hold (shingle, label) pairs. Candidate rows, marked by `is_claim`, hold (shingle, set key) pairs for
the shingles that are private within the block.
"""

import itertools
from collections.abc import Iterable, Iterator
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm import arrays
from tillroll.llm.shingles import iter_shingle_sets

_GROUP_KEYS = ["anchor", "bucket", "is_claim"]


def count_private_shingles(
    members: DataFrame, n_words: int, shingles_per_block: int
) -> DataFrame:
    """Return the exact count `n_private` per `anchor` and `key`, omitting zero counts.

    `members` has a `key`, `label` and `text` per set of each pool, with the pool's `anchor` and its
    number of `buckets`. Sets whose label is the anchor are used for comparison but not counted.
    """
    metadata_cols = ["anchor", "buckets", "key", "label"]

    def pre_aggregate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = itertools.chain.from_iterable(
            zip(
                *batch.select(metadata_cols).to_pydict().values(),
                iter_shingle_sets(batch["text"], n_words)
            )
            for batch in batches
        )
        for (anchor, n_buckets), pool in itertools.groupby(rows, itemgetter(0, 1)):
            for *_, keys, labels, sets in _iter_blocks(pool, shingles_per_block):
                shingles = np.concatenate(sets)
                keys, labels = np.repeat([keys, labels], list(map(len, sets)), axis=1)
                min_pairs, shared_pairs = _min_max_labels(
                    np.column_stack([shingles, labels])
                )
                is_candidate = (labels != anchor) & _not_in_sorted(
                    shingles, shared_pairs[:, 0]
                )
                yield _partition_by_bucket(
                    np.vstack([min_pairs, shared_pairs]),
                    anchor,
                    n_buckets,
                    is_claim=False,
                )
                if is_candidate.any():
                    candidates = np.column_stack(
                        [shingles[is_candidate], keys[is_candidate]]
                    )
                    yield _partition_by_bucket(
                        candidates, anchor, n_buckets, is_claim=True
                    )

    def count_per_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            (*group_key, pairs.values.to_numpy().reshape(-1, 2))
            for batch in batches
            for *group_key, pairs in zip(
                *batch.select(_GROUP_KEYS).to_pydict().values(), batch["pairs"]
            )
        )
        # A bucket's summary rows sort first. Stream its candidates, as a large group may have many.
        for (anchor, _, is_claim), group_rows in itertools.groupby(
            rows, itemgetter(0, 1, 2)
        ):
            if not is_claim:
                _, shared_pairs = _min_max_labels(
                    np.vstack([pairs for *_, pairs in group_rows])
                )
                continue
            for *_, candidates in _iter_blocks(group_rows, shingles_per_block):
                shingles, keys = np.vstack(candidates).T
                confirmed_keys = keys[_not_in_sorted(shingles, shared_pairs[:, 0])]
                keys, counts = np.unique(confirmed_keys, return_counts=True)
                anchors = np.full(len(keys), anchor)
                yield pa.record_batch(
                    {"anchor": anchors, "key": keys, "n_private": counts}
                )

    return (
        members.select(*metadata_cols, "text")
        .sortWithinPartitions("anchor")
        .mapInArrow(
            pre_aggregate,
            "anchor bigint, bucket bigint, is_claim boolean, pairs array<bigint>",
        )
        .repartition("anchor", "bucket")
        .sortWithinPartitions(*_GROUP_KEYS)
        .mapInArrow(count_per_bucket, "anchor bigint, key bigint, n_private bigint")
        .groupBy("anchor", "key")
        .agg(F.sum("n_private").alias("n_private"))
    )


def _iter_blocks(rows: Iterable[tuple], block_size: int) -> Iterator[list[tuple]]:
    """Batch rows into columnar blocks with about `block_size` total elements in the last column."""
    block, n_elements = [], 0
    for row in rows:
        block.append(row)
        n_elements += len(row[-1])
        if n_elements >= block_size:
            yield list(zip(*block))
            block, n_elements = [], 0
    if block:
        yield list(zip(*block))


def _min_max_labels(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum label of each shingle, and the maximum for shingles with multiple labels.

    Both results are (shingle, label) rows from `pairs`, sorted by shingle.
    """
    shingles, labels = pairs[np.argsort(pairs[:, 0])].T
    distinct, starts = np.unique(shingles, return_index=True)
    low = np.minimum.reduceat(labels, starts)
    high = np.maximum.reduceat(labels, starts)
    return (
        np.column_stack([distinct, low]),
        np.column_stack([distinct, high])[low != high],
    )


def _not_in_sorted(values: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    return np.searchsorted(sorted_values, values) == np.searchsorted(
        sorted_values, values, "right"
    )


def _partition_by_bucket(
    pairs: np.ndarray, anchor: int, n_buckets: int, is_claim: bool
) -> pa.RecordBatch:
    """Partition `pairs` by shingle hash, returning one row per non-empty bucket."""
    bucket_ids = pairs[:, 0] % n_buckets
    nonempty_buckets, sizes = np.unique(bucket_ids, return_counts=True)
    columns = {
        "anchor": np.full(len(nonempty_buckets), anchor),
        "bucket": nonempty_buckets,
        "is_claim": np.full(len(nonempty_buckets), is_claim),
        "pairs": arrays.to_list_array(
            pairs[np.argsort(bucket_ids)].ravel(), 2 * np.cumsum([0, *sizes])
        ),
    }
    return pa.record_batch(columns)
