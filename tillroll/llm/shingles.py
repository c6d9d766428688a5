"""Word shingling, MinHash signatures, and exact Jaccard comparison of small groups of sets."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillroll.llm import arrays

_COLUMNS_PER_BATCH = 2048


def iter_shingle_sets(texts: pa.Array, n_words: int) -> Iterator[np.ndarray]:
    """Yield the sorted 64-bit hashes of each text's distinct shingles of `n_words` words.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text shorter than `n_words` words
    forms a single shingle, and a text without words has none.
    """
    for text_slice in arrays.iter_text_slices(texts):
        words = arrays.split_words(pc.ascii_lower(text_slice))
        word_hashes = arrays.hash_strings(words.distinct)[words.codes]
        hashes = word_hashes.copy()
        for shift in range(1, n_words):
            extended = arrays.extend_hashes(hashes[:-shift], word_hashes[shift:])
            np.copyto(
                hashes[:-shift],
                extended,
                where=words.owners[shift:] == words.owners[:-shift],
            )
        offsets = arrays.row_indices_to_offsets(words.owners, len(text_slice)).tolist()
        for start, end in zip(offsets, offsets[1:]):
            shingles = np.sort(
                hashes[start:end][: max(1, end - start - n_words + 1)].view(np.int64)
            )
            yield np.concatenate(
                [shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]]
            )


class MinHasher:
    """Computes MinHash signatures of `length` 16-bit values.

    The probability that two sets match at a given position is their Jaccard similarity.
    """

    def __init__(self, length: int):
        self._multipliers = (
            np.random.default_rng(0).integers(0, 2**32, length, np.uint32) | 1
        )

    def __call__(self, shingles: np.ndarray) -> bytes:
        values = shingles.astype(np.uint32) | 1
        min_hashes = np.full_like(self._multipliers, 2**32 - 1)
        for start in range(0, len(values), _COLUMNS_PER_BATCH):
            permuted = (
                self._multipliers[:, None] * values[start : start + _COLUMNS_PER_BATCH]
            )
            np.minimum(min_hashes, permuted.min(axis=1), out=min_hashes)
        # The high bits of a minimum are mostly zero, so rehash it before truncating to 16 bits.
        return ((min_hashes * self._multipliers) >> 16).astype("<u2").tobytes()


def find_spanning_links(
    labels: np.ndarray, sets: Sequence[np.ndarray], min_percent: int
) -> set[tuple[int, int]]:
    """Return label pairs that span each connected component of the similarity graph.

    Two sets are adjacent if their Jaccard similarity is at least `min_percent` percent.
    """
    sizes = np.array([len(shingles) for shingles in sets])
    intersections = _intersection_sizes(labels, sets, sizes)
    adjacency = 100 * intersections >= min_percent * (
        sizes[:, None] + sizes - intersections
    )
    np.fill_diagonal(adjacency, True)
    roots = np.arange(len(sets))
    while (
        (new_roots := np.where(adjacency, roots, len(sets)).min(axis=1)) != roots
    ).any():
        roots = new_roots[new_roots]
    return {
        pair
        for pair in zip(labels.tolist(), labels[roots].tolist())
        if pair[0] != pair[1]
    }


def _intersection_sizes(
    labels: np.ndarray, sets: Sequence[np.ndarray], sizes: np.ndarray
) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes, exact for sets with different labels."""
    values = np.concatenate(sets)
    order = np.argsort(values, kind="stable")
    values = values[order]
    set_indices = np.repeat(np.arange(len(sets)), sizes)[order]
    starts = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]]))
    counts = np.diff(starts, append=len(values))
    set_labels = labels[set_indices]
    is_multi_label = np.minimum.reduceat(set_labels, starts) != np.maximum.reduceat(
        set_labels, starts
    )
    n_columns = int(is_multi_label.sum())
    rows = set_indices[np.repeat(is_multi_label, counts)]
    columns = np.repeat(np.arange(n_columns), counts[is_multi_label])

    intersections = np.zeros((len(sets), len(sets)), np.int64)
    for offset in range(0, n_columns, _COLUMNS_PER_BATCH):
        batch_slice = slice(
            *np.searchsorted(columns, [offset, offset + _COLUMNS_PER_BATCH])
        )
        incidence = np.zeros(
            (len(sets), min(_COLUMNS_PER_BATCH, n_columns - offset)), np.float32
        )
        incidence[rows[batch_slice], columns[batch_slice] - offset] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    return intersections
