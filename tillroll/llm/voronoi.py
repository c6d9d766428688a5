"""Voronoi partitioning of integer vectors, per-cell inner product bounds, and exact scoring."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tillroll.llm.arrays import flatten_list_array

NO_SCORE = np.iinfo(np.int64).min
_MAX_SCORE = np.iinfo(np.int64).max
_LLOYD_ITERATIONS = 4
# Relative tolerance used to relax the bounds; far larger than any rounding error.
_TOLERANCE = 1e-9


def as_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Convert vectors to a matrix with one row per vector, zero-padded to `dim` columns."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    values, offsets = flatten_list_array(vectors)
    matrix = np.zeros((len(vectors), dim), np.int64)
    matrix[np.arange(dim) < np.diff(offsets)[:, None]] = values.to_numpy()
    return matrix


def row_norms(matrix: np.ndarray) -> np.ndarray:
    return np.linalg.norm(matrix.astype(float), axis=1)


class Scorer:
    """Computes exact inner products against a fixed set of rows, saturating on int64 overflow."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray):
        self.ids, self._rows = ids, rows
        self._columns = rows.astype(float).T
        self._lengths = row_norms(rows)

    def __call__(self, query_ids: np.ndarray, queries: np.ndarray) -> np.ndarray:
        """Return one row of scores per query, with `NO_SCORE` where the row and query ids match."""
        # Doubles are exact as long as no partial sum can exceed 2**53.
        norms = row_norms(queries)
        products = queries.astype(float) @ self._columns
        scores = products.clip(-(2**53), 2**53, out=products).astype(np.int64)
        for query_index in np.flatnonzero(norms * self._lengths.max() >= 2**52):
            may_lose_precision = norms[query_index] * self._lengths >= 2**52
            exact_scores = self._rows[may_lose_precision].astype(object) @ queries[
                query_index
            ].astype(object)
            scores[query_index, may_lose_precision] = exact_scores.clip(
                -_MAX_SCORE, _MAX_SCORE
            )
        scores[query_ids[:, None] == self.ids] = NO_SCORE
        return scores


def nearest_pivots(matrix: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.argmin(
        (pivots**2).sum(axis=1) - 2 * matrix.astype(float) @ pivots.T, axis=1
    )


def choose_pivots(sample: np.ndarray, n_pivots: int) -> np.ndarray:
    """Fit up to `n_pivots` k-means centroids to a shuffled sample.

    The centroids are returned in greedy nearest-neighbour order.
    """
    pivots = sample[:n_pivots].astype(float)
    for _ in range(_LLOYD_ITERATIONS):
        cells = nearest_pivots(sample, pivots)
        pivots = np.array(
            [sample[cells == cell].mean(axis=0) for cell in np.unique(cells)]
        )
    for i in range(1, len(pivots)):
        nearest = i + row_norms(pivots[i:] - pivots[i - 1]).argmin()
        pivots[[i, nearest]] = pivots[[nearest, i]]
    return pivots


@dataclass(frozen=True)
class CellSummaries:
    """Each cell's pivot, radius and maximum norm, plus sample rows (`witnesses`) from all cells."""

    pivots: np.ndarray
    radii: np.ndarray
    longest: np.ndarray
    witnesses: Scorer

    def least_distances(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> np.ndarray:
        """Return, per query and cell, a lower bound on a top-`k` row's distance from the pivot.

        The k-th highest score among `witnesses` is a lower bound on the top-k scores. By
        Cauchy-Schwarz, a row at distance d from the pivot p scores at most q.p + |q| d. Infinity
        means the entire cell can be pruned.
        """
        if len(self.witnesses.ids) < k:
            return np.zeros((len(queries), len(self.pivots)))
        kth_scores = np.partition(self.witnesses(query_ids, queries), -k, axis=1)[
            :, [-k]
        ]
        norms = np.maximum(row_norms(queries), 1)[:, None]
        error_margin = _TOLERANCE * norms * (self.longest + self.radii + 1)
        score_thresholds = (
            np.where(kth_scores <= -_MAX_SCORE, -np.inf, kth_scores) - error_margin
        )
        distances = (score_thresholds - queries.astype(float) @ self.pivots.T) / norms
        can_prune = (distances > self.radii) | (norms * self.longest < score_thresholds)
        return np.where(can_prune, np.inf, distances)
