"""Numerical routines for an inverted multi-index (Babenko and Lempitsky, 2012).

Each half of a vector is quantised with its own codebook. A pair of centroids defines a cell, so two codebooks of k
centroids partition the space into k * k cells. A query's distance to a cell is the sum of its two centroid distances.
"""

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_KMEANS_ITERATIONS = 12
_ROWS_PER_MATMUL = 2048


def as_matrix(vectors: pa.Array, dimension: int) -> np.ndarray:
    """Convert vectors to the rows of a float64 matrix, truncating or zero-padding them to ``dimension``."""
    lengths = vectors.value_lengths().to_numpy()
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    if (lengths == dimension).all():
        return values.astype(np.float64).reshape(-1, dimension)
    matrix = np.zeros((len(lengths), max(dimension, lengths.max())))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return np.ascontiguousarray(matrix[:, :dimension])


def _find_nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    half_squared_norms = (centroids**2).sum(axis=1) / 2
    batches = np.array_split(points, len(points) // _ROWS_PER_MATMUL + 1)
    return np.concatenate(
        [(batch @ centroids.T - half_squared_norms).argmax(axis=1) for batch in batches]
    )


def fit_codebooks(sample: np.ndarray, num_centroids: int) -> np.ndarray:
    """Fit a k-means codebook for each half of the vector dimensions. ``sample`` rows must be in random order."""
    codebooks = []
    for points in np.hsplit(sample, 2):
        centroids = np.resize(points, (num_centroids, points.shape[1]))
        for _ in range(_KMEANS_ITERATIONS):
            assignments = _find_nearest_centroids(points, centroids)
            counts = np.bincount(assignments, minlength=num_centroids)[:, None]
            sums = np.column_stack(
                [np.bincount(assignments, column, num_centroids) for column in points.T]
            )
            centroids = np.where(counts > 0, sums / np.maximum(counts, 1), centroids)
        codebooks.append(centroids)
    return np.stack(codebooks)


def assign_cells(vectors: np.ndarray, codebooks: np.ndarray) -> np.ndarray:
    """Return the cell id of each vector."""
    first_codes, second_codes = map(
        _find_nearest_centroids, np.hsplit(vectors, 2), codebooks
    )
    return first_codes * codebooks.shape[1] + second_codes


def compute_subspace_distances(query: np.ndarray, codebooks: np.ndarray) -> np.ndarray:
    """Return the distance (negative inner product) from each half of ``query`` to each centroid in its codebook."""
    return -np.einsum("hkd,hd->hk", codebooks, query.reshape(2, -1))


def iter_nearest_cells(distances: np.ndarray) -> Iterator[int]:
    """Yield cell ids by ascending total distance. The heap holds only the frontier of the visited grid region."""
    num_centroids = distances.shape[1]
    rows, columns = np.argsort(distances, axis=1, kind="stable").tolist()
    row_distances, column_distances = np.sort(distances, axis=1).tolist()
    frontier = [(row_distances[0] + column_distances[0], 0, 0)]
    while frontier:
        _, row, column = heapq.heappop(frontier)
        yield rows[row] * num_centroids + columns[column]
        if column + 1 < num_centroids:
            heapq.heappush(
                frontier,
                (row_distances[row] + column_distances[column + 1], row, column + 1),
            )
        if column == 0 and row + 1 < num_centroids:
            heapq.heappush(
                frontier, (row_distances[row + 1] + column_distances[0], row + 1, 0)
            )


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the top ``k`` scores, breaking ties by lowest id."""
    candidates = np.arange(len(scores))
    if len(scores) > k:
        candidates = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
    return candidates[np.lexsort((ids[candidates], -scores[candidates]))[:k]]
