"""NumPy matrix operations on a block of vectors, for use inside Spark tasks.

Spark has no built-in vector distance, and its higher-order array functions are interpreted one
element at a time. A single matrix multiplication per block is orders of magnitude faster.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from twinrank.functions.scoring import SCORE_SCALE
from twinrank.functions.vectors import COSINE

_MAX_MATRIX_CELLS = 1 << 20
_PAIR_BATCH_SIZE = 128
_EPSILON = 1e-300
_TIE_MARGIN = 2 / SCORE_SCALE
# Conservative bound on the relative rounding error of a double-precision dot product.
_PRODUCT_ERROR = 1e-12


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length Arrow lists to a float64 matrix with one row per list."""
    values = pc.list_flatten(vectors).to_numpy(zero_copy_only=False).astype(np.float64)
    return values.reshape(len(vectors), -1 if len(vectors) else 0)


def extract_valid_vectors(
    vectors: pa.Array | pa.ChunkedArray, dims: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of the valid vectors and a matrix of those vectors."""
    rows = np.flatnonzero(pc.list_value_length(vectors).fill_null(0).to_numpy() == dims)
    candidates = vectors if len(rows) == len(vectors) else vectors.take(rows)
    matrix = (
        pc.list_flatten(candidates)
        .to_numpy(zero_copy_only=False)
        .reshape(len(rows), dims)
    )
    max_abs = np.abs(matrix).max(axis=1, initial=0)
    is_valid = np.isfinite(max_abs) & (max_abs > 0)
    return rows[is_valid], matrix[is_valid].astype(np.float64, copy=False)


def as_lists(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def group_by_key(keys: np.ndarray, values: np.ndarray) -> dict[int, np.ndarray]:
    """Group values by key, preserving input order within each group."""
    order = np.argsort(keys, kind="stable")
    unique_keys, starts = np.unique(keys[order], return_index=True)
    return dict(zip(unique_keys.tolist(), np.split(values[order], starts[1:])))


def paired_distances(left: np.ndarray, right: np.ndarray, metric: str) -> np.ndarray:
    """Compute the distance between corresponding rows of ``left`` and ``right``."""
    if metric == COSINE:
        return 1 - np.einsum("ij,ij->i", left, right) / (_norms(left) * _norms(right))
    return _norms(left - right)


def row_slices(n_rows: int, n_columns: int) -> list[slice]:
    """Split rows into slices that limit each distance matrix to a few megabytes."""
    step = max(1, _MAX_MATRIX_CELLS // max(1, n_columns))
    return [slice(start, start + step) for start in range(0, n_rows, step)]


class VectorBlock:
    """A block of valid vectors and their ids for exact nearest-neighbour search by one metric."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, metric: str):
        self.ids = ids
        self.vectors = vectors
        self.metric = metric
        self.norms = _norms(vectors)

    def nearest(
        self,
        queries: np.ndarray,
        k: int,
        allowed: np.ndarray | None = None,
        max_distance: np.ndarray | float = np.inf,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the distances and block row indices of each query's ``k`` nearest neighbours.

        Distances are rounded to nine decimals and ties are broken by lowest id. Pairs excluded by
        the ``allowed`` mask or exceeding a query's ``max_distance`` by more than a small tolerance
        are skipped. Unfilled result slots have infinite distance.
        """
        query_idx, row_idx = self._contenders(queries, k, allowed, max_distance)
        if len(row_idx) > 4 * k * len(queries):
            pair_distances = self._distances_once_per_copy(queries, query_idx, row_idx)
        else:
            pair_distances = self._distances(queries, query_idx, row_idx)
        order = np.lexsort((self.ids[row_idx], pair_distances, query_idx))
        rank = np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx)
        order, rank = order[rank < k], rank[rank < k]

        distances = np.full((len(queries), k), np.inf)
        rows = np.zeros((len(queries), k), np.int64)
        distances[query_idx[order], rank] = pair_distances[order]
        rows[query_idx[order], rank] = row_idx[order]
        return distances, rows

    def _contenders(
        self,
        queries: np.ndarray,
        k: int,
        allowed: np.ndarray | None,
        max_distance: np.ndarray | float,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Select candidate pairs with one matrix product, allowing for rounding error and ties."""
        query_norms = _norms(queries)
        cost = self._costs(queries, query_norms)
        if allowed is not None:
            cost[~allowed] = np.inf
        kth = min(k, len(self.ids)) - 1
        kth_cost = (
            cost.min(axis=1) if kth == 0 else np.partition(cost, kth, axis=1)[:, kth]
        )

        if self.metric == COSINE:
            threshold = np.minimum(kth_cost, max_distance - 1) + _TIE_MARGIN
        else:
            radius = np.minimum(
                np.sqrt(np.maximum(kth_cost + query_norms**2, 0)), max_distance
            )
            error_bound = _PRODUCT_ERROR * (query_norms + radius) ** 2
            threshold = (radius + _TIE_MARGIN) ** 2 - query_norms**2 + error_bound
        threshold = np.minimum(threshold, np.finfo(np.float64).max)
        return np.divmod(np.flatnonzero(cost <= threshold[:, None]), len(self.ids))

    def _costs(self, queries: np.ndarray, query_norms: np.ndarray) -> np.ndarray:
        """Compute negative cosine similarity, or squared distance minus the squared query norm."""
        if self.metric == COSINE:
            cost = (
                queries / -np.maximum(query_norms, _EPSILON)[:, None]
            ) @ self.vectors.T
            cost /= np.maximum(self.norms, _EPSILON)
            # A truncated vector may be all zeros, in which case cosine similarity is undefined.
            cost[query_norms == 0] = np.inf
            cost[:, self.norms == 0] = np.inf
        else:
            cost = (queries * -2) @ self.vectors.T
            cost += self.norms**2
        return cost

    def _distances(
        self, queries: np.ndarray, query_idx: np.ndarray, row_idx: np.ndarray
    ) -> np.ndarray:
        """Compute each pair's distance directly so that identical vectors always tie exactly."""
        distances = np.empty(len(row_idx))
        for start in range(0, len(row_idx), _PAIR_BATCH_SIZE):
            batch = slice(start, start + _PAIR_BATCH_SIZE)
            left = queries[query_idx[batch]]
            right = self.vectors[row_idx[batch]]
            distances[batch] = paired_distances(left, right, self.metric)
        return np.floor(distances * SCORE_SCALE + 0.5) / SCORE_SCALE

    def _distances_once_per_copy(
        self, queries: np.ndarray, query_idx: np.ndarray, row_idx: np.ndarray
    ) -> np.ndarray:
        """Deduplicate vectors before calling ``_distances``, for heavily duplicated candidates."""
        first_seen: dict[bytes, int] = {}
        canonical_idx = np.arange(len(self.ids))
        for index in np.unique(row_idx):
            canonical_idx[index] = first_seen.setdefault(
                self.vectors[index].tobytes(), index
            )
        pairs, inverse = np.unique(
            query_idx * len(self.ids) + canonical_idx[row_idx], return_inverse=True
        )
        return self._distances(queries, *np.divmod(pairs, len(self.ids)))[inverse]


class TopKAccumulator:
    """Accumulate the ``k`` nearest neighbours of each query across blocks."""

    def __init__(self, n_queries: int, k: int):
        self.k = k
        self.distances = np.full((n_queries, k), np.inf)
        self.ids = np.zeros((n_queries, k), np.int64)
        self.labels = np.zeros((n_queries, k), np.int64)

    def offer(
        self,
        block: VectorBlock,
        label: int,
        query_idx: np.ndarray,
        queries: np.ndarray,
        allowed: np.ndarray | None,
    ) -> None:
        """Merge a block's nearest rows, tagged with ``label``, into the given queries' top k."""
        distances, rows = block.nearest(
            queries, self.k, allowed, self.distances[query_idx, -1]
        )
        has_match = np.isfinite(distances[:, 0])
        query_idx, distances, rows = (
            query_idx[has_match],
            distances[has_match],
            rows[has_match],
        )
        current = (self.distances, self.ids, self.labels)
        candidates = (distances, block.ids[rows], np.full_like(rows, label))
        combined = [
            np.hstack([old[query_idx], new]) for old, new in zip(current, candidates)
        ]
        top_k_idx = np.lexsort((combined[1], combined[0]))[:, : self.k]
        for column, values in zip(current, combined):
            column[query_idx] = np.take_along_axis(values, top_k_idx, axis=1)

    def entries(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return the query index, id, label and distance of every filled result slot."""
        filled = np.nonzero(np.isfinite(self.distances))
        return filled[0], self.ids[filled], self.labels[filled], self.distances[filled]


def _norms(matrix: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("ij,ij->i", matrix, matrix))
