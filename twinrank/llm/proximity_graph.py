"""Build and search a flat, robustly pruned neighbour graph over one shard of unit vectors.

Pruning and greedy search follow Vamana (Subramanya et al., 2019), vectorised over batches of
nodes or queries. Neighbour matrices hold row indices and are padded with -1.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np

from twinrank.llm.batches import Ragged, concat_ranges

_ROW_BATCH_SIZE = 256
_PAIR_BATCH_SIZE = 1 << 13


def pruned_neighbours(points: np.ndarray, degree: int, alpha: float) -> np.ndarray:
    """Select up to ``degree`` diverse neighbours per point by robust pruning, nearest first.

    Candidates are a point's nearest neighbours plus a few random points for long-range edges. A
    candidate is pruned if a selected neighbour is ``alpha`` times closer to it than the point is.
    """
    n_points = len(points)
    n_nearest = min(2 * degree, n_points)
    random_idx = np.random.default_rng(n_points).integers(
        n_points, size=(n_points, degree // 2)
    )
    neighbours = np.full((n_points, degree), -1)
    for start in range(0, n_points, _ROW_BATCH_SIZE):
        point_idx = np.arange(start, min(start + _ROW_BATCH_SIZE, n_points))
        rows = np.arange(len(point_idx))
        dists = np.maximum(1 - points[point_idx] @ points.T, 0)
        dists[rows, point_idx] = np.inf
        candidates = np.hstack(
            [
                np.argpartition(dists, n_nearest - 1)[:, :n_nearest],
                random_idx[point_idx],
            ]
        )
        candidate_dists = np.take_along_axis(dists, candidates, axis=1)
        vectors = points[candidates]
        for slot in range(degree):
            nearest = candidate_dists.argmin(axis=1)
            selected = np.where(
                np.isfinite(candidate_dists[rows, nearest]),
                candidates[rows, nearest],
                -1,
            )
            neighbours[point_idx, slot] = selected
            # Cosine distance is half the squared Euclidean distance, so alpha is squared.
            dists_to_selected = 1 - np.einsum(
                "ijk,ik->ij", vectors, vectors[rows, nearest]
            )
            candidate_dists[
                (alpha**2 * dists_to_selected <= candidate_dists)
                | (candidates == selected[:, None])
            ] = np.inf
    return neighbours


def paired_cosines(
    left: np.ndarray, right: np.ndarray, a: np.ndarray, b: np.ndarray
) -> np.ndarray:
    """Compute cosine similarity for unit vector pairs ``left[a], right[b]`` in bounded memory."""
    cosines = np.empty(len(a), left.dtype)
    for start in range(0, len(a), _PAIR_BATCH_SIZE):
        batch = slice(start, start + _PAIR_BATCH_SIZE)
        cosines[batch] = np.einsum("ij,ij->i", left[a[batch]], right[b[batch]])
    return cosines


@dataclass(frozen=True)
class ProximityGraph:
    """Unit vectors, their full ``neighbours`` lists, and top-ranked ``routes`` for beam search."""

    points: np.ndarray
    neighbours: Ragged
    routes: np.ndarray

    @classmethod
    def of_edges(
        cls, points: np.ndarray, sources: np.ndarray, targets: np.ndarray, n_routes: int
    ) -> Self:
        """Build a graph from edges ordered best first, adding their reverse edges.

        After pruning, duplicates of a vector have an edge only to that vector, so its full list
        of reverse edges is needed to reach them all.
        """
        size = len(points)
        edges = np.column_stack(
            [sources * size + targets, targets * size + sources]
        ).ravel()
        edges = edges[np.sort(np.unique(edges, return_index=True)[1])]
        source, target = np.divmod(
            edges[np.argsort(edges // size, kind="stable")], size
        )
        neighbours = Ragged.of_sizes(target, np.bincount(source, minlength=size))
        slot = concat_ranges(0, neighbours.sizes)
        routes = np.full((size, n_routes), -1, np.int32)
        routes[source[slot < n_routes], slot[slot < n_routes]] = target[slot < n_routes]
        return cls(points, neighbours, routes)

    def range_search(
        self,
        queries: np.ndarray,
        self_idx: np.ndarray,
        min_cosine: float,
        beam_width: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and point indices of pairs found with cosine at least ``min_cosine``.

        Greedy beam search starts from the medoid, and also from the query's own point where
        ``self_idx`` is not -1. The search then expands breadth-first from every point in range,
        so the number of results is not limited by ``beam_width``.
        """
        # The -1 padding in routes indexes an extra sentinel column, which is marked as visited.
        visited = np.zeros((len(queries), len(self.points) + 1), bool)
        visited[:, -1] = True
        in_range = np.zeros_like(visited)

        def visit(query: np.ndarray, points: np.ndarray) -> np.ndarray:
            """Visit each query's row of points and return cosines, or -inf if already visited."""
            row, slot = np.nonzero(~visited[query[:, None], points])
            query_idx = query[row]
            point_idx = points[row, slot]
            cosines = np.full(points.shape, -np.inf, queries.dtype)
            cosines[row, slot] = scores = paired_cosines(
                queries, self.points, query_idx, point_idx
            )
            visited[query_idx, point_idx], in_range[query_idx, point_idx] = (
                True,
                scores >= min_cosine,
            )
            return cosines

        active_queries = np.arange(len(queries))
        beam = np.full((len(queries), beam_width), -1)
        beam[:, 0], beam[:, 1] = (
            np.argmax(self.points @ self.points.mean(axis=0)),
            self_idx,
        )
        beam_cosines = visit(active_queries, beam)
        unexpanded = np.isfinite(beam_cosines)
        while len(active_queries):
            rows, slot = np.arange(len(active_queries)), np.where(
                unexpanded, beam_cosines, -9
            ).argmax(axis=1)
            unexpanded[rows, slot] = False
            candidates = self.routes[beam[rows, slot]]
            cosines = visit(active_queries, candidates)
            top_idx = np.argpartition(
                -np.hstack([beam_cosines, cosines]), beam_width - 1
            )[:, :beam_width]
            beam, beam_cosines, unexpanded = (
                np.take_along_axis(np.hstack(pair), top_idx, axis=1)
                for pair in (
                    (beam, candidates),
                    (beam_cosines, cosines),
                    (unexpanded, cosines > -np.inf),
                )
            )
            is_active = unexpanded.any(axis=1)
            active_queries, beam = active_queries[is_active], beam[is_active]
            beam_cosines, unexpanded = beam_cosines[is_active], unexpanded[is_active]

        query, point = np.nonzero(in_range)
        while len(query):
            reached = np.zeros_like(visited)
            for start in range(0, len(query), _PAIR_BATCH_SIZE):
                batch = slice(start, start + _PAIR_BATCH_SIZE)
                neighbours = self.neighbours.take(point[batch])
                reached[
                    np.repeat(query[batch], neighbours.sizes), neighbours.values
                ] = True
            query, point = np.nonzero(reached & ~visited)
            is_match = visit(query, point[:, None])[:, 0] >= min_cosine
            query, point = query[is_match], point[is_match]
        return np.nonzero(in_range)
