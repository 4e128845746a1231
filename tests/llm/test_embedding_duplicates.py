"""Tests for embedding deduplication against a brute-force all-pairs comparison."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import reference_connected_components
from tests.support import make_df, rows
from twinrank.llm.embedding_duplicates import GraphSettings, find_embedding_duplicates
from twinrank.llm.proximity_graph import ProximityGraph, pruned_neighbours
from twinrank.llm.vector_shards import HOME, VISITOR, assign_overlapping_shards

SCHEMA = "vec_id bigint, embedding array<float>, label int"


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def build_graph(points: np.ndarray) -> ProximityGraph:
    neighbours = pruned_neighbours(points, 16, 1.2)
    rank, source = np.nonzero(neighbours.T >= 0)
    return ProximityGraph.of_edges(points, source, neighbours[source, rank], 32)


def make_vectors_with_duplicates(dims: int) -> np.ndarray:
    """Generate random vectors, near-threshold neighbours, a dense cluster and exact duplicates."""
    normal = np.random.default_rng(0).normal
    base = normal(size=(500, dims))
    neighbours = base[:300] + 0.35 * normal(size=(300, dims))
    cluster = base[-1] + 0.08 * normal(size=(400, dims))
    return np.vstack([base, neighbours, cluster, base[[0] * 30]]).astype(np.float32)


@pytest.mark.parametrize("shard_size", [256, 2048])
def test_links_closely_match_brute_force(spark, shard_size):
    vectors = make_vectors_with_duplicates(32)
    labels = (np.arange(len(vectors)) % 10 == 0).astype(int)
    df = make_df(
        spark, SCHEMA, zip(range(len(vectors)), vectors.tolist(), labels.tolist())
    )
    actual = rows(
        find_embedding_duplicates(
            df.repartition(3), GraphSettings(shard_size=shard_size)
        )
    )
    ids, n_links, components, is_kept, recall = map(np.array, zip(*actual))

    normed = l2_normalize(vectors.astype(float))
    adjacency = (
        (normed @ normed.T >= 0.93)
        & (labels[:, None] == labels)
        & (ids[:, None] != ids)
    )
    roots = np.array(
        list(reference_connected_components(ids, zip(*np.nonzero(adjacency))).values())
    )
    assert (n_links <= adjacency.sum(axis=1)).all() and n_links.sum() % 2 == 0
    assert (n_links == adjacency.sum(axis=1)).mean() >= 0.97
    assert (roots[components] == roots).all() and (components == roots).mean() >= 0.98
    assert (is_kept == (components == ids)).all() and recall.min() >= 0.95


def test_handles_edge_case_rows(spark):
    df = make_df(
        spark,
        SCHEMA,
        [
            *[(1, [1.0, 0.0], 0)] * 2,
            (2, [3e38, 1e37], 0),
            (None, [1e-40, 0.0], 0),
            (3, [1.0, 0.0], 1),
            (4, [1.0, 0.0, 0.0], 0),
            *((n, [1.0, 0.0], None) for n in (5, 6)),
            *((n, [0.0, 0.0], 0) for n in (7, 8)),
            *((n, None, 0) for n in (9, 10)),
            (11, [], 0),
            (12, [1.0, None], 0),
            (13, [1.0, math.nan], 0),
            (14, [math.inf, 0.0], 0),
        ],
    ).withColumns({name: F.lit("clash") for name in ("key", "node", "group", "place")})
    duplicates = [
        (None, 3, 1, False),
        (1, 3, 1, True),
        (1, 3, 1, True),
        (2, 3, 1, False),
    ]
    singletons = [(n, 0, n, True) for n in range(3, 15)]
    assert (
        rows(find_embedding_duplicates(df).drop("audited_recall"))
        == duplicates + singletons
    )


def test_empty_input_returns_no_rows(spark):
    assert find_embedding_duplicates(make_df(spark, SCHEMA, [])).isEmpty()


def test_failed_recall_audit_raises(spark):
    vectors = make_vectors_with_duplicates(32)[:800].tolist()
    df = make_df(spark, SCHEMA, ((n, vector, 0) for n, vector in enumerate(vectors)))
    no_overlap_settings = GraphSettings(
        threshold=0.5, shard_size=256, border_width=0, attempts=1
    )
    with pytest.raises(RuntimeError, match="recall"):
        find_embedding_duplicates(df, no_overlap_settings)


def test_parallel_vectors_are_split_across_shards(spark):
    parallel_rows = ((n, 0, [n + 1.0, 0.0]) for n in range(300))
    points_df = make_df(
        spark, "node bigint, group bigint, vector array<float>", parallel_rows
    )
    assignments = (
        assign_overlapping_shards(points_df, 64, 0.5)
        .drop("vector")
        .toArrow()
        .to_pandas()
    )
    assert assignments[assignments.role != VISITOR].groupby("shard").size().max() <= 64
    assert sorted(assignments[assignments.role == HOME].node) == list(range(300))
    assert (assignments.groupby("node").size() == assignments.shard.nunique()).all()


def test_range_search_from_medoid_only_finds_neighbours():
    normal = np.random.default_rng(1).normal
    points = l2_normalize(normal(size=(2000, 64))).astype(np.float32)
    queries = l2_normalize(points[:500] + 0.04 * normal(size=(500, 64))).astype(
        np.float32
    )
    query_ids, point_ids = build_graph(points).range_search(
        queries, np.full(500, -1), 0.9, 16
    )
    assert (query_ids == point_ids).all() and len(query_ids) >= 0.95 * 500


def test_range_search_finds_all_pairs_in_dense_cluster():
    normal = np.random.default_rng(2).normal
    center = normal(size=(1, 64))
    points = l2_normalize(
        np.vstack([center, center + 0.1 * normal(size=(500, 64))])
    ).astype(np.float32)
    query_ids, _ = build_graph(points).range_search(points, np.full(501, -1), 0.9, 16)
    assert len(query_ids) == 501**2
