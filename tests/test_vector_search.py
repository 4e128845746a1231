"""Tests for exact vector search, vector index cells and k-means."""

import operator

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from tests import brute_force
from tests.support import assert_tables_equal, make_df, rows
from twinrank.functions.distances import cosine_distance, euclidean_distance
from twinrank.functions.matrices import TopKAccumulator, VectorBlock
from twinrank.functions.vectors import COSINE, EUCLIDEAN, is_valid_vector
from twinrank.operators.limits import MetadataFilter
from twinrank.operators.nearest import semantic_search
from twinrank.plans.indexes import VectorIndex
from twinrank.queries.dataset import Dataset
from twinrank.sources.batch_table import BatchTable

NAN = float("nan")
VALID_VECTORS = [[1.0, 0.0], [2.0, 0.0], [1.0, 1.0], [0.0, 1.0], [-1.0, 0.0]]
INVALID_VECTORS = [
    None,
    [],
    [1.0],
    [1.0] * 3,
    [0.0, -0.0],
    [1.0, NAN],
    [1.0, None],
    [1.0, -float("inf")],
]


def make_corpus_df(spark, vectors):
    return make_df(spark, "id bigint, embedding array<float>", enumerate(vectors))


def make_questions_df(spark, vectors):
    return make_df(spark, "query_id bigint, embedding array<float>", enumerate(vectors))


def test_is_valid_vector(spark):
    flags_df = make_corpus_df(spark, VALID_VECTORS + INVALID_VECTORS).select(
        "id", is_valid_vector("embedding", 2)
    )
    assert [flag for _, flag in rows(flags_df)] == [True] * len(VALID_VECTORS) + [
        False
    ] * len(INVALID_VECTORS)


@pytest.mark.parametrize(
    ("metric", "expected"),
    [
        (
            COSINE,
            [(0, 0.0, 1), (1, 0.0, 1), (2, 0.292893219, 3), (3, 1.0, 4), (4, 2.0, 5)],
        ),
        (
            EUCLIDEAN,
            [(0, 0.0, 1), (1, 1.0, 2), (2, 1.0, 2), (3, 1.414213562, 4), (4, 2.0, 5)],
        ),
    ],
)
def test_search_ranks_ties_equally_and_skips_invalid_vectors(
    spark, either_plan, metric, expected
):
    corpus_df = make_corpus_df(spark, VALID_VECTORS + INVALID_VECTORS)
    questions_df = make_questions_df(spark, VALID_VECTORS[:1] + INVALID_VECTORS)
    hits_df = semantic_search(corpus_df, questions_df, metric=metric, dims=2)
    assert rows(hits_df) == [(0, *hit) for hit in expected]


def test_metadata_filters_apply_before_top_k(spark, either_plan):
    prices = [None, NAN, 9.0, 5.0, 1.0]
    corpus_df = make_df(
        spark,
        "id bigint, embedding array<float>, price double",
        zip(range(5), VALID_VECTORS, prices),
    )
    questions_df = make_df(
        spark,
        "query_id bigint, embedding array<float>, most int",
        [
            (0, VALID_VECTORS[0], None),
            (1, VALID_VECTORS[0], 5),
            (2, VALID_VECTORS[0], 0),
        ],
    )
    hits_df = semantic_search(
        corpus_df,
        questions_df,
        1,
        dims=2,
        limits=[MetadataFilter("price", operator.le, "most")],
    )
    assert rows(hits_df.select("query_id", "id")) == [(0, 0), (1, 3)]


def test_search_rejects_unknown_metric(spark):
    with pytest.raises(ValueError, match="metric"):
        semantic_search(
            make_corpus_df(spark, VALID_VECTORS),
            make_questions_df(spark, VALID_VECTORS),
            metric="manhattan",
        )


def test_distances_are_null_unless_both_vectors_are_valid(spark):
    pairs = [
        ([3.0, 4.0], [3.0, 0.0]),
        *((vector, [1.0, 0.0]) for vector in INVALID_VECTORS),
        ([1.0, 0.0], None),
    ]
    pairs_df = make_df(spark, "a array<float>, b array<float>", pairs).coalesce(1)
    actual = rows(
        pairs_df.select(cosine_distance("a", "b", 2), euclidean_distance("a", "b", 2))
    )
    assert actual == [(None, None)] * (len(pairs) - 1) + [(pytest.approx(0.4), 4.0)]


COMPONENTS = st.sampled_from([1.0, -1.0, 0.5, 3.0, 1e-6, 1000.0, 1000.0001, 1e12])


@given(
    arrays(float, st.tuples(st.integers(2, 40), st.just(2)), elements=COMPONENTS),
    st.integers(1, 5),
)
def test_matrix_product_prefilter_keeps_all_nearest_neighbors(matrix, k):
    ids = np.arange(len(matrix))[::-1]
    actual = VectorBlock(ids, matrix, EUCLIDEAN).nearest(matrix[:2], k)[1]
    for query, neighbor_indices in zip(matrix, actual):
        expected = np.lexsort((ids, brute_force.distances(query, matrix, EUCLIDEAN)))[
            :k
        ]
        assert neighbor_indices[: len(expected)].tolist() == expected.tolist()


@given(
    arrays(
        float,
        st.tuples(st.integers(3, 40), st.just(2)),
        elements=st.sampled_from([-2, 1, 3]),
    ),
    st.integers(1, 5),
    st.sampled_from([COSINE, EUCLIDEAN]),
)
def test_top_k_breaks_ties_by_lowest_id_across_blocks(matrix, k, metric):
    ids = np.arange(len(matrix))[::-1]
    top_k = TopKAccumulator(1, k)
    for block_indices in np.array_split(np.arange(len(matrix)), 3):
        block = VectorBlock(ids[block_indices], matrix[block_indices], metric)
        top_k.offer(block, 0, np.array([0]), matrix[:1], None)
    expected = np.lexsort((ids, brute_force.distances(matrix[0], matrix, metric)))[:k]
    assert top_k.entries()[1].tolist() == ids[expected].tolist()


def test_reloaded_kmeans_index_is_exact_when_probing_all_cells(
    spark, tmp_path, either_plan
):
    vectors = np.random.default_rng(0).normal(size=(1500, 2)).tolist()
    corpus_df = make_df(spark, "id bigint, embedding array<float>", enumerate(vectors))
    questions_df = make_df(
        spark, "query_id bigint, embedding array<float>", enumerate(vectors[:20])
    )
    VectorIndex(spark, str(tmp_path), dims=2).build(corpus_df)
    index = VectorIndex(spark, str(tmp_path), dims=2)
    assert index.cells.centers.filter("cell_id IS NULL").count() == 3
    expected_df = semantic_search(corpus_df, questions_df, metric=EUCLIDEAN, dims=2)
    assert_tables_equal(
        index.search(questions_df, n_probe=100).drop("cell_id"), expected_df
    )


@pytest.mark.parametrize("writes_before_stop", [0, 1])
def test_failed_rebuild_preserves_existing_index(
    spark, tmp_path, monkeypatch, writes_before_stop
):
    corpus_df = make_corpus_df(spark, [[1.0, 0.0], [0.0, 1.0]])
    questions_df = make_df(
        spark, "query_id bigint, embedding array<float>", [(0, [1.0, 0.1])]
    )
    original_write = BatchTable._write
    completed_writes = []

    def build_index(cell_id):
        centers_df = make_df(
            spark, "cell_id bigint, center array<float>", [(cell_id, [1.0, 1.0])]
        )
        VectorIndex(spark, str(tmp_path), dims=2).build(corpus_df, centers_df)

    def get_hit_cell_ids():
        return rows(
            VectorIndex(spark, str(tmp_path), dims=2)
            .search(questions_df)
            .select("cell_id")
        )

    def write_or_fail(*args):
        if len(completed_writes) == writes_before_stop:
            raise InterruptedError
        completed_writes.append(original_write(*args))

    build_index(1)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(BatchTable, "_write", write_or_fail)
        build_index(2)
    assert get_hit_cell_ids() == [(1,), (1,)]
    build_index(2)
    assert get_hit_cell_ids() == [(2,), (2,)]


def test_cell_partition_is_independently_readable(spark, awkward, tmp_path):
    data = Dataset(spark, awkward)
    index = VectorIndex(spark, str(tmp_path)).build(
        data.cars, data.table("cell_centers")
    )
    [partition_dir] = tmp_path.glob("cells/**/cell_id=-3")
    expected_df = index.table.read().filter("cell_id = -3").select("id", "embedding")
    assert_tables_equal(
        spark.read.parquet(str(partition_dir)).select("id", "embedding"), expected_df
    )


def test_kmeans_index_stores_multiple_cells_per_file(spark, tmp_path):
    vectors = np.random.default_rng(0).normal(size=(8000, 2)).tolist()
    corpus_df = make_df(spark, "id bigint, embedding array<float>", enumerate(vectors))
    index_df = VectorIndex(spark, str(tmp_path), dims=2).build(corpus_df).table.read()
    assert index_df.count() == 8000
    assert (
        len(index_df.inputFiles()) < index_df.select("cell_id").distinct().count() / 4
    )
